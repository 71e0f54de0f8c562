-- Converted and open journeys per set of channels left without each journey's last touch.
WITH t AS (
  SELECT DISTINCT user_id, event_id, ts_ms, channel, coalesce(is_conversion, false) AS conv FROM channel_touches
), n AS (
  SELECT *,
    coalesce(sum(CAST(conv AS INT)) OVER (PARTITION BY user_id ORDER BY ts_ms, event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey_no,
    lead(event_id) OVER (PARTITION BY user_id ORDER BY ts_ms, event_id) IS NULL AS last_touch
  FROM t
), j AS (
  SELECT user_id, journey_no, bool_or(conv) AS converted,
         list_distinct(coalesce(list(channel) FILTER (WHERE NOT conv AND NOT last_touch), [])) AS chs
  FROM n GROUP BY ALL
), s AS (
  SELECT converted, CASE WHEN len(chs) > 0 THEN list_sort(chs) ELSE ['singleGoal'] END AS chs FROM j
)
SELECT array_to_string(chs, '=>') AS channel_set, CAST(len(chs) AS INT) AS set_size,
       count(*) FILTER (WHERE converted) AS converted, count(*) FILTER (WHERE NOT converted) AS open,
       count(*) FILTER (WHERE converted) / count(*) AS conversion_rate
FROM s GROUP BY ALL
