-- Converted journeys' sizes and durations.
WITH t AS (
  SELECT DISTINCT user_id, event_id, ts_ms, channel, coalesce(is_conversion, false) AS conv
  FROM channel_touches
), n AS (
  SELECT *,
    row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, event_id) AS seq_no,
    coalesce(sum(CAST(conv AS INT)) OVER (PARTITION BY user_id ORDER BY ts_ms, event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey_no,
    sum(CAST(conv AS INT)) OVER (PARTITION BY user_id) AS user_conv,
    row_number() OVER (PARTITION BY user_id ORDER BY ts_ms DESC, event_id DESC) = 1 AS is_last
  FROM t
), j AS (
  SELECT *, journey_no < user_conv AS converted FROM n
)
SELECT user_id, CAST(journey_no AS BIGINT) AS journey_no, CAST(count(*) AS BIGINT) AS touches, min(ts_ms) AS first_ms,
  max(ts_ms) AS conversion_ms, max(ts_ms) - min(ts_ms) AS duration_ms
FROM j WHERE converted GROUP BY user_id, journey_no
