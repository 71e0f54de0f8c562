-- Path rows of converted journeys.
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
, sel AS (SELECT *, NOT conv AS in_path FROM j WHERE converted)
SELECT user_id, journey_no,
  coalesce(string_agg(CASE WHEN in_path THEN channel END, '=>' ORDER BY ts_ms, event_id), 'singleGoal') AS user_pathR,
  coalesce(string_agg(CASE WHEN in_path THEN CAST(ts_ms AS VARCHAR) END, '=>' ORDER BY ts_ms, event_id), '0') AS timeline
FROM sel GROUP BY user_id, journey_no
