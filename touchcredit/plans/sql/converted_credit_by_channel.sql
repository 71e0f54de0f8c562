-- Credit per channel over converted journeys of channelled touches.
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
, p AS (
  SELECT user_id, journey_no, channel, ts_ms FROM sel WHERE in_path
), k AS (
  SELECT user_id, journey_no, count(DISTINCT channel) AS k, max(ts_ms) AS last_t FROM p GROUP BY ALL
), credit AS (
  SELECT p.user_id, p.journey_no, p.channel AS channels, p.ts_ms AS t, k.last_t,
         1.0::DOUBLE / k.k / count(*) OVER (PARTITION BY p.user_id, p.journey_no, p.channel) AS w
  FROM p JOIN k USING (user_id, journey_no)
  UNION ALL
  SELECT s.user_id, s.journey_no, 'singleGoal', 0, 0, 1.0::DOUBLE
  FROM (SELECT DISTINCT user_id, journey_no FROM sel) s
  WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.user_id = s.user_id AND k.journey_no = s.journey_no)
)
SELECT channels, sum(w) AS shapley_value FROM credit GROUP BY channels
