-- Credit per event type with purchases as conversions.
WITH t AS (
  SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
), n AS (
  SELECT user_id, event_type AS channel, epoch_ms(ts) AS ts_ms, event_type = 'purchase' AS conv,
    coalesce(sum(CAST(event_type = 'purchase' AS INT)) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type, value, props
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey_no,
    sum(CAST(event_type = 'purchase' AS INT)) OVER (PARTITION BY user_id) AS user_conv
  FROM t
), j AS (SELECT *, journey_no < user_conv AS converted FROM n)
, sel AS (SELECT *, NOT conv AS in_path FROM j WHERE converted)
, p AS (SELECT user_id, journey_no, channel FROM sel WHERE in_path)
, k AS (SELECT user_id, journey_no, count(DISTINCT channel) AS k FROM p GROUP BY ALL)
, credit AS (
  SELECT p.channel AS channels, 1.0::DOUBLE / k.k / count(*) OVER (PARTITION BY p.user_id, p.journey_no, p.channel) AS w
  FROM p JOIN k USING (user_id, journey_no)
  UNION ALL
  SELECT 'singleGoal', 1.0::DOUBLE FROM (SELECT DISTINCT user_id, journey_no FROM sel) s
  WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.user_id = s.user_id AND k.journey_no = s.journey_no)
)
SELECT channels, sum(w) AS shapley_value FROM credit GROUP BY channels
