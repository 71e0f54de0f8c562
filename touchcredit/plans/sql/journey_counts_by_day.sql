-- Converted journeys and touches per UTC conversion day.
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
, c AS (SELECT user_id, journey_no, count(*) AS touches, max(ts_ms) AS conv_ms FROM j WHERE converted GROUP BY ALL)
SELECT CAST(epoch_ms(conv_ms) AS DATE) AS conversion_day, CAST(count(*) AS BIGINT) AS journeys, CAST(sum(touches) AS BIGINT) AS touches FROM c GROUP BY ALL
