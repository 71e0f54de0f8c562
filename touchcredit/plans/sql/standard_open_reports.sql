-- The three reports (UTC days) of the standard run's open journeys, each less its last touch.
WITH d AS (
  SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM ad_touches ORDER BY event_id, loaded_at) WHERE hit_ms >= 1705698000000 AND hit_ms < 1709240400000 AND src IN ('dcm', 'adriver', 'ga', 'bq')
), t AS (
  SELECT user_id, event_id, hit_ms AS ts_ms, CASE WHEN src IN ('ga', 'bq') THEN concat_ws('_>>_', coalesce(utm_source, 'null'), coalesce(utm_medium, 'null'), coalesce(utm_campaign, 'null'), coalesce(utm_content, 'null'), coalesce(utm_term, 'null'), coalesce(ga_sessioncount, 'null')) ELSE concat_ws('_>>_', coalesce(utm_source, 'null'), coalesce(utm_medium, 'null'), coalesce(utm_campaign, 'null'), coalesce(utm_content, 'null'), coalesce(utm_term, 'null')) END AS channel, coalesce(goal_number = '3', false) AS conv
  FROM d
), cut AS (
  SELECT user_id, max((ts_ms, event_id)) AS last_conv FROM t WHERE conv AND ts_ms < 1706734800000 GROUP BY ALL
), tt AS (
  SELECT t.* FROM t LEFT JOIN cut USING (user_id)
  WHERE t.ts_ms >= 1706734800000 OR cut.last_conv IS NULL OR (t.ts_ms, t.event_id) > cut.last_conv
), n AS (
  SELECT *,
    coalesce(sum(CAST(conv AS INT)) OVER (PARTITION BY user_id ORDER BY ts_ms, event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey_no,
    sum(CAST(conv AS INT)) OVER (PARTITION BY user_id) AS user_conv,
    row_number() OVER (PARTITION BY user_id ORDER BY ts_ms DESC, event_id DESC) = 1 AS is_last
  FROM tt
), sel AS (SELECT *, NOT is_last AS in_path FROM n WHERE journey_no >= user_conv), p AS (
  SELECT user_id, journey_no, channel, ts_ms FROM sel WHERE in_path
), k AS (
  SELECT user_id, journey_no, count(DISTINCT channel) AS k, max(ts_ms) AS last_t FROM p GROUP BY ALL
), credit AS (
  SELECT p.*, k.last_t, 1.0::DOUBLE / k.k / count(*) OVER (PARTITION BY p.user_id, p.journey_no, p.channel) AS w
  FROM p JOIN k USING (user_id, journey_no)
), single AS (
  SELECT DISTINCT s.user_id, s.journey_no FROM sel s
  WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.user_id = s.user_id AND k.journey_no = s.journey_no)
)
, r AS (
  SELECT channel AS channels, strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS dt, strftime(epoch_ms(last_t), '%Y-%m-%d') AS dc, w FROM credit
  UNION ALL SELECT 'singleGoal', '1970-01-01', '1970-01-01', 1.0::DOUBLE FROM single
)
SELECT 'date_touch' AS report, channels, dt AS date, sum(w) AS shapley_value FROM r GROUP BY ALL
UNION ALL SELECT 'date_conv', channels, dc, sum(w) FROM r GROUP BY ALL
UNION ALL SELECT 'general', channels, NULL, sum(w) FROM r GROUP BY ALL
