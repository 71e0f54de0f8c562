-- Path rows of the standard run's converted journeys.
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
    sum(CAST(conv AS INT)) OVER (PARTITION BY user_id) AS user_conv
  FROM tt
), sel AS (SELECT *, NOT conv AS in_path FROM n WHERE journey_no < user_conv)
SELECT user_id, CAST(journey_no AS BIGINT) AS journey_no,
  coalesce(string_agg(CASE WHEN in_path THEN channel END, '=>' ORDER BY ts_ms, event_id), 'singleGoal') AS user_pathR,
  coalesce(string_agg(CASE WHEN in_path THEN CAST(ts_ms AS VARCHAR) END, '=>' ORDER BY ts_ms, event_id), '0') AS timeline
FROM sel GROUP BY user_id, journey_no
