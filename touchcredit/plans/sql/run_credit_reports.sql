-- The three reports of every valid run at its own grain, +03:00.
WITH v AS (
WITH b AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_thold, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date_thold AS DATE) IS NOT NULL
         THEN epoch_ms(CAST(date_thold AS DATE)::TIMESTAMP) - 10800000 END AS hold_ms,
    CASE WHEN regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date_start AS DATE) IS NOT NULL
         THEN epoch_ms(CAST(date_start AS DATE)::TIMESTAMP) - 10800000 END AS start_ms,
    CASE WHEN regexp_full_match(date_finish, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date_finish AS DATE) IS NOT NULL
         THEN epoch_ms(CAST(date_finish AS DATE)::TIMESTAMP) - 10800000 END AS finish_ms,
    CASE WHEN lower(grain) = 'milisecond' THEN 'millisecond'
         WHEN lower(grain) IN ('year', 'month', 'day', 'hour', 'minute', 'second', 'millisecond') THEN lower(grain) END AS g
  FROM attribution_runs
), e AS (
  SELECT *, CASE
    WHEN hold_ms IS NULL OR start_ms IS NULL OR finish_ms IS NULL THEN 'date_format'
    WHEN NOT (hold_ms <= start_ms AND start_ms < finish_ms) THEN 'date_order'
    WHEN g IS NULL THEN 'grain'
    WHEN target_numbers IS NULL OR len(target_numbers) = 0 THEN 'targets'
    WHEN achieve_mode IS NULL THEN 'mode'
  END AS error FROM b
)
SELECT run_id, error IS NULL AS valid, error, hold_ms, start_ms, finish_ms,
  CASE WHEN error IS NULL THEN g END AS grain_used,
  CASE WHEN channel_depth IN ('profile', 'ad', 'creative', 'session') THEN channel_depth ELSE 'utm' END AS depth_used
FROM e
), r AS (
  SELECT v.run_id, v.hold_ms, v.start_ms, v.finish_ms, v.grain_used, v.depth_used, a.target_numbers, a.achieve_mode
  FROM v JOIN attribution_runs a USING (run_id) WHERE v.valid
), d AS (
  SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM ad_touches ORDER BY event_id, loaded_at) WHERE src IN ('dcm', 'adriver', 'ga', 'bq')
), rt AS (
  SELECT r.run_id, r.depth_used AS depth, r.start_ms, r.achieve_mode, r.grain_used,
         coalesce(list_contains(r.target_numbers, d.goal_number), false) AS conv0, d.*
  FROM d JOIN r ON d.hit_ms >= r.hold_ms AND d.hit_ms < r.finish_ms
), t AS (
  SELECT run_id, user_id, event_id, hit_ms AS ts_ms, CASE
      WHEN src IN ('dcm', 'adriver') AND depth = 'profile' THEN concat_ws('_>>_', coalesce(interaction_type, 'null'), coalesce(utm_source, 'null'), coalesce(utm_medium, 'null'), coalesce(utm_campaign, 'null'), coalesce(utm_content, 'null'), coalesce(utm_term, 'null'), coalesce(profile_id, 'null'))
      WHEN src IN ('dcm', 'adriver') AND depth = 'ad' THEN concat_ws('_>>_', coalesce(interaction_type, 'null'), coalesce(utm_source, 'null'), coalesce(utm_medium, 'null'), coalesce(utm_campaign, 'null'), coalesce(utm_content, 'null'), coalesce(utm_term, 'null'), coalesce(profile_id, 'null'), coalesce(ad_id, 'null'))
      WHEN src IN ('dcm', 'adriver') AND depth = 'creative' THEN concat_ws('_>>_', coalesce(interaction_type, 'null'), coalesce(utm_source, 'null'), coalesce(utm_medium, 'null'), coalesce(utm_campaign, 'null'), coalesce(utm_content, 'null'), coalesce(utm_term, 'null'), coalesce(profile_id, 'null'), coalesce(ad_id, 'null'), coalesce(creative_id, 'null'))
      WHEN src IN ('ga', 'bq') AND depth = 'session' THEN concat_ws('_>>_', coalesce(utm_source, 'null'), coalesce(utm_medium, 'null'), coalesce(utm_campaign, 'null'), coalesce(utm_content, 'null'), coalesce(utm_term, 'null'), coalesce(ga_sessioncount, 'null'))
      ELSE concat_ws('_>>_', coalesce(utm_source, 'null'), coalesce(utm_medium, 'null'), coalesce(utm_campaign, 'null'), coalesce(utm_content, 'null'), coalesce(utm_term, 'null')) END AS channel, conv0 AS conv, start_ms, achieve_mode, grain_used FROM rt
), cut AS (
  SELECT run_id, user_id, max((ts_ms, event_id)) AS last_conv FROM t WHERE conv AND ts_ms < start_ms GROUP BY ALL
), tt AS (
  SELECT t.* FROM t LEFT JOIN cut USING (run_id, user_id)
  WHERE t.ts_ms >= t.start_ms OR cut.last_conv IS NULL OR (t.ts_ms, t.event_id) > cut.last_conv
), n AS (
  SELECT *,
    coalesce(sum(CAST(conv AS INT)) OVER (PARTITION BY run_id, user_id ORDER BY ts_ms, event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey_no,
    sum(CAST(conv AS INT)) OVER (PARTITION BY run_id, user_id) AS user_conv,
    row_number() OVER (PARTITION BY run_id, user_id ORDER BY ts_ms DESC, event_id DESC) = 1 AS is_last
  FROM tt
), sel AS (
  SELECT *, CASE WHEN journey_no < user_conv THEN NOT conv ELSE NOT is_last END AS in_path
  FROM n WHERE (journey_no < user_conv) = achieve_mode
), p AS (
  SELECT run_id, user_id, journey_no, channel, ts_ms, grain_used FROM sel WHERE in_path
), k AS (
  SELECT run_id, user_id, journey_no, count(DISTINCT channel) AS k, max(ts_ms) AS last_t FROM p GROUP BY ALL
), credit AS (
  SELECT p.*, k.last_t, 1.0::DOUBLE / k.k / count(*) OVER (PARTITION BY p.run_id, p.user_id, p.journey_no, p.channel) AS w
  FROM p JOIN k USING (run_id, user_id, journey_no)
  UNION ALL
  SELECT s.run_id, s.user_id, s.journey_no, 'singleGoal', 0, s.grain_used, 0, 1.0::DOUBLE
  FROM (SELECT DISTINCT run_id, user_id, journey_no, grain_used FROM sel) s
  WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.run_id = s.run_id AND k.user_id = s.user_id AND k.journey_no = s.journey_no)
)
, m AS (SELECT run_id, channel AS channels, CASE grain_used WHEN 'year' THEN strftime(epoch_ms(ts_ms + 10800000), '%Y') WHEN 'month' THEN strftime(epoch_ms(ts_ms + 10800000), '%Y-%m')
      WHEN 'day' THEN strftime(epoch_ms(ts_ms + 10800000), '%Y-%m-%d') WHEN 'hour' THEN strftime(epoch_ms(ts_ms + 10800000), '%Y-%m-%d:%H')
      WHEN 'minute' THEN strftime(epoch_ms(ts_ms + 10800000), '%Y-%m-%d:%H-%M') WHEN 'second' THEN strftime(epoch_ms(ts_ms + 10800000), '%Y-%m-%d:%H-%M-%S')
      ELSE strftime(epoch_ms(ts_ms + 10800000), '%Y-%m-%d:%H-%M-%S=%g') END AS dt, CASE grain_used WHEN 'year' THEN strftime(epoch_ms(last_t + 10800000), '%Y') WHEN 'month' THEN strftime(epoch_ms(last_t + 10800000), '%Y-%m')
      WHEN 'day' THEN strftime(epoch_ms(last_t + 10800000), '%Y-%m-%d') WHEN 'hour' THEN strftime(epoch_ms(last_t + 10800000), '%Y-%m-%d:%H')
      WHEN 'minute' THEN strftime(epoch_ms(last_t + 10800000), '%Y-%m-%d:%H-%M') WHEN 'second' THEN strftime(epoch_ms(last_t + 10800000), '%Y-%m-%d:%H-%M-%S')
      ELSE strftime(epoch_ms(last_t + 10800000), '%Y-%m-%d:%H-%M-%S=%g') END AS dc, w FROM credit)
SELECT run_id, 'date_touch' AS report, channels, dt AS date, sum(w) AS shapley_value FROM m GROUP BY ALL
UNION ALL SELECT run_id, 'date_conv', channels, dc, sum(w) FROM m GROUP BY ALL
UNION ALL SELECT run_id, 'general', channels, NULL, sum(w) FROM m GROUP BY ALL
