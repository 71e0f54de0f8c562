-- Validity, bounds, grain and depth of every attribution run.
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
