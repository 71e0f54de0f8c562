-- Touches from unknown or null sources (values of the earliest-loaded delivery).
SELECT event_id, user_id, src FROM (SELECT DISTINCT ON (event_id) * FROM ad_touches ORDER BY event_id, loaded_at)
WHERE src IS NULL OR NOT (src IN ('dcm', 'adriver', 'ga', 'bq'))
