-- One row per known-source touch: its earliest-loaded delivery.
SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM ad_touches ORDER BY event_id, loaded_at) WHERE src IN ('dcm', 'adriver', 'ga', 'bq')
