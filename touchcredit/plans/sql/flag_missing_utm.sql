-- Per touch, which UTM tags are missing.
SELECT event_id,
  utm_source IS NULL OR utm_source IN ('', 'null') AS source_missing,
  utm_medium IS NULL OR utm_medium IN ('', 'null') AS medium_missing,
  utm_campaign IS NULL OR utm_campaign IN ('', 'null') AS campaign_missing,
  utm_content IS NULL OR utm_content IN ('', 'null') AS content_missing,
  utm_term IS NULL OR utm_term IN ('', 'null') AS term_missing
FROM (SELECT DISTINCT ON (event_id) * FROM ad_touches ORDER BY event_id, loaded_at)
