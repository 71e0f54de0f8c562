-- Conversion flag for goals 3 and 12.
SELECT event_id, user_id, hit_ms, coalesce(goal_number IN ('3', '12'), false) AS is_conversion FROM (SELECT DISTINCT ON (event_id) * FROM ad_touches ORDER BY event_id, loaded_at)
