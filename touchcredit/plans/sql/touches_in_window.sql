-- Touches with hit time in [2024-01-20, 2024-03-01) at +03:00.
SELECT event_id, user_id, hit_ms FROM (SELECT DISTINCT ON (event_id) * FROM ad_touches ORDER BY event_id, loaded_at) WHERE hit_ms >= 1705698000000 AND hit_ms < 1709240400000
