-- Goal hits and users per goal number and +03:00 day.
WITH d AS (SELECT event_id, user_id, hit_ms, goal_number FROM (SELECT DISTINCT ON (event_id) * FROM ad_touches ORDER BY event_id, loaded_at) WHERE goal_number IS NOT NULL)
SELECT goal_number, CAST(epoch_ms(hit_ms + 10800000) AS DATE) AS day, CAST(count(*) AS BIGINT) AS hits,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM d GROUP BY ALL
