-- Per channel: distinct users, distinct touches, conversions.
WITH t AS (SELECT DISTINCT user_id, event_id, ts_ms, channel, coalesce(is_conversion, false) AS conv FROM channel_touches)
SELECT channel, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS touches,
       CAST(count(*) FILTER (WHERE conv) AS BIGINT) AS conversions
FROM t GROUP BY channel
