-- Touches from 2024-02-01 (+03:00) plus the non-converting run just before.
WITH t AS (SELECT DISTINCT user_id, event_id, ts_ms, coalesce(is_conversion, false) AS conv FROM channel_touches),
cut AS (SELECT user_id, max((ts_ms, event_id)) AS last_conv FROM t WHERE conv AND ts_ms < 1706734800000 GROUP BY user_id)
SELECT t.user_id, t.event_id, t.ts_ms FROM t LEFT JOIN cut USING (user_id)
WHERE t.ts_ms >= 1706734800000 OR cut.last_conv IS NULL OR (t.ts_ms, t.event_id) > cut.last_conv
