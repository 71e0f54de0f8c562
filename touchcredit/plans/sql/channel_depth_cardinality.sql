-- Distinct channel keys, touches and users per depth.
WITH d AS (SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM ad_touches ORDER BY event_id, loaded_at) WHERE src IN ('dcm', 'adriver', 'ga', 'bq')),
k AS (SELECT user_id, depth, CASE
      WHEN src IN ('dcm', 'adriver') AND depth = 'profile' THEN concat_ws('_>>_', coalesce(interaction_type, 'null'), coalesce(utm_source, 'null'), coalesce(utm_medium, 'null'), coalesce(utm_campaign, 'null'), coalesce(utm_content, 'null'), coalesce(utm_term, 'null'), coalesce(profile_id, 'null'))
      WHEN src IN ('dcm', 'adriver') AND depth = 'ad' THEN concat_ws('_>>_', coalesce(interaction_type, 'null'), coalesce(utm_source, 'null'), coalesce(utm_medium, 'null'), coalesce(utm_campaign, 'null'), coalesce(utm_content, 'null'), coalesce(utm_term, 'null'), coalesce(profile_id, 'null'), coalesce(ad_id, 'null'))
      WHEN src IN ('dcm', 'adriver') AND depth = 'creative' THEN concat_ws('_>>_', coalesce(interaction_type, 'null'), coalesce(utm_source, 'null'), coalesce(utm_medium, 'null'), coalesce(utm_campaign, 'null'), coalesce(utm_content, 'null'), coalesce(utm_term, 'null'), coalesce(profile_id, 'null'), coalesce(ad_id, 'null'), coalesce(creative_id, 'null'))
      WHEN src IN ('ga', 'bq') AND depth = 'session' THEN concat_ws('_>>_', coalesce(utm_source, 'null'), coalesce(utm_medium, 'null'), coalesce(utm_campaign, 'null'), coalesce(utm_content, 'null'), coalesce(utm_term, 'null'), coalesce(ga_sessioncount, 'null'))
      ELSE concat_ws('_>>_', coalesce(utm_source, 'null'), coalesce(utm_medium, 'null'), coalesce(utm_campaign, 'null'), coalesce(utm_content, 'null'), coalesce(utm_term, 'null')) END AS channel
      FROM d CROSS JOIN (VALUES ('profile'), ('ad'), ('creative'), ('session'), ('utm')) dp(depth))
SELECT depth, CAST(count(DISTINCT channel) AS BIGINT) AS channels, CAST(count(*) AS BIGINT) AS touches,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM k GROUP BY depth
