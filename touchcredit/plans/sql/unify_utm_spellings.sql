-- Known-source touches, each UTM tag in the spelling that most touches use for its name.
WITH t AS (
  SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM ad_touches ORDER BY event_id, loaded_at) WHERE src IN ('dcm', 'adriver', 'ga', 'bq')
), counted AS (
  SELECT tag, spelling, count(*) AS n
  FROM (UNPIVOT (SELECT utm_source, utm_medium, utm_campaign, utm_content, utm_term FROM t) ON * INTO NAME tag VALUE spelling)
  WHERE spelling NOT IN ('', 'null') GROUP BY ALL
), best AS (
  SELECT tag, spelling, first_value(spelling) OVER (
    PARTITION BY tag, lower(regexp_replace(spelling, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) ORDER BY n DESC, encode(spelling)) AS preferred
  FROM counted
)
SELECT t.* REPLACE (
  coalesce(source.preferred, t.utm_source) AS utm_source,
  coalesce(medium.preferred, t.utm_medium) AS utm_medium,
  coalesce(campaign.preferred, t.utm_campaign) AS utm_campaign,
  coalesce(content.preferred, t.utm_content) AS utm_content,
  coalesce(term.preferred, t.utm_term) AS utm_term
)
FROM t
LEFT JOIN best AS source ON source.tag = 'utm_source' AND source.spelling = t.utm_source
LEFT JOIN best AS medium ON medium.tag = 'utm_medium' AND medium.spelling = t.utm_medium
LEFT JOIN best AS campaign ON campaign.tag = 'utm_campaign' AND campaign.spelling = t.utm_campaign
LEFT JOIN best AS content ON content.tag = 'utm_content' AND content.spelling = t.utm_content
LEFT JOIN best AS term ON term.tag = 'utm_term' AND term.spelling = t.utm_term
