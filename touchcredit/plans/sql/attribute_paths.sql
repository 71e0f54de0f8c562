-- The three reports at a monthly grain at +03:00.
WITH s AS (
  SELECT user_pathR, timeline,
         regexp_replace(user_pathR, '(=>)+$', '') AS p,
         regexp_replace(timeline, '(=>)+$', '') AS t
  FROM journey_paths
), v AS (
  SELECT user_pathR, timeline, p, string_split(p, '=>') AS ch, string_split(t, '=>') AS ts
  FROM s
  WHERE user_pathR IS NOT NULL AND timeline IS NOT NULL AND p <> '' AND t <> ''
    AND len(string_split(p, '=>')) = len(string_split(t, '=>'))
    AND list_bool_and(list_transform(string_split(t, '=>'),
          lambda x: regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
), r AS (
  SELECT row_number() OVER () AS rid, user_pathR, timeline, p, ch,
         list_transform(ts, lambda x: CAST(x AS BIGINT)) AS ts
  FROM v
), x AS (
  SELECT rid, unnest(ch) AS c, unnest(ts) AS t, unnest(generate_series(1, len(ch))) AS pos,
         len(list_distinct(ch)) AS k, ts[len(ts)] AS last_t
  FROM r
), y AS (
  SELECT *, 1.0::DOUBLE / k / count(*) OVER (PARTITION BY rid, c) AS w FROM x
)
, m AS (SELECT c, strftime(epoch_ms(t + 10800000), '%Y-%m') AS dt, strftime(epoch_ms(last_t + 10800000), '%Y-%m') AS dc, w FROM y)
SELECT 'date_touch' AS report, c AS channels, dt AS date, sum(w) AS shapley_value FROM m GROUP BY ALL
UNION ALL SELECT 'date_conv', c, dc, sum(w) FROM m GROUP BY ALL
UNION ALL SELECT 'general', c, NULL, sum(w) FROM m GROUP BY ALL
