-- Credit per channel under four models.
WITH s AS (
  SELECT regexp_replace(user_pathR, '(=>)+$', '') AS p, regexp_replace(timeline, '(=>)+$', '') AS t FROM journey_paths
), v AS (
  SELECT row_number() OVER () AS rid, string_split(p, '=>') AS ch, string_split(t, '=>') AS ts
  FROM s
  WHERE p <> '' AND t <> '' AND len(string_split(p, '=>')) = len(string_split(t, '=>'))
    AND list_bool_and(list_transform(string_split(t, '=>'),
          lambda x: regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
), x AS (
  SELECT rid, unnest(ch) AS c, unnest(ts) AS t, unnest(generate_series(1, len(ch))) AS pos, len(ch) AS n,
         len(list_distinct(ch)) AS k, ts[len(ts)] AS last_t
  FROM v
), y AS (
  SELECT *, 1.0::DOUBLE / k / count(*) OVER (PARTITION BY rid, c) AS w FROM x
)
SELECT c AS channels, sum(w) AS shapley_value, sum(1.0::DOUBLE / n) AS linear,
       count(*) FILTER (WHERE pos = 1) AS first_touch, count(*) FILTER (WHERE pos = n) AS last_touch
FROM y GROUP BY ALL
