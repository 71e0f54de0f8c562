-- Credit list and UTC hour buckets of every valid path row.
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
)
SELECT user_pathR, timeline,
  list_transform(ch, lambda c: 1.0::DOUBLE / len(list_distinct(ch)) / len(list_filter(ch, lambda x: x = c))) AS weights,
  list_transform(ts, lambda t: strftime(epoch_ms(t), '%Y-%m-%d:%H')) AS dates
FROM r
