-- Per report: groups, credit total, valid paths, and whether they balance.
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
, d AS (SELECT c, strftime(epoch_ms(t), '%Y-%m-%d') AS dt, strftime(epoch_ms(last_t), '%Y-%m-%d') AS dc, w FROM y)
, rep AS (
  SELECT 'date_touch' AS report, count(*) AS groups, sum(s) AS total_credit FROM (SELECT sum(w) AS s FROM d GROUP BY c, dt)
  UNION ALL SELECT 'date_conv', count(*), sum(s) FROM (SELECT sum(w) AS s FROM d GROUP BY c, dc)
  UNION ALL SELECT 'general', count(*), sum(s) FROM (SELECT sum(w) AS s FROM d GROUP BY c)
)
SELECT report, CAST(groups AS BIGINT) AS groups, total_credit, CAST((SELECT count(*) FROM r) AS BIGINT) AS paths,
       abs(total_credit - (SELECT count(*) FROM r)) <= 1e-9 * (SELECT count(*) FROM r) AS balanced
FROM rep
