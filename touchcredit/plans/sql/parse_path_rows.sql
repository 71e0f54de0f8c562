-- Every path row with its fault, or its channel and time lists.
WITH s AS (
  SELECT user_pathR, timeline,
         regexp_replace(user_pathR, '(=>)+$', '') AS p,
         regexp_replace(timeline, '(=>)+$', '') AS t
  FROM journey_paths
), e AS (
  SELECT *, CASE
      WHEN user_pathR IS NULL OR timeline IS NULL THEN 'null_value'
      WHEN p = '' OR t = '' THEN 'empty'
      WHEN len(string_split(p, '=>')) <> len(string_split(t, '=>')) THEN 'length_mismatch'
      WHEN NOT list_bool_and(list_transform(string_split(t, '=>'),
             lambda x: regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) THEN 'bad_time'
    END AS error
  FROM s
)
SELECT user_pathR, timeline, error,
       CASE WHEN error IS NULL THEN string_split(p, '=>') END AS channels,
       CASE WHEN error IS NULL THEN list_transform(string_split(t, '=>'), lambda x: CAST(x AS BIGINT)) END AS times
FROM e
