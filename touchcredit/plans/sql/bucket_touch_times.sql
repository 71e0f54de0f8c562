-- Every touch time at the seven report grains at +03:00.
WITH t AS (SELECT DISTINCT event_id, ts_ms FROM channel_touches), l AS (SELECT *, epoch_ms(ts_ms + 10800000) AS w FROM t)
SELECT event_id, ts_ms, strftime(w, '%Y') AS year, strftime(w, '%Y-%m') AS month, strftime(w, '%Y-%m-%d') AS day,
  strftime(w, '%Y-%m-%d:%H') AS hour, strftime(w, '%Y-%m-%d:%H-%M') AS minute, strftime(w, '%Y-%m-%d:%H-%M-%S') AS second,
  strftime(w, '%Y-%m-%d:%H-%M-%S=%g') AS millisecond
FROM l
