"""SQL functions over path strings, for analysts working in Spark SQL.

``register_sql_functions(spark)`` creates these session functions:

- ``path_credit(path, sep)``: the credit list of a path string, ``1 / k / f``
  per touch in order (trailing separators are ignored);
- ``path_dates(timeline, sep, grain, tz)``: the date bucket of every time of a
  timeline string at a grain (``year`` .. ``millisecond``, any case, also
  ``milisecond``) in a time zone, UTC if it is left out;
- ``path_parts(path, sep)``: the elements of a path or timeline string (trailing
  separators are ignored);
- ``local_time(ms, tz)``: epoch milliseconds as the date and time of a time zone, summer
  time included; null for times beyond some 280,000 years from now.

All are SQL-bodied functions: Catalyst inlines their bodies into the calling
plan, so they run as built-in expressions with no Python worker involved.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CREDIT_FUNCTION = "path_credit"
DATES_FUNCTION = "path_dates"
PARTS_FUNCTION = "path_parts"
LOCAL_TIME_FUNCTION = "local_time"

# Farthest time from 1970, in ms, that a timestamp holds in every time zone.
_FARTHEST_MS = 9_000_000_000_000_000
_LOCAL_TIME = (
    f"CASE WHEN {{ms}} BETWEEN -{_FARTHEST_MS} AND {_FARTHEST_MS} THEN "
    "convert_timezone('UTC', {tz}, timestampadd(MILLISECOND, {ms}, TIMESTAMP_NTZ'1970-01-01 00:00:00')) END"
)

_SPLIT = r"split(regexp_replace({s}, concat('(?:\\Q', sep, '\\E)++\\z'), ''), concat('\\Q', sep, '\\E'), -1)"

_CREDIT_SQL = (
    f"CREATE OR REPLACE TEMPORARY FUNCTION {CREDIT_FUNCTION}(path STRING, sep STRING) "
    "RETURNS ARRAY<DOUBLE> RETURN "
    # Touches sorted by channel form runs; a run's length is its channel's count.
    "transform(array(" + _SPLIT.format(s="path") + "), ch -> "
    "transform(array(sort_array(transform(ch, (c, i) -> struct(c AS c, i AS i)))), s -> "
    "transform(array(filter(sequence(0, size(s) - 1), i -> i = 0 OR get(s, i - 1).c <> get(s, i).c)), starts -> "
    "transform(sort_array(zip_with(s, flatten(transform(transform(starts, "
    "(at, j) -> coalesce(get(starts, j + 1), size(s)) - at), n -> array_repeat(1D / size(starts) / n, n))), "
    "(x, w) -> struct(x.i AS i, w AS w))), x -> x.w))[0])[0])[0]"
)


def _field(ms: str) -> dict[str, str]:
    d = f"date_from_unix_date(CAST(floor({ms} / 86400000) AS INT))"
    r = f"pmod({ms}, 86400000)"
    return {
        "y": f"lpad(CAST(year({d}) AS STRING), greatest(4, length(CAST(year({d}) AS STRING))), '0')",
        "M": f"lpad(CAST(month({d}) AS STRING), 2, '0')",
        "d": f"lpad(CAST(day({d}) AS STRING), 2, '0')",
        "H": f"lpad(CAST(floor({r} / 3600000) AS STRING), 2, '0')",
        "m": f"lpad(CAST(pmod(floor({r} / 60000), 60) AS STRING), 2, '0')",
        "s": f"lpad(CAST(pmod(floor({r} / 1000), 60) AS STRING), 2, '0')",
        "S": f"lpad(CAST(pmod({r}, 1000) AS STRING), 3, '0')",
    }


def _dates_sql() -> str:
    # Times in UTC are shown by arithmetic alone, without a time zone's rules.
    f = _field("ms")
    day = f"{f['y']}, '-', {f['M']}, '-', {f['d']}"
    cases = {
        "year": f["y"],
        "month": f"concat({f['y']}, '-', {f['M']})",
        "day": f"concat({day})",
        "hour": f"concat({day}, ':', {f['H']})",
        "minute": f"concat({day}, ':', {f['H']}, '-', {f['m']})",
        "second": f"concat({day}, ':', {f['H']}, '-', {f['m']}, '-', {f['s']})",
        "millisecond": f"concat({day}, ':', {f['H']}, '-', {f['m']}, '-', {f['s']}, '=', {f['S']})",
    }
    whens = " ".join(f"WHEN '{g}' THEN {e}" for g, e in cases.items())
    body = (
        f"CASE lower(grain) {whens} WHEN 'milisecond' THEN {cases['millisecond']} "
        "ELSE raise_error(concat('unknown grain ', coalesce(grain, 'null'))) END"
    )
    local = _LOCAL_TIME.format(ms="CAST(t AS BIGINT)", tz="tz")
    wall = (
        "CASE WHEN tz = 'UTC' THEN CAST(t AS BIGINT) "
        f"ELSE timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {local}) END"
    )
    return (
        f"CREATE OR REPLACE TEMPORARY FUNCTION {DATES_FUNCTION}"
        "(timeline STRING, sep STRING, grain STRING, tz STRING DEFAULT 'UTC') "
        "RETURNS ARRAY<STRING> RETURN transform(transform(" + _SPLIT.format(s="timeline") + f", t -> {wall}), ms -> {body})"
    )


def register_sql_functions(spark: SparkSession) -> dict[str, str]:
    """Create the functions in the session; returns their names."""
    spark.sql(_CREDIT_SQL)
    spark.sql(_dates_sql())
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {PARTS_FUNCTION}(path STRING, sep STRING) "
        "RETURNS ARRAY<STRING> RETURN " + _SPLIT.format(s="path")
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {LOCAL_TIME_FUNCTION}(ms BIGINT, tz STRING) "
        "RETURNS TIMESTAMP_NTZ RETURN " + _LOCAL_TIME.format(ms="ms", tz="tz")
    )
    return {"credit": CREDIT_FUNCTION, "dates": DATES_FUNCTION, "parts": PARTS_FUNCTION, "local_time": LOCAL_TIME_FUNCTION}
