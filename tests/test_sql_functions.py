"""The SQL functions agree with the DataFrame credit rule and date buckets."""

from __future__ import annotations

import pytest

from touchcredit.functions.sql import register_sql_functions


def test_sql_functions(spark):
    # Made-up path and timeline strings.
    names = register_sql_functions(spark)
    row = spark.sql(
        f"SELECT {names['credit']}('A=>B=>A=>', '=>') AS w, "
        f"{names['dates']}('1704146707089=>0=>', '=>', 'MiliSecond') AS d, "
        f"{names['dates']}('1704146707089', '=>', 'hour') AS h"
    ).first()
    assert row.w == [0.25, 0.5, 0.25]
    assert row.d == ["2024-01-01:22-05-07=089", "1970-01-01:00-00-00=000"]
    assert row.h == ["2024-01-01:22"]


def test_unknown_grain_fails(spark):
    names = register_sql_functions(spark)
    with pytest.raises(Exception, match="unknown grain"):
        spark.sql(f"SELECT {names['dates']}('1', '=>', 'week')").collect()


def test_dates_in_a_time_zone(spark):
    names = register_sql_functions(spark)
    # 2024-07-01 22:30 UTC: summer time in Berlin, the next day in Moscow.
    row = spark.sql(
        f"SELECT {names['dates']}('1719873000000', '=>', 'hour', 'Europe/Berlin') AS berlin, "
        f"{names['dates']}('1719873000000', '=>', 'day', '+03:00') AS moscow, "
        f"{names['local_time']}(0, 'Europe/Berlin') AS start, {names['local_time']}(9223372036854775807, 'UTC') AS never"
    ).first()
    assert row.berlin == ["2024-07-02:00"]
    assert row.moscow == ["2024-07-02"]
    assert str(row.start) == "1970-01-01 01:00:00"
    assert row.never is None
