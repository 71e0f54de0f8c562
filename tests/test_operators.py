"""The touch-table operators compose with DataFrame.transform."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from touchcredit.operators.touches import build_channel, filter_window, flag_missing, order_touches, tag_conversions

RAW = "user_id bigint, event_id bigint, hit_ms bigint, src string, interaction_type string, utm_source string, utm_medium string, utm_campaign string, utm_content string, utm_term string, profile_id string, ga_sessioncount string, creative_id string, ad_id string, goal_number string"


def test_pipeline(spark):
    # Made-up raw touches around the standard window's edges.
    rows = [
        (1, 1, 1705697999999, "ga", "pageview", "s", "m", "c", None, "", None, "2", None, None, None),
        (1, 2, 1705698000000, "ga", "pageview", "s", "m", "c", None, "", None, "2", None, None, "3"),
        (1, 3, 1709240399999, "dcm", "click", "s", "m", "c", "x", "t", "p", None, "cr", "ad", None),
        (1, 4, 1709240400000, "dcm", "click", "s", "m", "c", "x", "t", "p", None, "cr", "ad", None),
    ]
    df = spark.createDataFrame(rows, RAW)
    out = (
        df.transform(filter_window, "2024-01-20", "2024-02-01", "2024-03-01", ts="hit_ms")
        .transform(flag_missing, ["utm_content", "utm_term"])
        .transform(build_channel, "session")
        .transform(tag_conversions, ["3"])
        .orderBy("event_id")
        .collect()
    )
    assert [r.event_id for r in out] == [2, 3]
    assert out[0].channel == "s_>>_m_>>_c_>>_null_>>__>>_2" and out[0].is_conversion
    assert out[0].utm_content_missing and out[0].utm_term_missing and not out[1].utm_term_missing
    with pytest.raises(ValueError):
        df.transform(filter_window, "2024-02-01", "2024-01-20", "2024-03-01")


def test_order_touches(spark):
    df = spark.createDataFrame([(1, 5, 10), (1, 4, 10), (2, 1, 5)], "user_id bigint, event_id bigint, ts_ms bigint")
    df = df.withColumn("is_conversion", F.lit(False))
    got = sorted((r.user_id, r.event_id, r.seq_no) for r in order_touches(df).collect())
    assert got == [(1, 4, 1), (1, 5, 2), (2, 1, 1)]
