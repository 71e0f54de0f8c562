"""Channel keys by source and depth, missing-value flags and goal tagging."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchcredit.functions.channels import channel_key, is_goal, is_missing

COLS = "src string, interaction_type string, utm_source string, utm_medium string, utm_campaign string, utm_content string, utm_term string, profile_id string, ga_sessioncount string, creative_id string, ad_id string"


def _row(src):
    # A made-up touch with one null UTM part.
    return (src, "click", "s", "m", "c", None, "t", "p", "3", "cr", "ad")


@pytest.mark.parametrize(
    "src,depth,want",
    [
        ("adriver", "profile", "click_>>_s_>>_m_>>_c_>>_null_>>_t_>>_p"),
        ("dcm", "ad", "click_>>_s_>>_m_>>_c_>>_null_>>_t_>>_p_>>_ad"),
        ("dcm", "creative", "click_>>_s_>>_m_>>_c_>>_null_>>_t_>>_p_>>_ad_>>_cr"),
        ("dcm", "session", "s_>>_m_>>_c_>>_null_>>_t"),
        ("ga", "session", "s_>>_m_>>_c_>>_null_>>_t_>>_3"),
        ("bq", "creative", "s_>>_m_>>_c_>>_null_>>_t"),
        ("ga", "utm", "s_>>_m_>>_c_>>_null_>>_t"),
    ],
)
def test_channel_key(spark, src, depth, want):
    df = spark.createDataFrame([_row(src)], COLS)
    assert df.select(channel_key(depth).alias("k")).first().k == want


@pytest.mark.parametrize("src", ["GA", " ga", None, "yandexx"])
def test_unknown_source_is_an_error(spark, src):
    df = spark.createDataFrame([_row(src)], COLS)
    with pytest.raises(Exception, match="no channel key for source"):
        df.select(channel_key("session")).collect()


def test_missing_flags(spark):
    df = spark.createDataFrame([(None,), ("",), ("null",), ("NULL",), (" ",), ("0",)], "v string")
    assert [r.m for r in df.select(is_missing(F.col("v")).alias("m")).collect()] == [True, True, True, False, False, False]


def test_goal_tagging(spark):
    df = spark.createDataFrame([("3",), ("12",), (" 3",), ("03",), (None,)], "g string")
    assert [r.c for r in df.select(is_goal(F.col("g"), ["3", "12"]).alias("c")).collect()] == [True, True, False, False, False]
