"""Shared work folders come from the session's checkpoint folder."""

from __future__ import annotations

from touchcredit.session import checkpoint_root, conf_int, fresh_dir


def test_fresh_dirs_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_conf_int_reads_session_settings(spark):
    assert conf_int(spark, "noSuchSetting", 7) == 7
    spark.conf.set("spark.touchcredit.blockRows", "3")
    try:
        assert conf_int(spark, "blockRows", 7) == 3
    finally:
        spark.conf.unset("spark.touchcredit.blockRows")
