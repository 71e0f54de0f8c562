"""Column expressions over raw touches: channel keys, missing values, goals.

A channel key joins touch attributes with ``_>>_``; which attributes depends on
the source family and the channel depth:

============  ==========  =====================================================
source        depth       parts
============  ==========  =====================================================
dcm, adriver  profile     interaction_type, UTM, profile_id
dcm, adriver  ad          interaction_type, UTM, profile_id, ad_id
dcm, adriver  creative    interaction_type, UTM, profile_id, ad_id, creative_id
dcm, adriver  other       UTM
ga, bq        session     UTM, ga_sessioncount
ga, bq        other       UTM
============  ==========  =====================================================

UTM is utm_source, utm_medium, utm_campaign, utm_content, utm_term. Values are
used exactly as stored (no trimming, no case folding) and a null part is written
as the text ``null``. Any other source cannot be keyed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchcredit.functions.vocabulary import (
    AD_SOURCES,
    KEY_SEP,
    KNOWN_SOURCES,
    NULL_TEXT,
    SITE_SOURCES,
    UTM_COLUMNS,
)


def is_missing(c: Column) -> Column:
    """True for null, the empty string and the exact lowercase text ``null``."""
    return c.isNull() | c.isin("", NULL_TEXT)


def is_known_source(src: Column) -> Column:
    """Exact match against the four known source systems; null is unknown."""
    return F.coalesce(src.isin(*KNOWN_SOURCES), F.lit(False))


def _optional(cond: Column, name: str) -> Column:
    """A one-part list when ``cond`` holds, else an empty list."""
    return F.when(cond, F.array(F.col(name))).otherwise(F.array().cast("array<string>"))


def _key(depth: Column, src: Column) -> Column:
    """One expression for every source family and depth: the parts that apply
    are concatenated and joined, so a per-row depth costs no more than a
    fixed one, and a fixed depth constant-folds to its own part list."""
    ad = src.isin(*AD_SOURCES)
    site = src.isin(*SITE_SOURCES)
    placement = ad & depth.isin("profile", "ad", "creative")
    parts = F.concat(
        _optional(placement, "interaction_type"),
        F.array(*[F.col(c) for c in UTM_COLUMNS]),
        _optional(placement, "profile_id"),
        _optional(ad & depth.isin("ad", "creative"), "ad_id"),
        _optional(ad & (depth == F.lit("creative")), "creative_id"),
        _optional(site & (depth == F.lit("session")), "ga_sessioncount"),
    )
    return F.when(ad | site, F.array_join(parts, KEY_SEP, NULL_TEXT)).otherwise(
        F.raise_error(F.concat(F.lit("no channel key for source "), F.coalesce(src, F.lit(NULL_TEXT))))
    )


def channel_key(depth: str, src: Column | None = None) -> Column:
    """Channel key of a raw touch at a fixed depth; an unknown source raises."""
    return _key(F.lit(depth), F.col("src") if src is None else src)


def channel_key_by(depth: Column, src: Column | None = None) -> Column:
    """Channel key with the depth taken per row from a column of depth names
    (any name other than profile, ad, creative and session gives UTM)."""
    return _key(depth, F.col("src") if src is None else src)


def is_goal(goal: Column, targets: list[str] | tuple[str, ...]) -> Column:
    """Conversion flag: the goal number equals one target exactly as text.
    Never null."""
    return F.coalesce(goal.isin(*targets), F.lit(False))


def is_goal_in(goal: Column, targets: Column) -> Column:
    """Conversion flag against a per-row array of target goal numbers."""
    return F.coalesce(F.array_contains(targets, goal), F.lit(False))
