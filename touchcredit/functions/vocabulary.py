"""Fixed words, separators and option values of the attribution data model.

These values are part of the data contract with upstream systems (path files,
channel keys, run options) and must not change.
"""

from __future__ import annotations

# Separator between the touches of a path string and of a timeline string.
PATH_SEP = "=>"

# Separator between the parts of a channel key.
KEY_SEP = "_>>_"

# Text used for a null part of a channel key.
NULL_TEXT = "null"

# Channel name and time of a path that had no touch before its conversion.
SINGLE_GOAL = "singleGoal"
SINGLE_GOAL_TIME = 0

# Source systems: ad servers and site analytics.
AD_SOURCES = ("dcm", "adriver")
SITE_SOURCES = ("ga", "bq")
KNOWN_SOURCES = AD_SOURCES + SITE_SOURCES

# Channel depths; "utm" is the plain UTM key every other depth falls back to.
DEPTHS = ("profile", "ad", "creative", "session", "utm")

# UTM tags in key order.
UTM_COLUMNS = ("utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term")

# Report grains and their date patterns. The millisecond grain is also
# accepted under its historical misspelling "milisecond".
GRAIN_PATTERNS = {
    "year": "yyyy",
    "month": "yyyy-MM",
    "day": "yyyy-MM-dd",
    "hour": "yyyy-MM-dd:HH",
    "minute": "yyyy-MM-dd:HH-mm",
    "second": "yyyy-MM-dd:HH-mm-ss",
    "millisecond": "yyyy-MM-dd:HH-mm-ss=SSS",
}
GRAIN_ALIASES = {"milisecond": "millisecond"}

# Names of the three credit reports, which are also their output folder names.
REPORT_TOUCH_DATE = "date_touch"
REPORT_CONV_DATE = "date_conv"
REPORT_GENERAL = "general"
REPORTS = (REPORT_TOUCH_DATE, REPORT_CONV_DATE, REPORT_GENERAL)

# Local time zone of reporting dates in the standard setup.
DEFAULT_LOCAL_OFFSET = "+03:00"
