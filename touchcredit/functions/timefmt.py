"""Time handling: epoch milliseconds to report date buckets, local dates to epoch bounds.

All times in the data model are epoch milliseconds (UTC instants). Report dates
are those instants shown in a reporting time zone. Formatting here is done with
integer arithmetic on the epoch value, so results never depend on the session
time zone of whoever runs the job, and every expression stays JVM-side.

A time zone is either a fixed offset (``"UTC"``, ``"Z"``, ``"+03:00"``,
``"-0530"``) or a region name such as ``"Europe/Moscow"``; region names go
through Spark's ``convert_timezone`` so daylight-saving history is honoured.
"""

from __future__ import annotations

import datetime as _dt
import re
import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchcredit.functions.vocabulary import GRAIN_ALIASES, GRAIN_PATTERNS

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000

_OFFSET_RE = re.compile(r"^([+-])(\d{2}):?(\d{2})$")
_ISO_DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
# Same rule as a Spark regex: exactly yyyy-MM-dd, nothing around it.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def fixed_offset_ms(tz: str) -> int | None:
    """Offset of a fixed-offset zone in milliseconds, or None for a region name."""
    if tz in ("UTC", "Z", "GMT", "+00:00"):
        return 0
    m = _OFFSET_RE.match(tz)
    if not m:
        return None
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * MS_PER_HOUR + int(m.group(3)) * MS_PER_MINUTE)


def _check_zone(tz: str) -> None:
    if fixed_offset_ms(tz) is None:
        try:
            zoneinfo.ZoneInfo(tz)
        except (zoneinfo.ZoneInfoNotFoundError, ValueError) as exc:
            raise ValueError(f"unknown time zone {tz!r}") from exc


def _epoch_ntz() -> Column:
    return F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz")


def local_wall_ms(ms: Column, tz: str = "UTC") -> Column:
    """Epoch ms shifted to the wall clock of ``tz``, still as a bigint of ms."""
    _check_zone(tz)
    off = fixed_offset_ms(tz)
    if off is not None:
        return F.try_add(ms, F.lit(off)) if off else ms
    utc_wall = F.timestamp_add("MILLISECOND", ms, _epoch_ntz())
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), local)


def normalize_grain(grain: str) -> str:
    """Lower-case a grain name and resolve its alias; unknown names are errors."""
    if grain is None:
        raise ValueError("grain is required")
    g = grain.lower()
    g = GRAIN_ALIASES.get(g, g)
    if g not in GRAIN_PATTERNS:
        raise ValueError(f"unknown grain {grain!r}; choose from {sorted(GRAIN_PATTERNS)}")
    return g


def _parts(wall: Column) -> dict[str, Column]:
    """Zero-padded calendar and clock fields of a wall-clock ms value. A time
    too far from 1970 for a calendar date (beyond about +-5.8 million years)
    gives null fields instead of failing the job."""
    day_no = F.floor(wall / F.lit(MS_PER_DAY)).try_cast("int")
    date = F.date_from_unix_date(day_no)
    year = F.year(date).cast("string")
    r = F.pmod(wall, F.lit(MS_PER_DAY))

    def pad(c: Column, n: int) -> Column:
        return F.lpad(c.cast("string"), n, "0")

    return {
        # Years after 9999 keep all their digits.
        "yyyy": F.lpad(year, F.greatest(F.length(year), F.lit(4)), "0"),
        "MM": pad(F.month(date), 2),
        "dd": pad(F.dayofmonth(date), 2),
        "HH": pad(F.floor(r / F.lit(MS_PER_HOUR)), 2),
        "mm": pad(F.pmod(F.floor(r / F.lit(MS_PER_MINUTE)), F.lit(60)), 2),
        "ss": pad(F.pmod(F.floor(r / F.lit(1000)), F.lit(60)), 2),
        "SSS": pad(F.pmod(r, F.lit(1000)), 3),
    }


def _assemble(p: dict[str, Column], grain: str) -> Column:
    pieces = [p["yyyy"]]
    if grain == "year":
        return pieces[0]
    pieces += [F.lit("-"), p["MM"]]
    if grain != "month":
        pieces += [F.lit("-"), p["dd"]]
    if grain in ("hour", "minute", "second", "millisecond"):
        pieces += [F.lit(":"), p["HH"]]
    if grain in ("minute", "second", "millisecond"):
        pieces += [F.lit("-"), p["mm"]]
    if grain in ("second", "millisecond"):
        pieces += [F.lit("-"), p["ss"]]
    if grain == "millisecond":
        pieces += [F.lit("="), p["SSS"]]
    return F.concat(*pieces)


def format_bucket(ms: Column, grain: str, tz: str = "UTC") -> Column:
    """Format epoch ms as the report date of ``grain`` in zone ``tz``.

    Patterns: year ``yyyy``, month ``yyyy-MM``, day ``yyyy-MM-dd``, hour
    ``yyyy-MM-dd:HH``, minute ``yyyy-MM-dd:HH-mm``, second
    ``yyyy-MM-dd:HH-mm-ss``, millisecond ``yyyy-MM-dd:HH-mm-ss=SSS``.
    """
    return _assemble(_parts(local_wall_ms(ms, tz)), normalize_grain(grain))


def bucket_key(ms: Column, grain: str, tz: str = "UTC") -> Column:
    """Start of the ``grain`` bucket holding ``ms``, as wall-clock ms of ``tz``.

    Grouping by this bigint and formatting it with :func:`format_key` after the
    aggregation gives the same groups as grouping by the formatted string, with
    the string work done once per group instead of once per row.
    """
    g = normalize_grain(grain)
    wall = local_wall_ms(ms, tz)
    unit = {"day": MS_PER_DAY, "hour": MS_PER_HOUR, "minute": MS_PER_MINUTE, "second": 1000, "millisecond": 1}
    if g in unit:
        return wall if unit[g] == 1 else F.floor(wall / F.lit(unit[g])) * F.lit(unit[g])
    day = F.date_from_unix_date(F.floor(wall / F.lit(MS_PER_DAY)).try_cast("int"))
    first = F.trunc(day, "year" if g == "year" else "month")
    return F.unix_date(first).cast("long") * F.lit(MS_PER_DAY)


def format_key(key: Column, grain: str) -> Column:
    """Format a wall-clock ms value (such as a :func:`bucket_key`) at ``grain``."""
    return _assemble(_parts(key), normalize_grain(grain))


def bucket_key_by(ms: Column, grain: Column, tz: str = "UTC") -> Column:
    """:func:`bucket_key` with the grain taken per row from a column holding a
    normalized grain name."""
    out = None
    for g in GRAIN_PATTERNS:
        k = bucket_key(ms, g, tz)
        out = F.when(grain == F.lit(g), k) if out is None else out.when(grain == F.lit(g), k)
    return out


def format_key_by(key: Column, grain: Column) -> Column:
    """:func:`format_key` with the grain taken per row from a column."""
    return format_bucket_by(key, grain, "UTC")


def format_all_buckets(ms: Column, tz: str = "UTC") -> dict[str, Column]:
    """All seven grains of one time, sharing the field arithmetic."""
    p = _parts(local_wall_ms(ms, tz))
    return {g: _assemble(p, g) for g in GRAIN_PATTERNS}


def format_bucket_by(ms: Column, grain: Column, tz: str = "UTC") -> Column:
    """Like :func:`format_bucket`, with the grain taken per row from a column
    holding a normalized grain name (null grain gives null)."""
    p = _parts(local_wall_ms(ms, tz))
    out = None
    for g in GRAIN_PATTERNS:
        branch = _assemble(p, g)
        out = F.when(grain == F.lit(g), branch) if out is None else out.when(grain == F.lit(g), branch)
    return out


def grain_column(grain: Column) -> Column:
    """Normalized grain name of a column of user-typed grains; null if unknown."""
    g = F.lower(grain)
    for alias, target in GRAIN_ALIASES.items():
        g = F.when(g == F.lit(alias), F.lit(target)).otherwise(g)
    return F.when(g.isin(*GRAIN_PATTERNS), g)


def local_date_ms(text: str, tz: str = "+03:00") -> int:
    """Epoch ms of local midnight of an ISO date ``yyyy-MM-dd`` in zone ``tz``."""
    if not isinstance(text, str) or not _ISO_DATE_RE.match(text):
        raise ValueError(f"{text!r} is not written as yyyy-MM-dd")
    try:
        day = _dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"{text!r} is not a day of the calendar") from exc
    _check_zone(tz)
    off = fixed_offset_ms(tz)
    if off is not None:
        return (day - _dt.date(1970, 1, 1)).days * MS_PER_DAY - off
    local = _dt.datetime(day.year, day.month, day.day, tzinfo=zoneinfo.ZoneInfo(tz))
    return int(local.timestamp() * 1000)


def window_bounds(hold: str, start: str, finish: str, tz: str = "+03:00") -> tuple[int, int, int]:
    """Reporting window as epoch ms: lookback floor, period start, period end.

    Requires ``hold <= start < finish``. The window covers ``[hold, finish)``;
    ``start`` separates lookback touches from touches of the period.
    """
    h, s, f = (local_date_ms(d, tz) for d in (hold, start, finish))
    if not (h <= s < f):
        raise ValueError(f"dates out of order: need hold <= start < finish, got {hold}, {start}, {finish}")
    return h, s, f


def local_date_ms_column(text: Column, tz: str = "+03:00") -> Column:
    """Column version of :func:`local_date_ms`: null for anything that is not
    exactly ``yyyy-MM-dd`` naming a real calendar day."""
    day = F.when(text.rlike(ISO_DATE_PATTERN), F.call_function("try_to_date", text, F.lit("yyyy-MM-dd")))
    off = fixed_offset_ms(tz)
    if off is not None:
        return F.unix_date(day).cast("long") * F.lit(MS_PER_DAY) - F.lit(off)
    _check_zone(tz)
    wall = day.cast("timestamp_ntz")
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), F.convert_timezone(F.lit(tz), F.lit("UTC"), wall))


def ntz_to_epoch_ms(ts: Column) -> Column:
    """Epoch ms of a ``timestamp_ntz`` read as UTC wall time (session zone free)."""
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), ts)
