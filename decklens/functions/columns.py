"""Scalar column functions.

Every function returns a built-in Spark expression, so it stays inside
whole-stage code generation; none of them needs a Python UDF. Time handling
never depends on the session time zone: epoch seconds become UTC wall time by
adding seconds to the zone-less epoch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from decklens.schema import COLORS



def ntz_literal(value: _dt.datetime) -> Column:
    """A zone-less timestamp literal (built from text, so no time zone is applied)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _epoch_ntz() -> Column:
    """The Unix epoch as a zone-less timestamp literal."""
    return ntz_literal(_dt.datetime(1970, 1, 1))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def absolute_url(base: str, path: Column | str) -> Column:
    """Prefix a site-relative path with the site root."""
    return F.concat(F.lit(base), _col(path))


def parse_percent(text: Column | str) -> Column:
    """``'67%'`` -> 67; empty, null or unparsable text -> null."""
    digits = F.nullif(F.regexp_replace(_col(text), "%", ""), F.lit(""))
    return digits.try_cast("int")


def color_flags(colors: Column | str) -> dict[str, Column]:
    """One boolean per colour letter: whether the colour list holds it (a null list holds none)."""
    arr = _col(colors)
    return {f"colorHas{c}": F.coalesce(F.array_contains(arr, F.lit(c)), F.lit(False)) for c in COLORS}


def color_string(prefix: str = "colorHas") -> Column:
    """The colour letters whose flag is true, in W U B R G C order; '' when none."""
    return F.concat(*[F.when(F.col(f"{prefix}{c}"), F.lit(c)).otherwise(F.lit("")) for c in COLORS])


def epoch_to_utc(seconds: Column | str) -> Column:
    """Epoch seconds -> zone-less UTC wall time; null stays null."""
    return F.timestamp_add("SECOND", _col(seconds), _epoch_ntz())


def utc_wall_time(ts: Column | str) -> Column:
    """An instant (``timestamp``) as zone-less UTC wall time, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_time(ts))


def to_epoch_seconds(ts_ntz: Column | str) -> Column:
    """Zone-less UTC wall time -> whole epoch seconds."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), _col(ts_ntz))


def date_key(day: Column | str) -> Column:
    """A date or timestamp as the integer ``yyyyMMdd``."""
    d = F.to_date(_col(day))
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def smoothed_rate(wins: Column | str, matches: Column | str) -> Column:
    """Laplace-smoothed win rate ``(wins + 1) / (matches + 2)``."""
    return (_col(wins) + 1).cast("double") / (_col(matches) + 2).cast("double")


def net_wins(wins: Column | str = "wins", losses: Column | str = "losses") -> Column:
    """``max(wins - losses, 0)``: the net-wins deck weight."""
    return F.greatest(_col(wins) - _col(losses), F.lit(0))
