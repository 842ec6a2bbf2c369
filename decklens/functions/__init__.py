"""Column expressions shared by the operators; each is a ``Column -> Column`` built-in."""

from decklens.functions.columns import (
    absolute_url,
    color_flags,
    color_string,
    date_key,
    epoch_to_utc,
    net_wins,
    ntz_literal,
    parse_percent,
    ratio,
    smoothed_rate,
    to_epoch_seconds,
    utc_date,
    utc_wall_time,
)

__all__ = [
    "absolute_url",
    "color_flags",
    "color_string",
    "date_key",
    "epoch_to_utc",
    "net_wins",
    "ntz_literal",
    "parse_percent",
    "ratio",
    "smoothed_rate",
    "to_epoch_seconds",
    "utc_date",
    "utc_wall_time",
]
