"""Column expressions that pin the operational databases' scalar semantics.

Text joined with the ``||`` operator is NULL when any part is NULL, while the
``CONCAT()`` function skips NULL parts; epoch seconds either round or floor;
a time of day plus hours wraps past midnight; business codes pad numbers
without ever cutting them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .draws import uniform


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def concat_strict(*parts: Column | str) -> Column:
    """The ``||`` operator: NULL when any part is NULL."""
    return F.concat(*[_c(p) for p in parts])


def concat_skip_nulls(*parts: Column | str) -> Column:
    """The ``CONCAT()`` function: NULL parts count as empty text."""
    return F.concat_ws("", *[_c(p) for p in parts])


def padded_code(prefix: str, number: Column | str, width: int) -> Column:
    """Prefix plus the number zero-padded to at least ``width`` digits; longer numbers are kept whole."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", _c(number).cast("long")))


def name_code(name: Column | str, number: Column | str, letters: int = 3) -> Column:
    """The first ``letters`` characters of a name followed by a number."""
    return F.concat(F.substring(_c(name), 1, letters), _c(number).cast("string"))


def epoch_seconds(ts: Column | str, rounding: str = "round") -> Column:
    """Seconds since 1970 of a zone-less timestamp: rounded (an extract cast to bigint) or floored (a date difference)."""
    us = F.unix_micros(_c(ts).cast("timestamp"))
    secs = us / F.lit(1_000_000)
    return (F.round(secs) if rounding == "round" else F.floor(secs)).cast("long")


def time_plus_hours(start: str, hours: Column | str) -> Column:
    """``start`` ('HH:mm:ss') plus ``hours`` on a 24-hour clock, as 'HH:mm:ss'."""
    h, m, s = (int(x) for x in start.split(":"))
    secs = F.pmod(F.lit(h * 3600 + m * 60 + s) + (_c(hours) * 3600).cast("long"), F.lit(86400))
    return F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"), (secs % 3600 / 60).cast("int"),
                           (secs % 60).cast("int"))


def date_plus(day: Column | str, days: int = 0, months: int = 0) -> Column:
    d = _c(day).cast("date")
    if months:
        d = F.add_months(d, months)
    return F.date_add(d, days) if days else d


def flag(seed: int, tag: str, p: float, *keys) -> Column:
    """True with probability ``p``, from a keyed draw."""
    return uniform(seed, tag, *keys) < F.lit(p)
