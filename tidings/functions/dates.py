"""Calendar expressions.

Publish dates are parsed strictly: only a ten-character ``yyyy-MM-dd`` string
naming a real day is a date. Anything else (blanks, a time of day, a bare year,
slashes, unpadded parts, impossible days) is null rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_day(value) -> Column:
    """The day named by an exact ``yyyy-MM-dd`` string, else null.

    The length test guards against Java's ``$`` also matching before a final
    line break; ``try_to_date`` turns impossible days into null instead of
    raising under ANSI mode.
    """
    v = _col(value)
    return (F.when((F.length(v) == 10) & v.rlike(ISO_DAY_PATTERN),
                   F.try_to_date(v, "yyyy-MM-dd"))
            .otherwise(F.lit(None).cast("date")))


def month_end(day) -> Column:
    """Last day of the day's calendar month."""
    return F.last_day(_col(day))


def year_end(day) -> Column:
    """31 December of the day's year."""
    return F.make_date(F.year(_col(day)), F.lit(12), F.lit(31))


def day_label(day) -> Column:
    """The day printed as ``yyyy-MM-dd``."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def day_start(day) -> Column:
    """00:00 UTC of the day, as a timestamp, in any session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("bigint") * 86_400)
