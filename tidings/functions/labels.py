"""Display labels used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE, NEUTRAL, NEGATIVE = "Positive", "Neutral", "Negative"
# Order in which the sentiment chart visits its bar series.
LABEL_ORDER = (POSITIVE, NEUTRAL, NEGATIVE)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentiment_label(score, threshold: float = 0.05) -> Column:
    """Positive above +threshold, Negative below -threshold, else Neutral.

    Both bounds are strict; NaN and null are Neutral (Spark orders NaN above
    every number, so it is tested first).
    """
    s = _col(score)
    return (F.when(s.isNull() | F.isnan(s), F.lit(NEUTRAL))
            .when(s > threshold, F.lit(POSITIVE))
            .when(s < -threshold, F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)))


def short_category(name, width: int = 8) -> Column:
    """Names longer than ``width`` characters become their first ``width`` plus '..'."""
    c = _col(name)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit(".."))).otherwise(c)


def short_label(label, width: int = 3) -> Column:
    """First three characters of a sentiment label: Pos, Neu, Neg."""
    return F.substring(_col(label), 1, width)
