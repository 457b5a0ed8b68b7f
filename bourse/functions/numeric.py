"""Missing values and safe arithmetic.

Landed data marks missing numbers with NULL or NaN. Spark orders NaN above
every number, so a NaN left in place would pass ``x > y`` tests; these helpers
turn both into one notion of "missing".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when the value is NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def missing_to_null(c) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def missing_to_zero(c) -> Column:
    """NULL and NaN become 0.0 (the model's neutral input)."""
    c = _col(c)
    return F.when(is_missing(c), F.lit(0.0)).otherwise(c)


def safe_return(price, previous) -> Column:
    """``price / previous - 1``; NULL when either is missing or previous is 0.

    ``try_divide`` keeps a zero previous price from raising under ANSI mode and
    from producing an infinite return.
    """
    price, previous = _col(price), _col(previous)
    return F.when(previous != 0, F.try_divide(price, previous) - F.lit(1.0))
