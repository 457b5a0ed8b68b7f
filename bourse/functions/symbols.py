"""Vendor ticker <-> exchange symbol."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange suffix the vendor appends to a listed symbol.
EXCHANGE_SUFFIX = ".NS"


def to_symbol(ticker) -> Column:
    """Trim surrounding white space, upper-case and strip one trailing ``.NS``.

    Only a trailing suffix is removed, so a symbol that merely contains ``.NS``
    keeps it.
    """
    c = F.col(ticker) if isinstance(ticker, str) else ticker
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.regexp_replace(F.upper(trimmed), r"\.NS$", "")


def to_ticker(symbol) -> Column:
    """The vendor ticker of an upper-cased symbol."""
    c = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.concat(F.upper(c), F.lit(EXCHANGE_SUFFIX))


def column_to_symbol(name: str) -> str:
    """Symbol of a wide-download column such as ``bababa_ns`` (``BABABA``)."""
    base = name[:-3] if name.lower().endswith("_ns") else name
    return base.upper()
