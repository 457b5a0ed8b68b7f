"""Column -> Column helpers shared by batch and streaming jobs."""

from .numeric import is_missing, safe_return, missing_to_null, missing_to_zero
from .symbols import to_symbol, to_ticker, column_to_symbol
from .time import local_time_of_day, in_session, local_date, parse_feed_time

__all__ = [
    "is_missing", "safe_return", "missing_to_null", "missing_to_zero",
    "to_symbol", "to_ticker", "column_to_symbol",
    "local_time_of_day", "in_session", "local_date", "parse_feed_time",
    
]
