"""Request time of a log line.

Tokens 3 and 4 hold '[dd/Mon/yyyy:HH:MM:SS' and '+hhmm]': server-local time
with its UTC offset.  Lines whose tokens do not parse give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logatlas.functions.parsing import log_tokens

# Pattern of tokens 3 and 4 joined by a space; brackets are quoted literals.
REQUEST_TIME_PATTERN = "'['dd/MMM/yyyy:HH:mm:ss Z']'"


def request_time(value: Column | str = "value") -> Column:
    """The request instant as a timestamp, or NULL if tokens 3 and 4 do not parse."""
    tokens = log_tokens(value)
    text = F.concat_ws(" ", F.get(tokens, 3), F.get(tokens, 4))
    return F.try_to_timestamp(text, F.lit(REQUEST_TIME_PATTERN))


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.pmod(F.unix_seconds(c), F.lit(86400)) / 3600).cast("int")
