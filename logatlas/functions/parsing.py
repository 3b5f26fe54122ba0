"""Parsing of raw access-log and lookup lines into columns.

The log is split on single spaces: token 0 is the client host and token 6 the
request target, as in the Common and Combined Log Formats.  A doubled space
shifts the tokens and is deliberately not repaired.  The lookup is split on
commas with no quoting rules: field 0 is the hostname and field 1 the country.

All expressions are JVM built-ins so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point from U+0000 to U+0020: the characters a field is trimmed of.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Splitting with a limit of 8 keeps tokens 0-6 apart and leaves the rest of a
# long line (agent strings, 3,000-character query strings) in one last cell.
_LOG_SPLIT_LIMIT = 8
_TARGET_TOKEN = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Trim U+0000-U+0020 from both ends; an empty result becomes NULL."""
    return F.nullif(F.btrim(_col(c), F.lit(CONTROL_AND_SPACE)), F.lit(""))


def log_tokens(value: Column | str = "value") -> Column:
    """The first seven single-space tokens of a log line, plus the remainder."""
    return F.split(_col(value), " ", _LOG_SPLIT_LIMIT)


def log_host(value: Column | str = "value") -> Column:
    """Token 0, unchanged: the text before the first space (all of it if none)."""
    return F.substring_index(_col(value), " ", 1)


def log_target(value: Column | str = "value") -> Column:
    """Token 6, cleaned; NULL when the line has fewer than seven tokens."""
    return clean(F.get(log_tokens(value), _TARGET_TOKEN))


def is_short_line(value: Column | str = "value") -> Column:
    """True when the line has fewer than seven tokens, so it carries no target."""
    return F.size(log_tokens(value)) < _TARGET_TOKEN + 1


def malformed_reason(value: Column | str = "value") -> Column:
    """'empty_host', 'short_line' or NULL for a well-formed log line."""
    v = _col(value)
    return (
        F.when(F.coalesce(log_host(v), F.lit("")) == "", F.lit("empty_host"))
        .when(is_short_line(v), F.lit("short_line"))
    )


def lookup_host(value: Column | str = "value") -> Column:
    """Lookup field 0, unchanged: the text before the first comma."""
    return F.substring_index(_col(value), ",", 1)


def lookup_country(value: Column | str = "value") -> Column:
    """Lookup field 1, cleaned; quotes are literal and later fields ignored."""
    return clean(F.get(F.split(_col(value), ",", 3), 1))


# Ten tokens apart; what follows the response size stays in one last cell.
_RESPONSE_SPLIT_LIMIT = 11


def _response_token(value: Column | str, place: int) -> Column:
    return clean(F.get(F.split(_col(value), " ", _RESPONSE_SPLIT_LIMIT), place))


def log_status(value: Column | str = "value") -> Column:
    """Token 8 as a number if it is three ASCII digits, else NULL."""
    token = _response_token(value, 8)
    return F.when(token.rlike(r"^[0-9]{3}\z"), token.try_cast("int"))


def log_size(value: Column | str = "value") -> Column:
    """Response bytes: token 9 if it is 1 to 15 ASCII digits, else NULL."""
    token = _response_token(value, 9)
    return F.when(token.rlike(r"^[0-9]{1,15}\z"), token.try_cast("bigint"))


def _quoted_field(value: Column | str, group: int) -> Column:
    """A field of '"referrer" "agent"' at the end of a line in combined format.
    The first '" "' divides them; an empty field and '-' are NULL."""
    field = F.regexp_extract(_response_token(value, 10), r'(?s)^"(.*?)" "(.*)"\z', group)
    return F.when(~field.isin("", "-"), field)


def log_referrer(value: Column | str = "value") -> Column:
    """The page that linked to the request, or NULL."""
    return _quoted_field(value, 1)


def log_agent(value: Column | str = "value") -> Column:
    """The client's description of itself, or NULL."""
    return _quoted_field(value, 2)
