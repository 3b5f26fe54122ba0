"""Column expressions shared by every job: line parsing, times, URL parts."""

from logatlas.functions.parsing import (
    CONTROL_AND_SPACE,
    clean,
    is_short_line,
    log_host,
    log_target,
    log_tokens,
    lookup_country,
    lookup_host,
    malformed_reason,
)
from logatlas.functions.timeparse import request_time, utc_day, utc_hour
from logatlas.functions.urls import file_day, server_of, url_section

__all__ = [
    "CONTROL_AND_SPACE",
    "clean",
    "file_day",
    "is_short_line",
    "log_host",
    "log_target",
    "log_tokens",
    "lookup_country",
    "lookup_host",
    "malformed_reason",
    "request_time",
    "server_of",
    "url_section",
    "utc_day",
    "utc_hour",
]
