"""Sources and sinks: landing tables, raw text lines, tab-separated reports."""

from logatlas.sources.storage import freeze, new_attempt, read_committed, shared_dir, work_dir, write_committed
from logatlas.sources.tables import read_access_lines, read_host_lines, read_log_files, read_table
from logatlas.sources.text import (
    parse_listings,
    parse_requests,
    read_lines,
    read_report_tsv,
    scan_access_log,
    scan_host_country,
    write_report_tsv,
)

__all__ = [
    "freeze",
    "new_attempt",
    "parse_listings",
    "parse_requests",
    "read_access_lines",
    "read_host_lines",
    "read_lines",
    "read_committed",
    "read_log_files",
    "read_report_tsv",
    "read_table",
    "scan_access_log",
    "scan_host_country",
    "shared_dir",
    "work_dir",
    "write_committed",
    "write_report_tsv",
]
