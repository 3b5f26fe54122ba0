"""Command line for scheduled runs.

    python -m logatlas.cli REPORT LOG_PATH LOOKUP_PATH OUTPUT
    python -m logatlas.cli ingest-log TABLES OUTPUT
    python -m logatlas.cli ingest-lookup TABLES OUTPUT
    python -m logatlas.cli incremental TABLES STATE

REPORT is requests_by_country, url_counts_by_country or countries_by_url
(any case).  LOG_PATH and LOOKUP_PATH are files or folders of text lines.
Each report run writes the tab-separated report to a new OUTPUT/run=<id>
folder; the newest run is the current report and earlier runs are kept.

TABLES is a folder holding the landing tables (access_lines, host_lines as
Parquet).  ingest-log and ingest-lookup write the typed table and its
quarantine to the new folder OUTPUT.  incremental consumes the log lines that
arrived since its last committed run and updates the totals under STATE.
"""

from __future__ import annotations

import sys

from logatlas.plans.ingest import incremental_run, ingest_access_log, ingest_host_lookup
from logatlas.plans.jobs import report_builder, run_folder, run_report_files
from logatlas.session import build_session
from logatlas.sources.storage import new_attempt
from logatlas.sources.tables import read_access_lines, read_host_lines

COMMANDS = {"ingest-log": 2, "ingest-lookup": 2, "incremental": 2}


def _usage() -> int:
    print(__doc__, file=sys.stderr)
    return 2


def main(argv: list[str]) -> int:
    if not argv:
        return _usage()
    command = argv[0].strip().lower()
    if command in COMMANDS:
        if len(argv) != COMMANDS[command] + 1:
            return _usage()
        tables, target = argv[1:]
        spark = build_session(f"logatlas-{command}")
        try:
            if command == "ingest-log":
                ingest_access_log(read_access_lines(spark, tables), target)
            elif command == "ingest-lookup":
                ingest_host_lookup(read_host_lines(spark, tables), target)
            else:
                incremental_run(spark, read_access_lines(spark, tables), read_host_lines(spark, tables), target)
            print(target)
        finally:
            spark.stop()
        return 0
    if len(argv) != 4:
        return _usage()
    name, log_path, lookup_path, output = argv
    try:
        report_builder(name)
    except ValueError as err:
        print(err, file=sys.stderr)
        return 2
    spark = build_session(f"logatlas-{name}")
    try:
        run_id = new_attempt()
        run_report_files(spark, name, log_path, lookup_path, output, run_id)
        print(run_folder(output, run_id))
    finally:
        spark.stop()
    return 0


def run() -> None:
    """Console entry point."""
    sys.exit(main(sys.argv[1:]))


if __name__ == "__main__":
    run()
