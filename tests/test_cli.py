"""The command line rejects bad arguments before starting Spark."""

from __future__ import annotations

import os

from logatlas.cli import main


def test_wrong_argument_count(capsys):
    assert main(["requests_by_country"]) == 2
    assert "REPORT" in capsys.readouterr().err


def test_unknown_report_touches_nothing(tmp_folder, capsys):
    out = os.path.join(tmp_folder, "out")
    assert main(["no_such_report", "log", "lookup", out]) == 2
    assert "unknown report" in capsys.readouterr().err
    assert not os.path.exists(out)


def test_job_commands_check_their_arguments(capsys):
    assert main(["incremental", "tables"]) == 2
    assert main(["ingest-log"]) == 2
    assert main([]) == 2
