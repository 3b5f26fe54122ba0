"""Whole jobs built from the operators: reports, diagnostics, analytics, ingest, models.

Each job has two layers: a function of DataFrames (the plan itself, usable on
any line tables) and a `run_*` function of (spark, base folder) that reads the
landing tables under that folder and returns the job's result DataFrame.
"""
