"""logatlas: web access-log analytics on Spark.

Raw server log lines and a hostname -> country lookup go in; request totals
per country, per country and URL, and the inverted index URL -> countries come
out, together with the ingest, quality, sketch, streaming and model jobs that a
team running those reports needs.  Every step is a function from DataFrames to
DataFrames built from Spark built-ins, so Catalyst plans and optimises each
report as one query.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
