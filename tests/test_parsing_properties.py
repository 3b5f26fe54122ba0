"""Line parsing against a plain-Python statement of the rules, on random lines."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logatlas.functions import log_host, log_target, lookup_country, lookup_host, malformed_reason

TRIM = "".join(chr(c) for c in range(0x21))


def py_clean(text):
    if text is None:
        return None
    stripped = text.strip(TRIM)
    return stripped or None


def py_log(value):
    tokens = value.split(" ")
    host = tokens[0]
    target = py_clean(tokens[6]) if len(tokens) >= 7 else None
    if host == "":
        reason = "empty_host"
    elif len(tokens) < 7:
        reason = "short_line"
    else:
        reason = None
    return host, target, reason


def py_lookup(value):
    fields = value.split(",")
    return fields[0], py_clean(fields[1]) if len(fields) > 1 else None


# Made-up line material: spaces, tabs, control characters, commas, quotes, non-ASCII.
ALPHABET = st.sampled_from(list(" \t\r\x00\x0b,\"/?=aZ9-.:[]é語😀"))
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=LINES)
def test_log_and_lookup_parsing_match_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = df.select(
        "value",
        log_host("value").alias("h"),
        log_target("value").alias("t"),
        malformed_reason("value").alias("r"),
        lookup_host("value").alias("lh"),
        lookup_country("value").alias("lc"),
    ).collect()
    for row in got:
        assert (row["h"], row["t"], row["r"]) == py_log(row["value"])
        assert (row["lh"], row["lc"]) == py_lookup(row["value"])
