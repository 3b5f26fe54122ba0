"""Score document quality from the text and from the site it comes from.

Evidence: a logistic regression over shares measured on the whole text (symbols,
capitals, repeated words) is trained on the labelled documents; what it says
beyond the share of good labels is the document's evidence, in log odds.

Prior: the expected quality of a site is averaged over all of its documents,
labelled or not, in two levels, hosts and paths within hosts.  Empirical Bayes
shrinks each host towards the overall share and each path towards its host, and
reads how strongly from the data: the less sites differ beyond chance, the more
they are shrunk, and a site with few documents keeps little of its own average.

A document's quality is its evidence added to the log odds of its path.

Defined results: null and empty texts are scored like a text without words;
null hosts and paths form sites of their own.  Labels that are null, repeated
or of unknown documents are ignored (a repeated label counts once).  If the
labels lack good or bad documents there is no evidence, and every document gets
the same quality.  Every row gives one row, repeated and null ids included.
"""

from __future__ import annotations

import math
from operator import eq

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.sources.storage import freeze
from logatlas.sources.tables import read_table

_SYMBOLS = bytes(c for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) not in ".,'-")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = bytes(range(ord("0"), ord("9") + 1))
MEASURES = ("symbols", "capitals", "digits", "repeats", "variety", "word_length", "length")


def measure(text: str | None) -> list[float]:
    """The values of `MEASURES` for one text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n, size = len(words), len(raw) or 1
    share = lambda kind: (len(raw) - len(raw.translate(None, kind))) / size
    return [
        share(_SYMBOLS),
        share(_CAPITALS),
        share(_DIGITS),
        sum(map(eq, words, words[1:])) / n if n else 0.0,  # words that repeat the one before
        math.log1p(len(set(words))) / math.log1p(n) if n else 1.0,
        min(size / (n or 1), 50.0) / 50.0,
        math.log1p(n) / 10.0,
    ]


def _log_odds(share: Column | float):
    if isinstance(share, Column):
        bounded = F.least(F.greatest(share, F.lit(1e-6)), F.lit(1 - 1e-6))
        return F.log(bounded / (1 - bounded))
    bounded = min(max(share, 1e-6), 1 - 1e-6)
    return math.log(bounded / (1 - bounded))


def _share(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _evidence(measured: DataFrame, labels: DataFrame) -> tuple[Column, float]:
    """The evidence as an expression over `measures`, and the share of good labels."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = freeze(measured.join(known, "doc_id").select(
        array_to_vector("measures").alias("features"), F.col("quality").cast("double").alias("label")))
    seen = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("good")).first()
    if not seen["n"] or seen["good"] in (0, seen["n"]):
        return F.lit(0.0), (seen["good"] / seen["n"] if seen["n"] else 0.5)
    good = seen["good"] / seen["n"]
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(rows)
    terms = [F.col("measures")[k] * float(w) for k, w in enumerate(model.coefficients)]
    return sum(terms, F.lit(float(model.intercept) - _log_odds(good))), good


def _strength(groups: DataFrame, towards: Column) -> float:
    """How many documents the prior of `groups(n, good)` counts for: large when
    their averages differ from `towards` by no more than chance."""
    spread = groups.select("n", (F.col("good") / F.col("n")).alias("mean"), towards.alias("mu")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), F.sum(F.col("n") * F.col("n").cast("double")).alias("squares"),
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("mu"), 2)).alias("between"),
        F.avg(F.col("mu") * (1 - F.col("mu"))).alias("chance"),
    ).first()
    if not spread["n"]:
        return 1.0
    room = spread["n"] - spread["squares"] / spread["n"]
    excess = (spread["between"] - (spread["groups"] - 1) * spread["chance"]) / room if room > 0 else 0.0
    return min(max(spread["chance"] / excess - 1, 1.0), 1e6) if excess > 0 else 1e6


def score_quality(documents: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """(doc_id, evidence, site_quality, quality) for each row of `documents`.

    `documents` has doc_id, text and the columns named by `host` and `path`;
    `labels` has doc_id and quality (1 good, 0 bad).  Qualities run from 0 to 1.
    """

    @F.pandas_udf("array<double>")
    def measures(texts: pd.Series) -> pd.Series:
        return pd.Series([measure(t) for t in texts])

    measured = freeze(documents.select(
        "doc_id", F.col(host).alias("host"), F.col(path).alias("path"), measures("text").alias("measures")))
    evidence, overall = _evidence(measured, labels)
    scored = measured.select("doc_id", "host", "path", evidence.alias("evidence"))

    good = _share(F.col("evidence") + _log_odds(overall))
    paths = freeze(scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum(good).alias("good")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    weight = _strength(hosts, F.lit(overall))
    hosts = hosts.select(F.col("host").alias("_host"), ((F.col("good") + weight * overall) / (F.col("n") + weight)).alias("host_quality"))
    placed = freeze(paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))))
    weight = _strength(placed, F.col("host_quality"))
    sites = freeze(placed.select(
        F.col("host").alias("_host"), F.col("path").alias("_path"),
        ((F.col("good") + weight * F.col("host_quality")) / (F.col("n") + weight)).alias("site_quality")))

    same_site = F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path"))
    return scored.join(sites, same_site).select(
        "doc_id", "evidence", "site_quality", _share(F.col("evidence") + _log_odds(F.col("site_quality"))).alias("quality"))


def run_good_documents(spark: SparkSession, base: str, least: float = 0.5) -> DataFrame:
    """(doc_id, quality) of the documents under `base` that are good enough to keep."""
    scores = score_quality(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
    return scores.where(F.col("quality") >= least).select("doc_id", "quality")
