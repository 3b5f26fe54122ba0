"""Scan every version of every text for credentials, each distinct text once.

Versions are addressed by the SHA-256 of their text (a blob).  A ledger folder
records which rule versions have seen which blob and what they found.  A scan
reads the ledger, runs only the rules that a blob has not met in their present
version, appends its findings, and joins the ledger back to all versions: a
text that was seen before, at any path, costs a join and no scan.

Texts are scanned where they are read.  Only digests are shuffled to find the texts
that are due; the shorter of two lists, of the rows to scan or of those to leave
out, is then sent to the texts, as are the findings.

Everything is built from DataFrame functions.

Defined results: a null text is scanned as an empty one.  Every version gives
one row, repeated rows and null keys included.  All other columns are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logatlas.llm.joins import sent_if_small
from logatlas.sources.storage import new_attempt, stored, try_read_parquet, work_dir
from logatlas.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """What counts as a secret: non-overlapping matches of `pattern` whose group
    `group` has at least `min_length` characters.  Raise `version` on a change."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# The kinds that `span_digests` counts.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END (?:[A-Z]+ )*PRIVATE KEY-----)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*"),
    Rule("address_password", r"://[^\s/:@]+:([^\s/:@]+)@", 1, 6),
)

MATCHES = "array<struct<rule:string,gap:bigint,length:bigint,counts:boolean>>"


def _matches(text: Column, rule: Rule) -> Column:
    """For each match, in order: its rule, the characters since the previous match,
    its own length, and whether it is long enough to count."""
    pattern = F.lit(rule.pattern)
    long_enough = lambda value: F.coalesce(F.char_length(value), F.lit(0)) >= rule.min_length
    matches = F.zip_with(
        F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"),
                     F.regexp_extract_all(text, pattern, F.lit(0)).alias("match")),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)),
        lambda m, value: F.struct(
            F.lit(rule.key).alias("rule"),
            F.char_length(m["before"]).cast("bigint").alias("gap"),
            F.char_length(m["match"]).cast("bigint").alias("length"),
            long_enough(value).alias("counts"),
        ),
    )
    return F.when(F.regexp_like(text, pattern), matches).otherwise(F.array().cast(MATCHES))


def find_secrets(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(blob, scanned, spans) for `blobs(blob, text, seen)`: the rule versions run
    now, those in `seen` left out, and their findings (rule, start, end) in code
    points, end exclusive."""
    due = {r.key: ~F.array_contains("seen", r.key) for r in rules}
    scanned = F.array_compact(F.array(*[F.when(due[r.key], F.lit(r.key)) for r in rules]))
    matches = F.flatten(F.array(*[
        F.when(due[r.key], _matches(F.col("text"), r)).otherwise(F.array().cast(MATCHES)) for r in rules]))
    # Lengths add up to positions: a match ends after all gaps and matches before it.
    in_text = Window.partitionBy("row", "m.rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = blobs.withColumn("row", F.monotonically_increasing_id()).select("blob", "row", scanned.alias("scanned"), F.posexplode_outer(matches).alias("at", "m")).withColumn(
        "end", F.sum(F.col("m.gap") + F.col("m.length")).over(in_text))
    span = F.struct("m.rule", (F.col("end") - F.col("m.length")).alias("start"), "end")
    return placed.groupBy("row").agg(
        F.first("blob").alias("blob"), F.first("scanned").alias("scanned"),
        F.collect_list(F.when(F.col("m.counts"), span)).alias("spans")).drop("row")


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """(blob, scanned, spans) of all scans in the ledger so far, or None."""
    return try_read_parquet(spark, ledger)


def _due(rows: DataFrame, earlier: DataFrame | None, rules: Sequence[Rule]) -> DataFrame:
    """(blob, key, seen): of each text in `rows(blob, key)` that some rule has not met,
    one row, with the rule versions that have."""
    first = rows.groupBy("blob").agg(F.min("key").alias("key"))
    none = F.array().cast("array<string>")
    if earlier is None:
        return stored(first.withColumn("seen", none), "due")
    present = F.array(*[F.lit(r.key) for r in rules])
    met = earlier.groupBy("blob").agg(F.array_intersect(present, F.flatten(F.collect_set("scanned"))).alias("seen"))
    due = first.join(met, "blob", "left").withColumn("seen", F.coalesce("seen", none))
    return stored(due.where(F.size("seen") < len(rules)), "due")


def scan_versions(
    versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, column: str = "spans", key: str = "doc_id"
) -> DataFrame:
    """`versions` with `column` added (or replaced): what `rules` find in `text`, as
    (start, place of the rule in `rules`, end, kind), sorted in this order.

    `ledger` is a folder in shared storage, new or written by earlier scans.  `key`
    tells copies of a text apart; copies that share it are scanned each.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    addressed = versions.drop(column).withColumn("_scan_blob", F.unhex(F.sha2(text, 256)))
    rows = stored(addressed.select(F.col("_scan_blob").alias("blob"), F.col(key).alias("key")), "blobs")
    due, total = _due(rows, read_ledger(spark, ledger), rules), rows.count()
    # Names of its own, as `versions` may have any columns.
    same = (F.col("_scan_blob") == F.col("_listed_blob")) & F.col(key).eqNullSafe(F.col("_listed_key"))
    # Texts that have met the same rules are scanned together: mostly that is all of them.
    for seen, number in due.groupBy("seen").count().collect():
        met = F.array(*map(F.lit, seen)).cast("array<string>")
        listed, how = due.where(F.col("seen") == met).select("blob", "key"), "left_semi"
        if 2 * number > total:
            other = listed.select(F.col("blob").alias("_blob"), F.col("key").alias("_key"))
            listed = stored(rows.join(other, (F.col("blob") == F.col("_blob")) & F.col("key").eqNullSafe(F.col("_key")), "left_anti"), "left_out")
            how = "left_anti"
        listed = listed.select(F.col("blob").alias("_listed_blob"), F.col("key").alias("_listed_key"))
        texts = addressed.join(sent_if_small(listed), same, how)
        find_secrets(texts.select(F.col("_scan_blob").alias("blob"), text.alias("text"), met.alias("seen")), rules).write.parquet(
            f"{ledger.rstrip('/')}/scan={new_attempt()}")

    # What the present rules found in these texts.
    order = F.create_map(*[x for n, r in enumerate(rules) for x in (F.lit(r.key), F.struct(F.lit(n).alias("rule"), F.lit(r.kind).alias("kind")))])
    nothing = F.array().cast("array<struct<start:bigint,rule:int,end:bigint,kind:string>>")
    known = read_ledger(spark, ledger)
    if known is None:  # no version was ever scanned
        return versions.drop(column).withColumn(column, nothing)
    found = known.select("blob", F.explode("spans").alias("s")).withColumn("r", order[F.col("s.rule")]).where("r IS NOT NULL")
    findings = stored(
        found.join(rows.select("blob"), "blob", "left_semi").groupBy(F.col("blob").alias("_scan_blob"))
        .agg(F.array_sort(F.collect_set(F.struct("s.start", "r.rule", "s.end", "r.kind"))).alias(column)), "findings")
    return addressed.join(sent_if_small(findings), "_scan_blob", "left").drop("_scan_blob").withColumn(column, F.coalesce(column, nothing))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """`text` with every stretch covered by the sorted `spans` replaced by `mark`."""
    start = F.struct(F.lit(0).cast("bigint").alias("done"), F.array().cast("array<string>").alias("parts"))
    piece = lambda done, end: F.substring(text, (done + 1).cast("int"), (end - done).cast("int"))
    step = lambda state, s: F.struct(
        F.greatest(state["done"], s["end"]).alias("done"),
        F.when(s["start"] >= state["done"], F.concat(state["parts"], F.array(piece(state["done"], s["start"]), F.lit(mark))))
        .otherwise(state["parts"]).alias("parts"),
    )
    joined = F.aggregate(spans, start, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), piece(state["done"], F.char_length(text).cast("bigint"))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)


def span_digests(scanned: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans): counts of the base
    kinds, a digest of their findings and all findings, written as kind:start:end and
    joined by commas."""
    base = F.filter("spans", lambda s: s["rule"] < len(BASE_RULES))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("bigint").alias(f"n_{r.kind}") for r in BASE_RULES]
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return scanned.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def run_secret_spans(spark: SparkSession, base: str, ledger: str | None = None) -> DataFrame:
    """Secrets in all documents under `base`, with the given ledger or a new one."""
    ledger = ledger or f"{work_dir(spark, 'secrets')}/ledger"
    return span_digests(scan_versions(read_table(spark, base, "documents"), ledger))
