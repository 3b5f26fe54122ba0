"""Countries for numeric hosts that the lookup lacks, from the nearest listed network.

The nearest listed addresses are those that share the most leading bits.  They are
found in two joins on prefixes, first by whole bytes and then by the bits of the
next byte, so an IPv6 address takes part with 16 and 8 prefixes instead of 128.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.functions.addresses import address_bits
from logatlas.operators.aggregations import count_by_host, resolve_host_country
from logatlas.plans.common import listings_of, load, requests_of
from logatlas.sources.storage import stored


def _starts(bits: str, lengths: Column) -> Column:
    """One row for each of the prefixes of column `bits` with the given lengths."""
    return F.explode(F.transform(lengths, lambda n: F.substring(F.col(bits), F.lit(1), n)))


def network_country(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """(hostname, request_count, prefix_bits, country) of the numeric hosts without a country.

    The country is the most frequent one among the listed addresses that share the
    most leading bits with the host, `prefix_bits`; ties go to the greatest label.
    Hosts that share no bit with any listed address of their IP version are left out.
    """
    places = resolve_host_country(named_listings)
    listed = stored(places.select(address_bits().alias("bits"), "country").where("bits IS NOT NULL")
                    .groupBy("bits", "country").agg(F.count(F.lit(1)).alias("n")), "listed_addresses")
    asked = stored(count_by_host(requests).join(places, "hostname", "left_anti")
                   .withColumn("bits", address_bits()).where("bits IS NOT NULL"), "asked_addresses")

    # The first character is the IP version: every address has it in common.
    bytes_of = lambda first: F.sequence(F.lit(first), F.length("bits"), F.lit(8))
    known = listed.select(_starts("bits", bytes_of(9)).alias("start")).distinct().withColumn("known", F.lit(True))
    near = stored(
        asked.withColumn("start", _starts("bits", bytes_of(9))).join(known, "start", "left")
        .groupBy("hostname", "request_count", "bits")
        .agg(F.coalesce(F.max(F.when(F.col("known"), F.length("start"))), F.lit(1)).alias("shared")), "near_networks")

    # Listed addresses under each network in question, by the bits that follow it.
    wanted = near.select(F.expr("substring(bits, 1, shared)").alias("start")).distinct()
    under = listed.withColumn("start", _starts("bits", bytes_of(1))).groupBy(
        "start", F.expr("substring(bits, 1, length(start) + 7)").alias("bits"), "country").agg(F.sum("n").alias("n"))
    counts = under.join(wanted, "start", "left_semi").withColumn(
        "network", _starts("bits", F.sequence(F.length("start"), F.length("bits")))).groupBy("network", "country").agg(F.sum("n").alias("n"))
    leading = counts.groupBy("network").agg(F.max(F.struct("n", "country"))["country"].alias("country"))

    last = F.least(F.col("shared") + 7, F.length("bits"))
    return (
        near.withColumn("network", _starts("bits", F.sequence(F.col("shared"), last))).join(leading, "network")
        .groupBy("hostname", "request_count").agg(F.max(F.struct(F.length("network").alias("length"), "country")).alias("best"))
        .where("best.length > 1")
        .select("hostname", "request_count", (F.col("best.length") - 1).alias("prefix_bits"), "best.country")
    )


def run_network_country(spark: SparkSession, base: str) -> DataFrame:
    """Unlisted numeric hosts with the country of the nearest listed network."""
    lines, lookup = load(spark, base)
    return network_country(requests_of(lines), listings_of(lookup))
