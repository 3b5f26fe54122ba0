"""Models learned from listed hosts and applied to unlisted ones.

Features are built per host with map-side combined aggregations (a host with a
third of all lines becomes one partial row per map task), so the training and
scoring tables hold one row per host.  Models are Spark ML pipelines trained
and applied on the cluster.

automated_host_classifier  probability that a host is an automated client
host_country_imputation    most likely country of a host without a listing
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.functions.parsing import log_tokens
from logatlas.functions.timeparse import request_time, utc_hour
from logatlas.functions.urls import url_section
from logatlas.operators.aggregations import resolve_host_country
from logatlas.plans.common import listings_of, load, requests_of
from logatlas.sources.storage import freeze

AUTOMATED_LABEL = "Automated"
# Words that automated clients put in their user-agent strings.
AUTOMATION_WORDS = ("bot", "crawl", "spider", "fetch", "curl", "wget", "python", "scan", "monitor", "check")
# Every host whose hostname hashes to this residue modulo 5 is held out.
HOLDOUT_FOLDS = 5

_STATIC = r"\.(css|js|png|jpe?g|gif|ico|svg|woff2?|ttf|map)(\?|$)"


def _share(cond: Column) -> Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def automation_features(requests: DataFrame) -> DataFrame:
    """One row per host: traffic shape features from its requests alone.

    `requests` needs hostname, url and the raw line `value`.
    """
    tokens = log_tokens("value")
    rest = F.lower(F.coalesce(F.get(tokens, 7), F.lit("")))
    method = F.get(tokens, 5)
    status = F.regexp_extract(rest, r"^\S*\s+(\d{3})", 1)
    hour = utc_hour(request_time("value"))
    words = F.lit(False)
    for w in AUTOMATION_WORDS:
        words = words | rest.contains(w)
    per_host = requests.groupBy("hostname").agg(
        F.count(F.lit(1)).alias("requests"),
        _share(words).alias("agent_automation_share"),
        _share(rest.endswith('"-"')).alias("no_agent_share"),
        _share(F.col("url") == "/robots.txt").alias("robots_share"),
        _share(F.col("url").isNull()).alias("no_target_share"),
        _share(F.col("url").isNotNull() & ~F.col("url").startswith("/")).alias("non_path_share"),
        _share(F.col("url").rlike(_STATIC)).alias("static_share"),
        _share(F.col("url").contains("?")).alias("query_share"),
        _share(method == '"HEAD').alias("head_share"),
        _share(method == '"GET').alias("get_share"),
        _share(status.startswith("4")).alias("client_error_share"),
        _share(status.startswith("3")).alias("redirect_share"),
        F.approx_count_distinct("url", 0.05).alias("_urls"),
        F.approx_count_distinct(hour, 0.05).alias("_hours"),
        F.coalesce(F.stddev_pop(hour), F.lit(0.0)).alias("hour_spread"),
    )
    return per_host.select(
        "hostname",
        "requests",
        F.log1p("requests").alias("log_requests"),
        (F.col("_urls") / F.col("requests")).alias("url_variety"),
        (F.col("_hours") / 24.0).alias("hour_coverage"),
        *[c for c in per_host.columns if c.endswith("_share") or c == "hour_spread"],
    )


AUTOMATION_FEATURES = [
    "log_requests",
    "url_variety",
    "hour_coverage",
    "hour_spread",
    "agent_automation_share",
    "no_agent_share",
    "robots_share",
    "no_target_share",
    "non_path_share",
    "static_share",
    "query_share",
    "head_share",
    "get_share",
    "client_error_share",
    "redirect_share",
]


def labelled_hosts(features: DataFrame, host_dim: DataFrame) -> DataFrame:
    """Hosts with requests and a country, labelled 1.0 when that country is 'Automated'."""
    return features.join(host_dim, "hostname").withColumn(
        "label", (F.col("country") == AUTOMATED_LABEL).cast("double")
    )


def fit_automation_model(training: DataFrame) -> PipelineModel:
    """Logistic regression over the (standardised) traffic features: each
    optimisation step is one distributed pass over the per-host table."""
    assembler = VectorAssembler(inputCols=AUTOMATION_FEATURES, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.001)
    return Pipeline(stages=[assembler, lr]).fit(training)


def score_automation(model: PipelineModel, hosts: DataFrame) -> DataFrame:
    """(hostname, p_automated) for each row of `hosts`."""
    scored = model.transform(hosts)
    return scored.select("hostname", vector_to_array("probability")[1].alias("p_automated"))


def holdout_fold(hostname: Column | str = "hostname") -> Column:
    """True for the fifth of hosts held out of training (by hostname hash)."""
    c = F.col(hostname) if isinstance(hostname, str) else hostname
    return F.pmod(F.xxhash64(c), F.lit(HOLDOUT_FOLDS)) == 0


def automated_host_classifier(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """Train on every host with a country, score the hosts with requests and none."""
    host_dim = resolve_host_country(named_listings)
    # One scan builds the per-host table; training and scoring both read the
    # checkpointed copy in the shared folder.
    features = freeze(automation_features(requests))
    model = fit_automation_model(labelled_hosts(features, host_dim))
    unlisted = features.join(host_dim, "hostname", "left_anti")
    return score_automation(model, unlisted)


def automated_host_holdout_auc(requests: DataFrame, named_listings: DataFrame) -> float:
    """ROC AUC on the held-out fifth of labelled hosts, training on the rest."""
    labelled = labelled_hosts(automation_features(requests), resolve_host_country(named_listings))
    train = labelled.where(~holdout_fold())
    test = labelled.where(holdout_fold())
    model = fit_automation_model(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return float(evaluator.evaluate(model.transform(test)))


# ---------------------------------------------------------------- country imputation

# Site sections are hashed to this many features, so all of them count and a
# host's features stay the same size however many sections the site has.
SECTION_FEATURES = 256


def activity_cells(requests: DataFrame) -> DataFrame:
    """Requests per (host, UTC hour of day, site section).
    Hour is NULL for unparsed times, section for targets that are not paths."""
    return (
        requests.select(
            "hostname",
            utc_hour(request_time("value")).alias("hour"),
            F.when(F.col("url").startswith("/"), url_section("url")).alias("section"),
        )
        .groupBy("hostname", "hour", "section")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def activity_features(cells: DataFrame) -> DataFrame:
    """(hostname, features): its requests (log), their share per UTC hour of day, and
    per hashed site section (targets that are not paths have a feature of their own)."""
    hours = [F.sum(F.when(F.col("hour") == h, F.col("n")).otherwise(0)).alias(f"_h{h}") for h in range(24)]
    feature = F.when(F.col("section").isNull(), SECTION_FEATURES).otherwise(
        F.pmod(F.xxhash64("section"), F.lit(SECTION_FEATURES)).cast("int"))
    per_section = cells.groupBy("hostname", feature.alias("_feature")).agg(F.sum("n").alias("n"), *hours)
    per_host = per_section.groupBy("hostname").agg(
        F.sum("n").alias("_n"),
        *[F.sum(f"_h{h}").alias(f"_h{h}") for h in range(24)],
        F.map_from_entries(F.collect_list(F.struct("_feature", "n"))).alias("_sections"),
    )
    timed = F.greatest(sum((F.col(f"_h{h}") for h in range(1, 24)), F.col("_h0")), F.lit(1))
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(SECTION_FEATURES)),
        lambda i: F.coalesce(F.try_element_at("_sections", i) / F.col("_n"), F.lit(0.0)),
    )
    by_hour = F.array(F.log1p("_n"), *[F.col(f"_h{h}") / timed for h in range(24)])
    return per_host.select("hostname", array_to_vector(F.concat(by_hour, shares)).alias("features"))


def fit_country_model(training: DataFrame) -> PipelineModel:
    """Multinomial logistic regression from activity shares to country."""
    indexer = StringIndexer(inputCol="country", outputCol="label", stringOrderType="frequencyDesc")
    lr = LogisticRegression(labelCol="label", featuresCol="features", family="multinomial", maxIter=60, regParam=0.01)
    return Pipeline(stages=[indexer, lr]).fit(training)


def predict_country(model: PipelineModel, hosts: DataFrame) -> DataFrame:
    """(hostname, country, confidence): the most probable label for each host."""
    labels = model.stages[0].labels
    scored = model.stages[1].transform(hosts)
    probs = vector_to_array("probability")
    best = F.array_position(probs, F.array_max(probs)) - 1
    label_array = F.array(*[F.lit(x) for x in labels])
    return scored.select(
        "hostname",
        F.element_at(label_array, (best + 1).cast("int")).alias("country"),
        F.array_max(probs).alias("confidence"),
    )


def host_country_imputation(requests: DataFrame, named_listings: DataFrame) -> DataFrame:
    """Most likely country (and its probability) for every host with requests
    and no listing, learned from the hours and sections listed hosts request."""
    host_dim = resolve_host_country(named_listings)
    features = freeze(activity_features(activity_cells(requests)))  # the only scan of the log
    model = fit_country_model(features.join(host_dim, "hostname"))
    return predict_country(model, features.join(host_dim, "hostname", "left_anti"))


def host_country_holdout_accuracy(requests: DataFrame, named_listings: DataFrame) -> tuple[float, float]:
    """(model accuracy, majority-label accuracy) on the held-out fifth of
    listed hosts, training on the rest."""
    host_dim = resolve_host_country(named_listings)
    labelled = freeze(activity_features(activity_cells(requests)).join(host_dim, "hostname"))
    train, test = labelled.where(~holdout_fold()), labelled.where(holdout_fold())
    predicted = predict_country(fit_country_model(train), test.drop("country"))
    scored = predicted.join(test.select("hostname", F.col("country").alias("truth")), "hostname")
    accuracy = scored.agg(F.avg((F.col("country") == F.col("truth")).cast("double"))).first()[0]
    majority = train.groupBy("country").count().orderBy(F.desc("count"), "country").first()["country"]
    baseline = test.agg(F.avg((F.col("country") == majority).cast("double"))).first()[0]
    return float(accuracy or 0.0), float(baseline or 0.0)


def run_automated_host_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Probability of being an automated client for each host without a country."""
    lines, lookup = load(spark, base)
    return automated_host_classifier(requests_of(lines, keep=["value"]), listings_of(lookup))


def run_host_country_imputation(spark: SparkSession, base: str) -> DataFrame:
    """Predicted country for each host without a listing."""
    lines, lookup = load(spark, base)
    return host_country_imputation(requests_of(lines, keep=["value"]), listings_of(lookup))
