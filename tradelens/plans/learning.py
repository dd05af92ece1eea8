"""Models learned from the feed with Spark ML and built-in aggregates.

* Category from description: descriptions are tokenized into words, every
  word is hashed to a feature, and a multinomial logistic regression over word
  presence is fitted by distributed L-BFGS (one pass over the training rows
  per iteration). Categories that differ only in case are learned as one and
  returned in their most common spelling. Being discriminative, it learns that the one
  word naming the commodity decides the category and that the phrases around
  it, shared by many categories, do not. Rows whose record_id is divisible by
  5 are held out from learning and measure accuracy.
* Country trade profiles: each country's share of rows per category forms a
  vector; k-means iterates until the centers stop moving (tolerance) and
  assigns each country a cluster.
* Count forecast: per country, an ordinary least-squares line through its
  (year, rows) points (``regr_slope`` / ``regr_intercept``) predicts the year
  after the last one in the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer, RegexTokenizer, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.text import folded
from tradelens.operators.cleaning import non_blank
from tradelens.sources.records import read_trade_records, trimmed_record_fields

HOLD_OUT_EVERY = 5
WORD_FEATURES = 1 << 14
TRAINING_ROWS = 500_000
MAX_ITERATIONS = 200
TOLERANCE = 1e-4
REGULARIZATION = 1e-4
CLUSTERS = 6
CLUSTER_SEED = 7
MAX_KMEANS_ITERATIONS = 200


def _described(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = trimmed_record_fields(
        read_trade_records(spark, tables_dir), ("field_3", "category"), keep=("record_id", "batch_id")
    )
    return rows.where(F.col("field_3") != "").withColumnRenamed("field_3", "description")


def _held_out() -> F.Column:
    return F.pmod(F.col("record_id"), F.lit(HOLD_OUT_EVERY)) == 0


def fit_category_model(labelled: DataFrame, training_rows: int = TRAINING_ROWS):
    """Pipeline model predicting the folded ``category`` from ``description``.

    It is fitted on all labelled rows, or on about ``training_rows`` of them,
    drawn by a hash of record_id. Training rows that arrive in fewer partitions
    than the cluster's parallelism are spread out once. A fit that does not
    settle within the iteration limit fails.
    """
    share = training_rows / max(1, labelled.count())
    drawn = F.pmod(F.xxhash64("record_id"), F.lit(1 << 30)) / (1 << 30) < share
    parallelism = labelled.sparkSession.sparkContext.defaultParallelism
    labelled = labelled.where(drawn).select("description", folded(F.col("category")).alias("category"))
    if labelled.rdd.getNumPartitions() < parallelism:
        labelled = labelled.repartition(parallelism)
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip")
    tokens = RegexTokenizer(inputCol="description", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    terms = HashingTF(inputCol="tokens", outputCol="features", numFeatures=WORD_FEATURES, binary=True)
    classifier = LogisticRegression(
        featuresCol="features", labelCol="label", family="multinomial",
        maxIter=MAX_ITERATIONS, tol=TOLERANCE, regParam=REGULARIZATION, elasticNetParam=0.0,
    )
    model = Pipeline(stages=[indexer, tokens, terms, classifier]).fit(labelled)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the category model did not settle within {MAX_ITERATIONS} iterations")
    return model


def _predict(model, rows: DataFrame, spellings: DataFrame) -> DataFrame:
    """``rows`` with predicted_category, spelled as ``spellings`` (folded, predicted_category) says."""
    to_text = IndexToString(inputCol="prediction", outputCol="folded", labels=model.stages[0].labels)
    # The indexer stage is only needed for learning; prediction starts at the tokenizer.
    scored = rows
    for stage in model.stages[1:]:
        scored = stage.transform(scored)
    return to_text.transform(scored).join(spellings, "folded")


def _train_and_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _described(spark, tables_dir)
    labelled = rows.where((F.col("category") != "") & ~_held_out())
    spellings = (
        labelled.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(folded(F.col("category")).alias("folded"))
        .agg(F.max_by("category", F.struct("n", "category")).alias("predicted_category"))
    )
    return _predict(fit_category_model(labelled), rows, spellings)


def category_from_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted category for every row with a description."""
    return _train_and_score(spark, tables_dir).select("record_id", "batch_id", "predicted_category")


def category_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of held-out labelled rows whose predicted category is right."""
    scored = _train_and_score(spark, tables_dir)
    held = scored.where((F.col("category") != "") & _held_out())
    return held.agg(
        F.count(F.lit(1)).alias("n_held_out"),
        F.avg((F.col("predicted_category") == F.col("category")).cast("double")).alias("accuracy"),
    )


def country_category_shares(records: DataFrame) -> DataFrame:
    """One row per country_key: rows and the share of each category."""
    rows = trimmed_record_fields(records, ("country", "category"), keep=()).where(
        non_blank("country", "category")
    )
    counts = rows.groupBy(folded(F.col("country")).alias("country_key"), "category").agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = counts.groupBy("country_key").agg(F.sum("n").alias("n_rows"))
    shares = counts.join(totals, "country_key").withColumn("share", F.col("n") / F.col("n_rows"))
    return shares


def country_trade_profile_clusters(spark: SparkSession, tables_dir: str, k: int = CLUSTERS) -> DataFrame:
    """Countries grouped by their category mix: country_key, cluster, rows,
    the largest category and its share, and the k-means iterations run until
    the centers stopped moving (below the iteration limit when it converged)."""
    shares = country_category_shares(read_trade_records(spark, tables_dir))
    indexer = StringIndexer(inputCol="category", outputCol="category_index").fit(shares)
    entry = F.struct(F.col("category_index").cast("int"), "share")
    mixes = indexer.transform(shares).groupBy("country_key", "n_rows").agg(
        F.map_from_entries(F.collect_list(entry)).alias("shares")
    )
    share = F.transform(
        F.sequence(F.lit(0), F.lit(max(0, len(indexer.labels) - 1))),
        lambda i: F.coalesce(F.try_element_at("shares", i), F.lit(0.0)),
    )
    vectors = mixes.select("country_key", "n_rows", array_to_vector(share).alias("mix"))
    unit = Normalizer(inputCol="mix", outputCol="features", p=2.0).transform(vectors)
    n_countries = unit.count()
    model = KMeans(k=max(1, min(k, n_countries)), seed=CLUSTER_SEED, maxIter=MAX_KMEANS_ITERATIONS, tol=1e-6).fit(unit)
    iterations = model.summary.numIter
    if iterations >= MAX_KMEANS_ITERATIONS:
        raise RuntimeError(f"the clusters did not settle within {MAX_KMEANS_ITERATIONS} iterations")
    clustered = model.transform(unit).select("country_key", "n_rows", F.col("prediction").cast("int").alias("cluster"))
    top = shares.groupBy("country_key").agg(F.max_by(F.struct("category", "share"), F.struct("share", "category")).alias("_top"))
    return clustered.join(top, "country_key").select(
        "country_key", "cluster", "n_rows",
        F.col("_top.category").alias("top_category"), F.col("_top.share").alias("top_share"),
        F.lit(iterations).cast("int").alias("n_iterations"),
    )


def _line_fit(yearly: DataFrame) -> DataFrame:
    """Per country: years, last year and its count, least-squares slope and intercept."""
    return yearly.groupBy("country_key").agg(
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.max("year").alias("last_year"),
        F.max_by("n", "year").alias("last_count"),
        F.regr_slope("n", F.col("year").cast("double")).alias("slope"),
        F.regr_intercept("n", F.col("year").cast("double")).alias("intercept"),
    )


def _line_value(target: F.Column) -> F.Column:
    line = F.col("intercept") + F.col("slope") * target.cast("double")
    return F.when(F.col("slope").isNull(), F.col("last_count")).otherwise(F.greatest(line, F.lit(0.0)))


def forecast_country_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: rows forecast for the year after the last one in the data.

    Years are four-digit texts; the forecast is the least-squares line of
    rows on year, never below zero; a country seen in one year keeps its count.
    As a back-test, the same rule fitted on the years before the last one
    predicts the last year (``backtest_forecast``, next to its actual
    ``last_count``); it is null for countries with fewer than two earlier years.
    """
    rows = trimmed_record_fields(read_trade_records(spark, tables_dir), ("country", "year"), keep=()).where(
        (F.col("country") != "") & F.col("year").rlike(r"^[0-9]{4}\z")
    )
    yearly = rows.groupBy(folded(F.col("country")).alias("country_key"), F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).cast("double").alias("n")
    )
    fit = _line_fit(yearly)
    last = fit.select("country_key", F.col("last_year").alias("_last"))
    before = yearly.join(last, "country_key").where(F.col("year") < F.col("_last")).drop("_last")
    earlier = _line_fit(before).where(F.col("n_years") >= 2).select(
        "country_key", F.col("slope").alias("_slope_before"), F.col("intercept").alias("_intercept_before")
    )
    # One row per country: the window holds no more than that.
    target = F.max("last_year").over(Window.partitionBy()) + 1
    result = fit.select(
        "country_key",
        "n_years",
        F.col("last_year").cast("int").alias("last_year"),
        target.cast("int").alias("forecast_year"),
        "slope",
        _line_value(target).alias("forecast_n"),
        "last_count",
    ).join(earlier, "country_key", "left")
    backtest = F.col("_intercept_before") + F.col("_slope_before") * F.col("last_year").cast("double")
    return result.select(
        "country_key",
        "n_years",
        "last_year",
        "forecast_year",
        "slope",
        "forecast_n",
        "last_count",
        F.when(F.col("_slope_before").isNotNull(), F.greatest(backtest, F.lit(0.0))).alias("backtest_forecast"),
    )
