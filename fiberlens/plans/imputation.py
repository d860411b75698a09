"""Predicting a proposed size segment for registered companies that lack one.

Features are a company's product counts in the newest holdings period (rows summed,
NULL as 0), log-scaled, plus their log-scaled total. A random forest from Spark ML is
trained on companies whose run-month segment is exactly one of the five labels; the
training is distributed over the cluster and nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiberlens.functions.keys import pad_tax_id
from fiberlens.plans.lookups import run_month_segments
from fiberlens.rules import HOLDING_COUNTS, SEGMENT_LABELS
from fiberlens.sources.snapshots import latest_snapshot

FEATURES = tuple(f"log_{c}" for c in HOLDING_COUNTS) + ("log_total",)


def company_features(product_holdings: DataFrame) -> DataFrame:
    """Per padded tax id: the newest period's summed counts, log-scaled."""
    rows = latest_snapshot(product_holdings, "period").withColumn("tax_id10", pad_tax_id("tax_id"))
    sums = rows.where(F.col("tax_id10").isNotNull()).groupBy("tax_id10").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("double").alias(c) for c in HOLDING_COUNTS]
    )
    total = sum(F.col(c) for c in HOLDING_COUNTS)
    return sums.select(
        "tax_id10",
        *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"log_{c}") for c in HOLDING_COUNTS],
        F.log1p(F.greatest(total, F.lit(0.0))).alias("log_total"),
    )


def labelled_companies(company_segments: DataFrame, as_of: dt.date) -> DataFrame:
    """Companies whose run-month segment rows carry exactly one of the five labels."""
    rows = run_month_segments(company_segments, as_of).where(F.col("segment").isin(*SEGMENT_LABELS))
    per_company = rows.groupBy("tax_id10").agg(
        F.countDistinct("segment").alias("n"), F.min("segment").alias("segment")
    )
    return per_company.where(F.col("n") == 1).select("tax_id10", "segment")


def fit_segment_model(labelled: DataFrame, seed: int = 17, trees: int = 40, depth: int = 6):
    """Fit label indexing and a random forest on labelled feature rows; returns the
    label names (by index) and the fitted feature-and-forest pipeline."""
    indexer = StringIndexer(inputCol="segment", outputCol="label", handleInvalid="skip").fit(labelled)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed
    )
    model = Pipeline(stages=[assembler, forest]).fit(indexer.transform(labelled))
    return list(indexer.labels), model


def predict_segments(labels: list[str], model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_segment`` to feature rows."""
    names = IndexToString(inputCol="prediction", outputCol="predicted_segment", labels=labels)
    return names.transform(model.transform(rows))


def holdout_evaluation(
    product_holdings: DataFrame, company_segments: DataFrame, as_of: dt.date, seed: int = 17
) -> DataFrame:
    """One row: labelled companies used for training and testing, the model's accuracy on
    a fifth of them held out from training on the other 80%, and the accuracy of always
    predicting the most frequent training label. Only aggregates reach the driver."""
    data = labelled_companies(company_segments, as_of).join(company_features(product_holdings), "tax_id10")
    # By a hash of the id, so that a recomputed row stays on its side.
    fold = F.pmod(F.xxhash64("tax_id10", F.lit(seed)), F.lit(5))
    train, test = data.where(fold != 0), data.where(fold == 0)
    labels, model = fit_segment_model(train, seed)
    majority = train.groupBy("segment").count().orderBy(F.desc("count"), "segment").first()["segment"]
    scored = predict_segments(labels, model, test)
    n_test = F.count(F.lit(1))
    return scored.agg(
        F.lit(train.count()).cast("bigint").alias("n_train"),
        n_test.cast("bigint").alias("n_test"),
        (F.count(F.when(F.col("predicted_segment") == F.col("segment"), 1)) / n_test).alias("accuracy"),
        (F.count(F.when(F.col("segment") == F.lit(majority), 1)) / n_test).alias("baseline_accuracy"),
        F.lit(majority).alias("majority_label"),
    )


def holdout_accuracy(
    product_holdings: DataFrame, company_segments: DataFrame, as_of: dt.date, seed: int = 17
) -> tuple[float, float]:
    """(model accuracy, most-frequent-label accuracy) on the held-out 20%."""
    row = holdout_evaluation(product_holdings, company_segments, as_of, seed).first()
    return row["accuracy"], row["baseline_accuracy"]


def segment_imputation(
    premises_register: DataFrame,
    company_segments: DataFrame,
    product_holdings: DataFrame,
    as_of: dt.date,
    seed: int = 17,
) -> DataFrame:
    """A predicted segment for every registered company with holdings and no run-month
    segment row."""
    features = company_features(product_holdings)
    labels, model = fit_segment_model(labelled_companies(company_segments, as_of).join(features, "tax_id10"), seed)
    registered = premises_register.select(pad_tax_id("tax_id").alias("tax_id10")).where(
        F.col("tax_id10").isNotNull()
    ).distinct()
    segmented = run_month_segments(company_segments, as_of).select("tax_id10")
    targets = registered.join(segmented, "tax_id10", "left_anti").join(features, "tax_id10")
    return predict_segments(labels, model, targets).select("tax_id10", "predicted_segment")
