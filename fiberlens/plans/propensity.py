"""How likely companies are to have fiber, judged by their other products.

Companies are dealt into folds by a hash of their id. Each fold is scored by a logistic
regression that was fitted on the other folds, so a company's own fiber lines influence
neither its features nor the model that scores it. Such a model's mean probability equals
the share of companies with fiber it was fitted on, which keeps the scores calibrated.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiberlens.functions.keys import pad_tax_id
from fiberlens.rules import HOLDING_COUNTS
from fiberlens.sources.snapshots import latest_snapshot
from fiberlens.workspace import checkpoint_root

OTHER_PRODUCTS = tuple(c for c in HOLDING_COUNTS if c != "n_fiber")
FOLDS = 5


def fiber_propensity(product_holdings: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Per company of the newest holdings period: tax_id10, has_fiber (1 or 0) and score, the
    estimated probability that it has fiber. Where all other folds are empty, the score is
    one half."""
    checkpoint_root(product_holdings.sparkSession)
    rows = latest_snapshot(product_holdings, "period").withColumn("tax_id10", pad_tax_id("tax_id")).where("tax_id10 is not null")
    sums = rows.groupBy("tax_id10").agg(*(F.sum(F.coalesce(c, F.lit(0)).cast("long")).alias(c) for c in HOLDING_COUNTS))
    # Whether a company has a product at all, and how many.
    features = {f"has_{c}": (F.col(c) > 0).cast("double") for c in OTHER_PRODUCTS}
    features |= {f"log_{c}": F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")) for c in OTHER_PRODUCTS}
    companies = sums.select(
        "tax_id10", (F.col("n_fiber") > 0).cast("int").alias("has_fiber"), F.pmod(F.xxhash64("tax_id10"), F.lit(folds)).alias("fold"),
        *(value.alias(name) for name, value in features.items()),
    ).checkpoint()
    model = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), LogisticRegression(labelCol="has_fiber", regParam=1e-3)])
    scored = None
    for fold in range(folds):
        own, others = companies.where(F.col("fold") == fold), companies.where(F.col("fold") != fold)
        if others.isEmpty():
            found = own.withColumn("score", F.lit(0.5))
        else:
            found = model.fit(others).transform(own).withColumn("score", vector_to_array("probability")[1])
        found = found.select("tax_id10", "has_fiber", "score")
        scored = found if scored is None else scored.unionByName(found)
    return scored
