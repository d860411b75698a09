"""Equi-joins that enrich inventory rows with lookups.

No lookup is unique on its key: conflicting rows multiply the output on purpose, and
only exact copies are removed upstream. NULL keys never match.

Join strategy is left to Spark: adaptive execution measures each lookup's real size at
runtime and turns a sort-merge join into a broadcast only under the configured
threshold, and it splits skewed join partitions. No side is broadcast on a guess.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Empty terminations all carry the line id '', about a third of the inventory.
EMPTY_LINE_ID = ""
HOT_KEY_BUCKETS = 256


def enrich(df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """Add the lookup's columns to ``df`` where the key columns are equal."""
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(lookup, on=keys, how=how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    hot_values: Sequence = (),
    how: str = "left",
    buckets: int = HOT_KEY_BUCKETS,
    salt_nulls: bool = True,
) -> DataFrame:
    """Equi-join on ``on`` when a few known key values carry a large share of the left
    rows.

    A left row with a hot key gets a salt from a hash of its whole content (so a retried
    task recomputes the same salt), other rows salt 0; right rows with a hot key are
    repeated once per salt, others once with salt 0. Joining on (key, salt) gives exactly
    the rows of the plain join while spreading a hot key over ``buckets`` partitions.
    Only right rows with hot keys are repeated, so the extra data is bounded by
    ``buckets`` times those rows. With ``salt_nulls`` left rows with a NULL key are
    spread the same way; they never match, so no right row is repeated for them (in a
    plain left join they would all meet in one task)."""
    hot = list(hot_values)
    is_hot_left = F.col(on).isin(*hot) if hot else F.lit(False)
    if salt_nulls:
        is_hot_left = is_hot_left | F.col(on).isNull()
    salt = F.when(is_hot_left, F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(buckets)))
    salted_left = left.withColumn("__salt", F.coalesce(salt, F.lit(0)).cast("int"))
    is_hot_right = F.col(on).isin(*hot) if hot else F.lit(False)
    salts = F.when(is_hot_right, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.withColumn("__salt", F.explode(salts))
    return salted_left.join(salted_right, on=[on, "__salt"], how=how).drop("__salt")


def join_registered_premises(inventory: DataFrame, premises: DataFrame) -> DataFrame:
    """Inventory rows at premises where a company is registered; adds no column and
    never repeats a row."""
    joined = inventory.join(premises, on=["address_id", "unit_id"], how="left_semi")
    return joined.select(*inventory.columns)


def join_subscriptions(df: DataFrame, services: DataFrame) -> DataFrame:
    """Contract columns where ``line_id`` equals ``service_id``; one row per holder and
    holder segment of the line, one NULL row when the line has no contract. The empty
    line id shared by all empty terminations is salted so it does not land on a single
    task."""
    lookup = services.withColumnRenamed("service_id", "line_id")
    return salted_join(df, lookup, "line_id", hot_values=[EMPTY_LINE_ID])


def join_competitors(df: DataFrame, coverage: DataFrame) -> DataFrame:
    """Rival flags by address alone, so all units of an address share them. Rows
    without an address id are spread instead of meeting in one task."""
    return salted_join(df, coverage, "address_id")


def join_rollout(df: DataFrame, projects: DataFrame) -> DataFrame:
    """Build status and release date by project id. Rows whose project id did not type
    are spread instead of meeting in one task."""
    return salted_join(df, projects, "project_id")


def join_premises_companies(df: DataFrame, bridge: DataFrame, how: str = "left") -> DataFrame:
    """One row per company registered at each row's premises."""
    return enrich(df, bridge, ["address_id", "unit_id"], how)


def join_segment(df: DataFrame, segments: DataFrame, how: str = "left") -> DataFrame:
    """Segment of the premises' company (not of the line holder) by padded tax id."""
    return enrich(df, segments, "tax_id10", how)


def join_legal_name(df: DataFrame, names: DataFrame) -> DataFrame:
    """Each distinct legal name of the company."""
    return enrich(df, names, "tax_id10")


def join_sales_portfolio(df: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Five-level sales ownership of the company."""
    return enrich(df, portfolio, "tax_id10")


def join_holdings(df: DataFrame, holdings: DataFrame) -> DataFrame:
    """Seven product counts of the company; NULL when unmatched."""
    return enrich(df, holdings, "tax_id10")
