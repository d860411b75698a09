"""Groups of related companies: through shared premises, and through subsidiary-parent
links in the sales portfolio.

Shared premises are turned into company-to-company links as a star, not a clique:
every company at a premises links to that premises' smallest company. A building with
thousands of companies thus adds one link per company instead of one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiberlens.functions.keys import lenient_int, pad_tax_id
from fiberlens.operators.graph import connected_components
from fiberlens.plans.oracle import sql_int, sql_pad


def _with_sizes(components: DataFrame, id_name: str, size_name: str) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias(size_name))
    return components.join(sizes, on="component").select(
        F.col("node").alias("tax_id10"), F.col("component").alias(id_name), F.col(size_name)
    )


def company_premises_clusters(premises_register: DataFrame) -> DataFrame:
    """Companies linked through shared registered premises, each labelled with the
    smallest padded tax id of its cluster and the cluster's company count."""
    links = premises_register.select(
        pad_tax_id("tax_id").alias("tax_id10"),
        lenient_int("address_id").alias("address_id"),
        lenient_int("unit_id").alias("unit_id"),
    ).where(F.col("tax_id10").isNotNull() & F.col("address_id").isNotNull() & F.col("unit_id").isNotNull())
    links = links.distinct()
    hubs = links.groupBy("address_id", "unit_id").agg(F.min("tax_id10").alias("hub"))
    star = links.join(hubs, on=["address_id", "unit_id"]).select(
        F.col("tax_id10").alias("src"), F.col("hub").alias("dst")
    )
    return _with_sizes(connected_components(star), "cluster_id", "cluster_companies")


def corporate_groups(sales_portfolio: DataFrame) -> DataFrame:
    """Companies linked by subsidiary-parent links, each labelled with the smallest
    padded tax id of its group and the group's size. Unlinked companies are left out."""
    links = sales_portfolio.select(
        pad_tax_id("tax_id").alias("src"), pad_tax_id("parent_tax_id").alias("dst")
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return _with_sizes(connected_components(links.distinct()), "group_id", "group_size")


# Expected-result SQL (DuckDB) for the queries of this module: the same components by
# recursive reachability over the undirected links.

COMPANY_PREMISES_CLUSTERS_SQL = f"""
WITH RECURSIVE l AS (
  SELECT DISTINCT {sql_pad('tax_id')} AS t, {sql_int('address_id')} AS a, {sql_int('unit_id')} AS u
  FROM premises_register
),
l2 AS (SELECT * FROM l WHERE t IS NOT NULL AND a IS NOT NULL AND u IS NOT NULL),
e AS (SELECT DISTINCT x.t AS s, y.t AS d FROM l2 x JOIN l2 y ON x.a = y.a AND x.u = y.u),
r(s, d) AS (
  SELECT s, d FROM e
  UNION
  SELECT r.s, e.d FROM r JOIN e ON e.s = r.d
),
c AS (SELECT s AS tax_id10, min(d) AS cluster_id FROM r GROUP BY s)
SELECT tax_id10, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_companies FROM c
"""

CORPORATE_GROUPS_SQL = f"""
WITH RECURSIVE l AS (
  SELECT DISTINCT {sql_pad('tax_id')} AS s, {sql_pad('parent_tax_id')} AS d FROM sales_portfolio
  WHERE tax_id IS NOT NULL AND parent_tax_id IS NOT NULL
),
e AS (
  SELECT s, d FROM l WHERE s <> d UNION SELECT d, s FROM l WHERE s <> d
  UNION SELECT s, s FROM l WHERE s <> d UNION SELECT d, d FROM l WHERE s <> d
),
r(s, d) AS (
  SELECT s, d FROM e
  UNION
  SELECT r.s, e.d FROM r JOIN e ON e.s = r.d
),
c AS (SELECT s AS tax_id10, min(d) AS group_id FROM r GROUP BY s)
SELECT tax_id10, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM c
"""
