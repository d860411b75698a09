"""Daily reports over the inventory and the prospect companies.

Each report aggregates with partial (map-side) aggregation first, so a district,
office, holder or executive holding a large share of rows is reduced on every input
partition before its rows are shuffled. Distinct counts over several columns count
a struct, so NULL parts are counted as values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiberlens.functions.keys import lenient_int, pad_tax_id
from fiberlens.functions.status import fiber_status, weeks_since_release
from fiberlens.operators.joins import join_rollout
from fiberlens.operators.relational import filter_valid
from fiberlens.plans.inventory import latest_inventory_snapshot
from fiberlens.plans.lookups import (
    address_free_month,
    competitor_coverage,
    holdings_by_company,
    latest_period_lines,
    rollout_projects,
    sales_owners,
)
from fiberlens.plans.oracle import (
    NETWORK_INVENTORY_CTE,
    NEWEST_HOLDINGS_PERIOD,
    NEWEST_PRODUCTS_PERIOD,
    NEWEST_TERMINATIONS,
    RIVALS_CTE,
    SMB_PREMISES_CTE,
    sql_int,
    sql_pad,
    sql_weeks,
)
from fiberlens.rules import HOLDING_COUNTS, RIVAL_FLAGS


def _pair():
    return F.struct("address_id", "unit_id")


def _occupied(line: str = "line_id"):
    return F.length(F.col(line)) > 0


def prospects_by_district_segment(smb: DataFrame) -> DataFrame:
    """Prospect companies and premises per inventory district and segment."""
    return smb.groupBy("district", "segment").agg(
        F.countDistinct("tax_id10").alias("n_companies"),
        F.countDistinct(_pair()).alias("n_premises"),
    )


def free_month_prospects(smb: DataFrame, rival_presence: DataFrame, as_of: dt.date) -> DataFrame:
    """Prospect rows at addresses where some run-month rival row grants the free month."""
    qualifying = address_free_month(rival_presence, as_of).where(F.col("free_month") == 1)
    qualifying = qualifying.select("address_id").distinct()
    rows = smb.join(qualifying, on="address_id", how="left_semi")
    return rows.select("tax_id10", "segment", "address_id", "unit_id").distinct()


def office_fiber_availability(terminations: DataFrame) -> DataFrame:
    """Per central office of the newest snapshot: terminations, occupied lines, vacant
    capacity and status counts. Rows differing only in load time count once."""
    rows = latest_inventory_snapshot(terminations).drop("loaded_at").distinct()
    occupied = _occupied()
    vacant_side = ~F.coalesce(occupied, F.lit(False))
    ports = F.col("free_ports")
    return rows.groupBy("central_office").agg(
        F.count(F.lit(1)).alias("n_terminations"),
        F.count(F.when(occupied, 1)).alias("n_with_line"),
        F.count(F.when(vacant_side & (ports > 0), 1)).alias("n_available"),
        F.count(F.when(vacant_side & (ports == 0), 1)).alias("n_full"),
        F.count(F.when(vacant_side & ports.isNull(), 1)).alias("n_unknown"),
        F.coalesce(F.sum(F.when(ports >= 0, ports)), F.lit(0)).cast("bigint").alias("free_ports_total"),
    )


def executive_prospect_load(smb: DataFrame, sales_portfolio: DataFrame) -> DataFrame:
    """Prospect companies per account executive (NULL: unowned or unnamed)."""
    companies = smb.select("tax_id10").distinct()
    owners = sales_owners(sales_portfolio).select("tax_id10", "account_executive")
    rows = companies.join(owners, on="tax_id10", how="left")
    return rows.groupBy("account_executive").agg(F.countDistinct("tax_id10").alias("n_companies"))


def unowned_prospects(smb: DataFrame, sales_portfolio: DataFrame) -> DataFrame:
    """Prospect (company, segment) pairs that no portfolio row covers."""
    owned = sales_owners(sales_portfolio).select("tax_id10")
    pairs = smb.select("tax_id10", "segment").distinct()
    return pairs.join(owned, on="tax_id10", how="left_anti")


def competitor_share_by_district(inventory: DataFrame, rival_presence: DataFrame, as_of: dt.date) -> DataFrame:
    """Per district: inventory addresses, those facing any rival, and those qualifying
    for the free month in the run month."""
    flags = competitor_coverage(rival_presence, as_of)
    any_rival = F.greatest(*[F.when(F.col(c) != 0, 1).otherwise(0) for c in RIVAL_FLAGS])
    free = F.greatest(*[F.when(F.col(c) != 0, 1).otherwise(0) for c in ("comp_2", "comp_4", "comp_7")])
    per_address = flags.groupBy("address_id").agg(
        F.max(any_rival).alias("has_rival"), F.max(free).alias("has_free_month")
    )
    addresses = inventory.where(F.col("address_id").isNotNull()).select("district", "address_id").distinct()
    rows = addresses.join(per_address, on="address_id", how="left")
    return rows.groupBy("district").agg(
        F.count(F.lit(1)).alias("n_addresses"),
        F.count(F.when(F.col("has_rival") == 1, 1)).alias("n_with_rival"),
        F.count(F.when(F.col("has_free_month") == 1, 1)).alias("n_free_month"),
    )


def rollout_age_distribution(inventory: DataFrame, build_projects: DataFrame, as_of: dt.date) -> DataFrame:
    """Inventory rows per rollout status and whole weeks since release."""
    # Counted per project first, so that a frequent or missing project is one row.
    counts = inventory.groupBy("project_id").agg(F.count(F.lit(1)).alias("n"))
    rows = join_rollout(counts, rollout_projects(build_projects))
    rows = rows.withColumn("weeks_since_release", weeks_since_release("release_date", as_of))
    return rows.groupBy("rollout_status", "weeks_since_release").agg(F.sum("n").alias("n_rows"))


def holdings_by_segment(smb: DataFrame, product_holdings: DataFrame) -> DataFrame:
    """Per target segment: prospect companies, those with holdings, and summed counts."""
    pairs = smb.select("tax_id10", "segment").distinct()
    holdings = holdings_by_company(product_holdings).withColumn("__held", F.lit(1))
    rows = pairs.join(holdings, on="tax_id10", how="left")
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in HOLDING_COUNTS]
    return rows.groupBy("segment").agg(
        F.countDistinct("tax_id10").alias("n_companies"),
        F.countDistinct(F.when(F.col("__held") == 1, F.col("tax_id10"))).alias("n_with_holdings"),
        *sums,
    )


def fiber_upsell_targets(smb: DataFrame, product_holdings: DataFrame) -> DataFrame:
    """Prospects without fiber holdings at premises whose empty termination has free
    ports."""
    with_fiber = holdings_by_company(product_holdings).where(F.col("n_fiber") > 0).select("tax_id10")
    rows = smb.where((F.col("line_id") == "") & (F.col("free_ports") > 0))
    rows = rows.join(with_fiber, on="tax_id10", how="left_anti")
    return rows.select("tax_id10", "segment", "address_id", "unit_id", "free_ports").distinct()


def top_holders_by_lines(terminations: DataFrame, line_products: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` holders with most distinct newest-snapshot lines carrying valid
    newest-period products; ties by holder id."""
    lines = (
        latest_inventory_snapshot(terminations)
        .where(_occupied())
        .select(F.col("line_id").alias("service_id"))
        .distinct()
    )
    contracts = filter_valid(latest_period_lines(line_products)).where(F.col("holder_tax_id").isNotNull())
    contracts = contracts.select("holder_tax_id", "service_id").distinct()
    counts = contracts.join(lines, on="service_id", how="left_semi").groupBy("holder_tax_id").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    # Distributed top-k: each partition keeps its best k rows before they are merged.
    top = counts.orderBy(F.col("n_lines").desc(), F.col("holder_tax_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_lines").desc(), F.col("holder_tax_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "holder_tax_id", "n_lines")


def company_footprint_summary(smb: DataFrame) -> DataFrame:
    """Per prospect company: premises, occupied lines there, and empty terminations."""
    return smb.groupBy("tax_id10").agg(
        F.countDistinct(_pair()).alias("n_premises"),
        F.countDistinct(F.when(_occupied(), F.col("line_id"))).alias("n_lines"),
        F.countDistinct(F.when(F.col("line_id") == "", _pair())).alias("n_empty"),
    )


def footprint_status_counts(inventory: DataFrame) -> DataFrame:
    """Inventory rows per district and fiber status, an empty line meaning no line."""
    line = F.when(_occupied(), F.col("line_id"))
    status = fiber_status(line, "free_ports")
    return inventory.groupBy("district", status.alias("status")).agg(F.count(F.lit(1)).alias("n_rows"))


def upcoming_releases(build_projects: DataFrame, inventory: DataFrame, as_of: dt.date) -> DataFrame:
    """Projects releasing after the run date, with the inventory rows they cover."""
    projects = rollout_projects(build_projects).where(F.col("release_date") > F.lit(as_of)).distinct()
    per_project = inventory.where(F.col("project_id").isNotNull()).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("n_inventory_rows")
    )
    per_project = per_project.select(F.col("project_id").cast("bigint").alias("project_id"), "n_inventory_rows")
    rows = projects.join(per_project, on="project_id", how="left")
    return rows.select(
        "project_id", "rollout_status", "release_date",
        F.coalesce("n_inventory_rows", F.lit(0)).cast("bigint").alias("n_inventory_rows"),
    )


def multi_company_premises(premises_register: DataFrame, k: int = 5) -> DataFrame:
    """Premises with at least ``k`` distinct registered companies."""
    rows = premises_register.select(
        lenient_int("address_id").alias("address_id"),
        lenient_int("unit_id").alias("unit_id"),
        pad_tax_id("tax_id").alias("tax_id10"),
    ).where(F.col("address_id").isNotNull() & F.col("unit_id").isNotNull() & F.col("tax_id10").isNotNull())
    counts = rows.groupBy("address_id", "unit_id").agg(F.countDistinct("tax_id10").alias("n_companies"))
    return counts.where(F.col("n_companies") >= k)


def speed_mix_by_segment(line_products: DataFrame) -> DataFrame:
    """Distinct service lines per holder segment and download speed, newest period."""
    rows = filter_valid(latest_period_lines(line_products))
    rows = rows.where(F.col("download_speed").isNotNull() & (F.col("download_speed") != ""))
    return rows.groupBy("holder_segment", "download_speed").agg(F.countDistinct("service_id").alias("n_lines"))


# Expected-result SQL (DuckDB) for the queries of this module.

PROSPECTS_BY_DISTRICT_SEGMENT_SQL = f"""
WITH {SMB_PREMISES_CTE}
SELECT district, segment, count(DISTINCT tax_id10) AS n_companies,
       count(DISTINCT (address_id, unit_id)) AS n_premises
FROM smb GROUP BY district, segment
"""

FREE_MONTH_PROSPECTS_SQL = f"""
WITH {SMB_PREMISES_CTE},
{RIVALS_CTE}
SELECT DISTINCT tax_id10, segment, address_id, unit_id FROM smb
WHERE address_id IN (SELECT address_id FROM rivals WHERE comp_2 <> 0 OR comp_4 <> 0 OR comp_7 <> 0)
"""

OFFICE_FIBER_AVAILABILITY_SQL = f"""
WITH t AS (
  SELECT DISTINCT * EXCLUDE (loaded_at) FROM terminations WHERE snapshot_date = {NEWEST_TERMINATIONS}
)
SELECT central_office, count(*) AS n_terminations,
  count(*) FILTER (WHERE length(line_id) > 0) AS n_with_line,
  count(*) FILTER (WHERE coalesce(length(line_id), 0) = 0 AND free_ports > 0) AS n_available,
  count(*) FILTER (WHERE coalesce(length(line_id), 0) = 0 AND free_ports = 0) AS n_full,
  count(*) FILTER (WHERE coalesce(length(line_id), 0) = 0 AND free_ports IS NULL) AS n_unknown,
  CAST(coalesce(sum(free_ports) FILTER (WHERE free_ports >= 0), 0) AS BIGINT) AS free_ports_total
FROM t GROUP BY central_office
"""

EXECUTIVE_PROSPECT_LOAD_SQL = f"""
WITH {SMB_PREMISES_CTE},
co AS (SELECT DISTINCT tax_id10 FROM smb),
so AS (SELECT {sql_pad('tax_id')} AS tax_id10, account_executive FROM sales_portfolio)
SELECT so.account_executive, count(DISTINCT co.tax_id10) AS n_companies
FROM co LEFT JOIN so ON so.tax_id10 = co.tax_id10
GROUP BY so.account_executive
"""

UNOWNED_PROSPECTS_SQL = f"""
WITH {SMB_PREMISES_CTE}
SELECT DISTINCT tax_id10, segment FROM smb
WHERE NOT EXISTS (SELECT 1 FROM sales_portfolio sp WHERE {sql_pad('sp.tax_id')} = smb.tax_id10)
"""

COMPETITOR_SHARE_BY_DISTRICT_SQL = f"""
WITH {NETWORK_INVENTORY_CTE},
{RIVALS_CTE},
a AS (SELECT DISTINCT district, address_id FROM inv WHERE address_id IS NOT NULL)
SELECT district, count(*) AS n_addresses,
  count(*) FILTER (WHERE address_id IN (SELECT address_id FROM rivals WHERE comp_1 <> 0 OR comp_2 <> 0
     OR comp_3 <> 0 OR comp_4 <> 0 OR comp_5 <> 0 OR comp_6 <> 0 OR comp_7 <> 0)) AS n_with_rival,
  count(*) FILTER (WHERE address_id IN (SELECT address_id FROM rivals
     WHERE comp_2 <> 0 OR comp_4 <> 0 OR comp_7 <> 0)) AS n_free_month
FROM a GROUP BY district
"""

ROLLOUT_AGE_DISTRIBUTION_SQL = f"""
WITH {NETWORK_INVENTORY_CTE}
SELECT b.rollout_status, {sql_weeks('b.release_date')} AS weeks_since_release, count(*) AS n_rows
FROM inv LEFT JOIN build_projects b ON b.project_id = inv.project_id
GROUP BY ALL
"""

HOLDINGS_BY_SEGMENT_SQL = f"""
WITH {SMB_PREMISES_CTE},
p AS (SELECT DISTINCT tax_id10, segment FROM smb),
h AS (
  SELECT {sql_pad('tax_id')} AS tax_id10, * EXCLUDE (tax_id, period)
  FROM product_holdings WHERE period = {NEWEST_HOLDINGS_PERIOD}
)
SELECT p.segment, count(DISTINCT p.tax_id10) AS n_companies,
  count(DISTINCT h.tax_id10) AS n_with_holdings,
  CAST(coalesce(sum(h.n_voice), 0) AS BIGINT) AS n_voice,
  CAST(coalesce(sum(h.n_mobile_broadband), 0) AS BIGINT) AS n_mobile_broadband,
  CAST(coalesce(sum(h.n_m2m), 0) AS BIGINT) AS n_m2m,
  CAST(coalesce(sum(h.n_fixed_line), 0) AS BIGINT) AS n_fixed_line,
  CAST(coalesce(sum(h.n_adsl), 0) AS BIGINT) AS n_adsl,
  CAST(coalesce(sum(h.n_fiber), 0) AS BIGINT) AS n_fiber,
  CAST(coalesce(sum(h.n_tv), 0) AS BIGINT) AS n_tv
FROM p LEFT JOIN h ON h.tax_id10 = p.tax_id10
GROUP BY p.segment
"""

FIBER_UPSELL_TARGETS_SQL = f"""
WITH {SMB_PREMISES_CTE}
SELECT DISTINCT tax_id10, segment, address_id, unit_id, free_ports FROM smb
WHERE line_id = '' AND free_ports > 0
  AND NOT EXISTS (SELECT 1 FROM product_holdings h WHERE h.period = {NEWEST_HOLDINGS_PERIOD}
                  AND {sql_pad('h.tax_id')} = smb.tax_id10 AND h.n_fiber > 0)
"""

TOP_HOLDERS_BY_LINES_SQL = f"""
WITH lines AS (
  SELECT DISTINCT line_id FROM terminations
  WHERE snapshot_date = {NEWEST_TERMINATIONS} AND length(line_id) > 0
),
c AS (
  SELECT holder_tax_id, count(DISTINCT service_id) AS n_lines FROM line_products
  WHERE period = {NEWEST_PRODUCTS_PERIOD} AND is_valid = 1 AND holder_tax_id IS NOT NULL
    AND service_id IN (SELECT line_id FROM lines)
  GROUP BY holder_tax_id
),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, holder_tax_id) AS INTEGER) AS rank,
             holder_tax_id, n_lines FROM c)
SELECT * FROM r WHERE rank <= 20
"""

COMPANY_FOOTPRINT_SUMMARY_SQL = f"""
WITH {SMB_PREMISES_CTE}
SELECT tax_id10, count(DISTINCT (address_id, unit_id)) AS n_premises,
  count(DISTINCT line_id) FILTER (WHERE length(line_id) > 0) AS n_lines,
  count(DISTINCT (address_id, unit_id)) FILTER (WHERE line_id = '') AS n_empty
FROM smb GROUP BY tax_id10
"""

FOOTPRINT_STATUS_COUNTS_SQL = f"""
WITH {NETWORK_INVENTORY_CTE}
SELECT district,
  CASE WHEN length(line_id) > 0 THEN 'Ocupada' WHEN free_ports > 0 THEN 'Disponible'
       WHEN free_ports = 0 THEN 'Sin Vacancia' WHEN free_ports IS NULL THEN 'No Disponible'
  END AS status,
  count(*) AS n_rows
FROM inv GROUP BY ALL
"""

UPCOMING_RELEASES_SQL = f"""
WITH {NETWORK_INVENTORY_CTE},
p AS (SELECT DISTINCT project_id, rollout_status, release_date FROM build_projects
      WHERE release_date > DATE '2024-06-15')
SELECT p.project_id, p.rollout_status, p.release_date,
  (SELECT count(*) FROM inv WHERE inv.project_id = p.project_id) AS n_inventory_rows
FROM p
"""

MULTI_COMPANY_PREMISES_SQL = f"""
WITH r AS (
  SELECT {sql_int('address_id')} AS address_id, {sql_int('unit_id')} AS unit_id,
         {sql_pad('tax_id')} AS tax_id10
  FROM premises_register
)
SELECT address_id, unit_id, count(DISTINCT tax_id10) AS n_companies FROM r
WHERE address_id IS NOT NULL AND unit_id IS NOT NULL AND tax_id10 IS NOT NULL
GROUP BY address_id, unit_id HAVING count(DISTINCT tax_id10) >= 5
"""

SPEED_MIX_BY_SEGMENT_SQL = f"""
SELECT holder_segment, download_speed, count(DISTINCT service_id) AS n_lines
FROM line_products
WHERE period = {NEWEST_PRODUCTS_PERIOD} AND is_valid = 1
  AND download_speed IS NOT NULL AND download_speed <> ''
GROUP BY holder_segment, download_speed
"""


def sellable_vacancy_by_district(inventory: DataFrame, build_projects: DataFrame, as_of: dt.date) -> DataFrame:
    """Per district: empty terminations of the deduplicated inventory with free ports
    whose build project is released by the run date (status 'LIBERADO' in any case,
    release date unknown or not after the run date), and their summed free ports."""
    status = F.upper(F.trim(F.col("rollout_status")))
    released = rollout_projects(build_projects).where(
        (status == "LIBERADO") & F.coalesce(F.col("release_date") <= F.lit(as_of), F.lit(True))
    ).select("project_id")
    vacant = inventory.where((F.col("line_id") == "") & (F.col("free_ports") > 0))
    ready = vacant.join(released, on="project_id", how="left_semi")
    return ready.groupBy("district").agg(
        F.count(F.lit(1)).alias("n_terminations"),
        F.sum("free_ports").cast("bigint").alias("free_ports"),
    )


# ---------------------------------------------------------------------------------------
# Approximate summaries: fixed-size sketches per group, merged across partitions, so the
# memory per group does not grow with the number of rows or distinct values.


def approx_lines_by_district(terminations: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct occupied lines per district of the newest snapshot
    (HyperLogLog++; 0 for a district without lines)."""
    rows = latest_inventory_snapshot(terminations)
    line = F.when(_occupied(), F.col("line_id"))
    return rows.groupBy("district").agg(
        F.approx_count_distinct(line, relative_error).cast("double").alias("n_lines_estimate")
    )


def approx_free_ports_quantiles(terminations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of free ports (0 or more) per central
    office of the newest snapshot; each estimate is a value of the group whose rank is
    within 1/accuracy of the group size of the exact rank."""
    rows = latest_inventory_snapshot(terminations).where(F.col("free_ports") >= 0)
    q = F.percentile_approx("free_ports", [0.5, 0.9], accuracy)
    return rows.groupBy("central_office").agg(q.alias("__q")).select(
        "central_office", F.col("__q")[0].cast("int").alias("p50"), F.col("__q")[1].cast("int").alias("p90")
    )

SELLABLE_VACANCY_BY_DISTRICT_SQL = f"""
WITH {NETWORK_INVENTORY_CTE}
SELECT district, count(*) AS n_terminations, CAST(sum(free_ports) AS BIGINT) AS free_ports
FROM inv
WHERE line_id = '' AND free_ports > 0
  AND project_id IN (SELECT project_id FROM build_projects
                     WHERE upper(trim(rollout_status)) = 'LIBERADO'
                       AND coalesce(release_date <= DATE '2024-06-15', true))
GROUP BY district
"""
