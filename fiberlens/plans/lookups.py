"""The lookups the footprint joins to its inventory, each reduced before joining.

Lookups that are not unique on their key are kept that way on purpose: only exact
copies are removed, so conflicting source rows remain visible in the footprint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiberlens.functions.keys import format_tax_id, lenient_int, pad_tax_id
from fiberlens.functions.status import default_flags, fiber_status, free_month_flag, weeks_since_release
from fiberlens.operators.relational import collect_sets, filter_target_segments, filter_valid
from fiberlens.plans.oracle import (
    CONTRACTED_SERVICES_CTE,
    NEWEST_HOLDINGS_PERIOD,
    NEWEST_PRODUCTS_PERIOD,
    NEWEST_TERMINATIONS,
    PREMISES_COMPANIES_CTE,
    RIVALS_CTE,
    RUN_MONTH,
    TARGET_SEGMENTS_SQL,
    sql_display,
    sql_int,
    sql_pad,
    sql_weeks,
)
from fiberlens.rules import HOLDING_COUNTS, RIVAL_FLAGS, SALES_ROLES, TARGET_SEGMENTS
from fiberlens.sources.snapshots import latest_snapshot, run_month_rows


# ---------------------------------------------------------------------------------------
# Premises register


def registered_premises(premises_register: DataFrame) -> DataFrame:
    """Distinct typed (address_id, unit_id) pairs with any registered company."""
    return premises_register.select(
        lenient_int("address_id").alias("address_id"), lenient_int("unit_id").alias("unit_id")
    ).distinct()


def premises_companies(premises_register: DataFrame) -> DataFrame:
    """Distinct (padded tax id, typed address id, typed unit id) of the register."""
    return premises_register.select(
        pad_tax_id("tax_id").alias("tax_id10"),
        lenient_int("address_id").alias("address_id"),
        lenient_int("unit_id").alias("unit_id"),
    ).distinct()


def tax_id_forms(premises_register: DataFrame) -> DataFrame:
    """Padded and display forms of every distinct registered tax id as stored."""
    ids = premises_register.select("tax_id").where(F.col("tax_id").isNotNull()).distinct()
    padded = pad_tax_id("tax_id")
    return ids.select("tax_id", padded.alias("tax_id10"), format_tax_id(padded).alias("tax_id_display"))


# ---------------------------------------------------------------------------------------
# Line products


def latest_period_lines(line_products: DataFrame) -> DataFrame:
    """Every line product row of the newest period, as stored."""
    return latest_snapshot(line_products, "period")


def valid_line_products(line_products: DataFrame) -> DataFrame:
    """Valid (is_valid = 1) product rows of the newest period."""
    return filter_valid(latest_period_lines(line_products)).select(
        "service_id", "holder_tax_id", "holder_segment", "product_family", "download_speed"
    )


def contracted_services(line_products: DataFrame) -> DataFrame:
    """Per (service, holder, holder segment) of the newest period's valid rows: the
    rendered sets of product families and download speeds.

    The sets are built with partial aggregation, so a holder owning a large share of
    all lines is reduced on the map side before the shuffle."""
    return collect_sets(
        valid_line_products(line_products),
        ["service_id", "holder_tax_id", "holder_segment"],
        {"contracted_products": "product_family", "contracted_speeds": "download_speed"},
    )


# ---------------------------------------------------------------------------------------
# Rival presence


def run_month_rivals(rival_presence: DataFrame, as_of: dt.date) -> DataFrame:
    """Rival presence rows of the run month as stored; fails when the month is absent."""
    return run_month_rows(rival_presence, "month", as_of, "rival_presence")


def competitor_coverage(rival_presence: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct run-month rival rows with unknown (NULL) rival flags read as absent."""
    rows = run_month_rivals(rival_presence, as_of)
    flags = [expr.alias(name) for name, expr in default_flags(*RIVAL_FLAGS).items()]
    return rows.select(
        F.col("address_id").cast("bigint").alias("address_id"), *flags,
        F.col("has_competitor").cast("int").alias("has_competitor"),
    ).distinct()


def address_free_month(rival_presence: DataFrame, as_of: dt.date) -> DataFrame:
    """Free-month eligibility of each distinct run-month rival row."""
    cov = competitor_coverage(rival_presence, as_of)
    return cov.select(
        "address_id", "comp_2", "comp_4", "comp_7",
        free_month_flag("comp_2", "comp_4", "comp_7").alias("free_month"),
    )


# ---------------------------------------------------------------------------------------
# Build projects


def rollout_projects(build_projects: DataFrame) -> DataFrame:
    """(project_id, rollout_status, release_date) per build project row, as stored."""
    return build_projects.select(
        F.col("project_id").cast("bigint").alias("project_id"),
        "rollout_status",
        F.col("release_date").cast("date").alias("release_date"),
    )


def project_release_weeks(build_projects: DataFrame, as_of: dt.date) -> DataFrame:
    """Whole weeks since release at the run date for every project row."""
    return rollout_projects(build_projects).withColumn(
        "weeks_since_release", weeks_since_release("release_date", as_of)
    )


# ---------------------------------------------------------------------------------------
# Company lookups


def run_month_segments(company_segments: DataFrame, as_of: dt.date) -> DataFrame:
    """Run-month (tax_id10, segment) rows as stored; fails when the month is absent."""
    rows = run_month_rows(company_segments, "month", as_of, "company_segments")
    return rows.select("tax_id10", "segment")


def target_segment_companies(
    company_segments: DataFrame, as_of: dt.date, segments: tuple[str, ...] = TARGET_SEGMENTS
) -> DataFrame:
    """Distinct run-month companies whose segment is exactly a targeted one."""
    return filter_target_segments(run_month_segments(company_segments, as_of), segments).distinct()


def company_names(legal_names: DataFrame) -> DataFrame:
    """Distinct (tax_id10, legal_name) exactly as stored."""
    return legal_names.select("tax_id10", "legal_name").distinct()


def sales_owners(sales_portfolio: DataFrame) -> DataFrame:
    """Padded subsidiary tax id and the five sales roles, one row per portfolio row."""
    return sales_portfolio.select(pad_tax_id("tax_id").alias("tax_id10"), *SALES_ROLES)


def holdings_by_company(product_holdings: DataFrame) -> DataFrame:
    """Padded tax id and the seven product counts of the newest period, one row per
    source row (neither summed nor deduplicated)."""
    rows = latest_snapshot(product_holdings, "period")
    return rows.select(
        pad_tax_id("tax_id").alias("tax_id10"), *[F.col(c).cast("int").alias(c) for c in HOLDING_COUNTS]
    )


# ---------------------------------------------------------------------------------------
# Termination status


def termination_fiber_status(terminations: DataFrame) -> DataFrame:
    """Fiber status of every newest-snapshot termination under both line rules."""
    rows = latest_snapshot(terminations, "snapshot_date")
    return rows.select(
        "line_id", "address_id", "unit_id", "free_ports",
        fiber_status("line_id", "free_ports").alias("fiber_status"),
        fiber_status("line_id", "free_ports", blank_is_vacant=True).alias("fiber_status_blank_vacant"),
    )


# Expected-result SQL (DuckDB) for the queries of this module.

REGISTERED_PREMISES_SQL = f"""
SELECT DISTINCT {sql_int('address_id')} AS address_id, {sql_int('unit_id')} AS unit_id
FROM premises_register
"""

PREMISES_COMPANIES_SQL = f"""
WITH {PREMISES_COMPANIES_CTE}
SELECT * FROM pc
"""

TAX_ID_FORMS_SQL = f"""
SELECT tax_id, {sql_pad('tax_id')} AS tax_id10, {sql_display(sql_pad('tax_id'))} AS tax_id_display
FROM (SELECT DISTINCT tax_id FROM premises_register WHERE tax_id IS NOT NULL)
"""

LATEST_PERIOD_LINES_SQL = f"""
SELECT * FROM line_products WHERE period = {NEWEST_PRODUCTS_PERIOD}
"""

VALID_LINE_PRODUCTS_SQL = f"""
SELECT service_id, holder_tax_id, holder_segment, product_family, download_speed
FROM line_products WHERE period = {NEWEST_PRODUCTS_PERIOD} AND is_valid = 1
"""

CONTRACTED_SERVICES_SQL = f"""
WITH {CONTRACTED_SERVICES_CTE}
SELECT * FROM cs
"""

RUN_MONTH_RIVALS_SQL = f"""
SELECT * FROM rival_presence WHERE month = {RUN_MONTH}
"""

COMPETITOR_COVERAGE_SQL = f"""
WITH {RIVALS_CTE}
SELECT * FROM rivals
"""

ADDRESS_FREE_MONTH_SQL = f"""
WITH {RIVALS_CTE}
SELECT address_id, comp_2, comp_4, comp_7,
       CASE WHEN comp_2 <> 0 OR comp_4 <> 0 OR comp_7 <> 0 THEN 1 ELSE 0 END AS free_month
FROM rivals
"""

ROLLOUT_PROJECTS_SQL = """
SELECT project_id, rollout_status, CAST(release_date AS DATE) AS release_date FROM build_projects
"""

PROJECT_RELEASE_WEEKS_SQL = f"""
SELECT project_id, rollout_status, release_date, {sql_weeks('release_date')} AS weeks_since_release
FROM build_projects
"""

RUN_MONTH_SEGMENTS_SQL = f"""
SELECT tax_id10, segment FROM company_segments WHERE month = {RUN_MONTH}
"""

TARGET_SEGMENT_COMPANIES_SQL = f"""
SELECT DISTINCT tax_id10, segment FROM company_segments
WHERE month = {RUN_MONTH} AND segment IN {TARGET_SEGMENTS_SQL}
"""

COMPANY_NAMES_SQL = """
SELECT DISTINCT tax_id10, legal_name FROM legal_names
"""

SALES_OWNERS_SQL = f"""
SELECT {sql_pad('tax_id')} AS tax_id10, manager, deputy_manager, sales_head, supervisor, account_executive
FROM sales_portfolio
"""

HOLDINGS_BY_COMPANY_SQL = f"""
SELECT {sql_pad('tax_id')} AS tax_id10, n_voice, n_mobile_broadband, n_m2m, n_fixed_line,
       n_adsl, n_fiber, n_tv
FROM product_holdings WHERE period = {NEWEST_HOLDINGS_PERIOD}
"""

TERMINATION_FIBER_STATUS_SQL = f"""
SELECT line_id, address_id, unit_id, free_ports,
  CASE WHEN line_id IS NOT NULL THEN 'Ocupada'
       WHEN free_ports > 0 THEN 'Disponible'
       WHEN free_ports = 0 THEN 'Sin Vacancia'
       WHEN free_ports IS NULL THEN 'No Disponible' END AS fiber_status,
  CASE WHEN line_id IS NOT NULL AND line_id <> '' THEN 'Ocupada'
       WHEN free_ports > 0 THEN 'Disponible'
       WHEN free_ports = 0 THEN 'Sin Vacancia'
       WHEN free_ports IS NULL THEN 'No Disponible' END AS fiber_status_blank_vacant
FROM terminations WHERE snapshot_date = {NEWEST_TERMINATIONS}
"""
