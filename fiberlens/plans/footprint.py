"""The daily fiber footprint of small and medium businesses, and its building blocks.

Plan shape, chosen for large inputs:

* The company side is built first and is small: register pairs joined to the run
  month's targeted segments, then the three company lookups (legal names, sales owners,
  holdings). All four joins are keyed on the padded tax id, so the company side is
  shuffled once and the later joins reuse that partitioning.
* The deduplicated inventory meets the company side in one inner join on the
  premises pair. That join is also the register check: a premises with a company in a
  targeted segment is registered, so no separate semi-join is needed.
* Rivals are joined to the register's three columns, since they belong to an address.
* Only then are the line and project lookups added, to the already reduced rows.
* Exact copies are removed from each lookup before it is joined (conflicting rows are
  kept). Inventory survivors are unique and every output column comes from one of the
  joined rows, so the joined rows are already distinct: no distinct over the wide
  48-column result, and no shuffle of it, is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiberlens.functions.keys import format_tax_id
from fiberlens.functions.status import (
    commercial_flag,
    fiber_status,
    free_month_flag,
    stamp_run_date,
    weeks_since_release,
)
from fiberlens.operators.joins import (
    join_competitors,
    join_holdings,
    join_legal_name,
    join_premises_companies,
    join_registered_premises,
    join_rollout,
    join_sales_portfolio,
    join_segment,
    join_subscriptions,
)
from fiberlens.operators.relational import filter_target_segments
from fiberlens.plans.inventory import network_inventory
from fiberlens.plans.lookups import (
    company_names,
    competitor_coverage,
    contracted_services,
    holdings_by_company,
    premises_companies,
    registered_premises,
    rollout_projects,
    run_month_segments,
    sales_owners,
)
from fiberlens.plans.oracle import (
    CONTRACTED_SERVICES_CTE,
    NETWORK_INVENTORY_CTE,
    NEWEST_HOLDINGS_PERIOD,
    PREMISES_COMPANIES_CTE,
    RIVALS_CTE,
    SMB_PREMISES_CTE,
    sql_int,
    sql_pad,
    sql_weeks,
)
from fiberlens.rules import HOLDING_COUNTS, RIVAL_FLAGS, SALES_ROLES, Rules

# Output of the daily footprint: (column, Spark type), in publication order.
FOOTPRINT_SCHEMA: tuple[tuple[str, str], ...] = (
    ("tax_id10", "string"),
    ("tax_id_display", "string"),
    ("segment", "string"),
    ("legal_name", "string"),
    *((c, "int") for c in HOLDING_COUNTS),
    ("street", "string"),
    ("street_number", "string"),
    ("complement", "string"),
    ("apartment", "string"),
    ("district", "string"),
    ("central_office", "string"),
    ("latitude", "decimal(24,20)"),
    ("longitude", "decimal(24,20)"),
    ("project_id", "int"),
    ("rollout_status", "string"),
    ("weeks_since_release", "int"),
    ("release_date", "date"),
    ("fiber_status", "string"),
    ("free_ports", "int"),
    ("line_id", "string"),
    ("contracted_products", "string"),
    ("contracted_speeds", "string"),
    ("holder_tax_id", "string"),
    ("holder_segment", "string"),
    ("address_id", "int"),
    ("unit_id", "int"),
    ("has_competitor", "int"),
    *((c, "int") for c in RIVAL_FLAGS),
    ("free_month", "int"),
    *((c, "string") for c in SALES_ROLES),
    ("is_commercial", "int"),
    ("run_date", "date"),
)

FOOTPRINT_COLUMNS = tuple(name for name, _ in FOOTPRINT_SCHEMA)

_REGISTERED = "__registered"


def target_companies_at_premises(
    premises_register: DataFrame, company_segments: DataFrame, as_of: dt.date, rules: Rules = Rules()
) -> DataFrame:
    """Register pairs (padded tax id, premises) of companies whose run-month segment is
    targeted, one row per pair and matching segment row."""
    segments = filter_target_segments(run_month_segments(company_segments, as_of), rules.target_segments)
    return join_segment(premises_companies(premises_register), segments, how="inner")


def _prospect_join(terminations, premises_register, company_segments, as_of, rules):
    companies = target_companies_at_premises(premises_register, company_segments, as_of, rules)
    return join_premises_companies(network_inventory(terminations, rules), companies, how="inner")


def smb_premises(
    terminations: DataFrame,
    premises_register: DataFrame,
    company_segments: DataFrame,
    as_of: dt.date,
    rules: Rules = Rules(),
) -> DataFrame:
    """Targeted companies registered at premises of the deduplicated inventory, with
    their segment, display tax id and the inventory row's line, street and district."""
    rows = _prospect_join(terminations, premises_register, company_segments, as_of, rules)
    return rows.select(
        "tax_id10",
        format_tax_id("tax_id10").alias("tax_id_display"),
        "segment", "address_id", "unit_id", "line_id", "street", "district",
    ).distinct()


def smb_rows(
    terminations: DataFrame,
    premises_register: DataFrame,
    company_segments: DataFrame,
    as_of: dt.date,
    rules: Rules = Rules(),
) -> DataFrame:
    """Distinct prospect rows: smb_premises plus the inventory row's free ports."""
    rows = _prospect_join(terminations, premises_register, company_segments, as_of, rules)
    return rows.select(
        "tax_id10", "segment", "address_id", "unit_id", "line_id", "street", "district", "free_ports"
    ).distinct()


def smb_companies(smb: DataFrame) -> DataFrame:
    """Distinct padded tax ids of prospect rows."""
    return smb.select("tax_id10").distinct()


def smb_sales_owners(smb: DataFrame, sales_portfolio: DataFrame) -> DataFrame:
    """Sales owners of each prospect company; NULL roles when none."""
    rows = join_sales_portfolio(smb_companies(smb), sales_owners(sales_portfolio))
    return rows.select("tax_id10", *SALES_ROLES).distinct()


def smb_holdings(smb: DataFrame, product_holdings: DataFrame) -> DataFrame:
    """Newest-period product counts of each prospect company; NULL when none."""
    rows = join_holdings(smb_companies(smb), holdings_by_company(product_holdings))
    return rows.select("tax_id10", *HOLDING_COUNTS).distinct()


def footprint_line_contracts(inventory: DataFrame, line_products: DataFrame) -> DataFrame:
    """Each inventory row with the valid contracts of its line (NULL when none)."""
    rows = join_subscriptions(inventory, contracted_services(line_products))
    return rows.select(
        "line_id", "address_id", "unit_id", "holder_tax_id", "holder_segment",
        "contracted_products", "contracted_speeds",
    )


def footprint_competition(inventory: DataFrame, rival_presence: DataFrame, as_of: dt.date) -> DataFrame:
    """Each inventory row with its address's run-month rival flags and free-month flag."""
    rows = join_competitors(inventory, competitor_coverage(rival_presence, as_of))
    return rows.select(
        "line_id", "address_id", "unit_id", "has_competitor", *RIVAL_FLAGS,
        free_month_flag("comp_2", "comp_4", "comp_7").alias("free_month"),
    )


def footprint_rollout(inventory: DataFrame, build_projects: DataFrame, as_of: dt.date) -> DataFrame:
    """Each inventory row with its project's status, release date and release age."""
    rows = join_rollout(inventory, rollout_projects(build_projects))
    return rows.select(
        "line_id", "address_id", "unit_id", "project_id", "rollout_status", "release_date",
        weeks_since_release("release_date", as_of).alias("weeks_since_release"),
    )


def premises_commercial_flag(
    inventory: DataFrame, premises_register: DataFrame, line_products: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Each inventory row flagged commercial when its premises are registered or its
    line holder's segment is a business segment."""
    registered = registered_premises(premises_register).withColumn(_REGISTERED, F.lit(1))
    rows = join_subscriptions(inventory, contracted_services(line_products))
    rows = join_premises_companies(rows, registered)
    return rows.select(
        "line_id", "address_id", "unit_id", "holder_tax_id", "holder_segment",
        commercial_flag(_REGISTERED, "holder_segment", rules.business_holder_segments).alias("is_commercial"),
    )


def inventory_at_registered_premises(inventory: DataFrame, premises_register: DataFrame) -> DataFrame:
    """Inventory rows at premises with at least one registered company, each once."""
    return join_registered_premises(inventory, registered_premises(premises_register))


def fiber_footprint(
    terminations: DataFrame,
    premises_register: DataFrame,
    line_products: DataFrame,
    rival_presence: DataFrame,
    build_projects: DataFrame,
    company_segments: DataFrame,
    legal_names: DataFrame,
    sales_portfolio: DataFrame,
    product_holdings: DataFrame,
    as_of: dt.date,
    rules: Rules = Rules(),
) -> DataFrame:
    """The daily footprint: one row per surviving inventory row and targeted company
    at its premises, with contracts, rivals, rollout, holdings and sales owners.

    Conflicting lookup rows multiply the result; exact copies never appear, because
    each lookup is reduced to distinct rows before it is joined.
    """
    segments = filter_target_segments(run_month_segments(company_segments, as_of), rules.target_segments)
    # The register comes last: only there can one company have very many rows, and Spark
    # splits a hot key in a join that no other join's partitioning depends on.
    companies = join_legal_name(segments.distinct(), company_names(legal_names))
    companies = join_sales_portfolio(companies, sales_owners(sales_portfolio).distinct())
    companies = join_holdings(companies, holdings_by_company(product_holdings).distinct())
    # Rivals belong to an address, so they join the register's few columns, not the wide rows.
    registered = join_competitors(premises_companies(premises_register), competitor_coverage(rival_presence, as_of))
    companies = join_segment(registered, companies, how="inner").withColumn(_REGISTERED, F.lit(1))

    rows = join_premises_companies(network_inventory(terminations, rules), companies, how="inner")
    rows = join_subscriptions(rows, contracted_services(line_products))
    rows = join_rollout(rows, rollout_projects(build_projects).distinct())

    derived = {
        "tax_id_display": format_tax_id("tax_id10"),
        "weeks_since_release": weeks_since_release("release_date", as_of),
        "fiber_status": fiber_status("line_id", "free_ports", rules.blank_is_vacant),
        "free_month": free_month_flag(*rules.free_month_rivals),
        "is_commercial": commercial_flag(_REGISTERED, "holder_segment", rules.business_holder_segments),
        "run_date": stamp_run_date(as_of),
    }
    rows = rows.withColumns(derived).where(F.col("is_commercial") == 1)
    typed = [F.col(name).cast(data_type).alias(name) for name, data_type in FOOTPRINT_SCHEMA]
    return rows.select(*typed)


# Expected-result SQL (DuckDB) for the queries of this module.

SMB_PREMISES_SQL = f"""
WITH {SMB_PREMISES_CTE}
SELECT DISTINCT tax_id10, tax_id_display, segment, address_id, unit_id, line_id, street, district
FROM smb
"""

SMB_SALES_OWNERS_SQL = f"""
WITH {SMB_PREMISES_CTE},
co AS (SELECT DISTINCT tax_id10 FROM smb),
so AS (
  SELECT {sql_pad('tax_id')} AS tax_id10, manager, deputy_manager, sales_head, supervisor,
         account_executive FROM sales_portfolio
)
SELECT DISTINCT co.tax_id10, so.manager, so.deputy_manager, so.sales_head, so.supervisor,
       so.account_executive
FROM co LEFT JOIN so ON so.tax_id10 = co.tax_id10
"""

SMB_HOLDINGS_SQL = f"""
WITH {SMB_PREMISES_CTE},
co AS (SELECT DISTINCT tax_id10 FROM smb),
h AS (
  SELECT {sql_pad('tax_id')} AS tax_id10, n_voice, n_mobile_broadband, n_m2m, n_fixed_line,
         n_adsl, n_fiber, n_tv
  FROM product_holdings WHERE period = {NEWEST_HOLDINGS_PERIOD}
)
SELECT DISTINCT co.tax_id10, h.n_voice, h.n_mobile_broadband, h.n_m2m, h.n_fixed_line,
       h.n_adsl, h.n_fiber, h.n_tv
FROM co LEFT JOIN h ON h.tax_id10 = co.tax_id10
"""

FOOTPRINT_LINE_CONTRACTS_SQL = f"""
WITH {NETWORK_INVENTORY_CTE},
{CONTRACTED_SERVICES_CTE}
SELECT inv.line_id, inv.address_id, inv.unit_id, cs.holder_tax_id, cs.holder_segment,
       cs.contracted_products, cs.contracted_speeds
FROM inv LEFT JOIN cs ON cs.service_id = inv.line_id
"""

FOOTPRINT_COMPETITION_SQL = f"""
WITH {NETWORK_INVENTORY_CTE},
{RIVALS_CTE}
SELECT inv.line_id, inv.address_id, inv.unit_id, r.has_competitor,
       r.comp_1, r.comp_2, r.comp_3, r.comp_4, r.comp_5, r.comp_6, r.comp_7,
       CASE WHEN r.comp_2 <> 0 OR r.comp_4 <> 0 OR r.comp_7 <> 0 THEN 1 ELSE 0 END AS free_month
FROM inv LEFT JOIN rivals r ON r.address_id = inv.address_id
"""

FOOTPRINT_ROLLOUT_SQL = f"""
WITH {NETWORK_INVENTORY_CTE}
SELECT inv.line_id, inv.address_id, inv.unit_id, inv.project_id, b.rollout_status,
       b.release_date, {sql_weeks('b.release_date')} AS weeks_since_release
FROM inv LEFT JOIN build_projects b ON b.project_id = inv.project_id
"""

PREMISES_COMMERCIAL_FLAG_SQL = f"""
WITH {NETWORK_INVENTORY_CTE},
{CONTRACTED_SERVICES_CTE},
reg AS (
  SELECT DISTINCT {sql_int('address_id')} AS address_id, {sql_int('unit_id')} AS unit_id
  FROM premises_register
)
SELECT inv.line_id, inv.address_id, inv.unit_id, cs.holder_tax_id, cs.holder_segment,
       CASE WHEN reg.address_id IS NOT NULL
              OR cs.holder_segment IN ('Corporaciones', 'Gran Empresa', 'Mediana', 'Pequeña', 'Micro')
            THEN 1 ELSE 0 END AS is_commercial
FROM inv
LEFT JOIN cs ON cs.service_id = inv.line_id
LEFT JOIN reg ON reg.address_id = inv.address_id AND reg.unit_id = inv.unit_id
"""

INVENTORY_AT_REGISTERED_PREMISES_SQL = f"""
WITH {NETWORK_INVENTORY_CTE},
reg AS (
  SELECT DISTINCT {sql_int('address_id')} AS address_id, {sql_int('unit_id')} AS unit_id
  FROM premises_register
)
SELECT inv.* FROM inv
WHERE EXISTS (SELECT 1 FROM reg WHERE reg.address_id = inv.address_id AND reg.unit_id = inv.unit_id)
"""

# Written as a chain of joins from the inventory, including a separate register check,
# so that it also confirms the register check is implied by the company join.
DAILY_FIBER_FOOTPRINT_SQL = f"""
WITH {NETWORK_INVENTORY_CTE},
{PREMISES_COMPANIES_CTE},
{CONTRACTED_SERVICES_CTE},
{RIVALS_CTE},
reg AS (
  SELECT DISTINCT {sql_int('address_id')} AS address_id, {sql_int('unit_id')} AS unit_id
  FROM premises_register
),
seg AS (SELECT tax_id10, segment FROM company_segments WHERE month = DATE '2024-06-01'),
names AS (SELECT DISTINCT tax_id10, legal_name FROM legal_names),
so AS (
  SELECT {sql_pad('tax_id')} AS tax_id10, manager, deputy_manager, sales_head, supervisor,
         account_executive FROM sales_portfolio
),
h AS (
  SELECT {sql_pad('tax_id')} AS tax_id10, n_voice, n_mobile_broadband, n_m2m, n_fixed_line,
         n_adsl, n_fiber, n_tv
  FROM product_holdings WHERE period = {NEWEST_HOLDINGS_PERIOD}
),
j AS (
  SELECT inv.*, reg.address_id AS reg_address, cs.holder_tax_id, cs.holder_segment,
         cs.contracted_products, cs.contracted_speeds, r.has_competitor, r.comp_1, r.comp_2,
         r.comp_3, r.comp_4, r.comp_5, r.comp_6, r.comp_7, b.rollout_status, b.release_date,
         pc.tax_id10, seg.segment, names.legal_name, so.manager, so.deputy_manager,
         so.sales_head, so.supervisor, so.account_executive, h.n_voice, h.n_mobile_broadband,
         h.n_m2m, h.n_fixed_line, h.n_adsl, h.n_fiber, h.n_tv
  FROM inv
  JOIN reg ON reg.address_id = inv.address_id AND reg.unit_id = inv.unit_id
  LEFT JOIN cs ON cs.service_id = inv.line_id
  LEFT JOIN rivals r ON r.address_id = inv.address_id
  LEFT JOIN build_projects b ON b.project_id = inv.project_id
  LEFT JOIN pc ON pc.address_id = inv.address_id AND pc.unit_id = inv.unit_id
  LEFT JOIN seg ON seg.tax_id10 = pc.tax_id10
  LEFT JOIN names ON names.tax_id10 = pc.tax_id10
  LEFT JOIN so ON so.tax_id10 = pc.tax_id10
  LEFT JOIN h ON h.tax_id10 = pc.tax_id10
)
SELECT DISTINCT tax_id10,
  CASE WHEN regexp_full_match(substr(tax_id10, 1, 9), '[0-9]{{9}}')
       THEN CAST(CAST(substr(tax_id10, 1, 9) AS BIGINT) AS VARCHAR) || '-' || substr(tax_id10, 10, 1)
  END AS tax_id_display,
  segment, legal_name, n_voice, n_mobile_broadband, n_m2m, n_fixed_line, n_adsl, n_fiber, n_tv,
  street, street_number, complement, apartment, district, central_office, latitude, longitude,
  project_id, rollout_status, {sql_weeks('release_date')} AS weeks_since_release,
  release_date,
  CASE WHEN line_id IS NOT NULL THEN 'Ocupada' WHEN free_ports > 0 THEN 'Disponible'
       WHEN free_ports = 0 THEN 'Sin Vacancia' WHEN free_ports IS NULL THEN 'No Disponible'
  END AS fiber_status,
  free_ports, line_id, contracted_products, contracted_speeds, holder_tax_id, holder_segment,
  address_id, unit_id, has_competitor, comp_1, comp_2, comp_3, comp_4, comp_5, comp_6, comp_7,
  CASE WHEN comp_2 <> 0 OR comp_4 <> 0 OR comp_7 <> 0 THEN 1 ELSE 0 END AS free_month,
  manager, deputy_manager, sales_head, supervisor, account_executive,
  CASE WHEN reg_address IS NOT NULL
         OR holder_segment IN ('Corporaciones', 'Gran Empresa', 'Mediana', 'Pequeña', 'Micro')
       THEN 1 ELSE 0 END AS is_commercial,
  DATE '2024-06-15' AS run_date
FROM j
WHERE segment IN ('MEDIANA', 'PEQUEÑA', 'MICRO')
"""
