"""DuckDB SQL fragments for the expected-result queries that check the Spark plans.

Each query module states what a dataset contains as plain SQL over the raw source
tables (registered as views under their own names), built from these fragments. The
run date of the SQL is the default run date, 2024-06-15.
"""

from __future__ import annotations


def sql_int(x: str) -> str:
    """Lenient int: trimmed, optional sign, fraction after '.' dropped, else NULL."""
    return f"TRY_CAST(regexp_extract(trim({x}), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)"


def sql_decimal(x: str) -> str:
    """Lenient decimal(24,20): a plain decimal number in range, else NULL."""
    return (
        f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+([.][0-9]+)?') "
        f"THEN TRY_CAST(trim({x}) AS DECIMAL(24,20)) END"
    )


def sql_pad(x: str) -> str:
    """Last ten characters of ten zeros followed by the id."""
    return f"right('0000000000' || {x}, 10)"


def sql_display(x: str) -> str:
    """Display form of a padded tax id."""
    return (
        f"CASE WHEN regexp_full_match(substr({x}, 1, 9), '[0-9]{{9}}') "
        f"THEN CAST(CAST(substr({x}, 1, 9) AS BIGINT) AS VARCHAR) || '-' || substr({x}, 10, 1) END"
    )


def sql_set(x: str) -> str:
    """Aggregate: distinct non-NULL values sorted, rendered '[a, b]', '[]' if none."""
    return f"'[' || coalesce(string_agg(DISTINCT {x}, ', ' ORDER BY {x}), '') || ']'"


def sql_weeks(release: str, as_of: str = "DATE '2024-06-15'") -> str:
    """Whole weeks from release to the run date, rounded up."""
    return f"CAST(ceil(date_diff('day', {release}, {as_of}) / 7.0) AS INTEGER)"


NEWEST_TERMINATIONS = "(SELECT max(snapshot_date) FROM terminations)"
NEWEST_PRODUCTS_PERIOD = "(SELECT max(period) FROM line_products)"
NEWEST_HOLDINGS_PERIOD = "(SELECT max(period) FROM product_holdings)"
RUN_DATE = "DATE '2024-06-15'"
RUN_MONTH = "DATE '2024-06-01'"

INVENTORY_ORDER = (
    "street, street_number, complement, apartment, project_id, latitude, longitude, "
    "district, central_office, address_id, unit_id, free_ports, line_id"
)
INVENTORY_ORDER_NULLS_LAST = ", ".join(f"{c.strip()} ASC NULLS LAST" for c in INVENTORY_ORDER.split(","))
INVENTORY_COLUMNS = (
    "street, street_number, complement, apartment, line_id, project_id, latitude, longitude, "
    "district, central_office, address_id, unit_id, free_ports"
)


def typed_terminations_sql(snapshot_sql: str) -> str:
    """Typed inventory rows of one snapshot."""
    return f"""
SELECT street, street_number, complement, apartment, line_id,
       {sql_int('project_id')} AS project_id,
       {sql_decimal('latitude')} AS latitude,
       {sql_decimal('longitude')} AS longitude,
       district, central_office,
       {sql_int('address_id')} AS address_id,
       {sql_int('unit_id')} AS unit_id,
       free_ports
FROM terminations
WHERE snapshot_date = {snapshot_sql}
"""


def network_inventory_cte(snapshot_sql: str, name: str = "inv", suffix: str = "") -> str:
    """Common table expressions ending in ``name``: the deduplicated inventory of one
    snapshot (helper tables carry ``suffix``)."""
    return f"""
typed{suffix} AS ({typed_terminations_sql(snapshot_sql)}),
by_line{suffix} AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY {INVENTORY_ORDER_NULLS_LAST}) AS rn
  FROM typed{suffix} WHERE length(line_id) <> 0
),
by_premises{suffix} AS (
  SELECT *, row_number() OVER (
    PARTITION BY CAST(address_id AS VARCHAR) || CAST(unit_id AS VARCHAR)
    ORDER BY {INVENTORY_ORDER_NULLS_LAST}) AS rn
  FROM typed{suffix} WHERE line_id = ''
),
{name} AS (
  SELECT {INVENTORY_COLUMNS} FROM by_line{suffix} WHERE rn = 1
  UNION ALL
  SELECT {INVENTORY_COLUMNS} FROM by_premises{suffix} WHERE rn = 1
)"""


TYPED_NEWEST_TERMINATIONS = typed_terminations_sql(NEWEST_TERMINATIONS)

# The deduplicated newest inventory as a reusable common table expression named ``inv``.
NETWORK_INVENTORY_CTE = network_inventory_cte(NEWEST_TERMINATIONS)

PREMISES_COMPANIES_CTE = f"""
pc AS (
  SELECT DISTINCT {sql_pad('tax_id')} AS tax_id10,
         {sql_int('address_id')} AS address_id, {sql_int('unit_id')} AS unit_id
  FROM premises_register
)"""

TARGET_SEGMENTS_SQL = "('MEDIANA', 'PEQUEÑA', 'MICRO')"

SMB_PREMISES_CTE = f"""
{NETWORK_INVENTORY_CTE},
{PREMISES_COMPANIES_CTE},
seg AS (
  SELECT tax_id10, segment FROM company_segments
  WHERE month = {RUN_MONTH} AND segment IN {TARGET_SEGMENTS_SQL}
),
smb AS (
  SELECT DISTINCT pc.tax_id10, {sql_display('pc.tax_id10')} AS tax_id_display, seg.segment,
         inv.address_id, inv.unit_id, inv.line_id, inv.street, inv.district, inv.free_ports
  FROM inv
  JOIN pc ON pc.address_id = inv.address_id AND pc.unit_id = inv.unit_id
  JOIN seg ON seg.tax_id10 = pc.tax_id10
)"""

CONTRACTED_SERVICES_CTE = f"""
cs AS (
  SELECT service_id, holder_tax_id, holder_segment,
         {sql_set('product_family')} AS contracted_products,
         {sql_set('download_speed')} AS contracted_speeds
  FROM line_products
  WHERE period = {NEWEST_PRODUCTS_PERIOD} AND is_valid = 1
  GROUP BY ALL
)"""

RIVALS_CTE = f"""
rivals AS (
  SELECT DISTINCT address_id,
         coalesce(comp_1, 0) AS comp_1, coalesce(comp_2, 0) AS comp_2,
         coalesce(comp_3, 0) AS comp_3, coalesce(comp_4, 0) AS comp_4,
         coalesce(comp_5, 0) AS comp_5, coalesce(comp_6, 0) AS comp_6,
         coalesce(comp_7, 0) AS comp_7, has_competitor
  FROM rival_presence WHERE month = {RUN_MONTH}
)"""
