"""Input validation of the daily run: column profiles, rejected casts, malformed tax
ids, conflicting lookup keys, late rows and unmatched references."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fiberlens.functions.keys import lenient_decimal, lenient_int, pad_tax_id, premises_key, tax_id_problem
from fiberlens.functions.status import default_flags
from fiberlens.operators.relational import filter_valid
from fiberlens.plans.inventory import latest_inventory_snapshot
from fiberlens.plans.lookups import latest_period_lines, run_month_rivals, run_month_segments
from fiberlens.plans.oracle import (
    NETWORK_INVENTORY_CTE,
    NEWEST_HOLDINGS_PERIOD,
    NEWEST_PRODUCTS_PERIOD,
    NEWEST_TERMINATIONS,
    RUN_MONTH,
    sql_decimal,
    sql_int,
    sql_pad,
)
from fiberlens.rules import HOLDING_COUNTS, RIVAL_FLAGS, SALES_ROLES
from fiberlens.sources.snapshots import latest_snapshot
from fiberlens.sources.tables import SOURCE_COLUMNS

_SECONDS_PER_DAY = 86400


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column of ``df``: rows, NULLs and blank texts (empty or only spaces; 0 for
    non-string columns), computed in one aggregation pass over the table."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"__null_{i}"))
        if isinstance(field.dataType, StringType):
            aggs.append(F.count(F.when(F.trim(c) == "", 1)).alias(f"__blank_{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"__blank_{i}"))
    profile = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name.lower()).alias("column_name"),
            F.col("__rows").alias("n_rows"),
            F.col(f"__null_{i}").alias("n_null"),
            F.col(f"__blank_{i}").alias("n_blank"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return profile.select(F.inline(F.array(*entries)))


def source_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of every source table, whole tables counted."""
    frames = [column_profile(df, name) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


_TYPED_IDS = ("project_id", "latitude", "longitude", "address_id", "unit_id")


def inventory_cast_rejects(terminations: DataFrame) -> DataFrame:
    """Newest-snapshot rows with an id or coordinate present but not typeable, with the
    names of the failing columns."""
    rows = latest_inventory_snapshot(terminations)
    typed = {
        "project_id": lenient_int("project_id"),
        "latitude": lenient_decimal("latitude"),
        "longitude": lenient_decimal("longitude"),
        "address_id": lenient_int("address_id"),
        "unit_id": lenient_int("unit_id"),
    }
    fails = [F.when(F.col(c).isNotNull() & typed[c].isNull(), F.lit(c)) for c in _TYPED_IDS]
    out = rows.select("line_id", *_TYPED_IDS, F.concat_ws(",", *fails).alias("bad_columns"))
    return out.where(F.col("bad_columns") != "")


def write_quarantine(rejects: DataFrame, base: str, as_of: dt.date) -> str:
    """Replace the run date's partition of the quarantine table with ``rejects``."""
    path = f"{base.rstrip('/')}/run_date={as_of.isoformat()}"
    rejects.write.mode("overwrite").parquet(path)
    return path


_TAX_ID_SOURCES = (
    ("premises_register", "tax_id"),
    ("line_products", "holder_tax_id"),
    ("sales_portfolio", "tax_id"),
    ("product_holdings", "tax_id"),
)


def invalid_tax_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct (table, tax id) that are malformed ('format') or carry a wrong check
    character ('check')."""
    frames = [
        tables[name].select(F.lit(name).alias("table_name"), F.col(column).alias("tax_id"))
        .where(F.col("tax_id").isNotNull())
        for name, column in _TAX_ID_SOURCES
    ]
    ids = frames[0]
    for f in frames[1:]:
        ids = ids.unionByName(f)
    ids = ids.distinct()
    return ids.withColumn("reason", tax_id_problem("tax_id")).where(F.col("reason").isNotNull())


def _conflicts(df: DataFrame, lookup: str, key, compared: list) -> DataFrame:
    rows = df.select(key.cast("string").alias("key_value"), F.struct(*compared).alias("__row"))
    rows = rows.where(F.col("key_value").isNotNull())
    counts = rows.groupBy("key_value").agg(F.countDistinct("__row").alias("n_distinct_rows"))
    return counts.where(F.col("n_distinct_rows") >= 2).select(
        F.lit(lookup).alias("lookup"), "key_value", "n_distinct_rows"
    )


def conflicting_lookup_keys(
    rival_presence: DataFrame,
    build_projects: DataFrame,
    company_segments: DataFrame,
    legal_names: DataFrame,
    sales_portfolio: DataFrame,
    product_holdings: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Lookup keys with more than one distinct row. Rows are compared on the columns that
    the footprint takes from the lookup, and on nothing else."""
    segments = run_month_segments(company_segments, as_of)
    holdings = latest_snapshot(product_holdings, "period")
    rivals = run_month_rivals(rival_presence, as_of).withColumns(default_flags(*RIVAL_FLAGS))
    parts = [
        _conflicts(segments, "segments", F.col("tax_id10"), ["segment"]),
        _conflicts(legal_names, "names", F.col("tax_id10"), ["legal_name"]),
        _conflicts(sales_portfolio, "portfolio", pad_tax_id("tax_id"), [*SALES_ROLES]),
        _conflicts(holdings, "holdings", pad_tax_id("tax_id"), [*HOLDING_COUNTS]),
        _conflicts(build_projects, "projects", F.col("project_id"), ["rollout_status", "release_date"]),
        _conflicts(rivals, "rivals", F.col("address_id"), [*RIVAL_FLAGS, "has_competitor"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _utc_day(ts: str):
    # Day number of an instant in UTC, independent of the session time zone.
    return F.floor(F.unix_seconds(F.col(ts)) / _SECONDS_PER_DAY)


def late_loaded_rows(terminations: DataFrame, line_products: DataFrame) -> DataFrame:
    """Rows and late rows per inventory snapshot and per line-products period.

    An inventory row is late when its UTC load date is after its snapshot date; a
    line-products row when it landed at or after 00:00 UTC four days into the month
    after its period."""
    inv_late = _utc_day("loaded_at") > F.unix_date(F.col("snapshot_date"))
    inv = terminations.groupBy(F.col("snapshot_date").alias("snapshot")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(inv_late, 1)).alias("n_late")
    )
    cutoff = F.unix_date(F.date_add(F.add_months(F.col("period"), 1), 4)).cast("bigint") * _SECONDS_PER_DAY
    lp_late = F.unix_seconds(F.col("loaded_at")) >= cutoff
    lp = line_products.groupBy(F.col("period").alias("snapshot")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(lp_late, 1)).alias("n_late")
    )
    return inv.select(F.lit("terminations").alias("table_name"), "*").unionByName(
        lp.select(F.lit("line_products").alias("table_name"), "*")
    )


def _newest_lines(terminations: DataFrame) -> DataFrame:
    rows = latest_inventory_snapshot(terminations)
    return rows.where(F.length("line_id") > 0).select("line_id").distinct()


def unmatched_lines(terminations: DataFrame, line_products: DataFrame) -> DataFrame:
    """Occupied newest-snapshot lines without a valid newest-period product."""
    valid = filter_valid(latest_period_lines(line_products)).select(F.col("service_id").alias("line_id"))
    return _newest_lines(terminations).join(valid, on="line_id", how="left_anti")


def orphan_projects(terminations: DataFrame, build_projects: DataFrame) -> DataFrame:
    """Typed project ids of the newest snapshot without a build project row, with the
    number of rows carrying each."""
    rows = latest_inventory_snapshot(terminations).select(lenient_int("project_id").alias("project_id"))
    rows = rows.where(F.col("project_id").isNotNull())
    known = build_projects.select("project_id")
    orphans = rows.join(known, rows["project_id"] == known["project_id"], "left_anti")
    return orphans.groupBy("project_id").agg(F.count(F.lit(1)).alias("n_rows"))


def holder_mismatch(inventory: DataFrame, premises_register: DataFrame, line_products: DataFrame) -> DataFrame:
    """Occupied inventory lines whose valid contract holder is not among the companies
    registered at the line's premises (premises with no company are skipped)."""
    registered = premises_register.select(
        pad_tax_id("tax_id").alias("tax_id10"),
        lenient_int("address_id").alias("address_id"),
        lenient_int("unit_id").alias("unit_id"),
    ).distinct()
    contracts = filter_valid(latest_period_lines(line_products)).where(F.col("holder_tax_id").isNotNull())
    contracts = contracts.select(F.col("service_id").alias("line_id"), "holder_tax_id").distinct()
    lines = inventory.where(F.length("line_id") > 0).select("line_id", "address_id", "unit_id")
    rows = lines.join(contracts, on="line_id", how="inner")
    rows = rows.join(registered.select("address_id", "unit_id").distinct(), ["address_id", "unit_id"], "left_semi")
    rows = rows.withColumn("tax_id10", pad_tax_id("holder_tax_id"))
    rows = rows.join(registered, ["tax_id10", "address_id", "unit_id"], "left_anti")
    return rows.select("line_id", "address_id", "unit_id", "holder_tax_id").distinct()


def premises_key_collisions(terminations: DataFrame) -> DataFrame:
    """Distinct typed premises among empty terminations whose text key is shared with
    another premises."""
    rows = latest_inventory_snapshot(terminations).where(F.col("line_id") == "")
    pairs = rows.select(
        lenient_int("address_id").alias("address_id"), lenient_int("unit_id").alias("unit_id")
    ).where(F.col("address_id").isNotNull() & F.col("unit_id").isNotNull()).distinct()
    pairs = pairs.withColumn("premises_key", premises_key("address_id", "unit_id"))
    per_key = pairs.groupBy("premises_key").agg(F.count(F.lit(1)).alias("pairs_in_key"))
    per_key = per_key.where(F.col("pairs_in_key") > 1)
    return pairs.join(per_key, on="premises_key").select("premises_key", "address_id", "unit_id", "pairs_in_key")


def duplicate_line_terminations(terminations: DataFrame) -> DataFrame:
    """Line ids on more than one newest-snapshot row, with distinct-row counts (rows
    compared on every column except the load time)."""
    rows = latest_inventory_snapshot(terminations).where(F.length("line_id") > 0)
    compared = [c for c in rows.columns if c != "loaded_at"]
    counts = rows.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.struct(*compared)).alias("n_distinct_rows"),
    )
    return counts.where(F.col("n_rows") > 1)


# Expected-result SQL (DuckDB) for the queries of this module.

_NON_TEXT = {
    "terminations": {"snapshot_date", "free_ports", "loaded_at"},
    "line_products": {"is_valid", "period", "loaded_at"},
    "rival_presence": set(SOURCE_COLUMNS["rival_presence"]),
    "build_projects": {"project_id", "release_date"},
    "company_segments": {"month"},
    "product_holdings": set(SOURCE_COLUMNS["product_holdings"]) - {"tax_id"},
}


def _profile_sql(table: str) -> str:
    parts = []
    for column in SOURCE_COLUMNS[table]:
        blank = "0" if column in _NON_TEXT.get(table, set()) else f"count(*) FILTER (WHERE trim({column}) = '')"
        parts.append(
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS n_null, CAST({blank} AS BIGINT) AS n_blank "
            f"FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


SOURCE_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in SOURCE_COLUMNS)

INVENTORY_CAST_REJECTS_SQL = f"""
WITH t AS (SELECT * FROM terminations WHERE snapshot_date = {NEWEST_TERMINATIONS}),
f AS (
  SELECT line_id, project_id, latitude, longitude, address_id, unit_id,
    concat_ws(',',
      CASE WHEN project_id IS NOT NULL AND {sql_int('project_id')} IS NULL THEN 'project_id' END,
      CASE WHEN latitude IS NOT NULL AND ({sql_decimal('latitude')}) IS NULL THEN 'latitude' END,
      CASE WHEN longitude IS NOT NULL AND ({sql_decimal('longitude')}) IS NULL THEN 'longitude' END,
      CASE WHEN address_id IS NOT NULL AND {sql_int('address_id')} IS NULL THEN 'address_id' END,
      CASE WHEN unit_id IS NOT NULL AND {sql_int('unit_id')} IS NULL THEN 'unit_id' END
    ) AS bad_columns
  FROM t
)
SELECT * FROM f WHERE bad_columns <> ''
"""

TAX_ID_CHECK_SUM = " + ".join(
    f"coalesce(TRY_CAST(substr(reverse(body), {i + 1}, 1) AS INTEGER), 0) * {2 + i % 6}" for i in range(9)
)

INVALID_TAX_IDS_SQL = f"""
WITH ids AS (
  SELECT DISTINCT 'premises_register' AS table_name, tax_id FROM premises_register WHERE tax_id IS NOT NULL
  UNION SELECT DISTINCT 'line_products', holder_tax_id FROM line_products WHERE holder_tax_id IS NOT NULL
  UNION SELECT DISTINCT 'sales_portfolio', tax_id FROM sales_portfolio WHERE tax_id IS NOT NULL
  UNION SELECT DISTINCT 'product_holdings', tax_id FROM product_holdings WHERE tax_id IS NOT NULL
),
c AS (
  SELECT table_name, tax_id, regexp_full_match(tax_id, '[0-9]{{1,9}}[0-9K]') AS well_formed,
         substr(tax_id, 1, length(tax_id) - 1) AS body, substr(tax_id, length(tax_id), 1) AS last
  FROM ids
),
r AS (SELECT *, 11 - ({TAX_ID_CHECK_SUM}) % 11 AS r FROM c)
SELECT table_name, tax_id, CASE WHEN NOT well_formed THEN 'format' ELSE 'check' END AS reason
FROM r
WHERE NOT well_formed
   OR (CASE WHEN r = 11 THEN '0' WHEN r = 10 THEN 'K' ELSE CAST(r AS VARCHAR) END) <> last
"""

CONFLICTING_LOOKUP_KEYS_SQL = f"""
WITH rv AS (
  SELECT address_id, coalesce(comp_1, 0) c1, coalesce(comp_2, 0) c2, coalesce(comp_3, 0) c3,
         coalesce(comp_4, 0) c4, coalesce(comp_5, 0) c5, coalesce(comp_6, 0) c6,
         coalesce(comp_7, 0) c7, has_competitor
  FROM rival_presence WHERE month = {RUN_MONTH}
),
k AS (
  SELECT 'segments' AS lookup, tax_id10 AS key_value, count(DISTINCT row(segment)) AS n
  FROM company_segments WHERE month = {RUN_MONTH} GROUP BY 2
  UNION ALL
  SELECT 'names', tax_id10, count(DISTINCT row(legal_name)) FROM legal_names GROUP BY 2
  UNION ALL
  SELECT 'portfolio', {sql_pad('tax_id')}, count(DISTINCT (manager,
         deputy_manager, sales_head, supervisor, account_executive)) FROM sales_portfolio GROUP BY 2
  UNION ALL
  SELECT 'holdings', {sql_pad('tax_id')}, count(DISTINCT (n_voice, n_mobile_broadband,
         n_m2m, n_fixed_line, n_adsl, n_fiber, n_tv))
  FROM product_holdings WHERE period = {NEWEST_HOLDINGS_PERIOD} GROUP BY 2
  UNION ALL
  SELECT 'projects', CAST(project_id AS VARCHAR), count(DISTINCT (rollout_status,
         release_date)) FROM build_projects GROUP BY 2
  UNION ALL
  SELECT 'rivals', CAST(address_id AS VARCHAR), count(DISTINCT (c1, c2, c3, c4, c5,
         c6, c7, has_competitor)) FROM rv GROUP BY 2
)
SELECT lookup, key_value, n AS n_distinct_rows FROM k WHERE key_value IS NOT NULL AND n >= 2
"""

LATE_LOADED_ROWS_SQL = """
SELECT 'terminations' AS table_name, snapshot_date AS snapshot, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) > snapshot_date) AS n_late
FROM terminations GROUP BY snapshot_date
UNION ALL
SELECT 'line_products', period, count(*),
       count(*) FILTER (WHERE loaded_at AT TIME ZONE 'UTC'
                        >= CAST(period + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP))
FROM line_products GROUP BY period
"""

UNMATCHED_LINES_SQL = f"""
SELECT DISTINCT line_id FROM terminations
WHERE snapshot_date = {NEWEST_TERMINATIONS} AND length(line_id) > 0
  AND line_id NOT IN (SELECT service_id FROM line_products
                      WHERE period = {NEWEST_PRODUCTS_PERIOD} AND is_valid = 1)
"""

ORPHAN_PROJECTS_SQL = f"""
WITH p AS (
  SELECT {sql_int('project_id')} AS project_id FROM terminations
  WHERE snapshot_date = {NEWEST_TERMINATIONS}
)
SELECT project_id, count(*) AS n_rows FROM p
WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM build_projects)
GROUP BY project_id
"""

HOLDER_MISMATCH_SQL = f"""
WITH {NETWORK_INVENTORY_CTE},
reg AS (
  SELECT DISTINCT {sql_pad('tax_id')} AS tax_id10, {sql_int('address_id')} AS address_id,
         {sql_int('unit_id')} AS unit_id FROM premises_register
),
c AS (
  SELECT DISTINCT service_id, holder_tax_id FROM line_products
  WHERE period = {NEWEST_PRODUCTS_PERIOD} AND is_valid = 1 AND holder_tax_id IS NOT NULL
)
SELECT DISTINCT inv.line_id, inv.address_id, inv.unit_id, c.holder_tax_id
FROM inv JOIN c ON c.service_id = inv.line_id
WHERE length(inv.line_id) > 0
  AND EXISTS (SELECT 1 FROM reg WHERE reg.address_id = inv.address_id AND reg.unit_id = inv.unit_id)
  AND NOT EXISTS (SELECT 1 FROM reg WHERE reg.address_id = inv.address_id AND reg.unit_id = inv.unit_id
                  AND reg.tax_id10 = {sql_pad('c.holder_tax_id')})
"""

PREMISES_KEY_COLLISIONS_SQL = f"""
WITH p AS (
  SELECT DISTINCT {sql_int('address_id')} AS address_id, {sql_int('unit_id')} AS unit_id
  FROM terminations WHERE snapshot_date = {NEWEST_TERMINATIONS} AND line_id = ''
),
k AS (
  SELECT CAST(address_id AS VARCHAR) || CAST(unit_id AS VARCHAR) AS premises_key, address_id, unit_id
  FROM p WHERE address_id IS NOT NULL AND unit_id IS NOT NULL
)
SELECT premises_key, address_id, unit_id, count(*) OVER (PARTITION BY premises_key) AS pairs_in_key
FROM k QUALIFY pairs_in_key > 1
"""

DUPLICATE_LINE_TERMINATIONS_SQL = f"""
SELECT line_id, count(*) AS n_rows,
       count(DISTINCT (snapshot_date, street, street_number, complement, apartment, line_id, project_id,
                       latitude, longitude, district, central_office, address_id, unit_id,
                       free_ports)) AS n_distinct_rows
FROM terminations
WHERE snapshot_date = {NEWEST_TERMINATIONS} AND length(line_id) > 0
GROUP BY line_id HAVING count(*) > 1
"""
