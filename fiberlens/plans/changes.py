"""What changed between the two latest snapshots, periods or months of a source.

Each comparison reads both snapshots in one scan (a pushed-down IN filter on the
snapshot column) and settles every key in one grouped aggregation, instead of joining
two separately shuffled copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiberlens.functions.keys import pad_tax_id
from fiberlens.functions.status import default_flags, render_set
from fiberlens.operators.relational import filter_valid
from fiberlens.operators.dedup import first_per_group
from fiberlens.operators.joins import join_premises_companies
from fiberlens.plans.footprint import target_companies_at_premises
from fiberlens.plans.inventory import SURVIVOR_ORDER, inventory_group_key, type_inventory
from fiberlens.plans.oracle import (
    PREMISES_COMPANIES_CTE,
    RUN_MONTH,
    TARGET_SEGMENTS_SQL,
    network_inventory_cte,
    sql_pad,
    sql_set,
)
from fiberlens.rules import HOLDING_COUNTS, RIVAL_FLAGS, Rules, previous_month, run_month
from fiberlens.sources.snapshots import latest_two_snapshots


def _two(df: DataFrame, column: str):
    newest, previous = latest_two_snapshots(df, column)
    wanted = [v for v in (newest, previous) if v is not None]
    return df.where(F.col(column).isin(*wanted)), newest, previous


def snapshot_line_changes(terminations: DataFrame) -> DataFrame:
    """Occupied line ids 'added' in, or 'removed' from, the newest snapshot compared
    with the previous one."""
    rows, newest, previous = _two(terminations, "snapshot_date")
    rows = rows.where(F.length("line_id") > 0)
    is_new = F.col("snapshot_date") == F.lit(newest)
    per_line = rows.groupBy("line_id").agg(
        F.max(F.when(is_new, 1).otherwise(0)).alias("in_new"),
        F.max(F.when(is_new, 0).otherwise(1)).alias("in_previous"),
    )
    change = F.when((F.col("in_new") == 1) & (F.col("in_previous") == 0), "added").when(
        (F.col("in_new") == 0) & (F.col("in_previous") == 1), "removed"
    )
    return per_line.select("line_id", change.alias("change")).where(F.col("change").isNotNull())


def segment_changes(company_segments: DataFrame) -> DataFrame:
    """Companies whose rendered segment sets differ between the two latest months."""
    rows, newest, previous = _two(company_segments, "month")
    is_new = F.col("month") == F.lit(newest)
    per_company = rows.groupBy("tax_id10").agg(
        F.max(F.when(~is_new, 1)).alias("__prev"),
        F.max(F.when(is_new, 1)).alias("__cur"),
        render_set(F.collect_set(F.when(~is_new, F.col("segment")))).alias("previous_segments"),
        render_set(F.collect_set(F.when(is_new, F.col("segment")))).alias("current_segments"),
    )
    both = per_company.where(F.col("__prev").isNotNull() & F.col("__cur").isNotNull())
    return both.where(F.col("previous_segments") != F.col("current_segments")).select(
        "tax_id10", "previous_segments", "current_segments"
    )


def holdings_period_change(product_holdings: DataFrame) -> DataFrame:
    """Per padded company id present in both latest periods: newest minus previous sum
    of each product count (NULL ignored, an empty sum is 0)."""
    rows, newest, previous = _two(product_holdings, "period")
    rows = rows.withColumn("tax_id10", pad_tax_id("tax_id")).where(F.col("tax_id10").isNotNull())
    is_new = F.col("period") == F.lit(newest)
    aggs = [F.max(F.when(~is_new, 1)).alias("__prev"), F.max(F.when(is_new, 1)).alias("__cur")]
    for c in HOLDING_COUNTS:
        new_sum = F.coalesce(F.sum(F.when(is_new, F.col(c))), F.lit(0))
        old_sum = F.coalesce(F.sum(F.when(~is_new, F.col(c))), F.lit(0))
        aggs.append((new_sum - old_sum).cast("bigint").alias(c))
    per_company = rows.groupBy("tax_id10").agg(*aggs)
    return per_company.where(F.col("__prev").isNotNull() & F.col("__cur").isNotNull()).select(
        "tax_id10", *HOLDING_COUNTS
    )


def churned_services(line_products: DataFrame) -> DataFrame:
    """Service lines with a valid product in the previous period and none in the
    newest period."""
    rows, newest, previous = _two(line_products, "period")
    rows = filter_valid(rows)
    is_new = F.col("period") == F.lit(newest)
    per_line = rows.groupBy("service_id").agg(
        F.max(F.when(is_new, 1)).alias("__cur"), F.max(F.when(~is_new, 1)).alias("__prev")
    )
    return per_line.where(F.col("__prev").isNotNull() & F.col("__cur").isNull()).select("service_id")


def rival_presence_changes(rival_presence: DataFrame) -> DataFrame:
    """Addresses with exactly one rival row in each of the two latest months, and how
    many rivals appeared (gained) or disappeared (lost) between them."""
    rows, newest, previous = _two(rival_presence, "month")
    flags = default_flags(*RIVAL_FLAGS)
    rows = rows.select("address_id", "month", *[v.alias(k) for k, v in flags.items()]).distinct()
    is_new = F.col("month") == F.lit(newest)
    aggs = [
        F.count(F.when(is_new, 1)).alias("__n_cur"),
        F.count(F.when(~is_new, 1)).alias("__n_prev"),
    ]
    for c in RIVAL_FLAGS:
        aggs.append(F.max(F.when(is_new, F.col(c))).alias(f"__cur_{c}"))
        aggs.append(F.max(F.when(~is_new, F.col(c))).alias(f"__prev_{c}"))
    per_address = rows.groupBy("address_id").agg(*aggs)
    per_address = per_address.where((F.col("__n_cur") == 1) & (F.col("__n_prev") == 1))
    gained = sum(
        F.when((F.col(f"__prev_{c}") == 0) & (F.col(f"__cur_{c}") != 0), 1).otherwise(0) for c in RIVAL_FLAGS
    )
    lost = sum(
        F.when((F.col(f"__prev_{c}") != 0) & (F.col(f"__cur_{c}") == 0), 1).otherwise(0) for c in RIVAL_FLAGS
    )
    out = per_address.select("address_id", gained.cast("int").alias("gained"), lost.cast("int").alias("lost"))
    return out.where(F.col("gained") + F.col("lost") > 0)


def prospect_changes(
    terminations: DataFrame,
    premises_register: DataFrame,
    company_segments: DataFrame,
    as_of,
    rules: Rules = Rules(),
) -> DataFrame:
    """Prospect (company, segment, premises) pairs that entered ('added') or left
    ('removed') the footprint between the previous and the newest inventory snapshot,
    judged with the run month's segments.

    Both snapshots are deduplicated in one window keyed by snapshot, joined once to the
    targeted companies, and settled per pair in one aggregation."""
    rows, newest, previous = _two(terminations, "snapshot_date")
    typed = type_inventory(rows, keep=("snapshot_date",)).where(F.col("line_id").isNotNull())
    survivors = first_per_group(
        typed, [F.col("snapshot_date"), *inventory_group_key(rules.composite_key)], SURVIVOR_ORDER
    )
    companies = target_companies_at_premises(premises_register, company_segments, as_of, rules)
    prospects = join_premises_companies(survivors, companies, how="inner")
    is_new = F.col("snapshot_date") == F.lit(newest)
    per_pair = prospects.groupBy("tax_id10", "segment", "address_id", "unit_id").agg(
        F.max(F.when(is_new, 1).otherwise(0)).alias("in_new"),
        F.max(F.when(is_new, 0).otherwise(1)).alias("in_previous"),
    )
    change = F.when(F.col("in_previous") == 0, "added").when(F.col("in_new") == 0, "removed")
    out = per_pair.select("tax_id10", "segment", "address_id", "unit_id", change.alias("change"))
    return out.where(F.col("change").isNotNull())


def rival_entry_by_district(inventory: DataFrame, rival_presence: DataFrame, as_of) -> DataFrame:
    """Per inventory district and rival flag: addresses of the deduplicated inventory
    where that rival is present in the run month (some row with the flag non-zero,
    NULL read as 0) and was not present in the month before (no such row).

    Both months are read in one scan and settled per address in one aggregation; the
    per-address result is unpivoted to (address, rival) before it meets the inventory's
    (district, address) pairs."""
    current = run_month(as_of)
    previous = previous_month(current)
    rows = rival_presence.where(F.col("month").isin(current, previous))
    flags = default_flags(*RIVAL_FLAGS)
    is_cur = F.col("month") == F.lit(current)
    per_address = rows.groupBy("address_id").agg(
        *[F.max(F.when(is_cur & (flags[c] != 0), 1).otherwise(0)).alias(f"__cur_{c}") for c in RIVAL_FLAGS],
        *[F.max(F.when(~is_cur & (flags[c] != 0), 1).otherwise(0)).alias(f"__prev_{c}") for c in RIVAL_FLAGS],
    )
    entries = F.array(*[
        F.when((F.col(f"__cur_{c}") == 1) & (F.col(f"__prev_{c}") == 0), F.lit(c)) for c in RIVAL_FLAGS
    ])
    entered = per_address.select("address_id", F.explode(entries).alias("rival")).where(F.col("rival").isNotNull())
    addresses = inventory.where(F.col("address_id").isNotNull()).select("district", "address_id").distinct()
    rows = addresses.join(entered, on="address_id", how="inner")
    return rows.groupBy("district", "rival").agg(F.countDistinct("address_id").alias("n_addresses"))


# ---------------------------------------------------------------------------------------
# Current contracts table


def period_contract_sets(line_products: DataFrame, period) -> DataFrame:
    """One row per service with a valid row in ``period``: the period and its rendered
    product family set (holders ignored)."""
    rows = filter_valid(line_products.where(F.col("period") == F.lit(period)))
    return rows.groupBy("service_id").agg(
        F.max("period").alias("last_period"),
        render_set(F.collect_set("product_family")).alias("contracted_products"),
    )


def merge_contract_sets(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``current`` by service id.

    Per service the row with the greatest period wins, and an incoming row replaces a
    stored row of the same period. Reapplying any period therefore leaves the state
    unchanged, and so does a late replay of an older period."""
    if current is None:
        return incoming
    tagged = current.withColumn("__incoming", F.lit(0)).unionByName(incoming.withColumn("__incoming", F.lit(1)))
    best = F.max_by(
        F.struct("last_period", "contracted_products"), F.struct("last_period", "__incoming")
    )
    merged = tagged.groupBy("service_id").agg(best.alias("__best"))
    return merged.select("service_id", "__best.last_period", "__best.contracted_products")


class ContractsTable:
    """The current contracts table, stored as immutable Parquet versions.

    Every upsert writes a complete new version folder; readers take the newest version
    whose write committed (it holds Spark's ``_SUCCESS`` marker). A stop mid-write
    leaves an uncommitted folder that is ignored, so rerunning the period is safe. The
    state is hash-partitioned by service id when written, which keeps versions evenly
    sized however skewed the periods are."""

    def __init__(self, spark: SparkSession, location: str, partitions: int | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.partitions = partitions

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.location)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def committed_versions(self) -> list[int]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.location)
        if not fs.exists(root):
            return []
        versions = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("version="):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    versions.append(int(name.split("=", 1)[1]))
        return sorted(versions)

    def read(self) -> DataFrame | None:
        versions = self.committed_versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.location}/version={versions[-1]:08d}")

    def upsert(self, incoming: DataFrame) -> int:
        """Merge ``incoming`` into the newest committed version and commit the result as
        the next version; returns that version number."""
        versions = self.committed_versions()
        nxt = (versions[-1] + 1) if versions else 1
        merged = merge_contract_sets(self.read(), incoming)
        if self.partitions:
            merged = merged.repartition(self.partitions, "service_id")
        merged.write.mode("overwrite").parquet(f"{self.location}/version={nxt:08d}")
        return nxt


def current_contracts_upsert(spark: SparkSession, line_products: DataFrame, location: str) -> DataFrame:
    """Apply every period of ``line_products`` to the contracts table at ``location``
    in increasing period order and return the final state."""
    table = ContractsTable(spark, location)
    periods = [r[0] for r in line_products.select("period").distinct().orderBy("period").collect()]
    for period in periods:
        table.upsert(period_contract_sets(line_products, period))
    state = table.read()
    if state is None:
        return period_contract_sets(line_products, None).limit(0)
    return state.select("service_id", "last_period", "contracted_products")


# Expected-result SQL (DuckDB) for the queries of this module.

SNAPSHOT_LINE_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT snapshot_date FROM terminations ORDER BY 1 DESC LIMIT 2),
n AS (SELECT max(snapshot_date) AS newest, min(snapshot_date) AS previous FROM d),
new_lines AS (SELECT DISTINCT line_id FROM terminations, n
              WHERE snapshot_date = n.newest AND length(line_id) > 0),
old_lines AS (SELECT DISTINCT line_id FROM terminations, n
              WHERE snapshot_date = n.previous AND length(line_id) > 0)
SELECT line_id, 'added' AS change FROM new_lines WHERE line_id NOT IN (SELECT line_id FROM old_lines)
UNION ALL
SELECT line_id, 'removed' FROM old_lines WHERE line_id NOT IN (SELECT line_id FROM new_lines)
"""

SEGMENT_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT month FROM company_segments ORDER BY 1 DESC LIMIT 2),
n AS (SELECT max(month) AS newest, min(month) AS previous FROM d),
p AS (SELECT tax_id10, {sql_set('segment')} AS s FROM company_segments, n
      WHERE month = n.previous GROUP BY tax_id10),
c AS (SELECT tax_id10, {sql_set('segment')} AS s FROM company_segments, n
      WHERE month = n.newest GROUP BY tax_id10)
SELECT p.tax_id10, p.s AS previous_segments, c.s AS current_segments
FROM p JOIN c ON c.tax_id10 = p.tax_id10 WHERE p.s <> c.s
"""

_HOLDING_SUMS = ", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in HOLDING_COUNTS)
_HOLDING_DIFFS = ", ".join(f"c.{c} - p.{c} AS {c}" for c in HOLDING_COUNTS)

HOLDINGS_PERIOD_CHANGE_SQL = f"""
WITH d AS (SELECT DISTINCT period FROM product_holdings ORDER BY 1 DESC LIMIT 2),
n AS (SELECT max(period) AS newest, min(period) AS previous FROM d),
h AS (SELECT {sql_pad('tax_id')} AS tax_id10, * FROM product_holdings WHERE tax_id IS NOT NULL),
p AS (SELECT tax_id10, {_HOLDING_SUMS} FROM h, n WHERE period = n.previous GROUP BY tax_id10),
c AS (SELECT tax_id10, {_HOLDING_SUMS} FROM h, n WHERE period = n.newest GROUP BY tax_id10)
SELECT c.tax_id10, {_HOLDING_DIFFS} FROM c JOIN p ON p.tax_id10 = c.tax_id10
"""

CHURNED_SERVICES_SQL = """
WITH d AS (SELECT DISTINCT period FROM line_products ORDER BY 1 DESC LIMIT 2),
n AS (SELECT max(period) AS newest, min(period) AS previous FROM d)
SELECT DISTINCT service_id FROM line_products, n
WHERE period = n.previous AND is_valid = 1
  AND service_id NOT IN (SELECT service_id FROM line_products, n
                         WHERE period = n.newest AND is_valid = 1)
"""

_GAINED = " + ".join(f"CASE WHEN p.{c} = 0 AND c.{c} <> 0 THEN 1 ELSE 0 END" for c in RIVAL_FLAGS)
_LOST = " + ".join(f"CASE WHEN p.{c} <> 0 AND c.{c} = 0 THEN 1 ELSE 0 END" for c in RIVAL_FLAGS)
_FLAGS0 = ", ".join(f"coalesce({c}, 0) AS {c}" for c in RIVAL_FLAGS)

RIVAL_PRESENCE_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT month FROM rival_presence ORDER BY 1 DESC LIMIT 2),
n AS (SELECT max(month) AS newest, min(month) AS previous FROM d),
r AS (SELECT DISTINCT address_id, month, {_FLAGS0} FROM rival_presence),
p AS (SELECT r.* FROM r, n WHERE month = n.previous
      AND address_id IN (SELECT address_id FROM r, n WHERE month = n.previous
                         GROUP BY address_id HAVING count(*) = 1)),
c AS (SELECT r.* FROM r, n WHERE month = n.newest
      AND address_id IN (SELECT address_id FROM r, n WHERE month = n.newest
                         GROUP BY address_id HAVING count(*) = 1)),
g AS (SELECT c.address_id, CAST({_GAINED} AS INTEGER) AS gained, CAST({_LOST} AS INTEGER) AS lost
      FROM c JOIN p ON p.address_id = c.address_id)
SELECT * FROM g WHERE gained + lost > 0
"""

CURRENT_CONTRACTS_UPSERT_SQL = f"""
WITH v AS (SELECT * FROM line_products WHERE is_valid = 1),
last AS (SELECT service_id, max(period) AS last_period FROM v GROUP BY service_id)
SELECT last.service_id, last.last_period, {sql_set('v.product_family')} AS contracted_products
FROM last JOIN v ON v.service_id = last.service_id AND v.period = last.last_period
GROUP BY last.service_id, last.last_period
"""

_NEWEST_TWO = """
d2 AS (SELECT DISTINCT snapshot_date FROM terminations ORDER BY 1 DESC LIMIT 2),
n2 AS (SELECT max(snapshot_date) AS newest, min(snapshot_date) AS previous FROM d2)"""

PROSPECT_CHANGES_SQL = f"""
WITH {_NEWEST_TWO},
{network_inventory_cte("(SELECT newest FROM n2)", "inv_new", "_new")},
{network_inventory_cte("(SELECT previous FROM n2)", "inv_old", "_old")},
{PREMISES_COMPANIES_CTE},
seg AS (SELECT tax_id10, segment FROM company_segments
        WHERE month = {RUN_MONTH} AND segment IN {TARGET_SEGMENTS_SQL}),
p_new AS (SELECT DISTINCT pc.tax_id10, seg.segment, i.address_id, i.unit_id FROM inv_new i
          JOIN pc ON pc.address_id = i.address_id AND pc.unit_id = i.unit_id
          JOIN seg ON seg.tax_id10 = pc.tax_id10),
p_old AS (SELECT DISTINCT pc.tax_id10, seg.segment, i.address_id, i.unit_id FROM inv_old i
          JOIN pc ON pc.address_id = i.address_id AND pc.unit_id = i.unit_id
          JOIN seg ON seg.tax_id10 = pc.tax_id10)
SELECT *, 'added' AS change FROM (SELECT * FROM p_new EXCEPT SELECT * FROM p_old)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM p_old EXCEPT SELECT * FROM p_new)
"""

_ENTRY_PARTS = "\nUNION ALL\n".join(
    f"""SELECT district, '{c}' AS rival, count(DISTINCT a.address_id) AS n_addresses
FROM addr a
WHERE a.address_id IN (SELECT address_id FROM rp WHERE month = DATE '2024-06-01' AND coalesce({c}, 0) <> 0)
  AND a.address_id NOT IN (SELECT address_id FROM rp WHERE month = DATE '2024-05-01' AND coalesce({c}, 0) <> 0)
GROUP BY district"""
    for c in RIVAL_FLAGS
)

RIVAL_ENTRY_BY_DISTRICT_SQL = f"""
WITH {network_inventory_cte("(SELECT max(snapshot_date) FROM terminations)")},
rp AS (SELECT * FROM rival_presence),
addr AS (SELECT DISTINCT district, address_id FROM inv WHERE address_id IS NOT NULL),
parts AS ({_ENTRY_PARTS})
SELECT * FROM parts WHERE n_addresses > 0
"""
