"""The network inventory: the newest snapshot, typed leniently and deduplicated.

One row survives per occupied line and one per premises among empty terminations.
The survivor is the first row in a total order over all its typed columns, so a rerun
over the same snapshot keeps the same rows whatever the input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiberlens.functions.keys import lenient_decimal, lenient_int, premises_key
from fiberlens.operators.dedup import dedup_by_line, dedup_by_premises, first_per_group
from fiberlens.operators.relational import split_blank_key, union_all
from fiberlens.plans.oracle import (
    INVENTORY_COLUMNS,
    NETWORK_INVENTORY_CTE,
    NEWEST_TERMINATIONS,
    TYPED_NEWEST_TERMINATIONS,
)
from fiberlens.rules import Rules
from fiberlens.sources.snapshots import latest_snapshot

INVENTORY_FIELDS = (
    "street", "street_number", "complement", "apartment", "line_id", "project_id",
    "latitude", "longitude", "district", "central_office", "address_id", "unit_id",
    "free_ports",
)

# Survivor order among duplicate terminations, ascending with NULLs last.
SURVIVOR_ORDER = (
    "street", "street_number", "complement", "apartment", "project_id", "latitude",
    "longitude", "district", "central_office", "address_id", "unit_id", "free_ports",
    "line_id",
)


def latest_inventory_snapshot(terminations: DataFrame) -> DataFrame:
    """Every row of the newest snapshot, all columns as stored, repeated rows kept."""
    return latest_snapshot(terminations, "snapshot_date")


def type_inventory(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 13 inventory columns with ids as int and coordinates as decimal(24,20);
    values that cannot be typed become NULL. No row is dropped. ``keep`` names extra
    columns carried in front unchanged."""
    return rows.select(
        *keep,
        "street", "street_number", "complement", "apartment", "line_id",
        lenient_int("project_id").alias("project_id"),
        lenient_decimal("latitude").alias("latitude"),
        lenient_decimal("longitude").alias("longitude"),
        "district", "central_office",
        lenient_int("address_id").alias("address_id"),
        lenient_int("unit_id").alias("unit_id"),
        F.col("free_ports").cast("int").alias("free_ports"),
    )


def typed_inventory(terminations: DataFrame) -> DataFrame:
    """The newest snapshot typed leniently, one row per input row."""
    return type_inventory(latest_inventory_snapshot(terminations))


def line_survivors(typed: DataFrame) -> DataFrame:
    """One row per occupied line id (non-NULL, nonzero length; spaces count)."""
    occupied, _ = split_blank_key(typed, "line_id")
    return dedup_by_line(occupied, SURVIVOR_ORDER)


def empty_termination_survivors(typed: DataFrame, composite_key: bool = False) -> DataFrame:
    """One row per premises among terminations whose line id is exactly ''."""
    _, empty = split_blank_key(typed, "line_id")
    return dedup_by_premises(empty, SURVIVOR_ORDER, composite_key=composite_key)


def inventory_group_key(composite_key: bool = False) -> list:
    """Group of a termination in the deduplicated inventory: occupied rows group by line
    id, empty rows by premises (text key, or the id pair with ``composite_key``). The
    leading flag keeps a line id from ever meeting an equal premises key."""
    empty = F.col("line_id") == ""
    premises = (
        [F.when(empty, F.col("address_id")), F.when(empty, F.col("unit_id"))]
        if composite_key
        else [F.when(empty, premises_key("address_id", "unit_id"))]
    )
    return [empty, F.when(~empty, F.col("line_id")), *premises]


def network_inventory(terminations: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Typed, deduplicated newest inventory: one row per occupied line id plus one row
    per premises among empty terminations. Rows with a NULL line id are dropped.

    Both kinds of survivor come out of a single window over a combined group key, so
    the snapshot is scanned once and shuffled once."""
    typed = typed_inventory(terminations).where(F.col("line_id").isNotNull())
    return first_per_group(typed, inventory_group_key(rules.composite_key), SURVIVOR_ORDER)


def network_inventory_by_branches(terminations: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The same rows as ``network_inventory``, built as the union of the two separately
    deduplicated branches (kept as a cross-check of the single-window plan)."""
    typed = typed_inventory(terminations)
    return union_all(
        line_survivors(typed),
        empty_termination_survivors(typed, composite_key=rules.composite_key),
    )


# Expected-result SQL (DuckDB) for the queries of this module.

LATEST_INVENTORY_SNAPSHOT_SQL = f"""
SELECT * FROM terminations WHERE snapshot_date = {NEWEST_TERMINATIONS}
"""

TYPED_INVENTORY_SQL = TYPED_NEWEST_TERMINATIONS

NETWORK_INVENTORY_SQL = f"""
WITH {NETWORK_INVENTORY_CTE}
SELECT * FROM inv
"""

INVENTORY_LINE_SURVIVORS_SQL = f"""
WITH {NETWORK_INVENTORY_CTE}
SELECT {INVENTORY_COLUMNS} FROM by_line WHERE rn = 1
"""

EMPTY_TERMINATION_SURVIVORS_SQL = f"""
WITH {NETWORK_INVENTORY_CTE}
SELECT {INVENTORY_COLUMNS} FROM by_premises WHERE rn = 1
"""

EMPTY_TERMINATION_SURVIVORS_COMPOSITE_SQL = f"""
WITH {NETWORK_INVENTORY_CTE},
by_pair AS (
  SELECT *, row_number() OVER (PARTITION BY address_id, unit_id ORDER BY
    street ASC NULLS LAST, street_number ASC NULLS LAST, complement ASC NULLS LAST,
    apartment ASC NULLS LAST, project_id ASC NULLS LAST, latitude ASC NULLS LAST,
    longitude ASC NULLS LAST, district ASC NULLS LAST, central_office ASC NULLS LAST,
    address_id ASC NULLS LAST, unit_id ASC NULLS LAST, free_ports ASC NULLS LAST,
    line_id ASC NULLS LAST) AS rn2
  FROM typed WHERE line_id = ''
)
SELECT {INVENTORY_COLUMNS} FROM by_pair WHERE rn2 = 1
"""
