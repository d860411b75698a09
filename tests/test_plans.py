"""Physical plan properties that matter at scale: filters and projections reach the
scans, the inventory is read and shuffled once, top-1 per group is pre-limited before
its shuffle, and no plan evaluates Python per row or builds a Cartesian product."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from fiberlens import jobs
from fiberlens.plans import inventory as inv
from fiberlens.rules import Rules
from fiberlens.sources.tables import Sources


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_footprint_plan_is_native_and_pruned(spark, folder):
    df = jobs.daily_fiber_footprint(spark, folder)
    text = _formatted(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text
    assert "EqualTo(snapshot_date," in text
    assert "EqualTo(month,2024-06-01)" in text
    assert "In(segment, [MEDIANA,MICRO,PEQUEÑA])" in text
    # The register is read for three columns only.
    assert "ReadSchema: struct<address_id:string,unit_id:string,tax_id:string>" in text


def test_inventory_scanned_once_with_partial_limit(spark, folder):
    df = jobs.network_inventory(spark, folder)
    text = _formatted(df)
    tree = text.split("\n\n")[0]
    # One scan in the main plan; the newest snapshot date is a separate scalar subquery.
    assert tree.count("Scan parquet") == 1
    assert "Subquery" in text
    # The partial limit sits below the shuffle, so hot groups shrink before the exchange.
    assert tree.index("Exchange") < tree.rindex("WindowGroupLimit")


@pytest.mark.parametrize("composite", [False, True])
def test_single_window_equals_two_branches(spark, dataset, composite):
    folder, _ = dataset
    terminations = Sources(spark, folder).terminations
    rules = Rules(composite_key=composite)
    one = inv.network_inventory(terminations, rules)
    two = inv.network_inventory_by_branches(terminations, rules)
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_newest_snapshot_prunes_partitions(spark, folder, scratch_dir):
    from fiberlens.sources.snapshots import latest_snapshot

    spark.read.parquet(f"{folder}/terminations.parquet").write.partitionBy("snapshot_date").parquet(
        f"{scratch_dir}/terminations"
    )
    rows = latest_snapshot(spark.read.parquet(f"{scratch_dir}/terminations"), "snapshot_date")
    text = _formatted(rows)
    assert re.search(r"PartitionFilters: \[.*snapshot_date.* = Subquery", text)
    newest = spark.read.parquet(f"{folder}/terminations.parquet").agg({"snapshot_date": "max"}).first()[0]
    assert rows.where(rows.snapshot_date != newest).count() == 0 and rows.count() > 0
