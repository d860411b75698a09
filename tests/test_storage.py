"""Round trips through files and the catalog: snapshot folders, day partitions, the
external table, the quarantine and the current contracts table. Every test writes to a
fresh temporary folder."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fiberlens.plans import changes as ch
from fiberlens.plans import publish as pub
from fiberlens.plans import quality as qa
from fiberlens.sources.snapshots import (
    SnapshotNotFoundError,
    run_month_rows,
    scan_latest_nested_snapshot,
    scan_latest_snapshot,
    scan_run_month,
)
from sources import table


def _write(spark, path, rows):
    spark.createDataFrame(rows, "k int, v string").write.mode("overwrite").parquet(path)


def test_latest_snapshot_directory(spark, scratch_dir):
    _write(spark, f"{scratch_dir}/dt=20240501", [(1, "may")])
    _write(spark, f"{scratch_dir}/dt=20240601", [(2, "june")])
    with open(os.path.join(scratch_dir, "stray.txt"), "w") as fh:
        fh.write("not a snapshot")
    _write(spark, f"{scratch_dir}/_tmp_dt=20991231", [(9, "hidden")])
    df = scan_latest_snapshot(spark, scratch_dir)
    assert [tuple(r) for r in df.select("k", "v").collect()] == [(2, "june")]


def test_latest_nested_snapshot_numeric_order(spark, scratch_dir):
    _write(spark, f"{scratch_dir}/year=2023/month=12", [(1, "dec")])
    _write(spark, f"{scratch_dir}/year=2024/month=1", [(2, "jan")])
    _write(spark, f"{scratch_dir}/year=2024/month=2", [(3, "feb")])
    _write(spark, f"{scratch_dir}/year=2024/month=10", [(4, "oct")])
    df = scan_latest_nested_snapshot(spark, scratch_dir)
    assert [r["v"] for r in df.collect()] == ["oct"]


def test_run_month_folder(spark, scratch_dir):
    for month, day in (("05", "01"), ("06", "01"), ("06", "15"), ("07", "01")):
        _write(spark, f"{scratch_dir}/year=2024/month={month}/day={day}", [(int(day), f"{month}-{day}")])
    df = scan_run_month(spark, scratch_dir, dt.date(2024, 6, 15))
    assert sorted(r["v"] for r in df.collect()) == ["06-01", "06-15"]
    with pytest.raises(SnapshotNotFoundError):
        scan_run_month(spark, scratch_dir, dt.date(2024, 8, 1))


def test_run_month_rows_fail_when_absent(spark):
    df = table(spark, "company_segments", [dict(tax_id10="0000000001", segment="MICRO", month=dt.date(2024, 5, 1))])
    rows = run_month_rows(df, "month", dt.date(2024, 6, 15))
    with pytest.raises(Exception, match="has no rows for month 2024-06-01"):
        rows.count()
    assert run_month_rows(df, "month", dt.date(2024, 5, 31)).count() == 1


def test_day_partition_replace_only_that_day(spark, scratch_dir):
    d14, d15 = dt.date(2024, 6, 14), dt.date(2024, 6, 15)
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    pub.write_daily_snapshot(rows, scratch_dir, d14)
    pub.write_daily_snapshot(rows, scratch_dir, d15)
    pub.write_daily_snapshot(rows.where("x = 1"), scratch_dir, d15, files=1)
    assert pub.read_day(spark, scratch_dir, d14).count() == 2
    assert [r.x for r in pub.read_day(spark, scratch_dir, d15).collect()] == [1]
    assert os.path.isdir(os.path.join(scratch_dir, "year=2024", "month=06", "day=15"))
    pub.write_daily_snapshot(rows.where("x = 0"), scratch_dir, d15)
    assert pub.read_day(spark, scratch_dir, d15).count() == 0
    assert pub.read_day(spark, scratch_dir, d14).count() == 2


def test_external_table_over_days(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string")
    schema = [("x", "int"), ("y", "string")]
    pub.write_daily_snapshot(rows, scratch_dir, dt.date(2024, 6, 14))
    pub.register_external_table(spark, "t_days", schema, scratch_dir)
    pub.recover_partitions(spark, "t_days")
    pub.write_daily_snapshot(rows.limit(1), scratch_dir, dt.date(2024, 6, 15))
    pub.register_external_table(spark, "t_days", schema, scratch_dir)
    pub.recover_partitions(spark, "t_days")
    got = sorted(tuple(r) for r in spark.table("t_days").groupBy("year", "month", "day").count().collect())
    assert got == [("2024", "06", "14", 2), ("2024", "06", "15", 1)]
    assert pub.catalog_day(spark, "t_days", dt.date(2024, 6, 14)).count() == 2
    spark.sql("DROP TABLE t_days")
    assert pub.read_day(spark, scratch_dir, dt.date(2024, 6, 14)).count() == 2


def test_publish_twice_is_idempotent(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "x int, y string")
    schema = [("x", "int"), ("y", "string")]
    first = pub.publish_footprint(spark, rows, schema, scratch_dir, "t_pub", None, None, dt.date(2024, 6, 14))
    again = pub.publish_footprint(spark, rows, schema, scratch_dir, "t_pub", None, None, dt.date(2024, 6, 14))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert {r.store: r.row_count for r in again.collect()} == {"files": 3, "catalog": 3}
    other = pub.publish_footprint(spark, rows.limit(1), schema, scratch_dir, "t_pub", None, None, dt.date(2024, 6, 15))
    assert {r.store: r.row_count for r in other.collect()} == {"files": 1, "catalog": 1}
    assert pub.catalog_day(spark, "t_pub", dt.date(2024, 6, 14)).count() == 3


def test_quarantine_replaces_the_day(spark, scratch_dir):
    snap = dt.date(2024, 6, 14)
    rows = table(spark, "terminations", [
        dict(snapshot_date=snap, line_id="L1", project_id="n/a", latitude="-33,4", address_id=" 7 ", unit_id="0"),
        dict(snapshot_date=snap, line_id="L2", project_id="5", latitude="-33.4", longitude="12345.6"),
        dict(snapshot_date=snap, line_id="L3", project_id="6"),
    ])
    rejects = qa.inventory_cast_rejects(rows)
    got = {r.line_id: r.bad_columns for r in rejects.collect()}
    assert got == {"L1": "project_id,latitude", "L2": "longitude"}
    path = qa.write_quarantine(rejects, scratch_dir, dt.date(2024, 6, 15))
    qa.write_quarantine(rejects.where("line_id = 'L2'"), scratch_dir, dt.date(2024, 6, 15))
    assert [r.line_id for r in spark.read.parquet(path).collect()] == ["L2"]


def test_contracts_upsert_idempotent(spark, scratch_dir):
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    lp = table(spark, "line_products", [
        dict(service_id="A", is_valid=1, product_family="TV", period=may),
        dict(service_id="A", is_valid=1, product_family="FIBER", period=june),
        dict(service_id="B", is_valid=1, product_family=None, period=may),
        dict(service_id="C", is_valid=0, product_family="TV", period=june),
        dict(service_id="C", is_valid=1, product_family="VOICE", period=may),
    ])
    contracts = ch.ContractsTable(spark, scratch_dir)
    contracts.upsert(ch.period_contract_sets(lp, may))
    contracts.upsert(ch.period_contract_sets(lp, june))
    state = sorted(tuple(r) for r in contracts.read().collect())
    expected = [("A", june, "[FIBER]"), ("B", may, "[]"), ("C", may, "[VOICE]")]
    assert state == expected
    # Replaying either period, in any order, leaves the state as it is.
    contracts.upsert(ch.period_contract_sets(lp, may))
    contracts.upsert(ch.period_contract_sets(lp, june))
    assert sorted(tuple(r) for r in contracts.read().collect()) == expected
    # A version folder without a commit marker (a stopped write) is ignored.
    os.makedirs(os.path.join(scratch_dir, "version=99999999"))
    assert sorted(tuple(r) for r in contracts.read().collect()) == expected


def test_orc_sources_read_like_parquet(spark, scratch_dir):
    from fiberlens.sources.tables import Sources, scan_orc
    from fiberlens.plans.lookups import registered_premises

    register = table(spark, "premises_register", [
        dict(address_id=" 10 ", unit_id="1", tax_id="1"), dict(address_id="10", unit_id="01", tax_id="2"),
    ])
    register.write.orc(f"{scratch_dir}/premises_register.orc")
    assert scan_orc(spark, f"{scratch_dir}/premises_register.orc").count() == 2
    orc = Sources(spark, scratch_dir, fmt="orc")
    assert [tuple(r) for r in registered_premises(orc.premises_register).collect()] == [(10, 1)]


def test_missing_column_fails_the_read(spark, scratch_dir):
    from fiberlens.sources.tables import MissingColumnsError, Sources

    table(spark, "legal_names", [dict(tax_id10="0000000001")]).drop("legal_name").write.parquet(
        f"{scratch_dir}/legal_names.parquet"
    )
    with pytest.raises(MissingColumnsError, match="legal_name"):
        Sources(spark, scratch_dir).legal_names


def test_changelog_latest_batch_wins_and_compacts(spark, scratch_dir):
    from fiberlens.streaming.landing import ChangelogTable

    schema = "k string, n bigint"
    log = ChangelogTable(spark, scratch_dir, ["k"])
    out_schema = spark.createDataFrame([], schema).schema
    assert log.current(out_schema).count() == 0
    log.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    log.write_batch(spark.createDataFrame([("a", 2)], schema), 1)
    log.write_batch(spark.createDataFrame([("a", 2)], schema), 1)  # a replayed batch
    assert sorted(map(tuple, log.current(out_schema).collect())) == [("a", 2), ("b", 1)]
    assert log.compact(out_schema) == 1
    log.write_batch(spark.createDataFrame([("b", 5), ("c", 1)], schema), 2)
    assert sorted(map(tuple, log.current(out_schema).collect())) == [("a", 2), ("b", 5), ("c", 1)]
    log.write_batch(spark.createDataFrame([("a", 9)], schema), 0)  # an old batch replayed after compaction
    assert sorted(map(tuple, log.current(out_schema).collect())) == [("a", 2), ("b", 5), ("c", 1)]


def test_sources_with_mixed_formats_and_paths(spark, scratch_dir):
    from fiberlens.sources.tables import Sources

    names = table(spark, "legal_names", [dict(tax_id10="0000000001", legal_name="A")])
    names.write.orc(f"{scratch_dir}/warehouse/names_folder")
    segs = table(spark, "company_segments", [dict(tax_id10="0000000001", segment="MICRO", month=dt.date(2024, 6, 1))])
    segs.write.parquet(f"{scratch_dir}/company_segments.parquet")
    s = Sources(spark, scratch_dir, formats={"legal_names": "orc"},
                paths={"legal_names": f"{scratch_dir}/warehouse/names_folder"})
    assert s.legal_names.count() == 1 and s.company_segments.count() == 1
