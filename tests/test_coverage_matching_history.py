"""Nearest ports, build order, matching, history and fiber scores on hand-made tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from compare import data_root
from fiberlens import jobs
from fiberlens.operators import sphere
from fiberlens.plans import coverage, history, propensity, publish
from fiberlens.sources.tables import Sources
from sources import table

MAY, JUNE = dt.date(2024, 5, 31), dt.date(2024, 6, 14)


def metres(a, b):
    (lat, lon), (other_lat, other_lon) = (map(math.radians, p) for p in (a, b))
    half = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return 2 * sphere.EARTH_RADIUS_M * math.asin(math.sqrt(min(half, 1.0)))


def test_nearest_on_the_globe(spark):
    rng = random.Random(3)
    town = [(-33.4 + rng.gauss(0, 0.01), -70.6 + rng.gauss(0, 0.01)) for _ in range(300)]
    odd = [(90.0, 5.0), (-90.0, 1.0), (10.0, 180.0), (10.0, -179.9999), (0.001, 0.001), (-33.4, 109.4)]
    targets = [*town[:150], (10.0, -179.999), (89.9, 170.0)]
    places = [*town[100:], *odd]
    near = sphere.nearest_targets(
        spark.createDataFrame(places, "latitude double, longitude double"),
        spark.createDataFrame([(*t, k) for k, t in enumerate(targets)] + [(*targets[7], 3)], "latitude double, longitude double, target int"),
    )
    found = {(r.latitude, r.longitude): r for r in near.collect()}
    assert set(found) == set(places)
    for place, row in found.items():
        best = min(metres(place, t) for t in targets)
        assert abs(row.distance_m - best) < 1e-3
        at = [targets[3], targets[7]] if row.target == 3 else [targets[row.target]]
        assert row.target != 7 and abs(min(metres(place, t) for t in at) - best) < 1e-3


def test_places_are_shuffled_without_what_follows_from_them(spark):
    places = spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double")
    near = sphere.nearest_targets(places, places.withColumn("target", F.lit(1)))
    plan = near._jdf.queryExecution().explainString(near._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffled and not any(re.search(r"\b[xyz]#", columns) for columns in shuffled)


def test_no_port_anywhere(spark):
    inventory = [{"snapshot_date": JUNE, "address_id": "1", "unit_id": "0", "line_id": "L", "latitude": "-33.1", "longitude": "-70.2"}]
    found = coverage.nearest_free_port(
        table(spark, "terminations", inventory), table(spark, "premises_register", [{"address_id": "1", "unit_id": "0", "tax_id": "12-3"}]),
        table(spark, "company_segments", [{"tax_id10": "00000012-3", "segment": "MICRO", "month": dt.date(2024, 6, 1)}]), dt.date(2024, 6, 15),
    )
    assert [tuple(r) for r in found.collect()] == [(1, 0, None, None, None)]


@pytest.mark.parametrize("k", [3, 100])
def test_build_order_equals_plain_greedy(spark, k):
    rng = random.Random(k)
    at = {(rng.randrange(40), rng.choice([rng.randrange(60), rng.randrange(8)])) for _ in range(200)}
    register = [{"address_id": f" {a}", "unit_id": "1", "tax_id": f"{c:010d}", "district": "x"} for a, c in at]
    segments = [{"tax_id10": f"{c:010d}", "segment": "MICRO", "month": dt.date(2024, 6, 1)} for c in range(60)]
    found = coverage.next_build_addresses(
        table(spark, "terminations", [{"snapshot_date": JUNE, "address_id": "5"}]), table(spark, "premises_register", register * 2),
        table(spark, "company_segments", segments), dt.date(2024, 6, 15), k,
    ).collect()
    left = {a: {c for b, c in at if b == a} for a, _ in at if a != 5}
    expected, reached = [], set()
    while len(expected) < k and any(c - reached for c in left.values()):
        address = min(left, key=lambda a: (-len(left[a] - reached), a))
        new = left[address] - reached
        reached |= new
        expected.append((len(expected) + 1, address, len(new), len(reached)))
    assert [tuple(r) for r in found] == expected


def test_a_gap_ends_a_validity_period(spark):
    days = [dt.date(2024, 1, d) for d in (1, 5, 6, 20)]
    seen = [("L", days[0]), ("L", days[1]), ("L", days[1]), ("L", days[3]), ("M", days[2]), ("", days[2])]
    rows = [{"line_id": line, "snapshot_date": day, "address_id": " 7", "unit_id": "x"} for line, day in seen]
    found = {tuple(r) for r in history.line_validity_periods(table(spark, "terminations", rows)).collect()}
    assert found == {("L", 7, None, days[0], days[1], 2, 0), ("L", 7, None, days[3], days[3], 1, 1), ("M", 7, None, days[2], days[2], 1, 0)}


def test_backfill_goes_on_after_a_stop(spark, scratch_dir, monkeypatch):
    folder, target = os.path.join(data_root(), "sf0.001"), os.path.join(scratch_dir, "days")
    # The inventory as it was a month before has no contracts to go with it.
    terminations = spark.read.parquet(f"{folder}/terminations.parquet")
    early = terminations.where(F.col("snapshot_date") == MAY).withColumn("snapshot_date", F.lit(dt.date(2024, 4, 30)))
    sources = Sources(spark, folder, frames={"terminations": terminations.unionByName(early)})
    write = publish.write_daily_snapshot

    def stop(df, base, day, files=None):
        if day == JUNE:
            raise RuntimeError("stopped")
        return write(df, base, day, files)

    monkeypatch.setattr(publish, "write_daily_snapshot", stop)
    with pytest.raises(RuntimeError):
        jobs.backfill_footprint_days(spark, sources, target, "backfilled")
    written = []
    monkeypatch.setattr(publish, "write_daily_snapshot", lambda df, base, day, files=None: written.append(day) or write(df, base, day, files))
    found = {r.run_date: tuple(r)[1:] for r in jobs.backfill_footprint_days(spark, sources, target, "backfilled").collect()}
    assert written == [JUNE]
    assert found[dt.date(2024, 4, 30)] == (None, None, None)
    for day in (MAY, JUNE):
        rows = spark.table("backfilled").where(F.col("run_date") == day).collect()
        assert rows and found[day] == (len(rows), len({r.tax_id10 for r in rows}), len({r.line_id for r in rows if r.line_id}))
    # On the last snapshot's day, the newest periods before June and June's own months count.
    expected = jobs.daily_fiber_footprint(spark, folder, JUNE)
    assert publish.read_day(spark, target, JUNE).exceptAll(expected).isEmpty() and expected.count() == found[JUNE][0]
    again = {r.run_date: tuple(r)[1:] for r in jobs.backfill_footprint_days(spark, sources, target, "backfilled", [JUNE, MAY]).collect()}
    assert again == {day: found[day] for day in (MAY, JUNE)} and written == [JUNE]


def test_own_fiber_does_not_change_a_score(spark):
    holdings = spark.read.parquet(os.path.join(data_root(), "sf0.001", "product_holdings.parquet"))
    first = holdings.where("tax_id is not null and period = '2024-05-01'").agg(F.min("tax_id")).first()[0]
    flipped = holdings.withColumn("n_fiber", F.when(F.col("tax_id") == first, F.when(F.col("n_fiber") > 0, 0).otherwise(9)).otherwise(F.col("n_fiber")))
    own = F.col("tax_id10") == first.rjust(10, "0")[-10:]
    (before,), (after,) = (propensity.fiber_propensity(h).where(own).collect() for h in (holdings, flipped))
    assert before.has_fiber != after.has_fiber and before.score == after.score


def test_fiber_scores_rank_and_are_calibrated(spark):
    rows = jobs.fiber_propensity(spark, os.path.join(data_root(), "sf0.01")).collect()
    with_fiber, without = ([r.score for r in rows if r.has_fiber == k] for k in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in with_fiber for b in without)
    assert wins >= 0.6 * len(with_fiber) * len(without)
    assert abs(sum(r.score for r in rows) / len(rows) - len(with_fiber) / len(rows)) <= 0.05


def test_few_companies_have_a_score(spark):
    one = table(spark, "product_holdings", [{"tax_id": "1", "n_tv": 2, "period": MAY}])
    assert [tuple(r) for r in propensity.fiber_propensity(one).collect()] == [("0000000001", 0, 0.5)]
    assert propensity.fiber_propensity(one.limit(0)).count() == 0


def test_one_record_for_each_company_however_spelt(spark, scratch_dir):
    # Made-up ids: 12345678-5 has a right check character, 12345678-4 and 'none' don't.
    rows = {
        "premises_register": [
            {"tax_id": "12.345.678-5", "address_id": "1", "unit_id": "2"}, {"tax_id": "0123456785", "address_id": "01", "unit_id": "2.0"},
            {"tax_id": "123456785", "address_id": "1"}, {"tax_id": "12345678-4", "address_id": "1", "unit_id": "2"}, {"tax_id": None, "address_id": "9"},
        ],
        "sales_portfolio": [{"tax_id": "12345678 5", "account_executive": e} for e in (None, "Ben", "Ana")],
        "product_holdings": [{"tax_id": "none"}, {"tax_id": "000"}],
        "company_segments": [{"tax_id10": "0123456785", "segment": s, "month": m} for s, m in (("MICRO", dt.date(2024, 6, 1)), ("GRANDE", dt.date(2024, 5, 1)))],
        "legal_names": [{"tax_id10": "0000000019", "legal_name": "Uno"}],
        "line_products": [
            {"service_id": s, "holder_tax_id": "12.345.678-5", "is_valid": v, "period": p}
            for s, v, p in (("a", 1, MAY), ("a", 1, MAY), ("b", 0, MAY), ("c", 1, dt.date(2024, 4, 30)))
        ],
    }
    sources = Sources(spark, "", frames={name: table(spark, name, r) for name, r in rows.items()})
    found = sorted(tuple(r) for r in jobs.company_master(spark, sources, f"{scratch_dir}/rejects").collect())
    assert found == [("123456785", 4, 1, 1, None, "MICRO", "Ana"), ("19", 1, 0, 0, "Uno", None, None)]
    rejects = {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/rejects").collect()}
    assert rejects == {("premises_register", "12345678-4"), ("product_holdings", "none"), ("product_holdings", "000")}


def test_changed_rows_tell_columns_and_nulls_apart(spark):
    before = spark.createDataFrame([("a", None), (None, "a"), ("a", "b"), ("a", "b"), (None, None)], "p string, q string")
    after = spark.createDataFrame([("a", None), ("b", "a"), ("b", "a"), (None, None), ("", None)], "p string, q string")
    changes = history.changed_rows(before, after)
    assert sorted(map(tuple, changes.collect()), key=str) == [("added", "", None), ("added", "b", "a"), ("removed", "a", "b"), ("removed", None, "a")]
    # Only rows that changed are shuffled whole.
    assert "LeftSemi" in changes._jdf.queryExecution().executedPlan().toString()


def test_late_rows_correct_the_published_day(spark, scratch_dir):
    sources = Sources(spark, os.path.join(data_root(), "sf0.001"))
    day, target = dt.date(2024, 6, 15), f"{scratch_dir}/footprint"
    other = publish.write_daily_snapshot(spark.range(3), target, JUNE)
    for name, then in zip(("before", "after"), history.sources_before_and_after_late_rows(sources, day), strict=True):
        jobs.daily_fiber_footprint(spark, then, day).write.parquet(f"{scratch_dir}/{name}")
    before, after = (spark.read.parquet(f"{scratch_dir}/{name}") for name in ("before", "after"))
    for _ in range(2):  # a second run changes nothing
        changes = jobs.late_footprint_corrections(spark, sources, target, day)
        removed, added = (changes.where(F.col("change") == c).drop("change") for c in ("removed", "added"))
        assert not removed.isEmpty() and not added.isEmpty()
        stored = publish.read_day(spark, target, day)
        assert stored.exceptAll(after).isEmpty() and after.exceptAll(stored).isEmpty()
        corrected = before.exceptAll(removed).unionByName(added)
        assert corrected.exceptAll(stored).isEmpty() and stored.exceptAll(corrected).isEmpty()
    assert spark.read.parquet(other).count() == 3
