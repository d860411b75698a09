"""Streaming jobs over landing files the test writes itself (rows made up for the test):
copies that differ only in load time, late rows, and NULL and empty line ids."""

from __future__ import annotations

import datetime as dt
import time

from fiberlens.streaming import jobs as sj
from fiberlens.streaming.landing import (
    TERMINATIONS_SCHEMA,
    ChangelogTable,
    read_landing,
    run_until_caught_up,
)
from sources import table

S1, S2 = dt.date(2024, 5, 31), dt.date(2024, 6, 14)


def _t(day: dt.date, hour: int) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour)


def _row(snap, line, office, district, loaded):
    return dict(snapshot_date=snap, line_id=line, central_office=office, district=district, loaded_at=loaded)


# Landing files in load order: each inner list is one file.
FILES = [
    [
        _row(S1, "L1", "OC1", "D1", _t(S1, 2)),
        _row(S1, "L1", "OC1", "D1", _t(S1, 5)),      # same row, later load: not kept
        _row(S1, "", "OC1", "D1", _t(S1, 2)),
        _row(S1, None, "OC2", "D2", _t(S1, 3)),
    ],
    [
        _row(S1, "L2", "OC1", "D1", _t(dt.date(2024, 6, 3), 1)),   # late for its snapshot
        _row(S2, "L1", "OC1", "D1", _t(S2, 4)),
        _row(S2, "L3", None, None, _t(S2, 4)),
    ],
    [
        _row(S2, "L1", "OC1", "D1", _t(dt.date(2024, 6, 16), 1)),  # replayed copy, late
        _row(S2, " ", "OC1", "D1", _t(S2, 6)),
    ],
]


def _stage(spark, folder):
    for rows in FILES:
        table(spark, "terminations", rows).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def test_small_files_share_a_batch(spark, scratch_dir):
    _stage(spark, f"{scratch_dir}/landing")
    stream = read_landing(spark, f"{scratch_dir}/landing", TERMINATIONS_SCHEMA, bytes_per_trigger=2**20)
    run_until_caught_up(sj.ingest_inventory(stream, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"))
    assert [r[0] for r in spark.read.parquet(f"{scratch_dir}/table").select("batch_id").distinct().collect()] == [0]


def test_ingest_keeps_earliest_copy_and_resumes(spark, scratch_dir):
    _stage(spark, f"{scratch_dir}/landing")
    stream = read_landing(spark, f"{scratch_dir}/landing", TERMINATIONS_SCHEMA, files_per_trigger=1)
    run_until_caught_up(sj.ingest_inventory(stream, f"{scratch_dir}/table", f"{scratch_dir}/ckpt"))
    got = sj.read_ingested_inventory(spark, f"{scratch_dir}/table")
    keyed = {(r.snapshot_date, r.line_id, r.central_office): r.loaded_at for r in got.collect()}
    assert got.count() == len(keyed) == 7
    assert keyed[(S1, "L1", "OC1")] == _t(S1, 2)
    assert keyed[(S2, "L1", "OC1")] == _t(S2, 4)
    assert keyed[(S1, "L2", "OC1")] == _t(dt.date(2024, 6, 3), 1)
    # A restart with nothing new, and then the same rows landed again, add nothing.
    stream = read_landing(spark, f"{scratch_dir}/landing", TERMINATIONS_SCHEMA)
    run_until_caught_up(sj.ingest_inventory(stream, f"{scratch_dir}/table", f"{scratch_dir}/ckpt"))
    _stage(spark, f"{scratch_dir}/landing")
    stream = read_landing(spark, f"{scratch_dir}/landing", TERMINATIONS_SCHEMA)
    run_until_caught_up(sj.ingest_inventory(stream, f"{scratch_dir}/table", f"{scratch_dir}/ckpt"))
    assert sj.read_ingested_inventory(spark, f"{scratch_dir}/table").count() == 7


def test_ingest_keeps_earliest_copy_in_any_file_order(spark, scratch_dir):
    for rows in reversed(FILES):
        table(spark, "terminations", rows).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        time.sleep(0.05)
    stream = read_landing(spark, f"{scratch_dir}/landing", TERMINATIONS_SCHEMA, files_per_trigger=1)
    run_until_caught_up(sj.ingest_inventory(stream, f"{scratch_dir}/table", f"{scratch_dir}/ckpt"))
    got = sj.read_ingested_inventory(spark, f"{scratch_dir}/table")
    assert got.count() == 7
    line = got.where((got.line_id == "L1") & (got.snapshot_date == S2)).collect()
    assert [r.loaded_at for r in line] == [_t(S2, 4)]


def _stop_after_one_batch(query):
    deadline = time.monotonic() + 120
    while query.lastProgress is None:
        assert time.monotonic() < deadline, "stream made no progress"
        query.awaitTermination(0.2)
    query.stop()


def test_running_counts_resume_after_a_stop(spark, scratch_dir):
    _stage(spark, f"{scratch_dir}/landing")
    landing = lambda: read_landing(spark, f"{scratch_dir}/landing", TERMINATIONS_SCHEMA, files_per_trigger=1)
    for job, name in ((sj.line_occupancy, "occupancy"), (sj.ontime_termination_counts, "ontime")):
        log, checkpoint = f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-progress"
        _stop_after_one_batch(job(landing(), log, checkpoint, available_now=False))
        run_until_caught_up(job(landing(), log, checkpoint))
    lines = {(r.snapshot_date, r.central_office): r.n_lines for r in sj.current_line_occupancy(spark, f"{scratch_dir}/occupancy").collect()}
    assert lines == {(S1, "OC1"): 2, (S1, "OC2"): 0, (S2, "OC1"): 2, (S2, None): 1}
    counts = ChangelogTable(spark, f"{scratch_dir}/ontime", ["snapshot_date", "district"]).current(sj.ONTIME_COUNTS_SCHEMA)
    assert {(r.snapshot_date, r.district): r.n_rows for r in counts.collect()} == {(S1, "D1"): 3, (S1, "D2"): 1, (S2, "D1"): 2, (S2, None): 1}


def test_line_occupancy_and_ontime_counts(spark, scratch_dir):
    _stage(spark, f"{scratch_dir}/landing")
    stream = read_landing(spark, f"{scratch_dir}/landing", TERMINATIONS_SCHEMA, files_per_trigger=1)
    run_until_caught_up(sj.line_occupancy(stream, f"{scratch_dir}/occ", f"{scratch_dir}/ckpt1"))
    current = lambda: {(r.snapshot_date, r.central_office): r.n_lines for r in sj.current_line_occupancy(spark, f"{scratch_dir}/occ").collect()}
    want = {(S1, "OC1"): 2, (S1, "OC2"): 0, (S2, "OC1"): 2, (S2, None): 1}
    assert current() == want
    # After newer snapshots, and a restart, a line of an old snapshot still counts there.
    newer = [[_row(dt.date(2024, m, 14), "L9", "OC1", "D1", _t(dt.date(2024, m, 14), 1))] for m in (8, 9, 10)]
    for rows in [*newer, newer[0], [_row(S1, "L7", "OC2", "D2", _t(dt.date(2024, 11, 1), 1))]]:
        table(spark, "terminations", rows).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing-late")
        stream = read_landing(spark, f"{scratch_dir}/landing-late", TERMINATIONS_SCHEMA)
        run_until_caught_up(sj.line_occupancy(stream, f"{scratch_dir}/occ-late", f"{scratch_dir}/ckpt3"))
    late = {(r.snapshot_date, r.central_office): r.n_lines for r in sj.current_line_occupancy(spark, f"{scratch_dir}/occ-late").collect()}
    assert late == {(dt.date(2024, m, 14), "OC1"): 1 for m in (8, 9, 10)} | {(S1, "OC2"): 1}
    stream = read_landing(spark, f"{scratch_dir}/landing", TERMINATIONS_SCHEMA, files_per_trigger=2)
    run_until_caught_up(sj.ontime_termination_counts(stream, f"{scratch_dir}/ontime", f"{scratch_dir}/ckpt2"))
    ontime = ChangelogTable(spark, f"{scratch_dir}/ontime", ["snapshot_date", "district"])
    got = {(r.snapshot_date, r.district): r.n_rows for r in ontime.current(sj.ONTIME_COUNTS_SCHEMA).collect()}
    assert got == {(S1, "D1"): 3, (S1, "D2"): 1, (S2, "D1"): 2, (S2, None): 1}
