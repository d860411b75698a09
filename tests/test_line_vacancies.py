"""Alerts for lines that leave the inventory, over landing files made up for the test."""

from __future__ import annotations

import datetime as dt
import time

from fiberlens.streaming import vacancies
from fiberlens.streaming.landing import TERMINATIONS_SCHEMA, read_landing, run_until_caught_up
from sources import table


def day(d, month=6):
    return dt.date(2024, month, d)


def row(snapshot, line, address="1", unit="0", late=0):
    loaded = dt.datetime.combine(snapshot + dt.timedelta(late), dt.time(3))
    return {"snapshot_date": snapshot, "line_id": line, "address_id": address, "unit_id": unit, "loaded_at": loaded}


def land(spark, folder, rows):
    table(spark, "terminations", rows).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
    time.sleep(0.05)


def watch(spark, folder):
    stream = read_landing(spark, f"{folder}/landing", TERMINATIONS_SCHEMA, files_per_trigger=1)
    run_until_caught_up(vacancies.watch_lines(stream, folder, f"{folder}/progress"))
    return sorted(tuple(r) for r in vacancies.vacated_lines(spark, folder).collect())


def test_one_alert_for_each_absence(spark, scratch_dir):
    assert vacancies.vacated_lines(spark, scratch_dir).count() == 0
    land(spark, scratch_dir, [row(day(1), "gone", "7", None), row(day(1), "gone", "7", "2"), row(day(1), "stays"), row(day(1), "short"), row(day(1), "late"), row(day(1), "")])
    land(spark, scratch_dir, [row(day(8), "stays"), row(day(8), "short"), row(day(8), "gone ")])
    land(spark, scratch_dir, [row(day(15), "stays"), row(day(15), None)])
    # The snapshot of the 15th may still get rows, so nothing is certain.
    assert watch(spark, scratch_dir) == []
    land(spark, scratch_dir, [row(day(22), "stays"), row(day(22), "short")])
    land(spark, scratch_dir, [row(day(15), "late", late=10)])
    assert watch(spark, scratch_dir) == []
    # A row of the next day doesn't count any more, and tells that the snapshot is complete.
    land(spark, scratch_dir, [row(day(15), "gone", late=11)])
    gone = ("gone", day(1), day(15), 7, 2)
    assert watch(spark, scratch_dir) == [gone]
    land(spark, scratch_dir, [row(day(29), "stays"), row(day(29), "gone")])
    assert watch(spark, scratch_dir) == [gone]
    # The same rows again, a restart, and the end of the table add no second alert.
    land(spark, scratch_dir, [row(day(29), "stays"), row(day(29), "gone")])
    land(spark, scratch_dir, [row(day(13, 7), "stays")])
    assert watch(spark, scratch_dir) == [gone, ("gone ", day(8), day(22), 1, 0), ("late", day(15), day(29), 1, 0)]
    vacancies.end_watch(spark, scratch_dir)
    vacancies.end_watch(spark, scratch_dir)
    found = sorted(tuple(r) for r in vacancies.vacated_lines(spark, scratch_dir).collect())
    assert found == [gone, ("gone", day(29), day(13, 7), 1, 0), ("gone ", day(8), day(22), 1, 0), ("late", day(15), day(29), 1, 0), ("short", day(22), day(13, 7), 1, 0)]
