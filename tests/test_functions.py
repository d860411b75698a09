"""Column rules on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from pyspark.sql import functions as F

from fiberlens.functions import (
    default_flags,
    fiber_status,
    format_tax_id,
    free_month_flag,
    lenient_decimal,
    lenient_int,
    pad_tax_id,
    premises_key,
    render_set,
    stamp_run_date,
    tax_id_check_char,
    tax_id_problem,
    weeks_since_release,
)
from fiberlens.functions.status import commercial_flag
from fiberlens.operators.relational import (
    cast_lenient,
    collect_sets,
    filter_target_segments,
    split_blank_key,
)


def _one_col(spark, values, data_type="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {data_type}")


def test_lenient_int(spark):
    values = ["007", "7.9", " 123 ", "-5", "+8", "x", "", "1e2", "3000000000", "n/a", None, "7.", ".5"]
    got = [r[0] for r in _one_col(spark, values).select(lenient_int("x")).collect()]
    assert got == [7, 7, 123, -5, 8, None, None, None, None, None, None, 7, None]


def test_lenient_decimal(spark):
    values = ["-33.4489", "12345.6", "-33,44", "0", " -70.1 ", "abc", None, "9999.5"]
    got = [r[0] for r in _one_col(spark, values).select(lenient_decimal("x")).collect()]
    assert got[0] == decimal.Decimal("-33.4489")
    assert got[1] is None and got[2] is None
    assert got[3] == decimal.Decimal(0)
    assert got[4] == decimal.Decimal("-70.1")
    assert got[5] is None and got[6] is None
    assert got[7] == decimal.Decimal("9999.5")


def test_pad_and_format_tax_id(spark):
    values = ["7654321K", "123456789012", "", None, "12345678-5", "7654321k"]
    df = _one_col(spark, values).select(pad_tax_id("x").alias("p"))
    rows = df.select("p", format_tax_id("p").alias("d")).collect()
    assert [tuple(r) for r in rows] == [
        ("007654321K", "7654321-K"),
        ("3456789012", "345678901-2"),
        ("0000000000", "0-0"),
        (None, None),
        ("12345678-5", None),
        ("007654321k", "7654321-k"),
    ]


def test_format_rejects_non_digit_body(spark):
    df = _one_col(spark, ["01234567-5", "0000000000"]).select(format_tax_id("x"))
    assert [r[0] for r in df.collect()] == [None, "0-0"]


def _check_char(digits: str) -> str:
    total = sum(int(d) * (2 + i % 6) for i, d in enumerate(reversed(digits)))
    r = 11 - total % 11
    return "0" if r == 11 else "K" if r == 10 else str(r)


def test_tax_id_check_matches_brute_force(spark):
    bodies = [str(n) for n in range(1, 400)] + [str(7600000 + 37 * n) for n in range(300)] + ["123456789"]
    df = _one_col(spark, bodies).select("x", tax_id_check_char("x").alias("c"))
    got = {r["x"]: r["c"] for r in df.collect()}
    assert got == {b: _check_char(b) for b in bodies}
    assert {"K", "0"} <= set(got.values())


def test_tax_id_problem(spark):
    good = "12345678" + _check_char("12345678")
    bad_check = "12345678" + ("1" if _check_char("12345678") != "1" else "2")
    k_body = next(str(n) for n in range(1, 1000) if _check_char(str(n)) == "K")
    values = [good, bad_check, "12345678-5", "1234567890K", "", k_body + "K", k_body + "k", good + " "]
    got = [r[0] for r in _one_col(spark, values).select(tax_id_problem("x")).collect()]
    assert got == [None, "check", "format", "format", "format", None, "format", "format"]


def test_premises_key_collides(spark):
    df = spark.createDataFrame([(1, 23), (12, 3), (None, 5)], "a int, u int")
    assert [r[0] for r in df.select(premises_key("a", "u")).collect()] == ["123", "123", None]


def test_weeks_since_release(spark):
    as_of = dt.date(2024, 6, 15)
    days = [0, 1, 7, 8, -1, -7]
    rows = [(as_of - dt.timedelta(days=d),) for d in days] + [(None,)]
    df = spark.createDataFrame(rows, "r date").select(weeks_since_release("r", as_of))
    assert [r[0] for r in df.collect()] == [0, 1, 1, 2, 0, -1, None]


def test_fiber_status_every_branch(spark):
    rows = [(None, 3), (None, 0), (None, None), (None, -1), ("", 2), (" ", 0), ("L1", None)]
    df = spark.createDataFrame(rows, "line string, ports int")
    ref = [r[0] for r in df.select(fiber_status("line", "ports")).collect()]
    assert ref == ["Disponible", "Sin Vacancia", "No Disponible", None, "Ocupada", "Ocupada", "Ocupada"]
    vac = [r[0] for r in df.select(fiber_status("line", "ports", blank_is_vacant=True)).collect()]
    assert vac == ["Disponible", "Sin Vacancia", "No Disponible", None, "Disponible", "Ocupada", "Ocupada"]


def test_free_month_flag(spark):
    df = spark.createDataFrame([(None, 1, None), (-1, 0, 0), (0, None, 0), (None, None, None)], "a int, b int, c int")
    assert [r[0] for r in df.select(free_month_flag("a", "b", "c")).collect()] == [1, 1, 0, 0]


def test_commercial_flag(spark):
    df = spark.createDataFrame([(1, None), (None, "Micro"), (None, "MICRO"), (None, None)], "reg int, seg string")
    assert [r[0] for r in df.select(commercial_flag("reg", "seg")).collect()] == [1, 1, 0, 0]


def test_split_blank_key(spark):
    df = _one_col(spark, ["L1", " ", "", None])
    lines, empty = split_blank_key(df, "x")
    assert sorted(r[0] for r in lines.collect()) == [" ", "L1"]
    assert [r[0] for r in empty.collect()] == [""]


def test_target_segments_exact(spark):
    decomposed = "PEQUEN\u0303A"  # the same word spelt with a combining tilde, made up for the test
    df = _one_col(spark, ["PEQUEÑA", "Pequeña", "PEQUENA", decomposed, "MICRO ", None, "MICRO"])
    kept = [r[0] for r in filter_target_segments(df, ("MEDIANA", "PEQUEÑA", "MICRO"), "x").collect()]
    assert kept == ["PEQUEÑA", "MICRO"]


def test_collect_sets_render(spark):
    df = spark.createDataFrame(
        [("s", "b", "300"), ("s", "a", ""), ("s", "a", "300"), ("s", None, None), ("t", None, None)],
        "k string, fam string, speed string",
    )
    out = {r["k"]: (r["p"], r["v"]) for r in collect_sets(df, ["k"], {"p": "fam", "v": "speed"}).collect()}
    assert out == {"s": ("[a, b]", "[, 300]"), "t": ("[]", "[]")}


def test_render_set_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "a array<string>").select(render_set("a"))
    assert df.collect()[0][0] is None
    assert spark.range(1).select(render_set(F.array().cast("array<string>"))).collect()[0][0] == "[]"


def test_default_flags_and_run_date(spark):
    df = spark.createDataFrame([(None, 2), (1, None)], "a int, b int")
    out = df.select(*[e.alias(n) for n, e in default_flags("a", "b").items()], stamp_run_date(dt.date(2024, 6, 15)))
    assert [tuple(r) for r in out.collect()] == [(0, 2, dt.date(2024, 6, 15)), (1, 0, dt.date(2024, 6, 15))]


def test_lenient_casts(spark):
    df = spark.createDataFrame([(" 7 ", "7.9", "-33.5", "2024-06-01"), ("x", "", "1e2", "bad")], "a string, b string, c string, d string")
    typed = cast_lenient(df, {"a": "int", "b": "int", "c": "decimal(24,20)", "d": "date"})
    rows = [tuple(r) for r in typed.collect()]
    assert rows[0][:2] == (7, 7) and rows[0][2] == decimal.Decimal("-33.5") and rows[0][3] == dt.date(2024, 6, 1)
    assert rows[1] == (None, None, None, None)


def test_scale_settings_bounds(spark):
    from fiberlens import session

    small = session.scale_settings(10 * session.MB)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = session.scale_settings(100 * 1024**4)
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024**4 // (256 * session.MB))
    mid = session.scale_settings(1024**4, partition_bytes=128 * session.MB)
    assert mid["spark.sql.shuffle.partitions"] == "8192" and mid["spark.sql.files.maxPartitionBytes"] == "128m"
    assert mid["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"] == "512m"
    # The test session set its shuffle partitions explicitly, so they are kept.
    applied = session.apply_settings(spark, small)
    assert "spark.sql.shuffle.partitions" not in applied
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert session.input_bytes(spark, [f"{folder}/terminations.parquet"]) > 0


def test_salted_join_equals_plain_join(spark):
    from fiberlens.operators.joins import salted_join

    # Made-up keys: '' is hot on the left and also present once on the right.
    left = spark.createDataFrame(
        [("", i) for i in range(200)] + [("a", 1), ("b", 2), (None, 3)], "k string, v int"
    )
    right = spark.createDataFrame([("", "x"), ("", "y"), ("a", "z"), ("c", "w")], "k string, r string")
    for how, hot in (("left", [""]), ("inner", [""]), ("left", [])):
        plain = left.join(right, "k", how)
        salted = salted_join(left, right, "k", hot_values=hot, how=how, buckets=8)
        assert sorted(map(tuple, salted.select(*plain.columns).collect()), key=str) == sorted(
            map(tuple, plain.collect()), key=str
        )


def test_lookup_joins_multiply_conflicts_and_skip_null_keys(spark):
    from fiberlens.operators.joins import join_legal_name, join_registered_premises, join_rollout

    # Made-up ids and names.
    left = spark.createDataFrame([("0000000001",), ("0000000002",), (None,)], "tax_id10 string")
    names = spark.createDataFrame(
        [("0000000001", "ALFA"), ("0000000001", "ALFA EN LIQUIDACIÓN"), (None, "NOBODY")],
        "tax_id10 string, legal_name string",
    )
    got = sorted(map(tuple, join_legal_name(left, names).collect()), key=str)
    assert got == sorted([("0000000001", "ALFA"), ("0000000001", "ALFA EN LIQUIDACIÓN"),
                          ("0000000002", None), (None, None)], key=str)
    inv = spark.createDataFrame([(1, 7, 10), (2, None, 11), (2, 8, None)], "address_id int, unit_id int, project_id int")
    reg = spark.createDataFrame([(1, 7), (1, 7), (2, None)], "address_id int, unit_id int")
    kept = join_registered_premises(inv, reg)
    assert kept.columns == inv.columns and [tuple(r) for r in kept.collect()] == [(1, 7, 10)]
    projects = spark.createDataFrame([(10, "LIBERADO"), (10, "DETENIDO")], "project_id bigint, rollout_status string")
    assert join_rollout(inv, projects).where("project_id = 10").count() == 2
