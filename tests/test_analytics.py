"""Queries without a fixed SQL result: graph components against a brute-force
union-find, approximate summaries against exact values within their tolerance, and the
segment model against the most-frequent-label baseline on held-out companies."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import duckdb

from fiberlens import jobs
from fiberlens.operators.graph import connected_components
from fiberlens.plans import imputation as im
from fiberlens.sources.tables import Sources


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    # A long chain, a star, self-loops and random sparse links (made-up ids).
    edges = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(60)]
    edges += [("h0000", f"s{i:04d}") for i in range(40)]
    edges += [("z0001", "z0001"), ("z0002", "z0002")]
    edges += [(f"r{rng.randrange(200):04d}", f"r{rng.randrange(200):04d}") for _ in range(150)]
    df = spark.createDataFrame(edges, "src string, dst string")
    want = _union_find(edges)
    assert {r.node: r.component for r in connected_components(df).collect()} == want
    # With the star's centre and others dealt over several partitions.
    assert {r.node: r.component for r in connected_components(df, hub_edges=3).collect()} == want


def test_components_of_shuffled_chain_and_odd_rows(spark):
    rng = random.Random(8)
    ids = rng.sample(range(-500, 500), 300)
    edges = [*zip(ids, ids[1:], strict=False), (2000, 2000), (3000, 3001), (3000, 3001), (None, 5000), (5001, None)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == dict.fromkeys(ids, min(ids)) | {2000: 2000, 3000: 3000, 3001: 3000}
    assert connected_components(df.limit(0), "a", "b").count() == 0


def _exact(sql, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW terminations AS SELECT * FROM read_parquet('{folder}/terminations.parquet')")
    return con.execute(sql).fetchall()


def test_approx_lines_within_five_percent(spark, dataset):
    folder, _ = dataset
    exact = dict(_exact(
        """SELECT district, count(DISTINCT CASE WHEN length(line_id) > 0 THEN line_id END)
           FROM terminations WHERE snapshot_date = (SELECT max(snapshot_date) FROM terminations)
           GROUP BY district""", folder))
    got = {r.district: r.n_lines_estimate for r in jobs.approx_lines_by_district(spark, folder).collect()}
    assert set(got) == set(exact)
    for district, value in exact.items():
        assert abs(got[district] - value) <= 0.05 * value
        if value == 0:
            assert got[district] == 0


def test_approx_quantiles_rank_within_one_percent(spark, dataset):
    folder, _ = dataset
    rows = _exact(
        """SELECT central_office, free_ports FROM terminations
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM terminations) AND free_ports >= 0""", folder)
    groups = {}
    for office, ports in rows:
        groups.setdefault(office, []).append(ports)
    got = {r.central_office: (r.p50, r.p90) for r in jobs.approx_free_ports_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for office, values in groups.items():
        values.sort()
        n = len(values)
        for q, estimate in zip((0.5, 0.9), got[office]):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert ranks, f"{estimate} is not a value of group {office}"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_segment_model_beats_majority_label(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    s = Sources(spark, folder)
    accuracy, baseline = im.holdout_accuracy(s.product_holdings, s.company_segments, dt.date(2024, 6, 15))
    assert accuracy >= baseline
    report = jobs.segment_model_quality(spark, folder).collect()
    # An 80/20 split: the training part is several times the held-out part.
    assert len(report) == 1 and report[0]["n_train"] > 2 * report[0]["n_test"] > 0
    assert report[0]["accuracy"] >= report[0]["baseline_accuracy"]


def test_segment_imputation_targets(spark, dataset):
    folder, con = dataset
    got = jobs.segment_imputation(spark, folder)
    assert got.columns == ["tax_id10", "predicted_segment"]
    rows = got.collect()
    expected = {r[0] for r in con.execute(
        """SELECT DISTINCT right('0000000000' || tax_id, 10) FROM premises_register WHERE tax_id IS NOT NULL
           INTERSECT SELECT right('0000000000' || tax_id, 10) FROM product_holdings
                     WHERE period = (SELECT max(period) FROM product_holdings)
           EXCEPT SELECT tax_id10 FROM company_segments WHERE month = DATE '2024-06-01'"""
    ).fetchall() if r[0] is not None}
    assert {r.tax_id10 for r in rows} == expected
    assert len(rows) == len(expected)
    assert {r.predicted_segment for r in rows} <= {"MICRO", "PEQUEÑA", "MEDIANA", "GRANDE", "CORPORACIONES"}
