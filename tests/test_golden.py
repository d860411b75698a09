"""A small end-to-end footprint worked out by hand, and its two opt-in rule variants.

All ids, names and dates below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from fiberlens.plans.footprint import FOOTPRINT_COLUMNS, fiber_footprint
from fiberlens.rules import Rules
from sources import table

AS_OF = dt.date(2024, 6, 15)
SNAP = dt.date(2024, 6, 14)
LOADED = dt.datetime(2024, 6, 14, 3, 0)


def _inventory(line, address, unit, project, ports, street):
    return dict(
        snapshot_date=SNAP, line_id=line, address_id=address, unit_id=unit, project_id=project,
        free_ports=ports, street=street, loaded_at=LOADED,
    )


@pytest.fixture
def sources(spark):
    terminations = table(spark, "terminations", [
        _inventory("L1", "10", "1", "1", 2, "A"),     # kept; two companies
        _inventory("L1", "10", "1", "1", 2, "B"),     # duplicate line, loses the tie-break
        _inventory("", "20", "1", "2", 3, "A"),       # kept; matches register unit '01'
        _inventory(None, "30", "1", "1", 5, "A"),     # NULL line: dropped
        _inventory("", "1", "23", "9", 0, "A"),       # kept
        _inventory("", "12", "3", "9", 0, "B"),       # same text key '123': lost
        _inventory("L2", "99", "1", "1", 1, "A"),     # premises not registered
        _inventory("L3", "40", "1", "1", 1, "A"),     # segment not targeted
        _inventory("L4", "x", "1", "1", 1, "A"),      # id does not type
        dict(_inventory("L9", "10", "1", "1", 2, "A"), snapshot_date=dt.date(2024, 5, 31)),  # older snapshot
    ])
    register = table(spark, "premises_register", [
        dict(address_id=" 10 ", unit_id="1", tax_id="123456785"),
        dict(address_id="10", unit_id="1", tax_id="7654321K"),
        dict(address_id="20", unit_id="01", tax_id="123456785"),
        dict(address_id="30", unit_id="1", tax_id="123456785"),
        dict(address_id="1", unit_id="23", tax_id="7654321K"),
        dict(address_id="12", unit_id="3", tax_id="7654321K"),
        dict(address_id="40", unit_id="1", tax_id="55555555"),
    ])
    june, may = dt.date(2024, 6, 1), dt.date(2024, 5, 1)
    segments = table(spark, "company_segments", [
        dict(tax_id10="0123456785", segment="MICRO", month=june),
        dict(tax_id10="007654321K", segment="PEQUEÑA", month=june),
        dict(tax_id10="0055555555", segment="GRANDE", month=june),
        dict(tax_id10="0055555555", segment="MICRO", month=may),
    ])
    products = table(spark, "line_products", [
        dict(service_id="L1", holder_tax_id="99999999", holder_segment="Micro", is_valid=1,
             product_family=fam, download_speed=speed, period=may, loaded_at=LOADED)
        for fam, speed in (("TV", "300"), ("FIBER", "300"), (None, None))
    ] + [
        dict(service_id="L1", holder_tax_id="99999999", holder_segment="Micro", is_valid=0,
             product_family="VOICE", download_speed="100", period=may, loaded_at=LOADED),
    ])
    rivals = table(spark, "rival_presence", [
        dict(address_id=10, comp_2=1, month=june),
        dict(address_id=20, comp_1=1, month=june),
    ])
    projects = table(spark, "build_projects", [
        dict(project_id=1, rollout_status="LIBERADO", release_date=dt.date(2024, 6, 7)),
        dict(project_id=2, rollout_status="EN CONSTRUCCION", release_date=dt.date(2024, 6, 22)),
    ])
    return dict(
        terminations=terminations, premises_register=register, line_products=products,
        rival_presence=rivals, build_projects=projects, company_segments=segments,
        legal_names=table(spark, "legal_names", []),
        sales_portfolio=table(spark, "sales_portfolio", []),
        product_holdings=table(spark, "product_holdings", []),
    )


def _run(sources, rules=Rules()):
    df = fiber_footprint(as_of=AS_OF, rules=rules, **sources)
    assert tuple(df.columns) == FOOTPRINT_COLUMNS
    return {(r["address_id"], r["unit_id"], r["tax_id_display"]): r for r in df.collect()}


def test_golden_footprint(sources):
    rows = _run(sources)
    assert set(rows) == {(10, 1, "12345678-5"), (10, 1, "7654321-K"), (20, 1, "12345678-5"), (1, 23, "7654321-K")}
    for key in [(10, 1, "12345678-5"), (10, 1, "7654321-K")]:
        r = rows[key]
        assert (r["contracted_products"], r["contracted_speeds"]) == ("[FIBER, TV]", "[300]")
        assert (r["weeks_since_release"], r["comp_1"], r["free_month"]) == (2, 0, 1)
        assert r["street"] == "A"
    r = rows[(20, 1, "12345678-5")]
    assert (r["contracted_products"], r["weeks_since_release"], r["comp_1"], r["free_month"]) == (None, -1, 1, 0)
    r = rows[(1, 23, "7654321-K")]
    assert (r["contracted_products"], r["weeks_since_release"], r["comp_1"], r["free_month"]) == (None, None, None, 0)
    for r in rows.values():
        assert r["fiber_status"] == "Ocupada"
        assert r["is_commercial"] == 1
        assert r["run_date"] == AS_OF
        assert r["legal_name"] is None and r["manager"] is None and r["n_voice"] is None


def test_blank_is_vacant(sources):
    rows = _run(sources, Rules(blank_is_vacant=True))
    assert rows[(20, 1, "12345678-5")]["fiber_status"] == "Disponible"
    assert rows[(1, 23, "7654321-K")]["fiber_status"] == "Sin Vacancia"
    assert rows[(10, 1, "12345678-5")]["fiber_status"] == "Ocupada"


def test_composite_key_keeps_colliding_premises(sources):
    rows = _run(sources, Rules(composite_key=True))
    assert len(rows) == 5
    assert (12, 3, "7654321-K") in rows


def test_duplicates_and_order_do_not_change_the_footprint(sources):
    base = {k: v for k, v in _run(sources).items()}
    doubled = {k: v.union(v).repartition(3) for k, v in sources.items()}
    again = _run(doubled)
    assert set(again) == set(base)
    assert all(again[k].asDict() == base[k].asDict() for k in base)
    count = fiber_footprint(as_of=AS_OF, **sources).count()
    assert fiber_footprint(as_of=AS_OF, **doubled).count() == count == len(base)


def test_footprint_rows_are_distinct_without_a_final_distinct(spark, dataset):
    from fiberlens import jobs

    folder, _ = dataset
    df = jobs.daily_fiber_footprint(spark, folder)
    assert df.count() == df.distinct().count() > 0
