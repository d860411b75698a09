"""Results that must not change when every source row is delivered twice or the input is
repartitioned: the deduplicated inventory, the distinct lookups, the footprint and the
reports built on distinct counts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from fiberlens.plans import footprint as fp
from fiberlens.plans import inventory as inv
from fiberlens.plans import lookups as lk
from fiberlens.plans import reports as rp
from fiberlens.sources.tables import FOOTPRINT_SOURCES, Sources

AS_OF = dt.date(2024, 6, 15)


@pytest.fixture(scope="module")
def frames(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    s = Sources(spark, folder)
    once = {name: s[name] for name in FOOTPRINT_SOURCES}
    twice = {name: df.unionByName(df).repartition(5) for name, df in once.items()}
    return once, twice


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


CASES = {
    "network_inventory": lambda f: inv.network_inventory(f["terminations"]),
    "registered_premises": lambda f: lk.registered_premises(f["premises_register"]),
    "premises_companies": lambda f: lk.premises_companies(f["premises_register"]),
    "contracted_services": lambda f: lk.contracted_services(f["line_products"]),
    "competitor_coverage": lambda f: lk.competitor_coverage(f["rival_presence"], AS_OF),
    "company_names": lambda f: lk.company_names(f["legal_names"]),
    "smb_premises": lambda f: fp.smb_premises(f["terminations"], f["premises_register"], f["company_segments"], AS_OF),
    "speed_mix_by_segment": lambda f: rp.speed_mix_by_segment(f["line_products"]),
    "multi_company_premises": lambda f: rp.multi_company_premises(f["premises_register"]),
    "daily_fiber_footprint": lambda f: fp.fiber_footprint(
        f["terminations"], f["premises_register"], f["line_products"], f["rival_presence"],
        f["build_projects"], f["company_segments"], f["legal_names"], f["sales_portfolio"],
        f["product_holdings"], AS_OF,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_doubled_input_gives_the_same_rows(frames, name):
    once, twice = frames
    assert _bag(CASES[name](twice)) == _bag(CASES[name](once))
