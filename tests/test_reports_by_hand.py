"""Reports and quality checks on small tables with results worked out by hand. The rows are
made up for the tests and hold NULLs, repeated rows and conflicting ones."""

from __future__ import annotations

import datetime as dt

from fiberlens.plans import changes, quality, reports
from sources import table

OLD, NEW = dt.date(2024, 5, 31), dt.date(2024, 6, 14)
APRIL, MAY, JUNE = dt.date(2024, 4, 1), dt.date(2024, 5, 1), dt.date(2024, 6, 1)
RUN = dt.date(2024, 6, 15)


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_holdings_by_segment(spark):
    prospects = spark.createDataFrame(
        [("0000000011", "MICRO"), ("0000000011", "MICRO"), ("0000000011", "MEDIANA"), ("0000000022", "MICRO"), ("0000000033", "MEDIANA")],
        "tax_id10 string, segment string",
    )
    holdings = table(spark, "product_holdings", [
        dict(tax_id="11", n_voice=2, n_fiber=1, period=MAY),
        dict(tax_id="11", n_voice=2, n_fiber=1, period=MAY),    # repeated: every row counts
        dict(tax_id="11", n_voice=5, n_fiber=None, period=MAY),  # conflicting: so does this
        dict(tax_id="22", n_voice=9, n_fiber=9, period=APRIL),   # an older period
        dict(tax_id=None, n_voice=7, period=MAY),
    ])
    got = reports.holdings_by_segment(prospects, holdings)
    assert {r.segment: (r.n_companies, r.n_with_holdings, r.n_voice, r.n_fiber, r.n_tv) for r in got.collect()} == {
        "MICRO": (2, 1, 9, 2, 0), "MEDIANA": (2, 1, 9, 2, 0),
    }


def test_office_fiber_availability(spark):
    def at(line, ports, hour=1, office="OC1", snapshot=NEW, unit=None):
        loaded = dt.datetime(2024, 6, 14, hour)
        return dict(snapshot_date=snapshot, central_office=office, line_id=line, free_ports=ports, unit_id=unit, loaded_at=loaded)

    got = reports.office_fiber_availability(table(spark, "terminations", [
        at("L1", 3), at("L1", 3, hour=5),        # differ in load time only: one row
        at("", 2), at("", 0), at(None, None), at("", -1), at(" ", 4),
        at("L9", 8, snapshot=OLD),
        at(None, None, office=None),
    ]))
    columns = ["central_office", "n_terminations", "n_with_line", "n_available", "n_full", "n_unknown", "free_ports_total"]
    assert got.columns == columns
    assert _rows(got) == [("OC1", 6, 2, 1, 1, 1, 9), (None, 1, 0, 0, 0, 1, 0)]


def test_conflicting_lookup_keys(spark):
    got = quality.conflicting_lookup_keys(
        table(spark, "rival_presence", [
            dict(address_id=1, comp_1=1, month=JUNE), dict(address_id=1, comp_1=0, month=JUNE),
            dict(address_id=2, comp_1=0, month=JUNE), dict(address_id=2, comp_1=None, month=JUNE),  # unknown is 0
            dict(address_id=3, comp_1=0, month=JUNE), dict(address_id=3, comp_1=1, month=MAY),
        ]),
        table(spark, "build_projects", [dict(project_id=5, rollout_status=s) for s in ("LIBERADO", "DETENIDO", None, None)]),
        table(spark, "company_segments", [
            dict(tax_id10="0000000011", segment="MICRO", month=JUNE), dict(tax_id10="0000000011", segment="MICRO", month=JUNE),
            dict(tax_id10="0000000011", segment="GRANDE", month=MAY),
        ]),
        table(spark, "legal_names", [dict(tax_id10="0000000011", legal_name=n) for n in ("ACME", "ACME EN LIQUIDACIÓN", "ACME")]),
        table(spark, "sales_portfolio", [dict(tax_id=None, manager=m) for m in ("A", "B")]),  # no key
        table(spark, "product_holdings", [dict(tax_id="11", n_tv=n, period=MAY) for n in (1, 2)]),
        RUN,
    )
    assert _rows(got) == [("holdings", "0000000011", 2), ("names", "0000000011", 2), ("projects", "5", 3), ("rivals", "1", 2)]


def test_late_loaded_rows(spark):
    inventory = table(spark, "terminations", [
        dict(snapshot_date=NEW, loaded_at=dt.datetime(2024, 6, 14, 23, 59)),
        dict(snapshot_date=NEW, loaded_at=dt.datetime(2024, 6, 15, 0, 0)),
        dict(snapshot_date=OLD, loaded_at=None),
    ])
    products = table(spark, "line_products", [
        dict(period=MAY, loaded_at=dt.datetime(2024, 6, 4, 23, 59)),
        dict(period=MAY, loaded_at=dt.datetime(2024, 6, 5, 0, 0)),
    ])
    got = {(r.table_name, r.snapshot): (r.n_rows, r.n_late) for r in quality.late_loaded_rows(inventory, products).collect()}
    assert got == {("terminations", NEW): (2, 1), ("terminations", OLD): (1, 0), ("line_products", MAY): (2, 1)}


def test_rival_presence_changes(spark):
    got = changes.rival_presence_changes(table(spark, "rival_presence", [
        dict(address_id=1, comp_1=0, comp_2=1, comp_3=1, month=MAY), dict(address_id=1, comp_1=1, comp_2=None, comp_3=1, month=JUNE),
        dict(address_id=2, comp_1=1, month=MAY), dict(address_id=2, comp_1=1, month=JUNE),   # nothing changed
        dict(address_id=3, comp_1=1, month=JUNE),                                            # one month only
        dict(address_id=4, comp_1=1, month=MAY), dict(address_id=4, comp_1=0, month=JUNE), dict(address_id=4, comp_2=1, month=JUNE),
    ]))
    assert _rows(got) == [(1, 1, 1)]


def test_holder_mismatch(spark):
    inventory = spark.createDataFrame(
        [("L1", 1, 1), ("L2", 1, 1), ("L3", 2, 0), ("L4", None, None), ("", 1, 1), ("L5", 1, 1)],
        "line_id string, address_id int, unit_id int",
    )
    register = table(spark, "premises_register", [dict(address_id=" 1 ", unit_id="01", tax_id=t) for t in ("11", "11", "22")])
    products = table(spark, "line_products", [
        dict(service_id="L1", holder_tax_id="11", is_valid=1, period=MAY),       # registered there
        dict(service_id="L2", holder_tax_id="33", is_valid=1, period=MAY),
        dict(service_id="L2", holder_tax_id="33", is_valid=1, period=MAY),
        dict(service_id="L3", holder_tax_id="33", is_valid=1, period=MAY),       # nobody registered there
        dict(service_id="L4", holder_tax_id="33", is_valid=1, period=MAY),
        dict(service_id="L5", holder_tax_id="44", is_valid=0, period=MAY),
        dict(service_id="L5", holder_tax_id="55", is_valid=1, period=APRIL),
        dict(service_id="L1", holder_tax_id=None, is_valid=1, period=MAY),
    ])
    assert _rows(quality.holder_mismatch(inventory, register, products)) == [("L2", 1, 1, "33")]
