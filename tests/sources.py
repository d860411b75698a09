"""Building small source tables by hand, with the same column types as the real ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "terminations": (
        "snapshot_date date, street string, street_number string, complement string, apartment string, "
        "line_id string, project_id string, latitude string, longitude string, district string, "
        "central_office string, address_id string, unit_id string, free_ports int, loaded_at timestamp"
    ),
    "premises_register": (
        "address_id string, unit_id string, tax_id string, building_type string, street string, district string"
    ),
    "line_products": (
        "service_id string, holder_tax_id string, holder_segment string, is_valid int, "
        "product_family string, download_speed string, period date, loaded_at timestamp"
    ),
    "rival_presence": (
        "address_id bigint, comp_1 int, comp_2 int, comp_3 int, comp_4 int, comp_5 int, comp_6 int, "
        "comp_7 int, has_competitor int, month date"
    ),
    "build_projects": "project_id bigint, rollout_status string, release_date date, project_name string",
    "company_segments": "tax_id10 string, segment string, month date",
    "legal_names": "tax_id10 string, legal_name string",
    "sales_portfolio": (
        "tax_id string, parent_tax_id string, manager string, deputy_manager string, sales_head string, "
        "supervisor string, account_executive string"
    ),
    "product_holdings": (
        "tax_id string, n_voice int, n_mobile_broadband int, n_m2m int, n_fixed_line int, n_adsl int, "
        "n_fiber int, n_tv int, period date"
    ),
}

FIELDS = {name: [part.strip().split(" ")[0] for part in ddl.split(",")] for name, ddl in SCHEMAS.items()}


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A source table from dicts; missing columns are NULL."""
    fields = FIELDS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])
