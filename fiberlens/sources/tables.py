"""Reading the nine raw sources of the footprint, with a check of the columns each needs.

The sources are read schema-on-read from columnar files; only the columns the footprint
uses are required, so extra columns in a delivery do not break a run while a missing
one fails before any work starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of each source table, in the order the sources deliver them.
SOURCE_COLUMNS: dict[str, tuple[str, ...]] = {
    "terminations": (
        "snapshot_date", "street", "street_number", "complement", "apartment", "line_id",
        "project_id", "latitude", "longitude", "district", "central_office", "address_id",
        "unit_id", "free_ports", "loaded_at",
    ),
    "premises_register": ("address_id", "unit_id", "tax_id", "building_type", "street", "district"),
    "line_products": (
        "service_id", "holder_tax_id", "holder_segment", "is_valid", "product_family",
        "download_speed", "period", "loaded_at",
    ),
    "rival_presence": (
        "address_id", "comp_1", "comp_2", "comp_3", "comp_4", "comp_5", "comp_6", "comp_7",
        "has_competitor", "month",
    ),
    "build_projects": ("project_id", "rollout_status", "release_date", "project_name"),
    "company_segments": ("tax_id10", "segment", "month"),
    "legal_names": ("tax_id10", "legal_name"),
    "sales_portfolio": (
        "tax_id", "parent_tax_id", "manager", "deputy_manager", "sales_head", "supervisor",
        "account_executive",
    ),
    "product_holdings": (
        "tax_id", "n_voice", "n_mobile_broadband", "n_m2m", "n_fixed_line", "n_adsl",
        "n_fiber", "n_tv", "period",
    ),
}

# Columns the daily footprint reads from each source; a run fails without them.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "terminations": (
        "snapshot_date", "street", "street_number", "complement", "apartment", "line_id",
        "project_id", "latitude", "longitude", "district", "central_office", "address_id",
        "unit_id", "free_ports",
    ),
    "premises_register": ("address_id", "unit_id", "tax_id"),
    "line_products": (
        "service_id", "holder_tax_id", "holder_segment", "is_valid", "product_family",
        "download_speed", "period",
    ),
    "rival_presence": (
        "address_id", "comp_1", "comp_2", "comp_3", "comp_4", "comp_5", "comp_6", "comp_7",
        "has_competitor", "month",
    ),
    "build_projects": ("project_id", "rollout_status", "release_date"),
    "company_segments": ("tax_id10", "segment", "month"),
    "legal_names": ("tax_id10", "legal_name"),
    "sales_portfolio": (
        "tax_id", "manager", "deputy_manager", "sales_head", "supervisor", "account_executive",
    ),
    "product_holdings": (
        "tax_id", "n_voice", "n_mobile_broadband", "n_m2m", "n_fixed_line", "n_adsl",
        "n_fiber", "n_tv", "period",
    ),
}

FOOTPRINT_SOURCES = tuple(REQUIRED_COLUMNS)


class MissingColumnsError(ValueError):
    """A source lacks columns the footprint reads."""


def require_columns(df: DataFrame, name: str, required: tuple[str, ...] | None = None) -> DataFrame:
    """Fail with a clear message when ``df`` lacks a required column of source ``name``.

    Names compare case-insensitively, as Spark resolves them by default.
    """
    needed = REQUIRED_COLUMNS.get(name, ()) if required is None else required
    have = {c.lower() for c in df.columns}
    missing = [c for c in needed if c.lower() not in have]
    if missing:
        raise MissingColumnsError(f"source {name!r} lacks required columns: {', '.join(missing)}")
    return df


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with its stored schema."""
    return spark.read.parquet(path)


def scan_orc(spark: SparkSession, path: str) -> DataFrame:
    """Read an ORC table with its stored schema."""
    return spark.read.orc(path)


def source_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Location of source ``name`` under ``base``: ``<base>/<name>.<fmt>``."""
    return f"{base.rstrip('/')}/{name}.{fmt}"


def read_source(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read source ``name`` stored under ``base`` and check its required columns."""
    df = spark.read.format(fmt).load(source_path(base, name, fmt))
    return require_columns(df, name)


class Sources:
    """The footprint's sources, read lazily and at most once each.

    By default source ``name`` is ``<base>/<name>.<fmt>``. ``formats`` gives a format per
    source (for example ORC for the inventory and Parquet for the rest) and ``paths`` a
    location per source, so warehouse layouts with one folder per table fit as they are.
    ``frames`` gives sources that were read already, such as the newest of a source's dated
    folders; those may lack the date that the folder names.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        fmt: str = "parquet",
        formats: dict[str, str] | None = None,
        paths: dict[str, str] | None = None,
        frames: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.base = base
        self.fmt = fmt
        self.formats = dict(formats or {})
        self.paths = dict(paths or {})
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            fmt = self.formats.get(name, self.fmt)
            path = self.paths.get(name) or source_path(self.base, name, fmt)
            df = self.spark.read.format(fmt).load(path)
            self._frames[name] = require_columns(df, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_COLUMNS:
            raise AttributeError(name)
        return self[name]

    def read(self) -> dict[str, DataFrame]:
        """The sources read or given so far."""
        return dict(self._frames)

    def check_all(self) -> None:
        """Read every footprint source's schema and fail on a missing column."""
        for name in FOOTPRINT_SOURCES:
            self[name]
