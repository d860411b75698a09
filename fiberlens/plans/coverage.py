"""Where the network could grow: ports near prospects that have none, and companies that it
doesn't reach yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiberlens.functions.keys import lenient_int, pad_tax_id
from fiberlens.operators.sphere import EARTH_RADIUS_M, nearest_targets
from fiberlens.plans.footprint import smb_premises
from fiberlens.plans.inventory import typed_inventory
from fiberlens.plans.lookups import target_segment_companies
from fiberlens.plans.oracle import (
    NEWEST_TERMINATIONS,
    RUN_MONTH,
    SMB_PREMISES_CTE,
    TARGET_SEGMENTS_SQL,
    sql_int,
    sql_pad,
    typed_terminations_sql,
)
from fiberlens.workspace import checkpoint_root

PREMISES = ("address_id", "unit_id")


def nearest_free_port(
    terminations: DataFrame, premises_register: DataFrame, company_segments: DataFrame, as_of: dt.date
) -> DataFrame:
    """For each prospect premises with a known place and no vacant termination, the nearest
    vacant one that has a place: its premises and the distance in metres, in whatever
    district. All three are NULL if there is none.

    A termination is vacant without a line and with a free port. Latitude and longitude
    must be in range and not 0."""
    lat, lon = F.col("latitude"), F.col("longitude")
    placed = lat.between(-90, 90) & lon.between(-180, 180) & (lat != 0) & (lon != 0)
    vacant = (F.col("line_id").isNull() | (F.col("line_id") == "")) & (F.col("free_ports") > 0)
    rows = typed_inventory(terminations).where("address_id is not null and unit_id is not null").select(
        *PREMISES, lat.cast("double").alias("latitude"), lon.cast("double").alias("longitude"),
        F.coalesce(placed, F.lit(False)).alias("placed"), F.coalesce(vacant, F.lit(False)).alias("vacant"),
    )
    prospects = smb_premises(terminations, premises_register, company_segments, as_of).select(*PREMISES).distinct()
    sites = rows.where("placed").select(*PREMISES, "latitude", "longitude").distinct().join(prospects, list(PREMISES), "left_semi")
    sites = sites.join(rows.where("vacant").select(*PREMISES).distinct(), list(PREMISES), "left_anti")
    ports = rows.where("placed and vacant").select("latitude", "longitude", F.struct(*PREMISES).alias("target"))
    near = nearest_targets(sites, ports)
    best = F.min(F.when(F.col("distance_m").isNotNull(), F.struct("distance_m", "target")))
    found = sites.join(near, ["latitude", "longitude"], "left").groupBy(*PREMISES).agg(best.alias("best"))
    return found.select(
        *PREMISES, F.col("best.target.address_id").alias("near_address_id"), F.col("best.target.unit_id").alias("near_unit_id"),
        F.col("best.distance_m").alias("distance_m"),
    )


def _register_rows(terminations: DataFrame, premises_register: DataFrame, company_segments: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct (tax_id10, address_id, district) of the targeted companies' register rows,
    and whether any termination of the newest snapshot is at the address (covered)."""
    companies = target_segment_companies(company_segments, as_of).select("tax_id10").distinct()
    rows = premises_register.select(pad_tax_id("tax_id").alias("tax_id10"), lenient_int("address_id").alias("address_id"), "district")
    rows = rows.where("address_id is not null").distinct().join(companies, "tax_id10", "left_semi")
    network = typed_inventory(terminations).select("address_id", F.lit(True).alias("covered")).distinct()
    return rows.join(network, "address_id", "left").withColumn("covered", F.coalesce("covered", F.lit(False)))


def uncovered_companies_by_district(
    terminations: DataFrame, premises_register: DataFrame, company_segments: DataFrame, as_of: dt.date
) -> DataFrame:
    """Per district as registered: small and medium companies at addresses outside the
    network (n_companies), these addresses (n_addresses), and those of the companies that the
    network reaches at no other address either, in any district (n_unreached)."""
    rows = _register_rows(terminations, premises_register, company_segments, as_of)
    reached = rows.where("covered").select("tax_id10", F.lit(True).alias("reached")).distinct()
    outside = rows.where(~F.col("covered")).join(reached, "tax_id10", "left")
    return outside.groupBy("district").agg(
        F.countDistinct("tax_id10").alias("n_companies"), F.countDistinct("address_id").alias("n_addresses"),
        F.countDistinct(F.when(F.col("reached").isNull(), F.col("tax_id10"))).alias("n_unreached"),
    )


def next_build_addresses(
    terminations: DataFrame, premises_register: DataFrame, company_segments: DataFrame, as_of: dt.date, k: int = 100
) -> DataFrame:
    """The ``k`` addresses outside the network to build at next, in order: each is the one with
    the most small and medium companies that none before it has; of several, the smallest id.
    Ends earlier when no address adds a company. Per address: build_rank, address_id,
    n_new_companies and n_reached, the companies of all addresses so far.

    An address keeps its number of new companies until another of its companies' addresses is
    chosen. So each round ranks all addresses and chooses as many at once, from the top, as
    have no company in common; only these few rows reach the driver."""
    spark = terminations.sparkSession
    checkpoint_root(spark)
    rows = _register_rows(terminations, premises_register, company_segments, as_of)
    left = rows.where(~F.col("covered")).select("address_id", "tax_id10").distinct().checkpoint()
    chosen: list[tuple[int, int, int, int]] = []
    reached = 0
    while len(chosen) < k:
        counts = left.groupBy("address_id").agg(F.count("*").alias("n"))
        top = [(rank, r["address_id"], r["n"]) for rank, r in enumerate(counts.orderBy(F.desc("n"), "address_id").limit(k - len(chosen)).collect())]
        if not top:
            break
        ranked = left.join(F.broadcast(spark.createDataFrame(top, "rank int, address_id int, n long")), "address_id")
        # The first address that has a company in common with one above it.
        shared = ranked.groupBy("tax_id10").agg(F.sort_array(F.collect_set("rank")).alias("ranks")).where(F.size("ranks") > 1)
        end = shared.agg(F.min(F.col("ranks")[1])).first()[0]
        taken = top[:end]
        for _, address, n in taken:
            reached += n
            chosen.append((len(chosen) + 1, address, n, reached))
        served = ranked.where(F.col("rank") < len(taken)).select("tax_id10").distinct()
        left = left.join(served, "tax_id10", "left_anti").checkpoint()
    return spark.createDataFrame(chosen, "build_rank int, address_id int, n_new_companies long, n_reached long")


_REGISTER_ROWS_CTE = f"""
rows AS (
  SELECT DISTINCT {sql_pad('tax_id')} AS tax_id10, {sql_int('address_id')} AS address_id, district
  FROM premises_register
  WHERE {sql_int('address_id')} IS NOT NULL AND {sql_pad('tax_id')} IN (
    SELECT tax_id10 FROM company_segments WHERE month = {RUN_MONTH} AND segment IN {TARGET_SEGMENTS_SQL})
),
covered AS (
  SELECT DISTINCT address_id FROM ({typed_terminations_sql(NEWEST_TERMINATIONS)}) WHERE address_id IS NOT NULL
)"""

UNCOVERED_COMPANIES_BY_DISTRICT_SQL = f"""
WITH {_REGISTER_ROWS_CTE}
SELECT district, count(DISTINCT tax_id10) AS n_companies, count(DISTINCT address_id) AS n_addresses,
       count(DISTINCT tax_id10) FILTER (WHERE tax_id10 NOT IN (
         SELECT tax_id10 FROM rows WHERE address_id IN (SELECT address_id FROM covered))) AS n_unreached
FROM rows WHERE address_id NOT IN (SELECT address_id FROM covered) GROUP BY district
"""

#: Companies registered at addresses outside the network, for choosing among them by hand.
UNCOVERED_ADDRESSES_SQL = f"""
WITH {_REGISTER_ROWS_CTE}
SELECT DISTINCT address_id, tax_id10 FROM rows WHERE address_id NOT IN (SELECT address_id FROM covered)
"""

NEAREST_FREE_PORT_SQL = f"""
WITH {SMB_PREMISES_CTE},
t AS (
  SELECT address_id, unit_id, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon,
         coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND latitude <> 0 AND longitude <> 0, false) AS placed,
         coalesce((line_id IS NULL OR line_id = '') AND free_ports > 0, false) AS vacant
  FROM ({typed_terminations_sql(NEWEST_TERMINATIONS)})
  WHERE address_id IS NOT NULL AND unit_id IS NOT NULL
),
sites AS (
  SELECT DISTINCT address_id, unit_id, lat, lon FROM t
  WHERE placed AND (address_id, unit_id) IN (SELECT (address_id, unit_id) FROM smb)
    AND (address_id, unit_id) NOT IN (SELECT (address_id, unit_id) FROM t WHERE vacant)
),
ports AS (SELECT DISTINCT address_id AS pa, unit_id AS pu, lat AS plat, lon AS plon FROM t WHERE placed AND vacant),
pairs AS (
  SELECT address_id, unit_id, pa, pu, 2 * {EARTH_RADIUS_M} * asin(sqrt(least(1.0,
           pow(sin((radians(plat) - radians(lat)) / 2), 2)
           + cos(radians(lat)) * cos(radians(plat)) * pow(sin((radians(plon) - radians(lon)) / 2), 2)))) AS distance_m
  FROM sites LEFT JOIN ports ON true
)
SELECT address_id, unit_id, pa AS near_address_id, pu AS near_unit_id, distance_m
FROM pairs QUALIFY row_number() OVER (PARTITION BY address_id, unit_id ORDER BY distance_m, pa, pu) = 1
"""
