"""The nearest place on the globe, exactly, for many places at once.

Places are points of a unit ball's surface, and the space around it is a pyramid of cubic
cells, each level splitting a cell into 4 x 4 x 4. A search goes down the pyramid: of the
cells under those still in question, it keeps the ones that can hold something nearer than
the nearest target known so far, which each cell names one candidate for. So every place
looks at a few cells per level, however far away or crowded the targets are, and there is no
seam at the poles or the date line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fiberlens.workspace import run_folder

EARTH_RADIUS_M = 6371008.8
#: Levels of the pyramid; the last one's cells are 12 m wide. Up to the level named second,
#: there are few cells (a surface meets about 6 * 4 ** (2 * level) of them).
LEVELS, SMALL_LEVEL = 10, 2
#: Squared distances within the ball are compared with this tolerance, which covers rounding.
_SLACK = 1e-13

_AXES = ("x", "y", "z")


def _on_unit_ball(rows: DataFrame) -> DataFrame:
    """``rows`` with x, y and z of their latitude and longitude."""
    lat, lon = F.radians(F.col("latitude").cast("double")), F.radians(F.col("longitude").cast("double"))
    return rows.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(numbers: list[Column], level: int) -> Column:
    """A cell's only number, from those it has on the axes."""
    x, y, z = numbers
    return (x * 4**level + y) * 4**level + z


def _numbers(cell: Column, level: int, above: int = 0) -> list[Column]:
    """Numbers on the axes, from 0, of the cell that lies so many levels above this one."""
    return [F.shiftright(cell, 2 * (level * k + above)).bitwiseAND(4 ** (level - above) - 1) for k in (2, 1, 0)]


def great_circle_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Metres between two places given in degrees, along the surface."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c.cast("double")) for c in (lat_a, lon_a, lat_b, lon_b))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest_targets(places: DataFrame, targets: DataFrame) -> DataFrame:
    """For each different (latitude, longitude) of ``places``, the nearest of ``targets``
    (latitude, longitude, target): latitude, longitude, distance_m and target. Equal
    distances go to the smallest target. Places find none only if there are no targets."""
    spark = places.sparkSession
    folder = run_folder(spark, "nearest")
    # Of targets at one place only the smallest can be the answer.
    distinct = targets.groupBy("latitude", "longitude").agg(F.min("target").alias("target"))
    numbers = [F.least(F.floor((F.col(a) + 1) / 2 * 4**LEVELS), F.lit(4**LEVELS - 1)).cast("long") for a in _AXES]
    _on_unit_ball(distinct).select("latitude", "longitude", "target", _cell(numbers, LEVELS).alias("cell")).write.parquet(f"{folder}/targets")
    distinct = spark.read.parquet(f"{folder}/targets")
    # Each cell names one of its smallest cells that hold a target.
    above = (F.struct(F.lit(n).alias("level"), _cell(_numbers(F.col("cell"), LEVELS, LEVELS - n), n).alias("cell")) for n in range(1, LEVELS + 1))
    cells = distinct.select("cell").distinct().select(F.col("cell").alias("known"), F.explode(F.array(*above)).alias("c"))
    cells.groupBy("c.level", "c.cell").agg(F.min("known").alias("known")).write.partitionBy("level").parquet(f"{folder}/cells")
    cells = spark.read.schema("cell long, known long, level int").parquet(f"{folder}/cells")

    # Places travel without x, y and z, which follow from the rest.
    own, smallest = ("latitude", "longitude"), 2 / 4**LEVELS
    left = places.select(*own).distinct().withColumn("cell", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        below = cells.where(F.col("level") == level).select(
            _cell(_numbers(F.col("cell"), level, 1), level - 1).alias("in_cell"), F.col("cell").alias("below"), "known"
        )
        if level <= SMALL_LEVEL:
            below = F.broadcast(below)
        met = _on_unit_ball(left.join(below, F.col("cell") == F.col("in_cell")))
        size = 2 / 4**level
        outside = [
            F.greatest(n * size - 1 - F.col(a), F.col(a) - ((n + 1) * size - 1), F.lit(0.0))
            for n, a in zip(_numbers(F.col("below"), level), _AXES, strict=True)
        ]
        least = sum((d * d for d in outside), F.lit(0.0))
        # The target in the known cell is no farther than its middle and half its diagonal.
        middle = sum((F.pow((n + 0.5) * smallest - 1 - F.col(a), 2) for n, a in zip(_numbers(F.col("known"), LEVELS), _AXES, strict=True)), F.lit(0.0))
        most = F.pow(F.sqrt(middle) + 3**0.5 / 2 * smallest, 2)
        bounds = met.select(*own, F.col("below").alias("cell"), least.alias("least"), most.alias("most"))
        nearest = F.min("most").over(Window.partitionBy(*own))
        left = bounds.withColumn("nearest", nearest).where(F.col("least") <= F.col("nearest") * (1 + 1e-9) + _SLACK).select(*own, "cell")
    last = distinct.select(F.col("cell").alias("in_cell"), F.struct("latitude", "longitude").alias("at"), "target")
    met = left.join(last, F.col("cell") == F.col("in_cell"))
    distance = great_circle_m(F.col("latitude"), F.col("longitude"), F.col("at.latitude"), F.col("at.longitude"))
    best = F.min(F.struct(distance.alias("distance_m"), "target"))
    return met.groupBy("latitude", "longitude").agg(best.alias("best")).select("latitude", "longitude", "best.*")
