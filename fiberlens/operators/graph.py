"""Connected components of an undirected graph held as an edge DataFrame.

Every node points to a label, a node with a smaller or equal id in its component. Each
round a node looks up the labels of its neighbours' labels, takes the smallest, and also
hands it to the label it had before. So not only single nodes but whole trees of them
move under a smaller label at once, and long chains need few rounds. Rounds repeat until
no label changes. All lookups are joins, and all choices grouped minima with map-side
partial aggregation. A hub's edges are spread over several partitions, and its label is
repeated once for each, so no partition holds more than a fixed number of one node's
edges. The edges and each round's labels are checkpointed to the session's checkpoint
directory, so plans stay short and a lost executor costs no earlier round.

Nothing is collected except the per-round count of changed labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiberlens.workspace import checkpoint_root


#: Most edges of one node that are kept together.
HUB_EDGES = 10_000


def _neighbours(pairs: DataFrame) -> DataFrame:
    """Each node (src) with its neighbours and itself (dst)."""
    both = [F.struct(F.col(a).alias("src"), F.col(b).alias("dst")) for a in ("src", "dst") for b in ("src", "dst")]
    return pairs.select(F.explode(F.array(*both)).alias("pair")).select("pair.*").distinct()


def _spread(edges: DataFrame, hub_edges: int) -> tuple[DataFrame, DataFrame]:
    """``edges`` with a column part, and (node, parts) of the nodes whose edges are dealt
    over more than one part."""
    degree = edges.groupBy("src").agg(F.count("*").alias("n")).where(F.col("n") > hub_edges)
    hubs = degree.select("src", F.ceil(F.col("n") / hub_edges).cast("int").alias("parts"))
    dealt = edges.join(hubs, "src", "left").select(
        "src", "dst", F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).cast("int").alias("part")
    )
    return dealt, hubs.withColumnRenamed("src", "node")


def connected_components(
    edges: DataFrame, src: str = "src", dst: str = "dst", hub_edges: int = HUB_EDGES
) -> DataFrame:
    """Label every node that appears in ``edges`` with the smallest node id of its
    component: returns (node, component). A self-loop (a, a) makes ``a`` a node on its
    own; NULL ends are ignored."""
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where("src is not null and dst is not null")
    near = _neighbours(pairs).checkpoint()
    e, hubs = _spread(near, hub_edges)
    e = e.repartition("src", "part").checkpoint()
    labels = near.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("label")).join(hubs, "node", "left")
    labels, changed = labels.select("node", "label", F.coalesce("parts", F.lit(1)).alias("parts")).checkpoint(), 1
    least = [F.min("label").alias("label"), F.max("old").alias("old"), F.max("parts").alias("parts")]
    no_old = F.lit(None).cast(labels.schema["label"].dataType).alias("old")
    no_parts = F.lit(None).cast("int").alias("parts")
    while changed:
        tops = labels.select(F.col("node").alias("label"), F.col("label").alias("top"))
        told = labels.join(tops, "label").select(
            F.col("node").alias("src"), "top", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        )
        offered = e.join(told, ["src", "part"]).select(
            F.col("dst").alias("node"), F.col("top").alias("label"), no_old, no_parts
        )
        mine = labels.select("node", "label", F.col("label").alias("old"), "parts")
        found = mine.unionByName(offered).groupBy("node").agg(*least)
        # What a node found is also offered to its former label, if smaller than that.
        own = F.struct("node", "label", "old", "parts")
        passed_on = F.struct(F.col("old").alias("node"), "label", no_old, no_parts)
        found = found.select(F.explode(F.array(own, passed_on)).alias("found")).select("found.*")
        step = found.where("old is not null or label < node").groupBy("node").agg(*least).checkpoint()
        changed = step.where("label != old").count()
        labels = step.select("node", "label", "parts")
    return labels.select("node", F.col("label").alias("component"))
