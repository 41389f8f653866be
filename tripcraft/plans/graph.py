"""PageRank of zones on the graph of trips between them.

The graph is the aggregate of trips by (pickup zone, drop-off zone): its size
is bounded by the square of the zone count however many trips there are.
Power iteration runs as DataFrame joins and aggregations over that edge
table; the plan is cut with a reliable checkpoint to the shared checkpoint
folder every few steps, which also bounds the work lost if an executor dies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.operators.lookup import ZoneLookup, check_zones


def zone_edges(trips: DataFrame, zones: ZoneLookup | DataFrame) -> DataFrame:
    """Weighted edges (src, dst, weight) between zone ids that both exist in the lookup."""
    checked = check_zones(zones)
    ids = checked.df.select(F.col("LocationID").alias("_id"))
    if checked.broadcast:
        ids = F.broadcast(ids)
    counts = trips.groupBy(F.col("pickup_location").alias("src"), F.col("dropoff_location").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )
    counts = counts.join(ids, F.col("src") == F.col("_id"), "left_semi")
    return counts.join(ids, F.col("dst") == F.col("_id"), "left_semi")


def zone_pagerank(
    trips: DataFrame,
    zones: ZoneLookup | DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 400,
    checkpoint_every: int = 10,
) -> DataFrame:
    """Stationary PageRank of every zone, summing to 1.

    A walker follows an out-edge with probability proportional to its weight
    with probability ``damping`` and otherwise jumps to a uniformly chosen
    zone; a zone without out-edges always jumps uniformly.

    Each step is ``x = (1 - d) / N + d * (flow into the zone)``; the mass of
    zones without out-edges is what ``x`` lacks from 1, spread evenly. A step
    contracts L1 distances by ``d``, so when the ranks moved by at most
    ``tolerance`` (L1) over the last ``checkpoint_every`` steps, they lie
    within ``tolerance * d**m / (1 - d**m)`` of the fixed point (``m`` those
    steps): far inside a relative error of 1e-6, as no rank is below
    ``(1 - d) / N``. Ranks that have not settled after ``max_iterations`` steps are an error.
    """
    checked = check_zones(zones)
    n = checked.rows
    nodes = checked.df.select(F.col("LocationID").alias("id"), F.col("Zone").alias("zone"))
    ids = nodes.select("id").checkpoint()
    edges = zone_edges(trips, checked)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    transitions = (
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p")).checkpoint()
    )
    everyone = Window.partitionBy()
    small = F.broadcast if checked.broadcast else lambda df: df
    ranks = ids.select("id", F.lit(1.0 / n).alias("rank"))
    previous = ranks
    for step in range(1, max_iterations + 1):
        flow = (
            transitions.join(small(ranks), transitions.src == ranks.id)
            .groupBy("dst")
            .agg(F.sum(F.col("p") * F.col("rank")).alias("_in"))
        )
        x = ids.join(small(flow), F.col("id") == F.col("dst"), "left").select(
            "id", (F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("x")
        )
        ranks = x.select("id", (F.col("x") + (F.lit(1.0) - F.sum("x").over(everyone)) / F.lit(n)).alias("rank"))
        if step % checkpoint_every == 0 or step == max_iterations:
            cached = ranks.cache()
            ranks = cached.checkpoint()
            cached.unpersist()
            moved = (
                ranks.join(previous.withColumnRenamed("rank", "_old"), "id")
                .agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("d"))
                .first()["d"]
            )
            previous = ranks
            if moved is None or moved <= tolerance:
                break
    else:
        raise RuntimeError(f"ranks still moved by {moved} after {max_iterations} steps")
    return ranks.join(nodes, "id").select(F.col("id").alias("location_id"), "zone", "rank")
