"""Attaching the zone dimension to trips.

The zone lookup is a small dimension (a few hundred rows that do not grow with
the trips). Joining it through a broadcast hash join keeps the trips where they
are: no trip row is shuffled for the lookup. The broadcast is only used after
the table's size has been checked against a bound; a larger lookup falls back
to an ordinary shuffled join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ZONE_ATTRIBUTES = ("Borough", "Zone", "service_zone")
ROLE_COLUMNS = {"pickup": "pickup_location", "dropoff": "dropoff_location"}
ROLE_PREFIX = {"pickup": "Pickup", "dropoff": "Dropoff"}

# Upper bound on rows broadcast to every executor. A zone row is well under a
# kilobyte, so this keeps a broadcast below a few tens of megabytes.
MAX_BROADCAST_ZONES = 50_000


@dataclass(frozen=True)
class ZoneLookup:
    """A zone lookup whose ids were checked unique, and whether it may be broadcast."""

    df: DataFrame
    rows: int
    broadcast: bool


def check_zones(zones: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ZONES) -> ZoneLookup:
    """Check that LocationID is unique and measure the lookup, in one small job.

    A repeated id would multiply every trip that matches it, so it is an error.
    """
    if isinstance(zones, ZoneLookup):
        return zones
    stats = zones.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("LocationID").alias("ids"),
        F.count("LocationID").alias("non_null"),
    ).first()
    if stats["ids"] != stats["non_null"]:
        raise ValueError(
            f"zone lookup repeats LocationID: {stats['non_null']} ids, {stats['ids']} distinct"
        )
    rows = int(stats["rows"])
    return ZoneLookup(zones, rows, rows <= max_broadcast_rows)


def zone_side(zones: ZoneLookup, key: str, columns: dict[str, str]) -> DataFrame:
    """The lookup as (key, renamed attributes), hinted for broadcast when it is small."""
    side = zones.df.select(
        F.col("LocationID").alias(key), *[F.col(src).alias(dst) for src, dst in columns.items()]
    )
    return F.broadcast(side) if zones.broadcast else side


def lookup(
    fact: DataFrame,
    zones: ZoneLookup,
    fact_key: str,
    columns: dict[str, str],
) -> DataFrame:
    """Left join of ``fact`` with the zone lookup on exact text equality of ids.

    Unmatched rows stay with NULL attributes; ``columns`` maps zone attribute
    names to the names they get on the fact rows.
    """
    key = f"_zone_id_{fact_key}"
    side = zone_side(zones, key, columns)
    return fact.join(side, F.col(fact_key) == F.col(key), "left").drop(key)
