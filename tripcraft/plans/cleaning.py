"""The analysis-ready trip table: copies removed, labels unified, values typed, zones attached.

Trips that can't be used are not lost: they go to a quarantine table with the
reasons. Both tables are written from one judged pass over the distinct trips.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripcraft.functions.labels import canonical_business, canonical_time_of_day
from tripcraft.functions.parsing import TRIP_FIELDS, request_time, to_double, trip_fingerprint
from tripcraft.operators.lookup import ZoneLookup
from tripcraft.plans.common import PARSED_TRIPS_SQL, with_zones
from tripcraft.plans.quality import with_rejection_reasons

PERIOD = (_dt.date(2023, 1, 1), _dt.date(2023, 5, 31))
NUMBERS = ("trip_length", "request_to_pickup", "total_ride_time", "passenger_fare", "driver_total_pay", "rideshare_profit")


def unify_labels(trips: DataFrame) -> DataFrame:
    """The trips with one spelling for each business and time of day; unknown ones become NULL."""
    return trips.withColumns({"business": canonical_business("business"), "time_of_day": canonical_time_of_day("time_of_day")})


def distinct_trips(trips: DataFrame, first: tuple[str, ...]) -> DataFrame:
    """One row per trip, that is per combination of the 15 trip fields, with the columns ``first`` of its first row."""
    earliest = F.min(F.struct(*first)).alias("_first")
    return trips.groupBy(*TRIP_FIELDS).agg(earliest).select(*TRIP_FIELDS, "_first.*")


def clean_columns(judged: DataFrame, zones: ZoneLookup | DataFrame, *keep: str) -> DataFrame:
    """Accepted trips with typed values and the names of their zones."""
    zoned = with_zones(judged.where(F.size("reasons") == 0), zones, attributes=("Borough", "Zone"))
    return zoned.select(
        "business",
        request_time("date").alias("request_time"),
        "time_of_day",
        "pickup_location",
        F.col("Pickup_Borough").alias("pickup_borough"),
        F.col("Pickup_Zone").alias("pickup_zone"),
        "dropoff_location",
        F.col("Dropoff_Borough").alias("dropoff_borough"),
        F.col("Dropoff_Zone").alias("dropoff_zone"),
        *[to_double(name).alias(name) for name in NUMBERS],
        *keep,
    )


def clean_trips(
    trips: DataFrame, zones: ZoneLookup | DataFrame, path: str, period: tuple[_dt.date, _dt.date] = PERIOD
) -> DataFrame:
    """Write ``<path>/clean`` and ``<path>/quarantined`` and return the clean trips as written.

    A clean trip has a known business and zones, a request date within
    ``period`` (inclusive), and driver pay and length of at least 0. The clean
    and the quarantined trips together are all distinct trips.
    """
    once = distinct_trips(unify_labels(trips), ("loaded_at", "file_id"))
    judged = with_rejection_reasons(once, zones, period).checkpoint()
    clean_columns(judged, zones, "file_id").write.mode("overwrite").parquet(f"{path}/clean")
    judged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{path}/quarantined")
    return trips.sparkSession.read.parquet(f"{path}/clean")


def _table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def load_new_trips(
    drops: DataFrame,
    rejects: DataFrame,
    trips: DataFrame,
    zones: ZoneLookup | DataFrame,
    path: str,
    period: tuple[_dt.date, _dt.date] = PERIOD,
) -> DataFrame:
    """Add the trips of daily drops to the clean trip table and return those that it now holds from drops.

    drops holds trip rows with the file_name and line_no they were parsed from,
    and rejects the lines that could not be parsed. A trip that ``trips`` holds,
    or an earlier run has added, is known and not added again. Trips that fail go
    to ``<path>/quarantined`` and rejected lines to ``<path>/rejected_lines``;
    both are replaced by each run, as it judges all lines again.
    """

    def filled(rows: DataFrame) -> DataFrame:
        return unify_labels(rows.withColumns({name: F.nullif(F.col(name), F.lit("")) for name in TRIP_FIELDS}))

    spark = trips.sparkSession
    once = distinct_trips(filled(drops), ("file_name", "line_no")).withColumn("trip_key", trip_fingerprint())
    known = filled(trips).select(trip_fingerprint().alias("trip_key")).distinct()
    judged = with_rejection_reasons(once.join(known, "trip_key", "left_anti"), zones, period).checkpoint()
    rejects.write.mode("overwrite").parquet(f"{path}/rejected_lines")
    judged.where(F.size("reasons") > 0).drop("trip_key").write.mode("overwrite").parquet(f"{path}/quarantined")
    new = clean_columns(judged, zones, "file_name", "line_no", "trip_key")
    loaded = _table(spark, f"{path}/clean")
    if loaded is not None:
        new = new.join(loaded.select("trip_key"), "trip_key", "left_anti").select(new.columns)
    new.write.mode("append").parquet(f"{path}/clean")
    written = spark.read.parquet(f"{path}/clean")
    return written.select("file_name", "line_no", *[name for name in written.columns if name not in ("file_name", "line_no", "trip_key")])


_LABELS = r"""
  CASE lower(regexp_replace(business, '^\s+|\s+$', '', 'g')) WHEN 'uber' THEN 'Uber' WHEN 'lyft' THEN 'Lyft' END AS business,
  CASE WHEN lower(regexp_replace(time_of_day, '^\s+|\s+$', '', 'g')) IN ('morning', 'afternoon', 'evening', 'night')
       THEN lower(regexp_replace(time_of_day, '^\s+|\s+$', '', 'g')) END AS time_of_day"""

_NUMERAL = r"TRY_CAST(NULLIF(regexp_extract({0}, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS {0}"

CLEAN_TRIP_TABLE_SQL = (
    "WITH labelled AS (SELECT * REPLACE (" + _LABELS + ") FROM trip_records), "
    + "once AS (SELECT " + ", ".join(TRIP_FIELDS) + ", arg_min(file_id, (loaded_at, file_id)) AS file_id FROM labelled GROUP BY "
    + ", ".join(TRIP_FIELDS) + "), "
    + PARSED_TRIPS_SQL.replace("WITH raw_trips", "raw_trips").replace("FROM trip_records", "FROM once")
    + "SELECT business, make_timestamp(secs * 1000000) AS request_time, time_of_day, pickup_location, p.Borough AS pickup_borough, "
    "p.Zone AS pickup_zone, dropoff_location, d.Borough AS dropoff_borough, d.Zone AS dropoff_zone, "
    + ", ".join(_NUMERAL.format(name) for name in NUMBERS)
    + ", file_id FROM t JOIN zone_lookup p ON pickup_location = p.LocationID JOIN zone_lookup d ON dropoff_location = d.LocationID "
    "WHERE business IS NOT NULL AND rdate BETWEEN DATE '2023-01-01' AND DATE '2023-05-31' AND pay >= 0 AND len >= 0"
)
