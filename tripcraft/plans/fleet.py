"""Rides under way and free cars: how many cars the city needs, and where they are.

A ride begins when its passenger is picked up and ends at the drop-off. All four
reports follow rides through time without ever sorting all of them in one task:
time is cut into stretches, each stretch is worked through by itself, and what
earlier stretches leave behind is carried over as one number for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.functions.parsing import (
    MAX_EPOCH_SECONDS,
    MIN_EPOCH_SECONDS,
    epoch_seconds,
    local_hour,
    to_double,
    trip_fingerprint,
    whole_seconds,
)
from tripcraft.operators.lookup import ZoneLookup, check_zones, zone_side

NEW_YORK = "America/New_York"
HOUR = 3600
#: Days of one part of a running total over hours; there are at most 10,000 such parts.
DAYS_PER_PART = 366


def _on_the_calendar(secs: Column) -> Column:
    return secs.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def with_ride_times(trips: DataFrame, *keep: str) -> DataFrame:
    """The named columns with ``begins`` and ``ends`` of each ride in whole epoch seconds.

    Rows without a readable date, wait and ride time are left out, as are those
    that wait a negative time or begin outside years 1-9999.
    """
    times = trips.select(
        *keep,
        whole_seconds("date").alias("_date"),
        whole_seconds("request_to_pickup").alias("_wait"),
        whole_seconds("total_ride_time").alias("_ride"),
    )
    begins = F.col("_date") + F.col("_wait")
    return times.where(F.col("_wait") >= 0).select(*keep, begins.alias("begins"), (begins + F.col("_ride")).alias("ends")).where(
        _on_the_calendar(F.col("begins")) & F.col("ends").isNotNull()
    )


def rides_by_hour(trips: DataFrame) -> DataFrame:
    """Per hour with a change: rides begun, and the rides under way next to those open at its start.

    ``net`` is begun less ended rides, ``above`` the most rides under way at once
    beyond those open when the hour starts, and ``second`` when that is reached first.
    """
    rides = with_ride_times(trips.withColumn("_trip", trip_fingerprint()), "_trip").where("ends > begins").dropDuplicates(["_trip"])
    # No ride that is still under way after the last instant needs its end.
    begins, ends = F.col("begins"), F.least(F.col("ends"), F.lit(MAX_EPOCH_SECONDS + 1))
    start = begins - F.pmod(begins, F.lit(HOUR))

    def event(second: Column, change: int, begun: int) -> Column:
        return F.struct(second.alias("second"), F.lit(change).alias("change"), F.lit(begun).alias("begun"))

    # The start of the hour counts as an instant too, even if nothing changes then.
    events = rides.select(F.inline(F.array(event(begins, 1, 1), event(ends, -1, 0), event(start, 0, 0))))
    seconds = events.groupBy("second").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    hour = F.floor(F.col("second") / HOUR)
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    return (
        seconds.withColumn("hour", hour).withColumn("running", running).groupBy("hour")
        .agg(
            F.sum("begun").alias("rides_begun"),
            F.sum("change").alias("net"),
            F.max(F.struct("running", (-F.col("second")).alias("back"))).alias("peak"),
        )
        .select("hour", "rides_begun", "net", F.col("peak.running").alias("above"), (-F.col("peak.back")).alias("second"))
    )


def peak_rides_by_hour(trips: DataFrame) -> DataFrame:
    """The most rides under way at once in each hour in which a ride begins.

    Equal trip rows are one ride. The rides still open from earlier hours are a
    running total over hours, kept per part of the calendar, plus the totals of
    the earlier parts.
    """
    hours = rides_by_hour(trips).withColumn("part", F.floor(F.col("hour") / (24 * DAYS_PER_PART))).checkpoint()
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = hours.groupBy("part").agg(F.sum("net").alias("net"))
    # One row for each part of the calendar, so this window never holds more than 10,000.
    carried = parts.select("part", F.coalesce(F.sum("net").over(earlier.orderBy("part")), F.lit(0)).alias("carried"))
    before = F.coalesce(F.sum("net").over(earlier.partitionBy("part").orderBy("hour")), F.lit(0))
    return (
        hours.withColumn("before", before).join(F.broadcast(carried), "part").where("rides_begun > 0")
        .select(
            F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
            "rides_begun",
            (F.col("carried") + F.col("before") + F.col("above")).alias("peak_rides"),
            F.timestamp_seconds("second").alias("peak_time"),
        )
    )


def zone_car_balance_by_hour(trips: DataFrame, zones: ZoneLookup | DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Rides beginning and ending per zone and local hour, and the cars that this leaves there.

    Each ride gives two events, its pickup and its drop-off, with their own zone
    and hour. They are counted by raw zone id first, so only counts are moved
    and matched with the zones.
    """
    rides = with_ride_times(trips, "pickup_location", "dropoff_location").where((F.col("ends") >= F.col("begins")) & _on_the_calendar(F.col("ends")))

    def event(zone: str, second: str, pickup: int) -> Column:
        return F.struct(F.col(zone).alias("location_id"), local_hour(F.col(second), tz).alias("local_hour"), F.lit(pickup).alias("pickup"))

    events = rides.select(F.inline(F.array(event("pickup_location", "begins", 1), event("dropoff_location", "ends", 0))))
    counts = events.groupBy("location_id", "local_hour").agg(
        F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs")
    )
    side = zone_side(check_zones(zones), "_zone_id", {"Zone": "zone"})
    return counts.join(side, F.col("location_id") == F.col("_zone_id")).select(
        "location_id", "zone", "local_hour", "pickups", "dropoffs", (F.col("dropoffs") - F.col("pickups")).alias("net_cars")
    )


def last_dropoff_before_request(trips: DataFrame, stretch: int = HOUR) -> DataFrame:
    """For each request with a readable date, the latest drop-off in its pickup zone strictly before it.

    Requests and drop-offs of a zone are merged in order of time, one stretch of
    ``stretch`` seconds at a time, so that a busy zone is spread over many tasks.
    A stretch starts with the last drop-off of all stretches before it.
    """
    ends = with_ride_times(trips, "dropoff_location").where((F.col("ends") >= F.col("begins")) & _on_the_calendar(F.col("ends")))
    # Rides that end in one place at one time say the same.
    dropoffs = ends.where("dropoff_location is not null").select(F.col("dropoff_location").alias("zone"), F.col("ends").alias("at")).distinct()
    requests = trips.select(
        F.col("pickup_location").alias("zone"), epoch_seconds("date").alias("at"), F.struct(to_double("request_to_pickup").alias("wait"), "file_id").alias("request")
    ).where("at is not null")
    piece = F.floor(F.col("at") / stretch)
    nothing = F.lit(None).cast(requests.schema["request"].dataType)
    events = requests.withColumns({"piece": piece, "free": F.lit(None).cast("long")}).unionByName(
        dropoffs.withColumns({"piece": piece, "free": F.col("at"), "request": nothing})
    )
    by_piece = requests.select("zone", piece.alias("piece"), F.lit(None).cast("long").alias("free")).union(
        dropoffs.select("zone", piece, "at")
    ).where("zone is not null").groupBy("zone", "piece").agg(F.max("free").alias("last"))
    earlier = Window.partitionBy("zone").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_piece.select("zone", "piece", F.max("last").over(earlier).alias("free")).where("free is not null").select(
        "zone", F.lit(None).cast("long").alias("at"), nothing.alias("request"), "piece", "free"
    )
    # Carried drop-offs have no time and come first; at the same second, requests come before drop-offs.
    order = Window.partitionBy("zone", "piece").orderBy("at", F.col("free").isNotNull())
    last = F.last("free", ignorenulls=True).over(order)
    return (
        events.unionByName(carried).withColumn("last", last).where("request is not null")
        .select(
            F.col("zone").alias("pickup_location"),
            F.timestamp_seconds("at").alias("request_time"),
            F.col("request.wait").alias("wait_seconds"),
            F.when(F.col("zone").isNotNull(), F.timestamp_seconds("last")).alias("last_dropoff_time"),
            F.when(F.col("zone").isNotNull(), F.col("at") - F.col("last")).alias("seconds_since_dropoff"),
            F.col("request.file_id").alias("file_id"),
        )
    )


# Rides in whole epoch seconds, for the checking SQL.
RIDES_SQL = r"""
WITH cut AS (
  SELECT *,
    TRY_CAST(NULLIF(regexp_extract(date, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS HUGEINT) AS d,
    TRY_CAST(NULLIF(regexp_extract(request_to_pickup, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS HUGEINT) AS w,
    TRY_CAST(NULLIF(regexp_extract(total_ride_time, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS HUGEINT) AS r
  FROM trip_records
), rides AS (
  SELECT *, CAST(d + w AS BIGINT) AS begins, CAST(d + w + r AS BIGINT) AS ends FROM cut
  WHERE w >= 0 AND r IS NOT NULL AND d + w BETWEEN -62135596800 AND 253402300799
)
"""

PEAK_RIDES_BY_HOUR_SQL = (
    RIDES_SQL
    + """
, once AS (
  SELECT DISTINCT business, pickup_location, dropoff_location, trip_length, request_to_pickup, total_ride_time, on_scene_to_pickup,
    on_scene_to_dropoff, time_of_day, date, passenger_fare, driver_total_pay, rideshare_profit, hourly_rate, dollars_per_mile, begins, ends
  FROM rides WHERE r >= 1
), events AS (
  SELECT begins AS s, 1 AS change, 1 AS begun FROM once UNION ALL SELECT ends, -1, 0 FROM once
  UNION ALL SELECT CAST(floor(begins / 3600) * 3600 AS BIGINT), 0, 0 FROM once
), seconds AS (SELECT s, sum(change) AS change, sum(begun) AS begun FROM events GROUP BY s
), running AS (SELECT *, floor(s / 3600) AS h, sum(change) OVER (ORDER BY s) AS open FROM seconds
), most AS (SELECT *, max(open) OVER (PARTITION BY h) AS peak FROM running)
SELECT make_timestamp(CAST(h AS BIGINT) * 3600000000) AS hour_start, CAST(sum(begun) AS BIGINT) AS rides_begun,
       CAST(max(peak) AS BIGINT) AS peak_rides, make_timestamp(min(s) FILTER (open = peak) * 1000000) AS peak_time
FROM most GROUP BY h HAVING sum(begun) > 0
"""
)

ZONE_CAR_BALANCE_BY_HOUR_SQL = (
    RIDES_SQL
    + """
, events AS (
  SELECT pickup_location AS id, begins AS s, 1 AS p FROM rides WHERE r >= 0 AND ends <= 253402300799
  UNION ALL SELECT dropoff_location, ends, 0 FROM rides WHERE r >= 0 AND ends <= 253402300799
)
SELECT LocationID AS location_id, Zone AS zone, CAST(hour(timezone('America/New_York', to_timestamp(s))) AS INTEGER) AS local_hour,
       CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(1 - p) AS BIGINT) AS dropoffs, CAST(sum(1 - 2 * p) AS BIGINT) AS net_cars
FROM events JOIN zone_lookup ON id = LocationID GROUP BY ALL
"""
)

LAST_DROPOFF_BEFORE_REQUEST_SQL = (
    RIDES_SQL
    + r"""
, requests AS (
  SELECT pickup_location, CAST(d AS BIGINT) AS requested, file_id,
    TRY_CAST(NULLIF(regexp_extract(request_to_pickup, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS wait_seconds
  FROM cut WHERE d BETWEEN -62135596800 AND 253402300799
), free AS (SELECT DISTINCT dropoff_location, ends FROM rides WHERE r >= 0 AND ends <= 253402300799)
SELECT pickup_location, make_timestamp(requested * 1000000) AS request_time, wait_seconds, make_timestamp(ends * 1000000) AS last_dropoff_time,
       requested - ends AS seconds_since_dropoff, file_id
FROM requests ASOF LEFT JOIN free ON pickup_location = dropoff_location AND requested > ends
"""
)
