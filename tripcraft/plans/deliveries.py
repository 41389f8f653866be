"""Delivered trip files: re-sent copies, row reconciliation, lateness.

Trips are always reduced to one row per delivered file (or per file and
month) before they meet the file manifest, so these joins involve a few
thousand aggregated rows at most; adaptive execution broadcasts the smaller
side at run time once its real size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.functions.parsing import TRIP_FIELDS, epoch_seconds, exact_sum, label, to_decimal, utc_date, year_month
from tripcraft.plans.common import PARSED_TRIPS_SQL, request_month, with_request_fields


def rows_per_file(trips: DataFrame) -> DataFrame:
    """Loaded trip rows per file id, repeats included."""
    return trips.groupBy("file_id").agg(F.count(F.lit(1)).alias("loaded_rows"))


def delivery_choice(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Every delivery with its row count and whether it is the one kept for its path.

    Per file path the kept delivery has the most rows, then the earliest
    landing, then the smallest id; a delivery without rows never beats one
    with rows.
    """
    counted = files.join(rows_per_file(trips), "file_id", "left").withColumn(
        "row_count", F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("file_path").orderBy(
        F.col("row_count").desc(), F.col("landed_at").asc(), F.col("file_id").asc()
    )
    return counted.withColumn("kept", F.row_number().over(w) == 1)


# Largest manifest whose kept file ids are broadcast to the trip scan (8 bytes
# each); a larger manifest is joined by the adaptive planner instead.
MAX_BROADCAST_FILES = 1_000_000


def dedup_resent_files(trips: DataFrame, files: DataFrame, choice: DataFrame | None = None) -> DataFrame:
    """Trip rows of the kept delivery of each file path; other deliveries are dropped.

    The kept ids are at most one per manifest row, so once the manifest is
    known to be small they are broadcast and the trips are filtered in the
    scan stage, never shuffled. ``choice`` is the result of ``delivery_choice``
    if the caller already has it.
    """
    kept = (choice or delivery_choice(trips, files)).where("kept").select("file_id")
    if files.count() <= MAX_BROADCAST_FILES:
        kept = F.broadcast(kept)
    return trips.join(kept, "file_id", "left_semi").select(*trips.columns)


def dropped_deliveries(trips: DataFrame, files: DataFrame, choice: DataFrame | None = None) -> DataFrame:
    """Deliveries dropped as re-sent copies, with their path and row count."""
    return (
        (choice or delivery_choice(trips, files))
        .where(~F.col("kept"))
        .select("file_id", "file_path", "row_count")
    )


def resent_file_changes(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Trips that a sender added to or left out of a file when delivering it again.

    Each delivery of a path is compared with the one just before it. Equal trips
    are counted on both sides, so one that was delivered twice and then once is
    one lost copy. A trip counts +1 where its file is the newer delivery and -1
    where it is the older one; only trips of re-sent files are moved.
    """
    before = F.lag("file_id").over(Window.partitionBy("file_path").orderBy("landed_at", "file_id"))
    pairs = files.select("file_path", before.alias("old_file_id"), F.col("file_id").alias("new_file_id")).where("old_file_id is not null")
    sides = pairs.select("*", F.inline(F.array(
        F.struct(F.col("new_file_id").alias("file_id"), F.lit(1).alias("side")),
        F.struct(F.col("old_file_id").alias("file_id"), F.lit(-1).alias("side")),
    )))
    if files.count() <= MAX_BROADCAST_FILES:
        sides = F.broadcast(sides)
    copies = F.sum("side")
    changed = trips.join(sides, "file_id").groupBy("file_path", "old_file_id", "new_file_id", *TRIP_FIELDS).agg(copies.alias("_more"))
    return changed.where("_more != 0").select(
        "file_path",
        "old_file_id",
        "new_file_id",
        F.when(F.col("_more") > 0, "added").otherwise("lost").alias("change"),
        F.abs("_more").alias("copies"),
        *TRIP_FIELDS,
    )


def file_row_reconciliation(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Declared against loaded rows per delivery, plus one 'orphan' row for unknown file ids.

    The rows per file are checkpointed, so the trips are read once.
    """
    loaded = rows_per_file(trips).checkpoint()
    per_file = files.join(loaded, "file_id", "left").select(
        "file_id",
        "file_path",
        "declared_rows",
        F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint").alias("loaded_rows"),
    )
    difference = F.col("loaded_rows") - F.col("declared_rows")
    status = (
        F.when(F.col("declared_rows").isNull(), "undeclared").when(difference == 0, "match").otherwise("mismatch")
    )
    per_file = per_file.withColumn("difference", difference).withColumn("status", status)
    orphans = (
        loaded.join(files.select("file_id"), "file_id", "left_anti")
        .agg(F.sum("loaded_rows").alias("loaded_rows"))
        .where(F.col("loaded_rows").isNotNull())
        .select(
            F.lit(None).cast("bigint").alias("file_id"),
            F.lit(None).cast("string").alias("file_path"),
            F.lit(None).cast("bigint").alias("declared_rows"),
            F.col("loaded_rows").cast("bigint"),
            F.lit(None).cast("bigint").alias("difference"),
            F.lit("orphan").alias("status"),
        )
    )
    return per_file.unionByName(orphans)


def file_landing_latency(files: DataFrame, max_days: int = 7) -> DataFrame:
    """Days between the end of each file's month and its UTC landing date."""
    period_end = F.last_day(F.to_date(F.concat(F.col("period"), F.lit("-01")), "yyyy-MM-dd"))
    landed = utc_date(F.unix_seconds(F.col("landed_at")))
    return files.select(
        "file_id",
        "file_path",
        "period",
        period_end.alias("period_end"),
        F.datediff(landed, period_end).alias("days_after"),
    ).withColumn("late", F.col("days_after") > F.lit(max_days))


def late_trip_report(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Trips per file and request month where the month is not the file's period."""
    month = year_month(utc_date(epoch_seconds("date")))
    per_file_month = trips.groupBy("file_id", month.alias("request_month")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    joined = per_file_month.join(files.select("file_id", "period"), "file_id")
    return joined.where(
        F.col("request_month").isNull() | (F.col("request_month") != F.col("period"))
    ).select("file_id", "period", "request_month", "trip_count")


def late_file_impact(trips: DataFrame, files: DataFrame, max_days: int = 7) -> DataFrame:
    """How much of each business-month arrived in late files.

    A file is late when it landed more than ``max_days`` after the end of its
    period. Per business_month (business as stored, '-', month number of the
    UTC request date; NULL when either part is), trips of manifest files are
    counted in all and in late files, with exact driver pay for both. Trips
    are first reduced to one row per (file, business_month); only those rows
    meet the manifest.
    """
    t = with_request_fields(trips)
    key = label("business", "-", request_month())
    per_file = t.groupBy("file_id", key.alias("business_month")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(to_decimal("driver_total_pay")).alias("_pay")
    )
    lateness = file_landing_latency(files, max_days).select("file_id", "late")
    if files.count() <= MAX_BROADCAST_FILES:
        lateness = F.broadcast(lateness)
    joined = per_file.join(lateness, "file_id")
    late = F.col("late")
    sums = joined.groupBy("business_month").agg(
        F.sum("_n").alias("trip_count"),
        F.sum(F.when(late, F.col("_n")).otherwise(0)).alias("late_trips"),
        exact_sum(F.col("_pay")).alias("total_driver_pay"),
        exact_sum(F.when(late, F.col("_pay"))).alias("late_driver_pay"),
    )
    return sums.withColumn("late_share", F.col("late_trips") / F.col("trip_count"))


DEDUP_RESENT_FILES_SQL = """
WITH counts AS (SELECT file_id, count(*) AS n FROM trip_records GROUP BY 1),
ranked AS (
  SELECT f.file_id, row_number() OVER (PARTITION BY f.file_path
           ORDER BY coalesce(c.n, 0) DESC, f.landed_at, f.file_id) AS rn
  FROM trip_files f LEFT JOIN counts c USING (file_id))
SELECT business, pickup_location, dropoff_location, trip_length, request_to_pickup, total_ride_time, on_scene_to_pickup, on_scene_to_dropoff, time_of_day, date, passenger_fare, driver_total_pay, rideshare_profit, hourly_rate, dollars_per_mile, file_id, timezone('UTC', loaded_at) AS loaded_at
FROM trip_records WHERE file_id IN (SELECT file_id FROM ranked WHERE rn = 1)
"""

FILE_ROW_RECONCILIATION_SQL = """
WITH counts AS (SELECT file_id, count(*) AS n FROM trip_records GROUP BY 1)
SELECT f.file_id, f.file_path, f.declared_rows, coalesce(c.n, 0) AS loaded_rows,
       coalesce(c.n, 0) - f.declared_rows AS difference,
       CASE WHEN f.declared_rows IS NULL THEN 'undeclared'
            WHEN coalesce(c.n, 0) = f.declared_rows THEN 'match' ELSE 'mismatch' END AS status
FROM trip_files f LEFT JOIN counts c USING (file_id)
UNION ALL
SELECT NULL, NULL, NULL, CAST(sum(n) AS BIGINT), NULL, 'orphan' FROM counts
WHERE file_id NOT IN (SELECT file_id FROM trip_files) HAVING count(*) > 0
"""

FILE_LANDING_LATENCY_SQL = """
SELECT file_id, file_path, period, last_day(CAST(period || '-01' AS DATE)) AS period_end,
       CAST(date_diff('day', last_day(CAST(period || '-01' AS DATE)), CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS days_after,
       date_diff('day', last_day(CAST(period || '-01' AS DATE)), CAST(timezone('UTC', landed_at) AS DATE)) > 7 AS late
FROM trip_files
"""

LATE_TRIP_REPORT_SQL = (
    PARSED_TRIPS_SQL
    + """
SELECT t.file_id, f.period, strftime(t.rdate, '%Y-%m') AS request_month, count(*) AS trip_count
FROM t JOIN trip_files f ON t.file_id = f.file_id
WHERE t.rdate IS NULL OR strftime(t.rdate, '%Y-%m') <> f.period
GROUP BY 1, 2, 3
"""
)

LATE_FILE_IMPACT_SQL = (
    PARSED_TRIPS_SQL
    + """
, f AS (
  SELECT file_id,
         date_diff('day', last_day(CAST(period || '-01' AS DATE)), CAST(timezone('UTC', landed_at) AS DATE)) > 7 AS late
  FROM trip_files)
SELECT t.business || '-' || CAST(t.m AS VARCHAR) AS business_month, count(*) AS trip_count,
       count(*) FILTER (WHERE f.late) AS late_trips,
       CAST(sum(t.pay) AS DOUBLE) AS total_driver_pay,
       CAST(sum(t.pay) FILTER (WHERE f.late) AS DOUBLE) AS late_driver_pay,
       CAST(count(*) FILTER (WHERE f.late) AS DOUBLE) / count(*) AS late_share
FROM t JOIN f ON t.file_id = f.file_id
GROUP BY 1
"""
)

RESENT_FILE_CHANGES_SQL = (
    "WITH pairs AS (SELECT file_path, lag(file_id) OVER (PARTITION BY file_path ORDER BY landed_at, file_id) AS old_file_id, "
    "file_id AS new_file_id FROM trip_files), sides AS ("
    "SELECT p.*, 1 AS side, r.* FROM pairs p JOIN trip_records r ON r.file_id = new_file_id WHERE old_file_id IS NOT NULL "
    "UNION ALL SELECT p.*, -1, r.* FROM pairs p JOIN trip_records r ON r.file_id = old_file_id) "
    "SELECT file_path, old_file_id, new_file_id, CASE WHEN sum(side) > 0 THEN 'added' ELSE 'lost' END AS change, "
    f"CAST(abs(sum(side)) AS BIGINT) AS copies, {', '.join(TRIP_FIELDS)} FROM sides "
    f"GROUP BY file_path, old_file_id, new_file_id, {', '.join(TRIP_FIELDS)} HAVING sum(side) <> 0"
)
