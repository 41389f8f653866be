"""Daily series: rolling totals, day-over-day change, month-to-date pay, weekday mix.

Trips are first reduced to one row per (business, day); every window here
runs over those daily rows, never over trips, so a business holding nearly
all trips adds no skew to the window stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.functions.parsing import exact_mean, to_decimal
from tripcraft.plans.common import PARSED_TRIPS_SQL, REQUEST_DATE, with_request_fields


def _dated(trips: DataFrame, tz: str = "UTC") -> DataFrame:
    t = with_request_fields(trips, tz)
    return t.where(F.col(REQUEST_DATE).isNotNull()).withColumnRenamed(REQUEST_DATE, "request_date")


def daily_trips_rolling_7d(trips: DataFrame, tz: str = "UTC") -> DataFrame:
    """Trips per business and day with the calendar seven-day trailing total."""
    daily = _dated(trips, tz).groupBy("business", "request_date").agg(F.count(F.lit(1)).alias("trip_count"))
    w = Window.partitionBy("business").orderBy(F.unix_date("request_date")).rangeBetween(-6, 0)
    return daily.withColumn("rolling_7d", F.sum("trip_count").over(w))


def day_over_day_trip_change(trips: DataFrame, tz: str = "UTC") -> DataFrame:
    """Trips per day with the change from the previous calendar day (0 trips if absent).

    Each day's count is also handed to the next day, and the two are brought
    together by one more grouping of the daily rows.
    """
    daily = _dated(trips, tz).groupBy("request_date").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("bigint")
    own = F.struct(F.col("request_date"), F.col("n").alias("trip_count"), none.alias("previous_count"))
    following = F.struct(
        F.date_add("request_date", 1).alias("request_date"), none.alias("trip_count"), F.col("n").alias("previous_count")
    )
    joined = (
        daily.select(F.inline(F.array(own, following)))
        .groupBy("request_date")
        .agg(F.sum("trip_count").alias("trip_count"), F.sum("previous_count").alias("previous_count"))
        .where(F.col("trip_count") > 0)
    )
    change = F.col("trip_count") - F.col("previous_count")
    return joined.select(
        "request_date",
        "trip_count",
        "previous_count",
        change.alias("change"),
        F.try_divide(change.cast("double"), F.nullif(F.col("previous_count"), F.lit(0)).cast("double")).alias(
            "change_ratio"
        ),
    )


def cumulative_driver_pay_by_month(trips: DataFrame, tz: str = "UTC") -> DataFrame:
    """Exact daily driver pay per business with its running total within the month."""
    daily = _dated(trips, tz).groupBy("business", "request_date").agg(
        F.sum(to_decimal("driver_total_pay")).alias("_daily")
    )
    w = (
        Window.partitionBy("business", F.year("request_date"), F.month("request_date"))
        .orderBy("request_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "business",
        "request_date",
        F.col("_daily").cast("double").alias("daily_pay"),
        F.sum("_daily").over(w).cast("double").alias("month_to_date"),
    )


def weekday_weekend_averages(trips: DataFrame, tz: str = "UTC") -> DataFrame:
    """Trips and mean pay, length and wait per business on weekdays and weekends."""
    t = _dated(trips, tz)
    day_type = F.when(F.dayofweek("request_date").isin(1, 7), "weekend").otherwise("weekday")
    return t.groupBy("business", day_type.alias("day_type")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_mean(to_decimal("driver_total_pay")).alias("avg_driver_total_pay"),
        exact_mean(to_decimal("trip_length")).alias("avg_trip_length"),
        exact_mean(to_decimal("request_to_pickup")).alias("avg_request_to_pickup"),
    )


def trip_length_histogram(trips: DataFrame, max_miles: int = 50) -> DataFrame:
    """Trips per business and whole-mile length bucket; ``max_miles`` or more share the top bucket."""
    length = to_decimal("trip_length")
    bucket = F.least(F.floor(length), F.lit(max_miles)).cast("int")
    return (
        trips.where(length >= 0)
        .groupBy("business", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


DAILY_TRIPS_ROLLING_7D_SQL = (
    PARSED_TRIPS_SQL
    + """
SELECT business, request_date, trip_count,
       CAST(sum(trip_count) OVER (PARTITION BY business ORDER BY request_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d
FROM (SELECT business, rdate AS request_date, count(*) AS trip_count FROM t WHERE rdate IS NOT NULL GROUP BY 1, 2)
"""
)
DAY_OVER_DAY_TRIP_CHANGE_SQL = (
    PARSED_TRIPS_SQL
    + """
, d AS (SELECT rdate AS request_date, count(*) AS trip_count FROM t WHERE rdate IS NOT NULL GROUP BY 1)
SELECT a.request_date, a.trip_count, coalesce(b.trip_count, 0) AS previous_count,
       a.trip_count - coalesce(b.trip_count, 0) AS change,
       CAST(a.trip_count - coalesce(b.trip_count, 0) AS DOUBLE) / NULLIF(coalesce(b.trip_count, 0), 0) AS change_ratio
FROM d a LEFT JOIN d b ON b.request_date = a.request_date - INTERVAL 1 DAY
"""
)
CUMULATIVE_DRIVER_PAY_BY_MONTH_SQL = (
    PARSED_TRIPS_SQL
    + """
SELECT business, request_date, CAST(daily AS DOUBLE) AS daily_pay,
       CAST(sum(daily) OVER (PARTITION BY business, year(request_date), month(request_date) ORDER BY request_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS month_to_date
FROM (SELECT business, rdate AS request_date, sum(pay) AS daily FROM t WHERE rdate IS NOT NULL GROUP BY 1, 2)
"""
)
WEEKDAY_WEEKEND_AVERAGES_SQL = (
    PARSED_TRIPS_SQL
    + """
SELECT business, CASE WHEN dayofweek(rdate) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       count(*) AS trip_count, CAST(sum(pay) AS DOUBLE) / count(pay) AS avg_driver_total_pay,
       CAST(sum(len) AS DOUBLE) / count(len) AS avg_trip_length,
       CAST(sum(wait) AS DOUBLE) / count(wait) AS avg_request_to_pickup
FROM t WHERE rdate IS NOT NULL GROUP BY 1, 2
"""
)
TRIP_LENGTH_HISTOGRAM_SQL = (
    PARSED_TRIPS_SQL
    + """
SELECT business, CAST(least(floor(len), 50) AS INTEGER) AS bucket, count(*) AS trip_count
FROM t WHERE len >= 0 GROUP BY 1, 2
"""
)
