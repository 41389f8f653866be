"""Fares over time and across parts of the business: a price index and a report with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.functions.labels import BUSINESSES
from tripcraft.functions.parsing import exact_sum, to_decimal, year_month
from tripcraft.operators.aggregates import join_metrics
from tripcraft.operators.lookup import ZoneLookup
from tripcraft.plans.common import PARSED_TRIPS_SQL, REQUEST_DATE, ZONED_TRIPS_SQL, request_month, with_request_fields, with_zones

ROUTE = ["business", "pickup_borough", "dropoff_borough"]


def route_fares(trips: DataFrame, zones: ZoneLookup | DataFrame) -> DataFrame:
    """Trips and exact total fare per business, borough route and calendar month."""
    t = with_zones(with_request_fields(trips), zones).withColumn("_fare", to_decimal("passenger_fare"))
    readable = F.col(REQUEST_DATE).isNotNull() & F.col("_fare").isNotNull()
    known = F.col("Pickup_Borough").isNotNull() & F.col("Dropoff_Borough").isNotNull()
    return (
        t.where(F.col("business").isin(*BUSINESSES) & readable & known)
        .groupBy(
            "business",
            F.col("Pickup_Borough").alias("pickup_borough"),
            F.col("Dropoff_Borough").alias("dropoff_borough"),
            year_month(REQUEST_DATE).alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("_fare").alias("fares"))
    )


def fare_index_by_month(trips: DataFrame, zones: ZoneLookup | DataFrame, base_month: str = "2023-01") -> DataFrame:
    """Each business's fares per month as a percentage of the base month's, for the base month's mix of routes.

    A month is compared on the routes that it shares with the base month: what
    the base month's trips on them would have cost at the month's mean fares,
    over what they did cost. ``base_share`` tells how many of the base month's
    trips those routes carried. The trips are read once and only route totals
    are joined.
    """
    routes = route_fares(trips, zones).checkpoint()
    base = routes.where(F.col("month") == base_month)
    weights = base.select(*ROUTE, F.col("trips").alias("base_trips"), F.col("fares").alias("base_fares"))
    totals = base.groupBy("business").agg(F.sum("trips").alias("all_base_trips"))
    cost = F.when(F.col("month") == base_month, F.col("base_fares").cast("double")).otherwise(
        F.col("base_trips") * F.col("fares").cast("double") / F.col("trips")
    )
    months = join_metrics(routes, weights, ROUTE, "left").groupBy("business", "month").agg(
        F.sum(F.when(F.col("base_trips").isNotNull(), cost)).alias("cost"),
        exact_sum(F.col("base_fares")).alias("base_cost"),
        F.coalesce(F.sum("base_trips"), F.lit(0)).alias("shared_trips"),
    )
    return join_metrics(months, totals, ["business"], "left").select(
        "business",
        "month",
        F.try_divide(100 * F.col("cost"), F.col("base_cost")).alias("fare_index"),
        F.try_divide(F.col("shared_trips").cast("double"), F.col("all_base_trips")).alias("base_share"),
    )


def trip_totals_with_subtotals(trips: DataFrame, zones: ZoneLookup | DataFrame) -> DataFrame:
    """Trips, fares and driver pay by business, pickup borough and month, with every subtotal and the grand total.

    The flags all_businesses, all_boroughs and all_months tell a subtotal from a
    group whose value is unknown: both have NULL there. The trips are first
    reduced to one row per smallest group, so that the eight levels are added up
    from a few hundred rows and not from eight copies of every trip.
    """
    t = with_zones(with_request_fields(trips), zones, roles=("pickup",))
    keys = ["business", "pickup_borough", "month"]
    groups = t.groupBy("business", F.col("Pickup_Borough").alias("pickup_borough"), request_month().alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(to_decimal("passenger_fare")).alias("fares"), F.sum(to_decimal("driver_total_pay")).alias("pay")
    )
    flags = {"all_businesses": "business", "all_boroughs": "pickup_borough", "all_months": "month"}
    return groups.cube(*keys).agg(
        *[(F.grouping(key) == 1).alias(flag) for flag, key in flags.items()],
        F.sum("trips").alias("trip_count"),
        exact_sum(F.col("fares")).alias("total_passenger_fare"),
        exact_sum(F.col("pay")).alias("total_driver_pay"),
    )


FARE_INDEX_BY_MONTH_SQL = (
    ZONED_TRIPS_SQL
    + """
, routes AS (
  SELECT business, pb, db, strftime(rdate, '%Y-%m') AS month, count(*) AS n, CAST(sum(fare) AS DOUBLE) AS total
  FROM e WHERE business IN ('Uber', 'Lyft') AND rdate IS NOT NULL AND fare IS NOT NULL AND pb IS NOT NULL AND db IS NOT NULL
  GROUP BY ALL
), base AS (SELECT * FROM routes WHERE month = '2023-01')
SELECT r.business, r.month,
       CASE WHEN sum(b.total) <> 0 THEN 100 * sum(b.n * r.total / r.n) / sum(b.total) END AS fare_index,
       coalesce(sum(b.n), 0) / (SELECT sum(n) FROM base WHERE base.business = r.business) AS base_share
FROM routes r LEFT JOIN base b ON r.business = b.business AND r.pb = b.pb AND r.db = b.db
GROUP BY r.business, r.month
"""
)

TRIP_TOTALS_WITH_SUBTOTALS_SQL = (
    PARSED_TRIPS_SQL
    + """
SELECT business, Borough AS pickup_borough, m AS month, grouping(business) = 1 AS all_businesses, grouping(Borough) = 1 AS all_boroughs,
       grouping(m) = 1 AS all_months, count(*) AS trip_count, CAST(sum(fare) AS DOUBLE) AS total_passenger_fare,
       CAST(sum(pay) AS DOUBLE) AS total_driver_pay
FROM t LEFT JOIN zone_lookup ON pickup_location = LocationID
GROUP BY CUBE (business, Borough, m)
"""
)
