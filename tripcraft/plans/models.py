"""Demand models: zone clusters by demand profile, and a short daily forecast."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.functions.parsing import local_date, local_hour
from tripcraft.operators.lookup import ZoneLookup, check_zones, lookup
from tripcraft.plans.common import REQUEST_DATE, REQUEST_SECONDS, with_request_fields, with_zones

LOCAL_TZ = "America/New_York"


def zone_demand_profiles(trips: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per pickup id: trips and the share of them in each local hour and weekday.

    The 31 shares come from conditional counts in one aggregation, so no pivot
    value discovery and no second pass are needed.
    """
    t = with_request_fields(trips).where(F.col(REQUEST_SECONDS).isNotNull())
    hour = local_hour(F.col(REQUEST_SECONDS), tz)
    weekday = F.dayofweek(local_date(F.col(REQUEST_SECONDS), tz))
    counts = t.groupBy("pickup_location").agg(
        F.count(F.lit(1)).alias("trip_count"),
        *[F.count_if(hour == h).alias(f"h{h:02d}") for h in range(24)],
        *[F.count_if(weekday == d).alias(f"d{d}") for d in range(1, 8)],
    )
    shares = [(F.col(c) / F.col("trip_count")).alias(c) for c in [f"h{h:02d}" for h in range(24)] + [f"d{d}" for d in range(1, 8)]]
    return counts.select("pickup_location", "trip_count", *shares)


def zone_demand_clusters(
    trips: DataFrame, zones: ZoneLookup | DataFrame, k: int = 6, seed: int = 42, min_trips: int = 1
) -> DataFrame:
    """Cluster pickup zones by their hourly and weekly demand shape (k-means).

    Only zones of the lookup with at least ``min_trips`` trips are clustered.
    The model trains on one row per zone, a table whose size is bounded by
    the zone count.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    checked = check_zones(zones)
    profiles = zone_demand_profiles(trips).where(F.col("trip_count") >= min_trips)
    columns = {"LocationID": "_known", "Zone": "zone", "Borough": "borough"}
    profiles = lookup(profiles, checked, "pickup_location", columns).where(F.col("_known").isNotNull()).drop("_known")
    features = [f"h{h:02d}" for h in range(24)] + [f"d{d}" for d in range(1, 8)]
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    return model.transform(assembled).select(
        F.col("pickup_location").alias("location_id"), "zone", "borough", "trip_count", "cluster"
    )


def covered_days(daily: DataFrame) -> tuple[_dt.date, _dt.date] | None:
    """The first and last day with more than a tenth of the trips of a median day.

    ``daily`` has the columns request_date and trips. A few misdated trips can't
    move these days; without any trips there are none.
    """
    days = daily.groupBy("request_date").agg(F.sum("trips").alias("trips"))
    usual = days.agg(F.percentile_approx("trips", 0.5)).scalar()
    first, last = days.where(F.col("trips") * 10 > usual).agg(F.min("request_date"), F.max("request_date")).first()
    return (first, last) if first else None


def daily_demand_forecast(
    trips: DataFrame,
    zones: ZoneLookup | DataFrame | None,
    end: _dt.date | None = None,
    horizon: int = 7,
    half_life: float = 4.0,
) -> DataFrame:
    """Trips per pickup borough for the ``horizon`` days after ``end``.

    ``end`` defaults to the last day that the trips cover. Each forecast day gets
    the weighted mean of the trips on the same weekday over the whole history
    (days without trips count 0); a day's weight halves every ``half_life`` weeks,
    so that recent demand tells most. The trips are read once, into one
    checkpointed row per borough and day.
    """
    t = with_zones(with_request_fields(trips), zones, roles=("pickup",))
    daily = (
        t.where(F.col(REQUEST_DATE).isNotNull())
        .groupBy(F.col("Pickup_Borough").alias("pickup_borough"), F.col(REQUEST_DATE).alias("request_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .checkpoint()
    )
    covered = covered_days(daily if end is None else daily.where(F.col("request_date") <= end))
    start, end = covered or (_dt.date(1970, 1, 1),) * 2
    keep = 0.5 ** (1 / half_life)
    ago = F.date_diff(F.lit(end), "request_date")
    weighted = F.col("trips") * F.pow(F.lit(keep), F.floor(ago / 7))
    forecasts = []
    for ahead in range(1, horizon + 1):
        same_weekday = -ahead % 7
        weights = sum(keep**week for week in range(((end - start).days - same_weekday) // 7 + 1))
        total = F.sum(F.when(ago % 7 == same_weekday, weighted).otherwise(0.0))
        forecasts.append(
            F.struct(
                F.lit(end + _dt.timedelta(days=ahead)).alias("forecast_date"),
                (total / F.lit(weights or 1.0)).alias("forecast_trips"),
            )
        )
    history = daily.where(F.col("request_date").between(F.lit(start), F.lit(end)))
    return history.groupBy("pickup_borough").agg(F.array(*forecasts).alias("days")).select("pickup_borough", F.inline("days"))
