"""Statistics over trips: sketches, robust outliers, z-scores, regression, sampling.

Everything is expressed as aggregations whose state stays small whatever the
trip volume: HLL sketches for distinct counts, quantile sketches for
percentiles, exact medians over value-count maps (rates have few distinct
values), and second moments for least squares. Group statistics are joined
back to trips as small aggregated tables; no group is ever gathered into one
task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripcraft.functions.parsing import local_hour, numeral, to_double
from tripcraft.functions.labels import BUSINESSES
from tripcraft.operators.lookup import ZoneLookup
from tripcraft.plans.common import (
    PARSED_TRIPS_SQL,
    REQUEST_DATE,
    REQUEST_SECONDS,
    request_month,
    with_request_fields,
    with_zones,
)

# log2 of the HLL sketch size (DataSketches HLL, 4096 buckets): about 1.6%
# standard error on large counts, and exact while a group has few distinct
# values (the sketch keeps the value hashes themselves until it fills), so the
# estimate stays within 10% at any cardinality.
SKETCH_LG_K = 12


def distinct_estimate(c) -> F.Column:
    """Mergeable distinct-count sketch estimate of column ``c`` (as a double)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K)).cast("double")


# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_routes_by_month(trips: DataFrame, tz: str = "UTC") -> DataFrame:
    """Estimated distinct (pickup id, drop-off id) pairs per request month."""
    t = with_request_fields(trips, tz).where(
        F.col(REQUEST_DATE).isNotNull() & F.col("pickup_location").isNotNull() & F.col("dropoff_location").isNotNull()
    )
    # One unambiguous text key per pair (JSON of both ids) feeds the sketch.
    pair = F.to_json(F.struct("pickup_location", "dropoff_location"))
    return t.groupBy(request_month().alias("month")).agg(distinct_estimate(pair).alias("distinct_routes_estimate"))


def approx_distinct_dropoff_zones(
    trips: DataFrame, zones: ZoneLookup | DataFrame | None, tz: str = "UTC"
) -> DataFrame:
    """Estimated distinct drop-off ids reached per (month, pickup borough)."""
    t = with_zones(with_request_fields(trips, tz), zones, roles=("pickup",))
    return (
        t.where(F.col(REQUEST_DATE).isNotNull())
        .groupBy(request_month().alias("month"), F.col("Pickup_Borough").alias("pickup_borough"))
        .agg(distinct_estimate(F.col("dropoff_location")).alias("distinct_dropoffs_estimate"))
    )


def approx_wait_quantiles_by_day(trips: DataFrame, tz: str = "UTC") -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of waiting time per request day."""
    t = with_request_fields(trips, tz).withColumn("_wait", to_double("request_to_pickup"))
    t = t.where(F.col(REQUEST_DATE).isNotNull() & F.col("_wait").isNotNull())
    q = F.percentile_approx("_wait", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = t.groupBy(F.col(REQUEST_DATE).alias("request_date")).agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("_q")
    )
    return agg.select(
        "request_date",
        "n_values",
        F.col("_q")[0].alias("p50_wait"),
        F.col("_q")[1].alias("p90_wait"),
        F.col("_q")[2].alias("p99_wait"),
    )


def wait_percentiles_by_borough_and_hour(
    trips: DataFrame, zones: ZoneLookup | DataFrame | None, tz: str = "America/New_York"
) -> DataFrame:
    """Approximate median and 90th percentile of waiting time per pickup borough and local hour.

    Rows with an unreadable date or wait are left out; a NULL borough is a
    borough of its own. Each value is one of the group's waits whose rank is
    within n / 10000 of the exact rank.
    """
    t = with_zones(with_request_fields(trips), zones, roles=("pickup",)).withColumn(
        "_wait", to_double("request_to_pickup")
    )
    t = t.where(F.col(REQUEST_SECONDS).isNotNull() & F.col("_wait").isNotNull())
    q = F.percentile_approx("_wait", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = t.groupBy(
        F.col("Pickup_Borough").alias("pickup_borough"), local_hour(F.col(REQUEST_SECONDS), tz).alias("local_hour")
    ).agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    return agg.select(
        "pickup_borough", "local_hour", "n_values", F.col("_q")[0].alias("p50_wait"), F.col("_q")[1].alias("p90_wait")
    )


def approx_pay_quantiles_by_time_of_day(trips: DataFrame) -> DataFrame:
    """Approximate quartiles and 95th percentile of driver pay per business and label."""
    t = trips.withColumn("_pay", to_double("driver_total_pay")).where(F.col("_pay").isNotNull())
    q = F.percentile_approx("_pay", [0.25, 0.5, 0.75, 0.95], QUANTILE_ACCURACY)
    agg = t.groupBy("business", "time_of_day").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    return agg.select(
        "business",
        "time_of_day",
        "n_values",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25_pay", "p50_pay", "p75_pay", "p95_pay"])],
    )


def heavy_hitter_zone_routes(trips: DataFrame, support: float = 0.01) -> DataFrame:
    """Zone-to-zone routes carrying at least ``support`` of all trips, with their counts.

    Pairs of zone ids are bounded by the square of the zone count, so the
    partial aggregate keeps the shuffle small; the counts are exact, which
    satisfies any heavy-hitter error bound. Their total is one number, compared
    with each pair as a scalar subquery.
    """
    counts = trips.groupBy("pickup_location", "dropoff_location").agg(
        F.count(F.lit(1)).alias("trip_count_estimate")
    )
    total = counts.agg(F.sum("trip_count_estimate")).scalar()
    return counts.where(F.col("trip_count_estimate") >= F.lit(support) * total)


# Equally likely outcomes of the draw for each sampled row.
DRAWS = 1 << 40


def stratified_trip_sample(trips: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: every row (each repeat separately) kept with probability ``fraction``.

    One fraction for all rows gives the same expected fraction in every
    (business, month) stratum. The draw is a hash of the seed and the row's place
    in its Parquet file, so the same files and seed give the same sample however
    Spark splits them. Rows from other sources have no such place; their draw
    also depends on the partitioning.
    """
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    draw = F.pmod(F.xxhash64(F.lit(seed), *place), F.lit(DRAWS)) < F.lit(round(fraction * DRAWS))
    try:
        return trips.where(draw)
    except AnalysisException:
        return trips.sample(withReplacement=False, fraction=fraction, seed=seed)


# Most (business, time of day) groups whose statistics are broadcast to the
# trip scan; the groups are raw label pairs, normally a few dozen.
MAX_BROADCAST_GROUPS = 100_000


# Hourly rates as exact numbers: medians and differences of them stay exact too.
RATE = "decimal(26,8)"


def weighted_median(counts: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """The exact median of ``value`` per group as column ``name``; each row stands for ``_n`` equal values.

    The values are first counted in bins about a thousandth wide relative to
    their size. Only the bins that hold the middle are then ordered by value,
    so no task orders a whole group.
    """
    size = F.floor(F.log1p(F.abs(F.col(value)).cast("double")) * 1000)
    binned = counts.withColumn("_bin", (F.signum(value) * size).cast("long"))
    group = Window.partitionBy(*keys)
    up_to = F.sum("_in_bin").over(group.orderBy("_bin"))
    low, high = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    middle = (
        binned.groupBy(*keys, "_bin")
        .agg(F.sum("_n").alias("_in_bin"))
        .select(*keys, "_bin", (up_to - F.col("_in_bin")).alias("_before"), "_in_bin", F.sum("_in_bin").over(group).alias("_all"))
        .where((F.col("_before") < high) & (F.col("_before") + F.col("_in_bin") >= low))
        .drop("_in_bin")
    )
    in_order = Window.partitionBy(*keys, "_bin").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    place = F.col("_before") + F.sum("_n").over(in_order)
    return (
        _join_groups(binned, middle, [*keys, "_bin"])
        .withColumn("_place", place)
        .where((F.col("_place") - F.col("_n") < high) & (F.col("_place") >= low))
        .groupBy(*keys)
        .agg(((F.min(value) + F.max(value)) * F.lit(Decimal("0.5"))).alias(name))
    )


def pay_rate_outliers(trips: DataFrame, k: float = 5.0) -> DataFrame:
    """Trips whose hourly rate is more than ``k`` median absolute deviations from their
    group's median (groups are business and time of day, exactly as stored).

    The trips are first reduced to one row per (group, rate) with its count.
    That table is checkpointed, and the exact median and median absolute
    deviation of every group come from it. All comparisons are between decimal
    numbers, so a rate exactly at the limit is never taken for an outlier. The
    statistics then meet the trips in one filtering pass, by broadcast if there
    are few groups.
    """
    keys = ["business", "time_of_day"]
    rated = trips.select(*keys, numeral("hourly_rate").try_cast(RATE).alias("_rate"), "file_id").where("_rate is not null")
    counts = rated.groupBy(*keys, "_rate").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    medians = weighted_median(counts, keys, "_rate", "_median").checkpoint()
    small = medians.count() <= MAX_BROADCAST_GROUPS
    distance = F.abs(F.col("_rate") - F.col("_median"))
    distances = _join_groups(counts, medians, keys, small).select(*keys, distance.alias("_distance"), "_n")
    spread = weighted_median(distances, keys, "_distance", "_mad")
    stats = _join_groups(medians, spread, keys).checkpoint()
    outlier = (F.col("_mad") > 0) & (distance > F.lit(Decimal(str(k))) * F.col("_mad"))
    return _join_groups(rated, stats, keys, small).where(outlier).select(
        *keys,
        F.col("_rate").cast("double").alias("hourly_rate"),
        F.col("_median").cast("double").alias("group_median"),
        F.col("_mad").cast("double").alias("group_mad"),
        "file_id",
    )


def _join_groups(rows: DataFrame, stats: DataFrame, keys: list[str], broadcast: bool = False) -> DataFrame:
    """Inner join on the group keys, NULL keys matching NULL keys."""
    renamed = stats.select(*[F.col(k).alias(f"_g_{k}") for k in keys], *[c for c in stats.columns if c not in keys])
    if broadcast:
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        cond = c if cond is None else cond & c
    return rows.join(renamed, cond, "inner").drop(*[f"_g_{k}" for k in keys])


def driver_pay_regression(trips: DataFrame, businesses: tuple[str, ...] = BUSINESSES) -> DataFrame:
    """Least-squares fit of pay = intercept + a * trip_length + b * total_ride_time per business.

    One aggregation collects the means and population (co)variances, whose
    merge is numerically stable; the 2x2 normal equations of the centred model
    are then solved in closed form per business.
    """
    y, x1, x2 = to_double("driver_total_pay"), to_double("trip_length"), to_double("total_ride_time")
    t = trips.where(F.col("business").isin(*businesses)).select(
        "business", y.alias("y"), x1.alias("x1"), x2.alias("x2")
    ).where(F.col("y").isNotNull() & F.col("x1").isNotNull() & F.col("x2").isNotNull())
    m = t.groupBy("business").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("y").alias("my"),
        F.avg("x1").alias("m1"),
        F.avg("x2").alias("m2"),
        F.var_pop("x1").alias("v1"),
        F.var_pop("x2").alias("v2"),
        F.var_pop("y").alias("vy"),
        F.covar_pop("x1", "x2").alias("c12"),
        F.covar_pop("x1", "y").alias("c1y"),
        F.covar_pop("x2", "y").alias("c2y"),
    )
    det = F.col("v1") * F.col("v2") - F.col("c12") * F.col("c12")
    a = F.try_divide(F.col("c1y") * F.col("v2") - F.col("c2y") * F.col("c12"), F.nullif(det, F.lit(0.0)))
    b = F.try_divide(F.col("c2y") * F.col("v1") - F.col("c1y") * F.col("c12"), F.nullif(det, F.lit(0.0)))
    fitted = m.withColumn("a", a).withColumn("b", b)
    intercept = F.col("my") - F.col("a") * F.col("m1") - F.col("b") * F.col("m2")
    r2 = F.try_divide(F.col("a") * F.col("c1y") + F.col("b") * F.col("c2y"), F.nullif(F.col("vy"), F.lit(0.0)))
    fitted = fitted.withColumn("intercept", intercept).withColumn("r2", r2)
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("coefficient")),
        F.struct(F.lit("trip_length").alias("term"), F.col("a").alias("coefficient")),
        F.struct(F.lit("total_ride_time").alias("term"), F.col("b").alias("coefficient")),
    )
    return fitted.select("business", F.inline(terms), "n_rows", "r2")


# Rates in quarters of a millionth are whole numbers, and so are all medians of them.
PAY_RATE_OUTLIERS_SQL = (
    PARSED_TRIPS_SQL
    + """
, r AS (SELECT business, time_of_day, file_id, CAST(CAST(rate AS DECIMAL(18,6)) * 4000000 AS BIGINT) AS r
        FROM t WHERE rate IS NOT NULL),
g AS (SELECT business, time_of_day, median(r) AS med FROM r GROUP BY 1, 2),
d AS (SELECT r.business, r.time_of_day, r.r, g.med, r.file_id FROM r JOIN g
      ON r.business IS NOT DISTINCT FROM g.business AND r.time_of_day IS NOT DISTINCT FROM g.time_of_day),
m AS (SELECT business, time_of_day, median(abs(r - med)) AS mad FROM d GROUP BY 1, 2)
SELECT d.business, d.time_of_day, d.r / 4000000 AS hourly_rate, d.med / 4000000 AS group_median,
       m.mad / 4000000 AS group_mad, d.file_id
FROM d JOIN m ON d.business IS NOT DISTINCT FROM m.business AND d.time_of_day IS NOT DISTINCT FROM m.time_of_day
WHERE m.mad > 0 AND abs(d.r - d.med) > 5 * m.mad
"""
)

APPROX_HEAVY_HITTER_ZONE_ROUTES_SQL = """
SELECT pickup_location, dropoff_location, trip_count_estimate FROM (
  SELECT pickup_location, dropoff_location, count(*) AS trip_count_estimate,
         sum(count(*)) OVER () AS total
  FROM trip_records GROUP BY 1, 2)
WHERE trip_count_estimate >= 0.01 * total
"""
