"""Statistics checked against brute-force answers computed on the collected results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.oracle import connect
from tripcraft import jobs
from tripcraft.plans import graph
from tripcraft.plans.common import (
    PARSED_TRIPS_SQL,
    REQUEST_DATE,
    request_month,
    with_request_fields,
    with_zones,
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def small(data_root, request):
    return f"{data_root}/{request.param}"


def test_pagerank_matches_dense_power_iteration(spark, small):
    ranks = {r["location_id"]: r["rank"] for r in jobs.zone_flow_pagerank(spark, small).collect()}
    zones = spark.read.parquet(f"{small}/zone_lookup.parquet")
    ids = [r[0] for r in zones.select("LocationID").collect()]
    index = {z: i for i, z in enumerate(ids)}
    n = len(ids)
    edges = graph.zone_edges(spark.read.parquet(f"{small}/trip_records.parquet"), zones).collect()
    w = np.zeros((n, n))
    for e in edges:
        w[index[e["src"]], index[e["dst"]]] += e["weight"]
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (r @ p)
    assert math.isclose(sum(ranks.values()), 1.0, rel_tol=1e-9)
    for z, i in index.items():
        assert math.isclose(ranks[z], r[i], rel_tol=1e-6)


def test_regression_matches_least_squares(spark, small):
    got = {(r["business"], r["term"]): r for r in jobs.driver_pay_regression(spark, small).collect()}
    sql = PARSED_TRIPS_SQL + """
        SELECT business, CAST(pay AS DOUBLE) AS y, CAST(len AS DOUBLE) AS x1,
               TRY_CAST(NULLIF(regexp_extract(total_ride_time, '^\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*$', 1), '') AS DOUBLE) AS x2
        FROM t WHERE business IN ('Uber', 'Lyft')"""
    df = connect(small).sql(sql).df().dropna()
    for business, part in df.groupby("business"):
        a = np.column_stack([np.ones(len(part)), part["x1"], part["x2"]])
        coef, *_ = np.linalg.lstsq(a, part["y"].to_numpy(), rcond=None)
        fitted = a @ coef
        r2 = 1 - ((part["y"] - fitted) ** 2).sum() / ((part["y"] - part["y"].mean()) ** 2).sum()
        for term, value in zip(["intercept", "trip_length", "total_ride_time"], coef):
            row = got[(business, term)]
            assert math.isclose(row["coefficient"], value, rel_tol=1e-6, abs_tol=1e-9)
            assert row["n_rows"] == len(part)
            assert math.isclose(row["r2"], r2, rel_tol=1e-6)


def test_wait_quantiles_within_rank_bound(spark, small):
    got = jobs.approx_wait_quantiles_by_day(spark, small).toPandas().set_index("request_date")
    sql = PARSED_TRIPS_SQL + " SELECT rdate, CAST(wait AS DOUBLE) AS w FROM t WHERE rdate IS NOT NULL AND wait IS NOT NULL"
    exact = connect(small).sql(sql).df()
    for day, values in exact.groupby("rdate")["w"]:
        v = np.sort(values.to_numpy())
        n = len(v)
        row = got.loc[pd.Timestamp(day).date()]
        assert row["n_values"] == n
        for p, col in [(0.5, "p50_wait"), (0.9, "p90_wait"), (0.99, "p99_wait")]:
            target = math.ceil(p * n)
            ranks = np.nonzero(v == row[col])[0] + 1
            assert ranks.size > 0
            assert min(abs(ranks - target)) <= 0.01 * n + 1e-9


def test_distinct_estimates_within_ten_percent(spark, small):
    got = {r["month"]: r["distinct_routes_estimate"] for r in jobs.approx_distinct_routes_by_month(spark, small).collect()}
    sql = PARSED_TRIPS_SQL + """ SELECT m, count(DISTINCT (pickup_location, dropoff_location)) FROM t
        WHERE m IS NOT NULL AND pickup_location IS NOT NULL AND dropoff_location IS NOT NULL GROUP BY 1"""
    exact = dict(connect(small).sql(sql).fetchall())
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.1 * n


def test_heavy_hitters_with_low_support_are_exact(spark, small):
    got = {(r[0], r[1]): r[2] for r in jobs.approx_heavy_hitter_zone_routes(spark, small, 0.001).collect()}
    trips = spark.read.parquet(f"{small}/trip_records.parquet")
    n = trips.count()
    counts = trips.groupBy("pickup_location", "dropoff_location").count().collect()
    expected = {(r[0], r[1]): r[2] for r in counts if r[2] >= 0.001 * n}
    assert got == expected


def test_sample_is_reproducible_and_sized(spark, small):
    a = jobs.stratified_trip_sample(spark, small, 0.1, seed=7)
    rows, splits = sorted(map(tuple, a.collect()), key=repr), a.rdd.getNumPartitions()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        b = jobs.stratified_trip_sample(spark, small, 0.1, seed=7)
        assert b.rdd.getNumPartitions() > splits
        assert sorted(map(tuple, b.collect()), key=repr) == rows
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    trips = spark.read.parquet(f"{small}/trip_records.parquet")

    def strata(df):
        t = with_request_fields(df)
        return {tuple(r[:2]): r[2] for r in t.groupBy("business", request_month()).count().collect()}

    full, sample = strata(trips), strata(a)
    for key, n in full.items():
        k = sample.get(key, 0)
        assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


def test_outliers_have_positive_spread(spark, small):
    rows = jobs.pay_rate_outliers(spark, small).collect()
    assert rows and all(r["group_mad"] > 0 for r in rows)
    assert all(abs(r["hourly_rate"] - r["group_median"]) > 5 * r["group_mad"] for r in rows)


def test_clusters_and_forecast_cover_their_groups(spark, small):
    clusters = jobs.zone_demand_clusters(spark, small, k=4).collect()
    assert clusters and {r["cluster"] for r in clusters} <= set(range(4))
    forecast = jobs.daily_demand_forecast(spark, small).collect()
    per_borough = {}
    for r in forecast:
        per_borough.setdefault(r["pickup_borough"], []).append(r["forecast_date"])
    assert all(len(days) == 7 for days in per_borough.values())
    assert all(r["forecast_trips"] >= 0 for r in forecast)


def test_quantile_columns_ordered(spark, small):
    rows = jobs.approx_pay_quantiles_by_time_of_day(spark, small).collect()
    assert rows
    for r in rows:
        assert r["p25_pay"] <= r["p50_pay"] <= r["p75_pay"] <= r["p95_pay"]


def test_dropoff_distinct_estimates(spark, small):
    got = jobs.approx_distinct_dropoff_zones_by_pickup_borough(spark, small)

    trips = spark.read.parquet(f"{small}/trip_records.parquet")
    zones = spark.read.parquet(f"{small}/zone_lookup.parquet")
    t = with_zones(with_request_fields(trips), zones, roles=("pickup",)).where(F.col(REQUEST_DATE).isNotNull())
    truth = {
        (r[0], r[1]): r[2]
        for r in t.groupBy(request_month(), "Pickup_Borough").agg(F.count_distinct("dropoff_location")).collect()
    }
    est = {(r[0], r[1]): r[2] for r in got.collect()}
    assert set(est) == set(truth)
    for key, n in truth.items():
        assert abs(est[key] - n) <= 0.1 * n


def test_forecast_on_a_held_out_week(spark, data_root):
    import datetime as dt

    from tripcraft.plans import models

    data_dir = f"{data_root}/sf0.01"
    trips = spark.read.parquet(f"{data_dir}/trip_records.parquet")
    zones = spark.read.parquet(f"{data_dir}/zone_lookup.parquet")
    forecast = models.daily_demand_forecast(trips, zones, end=dt.date(2023, 5, 24))
    t = with_zones(with_request_fields(trips), zones, roles=("pickup",))
    actual = (
        t.where(F.col(REQUEST_DATE).between(dt.date(2023, 5, 25), dt.date(2023, 5, 31)))
        .groupBy(F.col("Pickup_Borough").alias("pickup_borough"), F.col(REQUEST_DATE).alias("forecast_date"))
        .count()
    )
    joined = forecast.join(actual, ["pickup_borough", "forecast_date"]).where("count >= 20").collect()
    assert joined
    errors = [abs(r["forecast_trips"] - r["count"]) / r["count"] for r in joined]
    assert sum(errors) / len(errors) < 0.5


def test_clusters_are_reproducible(spark, data_root):
    first = {r["location_id"]: r["cluster"] for r in jobs.zone_demand_clusters(spark, f"{data_root}/sf0.01", 4).collect()}
    second = {r["location_id"]: r["cluster"] for r in jobs.zone_demand_clusters(spark, f"{data_root}/sf0.01", 4).collect()}
    assert first == second
    ids = {r[0] for r in spark.read.parquet(f"{data_root}/sf0.01/zone_lookup.parquet").select("LocationID").collect()}
    assert set(first) <= ids


def test_pay_quantiles_within_rank_bound(spark, small):
    got = {(r["business"], r["time_of_day"]): r for r in jobs.approx_pay_quantiles_by_time_of_day(spark, small).collect()}
    sql = PARSED_TRIPS_SQL + " SELECT business, time_of_day, CAST(pay AS DOUBLE) AS p FROM t WHERE pay IS NOT NULL"
    exact = connect(small).sql(sql).df()
    groups = exact.groupby(["business", "time_of_day"], dropna=False)["p"]
    assert len(got) == groups.ngroups
    for (business, label), values in groups:
        key = (None if pd.isna(business) else business, None if pd.isna(label) else label)
        row = got[key]
        v = np.sort(values.to_numpy())
        n = len(v)
        assert row["n_values"] == n
        for p, col in [(0.25, "p25_pay"), (0.5, "p50_pay"), (0.75, "p75_pay"), (0.95, "p95_pay")]:
            ranks = np.nonzero(v == row[col])[0] + 1
            assert ranks.size > 0 and min(abs(ranks - math.ceil(p * n))) <= 0.01 * n + 1e-9


def test_borough_hour_wait_percentiles_within_rank_bound(spark, small):
    from tripcraft.plans.common import ZONED_TRIPS_SQL

    got = {
        (r["pickup_borough"], r["local_hour"]): r
        for r in jobs.wait_percentiles_by_borough_and_hour(spark, small).collect()
    }
    sql = ZONED_TRIPS_SQL + """
        SELECT pb, CAST(hour(timezone('America/New_York', to_timestamp(secs))) AS INTEGER) AS h, CAST(wait AS DOUBLE) AS w
        FROM e WHERE secs IS NOT NULL AND wait IS NOT NULL"""
    exact = connect(small).sql(sql).df()
    groups = exact.groupby(["pb", "h"], dropna=False)["w"]
    assert len(got) == groups.ngroups
    for (borough, hour), values in groups:
        row = got[(None if pd.isna(borough) else borough, int(hour))]
        v = np.sort(values.to_numpy())
        n = len(v)
        assert row["n_values"] == n
        for p, col in [(0.5, "p50_wait"), (0.9, "p90_wait")]:
            ranks = np.nonzero(v == row[col])[0] + 1
            assert ranks.size > 0 and min(abs(ranks - math.ceil(p * n))) <= 0.01 * n + 1e-9


def test_outliers_are_exact(spark, small):
    from collections import defaultdict
    from fractions import Fraction
    from statistics import median

    from tripcraft.functions.parsing import numeral

    trips = spark.read.parquet(f"{small}/trip_records.parquet")
    groups = defaultdict(list)
    for business, time_of_day, rate in trips.select("business", "time_of_day", numeral("hourly_rate")).collect():
        if rate is not None:
            groups[business, time_of_day].append(Fraction(rate))
    expected = 0
    for rates in groups.values():
        middle = median(rates)
        spread = median(abs(rate - middle) for rate in rates)
        expected += sum(spread > 0 and abs(rate - middle) > 5 * spread for rate in rates)
    assert jobs.pay_rate_outliers(spark, small).count() == expected


def test_a_rate_at_the_limit_is_no_outlier(spark, make_trips):
    from tripcraft.plans.statistics import pay_rate_outliers

    rates = ["-1.1", "0.1", "0.2", "0.3", "0.4", "0.8", "0.81"]
    # The median is 0.3 and the median distance from it 0.2.
    found = pay_rate_outliers(make_trips([{"hourly_rate": rate} for rate in [*rates, "x", None]]), k=2.5)
    assert [row["hourly_rate"] for row in found.collect()] == [-1.1, 0.81]


def test_forecast_follows_the_data_and_reads_all_of_it(spark, make_trips, make_zones):
    from datetime import date

    from tripcraft.plans.models import daily_demand_forecast

    day, monday = 86400, 1672617600  # 2 January 2023
    rows = [{"date": str(monday + day * n)} for n in range(70) for _ in range(20 if n < 7 else 10)]
    misdated = [{"date": str(monday + 400 * day)}, {"date": "0"}]
    zones = make_zones([("1", "Queens", "A", "x")])
    got = daily_demand_forecast(make_trips(rows + misdated), zones).orderBy("forecast_date").collect()
    assert [row["forecast_date"] for row in got] == [date(2023, 3, 13 + n) for n in range(7)]
    assert all(10 < row["forecast_trips"] < 12 for row in got)
    assert daily_demand_forecast(make_trips([]), zones).count() == 0


def test_unsettled_ranks_are_an_error(spark, small):
    from tripcraft.plans.graph import zone_pagerank

    trips, zones = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("trip_records", "zone_lookup"))
    with pytest.raises(RuntimeError, match="still moved"):
        zone_pagerank(trips, zones, max_iterations=1)
