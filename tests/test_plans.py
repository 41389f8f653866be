"""Physical plans: lookups broadcast, filters and columns reach the scan, no Python in the hot path."""

import pytest
from tripcraft import jobs
from tripcraft.plans import daily, quality
from tripcraft.sources.files import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def over_trips(report):
    return lambda spark, folder: report(read_table(spark, folder, "trip_records"))


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "job",
    [
        jobs.time_of_day_averages,
        jobs.daily_trips_rolling_7d,
        jobs.trip_quality_report,
    ],
)
def test_trip_only_reports_have_no_join_and_no_python(spark, small, job):
    text = plan(job(spark, small))
    assert "Join" not in text
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize(
    "job",
    [jobs.top_pickup_boroughs, jobs.top_earning_routes, jobs.top_routes_by_business, jobs.merge_trips_zones],
)
def test_zone_lookups_are_broadcast(spark, small, job):
    text = plan(job(spark, small))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_label_filter_is_pushed_into_the_scan(spark, small):
    text = plan(jobs.evening_trips_by_borough(spark, small))
    assert "PushedFilters: [IsNotNull(time_of_day), EqualTo(time_of_day,evening)]" in text


def test_top_k_is_bounded(spark, small):
    assert "TakeOrderedAndProject" in plan(jobs.top_earning_routes(spark, small))


@pytest.mark.parametrize(
    "job",
    [
        jobs.merge_trips_zones,
        jobs.top_pickup_boroughs,
        jobs.top_earning_routes,
        jobs.time_of_day_averages,
        jobs.earnings_per_mile_by_time_of_day,
        jobs.borough_time_counts_in_range,
        jobs.evening_trips_by_borough,
        jobs.brooklyn_to_staten_island_count,
        jobs.top_routes_by_business,
        jobs.trip_quality_report,
        jobs.normalize_trip_labels,
        jobs.fare_consistency_check,
        over_trips(daily.day_over_day_trip_change),
    ],
)
def test_one_trip_scan_per_report(spark, small, job):
    text = plan(job(spark, small))
    assert text.count("trip_records.parquet") == 1


def test_exact_copies_get_more_tasks_with_more_rows(spark, make_trips, monkeypatch):
    # Made-up trips: 200 different ones, each delivered twice.
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 4)
    found = quality.dedup_exact_rows(make_trips([{"date": str(i)} for i in range(200)] * 2))
    assert found.rdd.getNumPartitions() == 100
    assert found.groupBy("copies").count().collect() == [(2, 200)]
