"""Rides under way, free cars, clean trips and their files against plain versions and awkward values. All trips are made up."""

import random

import pytest

from tests.oracle import assert_same_rows
from tripcraft import jobs
from tripcraft.functions.parsing import TRIP_FIELDS
from tripcraft.plans import cleaning, deliveries, fares, fleet
from tripcraft.sources import csv_lines
from tripcraft.sources.files import enable_checkpoints, read_table, read_trips, write_csv

ZONES = [("1", "Queens", "Astoria", "Boro Zone"), ("2", "Bronx", "Norwood", "Boro Zone"), ("3", None, None, None)]


@pytest.fixture(autouse=True)
def checkpoints(spark):
    enable_checkpoints(spark)


def seconds(rows, *names):
    return [tuple(int(value.timestamp()) if hasattr(value, "timestamp") else value for value in (row[name] for name in names)) for row in rows]


def made_up_rides(count, span):
    draw = random.Random(7)
    return [
        {
            "date": str(draw.randrange(span)), "request_to_pickup": str(draw.choice([0, 5, 300.9])), "total_ride_time": str(draw.choice([1, 40, 900, 20_000])),
            "pickup_location": draw.choice(["1", "2", "x", None]), "dropoff_location": draw.choice(["1", "1", "2", None]),
            "driver_total_pay": str(i),
        }
        for i in range(count)
    ]


def test_peaks_equal_a_count_of_every_second(make_trips):
    rows = made_up_rides(150, 40_000)
    # Rides that last for hours and over the new year, copies, and rides without a usable time.
    rows += [{"date": "3000", "request_to_pickup": "0", "total_ride_time": "30000.7"}, {"date": "-7300", "request_to_pickup": "0", "total_ride_time": "90000"}]
    rows += rows[:5] + [{"date": "10", "total_ride_time": "0.9"}, {"date": "x"}, {"date": "10", "request_to_pickup": "-1"}, {"date": "12", "total_ride_time": "9" * 30}]
    rides = {}
    for row in rows:
        try:
            begin = int(float(row["date"])) + int(float(row.get("request_to_pickup", "200")))
            length = int(float(row.get("total_ride_time", "600")))
        except ValueError:
            continue
        if length >= 1 and float(row.get("request_to_pickup", "200")) >= 0:
            rides[tuple(sorted(row.items(), key=str))] = (begin, min(begin + length, 200_000))
    expected = []
    for hour in sorted({begin // 3600 for begin, _ in rides.values()}):
        counts = [sum(begin <= s < end for begin, end in rides.values()) for s in range(hour * 3600, hour * 3600 + 3600)]
        begun = sum(begin // 3600 == hour for begin, _ in rides.values())
        expected.append((hour * 3600, begun, max(counts), hour * 3600 + counts.index(max(counts))))
    found = fleet.peak_rides_by_hour(make_trips(rows)).collect()
    assert sorted(seconds(found, "hour_start", "rides_begun", "peak_rides", "peak_time")) == expected


def test_last_dropoff_is_carried_over_any_number_of_stretches(make_trips):
    rows = made_up_rides(200, 90_000)
    ends = [
        (row["dropoff_location"], int(row["date"]) + int(float(row["request_to_pickup"])) + int(row["total_ride_time"])) for row in rows
    ]
    expected = []
    for row in rows:
        before = [end for zone, end in ends if zone is not None and zone == row["pickup_location"] and end < int(row["date"])]
        expected.append((row["pickup_location"], int(row["date"]), max(before, default=None)))
    for stretch in (60, 3600, 10**6):
        found = fleet.last_dropoff_before_request(make_trips(rows), stretch).collect()
        assert sorted(seconds(found, "pickup_location", "request_time", "last_dropoff_time"), key=str) == sorted(expected, key=str)


def test_car_balance_follows_daylight_saving(make_trips, make_zones):
    # New York clocks went from 02:00 to 03:00 on 12 March 2023, at 07:00 UTC.
    start = 1678604400
    rides = [{"date": str(start - 600), "request_to_pickup": "0", "total_ride_time": "1200", "pickup_location": "1", "dropoff_location": "2"}]
    rides += [{**rides[0], "dropoff_location": "nowhere"}]
    found = fleet.zone_car_balance_by_hour(make_trips(rides), make_zones(ZONES)).collect()
    assert sorted(map(tuple, found)) == [("1", "Astoria", 1, 2, 0, -2), ("2", "Norwood", 3, 0, 1, 1)]


def test_plans_keep_trips_spread(spark, data_root, capsys):
    data_dir = f"{data_root}/sf0.001"
    fleet.last_dropoff_before_request(read_table(spark, data_dir, "trip_records")).explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan and "SinglePartition" not in plan


def test_fare_index_holds_the_mix_of_routes(make_trips, make_zones):
    january, february = "1673000000", "1676000000"
    rows = [{"date": january, "passenger_fare": "10"}] * 3 + [{"date": january, "passenger_fare": "40", "dropoff_location": "1"}]
    # Only the dear route grows, and its fare doubles; the other is no longer travelled.
    rows += [{"date": february, "passenger_fare": "80", "dropoff_location": "1"}] * 9
    rows += [{"date": february, "passenger_fare": "5", "business": "Lyft"}, {"date": january, "passenger_fare": "n/a"}]
    found = fares.fare_index_by_month(make_trips(rows), make_zones(ZONES)).collect()
    assert sorted(map(tuple, found)) == [("Lyft", "2023-02", None, None), ("Uber", "2023-01", 100.0, 1.0), ("Uber", "2023-02", 200.0, 0.25)]


def test_every_subtotal_equals_its_own_grouping(make_trips, make_zones):
    trips = make_trips([{"business": b, "pickup_location": z, "passenger_fare": f} for b in ("Uber", None) for z in ("1", "2", "3", "?") for f in ("1.5", "x")])
    rows = fares.trip_totals_with_subtotals(trips, make_zones(ZONES)).collect()
    by_business = {row.business: row.trip_count for row in rows if (row.all_businesses, row.all_boroughs, row.all_months) == (False, True, True)}
    assert by_business == {"Uber": 8, None: 8}
    levels = {}
    for row in rows:
        levels.setdefault((row.all_businesses, row.all_boroughs, row.all_months), []).append(row.trip_count)
    assert len(levels) == 8 and {sum(counts) for counts in levels.values()} == {16}


def test_changes_of_a_resent_file_count_copies(spark, make_trips):
    old = [{"driver_total_pay": "1"}] * 3 + [{"driver_total_pay": "2"}, {"driver_total_pay": None}]
    new = [{"driver_total_pay": "1"}, {"driver_total_pay": None}, {"driver_total_pay": None}, {"driver_total_pay": "2"}]
    trips = make_trips(old, file_id=1).union(make_trips(new, file_id=2)).union(make_trips(new, file_id=3))
    files = spark.sql("select col1 file_id, 'a.csv' file_path, timestamp_seconds(col1) landed_at from values (1L), (2L), (3L)")
    found = deliveries.resent_file_changes(trips, files).select("new_file_id", "change", "copies", "driver_total_pay").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(2, "lost", 2, "1"), (2, "added", 1, None)], key=str)


def test_awkward_values_survive_csv_files(spark, tmp_path):
    values = [None, "", " lead", "trail ", "a,b", 'q"q', '"', "back\\slash", "\\", "l\nb", "l\r\nb", "\r", "é ü", "\x01", "﻿x", "NULL", '""', "#c"]
    rows = [tuple(values[(i + j) % len(values)] for j in range(len(TRIP_FIELDS))) for i in range(len(values))]
    trips = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in TRIP_FIELDS))
    write_csv(trips.select(*reversed(TRIP_FIELDS)).repartition(3), str(tmp_path / "t.csv"), header=True)
    assert sorted(map(tuple, read_trips(spark, str(tmp_path / "t.csv"), line_sep="\n").collect()), key=str) == sorted(rows, key=str)


def test_windows_line_ends_are_no_part_of_a_value(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes((",".join(TRIP_FIELDS) + "\r\n" + ",".join("x" * 15) + "\r\n").encode())
    assert [tuple(row) for row in read_trips(spark, str(tmp_path / "t.csv")).collect()] == [tuple("x" * 15)]


def test_handover_returns_the_stored_trips(spark, data_root):
    for folder in ("sf0.001", "odd"):
        trips = read_table(spark, f"{data_root}/{folder}", "trip_records").select(*TRIP_FIELDS)
        assert_same_rows(jobs.csv_trip_handover(spark, f"{data_root}/{folder}").collect(), trips.collect())


def test_clean_and_quarantined_trips_are_all_distinct_trips(spark, make_trips, make_zones, tmp_path):
    rows = [{}, {"business": "uber ", "file_id": 0}, {"business": "taxi"}, {"date": "1690000000"}, {"trip_length": "-1"}, {"pickup_location": "007"}]
    clean = cleaning.clean_trips(make_trips(rows), make_zones(ZONES), str(tmp_path))
    assert [(row.business, row.pickup_zone, row.file_id) for row in clean.collect()] == [("Uber", "Astoria", 0)]
    reasons = [row.reasons for row in spark.read.parquet(str(tmp_path / "quarantined")).collect()]
    assert sorted(reasons) == [["business"], ["date"], ["pickup_zone"], ["trip_length"]]


def test_daily_drops_add_only_unknown_trips_and_only_once(spark, make_trips, make_zones, tmp_path):
    known = make_trips([{"driver_total_pay": "1", "hourly_rate": ""}])
    values = known.select(*TRIP_FIELDS).first().asDict()

    def line(**changed):
        return ",".join({**values, **changed}[name] for name in TRIP_FIELDS)

    lines = [",".join(TRIP_FIELDS), line(business="UBER"), line(driver_total_pay="2"), line(driver_total_pay="2", time_of_day="Morning "), "", line(trip_length="x")]
    raw = spark.createDataFrame([("a.csv", i + 1, text) for i, text in enumerate(lines)], "file_name string, line_no bigint, line string")
    drops, rejects = csv_lines.parse_csv_lines(raw), csv_lines.csv_line_rejects(raw)
    for _ in range(2):
        found = cleaning.load_new_trips(drops, rejects, known, make_zones(ZONES), str(tmp_path)).collect()
        assert [(row.file_name, row.line_no, row.driver_total_pay) for row in found] == [("a.csv", 3, 2.0)]
        assert [row.reasons for row in spark.read.parquet(str(tmp_path / "quarantined")).collect()] == [["trip_length"]]
        assert [row.reason for row in spark.read.parquet(str(tmp_path / "rejected_lines")).collect()] == ["blank"]
