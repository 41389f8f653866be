"""Files in and out: CSV trips and zones, the month-partitioned table, the report run."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tripcraft import jobs
from tripcraft.sources.files import read_table, read_trips, write_csv


def test_month_table_rerun_replaces_rows(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    path = str(tmp_path / "by_month")
    first = jobs.enriched_trips_by_month_table(spark, data_dir, path).count()
    second = jobs.enriched_trips_by_month_table(spark, data_dir, path).count()
    assert first == second == read_table(spark, data_dir, "trip_records").count()
    months = {p.name for p in Path(path).iterdir() if p.name.startswith("year_month=")}
    assert "year_month=2023-01" in months and "year_month=__HIVE_DEFAULT_PARTITION__" in months


def test_written_outputs(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    out = str(tmp_path / "totals")
    jobs.monthly_business_totals(spark, data_dir, output=out)
    parts = [p for p in Path(out).iterdir() if p.name.endswith(".csv")]
    assert len(parts) == 1
    with pytest.raises(Exception):
        jobs.monthly_business_totals(spark, data_dir, output=out)
    when = dt.datetime(2023, 5, 1, 8, 30, 0, tzinfo=dt.timezone.utc)
    jobs.january_daily_wait(spark, data_dir, output_prefix=str(tmp_path / "wait"), when=when)
    folder = tmp_path / "wait_20230501T083000Z"
    lines = [ln for p in folder.iterdir() if p.name.endswith(".csv") for ln in p.read_text().splitlines()]
    assert lines and not lines[0].startswith("day")
    jobs.january_daily_wait(spark, data_dir, output_prefix=str(tmp_path / "wait"), when=when)


def test_merge_output_and_quarantine_split(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    total = read_table(spark, data_dir, "trip_records").count()
    jobs.merge_trips_zones(spark, data_dir, output_prefix=str(tmp_path / "merged"))
    (folder,) = [p for p in tmp_path.iterdir() if p.name.startswith("merged_")]
    back = read_trips(spark, str(folder), fmt="csv", multiline=True)
    assert back.count() == total
    quarantined = jobs.quarantine_invalid_trips(spark, data_dir, output=str(tmp_path / "split"))
    accepted = spark.read.parquet(str(tmp_path / "split" / "accepted"))
    held = spark.read.parquet(str(tmp_path / "split" / "quarantined"))
    assert accepted.count() + held.count() == total
    assert held.count() == quarantined.count()
    assert accepted.columns == read_table(spark, data_dir, "trip_records").columns
    assert held.where(F.size("reasons") == 0).count() == 0


def test_dropped_deliveries_partition_the_manifest(spark, data_root, tmp_path):
    from tripcraft.plans import deliveries

    data_dir = f"{data_root}/sf0.01"
    trips = read_table(spark, data_dir, "trip_records")
    files = read_table(spark, data_dir, "trip_files")
    dropped = {r["file_id"]: r for r in deliveries.dropped_deliveries(trips, files).collect()}
    kept_rows = deliveries.dedup_resent_files(trips, files)
    kept_ids = {r[0] for r in kept_rows.select("file_id").distinct().collect()}
    assert dropped and not (set(dropped) & kept_ids)
    paths = {r["file_path"] for r in files.collect()}
    assert len(paths) == files.count() - len(dropped)
    loaded = {r[0]: r[1] for r in trips.groupBy("file_id").count().collect()}
    assert all(r["row_count"] == loaded.get(fid, 0) for fid, r in dropped.items())
    out = str(tmp_path / "dropped")
    jobs.dedup_resent_files(spark, data_dir, dropped_output=out)
    assert spark.read.option("header", True).csv(out).count() == len(dropped)


def test_report_write_paths(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    ranking = jobs.top_dropoff_boroughs(spark, data_dir, output=str(tmp_path / "ranking"))
    assert spark.read.option("header", True).csv(str(tmp_path / "ranking")).count() == ranking.count()
    for job, name in [(jobs.monthly_trip_counts, "counts"), (jobs.monthly_driver_pay, "pay")]:
        result = job(spark, data_dir, output=str(tmp_path / name))
        parts = [p for p in (tmp_path / name).iterdir() if p.name.endswith(".csv")]
        assert len(parts) == 1
        assert spark.read.option("header", True).csv(str(tmp_path / name)).count() == result.count()


def test_every_value_survives_a_csv_file(spark, data_root, tmp_path):
    trips = read_table(spark, f"{data_root}/sf0.01", "trip_records").drop("file_id", "loaded_at")
    write_csv(trips, str(tmp_path / "trips.csv"), header=True)
    back = read_trips(spark, str(tmp_path / "trips.csv"), multiline=True)
    # An empty text is written as "" and a NULL as nothing.
    assert_same_rows(back.collect(), trips.collect())


def test_a_large_csv_file_without_line_breaks_in_fields_is_split(spark, tmp_path, make_trips):
    trips = make_trips([{}] * 2000).drop("file_id", "loaded_at").coalesce(1)
    write_csv(trips, str(tmp_path / "trips.csv"), header=True)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        back = read_trips(spark, str(tmp_path / "trips.csv"), multiline=False)
        assert back.rdd.getNumPartitions() > 1
        assert back.count() == 2000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_reports_run_on_a_folder_of_csv_files(spark, tmp_path, make_trips, make_zones, capsys):
    from tripcraft.__main__ import main

    trips = make_trips([{"request_to_pickup": "250", "date": "1675252800"}, {"date": "1675339200"}])
    write_csv(trips.drop("file_id", "loaded_at"), str(tmp_path / "trip_records.csv"), header=True)
    zones = make_zones([("1", "Queens", "A", "x"), ("2", "Bronx", "B", "y")])
    write_csv(zones.withColumnRenamed("service_zone", "Service Zone"), str(tmp_path / "zone_lookup.csv"), header=True)
    assert jobs.top_pickup_boroughs(spark, str(tmp_path)).collect()[0]["trip_count"] == 2
    out = str(tmp_path / "days")
    assert main(["long_wait_days", str(tmp_path), "--set", "month=2", "--set", "threshold=240", "--output", out]) == 0
    assert spark.read.csv(out, header=True).count() == 1
    with pytest.raises(SystemExit):
        main(["long_wait_days", str(tmp_path), "--set", "months=2"])
    assert "threshold" in capsys.readouterr().err


@pytest.mark.parametrize(
    "job",
    [
        "merge_trips_zones",
        "monthly_trip_counts",
        "monthly_driver_pay",
        "monthly_business_totals",
        "top_dropoff_boroughs",
        "january_daily_wait",
        "dedup_resent_files",
        "quarantine_invalid_trips",
    ],
)
def test_reports_write_their_files_without_being_told_where(spark, data_root, job):
    data_dir = f"{data_root}/sf0.001"
    made = Path(jobs.state_dir(spark, job, data_dir))
    before = set(made.glob("*"))
    result = getattr(jobs, job)(spark, data_dir)
    (folder,) = set(made.glob("*")) - before
    if job == "quarantine_invalid_trips":
        written = spark.read.parquet(f"{folder}/quarantined")
    else:
        written = spark.read.csv(str(folder), header=job != "january_daily_wait", escape='"', multiLine=True)
    if job == "dedup_resent_files":
        assert written.columns == ["file_id", "file_path", "row_count"]
    else:
        assert written.count() == result.count() > 0
