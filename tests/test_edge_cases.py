"""Hand-made rows pinning the reading rules and boundary behaviour of the analyses.

All trip and zone rows here are made up for the tests.
"""

import datetime as dt

import pytest

from tripcraft.functions.parsing import epoch_seconds, local_date, request_date, to_decimal, year_month
from tripcraft.operators.lookup import check_zones
from tripcraft.plans import  quality
from tripcraft.sources.files import read_zones, run_stamp, write_csv, write_single_csv

ZONES = [
    ("1", "Brooklyn", "Park Slope", "Boro Zone"),
    ("2", "Staten Island", "Arden Heights", "Boro Zone"),
    ("3", "Queens", "JFK Airport", "Airports"),
    ("4", "Manhattan", "Alphabet City", "Yellow Zone"),
]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_numeral_rules(spark):
    values = ["12", " 7.25 ", "-3.5", "+4", "1,204.50", "3.40 mi", "NaN", "1e5", "", "-", None, "\t8\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(to_decimal("v")).collect()]
    expected = [12, 7.25, -3.5, 4, None, None, None, None, None, None, None, 8]
    assert [None if g is None else float(g) for g in got] == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("86400.0", dt.date(1970, 1, 2)),
        ("86400", dt.date(1970, 1, 2)),
        (" 86400 ", dt.date(1970, 1, 2)),
        ("x", None),
        ("NaN", None),
        ("", None),
        ("-1", dt.date(1969, 12, 31)),
        ("99999999999999", None),
        ("1672531200", dt.date(2023, 1, 1)),
        ("1672531199.9", dt.date(2022, 12, 31)),
        ("007", dt.date(1970, 1, 1)),
    ],
)
def test_epoch_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "date string")
    assert df.select(request_date("date")).first()[0] == expected


def test_date_zone_is_a_parameter_not_the_session(spark):
    df = spark.createDataFrame([("1672531200",)], "date string")
    secs = epoch_seconds("date")
    utc, ny = df.select(local_date(secs, "UTC"), local_date(secs, "America/New_York")).first()
    assert utc == dt.date(2023, 1, 1)
    assert ny == dt.date(2022, 12, 31)


def test_year_month_of_missing_date_is_null(spark):
    df = spark.createDataFrame([(dt.date(2023, 3, 9),), (None,)], "d date")
    assert [r[0] for r in df.select(year_month("d")).collect()] == ["2023-03", None]


def test_repeated_zone_id_is_rejected(make_trips, make_zones):
    zones = make_zones([ZONES[0], ZONES[0]])
    with pytest.raises(ValueError, match="repeats LocationID"):
        check_zones(zones)
    issues = rows(quality.zone_lookup_issues(zones))
    assert ("1", "duplicate_id", 2) in issues


def test_zone_csv_headers_bind_by_name(spark, tmp_path):
    standard = tmp_path / "standard.csv"
    standard.write_text("LocationID,Borough,Zone,service_zone\n1,EWR,Newark Airport,EWR\n")
    reordered = tmp_path / "reordered.csv"
    reordered.write_text("Zone,Service Zone,LocationID,Borough\nNewark Airport,EWR,1,EWR\n")
    assert rows(read_zones(spark, str(standard))) == rows(read_zones(spark, str(reordered)))


def test_csv_writers(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    single = write_single_csv(df, str(tmp_path / "single"))
    parts = [p for p in (tmp_path / "single").iterdir() if p.name.endswith(".csv")]
    assert len(parts) == 1 and parts[0].read_text().splitlines()[0] == "n,s"
    with pytest.raises(Exception):
        write_single_csv(df, single)
    folder = write_csv(df, str(tmp_path / "plain"))
    write_csv(df, folder)
    assert spark.read.csv(folder).count() == 2


def test_run_stamp_format():
    assert run_stamp(dt.datetime(2023, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)) == "20230101T120000Z"


def test_zone_check_is_redone_for_new_files(spark, tmp_path, make_zones):
    path = str(tmp_path / "zones")
    make_zones(ZONES).write.parquet(path)
    assert check_zones(spark.read.parquet(path)).rows == 4
    assert check_zones(spark.read.parquet(path)).rows == 4
    make_zones([ZONES[0], ZONES[0]]).write.mode("overwrite").parquet(path)
    with pytest.raises(ValueError, match="repeats LocationID"):
        check_zones(spark.read.parquet(path))


def test_object_store_settings():
    from tripcraft.sources.files import object_store_conf

    # Made-up endpoint and credentials.
    conf = object_store_conf("http://store.example:9000", "made-up-key", "made-up-secret", tls=False)
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store.example:9000"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"


def test_late_file_boundary(spark, make_trips):
    from tripcraft.plans import deliveries

    # Made-up manifest: January files landing 7 and 8 days after 31 January.
    files = spark.createDataFrame(
        [
            (1, "a.csv", "Uber", "2023-01", dt.datetime(2023, 2, 7, 23, 0, tzinfo=dt.timezone.utc), 1, 10),
            (2, "b.csv", "Uber", "2023-01", dt.datetime(2023, 2, 8, 1, 0, tzinfo=dt.timezone.utc), 1, 10),
        ],
        "file_id bigint, file_path string, business string, period string, landed_at timestamp, "
        "declared_rows bigint, byte_size bigint",
    )
    trips = make_trips([{"file_id": 1}, {"file_id": 2, "driver_total_pay": "5.00"}, {"file_id": 3}])
    latency = {r["file_id"]: (r["days_after"], r["late"]) for r in deliveries.file_landing_latency(files).collect()}
    assert latency == {1: (7, False), 2: (8, True)}
    (row,) = deliveries.late_file_impact(trips, files).collect()
    assert (row["business_month"], row["trip_count"], row["late_trips"]) == ("Uber-1", 2, 1)
    assert (row["total_driver_pay"], row["late_driver_pay"], row["late_share"]) == (17.0, 5.0, 0.5)
