import datetime as dt
import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tripcraft-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        # A non-UTC session zone: no result may depend on it.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


TRIP_DEFAULTS = {
    "business": "Uber",
    "pickup_location": "1",
    "dropoff_location": "2",
    "trip_length": "2.00",
    "request_to_pickup": "200",
    "total_ride_time": "600",
    "on_scene_to_pickup": "30",
    "on_scene_to_dropoff": "630",
    "time_of_day": "morning",
    "date": "1672574400",
    "passenger_fare": "20.00",
    "driver_total_pay": "12.00",
    "rideshare_profit": "8.00",
    "hourly_rate": "68.57",
    "dollars_per_mile": "6.00",
}

TRIP_SCHEMA = (
    ", ".join(f"{name} string" for name in TRIP_DEFAULTS) + ", file_id bigint, loaded_at timestamp"
)

ZONE_SCHEMA = "LocationID string, Borough string, Zone string, service_zone string"


@pytest.fixture(scope="session")
def make_trips(spark):
    """Build a trip table from made-up rows: each row overrides the default fields."""

    def build(rows, file_id=1, loaded_at=dt.datetime(2023, 2, 1, 12, 0, 0)):
        data = []
        for row in rows:
            values = {**TRIP_DEFAULTS, **row}
            data.append(
                tuple(values[c] for c in TRIP_DEFAULTS)
                + (values.get("file_id", file_id), values.get("loaded_at", loaded_at))
            )
        return spark.createDataFrame(data, TRIP_SCHEMA)

    return build


@pytest.fixture(scope="session")
def make_zones(spark):
    """Build a zone lookup from (id, borough, zone, service zone) tuples."""

    def build(rows):
        return spark.createDataFrame(rows, ZONE_SCHEMA)

    return build
