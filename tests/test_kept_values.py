"""Values and rows that must not get lost on the way. The zones and trips here are made up for the tests."""

import pytest

from tests.conftest import ZONE_SCHEMA
from tripcraft.operators.lookup import check_zones
from tripcraft.sources.files import write_csv, write_single_csv


def test_csv_keeps_blanks_and_quotes(spark, tmp_path):
    values = [(" Uber ", 'a "b"'), ("night ", "x,y"), (None, "z")]
    df = spark.createDataFrame(values, "a string, b string")
    for write, name in ((write_csv, "parts"), (write_single_csv, "single")):
        path = str(tmp_path / name)
        write(df, path, **({"header": True} if write is write_csv else {}))
        back = spark.read.options(header=True, escape='"').csv(path)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(values, key=str)


def test_replaced_zone_file_is_checked_again(spark, tmp_path):
    path = str(tmp_path / "zones.parquet")
    zones = spark.createDataFrame([("1", "Queens", "A", "x"), (None, None, None, None)], ZONE_SCHEMA)
    zones.coalesce(1).write.parquet(path)
    assert check_zones(spark.read.parquet(path)).rows == 2
    zones.union(zones).coalesce(1).write.mode("overwrite").parquet(path)
    with pytest.raises(ValueError, match="repeats LocationID"):
        check_zones(spark.read.parquet(path))
