"""Distinct trips per month from stored summaries, without reading old trips again.

Each delivery leaves a small summary per business and month: its number of rows
and a sketch of the trips in it. Sketches of any deliveries can be merged, and a
trip that came in several of them still counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripcraft.functions.parsing import trip_fingerprint
from tripcraft.plans.common import request_month, with_request_fields

#: Each sketch has 2 to this power registers: about 0.8 % standard error from at most 16 kB.
SKETCH_SIZE = 14
# New deliveries of at most this many files are listed in the filter of the trip
# scan, so that only row groups with these files are read.
MAX_LISTED_FILES = 10_000

SUMMARY_SCHEMA = "file_id bigint, business string, month int, row_count bigint, trips binary"


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The summaries of all deliveries so far, one row per delivery, business and month."""
    try:
        found = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    # A stop between the files of one write can leave a delivery that the next run adds again.
    return found.dropDuplicates(["file_id", "business", "month"])


def summarise_new_deliveries(trips: DataFrame, path: str) -> int:
    """Add the summaries of deliveries that have none yet; returns how many there were."""
    spark = trips.sparkSession
    known = stored_summaries(spark, path).select("file_id").distinct()
    new = trips.select("file_id").distinct().join(known, "file_id", "left_anti").checkpoint()
    number = new.count()
    if not number:
        return 0
    if number <= MAX_LISTED_FILES:
        trips = trips.where(F.col("file_id").isin([row.file_id for row in new.collect()]))
    else:
        trips = trips.join(new, "file_id", "left_semi")
    summaries = (
        with_request_fields(trips.withColumn("_trip", trip_fingerprint()))
        .groupBy("file_id", "business", request_month().alias("month"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.hll_sketch_agg("_trip", SKETCH_SIZE).alias("trips"))
    )
    summaries.write.mode("append").parquet(path)
    return number


def distinct_trips_by_month(summaries: DataFrame, file_ids: list[int] | None = None) -> DataFrame:
    """Rows and estimated distinct trips per business and month over some deliveries, by default all."""
    if file_ids is not None:
        summaries = summaries.where(F.col("file_id").isin(file_ids))
    return summaries.groupBy("business", "month").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("trips")).cast("double").alias("distinct_trips_estimate"),
    )
