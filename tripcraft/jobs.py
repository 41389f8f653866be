"""Runnable jobs: one function per report, taking a session and a data folder.

Each job reads the tables it needs from ``<data_dir>/<table>.parquet`` and
returns its result as a DataFrame. Jobs whose report is delivered as files
write them to ``output``, or else to a new folder of the work folder, and log
where. Jobs that must
keep state between runs (incremental loads, streams) keep it under the
session's shared work folder (``spark.checkpoint.dir``) unless told where.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripcraft.functions.parsing import LOAD_FIELDS, TRIP_FIELDS
from tripcraft.operators.lookup import check_zones
from tripcraft.plans import (
    boroughs,
    cleaning,
    daily,
    deliveries,
    enrich,
    fares,
    fleet,
    graph,
    ingest,
    models,
    monthly,
    quality,
    report,
    routes,
    sketches,
    statistics,
    time_of_day,
    waiting,
)
from tripcraft.sources import csv_lines
from tripcraft.sources.files import (
    enable_checkpoints,
    read_table,
    read_trips,
    read_zones,
    run_stamp,
    stamped_path,
    work_dir,
    write_csv,
    write_single_csv,
)

LOG = logging.getLogger(__name__)


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_records")


def _zones(spark: SparkSession, data_dir: str):
    return check_zones(read_table(spark, data_dir, "zone_lookup"))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_files")


def state_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A folder for ``job``'s state over ``data_dir`` inside the shared work folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{job}/{digest}"


def _new_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """A folder for the files of one run of ``job``."""
    return f"{state_dir(spark, job, data_dir)}/{run_stamp()}-{uuid4().hex[:8]}"


def _deliver_single_csv(result: DataFrame, job: str, data_dir: str, output: str | None) -> DataFrame:
    """Write a small report as one CSV file; the rows returned are those written."""
    spark = result.sparkSession
    enable_checkpoints(spark)
    result = result.checkpoint()
    LOG.info("wrote %s", write_single_csv(result, output or _new_folder(spark, job, data_dir)))
    return result


# -- enrichment ----------------------------------------------------------------


def merge_trips_zones(spark: SparkSession, data_dir: str, tz: str = "UTC", output_prefix: str | None = None) -> DataFrame:
    """Trips with pickup and drop-off zones and the request date, also written as CSV with
    a header (to ``<output_prefix>_<run time>`` if given); logs their number and schema."""
    trips = _trips(spark, data_dir)
    enriched = enrich.enrich_trips(trips, _zones(spark, data_dir), tz)
    folder = stamped_path(output_prefix) if output_prefix else _new_folder(spark, "merge_trips_zones", data_dir)
    written = Observation()
    write_csv(enriched.observe(written, F.count(F.lit(1)).alias("rows")), folder, mode="errorifexists", header=True)
    LOG.info("wrote %d enriched trips to %s; schema %s", written.get["rows"], folder, enriched.schema.simpleString())
    return enriched


def trip_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema and row count of the enriched trip table, one row per column."""
    trips = _trips(spark, data_dir)
    enriched = enrich.enrich_trips(trips, _zones(spark, data_dir))
    return enrich.table_summary(enriched, row_count=trips)


def unmatched_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips lacking a pickup or drop-off borough."""
    return enrich.unmatched_zone_trips(enrich.enrich_trips(_trips(spark, data_dir), _zones(spark, data_dir)))


def enriched_trips_by_month_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the enriched trips partitioned by year_month and return the written table."""
    path = path or state_dir(spark, "enriched_trips_by_month", data_dir)
    enriched = enrich.enrich_trips(_trips(spark, data_dir), _zones(spark, data_dir))
    enrich.write_by_month(enriched, path)
    written = spark.read.parquet(path)
    return written.select("year_month", *[c for c in written.columns if c != "year_month"])


# -- monthly totals ------------------------------------------------------------


def monthly_trip_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Trips per business and request month, also written as one CSV file with a header."""
    result = monthly.monthly_trip_counts(_trips(spark, data_dir))
    return _deliver_single_csv(result, "monthly_trip_counts", data_dir, output)


def monthly_platform_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact platform profit per business and request month."""
    return monthly.monthly_platform_profit(_trips(spark, data_dir))


def monthly_driver_pay(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Exact driver pay per business and request month, also written as one CSV file."""
    result = monthly.monthly_driver_pay(_trips(spark, data_dir))
    return _deliver_single_csv(result, "monthly_driver_pay", data_dir, output)


def monthly_business_totals(
    spark: SparkSession, data_dir: str, output: str | None = None, year: int | None = None
) -> DataFrame:
    """Trips, profit and pay per business and month in one pass, also written as one CSV file
    (failing if ``output`` exists). ``year`` keeps one calendar year."""
    result = monthly.monthly_totals(_trips(spark, data_dir), year=year)
    return _deliver_single_csv(result, "monthly_business_totals", data_dir, output)


def monthly_business_totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, profit and pay per business and calendar year-month."""
    return monthly.monthly_totals(_trips(spark, data_dir), by_year=True)


def business_monthly_series(
    spark: SparkSession, data_dir: str, business: str = "Uber", metric: str = "trip_count", match: str = "exact"
) -> DataFrame:
    """One business's monthly series of a metric, in month order."""
    return monthly.business_series(_trips(spark, data_dir), business, metric, match)


def driver_share_of_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver pay over passenger fare per business, month and time of day."""
    return monthly.driver_share_of_fare(_trips(spark, data_dir))


def monthly_business_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uber and Lyft trips per month and Lyft's share."""
    return monthly.monthly_business_share(_trips(spark, data_dir))


def profit_margin_by_business_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform profit over passenger fares per business and month."""
    return monthly.profit_margin(_trips(spark, data_dir))


def negative_profit_trips_by_business_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss-making trips per business and month."""
    return monthly.negative_profit_trips(_trips(spark, data_dir))


def fare_index_by_month(spark: SparkSession, data_dir: str, base_month: str = "2023-01") -> DataFrame:
    """Fares per business and month against a base month, with its mix of routes."""
    enable_checkpoints(spark)
    return fares.fare_index_by_month(_trips(spark, data_dir), _zones(spark, data_dir), base_month)


def trip_totals_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, fares and driver pay by business, pickup borough and month, with every subtotal."""
    return fares.trip_totals_with_subtotals(_trips(spark, data_dir), _zones(spark, data_dir))


# -- boroughs ------------------------------------------------------------------


def top_pickup_boroughs(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k busiest pickup boroughs per month, ties kept."""
    return boroughs.top_boroughs(_trips(spark, data_dir), _zones(spark, data_dir), "pickup", k)


def top_dropoff_boroughs(spark: SparkSession, data_dir: str, k: int = 5, output: str | None = None) -> DataFrame:
    """The k busiest drop-off boroughs per month, ties kept, also written to a CSV folder."""
    enable_checkpoints(spark)
    result = boroughs.top_boroughs(_trips(spark, data_dir), _zones(spark, data_dir), "dropoff", k).checkpoint()
    LOG.info("wrote %s", write_csv(result, output or _new_folder(spark, "top_dropoff_boroughs", data_dir), header=True))
    return result


def borough_time_counts_in_range(spark: SparkSession, data_dir: str, low: int = 1, high: int = 1000) -> DataFrame:
    """(pickup borough, time of day) groups with a trip count in [low, high]."""
    return boroughs.borough_counts_in_range(_trips(spark, data_dir), _zones(spark, data_dir), low, high)


def evening_trips_by_borough(spark: SparkSession, data_dir: str, time_of_day: str = "evening") -> DataFrame:
    """Trips per pickup borough for one time-of-day label."""
    return boroughs.borough_counts_at_time(_trips(spark, data_dir), _zones(spark, data_dir), time_of_day)


def borough_pickup_share_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup borough's share of its month's trips."""
    return boroughs.borough_pickup_share_per_month(_trips(spark, data_dir), _zones(spark, data_dir))


def hourly_pickup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup borough and New York local hour."""
    return boroughs.hourly_pickup_profile(_trips(spark, data_dir), _zones(spark, data_dir))


def service_zone_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and driver pay per pickup service zone and business."""
    return boroughs.service_zone_mix(_trips(spark, data_dir), _zones(spark, data_dir))


def avg_hourly_rate_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly rate and pay per pickup borough and business."""
    return boroughs.avg_hourly_rate_by_borough(_trips(spark, data_dir), _zones(spark, data_dir))


def wait_by_borough_and_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean waiting time per pickup borough and time-of-day label."""
    return boroughs.wait_by_borough_and_time_of_day(_trips(spark, data_dir), _zones(spark, data_dir))


def borough_pay_per_mile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver pay per mile by pickup borough and month."""
    return boroughs.borough_pay_per_mile_by_month(_trips(spark, data_dir), _zones(spark, data_dir))


def top_pickup_zones_per_borough(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k busiest pickup zones of each borough, ties kept."""
    return boroughs.top_pickup_zones_per_borough(_trips(spark, data_dir), _zones(spark, data_dir), k)


# -- routes --------------------------------------------------------------------


def top_earning_routes(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The k borough routes with the most driver pay."""
    return routes.top_earning_routes(_trips(spark, data_dir), _zones(spark, data_dir), k)


def top_routes_by_business(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest borough routes with Uber and Lyft counts."""
    return routes.top_routes_by_business(_trips(spark, data_dir), _zones(spark, data_dir), k)


def brooklyn_to_staten_island_trips(
    spark: SparkSession, data_dir: str, origin: str = "Brooklyn", destination: str = "Staten Island"
) -> DataFrame:
    """Every trip from one pickup borough to one drop-off borough."""
    return routes.trips_between(_trips(spark, data_dir), _zones(spark, data_dir), origin, destination)


def brooklyn_to_staten_island_count(
    spark: SparkSession, data_dir: str, origin: str = "Brooklyn", destination: str = "Staten Island"
) -> DataFrame:
    """The number of trips from one pickup borough to one drop-off borough."""
    return routes.count_trips_between(_trips(spark, data_dir), _zones(spark, data_dir), origin, destination)


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, pay and mean length per (pickup, drop-off) borough pair."""
    return routes.borough_flow_matrix(_trips(spark, data_dir), _zones(spark, data_dir))


def top_routes_per_month(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k busiest borough routes of each month, ties kept."""
    return routes.top_routes_per_month(_trips(spark, data_dir), _zones(spark, data_dir), k)


def top_zone_routes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k busiest zone-to-zone routes with pay and zone names."""
    return routes.top_zone_routes(_trips(spark, data_dir), _zones(spark, data_dir), k)


def intra_vs_inter_borough_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips within, across, or of unknown borough."""
    return routes.intra_vs_inter_borough(_trips(spark, data_dir), _zones(spark, data_dir))


def route_duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride time, length and speed per borough route and New York local hour."""
    return routes.route_duration_by_hour(_trips(spark, data_dir), _zones(spark, data_dir))


def airport_trips_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly airport trips by direction with mean fare and length."""
    return routes.airport_trips_summary(_trips(spark, data_dir), _zones(spark, data_dir))


# -- time of day and waiting ---------------------------------------------------


def avg_pay_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean driver pay per time-of-day label."""
    return time_of_day.avg_pay_by_time_of_day(_trips(spark, data_dir))


def avg_length_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip length per time-of-day label."""
    return time_of_day.avg_length_by_time_of_day(_trips(spark, data_dir))


def time_of_day_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pay and mean length per non-NULL label."""
    return time_of_day.time_of_day_averages(_trips(spark, data_dir))


def earnings_per_mile_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pay over mean length per non-NULL label."""
    return time_of_day.earnings_per_mile(_trips(spark, data_dir))


def time_of_day_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered labels against the New York local hour of request."""
    return time_of_day.label_check(_trips(spark, data_dir))


def january_daily_wait(
    spark: SparkSession,
    data_dir: str,
    month: int = 1,
    output_prefix: str | None = None,
    when: _dt.datetime | None = None,
) -> DataFrame:
    """Mean wait per day of a month, also written as CSV part files without a header (to
    ``<output_prefix>_<run time>`` if given, replacing a folder of the same name)."""
    enable_checkpoints(spark)
    result = waiting.daily_waiting_time(_trips(spark, data_dir), month).checkpoint()
    folder = stamped_path(output_prefix, when) if output_prefix else _new_folder(spark, "january_daily_wait", data_dir)
    LOG.info("wrote %s", write_csv(result, folder, mode="overwrite", header=False))
    return result


def long_wait_days(spark: SparkSession, data_dir: str, month: int = 1, threshold: float = 300) -> DataFrame:
    """Days of a month whose mean wait exceeds the threshold."""
    return waiting.long_wait_days(_trips(spark, data_dir), month, threshold)


def daily_wait_all_months(spark: SparkSession, data_dir: str, threshold: float = 300) -> DataFrame:
    """Trips and mean wait for every request date, flagged above the threshold."""
    return waiting.daily_wait_all_months(_trips(spark, data_dir), threshold)


def wait_zscore_anomaly_days(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """(borough, day) pairs whose mean wait is an outlier for the borough."""
    return waiting.wait_zscore_anomaly_days(_trips(spark, data_dir), _zones(spark, data_dir), threshold)


# -- cars and rides under way ----------------------------------------------------


def peak_rides_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most rides under way at once in each hour."""
    enable_checkpoints(spark)
    return fleet.peak_rides_by_hour(_trips(spark, data_dir))


def zone_car_balance_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides ending against rides beginning per zone and New York local hour."""
    return fleet.zone_car_balance_by_hour(_trips(spark, data_dir), _zones(spark, data_dir))


def last_dropoff_before_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, when a car last came free in its pickup zone."""
    return fleet.last_dropoff_before_request(_trips(spark, data_dir))


# -- daily series --------------------------------------------------------------


def daily_trips_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips per business with a trailing seven-day total."""
    return daily.daily_trips_rolling_7d(_trips(spark, data_dir))


def day_over_day_trip_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips with the change from the previous day."""
    return daily.day_over_day_trip_change(_trips(spark, data_dir))


def cumulative_driver_pay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily driver pay per business with the month-to-date total."""
    return daily.cumulative_driver_pay_by_month(_trips(spark, data_dir))


def weekday_weekend_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pay, length and wait on weekdays and weekends per business."""
    return daily.weekday_weekend_averages(_trips(spark, data_dir))


def trip_length_histogram(spark: SparkSession, data_dir: str, max_miles: int = 50) -> DataFrame:
    """Trips per business and one-mile length bucket."""
    return daily.trip_length_histogram(_trips(spark, data_dir), max_miles)


# -- quality -------------------------------------------------------------------


def zone_lookup_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of the zone lookup, found before it is joined."""
    return quality.zone_lookup_issues(read_table(spark, data_dir, "zone_lookup"))


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip field parsed to its type."""
    return quality.typed_trips(_trips(spark, data_dir))


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and unreadable values per trip field."""
    return quality.trip_quality_report(_trips(spark, data_dir))


def quarantine_invalid_trips(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Quarantined trips with their reasons; also writes the accepted and quarantined tables
    (``<output>/accepted``, ``<output>/quarantined``) and logs their counts."""
    trips, zones = _trips(spark, data_dir), _zones(spark, data_dir)
    output = output or _new_folder(spark, "quarantine_invalid_trips", data_dir)
    counts = quality.write_quarantine_split(trips, zones, output)
    LOG.info("accepted %d rows, quarantined %d rows; wrote %s", counts["accepted"], counts["quarantined"], output)
    return spark.read.parquet(f"{output}/quarantined").select(*quality.QUARANTINE_COLUMNS)


def clean_trip_table(
    spark: SparkSession, data_dir: str, output: str | None = None, period: tuple[_dt.date, _dt.date] = cleaning.PERIOD
) -> DataFrame:
    """The analysis-ready trips, written to ``<output>/clean``; unusable ones go to ``<output>/quarantined``."""
    enable_checkpoints(spark)
    output = output or _new_folder(spark, "clean_trip_table", data_dir)
    return cleaning.clean_trips(_trips(spark, data_dir), _zones(spark, data_dir), output, period)


def load_daily_drops(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Trips of the daily CSV drops that the clean trip table at ``target`` gained, in this or an earlier run."""
    enable_checkpoints(spark)
    target = target or state_dir(spark, "load_daily_drops", data_dir)
    lines = read_table(spark, data_dir, "trip_csv_lines")
    drops, rejects = csv_lines.parse_csv_lines(lines), csv_lines.csv_line_rejects(lines)
    return cleaning.load_new_trips(drops, rejects, _trips(spark, data_dir), _zones(spark, data_dir), target)


def csv_trip_handover(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The trips as read back from the CSV files ``<output>/trips.csv``, written with ``<output>/zones.csv``."""
    output = output or _new_folder(spark, "csv_trip_handover", data_dir)
    write_csv(_trips(spark, data_dir).select(*TRIP_FIELDS), f"{output}/trips.csv", mode="errorifexists", header=True)
    write_csv(read_table(spark, data_dir, "zone_lookup"), f"{output}/zones.csv", mode="errorifexists", header=True)
    zones = read_zones(spark, f"{output}/zones.csv", line_sep="\n")
    LOG.info("handed over %d zones in %s", zones.count(), output)
    return read_trips(spark, f"{output}/trips.csv", line_sep="\n")


def dedup_exact_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trip rows with their number of copies."""
    return quality.dedup_exact_rows(_trips(spark, data_dir))


def normalize_trip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw business and time-of-day spellings with their canonical labels."""
    return quality.normalize_labels(_trips(spark, data_dir))


def out_of_period_trips(
    spark: SparkSession,
    data_dir: str,
    start: _dt.date = _dt.date(2023, 1, 1),
    end: _dt.date = _dt.date(2023, 5, 31),
) -> DataFrame:
    """Trips with an unreadable request date or one outside the study period (inclusive)."""
    return quality.out_of_period_trips(_trips(spark, data_dir), start, end)


def hourly_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered hourly rates checked against pay per on-scene hour."""
    return quality.hourly_rate_check(_trips(spark, data_dir))


def fare_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows checked and failed for profit, duration and per-mile consistency."""
    return quality.fare_consistency_check(_trips(spark, data_dir))


# -- deliveries ----------------------------------------------------------------


def dedup_resent_files(spark: SparkSession, data_dir: str, dropped_output: str | None = None) -> DataFrame:
    """Trip rows of the kept delivery of each file path; also writes the dropped
    deliveries (file id, path, row count) as CSV."""
    enable_checkpoints(spark)
    trips, files = _trips(spark, data_dir), _files(spark, data_dir)
    choice = deliveries.delivery_choice(trips, files).checkpoint()
    dropped = deliveries.dropped_deliveries(trips, files, choice)
    folder = dropped_output or _new_folder(spark, "dedup_resent_files", data_dir)
    LOG.info("wrote %s", write_csv(dropped, folder, header=True))
    return deliveries.dedup_resent_files(trips, files, choice)


def resent_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips added or lost when a file was delivered again."""
    return deliveries.resent_file_changes(_trips(spark, data_dir), _files(spark, data_dir))


def file_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against loaded rows per delivered file."""
    enable_checkpoints(spark)
    return deliveries.file_row_reconciliation(_trips(spark, data_dir), _files(spark, data_dir))


def file_landing_latency(spark: SparkSession, data_dir: str, max_days: int = 7) -> DataFrame:
    """Days from the end of each file's month to its landing."""
    return deliveries.file_landing_latency(_files(spark, data_dir), max_days)


def late_file_impact(spark: SparkSession, data_dir: str, max_days: int = 7) -> DataFrame:
    """Trips and driver pay per business-month that arrived in late files."""
    return deliveries.late_file_impact(_trips(spark, data_dir), _files(spark, data_dir), max_days)


def late_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per file whose request month is not the file's month."""
    return deliveries.late_trip_report(_trips(spark, data_dir), _files(spark, data_dir))


def incremental_file_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Load not-yet-loaded files batch by batch into ``target`` (which keeps every trip
    column) and return the loaded rows' file, business, pickup, date, pay and batch time."""
    target = target or state_dir(spark, "incremental_file_ingest", data_dir)
    ingest.ingest_new_files(_trips(spark, data_dir), _files(spark, data_dir), target, max_files)
    loaded = ingest.loaded_table(spark, target, [*TRIP_FIELDS, *LOAD_FIELDS])
    return loaded.select(*ingest.LOADED_REPORT_COLUMNS)


def upsert_monthly_totals(
    spark: SparkSession, data_dir: str, target: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Merge newly landed files into the business-month summary and return it."""
    target = target or state_dir(spark, "upsert_monthly_totals", data_dir)
    ingest.upsert_new_files(_trips(spark, data_dir), _files(spark, data_dir), target, max_files)
    return ingest.current_summary(spark, target)


def distinct_trips_by_month(
    spark: SparkSession, data_dir: str, target: str | None = None, file_ids: list[int] | None = None
) -> DataFrame:
    """Rows and estimated distinct trips per business and month, from the summaries kept at ``target``."""
    enable_checkpoints(spark)
    target = target or state_dir(spark, "distinct_trips_by_month", data_dir)
    LOG.info("summarised %d new deliveries", sketches.summarise_new_deliveries(_trips(spark, data_dir), target))
    return sketches.distinct_trips_by_month(sketches.stored_summaries(spark, target), file_ids)


# -- raw CSV lines -------------------------------------------------------------


def parse_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows parsed from raw delivered CSV lines."""
    return csv_lines.parse_csv_lines(read_table(spark, data_dir, "trip_csv_lines"))


def csv_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines that cannot become trip rows, with the reason."""
    return csv_lines.csv_line_rejects(read_table(spark, data_dir, "trip_csv_lines"))


# -- statistics and models -----------------------------------------------------


def pay_rate_outliers(spark: SparkSession, data_dir: str, k: float = 5.0) -> DataFrame:
    """Trips whose hourly rate is far from their group's median."""
    enable_checkpoints(spark)
    return statistics.pay_rate_outliers(_trips(spark, data_dir), k)


def approx_distinct_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct zone routes per month."""
    return statistics.approx_distinct_routes_by_month(_trips(spark, data_dir))


def approx_wait_quantiles_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate waiting-time percentiles per day."""
    return statistics.approx_wait_quantiles_by_day(_trips(spark, data_dir))


def wait_percentiles_by_borough_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate waiting-time percentiles per pickup borough and New York local hour."""
    return statistics.wait_percentiles_by_borough_and_hour(_trips(spark, data_dir), _zones(spark, data_dir))


def approx_pay_quantiles_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate driver pay percentiles per business and label."""
    return statistics.approx_pay_quantiles_by_time_of_day(_trips(spark, data_dir))


def approx_heavy_hitter_zone_routes(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Zone routes carrying at least ``support`` of all trips."""
    return statistics.heavy_hitter_zone_routes(_trips(spark, data_dir), support)


def approx_distinct_dropoff_zones_by_pickup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct drop-off zones per month and pickup borough."""
    return statistics.approx_distinct_dropoff_zones(_trips(spark, data_dir), _zones(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of trips."""
    return statistics.stratified_trip_sample(_trips(spark, data_dir), fraction, seed)


def driver_pay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares driver pay model per business."""
    return statistics.driver_pay_regression(_trips(spark, data_dir))


def zone_flow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of zones on the trip graph."""
    enable_checkpoints(spark)
    return graph.zone_pagerank(_trips(spark, data_dir), _zones(spark, data_dir))


def zone_demand_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Pickup zones clustered by hourly and weekly demand shape."""
    return models.zone_demand_clusters(_trips(spark, data_dir), _zones(spark, data_dir), k)


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trip forecast per pickup borough."""
    enable_checkpoints(spark)
    return models.daily_demand_forecast(_trips(spark, data_dir), _zones(spark, data_dir))


# -- the report set ------------------------------------------------------------


def task_report_bundle(
    spark: SparkSession, data_dir: str, output_prefix: str | None = None, when: _dt.datetime | None = None
) -> DataFrame:
    """Run the full report set once and write each report to its own stamped folder."""
    output_prefix = output_prefix or f"{state_dir(spark, 'task_report_bundle', data_dir)}/out"
    return report.run_report_bundle(
        spark,
        _trips(spark, data_dir),
        read_table(spark, data_dir, "zone_lookup"),
        output_prefix,
        staging_dir=state_dir(spark, "task_report_bundle_staging", data_dir),
        when=when,
    )
