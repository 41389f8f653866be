"""Data quality: typing, profiling, quarantine, de-duplication and label cleanup.

Every check here is a column expression evaluated in the scan stage; the
profiles are single aggregations whose result is unpivoted afterwards, so a
whole-table quality report costs one pass over the trips.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcraft.functions.labels import BUSINESSES, TIME_OF_DAY_LABELS, canonical_business, canonical_time_of_day, strip_ws
from tripcraft.functions.parsing import (
    DECIMAL_FIELDS,
    DOUBLE_FIELDS,
    LOAD_FIELDS,
    MONEY,
    TRIP_FIELDS,
    epoch_seconds,
    is_not_negative,
    is_numeral,
    numeral,
    to_decimal,
    to_double,
    utc_date,
)
from tripcraft.operators.lookup import ZoneLookup, check_zones, lookup
from tripcraft.plans.common import PARSED_TRIPS_SQL, request_month, with_request_fields

LOCATION_PATTERN = r"^[0-9]+\z"

# Whole trip rows that a task may hold at a time, about 330 bytes each.
ROWS_PER_TASK = 250_000


def typed_trips(trips: DataFrame) -> DataFrame:
    """Every raw field parsed to its type (junk becomes NULL), one row per input row."""
    secs = epoch_seconds("date")
    cols: list[Column] = []
    for name in TRIP_FIELDS:
        if name in DECIMAL_FIELDS:
            cols.append(to_decimal(name, MONEY).alias(name))
        elif name in DOUBLE_FIELDS:
            cols.append(to_double(name).alias(name))
        elif name == "date":
            cols.append(F.timestamp_seconds(secs).alias("request_time"))
            cols.append(utc_date(secs).alias("request_date"))
        else:
            cols.append(F.col(name))
    cols += [F.col(c) for c in LOAD_FIELDS if c in trips.columns]
    return trips.select(*cols)


def field_is_valid(name: str) -> Column:
    """Whether a non-blank raw value of trip field ``name`` reads correctly."""
    c = F.col(name)
    if name == "business":
        return c.isin(*BUSINESSES)
    if name == "time_of_day":
        return c.isin(*TIME_OF_DAY_LABELS)
    if name in ("pickup_location", "dropoff_location"):
        return c.rlike(LOCATION_PATTERN)
    if name == "date":
        return epoch_seconds(c).isNotNull()
    return is_numeral(c)


def _value_status(name: str) -> Column:
    """0 for NULL, 1 for blank, 2 for unreadable, 3 for a readable value of trip field ``name``.

    The field's own check runs first; only values failing it are tested for
    blankness, so each value costs one pattern match in the common case.
    """
    c = F.col(name)
    return (
        F.when(c.isNull(), 0)
        .when(F.coalesce(field_is_valid(name), F.lit(False)), 3)
        .when(c.rlike(r"^\s*$"), 1)
        .otherwise(2)
    )


def trip_quality_report(trips: DataFrame) -> DataFrame:
    """Per trip field: rows, NULL values, blank values, and unreadable values.

    Each value is classified once in a projection; one aggregation counts the
    classes of all 15 fields, and ``inline`` turns its single row into one row
    per field.
    """
    statuses = trips.select(*[_value_status(name).alias(name) for name in TRIP_FIELDS])
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for name in TRIP_FIELDS:
        c = F.col(name)
        aggs += [
            F.count_if(c == 0).alias(f"{name}__null"),
            F.count_if(c == 1).alias(f"{name}__blank"),
            F.count_if(c == 2).alias(f"{name}__bad"),
        ]
    counts = statuses.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("field"),
            F.col("total_rows"),
            F.col(f"{name}__null").alias("null_count"),
            F.col(f"{name}__blank").alias("blank_count"),
            F.col(f"{name}__bad").alias("bad_count"),
        )
        for name in TRIP_FIELDS
    ]
    return counts.select(F.inline(F.array(*rows)))


def with_rejection_reasons(
    trips: DataFrame, zones: ZoneLookup | DataFrame, period: tuple[_dt.date, _dt.date] | None = None
) -> DataFrame:
    """Trips plus ``reasons``: the checks each row fails, in a fixed order.

    A date must be readable and, with ``period``, lie between its two days (inclusive).
    """
    checked = check_zones(zones)
    secs = epoch_seconds("date")
    dated = secs.isNotNull() if period is None else F.coalesce(utc_date(secs).between(*map(F.lit, period)), F.lit(False))
    t = lookup(trips, checked, "pickup_location", {"LocationID": "_pickup_match"})
    t = lookup(t, checked, "dropoff_location", {"LocationID": "_dropoff_match"})
    checks = [
        ("business", F.coalesce(F.col("business").isin(*BUSINESSES), F.lit(False))),
        ("pickup_zone", F.col("_pickup_match").isNotNull()),
        ("dropoff_zone", F.col("_dropoff_match").isNotNull()),
        ("date", dated),
        ("driver_total_pay", is_not_negative("driver_total_pay")),
        ("trip_length", is_not_negative("trip_length")),
    ]
    reasons = F.filter(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]), lambda r: r.isNotNull())
    return t.withColumn("reasons", reasons).drop("_pickup_match", "_dropoff_match")


QUARANTINE_COLUMNS = ("business", "pickup_location", "dropoff_location", "date", "driver_total_pay", "trip_length", "file_id", "reasons")


def quarantined_trips(trips: DataFrame, zones: ZoneLookup | DataFrame) -> DataFrame:
    """Rows failing at least one check, with their raw fields and reasons."""
    return with_rejection_reasons(trips, zones).where(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS)


def write_quarantine_split(trips: DataFrame, zones: ZoneLookup | DataFrame, path: str) -> dict:
    """Write accepted rows, unchanged, to ``<path>/accepted`` and failing rows with their
    reasons to ``<path>/quarantined``; return both row counts.

    Each output is one filtered pass over the trips. Two scans cost less than
    materialising every judged row once more, and keep the accepted table
    exactly in the trip table's shape. Counts come back from the written files.
    """
    judged = with_rejection_reasons(trips, zones)
    accepted = judged.where(F.size("reasons") == 0).select(*trips.columns)
    quarantined = judged.where(F.size("reasons") > 0)
    accepted.write.mode("overwrite").parquet(f"{path}/accepted")
    quarantined.write.mode("overwrite").parquet(f"{path}/quarantined")
    spark = trips.sparkSession
    return {
        "accepted": spark.read.parquet(f"{path}/accepted").count(),
        "quarantined": spark.read.parquet(f"{path}/quarantined").count(),
    }


def dedup_exact_rows(trips: DataFrame) -> DataFrame:
    """One row per distinct row (all columns, NULLs equal), with its number of copies.

    Nearly all rows are distinct and each task holds its own while it counts, so
    the number of tasks follows the number of rows. Copies of one row meet in one
    task, which only counts them.
    """
    tasks = max(trips.sparkSession.sparkContext.defaultParallelism, -(-trips.count() // ROWS_PER_TASK))
    return trips.repartition(tasks, *trips.columns).groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("copies"))


def normalize_labels(trips: DataFrame) -> DataFrame:
    """Every raw business and time-of-day spelling with its canonical label and row count.

    Both fields are counted in one pass: each row yields one (field, value)
    pair per field and a single aggregation counts them.
    """
    pairs = trips.select(
        F.inline(
            F.array(
                F.struct(F.lit("business").alias("field"), F.col("business").alias("raw_value")),
                F.struct(F.lit("time_of_day").alias("field"), F.col("time_of_day").alias("raw_value")),
            )
        )
    )
    counts = pairs.groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    canonical = F.when(F.col("field") == "business", canonical_business("raw_value")).otherwise(
        canonical_time_of_day("raw_value")
    )
    return counts.select("field", "raw_value", canonical.alias("canonical"), "rows")


def out_of_period_trips(
    trips: DataFrame, start: _dt.date = _dt.date(2023, 1, 1), end: _dt.date = _dt.date(2023, 5, 31)
) -> DataFrame:
    """Trips whose request date is unreadable, before ``start`` or after ``end``."""
    d = utc_date(epoch_seconds("date"))
    reason = (
        F.when(d.isNull(), "unreadable")
        .when(d < F.lit(start), "before")
        .when(d > F.lit(end), "after")
    )
    return (
        trips.select("date", d.alias("request_date"), "file_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def fare_consistency_check(trips: DataFrame, per_mile_tolerance: float = 0.01) -> DataFrame:
    """How many rows each consistency check could test, and how many failed it."""
    fare, pay, profit = to_decimal("passenger_fare", MONEY), to_decimal("driver_total_pay", MONEY), to_decimal("rideshare_profit", MONEY)
    ride, scene_pickup, scene_dropoff = (
        to_decimal("total_ride_time", MONEY),
        to_decimal("on_scene_to_pickup", MONEY),
        to_decimal("on_scene_to_dropoff", MONEY),
    )
    length, per_mile = to_decimal("trip_length", MONEY), numeral("dollars_per_mile")
    checks = {
        "profit": (fare.isNotNull() & pay.isNotNull() & profit.isNotNull(), profit != fare - pay),
        "duration": (
            ride.isNotNull() & scene_pickup.isNotNull() & scene_dropoff.isNotNull(),
            scene_dropoff != scene_pickup + ride,
        ),
        "per_mile": (
            (length > 0) & pay.isNotNull() & per_mile.isNotNull(),
            F.abs(per_mile.try_cast("decimal(18,6)") - pay / length) > F.lit(per_mile_tolerance),
        ),
    }
    aggs = []
    for name, (testable, failed) in checks.items():
        testable = F.coalesce(testable, F.lit(False))
        aggs += [
            F.count_if(testable).alias(f"{name}__checked"),
            F.count_if(testable & F.coalesce(failed, F.lit(False))).alias(f"{name}__failed"),
        ]
    counts = trips.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.col(f"{name}__checked").alias("checked_rows"),
            F.col(f"{name}__failed").alias("failed_rows"),
        )
        for name in checks
    ]
    return counts.select(F.inline(F.array(*rows)))


def hourly_rate_check(trips: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Delivered hourly rates against driver pay per on-scene hour, per business and month.

    The expected rate is ``driver_total_pay * 3600 / on_scene_to_dropoff``.
    A row is checked when all three values read and the on-scene time is
    positive; it fails when the delivered rate is further than ``tolerance``
    from the expected one. NULL months are a month of their own.
    """
    t = with_request_fields(trips)
    pay, scene, rate = to_decimal("driver_total_pay", MONEY), to_decimal("on_scene_to_dropoff", MONEY), to_decimal("hourly_rate", MONEY)
    testable = F.coalesce(pay.isNotNull() & rate.isNotNull() & (scene > 0), F.lit(False))
    expected = pay * 3600 / scene
    failed = testable & F.coalesce(F.abs(rate - expected) > F.lit(tolerance), F.lit(False))
    return t.groupBy("business", request_month().alias("month")).agg(
        F.count_if(testable).alias("checked_rows"), F.count_if(failed).alias("failed_rows")
    )


def zone_lookup_issues(zones: DataFrame) -> DataFrame:
    """Problems of the zone lookup, one row per (LocationID, issue), before any join."""
    per_id = zones.groupBy("LocationID").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.max(F.col("Borough").isNull() | (strip_ws("Borough") == "")).alias("missing_borough"),
        F.max(F.col("Zone").isNull() | (strip_ws("Zone") == "")).alias("missing_zone"),
        F.max(
            F.coalesce(F.col("Borough") != strip_ws("Borough"), F.lit(False))
            | F.coalesce(F.col("Zone") != strip_ws("Zone"), F.lit(False))
            | F.coalesce(F.col("service_zone") != strip_ws("service_zone"), F.lit(False))
        ).alias("padded_text"),
    )
    issues = F.array(
        F.when(F.col("occurrences") > 1, F.lit("duplicate_id")),
        F.when(~F.coalesce(F.col("LocationID").rlike(r"^(0|[1-9][0-9]*)\z"), F.lit(False)), F.lit("non_numeric_id")),
        F.when(F.col("missing_borough"), F.lit("missing_borough")),
        F.when(F.col("missing_zone"), F.lit("missing_zone")),
        F.when(F.col("padded_text"), F.lit("padded_text")),
    )
    return (
        per_id.select("LocationID", F.explode(issues).alias("issue"), "occurrences")
        .where(F.col("issue").isNotNull())
        .select("LocationID", "issue", "occurrences")
    )


TRIP_QUALITY_REPORT_SQL = (
    "SELECT field, total_rows, null_count, blank_count, bad_count FROM ("
    + " UNION ALL ".join(
        f"""SELECT '{name}' AS field, count(*) AS total_rows,
  count(*) FILTER (WHERE {name} IS NULL) AS null_count,
  count(*) FILTER (WHERE {name} IS NOT NULL AND regexp_replace({name}, '^\\s+|\\s+$', '', 'g') = '') AS blank_count,
  count(*) FILTER (WHERE {name} IS NOT NULL AND regexp_replace({name}, '^\\s+|\\s+$', '', 'g') <> '' AND NOT coalesce({check}, false)) AS bad_count
FROM trip_records"""
        for name, check in [
            (
                n,
                "business IN ('Uber', 'Lyft')"
                if n == "business"
                else "time_of_day IN ('morning', 'afternoon', 'evening', 'night')"
                if n == "time_of_day"
                else f"regexp_matches({n}, '^[0-9]+$')"
                if n in ("pickup_location", "dropoff_location")
                else "TRY_CAST(NULLIF(regexp_extract(date, '^\\s*([+-]?[0-9]+)(\\.[0-9]+)?\\s*$', 1), '') AS BIGINT) "
                "BETWEEN -62135596800 AND 253402300799"
                if n == "date"
                else f"regexp_matches({n}, '^\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*$')",
            )
            for n in TRIP_FIELDS
        ]
    )
    + ")"
)

DEDUP_EXACT_TRIP_ROWS_SQL = (
    "SELECT business, pickup_location, dropoff_location, trip_length, request_to_pickup, total_ride_time, on_scene_to_pickup, on_scene_to_dropoff, time_of_day, date, passenger_fare, driver_total_pay, rideshare_profit, hourly_rate, dollars_per_mile, file_id, timezone('UTC', loaded_at) AS loaded_at, count(*) AS copies "
    "FROM trip_records GROUP BY ALL"
)

NORMALIZE_TRIP_LABELS_SQL = """
SELECT field, raw_value,
  CASE WHEN field = 'business' THEN
         CASE lower(regexp_replace(raw_value, '^\\s+|\\s+$', '', 'g')) WHEN 'uber' THEN 'Uber' WHEN 'lyft' THEN 'Lyft' END
       ELSE CASE WHEN lower(regexp_replace(raw_value, '^\\s+|\\s+$', '', 'g'))
                      IN ('morning', 'afternoon', 'evening', 'night')
                 THEN lower(regexp_replace(raw_value, '^\\s+|\\s+$', '', 'g')) END END AS canonical,
  rows
FROM (SELECT 'business' AS field, business AS raw_value, count(*) AS rows FROM trip_records GROUP BY 2
      UNION ALL
      SELECT 'time_of_day', time_of_day, count(*) FROM trip_records GROUP BY 2)
"""

OUT_OF_PERIOD_TRIPS_SQL = (
    PARSED_TRIPS_SQL
    + """
SELECT date, rdate AS request_date, file_id,
       CASE WHEN rdate IS NULL THEN 'unreadable' WHEN rdate < DATE '2023-01-01' THEN 'before' ELSE 'after' END AS reason
FROM t WHERE rdate IS NULL OR rdate < DATE '2023-01-01' OR rdate > DATE '2023-05-31'
"""
)

ZONE_LOOKUP_ISSUES_SQL = """
WITH z AS (
  SELECT LocationID, count(*) AS occurrences,
    bool_or(Borough IS NULL OR trim(Borough) = '') AS mb,
    bool_or(Zone IS NULL OR trim(Zone) = '') AS mz,
    bool_or(coalesce(Borough <> trim(Borough), false) OR coalesce(Zone <> trim(Zone), false)
            OR coalesce(service_zone <> trim(service_zone), false)) AS pad
  FROM zone_lookup GROUP BY 1)
SELECT LocationID, 'duplicate_id' AS issue, occurrences FROM z WHERE occurrences > 1
UNION ALL SELECT LocationID, 'non_numeric_id', occurrences FROM z WHERE NOT regexp_matches(LocationID, '^(0|[1-9][0-9]*)$')
UNION ALL SELECT LocationID, 'missing_borough', occurrences FROM z WHERE mb
UNION ALL SELECT LocationID, 'missing_zone', occurrences FROM z WHERE mz
UNION ALL SELECT LocationID, 'padded_text', occurrences FROM z WHERE pad
"""

QUARANTINE_INVALID_TRIPS_SQL = (
    PARSED_TRIPS_SQL
    + """
SELECT business, pickup_location, dropoff_location, date, driver_total_pay, trip_length, file_id, reasons FROM (
  SELECT t.*, list_filter([
      CASE WHEN NOT coalesce(business IN ('Uber', 'Lyft'), false) THEN 'business' END,
      CASE WHEN pz.LocationID IS NULL THEN 'pickup_zone' END,
      CASE WHEN dz.LocationID IS NULL THEN 'dropoff_zone' END,
      CASE WHEN secs IS NULL THEN 'date' END,
      CASE WHEN NOT coalesce(pay >= 0, false) THEN 'driver_total_pay' END,
      CASE WHEN NOT coalesce(len >= 0, false) THEN 'trip_length' END], lambda x: x IS NOT NULL) AS reasons
  FROM t LEFT JOIN zone_lookup pz ON t.pickup_location = pz.LocationID
         LEFT JOIN zone_lookup dz ON t.dropoff_location = dz.LocationID)
WHERE len(reasons) > 0
"""
)

_NUM = r"TRY_CAST(NULLIF(regexp_extract({c}, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS {t})"

TYPED_TRIPS_SQL = (
    PARSED_TRIPS_SQL
    + "SELECT business, pickup_location, dropoff_location, "
    + ", ".join(_NUM.format(c=c, t="DECIMAL(18,6)") + f" AS {c}" for c in
                ["trip_length", "request_to_pickup", "total_ride_time", "on_scene_to_pickup", "on_scene_to_dropoff"])
    + ", time_of_day, timezone('UTC', to_timestamp(secs)) AS request_time, rdate AS request_date, "
    + ", ".join(_NUM.format(c=c, t="DECIMAL(18,6)") + f" AS {c}" for c in
                ["passenger_fare", "driver_total_pay", "rideshare_profit"])
    + ", "
    + ", ".join(_NUM.format(c=c, t="DOUBLE") + f" AS {c}" for c in ["hourly_rate", "dollars_per_mile"])
    + ", file_id, timezone('UTC', loaded_at) AS loaded_at FROM t"
)

FARE_CONSISTENCY_CHECK_SQL = (
    PARSED_TRIPS_SQL
    + """
, v AS (
  SELECT fare, pay, profit, len,
    """
    + _NUM.format(c="total_ride_time", t="DECIMAL(18,6)") + """ AS ride,
    """
    + _NUM.format(c="on_scene_to_pickup", t="DECIMAL(18,6)") + """ AS scene_p,
    """
    + _NUM.format(c="on_scene_to_dropoff", t="DECIMAL(18,6)") + """ AS scene_d,
    """
    + _NUM.format(c="dollars_per_mile", t="DECIMAL(18,6)") + """ AS per_mile
  FROM t)
SELECT 'profit' AS check_name,
       count(*) FILTER (WHERE fare IS NOT NULL AND pay IS NOT NULL AND profit IS NOT NULL) AS checked_rows,
       count(*) FILTER (WHERE fare IS NOT NULL AND pay IS NOT NULL AND profit IS NOT NULL
                        AND profit <> fare - pay) AS failed_rows FROM v
UNION ALL
SELECT 'duration',
       count(*) FILTER (WHERE ride IS NOT NULL AND scene_p IS NOT NULL AND scene_d IS NOT NULL),
       count(*) FILTER (WHERE ride IS NOT NULL AND scene_p IS NOT NULL AND scene_d IS NOT NULL
                        AND scene_d <> scene_p + ride) FROM v
UNION ALL
SELECT 'per_mile',
       count(*) FILTER (WHERE len > 0 AND pay IS NOT NULL AND per_mile IS NOT NULL),
       count(*) FILTER (WHERE len > 0 AND pay IS NOT NULL AND per_mile IS NOT NULL
                        AND abs(per_mile - pay / len) > 0.01) FROM v
"""
)

HOURLY_RATE_CHECK_SQL = (
    PARSED_TRIPS_SQL
    + """
, v AS (SELECT business, m, pay, CAST(rate AS DECIMAL(18,6)) AS rate,
    """
    + _NUM.format(c="on_scene_to_dropoff", t="DECIMAL(18,6)")
    + """ AS scene FROM t)
SELECT business, m AS month,
       count(*) FILTER (WHERE pay IS NOT NULL AND rate IS NOT NULL AND scene > 0) AS checked_rows,
       count(*) FILTER (WHERE pay IS NOT NULL AND rate IS NOT NULL AND scene > 0
                        AND abs(rate - pay * 3600 / scene) > 0.01) AS failed_rows
FROM v GROUP BY 1, 2
"""
)
