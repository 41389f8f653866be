"""Preparation shared by the analyses: request time fields and zone attributes.

Every analysis takes raw trips (all text) and adds only what it needs. Both
helpers are idempotent: a table that already carries the request date or the
zone columns (such as the enriched trips written once per report run) is used
as it is, so a run that prepares its trips once never parses or joins twice.
Unused derived columns cost nothing: Catalyst prunes them before the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcraft.functions.parsing import epoch_seconds, local_date
from tripcraft.operators.lookup import ROLE_COLUMNS, ROLE_PREFIX, ZoneLookup, check_zones, lookup

REQUEST_SECONDS = "_request_seconds"
REQUEST_DATE = "_request_date"


def with_request_fields(trips: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add the whole epoch seconds and the calendar date (in ``tz``) of ``date``."""
    if REQUEST_DATE in trips.columns:
        return trips
    return trips.withColumn(REQUEST_SECONDS, epoch_seconds("date")).withColumn(
        REQUEST_DATE, local_date(F.col(REQUEST_SECONDS), tz)
    )


def request_month() -> Column:
    """Month number (1-12) of the request date; the year is ignored."""
    return F.month(F.col(REQUEST_DATE))


def with_zones(
    trips: DataFrame,
    zones: ZoneLookup | DataFrame | None,
    roles: tuple[str, ...] = ("pickup", "dropoff"),
    attributes: tuple[str, ...] = ("Borough",),
) -> DataFrame:
    """Add ``<Role>_<attribute>`` columns that are not there yet, by exact id text."""
    out = trips
    checked = None
    for role in roles:
        wanted = {a: f"{ROLE_PREFIX[role]}_{a}" for a in attributes}
        missing = {a: name for a, name in wanted.items() if name not in out.columns}
        if not missing:
            continue
        if zones is None:
            raise ValueError(f"trips lack {sorted(missing.values())} and no zone lookup was given")
        checked = checked or check_zones(zones)
        out = lookup(out, checked, ROLE_COLUMNS[role], missing)
    return out


# DuckDB text shared by the checking SQL of the analyses: the raw trips with
# the numeric fields read as exact decimals, the epoch seconds, and the UTC
# request date, following the same reading rules as the Spark code.
PARSED_TRIPS_SQL = r"""
WITH raw_trips AS (
  SELECT *,
    TRY_CAST(NULLIF(regexp_extract(date, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS BIGINT) AS raw_secs,
    TRY_CAST(NULLIF(regexp_extract(driver_total_pay, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(32,12)) AS pay,
    TRY_CAST(NULLIF(regexp_extract(rideshare_profit, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(32,12)) AS profit,
    TRY_CAST(NULLIF(regexp_extract(passenger_fare, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(32,12)) AS fare,
    TRY_CAST(NULLIF(regexp_extract(trip_length, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(32,12)) AS len,
    TRY_CAST(NULLIF(regexp_extract(request_to_pickup, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DECIMAL(32,12)) AS wait,
    TRY_CAST(NULLIF(regexp_extract(hourly_rate, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS rate
  FROM trip_records
), t AS (
  SELECT *,
    CASE WHEN raw_secs BETWEEN -62135596800 AND 253402300799 THEN raw_secs END AS secs,
    CASE WHEN raw_secs BETWEEN -62135596800 AND 253402300799
         THEN DATE '1970-01-01' + CAST(floor(raw_secs / 86400) AS INTEGER) END AS rdate,
    CAST(month(CASE WHEN raw_secs BETWEEN -62135596800 AND 253402300799
         THEN DATE '1970-01-01' + CAST(floor(raw_secs / 86400) AS INTEGER) END) AS INTEGER) AS m
  FROM raw_trips
)
"""

# Trips with pickup and drop-off zone attributes attached, for the checking SQL.
ZONED_TRIPS_SQL = (
    PARSED_TRIPS_SQL
    + r""", e AS (
  SELECT t.*,
    pz.Borough AS pb, pz.Zone AS pzone, pz.service_zone AS psz,
    dz.Borough AS db, dz.Zone AS dzone, dz.service_zone AS dsz,
    pz.LocationID AS pid, dz.LocationID AS did
  FROM t
  LEFT JOIN zone_lookup pz ON t.pickup_location = pz.LocationID
  LEFT JOIN zone_lookup dz ON t.dropoff_location = dz.LocationID
)
"""
)
