"""Reading the raw, all-text trip fields into numbers, instants and dates.

Trip files arrive as CSV text and every field is a string. These helpers are
pure column expressions: they stay inside Spark's generated code, never raise
on junk, and turn anything that is not a plain number into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType

# The 15 trip fields of a delivered trip file, in their usual order.
TRIP_FIELDS = (
    "business",
    "pickup_location",
    "dropoff_location",
    "trip_length",
    "request_to_pickup",
    "total_ride_time",
    "on_scene_to_pickup",
    "on_scene_to_dropoff",
    "time_of_day",
    "date",
    "passenger_fare",
    "driver_total_pay",
    "rideshare_profit",
    "hourly_rate",
    "dollars_per_mile",
)

# Provenance columns the loader adds to every trip row.
LOAD_FIELDS = ("file_id", "loaded_at")

TEXT_FIELDS = ("business", "pickup_location", "dropoff_location", "time_of_day")
DECIMAL_FIELDS = (
    "trip_length",
    "request_to_pickup",
    "total_ride_time",
    "on_scene_to_pickup",
    "on_scene_to_dropoff",
    "passenger_fare",
    "driver_total_pay",
    "rideshare_profit",
)
DOUBLE_FIELDS = ("hourly_rate", "dollars_per_mile")

# What sums, means and comparisons read: 20 digits before and 12 after the point.
# Sums of them keep 26 digits before the point, so they are exact too.
NUMBER = DecimalType(32, 12)
# The type of money and durations in tables with typed columns.
MONEY = DecimalType(18, 6)

# A plain decimal numeral with an optional sign, allowing surrounding white
# space: "12", "-3.5", " 7.25 ". Not "1,204.50", "3.40 mi", "NaN" or "1e5".
NUMERAL_PATTERN = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$"
# The same shape, capturing only the whole part (the fraction is dropped).
WHOLE_PART_PATTERN = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$"
# A plain numeral without a minus sign, or minus zero.
NOT_NEGATIVE_PATTERN = r"^\s*(?:\+?[0-9]+(?:\.[0-9]+)?|-0+(?:\.0+)?)\s*$"

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range of
# instants whose UTC calendar date has a four-digit year.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

SECONDS_PER_DAY = 86400
# More seconds than lie between the first and the last instant.
LONGEST_SECONDS = 10**12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeral(c: Column | str) -> Column:
    """The trimmed numeral text of ``c``, or NULL when it is not a plain numeral."""
    return F.nullif(F.regexp_extract(_col(c), NUMERAL_PATTERN, 1), F.lit(""))


def is_numeral(c: Column | str) -> Column:
    """True when ``c`` is a plain decimal numeral once trimmed; NULL stays NULL."""
    return _col(c).rlike(NUMERAL_PATTERN)


def to_decimal(c: Column | str, kind: DecimalType = NUMBER) -> Column:
    """Exact decimal value of a numeral field, NULL for junk."""
    return numeral(c).try_cast(kind)


def is_not_negative(c: Column | str) -> Column:
    """True when ``c`` is a plain numeral of 0 or more, however many digits it has; never NULL."""
    return F.coalesce(_col(c).rlike(NOT_NEGATIVE_PATTERN), F.lit(False))


def whole_seconds(c: Column | str) -> Column:
    """A numeral field cut to whole seconds, NULL for junk.

    Numbers too large for any calendar are kept as the largest or smallest
    value that can still be added to a time.
    """
    c = _col(c)
    # As in epoch_seconds, a plain integer needs no pattern.
    direct = c.try_cast(LongType())
    whole = F.nullif(F.regexp_extract(c, WHOLE_PART_PATTERN, 1), F.lit(""))
    limit = F.when(whole.startswith("-"), -LONGEST_SECONDS).when(whole.isNotNull(), LONGEST_SECONDS)
    secs = F.coalesce(F.when(direct.cast("string") == c, direct), whole.try_cast(LongType()), limit)
    return F.when(secs > LONGEST_SECONDS, LONGEST_SECONDS).when(secs < -LONGEST_SECONDS, -LONGEST_SECONDS).otherwise(secs)


def to_double(c: Column | str) -> Column:
    """Double value of a numeral field, NULL for junk."""
    return numeral(c).try_cast(DoubleType())


def epoch_seconds(c: Column | str) -> Column:
    """Whole epoch seconds of a date field, NULL if unreadable or beyond years 1-9999.

    The text must be a plain numeral; any fraction is dropped ("1672531200.0"
    reads as 1672531200). Values too large for a long become NULL, not errors.
    """
    c = _col(c)
    # Fast path for the common case, a canonical integer ("1672531200"): the
    # cast is accepted only if it prints back to the very same text, so it
    # never accepts anything the pattern below would reject. Everything else
    # goes through the pattern; coalesce evaluates it only when needed.
    direct = c.try_cast(LongType())
    canonical = F.when(direct.cast("string") == c, direct)
    whole = F.nullif(F.regexp_extract(c, WHOLE_PART_PATTERN, 1), F.lit(""))
    secs = F.coalesce(canonical, whole.try_cast(LongType()))
    return F.when(secs.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), secs)


def utc_date(secs: Column) -> Column:
    """UTC calendar date of epoch seconds, by arithmetic alone (no session zone)."""
    return F.date_from_unix_date(F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int"))


def wall_clock(secs: Column, tz: str) -> Column:
    """Local wall-clock time (TIMESTAMP_NTZ) of epoch seconds in zone ``tz``.

    The instant is built as a zone-less timestamp and converted explicitly, so
    the session time zone never changes the answer.
    """
    utc_wall = F.timestamp_add("SECOND", secs, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if tz.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def local_date(secs: Column, tz: str = "UTC") -> Column:
    """Calendar date of epoch seconds in zone ``tz``."""
    if tz.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return utc_date(secs)
    return F.to_date(wall_clock(secs, tz))


def local_hour(secs: Column, tz: str) -> Column:
    """Hour (0-23) of epoch seconds on the clock of zone ``tz``."""
    if tz.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return F.floor(F.pmod(secs, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")
    return F.hour(wall_clock(secs, tz))


def request_date(c: Column | str = "date", tz: str = "UTC") -> Column:
    """Request date of a raw ``date`` field: the calendar date in ``tz``, or NULL."""
    return local_date(epoch_seconds(c), tz)


def request_time(c: Column | str = "date") -> Column:
    """Request instant (TIMESTAMP) of a raw ``date`` field, or NULL."""
    return F.timestamp_seconds(epoch_seconds(c))


def year_month(d: Column | str) -> Column:
    """'yyyy-MM' of a date, built from its parts so no zone or pattern applies."""
    d = _col(d)
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), F.month(d)))


def label(a: Column | str, sep: str, b: Column | str) -> Column:
    """``a`` + sep + ``b`` as text; NULL when either part is NULL (like 'Uber-1')."""
    return F.concat(_col(a).cast("string"), F.lit(sep), _col(b).cast("string"))


def trip_fingerprint() -> Column:
    """A 128-bit digest of the 15 trip fields (NULLs distinguished), the de-duplication key.

    16 bytes per trip instead of all fields keep shuffles and streaming state
    small; at 128 bits a collision among trillions of trips is negligible.
    """
    return F.unhex(F.md5(F.to_json(F.struct(*[F.col(c) for c in TRIP_FIELDS]))))


def exact_sum(value: Column) -> Column:
    """Exact decimal sum of a parsed field, returned as a double (NULL if none)."""
    return F.sum(value).cast(DoubleType())


def exact_mean(value: Column) -> Column:
    """Exact decimal sum over the number of non-NULL values, as a double."""
    return F.try_divide(F.sum(value).cast(DoubleType()), F.count(value).cast(DoubleType()))
