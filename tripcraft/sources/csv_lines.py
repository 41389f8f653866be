"""Parsing raw delivered CSV lines into trip rows, bound by each file's own header.

Daily drops arrive as raw lines (file name, line number, text). Each file's
first line is its header and may list the trip fields in any order, so the
header is split once per file and joined to that file's lines; the values of
each line are then picked by header position. Lines that cannot become trips
(blank, repeated header, wrong field count) go to a quarantine with a reason.
Everything is column expressions: no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcraft.functions.parsing import TRIP_FIELDS

# Most files whose headers are broadcast to the line scan (one short row per
# file); beyond it the headers are joined by the adaptive planner.
MAX_BROADCAST_HEADERS = 1_000_000

# A field after its comma: wrapped in double quotes as a whole, or else everything up to the next comma.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'
BYTE_ORDER_MARK = "\ufeff"


def _clean_line() -> Column:
    """The line without one trailing carriage return, and line 1 without a leading BOM."""
    no_cr = F.regexp_replace(F.col("line"), r"\r\z", "")
    return F.when(
        F.col("line_no") == 1, F.regexp_replace(no_cr, f"^{BYTE_ORDER_MARK}", "")
    ).otherwise(no_cr)


def _fields(text: Column) -> Column:
    """Split a line on unquoted commas; unwrap quoted fields, '""' standing for '"'."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1))
    return F.transform(
        parts,
        lambda f: F.when(
            f.rlike(r'(?s)^".*"$') & (F.length(f) >= 2),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line after line 1 with its fields, its file's header, and what becomes of it.

    ``outcome`` is 'trip' for a line that becomes a trip row, otherwise the
    reject reason: 'blank', 'repeated_header', 'field_count', or
    'missing_header' when the file has no line 1.
    """
    cleaned = lines.select("file_name", "line_no", _clean_line().alias("text"))
    headers = cleaned.where(F.col("line_no") == 1).select(
        "file_name", F.col("text").alias("header"), _fields(F.col("text")).alias("header_fields")
    )
    # One header per file: broadcast it so a file holding most of the lines is
    # never funnelled into one task by a shuffle on file_name. The count reads
    # only the line-1 rows (the filter reaches the scan).
    if lines.where(F.col("line_no") == 1).count() <= MAX_BROADCAST_HEADERS:
        headers = F.broadcast(headers)
    body = cleaned.where(F.col("line_no") > 1).join(headers, "file_name", "left")
    body = body.withColumn("fields", _fields(F.col("text")))
    field_count = F.size("fields")
    expected = F.size("header_fields")
    outcome = (
        F.when(F.col("text").rlike(r"^\s*$"), "blank")
        .when(F.col("header").isNull(), "missing_header")
        .when(F.col("text") == F.col("header"), "repeated_header")
        .when(field_count != expected, "field_count")
        .otherwise("trip")
    )
    return body.withColumn("outcome", outcome)


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Trip rows from raw lines: 15 trip fields as text (empty is NULL), bound by header name."""
    classified = classify_lines(lines).where(F.col("outcome") == "trip")
    values = []
    for name in TRIP_FIELDS:
        position = F.array_position(F.col("header_fields"), name)
        value = F.get(F.col("fields"), (position - 1).cast("int"))
        values.append(F.when(position > 0, F.nullif(value, F.lit(""))).alias(name))
    return classified.select("file_name", "line_no", *values)


def csv_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines after line 1 that do not become trip rows, with the reason."""
    classified = classify_lines(lines).where(F.col("outcome") != "trip")
    blank = F.col("outcome") == "blank"
    return classified.select(
        "file_name",
        "line_no",
        F.col("outcome").alias("reason"),
        F.when(~blank, F.size("fields")).alias("field_count"),
        F.size("header_fields").alias("expected"),
    )
