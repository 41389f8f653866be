"""Readers and writers for trip and zone tables.

Trip and zone files are delivered as CSV with a header; every field is read as
text and bound by header name, never by position. The same tables may also be
kept as Parquet, which is what the analyses prefer: the scan is columnar, so
only the fields an analysis uses are read and filters reach the files.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripcraft.functions.parsing import LOAD_FIELDS, TRIP_FIELDS

ZONE_FIELDS = ("LocationID", "Borough", "Zone", "service_zone")
# Header spellings seen for the service zone column of the zone lookup.
SERVICE_ZONE_HEADERS = ("service_zone", "Service Zone")
# Stands for a NULL while a CSV file is read.
NO_FIELD_HOLDS_THIS = "\x01 no value \x01"


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    lowered = path.rstrip("/").lower()
    if lowered.endswith(".csv") or lowered.endswith(".csv.gz"):
        return "csv"
    return "parquet"


def read_any(
    spark: SparkSession, path: str, fmt: str | None = None, multiline: bool = True, line_sep: str | None = None
) -> DataFrame:
    """Read a table: CSV with a header as all-text columns, else Parquet (or ``fmt``).

    CSV follows RFC 4180: quoted fields may hold commas and line breaks, and a
    doubled quote stands for one. Each file is read by one task, so parallelism
    comes from the number of files. Pass ``multiline=False`` for large files
    known to have no line breaks inside fields; they are split between tasks.

    Lines may end in any way, and then a line break inside a field is read as a
    plain newline. With ``line_sep`` only that ends a line, and all others are
    kept; files written by ``write_csv`` have ``"\\n"``.
    """
    fmt = _format_of(path, fmt)
    if fmt == "csv":
        # No schema inference: every field stays text, exactly as delivered.
        return (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("multiLine", multiline)
            .option("escape", '"')
            # Only a field with nothing in it is NULL; "" is an empty text.
            .option("nullValue", NO_FIELD_HOLDS_THIS)
            .options(**({"lineSep": line_sep} if line_sep else {}))
            .csv(path)
        )
    return spark.read.format(fmt).load(path)


def read_trips(
    spark: SparkSession, path: str, fmt: str | None = None, multiline: bool = True, line_sep: str | None = None
) -> DataFrame:
    """Trip rows with the 15 trip fields as text, bound by header name.

    Provenance columns (``file_id``, ``loaded_at``) are kept when the source
    has them. A missing trip field is an error, not a silent NULL column.
    """
    df = read_any(spark, path, fmt, multiline, line_sep)
    missing = [c for c in TRIP_FIELDS if c not in df.columns]
    if missing:
        raise ValueError(f"trip table at {path} lacks fields {missing}")
    keep = [F.col(c).cast("string").alias(c) for c in TRIP_FIELDS]
    keep += [F.col(c) for c in LOAD_FIELDS if c in df.columns]
    return df.select(*keep)


def read_zones(spark: SparkSession, path: str, fmt: str | None = None, line_sep: str | None = None) -> DataFrame:
    """The zone lookup as text columns LocationID, Borough, Zone, service_zone.

    Accepts either 'service_zone' or 'Service Zone' as the header and any
    column order.
    """
    df = read_any(spark, path, fmt, line_sep=line_sep)
    service = next((h for h in SERVICE_ZONE_HEADERS if h in df.columns), None)
    missing = [c for c in ZONE_FIELDS[:3] if c not in df.columns]
    if missing or service is None:
        raise ValueError(f"zone lookup at {path} lacks columns {missing or ['service_zone']}")
    return df.select(
        *[F.col(c).cast("string").alias(c) for c in ZONE_FIELDS[:3]],
        F.col(f"`{service}`").cast("string").alias("service_zone"),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Trips and zones may also be delivered as ``<name>.csv``, read if there is no
    Parquet table.
    """
    path = f"{data_dir.rstrip('/')}/{name}"
    delivered = {"trip_records": read_trips, "zone_lookup": read_zones}
    try:
        return spark.read.parquet(f"{path}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or name not in delivered:
            raise
    return delivered[name](spark, f"{path}.csv")


def run_stamp(when: _dt.datetime | None = None) -> str:
    """UTC run time as '20230101T120000Z': sortable, and safe in Hadoop paths."""
    when = when or _dt.datetime.now(_dt.timezone.utc)
    if when.tzinfo is not None:
        when = when.astimezone(_dt.timezone.utc)
    return when.strftime("%Y%m%dT%H%M%SZ")


def stamped_path(prefix: str, when: _dt.datetime | None = None, name: str | None = None) -> str:
    """``prefix[_name]_<run stamp>``: one output folder per run and report."""
    middle = f"_{name}" if name else ""
    return f"{prefix}{middle}_{run_stamp(when)}"


#: About 150 MB of trips.
ROWS_PER_CSV_FILE = 1_000_000

#: Quotes are doubled inside quoted fields, and blanks at either end of a value are kept.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = False) -> str:
    """Write ``df`` as CSV part files in parallel (RFC 4180 quoting), small enough for one task each to read."""
    df.write.mode(mode).options(header=header, maxRecordsPerFile=ROWS_PER_CSV_FILE, **CSV_OPTIONS).csv(path)
    return path


def write_single_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a small result as one CSV part file with a header.

    All rows go through one task, so this is for aggregated results whose size
    is bounded by their groups (business-months, boroughs), never for trips.
    By default it fails rather than overwrite an existing path.
    """
    df.coalesce(1).write.mode(mode).options(header=True, **CSV_OPTIONS).csv(path)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder on any storage; only for folders that the calling run made itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session's ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). The folder must be on storage every executor sees.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
    return found.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared work folder.

    Leaves a checkpoint directory the context already has untouched.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{work_dir(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def object_store_conf(
    endpoint: str, access_key: str, secret_key: str, path_style: bool = True, tls: bool = True
) -> dict[str, str]:
    """Spark settings for an S3-compatible object store, to pass to the session builder.

    ``SparkSession.builder.config(map=object_store_conf(...))`` makes ``s3a://``
    paths work with every reader and writer here (the cluster needs the
    ``hadoop-aws`` jars). Credentials are taken as arguments only.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(tls).lower(),
    }
