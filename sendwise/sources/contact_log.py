"""The wide contact log: one row per client export, up to 15 send/open slots.

Columns are ``x1, x2`` (double), ``x3`` (int), the stated message count ``m``
(int), send clocks ``ts1..ts15`` and open clocks ``to1..to15`` (text). Clocks
are always read as text: schema inference would turn ``09:05`` into a
timestamp and lose malformed values that must be reported.

The log has no id column. A client is its row's 1-based position, counting
files in name order and rows in file order. ``with_file_positions`` derives that
position from the Parquet row index, and ``read_contact_log_csv`` from the order of
rows in each stretch of text, both without collecting or single-task sorting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendwise.session import scratch_path

SLOT_COUNT = 15

CONTACT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("x1", T.DoubleType()),
        T.StructField("x2", T.DoubleType()),
        T.StructField("x3", T.IntegerType()),
        T.StructField("m", T.IntegerType()),
    ]
    + [T.StructField(f"ts{j}", T.StringType()) for j in range(1, SLOT_COUNT + 1)]
    + [T.StructField(f"to{j}", T.StringType()) for j in range(1, SLOT_COUNT + 1)]
)

LOG_COLUMNS = [f.name for f in CONTACT_LOG_SCHEMA.fields]

# Quotes are doubled inside quoted text, and white space belongs to the value.
CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

EMPTY_TEXT = "\0"  # stands for a quoted empty field while reading, which Spark would take for null

MOST_FILES_TO_BROADCAST = 500_000  # about 100 MB of file offsets


def read_contact_log(spark: SparkSession, path: str, with_ids: bool = False, id_col: str = "client_id") -> DataFrame:
    """Read the Parquet log with the explicit schema; optionally add file-order ids."""
    df = spark.read.schema(CONTACT_LOG_SCHEMA).parquet(path)
    if with_ids:
        return with_file_positions(df, id_col).select(id_col, *LOG_COLUMNS)
    return df


def write_contact_log_csv(log: DataFrame, path: str, columns: list[str] = LOG_COLUMNS) -> None:
    """Write log rows as comma-separated text with a header, in the given column order."""
    log.select(*columns).write.options(header=True, **CSV_OPTIONS).csv(path)


def read_contact_log_csv(spark: SparkSession, path: str, with_ids: bool = False, id_col: str = "client_id", multi_line: bool = True) -> DataFrame:
    """Read a log of comma-separated text files, each with a header; optionally add file-order ids.

    Columns are matched by name, in any order that all files share; a missing, unknown or repeated
    name is an error, as is a number that cannot be read. Clocks stay as they are, with
    white space, quotes, commas and line breaks; an empty field is null, a quoted empty one is empty text.
    Files are read whole, since a clock may hold a line break. Where none does,
    ``multi_line=False`` lets large files be read in several tasks.

    Text has no row index. With ``with_ids``, rows are therefore stored below the checkpoint
    folder once, numbered within the stretch of text that a task read, and the number of rows in
    earlier stretches is added.
    """
    reader = spark.read.options(header=True, multiLine=multi_line, **CSV_OPTIONS)
    found = reader.csv(path).columns
    missing, unknown = sorted(set(LOG_COLUMNS) - set(found)), sorted(set(found) - set(LOG_COLUMNS))
    if missing or unknown:
        raise ValueError(f"the contact log at {path} lacks the columns {missing} and has unknown columns {unknown}")
    schema = T.StructType([CONTACT_LOG_SCHEMA[c] for c in found])
    log = reader.schema(schema).options(enforceSchema=False, mode="FAILFAST", emptyValue=EMPTY_TEXT).csv(path)
    clocks = [F.when(F.col(c) != EMPTY_TEXT, F.col(c)).when(F.col(c).isNotNull(), "").alias(c) for c in LOG_COLUMNS[4:]]
    columns = [*LOG_COLUMNS[:4], *clocks]
    if not with_ids:
        return log.select(*columns)
    stored = scratch_path(spark, "contact-log")
    place = (F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"))
    log.select(*columns, *place, F.monotonically_increasing_id().alias("_row")).write.parquet(stored)
    rows = spark.read.parquet(stored)
    stretches = rows.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select("_file", "_block", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_start"))
    if len(log.inputFiles()) <= MOST_FILES_TO_BROADCAST:
        starts = F.broadcast(starts)
    position = (F.col("_start") + F.col("_row") + 1).cast("bigint").alias(id_col)
    return rows.join(starts, ["_file", "_block"]).select(position, *LOG_COLUMNS)


def with_file_positions(df: DataFrame, id_col: str = "client_id") -> DataFrame:
    """Add the 1-based row position over files in name order, then row order.

    ``df`` must come straight from a file scan so that ``_metadata`` is
    available. Rows per file are counted (one row per file), turned into
    starting offsets, and joined back on the file path; the position is the
    file's offset plus the row index within the file. The result does not
    depend on how the scan is split into tasks. The offset table has one row per
    file and is broadcast, so log rows are not shuffled; only a log of more than
    ``MOST_FILES_TO_BROADCAST`` files is joined by file instead.
    """
    located = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.row_index").alias("_row_index"),
    )
    per_file = located.groupBy("_file_path").agg(F.count(F.lit(1)).alias("_file_rows"))
    before = Window.orderBy("_file_path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "_file_path",
        F.coalesce(F.sum("_file_rows").over(before), F.lit(0)).alias("_file_offset"),
    )
    if len(df.inputFiles()) <= MOST_FILES_TO_BROADCAST:
        offsets = F.broadcast(offsets)
    return (
        located.join(offsets, "_file_path")
        .withColumn(id_col, (F.col("_file_offset") + F.col("_row_index") + 1).cast("bigint"))
        .drop("_file_path", "_row_index", "_file_offset")
    )
