"""Build the message feature table incrementally from a stream of log files.

Each micro-batch is a set of new files. A client's messages all sit in its
one log row, so the per-row preparation (parsing, cleaning, labelling) needs
no state across batches. Only the client id does, since it is the row's
position over all files in name order. The stream therefore stores each row's
file and position in it, and how many rows each file has; ``read_stream_output``
turns them into ids. So files may arrive in any order.

The stream checkpoint records which files make up each batch, and a batch
writes only its own ``batch_id`` partitions. A restarted query replays an
unfinished batch with the same files and replaces what it had written: no row
is lost or repeated however often the job stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sendwise.operators import prepare
from sendwise.sources.contact_log import CONTACT_LOG_SCHEMA, LOG_COLUMNS
from sendwise.sources.features import FEATURE_COLUMNS, FEATURE_SCHEMA

FILES = "files"
ROWS = "rows"
BATCH_BYTES = 16 << 30  # at least one file a batch; enough to keep a cluster busy, and all that a stop can cost


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob.

    The stream source lists folders; a lone file is matched through a glob
    whose last character is a one-letter class, which matches only that file.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _process_batch(output: str):
    def write(df: DataFrame, batch_id: int, path: str) -> None:
        tagged = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)

    def process(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy("file_path").agg(F.count(F.lit(1)).alias("file_rows")), batch_id, f"{output}/{FILES}")
        clients = prepare.client_messages(batch, drop_negative=True, extra=["file_path"])
        write(prepare.unnest_messages(clients, extra=["file_path"]), batch_id, f"{output}/{ROWS}")

    return process


def start_feature_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``source`` (a folder or glob of Parquet log files).

    A batch takes ``files_per_batch`` files, by default as many as ``BATCH_BYTES`` hold: files are prepared side by side.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    stream = (
        spark.readStream.schema(CONTACT_LOG_SCHEMA)
        .option(*limit)
        .parquet(stream_source(spark, source))
        .select(
            (F.col("_metadata.row_index") + 1).alias("client_id"),
            F.col("_metadata.file_path").alias("file_path"),
            *LOG_COLUMNS,
        )
    )
    writer = stream.writeStream.foreachBatch(_process_batch(output)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_stream_output(spark: SparkSession, output: str) -> DataFrame:
    """The feature rows written so far, in the feature-table columns."""
    files = spark.read.schema("file_path string, file_rows long").parquet(f"{output}/{FILES}")
    before = Window.orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file_path", F.coalesce(F.sum("file_rows").over(before), F.lit(0)).alias("start"))
    rows = spark.read.schema(T.StructType([T.StructField("file_path", T.StringType()), *FEATURE_SCHEMA.fields])).parquet(f"{output}/{ROWS}")
    return rows.join(starts, "file_path").withColumn("client_id", F.col("client_id") + F.col("start")).select(*FEATURE_COLUMNS)


def run_feature_stream(spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every file available now, wait for the stream to finish, return its rows."""
    query = start_feature_stream(spark, source, output, checkpoint, files_per_batch, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_stream_output(spark, output)
