"""Jobs over the wide contact log: reading, reshaping, cleaning and labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.functions.clock import clock_hour, clock_minutes
from sendwise.operators import prepare, profile, reshape
from sendwise.plans.tables import contact_log
from sendwise.sources.contact_log import read_contact_log_csv
from sendwise.sources.features import FEATURE_COLUMNS


def read_log(spark: SparkSession, tables: str) -> DataFrame:
    """The log as stored: every row, clocks as raw text, nothing converted."""
    return contact_log(spark, tables, with_ids=False)


def assign_client_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Each log row with its dense 1-based file-order client id."""
    return contact_log(spark, tables)


def log_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Row count, type and non-null count of every log column."""
    return profile.table_profile(read_log(spark, tables))


def log_null_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Log columns with missing values and how many."""
    return profile.null_columns(read_log(spark, tables))


def clock_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct clock text of the log with its minute of day and hour."""
    log = read_log(spark, tables)
    melted = reshape.melt_slots(log, [], ("ts", "to"))
    texts = melted.select(F.col("value").alias("clock")).where(F.col("clock").isNotNull()).distinct()
    return texts.select("clock", clock_hour("clock").alias("hour"), clock_minutes("clock").alias("minute"))


def message_clock_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Send/open minutes, open hour, delay and block of every complete message."""
    return prepare.message_clock_fields(contact_log(spark, tables))


def invalid_open_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Messages and clients kept and removed by the non-negative open-hour rule.

    Counted per log row (one row is one client), so distinct clients need no
    distinct aggregation.
    """
    log = contact_log(spark, tables)
    complete = prepare.features_complete()
    slots = F.filter(prepare.parsed_slots(log), lambda s: complete & prepare.readable(s))
    per_client = log.select(
        F.size(F.filter(slots, lambda s: s["open_hour"] >= 0)).alias("kept"),
        F.size(F.filter(slots, lambda s: s["open_hour"] < 0)).alias("dropped"),
    )
    totals = per_client.agg(
        F.sum("kept").cast("bigint").alias("rows_kept"),
        F.count_if(F.col("kept") > 0).alias("clients_kept"),
        F.sum("dropped").cast("bigint").alias("rows_dropped"),
        F.count_if(F.col("dropped") > 0).alias("clients_dropped"),
    )
    return totals.select(
        F.expr(
            "stack(2, true, coalesce(rows_kept, 0L), clients_kept, false, coalesce(rows_dropped, 0L), clients_dropped)"
            " as (kept, rows, clients)"
        )
    )


def clock_range_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Send and open minutes outside one day, and unreadable clocks, over complete pairs."""
    log = read_log(spark, tables)
    pairs = log.select(
        F.inline(F.filter(reshape.slot_array(log), lambda s: s["sent"].isNotNull() & s["opened"].isNotNull()))
    )
    minutes = pairs.select(clock_minutes("sent").alias("s"), clock_minutes("opened").alias("o"))
    counts = minutes.agg(
        F.count_if(F.col("s") < 0).alias("sb"),
        F.count_if(F.col("s") >= 1440).alias("sa"),
        F.count_if(F.col("s").isNull()).alias("su"),
        F.count_if(F.col("o") < 0).alias("ob"),
        F.count_if(F.col("o") >= 1440).alias("oa"),
        F.count_if(F.col("o").isNull()).alias("ou"),
    )
    return counts.select(
        F.expr("stack(2, 'sent', sb, sa, su, 'opened', ob, oa, ou) as (clock, below, above, unreadable)")
    )


def same_day_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Kept messages opened later the same day, with the unwrapped delay."""
    return prepare.same_day_delays(contact_log(spark, tables))


def feature_table(spark: SparkSession, tables: str) -> DataFrame:
    """All clients' message features with the fast-responder label (no split)."""
    return prepare.feature_table(contact_log(spark, tables))


def feature_table_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """As ``feature_table``, from a log that arrives as comma-separated text files below ``path``."""
    return prepare.feature_table(read_contact_log_csv(spark, path, with_ids=True))


def segment_fast_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Clients, messages and total delay per x3 level and fast-responder flag."""
    return prepare.segment_summary(prepare.client_messages(contact_log(spark, tables)))


def fast_responders(spark: SparkSession, tables: str) -> DataFrame:
    """Fast-responding clients of the log with their kept and fast message counts."""
    return prepare.fast_clients(prepare.client_messages(contact_log(spark, tables)))


def explode_messages(spark: SparkSession, tables: str) -> DataFrame:
    """One row per complete sent/opened pair with the client features and raw clocks."""
    return reshape.explode_messages(contact_log(spark, tables))


def client_feature_table(spark: SparkSession, tables: str) -> DataFrame:
    """Client features with prefixed names and the client id."""
    return reshape.client_feature_table(contact_log(spark, tables))


def client_activity_table(spark: SparkSession, tables: str) -> DataFrame:
    """Message count and clocks with prefixed names and the client id."""
    return reshape.client_activity_table(contact_log(spark, tables))


def select_send_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The client id and every column whose name contains ``ts``."""
    return reshape.select_matching(contact_log(spark, tables), "ts")


def melt_clock_columns(spark: SparkSession, tables: str) -> DataFrame:
    """One row per client and clock column, nulls kept."""
    return reshape.melt_slots(contact_log(spark, tables), ["client_id"], ("ts", "to"))


def pair_send_open_slots(spark: SparkSession, tables: str) -> DataFrame:
    """One row per client and slot with that slot's send and open text."""
    return reshape.pair_slots(contact_log(spark, tables))


def quarantined_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Slots with clock text that yield no message, with the first failing rule."""
    return prepare.quarantine_reasons(contact_log(spark, tables))


def quarantine_bad_messages(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the quarantined slots to their own Parquet table and return it.

    ``output`` defaults to a fresh folder below the checkpoint root.
    """
    from sendwise.session import scratch_path

    path = output or scratch_path(spark, "quarantine")
    quarantined_messages(spark, tables).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def preview_messages(spark: SparkSession, tables: str, n: int = 50) -> DataFrame:
    """The ``n`` message rows with the smallest (client_id, slot).

    ``orderBy().limit()`` runs as a per-task top-n followed by a merge of
    ``n`` rows per task, never a full sort.
    """
    return feature_table(spark, tables).orderBy("client_id", "slot").limit(n).select(*FEATURE_COLUMNS)


def stream_feature_rows(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Run the incremental preparation over the stored log file(s) and return its rows.

    The stream state lives next to the output, below the checkpoint root, so a
    rerun with the same ``output`` resumes instead of starting again.
    """
    from sendwise.plans.tables import table_path
    from sendwise.session import scratch_path
    from sendwise.streaming.feature_stream import run_feature_stream

    base = output or scratch_path(spark, "feature-stream")
    return run_feature_stream(spark, table_path(tables, "contact_log"), f"{base}/table", f"{base}/state")
