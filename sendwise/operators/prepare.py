"""Preparation of message features and the fast-responder label from the wide log.

All of a client's messages sit in its one log row, so everything here works
per row with array expressions: slots are parsed, cleaned and labelled inside
the row, then unnested. The whole preparation is therefore a single narrow
stage with no shuffle, however large the log.

Rules:

* A slot yields a message when its send and open clocks and all client
  features are non-null and both clocks read (see ``functions.clock``).
* ``delay_min`` is the open minute minus the send minute, plus one day once if
  negative; ``open_block`` is 1 for hours 7-12, 2 for 13-23, else 0.
* Messages with a negative open hour are dropped unless asked to keep them.
* A client is a fast responder when it has at least ``min_messages`` kept
  messages, at least ``min_share`` of them with delay under ``within`` minutes,
  and those fast messages span at least ``min_blocks`` distinct blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendwise.functions.clock import clock_hour, clock_minutes, day_block, response_delay
from sendwise.operators.reshape import FEATURE_NAMES, slot_array
from sendwise.sources.features import FEATURE_COLUMNS

FAST_WITHIN = 60
MIN_SHARE = 0.5
MIN_MESSAGES = 4
MIN_BLOCKS = 2


def parsed_slots(log: DataFrame, sent_prefix: str = "ts", opened_prefix: str = "to") -> Column:
    """Array of per-slot structs with raw text and parsed clock fields.

    Fields: slot, sent, opened, sent_min, open_min, open_hour, delay_min,
    open_block. Parsed fields are null when a clock is null or unreadable.
    """
    raw = F.transform(
        slot_array(log, sent_prefix, opened_prefix),
        lambda s: F.struct(
            s["slot"].alias("slot"),
            s["sent"].alias("sent"),
            s["opened"].alias("opened"),
            clock_minutes(s["sent"]).alias("sent_min"),
            clock_minutes(s["opened"]).alias("open_min"),
            clock_hour(s["opened"]).alias("open_hour"),
        ),
    )
    return F.transform(
        raw,
        lambda s: F.struct(
            s["slot"].alias("slot"),
            s["sent"].alias("sent"),
            s["opened"].alias("opened"),
            s["sent_min"].alias("sent_min"),
            s["open_min"].alias("open_min"),
            s["open_hour"].alias("open_hour"),
            response_delay(s["sent_min"], s["open_min"]).alias("delay_min"),
            day_block(s["open_hour"]).alias("open_block"),
        ),
    )


def unnest(array: Column | str) -> Column:
    """Unnest an array of structs into rows.

    ``inline_outer`` keeps the optimiser from adding a ``size(array) > 0``
    filter below the projection that builds the array, which would build it
    twice; the single all-null row of an empty array is removed by the caller
    with ``where(slot is not null)``.
    """
    return F.inline_outer(array)


def features_complete(features: Sequence[str] = FEATURE_NAMES) -> Column:
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def readable(s: Column) -> Column:
    """A slot whose two clocks are present and readable."""
    return s["sent_min"].isNotNull() & s["open_min"].isNotNull()


def fast_label(
    kept: Column,
    within: int = FAST_WITHIN,
    min_share: float = MIN_SHARE,
    min_messages: int = MIN_MESSAGES,
    min_blocks: int = MIN_BLOCKS,
) -> dict[str, Column]:
    """Label columns computed from a client's array of kept messages.

    All inputs are inside one client's row, so no aggregation across rows is
    needed; distinct blocks are counted on the (at most 15-element) array.
    """
    fast = F.filter(kept, lambda s: s["delay_min"] < within)
    n_rows = F.size(kept)
    n_fast = F.size(fast)
    n_blocks = F.size(F.array_distinct(F.transform(fast, lambda s: s["open_block"])))
    is_fast = (
        (n_rows >= min_messages) & (n_fast.cast("double") >= F.lit(float(min_share)) * n_rows) & (n_blocks >= min_blocks)
    )
    return {
        "n_rows": n_rows.cast("bigint"),
        "n_fast": n_fast.cast("bigint"),
        "n_fast_blocks": n_blocks.cast("int"),
        "is_fast": is_fast.cast("int"),
    }


def client_messages(
    log: DataFrame,
    drop_negative: bool | Column = True,
    id_col: str = "client_id",
    within: int = FAST_WITHIN,
    min_share: float = MIN_SHARE,
    min_messages: int = MIN_MESSAGES,
    min_blocks: int = MIN_BLOCKS,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Client-grain table: features, the array of kept messages and the label.

    ``drop_negative`` may be a Column so that the rule differs per row, e.g.
    only for training clients.
    """
    complete = features_complete()
    drop = drop_negative if isinstance(drop_negative, Column) else F.lit(bool(drop_negative))
    kept = F.filter(
        parsed_slots(log),
        lambda s: complete & readable(s) & (~drop | (s["open_hour"] >= 0)),
    )
    staged = log.select(
        F.col(id_col).alias("client_id"),
        *FEATURE_NAMES,
        F.col("m").alias("n_messages"),
        *extra,
        kept.alias("messages"),
    )
    label = fast_label(F.col("messages"), within, min_share, min_messages, min_blocks)
    return staged.select("*", *[c.alias(n) for n, c in label.items()])


def unnest_messages(clients: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Message rows in the feature-table column order, plus ``extra`` columns first."""
    return (
        clients.select(*extra, "client_id", "x1", "x2", "x3", "n_messages", "is_fast", unnest("messages"))
        .where(F.col("slot").isNotNull())
        .select(*extra, *FEATURE_COLUMNS)
    )


def feature_table(log: DataFrame, drop_negative: bool = True, **label_args) -> DataFrame:
    """One row per kept message with time features and the fast-responder label."""
    return unnest_messages(client_messages(log, drop_negative=drop_negative, **label_args))


def message_clock_fields(log: DataFrame, id_col: str = "client_id") -> DataFrame:
    """Clock-derived fields of every complete, readable message, negative hours kept."""
    complete = features_complete()
    kept = F.filter(parsed_slots(log), lambda s: complete & readable(s))
    return (
        log.select(F.col(id_col).alias("client_id"), unnest(kept))
        .where(F.col("slot").isNotNull())
        .select("client_id", "slot", "sent_min", "open_min", "open_hour", "delay_min", "open_block")
    )


def same_day_delays(log: DataFrame, id_col: str = "client_id") -> DataFrame:
    """Kept messages opened later the same day, with the unwrapped delay."""
    complete = features_complete()
    kept = F.filter(
        parsed_slots(log),
        lambda s: complete & readable(s) & (s["open_hour"] >= 0) & (s["open_min"] - s["sent_min"] >= 0),
    )
    return (
        log.select(F.col(id_col).alias("client_id"), unnest(kept))
        .where(F.col("slot").isNotNull())
        .select("client_id", "slot", "open_block", (F.col("open_min") - F.col("sent_min")).alias("same_day_delay"))
    )


def quarantine_reasons(log: DataFrame, id_col: str = "client_id") -> DataFrame:
    """Every slot with some clock text that yields no message row, with the first reason.

    Reasons in order: ``missing_feature``, ``half_pair``, ``bad_clock``,
    ``negative_hour``. Together with the feature table this accounts for every
    non-empty slot exactly once.
    """
    complete = features_complete()
    tagged = F.transform(
        parsed_slots(log),
        lambda s: F.struct(
            s["slot"].alias("slot"),
            s["sent"].alias("sent"),
            s["opened"].alias("opened"),
            F.when(s["sent"].isNull() & s["opened"].isNull(), F.lit(None).cast("string"))
            .when(~complete, F.lit("missing_feature"))
            .when(s["sent"].isNull() | s["opened"].isNull(), F.lit("half_pair"))
            .when(~readable(s), F.lit("bad_clock"))
            .when(s["open_hour"] < 0, F.lit("negative_hour"))
            .alias("reason"),
        ),
    )
    bad = F.filter(tagged, lambda s: s["reason"].isNotNull())
    return log.select(F.col(id_col).alias("client_id"), unnest(bad)).where(F.col("slot").isNotNull())


def segment_summary(clients: DataFrame, by: Sequence[str] = ("x3", "is_fast")) -> DataFrame:
    """Clients, messages and total delay per segment, from the client-grain table.

    One client is one row here, so clients are counted without a distinct
    aggregation; the aggregate is partial on every task before its small
    shuffle. Clients without messages are skipped inside the aggregates (a
    row filter would be pushed below the parsing and parse every slot twice),
    and segments holding only such clients are dropped afterwards.
    """
    total_delay = F.aggregate(F.col("messages"), F.lit(0).cast("bigint"), lambda acc, s: acc + s["delay_min"])
    return (
        clients.groupBy(*by)
        .agg(
            F.count_if(F.col("n_rows") > 0).alias("clients"),
            F.sum("n_rows").alias("messages"),
            F.sum(total_delay).alias("total_delay"),
        )
        .where(F.col("clients") > 0)
    )


def fast_clients(clients: DataFrame) -> DataFrame:
    """Fast responders with their kept and fast message counts.

    Rows are emitted by unnesting a one-element array that is empty for
    other clients; like ``unnest`` this keeps the label test from being
    pushed below the parsing, which would then run twice.
    """
    picked = F.when(
        F.col("is_fast") == 1,
        F.array(F.struct(F.col("client_id").alias("_id"), F.col("n_rows").alias("_rows"), F.col("n_fast").alias("_fast"))),
    )
    return (
        clients.select(unnest(picked))
        .where(F.col("_id").isNotNull())
        .select(F.col("_id").alias("client_id"), F.col("_rows").alias("n_rows"), F.col("_fast").alias("n_fast"))
    )
