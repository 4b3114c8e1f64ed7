"""Reshaping the wide log: column selection, melting and slot pairing.

Slots are discovered from column names (a prefix followed by digits), so logs
with other slot counts or numbering work unchanged. Every reshape here is a
narrow projection: a log row turns into its own slot rows without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_NAMES = ("x1", "x2", "x3")


def slot_numbers(columns: Sequence[str], prefix: str) -> list[int]:
    """Numbers ``j`` of the columns named ``<prefix><j>``, in ascending order."""
    pattern = re.compile(rf"^{re.escape(prefix)}(\d+)$")
    found = [int(m.group(1)) for c in columns if (m := pattern.match(c))]
    return sorted(found)


def paired_slots(columns: Sequence[str], sent_prefix: str = "ts", opened_prefix: str = "to") -> list[int]:
    """Slot numbers that have both a send and an open column."""
    opened = set(slot_numbers(columns, opened_prefix))
    return [j for j in slot_numbers(columns, sent_prefix) if j in opened]


def split_columns(df: DataFrame, columns: Sequence[str], prefix: str, id_col: str = "client_id") -> DataFrame:
    """Keep the id and ``columns``, renamed to ``<prefix><name>``."""
    return df.select(F.col(id_col), *[F.col(c).alias(f"{prefix}{c}") for c in columns])


def client_feature_table(log: DataFrame, id_col: str = "client_id") -> DataFrame:
    """Client features ``client_x1..x3`` with the client id, nulls kept."""
    return split_columns(log, list(FEATURE_NAMES), "client_", id_col)


def client_activity_table(
    log: DataFrame, id_col: str = "client_id", sent_prefix: str = "ts", opened_prefix: str = "to"
) -> DataFrame:
    """Message count and clock columns with an ``email_`` prefix and the client id."""
    cols = ["m"] + [f"{sent_prefix}{j}" for j in slot_numbers(log.columns, sent_prefix)]
    cols += [f"{opened_prefix}{j}" for j in slot_numbers(log.columns, opened_prefix)]
    return split_columns(log, cols, "email_", id_col)


def select_matching(df: DataFrame, pattern: str, keep: Sequence[str] = ("client_id",), invert: bool = False) -> DataFrame:
    """Keep ``keep`` plus the columns whose name contains ``pattern`` (case-sensitive).

    With ``invert`` the matching columns are dropped instead. Columns keep
    their table order.
    """
    chosen = [c for c in df.columns if c not in keep and ((pattern in c) != invert)]
    return df.select(*keep, *chosen)


def melt_slots(df: DataFrame, id_cols: Sequence[str], prefixes: Sequence[str] = ("ts", "to")) -> DataFrame:
    """Unpivot the clock columns to ``(id, variable, value)``, keeping nulls."""
    value_cols = [f"{p}{j}" for p in prefixes for j in slot_numbers(df.columns, p)]
    return df.unpivot(list(id_cols), value_cols, "variable", "value")


def slot_array(df: DataFrame, sent_prefix: str = "ts", opened_prefix: str = "to") -> Column:
    """Array of ``struct(slot, sent, opened)``, one element per paired slot number."""
    return F.array(
        *[
            F.struct(
                F.lit(j).alias("slot"),
                F.col(f"{sent_prefix}{j}").alias("sent"),
                F.col(f"{opened_prefix}{j}").alias("opened"),
            )
            for j in paired_slots(df.columns, sent_prefix, opened_prefix)
        ]
    )


def pair_slots(df: DataFrame, id_col: str = "client_id", sent_prefix: str = "ts", opened_prefix: str = "to") -> DataFrame:
    """One row per client and slot number with the send and open text of that slot.

    Pairs are matched by slot number in the column names, so ``ts1`` never
    meets ``to10``. This is a projection, not a join.
    """
    return df.select(id_col, F.inline(slot_array(df, sent_prefix, opened_prefix)))


def explode_messages(
    log: DataFrame,
    id_col: str = "client_id",
    sent_prefix: str = "ts",
    opened_prefix: str = "to",
    features: Sequence[str] = FEATURE_NAMES,
    count_col: str = "m",
) -> DataFrame:
    """One row per complete sent/opened pair, carrying the client features.

    A slot yields a row when both clocks and every feature are non-null, so a
    null feature drops all of a client's slots. The stated message count is
    carried as ``n_messages`` and never used to choose slots.
    """
    complete_features = F.lit(True)
    for f in features:
        complete_features = complete_features & F.col(f).isNotNull()
    slots = F.filter(
        slot_array(log, sent_prefix, opened_prefix),
        lambda s: complete_features & s["sent"].isNotNull() & s["opened"].isNotNull(),
    )
    return log.select(
        F.col(id_col), *features, F.col(count_col).alias("n_messages"), F.inline(slots)
    ).select(id_col, "slot", *features, "n_messages", "sent", "opened")
