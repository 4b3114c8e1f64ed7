"""Pack documents into training sequences of a fixed number of tokens, with as few sequences as possible.

Lengths are whole numbers up to the sequence length, so a packing is decided on the
histogram of lengths, whatever the number of documents: the dominance reduction of
Martello and Toth fixes sequences that some best packing is sure to hold, and best
fit, longest first, places the rest. Documents then take their places by their rank
within their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendwise.llm.encoding import encoder
from sendwise.llm.hashing import text_chunks

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode each whole text, add ``end_id``, and cut what is longer than ``capacity``.

    Only the first piece of a cut document may be shorter than ``capacity``. A null or empty
    text is one piece that holds the end id alone. Repeated rows are packed as often as they
    occur. Columns: doc_id, piece, start, length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                ids, counts = encode(data, offsets)
                ends = np.cumsum(counts)
                full = np.insert(ids, ends, np.uint32(end_id)).astype("<u4")
                totals = counts + 1
                pieces = -(-totals // capacity)
                row = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                short = totals - capacity * (pieces - 1)
                start = np.where(piece == 0, 0, short[row] + capacity * (piece - 1))
                length = np.where(piece == 0, short[row], capacity)
                at = (np.cumsum(totals) - totals)[row] + start
                view = memoryview(full)
                crc = [zlib.crc32(view[a:b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                ids_of = batch.column(0).slice(first, len(counts)).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [ids_of, pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def dominating_partners(length: int, left: np.ndarray, capacity: int) -> list[int] | None:
    """What to put beside a piece of ``length`` so that no other choice can save a sequence; None if that is open.

    ``left`` counts the pieces of each length, this one included. A choice dominates another if its
    pieces could take the places of the other's: each of them is at least as long as those it replaces.
    """
    room = capacity - length
    copies = np.minimum(left[: room + 1], 3)  # no choice judged here holds more pieces
    if length <= room:
        copies[length] = min(left[length] - 1, 3)
    fits = np.repeat(np.arange(room + 1), copies)
    if not len(fits):
        return []
    longest = int(fits[-1])
    if longest == room or fits[:2].sum() > room or len(fits) == 1:
        return [longest]
    if len(fits) > 2 and fits[:3].sum() <= room:
        return None
    # At most two fit: the longest alone, or with the longest that fits beside it, may dominate every pair.
    beside = np.minimum(np.searchsorted(fits, room - fits, side="right"), np.arange(len(fits))) - 1
    paired = beside >= 0
    if longest >= (fits[paired] + fits[beside[paired]]).max():
        return [longest]
    if not paired[-1]:
        return None
    second = int(fits[beside[-1]])
    longer = fits[fits > second][:2]
    return [longest, second] if len(longer) < 2 or longer.sum() > room else None


def fix_sequences(left: np.ndarray, capacity: int) -> Iterator[tuple[Counter[int], int]]:
    """Contents (length: pieces) of sequences that a best packing holds, and their number; takes the pieces off ``left``.

    What dominates still does so when pieces are gone, so equal sequences are fixed at once.
    """
    for length in range(capacity, 0, -1):
        while left[length]:
            partners = dominating_partners(length, left, capacity)
            if partners is None:
                break
            content = Counter([length, *partners])
            times = min(int(left[n]) // k for n, k in content.items())
            for n, k in content.items():
                left[n] -= k * times
            yield content, times


def plan_sequences(lengths: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Places for ``lengths`` (length: number of pieces), and the number of sequences.

    Each place row is (length, first rank, sequence, offset, copies): pieces of that length, by
    rank, fill ``copies`` places a sequence from that sequence and offset on. The work depends
    on the number of different lengths alone.
    """
    left = np.zeros(capacity + 1, np.int64)
    left[list(lengths)] = list(lengths.values())
    taken = dict.fromkeys(lengths, 0)
    places: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def put(length: int, count: int, sequence: int, offset: int, copies: int) -> None:
        places.append((length, taken[length], sequence, offset, copies))
        taken[length] += count
        left[length] -= count

    for content, times in fix_sequences(left.copy(), capacity):
        offset = 0
        for length, copies in content.items():
            put(length, copies * times, sequences, offset, copies)
            offset += copies * length
        sequences += times

    # Best fit: groups of equally filled sequences, by room left.
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    for length in np.flatnonzero(left)[::-1].tolist():
        free = length
        while left[length]:
            while free <= capacity and not room[free]:
                free += 1
            if free > capacity:
                copies = capacity // length
                first, count, fit = sequences, -(-left[length] // copies), capacity
                sequences += count
            else:
                (first, count), fit = room[free].pop(), free
                copies = fit // length
            whole = min(count, left[length] // copies)
            if whole:
                put(length, whole * copies, first, capacity - fit, copies)
                room[fit - copies * length].append((first, whole))
            rest = left[length] if whole < count else 0
            if rest:
                put(length, rest, first + whole, capacity - fit, rest)
                room[fit - rest * length].append((first + whole, 1))
                whole += 1
            if whole < count:
                room[fit].append((first + whole, count - whole))
            free = length
    return np.array(sorted(places), np.int64).reshape(-1, 5), sequences


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Offsets leave no gap from 0 on. Sequences are numbered from 0.
    """
    # The written copy fixes which rows a partition holds, also when an executor is lost.
    held = pieces.withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = held.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("_part", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}  # at most `capacity` rows
    places, _ = plan_sequences(totals, capacity)
    inside = Window.partitionBy("_part", "length").orderBy("doc_id", "piece")
    ranked = held.withColumn("_rank", F.row_number().over(inside) - 1).join(firsts, ["_part", "length"])
    columns = [c for c in pieces.columns]
    ranked = ranked.select(*columns, (F.col("_rank") + F.col("_first")).cast("long").alias("_rank"))
    keys = places[:, 0] << 44 | places[:, 1]
    at_length = columns.index("length")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(k).to_numpy(zero_copy_only=False) for k in (at_length, len(columns)))
            row = places[np.searchsorted(keys, length << 44 | rank, side="right") - 1]
            nth, copies = rank - row[:, 1], row[:, 4]
            made = [pa.array(row[:, 2] + nth // copies, pa.int64()), pa.array(row[:, 3] + nth % copies * length, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], [*columns, "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Encode, cut and pack whole documents; see ``token_pieces`` and ``pack_pieces``."""
    return pack_pieces(token_pieces(docs, tokenizer, capacity), capacity)
