"""Find text that repeats across documents, down to the byte, and cut it out of all but the first.

A string of ``length`` bytes is repeated if it also starts in a document with a smaller id. Documents
are held in blocks of a few megabytes, and only little text moves between them:

1. Each string has a key, the smallest hash of the short strings in it. Equal strings have equal
   keys, and strings that follow each other mostly share one, so a run of them is one entry.
2. Blocks exchange their keys. A key that stands in one place alone cannot belong to a repeat.
3. The runs of all other keys meet by key. There, a Burrows-Wheeler transform of their texts tells
   equal strings: backward extension finds where neighbouring suffixes part, by
   increasing length of what they share, and stops at ``length``.
4. The repeated ranges go back to their blocks.

Within a block, a run that an earlier document holds as well is settled at once, so that text
in very many documents moves once a block. The strings of a key in very many blocks get keys of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendwise.llm.hashing import U64, segment_hashes, text_chunks
from sendwise.session import ensure_checkpoint_dir

SHORT = 16  # bytes of the strings whose hashes make the keys
BLOCK_BYTES = 4 << 20
KEY_SHARE = 64 << 20  # bytes of documents whose keys meet in one group
RUN_SHARE = 1 << 20  # bytes of documents whose runs are compared at once
TOGETHER = 16  # such shares move as one group: blocks and groups both grow with the input, and each pair of them is a row
COMMON = 10_000  # blocks from which on a key is split
END = 0xFF  # never occurs in UTF-8
SORTED = 64

BLOCKS = "block long, part long, ids binary, offsets binary, data binary"
SHARED = "block long, part long, shared binary, common binary"
RUNS = "block long, part long, shares binary, ids binary, starts binary, sizes binary, data binary"
SPANS = "block long, starts binary, sizes binary"


@cache
def _codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    """Of this process: to set one up takes longer than to pack a small array."""
    return zstandard.ZstdCompressor(level=3), zstandard.ZstdDecompressor()


def _pack(values: np.ndarray) -> bytes:
    return _codec()[0].compress(np.ascontiguousarray(values).tobytes())


def _unpack(data: bytes, kind: type = np.uint8) -> np.ndarray:
    return np.frombuffer(_codec()[1].decompress(data), kind)


def _unpack_all(column: pa.ChunkedArray, kind: type = np.uint8) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(_unpack(x, kind) for x in column.to_pylist())])


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    """An Arrow table of whole numbers and packed arrays."""
    fields = [f.split() for f in schema.split(", ")]
    return pa.Table.from_pydict({name: [r[k] for r in rows] for k, (name, _) in enumerate(fields)}, pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}[kind]) for name, kind in fields]))


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All indices of the ranges that begin at ``starts`` and hold ``counts`` items."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same key, none across texts: first start, number of strings, key."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, U64)
    short = min(SHORT, length)
    at = np.arange(len(data) - short + 1)
    least, width, wanted = segment_hashes(data, at, at + short), 1, length - short + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = np.zeros(n + 1, np.int64)
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    np.add.at(inside, np.minimum(offsets[:-1], n), 1)
    np.add.at(inside, np.minimum(ends, n), -1)
    whole = np.cumsum(inside[:-1]) > 0
    new = whole.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
    first = offsets[:-1][ends > offsets[:-1]]
    new[first] = True
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(np.cumsum(whole)[starts] - 1, whole.sum()))
    return starts, counts, least[starts]


def equal_strings(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Group the positions of ``text``, read as a circle, by the ``length`` bytes from there on.

    Returns the positions group by group, and where each group begins among them.
    """
    n = len(text)
    rank = np.zeros(n, U64)
    for k in range(8):
        rank = rank << U64(8) | np.roll(text, -k)
    width = 8
    rank = np.unique(rank, return_inverse=True)[1]
    while width < length:
        rank = np.unique(rank << 32 | np.roll(rank, -width), return_inverse=True)[1]
        width *= 2
    suffixes = np.argsort(rank, kind="stable")
    last = text[suffixes - 1]  # the transform: the byte before each suffix
    order = np.argsort(last, kind="stable")
    extended = np.empty(n, np.int64)  # the place of each suffix after it is extended by the byte before it
    extended[order] = np.arange(n)
    same_byte = np.append(last[order][1:] == last[order][:-1], False)

    parted = np.zeros(n + 1, bool)  # where neighbours share fewer bytes than `length`
    parted[[0, n]] = True
    starts, ends = np.array([0]), np.array([n])
    for _ in range(length):
        owner = np.full(n + 1, -1, np.int64)
        sizes = ends - starts
        owner[extended[spread(starts, sizes)]] = np.repeat(np.arange(len(starts)), sizes)
        joined = (owner[:-1] == owner[1:]) & same_byte
        held = owner[:-1] >= 0
        ends = np.flatnonzero(held & ~joined) + 1
        starts = np.flatnonzero(held & ~np.append(False, joined[:-1]))
        new = ~parted[ends]
        starts, ends = starts[new], ends[new]
        parted[ends] = True
        if not len(ends):
            break
    return suffixes, np.flatnonzero(parted[:-1])


def _make_blocks(parts: int, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of documents (part -1) and the keys that they hold, by part."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1), BLOCK_BYTES):
                ids = batch.column(0).slice(first, len(offsets) - 1).fill_null(np.iinfo(np.int64).max).to_numpy()
                keys = np.unique(runs(data, offsets, length)[2])
                part = (keys % U64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                held, begin = np.unique(part[order], return_index=True)
                marks = np.split((keys[order] >> U64(32)).astype(np.uint32), begin[1:]) if len(held) else []
                rows = [(block, -1, _pack(ids), _pack(offsets), _pack(data))]
                rows += [(block, p, None, None, _pack(np.unique(m))) for p, m in zip(held.tolist(), marks, strict=True)]
                yield from _table(BLOCKS, rows).to_batches()
                block += 1

    return make


def _shared_keys(common: int) -> Callable[[pa.Table], pa.Table]:
    """For each block, the keys of a part that other blocks hold as well, and those that more than ``common`` hold."""

    def share(part: pa.Table) -> pa.Table:
        marks = [_unpack(m, np.uint32) for m in part["data"].to_pylist()]
        _, back, counts = np.unique(np.concatenate(marks), return_inverse=True, return_counts=True)
        blocks_with = np.split(counts[back], np.cumsum([len(m) for m in marks])[:-1])
        places = zip(part["block"].to_pylist(), part["part"].to_pylist(), marks, blocks_with, strict=True)
        return _table(SHARED, [(b, p, _pack(m[c > 1]), _pack(m[c > common])) for b, p, m, c in places])

    return share


def _wide_keys(table: pa.Table, column: str) -> np.ndarray:
    parts = [_unpack(m, np.uint32).astype(np.int64) | p << 32 for p, m in zip(table["part"].to_pylist(), table[column].to_pylist(), strict=True)]
    return np.concatenate([np.zeros(0, np.int64), *parts])


def _send_runs(key_parts: int, run_parts: int, length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The runs of a block that others may repeat, by part, and (without ids) the ranges that the block itself settles."""

    def send(block: pa.Table, shared: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        data, ids, offsets = _unpack(row["data"]), _unpack(row["ids"], np.int64), _unpack(row["offsets"], np.int64)
        starts, counts, keys = runs(data, offsets, length)
        wide = (keys % U64(key_parts)).astype(np.int64) << 32 | (keys >> U64(32)).astype(np.int64)
        _, back, often = np.unique(keys, return_inverse=True, return_counts=True)
        chosen = (often[back] > 1) | np.isin(wide, _wide_keys(shared, "shared"))
        split = np.isin(wide, _wide_keys(shared, "common"))
        alone = spread(starts[split], counts[split])
        whole = chosen & ~split
        starts, keys = np.concatenate([starts[whole], alone]), np.concatenate([keys[whole], segment_hashes(data, alone, alone + length)])
        ends = starts + np.concatenate([counts[whole], np.ones(len(alone), np.int64)]) + length - 1

        # Of equal runs, those in later documents are repeats.
        owner = ids[np.searchsorted(offsets, starts, side="right") - 1]
        order = np.lexsort((owner, segment_hashes(data, starts, ends)))
        starts, ends, keys, owner = starts[order], ends[order], keys[order], owner[order]
        first = np.append(True, np.diff(segment_hashes(data, starts, ends).view(np.int64)) != 0)[: len(starts)]
        least = owner[first][np.cumsum(first) - 1] if len(starts) else owner
        later = owner > least
        sizes = (ends - starts).astype(np.uint32)
        rows = [(row["block"], row["block"] % run_parts, None, None, _pack(starts[later]), _pack(sizes[later]), None)]
        starts, sizes, keys, owner = starts[~later], sizes[~later], keys[~later], owner[~later]
        share = (keys % U64(run_parts * TOGETHER)).astype(np.int64)
        order = np.lexsort((starts, share))
        for p, at in zip(*_split(share[order] // TOGETHER, order), strict=True):
            shares = np.bincount(share[at] % TOGETHER, minlength=TOGETHER)
            rows.append((row["block"], p, *map(_pack, (shares, owner[at], starts[at], sizes[at], data[spread(starts[at], sizes[at].astype(np.int64))]))))
        return _table(RUNS, rows)

    return send


def _split(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    held, begin = np.unique(sorted_keys, return_index=True)
    return held.tolist(), np.split(values, begin[1:]) if len(held) else []


def _find_repeats(length: int) -> Callable[[pa.Table], pa.Table]:
    """Ranges of the group's runs that a document with a smaller id holds as well, by block; settled ones pass through."""

    def find(group: pa.Table) -> pa.Table:
        settled = group.filter(pc.is_null(group["ids"])).select(["block", "starts", "sizes"])
        group = group.filter(pc.is_valid(group["ids"]))
        if not len(group):
            return settled
        shares = np.stack([_unpack(x, np.int64) for x in group["shares"].to_pylist()])
        ids, starts = _unpack_all(group["ids"], np.int64), _unpack_all(group["starts"], np.int64)
        sizes, data = _unpack_all(group["sizes"], np.uint32).astype(np.int64), _unpack_all(group["data"])
        block = np.repeat(group["block"].to_numpy(), shares.sum(axis=1))
        share = np.repeat(np.tile(np.arange(TOGETHER), len(shares)), shares.ravel())
        begin = np.cumsum(sizes) - sizes
        found = []
        for k in range(TOGETHER):
            at = np.flatnonzero(share == k)
            if len(at):
                found.append(compare(block[at], ids[at], starts[at], sizes[at], data[spread(begin[at], sizes[at])]))
        block, start, end = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(block, kind="stable")
        return pa.concat_tables([settled, _table(SPANS, [(b, *merge(start[i], end[i])) for b, i in zip(*_split(block[order], order), strict=True)])])

    def compare(block: np.ndarray, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Block, start and end of each repeated range."""
        at = np.cumsum(sizes) - sizes
        # Equal runs stand for each other.
        _, first, back = np.unique(segment_hashes(data, at, at + sizes), return_index=True, return_inverse=True)
        least = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(least, back, ids)
        later = ids > least[back]

        # Different runs can share strings only if they share a key.
        heads = spread(at[first], np.full(len(first), length - min(SHORT, length) + 1))
        keys = segment_hashes(data, heads, heads + min(SHORT, length)).reshape(len(first), -1).min(axis=1)
        _, same, often = np.unique(keys, return_inverse=True, return_counts=True)
        compared = often[same] > 1
        number = np.cumsum(compared) - 1
        first, least = first[compared], least[compared]
        text_sizes = sizes[first] + 1
        text = np.full(text_sizes.sum() + SORTED, END, np.uint8)
        begin = np.cumsum(text_sizes) - text_sizes
        text[spread(begin, sizes[first])] = data[spread(at[first], sizes[first])]

        windows = spread(begin, sizes[first] - length + 1)
        smallest = np.full(len(text), -1, np.int64)  # the least id of a document with the string that starts here
        smallest[windows] = np.repeat(least, sizes[first] - length + 1)
        suffixes, groups = equal_strings(text, length)
        by_group = np.minimum.reduceat(smallest[suffixes], groups)
        before = np.empty(len(text), np.int64)
        before[suffixes] = np.repeat(by_group, np.diff(np.append(groups, len(text))))
        repeated = windows[before[windows] < smallest[windows]]

        # Ranges in the blocks: whole runs of later documents, and repeated strings of the first.
        run_of = np.searchsorted(begin, repeated, side="right") - 1
        holders = np.flatnonzero(~later & compared[back])
        text_of = number[back[holders]]
        order = np.argsort(text_of, kind="stable")
        holders, text_of = holders[order], text_of[order]
        low, high = np.searchsorted(text_of, run_of), np.searchsorted(text_of, run_of, side="right")
        held = holders[spread(low, high - low)]
        start = starts[held] + np.repeat(repeated - begin[run_of], high - low)
        block, start = np.concatenate([block[later], block[held]]), np.concatenate([starts[later], start])
        return block, start, start + np.concatenate([sizes[later], np.full(len(held), length)])

    return find


def merge(starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, bytes]:
    """The union of some ranges as packed starts and sizes."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return _pack(starts[first]), _pack((reach[np.append(first[1:], len(starts)) - 1] - starts[first]).astype(np.uint32))


def _cut(block: pa.Table, spans: pa.Table) -> pa.Table:
    """Each document of a block with its repeated ranges and what is left of it."""
    row = block.to_pylist()[0]
    data, ids, offsets = _unpack(row["data"]), _unpack(row["ids"], np.int64), _unpack(row["offsets"], np.int64)
    starts = _unpack_all(spans["starts"], np.int64)
    ends = starts + _unpack_all(spans["sizes"], np.uint32)
    change = np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
    gone = np.cumsum(change)[:-1] > 0
    before = np.append(False, gone[:-1])
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    first = np.flatnonzero(gone & ~before)
    after = np.append(gone[1:], False)
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    last = np.flatnonzero(gone & ~after) + 1
    at = np.searchsorted(first, offsets)
    text = np.searchsorted(offsets, first, side="right") - 1
    pairs = pa.StructArray.from_arrays([pa.array(first - offsets[text]), pa.array(last - first)], ["start", "length"])
    kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
    known = pa.array(ids, mask=ids == np.iinfo(np.int64).max)
    columns = [known, pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pairs), pa.array(kept, pa.binary())]
    return pa.table(columns, ["doc_id", "n_bytes", "repeats", "kept"])


def cut_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Each document without the text that also stands in a document with a smaller id.

    A byte goes if a string of ``length`` bytes covers it that also starts in a document with a smaller
    doc_id. Strings lie within documents and are judged on the full texts. Columns: doc_id, n_bytes
    (of the UTF-8 text), repeats (start and length of each removed range, in bytes) and kept (the
    other bytes; a range may begin or end inside a character). A null text is empty. Rows with
    the same doc_id do not remove each other's text, and a null doc_id comes after all others.
    """
    if not 8 <= length <= SORTED:
        raise ValueError(f"length must be 8 to {SORTED} bytes")
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    key_parts, run_parts = total // KEY_SHARE + 16, total // (RUN_SHARE * TOGETHER) + 16
    held = texts.mapInArrow(_make_blocks(key_parts, length), BLOCKS).checkpoint()
    blocks = held.where("part < 0").groupBy("block")
    keys = held.where("part >= 0").select("block", "part", "data")
    shared = keys.groupBy("part").applyInArrow(_shared_keys(COMMON), SHARED)
    sent = blocks.cogroup(shared.groupBy("block")).applyInArrow(_send_runs(key_parts, run_parts, length), RUNS)
    found = sent.groupBy("part").applyInArrow(_find_repeats(length), SPANS)
    return blocks.cogroup(found.groupBy("block")).applyInArrow(_cut, "doc_id long, n_bytes long, repeats array<struct<start: long, length: long>>, kept binary")
