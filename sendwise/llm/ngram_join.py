"""Exact Jaccard join of documents on their sets of word n-grams, reduced to groups of linked documents.

Two sets of similar size that reach the similarity differ in few shingles. Sets of one
size band are therefore cut, by shingle hash, into more slices than two linked sets can
differ in: they must share a whole slice. Sets that share one meet in a tile, where a
hashed bitmap of each set bounds the overlap from above and only pairs that pass are
intersected. Equal sets are compared once, and pairs already linked through others are
not compared again, so a group of copies costs about as much as its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendwise.llm.components import connected_components
from sendwise.llm.hashing import U64, mix, shingle_hashes, text_chunks, word_hashes
from sendwise.session import short_lived_shuffles

LOW = U64((1 << 50) - 1)
BITS = 2048
DIRECT = 1024  # a tile of so many sets is compared as a whole, a larger one slice by slice
MOST = 4096  # sets of one slice that share a tile; more are dealt over pairs of blocks
FILTER_BITS = 1 << 24


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes (50 bits) of all texts in a row, the size of each set and its digest (0: empty)."""
    words, counts = word_hashes(data, offsets)
    shingles, owner = shingle_hashes(words, counts, size)
    keys = np.sort((owner.astype(U64) << U64(50)) | (shingles >> U64(14)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    cuts = np.searchsorted(keys, np.arange(len(counts) + 1).astype(U64) << U64(50)) if len(counts) < 1 << 14 else None
    sizes = np.diff(cuts)
    hashes = keys & LOW
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(mix(hashes + U64(1)))])
    digests = np.where(sizes > 0, mix(sums[cuts[1:]] - sums[cuts[:-1]] + sizes.astype(U64)) | U64(1), U64(0))
    return hashes, sizes, digests


@lru_cache
def size_bands(similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First size of each band, its number of slices, and how many of those may be thin.

    A set of the band and a linked set of equal or larger size differ in at most ``slices - 1 - thin`` shingles.
    """
    starts, slices, thin = [1], [], []
    while starts[-1] < 1 << 31:
        starts.append(max(starts[-1] + 1, int(starts[-1] * 1.2)))
        largest = starts[-1] - 1
        differ = int((largest + int(largest / similarity + 1e-9)) * (1 - similarity) / (1 + similarity) + 1e-9)
        few = differ > 1  # as many as sets usually have
        while few < differ // 2:
            count = differ + 1 + few
            usual = count * (1 + starts[-2] / count) * np.exp(-starts[-2] / count)
            if few >= usual + usual**0.5:
                break
            few += 1 + few // 16
        thin.append(int(few))
        slices.append(differ + 1 + thin[-1])
    return np.array(starts[:-1]), np.array(slices), np.array(thin)


def slice_keys(hashes: np.ndarray, sizes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """A key for each slice of each set, in its own band and in those of smaller sets it may link to; and the set it is of.

    Slices of at most one shingle say little. They count only for a set that has more of them than its band allows,
    and empty slices only for a set that has more than that of those alone.
    """
    starts, slices, thin = size_bands(similarity)
    own = np.searchsorted(starts, sizes, side="right") - 1
    lowest = np.searchsorted(starts, np.ceil(sizes * similarity - 1e-9), side="right") - 1
    firsts = np.cumsum(sizes) - sizes
    keys, owners = [], []
    for step in range(int((own - lowest).max(initial=0)) + 1):
        sets = np.flatnonzero((sizes > 0) & (own - step >= lowest))
        if not len(sets):
            continue
        band, n = own[sets] - step, sizes[sets]
        count = slices[band]
        base = np.cumsum(count) - count
        at = np.repeat(firsts[sets] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        h = hashes[at]
        where = ((h >> U64(10)) * np.repeat(count.astype(U64), n) >> U64(40)).astype(np.int64) + np.repeat(base, n)
        held = np.bincount(where, minlength=count.sum())
        sums, ends = np.concatenate([np.zeros(1, U64), np.cumsum(mix(h + U64(7)))]), np.cumsum(held)
        owner = np.repeat(np.arange(len(sets)), count)
        part = np.arange(len(owner)) - base[owner]
        key = mix(sums[ends] - sums[ends - held] + mix((band[owner] * (1 << 32) + part + 1).astype(U64)))
        many, empty = (np.bincount(owner, held <= most, len(sets)) > thin[band] for most in (1, 0))
        keep = (held > 1) | ((held == 1) & many[owner]) | empty[owner]
        keys.append(key[keep])
        owners.append(sets[owner[keep]])
    return (np.concatenate(keys), np.concatenate(owners)) if keys else (np.zeros(0, U64), np.zeros(0, np.int64))


def linked_pairs(sets: list[np.ndarray], groups: list[np.ndarray] | None, similarity: tuple[int, int]) -> list[tuple[int, int]]:
    """Enough linked pairs of ``sets`` (sorted hashes) to connect all that are linked within a group; None: one group."""
    part, whole = similarity
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    sizes = np.array([len(s) for s in sets])
    maps = np.stack([np.packbits(np.bincount((s % U64(BITS)).astype(np.int64), minlength=BITS) & 1).view(U64) for s in sets])
    label = np.arange(len(sets))
    found = []
    for group in [np.arange(len(sets))] if groups is None else [np.sort(place[g]) for g in groups]:
        for k, i in enumerate(group[:-1]):
            end = np.searchsorted(sizes[group], sizes[i] * whole // part, side="right")
            others = group[k + 1 : end]
            others = others[label[others] != label[i]]
            if not len(others):
                continue
            both = sizes[i] + sizes[others]
            most = (both - np.bitwise_count(maps[others] ^ maps[i]).sum(axis=1, dtype=np.int64)) // 2
            for j in others[whole * most >= part * (both - most)]:
                if label[j] == label[i]:
                    continue
                merged = np.sort(np.concatenate([sets[i], sets[j]]), kind="stable")
                same = int((merged[1:] == merged[:-1]).sum())
                if whole * same >= part * (len(merged) - same):
                    found.append((int(order[i]), int(order[j])))
                    label[label == label[j]] = label[i]
    return found


def _shared_slices(keys: DataFrame) -> DataFrame:
    """Only keys that at least two different sets have: key, member, and first (the smallest member)."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = last_member = first = None
        single = False  # whether the last row is the only one of its key so far, and not yet given out
        for batch in batches:
            key, member = (c.to_numpy() for c in batch.columns)
            if not len(key):
                continue
            if last_key is not None:
                key, member = np.insert(key, 0, last_key), np.insert(member, 0, last_member)
            new = np.concatenate([[True], key[1:] != key[:-1]])
            fresh = new | np.concatenate([[True], member[1:] != member[:-1]])
            start = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
            lowest = member[start]
            if last_key is not None:
                lowest[key == last_key] = first
                fresh[0] = single
            run = np.cumsum(new) - 1
            shared = np.bincount(run, member != lowest, run[-1] + 1)[run] > 0
            give = fresh & shared
            last_key, last_member, first = key[-1], member[-1], lowest[-1]
            single = not shared[-1]
            yield pa.RecordBatch.from_arrays([pa.array(x[give]) for x in (key, member, lowest)], ["key", "member", "first"])

    dealt = keys.repartition("key").sortWithinPartitions("key", "member")
    return dealt.mapInArrow(runs, "key long, member long, first long")


def link_documents(docs: DataFrame, size: int = 5, similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """Group documents whose shingle sets link, directly or through others.

    A set holds the distinct ``size``-word shingles of the whole text, or its whole word sequence if
    that is shorter. Two sets link if their intersection is at least ``similarity`` (a fraction) of
    their union. Returns doc_id, n_shingles and component_id (the smallest doc_id of the group) for
    every row. Texts that are null or have no word have no shingles and link with nothing. Rows with
    equal doc_id are rows of their own.
    """
    with short_lived_shuffles(docs.sparkSession):
        members, roots = _linked_sets(docs, size, similarity)
    grouped = members.where("n_shingles > 0").join(roots, "member", "left").withColumn("root", F.coalesce("root", "member"))
    lowest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = members.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.join(lowest, "root").select("doc_id", "n_shingles", "component_id").union(alone)


def _linked_sets(docs: DataFrame, size: int, similarity: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    """Each document's set (doc_id, n_shingles, member), and the root of every set that links to another."""
    share = similarity[0] / similarity[1]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                _, sizes, digests = shingle_sets(data, offsets, size)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sizes)), pa.array(sizes, pa.int64()), pa.array(digests.view(np.int64))], ["doc_id", "n_shingles", "member"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()  # equal sets of one task are cut once
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                hashes, sizes, digests = shingle_sets(data, offsets, size)
                new = _not_met(digests, met)
                hashes, sizes, digests = hashes[np.repeat(new, sizes)], sizes[new], digests[new]
                keys, owner = slice_keys(hashes, sizes, share)
                for at in range(0, len(keys), 500_000):
                    yield pa.RecordBatch.from_arrays([pa.array(x[at : at + 500_000].view(np.int64)) for x in (keys, digests[owner])], ["key", "member"])

    members = texts.mapInArrow(describe, "doc_id long, n_shingles long, member long").checkpoint()
    shared = _shared_slices(texts.select("text").mapInArrow(cut, "key long, member long")).checkpoint()
    near = connected_components(shared.select(F.col("first").alias("a"), F.col("member").alias("b")))

    # A tile is a set of slices of one candidate group; a slice with too many sets is dealt over pairs of blocks.
    busy = shared.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > MOST)
    placed = shared.join(near.withColumnRenamed("node", "member"), "member").join(busy, "key", "left")
    groups = placed.where("_n is null").groupBy("root").agg(F.ceil(F.count(F.lit(1)) / 50_000).alias("_tiles"), F.approx_count_distinct("member").alias("_sets"))
    tiles = placed.where("_n is null").join(groups, "root")
    tile = F.xxhash64("root", F.when(F.col("_sets") > DIRECT, F.pmod("key", "_tiles")).otherwise(0))
    tiles = tiles.select(tile.alias("tile"), "member", F.when(F.col("_sets") > DIRECT, F.col("key")).alias("key"))
    blocks = F.ceil(F.col("_n") / (MOST // 2))
    dealt = placed.where("_n is not null").select("key", "member", blocks.alias("_b"), F.pmod(F.xxhash64("member"), blocks).alias("_i"))
    dealt = dealt.withColumn("_j", F.explode(F.expr("sequence(0L, _b - 1)")))
    dealt = dealt.select(F.xxhash64("key", F.least("_i", "_j"), F.greatest("_i", "_j")).alias("tile"), "member", F.lit(None).cast("long").alias("key"))
    tiles = tiles.union(dealt).groupBy("tile", "member").agg(F.collect_set("key").alias("keys"))

    position = F.pmod("member", F.lit(FILTER_BITS))
    words = shared.select((position / 64).cast("int").alias("w"), F.expr(f"shiftleft(1L, cast(pmod(member, {FILTER_BITS}) % 64 as int))").alias("b")).groupBy("w").agg(F.bit_or("b").alias("b"))
    wanted = np.zeros(FILTER_BITS // 64, np.int64)
    for row in words.toLocalIterator():  # of fixed size; what it lets through too much, the join drops
        wanted[row["w"]] = row["b"]
    bits = docs.sparkSession.sparkContext.broadcast(wanted.view(U64))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                hashes, sizes, digests = shingle_sets(data, offsets, size)
                place = digests & U64(FILTER_BITS - 1)
                keep = (bits.value[(place >> U64(6)).astype(np.int64)] >> (place & U64(63)) & U64(1)).astype(bool)
                keep[keep] = _not_met(digests[keep], met)
                ends = np.cumsum(sizes)
                rows = [hashes[ends[i] - sizes[i] : ends[i]].tobytes() for i in np.flatnonzero(keep)]
                yield pa.RecordBatch.from_arrays([pa.array(digests[keep].view(np.int64)), pa.array(rows, pa.binary())], ["member", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_tile(batches):
            ids = list(rows)
            sets = [np.frombuffer(rows[i][1], U64) for i in ids]
            keys = np.concatenate([np.asarray(rows[i][0], np.int64) for i in ids])
            groups = None
            if len(keys):
                owner = np.repeat(np.arange(len(ids)), [len(rows[i][0]) for i in ids])
                order = np.argsort(keys, kind="stable")
                groups = [g for g in np.split(owner[order], np.flatnonzero(np.diff(keys[order])) + 1) if len(g) > 1]
            links = linked_pairs(sets, groups, similarity)
            yield pa.RecordBatch.from_arrays([pa.array([ids[p[k]] for p in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    sets = texts.select("text").mapInArrow(gather, "member long, shingles binary")
    met = tiles.join(sets, "member").select("tile", "member", "keys", "shingles").repartition("tile").sortWithinPartitions("tile")
    links = met.mapInArrow(compare, "a long, b long").checkpoint()

    return members, connected_components(links).withColumnRenamed("node", "member")


def _not_met(digests: np.ndarray, met: set[int]) -> np.ndarray:
    """Which digests are new; remembers them."""
    out = np.zeros(len(digests), bool)
    for k, d in enumerate(digests.tolist()):
        if d and d not in met:
            met.add(d)
            out[k] = True
    return out


def _by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[int, tuple[list[int], bytes]]]:
    """The sets of each tile: member to its keys and shingles. Rows come in order of tile."""
    tile, rows = None, {}
    for batch in batches:
        for t, member, keys, shingles in zip(*(batch.column(k) for k in range(4)), strict=True):
            if t.as_py() != tile:
                if len(rows) > 1:
                    yield rows
                tile, rows = t.as_py(), {}
            rows[member.as_py()] = (keys.as_py(), shingles.as_py())
    if len(rows) > 1:
        yield rows
