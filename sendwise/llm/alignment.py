"""Align the tokens of two tokenizers over the same texts, and count which tokens stand for each other.

Both tokenizers encode a space and the text. Where a token of each ends at the same byte, a group
ends; the tokens of a group are linked with each other. Over a corpus, the number of documents
that hold a link tells real counterparts from accidents.

Neither tokenizer joins a word with the space after it, so texts are cut before such spaces, and
each Python worker aligns a stretch it has met only once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendwise.llm.encoding import _BYTE_OF, encoder
from sendwise.llm.hashing import _SPACE, HashTable, mix, segment_hashes, text_chunks
from sendwise.session import ensure_checkpoint_dir

SHARED_LINKS = 1 << 20
MOST_STRETCHES = 300_000
LARGE_GROUP = 4096
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rest"]


def common_ends(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two ascending arrays agree, as indices into either.

    Each end of the shorter one gallops through the longer one, from the place that its own rank
    suggests: steps double until they have passed it, and a binary search inside the last step
    finds it. All ends search at the same time.
    """
    if not len(short):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    last = len(long) - 1
    low = np.arange(len(short)) * len(long) // len(short)
    high, step = low.copy(), 1
    while (early := (long[low] > short) & (low > 0)).any():
        high[early] = low[early]
        low[early] = np.maximum(low[early] - step, 0)
        step *= 2
    step = 1
    while (late := (long[high] < short) & (high < last)).any():
        low[late] = high[late]
        high[late] = np.minimum(high[late] + step, last)
        step *= 2
    while (apart := low < high).any():
        middle = (low + high) >> 1
        below = apart & (long[middle] < short)
        low = np.where(below, middle + 1, low)
        high = np.where(apart & ~below, middle, high)
    found = np.flatnonzero(long[low] == short)
    return found, low[found]


def _stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts may be cut: at their starts, and at a space after a byte that is surely not white space."""
    wide = np.isin(data, np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8))  # lead bytes of white space beyond ASCII
    open_ = _SPACE[data] | wide
    open_[1:] |= wide[:-1]
    open_[2:] |= wide[:-2]
    edge = np.zeros(len(data), bool)
    edge[1:] = (data[1:] == 0x20) & ~open_[:-1]
    edge[offsets[:-1]] = True
    return np.flatnonzero(edge)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All indices of the ranges that begin at ``starts`` and hold ``counts`` items."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


class Vocabulary:
    """The bytes of each token of a tokenizer, and its id as text, followed by ``,`` or by ``end``."""

    def __init__(self, tokens: list[bytes], end: str):
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.inner, self.last = (np.array([f"{i}{mark}" for i in range(len(tokens))], object) for mark in (",", end))

    def differs(self, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the tokens of each stretch give other bytes than ``data`` holds for it."""
        lengths = self.lengths[ids]
        owner = np.repeat(np.arange(len(counts)), counts)
        wrong = np.bincount(owner, lengths, len(counts)).astype(np.int64) != sizes
        same_size = ~wrong[owner]
        got = self.data[_spread(self.starts[ids[same_size]], lengths[same_size])]
        stretch = np.repeat(np.arange(len(sizes)), sizes)
        stretch, data = stretch[~wrong[stretch]], data[~wrong[stretch]]
        wrong[stretch[got != data]] = True
        return wrong


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(counts.sum())), counts


class Aligner:
    """Aligns batches of texts; what it knows of a stretch is kept until ``forget``."""

    def __init__(self, path_a: str, path_b: str):
        self.a = encoder(path_a, plain=True)
        tokens = {i: t for t, i in self.a.tokenizer.get_vocab().items()}
        self.of_a = Vocabulary([bytes(_BYTE_OF.get(c, 0) for c in tokens.get(i, "")) for i in range(max(tokens) + 1)], "|")
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.of_b = Vocabulary([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], ";")
        self.space = self.b.piece_to_id("▁")
        self.forget()

    def forget(self) -> None:
        self.entry_of: dict[int, int] = {}
        self.link_of: dict[int, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 6), np.int64)  # tokens of A, of B, groups, links; whether bytes differ; different links
        self.links, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode_a(self, texts: list[str]) -> list[list[int]]:
        if self.a.quick:
            return [self.a.quick.encode_ordinary(t) for t in texts]
        return [x.ids for x in self.a.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, data: np.ndarray, sizes: np.ndarray) -> None:
        """Align new stretches of ``sizes`` bytes, each with its leading space."""
        raw, ends = data.tobytes(), np.cumsum(sizes)
        texts = [raw[e - n : e].decode() for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
        ids_a, n_a = _flat(self._encode_a(texts))
        ids_b, n_b = _flat([ids or [self.space] for ids in self.b.encode([t[1:] for t in texts], num_threads=1)])
        bad = self.of_a.differs(ids_a, n_a, data, sizes) | self.of_b.differs(ids_b, n_b, data, sizes)
        ids_a, ids_b = ids_a[~np.repeat(bad, n_a)], ids_b[~np.repeat(bad, n_b)]
        n_a, n_b = np.where(bad, 0, n_a), np.where(bad, 0, n_b)

        # Both end with every stretch, so one search aligns all stretches.
        ends_a, ends_b = np.cumsum(self.of_a.lengths[ids_a]), np.cumsum(self.of_b.lengths[ids_b])
        if len(ends_a) <= len(ends_b):
            last_a, last_b = common_ends(ends_a, ends_b)
        else:
            last_b, last_a = common_ends(ends_b, ends_a)
        in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        owner = np.repeat(np.arange(len(sizes)), n_a)[last_a]
        n_groups = np.bincount(owner, minlength=len(sizes))
        n_links = np.bincount(owner, in_a * in_b, len(sizes)).astype(np.int64)

        # Links: each token of A in a group with each of B. Large groups count equal ids first.
        large = np.flatnonzero(in_a * in_b > LARGE_GROUP)
        small = np.flatnonzero(in_a * in_b <= LARGE_GROUP)
        first_a, first_b = last_a + 1 - in_a, last_b + 1 - in_b
        each_a = _spread(first_a[small], in_a[small])
        partners = np.repeat(in_b[small], in_a[small])
        pairs = np.repeat(ids_a[each_a] << 32, partners) | ids_b[_spread(np.repeat(first_b[small], in_a[small]), partners)]
        of, times = np.repeat(owner[small], in_a[small] * in_b[small]), np.ones(len(pairs), np.int64)
        for g in large.tolist():
            b, m = np.unique(ids_b[first_b[g] : last_b[g] + 1], return_counts=True)
            for a, n in Counter(ids_a[first_a[g] : last_a[g] + 1].tolist()).items():
                pairs, times = np.concatenate([pairs, a << 32 | b]), np.concatenate([times, n * m])
                of = np.concatenate([of, np.full(len(b), owner[g])])
        different, back = np.unique(pairs, return_inverse=True)
        numbers = np.fromiter((self.link_of.setdefault(p, len(self.link_of)) for p in different.tolist()), np.int64, len(different))
        held, back = np.unique(of << 32 | numbers[back], return_inverse=True)
        self.links = np.concatenate([self.links, held & 0xFFFFFFFF])
        self.times = np.concatenate([self.times, np.bincount(back, times, len(held)).astype(np.int64)])
        n_held = np.bincount(held >> 32, minlength=len(sizes))
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, n_groups, n_links, bad, n_held], axis=1)])

        # The groups as text: the ids of A, then those of B, group by group.
        text = np.empty(len(ids_a) + len(ids_b), object)
        group_a, group_b = np.repeat(np.arange(len(in_a)), in_a), np.repeat(np.arange(len(in_b)), in_b)
        at_a, at_b = np.arange(len(ids_a)) + first_b[group_a], np.arange(len(ids_b)) + last_a[group_b] + 1
        text[at_a], text[at_b] = self.of_a.inner[ids_a], self.of_b.inner[ids_b]
        text[at_a[last_a]], text[at_b[last_b]] = self.of_a.last[ids_a[last_a]], self.of_b.last[ids_b[last_b]]
        text, ends = text.tolist(), np.cumsum(n_a + n_b)
        self.groups += ["".join(text[e - n : e]) for e, n in zip(ends.tolist(), (n_a + n_b).tolist(), strict=True)]

    def entries(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entries of the stretches of all texts in reading order, and how many each text has.

        A text that is empty, or that one of the tokenizers does not give back byte by byte, has none.
        """
        full = np.insert(data, offsets[:-1], np.uint8(0x20))
        bounds = offsets + np.arange(len(offsets))
        starts = _stretches(full, bounds)
        ends = np.append(starts[1:], len(full))
        hashes, first, back = np.unique(segment_hashes(full, starts, ends), return_index=True, return_inverse=True)
        found = np.array([self.entry_of.get(h, -1) for h in hashes.tolist()], np.int64)
        new = np.flatnonzero(found < 0)
        if len(new):
            found[new] = len(self.groups) + np.arange(len(new))
            sizes = (ends - starts)[first[new]]
            self._learn(full[_spread(starts[first[new]], sizes)], sizes)
            self.entry_of.update(zip(hashes[new].tolist(), found[new].tolist(), strict=True))
        entries = found[back]
        at = np.searchsorted(starts, bounds)
        bad = np.concatenate([[0], np.cumsum(self.sizes[entries, 4])])
        sound = (bad[at[1:]] == bad[at[:-1]]) & (np.diff(offsets) > 0)
        counts = np.diff(at)
        return entries[np.repeat(sound, counts)], np.where(sound, counts, 0)

    def links_of(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different links of entries, how often each occurs there, and how many each entry has."""
        counts = self.sizes[:, 5]
        at = _spread((np.cumsum(counts) - counts)[entries], counts[entries])
        return self.links[at], self.times[at], counts[entries]

    def pairs(self) -> np.ndarray:
        """The ids (A's in the upper half) of every link met so far."""
        return np.fromiter(self.link_of, np.int64, len(self.link_of))


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(path_a: str, path_b: str) -> Aligner:
    """This Python worker's aligner of two tokenizer files."""
    return _aligners.get((path_a, path_b)) or _aligners.setdefault((path_a, path_b), Aligner(path_a, path_b))


def count_links(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """Every link of the corpus: pair (A's id in the upper 32 bits, B's below), docs (that hold it) and best (no link of A's id has more).

    ``tokenizer_a`` is a byte-level BPE file for ``tokenizers``, ``tokenizer_b`` a ``sentencepiece`` model.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = aligner(tokenizer_a, tokenizer_b), np.zeros(0, np.int64)

        def counts() -> pa.RecordBatch:
            some = np.flatnonzero(held)
            return pa.RecordBatch.from_arrays([pa.array(known.pairs()[some]), pa.array(held[some])], ["pair", "docs"])

        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                if len(known.groups) > MOST_STRETCHES:
                    yield counts()
                    known.forget()
                    held = np.zeros(0, np.int64)
                entries, each = known.entries(data, offsets)
                once = np.unique(np.repeat(np.arange(len(each)), each) << 32 | entries)
                links, _, each = known.links_of(once & 0xFFFFFFFF)
                once = np.unique(np.repeat(once >> 32, each) << 32 | links)
                new = np.bincount(once & 0xFFFFFFFF, minlength=len(known.link_of))
                new[: len(held)] += held
                held = new
        yield counts()

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    of_a = Window.partitionBy(F.shiftright("pair", 32))  # at most as many rows as B has ids
    return counted.select("pair", "docs", (F.col("docs") == F.max("docs").over(of_a)).alias("best"))


def _most_common(links: DataFrame, limit: int) -> int:
    """The least power of two of documents that at most ``limit`` links reach."""
    bits = F.length(F.bin("docs")).alias("bits")
    total, least = 0, 62
    for r in sorted(links.groupBy(bits).count().collect(), reverse=True):  # at most 63 rows
        total += r["count"]
        if total > limit:
            break
        least = r["bits"] - 1
    return 1 << least


def align_documents(
    docs: DataFrame, tokenizer_a: str, tokenizer_b: str, links: DataFrame | None = None, keep: Column | None = None, shared: int = SHARED_LINKS
) -> DataFrame:
    """The alignment of every text, and how well the corpus supports it.

    Columns: doc_id; n_a and n_b (tokens); n_groups; n_links (pairs of token occurrences that share a
    group); n_best (links that are the best of their A id); count_sum (documents that hold
    a link, summed over links); groups, such as ``464|450;3797,11|6635,29892``: ids of A, of B, per group.
    ``keep`` turns groups into what is to be kept of it, such as a digest. A null or empty text has no tokens, nor
    has one that a tokenizer does not give back byte by byte: zeros and an empty text. Repeated rows stay.

    ``links`` comes from ``count_links`` (over ``docs`` unless given). Workers hold its ``shared`` most common
    links, by far most occurrences; the others, none of them frequent, are joined.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    links = (count_links(docs, tokenizer_a, tokenizer_b) if links is None else links).checkpoint()
    least = _most_common(links, shared)
    common = links.where(F.col("docs") >= least).toArrow()
    table = [common.column(c).to_numpy() for c in ("pair", "docs", "best")]
    known_links = docs.sparkSession.sparkContext.broadcast((HashTable(mix(table[0].astype(np.uint64))), *table[1:]))
    rest_type = pa.struct([("pair", pa.int64()), ("times", pa.int64())])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(tokenizer_a, tokenizer_b)
        where, n_docs, best = known_links.value
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                if len(known.groups) > MOST_STRETCHES:
                    known.forget()
                entries, each = known.entries(data, offsets)
                different, back = np.unique(entries, return_inverse=True)
                links, times, held = known.links_of(different)
                pairs = known.pairs()[links]
                at = where.find(mix(pairs.astype(np.uint64)))
                found = at >= 0
                scores = np.stack([np.where(found, times * np.append(best, False)[at], 0), np.where(found, times * np.append(n_docs, 0)[at], 0)], axis=1)
                ends = np.cumsum(held)
                sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(scores, axis=0)])
                per_entry = np.concatenate([known.sizes[different, :4], sums[ends] - sums[ends - held]], axis=1)
                sums = np.concatenate([np.zeros((1, 6), np.int64), np.cumsum(per_entry[back], axis=0)])
                ends = np.cumsum(each)
                per_text = sums[ends] - sums[ends - each]

                # Links that are not at hand, by text
                rare = np.concatenate([[0], np.cumsum(~found)])
                ends_rare = np.cumsum(held)
                n_rare = rare[ends_rare] - rare[ends_rare - held]
                place = _spread(rare[ends_rare - held][back], n_rare[back])
                of_text = np.concatenate([[0], np.cumsum(n_rare[back])])[np.concatenate([[0], ends])]
                values = pa.StructArray.from_arrays([pa.array(pairs[~found][place]), pa.array(times[~found][place])], fields=list(rest_type))
                rest = pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), values)

                names = list(map(known.groups.__getitem__, entries.tolist()))
                groups = ["".join(names[b - n : b])[:-1] for b, n in zip(ends.tolist(), each.tolist(), strict=True)]
                ids = batch.column(0).slice(first, len(each))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c) for c in per_text.T), pa.array(groups, pa.string()), rest], COLUMNS)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, rest array<struct<pair: long, times: long>>"
    aligned = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(align, schema)
    if keep is not None:
        aligned = aligned.withColumn("groups", keep)
    aligned = aligned.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rest = aligned.select("row", F.inline("rest")).groupBy("row", "pair").agg(F.sum("times").alias("times"))
    rest = rest.join(links.where(F.col("docs") < least), "pair").groupBy("row")
    more = rest.agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("docs")).alias("more_docs"))
    added = [(F.col(c) + F.coalesce(F.col(m), F.lit(0))).alias(c) for c, m in (("n_best", "more_best"), ("count_sum", "more_docs"))]
    return aligned.join(more, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *added, "groups")
