"""Token lengths and packing against the tokenizer itself, on made-up texts."""

import zlib

from functools import cache

import numpy as np
from tokenizers import Tokenizer

from sendwise.llm.encoding import encoder
from sendwise.llm.packing import fix_sequences, pack_documents, plan_sequences
from sendwise.llm.token_lengths import context_limits, length_histogram

TEXTS = [None, "", "a", "The quick brown fox, isn't it?", "  spaces \n\n tab\t end ", "ünï çödé 漢字 🙂", "x" * 5000, "word and word " * 3000, "<|endoftext|>", "so it ends.<|endoftext|> And goes on"]


def test_packing_is_whole_and_gapless(documents, tokenizer):
    encode = Tokenizer.from_file(tokenizer)
    docs = documents(list(enumerate(TEXTS * 3)))
    rows = pack_documents(docs, tokenizer).collect()
    by_doc: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        by_doc.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(TEXTS * 3):
        ids = np.array([*encode.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = by_doc[i]
        assert sum(p.length for p in pieces) == len(ids) and all(p.length == 2048 for p in pieces[1:])
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in pieces)
    places: dict[int, list] = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for taken in places.values():
        ends = np.cumsum([n for _, n in sorted(taken)])
        assert [o for o, _ in sorted(taken)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert pack_documents(docs.limit(0), tokenizer).collect() == []


@cache
def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """Sequences of the best packing, by trying every content for the one that holds the first piece."""
    if not lengths:
        return 0

    def contents(rest, room, kept=()):
        yield kept + rest
        for k, n in enumerate(rest):
            if n <= room:
                yield from contents(rest[k + 1 :], room - n, kept + rest[:k])

    return 1 + min(fewest(left, capacity) for left in set(contents(lengths[1:], capacity - lengths[0])))


def test_fixed_sequences_belong_to_a_best_packing():
    draw = np.random.default_rng(3)
    fixed = larger = 0
    for _ in range(400):
        capacity = int(draw.integers(5, 30))
        lengths = np.sort(draw.integers(1 + capacity // 6, capacity + 1, draw.integers(1, 9)))[::-1]
        left = np.bincount(lengths, minlength=capacity + 1)
        found = list(fix_sequences(left, capacity))
        assert all(sum(n * k for n, k in content.items()) <= capacity for content, _ in found)
        rest = tuple(np.repeat(np.arange(capacity + 1), left)[::-1].tolist())
        best = fewest(tuple(lengths.tolist()), capacity)
        assert sum(times for _, times in found) + fewest(rest, capacity) == best
        assert plan_sequences(dict(zip(*map(np.ndarray.tolist, np.unique(lengths, return_counts=True)), strict=True)), capacity)[1] - best in (0, 1)
        fixed += len(found)
        larger += any(content.total() == 3 for content, _ in found)
    assert fixed > 400 and larger > 10


def test_names_of_special_tokens(tokenizer):
    text = "so it ends.<|endoftext|> And goes on"
    data, offsets = np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)])
    for plain in (False, True):
        whole = Tokenizer.from_file(tokenizer)
        whole.encode_special_tokens = plain
        assert encoder(tokenizer, plain).encode(data, offsets)[0].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_length_totals(documents, tokenizer):
    encode = Tokenizer.from_file(tokenizer)
    texts = TEXTS * 2 + ["word " * n for n in (1000, 1030, 2100)]
    lengths = np.array([len(encode.encode(t or "", add_special_tokens=False).ids) for t in texts])
    found = {r.n_tokens: r for r in context_limits(length_histogram(documents(list(enumerate(texts))), tokenizer)).collect()}
    assert sorted(found) == sorted(set(lengths.tolist()))
    for limit, r in found.items():
        assert (r.n_docs, r.docs_longer) == ((lengths == limit).sum(), (lengths > limit).sum())
        assert (r.kept_tokens, r.total_tokens) == (np.minimum(lengths, limit).sum(), lengths.sum())
        assert np.isclose(r.docs_share, (lengths <= limit).mean())
    assert context_limits(length_histogram(documents([]), tokenizer)).collect() == []
