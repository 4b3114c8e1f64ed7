"""Repeated text against a plain version that keeps every string in a dictionary, on made-up texts."""

import random

import numpy as np
import pytest

from sendwise.llm import repeats


def plain(docs: list[tuple[int, str]], length: int) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """What is left of each document, and the ranges that go."""
    texts = [(i, (t or "").encode()) for i, t in docs]
    least: dict[bytes, int] = {}
    for i, t in texts:
        for k in range(len(t) - length + 1):
            s = t[k : k + length]
            least[s] = min(least.get(s, i), i)
    out = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - length + 1):
            if least[t[k : k + length]] < i:
                gone[k : k + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone])))
        out.append((bytes(b for b, g in zip(t, gone) if not g), [(int(a), int(b - a)) for a, b in zip(edges[::2], edges[1::2])]))
    return out


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeéß漢 ", k=draw.randrange(1, 9))) for _ in range(300)]
    passages = [" ".join(draw.choices(words, k=30)) for _ in range(6)]
    texts = [None, "", "short", "a" * 400, "a" * 49, "a" * 50, "ab" * 200, passages[0], passages[0]]
    for _ in range(120):
        parts = [" ".join(draw.choices(words, k=draw.randrange(1, 40))), draw.choice(passages)[draw.randrange(40) :], "x" * draw.randrange(60)]
        draw.shuffle(parts)
        texts.append("".join(parts))
    return texts


@pytest.mark.parametrize("common", [10_000, 2])
@pytest.mark.parametrize("length", [50, 9])
def test_cut_equals_plain_version(documents, monkeypatch, length, common):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(repeats, "COMMON", common)
    texts = made_up_texts()
    ids = random.Random(1).sample(range(1000), len(texts))
    ids[-1] = ids[-2]  # a repeated id
    docs = list(zip(ids, texts, strict=True))
    got = repeats.cut_repeats(documents(docs).repartition(3), length).collect()
    rows = sorted((r.doc_id, bytes(r.kept), [tuple(x) for x in r.repeats], r.n_bytes) for r in got)
    assert rows == sorted((i, kept, spans, len((t or "").encode())) for (i, t), (kept, spans) in zip(docs, plain(docs, length), strict=True))


def test_no_documents(documents):
    assert repeats.cut_repeats(documents([(1, "a")]).limit(0)).collect() == []


def test_shares_of_a_group_move_as_one_row():
    text = np.array(random.Random(5).choices(range(97, 123), k=20_000), np.uint8)
    edges = np.array([0, 20_000, 40_000])
    packed = [repeats._pack(x) for x in (np.array([1, 2]), edges, np.concatenate([text, text]))]
    block, shared = repeats._table(repeats.BLOCKS, [(0, -1, *packed)]), repeats._table(repeats.SHARED, [])
    settled, sent = repeats._send_runs(1, 1, 50)(block, shared).to_pylist()
    assert settled["ids"] is None
    shares = repeats._unpack(sent["shares"], np.int64)
    assert len(shares) == repeats.TOGETHER
    assert shares.min() > 0
    assert shares.sum() == len(repeats._unpack(sent["starts"], np.int64))
