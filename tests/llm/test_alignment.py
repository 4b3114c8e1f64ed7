"""Token alignment against a plain version that encodes whole texts and compares all ends, on made-up texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sendwise.llm.alignment import align_documents, common_ends, count_links
from sendwise.llm.encoding import _BYTE_OF

TEXTS = [
    None, "", " ", "a", "Hello, world!  It's  fine.", "tabs\tand\nlines \n\n end ", "ünï çödé 漢字 🙂 x y 　 z", "odd ▁ mark", "<s> <|endoftext|> </s>",
    "a" * 3000, "Donaudampfschifffahrt " * 400, "hello Hello HELLO", "hello world", "  two  spaces  ", "  line", "x   y",
]


@pytest.fixture(scope="module")
def second_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_galloping_finds_all_common_ends():
    draw = random.Random(5)
    for _ in range(300):
        a, b = (np.array(sorted(draw.sample(range(200), draw.randrange(60))), int) for _ in range(2))
        in_a, in_b = common_ends(a, b) if len(b) else (a[:0], b)
        assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


@pytest.mark.parametrize("shared", [1 << 20, 40, 0])
def test_alignment_equals_plain_version(documents, tokenizer, second_tokenizer, shared):
    first, second = Tokenizer.from_file(tokenizer), sentencepiece.SentencePieceProcessor(model_file=second_tokenizer)
    first.encode_special_tokens = True

    def tokens(text):
        a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
        in_a = [bytes(map(_BYTE_OF.get, first.id_to_token(i))) for i in a.ids]
        in_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        whole = (" " + text).encode()
        return (list(zip(a.ids, in_a)), list(zip(b, in_b))) if b"".join(in_a) == b"".join(in_b) == whole else ([], [])

    def groups(text):
        a, b = tokens(text) if text else ([], [])
        out, at, size_a, size_b = [([], [])], [0, 0], 0, 0
        while at[0] < len(a) or at[1] < len(b):
            if size_a <= size_b and at[0] < len(a):
                out[-1][0].append(a[at[0]][0])
                size_a += len(a[at[0]][1])
                at[0] += 1
            else:
                out[-1][1].append(b[at[1]][0])
                size_b += len(b[at[1]][1])
                at[1] += 1
            if size_a == size_b:
                out.append(([], []))
        return out[:-1]

    texts = TEXTS + TEXTS[4:6]
    expected = [groups(t) for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in expected]
    counts = Counter(p for doc in links for p in doc)
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    docs = documents(list(enumerate(texts)))
    got = sorted(align_documents(docs, tokenizer, second_tokenizer, shared=shared).collect())
    assert len(got) == len(texts)
    for r, g, linked in zip(got, expected, links, strict=True):
        assert r.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g))
        assert r.n_links == linked.total() and r.count_sum == sum(n * counts[p] for p, n in linked.items())
        assert r.n_best == sum(n for p, n in linked.items() if counts[p] == best[p[0]])
    assert {(r.pair >> 32, r.pair & 0xFFFFFFFF): r.docs for r in count_links(docs, tokenizer, second_tokenizer).collect()} == counts


def test_no_documents(documents, tokenizer, second_tokenizer):
    assert align_documents(documents([(1, "a")]).limit(0), tokenizer, second_tokenizer).collect() == []
