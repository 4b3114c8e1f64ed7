"""Encode whole texts with a public tokenizer, remembering pieces between spaces.

A byte-level BPE tokenizer never merges across the start of white space, so a text is
the concatenation of shorter pieces. Each Python worker keeps the ids of pieces it
has met in a table of bounded size; only new pieces reach the tokenizer.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from sendwise.llm.hashing import _SPACE, U64, segment_hashes

SLOTS = 1 << 20
MOST_IDS = 16 << 20
LONG_PIECE = 2000


def load_tokenizer(path: str, plain: bool = False) -> Tokenizer:
    """The tokenizer of a ``tokenizers`` JSON file; if ``plain``, names of special tokens in a text are ordinary text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain
    return tokenizer


# The split of byte-level BPE, and how its vocabulary files print bytes: visible ones as themselves, the rest from U+0100 on.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
_BYTE_OF = {chr(b): b for b in _VISIBLE} | {chr(0x100 + k): b for k, b in enumerate(_HIDDEN)}


def _byte_level(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """The same encoding in a form that is quick on short pieces, if ids follow the order of merges."""
    spec = json.loads(tokenizer.to_str())
    before, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
    if spec.get("normalizer") is not None or not plain or model.get("type") != "BPE":
        return None
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    if any(model["vocab"].get("".join(m)) != 256 + k for k, m in enumerate(merges)):
        return None
    special = {x["content"] for x in spec.get("added_tokens", [])}
    ranks = {bytes(_BYTE_OF[c] for c in token): rank for token, rank in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _piece_edges(data: np.ndarray) -> np.ndarray:
    """Where no token can span: at the start of white space, before a spaced word, and where a word meets a mark.

    Bytes that may belong to a white-space character beyond ASCII never decide an edge.
    """
    n = len(data)
    edge = np.zeros(n + 1, bool)
    if n < 3:
        return edge
    space = _SPACE[data]
    wide = np.isin(data, np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8))  # lead bytes of all wider white space
    ends_wide = np.zeros(n, bool)
    ends_wide[1:] = wide[:-1]
    ends_wide[2:] |= wide[:-2]
    solid = ~space & ~wide & ~ends_wide
    edge[1:n] = space[1:] & solid[:-1]
    edge[1 : n - 1] |= (data[1:-1] == 0x20) & solid[2:]
    letter = ((data | 0x20) >= 97) & ((data | 0x20) <= 122)
    mark = (data > 0x20) & (data < 0x7F) & ~letter & ~((data >= 48) & (data <= 57))
    edge[1:n] |= letter[:-1] & mark[1:]
    return edge


class TextEncoder:
    """Encodes batches of texts to flat arrays of ids."""

    def __init__(self, path: str, plain: bool = False):
        self.tokenizer = load_tokenizer(path, plain)
        self.quick = _byte_level(self.tokenizer)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.names = [t.content.encode() for t in added if not (plain and t.special)]
        self._forget()

    def _forget(self) -> None:
        self.slot_hash = np.zeros(SLOTS, U64)
        self.slot_entry = np.full(SLOTS, -1, np.int64)
        self.starts = np.zeros(1 << 16, np.int64)
        self.lengths = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.entries = self.used = 0

    def _learn(self, pieces: list[str], named: bool) -> np.ndarray:
        """Encode new pieces; their entry numbers. ``named`` says that some may hold the name of an added token."""
        if self.quick and not named and max(map(len, pieces)) <= LONG_PIECE:
            found = [self.quick.encode_ordinary(x) for x in pieces]
        else:
            found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        total = int(lengths.sum())
        while self.entries + len(found) > len(self.starts):
            self.starts, self.lengths = np.concatenate([self.starts, self.starts * 0]), np.concatenate([self.lengths, self.lengths * 0])
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), total), np.uint32)])
        new = np.arange(self.entries, self.entries + len(found))
        self.lengths[new] = lengths
        self.starts[new] = self.used + np.cumsum(lengths) - lengths
        self.ids[self.used : self.used + total] = np.fromiter((i for x in found for i in x), np.uint32, total)
        self.entries += len(found)
        self.used += total
        return new

    def _entries(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of each piece in reading order, and the first piece of each text."""
        edge = _piece_edges(data) if self.quick else np.zeros(len(data) + 1, bool)
        raw = data.tobytes()
        named = [at.start() for name in self.names if name in raw for at in re.finditer(re.escape(name), raw)]
        for text in set(np.searchsorted(offsets, named, side="right") - 1):
            edge[offsets[text] : offsets[text + 1]] = False  # left whole to the tokenizer
        edge[offsets] = True
        edge[-1] = False
        starts = np.flatnonzero(edge)
        ends = np.append(starts[1:], len(data))
        hashes = segment_hashes(data, starts, ends)
        slots = (hashes & U64(SLOTS - 1)).astype(np.int64)
        entries = np.where(self.slot_hash[slots] == hashes, self.slot_entry[slots], -1)
        missed = np.flatnonzero(entries < 0)
        if len(missed):
            _, first, back = np.unique(hashes[missed], return_index=True, return_inverse=True)
            new = self._learn([raw[starts[i] : ends[i]].decode("utf-8", "replace") for i in missed[first]], bool(named))
            entries[missed] = new[back]
            at = missed[first]
            self.slot_hash[slots[at]] = hashes[at]
            self.slot_entry[slots[at]] = new
            # two new pieces may share a slot: the slot keeps the pair written last, hash and entry alike
        return entries, np.searchsorted(starts, offsets)

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of ids of each text."""
        if self.used > MOST_IDS:
            self._forget()
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        entries, first = self._entries(data, offsets)
        sums = np.concatenate([[0], np.cumsum(self.lengths[entries])])
        return sums[first[1:]] - sums[first[:-1]]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, and the number of ids of each text."""
        if self.used > MOST_IDS:
            self._forget()
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        entries, first = self._entries(data, offsets)
        lengths = self.lengths[entries]
        ends = np.cumsum(lengths)
        at = np.repeat(self.starts[entries] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
        sums = np.concatenate([[0], ends])
        return self.ids[at], sums[first[1:]] - sums[first[:-1]]


_encoders: dict[tuple[str, bool], TextEncoder] = {}


def encoder(path: str, plain: bool = False) -> TextEncoder:
    """The encoder of this Python worker for a tokenizer file; ``plain`` as in ``load_tokenizer``."""
    if (path, plain) not in _encoders:
        _encoders[path, plain] = TextEncoder(path, plain)
    return _encoders[path, plain]
