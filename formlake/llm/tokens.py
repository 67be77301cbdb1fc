"""Token ids of whole columns, from a byte-level BPE vocabulary file.

Texts are cut before spaces that always begin a new word, so most of a corpus is a
limited set of words.  Each batch encodes only words it has not met before and gathers
the ids of all others with NumPy.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

from formlake.llm import bytetext as bt

#: The split pattern that byte-level BPE vocabularies of this kind are made for.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a worker remembers; beyond it, it starts anew.
_REMEMBERED = 400_000
#: White space this long would overflow the stack of the split pattern's search.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")

#: Bytes that follow a space at the start of a word for certain: no white space, and none
#: of the lead bytes that non-ASCII white space can have.
_WORD_START = bt.NOT_SPACE.copy()
_WORD_START[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def byte_level_ranks(vocabulary: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE vocabulary given as tokenizer JSON.

    The format writes each byte as a printable character: itself if printable in
    Latin-1, otherwise the next free one from U+0100.
    """
    spec = json.loads(vocabulary)
    if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError("the vocabulary must be a byte-level BPE model")
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(0x100 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
    special = {t["content"] for t in spec.get("added_tokens", []) if t.get("special")}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    merged = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
    ids = [spec["model"]["vocab"][m.replace(" ", "")] for m in merged]
    if ids != sorted(ids):
        raise ValueError("token ids must follow the order of merges")
    return ranks


def added_tokens(vocabulary: str) -> dict[str, int]:
    """Strings that are one token wherever they stand, and their ids."""
    tokens = json.loads(vocabulary).get("added_tokens", [])
    if any(t.get(c) for t in tokens for c in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens that depend on the text around them are not supported")
    return {t["content"]: t["id"] for t in tokens}


class Encoder:
    """Encodes batches of texts; the file's added tokens keep their ids inside texts."""

    def __init__(self, vocabulary: str):
        added = added_tokens(vocabulary)
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=byte_level_ranks(vocabulary), special_tokens=added)
        self._added = re.compile(b"|".join(re.escape(x.encode()) for x in added)) if added else None
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)  # hashes, ascending
        self._at, self._size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts back to back, and the offsets between texts."""
        inside = np.zeros(len(data) + 1, bool)
        if len(data):
            inside[:-2] = (data[:-1] == 0x20) & _WORD_START[data[1:]]
            inside[offsets[1:][offsets[1:] > 0] - 1] = False  # what follows is another text
        # White space before an added token ends a stretch of text, so it stays in one piece.
        for token in self._added.finditer(data.tobytes()) if self._added else ():
            inside[max(token.start() - 1, 0):token.end()] = False
        inside[offsets] = True
        starts = np.flatnonzero(inside[:-1])
        ends = np.r_[starts[1:], len(data)][:len(starts)]
        words, first, place = np.unique(bt.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = self._look_up(words, data, starts[first], ends[first])
        size = self._size[at][place]
        ids = self._ids[bt.ranges(self._at[at][place], size)]
        return ids, np.r_[0, np.cumsum(size)][np.searchsorted(starts, offsets)]

    def _encode(self, word: bytes) -> list[int]:
        if len(word) < 10_000:
            return self._encode_split(word)
        # The pattern takes white space whole, but for the last character before other text.
        ids, text, at = [], word.decode(), 0
        for run in _LONG_SPACE.finditer(text):
            rest = text[run.end():run.end() + 100].encode()
            end = run.end() - bool(rest and not (self._added and self._added.match(rest)))
            ids += self._encode_split(text[at:run.start()].encode()) + self._encoding._encode_single_piece(text[run.start():end])
            at = end
        return ids + self._encode_split(text[at:].encode())

    def _encode_split(self, word: bytes) -> list[int]:
        if self._added and self._added.search(word):
            return self._encoding.encode(word.decode(), allowed_special="all")
        return self._encoding.encode_ordinary(word.decode())

    def _look_up(self, words: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self._known) > _REMEMBERED:
            self._forget()
        at = np.minimum(np.searchsorted(self._known, words), max(len(self._known) - 1, 0))
        new = np.flatnonzero(self._known[at] != words) if len(self._known) else np.arange(len(words))
        if not len(new):
            return at
        encode, raw = self._encode, data.tobytes()
        found = [encode(raw[a:b]) for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        self._at = np.r_[self._at, len(self._ids) + np.cumsum(size) - size]
        self._size = np.r_[self._size, size]
        self._ids = np.r_[self._ids, np.fromiter((i for x in found for i in x), np.uint32, int(size.sum()))]
        self._known = np.r_[self._known, words[new]]
        order = np.argsort(self._known, kind="stable")
        self._known, self._at, self._size = self._known[order], self._at[order], self._size[order]
        return np.searchsorted(self._known, words)
