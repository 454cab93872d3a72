"""Byte-level BPE token ids of whole Arrow batches of texts.

A text is cut before every run of white space. Token ids never reach across such a cut, so each
distinct piece is encoded once per task, and texts are put together from the pieces' ids. Texts that
name an added token of the vocabulary, such as <|endoftext|>, are cut there and get its id.
"""

from __future__ import annotations

import json
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from tenderlake.llm.words import segment_hashes, text_bytes

#: How byte-level BPE cuts a text before merging: contractions, words, numbers, marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space other than the space and tab to carriage return, where pieces aren't cut.
OTHER_SPACE = regex.compile(r"[^\S\x20\x09-\x0D]")
#: A task forgets its pieces once it holds so many.
PIECES_HELD = 1_000_000
VOCABULARY = "byte_bpe_50k.json"


class Vocabulary(NamedTuple):
    tokens: dict[bytes, int]
    added: dict[str, int]  # recognised inside texts before all else


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Ids by token, from a ``tokenizers`` file of a byte-level BPE whose ids follow its merges.

    ``path`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        content = json.load(file)
    model, added = content["model"], content.get("added_tokens") or []
    if any(t.get(option) for t in added for option in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens that depend on the text around them aren't supported")
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (32, 160, 173)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokens = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if all(c in byte for c in token)}
    return Vocabulary(tokens, {t["content"]: t["id"] for t in added})


class Encoder:
    """Encodes texts as ``tokenizers`` does by default, without adding tokens around them."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens, self.added = vocabulary
        self.encode = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={}).encode_ordinary
        self.width = np.zeros(max(tokens.values()) + 1, np.int64)
        self.width[list(tokens.values())] = [len(t) for t in tokens]
        names = sorted(self.added, key=len, reverse=True)  # the longest of those that begin alike
        self.names = regex.compile(f"({'|'.join(map(regex.escape, names))})") if names else None
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes of pieces
        self.at = np.zeros((2, 0), np.int64)  # where a piece's ids are in ``ids``, and how many
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        """Encode new pieces, most of them in one text. Each starts with white space or a text."""
        joined = [i for i, p in enumerate(pieces) if p[0] in b" \t\n\v\f\r" and p[-1] not in b" \t\n\v\f\r"]
        alone = sorted(set(range(len(pieces))) - set(joined))
        ids = np.array(self.encode(b"".join(pieces[i] for i in joined).decode()), np.uint32)
        ends = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum([len(pieces[i]) for i in joined])) + 1 if joined else np.zeros(0, np.int64)
        others = [np.array(self.encode(pieces[i].decode()), np.uint32) for i in alone]
        counts = np.concatenate([np.diff(ends, prepend=0), [len(x) for x in others]]).astype(np.int64)
        starts = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, ids, *others])
        known = np.concatenate([self.known, hashes[joined], hashes[alone]])
        order = np.argsort(known)
        self.known, self.at = known[order], np.concatenate([self.at, [starts, counts]], axis=1)[:, order]

    def encode_column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and the offset of each text, with the end."""
        data, texts = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        cut = blank.copy()
        cut[1:] &= ~blank[:-1]
        cut[texts[:-1][texts[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        found, first, which = np.unique(segment_hashes(data, starts), return_index=True, return_inverse=True)
        if len(self.known) > PIECES_HELD:
            self._forget()
        new = np.flatnonzero(~np.isin(found, self.known, assume_unique=True))
        if len(new):
            raw, stops = data.tobytes(), np.append(starts[1:], len(data))
            self._learn(found[new], [raw[starts[i] : stops[i]] for i in first[new]])
        begin, count = self.at[:, np.searchsorted(self.known, found)[which]]
        ends = np.cumsum(count)
        ids = self.ids[np.repeat(begin - (ends - count), count) + np.arange(ends[-1])]
        offsets = np.concatenate([[0], ends])[np.searchsorted(starts, texts)]
        return self._mended(column, ids, offsets, data, texts)

    def _whole(self, text: str) -> np.ndarray:
        parts = self.names.split(text) if self.names else [text]  # every second one is an added token
        return np.array([x for i, part in enumerate(parts) for x in ([self.added[part]] if i % 2 else self.encode(part))], np.uint32)

    def _mended(self, column: pa.Array, ids: np.ndarray, offsets: np.ndarray, data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts with other white space or added tokens as a whole: both can join what was cut."""
        # such characters have one of these bytes in UTF-8, as have few others
        lead = np.isin(data, np.array([0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3], np.uint8))
        maybe = np.unique(np.searchsorted(texts, np.flatnonzero(lead), "right") - 1)
        odd = {int(i): t for i in maybe if OTHER_SPACE.search(t := column[int(i)].as_py())}
        for name in self.added:
            odd |= {int(i): column[int(i)].as_py() for i in np.flatnonzero(pc.match_substring(column, name).fill_null(False).to_numpy(zero_copy_only=False))}
        if not odd:
            return ids, offsets
        parts = [self._whole(odd[i]) if i in odd else ids[offsets[i] : offsets[i + 1]] for i in range(len(column))]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
