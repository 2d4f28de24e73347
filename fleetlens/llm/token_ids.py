"""Token ids of whole texts, equal to those of the `tokenizers` library."""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizers cut a text before merging; no token crosses a cut.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: The character that stands for each byte in a byte-level vocabulary: itself if
#: it prints, otherwise the next one from 256 on.
_PRINTS = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTS]
BYTE_CHARS = [chr(b if b in _PRINTS else 256 + _OTHERS.index(b)) for b in range(256)]

#: White space in a row, in characters, that could be too much for `tiktoken`, which fails at a million.
LONG_BLANK = 100_000

#: New words after which those not asked for since the last time are forgotten. Some
#: 150 bytes each, for up to twice as many.
REMEMBERED = 200_000


class _Ids(dict):
    """Ids, as bytes, of words after `before`; encoded when first asked for."""

    def __init__(self, encode, before: str):
        self.encode, self.before, self.earlier = encode, before, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = self.encoded(word)
        if len(self) >= REMEMBERED:
            self.earlier = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encoded(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self.encode(self.before + word)
        head, *others = PIECES.findall(self.before + word) or [""]
        if not others:
            return self.encode(self.before + word)
        return (self[head[len(self.before):]] if head != self.before else self.encode(head)) + b"".join(map(self.encode, others))

    def forget(self) -> None:
        self.earlier = {}
        self.clear()


class TextEncoder:
    """Encodes texts with the tokenizer that `definition` (its JSON file's content) describes.

    Byte-level tokenizers that cut texts by the usual pattern have faster ways
    to the same ids. If their ids rise from merge to merge, `tiktoken` does the
    merging. Otherwise each word is encoded once and looked up afterwards, on
    texts whose words have one space or line end between them. The library
    encodes any other text as a whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        cut = spec.get("pre_tokenizer") or {}
        self.by_word = (spec["model"]["type"] == "BPE" and cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
                        and not spec.get("normalizer") and not spec.get("truncation") and not spec.get("padding"))
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.merge = self.tokenizer.model.tokenize
        self.first, self.later = _Ids(self._piece, ""), _Ids(self._piece, " ")
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.ranked = self._ranked(spec["model"]) if self.by_word else None

    def _ranked(self, model: dict) -> tiktoken.Encoding | None:
        """The model in `tiktoken`, or None if that could give other ids.

        It joins the neighbours whose union has the lowest id. These are the
        first merge's if ids rise from merge to merge and each token is what
        merging its own text gives.
        """
        if any(model.get(key) for key in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix")):
            return None
        vocabulary = model["vocab"]
        # A merge is a pair or, in older files, one text with a space.
        merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
        ids = [vocabulary[token] for token in merged]
        if (not vocabulary.keys() >= set(BYTE_CHARS) or ids != sorted(set(ids))
                or any([t.id for t in self.merge(token)] != [i] for token, i in zip(merged, ids))):
            return None
        byte = {char: b for b, char in enumerate(BYTE_CHARS)}
        ranks = {bytes(map(byte.__getitem__, token)): vocabulary[token] for token in BYTE_CHARS + merged}
        return tiktoken.Encoding("ranked", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of a text without cuts, straight from the merges."""
        tokens = self.merge("".join(map(BYTE_CHARS.__getitem__, piece.encode())))
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if not self.by_word or any(s in text for s in self.special):
            return self._whole(text)
        if self.ranked and not (len(text) >= LONG_BLANK and regex.search(rf"\s{{{LONG_BLANK}}}", text)):
            return self.ranked.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
        if " ".join(text.split()) != text.replace("\n", " "):
            return self._whole(text)
        lines = []
        for line in text.split("\n"):
            first, *later = line.split(" ")
            lines.append(self.first[first] + b"".join(map(self.later.__getitem__, later)))
        return self.first["\n"].join(lines)


_encoders: dict[str, TextEncoder] = {}


@contextmanager
def encoder(definition: str) -> Iterator[TextEncoder]:
    """This process's encoder, for one task.

    Later tasks use it again, but its words are forgotten: the process goes on
    to work for other steps, which need the memory.
    """
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = TextEncoder(definition)
    found = _encoders[definition]
    try:
        yield found
    finally:
        found.first.forget()
        found.later.forget()


def load_definition(path: str) -> str:
    """The content of a tokenizer file, to send along with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
