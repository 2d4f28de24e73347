"""Token ids of texts under a merge-type (BPE) SentencePiece model, and back.

Merging starts from single characters and joins, again and again, the two
neighbours whose union is the best piece (the leftmost of equals). Its result
is found here without running the merges over the text. Two tokens may stand
side by side exactly if merging their joined text gives those two again, and a
row of tokens in which all neighbours may is the one that merging gives. So
each word is read from left to right by its longest pieces, each found by one
walk down the trie of an Aho-Corasick automaton; where a piece doesn't fit its
left neighbour the next shorter one is tried, and where none does the last
token is taken back. Places that led nowhere are marked in a bitfield and never entered
again, which keeps the time proportional to the length.

Characters outside the vocabulary become the ids of their bytes. Null and
empty texts have no ids; texts of any length are taken whole. Only the id and
text columns are read, so others may have any name; repeated rows give
repeated results, an empty table an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fleetlens.llm.batches import texts

SPACE = "▁"

#: The score of a union that is no piece.
NEVER = float("-inf")

#: New words after which those not asked for since the last time are forgotten, so up to
#: twice as many are remembered; the longest such word; and the pairs of tokens remembered.
KNOWN_WORDS, KNOWN_LENGTH, KNOWN_PAIRS = 1 << 17, 48, 1 << 18


class _KnownWords(dict):
    """Ids of the words seen lately; others are encoded when they are asked for."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.encode, self.earlier = encode, {}

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = self.earlier.get(word)
        if found is None:
            found = self.encode(word)
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.earlier = dict(self)
                self.clear()
            self[word] = found
        return found


class PieceCodec:
    """Encoder and decoder for one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.processor = p = SentencePieceProcessor(model_proto=model)
        size = p.get_piece_size()
        if any(p.is_unused(i) for i in range(size)):
            raise ValueError("models with unused pieces are not supported")
        names = [p.id_to_piece(i) for i in range(size)]
        self.byte_ids = [i for i in range(size) if p.is_byte(i)]
        if len(self.byte_ids) != 256:
            raise ValueError("the model must have a piece for every byte")
        self.ids = {names[i]: i for i in range(size) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i))}
        self.scores = {piece: p.get_score(i) for piece, i in self.ids.items()}
        self.finder = ahocorasick.Automaton()
        #: The longest token that each beginning of a piece begins with, and the next shorter one of each token.
        self.longest: dict[str, str] = {}
        self.shorter: dict[str, str] = {}
        for piece in self.ids:
            self.finder.add_word(piece, len(piece))
            token = ""
            for end in range(1, len(piece) + 1):
                begin = piece[:end]
                if begin not in self.longest:
                    if end == 1 or begin in self.ids:
                        self.shorter[begin] = token
                        token = begin
                    self.longest[begin] = token
                token = self.longest[begin]
        self.reach = max(map(len, self.ids), default=1)
        # Where no piece has a space after another character, words never merge; nor do lines without line ends in pieces.
        self.joined = " " in p.normalize("a b") or any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.lines_apart = not any("\n" in piece for piece in self.ids if len(piece) > 1)
        self.known_words = _KnownWords(self.word_ids)
        # For each left token and the longest right one, the longest that fits.
        self.known_pairs: dict[str, dict[str, str]] = {}
        self.pairs_left = KNOWN_PAIRS
        self.known_merges: dict[str, list[tuple[float, str, str]] | None] = {}

    def merges(self, token: str) -> list[tuple[float, str, str]] | None:
        """Each merge that builds the token: its score, then the first and the last part after it.

        A score of NEVER ends the list. None for a text that merging leaves in several parts.
        """
        if token not in self.known_merges:
            parts, steps = list(token), []
            while steps is not None and len(parts) > 1:
                scores = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                best = max(scores)
                at = scores.index(best)
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                steps = None if best == NEVER else [*steps, (best, parts[0], parts[-1])]
            self.known_merges[token] = steps if steps is None else [*steps, (NEVER, "", "")]
        return self.known_merges[token]

    def merge_apart(self, left: str, right: str) -> bool:
        """Whether merging the joined text gives the two tokens again.

        Replays the merges of both, best first, until a union across the
        border would come before the next of them.
        """
        before, after = self.merges(left), self.merges(right)
        if before is None or after is None:
            return False
        last, first, union = left[-1], right[0], self.scores.get
        before, after = iter(before), iter(after)
        next_left, _, then_last = next(before)
        next_right, then_first, _ = next(after)
        while True:
            across = union(last + first, NEVER)
            if across > next_left and across >= next_right:
                return False
            if next_left >= next_right:
                if next_left == NEVER:
                    return True
                last = then_last
                next_left, _, then_last = next(before)
            else:
                first = then_first
                next_right, then_first, _ = next(after)

    def fitting(self, left: str, token: str) -> str:
        """The token, or the longest shorter one, that may follow the left one; an empty left one begins the word."""
        if not self.pairs_left:
            # Emptied in place, as a word that is being read holds one of them.
            for rights in self.known_pairs.values():
                rights.clear()
            self.pairs_left = KNOWN_PAIRS
        self.pairs_left -= 1
        found = token
        while found and not (self.merge_apart(left, found) if left else self.merges(found) is not None):
            found = self.shorter.get(found, "")
        self.known_pairs[left][token] = found
        return found

    def tokens(self, word: str) -> list[str]:
        """The word's tokens, by backtracking from the longest pieces."""
        n, pairs, longest, shorter, walk, reach = len(word), self.known_pairs, self.longest, self.shorter, self.finder.longest_prefix, self.reach
        failed = None
        found = []
        left, at, token = "", 0, ""
        while at < n:
            if not token:
                ahead = word[at:at + reach]
                token = longest.get(ahead[:walk(ahead)]) or ahead[0]
            rights = pairs.get(left)
            if rights is None:
                rights = pairs[left] = {}
            while token:
                fits = rights.get(token)
                token = self.fitting(left, token) if fits is None else fits
                end = at + len(token)
                if not (failed and token and failed[end >> 3] >> (end & 7) & 1):
                    break
                token = shorter.get(token, "")
            if token:
                found.append(token)
                left, at, token = token, end, ""
                continue
            # Nothing fits here: the last token gives way to the next shorter one, or to the one before it.
            while not token:
                failed = failed or bytearray(n // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                last = found.pop()
                at -= len(last)
                token = shorter.get(last, "")
            left = found[-1] if found else ""
        return found

    def word_ids(self, word: str) -> tuple[int, ...]:
        tokens = self.tokens(word)
        found = tuple(map(self.ids.get, tokens))
        if None in found:
            return tuple(chain.from_iterable([self.byte_ids[b] for b in token.encode()] if i is None else [i]
                                             for token, i in zip(tokens, found)))
        return found

    def words(self, text: str) -> list[str]:
        """The parts of a normalized text that no piece joins, some of them empty: words with the spaces before them."""
        if self.joined:
            return [text]
        # A normalized text has no blanks, so they can mark the cuts.
        if self.lines_apart:
            text = text.replace("\n", " \n ")
        text = text.replace(SPACE, f" {SPACE}")
        for _ in range(2):  # The second time for the spaces at odd places of a row.
            text = text.replace(f"{SPACE} {SPACE}", SPACE * 2)
        return text.split(" ")

    def encode(self, text: str) -> list[int]:
        words = self.words(self.processor.normalize(text))
        return list(chain.from_iterable(map(self.known_words.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


@lru_cache(1)
def _codec(model: bytes) -> PieceCodec:
    """The model's codec, which a worker process keeps for its next tasks with all it has learnt."""
    return PieceCodec(model)


def load_model(path: str) -> bytes:
    """The model file's bytes, read where the job is planned and sent along with its tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 decoded: bool = False) -> DataFrame:
    """``(id, ids array<int>)`` of every row, with the text they decode to if `decoded`."""
    kind = docs.schema[id_col].dataType.simpleString()
    columns = f"`{id_col}` {kind}, ids array<int>" + (", decoded string" if decoded else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for part in texts(iter([batch]), "text"):
                found = [codec.encode(text or "") for text in part.rows.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.array(np.fromiter(chain.from_iterable(found), np.int32, int(ends[-1])))
                out = [part.rows.column("id"), pa.ListArray.from_arrays(pa.array(ends), ids)]
                if decoded:
                    out.append(pa.array([codec.decode(ids) for ids in found], pa.string()))
                yield pa.RecordBatch.from_arrays(out, [id_col, "ids", "decoded"][:len(out)])

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(run, columns)
