"""Languages of texts and of the passages in them.

Each word is scored for every language by its character strings. The scripts
of its letters rule out languages that don't use them. The Viterbi algorithm
then finds the best labels for all words together, where a change of language
costs a fixed penalty, so a text is split only where enough words speak for it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetlens.llm.batches import Texts, mix, texts

#: Hashed character strings for which each language has a score; string length in bytes.
SLOTS, LENGTH = 1 << 16, 4
#: Words that are labelled at a time.
BLOCK = 1 << 14
#: Log-likelihood that a change of language costs, and that a letter of a script foreign to the language does.
SWITCH, FOREIGN = 20.0, 8.0

#: First byte, in UTF-8, of each script's letters. ASCII letters count as Latin.
SCRIPTS = {"latin": range(0xC3, 0xCA), "greek": range(0xCE, 0xD0), "cyrillic": range(0xD0, 0xD4), "hebrew": range(0xD6, 0xD8),
           "arabic": range(0xD8, 0xDC), "indic": range(0xE0, 0xE1), "southeast": range(0xE1, 0xE2), "kana": range(0xE3, 0xE4),
           "han": range(0xE4, 0xEA), "hangul": range(0xEA, 0xEE)}
_SCRIPT = np.zeros(256, np.int64)
for _n, _bytes in enumerate(SCRIPTS.values(), 1):
    _SCRIPT[list(_bytes)] = _n


def _slots(piece: Texts) -> np.ndarray:
    """For each byte, the slot of the string that ends there."""
    padded = np.concatenate([np.full(LENGTH - 1, 32, np.uint8), np.where(piece.bytes < 33, np.uint8(32), piece.bytes)])
    key = np.zeros(len(piece.bytes), np.uint32)
    for k in range(LENGTH):
        key = key << np.uint32(8) | padded[k:k + len(key)]
    return (key * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64)


class Model:
    """Scores by slot and language, and the scripts that each language uses."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        share = (counts + 0.5) / (counts.sum(axis=0) + 0.5 * SLOTS)
        self.scores = np.log(share / (share.sum(axis=1, keepdims=True) / max(len(languages), 1))).astype(np.float32)
        self.foreign = np.where(scripts < 1e-3 * np.maximum(scripts.sum(axis=0), 1), FOREIGN, 0.0).astype(np.float32)
        self.foreign[0] = 0

    def word_scores(self, piece: Texts, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        slots, scores = _slots(piece), np.empty((len(begins), len(self.languages)), np.float32)
        other = len(piece.bytes) and piece.bytes.max() >= 0xCA
        edges = np.stack([begins, ends], 1).ravel()
        edges = edges[:-1] if len(edges) and edges[-1] == len(slots) else edges
        for i in range(len(self.languages)):
            each = self.scores[:, i][slots]
            if other:
                each = each - self.foreign[:, i][_SCRIPT[piece.bytes]]
            scores[:, i] = np.add.reduceat(each, edges)[::2] if len(begins) else 0
        return scores


def label_words(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best language of each word, given its scores (words by languages)."""
    best = int(scores.sum(axis=0).argmax())
    # If no run of words gains half a penalty in another language, one label is best for all.
    gain = np.cumsum(np.vstack([np.zeros(scores.shape[1]), scores - scores[:, [best]]]), axis=0, dtype=float)
    if (gain - np.minimum.accumulate(gain, axis=0)).max() <= switch / 2:
        return np.full(len(scores), best)
    # Plain numbers are faster here than arrays of one row; BLOCK words at a time bound the memory.
    came, value = np.empty(scores.shape, np.int32), [0.0] * scores.shape[1]
    for begin in range(0, len(scores), BLOCK):
        steps = []
        for row in scores[begin:begin + BLOCK].tolist():
            most = max(value)
            top, least = value.index(most), most - switch
            steps.append([i if v >= least else top for i, v in enumerate(value)])
            value = [max(v, least) + r for v, r in zip(value, row)]
        came[begin:begin + BLOCK] = steps
    labels, at = np.empty(len(scores), np.int64), value.index(max(value))
    for begin in reversed(range(0, len(scores), BLOCK)):
        back = []
        for step in reversed(came[begin:begin + BLOCK].tolist()):
            back.append(at)
            at = step[at]
        labels[begin:begin + BLOCK] = back[::-1]
    return labels


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Count the strings and scripts of every text whose language is known.

    The driver reads a row for each slot and language at most. Without any such
    text the model knows no language, and all texts are undetermined.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("lang is not null")
    languages = sorted(r[0] for r in known.select("lang").distinct().collect())
    if not languages:
        return Model([], np.zeros((SLOTS, 0)), np.zeros((256, 0)))
    number = {x: i for i, x in enumerate(languages)}
    n, kinds = len(languages), SLOTS + 256

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(kinds * n, np.int64)
        for piece in texts(batches):
            lang = np.repeat([number[x] for x in piece.rows.column("lang").to_pylist()], np.diff(piece.bounds))
            total += np.bincount(_slots(piece) * n + lang, minlength=len(total))
            total += np.bincount((SLOTS + _SCRIPT[piece.bytes]) * n + lang, minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": total[cells]})

    rows = known.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(kinds * n)
    counts[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    counts = counts.reshape(kinds, n)
    return Model(languages, counts[:SLOTS], counts[SLOTS:])


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", switch: float = SWITCH) -> DataFrame:
    """The language of every text, and its passages.

    Returns doc_id, lang_pred (the language that most of the text's bytes are
    in; 'und' for a text that is null or has no letter, and for all texts if the
    model knows no language), score (their share, 0
    for 'und') and spans: language, first word and number of words. Repeated
    rows are each labelled; an empty table gives no rows.
    """
    spans = pa.list_(pa.struct({"lang": pa.string(), "first_word": pa.int64(), "n_words": pa.int64()}))

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in texts(batches):
            begins, ends, first = piece.words()
            scores, out = model.word_scores(piece, begins, ends), []
            for a, b, text in zip(first[:-1], first[1:], piece.rows.column("text")):
                if a == b or not model.languages or not _has_letter(text.as_py()):
                    out.append(("und", 0.0, []))
                    continue
                labels = label_words(scores[a:b], switch)
                size = np.bincount(labels, ends[a:b] - begins[a:b])
                edges = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), b - a]
                out.append((model.languages[size.argmax()], size.max() / size.sum(), [
                    {"lang": model.languages[labels[x]], "first_word": x, "n_words": int(y - x)} for x, y in zip(edges, edges[1:])]))
            lang, score, parts = zip(*out)
            yield pa.RecordBatch.from_arrays([piece.rows.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(parts, spans)],
                                             ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        label, "doc_id long, lang_pred string, score double, spans array<struct<lang: string, first_word: long, n_words: long>>")
