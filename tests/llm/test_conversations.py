"""Prefix tree, turn repair and SentencePiece ids against plain Python. All conversations are made up for the tests."""

import hashlib
import os
import random
import re
from collections import defaultdict
from functools import cache

import pytest
from sentencepiece import SentencePieceProcessor

from fleetlens.llm import language_id, piece_encoding
from fleetlens.llm.prefix_tree import prefix_tree
from fleetlens.llm.turn_repair import repair_report

TURNS = "conv_id long, turn int, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(turns, ids):
    sequences = {c: [] for c in ids}
    for c, turn, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        sequences[c].append((role or "", text or ""))
    members, children = defaultdict(list), defaultdict(list)
    for c, turns_of in sequences.items():
        for d in range(len(turns_of) + 1):
            members[tuple(turns_of[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, totals = [], {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[x] for x in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(x[0] for x in below) or 1, saved + sum(x[1] for x in below))
        ends = sorted(c for c in members[node] if len(sequences[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), *totals[node], sha(",".join(map(str, ends)))))
    return rows


def test_prefix_tree_of_bushes_chains_and_empty_conversations(spark):
    rnd = random.Random(3)
    turns = [(c, t, rnd.choice(["user", None]), rnd.choice(["a", "é", None])) for c in range(60) for t in range(c % 6)]
    turns += [(100 + c, t, "user", str(t)) for c in range(3) for t in range(40 + c)]      # a long chain
    turns += [(200, None, "user", "first"), (200, 1, "user", "a")]
    ids = [*range(60), 100, 101, 102, 200, 300]
    got = prefix_tree(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(i, 0) for i in ids], "conv_id long, node int"))
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.select(names).collect()), key=str) == sorted(plain_tree(turns, ids), key=str)


def plain_repair(rows):
    """Faults and the cheapest edits, ties to the least letters, by trying every edit at every place."""
    seen, faults = set(), []
    for _, _, role, text in rows:
        letters = re.sub("[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not letters else "duplicate" if (role, text) in seen else "" if letters[-1] in ".!?" else "truncated")
        seen.add((role, text))
    following = {"": "user", "s": "user", "u": "assistant", "a": "user"}

    @cache
    def best(i, state, inserted):
        ways = [(0, "", ())] if i == len(rows) and state in ("", "a") else []

        def edit(cost, letter, to, role, text, state, inserted=0):
            further, audit, kept = best(to, state, inserted)
            ways.append((cost + further, letter + audit, kept if role is None else (f"{role}:{text}", *kept)))
        role = following[state]
        if inserted < 3:
            edit(3, "I", i, role, "", role[0], inserted + 1)
        if i < len(rows):
            edit(4, "D", i + 1, None, None, state)
            if faults[i] in ("", "truncated"):
                more, own, text = 3 * bool(faults[i]), rows[i][2], rows[i][3]
                edit(3 + more, "R", i + 1, role, text, role[0])
                if own[0] == role[0] or (own[0] == "s" and state == ""):
                    edit(more, "K", i + 1, own, text, own[0])
        return min(ways, default=(1 << 40, "", ()))

    cost, audit, kept = best(0, "", 0)
    return (*[faults.count(x) for x in ("blank", "duplicate", "truncated")], cost, audit, sha("\n".join(kept)))


def test_repairs_are_the_cheapest_and_least(spark):
    rnd = random.Random(5)
    texts = ["Yes.", "No!", "cut of", " ", "", "Why? "]
    convs = {c: [(c, t, rnd.choice(["user", "assistant", "assistant", "user", "system"]), f"{rnd.choice(texts)}") for t in range(c % 14)]
             for c in range(90)}
    turns = [r for rows in convs.values() for r in rows]
    got = repair_report(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(c,) for c in convs], "conv_id long"))
    names = ["blank", "duplicate", "truncated", "cost", "audit", "repaired_sha256"]
    got = {r.conv_id: tuple(r[x] for x in names) for r in got.collect()}
    assert got == {c: plain_repair(rows) for c, rows in convs.items()}


def test_conversation_jobs_on_empty_tables(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_tree(none, none).count() == 0
    assert repair_report(none, none).count() == 0


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR", "")
    path = os.path.join(folder, "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no folder with piece_bpe_32k.model")
    return piece_encoding.load_model(path)


def test_piece_ids_are_the_librarys(spark, model):
    rnd = random.Random(9)
    texts = [None, "", " ", "  two  spaces ", "▁▁", "a\x00b", "日本語 text", "🦊🦊", "ﬁne ①", "x" * 5000, "ab" * 3000, "\n\t"]
    texts += ["".join(rnd.choices("aehinorst ▁é.,1", k=rnd.randrange(60))) for _ in range(1500)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = SentencePieceProcessor(model_proto=model)
    for r in piece_encoding.encode_texts(rows, model, decoded=True).collect():
        want = library.encode(texts[r.doc_id] or "")
        assert (r.ids, r.decoded) == (want, library.decode(want))


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    for table in (docs, docs.limit(0)):
        got = language_id.identify(docs, language_id.fit(table)).collect()
        assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)] * 2
    assert language_id.identify(docs.limit(0), language_id.fit(docs)).count() == 0


def test_pieces_learnt_in_one_task_serve_the_next(model):
    codec = piece_encoding._codec(model)
    draw = random.Random(7)
    # Made-up words, with and without pieces that fit at once.
    texts = ["".join(draw.choices("aeinrst b中", k=draw.randrange(90))) for _ in range(500)]
    assert [codec.encode(t) for t in texts] == [codec.processor.encode(t) for t in texts]
    assert piece_encoding._codec(bytes(bytearray(model))) is codec


def test_pieces_of_words_in_use_are_remembered(model, monkeypatch):
    monkeypatch.setattr(piece_encoding, "KNOWN_WORDS", 4)
    codec = piece_encoding.PieceCodec(model)
    encoded = []
    codec.known_words.encode = lambda word: encoded.append(word) or codec.word_ids(word)
    # Made-up lines; "the" comes back before four other words have passed.
    text = "the one\nthe two\nthe three\nthe four\nthe five  six\nthe "
    assert codec.encode(text) == codec.processor.encode(text)
    assert [encoded.count(word) for word in ("the", "▁the", "\n", "▁▁six")] == [1, 1, 1, 1]
    assert len(codec.known_words) + len(codec.known_words.earlier) <= 8
