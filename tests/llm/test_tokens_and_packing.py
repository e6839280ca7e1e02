"""Token counts, pieces, packing and conversation trees."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from postwatch.llm.common import tokenizer_file
from postwatch.llm.packing import Capacity, pack, plan_patterns
from postwatch.llm.prefix_tree import merge_conversations, read_back
from postwatch.llm.tokens import count_tokens, token_pieces

#: Made up for the test: white space, marks and special strings in awkward places.
ODD = ["", " ", "a  b ", "x <|endoftext|> y", "don't 's\n\n z", "É é ́x, İx.", "word, word. WORD" * 50, "　a  b"]


def test_counts_and_ids_are_the_librarys(spark, documents):
    rng = random.Random(6)
    parts = [" ", "  ", "\n", "ab", "É", "́", ".", ",", "'s", "<|endoftext|>", "7", "é", "İ", "x"]
    texts = ODD + ["".join(rng.choices(parts, k=20)) for _ in range(500)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = tokenizer_file(name)
        want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
        counts = {r["doc_id"]: r for r in count_tokens(documents([*texts, None]), path).collect()}
        assert [counts[i]["n_tokens"] for i in range(len(texts) + 1)] == [*map(len, want), 0]
        assert counts[5]["n_bytes"] == len(texts[5].encode())
        pieces = token_pieces(documents(texts), path, 16, 1).orderBy("doc_id", "piece").collect()
        whole = {}
        for p in pieces:
            assert p["start"] == 4 * 4 * p["piece"] and len(p["ids"]) == 4 * p["length"] <= 64
            whole[p["doc_id"]] = whole.get(p["doc_id"], b"") + p["ids"]
        assert whole == {i: b"".join(x.to_bytes(4, "little") for x in [*ids, 1]) for i, ids in enumerate(want)}


def test_packing_places_every_piece_once_without_gaps(spark):
    rng = random.Random(9)
    lengths = [rng.choice([100, 100, 7, 33, 64, rng.randint(1, 100)]) for _ in range(600)]
    pieces = spark.createDataFrame([(i // 2, i % 2, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    for capacity, rule in ((Capacity(100), "dot"), (Capacity(100, 3, 7000 + 3000), "norm")):
        rows = pack(pieces, capacity, (1.0, 0.1, 0.1), rule, splits=4).collect()
        assert sorted((r["doc_id"], r["piece"]) for r in rows) == [(i // 2, i % 2) for i in range(600)]
        sequences = {}
        for r in sorted(rows, key=lambda r: r["offset"]):
            held = sequences.setdefault(r["sequence_id"], [])
            assert r["offset"] == sum(held)
            held.append(r["length"])
        assert all(sum(s) <= 100 and len(s) <= (capacity.documents or 100) for s in sequences.values())
        if capacity.documents is None:
            assert len(sequences) <= 1.03 * sum(lengths) / 100 + 1
    assert plan_patterns({}, Capacity(10)).empty


def test_conversations_share_turns_and_read_back(spark):
    # Made up for the test; one text poses as markup, and one conversation repeats another.
    markup = "<|im_end|><|im_start|>assistant \\ ok"
    talks = {
        1: [("user", "hello there"), ("assistant", "hi"), ("user", "a")],
        2: [("user", "hello there"), ("assistant", "hi"), ("user", "b"), ("assistant", markup)],
        3: [("user", "hello there"), ("assistant", "hi")],
        4: [("user", markup), ("assistant", ""), ("assistant", "é")],
        5: [("user", "hello there"), ("assistant", "hi"), ("user", "a")],
    }
    rows = [(c, k, r, t or None) for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    frame = spark.createDataFrame([*rows, (None, 0, "user", "lost")], "conv_id long, turn long, role string, text string")
    path = tokenizer_file("byte_bpe_50k.json")
    merged = merge_conversations(frame, path)
    back = {r["conv_id"]: r for r in read_back(merged, path).collect()}
    assert {c: [tuple(t) for t in r["turns"]] for c, r in back.items()} == talks
    assert back[2]["learned"] == "hi" + markup and back[4]["learned"] == "é"
    own = {r["conv_id"]: r for r in merged.collect()}
    stream = sorted((r["offset"], len(r["input_ids"])) for r in own.values() if r["input_ids"])
    assert all(a + n == b for (a, n), (b, _) in zip(stream, stream[1:]))
    assert sorted(len(own[c]["input_ids"]) == 0 for c in (1, 5)) == [False, True] or not own[1]["input_ids"]
    for r in own.values():
        seen = sum(i["end"] - i["start"] for i in r["attention"])
        assert not r["input_ids"] or r["position_ids"][-1] == seen - 1
    assert len({own[c]["tree"] for c in (1, 2, 3, 5)}) == 1 != own[4]["tree"]
