"""Personal data, benchmark leaks, language and toxicity on texts built here."""

from __future__ import annotations

import random

from postwatch.llm.decontamination import find_benchmark_leaks
from postwatch.llm.language import identify_language, train_language_model
from postwatch.llm.personal_data import find_personal_data
from postwatch.llm.toxicity import score_toxicity, train_toxicity


def test_spans_point_at_source_characters(spark, documents):
    # Identifiers made up for the test, plain and disguised.
    cases = {
        "é mail a.b@x.example.com!": [("email", "a.b@x.example.com", False)],
        "bob at mail dot example dot org said": [("email", "bob at mail dot example dot org", True)],
        "bob at a dot b dot c dot org": [("email", "bob at a dot b dot c dot org", True)],
        "ask john dot m dot smith at mail dot com, please": [("email", "john dot m dot smith at mail dot com", True)],
        "bob@mail dot com": [("email", "bob@mail dot com", True)],
        "bob [at] mail dot com": [("email", "bob [at] mail dot com", True)],
        "jo dot b@mail.com": [("email", "jo dot b@mail.com", True), ("email", "b@mail.com", False)],
        "look at the dot": [],
        "bob [at] mail (dot) org": [("email", "bob [at] mail (dot) org", True)],
        "4111 1111 1111 1111 and 4111 1111 1111 1112": [("card", "4111 1111 1111 1111", False)],
        "10.0.0.255 10.0.0.256": [("ip", "10.0.0.255", False)],
        "+1 (212) 555-0100 x": [("phone", "+1 (212) 555-0100", False)],
        "plus one two one two five five five zero one zero zero": [
            ("phone", "plus one two one two five five five zero one zero zero", True)
        ],
        "we met at noon. one two three": [],
        "": [],
    }
    texts = [*cases, None]
    got = {r["doc_id"]: r["spans"] for r in find_personal_data(documents(texts)).collect()}
    for i, (text, want) in enumerate(cases.items()):
        assert [(s["kind"], text[s["start"] : s["end"]], s["hidden"]) for s in got[i]] == want
    assert got[len(cases)] == []


def test_leaks_are_found_with_other_numbers_but_not_with_contradicting_ones(spark, documents):
    item = "a farmer sells 7 boxes of ripe apples and keeps 7 more boxes in the barn so how many are there"
    texts = [
        "intro words here " + item.upper() + " and more",
        "x y z " + item.replace("7", "12") + " end",
        "x y z " + item.replace("7", "12", 1).replace("7", "5") + " end",
        "a farmer sells vegetables and nothing else in this long and harmless text about the barn",
        None,
    ]
    benchmark = spark.createDataFrame([(3, item), (4, "too short"), (5, None)], "item_id long, text string")
    rows = {r["doc_id"]: r for r in find_benchmark_leaks(documents(texts), benchmark).collect()}
    assert {i: r["changed"] for i, r in rows.items()} == {0: False, 1: True}
    assert rows[0]["items"] == ["3"]


def test_leaks_are_judged_at_each_place_of_a_document(spark, documents):
    item = "a farmer sells 7 boxes of ripe apples and keeps 7 more boxes in the barn so how many are there"
    words = item.split()
    filler = lambda n, at: " ".join(f"w{chr(97 + i % 26)}{chr(97 + at)}" for i in range(n))
    plain = "one two three four five six seven eight nine ten red blue green black white pink grey brown gold lime teal plum rose sand"
    half = plain.split()
    texts = [
        " ".join(item.replace("7", n) for n in ("7", "12", "5", "31")),
        " ".join([item.replace("7", "12", 1), item, item.replace("7", "3", 1)]),
        " ".join([item.replace("7", "12", 1), item.replace("7", "3", 1)]),
        " ".join(" ".join(words[i : i + 5]) + " " + filler(300, i) for i in range(len(words) - 4)),
        " ".join(half[12:] + half[:12]),
        " ".join(half[:12]) + " " + filler(30, 1) + " " + " ".join(half[12:]),
    ]
    benchmark = spark.createDataFrame([(3, item), (4, plain)], "item_id long, text string")
    rows = {r["doc_id"]: r for r in find_benchmark_leaks(documents(texts), benchmark).collect()}
    assert {i: r["items"] for i, r in rows.items()} == {0: ["3"], 1: ["3"], 4: ["4"], 5: ["4"]}
    assert rows[0]["coverage"] == rows[1]["coverage"] == 1


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    vocabulary = {"en": "the with house water think shall".split(), "de": "der mit haus wasser denken schön".split()}
    text = lambda lang: " ".join(rng.choices(vocabulary[lang], k=12))
    rows = [(i, text(lang), lang) for i in range(120) for lang in [("en", "de")[i % 2]]]
    frame = spark.createDataFrame([*rows, (900, None, "en"), (901, "x", None)], "doc_id long, text string, lang string")
    model = train_language_model(frame)
    new = [(i, text(("en", "de")[i % 2])) for i in range(40)] + [(90, None), (91, "12 !")]
    got = {r["doc_id"]: r for r in identify_language(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert sum(got[i]["lang_pred"] == ("en", "de")[i % 2] for i in range(40)) >= 39
    assert [got[i]["lang_pred"] for i in (90, 91)] == ["und", "und"]


def test_toxicity_of_held_out_texts_with_disguised_insults(spark):
    # Made-up words stand for insults.
    rng = random.Random(3)
    plain = ["".join(rng.choices("aeiorstnl", k=rng.randint(3, 8))) for _ in range(300)]
    bad = ["grumblod", "snarkfip", "blotwick"]
    text = lambda toxic: " ".join(w for _ in range(6) for w in [*rng.choices(plain, k=5), *rng.choices(bad, k=toxic)])
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    model = train_toxicity(spark.createDataFrame([*rows, (999, None, 1)], "doc_id long, text string, toxic int"))
    new = [(i, text(i % 2)) for i in range(60)]
    new += [(70, " ".join(plain[:9]) + " grum.blod snark-fip blot_wick"), (71, None), (72, "")]
    new += [(80 + n, " ".join([*plain[:9], *(("-" * n).join(w) for w in bad)])) for n in range(1, 5)]
    got = {r["doc_id"]: r["score"] for r in score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert sum((got[i] >= 0.3) == bool(i % 2) for i in range(60)) >= 57
    assert got[70] >= 0.3 and got[71] < 0.3 and got[72] == got[71]
    assert all(got[80 + n] >= 0.3 for n in range(1, 5))
