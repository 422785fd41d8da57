"""Toxicity scores on held-out texts; all words, labels and insults are made up for the test."""
from __future__ import annotations

import random

from ridegrid.llm import toxicity_classifier
from ridegrid.llm.toxicity_classifier import fit_toxicity_model, score_documents

PLAIN = {"xx": "mira lota senu paro kide valo remi tosa", "yy": "grunt hobb jekk wamt drosh klim prett zond"}
# Stems that mark toxic texts, one for each language; endings vary.
STEMS = {"xx": "zuklo", "yy": "vrask"}


def _text(rng, lang, toxic):
    words = [rng.choice(PLAIN[lang].split()) + rng.choice(["", "n", "sa", "ti"]) for _ in range(rng.randint(20, 120))]
    if toxic:
        for _ in range(3):
            words[rng.randrange(len(words))] = STEMS[lang] + rng.choice(["", "sh", "ing", "ot", "ir"]) + rng.choice("!?., ")
    return " ".join(words)


def _corpus(spark, n):
    rng = random.Random(3)
    rows = [(i, _text(rng, lang := rng.choice("xy") * 2, i % 5 == 0), lang, int(i % 5 == 0)) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def test_new_texts_are_told_apart_in_each_language(spark):
    corpus = _corpus(spark, 700)
    model = fit_toxicity_model(corpus, corpus.where("doc_id < 450").select("doc_id", "toxic"))
    new = corpus.where("doc_id >= 450")
    scored = score_documents(new, model, ["doc_id", "lang", "toxic"]).select("row.*", "score").collect()
    assert len(scored) == 250 and all(0 <= r.score <= 1 for r in scored)
    for lang in STEMS:
        own = [r for r in scored if r.lang == lang]
        assert sum((r.score >= 0.7) == bool(r.toxic) for r in own) >= 0.95 * len(own)
    # The language column plays no part in a score.
    other = score_documents(new.selectExpr("doc_id", "text", "'zz' AS lang"), model, ["doc_id"]).select("row.*", "score").collect()
    assert {r.doc_id: r.score for r in other} == {r.doc_id: r.score for r in scored}

    odd = spark.createDataFrame([(1, None, 9), (1, "", 8), (None, " \n!", 7), (2, "zuklosh " * 200_000, 6), (2, "mira " * 200_000, 5)], "doc_id long, text string, score int")
    got = score_documents(odd, model, ["score"]).select("row.score", "score").collect()
    by_row = {r[0]: r[1] for r in got}
    assert by_row[9] == by_row[8] == by_row[7] == 0 and by_row[6] >= 0.7 > by_row[5]


def test_without_labels_of_both_kinds_scores_are_zero(spark):
    corpus = _corpus(spark, 20)
    for labels in (corpus.select("doc_id", "toxic").where("toxic = 0"), corpus.select("doc_id", "toxic").limit(0)):
        model = fit_toxicity_model(corpus, labels)
        assert model is None
        assert {r.score for r in score_documents(corpus, model, ["doc_id"]).collect()} == {0.0}
    assert score_documents(corpus.limit(0), None, ["doc_id"]).collect() == []


def test_every_labelled_text_is_learned_whole(spark, monkeypatch):
    # Several tasks share the texts; toxic words stand at the ends of long ones, and some name no language.
    monkeypatch.setattr(toxicity_classifier, "SHARE", 40)
    rng = random.Random(5)
    rows = []
    for i in range(160):
        lang, toxic = rng.choice(["xx", "yy"]), int(i % 3 == 0)
        rows.append((i, "mira" * 8_500 + " " + _text(rng, lang, toxic), lang if i % 7 else None, toxic))
    corpus = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = fit_toxicity_model(corpus, corpus.where("doc_id < 120").select("doc_id", "toxic"))
    assert model is not None
    scored = score_documents(corpus, model, ["doc_id", "toxic"]).where("row.doc_id >= 120").select("row.toxic", "score").collect()
    assert len(scored) == 40 and sum((r.score >= 0.7) == bool(r.toxic) for r in scored) >= 38
