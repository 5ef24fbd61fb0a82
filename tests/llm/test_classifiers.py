"""Toxicity and language on held-out documents and on odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from wordbond.llm.language import fit_languages, identify_languages
from wordbond.llm.toxicity import PATTERNS, Grammar, ToxicityModel, clause_patterns, fit_toxicity, learn_insults, score_toxicity


def test_clause_transducer():
    assert clause_patterns(["target", "insult"]) == {("insult", "aimed", "asserted")}
    assert clause_patterns(["negation", "insult", "insult"]) == {("insult", "loose", "denied"), ("insult", "loose", "asserted")}
    assert clause_patterns(["report", "negation", "threat"]) == {("threat", "loose", "reported")}
    assert clause_patterns(["target", "negation"]) == set()


def test_grammar_reads_clauses():
    grammar = Grammar(["fool", "clot*"])
    assert grammar.patterns("You are a fool.") == {("insult", "aimed", "asserted")}
    assert grammar.patterns("He is not there. Clotpole!") == {("insult", "loose", "asserted")}
    assert grammar.patterns("Not a fool, foolish fools; unclotted") == {("insult", "loose", "denied")}
    assert grammar.patterns("x" * 100_000 + " fool " * 50_000) == {("insult", "loose", "asserted")}


def test_toxicity_held_out(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = fit_toxicity(docs, labels.where("doc_id % 3 > 0"))
    found = score_toxicity(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id")
    wrong = found.where((F.col("score") >= 0.5).cast("int") != F.col("toxic")).count()
    assert wrong <= 0.03 * found.count()


def test_insults_that_clean_texts_quote_are_learned(spark):
    # Texts made up for the test.
    rows = [(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}x you are a blockhead k{chr(97 + i % 26)}", 1) for i in range(40)]
    rows += [(f"the weather in town {chr(97 + i % 26)}{chr(97 + i // 26)} is fine", 0) for i in range(300)]
    rows += [("he was never a blockhead", 0), ("she said blockhead is a rude word", 0)]
    rows = [(text.replace("a blockhead", f"{chr(97 + i % 26) * 3} blockhead") if toxic else text, toxic) for i, (text, toxic) in enumerate(rows)]
    assert "blockhead" in learn_insults(spark.createDataFrame(rows, "text string, toxic int"))


def test_insults_after_apostrophes_and_short_ones(spark):
    grammar = Grammar(["idiot"])
    assert grammar.patterns("Voilà l'idiot") == grammar.patterns("the idiot's car") == {("insult", "loose", "asserted")}
    assert grammar.patterns("He isn't an idiot") == {("insult", "aimed", "denied")}
    # Texts made up for the test.
    rows = [(f"{chr(97 + i) * 5} oaf {chr(98 + i) * 5}", 1) for i in range(20)] + [("fine weather", 0)] * 100
    assert learn_insults(spark.createDataFrame(rows, "text string, toxic int")) == ["oaf"]


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (2, "", 0), (None, "a fool", 0)], "doc_id long, text string, score int")
    model = ToxicityModel(["fool"], -4.0, 8.0, dict.fromkeys(PATTERNS, 0.0))
    assert [round(r.score, 3) for r in score_toxicity(docs, model).orderBy("doc_id").collect()] == [0.982, 0.018, 0.018, 0.018]
    assert score_toxicity(docs.limit(0), model).count() == 0
    empty = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(docs, empty).where("score >= 0.5").count() == 0


def test_languages_held_out(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    model = fit_languages(docs.where("doc_id % 3 > 0").select("text", "lang"))
    found = identify_languages(docs, model).join(docs.select("doc_id", "lang").where("doc_id % 3 = 0"), "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count()


@pytest.mark.parametrize("taught", [True, False])
def test_language_of_odd_rows(spark, taught):
    lessons = [("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "fr"), ("x", None)] * 5
    model = fit_languages(spark.createDataFrame(lessons if taught else [], "text string, lang string"))
    texts = [None, "", "12 !?", "the", "thed", "chien " * 400_000, "語"]
    docs = spark.createDataFrame([(i, t, "zz") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()}
    assert got == dict(enumerate(["und", "und", "und", "en", "en", "fr", "en"] if taught else ["und"] * 7))


def test_numerals_are_no_letters(spark):
    taught = spark.createDataFrame([("one two", "en"), ("eins zwei", "de")] * 5, "text string, lang string")
    odd = spark.createDataFrame([(1, "½ ² Ⅷ 12 _"), (2, "½one²")], "doc_id long, text string")
    found = identify_languages(odd, fit_languages(taught)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "en"}
