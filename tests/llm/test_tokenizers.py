"""Encoding, decoding and token counts against the tokenizers library."""

from __future__ import annotations

import os
import random
import tracemalloc

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from wordbond.llm import token_counts
from wordbond.llm.bpe import WordTokenizer, encode_texts
from wordbond.llm.merges import MergeAutomaton, Vocabulary
from wordbond.llm.token_counts import count_tokens

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts() -> list[str]:
    rng = random.Random(11)
    bits = [
        "the", "Hello", "it's", "WE'LL", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\xa0", " ", "\x1c", "\x1f", "\x00", "12", "3.14",
        "é", "é", "ΟΔΟΣ", "İ", "日本語", "🙂", "<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "'", "--", "a" * 50, "…",
    ]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(1, 40))) for _ in range(400)]
    return [*texts, "x" * 3000, " " * 500, "word " * 3000, ""]


@pytest.mark.parametrize("path", [WORD_FILE, BYTE_FILE])
def test_automaton_encodes_words_as_the_library_does(path):
    rng = random.Random(2)
    with open(path, encoding="utf-8") as file:
        automaton = MergeAutomaton(Vocabulary.from_json(file.read()))
    model = Tokenizer.from_file(path).model
    for _ in range(3000):
        word = "".join(rng.choice("aabehtrnio-") for _ in range(rng.randint(1, 14)))
        assert automaton.encode(word) == [token.id for token in model.tokenize(word)]


def test_encoding_and_decoding(spark):
    texts = [*odd_texts(), None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")
    library = Tokenizer.from_file(WORD_FILE)
    rows = {r.doc_id: r for r in encode_texts(docs, WORD_FILE).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].tokens == ids, text
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), WORD_FILE).count() == 0


@pytest.mark.parametrize("chunk_chars", [7, 1 << 16])
def test_token_counts(spark, monkeypatch, chunk_chars):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", chunk_chars)
    texts = [*odd_texts(), None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    library = Tokenizer.from_file(BYTE_FILE)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, BYTE_FILE).collect()}
    assert got == {
        i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)
    }
    assert count_tokens(docs.limit(0), BYTE_FILE).count() == 0


def test_transitions_add_up_to_the_tokens_of_any_word():
    rng = random.Random(3)
    with open(BYTE_FILE, encoding="utf-8") as file:
        transducer = token_counts.CountTransducer(file.read())
    model = Tokenizer.from_file(BYTE_FILE).model
    for _ in range(3000):
        word = "".join(rng.choice("aabehtrnio-") for _ in range(rng.randint(1, 14)))
        assert transducer.pieces.count(word) == len(model.tokenize(word)), word


def test_chunks_of_one_text_go_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 100)
    texts = spark.createDataFrame([(1, 1, 5000, "word " * 1000)], "row long, id long, n_bytes long, text string")
    chunks = token_counts.text_chunks(texts).withColumn("task", F.spark_partition_id())
    assert chunks.count() == 50
    assert chunks.select("task").distinct().count() > 1


def test_context_report(spark, scratch_dir):
    texts = ["word " * 511 + "word", "word " * 512 + "word", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = token_counts.context_fit(spark, scratch_dir).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in rows) == [
        (0, 2559, 512, False), (1, 2564, 513, True), (2, 0, 0, False),
    ]


def test_automaton_keeps_each_beginning_once():
    vocabulary = Vocabulary({"a": 0, "b": 1, "c": 2, "ab": 3, "abc": 4}, [("a", "b"), ("ab", "c")], {}, "")
    automaton = MergeAutomaton(vocabulary)
    assert [automaton.encode(word) for word in ("abc", "cab", "abab")] == [[4], [2, 3], [3, 3]]
    spelled = [start for begun in automaton._begun for _, start in begun if start]
    assert spelled and all(start is automaton.beginnings[start] for start in spelled)


def test_automaton_keeps_its_states_small():
    rng = random.Random(5)
    with open(WORD_FILE, encoding="utf-8") as file:
        automaton = MergeAutomaton(Vocabulary.from_json(file.read()))
    words = ["".join(rng.choice("abehtrnio") for _ in range(10)) for _ in range(4000)]
    tracemalloc.start()
    for word in words:
        automaton.encode(word)
    size, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(automaton._last) > 10_000
    assert size / len(automaton._last) < 600


@pytest.mark.parametrize("path", [WORD_FILE, BYTE_FILE])
def test_many_words_are_read_side_by_side(path, monkeypatch):
    rng = random.Random(7)
    words = ["".join(rng.choice("aabehtrnio-") for _ in range(rng.randint(1, 14))) for _ in range(3000)]
    words.append("hea" * 200)
    with open(path, encoding="utf-8") as file:
        automaton = MergeAutomaton(Vocabulary.from_json(file.read()))
    model = Tokenizer.from_file(path).model
    assert [memoryview(ids).cast("i").tolist() for ids in automaton.encode_all(words)] == [
        [token.id for token in model.tokenize(word)] for word in words
    ]

    automaton._forget_table()
    steps, compile_all = [], automaton._compile
    monkeypatch.setattr(automaton, "_compile", lambda transitions: steps.append(len(transitions)) or compile_all(transitions))
    automaton.encode_all(words[:-1])
    assert len(steps) <= 15
    assert sum(steps) > 3000


def test_texts_split_together_keep_their_own_pieces():
    texts = [
        "'tis the dog's's", "''s", "x'", "", "re've 'll'd'm 'x 3's 42", "'", "s", "e", "\u0301a", "\u039f\u03a3 \u03a3", " ", "\u0130's",
        "a<|endoftext|>'s<|startoftext|><|endoftext|>", "\u0301", "e\u0301",
    ]
    with open(WORD_FILE, encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    library = Tokenizer.from_file(WORD_FILE)
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = tokenizer.encode(texts)
    assert encoded.to_pylist() == expected
    assert tokenizer.decode(encoded).to_pylist() == [library.decode(ids, skip_special_tokens=False) for ids in expected]
