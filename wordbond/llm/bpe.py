"""Encoding texts with a lower-case, word-end byte-pair vocabulary, and decoding them again.

The tokenizer file says how texts are normalised (NFC, white space, lower case) and pre-split.  Many texts are split
at once with array operations; pieces seen before are looked up, and the new ones are encoded side by side by the merge
automaton.  Decoding writes the labels of the arcs, separated by blanks as the file names no decoder.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.merges import MergeAutomaton, Vocabulary, byte_symbols
from wordbond.llm.words import slices

CACHED_PIECES = 100_000
BYTES_TO_SYMBOLS = dict(enumerate(byte_symbols()))
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Surrogates never occur in texts: one marks the end of a text, the others stand for special tokens.
SURROGATES = range(0xD800, 0xE000)
TEXT_END = chr(SURROGATES[-1])
OTHER, BLANK, LETTER, SINGLE = range(4)


def character_kinds() -> np.ndarray:
    """What every character is to the splitting of texts; a number or mark is a piece by itself."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    characters = np.arange(len(kinds), dtype=np.uint32).tobytes().decode("utf-32-le", "surrogatepass")
    for kind, pattern in ((BLANK, r"\s+"), (LETTER, r"\p{L}+"), (SINGLE, r"\p{N}+")):
        for run in regex.finditer(pattern, characters):
            kinds[run.start() : run.end()] = kind
    kinds[SURROGATES.start : SURROGATES.stop] = SINGLE
    return kinds


class WordTokenizer:
    """Encodes many texts at once; keeps the token ids of pieces seen before, as the bytes of 32-bit integers."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        split, byte_level = spec["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or byte_level["add_prefix_space"] or spec["decoder"]:
            raise ValueError("only word vocabularies with NFC, lower case and no decoder are supported")
        if split["pattern"]["Regex"] != PIECES:
            raise ValueError(f"only vocabularies that split texts by {PIECES} are supported")
        vocabulary = Vocabulary.from_json(file_text)
        self.automaton = MergeAutomaton(vocabulary)
        self.kinds = character_kinds()
        self.special_strings = regex.compile("|".join(map(regex.escape, vocabulary.special)))
        self.marks = dict(zip(vocabulary.special, map(chr, SURROGATES)))
        self.mark_ids = {mark: np.int32(vocabulary.special[label]).tobytes() for label, mark in self.marks.items()}
        self.known = self.mark_ids | {TEXT_END: b""}
        labels = vocabulary.ids | vocabulary.special
        names = [""] * (max(labels.values()) + 1)
        for label, token in labels.items():
            names[token] = label
        self.labels = pa.array(names, pa.string())

    def split(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Pieces of all texts with a TEXT_END after those of each text, and the places of these ends."""
        joined = "".join([text + TEXT_END for text in texts])
        if any(label in joined for label in self.marks):
            joined = self.special_strings.sub(lambda found: self.marks[found[0]], joined)
        # The tokenizer knows no special form for a sigma at the end of a word.
        joined = unicodedata.normalize("NFC", joined).replace("\u03a3", "\u03c3").lower()
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self.kinds[codes]
        starts = kinds == SINGLE
        starts[:1] = True
        starts[1:] |= kinds[1:] != kinds[:-1]
        for place in np.flatnonzero(starts & (codes == ord("'"))).tolist():
            # An apostrophe takes these letters with it, and what follows them is a piece of its own.
            ending = joined[place + 1 : place + 3]
            size = 1 if ending[:1] in ("s", "t", "m", "d") else 2 if ending in ("re", "ve", "ll") else 0
            if size:
                starts[place + 1] = False
                starts[place + 1 + size] = True
        bounds = np.append(np.flatnonzero(starts), len(codes))
        filled = np.flatnonzero(kinds[bounds[:-1]] != BLANK)
        begin, end = bounds[filled], bounds[filled + 1]
        pieces = [joined[start:stop] for start, stop in zip(begin.tolist(), end.tolist())]
        return pieces, np.flatnonzero(codes[begin] == ord(TEXT_END))

    def _learn(self, pieces: list[str]) -> None:
        # No piece contains white space, so a line feed can part them.
        symbols = "\n".join(pieces).encode().decode("latin-1").translate(BYTES_TO_SYMBOLS)
        self.known.update(zip(pieces, self.automaton.encode_all(symbols.split(BYTES_TO_SYMBOLS[ord("\n")]))))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of every text."""
        pieces, ends = self.split(texts)
        if len(self.known) >= CACHED_PIECES:
            self.known = self.mark_ids | {TEXT_END: b""}
        encoded = list(map(self.known.get, pieces))
        missing = [place for place, ids in enumerate(encoded) if ids is None]
        if missing:
            self._learn(list({pieces[place] for place in missing}))
            for place in missing:
                encoded[place] = self.known[pieces[place]]
        tokens = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded))) // 4
        offsets = np.array([0, *tokens[ends]], np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))

    def decode(self, tokens: pa.ListArray) -> pa.StringArray:
        """The text that each list of token ids stands for."""
        return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, self.labels.take(tokens.values)), " ")


_loaded: dict[str, WordTokenizer] = {}


def load_tokenizer(file_text: str) -> WordTokenizer:
    """One tokenizer a process, kept between tasks."""
    if file_text not in _loaded:
        _loaded.clear()
        _loaded[file_text] = WordTokenizer(file_text)
    return _loaded[file_text]


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, tokens, decoded) for every row: token ids of the whole text, and the text they decode to.

    ``tokenizer_file`` is read where the job is started.  Strings of special tokens in a text become those tokens.
    Null, empty and blank texts have no tokens and decode to "".  Repeated rows are kept.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        for batch in batches:
            for part in slices(batch.column(1)):
                texts = batch.column(1).slice(part.first_row, len(part)).fill_null("").to_pylist()
                tokens = tokenizer.encode(texts)
                ids = batch.column(0).slice(part.first_row, len(part))
                yield pa.RecordBatch.from_arrays([ids, tokens, tokenizer.decode(tokens)], ["id", "tokens", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    encoded = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, tokens array<int>, decoded string")
    return encoded.withColumnRenamed("id", id_col)


def encoding_digests(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For every document its number of tokens and digests of the ids and the decoded text, to compare encoders.

    ``tokenizer_dir`` holds the vocabulary files and defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
