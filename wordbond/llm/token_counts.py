"""Counting a text's tokens with a finite-state transducer, chunk by chunk.

The transducer reads symbols and never writes a token down.  Its states are sets of begun encodings, as in the merge
automaton, and every transition is annotated with the number of tokens that its symbol adds to the encoding of what was
read.  That number is negative where a symbol lets earlier tokens merge.  The count of a piece is the sum along its path.

Between a character and the white space after it every token ends, whatever stands around them, so the text since
the last such place is all that a count depends on.  The counts of these segments are kept, as most come again.

A chunk cut out of a long text anywhere maps the state before it to the state after it and a token count.
Such a map is kept as the text before the chunk's first sure boundary, the tokens up to its last one, and the
text after it.  Maps compose in any grouping, so the chunks of a long text are counted by different
tasks and put together pairwise.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.merges import KEPT_STATES, NO_TOKEN, MergeAutomaton, Vocabulary, byte_symbols
from wordbond.llm.words import slices

CHUNK_CHARS = 1 << 16
CACHED_SEGMENTS = 500_000
BLANKS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # characters with the White_Space property
SEGMENTS = re.compile(f"[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+")
BOUNDARY = re.compile(f"(?<=[^{BLANKS}])(?=[{BLANKS}])")
# How byte-level vocabularies split a text into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BYTES_TO_SYMBOLS = dict(enumerate(byte_symbols()))


class ChunkMap(NamedTuple):
    """What a chunk does to the transducer; ``tail`` is None if the chunk has no sure boundary."""

    head: str
    tokens: int
    tail: str | None


class PieceTransducer:
    """Counts the tokens of a piece by table-driven transitions, compiled when they are first taken.

    A state lists every encoding that may still go on: (its last whole token, symbols read since, its tokens less
    those of the encoding that ends here).
    """

    def __init__(self, automaton: MergeAutomaton):
        self.automaton = automaton
        self._forget()

    def _forget(self) -> None:
        start = ((NO_TOKEN, "", 0),)
        self._states = [start]
        self._numbers = {start: 0}
        self._next: list[dict[str, tuple[int, int]]] = [{}]  # state -> symbol -> (state, tokens emitted)

    def _compile(self, state: int, symbol: str) -> tuple[int, int]:
        automaton, whole, begun = self.automaton, None, []
        for before, spelled, tokens in self._states[state]:
            spelled += symbol
            token = automaton.tokens.get(spelled)
            # One encoding at most can end here, since any text has only one.
            if token is not None and whole is None and (before == NO_TOKEN or automaton.follows(before, token)):
                whole = token, tokens + 1
            if spelled in automaton.beginnings:
                begun.append((before, spelled, tokens))
        if whole is None:
            raise ValueError(f"the vocabulary cannot spell {symbol!r}")
        last, emitted = whole
        known = (*((before, spelled, tokens - emitted) for before, spelled, tokens in begun), (last, "", 0))
        number = self._numbers.setdefault(known, len(self._states))
        if number == len(self._states):
            self._states.append(known)
            self._next.append({})
        self._next[state][symbol] = number, emitted
        return number, emitted

    def count(self, piece: str) -> int:
        if len(self._states) > KEPT_STATES:
            self._forget()
        table, state, total = self._next, 0, 0
        for symbol in piece:
            state, emitted = table[state].get(symbol) or self._compile(state, symbol)
            total += emitted
        return total


class CountTransducer(dict):
    """Counts segments, chunks and texts; holds the counts of segments seen so far."""

    def __init__(self, file_text: str):
        super().__init__()
        spec = json.loads(file_text)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only plain byte-level vocabularies are supported")
        self.vocabulary = Vocabulary.from_json(file_text)
        self.pieces = PieceTransducer(MergeAutomaton(self.vocabulary))
        self.special_strings = regex.compile("(" + "|".join(map(regex.escape, self.vocabulary.special)) + ")")

    def __missing__(self, segment: str) -> int:
        tokens = 0
        for part in self.special_strings.split(segment):
            if part in self.vocabulary.special:
                tokens += 1
                continue
            for piece in PIECES.findall(part):
                tokens += self.pieces.count(piece.encode().decode("latin-1").translate(BYTES_TO_SYMBOLS))
        if len(self) >= CACHED_SEGMENTS:
            self.clear()
        self[segment] = tokens
        return tokens

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, SEGMENTS.findall(text)))

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = BOUNDARY.search(chunk)
        if first is None:
            return ChunkMap(chunk, 0, None)
        segments = SEGMENTS.findall(chunk, first.end())
        return ChunkMap(chunk[: first.end()], sum(map(self.__getitem__, segments[:-1])), segments[-1])

    def compose(self, one: ChunkMap, two: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks together."""
        if one.tail is None:
            return ChunkMap(one.head + two.head, two.tokens, two.tail)
        if two.tail is None:
            return ChunkMap(one.head, one.tokens, one.tail + two.head)
        return ChunkMap(one.head, one.tokens + self.count(one.tail + two.head) + two.tokens, two.tail)

    def total(self, maps: list[ChunkMap]) -> int:
        """Tokens of a whole text from the maps of its chunks, composed pairwise."""
        while len(maps) > 1:
            pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[len(pairs) * 2 :]
        return sum(self.count(m.head) + m.tokens + self.count(m.tail or "") for m in maps)


_loaded: dict[str, CountTransducer] = {}


def load_transducer(file_text: str) -> CountTransducer:
    """One transducer a process, kept between tasks."""
    if file_text not in _loaded:
        _loaded.clear()
        _loaded[file_text] = CountTransducer(file_text)
    return _loaded[file_text]


def text_chunks(texts: DataFrame) -> DataFrame:
    """``texts(row, id, n_bytes, text)`` in chunks (row, id, n_bytes, place, chunk), spread over all tasks."""
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), F.lit(0))
    chunks = texts.select("row", "id", "n_bytes", F.posexplode(cut).alias("place", "chunk"))
    return chunks.repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "row", "place")


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, n_bytes, n_tokens) for every row of ``docs``; n_bytes is the text's length in UTF-8.

    ``tokenizer_file`` is read where the job is started.  Strings of special tokens in a text count as one token.
    Null and empty texts have none.  Repeated rows are kept.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            transducer = load_transducer(shared.value)
            for part in slices(batch.column("text")):
                rows = batch.slice(part.first_row, len(part))
                totals = [transducer.count(text or "") for text in rows.column("text").to_pylist()]
                columns = [rows.column("id"), rows.column("n_bytes"), pa.array(totals, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens"])

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            transducer = load_transducer(shared.value)
            for part in slices(batch.column("chunk")):
                rows = batch.slice(part.first_row, len(part))
                maps = [transducer.chunk_map(chunk) for chunk in rows.column("chunk").to_pylist()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*maps), (pa.string(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(name) for name in ("row", "id", "n_bytes", "place")), *columns],
                    ["row", "id", "n_bytes", "place", "head", "tokens", "tail"],
                )

    def join_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            transducer = load_transducer(shared.value)
            totals = [
                transducer.total([ChunkMap(m["head"], m["tokens"], m["tail"]) for m in maps])
                for maps in batch.column("maps").to_pylist()
            ]
            columns = [batch.column("id"), batch.column("n_bytes"), pa.array(totals, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        text.alias("text"),
    )
    kind = texts.schema["id"].dataType.simpleString()
    counted = f"id {kind}, n_bytes long, n_tokens long"
    is_long = F.length("text") > CHUNK_CHARS
    short = texts.where(~is_long).select("id", "n_bytes", "text").mapInArrow(count_whole, counted)
    maps = text_chunks(texts.where(is_long)).mapInArrow(
        map_chunks, f"row long, id {kind}, n_bytes long, place int, head string, tokens long, tail string"
    )
    whole = maps.groupBy("row").agg(
        F.first("id").alias("id"),
        F.first("n_bytes").alias("n_bytes"),
        F.array_sort(F.collect_list(F.struct("place", "head", "tokens", "tail"))).alias("maps"),
    )
    long = whole.select("id", "n_bytes", "maps").mapInArrow(join_chunks, counted)
    return short.unionByName(long).withColumnRenamed("id", id_col)


def context_fit(spark: SparkSession, tables: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """For every document its bytes and tokens, and whether it exceeds a context of ``limit`` tokens.

    ``tokenizer_dir`` holds the vocabulary files and defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
