r"""Chat records of many layouts as one training format.

Data sets write conversations differently: a list of messages, a prompt and a response, one row a turn.  The names
and nesting of a record's fields, without their values, are hashed to a fingerprint, and the fingerprint selects a
declared mapping that turns the record into turns of (role, text).

A formatted conversation is a line ``<turn user>text</turn>`` for each turn.  Where a text itself says ``<turn`` or
``</turn``, a backslash is put after the ``<``, and backslashes are doubled, so every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

# Field paths of a layout (a record's schema without the types of its values), and how its turns are read.
# A record holds a whole conversation, or one turn if it has a conv_id and a turn number.
LAYOUTS = {
    "OBJECT<conv_id, role, text, turn>": "array(named_struct('role', record:role::string, 'text', record:text::string))",
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": (
        "transform(record:messages::array<struct<role string, content string>>, m -> named_struct('role', m.role, 'text', m.content))"
    ),
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": (
        "transform(record:conversations::array<struct<`from` string, value string>>, m -> named_struct('role', m.`from`, 'text', m.value))"
    ),
    "OBJECT<prompt, response>": (
        "array(named_struct('role', 'user', 'text', record:prompt::string),"
        " named_struct('role', 'assistant', 'text', record:response::string))"
    ),
    "OBJECT<input, instruction, output>": (
        "array(named_struct('role', 'user', 'text', concat_ws('\\n\\n', record:instruction::string, nullif(record:input::string, ''))),"
        " named_struct('role', 'assistant', 'text', record:output::string))"
    ),
}


def field_paths(record: Column) -> Column:
    """Names and nesting of a variant's fields, as in the keys of LAYOUTS."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z]+(\([0-9,]+\))?", "")


def canonical_turns(records: DataFrame) -> DataFrame:
    """Rows (conversation, turn, place, role, text) of ``records(conversation, record variant)``.

    Records of a layout that is not declared give no turns; `unknown_layouts` counts them.  A null text or
    role is empty.
    """
    fingerprint = F.xxhash64(field_paths(F.col("record")))
    turns = F.lit(None).cast("array<struct<role string, text string>>")
    for paths, reader in LAYOUTS.items():
        turns = F.when(F.col("fingerprint") == F.xxhash64(F.lit(paths)), F.expr(reader)).otherwise(turns)
    number = F.when(F.col("fingerprint") == F.xxhash64(F.lit(next(iter(LAYOUTS)))), F.expr("record:turn::long"))
    names = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
    return (
        records.withColumn("fingerprint", fingerprint)
        .select("conversation", number.alias("turn"), F.posexplode(turns).alias("place", "said"))
        .select(
            "conversation",
            "turn",
            "place",
            F.coalesce(names[F.col("said.role")], "said.role", F.lit("")).alias("role"),
            F.coalesce("said.text", F.lit("")).alias("text"),
        )
    )


def unknown_layouts(records: DataFrame) -> DataFrame:
    """Field paths that no declared mapping reads, with the number of their records."""
    paths = records.select(field_paths(F.col("record")).alias("paths")).groupBy("paths").count()
    return paths.where(~F.col("paths").isin(*LAYOUTS) | F.col("paths").isNull())


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), "<(?=/?turn)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row (conversation, formatted, loss_spans) for every conversation of `canonical_turns`.

    ``loss_spans`` are the character ranges (start, stop) of the formatted text to train on: what the
    assistant says.  Turns are ordered by number, those without one first, then by role and text, so
    repeated turns stay and always come in the same order.
    """
    role = F.replace(escape(F.col("role")), F.lit(">"), F.lit("\\>"))
    order = Window.partitionBy("conversation").orderBy("turn", "place", "role", "text")
    pieces = (
        turns.withColumn("said", escape(F.col("text")))
        .withColumn("piece", F.concat(F.lit("<turn "), role, F.lit(">"), "said", F.lit(TURN_END)))
        .withColumn("stop", F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(TURN_END))
        .withColumn("number", F.row_number().over(order))
    )
    span = F.struct((F.col("stop") - F.length("said")).alias("start"), "stop")
    collected = pieces.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("number", "piece"))).alias("pieces"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "assistant", span))).alias("loss_spans"),
    )
    return collected.select("conversation", F.array_join("pieces.piece", "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(formatted, TURN_END)
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda part: F.struct(
            unescape(F.regexp_extract(part, r"(?s)^<turn ((?:[^\\>]|\\.)*)>", 1)).alias("role"),
            unescape(F.regexp_extract(part, r"(?s)^<turn (?:[^\\>]|\\.)*>(.*)$", 1)).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Everything under the loss mask, as it was said."""
    said = F.transform(loss_spans, lambda span: unescape(F.substring(formatted, span["start"] + 1, span["stop"] - span["start"])))
    return F.array_join(said, "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations(conv_id, turn, role, text)`` and summarise what can be read back from the result.

    One row for every conversation: number of turns and a digest of them, length and digest of the text
    under the loss mask, and length of the formatted text.
    """
    record = F.to_variant_object(F.struct("conv_id", "turn", "role", "text"))
    turns = canonical_turns(conversations.select(F.col("conv_id").alias("conversation"), record.alias("record")))
    read = format_conversations(turns).select(
        F.col("conversation").alias("conv_id"),
        F.col("formatted"),
        read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss_text"),
    )
    told = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
