"""Write conversations of typed content parts as one training text each, and read them back.

A turn is written as

    <|turn|>role<|text|>what is said<|image|><|text|>more<|end|>

A part of text stands behind its mark; an image, audio or document part is its
mark alone, a placeholder that a model fills with as many tokens as recorded.
Control strings inside roles and texts get a backslash (``<|`` becomes ``<\\|``,
``<\\|`` becomes ``<\\\\|`` and so on), which reading takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARK = r"<\|[a-z]+\|>"
# Tokens that one unit of an attachment takes: image tiles, seconds of audio, pages of a document.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}
LEARNED_ROLE = "assistant"
PARTS = "array<struct<kind: string, text: string, reference: string, units: bigint>>"


def escape(text: Column) -> Column:
    """``text`` without any control string; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_part(text: Column) -> Column:
    """The parts of a turn that holds nothing but ``text``."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("reference"),
                            F.lit(None).cast("bigint").alias("units"))).cast(PARTS)


def visit(part: Column, unit_tokens: dict[str, int]) -> Column:
    """One part as its written form, whether that is text, and the attachment's reference and tokens."""
    kind = F.when(part["kind"].isin(*unit_tokens), part["kind"]).otherwise("text")
    tokens = F.create_map(*[F.lit(own) for pair in unit_tokens.items() for own in pair])
    return F.struct(
        F.when(kind == "text", F.concat(F.lit(TEXT), escape(part["text"]))).otherwise(
            F.concat(F.lit("<|"), kind, F.lit("|>"))).alias("written"),
        kind.alias("kind"), part["reference"].alias("reference"),
        (F.coalesce(part["units"], F.lit(1)) * F.try_element_at(tokens, kind)).cast("bigint").alias("tokens"))


def format_conversations(turns: DataFrame, unit_tokens: dict[str, int] | None = None) -> DataFrame:
    """One row a conversation: its training text, what to learn from it and its attachments.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``parts`` (see ``PARTS``).
    ``unit_tokens`` names the kinds of attachment and what a unit of each takes;
    parts of any other kind, or of none, are text. Returns ``conv_id``,
    ``n_turns``, ``formatted``, ``learned`` (for each stretch between two marks,
    starting before the first: whether a model learns to say it), ``attachments``
    in order of their placeholders, and ``attachment_tokens``. Turns follow
    ``turn``, NULL first, then role and text, and repeated rows are repeated
    turns. NULL roles, texts and parts are empty; an attachment without units has
    one. Rows without a ``conv_id`` form one conversation. A conversation is one
    value, so it has to fit in a row (2 GB).
    """
    unit_tokens = UNIT_TOKENS if unit_tokens is None else unit_tokens
    role = F.coalesce("role", F.lit(""))
    parts = F.transform(F.coalesce("parts", F.array().cast(PARTS)), lambda part: visit(part, unit_tokens))
    visited = turns.select("conv_id", "turn", role.alias("role"), parts.alias("parts"))
    ordered = visited.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))

    def written(turn: Column) -> Column:
        return F.concat(F.lit(TURN), escape(turn["role"]), F.array_join(turn["parts"]["written"], ""), F.lit(END))

    def learned(turn: Column) -> Column:
        said = F.transform(turn["parts"], lambda part: (part["kind"] == "text") & (turn["role"] == LEARNED_ROLE))
        return F.concat(F.array(F.lit(False)), said, F.array(F.lit(False)))

    attached = F.filter(F.flatten(F.transform("turns", lambda turn: turn["parts"])), lambda part: part["kind"] != "text")
    return ordered.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(F.transform("turns", written), "").alias("formatted"),
        F.concat(F.array(F.lit(False)), F.flatten(F.transform("turns", learned))).alias("learned"),
        F.transform(attached, lambda part: part.dropFields("written")).alias("attachments")).withColumn(
        "attachment_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda total, part: total + part["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The turns of a training text as ``role`` and ``text``, attachments left out."""
    def turn(written: Column) -> Column:
        stretches = F.transform(F.split(written, MARK, -1), unescape)
        return F.struct(stretches[1].alias("role"), F.array_join(F.slice(stretches, 3, F.size(stretches)), "").alias("text"))

    ends = F.split(formatted, r"<\|end\|>", -1)
    return F.transform(F.slice(ends, 1, F.size(ends) - 1), turn)


def learned_text(formatted: Column, learned: Column) -> Column:
    """Everything a model learns to say from a training text, without its marks."""
    stretches = F.arrays_zip(F.split(formatted, MARK, -1).alias("said"), learned.alias("learned"))
    return F.array_join(F.transform(F.filter(stretches, lambda one: one["learned"]), lambda one: unescape(one["said"])), "")
