"""Turn differently laid out chat data into one canonical, reversible training format.

The nested field paths of a table are hashed, and the hash selects a declared
mapping to turns of (role, text). Turns are then written between control
strings, with the control strings inside texts escaped so that the original
turns can be read back exactly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Field paths of each known layout, and the SQL expression of its turns.
LAYOUTS = {
    ("turn", "role", "text"): None,  # one row per turn, gathered by conversation
    ("messages[].role", "messages[].content"):
        "transform(messages, m -> struct(m.role AS role, m.content AS text))",
    ("conversations[].from", "conversations[].value"):
        "transform(conversations, m -> struct(CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' "
        "ELSE m.from END AS role, m.value AS text))",
    ("prompt", "completion"):
        "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))",
    ("prompt", "response"):
        "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, response AS text))",
    ("instruction", "output"):
        "array(struct('user' AS role, instruction AS text), struct('assistant' AS role, output AS text))",
    ("instruction", "input", "output"):
        "array(struct('user' AS role, concat_ws('\\n\\n', instruction, nullif(input, '')) AS text), "
        "struct('assistant' AS role, output AS text))",
}


def field_paths(kind: T.DataType, at: str = "") -> list[str]:
    if isinstance(kind, T.StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    return [at]


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS.items()}


def canonical_turns(df: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key`` and ``turns``, an array of (role, text), from any known layout.

    Columns that no layout uses are ignored. Null roles and texts become
    empty. Turn rows are put in order of turn, then role and text, so ties and
    repeated rows have a fixed place; rows with a null key form one conversation.
    An unknown layout raises ValueError.
    """
    fields = set(field_paths(df.schema))
    present = [paths for paths in LAYOUTS if fields.issuperset(paths)]
    mark = fingerprint(max(present, key=len, default=()))  # the layout that uses the most of the fields
    if mark not in _MAPPINGS:
        raise ValueError(f"no chat layout has the fields {sorted(field_paths(df.schema))}")
    if _MAPPINGS[mark] is None:
        ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
        found = df.groupBy(key).agg(ordered.alias("turns"))
    else:
        found = df.select(key, F.expr(_MAPPINGS[mark]).alias("turns"))
    blank = lambda c: F.coalesce(c, F.lit(""))
    return found.select(key, F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(
        blank(t["role"]).alias("role"), blank(t["text"]).alias("text"))).alias("turns"))


def escape(text: Column) -> Column:
    """Put one more backslash between < and |, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_turns(df: DataFrame, learn: str = "assistant") -> DataFrame:
    """Adds ``segments`` and ``formatted`` to a table with ``turns``.

    ``formatted`` is the text of all segments in order. ``segments`` is its
    loss mask: pieces of text with a flag, set on the texts of role ``learn``.
    No turns give an empty text.
    """
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR)), F.lit(False)),
        piece(escape(t["text"]), t["role"] == learn),
        piece(F.lit(END), F.lit(False)))))
    return (df.withColumn("segments", segments)
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, exactly as they were written."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda p: p != "")

    def turn(p):
        cut = F.split(p, r"<\|im_sep\|>")
        return F.struct(unescape(F.substring(cut[0], len(START) + 1, 2**31 - 1)).alias("role"), unescape(cut[1]).alias("text"))

    return F.transform(parts, turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, in order, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back from the output."""
    done = format_turns(canonical_turns(conversations)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
