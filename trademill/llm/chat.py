"""Chat transcripts as training examples, one for each assistant turn.

An example holds the conversation up to and including one assistant turn, and only that reply is
to be trained on. Turns are framed by control strings; the same strings inside a text are escaped,
so that nobody can forge a turn by typing them and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Backslashes doubled, and one put into each ``<|``, so that no control string is left."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_examples(
    turns: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    trained: str = "assistant",
) -> DataFrame:
    """One row per turn of the ``trained`` role: the key, ``example`` (from 0), ``formatted``, and the
    loss mask as ``loss_start`` and ``loss_chars`` (code points of ``formatted``, from 0).

    What follows the last trained turn comes as one more example with the whole conversation and an
    empty mask. NULL roles and texts count as empty. Turns with equal numbers are ordered by role,
    then text, a NULL number first; rows without a key are one conversation of their own.
    """
    rows = turns.select(
        F.col(key).alias("key"),
        F.struct(
            F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")
        ).alias("said"),
    )
    framed = lambda t: F.concat(F.lit(ROLE), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END))
    whole = rows.groupBy("key").agg(F.sort_array(F.collect_list("said")).alias("said"))
    whole = whole.select("key", "said", F.transform("said", framed).alias("framed"))
    number = F.sequence(F.lit(1), F.size("said"))
    ends = F.filter(number, lambda n: (F.element_at("said", n)["role"] == trained) | (n == F.size("said")))
    parts = whole.select("key", "said", "framed", F.posexplode(ends).alias("example", "upto"))
    last = F.element_at("said", F.col("upto"))
    chars = F.when(last["role"] == trained, F.char_length(escape(last["text"]))).otherwise(0)
    formatted = F.array_join(F.slice("framed", F.lit(1), F.col("upto")), "")
    done = parts.select("key", "example", formatted.alias("formatted"), chars.cast("long").alias("loss_chars"))
    start = F.char_length("formatted") - F.col("loss_chars") - len(END)
    return done.select(F.col("key").alias(key), "example", "formatted", start.cast("long").alias("loss_start"), "loss_chars")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of structs of role and text."""
    framed = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    halves = F.transform(framed, lambda t: F.split(F.substring(t, len(ROLE) + 1, F.char_length(t)), r"<\|text\|>"))
    return F.transform(halves, lambda h: F.struct(unescape(h[0]).alias("role"), unescape(h[1]).alias("text")))


def read_trained(formatted: Column, start: Column, chars: Column) -> Column:
    """The text under the loss mask."""
    return unescape(F.substring(formatted, start + 1, chars))


def summarize_examples(examples: DataFrame, key: str = "conv_id") -> DataFrame:
    """Read each conversation back from its examples: the number of turns, digests, and sizes.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn; ``loss_sha256`` the
    trained texts in order, ``loss_chars`` their code points, ``formatted_chars`` those of all examples.
    """
    trained = read_trained(F.col("formatted"), F.col("loss_start"), F.col("loss_chars"))
    rows = examples.select(key, "example", "formatted", trained.alias("trained"))
    whole = rows.groupBy(key).agg(
        F.max_by("formatted", "example").alias("formatted"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "trained"))), lambda e: e["trained"]), "").alias("trained"),
        F.sum(F.char_length("formatted")).cast("long").alias("formatted_chars"),
    )
    turns = whole.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
