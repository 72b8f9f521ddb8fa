r"""Chat transcripts as training examples, one for each assistant turn.

Each example holds all turns before the reply as context and trains on that
reply alone. A conversation that ends with another role's turn gets one more
example with nothing to train on, so that the output holds every turn.

Turns are written as ``<|im_start|>role\ntext<|im_end|>\n``. A ``<|`` inside a
text gets a backslash between its two characters, and one more if it has some
already, so that no text can end a turn and reading restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def training_examples(turns: DataFrame) -> DataFrame:
    """Examples of ``turns`` (conv_id, turn, role, text): conv_id, example, text, loss_start and loss_chars.

    ``loss_start`` is the 1-based position in ``text`` of the part to train
    on. Turns with equal numbers are ordered by role and text, and a null
    number comes first. Null texts and roles count as empty, and line breaks
    in a role as blanks. Turns without a conv_id form one conversation.
    """
    own = turns.select("conv_id", "turn", F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
    written = own.select("conv_id", F.struct(
        "turn", "role", "text", F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit("\n")).alias("head"), escaped(F.col("text")).alias("body")).alias("t"))
    chats = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    whole = chats.select("conv_id", F.expr("transform(t, x -> struct(x.role, length(x.head) as head, length(x.body) as body))").alias("t"),
                         F.expr(f"array_join(transform(t, x -> concat(x.head, x.body, '{CLOSE}\n')), '')").alias("chat"))
    # Running ends of the turns, so that an example is a prefix of the one written conversation.
    placed = whole.select("conv_id", "chat", F.expr(f"""
        aggregate(t, struct(0 as at, array() :: array<struct<last: boolean, start: int, chars: int, end: int>> as found, 0 as n),
                  (s, x) -> struct(
                      s.at + x.head + x.body + {len(CLOSE) + 1} as at,
                      if(x.role = 'assistant' or s.n = size(t) - 1,
                         array_append(s.found, struct(s.n = size(t) - 1 as last, s.at + x.head + 1 as start,
                                                      if(x.role = 'assistant', x.body, 0) as chars,
                                                      s.at + x.head + x.body + {len(CLOSE) + 1} as end)), s.found) as found,
                      s.n + 1 as n)).found""").alias("examples"))
    return placed.select("conv_id", "chat", F.posexplode("examples").alias("example", "x")).select(
        "conv_id", "example", F.expr("substring(chat, 1, x.end)").alias("text"), F.col("x.start").alias("loss_start"),
        F.col("x.chars").alias("loss_chars"))


def read_turns(text: Column) -> Column:
    """The (role, text) pairs of a written conversation or prefix."""
    turns = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda t: t != "")
    body = F.transform(turns, lambda t: F.substring(t, len(OPEN) + 1, 2**31 - 1))
    return F.transform(body, lambda t: F.struct(
        unescaped(F.substring_index(t, "\n", 1)).alias("role"),
        unescaped(F.regexp_replace(t, r"\A[^\n]*\n", "")).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """One row per conversation, read back from its examples, to compare them with the transcripts.

    Returns conv_id, n_turns, a digest of all turns, length and digest of the
    text that is trained on, and the characters of all examples.
    """
    loss = unescaped(F.expr("substring(text, loss_start, loss_chars)"))
    chats = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("chat"), F.sort_array(F.collect_list(F.struct("example", loss.alias("loss")))).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"))
    read = chats.select("conv_id", read_turns(F.col("chat")).alias("turns"), F.array_join("parts.loss", "").alias("loss"), "formatted_chars")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def format_conversations(turns: DataFrame) -> DataFrame:
    return conversation_digests(training_examples(turns))
