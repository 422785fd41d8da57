"""Turn conversations into training examples, one for every assistant turn.

An example is the conversation up to and including one assistant turn; only
that reply is trained on.  All examples of a conversation share their
beginnings, so each row stores what its example adds to the one before:
``context`` (the turns since the previous reply and the header of this one) and
``reply``.  Storage thus grows with the conversation, not with its square;
``full_contexts`` puts the complete prefixes together for a trainer.

Control strings inside a text or role are escaped and cannot end a turn.  Only
DataFrame functions are used.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
REPLYING_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text without ``<|``; undone by ``unescape``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<|"), F.lit("\\c"))


def unescape(text: Column) -> Column:
    """The text given to ``escape``."""
    return F.replace(F.replace(text, F.lit("\\c"), F.lit("<|")), F.lit("\\b"), F.lit("\\"))


def _header(role: Column) -> Column:
    return F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit("\\n")), F.lit("\n"))


def prefix_examples(turns: DataFrame) -> DataFrame:
    """``conv_id, example, context, reply`` from rows ``conv_id, turn, role, text``.

    Turns are ordered by ``turn``, equal ones by role and text; repeated rows
    all count.  A null role or text is empty.  Turns after the last reply follow
    in a row whose ``reply`` is null, so nothing of a conversation is lost.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    whole = turns.select("conv_id", F.struct("turn", empty("role"), empty("text")).alias("turn")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("turn")).alias("turns")
    )
    replies = F.filter(
        F.sequence(F.lit(1), F.size("turns")), lambda i: F.element_at("turns", i)["role"] == REPLYING_ROLE
    )
    # Last turn of each example; the turns after the last reply form one more.
    ends = F.array_distinct(F.concat(replies, F.array(F.size("turns"))))
    cut = whole.withColumn("ends", ends).select("conv_id", "turns", "ends", F.posexplode("ends").alias("example", "last"))
    first = F.when(F.col("example") == 0, 1).otherwise(F.get("ends", F.col("example") - 1) + 1)
    part = F.slice("turns", first, F.col("last") - first + 1)
    rows = cut.select("conv_id", "example", part.alias("part"), F.element_at("turns", F.col("last")).alias("final"))
    is_reply = F.col("final.role") == REPLYING_ROLE
    turn = lambda t: F.concat(_header(t["role"]), escape(t["text"]), F.lit(END))
    before = F.array_join(F.transform(F.slice("part", F.lit(1), F.size("part") - is_reply.cast("int")), turn), "")
    return rows.select(
        "conv_id",
        "example",
        F.concat(before, F.when(is_reply, _header(F.col("final.role"))).otherwise("")).alias("context"),
        F.when(is_reply, escape(F.col("final.text"))).alias("reply"),
    )


def _stored(context: Column, reply: Column) -> Column:
    return F.concat(context, F.coalesce(F.concat(reply, F.lit(END)), F.lit("")))


def _complete(examples: DataFrame) -> DataFrame:
    """All rows, each with everything said before it in ``context``."""
    earlier = W.partitionBy("conv_id").orderBy("example").rowsBetween(W.unboundedPreceding, -1)
    before = F.array_join(F.collect_list(_stored(F.col("context"), F.col("reply"))).over(earlier), "")
    return examples.withColumn("context", F.concat(before, "context"))


def full_contexts(examples: DataFrame) -> DataFrame:
    """The examples that have a reply, each with its complete context; the size grows with the square of a conversation."""
    return _complete(examples).where("reply IS NOT NULL")


def read_back(examples: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id, turns`` (role and text), ``replies`` (trained texts) and ``formatted``."""
    ordered = F.array_sort(F.collect_list(F.struct("example", "context", "reply")))
    whole = examples.groupBy("conv_id").agg(ordered.alias("parts")).select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: _stored(p["context"], p["reply"])), "").alias("formatted"),
        F.transform(F.filter("parts", lambda p: p["reply"].isNotNull()), lambda p: unescape(p["reply"])).alias("replies"),
    )
    return _with_turns(whole)


def read_back_complete(examples: DataFrame) -> DataFrame:
    """Like ``read_back``, from examples with complete contexts: the turns are those of the last one."""
    replies = F.array_sort(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply"))))
    whole = examples.groupBy("conv_id").agg(F.max_by(_stored(F.col("context"), F.col("reply")), "example").alias("formatted"), replies.alias("replies"))
    return _with_turns(whole.withColumn("replies", F.transform("replies", lambda p: unescape(p["reply"]))))


def _with_turns(whole: DataFrame) -> DataFrame:
    """Split ``formatted`` into turns."""
    pieces = F.split("formatted", r"<\|im_end\|>\n")
    turns = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda t: F.substring(t, F.lit(len(START) + 1), F.length(t)))

    def turn(text: Column) -> Column:
        line = F.instr(text, "\n")
        role = unescape(F.replace(F.substring(text, F.lit(1), line - 1), F.lit("\\n"), F.lit("\n")))
        return F.struct(role.alias("role"), unescape(F.substring(text, line + 1, F.length(text))).alias("text"))

    return whole.select("conv_id", F.transform(turns, turn).alias("turns"), "replies", "formatted")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Build every example with its complete context, read them back and digest what was read: all turns, and the text trained on."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("replies", "")
    return read_back_complete(_complete(prefix_examples(turns))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
