"""Chat formatting from event logs, in SQL functions alone.

A conversation is stored as events in sequence: a streamed delta adds text to
its message, an edit puts new text in its place, a regeneration clears it for
the deltas that follow.  The events fold into final messages, and these are
rendered into one string for each conversation with a mask of the parts that a
model learns from.

Layout: ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line
break for every message.  Control strings inside a text get a backslash behind
``<``, and every backslash found there one more, so reading back restores the
text exactly.

Defined results: a null text adds nothing; a null role is empty and a
line break in a role becomes a space; events with
equal sequence numbers count in the order of their kind and text; a message
whose every event is superseded stays, with an empty text; repeated events
count each.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of events (conv_id, seq, message, role, kind, text).

    A message's text starts at its last edit or regeneration.  What came
    before is dropped ahead of the gathering, so no task holds it.
    """
    reset = F.col("kind").isin(EDIT, REGENERATE)
    last = events.groupBy("conv_id", "message").agg(
        F.max(F.when(reset, F.struct("seq", "kind", "text"))).alias("reset"), F.min("role").alias("role"))
    last = last.select(F.col("conv_id").alias("_conv"), F.col("message").alias("_message"), "reset", F.col("role").alias("_role"))
    same = events["conv_id"].eqNullSafe(last["_conv"]) & events["message"].eqNullSafe(last["_message"])
    event = F.struct(events["seq"], events["kind"], events["text"])
    counts = F.col("reset").isNull() | (event >= F.col("reset"))
    adds = F.when(counts & (F.col("kind") != REGENERATE), event)
    folded = events.join(last, same).groupBy("conv_id", "message", "_role").agg(F.sort_array(F.collect_list(adds)).alias("parts"))
    return folded.select("conv_id", "message", F.col("_role").alias("role"), F.concat_ws("", F.col("parts.text")).alias("text"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _before(order: str) -> WindowSpec:
    return Window.partitionBy("conv_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` and ``mask``, the (start, length) in characters of each learned text."""
    role = F.coalesce(F.col("role"), F.lit(""))
    turns = messages.select(
        "conv_id", "message", F.concat(F.lit(START), escaped(F.regexp_replace(role, r"\n", " ")), F.lit("\n")).alias("head"),
        escaped(F.coalesce(F.col("text"), F.lit(""))).alias("body"), (role == LEARNED_ROLE).alias("learned"))
    earlier = F.sum(F.length("head") + F.length("body") + len(END)).over(_before("message"))
    placed = turns.withColumn("start", F.coalesce(earlier, F.lit(0)) + F.length("head"))
    span = F.when(F.col("learned"), F.struct("start", F.length("body").alias("length")))
    told = F.struct("message", F.concat("head", "body", F.lit(END)).alias("text"))
    return placed.groupBy("conv_id").agg(
        F.concat_ws("", F.sort_array(F.collect_list(told))["text"]).alias("formatted"), F.sort_array(F.collect_list(span)).alias("mask"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Undo :func:`render`: conv_id, ``turns`` (role, text), ``learned``, the texts under the mask, and ``n_chars``.

    Every turn is cut out once, and a span of the mask is looked up in the turn
    it lies in, so that the work grows with the length of a conversation only.
    """
    parts = rendered.select("conv_id", F.posexplode(F.split("formatted", r"<\|im_start\|>")).alias("turn", "piece"))
    at = F.sum(F.length("piece") + len(START)).over(_before("turn")).alias("at")
    spans = rendered.select("conv_id", F.explode("mask").alias("span")).select("conv_id", F.col("span.start").alias("at"), "span.length")
    both = parts.select("conv_id", "piece", at).where("at is not null").unionByName(spans, allowMissingColumns=True)
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_turn = F.col("piece").isNotNull()
    around = F.last(F.when(is_turn, F.struct("at", "piece")), ignorenulls=True).over(so_far)
    both = both.withColumn("around", around).withColumn("line", F.locate("\n", F.col("piece")))
    turn = F.struct("at", unescaped(F.substring_index("piece", "\n", 1)).alias("role"), unescaped(
        F.substring(F.col("piece"), F.col("line") + 1, F.length("piece") - F.col("line") - len(END))).alias("text"))
    start = (F.col("at") - F.col("around.at") + 1).cast("int")
    learned = F.struct("at", unescaped(F.substring(F.col("around.piece"), start, F.col("length"))).alias("text"))
    found = both.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.when(is_turn, turn))).alias("turns"),
        F.sort_array(F.collect_list(F.when(~is_turn, learned)))["text"].alias("learned"),
        F.sum(F.length("piece") + len(START)).alias("n_chars"))
    return found.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Per conversation, sizes and digests of what the formatted string and its mask give back."""
    back = read_back(rendered)
    told = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    learned = F.concat_ws("", "learned")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.col("n_chars").alias("formatted_chars"))
