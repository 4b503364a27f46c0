"""Formatting chats with typed content into training texts, in DataFrame functions only.

A message's content is a list of parts: text, image, audio or document. Texts
are written out, everything else becomes a placeholder in its place, with its
reference and its size in tokens recorded beside the text.

A turn reads ``### role: content</turn>`` and a line feed. Control strings
inside texts and roles are written as a backslash and a letter, so a formatted
chat splits into exactly the turns it was made of.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>"
#: What stands for each control string in a text. The backslash itself is replaced first and restored last.
ESCAPES = {"\\": "\\s", TURN_END: "\\t", TURN_START: "\\h", "<|": "\\p"}
#: Stands between two text parts, so that they cannot form a control string together.
JOINT = "\\e"
#: Tokens that an attachment takes in the model's input, if its part does not say.
TOKENS = {"image": 256, "audio": 512, "document": 1024}


def escaped(text: Column) -> Column:
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), ESCAPES.items(), text)


def unescaped(text: Column) -> Column:
    pairs = [(JOINT, ""), ("\\c", ROLE_END), *((code, plain) for plain, code in reversed(ESCAPES.items()))]
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), pairs, text)


def text_parts(text: Column) -> Column:
    """Plain text as a content list of one part; null is an empty text."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("tokens")))


def flattened(parts: Column) -> Column:
    """The content as one string: escaped texts, and a placeholder where another part stands."""
    def visit(part: Column, at: Column) -> Column:
        after_text = (at > 0) & (F.get(parts, at - 1)["type"] == "text")
        text = F.concat(F.when(after_text, F.lit(JOINT)).otherwise(F.lit("")), escaped(F.coalesce(part["text"], F.lit(""))))
        return F.when(part["type"] == "text", text).otherwise(
            F.concat(F.lit("<|"), F.coalesce(part["type"], F.lit("unknown")), F.lit("|>")))

    return F.array_join(F.transform(parts, visit), "")


def attachments(parts: Column) -> Column:
    """Type, reference and tokens of every part that is not text, in order."""
    sizes = F.create_map(*[F.lit(x) for pair in TOKENS.items() for x in pair])
    others = F.filter(parts, lambda part: ~part["type"].eqNullSafe("text"))
    return F.transform(others, lambda part: F.struct(
        part["type"].alias("type"), part["ref"].alias("ref"),
        F.coalesce(part["tokens"], F.try_element_at(sizes, part["type"]), F.lit(0)).alias("tokens")))


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Format each conversation (``conv_id``, ``turn``, ``role``, ``parts``) as one training text.

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (the content of every
    turn by ``learn_from``, as start and end in code points),
    ``attachments`` in order, and ``attachment_tokens``, the tokens that their
    placeholders stand for. Turns with equal numbers are ordered by role and
    content; repeated turns stay repeated. A null role, content or text is
    empty; rows without a conversation id form a conversation of their own.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(TURN_START), F.replace(escaped(role), F.lit(ROLE_END), F.lit("\\c")), F.lit(ROLE_END))
    written = turns.select("conv_id", "turn", role.alias("role"), head.alias("head"),
                           F.coalesce(flattened(F.col("parts")), F.lit("")).alias("content"),
                           F.coalesce(attachments(F.col("parts")), F.array()).alias("attachments"))
    whole = F.concat("head", "content", F.lit(TURN_END + "\n"))
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, 0)
    placed = written.select("conv_id", F.struct(
        F.sum(F.length(whole)).over(so_far).alias("end"), F.length("head").alias("head"), F.length("content").alias("content"),
        whole.alias("text"), (F.col("role") == learn_from).alias("learned"), F.col("attachments")).alias("turn"))
    chats = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    content_end = len(TURN_END) + 1
    spans = F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(
        (t["end"] - content_end - t["content"]).alias("start"), (t["end"] - content_end).alias("end")))
    attached = F.flatten(F.col("turns.attachments"))
    return chats.select("conv_id", F.array_join("turns.text", "").alias("formatted"), spans.alias("loss_spans"),
                        attached.alias("attachments"),
                        F.aggregate(attached, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, each with ``role`` and ``text``, as they were before formatting."""
    turns = F.filter(F.split(formatted, TURN_END + "\n"), lambda turn: turn != "")
    return F.transform(turns, lambda turn: F.struct(
        unescaped(F.substr(turn, F.lit(len(TURN_START) + 1), F.locate(ROLE_END, turn) - len(TURN_START) - 1)).alias("role"),
        unescaped(F.substr(turn, F.locate(ROLE_END, turn) + len(ROLE_END))).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting, in order and with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda span: unescaped(
        F.substr(formatted, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")))), "")
