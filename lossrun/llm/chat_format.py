"""Format chats for training from the event log of a chat service.

The log holds what happened, not what was left in the end: streamed pieces of a message
(``delta``), a message replaced by its user (``edit``), an answer to be written anew
(``regenerate``). Folding the events of a conversation in their order gives its final
messages, which are then rendered as marked turns.

An edit or regeneration discards its message as it was and everything after it. So an
event counts only if no later one of these two kinds concerns its own or an earlier
message. That point is found per block of messages and then across blocks, so no
conversation, however long, has to be folded by one task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossrun.llm.runs import groups, record_batches
from lossrun.llm.scratch import Scratch

BEGIN, END = "<s>", "</s>"
"""Marks around a turn. Inside are the role, a line end and the text."""

_CONTROL = r"([<\[])(/?(?:s>|INST\]))"  # the marks, and others that tokenizers know
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"((?:[^\\\n]|\\.)*)\n(.*)", re.DOTALL)

BLOCK_BITS = 10


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, message, role, text`` of every message that the events leave in the end.

    ``events`` has ``conv_id``, ``message`` (a long that orders the messages of a
    conversation), ``seq`` (any type, orders its events), ``kind``, ``role`` and ``text``. A
    ``delta`` adds its text to the message; an ``edit`` or ``regenerate`` replaces the
    message by its own text, and drops all later messages. A null role or text is empty,
    events of other kinds are ignored. Events of equal ``seq`` go by kind and text.
    """
    empty = lambda name: F.coalesce(name, F.lit("")).alias(name)
    known = events.where(F.col("kind").isin("delta", "edit", "regenerate")).select("conv_id", "message", "seq", "kind", empty("role"), empty("text"))
    restart = F.max(F.when(F.col("kind") != "delta", F.col("seq"))).alias("restart")
    messages = Scratch(events.sparkSession).write(
        known.groupBy("conv_id", "message", F.shiftright("message", BLOCK_BITS).alias("block")).agg(restart, F.array_sort(F.collect_list(F.struct("seq", "kind", "text", "role"))).alias("events"))
    )
    so_far = Window.partitionBy("conv_id", "block").orderBy("message").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = messages.groupBy("conv_id", "block").agg(F.max("restart").alias("restart")).select("conv_id", "block", F.max("restart").over(before).alias("earlier"))
    since = messages.select("conv_id", "block", "message", F.max("restart").over(so_far).alias("inside")).join(blocks, ["conv_id", "block"])
    since = since.select("conv_id", "message", F.greatest("inside", "earlier").alias("since"))
    kept = F.filter("events", lambda e: F.col("since").isNull() | (e["seq"] >= F.col("since")))
    return messages.join(since, ["conv_id", "message"]).select("conv_id", "message", kept.alias("kept")).where(F.size("kept") > 0).select(
        "conv_id", "message", F.col("kept")[0]["role"].alias("role"), F.array_join("kept.text", "").alias("text")
    )


def _escaped(text: Column) -> Column:
    """``text`` with a backslash inside every control string and before every backslash."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\$2")


def rendered_turns(messages: DataFrame) -> DataFrame:
    """``conv_id, message, formatted, loss_start, loss_end`` of every message.

    The training text of a conversation is ``formatted`` of its messages, in order. Loss
    counts on the characters from ``loss_start`` (from 0) up to ``loss_end``, which are those
    of an assistant's text; for other roles the two are equal. Control strings within texts
    are escaped, so only real turns have marks.
    """
    role = F.replace(_escaped(F.col("role")), F.lit("\n"), F.lit("\\\n"))
    parts = messages.select("conv_id", "message", "role", F.concat(F.lit(BEGIN), role, F.lit("\n")).alias("head"), _escaped(F.col("text")).alias("body"))
    return parts.select(
        "conv_id", "message", F.concat("head", "body", F.lit(END)).alias("formatted"), F.length("head").alias("loss_start"),
        (F.length("head") + F.when(F.col("role") == "assistant", F.length("body")).otherwise(0)).alias("loss_end"),
    )


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(parts: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn in a formatted conversation, which may be cut into parts anywhere."""
    rest = ""
    for part in parts:
        *turns, rest = (rest + part).split(END)
        for turn in turns:
            role, text = _TURN.fullmatch(turn.removeprefix(BEGIN)).groups()
            yield unescaped(role), unescaped(text)


_SUMMARY = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def _summarize(batches):
    def rows():
        for conv_id, turns in groups(batches, "conv_id"):
            learned, length, loss_chars = hashlib.sha256(), 0, 0

            def formatted():
                nonlocal length, loss_chars
                for t in turns:
                    text = t["formatted"]
                    loss = unescaped(text[t["loss_start"] : t["loss_end"]])
                    learned.update(loss.encode())
                    length, loss_chars = length + len(text), loss_chars + len(loss)
                    yield text

            count, content = 0, hashlib.sha256()
            for role, text in read_turns(formatted()):
                content.update(f"{role}\n{text}\n".encode())
                count += 1
            yield conv_id, count, content.hexdigest(), loss_chars, learned.hexdigest(), length

    return record_batches(rows(), _SUMMARY)


def format_summary(turns: DataFrame) -> DataFrame:
    """What can be read back from the ``rendered_turns`` of each conversation: its turns, and the text that loss counts on.

    Hashes are of each turn's role and text, one a line, and of the unescaped text under the
    loss mask. Turns pass through them one by one, so no conversation is held.
    """
    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "message")
    return rows.mapInArrow(_summarize, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
