"""Conversations as training examples with one trainable reply each.

Every assistant turn becomes an example: all turns before it are context, and only that
reply counts for the loss. Turns after the last reply form an example without a
trainable part, so nothing of a conversation is lost.

A turn is written as ``<|im_start|>role``, a new line, the text and ``<|im_end|>``.
Control strings of this and other common templates inside a text get a backslash after
their first character (one more, where some are there already), which reading removes.

Conversations are streamed turn by turn; a task holds one context at a time. The size of
the examples grows with the square of a conversation's length, as each repeats its
context.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END, TRAINABLE = "<|im_start|>", "<|im_end|>\n", "assistant"
CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>>)"
PLAIN = re.compile(r"([<\[])(\\*)" + CONTROL)
ESCAPED = re.compile(r"([<\[])(\\*)\\" + CONTROL)
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)
BATCH_CHARS = 8 << 20


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turns(turns: Iterator[tuple[int | None, str, str]]) -> Iterator[tuple]:
    """Examples (conv_id, example, text, loss_start, loss_end) of turns in order."""
    conv, number, context, open_turns = None, 0, "", False
    for conv_id, role, text in turns:
        if open_turns is not False and conv_id != conv:
            if open_turns:
                yield conv, number, context, len(context), len(context)
            number, context = 0, ""
        conv = conv_id
        begin = len(context) + len(head := f"{START}{escape_role(role)}\n")
        body = escape(text)
        context += head + body + END
        open_turns = None if role == TRAINABLE else True
        if role == TRAINABLE:
            yield conv, number, context, begin, begin + len(body)
            number += 1
    if open_turns:
        yield conv, number, context, len(context), len(context)


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size_of=lambda row: 1) -> Iterator:
    """Record batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += size_of(row)
        if size >= BATCH_CHARS or len(held) >= 10_000:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            yield from zip(*(c.to_pylist() for c in part.columns), strict=True)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Examples of all conversations: conv_id, example, text, loss_start and loss_end.

    Turns are ordered by turn, then role and text, nulls first; null roles and texts are
    empty, and rows with a null conv_id form one conversation. Repeated rows are repeated
    turns. The loss span counts code points. The examples of a conversation lie together
    and in order.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("text", pa.string()),
                        ("loss_start", pa.int64()), ("loss_end", pa.int64())])
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(
        lambda batches: in_batches(format_turns(rows_of(batches)), schema, lambda r: len(r[2])),
        "conv_id long, example long, text string, loss_start long, loss_end long"))


def digests(examples: Iterator[tuple]) -> Iterator[tuple]:
    """Read conversations back from their examples, which come together and in order."""
    current = None

    def finish() -> tuple:
        turns = TURN.findall(current["text"])
        digest = hashlib.sha256()
        for role, text in turns:
            digest.update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
        return (current["conv"], len(turns), digest.hexdigest(), current["loss_chars"],
                current["loss"].hexdigest(), current["chars"])

    for conv, number, text, start, end in examples:
        if number == 0:
            if current:
                yield finish()
            current = {"conv": conv, "loss_chars": 0, "loss": hashlib.sha256(), "chars": 0}
        reply = unescape(text[start:end])
        current["text"] = text
        current["chars"] += len(text)
        current["loss_chars"] += len(reply)
        current["loss"].update(reply.encode())
    if current:
        yield finish()


def summarize(examples: DataFrame) -> DataFrame:
    """What each conversation says, read back from the output of format_conversations."""
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()),
                        ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return examples.mapInArrow(
        lambda batches: in_batches(digests(rows_of(batches)), schema),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long")
