"""Conversations as training text, one example for every assistant turn.

An example is an assistant's reply with all turns before it as context, and
only the reply is trained on.  Written out in full, the examples of a long
conversation would repeat its first turns over and over.  They are therefore
stored as pieces, one row per turn: example k of a conversation is its pieces
whose ``example`` is at most k, in the order of ``place``, and the text to
train on is the marked part of the last piece.

A turn is written as ``### role: text</turn>`` and a line end.  Inside roles
and texts a backslash comes before every backslash, number sign and colon, and
parts ``</turn>``, so that no text can pass for the template.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

ASSISTANT = "assistant"

#: Characters of written-out examples that are passed on together, if one is not longer.
BATCH_CHARS = 4_000_000

_PIECE = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def _escaped(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, r"([\\#:])", r"\\$1"), F.lit("</turn>"), F.lit("<\\/turn>"))


def _place_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns and examples of conversations that arrive in order."""
    conversation, place, example = object(), 0, 1
    for batch in batches:
        places, examples = [], []
        for conv_id, trained in zip(batch.column("conv_id").to_pylist(), batch.column("trained").to_pylist()):
            if conv_id != conversation:
                conversation, place, example = conv_id, 0, 1
            places.append(place)
            examples.append(example)
            place, example = place + 1, example + trained
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(places, pa.int64()), pa.array(examples, pa.int64())]
            + [batch.column(c) for c in ("piece", "loss_start", "loss_end")],
            ["conv_id", "place", "example", "piece", "loss_start", "loss_end"],
        )


def prefix_target_examples(turns: DataFrame) -> DataFrame:
    """Training examples from ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per turn: ``conv_id``, ``place``, ``example``, ``piece``,
    and for assistant turns ``loss_start`` and ``loss_end``, the part of the
    piece to train on, in characters.  Turns of equal number are ordered by
    role and text; null roles and texts count as empty; rows without conv_id
    form one conversation.  Turns after the last reply belong to an example
    that has no reply.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit("### "), _escaped(role), F.lit(": "))
    trained = role == ASSISTANT
    start = F.length(head).cast("long")
    rows = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.concat(head, _escaped(text), F.lit("</turn>\n")).alias("piece"),
        trained.cast("int").alias("trained"),
        F.when(trained, start).alias("loss_start"),
        F.when(trained, start + F.length(_escaped(text))).alias("loss_end"),
    )
    schema = turns.select("conv_id").schema
    for name, kind in (("place", "long"), ("example", "long"), ("piece", "string"), ("loss_start", "long"), ("loss_end", "long")):
        schema = schema.add(name, kind)
    order = ["conv_id", "turn", "role", "piece"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_place_turns, schema)


def _write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Examples in full from pieces that arrive in order; turns after the last reply come last, without a part to train on."""
    names = ["conv_id", "example", "text", "loss_start", "loss_end"]
    rows, size, now, context, open_example, kind = [], 0, object(), "", None, None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv_id, example, piece, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "example", "piece", "loss_start", "loss_end"))):
            if conv_id != now:
                if open_example is not None:
                    rows.append((now, open_example, context, None, None))
                    size += len(context)
                now, context, open_example = conv_id, "", None
            before, context = len(context), context + piece
            open_example = example
            if start is not None:
                rows.append((conv_id, example, context, before + start, before + end))
                size, open_example = size + len(context), None
            if size >= BATCH_CHARS:
                yield batch_of(rows)
                rows, size = [], 0
    if open_example is not None:
        rows.append((now, open_example, context, None, None))
    if rows:
        yield batch_of(rows)


def _written_out(examples: DataFrame) -> DataFrame:
    schema = examples.select("conv_id", "example").schema.add("text", "string").add("loss_start", "long").add("loss_end", "long")
    return examples.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_write_out, schema)


def full_texts(examples: DataFrame) -> DataFrame:
    """Examples written out: ``conv_id``, ``example``, ``text`` and the trained part from ``loss_start`` to ``loss_end``.

    The result grows with the square of a conversation's length.  A task holds
    one conversation's text and a few examples at a time.
    """
    return _written_out(examples).where("loss_start IS NOT NULL")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of conversations whose written-out examples arrive in order; the last one holds all turns."""
    now, last, kind = None, "", None

    def finished() -> list:
        n_turns, turns, end = 0, hashlib.sha256(), 0
        while end < len(last):
            piece = _PIECE.match(last, end)
            role, text = (_ESCAPED.sub(r"\1", part) for part in piece.groups())
            turns.update(f"{role}\n{text}\n".encode())
            n_turns, end = n_turns + 1, piece.end()
        return [now[0], n_turns, turns, *now[1:]]

    for batch in batches:
        rows, kind = [], batch.schema.field("conv_id").type
        for conv_id, example, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss_start", "loss_end"))):
            if now is None or conv_id != now[0]:
                rows += [finished()] if now else []
                now = [conv_id, 0, hashlib.sha256(), 0]
            if start is not None:
                reply = _ESCAPED.sub(r"\1", example[start:end])
                now[1] += len(reply)
                now[2].update(reply.encode())
            now[3] += len(example)
            last = example
        yield _digest_batch(rows, kind)
    if now:
        yield _digest_batch([finished()], kind)


def _digest_batch(rows: list[list], id_type: pa.DataType) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    values = [[r[i] if i not in (2, 4) else r[i].hexdigest() for r in rows] for i in range(6)]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples hold, read back from their full texts: turns and trained replies of each conversation.

    ``formatted_chars`` counts all examples in full, and turns after the last
    reply as an example of their own.
    """
    schema = examples.select("conv_id").schema.add("n_turns", "long").add("turns_sha256", "string")
    schema = schema.add("loss_chars", "long").add("loss_sha256", "string").add("formatted_chars", "long")
    return _written_out(examples).mapInArrow(_read_back, schema)
