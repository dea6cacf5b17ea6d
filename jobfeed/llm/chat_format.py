"""Chat formatting with any template, and where each turn ended up in the result.

A template is a black box: a function from turns to text.  Each conversation
is rendered once for every prefix of its turns.  What a render adds to the one
before is the new turn's span; one that doesn't begin with the one before
comes from a template that rewrites history, which is reported, as spans found
before no longer hold.  Rendering a turn with a marker for its text shows which
part of the span is the text itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
MARKER = "\ue000"
CONTROL = re.compile(r"\\|</?s>|\[/?INST\]")
SPAN = "struct<start:int,text_start:int,text_stop:int,learn:boolean>"


def escape(text: str) -> str:
    """Break control strings with a backslash after their first character; double backslashes."""
    return CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def inst_template(turns: Turns) -> str:
    """Each turn as <s>role[INST] text [/INST]</s>."""
    return "".join(f"<s>{escape(role)}[INST] {escape(text)} [/INST]</s>" for role, text in turns)


def turn_spans(turns: Turns, template: Callable[[Turns], str]) -> tuple[str, list[tuple[int, int, int]], bool]:
    """The rendered turns, (start, text start, text stop) of each, and whether history was rewritten."""
    before, spans, rewritten = template([]), [], False
    for k, (role, _) in enumerate(turns):
        now, marked = template(turns[:k + 1]), template(turns[:k] + [(role, MARKER)])
        start = len(before) if now.startswith(before) else len(os.path.commonprefix([before, now]))
        rewritten |= start < len(before)
        head = marked.rfind(MARKER)
        tail = len(marked) - head - 1
        spans.append((start, head, len(now) - tail) if head >= 0 else (start, len(now), len(now)))
        before = now
    return before, spans, rewritten


def _render(batches: Iterator[pa.RecordBatch], template: Callable[[Turns], str], learn: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for turns in batch.column("turns").to_pylist():
            turns = [(t["role"] or "", t["text"] or "") for t in turns]
            text, spans, rewritten = turn_spans(turns, template)
            rows.append((text, [dict(zip(("start", "text_start", "text_stop", "learn"), (*s, role == learn)))
                                for s, (role, _) in zip(spans, turns)], rewritten))
        text, spans, rewritten = zip(*rows) if rows else ((), (), ())
        kind = pa.list_(pa.struct({"start": pa.int32(), "text_start": pa.int32(), "text_stop": pa.int32(),
                                   "learn": pa.bool_()}))
        yield pa.record_batch({"conv_id": batch.column("conv_id"), "formatted": pa.array(text, pa.string()),
                               "spans": pa.array(spans, kind), "rewritten": pa.array(rewritten, pa.bool_())})


def format_conversations(conversations: DataFrame, *, template: Callable[[Turns], str] = inst_template,
                         learn: str = "assistant") -> DataFrame:
    """Render the conversations (conv_id, turn, role, text), a row for each conv_id.

    Returns formatted, spans (of each turn: start, text_start, text_stop in
    characters, and learn, whether its text counts for the loss) and rewritten
    (the template changed earlier turns).  Turns are ordered by turn, then role
    and text; repeated rows stay repeated; null roles and texts are empty.
    One conversation is rendered by one task.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    return conversations.groupBy("conv_id").agg(turns).select(F.col("conv_id").cast("long"), "turns").mapInArrow(
        partial(_render, template=template, learn=learn),
        f"conv_id long, formatted string, spans array<{SPAN}>, rewritten boolean")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Turns and loss text of each conversation, read back from its formatted form."""
    def piece(start: Column, stop: Column) -> Column:
        return F.substring(F.col("formatted"), start + 1, stop - start)
    def turn(s: Column) -> Column:
        role = F.regexp_extract(piece(s["start"], s["text_start"]), r"(?s)<s>(.*)\[INST\] ", 1)
        return F.concat(_unescaped(role), F.lit("\n"), _unescaped(piece(s["text_start"], s["text_stop"])), F.lit("\n"))
    learned = F.filter("spans", lambda s: s["learn"])
    loss = F.array_join(F.transform(learned, lambda s: _unescaped(piece(s["text_start"], s["text_stop"]))), "")
    return format_conversations(conversations).select(
        "conv_id", F.size("spans").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("spans", turn), ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
