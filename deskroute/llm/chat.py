"""Training rows from conversations, with a loss mask that follows the turns exactly.

A conversation is rendered whole: each turn is ``[INST]role[/INST]text</s>``.
Where a role or text spells out one of these marks, a backslash goes inside it,
and one more where there are some already, so that every text can be read back.
The rendered text is encoded once, with the place of every token in it. A token
belongs to the loss if it overlaps the text of an assistant turn, found by binary
search over the sorted spans of the turns. The marks are tokens of their own, so
no token reaches over a turn's edge.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "[INST]", "[/INST]", "</s>"
ASSISTANT = "assistant"
_CONTROL = re.compile(r"(\[|<)(\\*)(/?INST\]|/s>)")
_ESCAPED = re.compile(r"(\[|<)\\(\\*)(/?INST\]|/s>)")
_TURNS = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
_ROWS = 64  # conversations encoded at a time
_FORMATTED = (
    "conv_id long, formatted string, ids array<int>, starts array<int>, ends array<int>, "
    "loss array<boolean>"
)


def escape(text: str) -> str:
    """``text`` without any mark of the template."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation of (role, text) as one string, and the span of each text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{BODY}", escape(text)
        parts += [head, body, END]
        spans.append((at + len(head), at + len(head) + len(body)))
        at = spans[-1][1] + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def read_loss(formatted: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> str:
    """All text under the loss mask, each character once, read back from its tokens."""
    spans: list[list[int]] = []
    for a, b in zip(starts[loss].tolist(), ends[loss].tolist()):
        if spans and a <= spans[-1][1]:  # neighbours, or parts of one character
            spans[-1][1] = max(b, spans[-1][1])
        else:
            spans.append([a, b])
    return "".join(unescape(formatted[a:b]) for a, b in spans)


@cache
def chat_tokenizer(path: str):
    """The tokenizer at ``path``, with the template's marks as tokens of their own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    marks = (TURN, BODY, END)
    tokenizer.add_tokens([AddedToken(m, normalized=False, special=False) for m in marks])
    tokenizer.encode_special_tokens = True
    return tokenizer


def _format(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder = chat_tokenizer(tokenizer)
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS).to_pydict()
            texts, spans = [], []
            for turns in part["turns"]:
                text, found = render([(t["role"], t["text"]) for t in turns])
                texts.append(text)
                spans.append([s for s, t in zip(found, turns) if t["role"] == ASSISTANT])
            rows = []
            encoded = encoder.encode_batch(texts, add_special_tokens=False)
            for conv_id, text, turns, tokens in zip(part["conv_id"], texts, spans, encoded):
                starts, ends = np.array(tokens.offsets, np.int32).reshape(-1, 2).T
                first, last = np.array(turns, np.int64).reshape(-1, 2).T
                place = np.searchsorted(last, starts, "right")  # the first turn that ends later
                opens = np.append(first, len(text) + 1)[place]
                rows.append((conv_id, text, tokens.ids, starts, ends, ends > opens))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("conv_id", "formatted", "ids", "starts", "ends", "loss"), r)) for r in rows],
                pa.schema([
                    ("conv_id", pa.int64()), ("formatted", pa.string()), ("ids", pa.list_(pa.int32())),
                    ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())),
                    ("loss", pa.list_(pa.bool_())),
                ]),
            )


def format_conversations(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Render and encode whole conversations.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. ``tokenizer`` is the path of a byte-level BPE file.
    Turns are taken in order of turn, then role and text; null turns come first,
    and null roles and texts are empty. Repeated rows are repeated turns. Every row
    without a conv_id is a conversation of its own, as nothing says which belong
    together. Returns one row for each conversation: conv_id, formatted, ids, starts and ends (each token's
    characters in formatted) and loss (whether the token is to be learnt).
    """
    turns = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    said = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), turns.alias("turn"))
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    whole = said.withColumn("alone", alone).groupBy("conv_id", "alone").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    return whole.select(
        "conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns")
    ).mapInArrow(partial(_format, tokenizer=tokenizer), _FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say: conv_id, turns, loss_text and formatted_chars."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"conv_id": [], "turns": [], "loss_text": [], "formatted_chars": []}
            for i, text, starts, ends, loss in zip(
                *(batch[c] for c in ("conv_id", "formatted", "starts", "ends", "loss"))
            ):
                text = text.as_py()
                places = (np.array(x.values.to_numpy(zero_copy_only=False)) for x in (starts, ends, loss))
                rows["conv_id"].append(i.as_py())
                rows["turns"].append([{"role": r, "text": t} for r, t in read_turns(text)])
                rows["loss_text"].append(read_loss(text, *places))
                rows["formatted_chars"].append(len(text))
            turn = pa.struct([("role", pa.string()), ("text", pa.string())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows["conv_id"], pa.int64()), pa.array(rows["turns"], pa.list_(turn)),
                 pa.array(rows["loss_text"], pa.string()), pa.array(rows["formatted_chars"], pa.int64())],
                list(rows),
            )

    return formatted.mapInArrow(
        read,
        "conv_id long, turns array<struct<role:string,text:string>>, loss_text string, "
        "formatted_chars long",
    )
