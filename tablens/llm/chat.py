"""Conversations as training text with a loss mask, assembled column by column.

A turn is written as ``<s>role``, a line end, the text and ``</s>``.  Control strings inside roles and texts
get a backslash after their first character, and strings that look escaped already get one more, so ``unescape``
restores every text exactly.  A batch of turns is assembled at once: segment lengths give cumulative
offsets, the offsets give each byte its place, and headers and contents are scattered into one preallocated buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablens.llm.flat import flat, slices, text_array

#: Control strings of common chat templates after their first character.
CONTROL = r"/?s>|/?INST\]|</?SYS>>"
BEGIN, END = "<s>", "</s>"
#: Most text bytes in a part of a conversation.
PART_BYTES = 4 << 20

PARTS = "part int, text string, n_turns int, loss_starts array<int>, loss_ends array<int>"


def escape(texts: pa.Array) -> pa.Array:
    """``texts`` with a backslash inside each control string."""
    return pc.replace_substring_regex(texts, rf"([<\[])(\\*(?:{CONTROL}))", r"\1\\\2")


def unescape(texts: pa.Array) -> pa.Array:
    """Undo ``escape``."""
    return pc.replace_substring_regex(texts, rf"([<\[])\\(\\*(?:{CONTROL}))", r"\1\2")


def one_line(roles: pa.Array) -> pa.Array:
    """``roles`` with ``\\n`` for each line end and two backslashes for one."""
    return pc.replace_substring(pc.replace_substring(roles, "\\", r"\\"), "\n", r"\n")


def with_lines(role: str) -> str:
    """Undo ``one_line``."""
    return re.sub(r"\\([\\n])", lambda m: "\n" if m[1] == "n" else "\\", role)


def assemble(segments: list[pa.Array]) -> pa.Array:
    """The texts of several columns joined row by row, copied once into one buffer."""
    sizes = np.stack([np.diff(flat(s)[1]) for s in segments], 1)
    ends = sizes.cumsum().reshape(sizes.shape)
    out = np.empty(ends[-1, -1] if sizes.size else 0, np.uint8)
    for k, segment in enumerate(segments):
        data, rows = flat(segment)
        out[np.arange(len(data)) + np.repeat(ends[:, k] - sizes[:, k] - rows[:-1], sizes[:, k])] = data
    bounds = np.concatenate([[0], ends[:, -1]]).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(bounds), pa.py_buffer(out))


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learnt: str = "assistant"
) -> DataFrame:
    """Write each conversation as text, in parts of bounded size.

    Returns ``conversation``, ``part`` (from 0), ``text``, ``n_turns`` and the code-point spans of the part's text that the
    loss covers, from ``loss_starts`` to ``loss_ends``: the texts of the role ``learnt``.  A conversation's parts,
    which follow each other in order, make up its text.  Turns are ordered by number, then role and text; null roles and texts are
    empty; turns without a conversation form one.
    """
    kind = turns.schema[conversation].dataType.simpleString()
    columns = [turns[conversation].alias("key"), turns[turn].alias("turn"), turns[role].alias("role"), turns[text].alias("text")]
    # One conversation streams through one task, whatever its length; only a slice is in memory.
    ordered = turns.select(columns).repartition("key").sortWithinPartitions("key", "turn", "role", "text")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = None, -1
        for batch in slices(batches, "text", PART_BYTES):
            roles = text_array(batch.column("role"))
            texts = escape(text_array(batch.column("text")))
            heads = pc.binary_join_element_wise(pa.scalar(BEGIN), escape(one_line(roles)), pa.scalar("\n"), "")
            turns = assemble([heads, texts, pa.array([END]).take(pa.array(np.zeros(len(batch), np.int32)))])
            codes = pc.dictionary_encode(batch.column("key"), null_encoding="encode").indices.to_numpy()
            starts = np.flatnonzero(np.diff(codes, prepend=-1))
            bounds = np.append(starts, len(batch)).astype(np.int32)
            widths = [pc.utf8_length(x).to_numpy() for x in (heads, texts, turns)]
            before = np.cumsum(widths[2]) - widths[2]
            begin = before - np.repeat(before[starts], np.diff(bounds)) + widths[0]
            mask = pc.equal(roles, learnt).to_numpy(zero_copy_only=False)
            masks = pa.array(np.concatenate([[0], np.cumsum(mask)])[bounds].astype(np.int32))
            keys = batch.column("key").take(pa.array(starts))
            parts = np.zeros(len(starts), np.int32)
            parts[0] = part + 1 if part >= 0 and keys[0] == last else 0
            last, part = keys[-1], int(parts[-1])
            yield pa.RecordBatch.from_pydict(
                {
                    conversation: keys,
                    "part": pa.array(parts),
                    "text": pa.StringArray.from_buffers(len(starts), pa.py_buffer(flat(turns)[1][bounds].astype(np.int32)), turns.buffers()[2]),
                    "n_turns": pa.array(np.diff(bounds)),
                    "loss_starts": pa.ListArray.from_arrays(masks, pa.array(begin[mask].astype(np.int32))),
                    "loss_ends": pa.ListArray.from_arrays(masks, pa.array((begin + widths[1])[mask].astype(np.int32))),
                }
            )

    return ordered.mapInArrow(write, f"`{conversation}` {kind}, {PARTS}")


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts in a part's text."""
    turns = [t.split("\n", 1) for t in text[len(BEGIN) : -len(END)].split(END + BEGIN)]
    roles, texts = (unescape(pa.array(x, pa.string())).to_pylist() for x in zip(*turns, strict=True))
    return list(zip(map(with_lines, roles), texts, strict=True))


def conversation_digests(parts: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read the output of ``format_conversations`` back, in its order, and return one row for each conversation.

    ``n_turns``; ``turns_sha256`` of role, line end, text, line end for each turn; ``loss_chars`` and ``loss_sha256`` of all
    unescaped text under the loss mask; ``formatted_chars``.  Digests are in hex.
    """
    kind = parts.schema[conversation].dataType.simpleString()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["part"] == 0:
                    done += [state] if state else []
                    state = {"key": row[conversation], "turns": 0, "chars": 0, "loss": 0, "sha": hashlib.sha256(), "loss_sha": hashlib.sha256()}
                for role, text in read_turns(row["text"]):
                    state["sha"].update(f"{role}\n{text}\n".encode())
                covered = [row["text"][a:b] for a, b in zip(row["loss_starts"], row["loss_ends"], strict=True)]
                for text in unescape(pa.array(covered, pa.string())).to_pylist():
                    state["loss_sha"].update(text.encode())
                    state["loss"] += len(text)
                state["turns"] += row["n_turns"]
                state["chars"] += len(row["text"])
            yield rows(done)
        yield rows([state] if state else [])

    def rows(done: list[dict]) -> pa.RecordBatch:
        values = [(s["key"], s["turns"], s["sha"].hexdigest(), s["loss"], s["loss_sha"].hexdigest(), s["chars"]) for s in done]
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, v, strict=True)) for v in values], schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    returns = f"`{conversation}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = to_arrow_schema(StructType.fromDDL(returns))
    return parts.mapInArrow(read, returns)
