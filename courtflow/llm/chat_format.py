"""Chat formatting: conversations as one training text each, with the spans that carry loss.

A turn is written as ``<|turn|>role<|says|>text<|end|>`` and a line break. All markers
begin with ``<|``, and no role or text keeps that: a ``<`` with any number of backslashes
and a ``|`` behind it gets one backslash more, which reading takes away again. So texts
may hold markers of this or any other template.

Rows are dealt by conversation and sorted; each Arrow batch is then assembled by column.
The lengths of all segments give their offsets in one output buffer, headers are copied
to the offsets and contents through an index of where each of their bytes goes. No
Python object is made for a row.

Defined results: turns are ordered by turn, then role and text, NULL first; repeated rows
are turns of their own; a NULL role or text is empty; rows without conv_id are one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from courtflow.llm.wordhash import text_bytes

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"
LEARNED_ROLE = "assistant"
NO_ID = -(2**63)
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    parts = text.split("\\|")
    return "".join(
        part + ("|" if part.rstrip("\\").endswith("<") else "\\|") for part in parts[:-1]
    ) + parts[-1]


def _copy(out: np.ndarray, data: np.ndarray, at: np.ndarray, to: np.ndarray) -> None:
    """Copy each text of a column to its own place in the output buffer."""
    out[np.arange(len(data)) + np.repeat(to - at[:-1], np.diff(at))] = data


def assemble(rows: pa.Table, first: np.ndarray) -> pa.RecordBatch:
    """Format whole conversations; ``first`` has the row that each begins with."""
    role, text = (escape(pc.fill_null(rows.column(name).combine_chunks(), "")) for name in ("role", "text"))
    (roles, role_at), (texts, text_at) = text_bytes(role), text_bytes(text)
    turn, says, end = (np.frombuffer(marker.encode(), np.uint8) for marker in (TURN, SAYS, END))
    fixed = len(turn) + len(says) + len(end)
    ends = np.cumsum(np.diff(role_at) + np.diff(text_at) + fixed)
    begins = np.concatenate([[0], ends[:-1]])
    out = np.empty(ends[-1], np.uint8)
    to_says = begins + len(turn) + np.diff(role_at)
    for marker, to in ((turn, begins), (says, to_says), (end, ends - len(end))):
        out[to[:, None] + np.arange(len(marker))] = marker
    _copy(out, roles, role_at, begins + len(turn))
    _copy(out, texts, text_at, to_says + len(says))
    offsets = np.append(begins[first], ends[-1])

    # Spans count characters, so that they fit substring functions.
    role_chars, text_chars = (pc.utf8_length(column).to_numpy().astype(np.int64) for column in (role, text))
    char_ends = np.cumsum(role_chars + text_chars + fixed)
    of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(begins))))
    start = char_ends - len(end) - text_chars - np.append(0, char_ends)[first][of]
    learned = np.flatnonzero(pc.equal(role, LEARNED_ROLE).to_numpy(zero_copy_only=False))
    spans = pa.StructArray.from_arrays(
        [pa.array(start[learned]), pa.array(text_chars[learned])], ["start", "length"]
    )
    span_at = np.searchsorted(learned, np.append(first, len(begins)))
    return pa.RecordBatch.from_arrays(
        [
            rows.column("conv_id").combine_chunks().take(pa.array(first)),
            pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string()),
            pa.ListArray.from_arrays(pa.array(span_at.astype(np.int32)), spans),
        ],
        ["conv_id", "formatted", "loss_spans"],
    )


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []  # rows of the conversation that the next batch may go on with
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = pc.fill_null(batch.column("conv_id"), NO_ID).to_numpy()
        if held and pc.fill_null(held[0].column("conv_id"), NO_ID)[0].as_py() != ids[0]:
            yield _whole(held)
            held = []
        last = int(np.flatnonzero(ids != ids[-1])[-1]) + 1 if ids[0] != ids[-1] else 0
        if last:
            yield _whole([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield _whole(held)


def _whole(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches)
    ids = pc.fill_null(rows.column("conv_id"), NO_ID).to_numpy()
    return assemble(rows, np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_spans over the assistant's texts."""
    order = ["conv_id", "turn", "role", "text"]
    sorted_rows = rows.select(order).repartition("conv_id").sortWithinPartitions(order)
    return sorted_rows.select("conv_id", "role", "text").mapInArrow(
        _format, "conv_id long, formatted string, loss_spans array<struct<start:long,length:long>>"
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns = (turn.removeprefix(TURN).split(SAYS) for turn in formatted.split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the output alone.

    ``turns_sha256`` covers every role and text, each with a line break behind it;
    ``loss_sha256`` covers the texts under the loss spans, in order.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True):
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"] : s["start"] + s["length"]]) for s in spans)
                every = "".join(f"{role}\n{said}\n" for role, said in turns)
                found.append((len(turns), _sha256(every), len(loss), _sha256(loss), len(text)))
            if found:
                names = [column.split()[0] for column in DIGESTS.split(", ")]
                columns = map(pa.array, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names)

    return format_conversations(rows).mapInArrow(digest, DIGESTS)
