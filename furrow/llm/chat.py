"""Chat turns formatted as training text, assembled column-wise in one buffer.

Each turn becomes ``<|im_start|>role`` + line break + text + ``<|im_end|>`` + line break.
The pieces of a whole batch are laid out by their lengths and cumulative offsets and
copied by one gather into a preallocated buffer, without a Python string per turn.
The text of assistant turns is what a model learns from; its spans are returned as a
loss mask.

Control strings inside a text, of this template and of other common ones, get a
backslash after their first character, so no text can open or close a turn.
:func:`unescape` takes it out again.

Long conversations are formatted in parts of :data:`PART` turn numbers, so that no task
holds more.  Defined results for odd rows: null texts and roles are empty; repeated turn
numbers follow each other by role and text; a null turn number comes first.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from furrow.llm import flat

#: Turn numbers in one part of a conversation.
PART = 1024

OPEN, AFTER_ROLE, CLOSE = b"<|im_start|>", b"\n", b"<|im_end|>\n"
_CONTROL = r"\|[a-z_]+\||/?s>|</?SYS>>|/?INST\]"
_ESCAPED = re.compile(rf"([<\[])\\(\\*(?:{_CONTROL}))")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, rf"([<\[])(\\*(?:{_CONTROL}))", r"\1\\\2")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def escape_role(roles: pa.Array) -> pa.Array:
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer, the offset of each turn, and where its text starts and ends."""
    role_data, role_at = flat.text_buffer(roles)
    text_data, text_at = flat.text_buffer(texts)
    pool = np.concatenate((np.frombuffer(OPEN + AFTER_ROLE + CLOSE, np.uint8), role_data, text_data))
    marks = np.cumsum([0, len(OPEN), len(AFTER_ROLE), len(CLOSE)])
    role_at, text_at, n = role_at + marks[3], text_at + marks[3] + len(role_data), len(texts)
    starts = np.stack([np.full(n, marks[0]), role_at[:-1], np.full(n, marks[1]), text_at[:-1], np.full(n, marks[2])], 1)
    ends = np.stack([np.full(n, marks[1]), role_at[1:], np.full(n, marks[2]), text_at[1:], np.full(n, marks[3])], 1)
    lengths = (ends - starts).ravel()
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    buffer = pa.allocate_buffer(int(offsets[-1]))
    source = np.repeat(starts.ravel() - offsets[:-1], lengths) + np.arange(offsets[-1])
    np.take(pool, source, out=np.frombuffer(buffer, np.uint8), mode="clip")
    return buffer, offsets[::5], offsets[3:-1:5], offsets[4::5]


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Rows (conversation, part, formatted, loss_start, loss_end); the spans are byte offsets
    of assistant texts in ``formatted``, in order."""
    rows = turns.select(F.col(conversation).alias("conversation"), F.floor(F.coalesce(turn, F.lit(0)) / PART).cast("long").alias("part"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.repartition("conversation", "part").sortWithinPartitions("conversation", "part", "turn", "role", "text").drop("turn")
    kind = turns.schema[conversation].dataType
    names = ["conversation", "part", "formatted", "loss_start", "loss_end"]

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        buffer, offsets, start, end = assemble(escape_role(batch.column("role")), escape(batch.column("text")))
        cuts = flat.group_starts(batch, 2)
        first = np.append(cuts, batch.num_rows)
        learned = pc.equal(batch.column("role"), "assistant").to_numpy(zero_copy_only=False)
        mine = np.flatnonzero(learned)
        base = np.repeat(offsets[cuts], np.diff(first))
        spans = pa.array(np.searchsorted(mine, first).astype(np.int32))
        formatted = pa.Array.from_buffers(pa.string(), len(cuts), [None, pa.py_buffer(offsets[first].astype(np.int32).tobytes()), buffer])
        masks = [pa.ListArray.from_arrays(spans, pa.array((x - base)[mine])) for x in (start, end)]
        return pa.record_batch([batch.column(0).take(pa.array(cuts)), batch.column(1).take(pa.array(cuts)), formatted, *masks], names)

    def run(batches):
        for batch in flat.whole_groups(flat.slices(batches, "text"), 2):
            yield build(batch)

    schema = f"conversation {kind.simpleString()}, part long, formatted string, loss_start array<long>, loss_end array<long>"
    return rows.mapInArrow(run, schema)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    return [(unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what its formatted parts hold.

    Parts are read in order with running digests, so a long conversation needs no more
    memory than one part.
    """
    kind = formatted.schema["conversation"].dataType.simpleString()
    rows = formatted.repartition("conversation").sortWithinPartitions("conversation", "part")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches):
        open_id, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["conversation"] != open_id:
                    if state:
                        done.append(_finished(open_id, state))
                    open_id, state = row["conversation"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                raw = row["formatted"].encode()
                for role, text in parse(row["formatted"]):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                for a, b in zip(row["loss_start"], row["loss_end"]):
                    text = unescape(raw[a:b].decode())
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(row["formatted"])
            if done:
                yield pa.RecordBatch.from_pylist(done, arrow)
        if state:
            yield pa.RecordBatch.from_pylist([_finished(open_id, state)], arrow)

    def _finished(conversation, state) -> dict:
        return dict(zip(names, (conversation, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])))

    arrow = pa.schema(list(zip(names, (to_arrow_type(formatted.schema["conversation"].dataType), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))))
    return rows.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
