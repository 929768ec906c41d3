"""Chat formatting at token level.

Each role and each text is encoded on its own, and reserved ids outside the vocabulary are
put between them, so no text can produce a turn mark. The loss mask comes from the
segment borders by a running sum. Strings that look like a control string
within a text (`<|...`) are escaped by a backslash, so the formatted text can be read back as
well: <|im_start|>role<|im_sep|>text<|im_end|> for each turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.bpe import Encoder, worker_encoder

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Put one more backslash into every `<|`, so that none is left as it stands."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def reserved_ids(encoder: Encoder) -> tuple[int, int, int]:
    """The three ids after the last one of the vocabulary."""
    first = len(encoder.automaton.by_id)
    return first, first + 1, first + 2


def assemble(turns: list[tuple[str, str]], encoder: Encoder, learn: str = "assistant") -> tuple[np.ndarray, np.ndarray]:
    """Ids of a conversation and the mask of those to learn: the texts of one role."""
    start, between, end = (np.array([i], np.int32) for i in reserved_ids(encoder))
    segments, steps = [], []
    for role, text in turns:
        for part in (start, role, between, text, end):
            ids = part if isinstance(part, np.ndarray) else np.frombuffer(encoder.packed(escape(part)), np.int32)
            segments.append(ids)
        own = int(role == learn)
        steps += [0, 0, 0, own, -own]
    ids = np.concatenate(segments) if segments else np.empty(0, np.int32)
    borders = np.zeros(len(ids) + 1, np.int64)
    np.add.at(borders, np.cumsum([0, *map(len, segments)])[:-1], np.array(steps, np.int64))
    return ids, np.cumsum(borders[:-1]).astype(bool)


def read_back(ids: np.ndarray, mask: np.ndarray, encoder: Encoder) -> tuple[list[tuple[str, str]], str, str]:
    """Turns, all text under the mask and the formatted string of assembled ids."""
    start, between, end = reserved_ids(encoder)
    text = lambda part: encoder.automaton.decode(part).decode(errors="replace")
    turns, written = [], []
    middle, last = np.flatnonzero(ids == between), np.flatnonzero(ids == end)
    for first, mid, stop in zip(np.flatnonzero(ids == start), middle, last):
        role, said = text(ids[first + 1 : mid]), text(ids[mid + 1 : stop])
        written += [START, role, BETWEEN, said, END]
        turns.append((unescape(role), unescape(said)))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(int)))
    learned = "".join(unescape(text(ids[a:b])) for a, b in zip(edges[::2], edges[1::2]))
    return turns, learned, "".join(written)


def format_conversations(rows: DataFrame, vocabulary: Broadcast, learn: str = "assistant") -> DataFrame:
    """One row per conversation: `conv_id`, `token_ids` and `loss_mask`.

    `rows` has `conv_id`, `turn`, `role` and `text`. Turns go by their number, repeated numbers by
    role and text, NULL numbers first. NULL roles and texts are empty; rows without a conv_id form one conversation. A
    conversation becomes one row, so it has to fit in a task's memory.
    """
    turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce("turn", F.lit(-(1 << 62))).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary)
        for batch in batches:
            done = [assemble([(t["role"], t["text"]) for t in turns], encoder, learn) for turns in batch["turns"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array([ids for ids, _ in done], pa.list_(pa.int32())),
                 pa.array([mask for _, mask in done], pa.list_(pa.bool_()))], names=["conv_id", "token_ids", "loss_mask"])

    return turns.mapInArrow(run, f"conv_id {dict(rows.dtypes)['conv_id']}, token_ids array<int>, loss_mask array<boolean>")


def conversation_digests(formatted: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """What formatted conversations say when read back: numbers and digests of their turns and of the text to learn."""
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary)
        for batch in batches:
            rows = []
            for ids, mask in zip(batch["token_ids"], batch["loss_mask"]):
                turns, learned, written = read_back(
                    ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False), encoder)
                rows.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned),
                             len(written)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = dict(formatted.dtypes)["conv_id"]
    return formatted.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
