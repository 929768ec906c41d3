"""Pack tokenised documents into fixed-length training sequences.

Documents longer than a sequence are split into pieces, losslessly. The pieces are
packed best-fit-decreasing: longest first, each into the sequence that it fills most
closely. A segment tree over the free room finds that sequence in a few steps.

Each task packs its own documents in runs of bounded size, so nothing is shuffled
and memory does not depend on how large a partition is.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern for byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that is encoded apart from the text around it.
LONG_SPACE = re.compile(r"\s{5000,}")
#: Tokens packed together; more fills sequences better and takes more memory.
RUN_TOKENS = 8_000_000


class FreeRoom:
    """Open sequences by free room. The tree marks which amounts of room occur below each of its nodes."""

    def __init__(self, most: int):
        self.leaves = 1 << (most + 1).bit_length()
        self.used = bytearray(2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        node = room + self.leaves
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return a sequence with the smallest room that is at least `least`, and its room."""
        node = least + self.leaves
        while not self.used[node]:
            while node & 1:  # a right child: nothing to its right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            while node and not (node < self.leaves and (self.used[2 * node] or self.used[2 * node + 1])):
                self.used[node] = 0
                node >>= 1
        return sequence, room


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Which pieces go into each sequence, best-fit-decreasing."""
    rooms, packs = FreeRoom(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        found = rooms.take(size)
        if found is None:
            packs.append([])
            found = (len(packs) - 1, capacity)
        packs[found[0]].append(piece)
        rooms.add(found[1] - size, found[0])
    return packs


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a rank file of a byte-level vocabulary (under 1 MB)."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast({base64.b64decode(a): int(b) for a, b in map(bytes.split, f)})


def text_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Token ids of a text. Long runs of white space are encoded apart, since the split pattern recurses over them."""
    whole = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last space before a word belongs to the word.
            end = run.end() - (run.end() < len(text))
            ids += whole(text[at : run.start()]) + spaces(text[run.start() : end])
            at = end
        return ids + whole(text[at:])

    return encode


def _pack_run(ids: list, texts: list[np.ndarray], length: int, pad: int, run: int) -> pa.RecordBatch:
    """One run of documents as packed sequences."""
    pieces = [(i, at) for i, tokens in enumerate(texts) for at in range(0, len(tokens), length)]
    sizes = np.array([min(length, len(texts[i]) - at) for i, at in pieces], np.int64)
    packs = best_fit(sizes, length)
    matrix = np.full((len(packs), length), pad, np.uint16)
    positions = np.zeros((len(packs), length), np.uint16)
    ends, owners, offsets = [], [], []
    for row, pack in enumerate(packs):
        at, bounds = 0, [0]
        for piece in pack:
            doc, offset = pieces[piece]
            size = int(sizes[piece])
            matrix[row, at : at + size] = texts[doc][offset : offset + size]
            positions[row, at : at + size] = np.arange(size)
            at += size
            bounds.append(at)
        ends.append(bounds)
        owners.append([ids[pieces[p][0]] for p in pack])
        offsets.append([pieces[p][1] for p in pack])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(packs), TaskContext.get().partitionId(), np.int64)),
         pa.array(np.arange(len(packs), dtype=np.int64) + (run << 32)),
         pa.array([b[-1] for b in ends], pa.int32()),
         pa.array([r.tobytes() for r in matrix], pa.binary()), pa.array(ends, pa.list_(pa.int32())),
         pa.array([r.tobytes() for r in positions], pa.binary()),
         pa.array(owners, pa.list_(pa.int64())), pa.array(offsets, pa.list_(pa.int32()))],
        names=["shard", "sequence", "n_tokens", "input_ids", "cu_seqlens", "position_ids", "doc_ids", "doc_offsets"])


SCHEMA = ("shard long, sequence long, n_tokens int, input_ids binary, cu_seqlens array<int>, position_ids binary, "
          "doc_ids array<long>, doc_offsets array<int>")


def pack_documents(docs: DataFrame, ranks: Broadcast, length: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Packed training sequences of all documents, each ended by the id after the last rank.

    One row per sequence: `input_ids` and `position_ids` (little-endian uint16, `length` each, padded with the end
    id and 0), `cu_seqlens` (where its pieces begin and end), `doc_ids` and `doc_offsets` (the document of
    each piece and its first token there), `n_tokens` without padding, `shard` and `sequence`, which name the row.
    Positions start at 0 with every piece. NULL and empty texts are the end id alone.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = len(ranks.value)
        encode = text_encoder(ranks.value)
        ids, texts, held, run = [], [], 0, 0
        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                tokens = np.array([*encode(text.as_py() or ""), end], np.uint16)
                ids.append(doc)
                texts.append(tokens)
                held += len(tokens)
                if held >= RUN_TOKENS:
                    yield _pack_run(ids, texts, length, end, run)
                    ids, texts, held, run = [], [], 0, run + 1
        if ids:
            yield _pack_run(ids, texts, length, end, run)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(pack, SCHEMA)
