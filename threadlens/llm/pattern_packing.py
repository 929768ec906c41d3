"""Pack documents into as few fixed-length sequences as possible, by a linear program over lengths.

Which sequences to build depends only on how many pieces there are of each length, and lengths are few.
A filling pattern says how many pieces of which lengths share a sequence. The linear program asks
how often to use each pattern so that every piece has a place and the sequences are fewest.
It has too many patterns to list, so it is solved by multiplicative weights: each length has a
price that rises while its pieces lag behind, and a knapsack over the prices (dynamic
programming) names the best pattern at these prices, which then takes its share of the pieces. The amounts
are rounded down, what is left over is solved again, and a last small rest is packed best-fit-decreasing.

Only the counts per length reach the driver. Pieces learn their place from their number among those of their
length, which Spark derives from counts per partition.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from threadlens.llm.packing import best_fit
from threadlens.sources.staging import WorkDir

#: Share of the pieces still free that a pattern takes when it is chosen, and how fast lagging lengths get dearer.
STEP, RATE = 0.3, 0.25
#: Patterns chosen at the same prices, each around another of the lengths that lag most.
PATTERNS_PER_ROUND = 24
#: A length is served once this share of its pieces is left; rounds of one solution at most.
SERVED, ROUNDS = 0.02, 600
#: Left-over pieces that are packed one by one rather than by another linear program.
FEW_PIECES = 60_000
#: Tokens handed on at once, and chunks that a tokenizer remembers.
TOKENS_PER_BATCH, REMEMBERED = 2_000_000, 600_000

Pattern = tuple[tuple[int, int], ...]


def best_patterns(prices: np.ndarray) -> np.ndarray:
    """For each room, the length to put in first for the greatest total price; 0 where the last token stays empty.

    `prices` has one entry per length, minus infinity for lengths not on offer.
    """
    best, first = np.zeros(len(prices)), np.zeros(len(prices), np.int64)
    for room in range(1, len(prices)):
        totals = prices[1 : room + 1] + best[room - 1 :: -1]
        length = int(totals.argmax())
        if totals[length] > best[room - 1]:
            best[room], first[room] = totals[length], length + 1
        else:
            best[room] = best[room - 1]
    return first


def solve(demand: np.ndarray) -> dict[Pattern, float]:
    """How often to use which patterns, fractionally, so that hardly a piece is left and none is placed twice."""
    capacity = len(demand) - 1
    lengths = np.arange(capacity + 1)
    left, amounts = demand.astype(float), {}
    for _ in range(ROUNDS):
        lag = np.divide(left, demand, out=np.zeros(capacity + 1), where=demand > 0)
        open_ = (lag > SERVED) & (left >= 0.5)
        if not open_.any():
            break
        # A piece is worth the room it takes, and more if its length lags behind the others.
        mean = np.average(lag[open_], weights=(left * lengths)[open_])
        prices = np.where(open_, lengths * np.exp(RATE * (lag - mean)), -np.inf)
        first = best_patterns(prices)
        most_behind = np.flatnonzero(open_)
        most_behind = most_behind[np.argsort(-lag[most_behind] * (1 + lengths[most_behind] / capacity), kind="stable")]
        for length in most_behind[:PATTERNS_PER_ROUND].tolist():
            taken, room = Counter([length]), capacity - length
            while room:
                if first[room]:
                    taken[int(first[room])] += 1
                room -= max(1, int(first[room]))
            amount = min(left[size] / copies for size, copies in taken.items())
            amount *= STEP if amount > 2 else 1
            if amount > 0:
                pattern = tuple(sorted(taken.items(), reverse=True))
                amounts[pattern] = amounts.get(pattern, 0) + amount
                for size, copies in pattern:
                    left[size] -= amount * copies
    return amounts


def fill_sequences(counts: np.ndarray) -> list[tuple[int, Pattern]]:
    """Whole numbers of sequences by pattern that hold exactly `counts[l]` pieces of every length l."""
    left, plan = counts.copy(), []
    while left.sum() > FEW_PIECES or not plan:
        before = left.sum()
        for pattern, amount in solve(left.copy()).items():
            times = int(min(amount + 1e-6, *(left[size] // copies for size, copies in pattern)))
            if times:
                plan.append((times, pattern))
                for size, copies in pattern:
                    left[size] -= times * copies
        if left.sum() > 0.9 * before:
            break
    rest = np.repeat(np.arange(len(left)), left)
    by_pattern = Counter(tuple(sorted(Counter(rest[pack].tolist()).items(), reverse=True))
                         for pack in best_fit(rest, len(left) - 1))
    return plan + [(times, pattern) for pattern, times in by_pattern.items()]


class Places:
    """Sequence and offset of every piece, from its length and its number among the pieces of that length."""

    def __init__(self, plan: list[tuple[int, Pattern]]):
        rows, used, sequence = [], Counter(), 0
        for times, pattern in plan:
            offset = 0
            for length, copies in pattern:
                rows.append((length, used[length], sequence, times, offset))
                used[length] += times * copies
                offset += length * copies
            sequence += times
        self.table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.keys = self._key(self.table[:, 0], self.table[:, 1])

    @staticmethod
    def _key(length: np.ndarray, number: np.ndarray) -> np.ndarray:
        return (length << 44) + number

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, start, sequence, times, offset = self.table[
            np.searchsorted(self.keys, self._key(length, number), side="right") - 1].T
        return sequence + (number - start) % times, offset + (number - start) // times * length


def place_pieces(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """All columns of `pieces` plus `sequence_id` and `offset`: where each piece lies.

    Lengths are from 1 to `capacity`. The pieces of a sequence lie next to each other from offset 0 on. Columns that are
    already named `sequence_id` or `offset` are replaced.
    """
    spark, work = pieces.sparkSession, WorkDir(pieces.sparkSession, "packing")
    pieces = pieces.drop("sequence_id", "offset")
    names = [f"c{i}" for i in range(len(pieces.columns))]
    length = names[pieces.columns.index(length_col)]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the pieces of each length within this partition."""
        seen, part = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            sizes = batch[length].to_numpy(zero_copy_only=False).astype(np.int64)
            order = np.argsort(sizes, kind="stable")
            starts = np.searchsorted(sizes[order], sizes[order])
            nth = np.empty(len(sizes), np.int64)
            nth[order] = np.arange(len(sizes)) - starts + seen[sizes[order]]
            seen += np.bincount(sizes, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(sizes), part)), pa.array(nth)],
                                             names=[*batch.schema.names, "part", "nth"])

    inner = pieces.toDF(*names)
    with_longs = lambda *added: T.StructType([*inner.schema, *(T.StructField(name, T.LongType()) for name in added)])
    numbered = work.write(inner.mapInArrow(number, with_longs("part", "nth")), "pieces")
    earlier = Window.partitionBy("of_length").orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = work.write(numbered.groupBy(F.col("part").alias("in_part"), F.col(length).alias("of_length")).agg(
        F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "counts")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("of_length").agg(F.sum("n").alias("n")).collect():  # one row per length
        histogram[row.of_length] = row.n
    places = spark.sparkContext.broadcast(Places(fill_sequences(histogram)) if histogram.any() else None)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sequence, offset = places.value.find(batch[length].to_numpy(zero_copy_only=False).astype(np.int64),
                                                     batch["nth"].to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                                 names=[*names, "sequence_id", "offset"])

    joined = numbered.join(counts, (F.col("part") == F.col("in_part")) & (F.col(length) == F.col("of_length")))
    placed = joined.select(*names, (F.col("before") + F.col("nth")).alias("nth")).mapInArrow(
        place, with_longs("sequence_id", "offset"))
    return placed.toDF(*pieces.columns, "sequence_id", "offset")


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file (a few MB), by default word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class WordEncoder:
    """Ids of texts for a tokenizer that drops white space, so that what lies between spaces can be encoded alone."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {"": b""}
        vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix or "</w>"
        #: Which ids end a word.
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _ids(self, texts: list[str]) -> list[list[int]]:
        """Ids alone, without the offsets that `encode` looks for as well."""
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, chunks: list[str]) -> dict[str, bytes]:
        """Ids of chunks not met before. Plain words are encoded as one text, which is cut where words end."""
        plain = [c for c in chunks if c.isalpha()]
        ids = np.array(self._ids([" ".join(plain)])[0], "<u4")
        ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
        if len(ends) == len(plain):
            packed = ids.tobytes()
            learnt = {chunk: packed[a:b] for chunk, a, b in zip(plain, [0, *ends], ends)}
        else:  # a letter that the tokenizer takes apart ends a word too
            learnt = {}
        others = [c for c in chunks if c not in learnt]
        return learnt | {chunk: np.array(ids, "<u4").tobytes() for chunk, ids in zip(others, self._ids(others))}

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        chunks = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        known = self.known
        new = set(chunks).difference(known)
        if new:
            if len(known) > REMEMBERED:
                known.clear()
                known[""] = b""
                new = set(chunks) - {""}
            # A mark after letters is a token of its own, so the word before it need be encoded only once.
            marked = {c for c in new if c[-1] in ".,;:!?" and c[:-1].isalpha()}
            bare = {c[:-1] for c in marked} | {c[-1] for c in marked}
            learnt = self._learn([c for c in (new - marked) | bare if c not in known])
            known.update((c, ids) for c, ids in learnt.items() if len(c) <= 64)
            part = lambda c: known[c] if c in known else learnt[c]
            learnt.update((c, part(c[:-1]) + part(c[-1])) for c in marked)
            known.update((c, learnt[c]) for c in marked if len(c) <= 64)
            if any(len(c) > 64 for c in new):
                return b"".join([known[c] if c in known else learnt[c] for c in chunks])
        return b"".join(map(known.__getitem__, chunks))


_WORKER: dict[int, WordEncoder] = {}


def worker_encoder(shared: Broadcast) -> WordEncoder:
    """This Python worker's encoder for a broadcast tokenizer file."""
    key = hash(shared.value)
    if key not in _WORKER:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _WORKER.clear()
        _WORKER[key] = WordEncoder(shared.value)
    return _WORKER[key]


def cut_documents(docs: DataFrame, tokenizer: Broadcast, capacity: int = 2048, end_id: int = 0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document, followed by `end_id`, in pieces of at most `capacity`.

    Returns the id, `piece` (from 0), `start` (ids of the document before it), `length` and `ids` (little-endian unsigned
    32-bit). Only documents longer than `capacity` are cut. NULL and empty texts are the end id alone; repeated rows
    are documents of their own. The tokenizer must drop white space. Other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        rows, held = [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            doc, piece, start, ids = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc, id_type), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["id", "piece", "start", "length", "ids"])

        for batch in batches:
            id_type = batch["id"].type
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    rows.append((doc, piece, at // 4, ids[at : at + 4 * capacity]))
                    held += capacity if len(ids) > 4 * capacity else len(ids) // 4
                    if held >= TOKENS_PER_BATCH:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(cut, f"id {dict(narrow.dtypes)['id']}, piece int, start long, length long, ids binary") \
        .withColumnRenamed("id", id_col)
