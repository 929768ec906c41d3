"""Quality selection by importance resampling over hashed n-grams.

Two generative models say how likely the words and word pairs of a text are: one
counted over texts known to be good, one over all texts. Their ratio is a text's
importance. Adding seeded Gumbel noise to its logarithm and taking the largest sums
draws texts without replacement in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.arrow_text import mix, text_buffers, word_hashes
from threadlens.llm.near_duplicates import text_chunks
from threadlens.sources.staging import WorkDir

#: Buckets that words and word pairs are hashed to.
BUCKETS = 1 << 15
#: n-grams whose evidence counts: texts of any length are weighed as if they had this many.
EVIDENCE = 60
#: Steps per unit in which scores are first counted, to find where the selection ends.
STEPS = 64


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and of every pair of neighbours, and where each row begins (words first, then pairs)."""
    words, bounds = word_hashes(*text_buffers(texts))
    sizes = np.diff(bounds)
    last = np.zeros(len(words), bool)
    last[bounds[1:][sizes > 0] - 1] = True
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[~last[:-1]] if len(words) else words
    row = np.repeat(np.arange(len(sizes)), sizes)
    of_pair = row[:-1][~last[:-1]] if len(words) else row
    order = np.argsort(np.concatenate([row, of_pair]), kind="stable")
    starts = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes + np.maximum(sizes - 1, 0), out=starts[1:])
    return (np.concatenate([words, pairs])[order] % np.uint64(BUCKETS)).astype(np.int64), starts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts of one task: at most one row per bucket."""
    total = np.zeros(BUCKETS, np.int64)
    for whole in batches:
        for batch in text_chunks(whole, "text"):
            total += np.bincount(hashed_ngrams(batch["text"])[0], minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])


def bucket_probabilities(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The generative model of all rows of `docs`: a smoothed probability per bucket (BUCKETS rows reach the driver)."""
    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.ones(BUCKETS)
    counts[rows["bucket"].to_numpy(int)] += rows["n"].to_numpy(float)
    return counts / counts.sum()


def importance(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 11) -> DataFrame:
    """`log_ratio` and `noisy` (with Gumbel noise) of each row's text; NULL and empty texts have ratio 0."""
    ratio = np.log(bucket_probabilities(good, text_col)) - np.log(bucket_probabilities(docs, text_col))
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = shared.value
        for whole in batches:
            for batch in text_chunks(whole, "text"):
                buckets, starts = hashed_ngrams(batch["text"])
                total = np.concatenate([[0.0], np.cumsum(of[buckets])])
                size = np.diff(starts)
                log_ratio = (total[starts[1:]] - total[starts[:-1]]) / np.maximum(size, 1) * EVIDENCE
                chance = (batch["place"].to_numpy().view(np.uint64) >> np.uint64(11)).astype(float) / 2.0**53
                noise = -np.log(-np.log(np.clip(chance, 1e-16, 1 - 1e-16)))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["place"], pa.array(log_ratio), pa.array(log_ratio + noise)],
                    names=["id", "place", "log_ratio", "noisy"])

    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.lit(seed), id_col, text_col).alias("place"),
                        F.col(text_col).alias("text"))
    return keyed.mapInArrow(score, f"id {dict(keyed.dtypes)['id']}, place long, log_ratio double, noisy double")


def resample(docs: DataFrame, good: DataFrame, share: float, id_col: str = "doc_id", text_col: str = "text",
             seed: int = 11) -> DataFrame:
    """Draw `share` of the rows of `docs` by how much their text resembles `good`.

    Returns one row per input row: the id, `log_ratio`, `noisy` and `kept`. Exactly the share (rounded)
    is kept; ties go by a seeded hash. Reruns agree. Other columns are ignored.
    """
    work = WorkDir(docs.sparkSession, "importance")
    scored = work.write(importance(docs, good, id_col, text_col, seed).withColumn(
        "step", F.floor(F.col("noisy") * STEPS)), "scores")
    steps = scored.groupBy("step").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.col("step").desc()).rowsBetween(Window.unboundedPreceding, -1)
    want = F.round(F.sum("n").over(Window.partitionBy()) * share)
    # Steps above the one where the share ends are in as a whole; only that one is ordered.
    last = steps.select("step", "n", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("before"), want.alias("want")).filter(
        (F.col("before") < F.col("want")) & (F.col("want") <= F.col("before") + F.col("n"))).first()
    if last is None:
        return scored.select(F.col("id").alias(id_col), "log_ratio", "noisy", F.lit(False).alias("kept"))
    best = Window.partitionBy("step").orderBy(F.col("noisy").desc(), "place", "id")
    inside = scored.filter(F.col("step") == last["step"]).withColumn("rank", F.row_number().over(best)).select(
        "id", "log_ratio", "noisy", (F.col("rank") <= last["want"] - last["before"]).alias("kept"))
    outside = scored.filter(F.col("step") != last["step"]).select(
        "id", "log_ratio", "noisy", (F.col("step") > last["step"]).alias("kept"))
    return inside.union(outside).withColumnRenamed("id", id_col)
