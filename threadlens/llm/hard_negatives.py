"""Hard negatives for contrastive training: near rows of another label, from a zone-mapped vector table.

A hard negative of an anchor and one of its positives (near rows of the same label) is a row of
another label that scores almost as high as the positive, within a window below its score.

All rows are written along a Hilbert curve through the dimensions that vary most, in Parquet rows of up to
1,024 vectors each: the blocks. Next to each block stand the least and greatest value of every dimension, its zone map.
From these, interval arithmetic bounds the score of every vector in the block with an anchor. A block is read for
an anchor only if its bounds meet one of the anchor's windows. A first look at the part of the curve
where the anchor itself lies raises the lower end of the windows, so that most blocks drop out
where vectors form clusters. Where they don't (isotropic vectors of many dimensions), every block must be read.

Vectors are compared as whole numbers, floor(scale * x), so scores are exact and don't depend on the order of summing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.sources.staging import WorkDir

BLOCK_ROWS = 1024
#: Vectors of one part of the curve; parts are what tasks compare with each other.
PART_ROWS = 50_000
#: Dimensions that the curve runs through, and bits of each.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
#: Rows from which these dimensions and their ranges are chosen.
FIT_SAMPLE = 10_000
#: Anchors scored at once.
ANCHORS_AT_ONCE = 64
BLOCK = "part long, block long, low array<double>, high array<double>, ids array<long>, labels array<long>, asks array<boolean>, vectors binary"
FOUND = "anchor_id long, slot int, vec_id long, score long"


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of cells given by whole coordinates of `bits` bits each (rows are cells)."""
    x = cells.T.astype(np.int64).copy()
    # From the highest bit down, undo the turns and flips that the curve makes in each sub-cube.
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            set_ = (axis >> bit) & 1 == 1
            swap = np.where(set_, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(set_, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    index = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = (index << 1) | ((axis >> bit) & 1)
    return index


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector between `low` and `high` (rows are blocks)."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _whole_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str, anchors: Column, scale: float) -> DataFrame:
    """Rows that take part, with whole components. Of vectors of several lengths, the most frequent take part."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("asks"),
        F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.filter(F.size("vector") == (length["n"] if length else 0))


def write_blocks(rows: DataFrame, work: WorkDir) -> DataFrame:
    """Rows (`vec_id`, `label`, `asks`, `vector`) as blocks with zone maps, in the order of the curve."""
    spark = rows.sparkSession
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_SAMPLE).select("vector").toPandas()["vector"]
    fitted = np.vstack(sample.to_numpy())
    axes = np.argsort(-fitted.var(axis=0), kind="stable")[:CURVE_DIMENSIONS]
    edges = np.quantile(fitted[:, axes], np.linspace(0, 1, (1 << CURVE_BITS) + 1)[1:-1], axis=0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                flat = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                cells = np.stack([np.searchsorted(edges[:, i], flat[:, axis]) for i, axis in enumerate(axes)], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_index(cells, CURVE_BITS))],
                                                 names=[*batch.schema.names, "curve"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, count, held = TaskContext.get().partitionId(), 0, []

        def block(table: pa.Table) -> pa.RecordBatch:
            flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table["vector"].chunks])
            matrix = flat.reshape(table.num_rows, -1)
            values = [part, (part << 32) + count, matrix.min(axis=0), matrix.max(axis=0), table["vec_id"].to_pylist(),
                      table["label"].to_pylist(), table["asks"].to_pylist(), matrix.tobytes()]
            types = [pa.int64(), pa.int64(), *[pa.list_(pa.float64())] * 2, *[pa.list_(pa.int64())] * 2, pa.list_(pa.bool_()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                              names=["part", "block", "low", "high", "ids", "labels", "asks", "vectors"])

        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= BLOCK_ROWS:
                table = pa.Table.from_batches(held)
                yield block(table.slice(0, BLOCK_ROWS))
                count, held = count + 1, table.slice(BLOCK_ROWS).to_batches()
        if sum(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    n = rows.count()
    parts = max(-(-n // PART_ROWS), min(spark.sparkContext.defaultParallelism, -(-n // BLOCK_ROWS)))
    schema = T.StructType([*rows.schema, T.StructField("curve", T.LongType())])
    along = rows.mapInArrow(place, schema).repartitionByRange(parts, "curve", "vec_id")
    return work.write(along.sortWithinPartitions("curve", "vec_id").mapInArrow(cut, BLOCK), "blocks")


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part, ids, labels, asks, vectors in zip(*(batch[c] for c in ("part", "ids", "labels", "asks", "vectors"))):
            at = np.flatnonzero(asks)
            if len(at):
                matrix = np.frombuffer(vectors).reshape(len(ids), -1)
                yield pd.DataFrame({"home": part, "anchor_id": ids[at], "label": labels[at], "vector": list(matrix[at])})


def _choose(asked: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
    """The blocks of one part whose bounds meet a window of any anchor of another part."""
    if not len(asked) or not len(zones):
        return pd.DataFrame({"home": [], "part": [], "block": []}).astype(np.int64)
    least, greatest = score_bounds(*(np.vstack(c.to_numpy()) for c in (asked["vector"], zones["low"], zones["high"])))
    needed = np.zeros(len(zones), bool)
    for i, (low, high) in enumerate(zip(asked["lows"], asked["highs"])):
        for a, b in zip(low, high):
            needed |= (greatest[i] >= a) & (least[i] <= b)
    return pd.DataFrame({"home": asked["home"].iloc[0], "part": zones["part"].iloc[0], "block": zones["block"][needed]})


def _read(k: int, same_label: bool):
    def read(asked: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        """The k best rows in each window of each anchor, in some blocks of one part."""
        found = []
        if len(asked) and len(blocks):
            ids, labels = (np.concatenate(blocks[c].to_numpy()) for c in ("ids", "labels"))
            queries = np.vstack(asked["vector"].to_numpy())
            matrix = np.vstack([np.frombuffer(v).reshape(-1, queries.shape[1]) for v in blocks["vectors"]])
            for start in range(0, len(asked), ANCHORS_AT_ONCE):
                some = asked.iloc[start : start + ANCHORS_AT_ONCE]
                scores = queries[start : start + ANCHORS_AT_ONCE] @ matrix.T
                for score, anchor, label, lows, highs in zip(scores, *(some[c] for c in ("anchor_id", "label", "lows", "highs"))):
                    fits = np.flatnonzero(((labels == label) == same_label) & (ids != anchor) & (score >= lows.min()))
                    of_fits = score[fits]
                    for slot, (low, high) in enumerate(zip(lows, highs)):
                        inside = (of_fits >= low) & (of_fits <= high)
                        at, own = fits[inside], of_fits[inside]
                        if len(at) > k:
                            best = own >= np.partition(own, len(own) - k)[len(own) - k]
                            at, own = at[best], own[best]
                        order = np.lexsort((ids[at], -own))[:k]
                        found.append((np.full(len(order), anchor), np.full(len(order), slot), ids[at][order], own[order]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0)] * 4
        return pd.DataFrame({"anchor_id": columns[0].astype(np.int64), "slot": columns[1].astype(np.int32),
                             "vec_id": columns[2].astype(np.int64), "score": columns[3].astype(np.int64)})

    return read


def search(asked: DataFrame, blocks: DataFrame, k: int, same_label: bool, work: WorkDir, name: str) -> DataFrame:
    """The k highest scores in every window of every anchor: `anchor_id`, `slot` (the window), `rank`, `vec_id`, `score`.

    `asked` has one row per anchor: `home` (its part of the curve), `anchor_id`, `label`, `vector` and its windows, `lows`
    and `highs`. Candidates have the anchor's label, or any other if `same_label` is false; ties go to the smaller id.
    """
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    best = lambda found: found.withColumn("rank", rank).filter(F.col("rank") <= k)
    pair = ("home", "part")
    near = work.write(
        asked.withColumn("part", F.col("home")).groupBy(*pair).cogroup(
            blocks.withColumn("home", F.col("part")).groupBy(*pair)).applyInPandas(_read(k, same_label), FOUND), f"{name}_near")
    # Only rows that score at least as high as the k-th one found so far can still matter.
    floors = near.groupBy("anchor_id", "slot").agg(F.count("*").alias("n"), F.min("score").alias("floor")).filter(F.col("n") == k)
    floors = floors.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "floor"))).alias("floors"))
    raised = work.write(asked.join(floors, "anchor_id", "left").withColumn(
        "lows", F.transform("lows", lambda low, i: F.greatest(low, F.try_element_at("floors", i).cast("double")))).drop("floors"), f"{name}_asked")

    parts = blocks.agg(F.max("part")).first()[0]
    others = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), F.lit(parts)), lambda p: p != F.col("own")))
    homes = raised.select(F.col("home").alias("own")).distinct().select(F.col("own").alias("home"), others.alias("part"))
    zones = blocks.select("part", "block", "low", "high").join(homes, "part")
    chosen = work.write(raised.join(homes, "home").groupBy(*pair).cogroup(zones.groupBy(*pair)).applyInPandas(
        _choose, "home long, part long, block long"), f"{name}_chosen")
    far = raised.join(chosen.select(*pair).distinct(), "home").groupBy(*pair).cogroup(
        blocks.join(chosen.select("home", "block"), "block").groupBy(*pair)).applyInPandas(_read(k, same_label), FOUND)
    return best(near.unionByName(far))


def mine(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
         scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives for every row that `anchors` selects and each of its positives.

    Positives are the `positives` other rows of the anchor's label with the highest scores. For each of them, the
    `negatives` rows of other labels with the highest scores from `least` to `most` percent of the positive's score are
    returned: `anchor_id`, `positive_id`, `rank` (from 1), `negative_id`, `positive_score`, `negative_score`. Ties go to the smaller
    id. Rows with a NULL id or label, and vectors that are NULL or hold NULL or non-finite numbers take no part. An id that
    several rows repeat asks once, with its smallest label and vector, and is found once per row. Scores must stay below 2^53.
    """
    work = WorkDir(rows.sparkSession, "hard-negatives")
    usable = work.write(_whole_vectors(rows, id_col, vector_col, label_col, anchors, scale), "vectors")
    if usable.isEmpty():
        return rows.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    blocks = write_blocks(usable, work)
    asking = work.write(blocks.select("part", "ids", "labels", "asks", "vectors").mapInPandas(
        _anchors, "home long, anchor_id long, label long, vector array<double>")
        .groupBy("anchor_id").agg(F.min(F.struct("label", "vector", "home")).alias("row")).select("anchor_id", "row.*"), "anchors")
    bound = lambda sign: F.array(F.lit(float(f"{sign}inf")))
    near = work.write(search(asking.withColumns({"lows": bound("-"), "highs": bound("+")}), blocks, positives, True, work,
                             "positives"), "positives").select("anchor_id", F.col("rank").alias("turn"), "vec_id", "score")
    # Whole numbers between the two percentages of the positive's score; a negative score leaves none.
    windows = near.filter("score >= 0").groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.expr(f"({least} * score + 99) div 100").cast("double").alias("low"),
        F.expr(f"({most} * score) div 100").cast("double").alias("high")))).alias("windows"))
    asked = asking.join(windows, "anchor_id").withColumns({
        "lows": F.transform("windows", lambda w: w["low"]), "highs": F.transform("windows", lambda w: w["high"])}).drop("windows")
    found = search(asked, blocks, negatives, False, work, "negatives")
    return found.withColumn("turn", F.col("slot") + 1).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(
        near, ["anchor_id", "turn"]).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("rank").cast("int"), "negative_id",
                                            F.col("score").alias("positive_score"), "negative_score")
