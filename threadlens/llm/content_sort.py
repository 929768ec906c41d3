"""Exact duplicates by sorting documents by content.

Texts are equal when they are identical without white space (space and the
controls tab to carriage return). Rows are range-partitioned on sampled splitters
of the normalised text, then sorted within each partition (an external sort that
spills to disk), so equal texts lie next to each other, best row first: most
characters in the original text, then smallest id. One pass over each sorted
partition compares neighbours in full.

The sort key ends with the id, so splitters also cut through a text that a large
share of all rows repeats: its copies fill several partitions instead of one. At
most one text per partition boundary is cut this way; those few are put
together again from a table of at most one row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.sources.staging import WorkDir

SPACE = b" \t\n\x0b\x0c\r"
#: Characters of the normalised text that come first in the sort key.
HEAD_CHARS = 32
_HEAD, _SHA, _SIZE, _TEXT, _PART, _CUT = (
    "__head", "text_sha256", "__size", "__text", "__partition", "__cut")


def _in_content_order(docs: DataFrame, id_col: str, text_col: str, others: list[str]) -> DataFrame:
    """Rows in partitions sorted by content, best row of equal texts first."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.regexp_replace(text, "[ \\t-\\r]+", "")
    keyed = docs.select(
        *others, F.col(id_col).alias("__id"), text.alias(_TEXT), F.char_length(text).cast("long").alias(_SIZE),
        F.substring(bare, 1, HEAD_CHARS).alias(_HEAD), F.sha2(bare, 256).alias(_SHA),
    )
    order = [F.col(_HEAD), F.col(_SHA), F.col(_SIZE).desc(), F.col("__id").asc_nulls_last()]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order)


def _new_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with a flag per row: does it differ from the row before it?"""
    last = (None, None)
    for batch in batches:
        keys, texts = batch[_SHA].to_pylist(), batch[_TEXT]
        new = np.ones(len(keys), bool)
        for i, key in enumerate(keys):
            if key == last[0]:
                bare = texts[i].as_py().encode().translate(None, SPACE)
                new[i] = bare != last[1].encode().translate(None, SPACE)
                if not new[i]:
                    continue
            last = (key, texts[i].as_py())
        yield batch, new


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row: id, hash, size of its run of equal texts and the run's first row. Texts are not held."""
    ids, keys, sizes, flags, kind = [], [], [], [], None
    for batch, new in _new_texts(batches):
        kind = batch["__id"].type
        ids.append(batch["__id"])
        keys.append(batch[_SHA])
        sizes.append(batch[_SIZE])
        flags.append(new)
    if not flags or not sum(map(len, flags)):
        return
    new = np.concatenate(flags)
    id_all, key_all, size_all = (pa.chunked_array(x).combine_chunks() for x in (ids, keys, sizes))
    first = np.flatnonzero(new)
    run = np.cumsum(new) - 1
    counts = np.bincount(run).astype(np.int64)
    head = pa.array(first[run])
    yield pa.RecordBatch.from_arrays(
        [id_all, key_all, id_all.take(head).cast(kind), size_all.take(head), pa.array(counts[run]), pa.array(new),
         pa.array(np.full(len(new), TaskContext.get().partitionId(), np.int32)), pa.array(run == 0)],
        names=["__id", _SHA, "keep_id", _SIZE, "group_size", "kept", _PART, _CUT],
    )


def equal_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of equal texts of every row.

    Returns one row per input row: the id, `keep_id` (id of the row that stays),
    `group_size`, `kept` and `text_sha256` of the normalised text. NULL texts
    count as empty and equal each other; NULL ids lose to any id; of rows repeated with
    the same id exactly one is kept. Other columns of `docs` are ignored.
    """
    kind = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("__id", kind), T.StructField(_SHA, T.StringType()), T.StructField("keep_id", kind),
        T.StructField(_SIZE, T.LongType()), T.StructField("group_size", T.LongType()),
        T.StructField("kept", T.BooleanType()), T.StructField(_PART, T.IntegerType()),
        T.StructField(_CUT, T.BooleanType()),
    ])
    work = WorkDir(docs.sparkSession, "content-sort")
    rows = work.write(_in_content_order(docs, id_col, text_col, []).mapInArrow(_runs, schema), "runs")
    heads = _heads_of_cut_texts(rows)
    whole = heads.groupBy(_SHA).agg(
        F.sum("group_size").alias("__all"),
        F.min_by(F.struct("keep_id", _PART), F.col("__rank")).alias("__best"),
    )
    joined = rows.join(F.broadcast(whole), _SHA, "left")
    in_best = F.coalesce(F.col(_PART) == F.col("__best")[_PART], F.lit(True))
    return joined.select(
        F.col("__id").alias(id_col),
        F.when(F.col("__all").isNull(), F.col("keep_id")).otherwise(F.col("__best")["keep_id"]).alias("keep_id"),
        F.coalesce("__all", "group_size").alias("group_size"),
        (F.col("kept") & in_best).alias("kept"),
        _SHA,
    )


def _heads_of_cut_texts(rows: DataFrame) -> DataFrame:
    """First rows of the runs whose text may go on in another partition, ranked per text.

    A text is cut only where it opens a partition, so this holds at most one text per partition.
    """
    heads = rows.filter("kept")
    cut = heads.filter(_CUT).select(_SHA).distinct()
    id_col = "keep_id" if "keep_id" in rows.columns else "__id"
    best_first = Window.partitionBy(_SHA).orderBy(F.col(_SIZE).desc(), F.col(id_col).asc_nulls_last(), _PART)
    return heads.join(F.broadcast(cut), _SHA, "left_semi").withColumn("__rank", F.row_number().over(best_first))


def _first_rows(columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening = True
        for batch, new in _new_texts(batches):
            if not len(new):
                continue
            rows = batch.filter(pa.array(new))
            cut = np.zeros(rows.num_rows, bool)
            if opening:
                cut[0], opening = True, False
            part = np.full(rows.num_rows, TaskContext.get().partitionId(), np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(rows[c] for c in columns), pa.array(np.ones(rows.num_rows, bool)), pa.array(part), pa.array(cut)],
                names=[*columns, "kept", _PART, _CUT],
            )

    return run


def drop_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that stay, with all their columns as they were.

    The same rule as `equal_text_groups`; rows travel through one shuffle together with their text.
    """
    names = [f"__c{i}" for i in range(len(docs.columns))]
    inner = docs.toDF(*names)
    id_name, text_name = (names[docs.columns.index(c)] for c in (id_col, text_col))
    carried = [c for c in names if c != text_name]
    ordered = _in_content_order(inner, id_name, text_name, carried + [F.col(text_name).isNull().alias("__null")])
    columns = [*carried, "__null", "__id", _TEXT, _SIZE, _SHA]
    fields = [ordered.schema[c] for c in columns]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in fields] + [
        T.StructField("kept", T.BooleanType()), T.StructField(_PART, T.IntegerType()),
        T.StructField(_CUT, T.BooleanType())])
    work = WorkDir(docs.sparkSession, "content-sort")
    rows = work.write(ordered.mapInArrow(_first_rows(columns), schema), "first")
    repeated = _heads_of_cut_texts(rows).filter("__rank > 1").select(_SHA, _PART)
    text = F.when(~F.col("__null"), F.col(_TEXT))
    return rows.join(F.broadcast(repeated), [_SHA, _PART], "left_anti").select(
        *((text if c == text_name else F.col(c)).alias(name) for c, name in zip(names, docs.columns)))
