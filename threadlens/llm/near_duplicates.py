"""Near duplicates by SuperMinHash: signatures, banding, full verification and union-find groups.

Documents with the same shingle set are collapsed first, so copies of one text
cost one signature. Sets that share a band key are candidates. A band bucket may
hold very many sets, and comparing all its pairs would grow with the square of its
size. So each set is compared with one member of its bucket only, its centre: the one that
meets most other sets. That groups a family of copies in linear time and tells what each
set holds beyond its centre. Two sets of a bucket that are still in different groups can
be similar in two ways: they share something that the centre lacks, and meet in a join on
that, or what each shares with the centre is enough, which sizes alone mostly rule out.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.llm.arrow_text import text_buffers, word_hashes
from threadlens.llm.components import connected_components
from threadlens.llm.superminhash import band_keys, shingles, signatures
from threadlens.sources.staging import WorkDir

SHINGLE_WORDS = 5
#: Signature values per band. 25 bands of 5 miss one pair in two million at a similarity of 0.85, one in 20,000 at 0.8.
BAND_ROWS = 5
#: Rows hashed at once; with long texts fewer.
CHUNK_ROWS, CHUNK_CHARS = 1000, 500_000


def text_chunks(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with a bounded number of characters, at least one row each."""
    sizes = pc.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(sizes)])
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(total, total[at] + CHUNK_CHARS, side="right")) - 1
        end = min(max(end, at + 1), at + CHUNK_ROWS, batch.num_rows)
        yield batch.slice(at, end - at)
        at = end


def _distinct(elements: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct elements of each row."""
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = np.sort(elements[a:b])
        yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) > 1 else own


def _lists(rows: list[np.ndarray]) -> pa.Array:
    """Arrays of 64-bit numbers as a list column."""
    bounds = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=bounds[1:])
    flat = np.concatenate(rows) if rows else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat.view(np.int64)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """id, row_key, text -> id, row_key, n_shingles, key of the set, band keys."""
    for whole in batches:
        for batch in text_chunks(whole, "text"):
            elements, bounds = shingles(*word_hashes(*text_buffers(batch["text"])), SHINGLE_WORDS)
            sizes, keys = [], []
            for own in _distinct(elements, bounds):
                sizes.append(len(own))
                keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
            bands = band_keys(signatures(elements, bounds), BAND_ROWS).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["row_key"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), _lists(list(bands))],
                names=["id", "row_key", "n_shingles", "node", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """text -> key of the set and its elements, sorted."""
    for whole in batches:
        for batch in text_chunks(whole, "text"):
            elements, bounds = shingles(*word_hashes(*text_buffers(batch["text"])), SHINGLE_WORDS)
            distinct = list(_distinct(elements, bounds))
            keys = [hashlib.blake2b(own.tobytes(), digest_size=16).digest() for own in distinct]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), _lists(distinct)], names=["node", "elements"])


@F.arrow_udf(T.LongType())
def shared_elements(a: pa.Array, b: pa.Array) -> pa.Array:
    """Size of the intersection of two sets."""
    out = []
    for x, y in zip(a, b):
        both = np.concatenate([x.values.to_numpy(), y.values.to_numpy()])
        both.sort()
        out.append(int(np.count_nonzero(both[1:] == both[:-1])))
    return pa.array(out, pa.int64())


@F.arrow_udf(T.ArrayType(T.LongType()))
def elements_beyond(a: pa.Array, b: pa.Array) -> pa.Array:
    """The elements of a set that another one lacks."""
    return _lists([np.setdiff1d(x.values.to_numpy(), y.values.to_numpy(), assume_unique=True) for x, y in zip(a, b)])


def could_link(n_a: Column, common_a: Column, n_b: Column, common_b: Column, percent: int) -> Column:
    """Can two sets of these sizes be similar enough, sharing at most what each has in common with any other set?"""
    most = F.least(common_a, common_b)
    return most * 100 >= (n_a + n_b - most) * percent


def _with_sets(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """`pairs` (a, b) with the full set of each side."""
    side = lambda name: full.select(F.col("node").alias(name), F.col("elements").alias(f"set_{name}"))
    return pairs.distinct().join(side("a"), "a").join(side("b"), "b")


def _linked(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with 100 * intersection >= percent * union, by their full sets."""
    shared = _with_sets(pairs, full).select(
        "a", "b", (F.size("set_a") + F.size("set_b")).alias("both"), shared_elements("set_a", "set_b").alias("shared"))
    return shared.filter(F.col("shared") * 100 >= (F.col("both") - F.col("shared")) * percent).select("a", "b")


def _across_families(placed: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Pairs of nodes that agree in `keys`, are of different families and could be linked.

    `placed` has node, size, family and `most`, the most elements a node can share with another one here.
    The largest family of a key is compared only with the others, and keys with one family with nothing.
    """
    counts = placed.groupBy(*keys, "family").agg(F.count("*").alias("n"))
    mixed = counts.groupBy(*keys).agg(
        F.max_by("family", F.struct("n", "family")).alias("largest"), F.count("*").alias("families")).filter("families > 1")
    one = placed.join(mixed, keys).select(*keys, "node", "size", "most", "family", "largest")
    others = one.filter("family <> largest").select(*keys, *(F.col(c).alias(f"x_{c}") for c in ("node", "size", "most", "family")))
    same = [one[k] == others[k] for k in keys]
    across = one.join(others, reduce(and_, same) & (F.col("family") != F.col("x_family"))
                      & ((F.col("family") == F.col("largest")) | (F.col("node") < F.col("x_node")))
                      & could_link(*map(F.col, ("size", "most", "x_size", "x_most")), percent))
    return across.select(F.least("node", "x_node").alias("a"), F.greatest("node", "x_node").alias("b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85,
                          with_row_key: bool = False) -> DataFrame:
    """The group of similar texts of every row.

    A text's set holds its runs of five words (A-Z as a-z); a shorter text is one
    element. Sets with at least `percent` hundredths in common are linked. Returns
    one row per input row: the id, `n_shingles`, `component_id` (smallest id that
    links reach, its own included) and `kept` (whether that is its own id). NULL and
    empty texts have no element and no link; NULL ids count as larger than any id.
    Rows repeated in full get the same result. Other columns of `docs` are ignored.
    `with_row_key` adds `row_key`, a hash of id and text, and `group`, the group's key.
    """
    work = WorkDir(docs.sparkSession, "near-duplicates")
    keyed = docs.select(F.col(id_col).alias("id"), row_key(F.col(id_col), F.col(text_col)).alias("row_key"),
                        F.col(text_col).alias("text"))
    kind = dict(keyed.dtypes)["id"]
    described = work.write(keyed.mapInArrow(
        _describe, f"id {kind}, row_key long, n_shingles long, node binary, bands array<long>"), "documents")
    sets = work.write(
        described.filter("node is not null").groupBy("node").agg(
            F.min("id").alias("least_id"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands")), "sets")

    members = sets.select("node", F.explode("bands").alias("band"))
    several = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = work.write(members.join(several, "band"), "members")
    wanted = members.select("node").distinct().join(sets, "node").select("row_key")
    full = work.write(
        keyed.join(wanted, "row_key", "left_semi").select("text")
        .mapInArrow(_full_sets, "node binary, elements array<long>").dropDuplicates(["node"]), "full")
    # Elements that no other of these sets has can't be shared, which rules out most pairs without comparing them.
    alone = full.select("node", F.explode("elements").alias("element")).groupBy("element").agg(
        F.count("*").alias("n"), F.min("node").alias("node")).filter("n = 1").groupBy("node").agg(F.count("*").alias("alone"))
    # A family's original meets more copies than they meet each other, so it is the best one to compare them with.
    meets = members.groupBy("node").agg(F.sum("n").alias("meets"))
    sizes = work.write(
        full.select("node", F.size("elements").cast("long").alias("size")).join(alone, "node", "left").join(meets, "node")
        .select("node", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("common"), "meets")
        .filter(F.col("common") * 100 >= F.col("size") * percent), "sizes")
    members = work.write(members.select("band", "node").join(sizes, "node"), "open-members")
    centres = members.groupBy("band").agg(F.max(F.struct("meets", "node")).alias("centre"))
    around = members.join(centres, "band").select(F.col("node").alias("a"), F.col("centre.node").alias("b"))
    compared = work.write(
        _with_sets(around.filter("a <> b"), full)
        .select(F.col("a").alias("node"), F.col("b").alias("centre"), F.size("set_a").cast("long").alias("size"),
                F.size("set_b").cast("long").alias("centre_size"), elements_beyond("set_a", "set_b").alias("beyond"))
        .withColumn("within", F.col("size") - F.size("beyond")), "compared")
    near_centre = compared.filter(
        could_link(*map(F.col, ("size", "within", "centre_size", "within")), percent)).select("node", "centre")
    families = connected_components(near_centre, work, "families")

    # The centre has changes of its own: what most of the others hold instead counts as part of the centre too.
    around = compared.groupBy("centre").agg(F.count("*").alias("others"))
    usual = compared.select("centre", F.explode("beyond").alias("element")).groupBy("centre", "element").agg(
        F.count("*").alias("n")).filter("n > 1").join(around, "centre").filter("n * 2 > others and others > 2").groupBy("centre").agg(
        F.collect_list("element").alias("usual"))
    rest = F.when(F.col("usual").isNull(), F.col("beyond")).otherwise(F.array_except("beyond", "usual"))
    placed = work.write(
        compared.join(usual, "centre", "left").join(families.toDF("node", "root"), "node", "left")
        .select("centre", "node", "size", F.coalesce("root", "node").alias("family"), rest.alias("beyond"))
        .withColumn("within", F.col("size") - F.size("beyond")), "placed")
    beyond = placed.select("centre", "node", "family", "size", F.explode("beyond").alias("element")).join(
        sizes.select("node", F.col("common").alias("most")), "node")
    # Without a common element beyond the centre, two sets share at most what each has within it.
    smallest = placed.groupBy("centre").agg(F.min("size").alias("smallest"))
    within = placed.join(smallest, "centre").withColumn("most", F.col("within")).filter(
        could_link(*map(F.col, ("size", "most", "smallest", "most")), percent))
    candidates = _across_families(beyond, ["centre", "element"], percent).union(
        _across_families(within, ["centre"], percent))
    between = _linked(work.write(candidates.distinct(), "candidates"), full, percent)
    groups = connected_components(families.union(between), work, "groups")

    of_set = sets.join(groups, "node", "left").select("node", "least_id", F.coalesce("root", "node").alias("root"))
    least = of_set.groupBy("root").agg(F.min("least_id").alias("component_id"))
    component = of_set.join(least, "root").select("node", "component_id", "root")
    return described.join(component, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(F.col("node").isNull(), True).otherwise(F.col("id").eqNullSafe(F.col("component_id"))).alias("kept"),
        *(["row_key", F.col("root").alias("group")] if with_row_key else []),
    )


def row_key(id_col, text):
    """A key for a row's id and text together."""
    return F.xxhash64(id_col, text)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """The rows of `docs` that stay, one per group of similar texts, with all their columns as they were."""
    kept = near_duplicate_groups(docs, id_col, text_col, percent, with_row_key=True).filter("kept")
    # Where ids repeat, several rows of a group may carry its smallest id: one of them stays.
    stays = kept.filter("group is not null").groupBy("group").agg(F.min("row_key").alias("row_key")).select("row_key")
    stays = stays.union(kept.filter("group is null").select("row_key")).distinct()
    names = [f"__c{i}" for i in range(len(docs.columns))]
    of = dict(zip(docs.columns, names))
    inner = docs.toDF(*names)
    keyed = inner.withColumn("row_key", row_key(F.col(of[id_col]), F.col(of[text_col])))
    rows = keyed.join(stays, "row_key", "left_semi").dropDuplicates(["row_key", of[id_col]])
    return rows.select(*(F.col(n).alias(c) for c, n in of.items()))
