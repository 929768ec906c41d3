"""A Merkle manifest of a dataset, with a proof for every row.

Every row is a leaf: the hash of its columns. The leaves of a group (such as a source) form a
tree in the order of their ids, in which up to 16 neighbours hash to one parent; the groups'
roots form another tree of the same kind, whose root stands for the whole dataset. A proof
lists what to put before and after a hash, level by level, to arrive at that root.

Rows are range-partitioned in tree order, so each partition holds an unbroken run of leaves. It
proves them together, as an octopus multiproof: from the ends of its run follows which nodes it
can't derive itself (at most 15 to either side on a level). Those few are looked up once for the
partition, all nodes between them are computed from its own leaves, and the single proofs are
written out from there. Texts are hashed where they are read and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.sources.staging import WorkDir

#: Neighbours that hash to one parent, as a power of two.
FANOUT_BITS = 4
FANOUT = 1 << FANOUT_BITS
#: Leaves that one partition proves together, about 300 bytes each.
LEAVES_PER_PART = 100_000
#: Proofs handed on at once.
PROOFS_PER_BATCH = 2_000
#: The tree above the groups' own trees, which are numbered from 0.
TOP = -1
PATH = "array<struct<before: string, after: string>>"


def row_hash(columns: Sequence[str | Column]) -> Column:
    """Hash of a row: each value as its UTF-8 byte count, a colon and the value, or `-` if NULL."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def fold(start: Column, path: Column) -> Column:
    """The root that a hash and its path lead to."""
    return F.aggregate(path, start, lambda h, step: F.sha2(F.concat(step["before"], h, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All hashes of a path in order, as one string."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _levels(nodes: DataFrame, most: int, work: WorkDir, name: str) -> list[DataFrame]:
    """All levels of trees, given their leaves (`tree`, `at`, `size`, `hash`), of which none has more than `most`."""
    levels = [nodes]
    while most > 1:
        run = F.transform(F.array_sort(F.collect_list(F.struct("at", "hash"))), lambda node: node["hash"])
        above = levels[-1].filter("size > 1").groupBy(
            "tree", F.shiftright("at", FANOUT_BITS).alias("at"), F.ceil(F.col("size") / FANOUT).alias("size")
        ).agg(F.sha2(F.array_join(run, ""), 256).alias("hash"))
        levels.append(work.write(above, f"{name}_{len(levels)}"))
        most = -(-most // FANOUT)
    return levels


def _in_tree_order(leaves: DataFrame, work: WorkDir) -> DataFrame:
    """Leaves with the partition that holds them (`part`), their tree (`tree`), its `size` and their place in it (`at`).

    Places come from the counts per partition, so no tree is ever sorted in one task.
    """
    rows = leaves.count()
    spread = min(leaves.sparkSession.sparkContext.defaultParallelism, -(-rows // 1000))
    order = [F.col("owner").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("leaf")]
    ordered = work.write(
        leaves.repartitionByRange(max(1, spread, -(-rows // LEAVES_PER_PART)), *order).sortWithinPartitions(*order)
        .withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)), "ordered")
    of_owner = Window.partitionBy("owner")
    earlier = of_owner.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = work.write(
        ordered.groupBy("part", "owner").agg(F.count("*").alias("n"), F.min("row").alias("first_row"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("size", F.sum("n").over(of_owner)), "spans")
    # Trees are numbered in order: those that earlier partitions began, then those begun in this one so far.
    begun = spans.groupBy("part").agg(F.sum((F.col("before") == 0).cast("long")).alias("begun")).withColumn(
        "begun", F.coalesce(F.sum("begun").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    so_far = Window.partitionBy("part").orderBy(F.col("owner").asc_nulls_first())
    numbered = spans.join(begun, "part").withColumn(
        "tree", F.col("begun") + F.sum((F.col("before") == 0).cast("long")).over(so_far) - 1
    ).withColumnsRenamed({"part": "in_part", "owner": "in_owner"})
    return ordered.join(
        numbered, (F.col("part") == F.col("in_part")) & F.col("owner").eqNullSafe(F.col("in_owner"))
    ).select("part", "tree", (F.col("row") - F.col("first_row") + F.col("before")).alias("at"), "size", "id", "leaf", "claimed")


def _missing(runs: DataFrame, levels: int) -> DataFrame:
    """Nodes that a partition can't derive (`part`, `tree`, `level`, `at`) from its runs of leaves `first` to `last`."""
    every = runs.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(max(levels - 1, 0)))))
    at = lambda c: F.expr(f"shiftright({c}, {FANOUT_BITS} * level)")
    ends = every.select("part", "tree", "level", at("first").alias("a"), at("last").alias("b"), at("size - 1").alias("end"))
    left = F.when(F.col("a") % FANOUT > 0, F.sequence(F.col("a") - F.col("a") % FANOUT, F.col("a") - 1))
    stop = F.least(F.col("b") - F.col("b") % FANOUT + FANOUT - 1, "end")
    right = F.when(F.col("b") < stop, F.sequence(F.col("b") + 1, stop))
    none = F.array().cast("array<long>")
    return ends.select("part", "tree", "level", F.explode(F.concat(F.coalesce(left, none), F.coalesce(right, none))).alias("at"))


def _parents(known: dict[int, str], first: int, last: int, size: int) -> tuple[dict[int, str], dict[int, str]]:
    """Runs that hold the nodes `first` to `last` of a level, as joined hashes, and the hashes of these."""
    runs = {at: "".join(known[i] for i in range(at * FANOUT, min(at * FANOUT + FANOUT, size)))
            for at in range(first // FANOUT, last // FANOUT + 1)}
    return runs, {at: sha256(run.encode()).hexdigest() for at, run in runs.items()}


class _Tree:
    """The part of one tree above a run of its leaves, derived from them and the nodes looked up."""

    def __init__(self, leaves: dict[int, str], size: int, looked_up: dict[int, dict[int, str]]):
        first, last, level, hashes, self.runs = min(leaves), max(leaves), 0, leaves, []
        while size > 1:
            runs, above = _parents(hashes | looked_up.get(level, {}), first, last, size)
            self.runs.append(runs)
            first, last, size, level, hashes = first // FANOUT, last // FANOUT, -(-size // FANOUT), level + 1, above
        self.root = hashes[0]
        self.known: dict[tuple[int, int], tuple] = {}

    def path(self, at: int, level: int = 0) -> tuple:
        """What stands before and after a node and the nodes above it."""
        if level == len(self.runs):
            return ()
        run, i = self.runs[level][at // FANOUT], at % FANOUT
        above = self.known.get((level, at // FANOUT))
        if above is None:
            above = self.known[level, at // FANOUT] = self.path(at // FANOUT, level + 1)
        return ((run[: 64 * i], run[64 * i + 64 :]), *above)


def _expand(rows: dict[str, list], groups: int) -> Iterator[pa.RecordBatch]:
    """Single proofs of one partition's leaves; rows without an id column of their own (`level` set) are nodes looked up."""
    looked_up: dict[int, dict[int, dict[int, str]]] = {}
    trees: dict[int, tuple[dict[int, str], int]] = {}
    own = []
    for i, (tree, level, at, size, leaf) in enumerate(zip(*(rows[c] for c in ("tree", "level", "at", "size", "leaf")))):
        if level is None:
            trees.setdefault(tree, ({}, size))[0][at] = leaf
            own.append(i)
        else:
            looked_up.setdefault(tree, {}).setdefault(level, {})[at] = leaf
    if not own:
        return
    built = {tree: _Tree(leaves, size, looked_up.get(tree, {})) for tree, (leaves, size) in trees.items()}
    top = _Tree({tree: t.root for tree, t in built.items()}, groups, looked_up.get(TOP, {}))
    for start in range(0, len(own), PROOFS_PER_BATCH):
        some = own[start : start + PROOFS_PER_BATCH]
        paths = [built[rows["tree"][i]].path(rows["at"][i]) + top.path(rows["tree"][i]) for i in some]
        ends = [0]
        for path in paths:
            ends.append(ends[-1] + len(path))
        steps = pa.StructArray.from_arrays(
            [pa.array([step[side] for path in paths for step in path], pa.string()) for side in (0, 1)], ["before", "after"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([rows["row"][i] for i in some], pa.int64()), pa.array([built[rows["tree"][i]].root for i in some]),
             pa.array([top.root] * len(some)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps),
             pa.array([rows["leaf"][i] for i in some]), pa.array([rows["claimed"][i] for i in some], pa.string())],
            names=["id", "subroot", "root", "path", "leaf", "claimed"])


def prove(rows: DataFrame, id_col: str = "doc_id", group_col: str = "source",
          columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
          claimed: Column | None = None) -> DataFrame:
    """The manifest's root, and a proof for every row.

    Returns the id (a whole number), `leaf` (the row's hash), `subroot` (its group's root), `root`, `path` (what to
    hash before and after, level by level), `claimed`, `folded_root` (where `claimed` and the path lead) and `verified`
    (whether that is the root). `claimed` is a hash to check in place of the row's own, such as that of a copy
    elsewhere. Groups are ordered by their bytes, NULL first, rows by id. Rows that repeat an id are ordered by
    their hash and have a leaf each. Other columns are ignored; an empty table has no rows and no root.
    """
    work = WorkDir(rows.sparkSession, "manifest")
    leaf = row_hash(columns)
    leaves = rows.select(F.col(group_col).cast("string").alias("owner"), F.col(id_col).cast("long").alias("id"),
                         leaf.alias("leaf"), (leaf if claimed is None else claimed).alias("claimed"))
    placed = work.write(_in_tree_order(leaves, work), "leaves")
    runs = work.write(placed.groupBy("part", "tree", "size").agg(F.min("at").alias("first"), F.max("at").alias("last")), "runs")
    largest, groups = runs.agg(F.coalesce(F.max("size"), F.lit(0)), F.coalesce(F.max("tree") + 1, F.lit(0))).first()

    levels = _levels(placed.select("tree", "at", "size", F.col("leaf").alias("hash")), largest, work, "level")
    subroots = reduce(DataFrame.unionByName, (level.filter("size = 1") for level in levels)).select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(groups).cast("long").alias("size"), "hash")
    top = _levels(work.write(subroots, "subroots"), groups, work, "top")
    nodes = reduce(DataFrame.unionByName, (
        level.select("tree", F.lit(i).alias("level"), "at", "hash") for some in (levels, top) for i, level in enumerate(some)))

    of_groups = runs.groupBy("part").agg(F.min("tree").alias("first"), F.max("tree").alias("last")).select(
        "part", F.lit(TOP).cast("long").alias("tree"), F.lit(groups).cast("long").alias("size"), "first", "last")
    missing = _missing(runs.unionByName(of_groups), max(len(levels), len(top)))
    looked_up = missing.join(nodes, ["tree", "level", "at"])
    together = placed.select(
        "part", "tree", F.lit(None).cast("int").alias("level"), "at", "size", F.col("id").alias("row"), "leaf", "claimed"
    ).unionByName(looked_up.select("part", "tree", "level", "at", F.col("hash").alias("leaf")), allowMissingColumns=True)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by partition; each partition's are held until the next begins."""
        part, held = None, {}
        for batch in batches:
            columns = batch.to_pydict()
            numbers, at = columns["part"], 0
            while at < len(numbers):
                if numbers[at] != part:
                    if held:
                        yield from _expand(held, groups)
                    part, held = numbers[at], {name: [] for name in columns}
                end = at + 1
                while end < len(numbers) and numbers[end] == part:
                    end += 1
                for name, values in columns.items():
                    held[name].extend(values[at:end])
                at = end
        if held:
            yield from _expand(held, groups)

    proofs = together.repartition("part").sortWithinPartitions("part").mapInArrow(
        expand, f"id long, subroot string, root string, path {PATH}, leaf string, claimed string")
    return proofs.select(F.col("id").alias(id_col), "leaf", "subroot", "root", "path", "claimed",
                         fold(F.col("claimed"), F.col("path")).alias("folded_root")
                         ).withColumn("verified", F.col("folded_root") == F.col("root"))
