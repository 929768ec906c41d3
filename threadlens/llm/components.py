"""Connected components of a link table, without collecting it anywhere.

Each task first runs union-find over its own links and passes on one link per
joined node. What is left is brought to stars, every node linked to the smallest
of its component, by alternating two steps: link a node's larger neighbours to
its smallest one, then its smaller neighbours. Both use a
partial aggregation and a join, so a node with very many links is no hot spot.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.sources.staging import WorkDir


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of one task reduced to (node, smallest node joined with it)."""
    parent: dict = {}

    def root(x):
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    schema = None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    if nodes:
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, schema.field(0).type), pa.array([root(x) for x in nodes], schema.field(1).type)],
            schema=schema)


def connected_components(links: DataFrame, work: WorkDir, label: str) -> DataFrame:
    """(node, root) for every node of `links` (two columns) that is not the smallest of its component."""
    kind = links.dtypes[0][1]
    links = links.toDF("node", "root").filter("node <> root")
    stars = work.write(links.mapInArrow(_union_find, f"node {kind}, root {kind}"), f"{label}-0")
    before, turn = None, 0
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % 1_000_003)).first()
        if now == before or not now[0]:
            return stars
        before, turn = now, turn + 1
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = both.join(least, "node").filter("root > node").select(
            F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct()
        low = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(low, "node")
        stars = work.write(
            small.select("node", F.col("least").alias("root"))
            .union(small.filter("root <> least").select("root", "least")).distinct(), f"{label}-{turn}")
