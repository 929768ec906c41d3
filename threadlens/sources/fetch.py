"""Distributed enrichment of ids with a caller-supplied fetch function.

Where records must come from a service rather than an archive, ids are spread
over tasks and each task calls `fetch` on slices of at most `batch_size` ids,
as a remote API that takes a bounded id list wants. `fetch` receives a list of
ids and returns a pandas DataFrame with the columns of `schema`. Task retries
repeat calls, so `fetch` should be safe to call twice for the same ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fetch_in_batches(ids: DataFrame, column: str, fetch: Callable[[list[str]], pd.DataFrame],
                     schema: T.StructType, batch_size: int = 100,
                     partitions: int | None = None) -> DataFrame:
    """Records for every id of `ids[column]`, fetched `batch_size` ids per call."""
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[str] = []
        for batch in batches:
            pending.extend(batch[column].dropna().astype(str).tolist())
            while len(pending) >= batch_size:
                chunk, pending = pending[:batch_size], pending[batch_size:]
                yield fetch(chunk)[names]
        if pending:
            yield fetch(pending)[names]

    source = ids.select(column).distinct()
    if partitions:
        source = source.repartition(partitions)
    return source.mapInPandas(run, schema)


def number_requests(names: DataFrame, column: str, size: int = 100) -> DataFrame:
    """The distinct names and the `request` that asks for each; no request has more than `size` names.

    Every partition fills requests of its own, so names are never counted through in one place. Write the
    result before using it: numbers can change when it is computed again.
    """
    row = F.col("_row")
    in_partition = row.bitwiseAND((1 << 33) - 1)
    return (
        names.where(F.col(column).isNotNull()).select(column).distinct().withColumn("_row", F.monotonically_increasing_id())
        .select(column, F.concat_ws("-", F.shiftright(row, 33), F.floor(in_partition / size)).alias("request"))
    )
