"""Keyed stores: fold fetch histories into one current row per id, upsert
batches, enforce key and NOT NULL constraints, and publish named tables.

A store is a folder of parts that are written once, plus an append-only commit log.
Writing never touches what is being read, and a reader always sees the last
committed state whole.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens import schemas as S
from threadlens.sources import fs


def all_present(required: Sequence[str]) -> Column:
    cond = None
    for c in required:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return cond


def accepted(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows whose required columns are all present."""
    return df.where(all_present(required))


def quarantine(df: DataFrame, required: Sequence[str], table_name: str,
               key: str = "id", order: str | None = "retrieved_on") -> DataFrame:
    """One row per rejected input row and NULL required column, with a reason."""
    reasons = F.array(*[
        F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in required
    ])
    order_col = F.col(order) if order else F.lit(None).cast("long")
    return (
        df.where(~all_present(required))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).alias("id"),
            order_col.alias("retrieved_on"),
            F.explode(F.array_compact(reasons)).alias("reason"),
        )
    )


def latest_per_key(df: DataFrame, key: str | list[str] = "id", order: str = "retrieved_on") -> DataFrame:
    """Per key, the row with the greatest `order` value.

    Rows equal in key and order are copies, so the pick among them is free.
    Written as a rank filter: Spark limits each key to one row per map task
    before the shuffle (a group limit, like a partial aggregation), and
    columns no caller uses are pruned down to the scan.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_posts(history: DataFrame) -> DataFrame:
    """The post store: accepted fetches (id and name present), latest per id."""
    return latest_per_key(accepted(history, S.REQUIRED_POST))


def current_comments(history: DataFrame) -> DataFrame:
    """The comment store: accepted fetches (id, name, link_id, parent_id
    present), latest per id."""
    return latest_per_key(accepted(history, S.REQUIRED_COMMENT))


def upsert(store: DataFrame, batch: DataFrame, key: str | list[str] = "id") -> DataFrame:
    """Replace stored rows by key with batch rows, whole; add new keys; delete nothing.

    NULLs in a batch row overwrite stored values. The batch must hold one row
    per key; `latest_per_key` makes it so.
    """
    keys = [key] if isinstance(key, str) else key
    kept = store.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*store.columns))


def key_conflicts(df: DataFrame, table_name: str, key: str = "id",
                  order: str = "retrieved_on") -> DataFrame:
    """Rows sharing key and order value that differ in some column."""
    distinct_rows = df.where(F.col(key).isNotNull()).distinct()
    clashing = (
        distinct_rows.groupBy(key, order).count().where(F.col("count") > 1).drop("count")
    )
    return clashing.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).alias("id"),
        F.col(order).alias("retrieved_on"),
        F.lit("key_conflict").alias("reason"),
    )


def violations(df: DataFrame, required: Sequence[str], table_name: str) -> DataFrame:
    """Every constraint violation of a fetch table: NULL key or reference, or a
    key conflict. Exact repeats of a row yield one output row."""
    nulls = quarantine(df, required, table_name).distinct()
    return nulls.unionByName(key_conflicts(df, table_name))


class ConstraintError(ValueError):
    """A batch broke the store constraints and was not written."""


def check_batch(batch: DataFrame, required: Sequence[str], table_name: str) -> None:
    """Raise before writing when a batch breaks a constraint."""
    bad = violations(batch, required, table_name).limit(1).collect()
    if bad:
        raise ConstraintError(f"{table_name}: {bad[0].reason} for id {bad[0].id}")


class KeyedStore:
    """A table keyed by `id` (or `key`), which outlives the runs that change it.

    The folder holds parts, written once each, and a log. A commit writes one new part and then a record that
    names the parts of the table as it now stands: that part alone after `commit`, the earlier ones too after
    `upsert`. Of rows with the same key, the one in the latest part counts. A crash before the record leaves
    the table as it was, plus a folder that nothing refers to.
    """

    #: Parts after which an upsert writes the whole table anew.
    MOST_PARTS = 20

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str] = ("id",)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = tuple(key)

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> list[dict]:
        return [
            json.loads(fs.read_text(self.spark, f"{self._log}/{n}"))
            for n in fs.list_names(self.spark, self._log)
            if n.endswith(".json")
        ]

    def _last(self) -> dict | None:
        names = [n for n in fs.list_names(self.spark, self._log) if n.endswith(".json")]
        return json.loads(fs.read_text(self.spark, f"{self._log}/{names[-1]}")) if names else None

    def current_version(self) -> str | None:
        last = self._last()
        return last["version"] if last else None

    def exists(self) -> bool:
        return self._last() is not None

    def read(self) -> DataFrame:
        last = self._last()
        if last is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        schema = T.StructType.fromJson(last["schema"])
        parts = [self.spark.read.schema(schema).parquet(f"{self.root}/{part}") for part in last["parts"]]
        if len(parts) == 1:
            return parts[0]
        numbered = reduce(DataFrame.unionByName, (df.withColumn("_part", F.lit(i)) for i, df in enumerate(parts)))
        newest = Window.partitionBy(*self.key).orderBy(F.desc("_part"))
        return numbered.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn", "_part")

    def has_tag(self, tag: str) -> bool:
        return any(c["version"] == tag for c in self.commits())

    def _write(self, df: DataFrame, version: str, earlier: list[str]) -> str:
        # Sorted files carry tight key ranges, so lookups by key skip row groups.
        keys = [c for c in self.key if c in df.columns]
        df = df.sortWithinPartitions(*keys) if keys else df
        df.write.mode("overwrite").parquet(f"{self.root}/{version}")
        return self._record(version, [*earlier, version], df.schema)

    def _record(self, version: str, parts: list[str], schema: T.StructType | None = None) -> str:
        seq = len(fs.list_names(self.spark, self._log))
        record = json.dumps({"version": version, "seq": seq, "parts": parts, "schema": schema and schema.jsonValue()})
        if not fs.create_text(self.spark, f"{self._log}/{seq:012d}.json", record):
            raise RuntimeError(f"concurrent writer on {self.root}")
        return version

    def commit(self, df: DataFrame, tag: str | None = None) -> str:
        """Make `df` the whole table.

        `tag` names the version; committing a tag that is already current
        does nothing, which makes a replayed step a no-op.
        """
        version = tag or f"v-{uuid.uuid4().hex[:12]}"
        return version if self.current_version() == version else self._write(df, version, [])

    def read_part(self, name: str) -> DataFrame:
        """One table of a multi-table version (see `commit_many`)."""
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(f"{self.root}/{version}/{name}")

    def commit_many(self, parts: dict[str, DataFrame], tag: str | None = None) -> str:
        """Write several tables as one version, switched together by one record."""
        version = tag or f"v-{uuid.uuid4().hex[:12]}"
        if self.current_version() == version:
            return version
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(f"{self.root}/{version}/{name}")
        return self._record(version, [version])

    def upsert(self, batch: DataFrame, tag: str | None = None) -> str:
        """Replace rows by key with batch rows, whole, and add new keys. Only the batch is written.

        The batch has one row per key. An empty batch and a `tag` that was committed before change nothing.
        """
        version = tag or f"v-{uuid.uuid4().hex[:12]}"
        last = self._last()
        if batch.isEmpty() or self.has_tag(version):
            return last["version"] if last else version
        if last is None:
            return self._write(batch, version, [])
        if len(last["parts"]) < self.MOST_PARTS:
            return self._write(batch.select(*self.read().columns), version, last["parts"])
        return self._write(upsert(self.read(), batch, list(self.key)), version, [])


def create_if_absent(spark: SparkSession, root: str, schema: T.StructType, key: Sequence[str] = ("id",)) -> KeyedStore:
    """The store under `root`; an empty one with `schema` is made if there is none yet."""
    store = KeyedStore(spark, root, key)
    if not store.exists():
        store.commit(spark.createDataFrame([], schema), tag="v-empty")
    return store


def publish_table(df: DataFrame, name: str, location: str, description: str | None = None) -> DataFrame:
    """Replace the catalog table `name` by a full copy of `df`, and return it.

    The copy is written to a new folder under `location` first. Only then does the table point to it, so readers
    never see half a copy and a failed run leaves the old one. Column comments in the schema are kept.
    """
    spark, path = df.sparkSession, f"{location.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema, description=description)
    return spark.table(name)
