"""Readers of the input tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import schemas as S
from threadlens.functions.text import to_fullname


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post fetch history: one row per fetch, 24 columns."""
    return spark.read.schema(S.FETCHED_POST).parquet(table_path(data_dir, "submissions"))


def read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comment fetch history: one row per fetch, 18 columns."""
    return spark.read.schema(S.FETCHED_COMMENT).parquet(table_path(data_dir, "comments"))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON thread archive as stored in a table: one `record` per line."""
    return spark.read.schema(S.ARCHIVE_LINE).parquet(table_path(data_dir, "archive_threads"))


def read_damaged_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of broken archive dumps, in the form of the archive."""
    return spark.read.schema(S.ARCHIVE_LINE).parquet(table_path(data_dir, "damaged_threads"))


def read_archive_text(spark: SparkSession, path: str) -> DataFrame:
    """A JSON Lines thread dump, one thread per line, as a `record` column."""
    return spark.read.text(path).withColumnRenamed("value", "record")


def read_seed_list(spark: SparkSession, path: str) -> DataFrame:
    """A headerless one-column CSV of bare post ids, read as strings, never inferred."""
    return spark.read.schema(S.SEED_IDS).option("header", "false").csv(path)


def read_seed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed list kept as a one-column table."""
    return spark.read.schema(S.SEED_IDS).parquet(table_path(data_dir, "requested_posts"))


def seed_fullnames(seeds: DataFrame) -> DataFrame:
    """Each seed id as read, with its typed post fullname (t3_ + id)."""
    return seeds.select("post_id", to_fullname("post_id").alias("fullname"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "html")


def with_fullname(df: DataFrame, column: str = "post_id") -> DataFrame:
    return df.withColumn("fullname", F.concat(F.lit("t3_"), F.col(column)))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster before heavy per-row work (tokenizing).

    A file with a single row group is read by one task; when a relation has
    fewer partitions than the default parallelism it is repartitioned
    round-robin. Relations read from many files pass unchanged.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
