"""Written intermediate tables in the shared work folder.

Writing a table and reading it back cuts the lineage (a lost executor then
re-reads files instead of recomputing upstream shuffles) and lets several
branches of a plan share one computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.session import new_work_dir


class WorkDir:
    """A fresh folder for the tables of one run."""

    def __init__(self, spark: SparkSession, label: str, path: str | None = None):
        self.spark = spark
        self.path = (path or new_work_dir(spark, label)).rstrip("/")

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` as Parquet under `name` and return the written table."""
        path = self.table(name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table(name))
