"""Small file-system helpers on Hadoop's FileSystem, so that paths on a
shared cluster store (HDFS, object stores) work the same as local ones."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    names = (str(s.getPath().getName()) for s in fs.listStatus(p))
    return sorted(n for n in names if not n.endswith(".part"))


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file that must not exist yet; False when it already does.

    Used for commit records: a record, once written, is never rewritten. It
    appears under its name only when complete, so a crash leaves none half written.
    """
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        return False
    _, part = _fs_path(spark, f"{path}.{uuid.uuid4().hex}.part")
    out = fs.create(part, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return bool(fs.rename(part, p))


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
