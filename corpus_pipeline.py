"""From raw documents to tokenised training text, in five stages.

Each stage takes (spark, docs, data_dir), works on all rows that the stage before it kept, and
returns a DataFrame. `run` writes every stage's rows as Parquet and reads them
again for the next. The last stage returns token ids; the others return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import bpe, content_sort, jobs, mixing, near_duplicates, toxicity
from threadlens.sources.staging import WorkDir


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.7 for toxicity. NULL and empty texts stay."""
    score = toxicity.toxicity_score(F.col("text"), jobs.toxicity_model(spark, data_dir))
    return docs.withColumn("__score", score).filter("__score < 0.7").drop("__score")


def drop_equal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One of each group of texts that are equal but for white space; empty and NULL texts are such a group."""
    return content_sort.drop_equal_texts(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, from a similarity of 0.8 on."""
    return near_duplicates.drop_near_duplicates(docs, percent=80)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    encoded = docs.select("doc_id", "lang", "source", bpe.encode_checked(F.col("text"), bpe.share_vocabulary(spark)).alias("encoded"))
    return encoded.select("doc_id", "lang", "source", F.size("encoded.token_ids").cast("long").alias("n_tokens"),
                          "encoded.token_ids", "encoded.lossless")


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", drop_equal),
    ("near_dedup", drop_similar),
    ("mix_sources", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder."""
    work = WorkDir(spark, "corpus")
    docs = jobs.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = work.write(stage(spark, docs, data_dir), name)
    return docs
