"""Jobs over the `documents`, `labels`, `embeddings` and `pages` tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import (bpe, content_sort, html_text, importance, mixing, near_duplicates, nearest, packing,
                            pattern_packing, toxicity)
from threadlens.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's labels are kept from training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str):
    """The toxicity machine, trained on a bounded sample of the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.fit_on(docs, read_table(spark, data_dir, "labels").filter(~held_out()))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, and a verdict from 0.7 on."""
    model = toxicity_model(spark, data_dir)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and read it back: number of tokens and digests of ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_documents(docs, bpe.share_vocabulary(spark, remembered=300_000))
    return encoded.select(
        "doc_id", "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at their target weights takes."""
    return mixing.mix_shares(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "times")


def resample_by_quality(spark: SparkSession, data_dir: str, share: float = 0.75, good_sample: int = 20_000) -> DataFrame:
    """Draw three quarters of all documents by how much they resemble documents labelled good.

    The good texts are a bounded sample of the labels; the model of all texts counts every document.
    """
    docs = read_table(spark, data_dir, "documents")
    labelled = read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(good_sample)
    return importance.resample(docs, docs.join(F.broadcast(labelled), "doc_id", "left_semi"), share)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth embedding."""
    return nearest.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents equal but for white space that each document belongs to."""
    return content_sort.equal_text_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed training sequences of 2048 tokens."""
    ranks = packing.share_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack_documents(read_table(spark, data_dir, "documents"), ranks)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the fewest sequences of 2048 tokens, with a checksum of its ids."""
    pieces = pattern_packing.cut_documents(read_table(spark, data_dir, "documents"), pattern_packing.share_tokenizer(spark))
    return pattern_packing.place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
