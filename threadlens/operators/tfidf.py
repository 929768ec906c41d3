"""TF-IDF over token units.

A document is split into *units*: pieces of text whose tokens can be taken
independently (tags already resolved). One-row documents are one unit each;
a thread is many units (its title, body and comments), so the largest thread
never has to become one string.

Definition (identical for every relation):

* N = documents that survive the marker filter, counted before the length gate;
* a document is kept when it has more than `min_tokens` tokens, stop words
  included;
* tf = occurrences / tokens of the document;
* docs_with_word = kept documents containing the word;
* idf = ln(N / docs_with_word), unsmoothed; tfidf = tf * idf;
* stop words are removed from the output only, after counting.

Plan: the tokens of a document meet in one task, as text, which takes far less
room in a shuffle than a row per word. There they are counted together with the
document's length, so that no later step has to bring terms and documents together
again. A huge thread is dealt to several tasks by its words. The counts are read
twice (document frequency, output), so callers that can write them to the work
folder do. Stop words are dropped before the document-frequency aggregation
and its join, removing the hottest word keys. The join by word is an ordinary
equi-join: adaptive execution broadcasts the small side when its measured size
allows, and splits skewed keys otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.text import STOP_WORDS, tokens_of_clean

MIN_TOKENS = 30


def term_counts(units: DataFrame, doc: str, group_by: Sequence[str] = ()) -> DataFrame:
    """(group..., doc, word, occurrences) over all tokens, stop words included.

    Partial aggregation combines each map task's tokens before the shuffle,
    so a document spread over many tasks never meets in one place as tokens.
    """
    keys = list(group_by) + [doc]
    return (
        units.select(*keys, F.explode("tokens").alias("word"))
        .groupBy(*keys, "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def document_terms(units: DataFrame, doc: str, group_by: Sequence[str] = ()) -> DataFrame:
    """(group..., doc, word, occurrences, words_in_doc) of all documents, with one row of a NULL word for each.

    `units` holds the documents' tokens, optionally with `dropped` (true in some unit: the document is left
    out) and `shares`. The tokens travel once, as text, to the task that counts them. Words of a document
    with several shares are dealt to as many tasks; each learns the length of all its units.
    """
    keys = [*group_by, doc]
    shares = F.col("shares") if "shares" in units.columns else F.lit(1)
    dropped = F.col("dropped") if "dropped" in units.columns else F.lit(False)
    text = lambda words: F.array_join(words, " ")
    dealt = F.when(shares == 1, F.array(text(F.col("tokens")))).otherwise(F.transform(
        F.sequence(F.lit(0), shares - 1),
        lambda i: text(F.filter("tokens", lambda w: F.pmod(F.xxhash64(w), shares) == i))))
    document = Window.partitionBy(*keys, "share")
    return (
        units.select(*keys, dropped.alias("_dropped"), F.size("tokens").alias("_n"), F.posexplode(dealt).alias("share", "_text"))
        .select(*keys, "share", "_text", F.max("_dropped").over(document).alias("_dropped"),
                F.sum("_n").over(document).cast("int").alias("words_in_doc"))
        .where(~F.col("_dropped"))
        .select(*keys, "share", "words_in_doc",
                F.explode(F.concat(F.split("_text", " "), F.array(F.lit(None).cast("string")))).alias("word"))
        .groupBy(*keys, "share", "words_in_doc", "word").agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.when(F.col("word").isNull(), F.col("share") == 0).otherwise(F.col("word") != ""))
        .select(*keys, "word", "occurrences", "words_in_doc")
    )


def terms_and_corpus(counted: DataFrame, doc: str, group_by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The terms of `document_terms`, and its documents."""
    return (counted.where(F.col("word").isNotNull() & F.col(doc).isNotNull()),
            counted.where(F.col("word").isNull()).select(*group_by, doc))


def tfidf_from_terms(
    terms: DataFrame,
    corpus: DataFrame,
    doc: str,
    group_by: Sequence[str] = (),
    stop_words: Iterable[str] = STOP_WORDS,
    min_tokens: int = MIN_TOKENS,
) -> DataFrame:
    """TF-IDF rows (group..., doc, word, tf, docs_with_word, idf, tfidf) from
    terms with their document's length and the corpus (one row per surviving
    document, which defines N, per group when `group_by` is given)."""
    group_by = list(group_by)
    kept = terms.where(~F.col("word").isin(list(stop_words)) & (F.col("words_in_doc") > min_tokens))
    doc_freq = kept.groupBy(*group_by, "word").agg(F.count(F.lit(1)).alias("docs_with_word"))
    n_docs = corpus.groupBy(*group_by).agg(F.count(F.lit(1)).alias("_n_docs"))
    rows = kept.join(doc_freq, group_by + ["word"])
    if group_by:
        rows = rows.join(n_docs, group_by)
    else:
        rows = rows.crossJoin(F.broadcast(n_docs))
    tf = F.col("occurrences") / F.col("words_in_doc")
    idf = F.log(F.col("_n_docs") / F.col("docs_with_word"))
    return rows.select(
        *group_by,
        doc,
        "word",
        tf.alias("tf"),
        F.col("docs_with_word").cast("long").alias("docs_with_word"),
        idf.alias("idf"),
        (tf * idf).alias("tfidf"),
    )


def single_text_units(docs: DataFrame, doc: str, text: str) -> DataFrame:
    """Units of documents that are one text each: tags deleted, then tokens."""
    return docs.select(doc, tokens_of_clean(F.regexp_replace(F.col(text), "<[^>]+>", "")).alias("tokens"))


def tfidf(relation: DataFrame, id_column: str, text_column: str,
          out_id: str | None = None,
          markers: Iterable[str] = ("[deleted]", "[removed]", "[view poll]"),
          stop_words: Iterable[str] = STOP_WORDS,
          min_tokens: int = MIN_TOKENS,
          work=None) -> DataFrame:
    """TF-IDF of any relation with an id and a text column, one text per row.

    Rows with NULL text or a marker (lower-cased substring) leave the corpus.
    With a work folder (`threadlens.sources.staging.WorkDir`), the term counts
    are written once, so each text is tokenized once for the three branches
    that read them.
    """
    low = F.lower(F.col(text_column))
    cond = F.col(text_column).isNotNull()
    for m in markers:
        cond = cond & ~low.contains(m)
    docs = relation.select(id_column, text_column).where(cond)
    units = single_text_units(docs, id_column, text_column)
    counted = document_terms(units, id_column)
    if work is not None:
        counted = work.write(counted, f"terms_{id_column}")
    terms, corpus = terms_and_corpus(counted, id_column)
    out = tfidf_from_terms(terms, corpus, id_column, stop_words=stop_words, min_tokens=min_tokens)
    if out_id and out_id != id_column:
        out = out.withColumnRenamed(id_column, out_id)
    return out
