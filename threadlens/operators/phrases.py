"""Two-word phrases that are used as one term."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import is_stop_word, tokenize
from threadlens.sources.staging import WorkDir


def key_phrases(texts: DataFrame, work: WorkDir, least_threads: int = 5) -> DataFrame:
    """Neighbouring word pairs found in at least `least_threads` threads: `first`, `second`, `occurrences`, `threads`, `association`.

    `texts` has `thread` and `text`, one row per text; pairs don't run across texts. Association is the logarithm of how much
    more often the two words meet than if all words were shuffled. Pairs with a stop word are left out, but stop words count as words.
    """
    tokens = work.write(texts.select("thread", tokenize("text").alias("words")).where(F.size("words") > 0), "tokens")
    words = work.write(tokens.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")), "words")
    pairs = F.arrays_zip(F.expr("slice(words, 1, size(words) - 1)").alias("first"), F.expr("slice(words, 2, size(words))").alias("second"))
    # Counted per thread first, so that a pair's threads can be counted without a set of them.
    phrases = tokens.where(F.size("words") > 1).select("thread", F.inline(pairs)).toDF("thread", "first", "second").where(
        ~is_stop_word("first") & ~is_stop_word("second")).groupBy("first", "second", "thread").agg(F.count("*").alias("n")).groupBy(
        "first", "second").agg(F.sum("n").alias("occurrences"), F.count("*").alias("threads")).where(F.col("threads") >= least_threads)
    count_of = lambda role: words.select(F.col("word").alias(role), F.col("n").alias(f"n_{role}"))
    total = words.agg(F.sum("n").alias("total"))
    return phrases.join(count_of("first"), "first").join(count_of("second"), "second").crossJoin(F.broadcast(total)).select(
        "first", "second", "occurrences", "threads",
        (F.log("occurrences") + F.log("total") - F.log("n_first") - F.log("n_second")).alias("association"))
