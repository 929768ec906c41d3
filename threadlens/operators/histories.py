"""Fetch histories over time: versions of a record's content, and erasing what was deleted since.

Both look at the fetches of one id in the order of `retrieved_on`, with a single shuffle by id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.text import GONE_MARKERS

GONE_AUTHOR = "[deleted]"


def content_versions(history: DataFrame, content: Sequence[str], key: str = "id", time: str = "retrieved_on") -> DataFrame:
    """One row per key and version of its `content` columns, valid from `valid_from` until before `valid_to` (NULL: still).

    A fetch opens a version if any content column differs from the fetch just before it; NULLs are equal. Fetches
    equal in key and time are copies and count once.
    """
    in_order = Window.partitionBy(key).orderBy(time)
    now = F.struct(*content)
    opens = history.select(key, time, *[c for c in content if c != key]).withColumns({
        "_before": F.lag(now).over(in_order), "_copy": F.lag(time).over(in_order) == F.col(time),
    }).where(~F.coalesce("_copy", F.lit(False)) & ~F.coalesce(now.eqNullSafe(F.col("_before")), F.lit(False)))
    return opens.select(
        *content, F.row_number().over(in_order).alias("version"), F.col(time).alias("valid_from"),
        F.lead(time).over(in_order).alias("valid_to"))


def scrub(history: DataFrame, text: str, key: str = "id", time: str = "retrieved_on") -> DataFrame:
    """The history without anything that its latest fetch shows as deleted; one row per key and time.

    If the latest fetch's text is nothing but a deletion marker, every fetch takes that text. If its author is deleted, every fetch
    loses its author, their id and their flair. All other values stay, so scrubbing twice changes nothing more.
    """
    latest_first = Window.partitionBy(key).orderBy(F.desc(time))
    latest = lambda c: F.first(c).over(latest_first)
    marked = history.withColumns({
        "_text": latest(text), "_author": latest("author"), "_copy": F.lag(time).over(latest_first) == F.col(time),
    }).where(~F.coalesce("_copy", F.lit(False)))
    gone_text = F.coalesce(F.lower("_text").isin(*GONE_MARKERS), F.lit(False))
    gone_author = F.coalesce(F.col("_author") == GONE_AUTHOR, F.lit(False))
    new = {text: F.when(gone_text, F.col("_text")).otherwise(F.col(text)),
           "author": F.when(gone_author, F.lit(GONE_AUTHOR)).otherwise(F.col("author"))}
    new |= {c: F.when(~gone_author, F.col(c)) for c in ("author_fullname", "author_flair_text")}
    return marked.select(*(new[c].alias(c) if c in new else F.col(c) for c in history.columns))
