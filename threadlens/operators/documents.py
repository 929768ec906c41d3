"""Thread documents: a qualifying post's title, body and surviving comments.

The document of a thread is

    title + ' ' + selftext + ' ' + comment bodies joined by ' '

with comments in (created time, id) order, and its tokens come from deleting
every `<[^>]+>` match of that whole string. A tag may open in one piece and
close in a later one, which deletes everything in between and glues the text
before the `<` to the text after the `>`.

Building that string puts a whole thread in one task, and one thread can hold
a tenth of all comments. Instead every piece stays a row and is tokenized on
its own, and the only cross-piece effect, a tag spanning pieces, is resolved
with a two-level scan:

* the state after a piece is "open" exactly when its last `<` comes after its
  last `>` (a pending `<`), "closed" when it has a `>` and no pending `<`, and
  unchanged when it has neither;
* a piece starts inside a span when the last such event before it left the
  state open and some `>` follows (in this piece or later);
* pieces are grouped into hourly chunks per thread. A per-chunk summary (last
  event, any `>`, first piece) is an ordinary aggregation; a window over each
  thread's chunk summaries (a few thousand rows for a year-long thread) gives
  each chunk its incoming state; a window inside each chunk finishes the scan.

No window ever sees a whole thread's pieces. Pieces glued by a spanning tag
form small segments that are concatenated before tokenizing; all other pieces
are tokenized alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.text import (
    COMMENT_MARKERS,
    POST_MARKERS,
    TAG_PATTERN,
    free_of,
    has_marker,
    tokens_of_clean,
)

CHUNK_SECONDS = 3600
# A thread's words are counted in one task, or dealt to several from this many pieces on.
PIECES_PER_SHARE = 20_000
MOST_SHARES = 16
_FIRST_CHUNK = -(2**62)
_MAX_LEN = 2**31 - 1


def text_posts(base_posts: DataFrame, markers=POST_MARKERS) -> DataFrame:
    """Text posts whose body is present and free of post markers."""
    return base_posts.where(
        F.coalesce(F.col("is_self"), F.lit(False)) & free_of("selftext", markers)
    )


def live_comments(base_comments: DataFrame, markers=COMMENT_MARKERS) -> DataFrame:
    """Comments whose body is present and free of comment markers; orphans kept."""
    return base_comments.where(free_of("body", markers))


def merged_comments(live: DataFrame) -> DataFrame:
    """Per thread, the surviving bodies joined by one space in (created, id) order.

    This materializes each thread as one value, as its definition requires;
    the TF-IDF path does not use it.
    """
    return (
        live.groupBy("submission_id")
        .agg(
            F.count(F.lit(1)).alias("n_comments"),
            F.sort_array(F.collect_list(F.struct("created_at_utc", "id", "body"))).alias("_c"),
        )
        .select(
            "submission_id",
            "n_comments",
            F.array_join(F.transform("_c", lambda x: x["body"]), " ").alias("body"),
        )
    )


def thread_documents(posts: DataFrame, merged: DataFrame, markers=POST_MARKERS) -> DataFrame:
    """One document per qualifying thread, as one string (see `merged_comments`)."""
    doc = F.concat(F.col("title"), F.lit(" "), F.col("selftext"), F.lit(" "), F.col("body"))
    return (
        posts.join(merged, posts["id"] == merged["submission_id"])
        .select(posts["id"].alias("submission_id"), doc.alias("document"))
        .where(free_of("document", markers))
    )


def thread_pieces(posts: DataFrame, live: DataFrame) -> DataFrame:
    """Titles and bodies of posts and all surviving comments as ordered rows.

    Columns: thread, kind (0 title, 1 body, 2 comment), ts, pid, text. Comments
    of other posts are among them until `resolve_pieces` drops them by thread,
    so that no text is shuffled only to find its post.
    """
    heads = posts.select(
        F.col("id").alias("thread"),
        F.explode(F.array(
            F.struct(F.lit(0).alias("kind"), F.col("title").alias("text")),
            F.struct(F.lit(1).alias("kind"), F.col("selftext").alias("text")),
        )).alias("_p"),
    ).select(
        "thread", F.col("_p.kind").alias("kind"),
        F.lit(None).cast("long").alias("ts"), F.lit("").alias("pid"), F.col("_p.text").alias("text"),
    )
    bodies = live.select(
        F.col("submission_id").alias("thread"),
        F.lit(2).alias("kind"),
        F.unix_seconds("created_at_utc").alias("ts"),
        F.col("id").alias("pid"),
        F.col("body").alias("text"),
    )
    return heads.unionByName(bodies)


def _piece_flags(pieces: DataFrame) -> DataFrame:
    t = F.col("text")
    gt1 = F.instr(t, ">")
    has_gt = gt1 > 0
    last_gt = F.when(has_gt, F.length(t) - F.instr(F.reverse(t), ">") + 1).otherwise(F.lit(0))
    pend_rel = F.instr(t.substr(last_gt + 1, F.lit(_MAX_LEN)), "<")
    low = F.lower(t)
    return pieces.select(
        "*",
        F.when(F.col("kind") < 2, F.lit(_FIRST_CHUNK))
        .otherwise(F.floor(F.col("ts") / CHUNK_SECONDS)).alias("chunk"),
        F.struct("kind", "ts", "pid").alias("ord"),
        gt1.alias("gt1"),
        has_gt.alias("has_gt"),
        (pend_rel > 0).alias("pend"),
        (last_gt + pend_rel).alias("pend_pos"),
        (has_gt | (pend_rel > 0)).alias("is_event"),
        F.coalesce(has_marker(t, POST_MARKERS), F.lit(False)).alias("p_marker"),
        F.coalesce(low.endswith("[view"), F.lit(False)).alias("ends_view"),
        F.coalesce(low.startswith("poll]"), F.lit(False)).alias("starts_poll"),
    )


def resolve_pieces(pieces: DataFrame, owners: DataFrame) -> DataFrame:
    """Decide, per piece, what survives tag deletion across pieces.

    `owners` holds the qualifying posts: thread and any columns to carry along.
    Threads without one, without a comment, or with a post marker or a missing
    text in some piece have no document and are left out.

    Columns: those of `owners`, ord, kept (text after cross-piece cuts and tag
    deletion, NULL when the piece lies wholly inside a spanning tag), closer
    (glued to the previous kept piece), opener (glued to the next), boundary_poll
    (this piece and the next form '[view poll]' across the separator), shares
    (into how many parts the thread's words are dealt when they are counted).
    """
    flagged = _piece_flags(pieces)
    event_state = F.when(F.col("is_event"), F.col("pend"))
    chunks = flagged.groupBy("thread", "chunk").agg(
        F.max_by(F.col("pend"), F.when(F.col("is_event"), F.col("ord"))).alias("c_state"),
        F.max("has_gt").alias("c_gt"),
        F.min_by(F.col("starts_poll"), F.col("ord")).alias("c_first_poll"),
        F.max(F.col("kind") == 2).alias("c_comment"),
        F.max(F.col("p_marker") | F.col("text").isNull()).alias("c_dropped"),
        F.count(F.lit(1)).alias("c_pieces"),
    )
    by_thread = Window.partitionBy("thread").orderBy("chunk")
    whole = Window.partitionBy("thread")
    chunk_state = chunks.select(
        "thread",
        "chunk",
        F.last("c_state", ignorenulls=True)
        .over(by_thread.rowsBetween(Window.unboundedPreceding, -1)).alias("in_state"),
        F.max("c_gt").over(by_thread.rowsBetween(1, Window.unboundedFollowing)).alias("gt_later"),
        F.lead("c_first_poll").over(by_thread).alias("next_chunk_poll"),
        (F.max("c_comment").over(whole) & ~F.max("c_dropped").over(whole)).alias("_whole"),
        F.least(F.lit(MOST_SHARES), 1 + F.floor(F.sum("c_pieces").over(whole) / PIECES_PER_SHARE))
        .cast("int").alias("shares"),
    ).where("_whole").drop("_whole").join(owners, "thread")
    in_chunk = Window.partitionBy("thread", "chunk").orderBy("ord")
    scanned = flagged.join(chunk_state, ["thread", "chunk"]).select(
        "*",
        F.coalesce(
            F.last(event_state, ignorenulls=True).over(
                in_chunk.rowsBetween(Window.unboundedPreceding, -1)),
            F.col("in_state"),
            F.lit(False),
        ).alias("state_before"),
        (
            F.coalesce(F.max("has_gt").over(in_chunk.rowsBetween(1, Window.unboundedFollowing)),
                       F.lit(False))
            | F.coalesce(F.col("gt_later"), F.lit(False))
        ).alias("gt_after"),
        F.coalesce(F.lead("starts_poll").over(in_chunk), F.col("next_chunk_poll"),
                   F.lit(False)).alias("next_poll"),
    )
    open_in = F.col("state_before") & (F.col("has_gt") | F.col("gt_after"))
    deleted = open_in & ~F.col("has_gt")
    closer = open_in & F.col("has_gt")
    opener = F.col("pend") & F.col("gt_after") & ~deleted
    start = F.when(closer, F.col("gt1") + 1).otherwise(F.lit(1))
    end = F.when(opener, F.col("pend_pos") - 1).otherwise(F.length("text"))
    kept = F.col("text").substr(start, F.greatest(end - start + 1, F.lit(0)))
    return scanned.select(
        *owners.columns,
        "ord",
        F.when(deleted, F.lit(None).cast("string"))
        .otherwise(F.regexp_replace(kept, TAG_PATTERN, "")).alias("kept"),
        closer.alias("closer"),
        opener.alias("opener"),
        (F.col("ends_view") & F.col("next_poll")).alias("boundary_poll"),
        "shares",
    )


def document_corpus(resolved: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """One row per surviving document: a thread of `resolve_pieces` in which no
    two pieces form a post marker."""
    return (
        resolved.groupBy(*group, "thread").agg(F.max("boundary_poll").alias("_marked"))
        .where(~F.col("_marked")).select(*group, "thread")
    )


def document_units(resolved: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """(group..., thread, shares, dropped, tokens) rows, one per piece or glued segment.

    Documents that are not in the corpus have a unit with `dropped`. A piece
    inside a spanning tag is a unit without tokens.
    """
    g = list(group)
    glued = F.col("kept").isNotNull() & (F.col("closer") | F.col("opener"))
    no_text = F.coalesce("kept", F.lit(""))
    alone = resolved.where(~glued).select(
        *g, "thread", "shares", F.col("boundary_poll").alias("dropped"), tokens_of_clean(no_text).alias("tokens"))
    seg_w = Window.partitionBy("thread").orderBy("ord").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    segments = (
        resolved.where(glued)
        .withColumn("_seg", F.max(F.when(~F.col("closer"), F.col("ord"))).over(seg_w))
        .groupBy(*g, "thread", "shares", "_seg")
        .agg(F.sort_array(F.collect_list(F.struct("ord", "kept"))).alias("_parts"),
             F.max("boundary_poll").alias("dropped"))
        .select(*g, "thread", "shares", "dropped",
                tokens_of_clean(F.array_join(F.transform("_parts", lambda x: x["kept"]), ""))
                .alias("tokens"))
    )
    return alone.unionByName(segments)


def thread_units(posts: DataFrame, live: DataFrame,
                 group: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Units and corpus of the thread documents of `posts` (already filtered)."""
    resolved = resolve_pieces(thread_pieces(posts, live), posts.select(F.col("id").alias("thread"), *group))
    return document_units(resolved, group), document_corpus(resolved, group)
