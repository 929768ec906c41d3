"""Small forum tables built row by row for tests; all content is made up."""

from __future__ import annotations

from threadlens import schemas as S

POST_COLUMNS = S.names(S.FETCHED_POST)
COMMENT_COLUMNS = S.names(S.FETCHED_COMMENT)


def post(pid, ups, num_comments, is_self, title, selftext, created=1659312000, retrieved=1700000000,
         subreddit="forum", **extra):
    row = dict.fromkeys(POST_COLUMNS)
    row.update(id=pid, name=f"t3_{pid}", is_self=is_self, title=title, selftext=selftext, ups=ups,
               score=ups, num_comments=num_comments, created=created, created_utc=created,
               retrieved_on=retrieved, subreddit=subreddit, permalink=f"/r/{subreddit}/{pid}/",
               author="poster", author_fullname="t2_poster")
    row.update(extra)
    return tuple(row[c] for c in POST_COLUMNS)


def comment(cid, post_id, body, created=1659312600, retrieved=1700000000, parent=None,
            subreddit="forum", **extra):
    row = dict.fromkeys(COMMENT_COLUMNS)
    row.update(id=cid, name=f"t1_{cid}", link_id=f"t3_{post_id}",
               parent_id=parent or f"t3_{post_id}", body=body, created=created, created_utc=created,
               retrieved_on=retrieved, subreddit=subreddit, ups=1, score=1,
               permalink=f"/r/{subreddit}/{post_id}/{cid}/", author="replier")
    row.update(extra)
    return tuple(row[c] for c in COMMENT_COLUMNS)


def words(w, n):
    return " ".join([w] * n)


def golden(spark):
    """Eight posts exercising markers, the length gate, tags and NULL scores."""
    posts = [
        post("a", 1, 0, True, "Spark", "[removed]"),
        post("b", 1, 2, True, "Spark", words("kafka", 28)),
        post("c", 1, 4, True, "Spark", words("spark", 40)),
        post("d", 3, 4, True, "Spark", words("spark", 19) + " " + words("the", 10)),
        post("e", 5, 10, True, "Spark", "<p>air<b>flow</b></p> " + words("airflow", 28)),
        post("f", 9, 50, False, "Spark", words("spark", 40)),
        post("g", 400, 6, True, "Spark", words("spark", 40)),
        post("h", None, None, True, "Kafka", words("kafka", 38)),
    ]
    comments = [
        comment("a1", "a", words("spark", 40)),
        comment("b1", "b", "kafka"),
        comment("d1", "d", words("kafka", 10)),
        comment("d2", "d", "[deleted]"),
        comment("d3", "d", "*I am a bot* spam"),
        comment("e1", "e", "spark"),
        comment("f1", "f", "spark"),
        comment("g1", "g", "[View Poll]"),
        comment("h1", "h", "duckdb"),
    ]
    return (spark.createDataFrame(posts, S.FETCHED_POST),
            spark.createDataFrame(comments, S.FETCHED_COMMENT))
