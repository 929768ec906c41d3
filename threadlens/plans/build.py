"""Build the whole model layer in dependency order.

    stores -> base views -> data tests -> scored_submissions -> thread_tfidf -> vocabulary

The base relations are views over the written stores, the core models are tables, all in the session's
catalog. Descriptions of relations and columns are part of what is stored there. A rebuild replaces relations and
descriptions. A failing data test is reported in the result, never raised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import base, checks, stores, vocabulary
from threadlens.operators.stores import publish_table
from threadlens.plans.models import Forum

_AUTHOR = {
    "author_id": "Typed id (t2_) of the author; null once the account is deleted",
    "author_name": "User name of the author; [deleted] once the account is gone",
    "author_flair_text": "Text the author shows next to their name in the community",
    "created_at_utc": "Time of creation",
    "creation_date": "UTC calendar date of creation",
}
_POST = {
    "id": "Typed id (t3_) of the post", "archived": "Whether the post is closed for votes and replies", **_AUTHOR,
    "domain": "Host that a link post points to; self.<community> for text posts",
    "is_self": "Whether this is a text post rather than a link",
    "link_flair_text": "Category of the post", "link_flair_type": "Whether the category is plain or rich text",
    "num_comments": "Number of comments that the site reports", "num_crossposts": "Number of times it was posted elsewhere",
    "submission_url": "Link to the post's own page", "upvotes": "Up votes at the latest fetch",
    "upvote_ratio": "Share of up votes among all votes", "selftext": "Body of a text post; empty for links",
    "subreddit_subscribers": "Members of the community at the latest fetch", "title": "Title of the post",
    "url": "Target of a link post, or the post's own page",
}
#: What each relation is, and what its columns mean.
DESCRIPTIONS = {
    "base_submissions": ("Current posts, one row each, renamed and typed for modelling.", _POST),
    "base_comments": ("Current comments, one row each, renamed and typed for modelling.", {
        "id": "Typed id (t1_) of the comment", "archived": "Whether the comment is closed for votes and replies", **_AUTHOR,
        "body": "Text of the comment", "distinguished": "Set if written as a moderator or admin",
        "is_submitter": "Whether the post's author wrote it", "submission_id": "Id of the post it belongs to",
        "parent_id": "Id of the post or comment it answers", "url": "Link to the comment", "upvotes": "Up votes at the latest fetch",
    }),
    "scored_submissions": ("Every current post with a 0-1 engagement score.", _POST | {
        "upvotes_capped": "Up votes lowered to the median of their distinct values",
        "n_comments_capped": "Comment count lowered to the median of its distinct values",
        "upvotes_rescaled": "Capped up votes centred on their median, divided by the interquartile range",
        "n_comments_rescaled": "Capped comment count centred on its median, divided by the interquartile range",
        "upvotes_minmax": "Rescaled up votes brought to the range 0 to 1",
        "n_comments_minmax": "Rescaled comment count brought to the range 0 to 1",
        "score_adjusted": "Engagement: the mean of the two columns in the range 0 to 1",
    }),
    "thread_tfidf": ("Weight of each word in each thread, taking title, body and comments as one document.", {
        "submission_id": "Id of the thread's post", "word": "Lower-case word of letters a to z",
        "tf": "Share of the word among the document's words, stop words counted", "docs_with_word": "Documents with the word",
        "idf": "Natural logarithm of all documents over those with the word", "tfidf": "tf times idf",
    }),
    "vocabulary": ("Words scored by how engaging the threads are that they stand out in.", {
        "word": "Lower-case word of letters a to z", "docs_with_word": "Documents with the word",
        "word_score": "Average of tfidf times engagement times docs_with_word, to 3 places",
    }),
}


def store_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Store a model as a table with its descriptions."""
    description, columns = DESCRIPTIONS[name]
    return publish_table(df.select(*(F.col(c).alias(c, metadata={"comment": columns[c]}) for c in df.columns)),
                         name, location, description)


def store_view(spark: SparkSession, name: str, columns: dict[str, str], table: str) -> DataFrame:
    """Store a base relation as a view over a stored table, with its descriptions."""
    text = lambda s: "'" + s.replace("'", "\\'") + "'"
    description, meaning = DESCRIPTIONS[name]
    spark.sql(f"CREATE OR REPLACE VIEW {name} ({', '.join(f'{c} COMMENT {text(meaning[c])}' for c in columns)}) "
              f"COMMENT {text(description)} AS SELECT {', '.join(f'{e} AS {c}' for c, e in columns.items())} FROM {table}")
    return spark.table(name)


def store_base_views(f: Forum) -> tuple[DataFrame, DataFrame]:
    """The current stores as tables, and the two base relations as views over them."""
    spark, location = f.post_history.sparkSession, f.work.table("models")
    f.keep("post_store", publish_table(stores.current_posts(f.post_history), "post_store", location))
    f.keep("comment_store", publish_table(stores.current_comments(f.comment_history), "comment_store", location))
    return (store_view(spark, "base_submissions", base.post_columns(f.origin), "post_store"),
            store_view(spark, "base_comments", base.comment_columns(f.origin), "comment_store"))


def store_core_tables(f: Forum) -> dict[str, DataFrame]:
    """The core models as tables, each built from those before it."""
    location = f.work.table("models")
    scored = store_table(f.scored_submissions(), "scored_submissions", location)
    weights = store_table(f.thread_tfidf(), "thread_tfidf", location)
    words = store_table(vocabulary.vocabulary(weights, scored), "vocabulary", location)
    return {"scored_submissions": scored, "thread_tfidf": weights, "vocabulary": words}


def build_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the build; return (node, kind, rows) for every model and test."""
    f = Forum.read(spark, data_dir).staged()
    base_posts, base_comments = store_base_views(f)
    report = [("base_submissions", "view", base_posts.count()), ("base_comments", "view", base_comments.count())]

    failures = f.stage(checks.data_tests(base_posts, base_comments), "data_test_failures")
    by_test = {r["test"]: r["n"] for r in failures.groupBy("test").agg(F.count(F.lit(1)).alias("n")).collect()}
    report += [(test, "test", int(by_test.get(test, 0))) for test in (
        "unique_submission_id", "not_null_submission_id", "unique_comment_id", "not_null_comment_id", "comment_post_relationship")]
    report += [(name, "table", table.count()) for name, table in store_core_tables(f).items()]
    return spark.createDataFrame(report, "node string, kind string, rows bigint")


def data_dictionary(spark: SparkSession, relations: list[str]) -> DataFrame:
    """Columns of stored relations with type, description and number of NULLs, as the catalog has them."""
    def of(name: str) -> DataFrame:
        columns = spark.catalog.listColumns(name)
        nulls = spark.table(name).agg(*(F.count_if(F.col(c.name).isNull()).alias(f"n{i}") for i, c in enumerate(columns)))
        rows = [F.struct(F.lit(name).alias("relation"), F.lit(i + 1).alias("position"), F.lit(c.name).alias("column_name"),
                         F.lit(c.dataType).alias("data_type"), F.lit(c.description).alias("description"), F.col(f"n{i}").alias("nulls"))
                for i, c in enumerate(columns)]
        return nulls.select(F.inline(F.array(*rows)))

    return reduce(DataFrame.unionByName, map(of, relations))


def document_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all models with descriptions and return the data dictionary read back from the catalog."""
    f = Forum.read(spark, data_dir).staged()
    store_base_views(f)
    store_core_tables(f)
    return data_dictionary(spark, list(DESCRIPTIONS))
