"""Jobs that keep stores of many communities current over successive runs.

A community's store is the rows of one table that carry its name, keyed by (`subreddit`, `id`), so any number
of communities is served by the same few files. Stores live under a folder given by the caller and are reopened by
the next run; without one, a job uses a fresh folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens import schemas as S
from threadlens.functions.text import to_fullname
from threadlens.functions.time import utc_date, utc_month
from threadlens.operators import stores
from threadlens.plans.ingest import ForumStores, Selection
from threadlens.session import new_work_dir
from threadlens.sources import archive, tables
from threadlens.sources.fetch import number_requests
from threadlens.sources.staging import WorkDir

KEY = ["subreddit", "id"]
OF_COMMUNITY = [T.StructField("subreddit", T.StringType())]
KINDS = {"posts": (S.RAW_POST, S.REQUIRED_POST), "comments": (S.RAW_COMMENT, S.REQUIRED_COMMENT)}


def community_store(spark: SparkSession, root: str, kind: str, history: DataFrame | None = None) -> stores.KeyedStore:
    """The store of posts or comments of all communities; if there is none yet, it starts as the current rows of `history`."""
    schema, required = KINDS[kind]
    store = stores.KeyedStore(spark, f"{root}/{kind}", KEY)
    if history is None or store.exists():
        return stores.create_if_absent(spark, store.root, T.StructType(OF_COMMUNITY + schema.fields), KEY)
    store.commit(stores.latest_per_key(stores.accepted(history, required), KEY).select("subreddit", *S.names(schema)))
    return store


def monthly_batches(lines: DataFrame, work: WorkDir) -> dict[str, DataFrame]:
    """Archive lines as batches of `posts` and `comments` by UTC month of their `retrieved_on`, and what was rejected.

    In a month, the newest line of each post counts, and of comments that several of these lines hold the one
    from the newest. Lines that can't be read or lack community, id or time are rejected whole, rows one by one.
    """
    parsed = archive.parsed_lines(lines).select(
        "record", "v", "name", "subreddit", "retrieved_on", archive.clean_field(F.col("v"), S.RAW_POST["id"]))
    reason = F.when(F.col("v").isNull(), "unreadable").when(F.col("subreddit").isNull(), "null_subreddit") \
        .when(F.col("id").isNull(), "null_id").when(F.col("retrieved_on").isNull(), "null_retrieved_on")
    judged = parsed.withColumn("reason", reason)
    bad_lines = judged.where(F.col("reason").isNotNull()).select(F.lit("lines").alias("table_name"), "id", "retrieved_on", "reason", "record")

    newest = Window.partitionBy("month", "subreddit", "id").orderBy(F.desc("retrieved_on"), F.desc("record"))
    chosen = work.write(
        judged.where(F.col("reason").isNull()).withColumn("month", utc_month("retrieved_on"))
        .withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").select("record", "v", "name", "subreddit", "retrieved_on"), "lines")
    rows = {"posts": chosen, "comments": archive.replies(chosen)}
    batches, bad_rows = {}, []
    for kind, (schema, required) in KINDS.items():
        cleaned = work.write(rows[kind].select("subreddit", "retrieved_on", *archive.clean_record(F.col("v"), schema)), f"{kind}_cleaned")
        bad_rows.append(stores.quarantine(cleaned, required, kind))
        tie = "link_id" if kind == "comments" else "name"
        latest = stores.latest_per_key(
            stores.accepted(cleaned, required).withColumn("month", utc_month("retrieved_on"))
            .withColumn("_age", F.struct("retrieved_on", tie)), ["month", *KEY], "_age").drop("_age", "retrieved_on")
        latest.write.partitionBy("month").parquet(work.table(kind))
        batches[kind] = latest.sparkSession.read.schema(latest.schema).parquet(work.table(kind))
    rejected = bad_lines.unionByName(bad_rows[0].unionByName(bad_rows[1]), allowMissingColumns=True)
    return batches | {"rejected": work.write(rejected, "quarantine")}


def sync_community_stores(spark: SparkSession, data_dir: str, store_root: str | None = None,
                          posts_table: str = "forum_submissions", comments_table: str = "forum_comments",
                          run_id: str | None = None) -> DataFrame:
    """Refresh every community's stores from the archive, month by month, and publish them as two named tables.

    Each month is a run of its own that reopens the stores as the last one left them, replaces rows by id whole and adds
    new ones. Passing the `run_id` of a stopped refresh resumes it. Returns the published comments. Rejected
    lines and rows are in `quarantine` of the run's folder under `store_root`.
    """
    root = (store_root or new_work_dir(spark, "communities")).rstrip("/")
    run_id = run_id or uuid.uuid4().hex[:12]
    for kind, read in (("posts", tables.read_posts), ("comments", tables.read_comments)):
        community_store(spark, root, kind, read(spark, data_dir))
    batches = monthly_batches(tables.read_archive(spark, data_dir), WorkDir(spark, "run", f"{root}/_runs/{run_id}-{uuid.uuid4().hex[:6]}"))
    months = sorted({r.month for kind in KINDS for r in batches[kind].select("month").distinct().collect()})
    for month in months:
        for kind in KINDS:
            batch = batches[kind].where(F.col("month") == F.lit(month)).drop("month")
            community_store(spark, root, kind).upsert(batch, tag=f"v-{run_id}-{month}")
    stores.publish_table(community_store(spark, root, "posts").read(), posts_table, f"{root}/published")
    return stores.publish_table(community_store(spark, root, "comments").read(), comments_table, f"{root}/published")


def apply_day_batches(fetches: DataFrame, store: stores.KeyedStore, work: WorkDir) -> DataFrame:
    """Load comment fetches into a store of all communities, a batch per community and UTC day of `retrieved_on`.

    A batch with any row that lacks a required reference is refused whole and goes to `refused` in the work folder with its reasons; all
    others are applied in the order of days. Which batches pass, and what each one adds, follows from counts over
    all of them, so the store is written once. Returns one row per batch with its outcome.
    """
    required = ("name", "link_id", "parent_id")
    rows = fetches.withColumn("day", utc_date("retrieved_on"))
    gaps = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in fetches.columns))
    facts = work.write(rows.select("subreddit", "day", "id", (~stores.all_present(required)).alias("broken"),
                                   F.xxhash64(gaps, *fetches.columns).alias("content")).distinct(), "facts")
    batches = work.write(facts.groupBy("subreddit", "day").agg(
        F.count("*").alias("fetched"), F.count_if("broken").alias("violations")).withColumn("accepted", F.col("violations") == 0), "batches")
    verdict = batches.select("subreddit", "day", "accepted")
    judged = rows.join(verdict, ["subreddit", "day"])
    stores.quarantine(judged.where("not accepted"), required, "comments").join(
        judged.where("not accepted").select("id", "retrieved_on", "subreddit", "day").distinct(), ["id", "retrieved_on"]
    ).distinct().write.parquet(work.table("refused"))

    # An id is new on the first day that an accepted batch brings it, unless the store had it before.
    before = store.read().select("subreddit", "id", F.lit(None).cast("date").alias("day"))
    arrivals = facts.join(verdict.where("accepted"), ["subreddit", "day"]).select("subreddit", "id", "day").distinct().unionByName(before)
    first = Window.partitionBy(*KEY).orderBy(F.col("day").asc_nulls_first())
    added = arrivals.withColumn("new", F.row_number().over(first) == 1).groupBy("subreddit", "day").agg(
        F.count_if("new").alias("inserted"), F.count_if(~F.col("new")).alias("replaced"))
    so_far = Window.partitionBy("subreddit").orderBy(F.col("day").asc_nulls_first())
    none = F.lit(0).cast("long")
    report = work.write(
        batches.join(added, ["subreddit", "day"], "left").unionByName(added.where("day is null"), allowMissingColumns=True).select(
            "subreddit", "day", "fetched", "violations", "accepted", F.coalesce("inserted", none).alias("inserted"),
            F.coalesce("replaced", none).alias("replaced"))
        .withColumn("stored", F.sum("inserted").over(so_far)).where(F.col("day").isNotNull()), "report")
    store.upsert(stores.latest_per_key(judged.where("accepted"), KEY).select("subreddit", *S.names(S.RAW_COMMENT)))
    return report


def load_community_day_batches(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the comment history day by day into stores that refuse a batch with any violation; return each batch's outcome."""
    root = store_root or new_work_dir(spark, "day-batches")
    work = WorkDir(spark, "run", f"{root}/_runs/{uuid.uuid4().hex[:12]}")
    return apply_day_batches(tables.read_comments(spark, data_dir), community_store(spark, root, "comments"), work)


def incomplete_threads(posts: DataFrame, comments: DataFrame, wanted: DataFrame) -> DataFrame:
    """Threads (`name`) whose post is not stored though it is wanted or has comments, or of which a comment's parent is missing."""
    named = wanted.select("name").unionByName(comments.select(F.col("link_id").alias("name")))
    no_post = named.distinct().join(posts.select("name").distinct(), "name", "left_anti").where(F.col("name").isNotNull())
    no_parent = comments.where(F.col("parent_id").startswith("t1_")).select(F.col("link_id").alias("name"), "parent_id").distinct().join(
        comments.select(F.col("name").alias("parent_id")).distinct(), "parent_id", "left_anti").select("name").distinct()
    return no_post.withColumn("post_missing", F.lit(True)).join(
        no_parent.withColumn("parent_missing", F.lit(True)), "name", "full").select(
        "name", F.coalesce("post_missing", F.lit(False)).alias("post_missing"), F.coalesce("parent_missing", F.lit(False)).alias("parent_missing"))


def backfill_incomplete_threads(spark: SparkSession, data_dir: str, names_per_request: int = 100) -> DataFrame:
    """Fetch threads with missing posts or parents again, upsert them, and report what each looked like before and after.

    Names are asked for in requests of at most `names_per_request`. The requests and what they brought are kept next to the stores.
    """
    root = new_work_dir(spark, "backfill")
    work = WorkDir(spark, "backfill", f"{root}/_requests")
    st = ForumStores(spark, f"{root}/stores").seed_from(tables.read_posts(spark, data_dir), tables.read_comments(spark, data_dir))
    comments = lambda: st.comments.read().groupBy(F.col("link_id").alias("name")).agg(F.count("*").alias("n"))
    before = comments().withColumnRenamed("n", "comments_before")
    seeds = tables.read_seed_table(spark, data_dir).select(to_fullname("post_id").alias("name"))
    broken = work.write(incomplete_threads(st.posts.read(), st.comments.read(), seeds), "incomplete")

    requests = work.write(number_requests(broken, "name", names_per_request), "requests")
    lines = archive.parsed_lines(tables.read_archive(spark, data_dir)).select("name", "record")
    fetched = work.write(lines.join(requests, "name").select("request", "name", "record"), "fetched")
    st.ingest(fetched.select("record"), Selection())

    after = comments().withColumnRenamed("n", "comments_after")
    found = fetched.select("name").distinct().withColumn("found", F.lit(True))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return broken.join(found, "name", "left").join(before, "name", "left").join(after, "name", "left").select(
        F.col("name").alias("fullname"), "post_missing", "parent_missing", F.coalesce("found", F.lit(False)).alias("found"),
        count("comments_before"), count("comments_after"))
