"""Approximate jobs against exact answers, within their stated bounds; and
jobs with parameters against plain statements at a fixed parameter."""

import math

import duckdb
import pytest

from threadlens.plans import activity_jobs, ingest_jobs, model_jobs
from tests.compare import assert_same_rows

CURRENT_POSTS = """
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn
    FROM submissions WHERE id IS NOT NULL AND name IS NOT NULL) WHERE rn = 1"""


@pytest.fixture(scope="module")
def duck(sf_mid):
    con = duckdb.connect()
    for t in ("submissions", "comments", "archive_threads", "requested_posts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_mid}/{t}.parquet')")
    return con


def test_distinct_author_estimates_within_five_percent(spark, sf_mid, duck):
    exact = dict(((r[0], str(r[1])), r[2]) for r in duck.execute("""
        SELECT subreddit, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER)) AS DATE) m,
               count(DISTINCT author)
        FROM (SELECT subreddit, created_utc, author FROM submissions
              UNION ALL SELECT subreddit, created_utc, author FROM comments)
        WHERE author IS NOT NULL AND author <> '[deleted]' GROUP BY 1, 2""").fetchall())
    got = {(r.subreddit, str(r.month)): r.authors_estimate
           for r in activity_jobs.approx_distinct_authors(spark, sf_mid).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, k


def test_top_word_counts_within_bounds(spark, sf_mid, duck):
    from threadlens.functions.text import STOP_WORDS

    stop = ", ".join(f"'{w}'" for w in STOP_WORDS)
    counts = dict(duck.execute(f"""
        WITH cur AS ({CURRENT_POSTS.replace('submissions', 'comments').replace(
            'name IS NOT NULL', 'name IS NOT NULL AND link_id IS NOT NULL AND parent_id IS NOT NULL')}),
        toks AS (SELECT unnest(regexp_extract_all(
                   lower(replace(regexp_replace(body, '<[^>]+>', '', 'g'), 'İ', 'i' || chr(775))),
                   '[a-z]{{2,}}')) AS w
                 FROM cur WHERE body IS NOT NULL AND NOT contains(lower(body), '[deleted]')
                   AND NOT contains(lower(body), '[removed]'))
        SELECT w, count(*) FROM toks WHERE w NOT IN ({stop}) GROUP BY w""").fetchall())
    total = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[49]
    got = {r.word: r.count_estimate for r in activity_jobs.approx_top_words(spark, sf_mid).collect()}
    assert len(got) == 50
    for w, c in got.items():
        assert abs(c - counts[w]) <= 0.001 * total
    for w, c in counts.items():
        if c > kth + 0.002 * total:
            assert w in got


def test_sketched_caps_within_one_percent_of_rank(spark, sf_mid, duck):
    row = model_jobs.approx_distinct_median_caps(spark, sf_mid).first()
    for col, value in (("ups", row.upvotes_q50), ("num_comments", row.n_comments_q50)):
        vals = [r[0] for r in duck.execute(
            f"SELECT DISTINCT {col} FROM ({CURRENT_POSTS}) WHERE {col} IS NOT NULL ORDER BY 1").fetchall()]
        n = len(vals)
        assert value in vals
        assert abs(vals.index(value) + 1 - math.ceil(n / 2)) <= math.ceil(0.01 * n)


def test_sketched_scores_keep_the_law(spark, sf_mid):
    rows = model_jobs.approx_scored_submissions(spark, sf_mid).collect()
    caps = {r.upvotes_capped for r in rows if r.upvotes is not None and r.upvotes_capped != r.upvotes}
    assert len(caps) <= 1
    by_comments = {}
    for r in rows:
        if r.score_adjusted is not None:
            assert 0.0 <= r.score_adjusted <= 1.0
            by_comments.setdefault(r.num_comments, []).append((r.upvotes, r.score_adjusted))
    for pairs in by_comments.values():
        pairs.sort()
        for (u1, s1), (u2, s2) in zip(pairs, pairs[1:]):
            assert s2 >= s1 - 1e-12


def test_upsert_matches_statement(spark, sf_mid, duck):
    t = duck.execute("SELECT CAST(quantile_disc(retrieved_on, 0.5) AS BIGINT) FROM submissions").fetchone()[0]
    want = duck.execute(f"""
        WITH s AS (SELECT * FROM submissions WHERE name IS NOT NULL),
        store AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) rn
                  FROM s WHERE retrieved_on < {t}) WHERE rn = 1),
        batch AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) rn
                  FROM s WHERE retrieved_on >= {t}) WHERE rn = 1)
        SELECT * FROM store WHERE id NOT IN (SELECT id FROM batch) UNION ALL SELECT * FROM batch""").df()
    assert_same_rows(ingest_jobs.upsert_by_key(spark, sf_mid, cutoff=t), want)


def test_search_matches_statement(spark, sf_mid, duck):
    want = duck.execute("""
        SELECT json_extract_string(record, '$.name') AS fullname,
               min(CAST(floor(CAST(json_extract(record, '$.created_utc') AS DOUBLE)) AS BIGINT)) AS created_utc
        FROM (SELECT DISTINCT record FROM archive_threads)
        WHERE json_extract_string(record, '$.subreddit') = 'dataforge'
          AND CAST(json_extract(record, '$.created_utc') AS DOUBLE) >= 1672531200
          AND CAST(json_extract(record, '$.created_utc') AS DOUBLE) < 1688169600
          AND json_extract_string(record, '$.name') IS NOT NULL
        GROUP BY 1""").df()
    got = ingest_jobs.search_submissions(spark, sf_mid, community="dataforge",
                                         start="2023-01-01", end="2023-07-01")
    assert len(want) > 0
    assert_same_rows(got, want)


def test_seed_lookup_matches_statement(spark, sf_mid, duck):
    want = duck.execute("""
        SELECT DISTINCT json_extract_string(record, '$.name') AS name, record FROM archive_threads
        WHERE json_extract_string(record, '$.name') IN (SELECT 't3_' || post_id FROM requested_posts)""").df()
    assert_same_rows(ingest_jobs.lookup_by_ids(spark, sf_mid), want)
