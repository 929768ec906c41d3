"""Each job against a plain DuckDB statement of the same definition."""

import duckdb
import pytest

from tests.compare import assert_same_rows
from threadlens.plans import activity_jobs, ingest_jobs, model_jobs, oracles

TABLES = ("submissions", "comments", "documents", "pages")

CASES = {
    "base_submissions": (model_jobs.base_submissions, oracles.BASE_SUBMISSIONS_SQL),
    "base_comments": (model_jobs.base_comments, oracles.BASE_COMMENTS_SQL),
    "scored_submissions": (model_jobs.scored_submissions, oracles.SCORED_SUBMISSIONS_SQL),
    "thread_tfidf": (model_jobs.thread_tfidf, oracles.THREAD_TFIDF_SQL),
    "thread_tfidf_by_community": (model_jobs.thread_tfidf_by_community,
                                  oracles.THREAD_TFIDF_BY_COMMUNITY_SQL),
    "vocabulary": (model_jobs.vocabulary_table, oracles.VOCABULARY_SQL),
    "community_topics": (model_jobs.community_topics, oracles.COMMUNITY_TOPICS_SQL),
    "top_submissions": (model_jobs.top_submissions, oracles.TOP_SUBMISSIONS_SQL),
    "distinct_median_caps": (model_jobs.distinct_median_caps, oracles.DISTINCT_MEDIAN_CAPS_SQL),
    "check_unique_ids": (ingest_jobs.check_unique_ids, oracles.CHECK_UNIQUE_IDS_SQL),
    "check_not_null_ids": (ingest_jobs.check_not_null_ids, oracles.CHECK_NOT_NULL_IDS_SQL),
    "check_comment_relationships": (ingest_jobs.check_comment_relationships,
                                    oracles.CHECK_COMMENT_RELATIONSHIPS_SQL),
    "load_post_store": (ingest_jobs.load_post_store, oracles.LOAD_POST_STORE_SQL),
    "load_comment_store": (ingest_jobs.load_comment_store, oracles.LOAD_COMMENT_STORE_SQL),
    "filter_text_posts": (model_jobs.filter_text_posts, oracles.FILTER_TEXT_POSTS_SQL),
    "filter_comments": (model_jobs.filter_comments, oracles.FILTER_COMMENTS_SQL),
    "merge_thread_comments": (model_jobs.merge_thread_comments, oracles.MERGE_THREAD_COMMENTS_SQL),
    "build_thread_documents": (model_jobs.build_thread_documents, oracles.BUILD_THREAD_DOCUMENTS_SQL),
    "community_daily_activity": (activity_jobs.community_daily_activity,
                                 oracles.COMMUNITY_DAILY_ACTIVITY_SQL),
    "thread_comment_counts": (activity_jobs.thread_comment_counts, oracles.THREAD_COMMENT_COUNTS_SQL),
    "author_activity": (activity_jobs.author_activity, oracles.AUTHOR_ACTIVITY_SQL),
    "removal_by_community_month": (activity_jobs.removal_by_community_month,
                                   oracles.REMOVAL_BY_COMMUNITY_MONTH_SQL),
    "submitter_participation": (activity_jobs.submitter_participation,
                                oracles.SUBMITTER_PARTICIPATION_SQL),
    "robust_scale_comment_votes": (model_jobs.robust_scale_comment_votes,
                                   oracles.ROBUST_SCALE_COMMENT_VOTES_SQL),
    "minmax_scale_comment_votes": (model_jobs.minmax_scale_comment_votes,
                                   oracles.MINMAX_SCALE_COMMENT_VOTES_SQL),
    "tfidf_documents": (model_jobs.tfidf_documents, oracles.TFIDF_DOCUMENTS_SQL),
    "tfidf_pages": (model_jobs.tfidf_pages, oracles.TFIDF_PAGES_SQL),
    "first_response_latency": (activity_jobs.first_response_latency, oracles.FIRST_RESPONSE_LATENCY_SQL),
    "flair_engagement": (activity_jobs.flair_engagement, oracles.FLAIR_ENGAGEMENT_SQL),
    "moderation_changes": (activity_jobs.moderation_changes, oracles.MODERATION_CHANGES_SQL),
    "comment_ancestry": (activity_jobs.comment_ancestry, oracles.COMMENT_ANCESTRY_SQL),
    "thread_depth_stats": (activity_jobs.thread_depth_stats, oracles.THREAD_DEPTH_STATS_SQL),
    "vocabulary_by_month": (model_jobs.vocabulary_by_month, oracles.VOCABULARY_BY_MONTH_SQL),
    "thread_keywords": (model_jobs.thread_keywords, oracles.THREAD_KEYWORDS_SQL),
    "term_frequency": (model_jobs.term_frequency, oracles.TERM_FREQUENCY_SQL),
    "document_frequency": (model_jobs.document_frequency, oracles.DOCUMENT_FREQUENCY_SQL),
    "data_tests": (model_jobs.data_tests, oracles.DATA_TESTS_SQL),
    "enforce_constraints": (ingest_jobs.enforce_constraints, oracles.ENFORCE_CONSTRAINTS_SQL),
    "scored_submissions_by_community": (model_jobs.scored_submissions_by_community,
                                        oracles.SCORED_SUBMISSIONS_BY_COMMUNITY_SQL),
    "trending_words": (model_jobs.trending_words, oracles.TRENDING_WORDS_SQL),
    "similar_threads_above": (model_jobs.similar_threads_above, oracles.SIMILAR_THREADS_ABOVE_SQL),
}


# sf0.01: the regular tables; odd: a small copy with NULLs, repeated rows and keys.
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def ducks(data_root):
    cons = {}
    for folder in FOLDERS:
        if not (data_root / folder).exists():
            continue
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root / folder}/{t}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, ducks, folder, name):
    if folder not in ducks:
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    assert_same_rows(job(spark, str(data_root / folder)), ducks[folder].execute(sql).df())
