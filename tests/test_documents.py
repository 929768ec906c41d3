"""Piece-wise tokenizing of threads against tokenizing the whole document string."""

import math
import random
import re

from pyspark.sql import functions as F

from threadlens.operators import documents, tfidf

TAG = re.compile(r"<[^>]+>")
TOKEN = re.compile(r"[a-z]{2,}")
ALPHABET = ["ab", "c", "d e", "<", ">", "<x>", " ", "fg<", ">hi", "<>", "\n", "[view", "poll]", "z"]


def make_threads(seed: int, n_threads: int = 60):
    rng = random.Random(seed)
    posts, comments = [], []
    for t in range(n_threads):
        def text():
            return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 6)))
        tid = f"t3_p{t}"
        posts.append((tid, text(), text()))
        for c in range(rng.randint(0, 30)):
            # several comments in the same second and hour, so ordering and chunks matter
            ts = 1_700_000_000 + rng.choice([0, 1, 7200, 7200, 86400 * rng.randint(0, 3)])
            comments.append((f"t1_c{t}_{c}", tid, ts, text()))
    return posts, comments


def expected(posts, comments):
    by_thread = {}
    for cid, tid, ts, body in comments:
        by_thread.setdefault(tid, []).append((ts, cid, body))
    out = {}
    for tid, title, selftext in posts:
        if tid not in by_thread:
            continue
        merged = " ".join(b for _, _, b in sorted(by_thread[tid]))
        doc = f"{title} {selftext} {merged}"
        low = doc.lower()
        if any(m in low for m in ("[deleted]", "[removed]", "[view poll]")):
            continue
        out[tid] = sorted(TOKEN.findall(TAG.sub("", doc).lower()))
    return out


def test_piece_tokens_equal_whole_document_tokens(spark):
    for seed in range(3):
        posts, comments = make_threads(seed)
        p = spark.createDataFrame(posts, "id string, title string, selftext string")
        c = spark.createDataFrame(comments, "id string, submission_id string, ts long, body string") \
            .select("id", "submission_id", F.timestamp_seconds("ts").alias("created_at_utc"), "body")
        units, corpus = documents.thread_units(p, c)
        got_docs = {r["thread"] for r in corpus.collect()}
        want = expected(posts, comments)
        assert got_docs == set(want)
        counts = {}
        for r in units.join(corpus, "thread", "left_semi").collect():
            counts.setdefault(r["thread"], []).extend(r["tokens"])
        for tid in want:
            assert sorted(counts.get(tid, [])) == want[tid], (seed, tid)


def test_term_counts_sum_to_document_length(spark):
    posts, comments = make_threads(11)
    p = spark.createDataFrame(posts, "id string, title string, selftext string")
    c = spark.createDataFrame(comments, "id string, submission_id string, ts long, body string") \
        .select("id", "submission_id", F.timestamp_seconds("ts").alias("created_at_utc"), "body")
    units, corpus = documents.thread_units(p, c)
    terms = tfidf.term_counts(units, "thread").groupBy("thread").agg(F.sum("occurrences").alias("n"))
    want = expected(posts, comments)
    got = {r["thread"]: r["n"] for r in terms.join(corpus, "thread", "left_semi").collect()}
    assert got == {t: len(w) for t, w in want.items() if w}


def test_words_of_large_threads_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(documents, "PIECES_PER_SHARE", 6)
    posts, comments = make_threads(5)
    p = spark.createDataFrame(posts, "id string, title string, selftext string")
    c = spark.createDataFrame(comments, "id string, submission_id string, ts long, body string") \
        .select("id", "submission_id", F.timestamp_seconds("ts").alias("created_at_utc"), "body")
    units, _ = documents.thread_units(p, c)
    assert units.agg(F.max("shares")).first()[0] > 3
    counted = tfidf.document_terms(units, "thread")
    # Documents and words are shuffled once, before there is a row per word.
    assert counted._jdf.queryExecution().executedPlan().toString().split("Generate explode(concat")[0].count("Exchange") == 0
    terms, corpus = (x.collect() for x in tfidf.terms_and_corpus(counted, "thread"))
    want = expected(posts, comments)
    assert sorted(r["thread"] for r in corpus) == sorted(want)
    assert {(r["thread"], r["word"]): r["occurrences"] for r in terms} == {
        (t, w): words.count(w) for t, words in want.items() for w in words}
    assert all(r["words_in_doc"] == len(want[r["thread"]]) for r in terms)


def test_texts_of_one_id_are_one_document(spark):
    texts = [(1, "ab " * 20), (1, "cd " * 20), (2, "ab " * 40), (3, "1 2 3"), (None, "ab " * 40), (4, "[removed] ab")]
    rows = tfidf.tfidf(spark.createDataFrame(texts, "doc_id int, text string"), "doc_id", "text")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "(doc_id" not in "".join(line for line in plan.splitlines() if "Join" in line)  # lengths need no join
    got = {(r["doc_id"], r["word"]): (r["tf"], r["docs_with_word"], round(r["idf"], 9)) for r in rows.collect()}
    assert got == {(1, "ab"): (0.5, 2, round(math.log(4 / 2), 9)), (1, "cd"): (0.5, 1, round(math.log(4), 9)),
                   (2, "ab"): (1.0, 2, round(math.log(4 / 2), 9))}
