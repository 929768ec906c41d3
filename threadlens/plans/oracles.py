"""DuckDB statements that restate the model definitions in plain SQL.

They run over views named after the input tables (`submissions`, `comments`,
...) and serve as independent test oracles for the Spark jobs: each builds the
thread document as one string, with no piece-wise shortcuts. DuckDB lower-cases
the dotted capital I to a plain i, while full Unicode case mapping (Spark,
Python) gives i plus a combining dot; the statements apply the full mapping.
"""

from threadlens.functions.text import STOP_WORDS

CURRENT_POSTS = """
current_posts AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS _rn
    FROM submissions WHERE id IS NOT NULL AND name IS NOT NULL)
  WHERE _rn = 1)"""

CURRENT_COMMENTS = """
current_comments AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS _rn
    FROM comments
    WHERE id IS NOT NULL AND name IS NOT NULL AND link_id IS NOT NULL AND parent_id IS NOT NULL)
  WHERE _rn = 1)"""

BASE_SUBMISSIONS = """
base_submissions AS (
  SELECT name AS id, archived, author_fullname AS author_id, author AS author_name,
         author_flair_text, make_timestamp(created_utc * 1000000) AS created_at_utc,
         CAST(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS DATE) AS creation_date,
         domain, is_self, link_flair_text, link_flair_type, num_comments, num_crossposts,
         'https://www.example.com' || permalink AS submission_url, ups AS upvotes, upvote_ratio,
         selftext, subreddit_subscribers, title, url,
         subreddit AS _subreddit, created_utc AS _created_utc
  FROM current_posts)"""

BASE_COMMENTS = """
base_comments AS (
  SELECT name AS id, archived, author_fullname AS author_id, author AS author_name,
         author_flair_text, body, make_timestamp(created_utc * 1000000) AS created_at_utc,
         CAST(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS DATE) AS creation_date,
         distinguished, is_submitter, link_id AS submission_id, parent_id,
         'https://www.example.com' || permalink AS url, ups AS upvotes,
         subreddit AS _subreddit, created_utc AS _created_utc
  FROM current_comments)"""


def nearest_rank_sql(value: str, relation: str, q: str, distinct: bool = False) -> str:
    """Scalar subquery: value at position ceil(q * n) of the ascending values."""
    src = f"SELECT DISTINCT {value} AS v FROM {relation} WHERE {value} IS NOT NULL" if distinct \
        else f"SELECT {value} AS v FROM {relation} WHERE {value} IS NOT NULL"
    return (f"(SELECT v FROM (SELECT v, row_number() OVER (ORDER BY v) AS r, count(*) OVER () AS n "
            f"FROM ({src})) WHERE r = CAST(ceil(n * {q}) AS BIGINT))")


SCORED = f"""
caps AS (
  SELECT {nearest_rank_sql('upvotes', 'base_submissions', '0.5', True)} AS up_cap,
         {nearest_rank_sql('num_comments', 'base_submissions', '0.5', True)} AS nc_cap),
capped AS (
  SELECT b.*,
         CASE WHEN b.upvotes >= c.up_cap THEN c.up_cap ELSE b.upvotes END AS upvotes_capped,
         CASE WHEN b.num_comments >= c.nc_cap THEN c.nc_cap ELSE b.num_comments END AS n_comments_capped
  FROM base_submissions b CROSS JOIN caps c),
quart AS (
  SELECT {nearest_rank_sql('upvotes_capped', 'capped', '0.25')} AS u25,
         {nearest_rank_sql('upvotes_capped', 'capped', '0.5')} AS u50,
         {nearest_rank_sql('upvotes_capped', 'capped', '0.75')} AS u75,
         {nearest_rank_sql('n_comments_capped', 'capped', '0.25')} AS c25,
         {nearest_rank_sql('n_comments_capped', 'capped', '0.5')} AS c50,
         {nearest_rank_sql('n_comments_capped', 'capped', '0.75')} AS c75),
rescaled AS (
  SELECT capped.*,
         (upvotes_capped - u50) / CASE WHEN u75 = u25 THEN 1.0 ELSE CAST(u75 - u25 AS DOUBLE) END
           AS upvotes_rescaled,
         (n_comments_capped - c50) / CASE WHEN c75 = c25 THEN 1.0 ELSE CAST(c75 - c25 AS DOUBLE) END
           AS n_comments_rescaled
  FROM capped CROSS JOIN quart),
mm AS (
  SELECT min(upvotes_rescaled) AS ulo, max(upvotes_rescaled) AS uhi,
         min(n_comments_rescaled) AS clo, max(n_comments_rescaled) AS chi FROM rescaled),
scored_submissions AS (
  SELECT r.* EXCLUDE (_subreddit, _created_utc),
         CASE WHEN upvotes_rescaled IS NULL THEN NULL WHEN uhi = ulo THEN 0.0
              ELSE (upvotes_rescaled - ulo) / (uhi - ulo) END AS upvotes_minmax,
         CASE WHEN n_comments_rescaled IS NULL THEN NULL WHEN chi = clo THEN 0.0
              ELSE (n_comments_rescaled - clo) / (chi - clo) END AS n_comments_minmax,
         (upvotes_minmax + n_comments_minmax) / 2 AS score_adjusted
  FROM rescaled r CROSS JOIN mm)"""

STOP_LIST_SQL = "(" + ", ".join(f"'{w}'" for w in STOP_WORDS) + ")"

THREAD_DOCS = """
text_posts AS (
  SELECT id, title, selftext, _subreddit, _created_utc FROM base_submissions
  WHERE is_self AND selftext IS NOT NULL
    AND NOT (contains(lower(selftext), '[deleted]') OR contains(lower(selftext), '[removed]')
             OR contains(lower(selftext), '[view poll]'))),
live_comments AS (
  SELECT id, submission_id, created_at_utc, body FROM base_comments
  WHERE body IS NOT NULL
    AND NOT (contains(lower(body), '[deleted]') OR contains(lower(body), '[removed]')
             OR contains(lower(body), '*i am a bot'))),
merged AS (
  SELECT submission_id, count(*) AS n_comments,
         string_agg(body, ' ' ORDER BY created_at_utc, id) AS body
  FROM live_comments GROUP BY submission_id),
documents AS (
  SELECT p.id AS submission_id, p._subreddit, p._created_utc,
         p.title || ' ' || p.selftext || ' ' || m.body AS document
  FROM text_posts p JOIN merged m ON p.id = m.submission_id
  WHERE NOT (contains(lower(p.title || ' ' || p.selftext || ' ' || m.body), '[deleted]')
          OR contains(lower(p.title || ' ' || p.selftext || ' ' || m.body), '[removed]')
          OR contains(lower(p.title || ' ' || p.selftext || ' ' || m.body), '[view poll]'))),
tokenized AS (
  SELECT submission_id, _subreddit, _created_utc,
         regexp_extract_all(lower(replace(regexp_replace(document, '<[^>]+>', '', 'g'), 'İ', 'i' || chr(775))),
                            '[a-z]{2,}') AS words
  FROM documents)"""


def tfidf_sql(group: str | None = None) -> str:
    """Thread TF-IDF rows (optionally one corpus per `group` expression)."""
    g = f"{group} AS grp" if group else "1 AS grp"
    return f"""
docs_g AS (SELECT *, {g} FROM tokenized),
n_docs AS (SELECT grp, count(*) AS n FROM docs_g GROUP BY grp),
kept AS (SELECT * FROM docs_g WHERE len(words) > 30),
terms AS (
  SELECT grp, submission_id, word, count(*) AS occ, any_value(len(words)) AS words_in_doc
  FROM (SELECT grp, submission_id, words, unnest(words) AS word FROM kept)
  GROUP BY grp, submission_id, word),
dfreq AS (SELECT grp, word, count(*) AS docs_with_word FROM terms GROUP BY grp, word),
tfidf_rows AS (
  SELECT t.grp, t.submission_id, t.word, t.occ / t.words_in_doc AS tf, d.docs_with_word,
         ln(n.n / d.docs_with_word) AS idf, (t.occ / t.words_in_doc) * ln(n.n / d.docs_with_word) AS tfidf
  FROM terms t JOIN dfreq d USING (grp, word) JOIN n_docs n USING (grp)
  WHERE t.word NOT IN {STOP_LIST_SQL})"""


def model_sql(*tail: str) -> str:
    parts = [CURRENT_POSTS, CURRENT_COMMENTS, BASE_SUBMISSIONS, BASE_COMMENTS] + list(tail)
    return "WITH " + ",".join(parts) + "\n"


def _current(*tail: str) -> str:
    return "WITH " + ",".join([CURRENT_POSTS, CURRENT_COMMENTS] + list(tail)) + "\n"


BASE_POST_COLUMNS = (
    "id, archived, author_id, author_name, author_flair_text, created_at_utc, creation_date, "
    "domain, is_self, link_flair_text, link_flair_type, num_comments, num_crossposts, "
    "submission_url, upvotes, upvote_ratio, selftext, subreddit_subscribers, title, url"
)
BASE_COMMENT_COLUMNS = (
    "id, archived, author_id, author_name, author_flair_text, body, created_at_utc, "
    "creation_date, distinguished, is_submitter, submission_id, parent_id, url, upvotes"
)

BASE_SUBMISSIONS_SQL = model_sql() + f"SELECT {BASE_POST_COLUMNS} FROM base_submissions"
BASE_COMMENTS_SQL = model_sql() + f"SELECT {BASE_COMMENT_COLUMNS} FROM base_comments"

SCORED_SUBMISSIONS_SQL = model_sql(SCORED) + "SELECT * FROM scored_submissions"

THREAD_TFIDF_SQL = model_sql(THREAD_DOCS, tfidf_sql()) + (
    "SELECT submission_id, word, tf, docs_with_word, idf, tfidf FROM tfidf_rows")

THREAD_TFIDF_BY_COMMUNITY_SQL = model_sql(THREAD_DOCS, tfidf_sql("_subreddit")) + (
    "SELECT grp AS subreddit, submission_id, word, tf, docs_with_word, idf, tfidf FROM tfidf_rows")

_VOCAB = """
vocab AS (
  SELECT t.word, any_value(t.docs_with_word) AS docs_with_word,
         round(avg(t.tfidf * s.score_adjusted * t.docs_with_word), 3) AS word_score
  FROM tfidf_rows t LEFT JOIN scored_submissions s ON t.submission_id = s.id
  GROUP BY t.word)"""

VOCABULARY_SQL = model_sql(SCORED, THREAD_DOCS, tfidf_sql(), _VOCAB) + "SELECT * FROM vocab"

COMMUNITY_TOPICS_SQL = model_sql(SCORED, THREAD_DOCS, tfidf_sql(), _VOCAB) + """
SELECT CAST(row_number() OVER (ORDER BY word_score DESC, word) AS INTEGER) AS rank,
       word, docs_with_word, word_score
FROM vocab WHERE word_score IS NOT NULL
ORDER BY word_score DESC, word LIMIT 25"""

TOP_SUBMISSIONS_SQL = model_sql(SCORED) + """
SELECT CAST(row_number() OVER (ORDER BY upvotes DESC, id) AS INTEGER) AS rank,
       id, title, upvotes, num_comments, score_adjusted
FROM scored_submissions WHERE upvotes IS NOT NULL
ORDER BY upvotes DESC, id LIMIT 20"""

DISTINCT_MEDIAN_CAPS_SQL = model_sql() + f"""
SELECT CAST({nearest_rank_sql('upvotes', 'base_submissions', '0.5', True)} AS INTEGER) AS upvotes_q50,
       CAST({nearest_rank_sql('num_comments', 'base_submissions', '0.5', True)} AS INTEGER)
         AS n_comments_q50"""

CHECK_UNIQUE_IDS_SQL = model_sql() + """
SELECT 'submissions' AS relation, id, count(*) AS n FROM base_submissions
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'comments' AS relation, id, count(*) AS n FROM base_comments
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

CHECK_NOT_NULL_IDS_SQL = """
SELECT 'submissions' AS relation, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS null_rows
FROM submissions
UNION ALL SELECT 'comments', 'name', count(*) FILTER (WHERE name IS NULL) FROM comments
UNION ALL SELECT 'comments', 'link_id', count(*) FILTER (WHERE link_id IS NULL) FROM comments
UNION ALL SELECT 'comments', 'parent_id', count(*) FILTER (WHERE parent_id IS NULL) FROM comments"""

CHECK_COMMENT_RELATIONSHIPS_SQL = _current() + """
SELECT c.name AS id, c.link_id AS submission_id FROM current_comments c
WHERE NOT EXISTS (SELECT 1 FROM submissions s WHERE s.name IS NOT NULL AND s.name = c.link_id)"""

LOAD_POST_STORE_SQL = _current() + "SELECT * FROM current_posts"
LOAD_COMMENT_STORE_SQL = _current() + "SELECT * FROM current_comments"

FILTER_TEXT_POSTS_SQL = model_sql(THREAD_DOCS) + "SELECT id, title, selftext FROM text_posts"
FILTER_COMMENTS_SQL = model_sql(THREAD_DOCS) + (
    "SELECT id, submission_id, created_at_utc, body FROM live_comments")
MERGE_THREAD_COMMENTS_SQL = model_sql(THREAD_DOCS) + "SELECT submission_id, n_comments, body FROM merged"
BUILD_THREAD_DOCUMENTS_SQL = model_sql(THREAD_DOCS) + "SELECT submission_id, document FROM documents"

COMMUNITY_DAILY_ACTIVITY_SQL = _current() + """
SELECT subreddit, day, sum(is_post) AS posts, sum(1 - is_post) AS comments,
       count(DISTINCT CASE WHEN author IS NOT NULL AND author <> '[deleted]' THEN author END) AS authors
FROM (
  SELECT subreddit, CAST(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS DATE) AS day,
         author, 1 AS is_post FROM current_posts
  UNION ALL
  SELECT subreddit, CAST(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS DATE),
         author, 0 FROM current_comments)
GROUP BY subreddit, day"""

THREAD_COMMENT_COUNTS_SQL = _current() + """
SELECT p.name AS id, p.num_comments AS reported, coalesce(c.stored, 0) AS stored,
       coalesce(c.live, 0) AS live, p.num_comments - coalesce(c.stored, 0) AS gap
FROM current_posts p LEFT JOIN (
  SELECT link_id, count(*) AS stored,
         count(*) FILTER (WHERE body IS NOT NULL AND NOT contains(lower(body), '[deleted]')
                          AND NOT contains(lower(body), '[removed]')) AS live
  FROM current_comments GROUP BY link_id) c ON c.link_id = p.name"""

AUTHOR_ACTIVITY_SQL = _current() + """
SELECT author, sum(is_post) AS posts, sum(1 - is_post) AS comments,
       coalesce(sum(ups) FILTER (WHERE is_post = 1), 0) AS post_ups,
       coalesce(sum(ups) FILTER (WHERE is_post = 0), 0) AS comment_ups,
       count(DISTINCT subreddit) AS communities, min(created_utc) AS first_seen,
       max(created_utc) AS last_seen
FROM (
  SELECT author, subreddit, created_utc, ups, 1 AS is_post FROM current_posts
  UNION ALL SELECT author, subreddit, created_utc, ups, 0 FROM current_comments)
WHERE author IS NOT NULL AND author <> '[deleted]'
GROUP BY author"""

REMOVAL_BY_COMMUNITY_MONTH_SQL = _current() + """
SELECT subreddit, month, sum(is_post) AS posts, sum(is_post * gone) AS posts_gone,
       sum(1 - is_post) AS comments, sum((1 - is_post) * gone) AS comments_gone,
       (sum(is_post * gone) + sum((1 - is_post) * gone)) / count(*) AS gone_share
FROM (
  SELECT subreddit,
         date_trunc('month', DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER)) AS month,
         1 AS is_post,
         CASE WHEN contains(lower(selftext), '[deleted]') OR contains(lower(selftext), '[removed]')
              THEN 1 ELSE 0 END AS gone
  FROM current_posts
  UNION ALL
  SELECT subreddit,
         date_trunc('month', DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER)),
         0,
         CASE WHEN contains(lower(body), '[deleted]') OR contains(lower(body), '[removed]')
              THEN 1 ELSE 0 END
  FROM current_comments)
GROUP BY subreddit, month"""

SUBMITTER_PARTICIPATION_SQL = _current() + """
SELECT subreddit, count(*) AS comments,
       count(*) FILTER (WHERE is_submitter) AS by_submitter,
       count(*) FILTER (WHERE distinguished = 'moderator') AS by_moderator,
       count(*) FILTER (WHERE contains(lower(body), '*i am a bot')) AS bot_notices,
       count(DISTINCT link_id) AS threads,
       count(DISTINCT link_id) FILTER (WHERE is_submitter) AS threads_with_submitter
FROM current_comments GROUP BY subreddit"""

ROBUST_SCALE_COMMENT_VOTES_SQL = _current() + f"""
SELECT id, ups,
       (ups - {nearest_rank_sql('ups', 'current_comments', '0.5')})
       / CASE WHEN {nearest_rank_sql('ups', 'current_comments', '0.75')}
                 = {nearest_rank_sql('ups', 'current_comments', '0.25')} THEN 1.0
              ELSE CAST({nearest_rank_sql('ups', 'current_comments', '0.75')}
                        - {nearest_rank_sql('ups', 'current_comments', '0.25')} AS DOUBLE) END
         AS ups_rescaled
FROM current_comments"""

MINMAX_SCALE_COMMENT_VOTES_SQL = _current() + """
SELECT id, ups,
       CASE WHEN ups IS NULL THEN NULL WHEN hi = lo THEN 0.0
            ELSE (ups - lo) / CAST(hi - lo AS DOUBLE) END AS ups_minmax
FROM current_comments CROSS JOIN (SELECT min(ups) AS lo, max(ups) AS hi FROM current_comments)"""


def single_text_tfidf_sql(relation: str, key: str, text: str) -> str:
    """The TF-IDF definition over a relation with one text per row."""
    return f"""
WITH docs AS (
  SELECT {key} AS doc,
         regexp_extract_all(lower(replace(regexp_replace({text}, '<[^>]+>', '', 'g'), 'İ', 'i' || chr(775))),
                            '[a-z]{{2,}}') AS words
  FROM {relation}
  WHERE {text} IS NOT NULL AND NOT (contains(lower({text}), '[deleted]')
        OR contains(lower({text}), '[removed]') OR contains(lower({text}), '[view poll]'))),
n_docs AS (SELECT count(*) AS n FROM docs),
terms AS (
  SELECT doc, word, count(*) AS occ, any_value(len(words)) AS words_in_doc
  FROM (SELECT doc, words, unnest(words) AS word FROM docs WHERE len(words) > 30)
  GROUP BY doc, word),
dfreq AS (SELECT word, count(*) AS docs_with_word FROM terms GROUP BY word)
SELECT t.doc AS {key}, t.word, t.occ / t.words_in_doc AS tf, d.docs_with_word,
       ln(n.n / d.docs_with_word) AS idf, (t.occ / t.words_in_doc) * ln(n.n / d.docs_with_word) AS tfidf
FROM terms t JOIN dfreq d USING (word) CROSS JOIN n_docs n
WHERE t.word NOT IN {STOP_LIST_SQL}"""


TFIDF_DOCUMENTS_SQL = single_text_tfidf_sql("documents", "doc_id", "text")
TFIDF_PAGES_SQL = single_text_tfidf_sql("pages", "page_id", "html")


FIRST_RESPONSE_LATENCY_SQL = _current() + """
, lat AS (
  SELECT p.subreddit, min(c.created_utc) - p.created_utc AS latency
  FROM current_posts p LEFT JOIN current_comments c ON c.link_id = p.name
  GROUP BY p.name, p.subreddit, p.created_utc),
ranked AS (
  SELECT subreddit, latency,
         row_number() OVER (PARTITION BY subreddit ORDER BY latency) AS r,
         count(latency) OVER (PARTITION BY subreddit) AS n
  FROM lat WHERE latency IS NOT NULL)
SELECT l.subreddit, count(l.latency) AS answered, count(*) - count(l.latency) AS unanswered,
       (SELECT latency FROM ranked r WHERE r.subreddit = l.subreddit AND r.r = ceil(r.n * 0.5))
         AS median_latency,
       (SELECT latency FROM ranked r WHERE r.subreddit = l.subreddit AND r.r = ceil(r.n * 0.9))
         AS p90_latency
FROM lat l GROUP BY l.subreddit HAVING count(l.latency) > 0"""

FLAIR_ENGAGEMENT_SQL = model_sql(SCORED) + """
, f AS (
  SELECT CASE WHEN trim(link_flair_text) IS NULL OR trim(link_flair_text) = '' THEN '(none)'
              ELSE trim(link_flair_text) END AS flair, score_adjusted, upvotes
  FROM scored_submissions),
ranked AS (
  SELECT flair, upvotes, row_number() OVER (PARTITION BY flair ORDER BY upvotes) AS r,
         count(upvotes) OVER (PARTITION BY flair) AS n
  FROM f WHERE upvotes IS NOT NULL)
SELECT flair, count(*) AS posts, count(score_adjusted) AS scored, avg(score_adjusted) AS mean_score,
       (SELECT upvotes FROM ranked r WHERE r.flair = f.flair AND r.r = ceil(r.n * 0.5)) AS median_upvotes
FROM f GROUP BY flair"""

MODERATION_CHANGES_SQL = """
WITH fetches AS (
  SELECT DISTINCT 'post' AS kind, id, retrieved_on,
         CASE WHEN selftext IS NULL THEN NULL
              ELSE contains(lower(selftext), '[deleted]') OR contains(lower(selftext), '[removed]') END AS gone
  FROM submissions WHERE id IS NOT NULL
  UNION
  SELECT DISTINCT 'comment', id, retrieved_on,
         CASE WHEN body IS NULL THEN NULL
              ELSE contains(lower(body), '[deleted]') OR contains(lower(body), '[removed]') END
  FROM comments WHERE id IS NOT NULL),
g AS (
  SELECT kind, id,
         (SELECT min(b.retrieved_on) FROM fetches b
          WHERE b.kind = a.kind AND b.id = a.id AND b.gone
            AND b.retrieved_on > (SELECT min(c.retrieved_on) FROM fetches c
                                  WHERE c.kind = a.kind AND c.id = a.id AND NOT c.gone)) AS first_gone
  FROM (SELECT DISTINCT kind, id FROM fetches) a)
SELECT g.kind, g.id,
       (SELECT max(f.retrieved_on) FROM fetches f
        WHERE f.kind = g.kind AND f.id = g.id AND NOT f.gone AND f.retrieved_on < g.first_gone) AS last_live,
       g.first_gone
FROM g WHERE g.first_gone IS NOT NULL"""

COMMENT_ANCESTRY_SQL = "WITH RECURSIVE" + _current()[len("WITH"):] + """
, walk AS (
  SELECT name AS id, parent_id AS next, 1 AS depth, name AS top, 0 AS hops
  FROM current_comments
  UNION ALL
  SELECT w.id, c.parent_id, w.depth + 1, c.name, w.hops + 1
  FROM walk w JOIN current_comments c ON w.next = c.name
  WHERE w.next LIKE 't1_%' AND w.hops <= (SELECT count(*) FROM current_comments)),
ends AS (
  SELECT id, arg_max(next, depth) AS last_next, max(depth) AS depth, arg_max(top, depth) AS top
  FROM walk GROUP BY id)
SELECT id,
       CASE WHEN last_next LIKE 't3_%' THEN depth END AS depth,
       CASE WHEN last_next LIKE 't3_%' THEN top END AS top_comment,
       CASE WHEN last_next LIKE 't3_%' THEN last_next END AS root
FROM ends"""

THREAD_DEPTH_STATS_SQL = COMMENT_ANCESTRY_SQL.replace("\nSELECT id,\n", "\n, anc AS (SELECT id,\n", 1) + """)
SELECT root, count(*) AS comments, max(depth) AS max_depth,
       count(*) FILTER (WHERE depth = 1) AS top_level, count(DISTINCT top_comment) AS branches,
       min(id) FILTER (WHERE depth = max_d) AS deepest_comment
FROM (SELECT *, max(depth) OVER (PARTITION BY root) AS max_d FROM anc WHERE root IS NOT NULL)
GROUP BY root"""

VOCABULARY_BY_MONTH_SQL = model_sql(
    SCORED, THREAD_DOCS,
    tfidf_sql("date_trunc('month', DATE '1970-01-01' + CAST(floor(_created_utc / 86400) AS INTEGER))"),
) + """
SELECT CAST(t.grp AS DATE) AS month, t.word, any_value(t.docs_with_word) AS docs_with_word,
       round(avg(t.tfidf * s.score_adjusted * t.docs_with_word), 3) AS word_score
FROM tfidf_rows t LEFT JOIN scored_submissions s ON t.submission_id = s.id
GROUP BY t.grp, t.word"""

THREAD_KEYWORDS_SQL = model_sql(THREAD_DOCS, tfidf_sql()) + """
SELECT submission_id, CAST(rank AS INTEGER) AS rank, word, tfidf FROM (
  SELECT submission_id, word, tfidf,
         row_number() OVER (PARTITION BY submission_id ORDER BY tfidf DESC, word) AS rank
  FROM tfidf_rows)
WHERE rank <= 5"""

TERM_FREQUENCY_SQL = model_sql(THREAD_DOCS) + """
SELECT submission_id, word, count(*) AS occurrences, CAST(any_value(len(words)) AS INTEGER) AS words_in_doc,
       count(*) / any_value(len(words)) AS tf
FROM (SELECT submission_id, words, unnest(words) AS word FROM tokenized WHERE len(words) > 30)
GROUP BY submission_id, word"""

DOCUMENT_FREQUENCY_SQL = model_sql(THREAD_DOCS) + """
SELECT word, count(DISTINCT submission_id) AS docs_with_word,
       ln((SELECT count(*) FROM tokenized) / count(DISTINCT submission_id)) AS idf
FROM (SELECT submission_id, unnest(words) AS word FROM tokenized WHERE len(words) > 30)
GROUP BY word"""

DATA_TESTS_SQL = model_sql() + """
SELECT 'unique_submission_id' AS test, id, CAST(count(*) AS VARCHAR) AS detail FROM base_submissions
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'not_null_submission_id', NULL, NULL FROM base_submissions WHERE id IS NULL
UNION ALL SELECT 'unique_comment_id', id, CAST(count(*) AS VARCHAR) FROM base_comments
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'not_null_comment_id', NULL, NULL FROM base_comments WHERE id IS NULL
UNION ALL SELECT 'comment_post_relationship', c.id, c.submission_id FROM base_comments c
WHERE c.submission_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM base_submissions p WHERE p.id = c.submission_id)"""


def _violations_sql(table: str, required: tuple[str, ...]) -> str:
    nulls = " UNION ".join(
        f"SELECT DISTINCT '{table}' AS table_name, id, retrieved_on, 'null_{c}' AS reason "
        f"FROM {table} WHERE {c} IS NULL" for c in required)
    conflicts = (f"SELECT '{table}', id, retrieved_on, 'key_conflict' FROM (SELECT DISTINCT * FROM {table}) "
                 f"WHERE id IS NOT NULL GROUP BY id, retrieved_on HAVING count(*) > 1")
    return f"{nulls} UNION ALL {conflicts}"


ENFORCE_CONSTRAINTS_SQL = (_violations_sql("submissions", ("id", "name")) + " UNION ALL "
                           + _violations_sql("comments", ("id", "name", "link_id", "parent_id")))


def _group_ranks_sql(relation: str, group: str, value: str, prefix: str) -> str:
    """Per group: nearest-rank q25, q50, q75 of `value` over rows, and min and max."""
    return f"""(
  SELECT {group}, min(CASE WHEN r = ceil(n * 0.25) THEN v END) AS {prefix}25,
         min(CASE WHEN r = ceil(n * 0.5) THEN v END) AS {prefix}50,
         min(CASE WHEN r = ceil(n * 0.75) THEN v END) AS {prefix}75,
         min(v) AS {prefix}lo, max(v) AS {prefix}hi
  FROM (SELECT {group}, {value} AS v, row_number() OVER (PARTITION BY {group} ORDER BY {value}) AS r,
               count({value}) OVER (PARTITION BY {group}) AS n
        FROM {relation} WHERE {value} IS NOT NULL)
  GROUP BY {group})"""


SCORED_SUBMISSIONS_BY_COMMUNITY_SQL = model_sql() + f"""
, b AS (SELECT id, upvotes, num_comments, _subreddit AS subreddit FROM base_submissions),
dist AS (
  SELECT subreddit, 'up' AS f, upvotes AS v FROM b WHERE upvotes IS NOT NULL GROUP BY subreddit, upvotes
  UNION ALL
  SELECT subreddit, 'nc', num_comments FROM b WHERE num_comments IS NOT NULL GROUP BY subreddit, num_comments),
caps AS (
  SELECT subreddit, f, v FROM (
    SELECT *, row_number() OVER (PARTITION BY subreddit, f ORDER BY v) AS r,
           count(*) OVER (PARTITION BY subreddit, f) AS n FROM dist)
  WHERE r = ceil(n * 0.5)),
capped AS (
  SELECT b.*, CASE WHEN b.upvotes >= cu.v THEN cu.v ELSE b.upvotes END AS upvotes_capped,
         CASE WHEN b.num_comments >= cn.v THEN cn.v ELSE b.num_comments END AS n_comments_capped
  FROM b LEFT JOIN caps cu ON cu.subreddit = b.subreddit AND cu.f = 'up'
         LEFT JOIN caps cn ON cn.subreddit = b.subreddit AND cn.f = 'nc'),
qu AS {_group_ranks_sql('capped', 'subreddit', 'upvotes_capped', 'u')},
qc AS {_group_ranks_sql('capped', 'subreddit', 'n_comments_capped', 'c')},
scaled AS (
  SELECT capped.*,
         (upvotes_capped - u50) / CASE WHEN u75 = u25 THEN 1.0 ELSE CAST(u75 - u25 AS DOUBLE) END AS ur,
         (ulo - u50) / CASE WHEN u75 = u25 THEN 1.0 ELSE CAST(u75 - u25 AS DOUBLE) END AS urlo,
         (uhi - u50) / CASE WHEN u75 = u25 THEN 1.0 ELSE CAST(u75 - u25 AS DOUBLE) END AS urhi,
         (n_comments_capped - c50) / CASE WHEN c75 = c25 THEN 1.0 ELSE CAST(c75 - c25 AS DOUBLE) END AS cr,
         (clo - c50) / CASE WHEN c75 = c25 THEN 1.0 ELSE CAST(c75 - c25 AS DOUBLE) END AS crlo,
         (chi - c50) / CASE WHEN c75 = c25 THEN 1.0 ELSE CAST(c75 - c25 AS DOUBLE) END AS crhi
  FROM capped LEFT JOIN qu USING (subreddit) LEFT JOIN qc USING (subreddit))
SELECT subreddit, id, upvotes_capped, n_comments_capped,
       ((CASE WHEN ur IS NULL THEN NULL WHEN urhi = urlo THEN 0.0 ELSE (ur - urlo) / (urhi - urlo) END)
        + (CASE WHEN cr IS NULL THEN NULL WHEN crhi = crlo THEN 0.0 ELSE (cr - crlo) / (crhi - crlo) END)) / 2
         AS score_adjusted
FROM scaled"""


TRENDING_WORDS_SQL = model_sql(
    THREAD_DOCS,
    tfidf_sql("date_trunc('month', DATE '1970-01-01' + CAST(floor(_created_utc / 86400) AS INTEGER))"),
) + """
, cur AS (
  SELECT DISTINCT t.grp AS month, t.word, t.docs_with_word, t.docs_with_word / n.n AS share
  FROM tfidf_rows t JOIN n_docs n USING (grp)),
r AS (
  SELECT c.month, c.word, c.share, coalesce(p.share, 0.0) AS previous_share,
         c.share - coalesce(p.share, 0.0) AS rise
  FROM cur c LEFT JOIN cur p ON p.word = c.word AND p.month = c.month - INTERVAL 1 MONTH
  WHERE c.docs_with_word >= 5 AND (c.month - INTERVAL 1 MONTH) IN (SELECT grp FROM n_docs))
SELECT CAST(month AS DATE) AS month, CAST(rank AS INTEGER) AS rank, word, share, previous_share, rise
FROM (SELECT *, row_number() OVER (PARTITION BY month ORDER BY rise DESC, word) AS rank FROM r)
WHERE rank <= 20"""


SIMILAR_THREADS_ABOVE_SQL = model_sql(THREAD_DOCS, tfidf_sql()) + """
, nz AS (SELECT submission_id, word, tfidf FROM tfidf_rows WHERE tfidf <> 0),
norms AS (SELECT submission_id, sqrt(sum(tfidf * tfidf)) AS norm FROM nz GROUP BY submission_id),
unit AS (SELECT nz.submission_id, word, tfidf / norm AS u FROM nz JOIN norms USING (submission_id)),
dots AS (
  SELECT a.submission_id AS id_a, b.submission_id AS id_b, sum(a.u * b.u) AS cosine
  FROM unit a JOIN unit b ON a.word = b.word AND a.submission_id < b.submission_id
  GROUP BY 1, 2)
SELECT id_a, id_b, least(cosine, 1.0) AS cosine FROM dots WHERE cosine >= 0.2 - 1e-12"""
