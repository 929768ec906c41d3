"""Text expressions: markers, tag stripping, tokenizing and the stop list.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers of a deleted, removed or poll post; a document holding one is dropped.
POST_MARKERS = ("[deleted]", "[removed]", "[view poll]")
# Markers of a comment that should not count as conversation.
COMMENT_MARKERS = ("[deleted]", "[removed]", "*i am a bot")
# Markers of text that was taken down.
GONE_MARKERS = ("[deleted]", "[removed]")
# Marker of a notice written by a bot account.
BOT_MARKER = "*i am a bot"

# An HTML-like tag; every match is deleted, which joins neighbouring words.
TAG_PATTERN = "<[^>]+>"
# A token: a maximal run of two or more ASCII letters, after lower-casing.
TOKEN_PATTERN = "[a-z]{2,}"

# Stop words removed from TF-IDF output, in the order the word list gives them
# (85 distinct entries; "i", "a", "&" and "*" can never be tokens).
STOP_WORDS = (
    "the", "of", "to", "in", "for", "ve", "is", "on", "it", "at", "or", "don",
    "png", "http", "https", "reddit", "redd", "that", "by", "with", "this",
    "be", "www", "are", "as", "i", "you", "from", "a", "com", "an", "about",
    "was", "edu", "who", "what", "where", "when", "why", "how", "which", "en",
    "&", "*", "and", "remindme", "message", "remindmebot", "please", "de",
    "we", "engineering", "they", "table", "engineer", "more", "my", "good",
    "company", "me", "your", "their", "our", "get", "re", "not", "really",
    "thanks", "do", "like", "use", "one", "much", "no", "run", "had",
    "engineers", "ll", "so", "could", "data", "just", "files", "file", "will",
)

# Site origin prefixed to permalinks to make absolute links.
DEFAULT_ORIGIN = "https://www.example.com"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_marker(c: str | Column, markers: Iterable[str]) -> Column:
    """True when the lower-cased text contains any marker as a plain substring.

    NULL text gives NULL, so callers decide how a missing text counts.
    """
    low = F.lower(col_(c))
    out = None
    for m in markers:
        term = low.contains(m)
        out = term if out is None else (out | term)
    return out


def free_of(c: str | Column, markers: Iterable[str]) -> Column:
    """True only for non-NULL text free of every marker."""
    c = col_(c)
    return c.isNotNull() & ~has_marker(c, markers)


def strip_tags(c: str | Column) -> Column:
    return F.regexp_replace(col_(c), TAG_PATTERN, "")


def tokens_of_clean(c: str | Column) -> Column:
    """Tokens of text whose tags are already deleted."""
    return F.regexp_extract_all(F.lower(col_(c)), F.lit(TOKEN_PATTERN), 0)


def tokenize(c: str | Column) -> Column:
    """Delete tags, lower-case, and take the runs of two or more a-z letters."""
    return tokens_of_clean(strip_tags(c))


def is_stop_word(c: str | Column, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    return col_(c).isin(list(stop_words))


def to_fullname(c: str | Column, kind: str = "t3") -> Column:
    """Prefix a bare base-36 id with its kind: t1 comment, t3 post."""
    return F.concat(F.lit(kind + "_"), col_(c))


def absolute_url(c: str | Column, origin: str = DEFAULT_ORIGIN) -> Column:
    return F.concat(F.lit(origin), col_(c))
