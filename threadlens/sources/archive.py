"""The JSON thread archive: one thread per line, the post's fields plus
`subreddit`, `retrieved_on` and a nested `replies` tree of comments.

Parsing and cleaning are JVM-side (`parse_json` into a variant, one
`try_variant_get` per target field). Only the walk of each reply tree, whose
depth is unbounded, runs in Python: an `mapInArrow` over a few lines at a time that emits
every reply object (without its own `replies`) as JSON text with its depth.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens import schemas as S

# The tree walk runs on executors; ship this module's functions by value so
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _is_container(v: Column) -> Column:
    """True when a variant holds a JSON object or array."""
    head = F.substring(F.to_json(v), 1, 1)
    return head.isin("{", "[")


def clean_field(v: Column, field: T.StructField) -> Column:
    """One target column from a record variant.

    `author` may be a string or an object holding `name`. Any other object or
    list value (empty or not) becomes NULL; empty strings stay. Numbers are
    converted to the column type (a float epoch becomes whole seconds).
    """
    raw = F.try_variant_get(v, f"$.{field.name}", "variant")
    dtype = field.dataType.simpleString()
    if field.name == "author":
        name = F.try_variant_get(raw, "$.name", "string")
        return (
            F.when(raw.isNull(), F.lit(None).cast("string"))
            .when(F.substring(F.to_json(raw), 1, 1) == "{", name)
            .when(_is_container(raw), F.lit(None).cast("string"))
            .otherwise(F.try_variant_get(raw, "$", "string"))
        ).alias(field.name)
    if isinstance(field.dataType, T.LongType):
        value = F.try_variant_get(raw, "$", "double").cast("long")
        exact = F.try_variant_get(raw, "$", "long")
        value = F.coalesce(exact, value)
    else:
        value = F.try_variant_get(raw, "$", dtype)
    return F.when(_is_container(raw), F.lit(None).cast(dtype)).otherwise(value).alias(field.name)


def clean_record(v: Column, schema: T.StructType) -> list[Column]:
    """All columns of `schema`, in order, from a record variant; missing fields are NULL."""
    return [clean_field(v, f) for f in schema.fields]


HALF_CHARACTER = re.compile("[\ud800-\udfff]")


def _to_json(node: dict) -> str:
    """A record as JSON without its replies; half of a surrogate pair becomes U+FFFD.

    Of other objects and lists no column keeps anything but an author's name, so they are left empty.
    """
    flat = {k: v if not isinstance(v, (dict, list)) else [] for k, v in node.items() if k != "replies"}
    author = node.get("author")
    if isinstance(author, dict) and not isinstance(author.get("name"), (dict, list)):
        flat["author"] = {"name": author.get("name")}
    return HALF_CHARACTER.sub("\ufffd", json.dumps(flat, ensure_ascii=False))


#: A bracket, comma or colon, a string, or another scalar.
JSON_TOKEN = re.compile(r'\s*(?:([{}\[\],:])|("[^"\\]*(?:\\.[^"\\]*)*")|([^\s{}\[\],:"]+))')


def _load_deep(record: str) -> object:
    """Read JSON that is nested too deeply for the parser of the standard library."""
    holder: list = []
    stack: list[dict | list] = [holder]
    keys: list = [None]
    at, record = 0, record.rstrip()
    while at < len(record):
        token = JSON_TOKEN.match(record, at)
        if not token or not stack:
            raise ValueError(f"no JSON at character {at}")
        at = token.end()
        mark = token[1]
        if mark in ("}", "]"):
            stack.pop()
            keys.pop()
        elif mark not in (",", ":"):
            value = {"{": dict, "[": list}[mark]() if mark else json.loads(token[2] or token[3])
            around = stack[-1]
            if isinstance(around, list):
                around.append(value)
            elif keys[-1] is None:
                keys[-1] = value
                continue
            else:
                around[keys[-1]], keys[-1] = value, None
            if mark:
                stack.append(value)
                keys.append(None)
    if len(stack) != 1 or len(holder) != 1:
        raise ValueError("unfinished JSON")
    return holder[0]


def _load(record: str | None) -> dict | None:
    """The object that an archive line holds, if it holds one."""
    try:
        root = json.loads(record) if record else None
    except RecursionError:
        try:
            root = _load_deep(record)
        except (ValueError, TypeError):
            return None
    except ValueError:
        return None
    return root if isinstance(root, dict) else None


#: Archive lines held as Python objects at once; a line can be a thread of many thousand replies.
CHUNK_LINES = 50


def _few_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_LINES):
            yield batch.slice(start, CHUNK_LINES)


def _post_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line with its own fields as JSON, without the replies below it."""
    for lines in _few_lines(batches):
        records = lines.column("record")
        roots = (_load(r.as_py()) for r in records)
        fields = pa.array([None if root is None else _to_json(root) for root in roots], records.type)
        yield pa.RecordBatch.from_arrays([records, fields], names=["record", "fields"])


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Distinct archive lines with their top-level keys.

    Columns: record (the line unchanged), v (variant), name, subreddit,
    created_utc (whole seconds) and retrieved_on. The variant leaves out the
    replies, so threads may nest to any depth. Unparsable lines get a NULL
    variant.
    """
    fields = lines.select("record").distinct().mapInArrow(_post_fields, "record string, fields string")
    return fields.select("record", F.try_parse_json("fields").alias("v")).select(
        "record",
        "v",
        F.try_variant_get("v", "$.name", "string").alias("name"),
        F.try_variant_get("v", "$.subreddit", "string").alias("subreddit"),
        F.coalesce(
            F.try_variant_get("v", "$.created_utc", "long"),
            F.try_variant_get("v", "$.created_utc", "double").cast("long"),
        ).alias("created_utc"),
        F.coalesce(
            F.try_variant_get("v", "$.retrieved_on", "long"),
            F.try_variant_get("v", "$.retrieved_on", "double").cast("long"),
        ).alias("retrieved_on"),
    )


def newest_per_post(parsed: DataFrame) -> DataFrame:
    """Per post name, the line with the greatest retrieved_on."""
    from threadlens.operators.stores import latest_per_key

    return latest_per_key(parsed.where(F.col("name").isNotNull()), key="name")


def post_rows(parsed: DataFrame) -> DataFrame:
    """Typed 22-column raw post rows, one per line of `parsed`."""
    return parsed.select(*clean_record(F.col("v"), S.RAW_POST))


REPLY_SCHEMA = T.StructType([
    T.StructField("post_name", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("retrieved_on", T.LongType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("reply", T.StringType()),
])


def _walk(record: str | None) -> Iterator[tuple[int, str]]:
    """Yield (depth, reply JSON without `replies`) for every reply object."""
    stack = [(1, r) for r in reversed(_children(_load(record) or {}))]
    while stack:
        depth, node = stack.pop()
        if isinstance(node, dict):
            yield depth, _to_json(node)
            stack.extend((depth + 1, r) for r in reversed(_children(node)))


def _children(node: dict) -> list:
    kids = node.get("replies")
    return kids if isinstance(kids, list) else []


#: Replies handed on at once.
CHUNK_REPLIES = 2_000


def _flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.string(), pa.int64(), pa.int32(), pa.string()]
    for lines in _few_lines(batches):
        heads = zip(*(lines.column(c).to_pylist() for c in ("name", "subreddit", "retrieved_on")), lines.column("record"))
        found = ((*head, depth, reply) for *head, record in heads for depth, reply in _walk(record.as_py()))
        while rows := list(islice(found, CHUNK_REPLIES)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=REPLY_SCHEMA.names)


def replies(threads: DataFrame) -> DataFrame:
    """Every reply of every thread line: post_name, subreddit and retrieved_on of the line, depth, reply variant `v`.

    Each thread line is walked by one task (a line cannot be split); lines
    come hash-partitioned by name from `newest_per_post`.
    """
    flat = threads.select("record", "name", "subreddit", "retrieved_on").mapInArrow(_flatten_batches, REPLY_SCHEMA)
    return flat.select("post_name", "subreddit", "retrieved_on", "depth", F.parse_json("reply").alias("v"))


def comment_rows(reply_rows: DataFrame) -> DataFrame:
    """Typed 16-column raw comment rows from reply variants."""
    return reply_rows.select(*clean_record(F.col("v"), S.RAW_COMMENT))
