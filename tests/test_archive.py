import json

import pyarrow as pa

from threadlens import schemas as S
from threadlens.sources import archive


def lines(spark, objs):
    return spark.createDataFrame([(json.dumps(o),) for o in objs], "record string")


def test_cleaning_rules(spark):
    objs = [
        {"id": "a", "name": "t3_a", "author": {"name": "x"}, "created_utc": 1659312000.0,
         "author_flair_text": [], "link_flair_text": {}, "selftext": "", "upvote_ratio": 0.78,
         "gildings": {}, "media": {"k": 1}, "ups": 40000, "replies": []},
        {"id": "b", "name": "t3_b", "author": "x", "created_utc": 1659312000,
         "domain": {"nested": 1}, "title": ["not", "text"]},
        {"id": "c", "name": "t3_c", "author": None},
    ]
    rows = {r.id: r for r in archive.post_rows(archive.parsed_lines(lines(spark, objs))).collect()}
    assert rows["a"].author == "x" and rows["b"].author == "x" and rows["c"].author is None
    assert rows["a"].created_utc == 1659312000 and rows["b"].created_utc == 1659312000
    assert rows["a"].author_flair_text is None and rows["a"].link_flair_text is None
    assert rows["a"].selftext == ""
    assert float(rows["a"].upvote_ratio) == 0.78 and rows["a"].ups == 40000
    assert rows["b"].domain is None and rows["b"].title is None
    assert list(rows["a"].asDict()) == S.names(S.RAW_POST)


def test_deep_reply_chain_is_flattened_with_depths(spark):
    depth = 150
    node = ""
    for d in range(depth, 0, -1):
        parent = "t3_p" if d == 1 else f"t1_c{d - 1}"
        node = [{"id": f"c{d}", "name": f"t1_c{d}", "parent_id": parent, "link_id": "t3_p",
                 "body": f"level {d}", "replies": node}]
    objs = [{"id": "p", "name": "t3_p", "retrieved_on": 5, "replies": node},
            {"id": "p", "name": "t3_p", "retrieved_on": 1, "replies": []}]
    threads = archive.newest_per_post(archive.parsed_lines(lines(spark, objs + objs)))
    got = archive.replies(threads).selectExpr("post_name", "depth", "variant_get(v, '$.id', 'string') AS id")
    rows = sorted((r.depth, r.id) for r in got.collect())
    assert rows == [(d, f"c{d}") for d in range(1, depth + 1)]


def test_deep_threads_half_characters_and_threads_without_replies(spark):
    # Threads made up for this test; one body ends in half an emoji.
    reply = '{"id": "c", "name": "t1_c", "body": "cut \\ud83d", "replies": %s}'
    deep = "[]"
    for _ in range(20_000):
        deep = "[" + reply % deep + "]"
    lines = ['{"name": "t3_deep", "retrieved_on": 1, "replies": %s}' % deep, '{"name": "t3_none", "retrieved_on": 1}', "no json"]
    parsed = archive.parsed_lines(spark.createDataFrame([(x,) for x in lines], "record string").repartition(3))
    threads = archive.newest_per_post(parsed)
    assert {r.name for r in threads.select("name").collect()} == {"t3_deep", "t3_none"}
    rows = archive.replies(threads)
    assert rows.count() == 20_000 and rows.agg({"depth": "max"}).first()[0] == 20_000
    assert archive.comment_rows(rows).select("body").first()[0] == "cut \ufffd"


def test_deep_reader_agrees_with_the_standard_one():
    # Values made up for the test.
    value = {"a": [1, -2.5e3, True, None, "q\" \\ \u00e9\n", [], {}, [[{"b": {"c": [0]}}]]], "": {"d": ""}, "e": "x, ]}:"}
    for text in (json.dumps(value), json.dumps(value, indent=2, ensure_ascii=False), "[]", "3", '"x"'):
        assert archive._load_deep(text) == json.loads(text)
    for text in ("", "[", "[1] 2", "]", '{"a" 1', "[1,,x]"):
        assert archive._load("[" * 30_000 + text) is None


def test_few_archive_lines_are_held_at_once():
    # Made up for this test; the last two lines hold no thread on purpose.
    records = [json.dumps({"name": f"t3_{i}", "replies": [{"id": str(i)}]}) for i in range(120)] + [None, "broken"]
    batch = pa.RecordBatch.from_arrays([pa.array(records)], names=["record"])
    out = list(archive._post_fields(iter([batch])))
    assert max(b.num_rows for b in out) == archive.CHUNK_LINES
    assert [r for b in out for r in b["record"].to_pylist()] == records
    fields = [f for b in out for f in b["fields"].to_pylist()]
    assert json.loads(fields[7]) == {"name": "t3_7"} and fields[-2:] == [None, None]
