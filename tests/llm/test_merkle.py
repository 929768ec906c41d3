"""The manifest against the definition written out over plain lists. All rows are made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from threadlens.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    fields = (row[0], row[3], row[2], row[4], row[1])
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def climb(hashes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a list of hashes, and for each of them the others of its runs, level by level."""
    others, at = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for i, place in enumerate(at):
            run = hashes[place // 16 * 16 : place // 16 * 16 + 16]
            others[i].extend(run[: place % 16] + run[place % 16 + 1 :])
            at[i] = place // 16
        hashes = [digest(*hashes[i : i + 16]) for i in range(0, len(hashes), 16)]
    return hashes[0], others


def expected(rows) -> dict:
    groups = {}
    for row in sorted(rows, key=lambda r: (r[3] is not None, (r[3] or "").encode(), r[0])):
        groups.setdefault(row[3], []).append(row)
    trees = {source: climb([leaf_of(r) for r in members]) for source, members in groups.items()}
    root, above = climb([subroot for subroot, _ in trees.values()])
    return {
        row[0]: (leaf_of(row), trees[source][0], root, digest(*trees[source][1][i], *above[number]))
        for number, (source, members) in enumerate(groups.items()) for i, row in enumerate(members)
    }


def make_rows(sizes: dict) -> list[tuple]:
    rows, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            number += 1
            text = [None, "", "Ünïcode text\n", f"Text {number}"][number % 4]
            rows.append((number * 7 % 10_007, text, None if number % 5 == 0 else "en", source, number, "own column"))
    return rows


@pytest.mark.parametrize("sizes", [
    {None: 1, "a": 17, "b": 700, "é": 16, "ä": 1, "z": 257},
    {"only": 1},
    {"only": 300},
    {f"s{i:03}": 1 + i % 3 for i in range(290)},
])
def test_proofs_equal_the_definition(spark, sizes, monkeypatch):
    monkeypatch.setattr(merkle, "LEAVES_PER_PART", 90)
    rows = make_rows(sizes)
    df = spark.createDataFrame(rows, SCHEMA)
    proofs = merkle.prove(df, claimed=F.when(F.col("doc_id") % 3 == 0, F.sha2("text", 256)).otherwise(
        merkle.row_hash(["doc_id", "source", "lang", "n_chars", "text"])))
    got = {r.doc_id: r for r in proofs.withColumn("proof", F.sha2(merkle.siblings(F.col("path")), 256)).collect()}
    want = expected(rows)
    assert {i: (r.leaf, r.subroot, r.root, r.proof) for i, r in got.items()} == want
    for i, row in got.items():
        if i % 3:
            assert row.verified and row.folded_root == row.root
        else:
            assert not row.verified


def test_empty_and_repeated_rows(spark):
    assert merkle.prove(spark.createDataFrame([], SCHEMA)).collect() == []
    twice = make_rows({"a": 3}) * 2
    got = merkle.prove(spark.createDataFrame(twice, SCHEMA)).collect()
    assert len(got) == 6 and all(r.verified for r in got) and len({r.root for r in got}) == 1
