"""Hard negatives against all pairs. Vectors and labels are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadlens.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def all_pairs(rows, every):
    """The definition, over plain lists."""
    rows = [(i, np.floor(np.float32(v).astype(float) * 256).astype(int), label) for i, v, label, _ in rows
            if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for anchor, vector, label in rows:
        if anchor % every:
            continue
        scored = sorted((-int(vector @ v), i, other) for i, v, other in rows if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [(i, -s) for s, i, other in scored if other != label and -30 * minus <= -100 * s <= -90 * minus]
            out |= {(anchor, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(window[:10], 1)}
    return out


def clustered(n: int, width: int, seed: int = 3):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(6, width))
    vectors = centres[random.integers(6, size=n)] + random.normal(size=(n, width)) * 0.2
    return [(i, v.tolist(), int(random.integers(4)), "own column") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("width", [2, 12])
def test_mining_equals_all_pairs(spark, monkeypatch, width):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hn, "PART_ROWS", 128)
    rows = clustered(700, width)
    rows += [(1000 + i, rows[0][1], i % 3, "copy") for i in range(60)]  # ties
    rows += [(2000, None, 1, ""), (2020, [float("nan")] * width, 1, ""), (2040, [None] * width, 2, ""), (2060, rows[5][1], None, "")]
    got = hn.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == all_pairs(rows, 20)


def test_zone_maps_leave_blocks_unread(spark, monkeypatch, tmp_path):
    from threadlens.sources.staging import WorkDir

    monkeypatch.setattr(hn, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hn, "PART_ROWS", 128)
    work = WorkDir(spark, "test", str(tmp_path))
    monkeypatch.setattr(hn, "WorkDir", lambda *_: work)
    hn.mine(spark.createDataFrame(clustered(2000, 3), SCHEMA), F.col("vec_id") % 100 == 0).collect()
    homes = work.read("anchors").select("home").distinct().count()
    blocks = work.read("blocks").count()
    assert work.read("positives_chosen").count() < 0.5 * homes * blocks


def test_score_bounds_hold():
    random = np.random.default_rng(1)
    block, anchors = random.integers(-99, 99, (50, 7)), random.integers(-99, 99, (20, 7))
    least, greatest = hn.score_bounds(anchors, block.min(axis=0)[None], block.max(axis=0)[None])
    scores = anchors @ block.T
    assert (scores.min(axis=1) >= least[:, 0]).all() and (scores.max(axis=1) <= greatest[:, 0]).all()


def test_curve_visits_neighbours():
    bits, axes = 3, 3
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
    index = hn.hilbert_index(cells, bits)
    assert sorted(index) == list(range(1 << bits * axes))
    steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_empty_and_repeated_rows(spark):
    assert hn.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    rows = [(0, [1.0, 0.0], 1, ""), (0, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (2, [0.5, 0.0], 2, ""), (2, [0.5, 0.0], 2, "")]
    got = hn.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.positive_id, r.negative_id, r.rank) for r in got] == [(1, 2, 1), (1, 2, 2)]
