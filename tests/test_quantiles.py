import math
import random

from threadlens.functions.quantiles import nearest_rank, sketched_rank


def brute(values, q):
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    n = len(v)
    k = -(-n * round(q * 100) // 100)
    return v[k - 1]


def test_nearest_rank_matches_definition(spark):
    rng = random.Random(3)
    rows = []
    for g in range(12):
        n = rng.randint(1, 40)
        rows += [(g, rng.randint(-5, 20)) for _ in range(n)]
    rows += [(99, None)]
    df = spark.createDataFrame(rows, "g int, v int")
    qs = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9}
    got = {r["g"]: r for r in nearest_rank(df, "v", qs, ["g"]).collect()}
    for g in range(12):
        vals = [v for gg, v in rows if gg == g]
        for name, q in qs.items():
            assert got[g][name] == brute(vals, q), (g, name)
    assert 99 not in got


def test_ninety_percent_rank_is_exact(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 31)], "v int")
    assert nearest_rank(df, "v", {"p": 0.9}).first()["p"] == 27


def test_distinct_median_ignores_repeats(spark):
    df = spark.createDataFrame([(1,)] * 50 + [(5,), (9,), (12,)], "v int")
    assert nearest_rank(df, "v", {"m": 0.5}, distinct=True).first()["m"] == 5
    assert nearest_rank(df, "v", {"m": 0.5}).first()["m"] == 1


def test_sketch_returns_actual_values_near_the_rank(spark):
    vals = list(range(0, 2000, 3))
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    got = sketched_rank(df, "v", {"m": 0.5}).first()["m"]
    assert got in vals
    rank = vals.index(got) + 1
    assert abs(rank - math.ceil(len(vals) / 2)) <= math.ceil(0.01 * len(vals))


def test_empty_input_gives_null(spark):
    df = spark.createDataFrame([(None,)], "v int")
    assert nearest_rank(df, "v", {"m": 0.5}).first()["m"] is None
