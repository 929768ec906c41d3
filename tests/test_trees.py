import random

from threadlens.operators import trees


def brute(parents):
    out = {}
    for c in parents:
        seen, cur, depth = set(), c, 0
        while True:
            if cur in seen:
                out[c] = (None, None, None)
                break
            seen.add(cur)
            depth += 1
            p = parents[cur]
            if p.startswith("t3_"):
                out[c] = (depth, cur, p)
                break
            if p not in parents:
                out[c] = (None, None, None)
                break
            cur = p
    return out


def test_ancestry_matches_walking_parent_links(spark):
    rng = random.Random(5)
    parents = {}
    for i in range(400):
        name = f"t1_{i}"
        r = rng.random()
        if i == 0 or r < 0.1:
            parents[name] = f"t3_{rng.randint(0, 5)}"
        elif r < 0.13:
            parents[name] = f"t1_missing{i}"
        else:
            parents[name] = f"t1_{rng.randint(max(0, i - 3), i - 1)}"
    parents["t1_c1"], parents["t1_c2"], parents["t1_c3"] = "t1_c2", "t1_c1", "t1_c1"
    for i in range(300):
        parents[f"t1_chain{i}"] = "t3_deep" if i == 0 else f"t1_chain{i - 1}"
    df = spark.createDataFrame(list(parents.items()), "name string, parent_id string")
    got = {r.id: (r.depth, r.top_comment, r.root) for r in trees.ancestry(df).collect()}
    assert got == brute(parents)
    stats = {r.root: r for r in trees.depth_stats(trees.ancestry(df)).collect()}
    assert stats["t3_deep"].max_depth == 300 and stats["t3_deep"].deepest_comment == "t1_chain299"


def test_a_cycle_ends_the_walk(spark, tmp_path):
    from threadlens.sources.staging import WorkDir

    rows = [("t1_a", "t1_b"), ("t1_b", "t1_a"), ("t1_c", "t3_x"), ("t1_d", "t1_c")]
    work = WorkDir(spark, "cycle", str(tmp_path))
    got = {r.id: r.depth for r in trees.ancestry(spark.createDataFrame(rows, "name string, parent_id string"), work).collect()}
    assert got == {"t1_a": None, "t1_b": None, "t1_c": 1, "t1_d": 2}
    assert len(list(tmp_path.glob("ancestry_round_*"))) <= 4
