"""Reading order against a plain walk through the tree. All comments are made up for the test."""

import random

from threadlens.operators.transcripts import transcripts


def walk(rows):
    """Rows are (link_id, id, name, parent_id, created_utc); returns {id: (position, depth)}."""
    out = {}
    for thread in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == thread), key=lambda r: (r[4], r[1]))
        ids = {}
        for r in own:
            ids[r[2]] = min(ids.get(r[2], r[1]), r[1])
        below = {}
        for r in own:
            below.setdefault(ids.get(r[3]), []).append(r[1])
        stack, position = [(1, i) for i in reversed(below.get(None, []))], 0
        while stack:
            depth, i = stack.pop()
            position += 1
            out[i] = (position, depth)
            stack += [(depth + 1, child) for child in reversed(below.get(i, []))]
        for r in own:
            if r[1] not in out:
                position += 1
                out[r[1]] = (position, None)
    return out


def test_reading_order(spark):
    rnd = random.Random(6)
    rows = []
    for i in range(500):
        thread = rnd.choice(["t3_a", "t3_a", "t3_b", "t3_c"])
        parent = rnd.choice([thread, "t1_missing", *(f"t1_{rnd.randrange(max(1, i))}" for _ in range(6))])
        rows.append((thread, f"{i}", f"t1_{i}", parent, 1_700_000_000 + rnd.randrange(0, 20_000, 500)))
    rows += [("t3_d", f"d{i}", f"t1_d{i}", f"t1_d{i - 1}" if i else "t3_d", 5) for i in range(700)]
    rows += [("t3_e", "e1", "t1_e1", "t1_e2", 9), ("t3_e", "e2", "t1_e2", "t1_e1", 8), ("t3_e", "e3", "t1_e3", "t1_e2", 7),
             ("t3_e", "e4", "t1_e4", "t3_e", 6), ("t3_e", "e5", "t1_e5", "t1_e5", 5),
             ("t3_e", "e6", "t1_twice", "t3_e", 4), ("t3_e", "e7", "t1_twice", "t3_e", 3), ("t3_e", "e8", "t1_e8", "t1_twice", 2)]
    table = spark.createDataFrame([(*r, "someone", f"body {r[1]}") for r in rows],
                                  "link_id string, id string, name string, parent_id string, created_utc long, author string, body string")
    got = transcripts(table).collect()
    assert len(got) == len(rows) and {r.id: (r.position, r.depth) for r in got} == walk(rows)
    assert all(r.body == f"body {r.id}" for r in got)
    assert transcripts(table.limit(0)).count() == 0
