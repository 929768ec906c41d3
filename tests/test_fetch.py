import pandas as pd
from pyspark.sql import types as T

from threadlens.sources.fetch import fetch_in_batches

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("size", T.LongType())])


def test_every_id_fetched_once_in_bounded_calls(spark):
    calls = spark.sparkContext.accumulator(0)

    def fake_service(ids):
        # stands in for a remote API: one record per id, at most 100 ids per call
        assert len(ids) <= 100
        calls.add(1)
        return pd.DataFrame({"id": ids, "size": [len(i) for i in ids]})

    ids = spark.createDataFrame([(f"x{i}",) for i in range(1430)] + [("x1",), (None,)], "post_id string")
    got = fetch_in_batches(ids, "post_id", fake_service, SCHEMA, partitions=1).collect()
    assert sorted(r.id for r in got) == sorted(f"x{i}" for i in range(1430))
    assert calls.value == 15
