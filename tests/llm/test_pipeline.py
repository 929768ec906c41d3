"""All stages of the corpus pipeline in a row, on made-up documents."""

import random

import corpus_pipeline
from tests.llm.test_selection import invented_labelled_texts


def test_all_stages(spark, tmp_path):
    rnd = random.Random(9)
    texts, toxic = invented_labelled_texts()
    texts = [" ".join(words) for words in texts]
    plain = " ".join("".join(rnd.choices("aeioumnrst", k=6)) for _ in range(200))
    extra = [plain, plain.replace(" ", "\n", 3), plain + " more", "", None, " \t", "déjà vu \U0001f600  x"]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts + extra)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(t)) for i, t in enumerate(toxic)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(r.lossless and r.n_tokens == len(r.token_ids) for r in got)
    kept, first = {r.doc_id for r in got}, len(texts)
    bad = {i for i, t in enumerate(toxic) if t}
    assert len(kept & bad) <= 0.1 * len(bad)
    assert len(kept & {first, first + 1, first + 2}) <= 1  # copies of one text
    assert len(kept) >= 0.5 * len(set(range(first)) - bad)
