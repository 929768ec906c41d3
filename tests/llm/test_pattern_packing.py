"""Pattern packing: placement is exact and near the least number of sequences. Texts are made up for the test."""

import os
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
from tokenizers import Tokenizer

from threadlens.llm import packing
from threadlens.llm import pattern_packing as pp

SCHEMA = "doc_id long, text string, length string, sequence_id string"


def test_plan_holds_every_piece_and_beats_best_fit():
    random = np.random.default_rng(2)
    for lengths, slack in ((random.uniform(600, 760, 4000), 1.03), (np.clip(random.lognormal(5.5, 1, 9000), 1, 2048), 1.002)):
        counts = np.bincount(lengths.astype(int), minlength=2049)
        plan = pp.fill_sequences(counts)
        used = np.zeros(2049, int)
        for times, pattern in plan:
            assert sum(length * copies for length, copies in pattern) <= 2048
            for length, copies in pattern:
                used[length] += times * copies
        assert (used == counts).all()
        sequences = sum(times for times, _ in plan)
        assert sequences <= slack * (counts * np.arange(2049)).sum() / 2048 + 1
        assert sequences <= len(packing.best_fit(np.repeat(np.arange(2049), counts), 2048))


def test_documents_are_packed_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    random = np.random.default_rng(4)
    some = ["Hello,", "don't", "Ünïcode", "x1y2", "a b", "n.", "é", "...", "<|endoftext|>", " ", "ΣΑΣ.", "\x1c", "I'll!", "ab\ncd", "İx", "\u0958a", "plain", "Words"]
    texts = [" ".join(random.choice(some, size)) for size in random.integers(1, 400, 300)]
    texts += [None, "", " " * 1_000_000, "word " * 30_000, "x" * 20_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "own", "column") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    rows = pp.place_pieces(pp.cut_documents(docs, pp.share_tokenizer(spark, path), 512), 512).collect()

    pieces, sequences = defaultdict(dict), defaultdict(list)
    for row in rows:
        assert row.length * 4 == len(row.ids) and 0 < row.length <= 512
        pieces[row.doc_id][row.piece] = row
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts):
        parts = [pieces[i][n] for n in range(len(pieces[i]))]
        assert [p.start for p in parts] == [512 * n for n in range(len(parts))]
        assert np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= sum(r.length for r in rows) / 512 * 1.02 + 1


def test_words_are_encoded_without_offsets():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = pp.WordEncoder(f.read())
    library = encoder.tokenizer
    encoder.tokenizer = SimpleNamespace(encode_batch_fast=library.encode_batch_fast)
    for text in ("Some words, don't", "some " + "long" * 30 + " words", "long" * 30 + ". Some words"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_no_documents(spark):
    none = pp.cut_documents(spark.createDataFrame([], SCHEMA), pp.share_tokenizer(spark))
    assert pp.place_pieces(none).collect() == []
