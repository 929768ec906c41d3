"""Byte-level BPE encoding and decoding with a tokenization automaton.

The merge list is compiled into a deterministic automaton over tokens that
accepts exactly the token sequences BPE produces. It starts as one state with
an arc per byte; each merge (u, v) -> uv then adds a gadget: the state entered
by u loses its arc v, and every state from which u and then v could be read
gains an arc uv into the state that v entered. With tens of thousands of merges
a full copy of the arcs per state would not fit in memory, so a state holds only
its difference to the state it was copied from: the merge that made it and
the arcs removed since. `Automaton.follows` reads one arc from these tables.

A split word is encoded left to right. For each prefix exactly one token can
come last, so a word takes one table walk and no search through the merges. Words
already seen by a Python worker are answered from a bounded table.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from weakref import WeakMethod

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern of byte-level vocabularies; white space by its Unicode property.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A space beside other white space, or at the end.
SPACE_RUN = re.compile(r" (?:\s|$|(?<=\s\s))")
#: Words in each table of a worker, about 150 bytes each.
REMEMBERED_WORDS = 120_000
#: Pairs of tokens of which a worker remembers whether one may follow the other, about 150 bytes each.
REMEMBERED_ARCS = 200_000
#: Bytes by which labels are looked up, and the label lengths to try where no longer label begins.
START, SHORT = 5, (4, 3, 2, 1)
#: Marks that are a piece of their own after letters.
MARKS = frozenset(".,;:!?")


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in of each byte in vocabulary files: itself if visible Latin-1, else from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> dict:
    """Tokens, merges and added tokens of a byte-level BPE file, as plain data for `Automaton`."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    as_bytes = byte_alphabet()
    raw = lambda token: bytes(as_bytes[c] for c in token)
    ids = spec["model"]["vocab"]
    added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    return {
        "labels": {i: raw(t) for t, i in ids.items() if t not in added},
        "merges": [(ids[a], ids[b], ids[a + b]) for a, b in pairs],
        "added": added,
    }


class Automaton:
    """Token arcs of a merge list; labels are byte strings."""

    def __init__(self, vocabulary: dict):
        self.labels: dict[int, bytes] = dict(vocabulary["labels"])
        self.added: dict[str, int] = dict(vocabulary["added"])
        self.removed: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        self.arcs = {label: i for i, label in self.labels.items() if len(label) == 1}
        for step, (left, right, token) in enumerate(vocabulary["merges"]):
            self._merge(2 * step + 1, left, right, token)
        by_start: dict[bytes, set[int]] = {}
        for label in self.arcs:
            if len(label) >= START:
                by_start.setdefault(label[:START], {n for n in SHORT if label[:n] in self.arcs}).add(len(label))
        #: Lengths of the labels that a text can begin with if it begins with these bytes, longest first.
        self.lengths = {start: tuple(sorted(n, reverse=True)) for start, n in by_start.items()}
        #: Labels by id, for decoding.
        self.by_id = np.full(max([*self.labels, *self.added.values()]) + 1, b"", object)
        for i, label in (self.labels | {i: t.encode() for t, i in self.added.items()}).items():
            self.by_id[i] = label
        self._known: dict[tuple[int, int], bool] = {}

    def _merge(self, step: int, left: int, right: int, token: int) -> None:
        """Add the gadget of one merge; odd steps leave room for "just before" and "just after"."""
        if self._arc_at(left, right, step):
            self.arcs[self.labels[token]] = token
        self.removed[left, right] = step
        self.made[token] = (step, left, right)

    def _arc_at(self, token: int, after: int, step: float) -> bool:
        """Had the state entered by `token` an arc `after` just before `step`?"""
        while self.removed.get((token, after), step) >= step:
            born, _, tail = self.made.get(token, (-1, 0, 0))
            came, head, _ = self.made.get(after, (-1, 0, 0))
            if born < 0 and came < 0:
                return True
            if born > came:  # a copy of the state its right part entered at that step
                token, step = tail, born
            else:  # an arc made where its left part could be read, once that merge had removed its own
                after, step = head, came + 1
        return False

    def follows(self, token: int, after: int) -> bool:
        """May `after` follow `token` in a tokenization?"""
        known = self._known.get((token, after))
        if known is None:
            if len(self._known) > REMEMBERED_ARCS:
                self._known.clear()
            known = self._known[token, after] = self._arc_at(token, after, float("inf"))
        return known

    def encode_word(self, word: bytes) -> list[int]:
        """The one path through the automaton that spells `word`.

        Takes the longest arc label that fits and steps back where none does.
        A prefix has only one tokenization, so a position that once failed
        never needs another visit.
        """
        whole = self.arcs.get(word)
        if whole is not None:
            return [whole]
        arcs, lengths, known, size = self.arcs, self.lengths, self._known, len(word)
        path, ends, failed = [], [0], set()
        at, longest, last = 0, size, -1
        while at < size:
            for length in lengths.get(word[at : at + START], SHORT):
                if length <= longest:
                    token = arcs.get(word[at : at + length])
                    if token is not None:
                        if last >= 0:
                            fits = known.get((last, token))
                            if not (self.follows(last, token) if fits is None else fits):
                                continue
                        if at + length not in failed:
                            break
            else:
                failed.add(ends.pop())
                path.pop()
                last = path[-1] if path else -1
                longest = at - ends[-1] - 1
                at = ends[-1]
                continue
            path.append(token)
            last = token
            at += length
            ends.append(at)
            longest = size - at
        return path

    def decode(self, ids) -> bytes:
        """The labels along a path."""
        return b"".join(self.by_id[np.asarray(ids, np.int64)])


class Words(dict):
    """Ids of the words met lately, as int32 bytes. When full, words not asked for since the last time go."""

    def __init__(self, encode, most: int):
        super().__init__()
        self.encode, self.most = WeakMethod(encode), most  # so an encoder and its tables go at once
        self.before: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word)
        if ids is None:
            ids = self.encode()(word)
        if len(word) <= 64:
            if len(self) >= self.most:
                self.before = dict(self)
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Text to ids: splits a text and keeps the ids of the words it has met."""

    def __init__(self, automaton: Automaton, remembered: int = REMEMBERED_WORDS):
        self.automaton = automaton
        self.split = regex.compile(SPLIT).findall
        self.pieces = Words(self._packed_piece, remembered)
        self.after_space = Words(self._packed_after_space, remembered)
        names = sorted(automaton.added, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def _packed_piece(self, piece: str) -> bytes:
        """Ids of one piece of the split pattern; both tables share those of a word behind a space."""
        if piece[0] == " " and piece[1:].isalpha():
            return self.after_space[piece[1:]]
        return array("i", self.automaton.encode_word(piece.encode())).tobytes()

    def _packed_after_space(self, word: str) -> bytes:
        """Ids of a space and what follows it up to the next space; letters alone are one word."""
        if word.isalpha():
            return array("i", self.automaton.encode_word(b" " + word.encode())).tobytes()
        if word[-1] in MARKS and word[:-1].isalpha():
            return self.after_space[word[:-1]] + self.pieces[word[-1]]
        return self._split_packed(" " + word)

    def _split_packed(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def packed(self, text: str, special: bool = True) -> bytes:
        """Ids of a text as int32 bytes; strings of added tokens map to their id if `special`."""
        if special and self.special and self.special.search(text):
            return b"".join(
                np.int32(self.automaton.added[part]).tobytes() if i % 2 else self.packed(part, False)
                for i, part in enumerate(self.special.split(text))
            )
        if SPACE_RUN.search(text):
            return self._split_packed(text)
        # The split pattern always cuts before a single space, so what lies between spaces can be looked up whole.
        first, *rest = text.split(" ")
        if not first:
            return self._split_packed(text)
        return self._split_packed(first) + b"".join(map(self.after_space.__getitem__, rest))


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    return Encoder(Automaton(read_vocabulary(path)))


def worker_encoder(shared: Broadcast) -> Encoder:
    """This Python worker's encoder for a broadcast vocabulary, built on first use.

    It is kept with the vocabulary, so it goes with it once the worker has tasks that don't use it.
    """
    vocabulary = shared.value
    if "encoder" not in vocabulary:
        vocabulary["encoder"] = Encoder(Automaton(vocabulary), vocabulary.get("remembered", REMEMBERED_WORDS))
    return vocabulary["encoder"]


def share_vocabulary(spark: SparkSession, path: str | None = None, remembered: int = REMEMBERED_WORDS) -> Broadcast:
    """Broadcast a vocabulary file (about 2 MB; its size does not depend on the data).

    `remembered` is the number of words in each table of a worker: more save time and take memory.

    `path` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return spark.sparkContext.broadcast(read_vocabulary(path) | {"remembered": remembered})


def id_lists(packed: list[bytes]) -> pa.Array:
    """Packed int32 ids of many texts as one list column."""
    bounds = np.zeros(len(packed) + 1, np.int64)
    np.cumsum([len(p) // 4 for p in packed], out=bounds[1:])
    values = pa.array(np.frombuffer(b"".join(packed), np.int32))
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values)


def encode(text: Column, vocabulary: Broadcast) -> Column:
    """Token ids of a text column; NULL and empty texts give an empty list."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = worker_encoder(vocabulary)
        return id_lists([encoder.packed(t.as_py() or "") for t in texts])

    return ids(text)


def decode(ids: Column, vocabulary: Broadcast) -> Column:
    """Text of a token id column; bytes that are no UTF-8 become U+FFFD, NULL stays NULL."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        automaton = worker_encoder(vocabulary).automaton
        flat, out, at = lists.flatten().to_numpy(zero_copy_only=False), [], 0
        for size in lists.value_lengths().to_pylist():
            out.append(None if size is None else
                       automaton.decode(flat[at : at + size]).decode(errors="replace"))
            at += size or 0
        return pa.array(out, pa.string())

    return text(ids)


def encode_checked(text: Column, vocabulary: Broadcast) -> Column:
    """A struct of `token_ids` and `lossless`: whether the ids decode to the text. NULL counts as empty.

    Ids are decoded where they are made, so neither they nor the decoded text travel a second time.
    """

    @F.arrow_udf("struct<token_ids: array<int>, lossless: boolean>")
    def checked(texts: pa.Array) -> pa.Array:
        encoder = worker_encoder(vocabulary)
        packed, lossless = [], []
        for value in texts:
            whole = value.as_py() or ""
            ids = encoder.packed(whole)
            packed.append(ids)
            lossless.append(encoder.automaton.decode(np.frombuffer(ids, np.int32)) == whole.encode())
        return pa.StructArray.from_arrays([id_lists(packed), pa.array(lossless, pa.bool_())], ["token_ids", "lossless"])

    return checked(text)


def encode_documents(docs: DataFrame, vocabulary: Broadcast, text: str = "text") -> DataFrame:
    """All columns of `docs` plus `token_ids`, `n_tokens` and `decoded` (the text read back from the ids)."""
    return (
        docs.withColumn("token_ids", encode(F.col(text), vocabulary))
        .withColumn("n_tokens", F.size("token_ids").cast("long"))
        .withColumn("decoded", decode(F.col("token_ids"), vocabulary))
    )
