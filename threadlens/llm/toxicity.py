"""Toxicity scores from a subsequence string kernel with Nystrom landmarks.

Two strings are similar when they share subsequences of three characters; each
occurrence counts less the wider it is spread. So an insult keeps most of its
similarity when characters are left out, put in or set apart. A support vector
machine over the similarities to a set of landmark strings tells insults from other
strings. Because the kernel's features can be listed, the landmarks and their
weights fold into one table of subsequence weights, and scoring a string costs
the same however many landmarks there are.

Labels belong to whole documents, while a few strings make a document toxic. The
fit therefore first finds the pieces of strings that toxic documents hold far more often than
others, and trains on the strings with such a piece against strings of clean documents. A document's score is a
calibrated probability from its two most toxic strings.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters read at once; longer strings are read in windows that overlap by half.
WINDOW = 24
#: Widest spread of a subsequence, and the factor by which each further character lowers its weight.
SPAN, DECAY = 7, 0.6
_CODES = 64
#: Most letters of a string that may be part of a word written apart, and fewest and most of such a word.
PART, APART = 4, (4, 12)
_NO_LETTER = re.compile(r"[^\w\n]+|_+")
#: Log-likelihood ratio from which on a piece or string tells toxic documents from others: one in a million by chance.
LEAST_EVIDENCE = 24
#: Strings whose margin a worker remembers, about 200 bytes each.
REMEMBERED = 200_000
#: Texts that are Python strings at a time.
TEXTS_AT_ONCE = 500


def strings_of(text: str) -> set[str]:
    """The distinct strings of a text in lower case, and what neighbouring short ones form without the space between them.

    Punctuation does not count as a neighbour or as part of what they form.
    """
    text = text.lower()
    found = set(text.split())
    least, most = APART
    before: list[str] = []
    for part in _NO_LETTER.sub("", "\n".join(text.split())).split("\n"):
        if len(part) > PART:
            before = []
        elif part:
            before = [joined for b in before if len(joined := b + part) <= most]
            found.update(joined for joined in before if len(joined) >= least)
            before.append(part)
    return found


def _windows(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes (0: none) of each string's windows behind a start mark, and the string each belongs to."""
    cleaned = _NO_LETTER.sub("", "\n".join(strings)).split("\n") if strings else []
    parts, owner = [], []
    for i, s in enumerate(cleaned):
        if len(s) < WINDOW:
            parts.append("\x01" + s)
            owner.append(i)
        else:
            for at in range(0, len(s) - WINDOW // 2, WINDOW // 2):
                parts.append(s[at : at + WINDOW] if at else "\x01" + s[: WINDOW - 1])
                owner.append(i)
    points = np.array(parts, f"U{WINDOW}").view(np.uint32).reshape(len(parts), WINDOW)
    letters = points - 96
    other = 28 + points * 7 % (_CODES - 28)
    codes = np.where(points == 0, 0, np.where(points == 1, 27, np.where((letters >= 1) & (letters <= 26), letters, other)))
    return codes.astype(np.int32), np.array(owner, np.int64)


def _features(codes: np.ndarray):
    """Subsequences of three characters by spread: their numbers, weights and where they exist."""
    scale = np.zeros(len(codes))
    every = []
    for far in range(2, SPAN + 1):
        first, last = codes[:, :-far], codes[:, far:]
        for near in range(1, far):
            middle = codes[:, near : near + first.shape[1]]
            every.append(((first * _CODES + middle) * _CODES + last, DECAY ** (far - 2), last > 0))
            scale += DECAY ** (2 * far - 4) * every[-1][2].sum(axis=1)
    return every, np.sqrt(np.maximum(scale, 1.0))


@dataclass
class Model:
    """Subsequence weights and offset of the machine, and the calibration of its two largest margins."""

    weights: np.ndarray
    offset: float
    calibration: tuple[float, float, float] = (1.0, 0.0, 0.0)
    #: Margins of strings met lately. They go with the broadcast model, once a Python worker has tasks that don't use it.
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def margins(self, strings: list[str]) -> np.ndarray:
        """Margin of each string, above zero for insults; of a long string, its most toxic window's."""
        out = np.full(len(strings), -np.inf)
        order = np.argsort(np.fromiter(map(len, strings), np.int64, len(strings)), kind="stable")
        for at in range(0, len(strings), 5000):
            rows = order[at : at + 5000]
            codes, owner = _windows([strings[i] for i in rows])
            # Columns behind the longest of these strings hold nothing.
            codes = np.ascontiguousarray(codes[:, : max(SPAN + 1, np.count_nonzero(codes.any(axis=0)))])
            every, scale = _features(codes)
            total = np.zeros(len(codes))
            for number, weight, exists in every:
                total += weight * np.where(exists, self.weights[number], 0).sum(axis=1)
            np.maximum.at(out, rows[owner], total / scale + self.offset)
        return out

    def probability(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        a, b, c = self.calibration
        return 1 / (1 + np.exp(-np.clip(a * first + b * second + c, -500, 500)))

    def scores(self, texts: pa.Array) -> pa.Array:
        """Probability of each text, from its two most toxic strings."""
        best = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            if len(self.known) > REMEMBERED:
                self.known.clear()
            found = [strings_of(t or "") for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist()]
            new = list(set().union(*found).difference(self.known))
            self.known.update(zip(new, self.margins(new).tolist()))
            best += [_two_largest(map(self.known.__getitem__, strings)) for strings in found]
        pairs = np.array(best, float).reshape(-1, 2)
        return pa.array(self.probability(pairs[:, 0], pairs[:, 1]))


class _Landmarks:
    """Landmark strings as kernel features, kept for the subsequences that occur in them."""

    def __init__(self, strings: list[str]):
        self.strings = strings
        codes, _ = _windows([s[: WINDOW - 1] for s in strings])
        every, scale = _features(codes)
        self.numbers = np.unique(np.concatenate([number[exists] for number, _, exists in every]))
        self.table = np.zeros((len(self.numbers) + 1, len(strings)))
        for number, weight, exists in every:
            r, c = np.nonzero(exists)
            np.add.at(self.table, (np.searchsorted(self.numbers, number[r, c]), r), weight / scale[r])

    def similarities(self, strings: list[str]) -> np.ndarray:
        """Kernel of each string (one row each) with each landmark."""
        at = np.full(_CODES**3, len(self.numbers))
        at[self.numbers] = np.arange(len(self.numbers))
        out = np.zeros((len(strings), len(self.strings)))
        for start in range(0, len(strings), 500):  # a row of the table per subsequence takes much memory
            codes, owner = _windows(strings[start : start + 500])
            every, scale = _features(codes)
            for number, weight, exists in every:
                r, c = np.nonzero(exists & (at[number] < len(self.numbers)))
                np.add.at(out, start + owner[r], self.table[at[number[r, c]]] * (weight / scale[r])[:, None])
        return out

    def fold(self, weights: np.ndarray) -> np.ndarray:
        """One weight per subsequence that does the work of all landmarks with these weights."""
        out = np.zeros(_CODES**3, np.float32)
        out[self.numbers] = self.table[:-1] @ weights
        return out


def _support_vector_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-4) -> np.ndarray:
    """Squared-hinge machine by Newton steps; the last value is the offset. Both classes weigh the same in all."""
    x = np.hstack([x, np.ones((len(x), 1))])
    share = weight * np.where(y > 0, 0.5 / weight[y > 0].sum(), 0.5 / weight[y < 0].sum())
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        part = x[inside] * share[inside][:, None]
        new = np.linalg.solve(part.T @ x[inside] + ridge * np.eye(len(w)), part.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _calibrate(features: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + 0.05 * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3), gradient)
        w -= np.clip(step, -5, 5)
    return tuple(w.tolist())


def _without_copies(texts: list[str], labels: list[int]) -> tuple[list[str], list[int]]:
    """Leaves out most copies and near copies: texts whose smallest hash over runs of four words was seen."""
    seen, kept = set(), []
    for i, text in enumerate(texts):
        words = text.split()
        least = min((zlib.crc32(" ".join(words[k : k + 4]).encode()) for k in range(max(1, len(words) - 3))), default=0)
        if least not in seen:
            seen.add(least)
            kept.append(i)
    return [texts[i] for i in kept], [labels[i] for i in kept]


def _pieces(string: str) -> set[str]:
    """Pieces of four, six and eight characters of a string behind a start mark."""
    marked = "^" + string
    return {marked[i : i + n] for n in (4, 6, 8) for i in range(max(n == 4, len(marked) - n + 1))}


def _evidence(n: int, size: int, other: int, other_size: int) -> float:
    """Log-likelihood ratio for a piece being in n of size toxic and other of other_size clean documents."""
    if n * other_size <= 5 * other * size:
        return 0.0
    share = (n + other) / (size + other_size)
    cells = ((n, size * share), (size - n, size * (1 - share)),
             (other, other_size * share), (other_size - other, other_size * (1 - share)))
    return sum(2 * part * float(np.log(part / expected)) for part, expected in cells if part)


def telling_strings(toxic: list[set[str]], clean: list[set[str]], least: float = LEAST_EVIDENCE) -> dict[str, int]:
    """Strings that make documents toxic, with the number of toxic documents that hold them.

    A string counts if it has a piece of four to eight characters that toxic documents hold far more often than
    clean ones (evidence of one in a million). The strongest piece goes first and takes its strings with it, so
    pieces that only occur beside it find no evidence of their own.
    """
    held_by: dict[str, list[int]] = {}
    for i, doc in enumerate(toxic):
        for s in doc:
            held_by.setdefault(s, []).append(i)
    # Most pieces are in too few toxic documents to tell anything, even if no clean one held them.
    at_most: dict[str, int] = {}
    for s, docs in held_by.items():
        for piece in _pieces(s):
            at_most[piece] = at_most.get(piece, 0) + len(docs)
    few = next((n for n in range(1, len(toxic) + 1) if _evidence(n, len(toxic), 0, len(clean)) > least), len(toxic) + 1)
    with_piece: dict[str, list[str]] = {piece: [] for piece, n in at_most.items() if n >= few}
    del at_most
    for s in held_by:
        for piece in _pieces(s):
            if piece in with_piece:
                with_piece[piece].append(s)
    in_clean: dict[str, int] = {}
    for doc in clean:
        for piece in with_piece.keys() & set().union(*map(_pieces, doc)) if doc else ():
            in_clean[piece] = in_clean.get(piece, 0) + 1

    found: dict[str, int] = {}

    def strength(piece: str) -> float:
        docs = {i for s in with_piece[piece] if s not in found for i in held_by[s]}
        return _evidence(len(docs), len(toxic), in_clean.get(piece, 0), len(clean))

    for _, piece in sorted(((e, p) for p in with_piece if (e := strength(p)) > least), key=lambda x: (-x[0], x[1])):
        if strength(piece) > least:
            found |= {s: len(held_by[s]) for s in with_piece[piece] if s not in found}
    return found


def fit(texts: list[str], labels: list[int], landmarks: int = 200, seed: int = 7) -> Model:
    """Train on labelled documents. Where nothing tells the labels apart, every document scores their share."""
    texts, labels = _without_copies(texts, labels)
    docs = [set(_NO_LETTER.sub("", "\n".join(strings_of(t))).split("\n")) - {""} for t in texts]
    share = (sum(labels) + 0.5) / (len(labels) + 1)
    nothing = Model(np.zeros(_CODES**3, np.float32), 0.0, (0.0, 0.0, float(np.log(share / (1 - share)))))
    toxic, clean = [d for d, t in zip(docs, labels) if t], [d for d, t in zip(docs, labels) if not t]
    if not toxic or not clean:
        return nothing
    random = np.random.default_rng(seed)
    pick = lambda of, n: [of[i] for i in random.permutation(len(of))[:n]]
    in_clean = Counter(s for doc in clean for s in doc)
    telling = telling_strings(toxic, clean)
    # A clean document may quote an insult or have a wrong label, so a string that occurs there needs evidence of its own.
    own = {s: _evidence(n, len(toxic), in_clean[s], len(clean)) for s, n in telling.items()}
    insults = {s: n for s, n in telling.items() if s not in in_clean or own[s] > LEAST_EVIDENCE}
    ordinary = sorted(s for s in in_clean if not own.get(s))
    if not insults or not ordinary:
        return nothing
    bad = sorted(insults, key=lambda s: (-insults[s], s))[:4000]
    hard: list[str] = []
    for _ in range(3):
        good = pick(ordinary, 6000) + hard
        marks = _Landmarks(bad[: landmarks // 4] + pick(bad[landmarks // 4 :], landmarks // 4) + pick(good, landmarks // 2))
        values, vectors = np.linalg.eigh(marks.similarities(marks.strings))
        whiten = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
        x = marks.similarities(bad + good) @ whiten
        w = _support_vector_machine(
            x, np.array([1.0] * len(bad) + [-1.0] * len(good)), np.array([insults[s] for s in bad] + [1] * len(good), float))
        model = Model(marks.fold(whiten @ w[:-1]), float(w[-1]))
        # Next, add the ordinary strings that it takes for insults most.
        hard = [ordinary[i] for i in np.argsort(-model.margins(ordinary))[:3000]]
    of = dict(zip(every := list(set().union(*docs)), model.margins(every).tolist()))
    best = np.array([_two_largest(map(of.__getitem__, d)) for d in docs])
    model.calibration = _calibrate(best, np.array(labels))
    return model


def _two_largest(margins) -> tuple[float, float]:
    top = sorted(margins, reverse=True)[:2]
    return (*(max(-3.0, float(m)) for m in top), -3.0, -3.0)[:2]


def training_rows(docs: DataFrame, labels: DataFrame, per_label: int = 2000, longest: int = 50_000) -> DataFrame:
    """A bounded sample of labelled documents for `fit`: `text`, `toxic`.

    At most `per_label` documents of each label, chosen by a hash of their id, each of at most `longest`
    characters. `labels` holds `doc_id` and `toxic`; rows with a NULL or another label are left out.
    """
    side = lambda t: labels.filter(F.col("toxic") == t).select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(per_label)
    sample = side(1).union(side(0))
    return docs.select("doc_id", "text").filter(F.char_length("text") <= longest).join(
        F.broadcast(sample), "doc_id").select("text", "toxic")


def fit_on(docs: DataFrame, labels: DataFrame, **sample) -> Broadcast:
    """Fit on a bounded sample and broadcast the model (1 MB)."""
    rows = training_rows(docs, labels, **sample).collect()
    rows.sort(key=lambda r: (r.toxic, r.text))
    model = fit([r.text for r in rows], [int(r.toxic) for r in rows])
    return docs.sparkSession.sparkContext.broadcast(model)


def toxicity_score(text: Column, model: Broadcast) -> Column:
    """Probability that a text is toxic, from 0 to 1. NULL and empty texts score like one without insults."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return model.value.scores(texts)

    return score(text)
