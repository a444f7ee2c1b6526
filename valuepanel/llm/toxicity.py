"""Tag toxic words with a linear-chain conditional random field and score documents by them.

Documents carry the labels, so words get theirs first: a word or word beginning
that only toxic documents of the sample use, and too often for chance, is toxic
there.  The field learns weights of words, of their beginnings and of what
follows what.  Forward-backward marginals over the whole text say how likely each
word is toxic; the likeliest word makes the document's score, and likely words give
its spans.

Texts lie in rows of ``ROW`` words.  What a row does to the odds that enter it is a
fraction of two linear functions, so rows are computed side by side and then linked
in the order of the text, which is exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuepanel.llm.labelled import labelled_sample
from valuepanel.llm.workers import give_back, returning_memory

WORD = re.compile(r"\w+")
ROW = 32  # words in a row
START = 4  # letters of a word's beginning
AT_ONCE = 4_000  # rows that fitting holds in full at a time
CLEAN = -30.0  # log odds of the places after a text's end


def features(words: list[str]) -> np.ndarray:
    """Two hashes for each word of a text: of the word in lower case, and of its beginning."""
    lower = [w.lower() for w in words]
    hashed = xxhash.xxh64_intdigest
    return np.array([[hashed(w) for w in lower], [hashed("^" + w[:START]) for w in lower]], np.uint64).view(np.int64)


class Rows:
    """Where the words of several texts lie when each text begins a new row."""

    def __init__(self, sizes: np.ndarray) -> None:
        self.rows = -(-sizes // ROW)
        ends = np.cumsum(self.rows)
        self.first = ends - self.rows
        place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(self.first, self.rows)
        order = place.argsort(kind="stable")
        #: the second rows of all texts, then the third ones, and so on
        self.deeper = np.split(order, np.cumsum(np.bincount(place)))[1:-1] if len(place) else []
        self.words = np.repeat(self.first * ROW - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        self.count = len(place)

    def filled(self, values: np.ndarray, rest: float) -> np.ndarray:
        """One value for each word as rows, with ``rest`` after the end of each text."""
        out = np.full(self.count * ROW, rest, values.dtype)
        out[self.words] = values
        return out.reshape(-1, ROW)


def row_maps(odds: np.ndarray, steps: np.ndarray, back: bool) -> np.ndarray:
    """What each row does to the odds ``x`` that enter it: ``(a x + b) / (c x + d)``, as ``a, b, c, d``."""
    (s00, s01), (s10, s11) = steps
    a, b, c, d = np.ones_like(odds[0]), np.zeros_like(odds[0]), np.zeros_like(odds[0]), np.ones_like(odds[0])
    for o in odds:
        if back:  # later words act first
            a, b, c, d = o * (a * s11 + b * s01), a * s10 + b * s00, o * (c * s11 + d * s01), c * s10 + d * s00
        else:
            a, b, c, d = o * (s11 * a + s01 * c), o * (s11 * b + s01 * d), s10 * a + s00 * c, s10 * b + s00 * d
        size = a + b + c + d
        a, b, c, d = a / size, b / size, c / size, d / size
    return np.stack([a, b, c, d])


def marginals(emission: np.ndarray, rows: Rows, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each word is toxic, and of each pair of neighbouring states summed over all texts.

    A text begins after, and ends before, a word that is not toxic.
    """
    odds = np.exp(np.clip(emission.T, -30, 30), order="C")
    steps = np.exp(follow)
    (s00, s01), (s10, s11) = steps
    enter, leave = np.zeros(rows.count), np.full(rows.count, s10 / s00)  # toxic to not toxic, by the words before and after the row
    if rows.deeper:
        a, b, c, d = row_maps(odds, steps, back=False)
        for at in rows.deeper:
            x = enter[at - 1]
            enter[at] = (a[at - 1] * x + b[at - 1]) / (c[at - 1] * x + d[at - 1])
        a, b, c, d = row_maps(odds, steps, back=True)
        for at in reversed(rows.deeper):
            x = leave[at]
            leave[at - 1] = (a[at] * x + b[at]) / (c[at] * x + d[at])
    ahead = np.empty_like(odds)
    before = enter
    for t, o in enumerate(odds):
        before = ahead[t] = o * (s01 + s11 * before) / (s00 + s10 * before)
    both, pairs, behind = np.empty_like(odds), np.zeros((2, 2)), leave
    for t in range(len(odds) - 1, -1, -1):
        both[t] = ahead[t] * behind
        before, after = ahead[t - 1] if t else enter, odds[t] * behind
        stay, turn = s00 + s01 * after, s10 + s11 * after
        share = 1 / (stay + before * turn)
        toxic = before * share
        pairs += [[s00 * share.sum(), s01 * (share @ after)], [s10 * toxic.sum(), s11 * (toxic @ after)]]
        behind = turn / stay
    return (both / (1 + both)).T, pairs


def telling(used: np.ndarray, toxic: np.ndarray, least: float = 12.0) -> np.ndarray:
    """Whether each feature is one that toxic documents use and clean ones do not, with a log-likelihood ratio of ``least`` or more.

    ``used`` has pairs of a document and a feature, each once.
    """
    a, b = (np.bincount(used[1][toxic[used[0]] == side], minlength=used[1].max(initial=-1) + 1) for side in (True, False))
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    part = a / np.maximum(a + b, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = a * np.log(part / share) + np.where(b > 0, b * np.log((1 - part) / (1 - share)), 0.0)
    return (part > 0.9) & (ratio >= least)


class ToxicWords:
    """The fitted field: weights of hashed features, transitions, and the logistic function from the top word to the document."""

    def __init__(self, texts: list[np.ndarray], labels: list[int], steps: int = 100) -> None:
        """``texts`` are the :func:`features` of different documents."""
        y = np.array(labels, bool)
        sizes = np.array([x.shape[1] for x in texts], np.int64)
        self.weights: dict[int, float] = {}
        self.bias, self.follow, self.slope, self.shift = -6.0, np.zeros((2, 2)), 0.0, float(np.log((y.sum() + 1) / (len(y) - y.sum() + 10)))
        if not sizes.sum():
            return
        names = np.unique(np.concatenate(texts, axis=1))
        x = np.concatenate([np.searchsorted(names, text).astype(np.int32) for text in texts], axis=1)
        texts.clear()
        document = np.repeat(np.arange(len(y)), sizes)
        used = np.unique(np.concatenate([document * len(names) + part for part in x]))
        marks = telling(np.stack(np.divmod(used, len(names))), y)
        if not marks.any():  # nothing to tell apart: the share of toxic documents
            return
        tags = (y[document] & (marks[x[0]] | marks[x[1]])).astype(np.int8)
        before = np.concatenate([[0], tags[:-1]])
        before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
        followed = np.bincount(2 * before + tags, minlength=4).reshape(2, 2).astype(float)
        toxic = int(tags.sum())
        # texts in groups of about AT_ONCE rows
        group = np.cumsum(-(-sizes // ROW)) // AT_ONCE
        edges = np.flatnonzero(np.diff(group, prepend=-1, append=group[-1] + 1))
        word = np.concatenate([[0], np.cumsum(sizes)])
        parts = [(slice(word[a], word[b]), Rows(sizes[a:b])) for a, b in zip(edges, edges[1:])]
        w, total = np.zeros(len(names)), np.full(len(names), 1e-6)
        for _ in range(steps):
            slope, pairs, missed = -0.02 * w, np.zeros((2, 2)), 0.0
            for at, rows in parts:
                p, both = marginals(rows.filled(w[x[0, at]] + w[x[1, at]] + self.bias, CLEAN), rows, self.follow)
                miss = tags[at] - p.ravel()[rows.words]
                for part in x:
                    slope += np.bincount(part[at], miss, len(w))
                both[0, 0] -= rows.count * ROW - len(miss)  # places after the ends
                pairs += both
                missed += float(miss.sum())
            total += slope * slope
            w += 0.5 * slope / np.sqrt(total)
            self.bias += 0.5 * float(np.clip(missed / toxic, -1, 1))
            self.follow += 0.5 * np.clip((followed - pairs) / toxic, -1, 1)
        top = np.concatenate([self.tops(w[x[0, at]] + w[x[1, at]] + self.bias, rows)[0] for at, rows in parts])
        self.weights = {int(names[i]): float(w[i]) for i in np.flatnonzero(np.abs(w) > 1e-3)}
        self.slope, self.shift = 1.0, 0.0
        for _ in range(500):
            p = 1 / (1 + np.exp(-np.clip(self.slope * top + self.shift, -30, 30)))
            self.slope += 0.1 * float(((y - p) * top).mean()) - 0.001 * self.slope
            self.shift += 0.3 * float((y - p).mean())

    def tops(self, emission: np.ndarray, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each text's likeliest word, between -8 and 8, and each word's probability."""
        p = marginals(rows.filled(emission, CLEAN), rows, self.follow)[0] if rows.count else np.zeros((0, ROW))
        top = np.full(len(rows.rows), 1e-9)
        some = rows.rows > 0
        if some.any():
            top[some] = np.maximum.reduceat(p.max(axis=1), rows.first[some])
        top = np.clip(top, 1e-9, 1 - 1e-9)
        return np.clip(np.log(top / (1 - top)), -8, 8), p.ravel()[rows.words]

    def score(self, texts: list[str], memo: dict[str, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's probability, its number of words, and the probability of all words in order."""
        words = [WORD.findall(t) for t in texts]
        out = []
        for w in (w for ws in words for w in ws):
            e = memo.get(w)
            if e is None:
                e = self.bias + sum(self.weights.get(int(f), 0.0) for f in features([w]).ravel())
                if len(memo) < 100_000 and len(w) <= 64:
                    memo[w] = e
            out.append(e)
        sizes = np.array([len(ws) for ws in words], np.int64)
        top, p = self.tops(np.array(out, float), Rows(sizes))
        return 1 / (1 + np.exp(-np.clip(self.slope * top + self.shift, -30, 30))), sizes, p


def hashed_sample(sample: DataFrame) -> tuple[list[np.ndarray], list[int]]:
    """Features and labels of the sample's different texts, hashed by the tasks that read them."""
    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(*batch.columns):
                text = text.as_py() or ""
                digest = xxhash.xxh64_intdigest(text) >> 1
                yield pa.RecordBatch.from_arrays([pa.array([digest]), pa.array([label.as_py()], pa.int32()),
                                                  pa.array([features(WORD.findall(text)).tobytes()])], ["digest", "label", "features"])

    table = sample.select("text", "label").mapInArrow(run, "digest long, label int, features binary").toArrow()
    order = pc.sort_indices(table, [("digest", "ascending"), ("label", "descending")]).to_numpy()
    found = table.take(order[np.unique(table["digest"].to_numpy()[order], return_index=True)[1]])
    return [np.frombuffer(x.as_buffer(), np.int64).reshape(2, -1) for x in found["features"]], found["label"].to_pylist()


def score_toxicity(docs: DataFrame, labels: DataFrame, train: str = "true", label: str = "toxic", most: int = 4_000) -> DataFrame:
    """``docs`` with ``toxicity``: a struct of the document's ``score`` and the ``spans`` (start, end in characters) of toxic words.

    Learns from about ``most`` labelled documents for which ``train`` holds.  Only
    the text is an input.  Null texts count as empty and have no spans; repeated
    rows score alike; without labels all documents get the same low score; an empty table
    stays empty.  A column of ``docs`` that is called ``toxicity`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(ToxicWords(*hashed_sample(labelled_sample(docs, labels, label, train, most))))
    give_back()

    @F.pandas_udf("score double, spans array<struct<start:int,end:int>>")
    @returning_memory
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memo: dict[str, float] = {}
        for batch in batches:
            scores, spans = [], []
            for at in range(0, len(batch), 500):
                texts = [t or "" for t in batch.iloc[at:at + 500]]
                found, sizes, p = model.value.score(texts, memo)
                scores.append(found)
                for text, likely in zip(texts, np.split(p >= 0.5, np.cumsum(sizes)[:-1])):
                    places = [m.span() for m in WORD.finditer(text)] if likely.any() else []
                    spans.append([{"start": places[i][0], "end": places[i][1]} for i in np.flatnonzero(likely)])
            yield pd.DataFrame({"score": np.concatenate(scores) if scores else [], "spans": spans})

    return docs.withColumn("toxicity", score("text"))
