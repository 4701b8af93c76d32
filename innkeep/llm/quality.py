"""Quality classifier: a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins. Boosting goes through the features in turn; in each turn a
shallow tree over one feature's bins is fitted to what is still unexplained and added to that
feature's lookup table. The pairs of features that explain most of the rest get tables of their own
in the same way. A text's score is the sum of its table entries, so scoring is a few additions, and
the tables show what the model has learnt.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.llm.batches import id_and_text, map_texts

#: Most labelled rows that a model is fitted on; they are the first by a hash of their id.
MAX_TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6

_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "symbol": b"#$%&*@^~",
    "shout": b"!?", "bar": b"|<>{}[]\\/=_", "stop": b".,;:", "line": b"\n", "high": range(128, 256),
}
_OF_BYTE = np.array([[b in set(c) for c in _CLASSES.values()] for b in range(256)], float)


def features(texts: Iterable[str]) -> np.ndarray:
    """Numbers that describe the form of each whole text."""
    rows = []
    for text in texts:
        raw = text.encode("utf-8", "surrogatepass")
        counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _OF_BYTE
        found = raw.split()
        n = max(len(found), 1)
        rows.append([*counts / max(len(raw), 1), np.log1p(len(found)), len(raw) / n,
                     len(set(found)) / n, sum(map(eq, found, found[1:])) / n,
                     counts[0] / max(counts[0] + counts[1], 1)])
    return np.array(rows).reshape(len(rows), len(_CLASSES) + 5)


def _leaves(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Values of a shallow tree over ordered bins, given the sums in each."""
    g, h = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        low_g, low_h = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = low_g**2 / (low_h + 1) + (g - low_g)**2 / (h - low_h + 1)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g**2 / (h + 1) + 1e-9:
            return np.r_[_leaves(gradient[:cut], weight[:cut], depth - 1),
                         _leaves(gradient[cut:], weight[cut:], depth - 1)]
    return np.full(len(gradient), g / (h + 1))


def _plane(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values of a tree over two features' bins: one cut across, then a tree on either side."""
    best = None
    for turned in (False, True):
        g, h = (gradient.T, weight.T) if turned else (gradient, weight)
        for cut in range(1, len(g)):
            values = np.concatenate([
                np.tile(_leaves(g[part].sum(0), h[part].sum(0), 1), (len(g[part]), 1))
                for part in (slice(cut), slice(cut, None))])
            gain = (2 * values * g - values**2 * h).sum()
            if best is None or gain > best[0]:
                best = gain, values.T if turned else values
    return best[1]


class AdditiveModel:
    """Lookup tables for features and pairs of features, fitted to labels 0 and 1."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 80, rate: float = 0.3) -> None:
        self.edges = [np.unique(np.quantile(c, np.arange(1, BINS) / BINS)) if len(c) else c
                      for c in x.T]
        bins, n = self.bins(x), x.shape[1]
        self.base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
        self.tables = np.zeros((n, BINS))
        self.pairs: list[tuple[int, int]] = []
        self.planes = np.zeros((0, PAIR_BINS, PAIR_BINS))
        if not 0 < y.sum() < len(y):
            return
        score = np.full(len(y), self.base)

        def rest() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-score))
            return y - p, p * (1 - p)

        def sums(cells: np.ndarray, size: int) -> list[np.ndarray]:
            return [np.bincount(cells, w, size) for w in rest()]

        for _ in range(rounds):
            for f in range(n):
                step = rate * _leaves(*sums(bins[:, f], BINS), 2)
                self.tables[f] += step
                score += step[bins[:, f]]
        coarse, shape = bins * PAIR_BINS // BINS, (PAIR_BINS, PAIR_BINS)

        def plane(pair: tuple[int, int]) -> tuple[float, np.ndarray, np.ndarray]:
            cells = coarse[:, pair[0]] * PAIR_BINS + coarse[:, pair[1]]
            g, h = (s.reshape(shape) for s in sums(cells, PAIR_BINS**2))
            values = _plane(g, h)
            return float((2 * values * g - values**2 * h).sum()), values, cells

        self.pairs = sorted(combinations(range(n), 2), key=lambda p: -plane(p)[0])[:PAIRS]
        self.planes = np.zeros((len(self.pairs), *shape))
        for _ in range(rounds // 4):
            for i, pair in enumerate(self.pairs):
                _, values, cells = plane(pair)
                self.planes[i] += rate * values
                score += rate * values.ravel()[cells]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.T)], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        bins = self.bins(x)
        total = self.base + self.tables[np.arange(x.shape[1]), bins].sum(1)
        coarse = bins * PAIR_BINS // BINS
        for (a, b), plane in zip(self.pairs, self.planes):
            total += plane[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-total))


def held_out(id_col: str) -> Column:
    """Whether a row is kept from training, by a checksum of its id; null ids are not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> AdditiveModel:
    """Fit a model on at most MAX_TRAINING_ROWS labelled documents that are not held out.

    Without usable labels every text scores 0.5, with labels of one kind nearly that label.
    """
    usable = labels.where(~held_out(id_col) & F.col(label_col).isin(0, 1) & F.col(
        id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    chosen = usable.orderBy(F.xxhash64("id"), "label").limit(MAX_TRAINING_ROWS)
    # The chosen rows are bounded, so that the documents need no shuffle.
    known = id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "id")
    measured = map_texts(known, lambda texts: {"x": pa.array(
        list(features(texts)), pa.list_(pa.float64()))}, "x array<double>")
    rows = measured.select("id", "label", "x").limit(2 * MAX_TRAINING_ROWS).collect()
    rows.sort(key=lambda r: (r["id"], r["label"], r["x"]))
    x = np.array([r["x"] for r in rows]).reshape(len(rows), len(_CLASSES) + 5)
    return AdditiveModel(x, np.array([r["label"] for r in rows], float))


def score_quality(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Score every whole text: id and ``score``, the probability that its quality is good.

    Null and empty texts are scored too. Repeated rows each give a row, a null id stays null, and
    other columns of the input are left out.
    """
    made = map_texts(id_and_text(docs, id_col, text_col), lambda texts: {
        "score": pa.array(model.score(features(texts)))}, "score double")
    return made.withColumnRenamed("id", id_col)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality score and verdict of every document, and whether it was held out of training."""
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """Only the documents whose text scores at least 0.5, with all their columns."""
    model = fit_quality(docs, labels, text_col=text_col)
    columns = F.struct(*docs.columns)
    rows = docs.select(columns.alias("id"), F.col(text_col).alias("text"))
    return score_quality(rows, model, "id", "text").where("score >= 0.5").select("id.*")
