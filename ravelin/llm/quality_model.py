"""A quality classifier that stays readable: a generalized additive model with pairwise interactions.

Each text feature is cut into bins, and the model holds a table of scores per feature and per chosen pair
of features. Boosting goes round the features in a cycle; each step fits a shallow tree to what is left
and adds it to that feature's table. Scoring adds up table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#*$%&<>@^~=+_\\", "bars": b"|", "exclamations": b"!",
    "stops": b".,;:?", "quotes": b"\"'()[]{}", "line_feeds": b"\n", "blanks": b" \t",
}
FEATURES = (*_CLASSES, "log_words", "word_bytes", "longest_word", "distinct_words", "distinct_lines")
_OF_CLASS = np.array([[b in members for members in _CLASSES.values()] for b in range(256)], np.int64)


def text_features(text: str) -> np.ndarray:
    """FEATURES of a whole text: shares of its bytes by kind of character, then measures of its words."""
    raw = text.encode("utf-8", "replace")
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _OF_CLASS / max(1, len(raw))
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x]
    n = max(1, len(words))
    # A long text repeats common words, so distinct words are set against a power of its length.
    rest = np.log1p(len(words)), len(raw) / n, np.log1p(max(map(len, words), default=0)), len(set(words)) / n**0.8, len(set(lines)) / max(1, len(lines))
    return np.concatenate([shares, rest])


def _tree_steps(gradient: np.ndarray, weight: np.ndarray, depth: int, penalty: float = 1.0) -> np.ndarray:
    """Leaf value per bin of a tree over one feature's ordered bins, from sums of gradient and weight."""
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        left, right = g**2 / (w + penalty), (gradient.sum() - g) ** 2 / (weight.sum() - w + penalty)
        cut = int(np.argmax(left + right)) + 1
        if left[cut - 1] + right[cut - 1] > gradient.sum() ** 2 / (weight.sum() + penalty) + 1e-9:
            return np.concatenate([_tree_steps(gradient[s], weight[s], depth - 1, penalty) for s in (slice(cut), slice(cut, None))])
    return np.full(len(gradient), gradient.sum() / (weight.sum() + penalty))


def _pair_steps(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """The same for a table over two features: one cut through the first, then trees over the second."""
    def halves(cut: int) -> np.ndarray:
        sides = (slice(cut), slice(cut, None))
        return np.concatenate([np.tile(_tree_steps(gradient[s].sum(0), weight[s].sum(0), depth), (gradient[s].shape[0], 1)) for s in sides])

    g, w = np.cumsum(gradient, 0)[:-1], np.cumsum(weight, 0)[:-1]
    gain = (g**2 / (w + 1) + (gradient.sum(0) - g) ** 2 / (weight.sum(0) - w + 1)).sum(1)
    return halves(int(np.argmax(gain)) + 1)


@dataclass
class AdditiveModel:
    """Score tables per feature and pair. `edges` are the upper ends of each feature's bins but the last."""

    edges: list[np.ndarray]
    start: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, j]) for j, e in enumerate(self.edges)], 1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row of `features`."""
        at = self.bins(features)
        total = self.start + sum(table[at[:, j]] for j, table in enumerate(self.single))
        total = total + sum(table[at[:, i], at[:, j]] for (i, j), table in self.pairs.items())
        return 1 / (1 + np.exp(-total))


def fit_additive(features: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 4, rate: float = 0.1, depth: int = 2) -> AdditiveModel:
    """Fit an AdditiveModel to 0/1 labels. With labels of one kind only, or none, scores are constant."""
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(column, quantiles)) if len(features) else np.empty(0) for column in features.T]
    mean = np.clip((labels.sum() + 0.5) / (len(labels) + 1), 0.01, 0.99)
    model = AdditiveModel(edges, float(np.log(mean / (1 - mean))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(labels)) < 2:
        return model
    at, total = model.bins(features), np.full(len(labels), model.start)

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - chance, size), np.bincount(cells, chance * (1 - chance), size)

    for _ in range(rounds):
        for j, table in enumerate(model.single):
            step = rate * _tree_steps(*sums(at[:, j], len(table)), depth)
            table += step
            total += step[at[:, j]]

    def cells(pair: tuple[int, int]) -> tuple[np.ndarray, tuple[int, int]]:
        shape = len(edges[pair[0]]) + 1, len(edges[pair[1]]) + 1
        return at[:, pair[0]] * shape[1] + at[:, pair[1]], shape

    def left_over(pair: tuple[int, int]) -> float:
        where, shape = cells(pair)
        gradient, weight = sums(where, shape[0] * shape[1])
        return float((gradient**2 / (weight + 1)).sum())

    usable = [j for j, e in enumerate(edges) if len(e)]
    for pair in sorted(combinations(usable, 2), key=left_over, reverse=True)[:pairs]:
        model.pairs[pair] = np.zeros(cells(pair)[1])
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            where, shape = cells(pair)
            gradient, weight = (x.reshape(shape) for x in sums(where, shape[0] * shape[1]))
            step = rate * _pair_steps(gradient, weight, depth)
            table += step
            total += step.ravel()[where]
    return model


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of all, by a checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> AdditiveModel:
    """Fit the classifier to labelled documents that are not held out.

    `most_rows` bounds the training sample, which is drawn by a hash of the id. Rows without id, text or
    label are left out, and so are labels without a document.
    """
    known = labels.where(F.col(label_column).isin(0, 1) & ~is_held_out(F.col(id_column)))
    chosen = known.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).orderBy(F.xxhash64("id"), "id").limit(most_rows)
    # At most most_rows pairs of numbers: small enough for every executor.
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    names = ["label", *FEATURES]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_features(t.as_py()) for t in batch.column("text")]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.float64()), *map(pa.array, rows.T)], names)

    rows = texts.join(F.broadcast(chosen), "id").select("label", "text").mapInArrow(measure, ", ".join(f"{n} double" for n in names)).toPandas().to_numpy()
    # Rows arrive in any order; sorted, they always give the same sums.
    rows = rows[np.lexsort(rows.T)]
    return fit_additive(rows[:, 1:], rows[:, 0])


def score_quality(docs: DataFrame, model: AdditiveModel, threshold: float = 0.3, text_column: str = "text") -> DataFrame:
    """Add score (0 to 1, higher for better text) and predicted (1 from `threshold` on) to `docs`.

    Whole texts are scored, a null one as an empty one. Columns of `docs` with the names score and
    predicted are replaced; an empty table stays empty."""
    own = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([text_features(t or "") for t in texts]).reshape(-1, len(FEATURES))
        return pd.Series(shared.value.score(rows))

    return own.withColumn("score", score(F.col(text_column))).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
