"""Text quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features describe the line and its two
neighbours, and neighbouring labels influence each other.  The mean probability of
"good" over a document's lines, weighted by their length, is turned into the
probability that the document is good by a logistic curve.  Training gives
each line the label of its document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.tables import texts

FEATURES = 8
_KINDS = np.full(256, 0, np.uint8)  # letters, non-ASCII bytes among them
_KINDS[0:33] = 1
_KINDS[33:128] = 2
_KINDS[48:58] = 3
_KINDS[65:91] = 4
_KINDS[97:123] = 0
_KINDS[[44, 46]] = 5  # comma and full stop belong to plain prose


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features per line (with those of both neighbours) and line lengths."""
    lines = text.split("\n")
    own = np.zeros((len(lines), FEATURES))
    length = np.zeros(len(lines))
    for i, line in enumerate(lines):
        data = line.encode()
        n = len(data)
        length[i] = n
        if n:
            spaces, symbols, digits, capitals, stops = np.bincount(
                _KINDS[np.frombuffer(data, np.uint8)], minlength=6)[1:].tolist()
            words = line.split()
            count = max(1, len(words))
            own[i] = (min(1.0, n / 200), 4 * symbols / n, 4 * digits / n, 2 * capitals / n, spaces / n * 4,
                      min(2.0, (n - spaces) / count / 10), 1 - len(set(words)) / count, 4 * stops / n)
    around = np.zeros((len(lines) + 2, FEATURES))
    around[1:-1] = own
    edges = np.zeros((len(lines), 3))
    edges[:, 0], edges[0, 1], edges[-1, 2] = 1, 1, 1
    return np.hstack([edges, own, around[:-2], around[2:]]), length


class LineField:
    """A two-label chain: ``weights`` per feature, ``moves`` between labels.

    ``curve`` (slope, middle) turns a document's mean into its score.
    """

    def __init__(self, weights: np.ndarray, moves: np.ndarray, curve: tuple[float, float] = (10.0, 0.5)):
        self.weights, self.moves, self.curve = weights, moves, curve

    def marginals(self, features: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over chains stacked in ``features``.

        ``sizes`` holds their lengths, largest first.  Returns the probability
        of "good" per line and the expected moves between labels.
        """
        good = 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))
        unary, move = np.stack([1 - good, good], axis=1), np.exp(self.moves)
        starts, steps = np.cumsum(sizes) - sizes, int(sizes[0])
        active = np.searchsorted(-sizes, -np.arange(steps), side="left")
        forward, backward = unary.copy(), np.ones_like(unary)
        for t in range(steps):
            at = starts[:active[t]] + t
            if t:
                forward[at] *= forward[at - 1] @ move
            forward[at] /= forward[at].sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(steps - 1, 0, -1):
            at = starts[:active[t]] + t
            coming = unary[at] * backward[at]
            joint = forward[at - 1][:, :, None] * move * coming[:, None, :]
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            message = coming @ move.T
            backward[at - 1] = message / message.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), expected

    def score(self, lines: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability per document that it is good, from its ``line_features``."""
        slope, middle = self.curve
        return 1 / (1 + np.exp(-np.clip(slope * (self.mean_good(lines) - middle), -30, 30)))

    def mean_good(self, found: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Length-weighted mean probability of "good" per document."""
        sizes = np.array([len(length) for _, length in found])
        order = np.argsort(-sizes, kind="stable")
        scores = np.zeros(len(found))
        for part in np.split(order, range(500, len(order), 500)) if len(order) else ():
            good, _ = self.marginals(np.concatenate([found[i][0] for i in part]), sizes[part])
            at = 0
            for i in part:
                weight = found[i][1] + 1
                scores[i] = np.dot(good[at:at + sizes[i]], weight) / weight.sum()
                at += sizes[i]
        return scores


def fit(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 200,
        rate: float = 0.1, penalty: float = 1e-3) -> LineField:
    """Maximise the regularised likelihood with Adam steps over all documents."""
    order = sorted(range(len(documents)), key=lambda i: -len(documents[i][1]))
    sizes = np.array([len(documents[i][1]) for i in order])
    features = np.concatenate([documents[i][0] for i in order])
    wanted = np.repeat(labels[order].astype(float), sizes)
    stays = np.diag([np.sum((sizes - 1) * (labels[order] == k)) for k in (0, 1)]).astype(float)
    width = features.shape[1]

    def slope(at: np.ndarray) -> np.ndarray:
        good, moves = LineField(at[:width], at[width:].reshape(2, 2)).marginals(features, sizes)
        return np.concatenate([features.T @ (wanted - good), (stays - moves).ravel()]) / len(features) - penalty * at

    at = _climb(slope, np.zeros(width + 4), rounds, rate)
    field = LineField(at[:width], at[width:].reshape(2, 2))
    mean = field.mean_good(documents) - 0.5

    def curve_slope(at: np.ndarray) -> np.ndarray:
        off = labels - 1 / (1 + np.exp(-(at[0] * mean + at[1])))
        return np.array([(off * mean).mean(), off.mean()]) - 1e-4 * at

    steep, shift = _climb(curve_slope, np.array([10.0, 0.0]), 5 * rounds, rate)
    field.curve = (steep, 0.5 - shift / steep)
    return field


def _climb(slope, at: np.ndarray, rounds: int, rate: float) -> np.ndarray:
    """Adam: steps along ``slope``, scaled by its recent size per coordinate."""
    speed, size = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, rounds + 1):
        now = slope(at)
        speed, size = 0.9 * speed + 0.1 * now, 0.99 * size + 0.01 * now ** 2
        at = at + rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    return at


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
          text_col: str = "text", max_texts: int = 5_000) -> LineField:
    """Fit on about ``max_texts`` labelled rows, drawn by a hash of their id.

    Only features and labels of those rows reach the machine that fits.
    Null labels are left out; without both labels an error is raised.  An
    empty table of documents gives a field that knows nothing.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("doc_id"),
                                                              F.col(label_col).cast("int").alias("label"))
    share = min(1.0, max_texts / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("quality")), F.lit(1 << 20)) < share * (1 << 20))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features(text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f.ravel() for f, _ in found], pa.list_(pa.float64())),
                 pa.array([n for _, n in found], pa.list_(pa.float64())), batch.column(1)], ["features", "length", "label"])

    rows = (texts(docs, id_col, text_col).join(F.broadcast(drawn), "doc_id").select("text", "label")
            .mapInArrow(describe, "features array<double>, length array<double>, label int").toArrow())
    answers = rows.column("label").to_pylist()
    if not answers and docs.isEmpty():
        return LineField(np.zeros(3 + 3 * FEATURES), np.zeros((2, 2)))
    if len(set(answers)) < 2:
        raise ValueError("training needs texts of both labels")
    documents = [(np.array(f.values).reshape(-1, 3 + 3 * FEATURES), np.array(n.values))
                 for f, n in zip(rows.column("features"), rows.column("length"))]
    return fit(documents, np.array(answers))


def score_quality(docs: DataFrame, field: LineField, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the quality of every whole text, 0 to 1, as column ``out``.

    Null and empty texts count as one empty line.  Repeated rows each get a
    score.  A column already named ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(shared.value.score([line_features(t) for t in text.to_pylist()]), pa.float64())

    return docs.withColumn(out, score(F.coalesce(F.col(text_col), F.lit(""))))
