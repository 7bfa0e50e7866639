"""Quality classifier over plain document statistics.

Random Fourier features stand in for a Gaussian kernel, so that a linear fit can bend around clusters of good and
bad text.  The fit is a ridge regression whose normal equations are summed per partition, then per matrix row; only
the finished matrix, whose size depends on the number of features alone, reaches the driver.  Isotonic calibration
turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from .wordhash import hash_words, lean_batches, offsets, plain_texts, slices

#: Random features, width of the kernel in standard deviations, and ridge penalty per row.
FEATURES, WIDTH, PENALTY = 256, 4.0, 1e-4
#: Steps in which raw scores are counted for the calibration.
STEPS = 1000
#: Share of the final score that keeps the raw order where the calibration is flat.
ORDER_SHARE = 1e-3

_BYTE_KINDS = np.full(256, 7)  # bytes of letters outside ASCII
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t\r\v\f", b"\n", b".,;:'-?!\"()")):
    _BYTE_KINDS[list(_bytes)] = _kind
_BYTE_KINDS[[b for b in range(128) if _BYTE_KINDS[b] == 7]] = 6  # other signs and control characters
STATISTICS = 17
#: Bytes of text whose statistics are computed at once; the arrays they need are fifty times as large.
SLICE_BYTES = 1 << 20


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of length, character-kind, word-shape and repetition figures per text (from ``plain_texts``)."""
    rows = len(texts)
    words = hash_words(texts)
    size = np.diff(offsets(texts)).astype(np.int64)
    owner = np.repeat(np.arange(rows), size)
    kinds = np.bincount(owner * 8 + _BYTE_KINDS[words.data], minlength=rows * 8).reshape(rows, 8)
    text, count = words.texts(), np.diff(words.bounds)
    per_word = np.maximum(count, 1)
    length = words.ends - words.starts

    def share(flags: np.ndarray) -> np.ndarray:
        return np.bincount(text, weights=flags, minlength=rows) / per_word

    first, last = _BYTE_KINDS[words.data[words.starts]], _BYTE_KINDS[words.data[words.ends - 1]]
    order = np.lexsort((words.hashes, text))
    hashes, group = words.hashes[order], text[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (group[1:] != group[:-1])])[:len(hashes)]
    distinct = np.bincount(group[new], minlength=rows)
    runs = np.diff(np.append(np.flatnonzero(new), len(hashes)))
    most = np.zeros(rows)
    np.maximum.at(most, group[new], runs)
    return np.column_stack([
        np.log1p(size), np.log1p(count), kinds / np.maximum(size, 1)[:, None],
        share(length), share(length > 12), share(first == 1), share(last == 6), share(last == 5),
        distinct / per_word, most / per_word])


@dataclass
class QualityModel:
    """What scoring needs; every part has a size fixed by the number of features."""

    mean: np.ndarray
    scale: np.ndarray
    seed: int = 0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES + 1))
    raw: np.ndarray = field(default_factory=lambda: np.array([0.0]))
    chance: np.ndarray = field(default_factory=lambda: np.array([0.5]))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        directions = rng.normal(size=(STATISTICS, FEATURES)) / WIDTH
        shifts = rng.uniform(0, 2 * np.pi, FEATURES)
        x = np.clip((statistics - self.mean) / self.scale, -10, 10)
        # Plain sums in a fixed order: a matrix product may round a text's score by what else is in its batch.
        angles = np.tile(shifts, (len(x), 1))
        for column, direction in zip(x.T, directions):
            angles += column[:, None] * direction
        return np.column_stack([np.cos(angles) * np.sqrt(2 / FEATURES), np.ones(len(x))])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return (self.features(statistics) * self.weights).sum(1)

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        raw = self.raw_scores(statistics)
        return ((1 - ORDER_SHARE) * np.interp(raw, self.raw, self.chance)
                + ORDER_SHARE / (1 + np.exp(np.clip(-raw, -50, 50))))


def _over_texts(compute, names: list[str]):
    """Batches of ``id, text`` with the text replaced by what ``compute`` makes of it, in bounded slices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain_texts(batch.column(1))
            for start, stop in slices(texts, SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], compute(texts[start:stop])], names)
    return lean_batches(run)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(0, matrix.size + 1, matrix.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(matrix.ravel()))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _normal_equations(model: QualityModel):
    """The partition's sum of ``[features, label]`` products, one row of the matrix per output row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                z = np.column_stack([model.features(_matrix(batch.column(0))), batch.column(1).to_numpy()])
                total = z.T @ z if total is None else total + z.T @ z
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), _lists(total)],
                                             ["line", "sums"])
    return lean_batches(run)


def _sum_lines(table: pa.Table) -> pa.Table:
    return pa.table({"line": table["line"][:1], "sums": _lists(_matrix(table["sums"].combine_chunks()).sum(0)[None])})


def _rising(chance: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Closest non-decreasing sequence: neighbours out of order are pooled into their mean."""
    pools: list[list[float]] = []
    for value, mass in zip(chance.tolist(), weight.tolist()):
        pools.append([value, mass, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, m, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + v * m) / (last[1] + m)
            last[1] += m
            last[2] += n
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel:
    """Learn to tell texts labelled 1 from texts labelled 0, from all labelled rows.

    Rows of ``labels`` with a null label are left out, as are labels without a document.  Without any labelled
    document every text scores one half; with one kind of label only, the score is that label.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"),
                                                              F.col(label_col).cast("double").alias("label"))
    table = texts.mapInArrow(_over_texts(lambda t: _lists(text_statistics(t)), ["id", "statistics"]),
                             StructType([texts.schema["id"]]).add("statistics", ArrayType(DoubleType())))
    table = table.join(known, "id").select("statistics", "label").persist()
    try:
        one = table.agg(*[f(F.element_at("statistics", k + 1)) for k in range(STATISTICS)
                          for f in (F.avg, F.stddev_pop)]).first()
        if one[0] is None:
            return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS))
        model = QualityModel(np.array(one[0::2]), np.maximum(np.array(one[1::2]), 1e-6))
        lines = (table.mapInArrow(_normal_equations(model), "line int, sums array<double>")
                 .groupBy("line").applyInArrow(_sum_lines, "line int, sums array<double>").collect())
        sums = np.array([r["sums"] for r in sorted(lines, key=lambda r: r["line"])])
        gram, rows = sums[:-1, :-1], sums[-2, -2]
        penalty = PENALTY * rows * np.eye(len(gram))
        penalty[-1, -1] = 1e-9
        model.weights = np.linalg.solve(gram + penalty, sums[:-1, -1])
        steps = (table.mapInArrow(_raw_scores(model), "raw double, label double")
                 .groupBy(F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "raw")) * STEPS).alias("step"))
                 .agg(F.avg("raw").alias("raw"), F.avg("label").alias("chance"), F.count("*").alias("n"))
                 .orderBy("step").collect())
    finally:
        table.unpersist()
    model.raw = np.array([r["raw"] for r in steps])
    model.chance = _rising(np.array([r["chance"] for r in steps]), np.array([r["n"] for r in steps]))
    return model


def _raw_scores(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.raw_scores(_matrix(batch.column(0))) if len(batch) else np.empty(0)
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column(1)], ["raw", "label"])
    return lean_batches(run)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a column ``score_col``: the chance, from 0 to 1, that a text deserves the label 1.

    Only the text counts.  A null text scores like an empty one.  A column of the input with the score's name is
    replaced; all others pass through.
    """
    docs = docs.drop(score_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain_texts(batch.column(batch.schema.get_field_index(text_col)))
            for start, stop in slices(texts, SLICE_BYTES):
                scores = model.scores(text_statistics(texts[start:stop]))
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, score_col])

    return docs.mapInArrow(lean_batches(run), StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))
