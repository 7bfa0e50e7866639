"""Nearest-vector search by inner product: exact over quantised cells, and approximate over inverted lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import parts_for

#: Vectors and queries that meet in one task.
VECTORS, QUERIES = 16_384, 2_048
#: Highest cell of a component in the exact search.
CELLS = 255
#: Queries that are scored at a time within a task.
TILE = 64
#: Vectors that centres, probes and score floors are fitted on, in the order of a hash of their ids.
SAMPLE = 20_000
#: Share of a sample's true neighbours that the probed lists must hold.
COVERAGE = 0.97
#: Share of the largest possible score by which floors are lowered, well above the rounding of the sample.
MARGIN = 1e-5
#: Dimensions in a column block, and standard deviations a partial score may fall short by before it is given up.
COLUMNS, DOUBT = 16, 3.0

PAIR = "query_id long, vec_id long, score {}"


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector, size)`` of all rows with an id and a vector of finite components only, as doubles."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return (df.select(F.col(id_col).cast("long").alias("id"),
                      F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite)).withColumn("size", F.size("vector")))


def _matrix(table: pa.Table, kind: type = np.float64) -> np.ndarray:
    column = table["vector"].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1).astype(kind, copy=False)


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their ranks; ties go to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of whole numbers as one byte a component: ``low + width * cell``, off by ``width / 2`` at most.

    Where all components lie within 255 of each other, ``width`` is 1 and cells are exact.
    """
    for batch in batches:
        cells, lows, widths = [], [], []
        for vector in batch["vector"]:
            exact = vector.values.to_numpy()
            low = int(exact.min())
            width = max(1.0, (int(exact.max()) - low) / CELLS)
            cells.append(np.rint((exact - low) / width).astype(np.uint8).tobytes())
            lows.append(low)
            widths.append(width)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["size"], batch["same"], pa.array(cells, pa.binary()), pa.array(lows, pa.int64()),
             pa.array(widths, pa.float64())], ["id", "size", "same", "cells", "low", "width"])


def _cell_scan(k: int):
    """Bounds on the scores of all vectors of a block that may be among the ``k`` best of a query."""
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.empty(0, kind)] for kind in (np.int64, np.int64, float, float)]
        if len(vectors) and len(queries):
            ids, same = vectors["id"].to_numpy(), vectors["same"].to_numpy()
            # Of equal vectors those with the smallest ids win every tie.
            order = np.lexsort((ids, same))
            again = (np.diff(same[order]) == 0) & (np.diff(ids[order]) == 0)
            order = order[np.concatenate([[True], ~again])]
            group = np.flatnonzero(np.diff(same[order], prepend=~same[order[0]]))
            place = np.arange(len(order)) - np.repeat(group, np.diff(np.append(group, len(order))))
            kept = order[place <= k]
            kept = kept[np.argsort(ids[kept], kind="stable")]
            vectors, ids = vectors.take(pa.array(kept)), ids[kept]
            cells = np.frombuffer(b"".join(vectors["cells"].to_pylist()), np.uint8).reshape(len(ids), -1)
            low, width = vectors["low"].to_numpy(), vectors["width"].to_numpy()
            query_ids, asked = queries["id"].to_numpy(), _matrix(queries)
            for first in range(0, len(asked), TILE):
                part, own = asked[first:first + TILE], query_ids[first:first + TILE]
                guess = np.concatenate([part @ cells[n:n + 4096].T.astype(np.float64) for n in range(0, len(ids), 4096)], 1)
                guess = guess * width + part.sum(1)[:, None] * low
                total = np.abs(part).sum(1)[:, None]
                doubt = np.where(width > 1, total * width / 2 + 1e-9 * total * (np.abs(low) + CELLS * width), 0.0)
                least, most = guess - doubt, guess + doubt
                itself = own[:, None] == ids
                least[itself] = most[itself] = -np.inf
                kth = np.partition(least, -k, 1)[:, -k, None] if len(ids) >= k else np.full((len(part), 1), -np.inf)
                sure = (least >= kth) & ~itself
                ahead = np.cumsum(sure, 1, dtype=np.int32) - sure  # with smaller ids, and no lower score
                q, v = np.nonzero(~itself & ((most > kth) | ((most == kth) & (ahead < k))))
                for column, values in zip(found, (own[q], ids[v], least[q, v], most[q, v])):
                    column.append(values)
        return pa.table([np.concatenate(c) for c in found], names=["query_id", "vec_id", "least", "most"])
    return run


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every row that ``is_query`` selects.

    Components are read as ``floor(scale * x)``.  A scan over cells of one byte a component bounds every score;
    exact vectors are read only for pairs whose upper bound reaches the kth best lower bound of the query.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; a row is never its own neighbour, ties go to the
    smaller id, and queries with fewer than ``k`` candidates get all of them.  Null vectors and those with a null or
    non-finite component take no part; vectors are compared with those of their own length.  A repeated query is
    asked once.  Queries and vectors meet in blocks, each pair of blocks in its own task.
    """
    def whole(df: DataFrame) -> DataFrame:
        return usable_vectors(df, id_col, vector_col).withColumn(
            "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long")))

    rows, queries = whole(vectors), whole(vectors.where(is_query)).distinct()
    across, down = parts_for(rows.count(), VECTORS), parts_for(queries.count(), QUERIES)
    key = ["size", "row", "column"]
    cells = (rows.withColumn("same", F.xxhash64("vector"))
             .mapInArrow(_cells, "id long, size int, same long, cells binary, low long, width double")
             .withColumn("column", F.pmod(F.xxhash64("id"), F.lit(across)).cast("int"))
             .withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(down - 1)))))
    asked = (queries.withColumn("row", F.pmod(F.xxhash64("id"), F.lit(down)).cast("int"))
             .withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(across - 1)))))
    bounds = cells.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(
        _cell_scan(k), "query_id long, vec_id long, least double, most double")
    query = Window.partitionBy("query_id")
    kth = F.max(F.when(F.col("place") == k, F.col("least"))).over(query)
    open_ = (bounds.withColumn("place", F.row_number().over(query.orderBy(F.desc("least"), "vec_id"))).withColumn("kth", kth)
             .where("kth is null or most >= kth").select("query_id", "vec_id").distinct())
    exact = (open_.join(rows.select(F.col("id").alias("vec_id"), "size", F.col("vector").alias("one")), "vec_id")
             .join(queries.select(F.col("id").alias("query_id"), "size", F.col("vector").alias("other")), ["query_id", "size"]))
    score = F.aggregate(F.zip_with("one", "other", lambda a, b: a * b), F.lit(0).cast("long"), lambda a, b: a + b)
    return _best(exact.select("query_id", "vec_id", score.alias("score")), k)


class ListIndex:
    """Inverted lists around k-means centres of a bounded sample of vectors of one length."""

    def __init__(self, sample: np.ndarray, lists: int, k: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.k, self.sample = k, sample.astype(np.float32)
        self.turn = np.linalg.qr(rng.normal(size=(sample.shape[1], sample.shape[1])))[0]
        lists = min(lists, len(sample))
        centres = self.sample[rng.choice(len(sample), lists, replace=False)]
        for _ in range(10):
            owner = self._owner(self.sample, centres)
            sums = np.zeros_like(centres)
            np.add.at(sums, owner, self.sample)
            counts = np.bincount(owner, minlength=lists)[:, None]
            centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
        self.centres = centres
        self.probes = self._probes_needed(rng)

    @staticmethod
    def _owner(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return (vectors @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)

    def _probes_needed(self, rng: np.random.Generator) -> int:
        """Lists to visit so that they hold the wanted share of true neighbours within the sample."""
        asked = self.sample[rng.choice(len(self.sample), min(500, len(self.sample)), replace=False)]
        near = np.argsort(-(asked @ self.sample.T), 1)[:, 1:self.k + 1]
        place = np.argsort(np.argsort(-(asked @ self.centres.T), 1), 1)  # place of each list in a query's order
        needed = np.take_along_axis(place, self._owner(self.sample, self.centres)[near], 1)
        return int(np.quantile(needed, COVERAGE)) + 1 if needed.size else len(self.centres)

    def lists_of(self, vectors: np.ndarray) -> np.ndarray:
        return self._owner(vectors.astype(np.float32), self.centres)

    def probes_of(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lists to visit, and a score that more than the k nearest of each query reach, equal ones included."""
        lists = np.argsort(-(queries.astype(np.float32) @ self.centres.T), 1)[:, :self.probes]
        sample = self.sample.astype(np.float64)
        inside = queries @ sample.T
        place = 2 * self.k + 1  # some to spare: the query itself may be in the sample, and a few get lost on the way
        floors = np.partition(inside, -place, 1)[:, -place] if inside.shape[1] >= place else \
            np.full(len(queries), -np.inf)
        return lists, floors - MARGIN * np.linalg.norm(queries, axis=1) * np.linalg.norm(sample, axis=1).max()


def _in_lists(index: ListIndex, as_query: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                vectors = _matrix(pa.Table.from_batches([part]))
                if as_query:
                    lists, floors = index.probes_of(vectors)
                else:
                    lists, floors = index.lists_of(vectors)[:, None], np.zeros(len(part))
                ends = np.arange(0, lists.size + 1, lists.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(floors),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(lists.ravel(), pa.int32()))],
                    ["id", "vector", "floor", "lists"])
    return run


def _merge(found: tuple, more: tuple, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of every query among two lists of (query, id, score), best first."""
    query, ids, scores = (np.concatenate(pair) for pair in zip(found, more))
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    top = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[top], ids[top], scores[top]


def _adaptive_scan(k: int, turn: np.ndarray | None = None):
    """Neighbours among the vectors of one list, most of them given up after a few column blocks.

    ``turn`` is the rotation; without one, every vector is scored in full.
    """
    def scan(own: np.ndarray, ids: np.ndarray, asked: np.ndarray, asked_ids: np.ndarray, floors: np.ndarray) -> tuple:
        size, floors = own.shape[1], floors.copy()
        asked_lengths, lengths = np.linalg.norm(asked, axis=1)[:, None], np.linalg.norm(own, axis=1)
        turned, turned_asked = (own, asked) if turn is None else (own @ turn, asked @ turn)
        best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for start in range(0, len(own), 2048):
            part = slice(start, start + 2048)
            open_ = asked_ids[:, None] != ids[part]
            partial = np.zeros(open_.shape)
            for first in range(0, size if turn is not None else 0, COLUMNS):
                last = min(size, first + COLUMNS)
                if open_.mean() > 0.1:
                    partial += turned_asked[:, first:last] @ turned[part, first:last].T
                else:
                    q, v = np.nonzero(open_)
                    partial[q, v] += np.einsum("ij,ij->i", turned_asked[q, first:last], turned[part][v, first:last])
                # Under random rotation the share of the score seen so far foretells the whole, within this error.
                error = DOUBT * asked_lengths * lengths[part] * np.sqrt((size - last) / (size * last)) + 1e-9
                open_ &= partial * size / last + error >= floors[:, None]
            q, v = np.nonzero(open_)
            best = _merge(best, (q, ids[part][v], (own[part][v] * asked[q]).sum(1)), k)
            # What is still to come must reach the kth best so far.
            full = np.flatnonzero(np.bincount(best[0], minlength=len(asked)) == k)
            kth = best[2][np.searchsorted(best[0], full, "right") - 1]
            floors[full] = np.maximum(floors[full], kth - MARGIN * asked_lengths[full, 0] * lengths.max())
        return asked_ids[best[0]], best[1], best[2]

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(vectors) and len(queries):
            ids, own = vectors["id"].to_numpy(), _matrix(vectors)
            query_ids, floors, asked = queries["id"].to_numpy(), queries["floor"].to_numpy(), _matrix(queries)
            for start in range(0, len(asked), TILE):
                part = slice(start, start + TILE)
                found.append(scan(own, ids, asked[part], query_ids[part], floors[part]))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["query_id", "vec_id", "score"])
    return run


def near_top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
               vector_col: str = "embedding") -> DataFrame:
    """About the ``k`` rows with the largest inner product for every row that ``is_query`` selects.

    Every vector is in the inverted list of its nearest centre.  Centres, the number of lists that a query visits
    and a score floor for each query come from a sample of at most 20,000 vectors; the visited lists hold about 97%
    of true neighbours there.  Within a list, rotated vectors are read in column blocks and dropped as soon as
    their partial score makes it unlikely that they reach the floor.

    Vectors are compared with those of their own length.  Rarer lengths, those with up to 20,000 vectors, need no
    index: their vectors are scored in full.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product of the stored vectors in
    double precision.  Ties go to the smaller id; a row is never its own neighbour.  Null and zero vectors and those
    with a null or non-finite component take no part.
    """
    def nonzero(df: DataFrame) -> DataFrame:
        return usable_vectors(df, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))

    rows, queries = nonzero(vectors), nonzero(vectors.where(is_query))
    sizes = rows.groupBy("size").count()
    usual = sizes.orderBy(F.desc("count"), "size").limit(1)
    many = usual.union(sizes.where(F.col("count") > SAMPLE)).distinct().collect()
    few = ~F.col("size").isin([r["size"] for r in many])
    found = _in_blocks(rows.where(few).withColumn("list", F.col("size")),
                       queries.where(few).select("*", F.lit(float("-inf")).alias("floor"), F.col("size").alias("list")),
                       _adaptive_scan(k))
    for size, count in many:
        found = found.union(_near_of_size(rows.where(F.col("size") == size), queries.where(F.col("size") == size), count, k))
    return _best(found, k)


def _near_of_size(rows: DataFrame, queries: DataFrame, count: int, k: int) -> DataFrame:
    """Neighbours among ``count`` vectors of one length, by inverted lists."""
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    index = ListIndex(_matrix(sample), parts_for(count ** 0.5, 1), k)
    shape = "id long, vector array<double>, floor double, lists array<int>"
    held = (rows.select("id", "vector").mapInArrow(_in_lists(index, False), shape)
            .select("id", "vector", F.col("lists")[0].alias("list")))
    asked = (queries.select("id", "vector").mapInArrow(_in_lists(index, True), shape)
             .select("id", "vector", "floor", F.explode("lists").alias("list")))
    return _in_blocks(held, asked, _adaptive_scan(k, index.turn))


def _in_blocks(held: DataFrame, asked: DataFrame, scan) -> DataFrame:
    """``scan`` for the vectors and queries of every list.

    Long lists and lists that many queries visit are cut into blocks; every pair of blocks is its own task.
    """
    parts = (held.groupBy("list").agg(F.ceil(F.count("id") / VECTORS).cast("int").alias("across"))
             .join(asked.groupBy("list").agg(F.ceil(F.count("id") / QUERIES).cast("int").alias("down")), "list"))
    key = ["list", "row", "column"]
    held = (held.join(parts, "list").withColumn("column", F.pmod(F.xxhash64("id"), "across").cast("int"))
            .withColumn("row", F.explode(F.sequence(F.lit(0), F.col("down") - 1))).drop(*parts.columns[1:]))
    asked = (asked.join(parts, "list").withColumn("row", F.pmod(F.xxhash64("id"), "down").cast("int"))
             .withColumn("column", F.explode(F.sequence(F.lit(0), F.col("across") - 1))).drop(*parts.columns[1:]))
    return held.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(scan, PAIR.format("double"))
