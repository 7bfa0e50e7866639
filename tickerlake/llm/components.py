"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from .frames import stored
from .wordhash import lean_batches

#: Edges that a task joins at once.
EDGES = 1 << 21
#: Remaining edges, at most, that are joined in a single step instead of further passes.
LAST_EDGES = 1 << 16


def joined_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from the smallest node of each connected group to its others, which replace the given ones."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[:len(a)], place[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        moved = label.copy()
        for end in (a, b):
            np.minimum.at(moved, label[end], low)
            np.minimum.at(moved, end, low)
        while (moved[moved] != moved).any():
            moved = moved[moved]
        if (moved == label).all():
            break
        label = moved
    others = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[label[others]], nodes[others]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of a partition, joined as far as they meet there."""
    held = [np.empty((2, 0), np.int64)]
    for batch in batches:
        held.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
        if sum(part.shape[1] for part in held) >= EDGES:
            held = [np.stack(joined_stars(*np.concatenate(held, 1)))]
            if held[0].shape[1] >= EDGES // 2:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], ["a", "b"])
                held = [np.empty((2, 0), np.int64)]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in joined_stars(*np.concatenate(held, 1))], ["a", "b"])


def _moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of a partition's edges with the smallest node of its connected group there."""
    held = [np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]) for batch in batches]
    if held:
        low, others = joined_stars(*np.concatenate(held, 1))
        lowest = np.unique(low)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([lowest, others])),
                                          pa.array(np.concatenate([lowest, low]))], ["id", "to"])


def _contracted(edges: DataFrame) -> tuple[DataFrame, int]:
    """Edges joined within each partition, and their number, counted while they are stored."""
    seen = Observation()
    stars = edges.select("a", "b").where("a != b").mapInArrow(lean_batches(_stars), "a long, b long")
    left = stored(stars.observe(seen, F.count("*").alias("n")))
    return left, seen.get["n"]


def component_edges(components: DataFrame) -> DataFrame:
    """Edges that stand for components found before, to go on from them with further edges."""
    return components.select(F.col("component").alias("a"), F.col("id").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of ``edges (a, b)``; a component is named by its smallest id.

    Edges are first joined within each partition, which leaves no more of them than nodes.  Each pass then moves every
    node to the smallest node it touches and carries the edges along, so few passes are needed.  The moves, followed in
    order, lead every node to the smallest of its component.  Nodes with very many edges are reduced to one minimum
    before rows meet.  Once no more than ``LAST_EDGES`` edges are left, a pass would take far longer to set up than to
    run, so these few are joined in one step.
    """
    left, n = _contracted(edges)
    moves = []
    while n > LAST_EDGES:
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to"))
                      .select("id", F.least("id", "to").alias("to")))
        moves.append(move)
        ends = (left.join(move.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
                .join(move.select(F.col("id").alias("b"), F.col("to").alias("y")), "b"))
        left, n = _contracted(ends.select(F.col("x").alias("a"), F.col("y").alias("b")))
    if n:
        moves.append(stored(left.coalesce(1).mapInArrow(lean_batches(_moves), "id long, to long")))
    if not moves:
        return edges.select(F.col("a").alias("id"), F.col("a").alias("component")).limit(0)
    found = moves[-1]
    if len(moves) == 1:
        return found.withColumnRenamed("to", "component")
    for move in reversed(moves[:-1]):
        found = (move.join(found.select(F.col("id").alias("to"), F.col("to").alias("end")), "to", "left")
                 .select("id", F.coalesce("end", "to").alias("to")))
    return stored(found.select("id", F.col("to").alias("component")))
