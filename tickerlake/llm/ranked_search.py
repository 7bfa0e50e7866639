"""Rank documents by the words they share with a query, without scoring every document.

Every task indexes the documents it reads: a posting list for each word that some query holds, and over each list a
sparse table that tells the greatest impact between any two documents in constant time.  The sum of these maxima
bounds the score of an interval of documents.  The search takes the intervals with the highest bounds first, scores
the document in them with the single greatest impact, and goes on with the parts to its left and right, until no
interval can beat the worst of the best documents found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from .frames import parts_for, text_bytes
from .wordhash import plain_texts, slices
from .words import TERMS, number_words

#: Postings in one index, and bytes of query text that are sent to all tasks at once; both bound memory.
POSTINGS, QUERY_BYTES = 1 << 20, 16 << 20
#: Intervals looked at together: few at first, so that a good kth score is found early.
FIRST, MOST = 8, 1024
#: Parts in which the best documents of one query are ranked before they meet.
PARTS = 32


@dataclass
class Queries:
    """Queries with ``terms``, the numbers of their words in ``words``; ``weights`` of all words once known."""

    ids: pa.Array
    terms: list[np.ndarray]
    words: pa.Array
    weights: np.ndarray | None = None
    documents: int = 0
    length: int = 0


class PostingIndex:
    """Posting lists of some documents (numbered from 0) with a range-maximum table over the impacts."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((docs, terms))
        self.docs, self.impacts, self.n_docs = docs[order], impacts[order], n_docs
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        longest = int(np.diff(self.starts).max(initial=1))
        #: Row j: for every posting the place of the greatest impact among it and the 2 ** j - 1 next ones.
        self.best = np.empty((longest.bit_length(), len(order)), np.int32)
        self.best[0] = np.arange(len(order))
        for j in range(1, len(self.best)):
            half = 1 << (j - 1)
            one, two = self.best[j - 1], np.append(self.best[j - 1][half:], self.best[j - 1][-half:])
            self.best[j] = np.where(self.impacts[two] > self.impacts[one], two, one)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest positive sums of weight times impact; ties go to smaller numbers."""
        terms = terms[(self.starts[terms + 1] > self.starts[terms]) & (weights[terms] > 0)]
        found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(terms):
            return found, scores
        weight = weights[terms][:, None]
        # How many documents before each one hold the term, as a place in the posting lists.
        place = np.zeros((len(terms), self.n_docs + 1), np.int32)
        for row, term in enumerate(terms.tolist()):
            place[row, self.docs[self.starts[term]:self.starts[term + 1]] + 1] = 1
        np.cumsum(place, axis=1, out=place)
        place += self.starts[terms][:, None].astype(np.int32)

        def look(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
            """Intervals with the bound of each and the document to split it at, those without a posting left out."""
            left, right = place[:, low], place[:, high]
            size = right - left
            level = np.frexp(np.maximum(size, 1))[1] - 1
            left = np.where(size > 0, left, 0)
            one = self.best[level, left]
            two = self.best[level, np.where(size > 0, right - (1 << level), 0)]
            top = np.where(self.impacts[two] > self.impacts[one], two, one)
            value = np.where(size > 0, weight * self.impacts[top], 0)
            most = value.argmax(0)
            some = np.flatnonzero(value.max(0) > 0)
            return low[some], high[some], value.sum(0)[some], self.docs[top[most[some], some]]

        low, high, bound, split = look(np.array([0]), np.array([self.n_docs]))
        take = FIRST
        while len(low):
            if len(low) > take:
                chosen = np.zeros(len(low), bool)
                chosen[np.argpartition(-bound, take)[:take]] = True
            else:
                chosen = np.ones(len(low), bool)
            at = split[chosen]
            here = place[:, at]
            score = np.where(place[:, at + 1] > here, weight * self.impacts[np.minimum(here, len(self.docs) - 1)], 0).sum(0)
            found, scores = np.append(found, at), np.append(scores, score)
            top = np.lexsort((found, -scores))[:k]
            found, scores = found[top], scores[top]
            parts = look(np.append(low[chosen], at + 1), np.append(at, high[chosen]))
            low, high, bound, split = (np.append(old[~chosen], new) for old, new in
                                       zip((low, high, bound, split), parts))
            if len(scores) == k:
                open_ = bound >= scores[-1]
                low, high, bound, split = low[open_], high[open_], bound[open_], split[open_]
            take = min(2 * take, MOST)
        return found, scores


def _postings(texts: pa.Array, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term, text and number of occurrences for each known word of each text, and each text's length in words."""
    split = number_words(texts, TERMS)
    known = pc.fill_null(pc.index_in(split.names, value_set=words), -1).to_numpy(zero_copy_only=False)
    term = known[split.ids] if len(known) else np.empty(0, np.int64)
    held = term >= 0
    pairs, count = np.unique((term[held].astype(np.int64) << 32) | split.texts()[held], return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, count, np.diff(split.bounds)


def _count(queries: Queries):
    """Documents that hold each word; under -1 and -2 all documents with a word, and all their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries.words) + 2, np.int64)
        for batch in batches:
            texts = plain_texts(batch.column(1))
            for start, stop in slices(texts):
                term, _, _, length = _postings(texts[start:stop], queries.words)
                total[:-2] += np.bincount(term, minlength=len(queries.words))
                total[-2:] += (length.sum(), (length > 0).sum())
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.where(some < len(total) - 2, some, some - len(total))),
                                          pa.array(total[some])], ["term", "n"])
    return run


def _search(queries: Queries, k: int):
    """The best documents of one task for every query."""
    names = ["item_id", "doc_id", "score"]

    def ranked(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        ids = pa.concat_arrays([p[0] for p in parts])
        order = pc.sort_indices(ids).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))  # documents are numbered by id, so that ties go to smaller ids
        first = np.cumsum([0] + [len(p[0]) for p in parts])
        term, count = (np.concatenate([p[n] for p in parts]) for n in (1, 3))
        doc = np.concatenate([p[2] + n for p, n in zip(parts, first)])
        length = np.concatenate([p[4] for p in parts])
        norm = 50 + 50 * length * queries.documents // max(queries.length, 1)
        impact = 1_000_000_000 * count // (1000 * count + 20 * norm[doc])
        index = PostingIndex(term, place[doc], impact, len(queries.words), len(ids))
        for number, terms in enumerate(queries.terms):
            found, scores = index.search(terms, queries.weights, k)
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.repeat(queries.ids[number], len(found)),
                                                  ids.take(pa.array(order[found])), pa.array(scores)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            texts = plain_texts(batch.column(1))
            for start, stop in slices(texts):
                parts.append((batch.column(0)[start:stop], *_postings(texts[start:stop], queries.words)))
                size += len(parts[-1][1])
                if size >= POSTINGS:
                    yield from ranked(parts)
                    parts, size = [], 0
        if parts:
            yield from ranked(parts)
    return run


def _read_queries(items: DataFrame) -> Queries:
    """Queries from rows of id and text; rows with equal ids are one query."""
    rows = items.groupBy("id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text")).collect()
    words = number_words(pa.array([r["text"] for r in rows], pa.string()), TERMS)
    return Queries(pa.array([r["id"] for r in rows], to_arrow_type(items.schema["id"].dataType)),
                   [np.unique(words.ids[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])], words.names)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id, rank, doc_id, score``.

    Words are runs of letters, digits and characters outside ASCII, A-Z in lower case.  A word weighs more the fewer
    documents hold it; further occurrences in a document add less and less, and less in long documents.  Scores are
    whole numbers above 0; ties go to the smaller document id, and items may have fewer than ``k`` rows or none.

    Documents and items without an id take no part, null texts hold no words, repeated documents each take a rank,
    and rows of items with equal ids are one item.  Items are sent to all tasks, at most 16 MB of text at a time; each
    such block reads the documents twice.  Documents are never shuffled.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("id").isNotNull())
    items = (items.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
             .where(F.col("id").isNotNull() & F.col("text").isNotNull()))
    kind = StructType([StructField("item_id", items.schema["id"].dataType),
                       StructField("doc_id", docs.schema["id"].dataType), StructField("score", LongType())])
    blocks = parts_for(text_bytes(items, "text"), QUERY_BYTES)
    found = docs.sparkSession.createDataFrame([], kind)
    for block in range(blocks):
        queries = _read_queries(items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block))
        counts = {r["term"]: r["n"] for r in docs.mapInArrow(_count(queries), "term long, n long")
                  .groupBy("term").agg(F.sum("n").alias("n")).collect()}
        queries.documents, queries.length = counts.get(-1, 0), counts.get(-2, 0)
        held = np.array([counts.get(term, 0) for term in range(len(queries.words))])
        queries.weights = np.floor(1000 * np.log((2 * queries.documents + 2) / (2 * held + 1))).astype(np.int64)
        found = found.unionByName(docs.mapInArrow(_search(queries, k), kind))
    for key in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))], ["item_id"]):
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
