"""Cut passages that stand more than once in a corpus, by relative Lempel-Ziv parsing.

Each text is parsed greedily into *factors*, copies of words that stand somewhere else.  The reference is the corpus
itself, indexed in blocks by hash.  So that the index stays small, it holds anchors only: of all runs of 18 words in a
window of 35, the one with the smallest hash.  Neighbouring anchors touch or overlap, and equal windows have equal
anchors, which leads to three steps:

1. Texts are dealt into slices.  Each slice sends its anchors to the reference blocks, and learns for each the first
   place in the corpus that has it too.
2. Anchors in a row whose places are in a row as well are one copy: a factor that grows as long as this holds.  What
   is long enough is a duplicate, here and at the place it copies.
3. A window across the end of a factor may stand at yet another place.  Such windows are looked up one by one.

An anchor or window reaches its block once per slice, however often it occurs.  They are told apart by 96 bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .frames import parts_for, text_bytes, unused_name
from .wordhash import Words, hash_words, lean, mix, plain_texts, window_hashes

#: Text in a slice, and text whose anchors one reference block indexes.
SLICE_TEXT, BLOCK_TEXT = 2_000_000, 24_000_000
#: What the operator adds, or puts in place of columns of these names.
ADDED = "n_words long, n_removed long, factors array<struct<start:int,words:int,source_id:{0},source_start:int>>"
#: Rows between slices and blocks.  Without ``keys`` they tell a slice which of its words were copied.
SENT = "slice int, block int, keys binary, checks binary, places binary, ids array<{0}>, starts binary"
ANSWERED = "slice int, block int, step int, items binary, places binary, ids array<{0}>, starts binary"


@dataclass
class Runs:
    """Runs of words in a slice: the word each starts at, and two hashes."""

    word: np.ndarray
    key: np.ndarray
    check: np.ndarray

    def __post_init__(self):
        self.order = np.lexsort((self.check, self.key))  # stable, so equal runs stay in order of their words
        key, check = self.key[self.order], self.check[self.order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
        self.heads = np.flatnonzero(new)
        self.group = np.cumsum(new) - 1
        self.first = self.order[self.heads]

    def blocks(self, count: int) -> np.ndarray:
        """The reference block of every distinct run, in ascending order."""
        return ((self.key[self.first] >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


@dataclass
class Sources:
    """For each run another place that has it (-1: none), in which text and at which word of it."""

    place: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    leads: np.ndarray  # whether the run is the first of its kind in the corpus


class Slice:
    """The texts of a slice in a fixed order, their words, anchors and windows."""

    def __init__(self, table: pa.Table, id_col: str, text_col: str, slice_col: str, window: int):
        order = pa.table({"id": table[id_col], "text": table[text_col]})
        self.table = table.take(pc.sort_indices(order, [("id", "ascending"), ("text", "ascending")])).combine_chunks()
        self.ids = self.table[id_col].combine_chunks()
        self.number, self.window, self.anchor_size = table[slice_col][0].as_py(), window, window // 2 + 1
        self.words: Words = hash_words(plain_texts(self.table[text_col].combine_chunks()))
        self.text = self.words.texts()
        hashes = self.words.hashes
        # Places have a gap between texts, so that no copy goes on from one text to the next.
        self.place = (self.number << 32) + np.arange(len(hashes)) + self.text
        self.windows = np.flatnonzero(self.text[:max(0, len(hashes) - window + 1)] == self.text[window - 1:])
        self.others = mix(hashes ^ np.uint64(0x5851F42D4C957F2D))
        keys = window_hashes(hashes, self.anchor_size)
        least, at = keys[self.windows], self.windows.copy()
        for step in range(1, window - self.anchor_size + 1):
            key = keys[self.windows + step]
            less = key < least
            least[less], at[less] = key[less], self.windows[less] + step
        word, self.anchor_of = np.unique(at, return_inverse=True)
        self.anchors = self._runs(word, keys, self.anchor_size)

    def _runs(self, word: np.ndarray, keys: np.ndarray, size: int) -> Runs:
        checks = window_hashes(self.others, size)
        return Runs(word, keys[word], (checks[word] >> np.uint64(32)).astype(np.uint32))

    def starts(self, word: np.ndarray) -> np.ndarray:
        return word - self.words.bounds[self.text[word]]

    def send(self, runs: Runs, blocks: int) -> list[dict]:
        """Every distinct run, for the block that indexes it."""
        owner = runs.blocks(blocks)
        edges = np.flatnonzero(np.diff(owner, prepend=-1, append=blocks))
        rows = []
        for lo, hi in zip(edges[:-1], edges[1:]):
            own = runs.first[lo:hi]
            word = runs.word[own]
            rows.append({"slice": self.number, "block": int(owner[lo]), "keys": runs.key[own].tobytes(),
                         "checks": runs.check[own].tobytes(), "places": self.place[word].tobytes(),
                         "ids": self.ids.take(pa.array(self.text[word])), "starts": self.starts(word).tobytes()})
        return rows

    def sources(self, runs: Runs, answers: pa.Table, blocks: int) -> Sources:
        """Another place for every run: the first in the corpus, or the next one for the first itself.

        Texts of other slices are appended to ``ids``.
        """
        far, owner, start = (np.full(len(runs.heads), -1, np.int64) for _ in range(3))
        block_of = runs.blocks(blocks)
        for row in answers.to_batches():
            for n in range(len(row)):
                items = np.frombuffer(row["items"][n].as_buffer(), np.int64) + np.searchsorted(block_of, row["block"][n].as_py())
                far[items] = np.frombuffer(row["places"][n].as_buffer(), np.int64)
                start[items] = np.frombuffer(row["starts"][n].as_buffer(), np.int64)
                owner[items] = self.adopt(row["ids"][n].values) + np.arange(len(items))
        word = runs.word[runs.order]
        head, sizes = runs.heads[runs.group], np.diff(runs.heads, append=len(word))
        near = word[head]
        is_head = np.arange(len(word)) == head
        twice = is_head & (sizes[runs.group] > 1)
        near[twice] = word[np.flatnonzero(twice) + 1]
        first_here = (far[runs.group] < 0) | (far[runs.group] > self.place[word[head]])
        use_near = first_here & (~is_head | twice)
        found = Sources(*(np.empty(len(word), kind) for kind in (np.int64, np.int64, np.int64, bool)))
        found.place[runs.order] = np.where(use_near, self.place[near], far[runs.group])
        found.owner[runs.order] = np.where(use_near, self.text[near], owner[runs.group])
        found.start[runs.order] = np.where(use_near, self.starts(near), start[runs.group])
        found.leads[runs.order] = first_here & is_head
        return found

    def adopt(self, ids: pa.Array) -> int:
        """Append texts of other slices to ``ids``; where they begin."""
        if not hasattr(self, "adopted"):
            self.adopted, self.known = [self.ids], len(self.ids)
        self.adopted.append(ids)
        self.known += len(ids)
        return self.known - len(ids)

    def factors(self, runs: Runs, sources: Sources, size: int) -> np.ndarray:
        """Copies of a window's length or more, as rows of: first word, words, place, text and word copied from."""
        if not len(runs.word):
            return np.empty((0, 5), np.int64)
        step = np.diff(self.place[runs.word])
        goes_on = (sources.place[1:] >= 0) & (np.diff(sources.place) == step) & (step <= size)
        opens = np.flatnonzero(np.concatenate([[True], ~goes_on]))
        closes = np.append(opens[1:], len(runs.word)) - 1
        words = runs.word[closes] - runs.word[opens] + size
        long = (sources.place[opens] >= 0) & (words >= self.window)
        opens = opens[long]
        return np.stack([runs.word[opens], words[long], sources.place[opens], sources.owner[opens], sources.start[opens]], 1)

    def unsettled(self, sources: Sources, factors: np.ndarray) -> Runs:
        """Windows with a repeated anchor that no factor holds, and those that factors elsewhere are compared with."""
        change = np.zeros(len(self.words.hashes) + 1, np.int64)
        np.add.at(change, factors[:, 0], 1)
        np.add.at(change, factors[:, 0] + factors[:, 1] - self.window + 1, -1)
        settled = np.cumsum(change)[self.windows] > 0
        asked = (sources.place[self.anchor_of] >= 0) & (~settled | sources.leads[self.anchor_of])
        return self._runs(self.windows[asked], window_hashes(self.words.hashes, self.window), self.window)


def _table(rows: list[dict], schema: pa.Schema) -> pa.Table:
    """Rows with arrays of ids as a table."""
    columns = []
    for field in schema:
        values = [row.get(field.name) for row in rows]
        if field.name == "ids":
            ends = np.cumsum([0] + [len(v) for v in values])
            flat = pa.concat_arrays([v.cast(field.type.value_type) for v in values]) if values else pa.array([], field.type.value_type)
            columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat).cast(field.type))
        else:
            columns.append(pa.array(values, field.type))
    return pa.table(columns, schema=schema)


def _answer(step: int, schema: pa.Schema):
    """For each run that a slice sent: the first place in another slice.  Word of copied runs is passed on, once."""
    def run(table: pa.Table) -> pa.Table:
        is_run = pc.is_valid(table["keys"])
        runs, copied = table.filter(is_run).combine_chunks(), table.filter(pc.invert(is_run)).combine_chunks()
        return pa.concat_tables([_table(_places(runs), schema), _table(_copied(copied), schema)])

    def flat(table: pa.Table, name: str, kind: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])

    def _places(table: pa.Table) -> list[dict]:
        if not len(table):
            return []
        keys, checks, places, starts = (flat(table, *c) for c in (
            ("keys", np.uint64), ("checks", np.uint32), ("places", np.int64), ("starts", np.int64)))
        ids = pc.list_flatten(table["ids"].combine_chunks())
        order = np.lexsort((places, checks, keys))
        same = (keys[order[1:]] == keys[order[:-1]]) & (checks[order[1:]] == checks[order[:-1]])
        head = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(order)), 0))
        other = np.where(head == np.arange(len(order)), np.append(np.where(same, np.arange(1, len(order)), -1), -1), head)
        source = np.empty(len(order), np.int64)
        source[order] = np.where(other >= 0, order[other], -1)
        rows, at = [], 0
        for number, block, sent in zip(table["slice"].to_pylist(), table["block"].to_pylist(),
                                       pc.binary_length(table["checks"]).to_pylist()):
            own = source[at:at + sent // 4]
            at += len(own)
            items = np.flatnonzero(own >= 0)
            if len(items):
                own = own[items]
                rows.append({"slice": number, "block": block, "step": step, "items": items.tobytes(),
                             "places": places[own].tobytes(), "ids": ids.take(pa.array(own)), "starts": starts[own].tobytes()})
        return rows

    def _copied(table: pa.Table) -> list[dict]:
        rows = []
        for number in pc.unique(table["slice"]).to_pylist() if len(table) else ():
            own = table.filter(pc.equal(table["slice"], number)).combine_chunks()
            words, places, starts = (flat(own, c, np.int64) for c in ("checks", "places", "starts"))
            ids = pc.list_flatten(own["ids"].combine_chunks())
            _, first = np.unique(np.stack([places, words]), axis=1, return_index=True)
            rows.append({"slice": number, "items": words[first].tobytes(), "places": places[first].tobytes(),
                         "ids": ids.take(pa.array(first)), "starts": starts[first].tobytes()})
        return rows
    return run


def _cover(copies: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Greedy parse of all copied words: at each word the copy that reaches furthest, as ``(word, words, text, start)``."""
    parts: list[tuple[int, int, int, int]] = []
    rows = copies[np.lexsort((-copies[:, 1], copies[:, 0]))].tolist()
    at, n = -1, 0
    while n < len(rows):
        at = max(at, rows[n][0])
        best = None
        while n < len(rows) and rows[n][0] <= at:
            if best is None or sum(rows[n][:2]) > sum(best[:2]):
                best = rows[n]
            n += 1
        end = best[0] + best[1]
        if end > at:
            parts.append((at, end - at, best[3], best[4] + at - best[0]))
            at = end
    return parts


def _without(words: Words, first: int, last: int, runs: list[tuple]) -> str:
    """The text of words ``first`` to ``last`` without the given runs; what is left keeps its own spacing."""
    pieces, at = [], first
    for start, count, *_ in runs:
        if start > at:
            pieces.append(words.data[words.starts[at]:words.ends[start - 1]].tobytes())
        at = start + count
    if at < last:
        pieces.append(words.data[words.starts[at]:words.ends[last - 1]].tobytes())
    return b"\n".join(pieces).decode()


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35,
                keep_first: bool = False) -> DataFrame:
    """``docs`` without the words of any passage of ``window`` words or more that also stands elsewhere.

    Words are split at ASCII white space.  Every copy of a passage goes, in other texts and in the same one; all
    passages are judged on the input, not on what is left.  Adds ``n_words`` and ``n_removed`` (words before, and
    cut) and ``factors``: first word and length of each copy that was cut, and the id and first word of a text that
    has the same words.  Columns of the input with these names are replaced, others pass through.  Pieces left on
    both sides of a cut are joined by a line feed.  A text without repeats stays as it is; a null text stays null and
    has no words.  Repeated rows repeat each other's passages.

    With ``keep_first`` a passage is cut only where the corpus has it at an earlier place too, so every passage stays
    once.  Texts are ordered by a hash of id and text for this.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    size = text_bytes(docs, text_col)
    slices, blocks = parts_for(size, SLICE_TEXT), parts_for(size, BLOCK_TEXT)
    kind = docs.schema[id_col].dataType.simpleString()
    added, sent, answered = (StructType.fromDDL(ddl.format(kind)) for ddl in (ADDED, SENT, ANSWERED))
    docs = docs.drop(*added.names)
    slice_col = unused_name(docs, "slice")
    dealt = docs.withColumn(slice_col, F.pmod(F.xxhash64(id_col, text_col), F.lit(slices)).cast("int"))
    result = StructType(docs.schema.fields + added.fields)
    sent_schema, answer_schema, schema = map(to_arrow_schema, (sent, answered, result))

    def read(table: pa.Table) -> Slice:
        return Slice(table, id_col, text_col, slice_col, window)

    def parse(part: Slice, answers: pa.Table) -> tuple[Sources, np.ndarray]:
        sources = part.sources(part.anchors, answers, blocks)
        return sources, part.factors(part.anchors, sources, part.anchor_size)

    def send_anchors(table: pa.Table) -> pa.Table:
        part = read(table)
        return _table(part.send(part.anchors, blocks), sent_schema)

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return sent_schema.empty_table()
        part = read(table)
        sources, factors = parse(part, answers)
        rows = part.send(part.unsettled(sources, factors), blocks)
        owner = factors[:, 2] >> 32
        for number in np.unique(owner):
            own = factors[owner == number]
            rows.append({"slice": int(number), "block": part.number % blocks, "checks": own[:, 1].tobytes(),
                         "places": own[:, 2].tobytes(), "ids": part.ids.take(pa.array(part.text[own[:, 0]])),
                         "starts": part.starts(own[:, 0]).tobytes()})
        return _table(rows, sent_schema)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return schema.empty_table()
        part = read(table)
        step = pc.fill_null(answers["step"], 0)
        sources, factors = parse(part, answers.filter(pc.equal(step, 1)))
        windows = part.unsettled(sources, factors)
        copies = [factors, part.factors(windows, part.sources(windows, answers.filter(pc.equal(step, 2)), blocks), window)]
        for row in answers.filter(pc.equal(step, 0)).select(["items", "places", "starts", "ids"]).to_batches():
            for n in range(len(row)):
                words, places, starts = (np.frombuffer(row[c][n].as_buffer(), np.int64) for c in ("items", "places", "starts"))
                owner = part.adopt(row["ids"][n].values) + np.arange(len(words))
                copies.append(np.stack([np.searchsorted(part.place, places), words, places, owner, starts], 1))
        copied = np.concatenate(copies)
        if keep_first:
            copied = copied[copied[:, 2] < part.place[copied[:, 0]]]
        found = _cover(copied)
        words, bounds = part.words, part.words.bounds
        ids = pa.concat_arrays(getattr(part, "adopted", [part.ids])).take(pa.array([f[2] for f in found], pa.int64())).to_pylist()
        ends = np.searchsorted([f[0] for f in found], bounds)
        texts, removed = part.table[text_col].to_pylist(), np.zeros(len(table), np.int64)
        listed: list[list[dict]] = [[] for _ in texts]
        for row in np.flatnonzero(np.diff(ends)):
            own = found[ends[row]:ends[row + 1]]
            texts[row] = _without(words, bounds[row], bounds[row + 1], own)
            removed[row] = sum(f[1] for f in own)
            listed[row] = [{"start": f[0] - bounds[row], "words": f[1], "source_id": i, "source_start": f[3]}
                           for f, i in zip(own, ids[ends[row]:ends[row + 1]])]
        new = {text_col: texts, "n_words": np.diff(bounds), "n_removed": removed, "factors": listed}
        return pa.table([pa.array(new[f.name], f.type) if f.name in new else part.table[f.name].cast(f.type)
                         for f in schema], schema=schema)

    def answered_by_block(rows: DataFrame, step: int) -> DataFrame:
        answer = _answer(step, answer_schema)
        return rows.groupBy("block").applyInArrow(lambda table: lean(answer, table), answered)

    texts = dealt.groupBy(slice_col)
    anchors = answered_by_block(texts.applyInArrow(lambda table: lean(send_anchors, table), sent), 1)
    windows = answered_by_block(texts.cogroup(anchors.groupBy("slice")).applyInArrow(
        lambda table, answers: lean(send_windows, table, answers), sent), 2)
    return texts.cogroup(anchors.union(windows).groupBy("slice")).applyInArrow(
        lambda table, answers: lean(cut, table, answers), result)
