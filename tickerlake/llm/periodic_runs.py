"""Find passages that repeat with a fixed period, such as looping generator output or copied table rows.

The words of a batch of texts are compressed into a grammar by recompression: rounds of block compression (a run of
one symbol becomes a symbol with a count) and pair compression (symbols fall at random into left and right ones, and
every left-right pair becomes one symbol) until one symbol is left.  Equal passages are compressed alike but for a
symbol or two at either end, so the grammar tells in a logarithmic number of steps how far two places agree.  That
question is asked for places a period apart on a grid that no run of that period can slip through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .wordhash import mix, plain_texts, slices
from .words import number_words

#: A run has at least this many words, and at least this many periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: Bytes of text that share a grammar, and pairs of places looked at together; both bound a task's memory.
SLICE_BYTES, PAIRS = 2 << 20, 1 << 20

RUN = ("start", "length", "period")


class Grammar:
    """A run-length grammar of a string of numbers, kept as its levels from the string up to a single symbol.

    A letter that occurs nowhere else must stand at either end of the string.
    """

    def __init__(self, string: np.ndarray):
        self._next = int(string.max()) + 1
        #: Per level: its symbols, and the letters each of them stands for.
        self.symbols, self.letters = [string.astype(np.int32)], [np.ones(len(string), np.int32)]
        #: Per level but the last: the symbol a level up that each symbol is part of, where the parts of each symbol a
        #: level up begin, and whether these are blocks of one symbol or pairs.
        self.up: list[np.ndarray] = []
        self.first: list[np.ndarray] = []
        self.is_blocks: list[bool] = []
        turn = 0
        while len(self.symbols[-1]) > 1:
            symbols = self.symbols[-1]
            self._join(symbols[1:] == symbols[:-1], True)
            symbols, turn = self.symbols[-1], turn + 1
            is_left = (mix(symbols.astype(np.uint64) + np.uint64(turn << 32)) & np.uint64(1)).astype(bool)
            self._join(is_left[:-1] & ~is_left[1:], False)

    def _join(self, joined: np.ndarray, is_blocks: bool) -> None:
        """Add a level in which neighbours are one symbol where ``joined`` says so; equal ones get equal numbers."""
        if not joined.any():
            return
        symbols, begins = self.symbols[-1], np.append(True, ~joined)
        first = np.append(np.flatnonzero(begins), len(symbols)).astype(np.int32)
        count = np.diff(first)
        made, new = symbols[first[:-1]], np.flatnonzero(count > 1)
        second = count[new] if is_blocks else symbols[first[new] + 1]
        names, which = np.unique((made[new].astype(np.int64) << 32) | second, return_inverse=True)
        made[new] = self._next + which
        self._next += len(names)
        self.up.append((np.cumsum(begins) - 1).astype(np.int32))
        self.first.append(first)
        self.is_blocks.append(is_blocks)
        self.letters.append(np.add.reduceat(self.letters[-1], first[:-1]))
        self.symbols.append(made)

    def common(self, one: np.ndarray, two: np.ndarray, step: int) -> np.ndarray:
        """How many letters agree from different places ``one`` and ``two`` on, read with ``step`` 1 or -1."""
        total = np.zeros(len(one), np.int64)
        query, a, b = np.arange(len(one)), one, two
        stopped = []
        for level in range(len(self.up)):  # up, while both places stand at the edge of a symbol a level up
            edge_a, equal_a = self._ahead(level, a, step)
            edge_b, equal_b = self._ahead(level, b, step)
            at_edge, agree = edge_a & edge_b, self.symbols[level][a] == self.symbols[level][b]
            move = np.where(agree & ~at_edge, np.minimum(equal_a, equal_b), 0)
            total[query] += move * self.letters[level][a]
            a, b = a + step * move, b + step * move
            rises = at_edge | (agree & (equal_a == equal_b))
            stopped.append((query[~rises], a[~rises], b[~rises]))
            query, a, b = query[rises], self.up[level][a[rises]], self.up[level][b[rises]]
            if not len(query):
                break
        query, a, b = stopped.pop()
        while stopped:  # and down, into the symbols that differ
            level, side = len(stopped) - 1, int(step < 0)
            first = self.first[level]
            a, b = first[a + side] - side, first[b + side] - side
            agree = self.symbols[level][a] == self.symbols[level][b]
            move = np.where(agree, np.minimum(self._ahead(level, a, step)[1], self._ahead(level, b, step)[1]), 0)
            total[query] += move * self.letters[level][a]
            query, a, b = (np.concatenate(x) for x in zip((query, a + step * move, b + step * move), stopped.pop()))
        return total

    def _ahead(self, level: int, at: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Whether a symbol a level up begins at each place, and how many equal symbols of it follow from there."""
        up, first = self.up[level][at], self.first[level]
        begin, end = first[up], first[up + 1]
        if step > 0:
            return at == begin, end - at if self.is_blocks[level] else np.ones_like(at)
        return at == end - 1, at - begin + 1 if self.is_blocks[level] else np.ones_like(at)


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows of text, start, end and period: every run in texts of numbered words, by text, start and period."""
    sizes = np.diff(bounds)
    texts = len(sizes)
    string = np.empty(len(words) + texts + 1, np.int64)  # a letter of its own stands before, between and after texts
    begin = bounds[:-1] + np.arange(texts) + 1
    string[np.append(0, begin + sizes)] = np.arange(texts + 1)
    string[np.arange(len(words)) + np.repeat(np.arange(texts), sizes) + 1] = words + texts + 1
    most = np.where(sizes >= MIN_WORDS, sizes // MIN_PERIODS, 0)
    text = np.repeat(np.arange(texts), most)
    if not len(text):
        return np.empty((0, 4), np.int64)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    order = np.argsort(period, kind="stable")
    text, period = text[order], period[order]
    # Words that equal the one a period on: a run has at least so many of them in a row.
    grid = np.maximum(MIN_WORDS - period, (MIN_PERIODS - 1) * period)
    count = -((period - sizes[text]) // grid)
    grammar = Grammar(string)
    known_period, known_end = np.ones(len(string), np.int32), np.zeros(len(string), np.int32)
    found = [np.empty((0, 3), np.int64)]
    sums = np.cumsum(count)
    first = 0
    while first < len(text):
        done = sums[first] - count[first]
        last = max(first + 1, int(np.searchsorted(sums, done + PAIRS, "right")))
        row = np.repeat(np.arange(first, last), count[first:last])
        one = begin[text[row]] + (np.arange(len(row)) + done - (sums - count)[row]) * grid[row]
        two = one + period[row]
        open_ = np.flatnonzero(string[one] == string[two])
        one, two, apart = one[open_], two[open_], period[row[open_]]
        # Both places in a known run whose period divides theirs: they would only find that run again.
        open_ = np.flatnonzero((two >= known_end[one]) | (apart % known_period[one] != 0))
        one, two, apart = one[open_], two[open_], apart[open_]
        start = one - grammar.common(one - 1, two - 1, -1)
        end = two + grammar.common(one, two, 1)
        long = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * apart)
        runs = _smallest_periods(np.column_stack([start[long], end[long], apart[long]]))
        for start, end, apart in runs.tolist():
            known_period[start:end], known_end[start:end] = apart, end
        found.append(runs)
        first = last
    runs = _smallest_periods(np.concatenate(found))
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(begin, runs[:, 0], "right") - 1
    return np.column_stack([text, runs[:, :2] - begin[text][:, None], runs[:, 2]])


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Runs (start, end, period), each stretch once with its smallest period."""
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]]


def _describe(texts: pa.Array) -> list[pa.Array]:
    """Runs of each text, and the text without the words that only repeat."""
    words = number_words(texts)
    runs = find_runs(words.ids, words.bounds)
    text, start, end, period = runs.T
    steps = np.zeros(len(words.ids) + 1, np.int64)
    np.add.at(steps, words.bounds[text] + start + period, 1)
    np.add.at(steps, words.bounds[text] + end, -1)
    kept = np.cumsum(steps[:-1]) == 0
    left = words.names.take(pa.array(words.ids[kept]))
    ends = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
    rows = pa.StructArray.from_arrays([pa.array(x) for x in (start, end - start, period)], list(RUN))
    return [pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), rows),
            pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), left), " ")]


def collapse_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs",
                  collapsed_col: str = "collapsed") -> DataFrame:
    """``docs`` with the periodic runs of each text, and the text with every run cut to its first period.

    A run is a stretch of words in which words ``period`` apart are equal, ``period`` being the smallest such number;
    it spans at least 24 words and three periods, and no neighbouring word could be added.  ``runs_col`` lists
    ``start`` (word number, from 0), ``length`` and ``period``, by start, then period.  ``collapsed_col`` holds the
    remaining words, joined by single spaces.  Words are what ASCII white space separates.

    A null text counts as empty: it has no runs, and its collapsed text is empty.  Repeated rows each get their
    result.  Columns of the input with the names of the new ones are replaced.  A task needs about 20 bytes of
    memory for each byte of its longest text.
    """
    docs = docs.drop(runs_col, collapsed_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain_texts(batch.column(batch.schema.get_field_index(text_col)))
            for start, stop in slices(texts, SLICE_BYTES):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns, *_describe(texts[start:stop])],
                                                 [*part.schema.names, runs_col, collapsed_col])

    kind = ArrayType(StructType([StructField(name, LongType()) for name in RUN]))
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(runs_col, kind),
                                            StructField(collapsed_col, StringType())]))
