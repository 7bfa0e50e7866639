"""SentencePiece encoding and decoding with arrays: all words of a batch are merged at the same time.

The vocabulary is a byte-pair model: a word starts as single characters, and the adjacent pair whose joined piece has
the best score is merged, the leftmost first, until no pair is a piece.  One round does this for all distinct words
of a batch at once.  Words that are done leave the arrays, so later rounds only touch the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from .wordhash import hash_spans, offsets, plain_texts, slices

SPACE = "▁"  # stands for a space in the vocabulary
#: Ids that are decoded at once; it bounds a task's memory.
SLICE_IDS = 1_000_000
_NEVER = np.iinfo(np.int32).max


class PieceModel:
    """Lookup arrays made from a byte-pair SentencePiece model with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        reader = SentencePieceProcessor(model_proto=model)
        count = reader.vocab_size()
        pieces = [reader.id_to_piece(i) for i in range(count)]
        normal = [i for i in range(count) if not (reader.is_byte(i) or reader.is_control(i) or reader.is_unknown(i))]
        _, place = np.unique([-reader.get_score(i) for i in normal], return_inverse=True)
        symbol = {pieces[i]: i for i in normal}
        for i in normal:  # characters that only occur inside longer pieces
            for sign in pieces[i]:
                symbol.setdefault(sign, count + len(symbol))
        self.byte_ids = np.zeros(256, np.int64)
        for i in range(count):
            if reader.is_byte(i):
                self.byte_ids[int(pieces[i][1:-1], 16)] = i
        self.count, self.unknown = count, count + len(symbol) + 1
        self.signs = np.full(0x110000, -1, np.int64)
        for text, i in symbol.items():
            if len(text) == 1:
                self.signs[ord(text)] = i
        self.inner = {i: text for text, i in symbol.items() if i >= count}
        pairs = [(symbol[pieces[i][:k]] << 32 | symbol[pieces[i][k:]], int(rank), i)
                 for i, rank in zip(normal, place) for k in range(1, len(pieces[i]))
                 if pieces[i][:k] in symbol and pieces[i][k:] in symbol]
        pairs.sort()
        self.keys, self.ranks, self.joined = (np.array(x, np.int64) for x in zip(*pairs))
        # Where a merged piece can never take part in a better merge than its own, equal pairs may merge together.
        best = np.full(self.unknown, _NEVER, np.int64)
        np.minimum.at(best, self.keys >> 32, self.ranks)
        np.minimum.at(best, self.keys & 0xFFFFFFFF, self.ranks)
        self.together = best[self.joined] > self.ranks
        written = [bytes([int(p[1:-1], 16)]) if reader.is_byte(i) else b"" if reader.is_control(i) else
                   p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.written = np.frombuffer(b"".join(written), np.uint8)
        self.written_ends = np.cumsum([0] + [len(w) for w in written])
        self.starts_with_space = np.array([w[:1] == b" " for w in written])

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of the merge for each pair of symbols, or -1."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, at, -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the bounds of each word in them.  Words are not empty."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        symbols = self.signs[points]
        symbols = np.where(symbols < 0, self.unknown + points, symbols)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        merge = np.append(np.where(word[1:] == word[:-1], self.pair(symbols[:-1], symbols[1:]), -1), -1)
        done = []
        while len(symbols):
            rank = np.where(merge >= 0, self.ranks[merge], _NEVER)
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            size = np.diff(np.append(first, len(word)))
            best = np.minimum.reduceat(rank, first)
            if (best == _NEVER).any():
                out = np.repeat(best == _NEVER, size)
                done.append((word[out], symbols[out]))
                keep = ~out
                symbols, word, merge, rank = symbols[keep], word[keep], merge[keep], rank[keep]
                size, best = size[best < _NEVER], best[best < _NEVER]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, size))
            # Of overlapping pairs every second one goes; where merges could influence each other, only the first.
            run = np.flatnonzero(np.concatenate([[True], np.diff(at) > 1]))
            even = (np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0
            leftmost = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])
            at = at[leftmost | (even & self._all_together(at, merge, leftmost))]
            symbols[at] = self.joined[merge[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            changed = np.zeros(len(symbols), bool)  # symbols whose pair with the next one is new
            changed[at] = True
            changed = changed[keep]
            changed[:-1] |= changed[1:]
            symbols, word, merge = symbols[keep], word[keep], merge[keep]
            fresh = np.flatnonzero(changed[:-1])
            merge[fresh] = np.where(word[fresh] == word[fresh + 1], self.pair(symbols[fresh], symbols[fresh + 1]), -1)
            merge[-1] = -1
        word = np.concatenate([w for w, _ in done])
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], np.concatenate([s for _, s in done])[order]
        if (symbols >= self.count).any():
            word, symbols = self._as_bytes(word, symbols)
        return symbols.astype(np.int32), np.searchsorted(word, np.arange(len(words) + 1))

    def _all_together(self, at: np.ndarray, merge: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
        """For each candidate, whether all candidates of its word may merge in one round."""
        groups = np.flatnonzero(leftmost)
        return np.repeat(np.logical_and.reduceat(self.together[merge[at]], groups), np.diff(np.append(groups, len(at))))

    def _as_bytes(self, word: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece of their own as the ids of their UTF-8 bytes."""
        odd = np.flatnonzero(symbols >= self.count)
        written = [self.byte_ids[list((self.inner.get(s) or chr(s - self.unknown)).encode())] for s in symbols[odd].tolist()]
        times = np.ones(len(symbols), np.int64)
        times[odd] = [len(w) for w in written]
        out = np.repeat(symbols, times)
        out[np.repeat(np.isin(np.arange(len(symbols)), odd), times)] = np.concatenate(written)
        return np.repeat(word, times), out

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of every text."""
        marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(
            " ", pc.replace_substring(texts, SPACE, " "), ""))
        at = offsets(marked).astype(np.int64)
        raw = marked.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[at[0]:at[-1]] if raw is not None else np.empty(0, np.uint8)
        at = at - at[0]
        space = data == 32
        opens = space & ~np.concatenate([[False], space[:-1]])
        opens[at[:-1][np.diff(at) > 0]] = True
        starts = np.flatnonzero(opens)
        if not len(starts):
            return pa.ListArray.from_arrays(pa.array(np.zeros(len(texts) + 1), pa.int32()), pa.array([], pa.int32()))
        ends = np.append(starts[1:], len(data))
        _, sample, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        words = [data[a:b].tobytes().decode().replace(" ", SPACE)
                 for a, b in zip(starts[sample].tolist(), ends[sample].tolist())]
        ids, bounds = self.encode_words(words)
        sizes = np.diff(bounds)[which]
        ends = np.cumsum(sizes)
        flat = ids[np.repeat(bounds[which] - (ends - sizes), sizes) + np.arange(ends[-1])]
        rows = np.append(0, ends)[np.searchsorted(starts, at)]
        return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(flat))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Text of every list of ids; bytes that form no character become U+FFFD."""
        bounds = offsets(ids).astype(np.int64)
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        bounds = bounds - bounds[0]
        first, last = self.written_ends[flat], self.written_ends[flat + 1]
        lead = bounds[:-1][np.diff(bounds) > 0]
        first[lead] += self.starts_with_space[flat[lead]]  # the space put before every text
        sizes = last - first
        ends = np.append(0, np.cumsum(sizes))
        data = self.written[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        cuts = ends[bounds].tolist()
        return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])], pa.string())


@lru_cache(maxsize=2)
def load(model: bytes) -> PieceModel:
    """The model's arrays, made once per Python worker."""
    return PieceModel(model)


def _replaced(df: DataFrame, model_path: str, source: str, target: str, kind: DataType, compute) -> DataFrame:
    with open(model_path, "rb") as file:  # read here, since other machines may not have the file
        model = file.read()
    df = df.drop(target) if target != source else df

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, new in compute(load(model), batch, batch.schema.get_field_index(source)):
                columns = dict(zip(rows.schema.names, rows.columns)) | {target: new}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    fields = {f.name: f for f in df.schema.fields} | {target: StructField(target, kind)}
    return df.mapInArrow(run, StructType(list(fields.values())))


def encode_pieces(df: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``df`` with the ids of every whole text in ``ids_col``, without begin and end marks.

    ``model_path`` is a byte-pair model file on the machine that starts the job.  Null and empty texts have no ids.
    A column of the target's name is replaced; others pass through.
    """
    def compute(model: PieceModel, batch: pa.RecordBatch, at: int):
        texts = plain_texts(batch.column(at))
        for start, stop in slices(texts):
            yield batch.slice(start, stop - start), model.encode(texts[start:stop])
    return _replaced(df, model_path, text_col, ids_col, ArrayType(IntegerType()), compute)


def decode_pieces(df: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``df`` with the text that the ids in ``ids_col`` stand for; null reads as no ids, and no ids as empty text."""
    def compute(model: PieceModel, batch: pa.RecordBatch, at: int):
        ids = batch.column(at)
        if ids.null_count:
            ids = pc.if_else(pc.is_null(ids), pa.scalar([], ids.type), ids)
        for start, stop in slices(ids, SLICE_IDS):
            yield batch.slice(start, stop - start), model.decode(ids[start:stop])
    return _replaced(df, model_path, ids_col, text_col, StringType(), compute)
