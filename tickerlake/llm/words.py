"""Split whole columns of texts into numbered words, exactly and without a Python loop over words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: For every byte the byte to read in its place: A-Z as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: The same, and every ASCII character but letters and digits as a space.
TERMS = LOWER.copy()
TERMS[[b for b in range(128) if not chr(b).isalnum()]] = 32


@dataclass
class NumberedWords:
    """The words of several texts, one after the other.

    ``ids``: each word's place in ``names``, the distinct words; text ``i`` holds words ``bounds[i]`` to
    ``bounds[i + 1]``.
    """

    ids: np.ndarray
    names: pa.Array
    bounds: np.ndarray

    def texts(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def translate(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """Texts (strings without nulls) with every byte replaced as ``table`` says; bytes from 128 on must stay."""
    _, ends, data = texts.buffers()
    if data is None or not len(texts):
        return texts
    changed = pa.py_buffer(table[np.frombuffer(data, np.uint8)])
    return pa.Array.from_buffers(pa.string(), len(texts), [None, ends, changed], offset=texts.offset)


def number_words(texts: pa.Array, table: np.ndarray | None = None) -> NumberedWords:
    """Split texts (strings without nulls) at ASCII white space, after :func:`translate` if a table is given."""
    parts = pc.ascii_split_whitespace(texts if table is None else translate(texts, table))
    words = parts.flatten()
    real = pc.greater(pc.binary_length(words), 0)  # white space at either end of a text leaves an empty word
    kept = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    starts = parts.offsets.to_numpy()
    coded = words.filter(real).dictionary_encode()
    return NumberedWords(coded.indices.to_numpy(zero_copy_only=False), coded.dictionary, kept[starts - starts[0]])
