"""Pack documents into training sequences of a fixed number of words, best fit first.

No sequence holds two documents of one source, nor two of one duplicate cluster, so that neighbours in a sequence
are unlike each other.  Documents are dealt into shards of bounded size and every shard is packed on its own.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import parts_for, text_bytes

#: Bytes of text in one shard.
SHARD_TEXT = 8_000_000
#: Stands between two pieces of one sequence.
SEPARATOR = "\n\n"
PACKED = ("sequence string, n_words int, doc_ids array<long>, "
          "pieces array<struct<doc_id:long,part:int,start:int,chars:int>>, text string")
_WORDS = re.compile(r"\S+\s*")


def best_fit(sizes: list[int], marks: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers.  ``marks`` are bitmaps; two items in one bin never share a bit.

    Items come largest first.  Open bins are kept in the order of their free room; from the first one with enough
    room, the search goes on to the next roomier one until the marks are compatible.
    """
    bins: list[list[int]] = []
    rooms: list[tuple[int, int]] = []  # (free room, bin), ascending
    held: list[int] = []  # marks of each bin
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(rooms, (sizes[item], -1))
        while at < len(rooms) and held[rooms[at][1]] & marks[item]:
            at += 1
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(bins)
            bins.append([])
            held.append(0)
        bins[number].append(item)
        held[number] |= marks[item]
        if room > sizes[item]:
            insort(rooms, (room - sizes[item], number))
    return bins


def _pieces(text: str, capacity: int) -> list[tuple[int, int, int]]:
    """``(start, end, words)`` of the parts of a text, in characters; all but the last are full."""
    count = len(text.split())
    if count <= capacity:
        return [(0, len(text), count)]
    starts = [m.start() for m in _WORDS.finditer(text)][::capacity]
    starts[0] = 0
    ends = starts[1:] + [len(text)]
    return [(a, b, min(capacity, count - k * capacity)) for k, (a, b) in enumerate(zip(starts, ends))]


def _pack(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        rows = sorted(zip(*[table[c].to_pylist() for c in ("id", "text", "source", "cluster")]),
                      key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        bits: dict[tuple, int] = {}
        items, marks = [], []
        for number, text, source, cluster in rows:
            # A missing source or cluster is in nobody's way.
            mark = 0
            for key in (("source", source), ("cluster", cluster)):
                if key[1] is not None:
                    mark |= bits.setdefault(key, 1 << len(bits))
            for part, (start, end, words) in enumerate(_pieces(text, capacity)):
                items.append((number, part, start, end, words, text))
                marks.append(mark)
        packed = []
        for k, members in enumerate(best_fit([i[4] for i in items], marks, capacity)):
            chosen = [items[m] for m in members]
            packed.append({
                "sequence": f"{shard}-{k}", "n_words": sum(i[4] for i in chosen), "doc_ids": [i[0] for i in chosen],
                "pieces": [{"doc_id": i[0], "part": i[1], "start": i[2], "chars": i[3] - i[2]} for i in chosen],
                "text": SEPARATOR.join(i[5][i[2]:i[3]] for i in chosen)})
        return pa.Table.from_pylist(packed, schema=_SCHEMA)
    return run


_PIECE = pa.struct([("doc_id", pa.int64()), ("part", pa.int32()), ("start", pa.int32()), ("chars", pa.int32())])
_SCHEMA = pa.schema([("sequence", pa.string()), ("n_words", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                     ("pieces", pa.list_(_PIECE)), ("text", pa.string())])


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   cluster_col: str | None = None, capacity: int = 2048) -> DataFrame:
    """One row per training sequence of at most ``capacity`` words.

    ``pieces`` says which characters of which document stand in ``text``, in order, with a blank line between two;
    ``doc_ids`` names the same documents.  Texts longer than a sequence are cut between words; their full parts
    fill sequences alone.  All text is kept, white space included; null texts and texts without words are left out.
    ``cluster_col`` holds duplicate clusters; without it, texts that are equal but for case and white space form
    one.  A null source or cluster conflicts with nothing.  Repeated rows are packed as often as they occur, apart
    from each other.  An empty table gives no sequences; further columns are ignored.
    """
    docs = docs.where(F.col(text_col).rlike(r"\S"))
    cluster = (F.col(cluster_col).cast("string") if cluster_col else
               F.xxhash64(F.lower(F.regexp_replace(text_col, r"\s+", " "))).cast("string"))
    shards = parts_for(text_bytes(docs, text_col), SHARD_TEXT)
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.col(source_col).cast("string").alias("source"), cluster.alias("cluster"))
            .withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
            .groupBy("shard").applyInArrow(_pack(capacity), PACKED))
