"""Near-duplicate documents: HyperMinHash sketches propose groups, full shingle sets confirm the links.

1. Every text becomes a sketch of 128 compressed registers.  Texts with equal shingle sets form one class.
2. Runs of five registers are band keys.  They may miss links of short texts, whose keys are the smallest shingles
   instead: so many that two texts over the threshold must have one in common.  A class is paired with the smallest id under each of its keys, and a
   pair stays if the similarity estimated from the registers, corrected for chance collisions, is not clearly
   under the threshold.  Where this leaves the classes under a key in several groups, all of them are compared,
   in blocks.  The connected groups of these pairs are *families*: wide enough that both ends of a true link
   share one.
3. Within a family intersections are counted exactly, as a matrix product over shared shingles.  A large family is
   cut into blocks, and a few of its texts stand in every block, so that the links inside blocks already join most
   copies.  Texts that are joined need no further comparison: only those outside the family's largest group meet
   the other blocks.  A piece of work reports only the links that join its documents, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import component_edges, connected_components
from .frames import stored, parts_for
from .wordhash import hash_words, lean, lean_batches, mix, plain_texts, slices, window_hashes

#: Bytes of text that are sketched or cut into shingles at once.
SLICE_BYTES = 1 << 20
#: Registers of a sketch: 2 ** 7.
BUCKET_BITS = 7
#: Bits of a register below its leading-zero count.
MANTISSA_BITS = 10
#: Largest set of shingles with exact keys.
SHORT = 125
#: Registers in a band key, and distance between the starts of two keys.
BAND, STEP = 5, 4
#: Shingles and texts in one exact comparison; larger families are cut into blocks of this size.
BLOCK_SHINGLES, BLOCK_TEXTS = 1_000_000, 1000
#: Texts of a large family that stand in all of its blocks.
ANCHORS = 3
#: Sketches under one key that are compared in one piece; larger keys are cut into blocks of this size.
BLOCK_SKETCHES = 2000
#: Sketches that one task reads for such comparisons.
TASK_SKETCHES = 20_000
#: Cells of the incidence matrix that are multiplied at once.
MATRIX_CELLS = 8_000_000
_ROW_BITS = 12
MAX_ROWS = 1 << _ROW_BITS


def sketch(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle-set size, 128-bit set fingerprint and HyperMinHash registers of up to 4,096 texts, and all shingles.

    The shingles are distinct hashes, ascending within each text.

    A register keeps, of the smallest hash that falls into its bucket, the number of leading zeros and the next
    ten bits; 0 marks an empty bucket.  Texts with fewer words than ``shingle`` have their whole sequence as the
    only shingle; texts without words have an empty set.
    """
    rows = len(texts)
    words = hash_words(texts, lower=True)
    hashes, row = shingles(words, shingle)
    # One sort brings equal shingles of a text together, ordered by bucket and value.
    keys = (row.astype(np.uint64) << np.uint64(64 - _ROW_BITS)) | (hashes >> np.uint64(_ROW_BITS))
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    row = (keys >> np.uint64(64 - _ROW_BITS)).astype(np.int64)
    sizes = np.bincount(row, minlength=rows)
    first = np.concatenate([[0], np.cumsum(sizes)])
    body = keys & np.uint64((1 << (64 - _ROW_BITS)) - 1)
    prints = np.zeros((rows, 2), np.uint64)
    for k, salt in enumerate((0x51, 0xA7)):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(body + np.uint64(salt)), dtype=np.uint64)])
        prints[:, k] = sums[first[1:]] - sums[first[:-1]]
    left = 64 - _ROW_BITS - BUCKET_BITS
    bucket = keys >> np.uint64(left)
    lead = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(keys) else np.empty(0, int)
    rest = keys[lead] & np.uint64((1 << left) - 1)
    # frexp gives the position of the highest set bit; rest has 45 bits, which a double holds exactly.
    fraction, exponent = np.frexp(rest.astype(np.float64))
    zeros = left - exponent
    mantissa = np.where(rest > 0, (fraction * 2 - 1) * (1 << MANTISSA_BITS), 0).astype(np.int64)
    registers = np.zeros((rows, 1 << BUCKET_BITS), np.uint16)
    registers[row[lead], (bucket[lead] & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)] = \
        1 + (zeros << MANTISSA_BITS) + mantissa
    return sizes, prints, registers, body


def shingles(words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text each belongs to; short texts give one run of all words."""
    text = words.texts()
    out = window_hashes(words.hashes, size)
    inside = text[:len(out)] == text[size - 1:] if len(out) else np.empty(0, bool)
    hashes, owner = out[inside], text[:len(out)][inside]
    counts = np.diff(words.bounds)
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            runs = window_hashes(words.hashes, n)[words.bounds[short]]
            hashes, owner = np.concatenate([hashes, runs + np.uint64(n)]), np.concatenate([owner, short])
    return hashes, owner


def band_keys(registers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct band keys of each sketch and the row each belongs to.

    A key hashes five filled registers in a row, with their places; empty ones are stepped over, around the end
    if need be, so that short texts have keys as selective as long ones.
    """
    rows, width = registers.shape
    filled = registers > 0
    value = mix(registers.astype(np.uint64) + (np.arange(width, dtype=np.uint64) << np.uint64(32)))
    place = np.where(filled, np.arange(width), 2 * width)
    after = np.minimum.accumulate(np.concatenate([place, place + width], 1)[:, ::-1], 1)[:, ::-1]
    at = after[:, :width:STEP]
    key = np.zeros(at.shape, np.uint64)
    some = filled.any(1)
    line = np.arange(rows)[:, None]
    for _ in range(BAND):
        at = np.where(some[:, None], at % width, 0)
        key = mix(key * np.uint64(31) + value[line, at])
        at = after[line, at + 1]
    order = np.sort(key, 1)
    new = np.concatenate([np.ones((rows, 1), bool), order[:, 1:] != order[:, :-1]], 1) & some[:, None]
    return order[new], np.nonzero(new)[0]


def prefix_keys(sizes: np.ndarray, hashes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest shingles of each set of up to ``SHORT``, and the row each belongs to.

    Sets of a similarity of ``percent`` / 100 share at least that part of the larger one.  So if ``n`` shingles are
    in a set, the smallest that both hold is among its ``n - ceil(n * percent / 100) + 1`` smallest.
    """
    taken = np.where((sizes > 0) & (sizes <= SHORT), sizes + -sizes * percent // 100 + 1, 0)
    row = np.repeat(np.arange(len(sizes)), taken)
    place = np.arange(len(row)) - np.repeat(np.cumsum(taken) - taken, taken)
    return mix(hashes[(np.cumsum(sizes) - sizes)[row] + place] + np.uint64(0x3D)), row


def candidate_keys(sizes: np.ndarray, registers: np.ndarray, hashes: np.ndarray,
                   percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two texts over the threshold share one, and the row each belongs to, in order of rows."""
    exact, exact_row = prefix_keys(sizes, hashes, percent)
    # No partner of a smaller set is too large for exact keys.
    long = np.flatnonzero(100 * sizes > SHORT * percent)
    bands, band_row = band_keys(registers[long])
    keys, row = np.concatenate([exact, bands]), np.concatenate([exact_row, long[band_row]])
    order = np.argsort(row, kind="stable")
    return keys[order], row[order]


def estimate(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard similarity of sketch pairs, and on how many registers each estimate rests.

    Two different values share a register with the chance summed over leading-zero counts, where the mantissas
    must agree as well; that share is taken off the agreement.
    """
    used = ((a > 0) | (b > 0)).sum(1)
    same = ((a == b) & (a > 0)).sum(1)
    chance = 1 / 3 / (1 << MANTISSA_BITS)
    return np.clip((same / np.maximum(used, 1) - chance) / (1 - chance), 0, 1), used


def _sketches(shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain_texts(batch.column(1))
            for start, stop in slices(texts, SLICE_BYTES):
                for first in range(start, stop, MAX_ROWS):
                    last = min(stop, first + MAX_ROWS)
                    sizes, prints, registers, hashes = sketch(texts[first:last], shingle)
                    keys, row = candidate_keys(sizes, registers, hashes, percent)
                    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=last - first))])
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0)[first:last], pa.array(sizes, pa.int64()),
                        pa.array(prints[:, 0].view(np.int64)), pa.array(prints[:, 1].view(np.int64)),
                        pa.array([r.tobytes() for r in registers], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64))),
                    ], ["id", "n_shingles", "print_a", "print_b", "registers", "keys"])
    return lean_batches(run)


def _may_link(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether each sketch pair may reach the similarity."""
    found, used = estimate(a, b)
    # Six standard deviations under the threshold: a true link practically never falls below.
    return found >= similarity - 6 * np.sqrt(similarity * (1 - similarity) / np.maximum(used, 1))


def _registers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, 1 << BUCKET_BITS)


def _close_pairs(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = _may_link(_registers(batch.column(2)), _registers(batch.column(3)), similarity)
            yield batch.select([0, 1]).filter(pa.array(close))
    return lean_batches(run)


def _joins(registers: np.ndarray, group: np.ndarray, block: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Close pairs that join different groups: all against all in one block, or one block against the other."""
    second = int(np.searchsorted(block, block[-1]))  # 0 if there is one block only
    group, pairs = group.copy(), []
    for at in range(second or len(group)):
        others = max(second, at + 1) + np.flatnonzero(group[max(second, at + 1):] != group[at])
        if len(others):
            close = others[_may_link(registers[at][None], registers[others], similarity)]
            joined, first = np.unique(group[close], return_index=True)
            pairs += [(at, int(other)) for other in close[first]]
            if len(joined):
                group[np.isin(group, joined)] = group[at]
    return pairs


def _joining_pairs(similarity: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("block", "ascending"), ("id", "ascending")])
        cell, block, ids, group = (table[c].to_numpy() for c in ("cell", "block", "id", "group"))
        registers = _registers(table["registers"])
        cuts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
        found = [(ids[lo + a], ids[lo + b]) for lo, hi in zip(cuts[:-1], cuts[1:])
                 for a, b in _joins(registers[lo:hi], group[lo:hi], block[lo:hi], similarity)]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})
    return lambda table: lean(run, table)


def _links_of(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what is connected among ``sets``: 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, MATRIX_CELLS // len(sets))
    for first in range(0, int(column.max(initial=-1)) + 1, width):
        lo, hi = np.searchsorted(column, [first, first + width])
        cells = np.zeros((len(sets), min(width, int(column[-1]) + 1 - first)), np.float32)
        cells[owner[lo:hi], column[lo:hi] - first] = 1
        common += cells @ cells.T
    union = sizes[:, None] + sizes[None] - common
    near = 100 * common.astype(np.int64) >= percent * union.astype(np.int64)
    links, open_ = [], np.ones(len(sets), bool)
    for seed in range(len(sets)):
        if open_[seed]:
            open_[seed] = False
            queue = [seed]
            while queue:
                at = queue.pop()
                reached = np.flatnonzero(near[at] & open_)
                open_[reached] = False
                links += [(at, int(r)) for r in reached]
                queue += reached.tolist()
    return links


def _exact_links(shingle: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("id", "ascending")]).combine_chunks()
        cell, ids = table["cell"].to_numpy(), table["id"].to_numpy()
        texts = plain_texts(table["text"].chunk(0)) if len(table) else pa.array([], pa.string())
        sets: list[np.ndarray] = []
        for start, stop in slices(texts, SLICE_BYTES):
            hashes, row = shingles(hash_words(texts[start:stop], lower=True), shingle)
            order = np.lexsort((hashes, row))
            hashes, row = hashes[order], row[order]
            new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])])
            ends = np.cumsum(np.bincount(row[new], minlength=stop - start))
            sets += np.split(hashes[new], ends[:-1])
        cuts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
        found = [(ids[lo + a], ids[lo + b]) for lo, hi in zip(cuts[:-1], cuts[1:])
                 for a, b in _links_of(sets[lo:hi], percent)]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})
    return lambda table: lean(run, table)


def _in_blocks(rows: DataFrame, *group: str) -> DataFrame:
    """Add ``blocks``, how many blocks of bounded size hold a row's group, and ``block``, the one the row is in."""
    size = F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("id") / BLOCK_TEXTS)
    return (rows.join(rows.groupBy(*group).agg(F.ceil(size).cast("int").alias("blocks")), list(group))
            .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))


def _each(count: str):
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1)).alias("other")


def _links_in_cells(docs: DataFrame, cells: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links among the texts that share a cell, ``cells`` being ``(id, n_shingles, cell)``."""
    tasks = parts_for(cells.agg(F.sum("n_shingles").alias("n")).first()["n"], BLOCK_SHINGLES)
    return (docs.join(cells, "id").groupBy(F.pmod("cell", F.lit(tasks)).alias("task"))
            .applyInArrow(_exact_links(shingle, percent), "a long, b long"))


def _block_cells(members: DataFrame) -> DataFrame:
    """One cell for every block of every family, with the anchors of a large family in all of its cells."""
    by_hash = Window.partitionBy("family").orderBy(F.xxhash64("id"), "id")
    anchors = (members.where("blocks > 1").withColumn("place", F.row_number().over(by_hash))
               .where(F.col("place") <= ANCHORS).select("id", "n_shingles", "family", "block", _each("blocks"))
               .where("other != block").drop("block").withColumnRenamed("other", "block"))
    return (members.select(anchors.columns).unionByName(anchors)
            .select("id", "n_shingles", F.xxhash64("family", "block").alias("cell")))


def _remaining_cells(members: DataFrame, components: DataFrame) -> DataFrame:
    """Cells for the pairs of blocks that may still hold a link between texts of different ``components``."""
    large = (members.where("blocks > 1").select("id", "n_shingles", "family")
             .join(components, "id", "left").withColumn("part", F.coalesce("component", "id")))
    largest = (large.groupBy("family", "part").agg(F.count("id").alias("n"))
               .groupBy("family").agg(F.max_by("part", F.struct("n", "part")).alias("largest")))
    split = stored(_in_blocks(stored(large.join(largest, "family").select(
        "id", "n_shingles", "family", (F.col("part") != F.col("largest")).alias("apart"))), "family", "apart"))
    counts = (split.groupBy("family").agg(F.max(F.when(F.col("apart"), F.col("blocks"))).alias("apart_blocks"),
                                          F.max(F.when(~F.col("apart"), F.col("blocks"))).alias("joined_blocks"))
              .where("apart_blocks is not null"))
    split = split.join(counts, "family")
    apart, joined = split.where("apart"), split.where("not apart")
    names = ["id", "n_shingles", "family", "block"]

    def cell(kind: str, first, second):
        return F.xxhash64("family", F.lit(kind), first, second).alias("cell")

    return (apart.select(*names, _each("apart_blocks"))
            .select("id", "n_shingles", cell("apart", F.least("block", "other"), F.greatest("block", "other")))
            .unionByName(apart.select(*names, _each("joined_blocks")).select("id", "n_shingles", cell("joined", "block", "other")))
            .unionByName(joined.select(*names, _each("apart_blocks")).select("id", "n_shingles", cell("joined", "other", "block"))))


def _pairs_within_keys(heads: DataFrame, components: DataFrame, similarity: float) -> DataFrame:
    """Further close pairs among the sketches under one key, where these are in several ``components``.

    Every pair of blocks of a key is a cell of its own.  Keys with the same members are compared once.
    """
    keys = (heads.join(components, "id", "left")
            .select("id", F.coalesce("component", "id").alias("group"), F.explode("keys").alias("key")))
    # Of two members one is the smallest id, so they have been compared.
    split = (keys.groupBy("key").agg(F.count("id").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"),
                                     F.bit_xor(F.xxhash64("id")).alias("members"))
             .where("n > 2 and low < high").groupBy("members", "n").agg(F.min("key").alias("key"))
             .select("key", F.ceil(F.col("n") / BLOCK_SKETCHES).cast("int").alias("blocks"), "n"))
    split = stored(split)
    tasks = parts_for(split.agg(F.sum(F.col("n") * F.col("blocks")).alias("n")).first()["n"], TASK_SKETCHES)
    cells = (keys.join(split.drop("n"), "key").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .select("id", "group", "key", "block", _each("blocks"))
             .select("id", "group", "block", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
                     .alias("cell")))
    return (cells.join(heads.select("id", "registers"), "id").groupBy(F.pmod("cell", F.lit(tasks)).alias("task"))
            .applyInArrow(_joining_pairs(similarity), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: ``id``, ``n_shingles`` (size of its set), ``component_id`` (smallest id that
    links lead to, its own included) and ``kept`` (true for that smallest id).  Words are split at ASCII white
    space and A-Z is read as a-z.  Null and blank texts have an empty set and are linked with nothing; a text
    shorter than a shingle is one shingle.  Ids are integers; rows without one are left out.  Repeated rows of one id
    share its component.  An empty table gives an empty result; further columns are ignored.
    """
    docs = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .where(F.col("id").isNotNull()))
    sketches = stored(docs.mapInArrow(_sketches(shingle, percent), "id long, n_shingles long, print_a long, print_b long, "
                                                        "registers binary, keys array<long>"))
    prints = ["print_a", "print_b", "n_shingles"]
    classes = sketches.where("n_shingles > 0").groupBy(*prints).agg(F.min("id").alias("class"))
    # One sketch per class: that of its smallest id.
    heads = stored(sketches.join(classes.select(F.col("class").alias("id")), "id", "left_semi")
                   .dropDuplicates(["id"]).select("id", "n_shingles", "registers", "keys"))

    keys = heads.select("id", F.explode("keys").alias("key"))
    leads = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    pairs = keys.join(leads.select("key", "a"), "key").where("a < id").select("a", F.col("id").alias("b")).distinct()
    sides = [heads.select(F.col("id").alias(c), F.col("registers").alias(f"registers_{c}")) for c in ("a", "b")]
    close = (pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "registers_a", "registers_b")
             .mapInArrow(_close_pairs(percent / 100), "a long, b long"))
    groups = connected_components(close)
    further = _pairs_within_keys(heads, groups, percent / 100)
    families = connected_components(component_edges(groups).unionByName(further)).withColumnRenamed("component", "family")

    members = stored(_in_blocks(stored(families.join(heads.select("id", "n_shingles"), "id")), "family"))
    components = connected_components(_links_in_cells(docs, stored(_block_cells(members)), shingle, percent))
    further = _links_in_cells(docs, stored(_remaining_cells(members, components)), shingle, percent)
    components = connected_components(component_edges(components).unionByName(further))

    joined = (sketches.join(classes, prints).select("id", "n_shingles", "class")
              .join(components.select(F.col("id").alias("class"), "component"), "class", "left")
              .select("id", "n_shingles", F.coalesce("component", "class").alias("component_id")))
    alone = sketches.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("id") == F.col("component_id"))
