"""Vector and keyword retrieval over stored news chunks, for a whole table of search requests.

* :func:`cosine_topk` - exact nearest chunks.  Chunks are hashed into blocks;
  every request is paired with every block of the chunks it may see (its
  ticker's chunks, or all chunks when it has no filter) through a cogroup, and
  each group is one NumPy matrix product that keeps only its best candidates.
  No request-chunk pair is ever materialised as a row.
* :func:`ann_topk` - approximate nearest chunks: the same blocks over 8-bit codes
  of the vectors; only the best few per request are then scored exactly.
* :func:`diversity_rerank`, :func:`semantic_search`, :func:`search_citations` -
  the two-stage search and the assistant's citation text.
* :func:`keyword_search` - case-insensitive pattern search: an n-gram index
  finds candidates of selective patterns, and a scan in blocks answers the rest.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import print_fixed, py_str
from ..session import checkpoint_root

ALL = "\u0000all"   # group key of requests without a ticker filter
RERANK_LAMBDA = 0.7
REPEAT_ARTICLE_WEIGHT = 0.75
KEYWORD_SCORE = 0.88
#: Similarities that a task holds at once, and vectors or texts that it reads.
MATRIX_ITEMS, TASK_ROWS = 2_000_000, 40_000
#: Stored vectors that are held in double precision at once.
DOUBLE_ROWS = 2_000
#: Lengths of the phrases in the index of keyword search.
PHRASE_SIZES = range(8, 33, 4)
#: Articles that a scan reads in the time an index needs for one candidate, and candidates that a task verifies.
SCAN_GAIN, TASK_PAIRS = 25, 200_000


# ---------------------------------------------------------------------------
# Vector helpers
# ---------------------------------------------------------------------------

def vector_norm(vec: Column) -> Column:
    """Euclidean length in double precision."""
    return F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def l2_normalize(embeddings: DataFrame) -> DataFrame:
    """Every stored vector scaled to unit length; zero vectors are left unchanged."""
    with_norm = embeddings.select("embedding_id", "embedding", vector_norm(F.col("embedding")).alias("norm"))
    unit = F.when(F.col("norm") == 0, F.col("embedding")).otherwise(
        F.transform("embedding", lambda x: (x.cast("double") / F.col("norm")).cast("float")))
    return with_norm.select("embedding_id", "norm", unit.alias("unit_embedding"))


# ---------------------------------------------------------------------------
# Requests and candidates
# ---------------------------------------------------------------------------

def search_requests(requests: DataFrame, fixed_k: int | None = None) -> DataFrame:
    """Requests with ``k`` (top_k or 5), ``n`` = max(15, 3k) candidates and the ticker filter.

    The filter is the upper-cased ticker as given when it has a non-blank
    character, else null (no filter).
    """
    k = F.lit(fixed_k) if fixed_k is not None else F.coalesce(F.col("top_k"), F.lit(5))
    filt = F.when(F.col("ticker").rlike(r"(?U)\S"), F.upper(F.col("ticker")))
    return requests.select("query_id", "query_text", F.col("query_embedding").alias("qvec"),
                           k.cast("int").alias("k"), F.greatest(F.lit(15), k * 3).cast("int").alias("n"),
                           filt.alias("filter_ticker"))


def candidate_chunks(embeddings: DataFrame, articles: DataFrame) -> DataFrame:
    """Chunks whose article exists; only these can be returned by a search."""
    return (embeddings.join(articles.select("article_id").distinct(), on="article_id", how="left_semi")
            .select("embedding_id", "article_id", "ticker", "chunk_index", "embedding"))


_CAND_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("embedding_id", T.StringType()),
    T.StructField("similarity", T.DoubleType()),
])


def _score_block(chunks: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """Best candidates of each request within one block: all ties at the cut are kept."""
    if chunks.empty or queries.empty:
        return pd.DataFrame({f.name: pd.Series(dtype=t) for f, t in zip(
            _CAND_SCHEMA.fields, ["int64", "int32", "object", "float64"])})
    e = np.stack(chunks["embedding"].to_numpy())
    parts = [slice(a, a + DOUBLE_ROWS) for a in range(0, len(e), DOUBLE_ROWS)]
    en = np.concatenate([np.linalg.norm(e[part].astype("float64"), axis=1) for part in parts])
    vectors = queries["qvec"].to_numpy()
    ids = chunks["embedding_id"].to_numpy()
    out_q, out_n, out_e, out_s = [], [], [], []
    turn = min(max(1, MATRIX_ITEMS // len(e)), len(queries))
    sims = np.empty((turn, len(e)))
    for i, (qid, n) in enumerate(zip(queries["query_id"].to_numpy(), queries["n"].to_numpy())):
        at = i % turn
        if at == 0:
            q = np.stack(vectors[i:i + turn]).astype("float64")
            qn = np.linalg.norm(q, axis=1)
            for part in parts:
                sims[:len(q), part] = q @ e[part].astype("float64").T
        with np.errstate(divide="ignore", invalid="ignore"):
            row = np.where((qn[at] > 0) & (en > 0), sims[at] / (qn[at] * en), -np.inf)
        ok = np.isfinite(row)
        cnt = int(ok.sum())
        if cnt == 0:
            continue
        if cnt > n:
            cut = np.partition(row[ok], cnt - n)[cnt - n]
            keep = np.nonzero(ok & (row >= cut - 1e-9))[0]
        else:
            keep = np.nonzero(ok)[0]
        # A matrix product may score equal vectors apart in the last bit; row sums do not, so ties stay ties.
        scores = (e[keep].astype("float64") * q[at]).sum(axis=1) / (qn[at] * en[keep])
        out_q.append(np.full(len(keep), qid, dtype="int64"))
        out_n.append(np.full(len(keep), n, dtype="int32"))
        out_e.append(ids[keep])
        out_s.append(scores)
    if not out_q:
        return _score_block(chunks.iloc[0:0], queries.iloc[0:0])
    return pd.DataFrame({"query_id": np.concatenate(out_q), "n": np.concatenate(out_n),
                         "embedding_id": np.concatenate(out_e), "similarity": np.concatenate(out_s)})


def _rank_candidates(cands: DataFrame, chunks: DataFrame) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), F.col("embedding_id").asc())
    ranked = cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.col("n"))
    meta = chunks.select("embedding_id", "article_id", "ticker", "chunk_index")
    return (ranked.join(meta, on="embedding_id", how="inner")
            .select("query_id", F.col("rank").cast("int").alias("rank"), "embedding_id", "article_id", "ticker",
                    "chunk_index", "similarity"))


def cosine_topk(requests: DataFrame, embeddings: DataFrame, articles: DataFrame,
                chunk_block_rows: int = 20_000, query_block_rows: int = 20_000,
                fixed_k: int | None = None) -> DataFrame:
    """Exact nearest chunks per request: the best ``n`` by cosine similarity, ties by embedding_id.

    A pair with a zero vector on either side is not a candidate.  Requests
    are grouped by what they may see (one ticker's chunks, or all chunks).
    Each group is cut into blocks of at most ``chunk_block_rows`` chunks and
    ``query_block_rows`` requests (sizes from per-group counts), every
    (chunk block, request block) pair is one cogroup, so a ticker with many
    chunks or many requests is spread over many tasks and no block is larger
    than the two bounds.  Large blocks keep copies of the vectors few; their
    similarities are computed a few requests at a time.
    """
    chunks = candidate_chunks(embeddings, articles)
    cands = _block_candidates(search_requests(requests, fixed_k), chunks, chunk_block_rows, query_block_rows)
    return _rank_candidates(cands, chunks)


def _block_candidates(req: DataFrame, chunks: DataFrame, chunk_block_rows: int, query_block_rows: int) -> DataFrame:
    """The best ``n`` chunks of every request within each block of chunks it may see."""
    found, asked = in_blocks(chunks.select("embedding_id", "embedding", "ticker"), "embedding_id",
                             req.select("query_id", "n", "qvec", "filter_ticker"), chunk_block_rows, query_block_rows)
    return found.cogroup(asked).applyInPandas(_score_block, _CAND_SCHEMA)


def in_blocks(items: DataFrame, item_id: str, requests: DataFrame, item_rows: int,
              request_rows: int) -> tuple[GroupedData, GroupedData]:
    """Items (with ``ticker``) and requests (with ``filter_ticker``) dealt to blocks, to be joined by a cogroup.

    Every request meets each item it may see in exactly one block of at most about ``item_rows`` and ``request_rows``.
    """
    requests = requests.withColumn("_g", F.coalesce("filter_ticker", F.lit(ALL)))
    items = items.withColumn("_g", F.explode(F.array("ticker", F.lit(ALL))))
    # One row per ticker.  Broadcast, else all items would meet in one task for the requests without a filter.
    sizes = (items.groupBy("_g").agg(F.count(F.lit(1)).alias("_ni"))
             .join(requests.groupBy("_g").agg(F.count(F.lit(1)).alias("_nr")), on="_g", how="inner")
             .select("_g", F.ceil(F.col("_ni") / F.lit(item_rows)).cast("int").alias("_blocks"),
                     F.ceil(F.col("_nr") / F.lit(request_rows)).cast("int").alias("_turns"), "_ni", "_nr"))
    rows = sizes.agg(F.sum(F.col("_ni") * F.col("_turns") + F.col("_nr") * F.col("_blocks"))).first()[0] or 0
    parts = max(items.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))
    sizes = F.broadcast(sizes.drop("_ni", "_nr"))
    items = (items.join(sizes, on="_g", how="inner")
             .withColumn("_block", F.pmod(F.xxhash64(item_id), "_blocks").cast("int"))
             .withColumn("_turn", F.explode(F.sequence(F.lit(0), F.col("_turns") - 1))).drop("_blocks", "_turns"))
    requests = (requests.join(sizes, on="_g", how="inner")
                .withColumn("_turn", F.pmod(F.xxhash64("query_id"), "_turns").cast("int"))
                .withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).drop("_blocks", "_turns"))
    keys = ["_g", "_block", "_turn"]
    return items.repartition(parts, *keys).groupBy(*keys), requests.repartition(parts, *keys).groupBy(*keys)


# ---------------------------------------------------------------------------
# Approximate search
# ---------------------------------------------------------------------------

def _codes(vec: Column) -> Column:
    """Components as whole numbers from -127 to 127; the scale differs by vector, which cosines do not see."""
    most = F.array_max(F.transform(vec, lambda x: F.abs(x)))
    # The greatest component is bound first, else it would be looked for again at every component.
    return F.transform(F.array(F.nullif(most, F.lit(0.0))), lambda m: F.transform(
        vec, lambda x: F.round(x * 127 / m).cast("tinyint")))[0]


def ann_topk(requests: DataFrame, embeddings: DataFrame, articles: DataFrame, spare: int = 2,
             chunk_block_rows: int = 40_000, query_block_rows: int = 20_000) -> DataFrame:
    """Nearest chunks by 8-bit codes, a quarter of the vectors' size, with true similarities.

    The blocks of :func:`cosine_topk` compare codes.  The best ``spare * n`` chunks of each request are then scored
    on the stored vectors and ranked; a true neighbour is missed only if its code ranks below them all.
    """
    req, chunks = search_requests(requests), candidate_chunks(embeddings, articles)
    coded = chunks.withColumn("embedding", _codes(F.col("embedding"))).filter(F.exists("embedding", lambda x: x != 0))
    rough = _block_candidates(req.withColumn("n", F.col("n") * spare), coded, chunk_block_rows, query_block_rows)
    order = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), F.col("embedding_id").asc())
    rough = rough.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= F.col("n"))
    pairs = (rough.select("query_id", "embedding_id")
             .join(chunks.select("embedding_id", "article_id", "embedding"), on="embedding_id", how="inner")
             .join(req.select("query_id", "n", "qvec"), on="query_id", how="inner"))
    scored = (pairs.withColumn("similarity", _pair_cosine(F.col("qvec"), F.col("embedding")))
              .filter(~F.isnan("similarity")))
    return (scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= F.col("n"))
            .select("query_id", F.col("rank").cast("int").alias("rank"), "embedding_id", "article_id", "similarity"))


@F.pandas_udf(T.DoubleType())
def _pair_cosine(qs: pd.Series, es: pd.Series) -> pd.Series:
    """Row-wise cosine in double precision, one vectorised product per Arrow batch; NaN for a zero vector."""
    if len(qs) == 0:
        return pd.Series([], dtype="float64")
    q = np.stack(qs.to_numpy()).astype("float64")
    e = np.stack(es.to_numpy()).astype("float64")
    qn = np.linalg.norm(q, axis=1)
    en = np.linalg.norm(e, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        sims = np.einsum("ij,ij->i", q, e) / (qn * en)
    return pd.Series(np.where((qn > 0) & (en > 0), sims, np.nan))


# ---------------------------------------------------------------------------
# Reranking and full search
# ---------------------------------------------------------------------------

def diversity_rerank(candidates: DataFrame, requests: DataFrame, fixed_k: int | None = None,
                     lam: float = RERANK_LAMBDA, repeat_weight: float = REPEAT_ARTICLE_WEIGHT) -> DataFrame:
    """Flat penalty on later chunks of an already-seen article, then the top k per request.

    ``reranked_score = round(similarity * (lam + (1 - lam) * p), 4)`` with p = 1
    for an article's first candidate and ``repeat_weight`` for later ones; ties
    keep the candidate order.
    """
    k = search_requests(requests, fixed_k).select("query_id", "k")
    first = F.row_number().over(Window.partitionBy("query_id", "article_id").orderBy("rank")) == 1
    p = F.when(first, F.lit(1.0)).otherwise(F.lit(repeat_weight))
    scored = candidates.withColumn(
        "reranked_score", F.round(F.col("similarity") * (F.lit(lam) + F.lit(1 - lam) * p), 4))
    w = Window.partitionBy("query_id").orderBy(F.col("reranked_score").desc(), F.col("rank").asc())
    return (scored.join(k, on="query_id", how="inner")
            .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= F.col("k"))
            .select("query_id", F.col("_r").cast("int").alias("rank"), "embedding_id", "article_id",
                    "similarity", "reranked_score"))


def semantic_search(requests: DataFrame, embeddings: DataFrame, articles: DataFrame,
                    fixed_k: int | None = None) -> DataFrame:
    """Exact candidates, diversity rerank, and the top k hits with chunk text and article metadata."""
    cands = cosine_topk(requests, embeddings, articles, fixed_k=fixed_k)
    hits = diversity_rerank(cands, requests, fixed_k)
    text = embeddings.select("embedding_id", "ticker", "chunk_text").dropDuplicates(["embedding_id"])
    meta = (articles.select("article_id", "title", "article_url", "publisher", "published_utc", "sentiment")
            .dropDuplicates(["article_id"]))
    return (hits.join(text, on="embedding_id", how="inner").join(meta, on="article_id", how="inner")
            .select("query_id", "rank", "embedding_id", "article_id", "ticker", "chunk_text", "similarity",
                    "reranked_score", "title", "article_url", "publisher", "published_utc", "sentiment"))


def search_citations(requests: DataFrame, embeddings: DataFrame, articles: DataFrame,
                     hits_per_answer: int = 4, snippet_chars: int = 200) -> DataFrame:
    """The assistant's citation text per request: top hits with score, sentiment, source and snippet."""
    hits = semantic_search(requests, embeddings, articles, fixed_k=hits_per_answer)
    nl = F.lit("\n")
    block = F.concat(
        F.lit("- ["), py_str(F.col("ticker")), F.lit("] "), py_str(F.col("title")),
        F.lit(" (MMR Score: "), print_fixed(F.col("reranked_score"), 2),
        F.lit(", Sentiment: "), py_str(F.col("sentiment")), F.lit(")"), nl,
        F.lit("  Publisher: "), py_str(F.col("publisher")), F.lit(" | Citation URL: "), py_str(F.col("article_url")),
        nl, F.lit("  Snippet: "), py_str(F.substring(F.col("chunk_text"), 1, snippet_chars)), F.lit("..."))
    per_query = (hits.groupBy("query_id")
                 .agg(F.sort_array(F.collect_list(F.struct("rank", block.alias("text")))).alias("_b"),
                      F.count(F.lit(1)).alias("hits")))
    j = requests.select("query_id", "query_text").join(per_query, on="query_id", how="left")
    n = F.coalesce(F.col("hits"), F.lit(0)).cast("int")
    found = F.concat(F.lit("Found "), n.cast("string"), F.lit(" relevant news articles:"), nl,
                     F.array_join(F.transform("_b", lambda s: s["text"]), "\n"))
    empty = F.concat(F.lit("No news articles found matching query '"), py_str(F.col("query_text")), F.lit("'."))
    return j.select("query_id", F.when(n > 0, "SUCCESS").otherwise("EMPTY").alias("status"), n.alias("hits"),
                    F.when(n > 0, found).otherwise(empty).alias("citation"))


# ---------------------------------------------------------------------------
# Keyword search
# ---------------------------------------------------------------------------

def _pattern_parts(text: str) -> tuple[str, str, int]:
    """LIKE pattern '%text%' normalised for Spark, its longest literal run and its '_' count.

    A backslash escapes the next character (any character); a trailing lone
    backslash stands for itself.
    """
    runs, cur, unders, pattern = [], [], 0, ["%"]
    i = 0
    while i < len(text):
        ch = text[i]
        if ch == "\\":
            lit = text[i + 1] if i + 1 < len(text) else "\\"
            cur.append(lit)
            pattern.append("\\" + lit if lit in "%_\\" else lit)
            i += 2
            continue
        if ch in "%_":
            runs.append("".join(cur))
            cur = []
            unders += ch == "_"
            pattern.append(ch)
        else:
            cur.append(ch)
            pattern.append(ch)
        i += 1
    runs.append("".join(cur))
    pattern.append("%")
    return "".join(pattern), max(runs, key=len), unders


_PARTS_SCHEMA = T.StructType([
    T.StructField("like_pattern", T.StringType()),
    T.StructField("literal", T.StringType()),
    T.StructField("underscores", T.IntegerType()),
])


@F.pandas_udf(_PARTS_SCHEMA)
def _parts_udf(texts: pd.Series) -> pd.DataFrame:
    rows = [_pattern_parts(t if t is not None else "") for t in texts]
    return pd.DataFrame(rows, columns=["like_pattern", "literal", "underscores"])


def _grams(text: Column, n) -> Column:
    """Overlapping substrings of ``n`` characters of ``text`` (``n`` an int or a column).

    One regular-expression pass with a capturing look-ahead at every position.
    Articles and patterns are cut the same way, so every gram of a literal
    that occurs in a text is also a gram of that text.
    """
    pattern = (F.lit(f"(?s)(?=(.{{{n}}}))") if isinstance(n, int)
               else F.concat(F.lit("(?s)(?=(.{"), n.cast("string"), F.lit("}))")))
    return F.regexp_extract_all(text, pattern, F.lit(1))


def _phrases(text: Column) -> Column:
    """What follows each beginning of a word within ``text``, cut to the longest of ``PHRASE_SIZES``.

    A word begins after a character that is neither letter nor digit, so one that opens the text does not count: a
    literal may begin in the middle of a word.
    """
    word = r"[\p{L}\p{N}]"
    rest = f".{{{PHRASE_SIZES[0] - 1},{PHRASE_SIZES[-1] - 1}}}"
    return F.regexp_extract_all(text, F.lit(rf"(?s)(?<=[^\p{{L}}\p{{N}}])(?=({word}{rest}))"), F.lit(1))


def _phrase_keys(phrase: Column) -> Column:
    """Hashes of the beginnings of a phrase, one for each of ``PHRASE_SIZES`` that it reaches."""
    sizes = F.array(*map(F.lit, PHRASE_SIZES))
    return F.transform(F.filter(sizes, lambda n: n <= F.char_length(phrase)),
                       lambda n: F.xxhash64(phrase.substr(F.lit(1), n)))


def _text_keys(text: Column, sizes: list[int]) -> Column:
    """Hashes of all grams of the given sizes and of all phrases of a text."""
    grams = [F.transform(_grams(text, n), lambda gram: F.xxhash64(gram)) for n in sizes]
    return F.concat(*grams, F.flatten(F.transform(_phrases(text), _phrase_keys)))


def _literal_keys(literal: Column, n: Column) -> Column:
    """Hashes that a text with the literal has as well: those of its grams, and of its longest phrase."""
    phrase = F.coalesce(F.get(_phrases(literal), F.lit(0)), F.lit(""))
    return F.array_distinct(F.concat(F.transform(_grams(literal, n), lambda gram: F.xxhash64(gram)),
                                     F.slice(F.reverse(_phrase_keys(phrase)), 1, 1)))


def _matcher(pattern: str) -> Callable[[str], bool]:
    """Whether a text matches a LIKE pattern that begins and ends with ``%``."""
    signs = re.findall(r"\\(.)|(.)", pattern[1:-1], flags=re.S)
    if not any(plain in ("%", "_") for _, plain in signs):
        literal = "".join(escaped or plain for escaped, plain in signs)
        return lambda text: literal in text
    wild = {"%": ".*", "_": "."}
    search = re.compile("".join(wild.get(plain) or re.escape(escaped or plain) for escaped, plain in signs), re.S).search
    return lambda text: search(text) is not None


def _first_matches(articles: pd.DataFrame, patterns: pd.DataFrame) -> pd.DataFrame:
    """For each pattern the matching articles with the smallest ids; its search ends when it has ``k``."""
    articles = articles.astype(object).sort_values("article_id")
    texts = [[text for text in pair if isinstance(text, str)] for pair in zip(articles["_t"], articles["_d"])]
    rows, owners = [], []
    for pattern, k in zip(patterns["pattern"], patterns["k"]):
        fits = _matcher(pattern)
        found = list(islice((n for n, pair in enumerate(texts) if any(map(fits, pair))), int(k)))
        rows += found
        owners += [pattern] * len(found)
    return articles[["article_id", "ticker", "title"]].iloc[rows].assign(pattern=pd.Series(owners, dtype=object).to_numpy())


def _scan(arts: DataFrame, patterns: DataFrame, parts: int, blocks: int) -> DataFrame:
    """Matches of patterns too common for an index: every part of the articles meets every block of patterns once."""
    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = arts.withColumn("_part", F.pmod(F.xxhash64("article_id"), F.lit(parts)).cast("int")).withColumn("_block", every(blocks))
    asked = (patterns.select("pattern", "k", F.pmod(F.xxhash64("pattern"), F.lit(blocks)).cast("int").alias("_block"))
             .withColumn("_part", every(parts)))
    return dealt.groupBy("_part", "_block").cogroup(asked.groupBy("_part", "_block")).applyInPandas(
        _first_matches, "article_id string, ticker string, title string, pattern string")


def keyword_search(requests: DataFrame, articles: DataFrame, max_gram: int = 3, common_articles: int = 10_000,
                   part_articles: int = 20_000, block_patterns: int = 20_000) -> DataFrame:
    """Articles whose title or description matches '%' + query_text + '%' ignoring case.

    ``%`` matches any run, ``_`` one character and backslash escapes; the
    ticker filter is ignored.  Per request the k matching articles with the
    smallest article_id are kept, both scores 0.88.

    Each pattern is searched once, however many requests have it.  Every match
    contains all n-grams of the pattern's longest literal run, and the phrase
    of up to 32 characters that follows its first inner beginning of a word.
    Candidates come from an equi-join on the rarest of these and are verified
    with LIKE.  If even that one stands in more than ``common_articles``
    articles, or in so many that reading all of them is quicker, the pattern
    is compared with the articles in order of their ids instead, in parts of
    about ``part_articles``, until it has k matches in the part.
    Patterns without literal text match on length alone and are answered
    from the smallest article ids of each length.
    """
    asked = (requests.select("query_id", F.coalesce(F.col("top_k"), F.lit(5)).alias("k"),
                             _parts_udf(F.col("query_text")).alias("_p"))
             .select("query_id", "k", F.lower("_p.like_pattern").alias("pattern"), F.lower("_p.literal").alias("_lit"),
                     "_p.underscores"))
    patterns = (asked.groupBy("pattern").agg(F.max("k").alias("k"), F.min("_lit").alias("_lit"),
                                             F.min("underscores").alias("underscores"))
                .withColumn("_n", F.least(F.char_length("_lit"), F.lit(max_gram))))
    arts = articles.select("article_id", "ticker", "title",
                           F.lower(F.coalesce("title", F.lit(""))).alias("_t"),
                           F.lower("description").alias("_d"))
    # Patterns by gram size: at most `max_gram` + 1 rows, read back to build only the indexes in use.
    counts = patterns.groupBy("_n").agg(F.count(F.lit(1)).alias("patterns"), F.max("k").alias("k")).collect()
    sizes, most = {r["_n"]: r["patterns"] for r in counts}, max((r["k"] for r in counts), default=0)
    found = [_matches_by_length(arts, patterns.filter(F.col("_n") == 0))] if 0 in sizes else []
    with_text, grams = patterns.filter(F.col("_n") > 0), sorted(sizes.keys() - {0})
    if grams:
        total = articles.count()
        keys = with_text.select("pattern", F.explode(_literal_keys(F.col("_lit"), F.col("_n"))).alias("_key"))
        index = arts.select("article_id", F.explode(F.array_distinct(F.concat(
            _text_keys(F.col("_t"), grams), _text_keys(F.coalesce(F.col("_d"), F.lit("")), grams)))).alias("_key"))
        freq = (index.join(keys.select("_key").distinct(), on="_key", how="left_semi")
                .groupBy("_key").agg(F.count(F.lit(1)).alias("_df")))
        # A key that no article has stays, with none: its pattern matches nothing.
        rarest = (keys.join(freq, on="_key", how="left").groupBy("pattern")
                  .agg(F.min(F.struct(F.coalesce("_df", F.lit(0)).alias("_df"), "_key")).alias("_r")).select("pattern", "_r.*"))
        checkpoint_root(arts.sparkSession)
        rarest = rarest.filter(F.col("_df") > 0).checkpoint()
        rare = F.col("_df") <= min(common_articles, total // SCAN_GAIN)
        work = rarest.agg(F.sum(F.when(rare, F.col("_df"))).alias("pairs"), F.count_if(~rare).alias("common")).first()
        if work["pairs"]:
            like = F.expr("_t like pattern") | F.coalesce(F.expr("_d like pattern"), F.lit(False))
            tasks = max(arts.sparkSession.sparkContext.defaultParallelism, -(-work["pairs"] // TASK_PAIRS))
            found.append(index.join(rarest.filter(rare), on="_key", how="inner").select("article_id", "pattern")
                         .repartition(tasks, "article_id").join(arts, on="article_id", how="inner").filter(like)
                         .select("article_id", "ticker", "title", "pattern"))
        if work["common"]:
            common = with_text.join(rarest.filter(~rare), on="pattern", how="left_semi")
            found.append(_scan(arts, common, -(-total // part_articles), -(-work["common"] // block_patterns)))
    if not found:
        found = [arts.select("article_id", "ticker", "title", F.lit("").alias("pattern")).filter(F.lit(False))]
    matched = found[0]
    for more in found[1:]:
        matched = matched.unionByName(more)
    order = Window.partitionBy("pattern").orderBy("article_id")
    first = matched.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= most)
    return (asked.select("query_id", "k", "pattern").join(first, on="pattern", how="inner").filter(F.col("_r") <= F.col("k"))
            .select("query_id", "article_id", "ticker", "title",
                    F.lit(KEYWORD_SCORE).alias("similarity_score"), F.lit(KEYWORD_SCORE).alias("reranked_score")))


def _matches_by_length(arts: DataFrame, bare: DataFrame) -> DataFrame:
    """Matches of patterns that only ask for a number of characters."""
    longest = F.greatest(F.char_length("_t"), F.coalesce(F.char_length("_d"), F.lit(-1)))
    # The greatest limit per minimum length: no more rows than there are different wildcard counts in requests.
    need = {r["underscores"]: r["k"] for r in bare.groupBy("underscores").agg(F.max("k").alias("k")).collect()}
    return (bare.select("pattern", "underscores")
            .join(_smallest_by_length(arts.withColumn("_len", longest), need), on="underscores", how="inner")
            .select("article_id", "ticker", "title", "pattern"))


def _smallest_by_length(arts: DataFrame, need: dict[int, int]) -> DataFrame:
    """For each minimum length in ``need``, the smallest article ids long enough, as many as its limit asks for.

    Only the smallest ids of each exact length can be among them, so articles are cut to those first.
    """
    most = max(need.values(), default=0)
    by_length = Window.partitionBy("_len").orderBy("article_id")
    few = (arts.select("article_id", "ticker", "title", F.greatest("_len", F.lit(0)).alias("_len"))
           .withColumn("_r", F.row_number().over(by_length)).filter(F.col("_r") <= most))
    lengths = F.array(*map(F.lit, sorted(need))).cast("array<int>")
    fitting = few.withColumn("underscores", F.explode(F.filter(lengths, lambda n: n <= F.col("_len"))))
    w = Window.partitionBy("underscores").orderBy("article_id")
    return (fitting.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= most)
            .select("underscores", "article_id", "ticker", "title"))
