"""Searches that combine rankings: words with meaning, and nearness with variety."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .retrieval import cosine_topk, in_blocks, search_requests

#: Growth of a word's score with its occurrences, and how far a text's length counts against it.
SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Places a ranking starts from when ranks are fused, so that a first place alone does not decide.
FUSION = 60
#: Weight of nearness to the request against nearness to what was picked before.
NEARNESS = 0.7


def words_of(text: Column) -> Column:
    """Runs of letters or digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), lambda w: F.lower(w))


def _score_words(articles: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
    """The best articles of each request within one block, through a word index of the block; ties are all kept."""
    found = []
    if len(articles) and len(requests):
        words = articles["words"].explode().dropna()
        index = pd.DataFrame({"place": pd.Series(np.arange(len(articles)), articles.index).loc[words.index].to_numpy(),
                              "word": words.to_numpy()}).value_counts(sort=False).reset_index()
        postings = {word: (rows["place"].to_numpy(), rows["count"].to_numpy()) for word, rows in index.groupby("word")}
        ids, penalty = articles["article_id"].to_numpy(), articles["penalty"].to_numpy()
        for request in requests.itertuples(index=False):
            scores = np.zeros(len(articles))
            for word in request.weights:
                place, count = postings.get(word["word"], (np.empty(0, int), np.empty(0)))
                scores[place] += word["weight"] * count / (count + penalty[place])
            scores = np.round(scores, 6)
            some = np.flatnonzero(scores > 0)
            if len(some) > request.n:
                some = some[scores[some] >= np.partition(scores[some], -request.n)[-request.n]]
            found.append((np.full(len(some), request.query_id), np.full(len(some), request.n), ids[some], scores[some]))
    query_id, n, article_id, score = map(np.concatenate, zip(*found)) if found else [[]] * 4
    return pd.DataFrame({"query_id": query_id, "n": n, "article_id": pd.Series(article_id, dtype=object), "word_score": score})


def word_ranks(requests: DataFrame, articles: DataFrame, article_rows: int = 20_000, request_rows: int = 20_000) -> DataFrame:
    """``query_id, article_id, word_rank``: the ``n`` best articles of each request by the words they share.

    A word counts more the fewer articles hold it, and less for each further occurrence and in longer texts.  Requests
    and articles meet in blocks that hold their own word index, so a common word never pairs them up as rows.
    """
    texts = articles.select("article_id", "ticker", words_of(F.concat_ws(
        " ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")))).alias("words"))
    size = texts.agg(F.count("*").alias("n"), F.avg(F.size("words")).alias("mean")).first()
    asked = requests.select("query_id", F.explode(F.array_distinct(words_of(F.col("query_text")))).alias("word"))
    held = (texts.select(F.explode(F.array_distinct("words")).alias("word"))
            .join(asked.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("d")))
    weight = F.log(1 + (size["n"] - F.col("d") + 0.5) / (F.col("d") + 0.5)).alias("weight")
    weights = asked.join(held, "word").select("query_id", F.struct("word", weight).alias("w")).groupBy("query_id").agg(
        F.array_sort(F.collect_list("w")).alias("weights"))
    penalty = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.size("words") / F.lit(size["mean"] or 1.0))
    found, wanted = in_blocks(texts.withColumn("penalty", penalty), "article_id",
                              requests.select("query_id", "n", "filter_ticker").join(weights, "query_id"), article_rows, request_rows)
    scored = found.cogroup(wanted).applyInPandas(_score_words, "query_id long, n int, article_id string, word_score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("word_score"), "article_id")
    return (scored.withColumn("word_rank", F.row_number().over(best)).where(F.col("word_rank") <= F.col("n"))
            .select("query_id", "article_id", "word_rank"))


def hybrid_search(requests: DataFrame, embeddings: DataFrame, articles: DataFrame) -> DataFrame:
    """The ``k`` best articles of each request by the sum of 1 / (60 + rank) over its word and its vector ranking."""
    near = cosine_topk(requests, embeddings, articles).groupBy("query_id", "article_id").agg(F.min("rank").alias("_best"))
    near = near.select("query_id", "article_id", F.row_number().over(
        Window.partitionBy("query_id").orderBy("_best")).alias("vector_rank"))
    asked = search_requests(requests)
    both = word_ranks(asked, articles).join(near, ["query_id", "article_id"], "full_outer")
    score = sum(F.coalesce(1 / (FUSION + F.col(c)), F.lit(0.0)) for c in ("word_rank", "vector_rank"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "article_id")
    return (both.withColumn("score", score).withColumn("rank", F.row_number().over(best))
            .join(asked.select("query_id", "k"), "query_id").where(F.col("rank") <= F.col("k"))
            .select("query_id", "rank", "article_id", "word_rank", "vector_rank", "score"))


def _pick_varied(rows: pd.DataFrame) -> pd.DataFrame:
    """Picks one candidate after the other, each near the request but far from those picked before."""
    rows = rows.sort_values("rank").reset_index(drop=True)
    vectors = np.stack(rows["embedding"].to_numpy()).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarity, nearest = rows["similarity"].to_numpy(), np.zeros(len(rows))
    left, picked, scores = np.ones(len(rows), bool), [], []
    for _ in range(min(int(rows["k"].iloc[0]), len(rows))):
        score = np.floor((NEARNESS * similarity - (1 - NEARNESS) * nearest) * 1e4 + 0.5) / 1e4
        pick = int(np.where(left, score, -np.inf).argmax())
        to_pick = (vectors * vectors[pick]).sum(1)
        nearest = np.maximum(nearest, to_pick) if picked else to_pick
        left[pick] = False
        picked.append(pick)
        scores.append(score[pick])
    return rows.loc[picked, ["query_id", "embedding_id", "article_id", "similarity"]].assign(
        rank=np.arange(1, len(picked) + 1), mmr_score=scores)


def mmr_search(requests: DataFrame, embeddings: DataFrame, articles: DataFrame) -> DataFrame:
    """The ``k`` hits of each request by maximal marginal relevance among its nearest chunks.

    Near-equal passages push each other down, whether or not they belong to one article.
    """
    vectors = embeddings.select("embedding_id", "embedding").dropDuplicates(["embedding_id"])
    nearest = (cosine_topk(requests, embeddings, articles).join(vectors, "embedding_id")
               .join(search_requests(requests).select("query_id", "k"), "query_id")
               .select("query_id", "rank", "embedding_id", "article_id", "similarity", "embedding", "k"))
    picked = nearest.groupBy("query_id").applyInPandas(
        _pick_varied, "query_id long, embedding_id string, article_id string, similarity double, rank int, mmr_score double")
    return picked.select("query_id", "rank", "embedding_id", "article_id", "similarity", "mmr_score")
