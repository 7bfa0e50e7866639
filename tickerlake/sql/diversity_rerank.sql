-- Exact candidates reranked with a flat penalty on later chunks of the same article; top k per request.
WITH r AS (
  SELECT query_id, coalesce(top_k, 5) AS k, greatest(15, 3 * coalesce(top_k, 5)) AS n,
         CASE WHEN regexp_matches(ticker, '\S') THEN upper(ticker) END AS f,
         CAST(query_embedding AS DOUBLE[]) AS q
  FROM search_requests
), rq AS (SELECT *, sqrt(list_dot_product(q, q)) AS qn FROM r),
c AS (
  SELECT embedding_id, article_id, ticker, CAST(embedding AS DOUBLE[]) AS e
  FROM news_embeddings WHERE article_id IN (SELECT article_id FROM news_articles)
), cn AS (SELECT *, sqrt(list_dot_product(e, e)) AS en FROM c),
p AS (
  SELECT rq.query_id, rq.k, rq.n, cn.embedding_id, cn.article_id,
         list_dot_product(rq.q, cn.e) / (rq.qn * cn.en) AS similarity
  FROM rq JOIN cn ON (rq.f IS NULL OR cn.ticker = rq.f)
  WHERE rq.qn > 0 AND cn.en > 0
), cand AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, embedding_id) AS crank
                 FROM p) WHERE crank <= n
), scored AS (
  SELECT *, round(similarity * (0.7 + 0.3 * CASE WHEN row_number() OVER (PARTITION BY query_id, article_id ORDER BY crank) = 1
                                                  THEN 1.0 ELSE 0.75 END), 4) AS reranked_score
  FROM cand
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, embedding_id, article_id, similarity, reranked_score
FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY reranked_score DESC, crank) AS rank FROM scored)
WHERE rank <= k
