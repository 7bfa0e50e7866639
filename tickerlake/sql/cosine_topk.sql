-- Exact nearest chunks per search request by cosine similarity, with the optional ticker filter.
WITH r AS (
  SELECT query_id, greatest(15, 3 * coalesce(top_k, 5)) AS n,
         CASE WHEN regexp_matches(ticker, '\S') THEN upper(ticker) END AS f,
         CAST(query_embedding AS DOUBLE[]) AS q
  FROM search_requests
), rq AS (SELECT *, sqrt(list_dot_product(q, q)) AS qn FROM r),
c AS (
  SELECT embedding_id, article_id, ticker, chunk_index, CAST(embedding AS DOUBLE[]) AS e
  FROM news_embeddings WHERE article_id IN (SELECT article_id FROM news_articles)
), cn AS (SELECT *, sqrt(list_dot_product(e, e)) AS en FROM c),
p AS (
  SELECT rq.query_id, rq.n, cn.embedding_id, cn.article_id, cn.ticker, cn.chunk_index,
         list_dot_product(rq.q, cn.e) / (rq.qn * cn.en) AS similarity
  FROM rq JOIN cn ON (rq.f IS NULL OR cn.ticker = rq.f)
  WHERE rq.qn > 0 AND cn.en > 0
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, embedding_id, article_id, ticker, chunk_index, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, embedding_id) AS rank FROM p)
WHERE rank <= n
