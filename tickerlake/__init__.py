"""tickerlake: market-price and financial-news analytics as Spark DataFrame jobs.

Every operator takes DataFrames and returns a DataFrame, so a whole batch of
tickers, articles, search requests or assistant prompts is handled in one plan.
Sub-packages:

* ``sources``   - table readers with declared schemas and landed-payload parsers
* ``functions`` - column expressions (ticker cleaning, labels, formats, vectors, prompt rules)
* ``operators`` - table-level operators (prices, market, news, retrieval, merges, changes, agent)
* ``plans``     - whole jobs that write tables (bronze, silver/gold, embeddings, change analytics)
* ``streaming`` - Structured Streaming forms of the ingest and metric jobs
"""

__version__ = "0.1.0"
