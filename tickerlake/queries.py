"""Ready-to-run queries: each reads the stored tables from a folder and returns a DataFrame.

Every function takes ``(spark, folder)``, where ``folder`` holds one
``{table}.parquet`` per stored table.  Jobs that write tables put them in a
new folder under the session's shared checkpoint folder and return a
DataFrame over what they wrote (or their report row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from .operators import impact
from .operators import integrity as I
from .operators import market as M
from .operators import merge as G
from .operators import news as N
from .operators import portfolio
from .operators import prices as P
from .operators import ranking
from .operators import retrieval as R
from .operators import suggest
from .operators import vector_map as V
from .operators import watchlist as W
from .plans import assistant
from .session import ensure_workers_import, fresh_output_dir
from .sources import landed
from .sources.tables import read_table, table_path, write_table

STORED_TABLES = ["api_responses", "price_snapshots", "companies", "company_updates", "news_articles",
                 "news_embeddings", "search_requests", "watchlist_history", "watchlist_changes",
                 "agent_prompts", "agent_tool_calls", "research_notes"]


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_workers_import(spark)
    return read_table(spark, folder, name)


def _current_watchlist(spark, folder):
    return W.current_watchlist(_t(spark, folder, "watchlist_history"))


# --- landed responses --------------------------------------------------------

def parse_quotes(spark, folder):
    """Typed bronze quote per usable landed quote response."""
    return landed.parse_quotes(_t(spark, folder, "api_responses"))


def parse_news(spark, folder):
    """Bronze article rows per element of each usable landed news response."""
    return landed.parse_news(_t(spark, folder, "api_responses")).drop("fetched_at")


def flatten_pages(spark, folder):
    """Items of every paginated news request, in page chain order."""
    return landed.flatten_pages(_t(spark, folder, "api_responses"))


def reject_responses(spark, folder):
    """Landed responses the bronze job cannot use, with the first failing reason."""
    return landed.reject_responses(_t(spark, folder, "api_responses"))


def api_call_telemetry(spark, folder):
    """Per endpoint call statistics over the landed responses."""
    return landed.api_call_telemetry(_t(spark, folder, "api_responses"))


def quote_fallback(spark, folder):
    """Current quote per requested ticker, or the generic fallback quote."""
    return landed.quote_fallback(_t(spark, folder, "api_responses"))


# --- prices ---------------------------------------------------------------

def latest_quote(spark, folder):
    """Newest stored snapshot per ticker."""
    return P.latest_quote(_t(spark, folder, "price_snapshots"))


def technical_indicators(spark, folder):
    """Bollinger bands, RSI(14) and MACD for every stored quote."""
    ensure_workers_import(spark)
    return P.technical_indicators(_t(spark, folder, "price_snapshots"))


def indicator_alerts(spark, folder):
    """Latest indicator state per ticker with its RSI zone."""
    ensure_workers_import(spark)
    return P.latest_indicator_alerts(_t(spark, folder, "price_snapshots"))


def quote_change(spark, folder):
    """Day change of each ticker's current quote, nulls read as zero."""
    return P.quote_change(P.latest_quote(_t(spark, folder, "price_snapshots")))


def default_targets(spark, folder):
    """Suggested buy and sell targets from each current close."""
    return P.default_targets(P.latest_quote(_t(spark, folder, "price_snapshots")))


def duplicate_snapshots(spark, folder):
    """Groups of identical stored quotes with the id kept and the ids a dedupe drops."""
    return P.duplicate_snapshots(_t(spark, folder, "price_snapshots"))


def equity_curve(spark, folder):
    """Compounded equal-weight value of each current watchlist, day by day."""
    return P.equity_curve(_current_watchlist(spark, folder), _t(spark, folder, "price_snapshots"))


# --- market -----------------------------------------------------------------

def screener(spark, folder):
    """BUY / HOLD / SELL rating of every traded ticker."""
    return M.screener(P.latest_quote(_t(spark, folder, "price_snapshots")), _t(spark, folder, "companies"))


def ticker_snapshot(spark, folder):
    """Current quote of every traded ticker with company name, sector and P/E."""
    return M.ticker_snapshot(P.latest_quote(_t(spark, folder, "price_snapshots")), _t(spark, folder, "companies"))


def company_profile(spark, folder):
    """Profile card text of every company."""
    return M.company_profile(_t(spark, folder, "companies"))


def ticker_universe(spark, folder):
    """Ordered selectable tickers with display names."""
    return M.ticker_universe(spark, _t(spark, folder, "companies"))


# --- merges -------------------------------------------------------------------

def upsert_companies(spark, folder):
    """Next companies table after merging the landed company updates (written, then read)."""
    nxt = G.upsert_companies(_t(spark, folder, "companies"), _t(spark, folder, "company_updates"))
    out = fresh_output_dir(spark, "upsert_companies")
    write_table(G.rejected_company_updates(_t(spark, folder, "company_updates")), out + "/rejected_updates")
    return spark.read.parquet(write_table(nxt, out + "/companies"))


def insert_if_absent(spark, folder):
    """Companies plus stub rows for tickers that watchlist adds refer to."""
    return G.insert_if_absent(_t(spark, folder, "companies"), _t(spark, folder, "watchlist_changes"))


def upsert_news(spark, folder):
    """Next news_articles after merging the parsed news batch (written, then read)."""
    batch = landed.parse_news(_t(spark, folder, "api_responses"))
    nxt = G.upsert_news(_t(spark, folder, "news_articles"), batch)
    out = fresh_output_dir(spark, "upsert_news")
    return spark.read.parquet(write_table(nxt, out + "/news_articles"))


# --- integrity ------------------------------------------------------------------

def table_counts(spark, folder):
    """Row count of every stored table."""
    return I.table_counts({name: _t(spark, folder, name) for name in STORED_TABLES})


def check_constraints(spark, folder):
    """Rows breaking declared key, not-null and reference rules."""
    tables = {name: _t(spark, folder, name) for name in STORED_TABLES}
    return I.check_constraints(tables, _current_watchlist(spark, folder))


def cascade_tables(spark, folder) -> dict[str, DataFrame]:
    """The tables a company delete cascades through (current watchlist rows only)."""
    names = ["companies", "price_snapshots", "news_articles", "news_embeddings", "research_notes"]
    tables = {name: _t(spark, folder, name) for name in names}
    tables["watchlist"] = _current_watchlist(spark, folder)
    return tables


# --- news -------------------------------------------------------------------------

def news_by_ticker(spark, folder):
    """The 15 newest stored articles of every ticker."""
    return N.news_by_ticker(_t(spark, folder, "news_articles"))


def news_global(spark, folder):
    """The 25 newest stored articles overall."""
    return N.news_global(_t(spark, folder, "news_articles"))


def sentiment_label(spark, folder):
    """Each article's sentiment as BULLISH, BEARISH or NEUTRAL."""
    return N.sentiment_labels(_t(spark, folder, "news_articles"))


def ticker_sentiment_counts(spark, folder):
    """Bullish, bearish and neutral article counts per ticker."""
    return N.ticker_sentiment_counts(_t(spark, folder, "news_articles"))


def compose_text(spark, folder):
    """Labelled document text of every article."""
    return N.compose_text(_t(spark, folder, "news_articles"))


def chunk_text(spark, folder):
    """Overlapping 300-character chunks of every article's document text."""
    return N.article_chunks(_t(spark, folder, "news_articles"))


def clean_values(spark, folder):
    """Display values of every article with dash placeholders."""
    return N.clean_values(_t(spark, folder, "news_articles"))


def recent_records(spark, folder):
    """Each user's newest notes and tool calls."""
    return N.recent_records(_t(spark, folder, "research_notes"), _t(spark, folder, "agent_tool_calls"))


def render_briefs(spark, folder):
    """A Markdown brief per research note."""
    return N.render_briefs(_t(spark, folder, "research_notes"))


def dedupe_articles(spark, folder):
    """Next news_articles with one copy of each provider article (written, then read; chunks written alongside)."""
    articles, chunks = N.dedupe_articles(_t(spark, folder, "news_articles"), _t(spark, folder, "news_embeddings"))
    out = fresh_output_dir(spark, "dedupe_articles")
    write_table(chunks, f"{out}/news_embeddings")
    return spark.read.parquet(write_table(articles, f"{out}/news_articles"))


def render_report_briefs(spark, folder):
    """A Markdown document per analysis report."""
    return N.render_report_briefs(_t(spark, folder, "analysis_reports"))


def recent_reports(spark, folder):
    """Each user's six newest analysis reports."""
    return N.recent_reports(_t(spark, folder, "analysis_reports"))


# --- retrieval ----------------------------------------------------------------------

def l2_normalize(spark, folder):
    """Every stored chunk vector at unit length."""
    return R.l2_normalize(_t(spark, folder, "news_embeddings"))


def _search_inputs(spark, folder):
    ensure_workers_import(spark)
    return (_t(spark, folder, "search_requests"), _t(spark, folder, "news_embeddings"),
            _t(spark, folder, "news_articles"))


def cosine_topk(spark, folder):
    """Exact nearest chunks of every search request."""
    return R.cosine_topk(*_search_inputs(spark, folder))


def ann_topk(spark, folder):
    """Approximate nearest chunks of every search request (k-means inverted file)."""
    return R.ann_topk(*_search_inputs(spark, folder))


def diversity_rerank(spark, folder):
    """Reranked top k of each request's exact candidates."""
    req, emb, art = _search_inputs(spark, folder)
    return R.diversity_rerank(R.cosine_topk(req, emb, art), req)


def semantic_search(spark, folder):
    """Full search hits with chunk text and article metadata."""
    return R.semantic_search(*_search_inputs(spark, folder))


def export_search_notes(spark, folder):
    """Next research_notes table with a note for every search hit (written, then read)."""
    requests, embeddings, articles = _search_inputs(spark, folder)
    notes = N.export_search_notes(_t(spark, folder, "research_notes"), requests,
                                  R.semantic_search(requests, embeddings, articles))
    return spark.read.parquet(write_table(notes, fresh_output_dir(spark, "research_notes")))


def hybrid_search(spark, folder):
    """The news that matches each request best by words and by meaning together."""
    return ranking.hybrid_search(*_search_inputs(spark, folder))


def mmr_search(spark, folder):
    """The nearest chunks of each request, chosen so that they differ from each other."""
    return ranking.mmr_search(*_search_inputs(spark, folder))


def keyword_search(spark, folder):
    """Keyword pattern search over article titles and descriptions."""
    ensure_workers_import(spark)
    return R.keyword_search(_t(spark, folder, "search_requests"), _t(spark, folder, "news_articles"))


def search_citations(spark, folder):
    """The assistant's citation text for every search request."""
    return R.search_citations(*_search_inputs(spark, folder))


# --- watchlists ------------------------------------------------------------------------

def watchlist_view(spark, folder):
    """Every current watchlist with company names and positions."""
    return W.watchlist_view(_current_watchlist(spark, folder), _t(spark, folder, "companies"))


def watchlist_membership(spark, folder):
    """Whether each submitted edit's ticker is already on its watchlist."""
    return W.watchlist_membership(_t(spark, folder, "watchlist_changes"), _current_watchlist(spark, folder))


def target_deviation(spark, folder):
    """Distance of each watched ticker's close from its targets."""
    return W.target_deviation(_current_watchlist(spark, folder),
                              P.latest_quote(_t(spark, folder, "price_snapshots")))


def upsert_watchlist(spark, folder):
    """Next watchlist after every 'add' command (stub companies written alongside)."""
    changes = _t(spark, folder, "watchlist_changes")
    out = fresh_output_dir(spark, "upsert_watchlist")
    write_table(G.insert_if_absent(_t(spark, folder, "companies"), changes), out + "/companies")
    nxt = W.upsert_watchlist(_current_watchlist(spark, folder), changes)
    return spark.read.parquet(write_table(nxt, out + "/watchlist"))


def update_watchlist(spark, folder):
    """Next watchlist after the dashboard 'edit' commands."""
    return W.update_watchlist(_current_watchlist(spark, folder), _t(spark, folder, "watchlist_changes"))


def delete_watchlist(spark, folder):
    """Status of every 'remove' command (the next watchlist is written alongside)."""
    current = _current_watchlist(spark, folder)
    statuses = W.delete_statuses(current, _t(spark, folder, "watchlist_changes"))
    out = fresh_output_dir(spark, "delete_watchlist")
    saved = spark.read.parquet(write_table(statuses, out + "/statuses"))
    write_table(W.delete_watchlist(current, saved), out + "/watchlist")
    return saved


def apply_watchlist_changes(spark, folder):
    """Final watchlist after replaying every add, edit and remove in order."""
    changes = _t(spark, folder, "watchlist_changes")
    current = _current_watchlist(spark, folder)
    out = fresh_output_dir(spark, "apply_watchlist_changes")
    write_table(W.command_statuses(current, W.watchlist_commands(changes)), out + "/statuses")
    write_table(G.insert_if_absent(_t(spark, folder, "companies"), changes), out + "/companies")
    return spark.read.parquet(write_table(W.apply_watchlist_changes(current, changes), out + "/watchlist"))


def news_for_watchlist(spark, folder):
    """The 20 newest articles across each current watchlist's tickers."""
    return W.news_for_watchlist(_current_watchlist(spark, folder), _t(spark, folder, "news_articles"))


def watchlist_dashboard(spark, folder):
    """One dashboard row per watched ticker."""
    return W.watchlist_dashboard(_current_watchlist(spark, folder), _t(spark, folder, "companies"),
                                 _t(spark, folder, "price_snapshots"))


# --- assistant -------------------------------------------------------------------------


def answer_prompts(spark, folder):
    """Outcome of every tool call as the prompt log is answered in order (all effects written)."""
    names = ["agent_prompts", "companies", "news_embeddings", "news_articles", "agent_tool_calls", "research_notes",
             "analysis_reports"]
    tables = {name: _t(spark, folder, name) for name in names} | {"watchlist": _current_watchlist(spark, folder)}
    return assistant.answer_prompts(spark, tables, fresh_output_dir(spark, "answer_prompts"))


# --- change analytics -------------------------------------------------------------------


def normalize_tickers(spark, folder):
    """Cleaned raw symbols of watchlist edits, with a validity flag."""
    from .functions.text import clean_ticker, is_letters
    ch = _t(spark, folder, "watchlist_changes")
    return (ch.select("change_seq", F.col("ticker").alias("raw_ticker"),
                      clean_ticker(F.col("ticker")).alias("ticker"))
            .withColumn("valid", is_letters(F.col("ticker"))))


# --- research ------------------------------------------------------------------------

def news_impact(spark, folder):
    """How the price moved across each article's publication (mean move per label written alongside)."""
    out = fresh_output_dir(spark, "news_impact")
    found = impact.news_impact(_t(spark, folder, "news_articles"), _t(spark, folder, "price_snapshots"))
    found = spark.read.schema(found.schema).parquet(write_table(found, out + "/news_impact"))
    write_table(impact.label_moves(found), out + "/label_moves")
    return found


def portfolio_health(spark, folder):
    """Size, value, volatility, beta and bullish share of every current watchlist."""
    return portfolio.portfolio_health(_current_watchlist(spark, folder), _t(spark, folder, "price_snapshots"),
                                      _t(spark, folder, "news_articles"))


def vector_map(spark, folder):
    """Every stored chunk vector on the two axes along which all of them vary most."""
    return V.vector_map(_t(spark, folder, "news_embeddings"))


def suggest_tickers(spark, folder):
    """Company tickers close to the symbols that were typed but that no company has."""
    typed = _t(spark, folder, "watchlist_changes").select("ticker")
    for name in ("search_requests", "api_responses"):
        typed = typed.unionByName(_t(spark, folder, name).select("ticker"))
    return suggest.suggest_tickers(typed, _t(spark, folder, "companies"))


# --- streaming -----------------------------------------------------------------------

def _stream_dirs(spark, name):
    base = fresh_output_dir(spark, name)
    return base + "/out", base + "/checkpoint"


def stream_bronze_ingest(spark, folder):
    """Bronze quotes written by the streaming ingest once the landed responses are drained."""
    from .sources.tables import table_path
    from .streaming import stream_bronze_ingest as job
    out, chk = _stream_dirs(spark, "stream_bronze_ingest")
    job(spark, table_path(folder, "api_responses"), out, chk)
    from .streaming import read_batches
    batches = read_batches(spark, out + "/bronze_prices")
    if batches is None:
        return parse_quotes(spark, folder).limit(0)
    return batches.select(*landed_quote_cols())


def landed_quote_cols():
    from .streaming import BRONZE_QUOTE_COLS
    return BRONZE_QUOTE_COLS


def stream_latest_quote(spark, folder):
    """Current quote per ticker from the streaming job once the snapshots are drained."""
    from .sources.tables import table_path
    from .streaming import latest_version
    from .streaming import stream_latest_quote as job
    out, chk = _stream_dirs(spark, "stream_latest_quote")
    job(spark, table_path(folder, "price_snapshots"), out, chk)
    return latest_version(spark, out + "/latest_quote").select(*P.QUOTE_COLS)


def stream_news_upsert(spark, folder):
    """Article table from the streaming news sync once the landed responses are drained."""
    from .sources.tables import table_path
    from .streaming import merged_news
    from .streaming import stream_news_upsert as job
    out, chk = _stream_dirs(spark, "stream_news_upsert")
    job(spark, table_path(folder, "api_responses"), out, chk)
    return merged_news(spark, _t(spark, folder, "news_articles"), out)


def stream_tool_call_metrics(spark, folder):
    """Tool-call metrics from the streaming job once the audit rows are drained."""
    from .sources.tables import table_path
    from .streaming import latest_version
    from .streaming import stream_tool_call_metrics as job
    out, chk = _stream_dirs(spark, "stream_tool_call_metrics")
    job(spark, table_path(folder, "agent_tool_calls"), out, chk)
    return latest_version(spark, out + "/tool_call_metrics")


# --- further views ----------------------------------------------------------------------

def target_alerts(spark, folder):
    """Watched tickers whose current close has reached their buy or sell target."""
    return W.target_alerts(_current_watchlist(spark, folder), P.latest_quote(_t(spark, folder, "price_snapshots")))


def sector_ratings(spark, folder):
    """Screener ratings and mean day change per sector."""
    quotes = P.latest_quote(_t(spark, folder, "price_snapshots"))
    return M.sector_ratings(M.rate_tickers(quotes, _t(spark, folder, "companies")))


def daily_sentiment(spark, folder):
    """Bullish, bearish and neutral article counts per ticker and publish day."""
    return N.daily_sentiment(_t(spark, folder, "news_articles"))


# --- price building blocks -----------------------------------------------------------------

def cast_prices(spark, folder):
    """Prices and volume of every usable landed quote, read from the payload text and typed."""
    parsed = landed.with_body(_t(spark, folder, "api_responses").filter(F.col("endpoint") == landed.QUOTE_ENDPOINT))
    first = F.try_element_at(landed.vget(F.col("_v"), "$.results", "array<variant>"), F.lit(1))
    raw = parsed.filter((F.col("http_status") == 200) & F.col("_is_object")).select(
        "response_id", F.col("_symbol").alias("ticker"),
        *[landed.vget(first, f"$.{k}", "string").alias(c) for c, k in
          (("open_price", "o"), ("high_price", "h"), ("low_price", "l"), ("close_price", "c"), ("volume", "v"))])
    return P.cast_prices(raw.dropDuplicates(["response_id"]))


def price_features(spark, folder):
    """Spread and open-to-close change of every stored quote."""
    return P.price_features(_t(spark, folder, "price_snapshots")).select(
        "snapshot_id", "ticker", "snapshot_time", "daily_spread", "price_change_pct")


def sma(spark, folder):
    """Five-row moving average of the close for every stored quote."""
    return P.sma(_t(spark, folder, "price_snapshots"))


def bollinger(spark, folder):
    """Bollinger bands for every stored quote."""
    return P.bollinger(_t(spark, folder, "price_snapshots"))


def rsi(spark, folder):
    """RSI(14) for every stored quote."""
    return P.rsi(_t(spark, folder, "price_snapshots"))


def ema(spark, folder):
    """EMA(12) and EMA(26) of the close for every stored quote."""
    return P.ema(_t(spark, folder, "price_snapshots"))


def macd(spark, folder):
    """MACD, signal and histogram for every stored quote."""
    return P.macd(_t(spark, folder, "price_snapshots"))


def write_watchlist_copy(spark, folder):
    """The derived watchlist copy: the current watchlist written as a table, then read back."""
    out = fresh_output_dir(spark, "write_table")
    return spark.read.parquet(write_table(_current_watchlist(spark, folder), out + "/watchlists"))
