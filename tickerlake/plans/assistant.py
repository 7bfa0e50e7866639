"""The research assistant's whole job: answer a prompt log and save all its effects."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import agent as A
from ..operators.merge import insert_if_absent
from ..sources.tables import write_table


def _stored(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, path))


def route_once(prompts: DataFrame, out_dir: str) -> DataFrame:
    """Prompts with intent and arguments, written so that what follows need not read their texts again."""
    return _stored(A.routed_prompts(prompts), os.path.join(out_dir, "routed_prompts"))


def with_stub_companies(companies: DataFrame, prompts: DataFrame) -> DataFrame:
    """Companies plus a stub for every ticker that a prompt adds and no company has."""
    adds = A.prompt_commands(prompts).filter(F.col("action") == "add").select(
        F.col("seq").alias("change_seq"), "ticker", "action", F.col("at").alias("submitted_at"))
    return insert_if_absent(companies, adds)


def answer_prompts(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Answer every prompt in order; write the answers and the next version of each table; return the call outcomes.

    ``tables`` holds agent_prompts, watchlist (current rows), companies, news_embeddings, news_articles,
    agent_tool_calls, research_notes and analysis_reports.  Rows that an earlier run saved are not added again.
    """
    prompts = route_once(tables["agent_prompts"], out_dir)
    outcomes = _stored(A.call_outcomes(prompts, tables["watchlist"], tables["news_embeddings"], tables["news_articles"]),
                       os.path.join(out_dir, "outcomes"))
    saved = {
        "answers": A.answer_texts(outcomes),
        "watchlist": A.apply_commands(tables["watchlist"], prompts),
        "companies": with_stub_companies(tables["companies"], prompts),
        "research_notes": A.append_notes(tables["research_notes"], prompts),
        "analysis_reports": A.append_new(tables["analysis_reports"], A.analysis_reports(prompts), "report_id"),
        "agent_tool_calls": A.append_new(tables["agent_tool_calls"], A.audit_rows(outcomes), "call_id"),
    }
    for name, df in saved.items():
        write_table(df, os.path.join(out_dir, name))
    return outcomes.select("prompt_seq", "call_no", "tool_name", "ticker", "items", "status")
