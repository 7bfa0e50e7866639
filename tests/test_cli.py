"""The command-line entry point lists the queries and runs one."""

from __future__ import annotations

from tickerlake.__main__ import main, query_names


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(query_names()) and any(line.startswith("technical_indicators ") for line in out)
    assert "cascade_tables" not in query_names()


def test_run_writes_a_version(spark, sf01, tmp_path, capsys):
    assert main(["run", "screener", sf01, "--show", "0", "--write", str(tmp_path / "screener")]) == 0
    written = capsys.readouterr().out.strip().splitlines()[-1]
    assert written.endswith("v-000001")
    assert spark.read.parquet(written).count() == spark.read.parquet(sf01 + "/price_snapshots.parquet") \
        .select("ticker").distinct().count()
