"""The command line lists every query and runs one; the tables can be
queried with SQL."""

from __future__ import annotations

from gainsledger.__main__ import main, registry


def test_registry_holds_the_queries():
    names = set(registry())
    for n in ("tax_ledger", "daily_withholding_run", "streaming_daily_gains", "rate_card", "lots_intake"):
        assert n in names
    assert registry()["lots_intake"].__module__ == "gainsledger.plans.jobs"


def test_list_and_run(spark, sf, capsys, tmp_path):
    assert main(["list"]) == 0
    assert "tax_ledger:" in capsys.readouterr().out
    out = tmp_path / "rates"
    assert main(["run", "rate_card", sf, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0


def test_tables_as_sql_views(spark, sf):
    from gainsledger.sources.tables import register_views

    views = register_views(spark, sf, prefix="t_")
    assert "t_profit_lots" in views
    n = spark.sql("SELECT count(*) FROM t_profit_lots WHERE sale_date IS NOT NULL").first()[0]
    assert n > 0
