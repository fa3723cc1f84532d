"""Every query, job and stream runs on tables that hold no rows and returns
no rows: defaults that come from the data fall back to a day before any."""

from __future__ import annotations

import os

import pytest

from gainsledger.__main__ import registry
from gainsledger.operators.upkeep import ALL_CLIENTS
from gainsledger.sources.schemas import SCHEMAS
from gainsledger.sources.tables import table_path


@pytest.fixture(scope="module")
def empty(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        src = table_path(os.path.join(data_dir, "sf0.001"), name)
        spark.read.parquet(src).limit(0).write.parquet(table_path(folder, name))
    return folder


def required(spark, name: str) -> dict:
    """Arguments that a query asks for."""
    if name == "journal_lock_run":
        return {"requests": spark.createDataFrame([], "client_id bigint, day date")}
    if name == "enter_manual_purchase":
        columns = "client_id string, security string, isin string, amount decimal(15,2), purchase_date date, qty int, buy_expense decimal(15,2)"
        return {"purchases": spark.createDataFrame([], columns), "entered_at": "2024-02-05 10:00:00"}
    if name in ("locked_rows_at_risk", "purge_for_recompute", "recompute_after_manual_entry"):
        return {"client_id": ALL_CLIENTS}
    return {}


@pytest.mark.parametrize("name", sorted(registry()))
def test_empty_tables_give_empty_results(spark, empty, name):
    assert registry()[name](spark, empty, **required(spark, name)).count() == 0
