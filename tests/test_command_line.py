"""Options of the command line, and the counts that the open dataset logs."""

from __future__ import annotations

import datetime as dt

import pytest

from innkeep import __main__ as command
from innkeep.plans.open_data import count_drops
from innkeep.plans.warehouse import DerivedWarehouse

from tests.builders import hotel, item, order, product, shop
from tests.helpers import sources_of


def run(monkeypatch, *argv: str) -> dict:
    """Options that a job receives, without running it."""
    seen = {}

    class Done(Exception):
        pass

    def stop(_master):
        raise Done

    real = command.job_options
    monkeypatch.setattr(command, "job_options", lambda job, args: seen.update(real(job, args)) or seen)
    monkeypatch.setattr(command, "build_session", stop)
    with pytest.raises(Done):
        command.main(list(argv))
    return seen


def test_filters_reach_the_job(monkeypatch):
    chosen = run(monkeypatch, "top_properties", "/data", "--start", "2024-02-01", "--property", "A",
                 "--property", "B", "--top", "3")["chosen"]
    assert (chosen.start_date, chosen.end_date, chosen.names, chosen.n) == (
        dt.date(2024, 2, 1), None, ("A", "B"), 3)


def test_load_mode_reaches_the_job(monkeypatch):
    assert run(monkeypatch, "governed_run", "/data", "--mode", "incremental") == {"mode": "incremental"}


def test_a_job_without_filters_refuses_them(capsys):
    with pytest.raises(SystemExit):
        command.main(["revenue_by_product", "/data", "--top", "3"])
    assert "takes no filter" in capsys.readouterr().err


def test_lines_missing_from_the_open_dataset_are_counted(spark):
    s = sources_of(spark, hotel=[hotel(1)], gift_shop=[shop(5, 1)], gift_product=[product(7, "Mug")],
                   gift_order=[order(1, 5, dt.datetime(2024, 1, 2), [item("Mug"), item("Mug")])])
    wh = DerivedWarehouse(s)
    assert count_drops(wh) == "dropped_no_property=0, dropped_no_product=0"
    line = wh.fact_gift_shop_sales.limit(1)
    lost = {"property_id": 99, "product_id": 98}
    for column, value in lost.items():
        wh._tables["fact_gift_shop_sales"] = wh.fact_gift_shop_sales.unionByName(
            line.drop(column).selectExpr("*", f"{value}L AS {column}"))
    assert count_drops(wh) == "dropped_no_property=1, dropped_no_product=1"
