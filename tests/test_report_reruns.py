"""Reruns of monthly reports replace what an earlier run wrote."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from closingbell.operators import monthly
from closingbell.plans import monthly_jobs, publish_jobs
from closingbell.schemas import BAR_SCHEMA
from closingbell.sinks.reports import read_report_folders, write_report_folders


def bars_of(spark, xchanges, volume=5):
    price = Decimal("2.00")
    return spark.createDataFrame(
        [("A", dt.date(2026, 11, day), price, price, price, price, volume, x) for x in xchanges for day in (2, 3)], BAR_SCHEMA)


def test_rerun_without_rows_empties_only_its_own_month(spark, tmp_path):
    root = str(tmp_path / "reports")
    write_report_folders(monthly.monthly_reports(monthly.month_bars(bars_of(spark, ["X", "Y"]))), root)
    before = {tuple(r) for r in read_report_folders(spark, root).collect()}
    assert {r[1] for r in before} == {"X", "Y"}
    write_report_folders(monthly.monthly_reports(monthly.month_bars(bars_of(spark, []))), root, [("X", "2026-11")])
    assert {tuple(r) for r in read_report_folders(spark, root).collect()} == {r for r in before if r[1] == "Y"}


def test_no_traded_bar_gives_no_report(spark, tmp_path):
    bars_of(spark, ["X"], volume=0).write.parquet(str(tmp_path / "bars.parquet"))
    assert monthly_jobs.run_month_total_volume(spark, str(tmp_path)).count() == 0


def test_first_run_of_an_empty_month(spark, tmp_path):
    bars_of(spark, ["X"]).write.parquet(str(tmp_path / "bars.parquet"))
    for job in (publish_jobs.run_monthly_reports, publish_jobs.run_write_monthly_report_csv):
        assert job(spark, str(tmp_path), "X", "2020-01").count() == 0
