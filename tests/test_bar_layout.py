"""Bars are dealt out once, by listing, and stay there for what is worked out from them."""

import pytest

from closingbell.operators import calendar, cleaning, history, monthly, periods


def _shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


@pytest.fixture
def bars(spark):
    # Too large, by its estimate, for a broadcast that nothing asks for.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark.createDataFrame(
        [("AAA", "2020-01-02", 1, 2, 1, 2, 10, "OAK"), ("AAA", "2020-01-03", 2, 3, 2, None, 10, "OAK"),
         ("AAA", "2020-01-03", 2, 3, 2, None, 10, "OAK"), ("BBB", "2020-01-03", 2, 3, 2, 3, None, "OAK"),
         ("BBB", "2020-01-03", 2, 3, 2, 3, 10, "OAK")],
        "symbol string, trade_date string, open int, high int, low int, close int, volume bigint, xchange string",
    ).selectExpr("symbol", "date(trade_date) trade_date", *[f"cast({c} as decimal(9,2)) {c}" for c in ("open", "high", "low", "close")],
                 "volume", "xchange")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_repeats_with_nulls_agree_and_a_missing_value_conflicts(bars):
    assert sorted((r.symbol, r.trade_date.day) for r in cleaning.clean_bars(bars).collect()) == [("AAA", 2), ("AAA", 3)]
    assert {(r.symbol, r.volume) for r in cleaning.conflicting_bars(bars).collect()} == {("BBB", 10), ("BBB", None)}


@pytest.mark.parametrize("job", [
    cleaning.clean_bars, cleaning.conflicting_bars, periods.period_bars,
    lambda bars: monthly.month_price_change(monthly.month_bars(bars))])
def test_sums_over_a_listing_move_the_bars_once(bars, job):
    assert len(_shuffles(job(bars))) == 1


def test_no_table_of_keys_is_held_before_the_shuffle(bars):
    plan = cleaning.clean_bars(bars)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange"):]


@pytest.mark.parametrize("job", [history.change_52w_history, history.moving_averages_history, calendar.symbol_gaps])
def test_calendars_come_to_the_bars(bars, job):
    assert "SortMergeJoin" not in job(bars)._jdf.queryExecution().executedPlan().toString()
