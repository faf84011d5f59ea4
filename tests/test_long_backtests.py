"""Tests that each post fans out to a bounded number of backtest periods on a three-year history."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ripplecast.operators import backtests
from ripplecast.operators.predictors import DEFAULT_RULE
from tests.rows import labeled

DAYS = 3 * 365


@pytest.fixture
def daily_posts(spark):
    timestamps = (datetime(2013, 1, 1, 12) + timedelta(days=day) for day in range(DAYS))
    return labeled(spark, *(("a", str(ts), str(ts), (0, 0, 0)) for ts in timestamps))


@pytest.fixture
def uses_per_post(monkeypatch):
    """Record the average fan-out per post in each histogram passed to ``count_quantiles``."""
    original_count_quantiles = backtests.count_quantiles
    fanouts = []

    def count_quantiles_spy(histogram, *args):
        totals = histogram.groupBy("measure").agg(F.sum("frequency"))
        fanouts.append(totals.first()[1] / DAYS)
        return original_count_quantiles(histogram, *args)

    monkeypatch.setattr(backtests, "count_quantiles", count_quantiles_spy)
    return fanouts


def test_monthly_backtest_uses_each_post_about_once(daily_posts, uses_per_post):
    assert backtests.monthly_backtest(daily_posts).count() == 2 * 35
    assert uses_per_post == [pytest.approx(1, abs=0.1)]


def test_daily_backtest_fanout_matches_lookback_window(daily_posts, uses_per_post):
    assert backtests.daily_backtest(daily_posts, "2013-01-01").count() == DAYS
    assert DEFAULT_RULE.recent_days - 1 < uses_per_post[0] <= DEFAULT_RULE.recent_days
