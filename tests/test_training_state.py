"""Stored training state, and outputs of several input folders side by side."""

from pyspark.sql import functions as F
from quantrail.plans import daily, intraday
from quantrail.plans import training as plans


def test_large_recurrent_weight_reports_divergence(spark, sf001):
    got = intraday.recommend_intraday(spark, sf001, run_id=1)
    assert got.where("diverged").count() > 0
    assert got.count() == got.select("symbol").distinct().count()


def test_finished_runs_train_again_and_agree(spark, sf001):
    first = {r["symbol"]: r["theta"] for r in plans.train_policy(spark, sf001).collect()}
    second = {r["symbol"]: r["theta"] for r in plans.train_policy(spark, sf001).collect()}
    assert first and first == second


def test_series_of_two_folders_stay_readable(spark, sf001, odd):
    first = daily.build_feature_table(spark, sf001)
    n = first.count()
    assert daily.build_feature_table(spark, odd).count() > 0
    assert daily.build_feature_table(spark, sf001).count() == n == first.count()
