"""The figures kept up to date run by run equal a whole analysis of the tables after each run."""

from __future__ import annotations

import pytest

from shelfscope.plans import report_history as report_history_plan
from shelfscope.plans.replay import catalog_after, committed_runs, replay_runs
from shelfscope.plans.report import catalog_report_figures
from shelfscope.plans.report_history import report_history
from shelfscope.sources.catalog import read_catalog, read_raw_listings


def test_history_equals_the_analysis_of_every_state(spark, sf0001, scratch):
    stored, raw = read_catalog(spark, sf0001), read_raw_listings(spark, sf0001)
    # Two calls leave their changes in two folders.
    replay_runs(spark, stored, raw, scratch, max_runs=4)
    replay_runs(spark, stored, raw, scratch)
    done = committed_runs(spark, scratch)
    found = {}
    for row in report_history(spark, stored, scratch, f"{scratch}/history").collect():
        assert found.setdefault((row["batch_id"], str(row["run_date"])), {}).setdefault(row["figure"], row) is row
    assert list(sorted(found)) == sorted((d["batch_id"], d["run_date"]) for d in done)
    for run in (done[0], done[4], done[-1]):
        expected = catalog_report_figures(catalog_after(spark, stored, scratch, run["seq"])).collect()
        figures = found[run["batch_id"], run["run_date"]]
        assert len(figures) == len(expected) == 15
        for row in expected:
            got = figures[row["figure"]]
            assert got["label"] == row["label"], row["figure"]
            assert got["value"] == pytest.approx(row["value"], abs=1e-9), row["figure"]


def test_prices_are_counted_before_they_are_repeated_per_run(spark, sf0001, scratch, monkeypatch):
    stored, quantiles, repeated = read_catalog(spark, sf0001), report_history_plan.exact_quantiles, []

    def counted(df, groups, value, *args, **kwargs):
        repeated.append(df.groupBy(*groups, value).count().where("count > 1").count())
        return quantiles(df, groups, value, *args, **kwargs)

    monkeypatch.setattr(report_history_plan, "exact_quantiles", counted)
    replay_runs(spark, stored, read_raw_listings(spark, sf0001), scratch)
    report_history(spark, stored, scratch, f"{scratch}/history")
    assert repeated == [0]


def test_no_run_gives_no_history(spark, sf0001, scratch):
    history = report_history(spark, read_catalog(spark, sf0001), scratch, f"{scratch}/history")
    assert history.columns == ["batch_id", "run_date", "figure", "value", "label"]
    assert history.count() == 0
