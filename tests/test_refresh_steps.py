"""The composed jobs work out shared tables once and read them back in later steps."""

import pytest

from churnscope.operators.marts import REPORT_DATE
from churnscope.plans import model_jobs, refresh


def read_from_storage(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return not any(step in plan for step in ("Aggregate", "Join", "MapInArrow"))


def test_rescoring_reads_stored_marts_and_scores(spark, sf0001, tmp_path, monkeypatch):
    trained = model_jobs.train_churn_model(spark, sf0001, trees=3)
    report, upsert, seen, steps = refresh.drift.drift_report, refresh.upsert_predictions, [], []
    monkeypatch.setattr(refresh.drift, "drift_report", lambda *marts: seen.extend(marts) or report(*marts))
    monkeypatch.setattr(refresh, "upsert_predictions", lambda old, new, now: seen.append(new) or upsert(old, new, now))
    refresh.score_and_drift(spark, sf0001, str(tmp_path), f"{tmp_path}/run", trained, REPORT_DATE, steps)
    assert [name for name, status, _ in steps if status != "error"] == ["score", "drift"]
    assert [read_from_storage(table) for table in seen] == [True] * 3


def test_holdout_rows_are_scored_once_per_candidate(spark, sf0001, tmp_path, monkeypatch):
    evaluate, seen = model_jobs.evaluation.model_report, []
    monkeypatch.setattr(model_jobs.evaluation, "model_report", lambda scored, **k: seen.append(scored) or evaluate(scored, **k))
    model_jobs.train_churn_model(spark, sf0001, out_path=f"{tmp_path}/model", trees=2)
    assert len(seen) == 2
    for scored in seen:
        assert "UDF" not in scored._jdf.queryExecution().optimizedPlan().toString() and scored.columns == ["id", "label", "score"]
        assert len(scored.inputFiles()) > 0


def test_daily_refresh_trains_on_the_mart_it_has_built(spark, sf0001, tmp_path, monkeypatch):
    class Given(Exception):
        """Ends the refresh where the training would begin."""

    def train(*_args, **_named):
        raise Given(*_args[5:])

    monkeypatch.setattr(refresh, "train_churn_model", train)
    with pytest.raises(Given) as given:
        refresh.daily_refresh(spark, sf0001, str(tmp_path), trees=2)
    (training,) = given.value.args
    assert read_from_storage(training)
    assert sorted(training.columns) == sorted(spark.read.parquet(*training.inputFiles()).columns)
    assert all("mart_ml_training" in file for file in training.inputFiles())
