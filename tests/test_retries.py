"""Jobs that stopped half-way are run again: nothing is lost or stored twice."""

from __future__ import annotations

import datetime as dt

import pytest
from test_end_to_end import _folder
from test_model import fixed_bundle

from retainlens.plans import daily, nightly
from retainlens.sources.tables import read_table

AS_OF = dt.datetime(2026, 6, 29, 2, 0, tzinfo=dt.timezone.utc)
APPENDED = ("interventions", "outreach_messages", "tasks", "cases")


def test_daily_job_completes_what_an_earlier_run_left_out(spark, small_dir, tmp_path):
    _, first = daily.daily_churn_alerts(spark, small_dir, output_dir=str(tmp_path / "d0"), as_of=AS_OF)
    new = {t: spark.read.parquet(first[t]) for t in APPENDED}
    assert all(new[t].count() for t in APPENDED[:3])
    for done in range(1, len(APPENDED) + 1):
        stored = {t: read_table(spark, small_dir, t).unionByName(new[t]) for t in APPENDED[:done]}
        tables = _folder(spark, small_dir, str(tmp_path / f"t{done}"), stored)
        _, retried = daily.daily_churn_alerts(spark, tables, output_dir=str(tmp_path / f"d{done}"), as_of=AS_OF)
        for t in APPENDED:
            expected = set() if t in stored else {r.id for r in new[t].select("id").collect()}
            assert {r.id for r in spark.read.parquet(retried[t]).select("id").collect()} == expected


def test_an_error_closes_the_run_as_failed(spark, small_dir, tmp_path, monkeypatch):
    def stop(*_):
        raise ValueError("model file is damaged")

    monkeypatch.setattr(nightly.model, "score_accounts", stop)
    with pytest.raises(ValueError):
        nightly.nightly_scoring(spark, small_dir, fixed_bundle(), AS_OF, run_id=7, output_dir=str(tmp_path / "n"))
    run = spark.read.parquet(str(tmp_path / "n" / "scoring_runs")).filter("id = 7").collect()
    assert [r.status for r in run] == ["Failed"] and "damaged" in run[0].error_message
    assert spark.read.parquet(str(tmp_path / "n" / "failure_outbox")).count() == 1


def test_a_repeated_run_is_stored_once(spark, small_dir, tmp_path):
    _, paths = nightly.nightly_scoring(spark, small_dir, fixed_bundle(), AS_OF, run_id=7, output_dir=str(tmp_path / "a"))
    tables = _folder(spark, small_dir, str(tmp_path / "t"), {"scoring_runs": spark.read.parquet(paths["scoring_runs"])})
    _, paths = nightly.nightly_scoring(spark, tables, fixed_bundle(), AS_OF, run_id=7, output_dir=str(tmp_path / "b"))
    assert spark.read.parquet(paths["scoring_runs"]).filter("id = 7").count() == 1
