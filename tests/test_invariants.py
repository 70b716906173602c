"""Laws the model keeps on real test tables: grain, keys, sums and no personal data downstream."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import reports
from cohortlens.plans.model import AssessmentModel
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def model(spark, request):
    folder = data_dir(request.param) if request.param != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return AssessmentModel.from_folder(spark, folder)


def test_staging_and_fact_keep_row_counts(model):
    assert model.stg_learners.count() == model.raw_learners.count()
    assert model.stg_sessions.count() == model.raw_sessions.count()
    assert model.stg_crosswalk.count() == model.raw_crosswalk.count()
    assert model.stg_events.count() == model.raw_events.count()
    assert model.fact.count() == model.raw_events.count()


def test_dimension_keys_are_unique(model):
    for df, key in [(model.dim_learner, "learner_id"), (model.dim_session, "session_id"),
                    (model.dim_competency, "competency_domain")]:
        assert df.count() == df.select(key).distinct().count()
    assert model.dim_session.where(F.col("session_id").isNull()).count() == 0


def test_mart_grain(model):
    eligible = model.dim_learner.where((F.col("status") == "Active") & F.col("cohort_year").isNotNull()).count()
    assert model.mart.count() == eligible * model.dim_competency.count()


def test_reports_reconcile(model):
    mart_rows = model.mart.count()
    assert reports.status_distribution(model.mart).agg(F.sum("row_count")).first()[0] == mart_rows
    assert reports.status_by_competency(model.mart).agg(F.sum("row_count")).first()[0] == mart_rows
    matrix = reports.status_matrix(model.mart)
    total = matrix.select(sum(F.col(c) for c in matrix.columns[1:]).alias("t")).agg(F.sum("t")).first()[0]
    assert total == mart_rows
    fact_rows = model.fact.count()
    assert reports.score_quality_counts(model.fact).agg(F.sum("event_count")).first()[0] == fact_rows
    assert reports.coverage_reasons(model.fact).agg(F.sum("event_count")).first()[0] == fact_rows
    expanded = model.expanded_events.count()
    links = model.fact.where("use_in_indicator").agg(F.sum("competency_crosswalk_count")).first()[0] or 0
    assert expanded == links


def test_no_personal_data_after_staging(model):
    for df in [model.dim_learner, model.dim_session, model.dim_competency, model.fact, model.mart]:
        assert not {"first_name", "last_name", "email"} & set(df.columns)


def test_results_do_not_depend_on_partitioning(spark, model):
    repartitioned = AssessmentModel(
        model.raw_learners.repartition(3), model.raw_sessions.repartition(5),
        model.raw_crosswalk.repartition(2), model.raw_events.repartition(11),
    )
    cols = ["learner_id", "competency_domain", "monitor_status", "valid_event_count"]
    assert sorted(map(tuple, model.mart.select(cols).collect()), key=str) == sorted(
        map(tuple, repartitioned.mart.select(cols).collect()), key=str)
