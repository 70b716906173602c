"""The seven result sets the programme dashboard shows, computed from a stored model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans import reports
from cohortlens.sources import store


def dashboard_data(dim_learner: DataFrame, mart: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
    """Headline figures, status distribution, status by competency, follow-up list, score
    classes, coverage reasons and cohort medians."""
    return {
        "kpi_summary": reports.kpi_summary(dim_learner, mart, fact),
        "status_distribution": reports.status_distribution(mart),
        "status_by_competency": reports.status_by_competency(mart),
        "follow_up_list": reports.follow_up_list(mart),
        "score_quality_counts": reports.score_quality_counts(fact),
        "coverage_reasons": reports.coverage_reasons(fact),
        "cohort_median_scores": reports.cohort_median_scores(mart),
    }


def as_one_table(results: dict[str, DataFrame]) -> DataFrame:
    """All rows of all result sets as (result_set, row), each row as JSON with its columns' names."""
    rows = [
        df.select(F.lit(name).alias("result_set"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
        for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def refresh_dashboard_data(spark: SparkSession, model_dir: str) -> dict[str, DataFrame]:
    """The dashboard's result sets from the newest complete build stored under ``model_dir``."""
    def table(name: str) -> DataFrame:
        return store.read_model_table(spark, model_dir, name)

    return dashboard_data(table("dim_learner"), table("mart_learner_competency_progression"),
                          table("fact_assessment_event"))
