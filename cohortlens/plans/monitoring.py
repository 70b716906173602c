"""Monthly monitors over the load months of events: shifted scores, and learners assessed in any span."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens import config
from cohortlens.functions import cleanse
from cohortlens.operators.quantiles import null_safe_join

# Two-sample Kolmogorov-Smirnov test at 5%.
CRITICAL_DISTANCE = 1.358
SCORE_DIGITS = 9
# A sketch of 2^14 registers estimates within 0.8%, in some ten kilobytes.
SKETCH_SIZE = 14


def _load_month() -> F.Column:
    return F.trunc(F.to_date("loaded_at"), "month").alias("load_month")


def instrument_score_shifts(stg_events: DataFrame, critical: float = CRITICAL_DISTANCE) -> DataFrame:
    """Each instrument's scores of a load month against those of its month before, by the largest gap between their
    cumulative shares. ``stg_events`` needs ``loaded_at``.

    Events are reduced to counts of equal scores first, so later steps see as many rows as there are distinct scores.
    """
    valid = stg_events.where(F.col("score_quality_status") == config.VALID_SCORE)
    counts = valid.groupBy("instrument", _load_month(), F.round("score_pct", SCORE_DIGITS).alias("score")).agg(F.count("*").alias("n"))
    in_order = Window.partitionBy("instrument").orderBy("load_month")
    months = counts.groupBy("instrument", "load_month").agg(
        F.sum("n").alias("score_count"), (F.sum(F.col("n") * F.col("score")) / F.sum("n")).alias("mean_score_pct")
    )
    before = {"previous_month": "load_month", "previous_count": "score_count", "previous_mean_score_pct": "mean_score_pct"}
    months = months.select("*", *[F.lag(c).over(in_order).alias(name) for name, c in before.items()], F.lead("load_month").over(in_order).alias("next_month"))

    # Every month's scores count for itself and, on the other side, for the month after.
    sides = F.array(
        F.struct(F.col("load_month").alias("month"), F.col("n").alias("own"), F.lit(0).cast("long").alias("previous")),
        F.struct(F.col("next_month").alias("month"), F.lit(0).cast("long").alias("own"), F.col("n").alias("previous")),
    )
    key = ["instrument", "load_month"]
    both = null_safe_join(counts, months.select(*key, "next_month"), key).select("instrument", "score", F.explode(sides).alias("side"))
    steps = both.select("instrument", "score", "side.*").groupBy("instrument", F.col("month").alias("load_month"), "score").agg(
        F.sum("own").alias("own"), F.sum("previous").alias("previous")
    )
    so_far = Window.partitionBy(*key).orderBy("score")
    running = steps.select(*key, *[F.sum(c).over(so_far).alias(c) for c in ("own", "previous")])
    compared = null_safe_join(running, months.where("previous_month IS NOT NULL"), key)
    n, m = F.col("score_count"), F.col("previous_count")
    distance = F.max(F.abs(F.col("own") / n - F.col("previous") / m)).alias("max_distance")
    columns = ["instrument", "load_month", "previous_month", "score_count", "previous_count", "mean_score_pct", "previous_mean_score_pct"]
    return compared.groupBy(*columns).agg(distance).withColumn("shifted", F.col("max_distance") > critical * F.sqrt((n + m) / (n * m)))


def store_monthly_learners(events: DataFrame, summaries: str) -> None:
    """Add a summary of the learners assessed to ``summaries`` for every load month of ``events``.

    A summary is a sketch of distinct learners. Sketches merge, so months may arrive in any number of parts or twice, and
    earlier ones are never touched.
    """
    learner = cleanse.normalize_entity_id("learner_id")
    monthly = events.groupBy(_load_month()).agg(F.hll_sketch_agg(learner, SKETCH_SIZE).alias("learners"))
    monthly.write.mode("append").parquet(summaries)


def assessed_learners_by_span(spark: SparkSession, summaries: str) -> DataFrame:
    """Distinct learners assessed in every span of load months, from the stored summaries alone."""
    months = spark.read.schema("load_month date, learners binary").parquet(summaries)
    calendar = months.select("load_month").distinct()
    spans = calendar.select(F.col("load_month").alias("first_month")).join(
        calendar.select(F.col("load_month").alias("last_month")), F.col("first_month") <= F.col("last_month")
    )
    inside = spans.join(months, F.col("load_month").between(F.col("first_month"), F.col("last_month")))
    return inside.groupBy("first_month", "last_month").agg(F.hll_sketch_estimate(F.hll_union_agg("learners")).alias("learner_count"))
