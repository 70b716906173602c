"""The session record in force when an event took place, for sessions that were delivered more than once.

A session's dated records become one sorted list, one record for each date, so the list is never longer than a calendar.
Events then look up their record in a single join and stay one row each, however many belong to one session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD = ("delivery_date", "session_title", "block", "modality")


def dated_deliveries(stg_sessions: DataFrame) -> DataFrame:
    """``(session_id, deliveries)``: per date the greatest record by title, block and modality."""
    dated = stg_sessions.where("session_id IS NOT NULL AND delivery_date IS NOT NULL")
    by_date = dated.groupBy("session_id", "delivery_date").agg(F.max(F.struct(*RECORD)).alias("record"))
    return by_date.groupBy("session_id").agg(F.collect_list("record").alias("deliveries"))


def events_by_session_delivery(stg_events: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """Every event with the latest delivery on or before its date, or the reason why there is none."""
    joined = stg_events.select("event_id", "session_id", "assessment_date").join(dated_deliveries(stg_sessions), "session_id", "left")
    begun = F.filter("deliveries", lambda d: d.delivery_date <= F.col("assessment_date"))
    match = (
        F.when(F.col("assessment_date").isNull(), "no_assessment_date")
        .when(F.col("deliveries").isNull(), "no_dated_delivery")
        .when(F.col("record").isNull(), "before_first_delivery")
        .otherwise("matched")
    )
    return joined.withColumn("record", F.array_max(begun)).select(
        "event_id", "session_id", "assessment_date", match.alias("delivery_match"), *[F.col(f"record.{c}").alias(c) for c in RECORD],
        F.date_diff("assessment_date", "record.delivery_date").alias("days_since_delivery"),
    )
