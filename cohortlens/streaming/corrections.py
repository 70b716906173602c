"""Keep a stored table with the current version of every assessment event.

An event can arrive again, as a copy or as a correction; the version loaded last is current. Each
micro-batch adds one stored part with its own current versions, and a short list of the stored rows
that are current no longer. So a batch writes what arrived, however large the table is; readers leave
out the listed rows. After ``MERGED_PARTS`` parts the current rows are stored anew as one. A manifest
written last publishes the new set of parts and lists, and a batch that is in it already changes
nothing, so stops and restarts neither lose nor repeat a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.dedup import latest_record
from cohortlens.session import write_table
from cohortlens.streaming import snapshots
from cohortlens.streaming.ingest import RAW_EVENT_SCHEMA, event_stream

# The tag of a list of outdated rows, and its columns: an event and the folder of the part that its row lies in.
OUTDATED = "outdated"
OUTDATED_SCHEMA = "event_id string, folder string"
# So many parts are merged into one.
MERGED_PARTS = 16


def current_versions(events: DataFrame) -> DataFrame:
    """One whole row per ``event_id``: the one with the latest ``loaded_at``."""
    payload = [c for c in events.columns if c not in ("event_id", "loaded_at")]
    return latest_record(events, "event_id", ["loaded_at"], payload).select(*events.columns)


def apply_batch(spark: SparkSession, root: str, batch_key: str, events: DataFrame) -> bool:
    """Apply one batch of raw events to the table under ``root``; False when it was applied before."""
    entries = snapshots.read_manifest(spark, root)
    if batch_key in {part for part, _, _ in entries}:
        return False
    arrived = _write(root, batch_key, current_versions(events))
    added = [(batch_key, arrived, None)]
    if entries:
        outdated = _outdated(_stored_rows(spark, entries), _stored_rows(spark, added))
        added.append((batch_key, _write(root, f"{batch_key}-{OUTDATED}", outdated), OUTDATED))
    entries = [*entries, *added]
    if len({path for _, path, tag in entries if tag is None}) >= MERGED_PARTS:
        merged = _write(root, "merged", _current_rows(spark, entries))
        entries = [(part, merged, None) for part, _, tag in entries if tag is None]
    version = snapshots.latest_version(spark, root)
    snapshots.publish(spark, root, 0 if version is None else version + 1, entries)
    return True


def _outdated(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Of the events in both, the stored rows where the arrived one is newer, else the arrived row."""
    arrived = arrived.select("event_id", F.col("loaded_at").alias("arrived_at"), F.col("folder").alias("arrived_in"))
    met = stored.join(arrived, "event_id").groupBy("event_id", "arrived_at", "arrived_in").agg(
        F.max("loaded_at").alias("stored_at"), F.collect_set("folder").alias("stored_in")
    )
    places = F.when(F.col("stored_at") < F.col("arrived_at"), F.col("stored_in")).when(
        F.col("stored_at") >= F.col("arrived_at"), F.array("arrived_in")
    )
    return met.select("event_id", F.explode(places).alias("folder"))


def _write(root: str, part: str, rows: DataFrame) -> str:
    path = snapshots.new_part_path(root, part)
    write_table(rows, path)
    return path


def _stored_rows(spark: SparkSession, entries: list[tuple[str, str, str | None]]) -> DataFrame:
    """The rows of all parts, outdated ones too, each with the folder of its part."""
    parts = {path: (part, path, tag) for part, path, tag in entries if tag is None}
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2).alias("folder")
    return snapshots.read_parts(spark, list(parts.values()), RAW_EVENT_SCHEMA).select("*", folder)


def _current_rows(spark: SparkSession, entries: list[tuple[str, str, str | None]]) -> DataFrame:
    lists = [e for e in entries if e[2] == OUTDATED]
    rows = _stored_rows(spark, entries)
    if lists:
        rows = rows.join(snapshots.read_parts(spark, lists, OUTDATED_SCHEMA), ["event_id", "folder"], "left_anti")
    return rows.select(*RAW_EVENT_SCHEMA.fieldNames())


def read_current_events(spark: SparkSession, root: str) -> DataFrame:
    entries = snapshots.read_manifest(spark, root)
    return _current_rows(spark, entries) if entries else spark.createDataFrame([], RAW_EVENT_SCHEMA)


def apply_event_corrections(
    spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Apply every event file that has landed, then return the stored table of current versions."""
    arriving = event_stream(spark, landing_dir, max_files_per_trigger, keep=("loaded_at",))
    query = (
        arriving.writeStream.foreachBatch(lambda batch, number: apply_batch(spark, root, f"batch-{number:09d}", batch) and None)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_current_events(spark, root)
