"""Event streams: claim-submitted events out of the claims feed, and routing of adjudicated
events out of the outbox into case tables.

Both run as file streams with checkpoints and ``foreachBatch``. Event ids and case ids are
deterministic, and cases, notifications and failed events are keyed by them, so a restart or a
replay never emits or routes anything twice. The submission sink is a keyed
(key, value) table, the shape a message topic takes; pointing it at a broker only swaps
the writer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import events
from ..sources import tables
from ..sources.keyed import KeyedTable
from .ingest import _run_batches, _write_epoch, keys_of_earlier_epochs

TOPIC_SCHEMA = "key string, value string, event_id string"


def _read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], ddl)
        raise


def submitted_events_job(spark: SparkSession, root: str, work: str, continuous_interval: str | None = None):
    """Publish one claim.submitted event per inserted claim to ``work/topic``, keyed by claim id.
    Event ids already published are never emitted again. Bounded unless an interval is given."""
    topic = f"{work}/topic"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        fresh = events.submitted_events(batch)
        seen = keys_of_earlier_epochs(spark, topic, ["event_id"], epoch_id)
        if seen is not None:
            fresh = fresh.join(seen, "event_id", "left_anti")
        out = fresh.select(F.col("message_key").alias("key"), "value", "event_id")
        _write_epoch(out, topic, epoch_id)

    return _run_batches(spark, tables.read_stream(spark, root, "claim_changes"), f"{work}/checkpoint", handle, continuous_interval)


def read_topic(spark: SparkSession, work: str) -> DataFrame:
    return _read_or_empty(spark, f"{work}/topic", TOPIC_SCHEMA).select("key", "value", "event_id")


CASES = (
    "case_id string, case_type string, claim_id string, status string, amount decimal(18,2), supplier_id string, "
    "created_at timestamp, event_id string"
)
NOTIFICATIONS = "event_id string, claim_id string, message string, created_at timestamp"


def case_table(spark: SparkSession, work: str) -> KeyedTable:
    return KeyedTable(spark, f"{work}/cases", "case_id", StructType.fromDDL(CASES))


def notification_table(spark: SparkSession, work: str) -> KeyedTable:
    return KeyedTable(spark, f"{work}/notifications", "event_id", StructType.fromDDL(NOTIFICATIONS))


def failed_table(spark: SparkSession, work: str) -> KeyedTable:
    """Events that could not be handled yet: the outbox row and the error."""
    return KeyedTable(spark, f"{work}/failed", "event_id", tables.schema_of("outbox").add("error", "string"))


def route_events(spark: SparkSession, outbox: DataFrame, work: str, parse: Callable[[DataFrame], DataFrame]) -> None:
    """Upsert the cases of the events, notify once for each event handled, and list those that failed.

    An event leaves the list when a later attempt, or a corrected event of the same id, is handled.
    """
    parsed = parse(outbox)

    def notify_once(known: DataFrame, new: DataFrame) -> DataFrame:
        return known.unionByName(new.dropDuplicates(["event_id"]).join(known, "event_id", "left_anti"))

    def still_failed(known: DataFrame, tried: DataFrame) -> DataFrame:
        handled = tried.filter(F.col("error").isNull())
        failed = tried.filter(F.col("error").isNotNull()).dropDuplicates(["event_id"])
        others = known.join(tried, "event_id", "left_anti").select(*known.columns)
        return others.unionByName(failed.join(handled, "event_id", "left_anti").select(*known.columns))

    case_table(spark, work).merge(
        events.case_rows(parsed), lambda known, new: events.deciding_rows(known.unionByName(new))
    )
    notification_table(spark, work).merge(events.notifications(parsed), notify_once)
    # Last, so that an event stays on the list until its case and notification are written.
    failed_table(spark, work).merge(parsed.drop("p"), still_failed)


def route_adjudicated_job(
    spark: SparkSession, root: str, work: str, parse: Callable[[DataFrame], DataFrame] = events.parse_adjudicated
) -> DataFrame:
    """Route adjudicated outbox events into cases and return these, one row per case id.

    Events that failed in earlier runs are tried again first, so none is lost although the
    stream has moved past them.
    """
    waiting = failed_table(spark, work).read().drop("error")
    if not waiting.isEmpty():
        route_events(spark, waiting, work, parse)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        route_events(spark, batch, work, parse)

    _run_batches(spark, tables.read_stream(spark, root, "outbox"), f"{work}/checkpoint", handle)
    return case_table(spark, work).read().select(*events.CASE_COLUMNS)


def submission_worker_job(spark: SparkSession, root: str, work: str, adjudications: DataFrame) -> DataFrame:
    """Decide adjudicate / skip for every submitted claim as the submissions stream arrives.

    Each micro-batch of inserted claims is joined to the current adjudication flags and its
    decisions are written before the batch commits, so the stream offset only advances for
    claims that were handled; a failed batch is retried from the same offsets."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(events.submission_dedup(batch, adjudications), f"{work}/decisions", epoch_id)

    _run_batches(spark, tables.read_stream(spark, root, "claim_changes"), f"{work}/checkpoint", handle)
    decided = _read_or_empty(spark, f"{work}/decisions", "claim_id string, has_final boolean, has_agent_row boolean, action string")
    return decided.select("claim_id", "has_final", "has_agent_row", "action").dropDuplicates(["claim_id"])
