"""Incremental jobs: only new files are processed, reruns never duplicate, late changes are
re-derived correctly, and a batch breaking an invariant fails without writing."""

import datetime as dt
import tempfile
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimlake.sources.tables import schema_of


def _land(spark, root, name, rows):
    spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def _cert(cid):
    return (cid, "COIL-1", "HEAT-1", dt.date(2025, 1, 1), 0.1, 0.4, 300.0, 400.0, 30.0, True)


def _claim(cid, seq, kind, tonnage="1.000"):
    return (cid, "COIL-1", "C1", "material_nonconformance", dt.date(2025, 1, 1), None, None, None, None, "D1", "n",
            Decimal(tonnage), Decimal("0.00"), "p", kind, seq, seq, dt.datetime(2025, 1, 1), seq)


@pytest.fixture()
def dirs():
    base = tempfile.mkdtemp(prefix="claimlake-stream-")
    return f"{base}/lake", f"{base}/work-{uuid.uuid4().hex[:6]}"


def _outbox(eid, claim, verdict, created, attributable=False, supplier=None, payload=None):
    body = payload if payload is not None else (
        '{"claim_id": "%s", "verdict": "%s", "disposition": "X", "approved_amount": 10.0, '
        '"supplier_attributable": %s, "recovery_supplier_id": %s}'
        % (claim, verdict, "true" if attributable else "false", '"%s"' % supplier if supplier else "null")
    )
    return (eid, claim, "claim.adjudicated", body, created, None)


def test_submitted_events_once_per_claim_across_runs(spark, dirs):
    from claimlake.streaming import events as ev

    root, work = dirs
    _land(spark, root, "claim_changes", [_claim("A", 1, "insert"), _claim("A", 1, "insert"), _claim("B", 2, "insert")])
    ev.submitted_events_job(spark, root, work)
    _land(spark, root, "claim_changes", [_claim("A", 1, "insert"), _claim("C", 3, "insert")])
    ev.submitted_events_job(spark, root, work)
    topic = ev.read_topic(spark, work).collect()
    assert sorted(r.key for r in topic) == ["A", "B", "C"]
    # NULL fields stay present in the serialized value.
    assert '"install_date":null' in topic[0].value


def test_event_routing_is_idempotent(spark, dirs):
    from claimlake.streaming import events as ev

    root, work = dirs
    t = dt.datetime
    _land(spark, root, "outbox", [
        _outbox("e1", "C1", "APPROVE", t(2025, 1, 1), attributable=True, supplier="SUP-1"),
        _outbox("e2", "C2", "PEND", t(2025, 1, 2)),
        _outbox("e3", "C3", "APPROVE", t(2025, 1, 3), payload='{"claim_id": "C3", "verdict": "APPR'),  # truncated on purpose
    ])
    first = {r.case_id: r for r in ev.route_adjudicated_job(spark, root, work).collect()}
    assert set(first) == {"STL-C1", "SRC-C1", "INV-C2"}
    # Replaying an event and a later settlement event for C1: settlement takes the latest,
    # recovery and investigation keep the first.
    _land(spark, root, "outbox", [
        _outbox("e1", "C1", "APPROVE", t(2025, 1, 1), attributable=True, supplier="SUP-1"),
        _outbox("e4", "C1", "APPROVE", t(2025, 2, 1), attributable=True, supplier="SUP-2"),
    ])
    second = {r.case_id: r for r in ev.route_adjudicated_job(spark, root, work).collect()}
    assert set(second) == set(first)
    assert second["SRC-C1"].supplier_id == "SUP-1"
    assert [r.event_id for r in ev.failed_table(spark, work).read().collect()] == ["e3"]
    assert sorted(r.event_id for r in ev.notification_table(spark, work).read().collect()) == ["e1", "e2", "e4"]


def test_failed_events_are_tried_again(spark, dirs):
    from claimlake.operators import events
    from claimlake.streaming import events as ev

    root, work = dirs
    rows = [_outbox("e1", "C1", "PEND", dt.datetime(2025, 1, 1)), _outbox("e2", "C2", "PEND", dt.datetime(2025, 1, 2))]
    _land(spark, root, "outbox", rows)

    def refuse_second(outbox):
        parsed = events.parse_adjudicated(outbox)
        return parsed.withColumn("error", F.when(F.col("event_id") == "e2", "refused").otherwise(F.col("error")))

    assert [r.case_id for r in ev.route_adjudicated_job(spark, root, work, refuse_second).collect()] == ["INV-C1"]
    # No new file arrives, but the event that failed is handled now, once.
    for _ in range(2):
        assert sorted(r.case_id for r in ev.route_adjudicated_job(spark, root, work).collect()) == ["INV-C1", "INV-C2"]
        assert ev.failed_table(spark, work).read().isEmpty()
        assert ev.notification_table(spark, work).read().count() == 2


def _adj(aid, seq, kind):
    return (aid, "C1", "APPROVE", "APPROVE", "CREDIT", "CREDIT", Decimal("10.00"), Decimal("10.00"), None, None, None, None,
            None, False, "FINAL", None, None, None, None, None, None, None, None, None, None, None, "p", kind, seq, seq,
            dt.datetime(2025, 1, 1), seq)


def test_submission_worker_decides_each_claim_once(spark, dirs):
    from claimlake.streaming import events as ev

    root, work = dirs
    adj = spark.createDataFrame([("C1", "FINAL", "p"), ("C2", "RECOMMENDED", "agent_recommendation")],
                                "claim_id string, decision_status string, data_provenance string")
    _land(spark, root, "claim_changes", [_claim("C1", 1, "insert"), _claim("C2", 2, "insert")])
    ev.submission_worker_job(spark, root, work, adj)
    _land(spark, root, "claim_changes", [_claim("C3", 3, "insert")])
    out = {r.claim_id: r.action for r in ev.submission_worker_job(spark, root, work, adj).collect()}
    assert out == {"C1": "skip_already_final", "C2": "skip_already_adjudicated", "C3": "adjudicate"}
