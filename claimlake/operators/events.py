"""Decision events: claim-submitted events from the claims feed, the worker's submission
dedup, idempotent routing of adjudicated events into case tables, replica parity, and
provenance-scoped baseline replacement.

Routing is idempotent by construction: every case has a deterministic id derived from the
claim, and conflicts on a case id resolve by a fixed rule (settlement: latest event wins;
investigation and recovery: first event wins), so replaying any events changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import mask_identifier, mask_money
from .cdc import current_state, effective_changes

SUBMITTED_TYPE = "claim.submitted"
ADJUDICATED_TYPE = "claim.adjudicated"
EVENT_SCHEMA_VERSION = "claim-event/v1"

# The 13 claim fields carried by a submitted event, in payload order.
CLAIM_EVENT_FIELDS = [
    "claim_id", "coil_id", "customer_id", "claim_type", "claim_date", "install_date", "environment", "installation",
    "coast_distance_km", "defect_code", "defect_narrative", "claimed_tonnage", "claimed_freight",
]

ADJUDICATED_PAYLOAD_SCHEMA = (
    "struct<event_id:string,event_type:string,schema_version:string,claim_id:string,adjudication_id:string,"
    "verdict:string,recommended_verdict:string,disposition:string,approved_amount:decimal(18,2),"
    "supplier_attributable:boolean,recovery_supplier_id:string,duplicate_of_claim_id:string,"
    "idempotency_key:string,recommended_at:string>"
)


def submitted_events(changes: DataFrame, emitted_at=None) -> DataFrame:
    """One submitted event per inserted claim; the value keeps NULL fields in its JSON."""
    inserts = changes.filter(F.col("_change_type") == "insert")
    first = inserts.groupBy("claim_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in CLAIM_EVENT_FIELDS if c != "claim_id"]), F.col("_sort_by")).alias("c")
    )
    claim = F.struct(
        F.col("claim_id"),
        *[
            (F.date_format(F.col(f"c.{f}"), "yyyy-MM-dd") if f in ("claim_date", "install_date") else F.col(f"c.{f}")).alias(f)
            for f in CLAIM_EVENT_FIELDS
            if f != "claim_id"
        ],
    )
    stamp = emitted_at if emitted_at is not None else F.current_timestamp()
    out = first.select(
        F.concat(F.lit("sub-"), F.col("claim_id")).alias("event_id"),
        F.col("claim_id").alias("message_key"),
        F.lit(SUBMITTED_TYPE).alias("event_type"),
        F.lit(EVENT_SCHEMA_VERSION).alias("schema_version"),
        "claim_id",
        F.col("c.claim_type").alias("claim_type"),
        F.col("c.claimed_tonnage").alias("claimed_tonnage"),
        stamp.alias("emitted_at"),
        claim.alias("claim"),
    )
    value = F.to_json(
        F.struct("event_id", "event_type", "schema_version", "claim_id", "claim", "emitted_at"),
        {"ignoreNullFields": "false"},
    )
    return out.withColumn("value", value).drop("claim")


def submission_dedup(changes: DataFrame, adjudications: DataFrame) -> DataFrame:
    """Adjudicate, or skip as already final / already adjudicated, each submitted claim."""
    submitted = changes.filter(F.col("_change_type") == "insert").select("claim_id").distinct()
    flags = adjudications.groupBy("claim_id").agg(
        F.bool_or(F.coalesce(F.col("decision_status").isin("FINAL", "REVIEWED"), F.lit(False))).alias("has_final"),
        F.bool_or(F.coalesce(F.col("data_provenance") == "agent_recommendation", F.lit(False))).alias("has_agent_row"),
    )
    j = submitted.join(flags, "claim_id", "left")
    has_final = F.coalesce(F.col("has_final"), F.lit(False))
    has_agent = F.coalesce(F.col("has_agent_row"), F.lit(False))
    return j.select(
        "claim_id",
        has_final.alias("has_final"),
        has_agent.alias("has_agent_row"),
        F.when(has_final, "skip_already_final").when(has_agent, "skip_already_adjudicated").otherwise("adjudicate").alias("action"),
    )


def parse_adjudicated(outbox: DataFrame) -> DataFrame:
    """Adjudicated events with their parsed payload; ``error`` is set when it cannot be parsed."""
    ev = outbox.filter(F.col("event_type") == ADJUDICATED_TYPE)
    parsed = ev.withColumn("p", F.from_json("payload", ADJUDICATED_PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"}))
    ok = F.col("p").isNotNull() & F.col("p.claim_id").isNotNull() & F.col("payload").rlike(r"\}\s*$")
    return parsed.withColumn("error", F.when(~ok, F.lit("unparsable_payload")))


def case_rows(parsed: DataFrame) -> DataFrame:
    """Case rows an event asks for: settlement, investigation and supplier recovery."""
    good = parsed.filter(F.col("error").isNull())
    c = F.col("p.claim_id")
    settle = good.filter(F.col("p.verdict") == "APPROVE").select(
        F.concat(F.lit("STL-"), c).alias("case_id"), F.lit("settlement").alias("case_type"), c.alias("claim_id"),
        F.lit("PENDING_PAYMENT").alias("status"), F.col("p.approved_amount").alias("amount"),
        F.lit(None).cast("string").alias("supplier_id"), "created_at", "event_id",
    )
    invest = good.filter(F.col("p.verdict") == "PEND").select(
        F.concat(F.lit("INV-"), c).alias("case_id"), F.lit("investigation").alias("case_type"), c.alias("claim_id"),
        F.lit("OPEN").alias("status"), F.lit(None).cast("decimal(18,2)").alias("amount"),
        F.lit(None).cast("string").alias("supplier_id"), "created_at", "event_id",
    )
    recover = good.filter(
        F.coalesce(F.col("p.supplier_attributable"), F.lit(False)) & F.col("p.recovery_supplier_id").isNotNull()
    ).select(
        F.concat(F.lit("SRC-"), c).alias("case_id"), F.lit("supplier_recovery").alias("case_type"), c.alias("claim_id"),
        F.lit("OPEN").alias("status"), F.col("p.approved_amount").alias("amount"),
        F.col("p.recovery_supplier_id").alias("supplier_id"), "created_at", "event_id",
    )
    return settle.unionByName(invest).unionByName(recover)


CASE_COLUMNS = ["case_id", "case_type", "claim_id", "status", "amount", "supplier_id"]


def deciding_rows(rows: DataFrame) -> DataFrame:
    """The case row that counts for each case id: settlement keeps the latest event, the others the first."""
    order = F.struct(F.col("created_at"), F.col("event_id"))
    row = F.struct(*[F.col(c) for c in rows.columns if c != "case_id"])
    agg = rows.groupBy("case_id").agg(F.max_by(row, order).alias("latest"), F.min_by(row, order).alias("first"))
    chosen = F.when(F.col("latest.case_type") == "settlement", F.col("latest")).otherwise(F.col("first"))
    return agg.select("case_id", chosen.alias("chosen")).select("case_id", "chosen.*")


def notifications(parsed: DataFrame) -> DataFrame:
    """One notification per handled (parsed) event."""
    good = parsed.filter(F.col("error").isNull())
    msg = F.format_string("Claim %s adjudicated: %s / %s", F.col("p.claim_id"), F.col("p.verdict"), F.col("p.disposition"))
    return good.select("event_id", F.col("p.claim_id").alias("claim_id"), msg.alias("message"), "created_at")


def last_changes(changes: DataFrame, key: str) -> DataFrame:
    """The last change of each key, deletes included."""
    w = Window.partitionBy(key).orderBy(F.col("_sort_by").desc())
    return effective_changes(changes).withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def replica_apply(changes: DataFrame, key: str) -> DataFrame:
    """A keyed replica built by replaying changes in sequence order per key: the last change
    wins and a delete removes the row. Computed independently of ``current_state`` (window
    ranking instead of an aggregate) so that parity compares two paths."""
    return last_changes(changes, key).filter(F.col("_change_type") != "delete")


def replica_parity(source_state: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    s = source_state.select(F.col(key).alias("k")).withColumn("in_s", F.lit(1))
    r = replica.select(F.col(key).alias("k")).withColumn("in_r", F.lit(1))
    both = s.join(r, "k", "full_outer")
    agg = both.agg(
        F.count("in_s").alias("source_rows"),
        F.count("in_r").alias("replica_rows"),
        F.count_if(F.col("in_s").isNull() | F.col("in_r").isNull()).alias("one_side"),
    )
    rows = agg.select(
        F.explode(
            F.array(
                F.struct(F.lit("row_count").alias("check_name"), F.col("source_rows").alias("source_value"),
                         F.col("replica_rows").alias("replica_value")),
                F.struct(F.lit("key_set").alias("check_name"), F.col("one_side").alias("source_value"),
                         F.lit(0).cast("bigint").alias("replica_value")),
            )
        ).alias("c")
    )
    return rows.select("c.*").withColumn("matches", F.col("source_value") == F.col("replica_value"))


def replace_by_provenance(existing: DataFrame, batch: DataFrame, key: str, provenance: str) -> DataFrame:
    """Replace every row of one provenance by a new batch (upserted by key); rows of other
    provenances are untouched, and a key held by another provenance is never overwritten."""
    keep = existing.filter(~F.col("data_provenance").eqNullSafe(F.lit(provenance)))
    fresh = batch.filter(F.col("data_provenance") == provenance).dropDuplicates([key])
    fresh = fresh.join(keep.select(key), key, "left_anti")
    return keep.unionByName(fresh.select(*existing.columns))


def masked_fact(fact: DataFrame, privileged: bool = False) -> DataFrame:
    cols = ["adjudication_id", "claim_id", "customer_id", "customer_name", "verdict", "claimed_amount", "approved_amount"]
    if privileged:
        return fact.select(*cols)
    return fact.select(
        "adjudication_id", "claim_id",
        mask_identifier(F.col("customer_id")).alias("customer_id"),
        mask_identifier(F.col("customer_name")).alias("customer_name"),
        "verdict",
        mask_money(F.col("claimed_amount")).alias("claimed_amount"),
        mask_money(F.col("approved_amount")).alias("approved_amount"),
    )
