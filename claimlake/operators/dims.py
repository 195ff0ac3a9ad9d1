"""Dimension tables from repeated landing files, and the published decision-record table.

Landing files repeat and restate rows. Every dimension is deduplicated to one row per key
*before* it is joined anywhere, so replays can never multiply the grain of a fact.
Deduplication is an aggregate (``min_by``/``max_by`` over a struct ordering) rather than a
window, so Spark combines map-side and ships at most one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cdc import ExpectationError, expect_all, scd1_latest

COIL_COLUMNS = [
    "coil_id", "heat_no", "grade", "spec_edition", "product_line", "coating_class", "region", "customer_id",
    "ordered_gauge_mm", "gauge_mm", "ordered_width_mm", "width_mm", "coating_weight_g_m2", "line", "prod_date",
    "ship_date", "raw_material_lot", "coating_supplier_lot", "raw_material_supplier_id", "coating_supplier_id",
    "shipped_tonnage", "unit_price",
]


def first_by(df: DataFrame, key: str, order: list[Column], cols: list[str] | None = None) -> DataFrame:
    """Per key the row smallest in ``order`` (struct comparison: NULLs first, strings binary)."""
    cols = cols or [c for c in df.columns if c != key]
    out = df.groupBy(key).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("__r"))
    return out.select(key, *[F.col(f"__r.{c}").alias(c) for c in cols])


# Coils ----------------------------------------------------------------------------------


def coil_expectations() -> dict[str, Column]:
    return {
        "coil_id_not_null": F.col("coil_id").isNotNull(),
        "prod_not_after_ship": F.coalesce(~(F.col("prod_date") > F.col("ship_date")), F.lit(True)),
        "unit_price_positive": F.col("unit_price") > 0,
        "shipped_tonnage_positive": F.col("shipped_tonnage") > 0,
    }


def latest_landed_coils(coils: DataFrame) -> DataFrame:
    """The landed row that counts for each coil: the latest file wins (modification time, then file
    path in binary order). Rows that tie on both but differ are resolved by the greatest row, so
    reruns always keep the same one."""
    return scd1_latest(coils, "coil_id", ["_file_modified_at", "_source_file", *COIL_COLUMNS[1:]])


def latest_landed_heats(coils: DataFrame) -> DataFrame:
    """The heat of each row of ``coils_latest_upsert``. Rows that tie on the file are ordered by heat first,
    so no other column takes part in finding it."""
    read = coils.select("coil_id", "heat_no", "_file_modified_at", "_source_file")
    return scd1_latest(read, "coil_id", ["_file_modified_at", "_source_file"]).select("coil_id", "heat_no")


def coils_latest_upsert(coils: DataFrame) -> DataFrame:
    """One current row per coil; a restatement replaces every column, NULLs included."""
    return latest_landed_coils(coils).select(*COIL_COLUMNS)


def coils_latest_by_ship(coils: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Analytics coil dimension: per coil the row with the latest ship date, then production date.
    Rows tied on both are resolved by the greatest remaining row, so the choice is stable.

    With ``columns``, only these are returned. Values that come after them in a row can't change which
    ones they get, so those aren't read."""
    dates, columns = ["ship_date", "prod_date"], columns or COIL_COLUMNS
    last = max(COIL_COLUMNS.index(c) for c in columns if c not in dates)
    read = [c for n, c in enumerate(COIL_COLUMNS) if n <= last or c in dates]
    return scd1_latest(coils.select(*read), "coil_id", dates).select(*columns)


# Reference dimensions ---------------------------------------------------------------------


def customers_dim(customers: DataFrame, validate: bool = True) -> DataFrame:
    """One row per customer: first by exact customer_name then segment (NULLs first), with the
    file name the kept row came from."""
    if validate:
        expect_all(customers, "customers", {"customer_id_not_null": F.col("customer_id").isNotNull()})
    kept = first_by(
        customers.withColumn("source_file", F.element_at(F.split(F.col("_source_file"), "/"), -1)),
        "customer_id",
        [F.col("customer_name"), F.col("segment"), F.col("email"), F.col("source_file")],
        ["customer_name", "segment", "email", "source_file"],
    )
    return kept.select("customer_id", "customer_name", "segment", "email", "source_file")


def suppliers_dim(suppliers: DataFrame) -> DataFrame:
    return first_by(suppliers, "supplier_id", [F.col("supplier_name"), F.col("supplier_type")]).select(
        "supplier_id", "supplier_name", "supplier_type"
    )


def defect_codes_dim(defects: DataFrame) -> DataFrame:
    return first_by(defects, "defect_code", [F.col("description"), F.col("process_step")]).select(
        "defect_code", "description", "process_step"
    )


# Decision records -------------------------------------------------------------------------

CONFORMANCE_SCHEMA = "struct<conforms:boolean,failures:array<string>>"
COVERAGE_SCHEMA = "struct<covered:boolean,elapsed_months:int,proration_factor:double,exclusions_hit:array<string>>"
SETTLEMENT_SCHEMA = (
    "struct<approved_amount:decimal(20,4),claimed_amount:decimal(20,4),over_claim_detected:boolean,is_partial:boolean>"
)
DUPLICATE_SCHEMA = "struct<is_duplicate:boolean,duplicate_of_claim_id:string,similarity:double,candidates_considered:int>"
FLAGS_SCHEMA = "struct<fraud_risk:boolean,supplier_attributable:boolean,over_claim:boolean>"
ADVISORY_SCHEMA = "struct<risk_score:double,found:boolean>"
PRECEDENT_SCHEMA = "struct<claim_ids:array<string>>"
CITATIONS_SCHEMA = "array<struct<key:string,sha256:string>>"
CLAIM_INPUT_SCHEMA = (
    "struct<claim_id:string,coil_id:string,claim_type:string,claim_date:date,claimed_tonnage:decimal(12,3),"
    "claimed_freight:decimal(18,2),defect_code:string>"
)

GOLD_COLUMNS = [
    "adjudication_id", "record_version", "claim_id", "idempotency_key", "claim_type", "recommended_verdict",
    "recommended_disposition", "deterministic_verdict", "deterministic_disposition", "approved_amount",
    "claimed_amount", "conforms", "warranty_covered", "fraud_risk", "over_claim_flag", "duplicate_flag",
    "cited_clause_ids", "created_at",
]


def decision_record_expectations() -> dict[str, Column]:
    return {
        "approved_non_negative": F.col("approved_amount") >= 0,
        "non_approve_pays_zero": (F.col("recommended_verdict") == "APPROVE") | (F.col("approved_amount") == 0),
        "duplicate_is_unpaid_deny": ~F.coalesce(F.col("duplicate_flag"), F.lit(False))
        | ((F.col("recommended_verdict") == "DENY") & (F.col("approved_amount") == 0)),
    }


def type_decision_records(records: DataFrame) -> DataFrame:
    """Insert rows only, one per (adjudication_id, record_version), JSON promoted to structs and
    money cast half-up to cents. Keeps every typed field; ``decision_records_gold`` projects."""
    inserts = records.filter(F.col("_change_type") == "insert").dropDuplicates(["adjudication_id", "record_version"])
    typed = (
        inserts.withColumn("claim_input_t", F.from_json("claim_input", CLAIM_INPUT_SCHEMA))
        .withColumn("conformance_t", F.from_json("conformance", CONFORMANCE_SCHEMA))
        .withColumn("coverage_t", F.from_json("coverage", COVERAGE_SCHEMA))
        .withColumn("settlement_t", F.from_json("settlement", SETTLEMENT_SCHEMA))
        .withColumn("duplicate_t", F.from_json("duplicate", DUPLICATE_SCHEMA))
        .withColumn("flags_t", F.from_json("flags", FLAGS_SCHEMA))
        .withColumn("advisory_risk_t", F.from_json("advisory_risk", ADVISORY_SCHEMA))
        .withColumn("precedent_t", F.from_json("precedent", PRECEDENT_SCHEMA))
        .withColumn("invariant_violations_t", F.from_json("invariant_violations", "array<string>"))
        .withColumn("citations_t", F.from_json("citations", CITATIONS_SCHEMA))
        .withColumn("approved_amount_raw", F.col("approved_amount"))
        .withColumn("approved_amount", F.col("approved_amount").cast("decimal(18,2)"))
        .withColumn("claimed_amount", F.col("claimed_amount").cast("decimal(18,2)"))
        .withColumn("conforms", F.col("conformance_t.conforms"))
        .withColumn("warranty_covered", F.col("coverage_t.covered"))
        .withColumn("fraud_risk", F.col("flags_t.fraud_risk"))
    )
    return typed.drop("_change_type")


def decision_records_gold(records: DataFrame, validate: bool = True) -> DataFrame:
    """Published immutable decision records: first write wins per version, invariants enforced."""
    typed = type_decision_records(records)
    if validate:
        expect_all(typed, "decision_records_gold", decision_record_expectations())
    return typed.select(*GOLD_COLUMNS)


# The latest record of an adjudication is the greatest in these columns.
RECORD_ORDER = ["record_version", "created_at", "idempotency_key"]


def latest_decision_record(typed_records: DataFrame) -> DataFrame:
    """Per adjudication the record with the highest version, then created_at, then idempotency key."""
    cols = [c for c in typed_records.columns if c != "adjudication_id"]
    out = typed_records.groupBy("adjudication_id").agg(
        F.max_by(
            F.struct(*[F.col(c) for c in cols]),
            F.struct(*RECORD_ORDER),
        ).alias("__r")
    )
    return out.select("adjudication_id", *[F.col(f"__r.{c}").alias(c) for c in cols])


__all__ = [
    "ExpectationError", "coils_latest_upsert", "coils_latest_by_ship", "customers_dim", "suppliers_dim",
    "defect_codes_dim", "decision_records_gold", "type_decision_records", "latest_decision_record",
]


# JSON blobs of a decision record kept queryable as VARIANT.
VARIANT_COLUMNS = ["claim_input", "duplicate", "advisory_risk", "precedent", "invariant_violations", "citations"]


def with_variants(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add ``<name>_v`` VARIANT columns for JSON blobs (``variant_get`` reads fields without a
    declared schema); unparsable text gives NULL instead of failing the batch."""
    out = records
    for c in columns or VARIANT_COLUMNS:
        out = out.withColumn(f"{c}_v", F.try_parse_json(F.col(c)))
    return out
