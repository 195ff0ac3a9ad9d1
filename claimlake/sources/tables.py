"""Declared schemas of the raw lake tables and readers for batch and streaming use.

Each raw table is one landing location named ``<name>.parquet`` under a lake folder: either
a single file or a folder of files. Batch reads and file-stream reads both use the declared
schema, so a new landing file with drifting types fails loudly instead of changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHANGE_COLUMNS = ["_change_type", "_lsn", "_xid", "_commit_ts", "_sort_by"]

_CHANGE_DDL = "_change_type string, _lsn bigint, _xid bigint, _commit_ts timestamp, _sort_by bigint"

CLAIM_FIELDS_DDL = (
    "claim_id string, coil_id string, customer_id string, claim_type string, claim_date date, "
    "install_date date, environment string, installation string, coast_distance_km decimal(3,1), "
    "defect_code string, defect_narrative string, claimed_tonnage decimal(12,3), "
    "claimed_freight decimal(18,2)"
)

ADJUDICATION_FIELDS_DDL = (
    "adjudication_id string, claim_id string, verdict string, recommended_verdict string, "
    "disposition string, recommended_disposition string, claimed_amount decimal(18,2), "
    "approved_amount decimal(18,2), covered_tonnage decimal(12,3), freight_covered boolean, "
    "supplier_attributable boolean, recovery_supplier_id string, defect_failure_mode_code string, "
    "override_flag boolean, decision_status string, rationale string, cited_clause_ids string, "
    "finalized_at timestamp_ntz, duplicate_of_claim_id string, fraud_cluster_id string, "
    "decided_by string, override_reason string, confidence double, idempotency_key string, "
    "decision_record_version int, recommended_at timestamp, data_provenance string"
)

COIL_FIELDS_DDL = (
    "coil_id string, heat_no string, grade string, spec_edition string, product_line string, "
    "coating_class string, region string, customer_id string, ordered_gauge_mm double, gauge_mm double, "
    "ordered_width_mm double, width_mm double, coating_weight_g_m2 double, line string, prod_date date, "
    "ship_date date, raw_material_lot string, coating_supplier_lot string, "
    "raw_material_supplier_id string, coating_supplier_id string, shipped_tonnage decimal(12,3), "
    "unit_price decimal(18,2)"
)

SCHEMAS_DDL = {
    "customers": "customer_id string, customer_name string, email string, segment string, "
    "_source_file string, _ingested_at timestamp",
    "suppliers": "supplier_id string, supplier_name string, supplier_type string",
    "defect_codes": "defect_code string, description string, process_step string",
    "policy_documents": "doc_id string, title string, published_at timestamp, body string",
    "heats_coils": COIL_FIELDS_DDL + ", _source_file string, _file_modified_at timestamp",
    "mill_test_certs": "cert_id string, coil_id string, heat_no string, cert_date date, carbon_pct double, "
    "manganese_pct double, yield_mpa double, tensile_mpa double, elongation_pct double, "
    "coating_adhesion_pass boolean",
    "claim_changes": CLAIM_FIELDS_DDL + ", data_provenance string, " + _CHANGE_DDL,
    "adjudication_changes": ADJUDICATION_FIELDS_DDL + ", " + _CHANGE_DDL,
    "decision_records": "adjudication_id string, claim_id string, record_version int, idempotency_key string, "
    "claim_type string, claim_input string, conformance string, coverage string, settlement string, "
    "duplicate string, claimed_amount decimal(38,18), approved_amount decimal(38,18), "
    "over_claim_flag boolean, duplicate_flag boolean, deterministic_verdict string, "
    "deterministic_disposition string, recommended_verdict string, recommended_disposition string, "
    "rationale string, confidence decimal(38,18), flags string, advisory_risk string, precedent string, "
    "invariant_violations string, citations string, cited_clause_ids array<string>, "
    "authorities_source_sha256 string, agent_model_name string, prompt_version string, "
    "schema_version string, decided_by string, override_reason string, created_at timestamp, "
    "_change_type string",
    "outbox": "event_id string, aggregate_id string, event_type string, payload string, "
    "created_at timestamp, published_at timestamp",
    "candidate_runs": "run_id string, candidate string, claim_id string, verdict string, disposition string, "
    "approved_amount decimal(18,2), cited_clause_ids array<string>, escalated boolean, error string, "
    "latency_ms double, tokens bigint",
    "finalize_requests": "request_id string, adjudication_id string, claim_id string, verdict string, "
    "disposition string, approved_amount decimal(18,2), decided_by string, override_reason string, "
    "requested_at timestamp",
}

RAW_TABLES = list(SCHEMAS_DDL)

# Tables that other services deliver beside the raw ones.
DELIVERED_DDL = {
    "prior_claims_corpus": "claim_id string, coil_id string, grade string, coating_class string, defect_code string, "
    "defect_narrative string, claim_date date, verdict string, approved_amount decimal(18,2), "
    "embedding array<float>, narrative_sha256 string, embedding_provenance string, embedded_at timestamp",
    "narrative_embeddings": "narrative_sha256 string, embedding_provenance string, embedding array<float>",
    "narrative_conflicts": "adjudication_id string, claim_id string, clause string, narrative_quote string, "
    "structured_field string",
}


def schema_of(name: str) -> StructType:
    """The declared schema of a raw or delivered table."""
    return StructType.fromDDL((SCHEMAS_DDL | DELIVERED_DDL)[name])


def location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one raw table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(location(root, name))


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """File-stream read of one raw table; only files not seen by the checkpoint are processed.

    A landing folder ``<name>.parquet/`` is streamed as is; a single landed file is streamed
    from its parent folder through a file-name filter.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = location(root, name)
    if _is_local_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def _is_local_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in local and os.path.isfile(local)


def read_landed(spark: SparkSession, path: str, schema: StructType, required_key: str | None = None) -> DataFrame:
    """Batch read of a landing folder with the file each row came from in ``_source_file``
    (from the file-source metadata column), failing when a required key is NULL."""
    from pyspark.sql import functions as F

    df = spark.read.schema(schema).parquet(path)
    df = df.select(*[F.col(c) for c in schema.fieldNames() if c != "_source_file"], F.col("_metadata.file_path").alias("_source_file"))
    if required_key:
        bad = df.filter(F.col(required_key).isNull()).limit(1).count()
        if bad:
            raise ValueError(f"{path}: rows with NULL {required_key}")
    return df
