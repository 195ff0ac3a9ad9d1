"""The adjudication fact: one enriched row per current adjudication.

What each source contributes is a mapping from published to source column names. Every source
has one row per key, so no join can add rows; which joins become broadcasts is left to adaptive
execution, which knows the measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .dims import RECORD_ORDER, latest_decision_record

FROM_ADJUDICATION = dict.fromkeys((
    "adjudication_id", "claim_id", "verdict", "disposition", "decision_status", "override_flag",
    "recommended_verdict", "recommended_disposition", "claimed_amount", "approved_amount", "finalized_at",
    "supplier_attributable", "recovery_supplier_id", "fraud_cluster_id", "defect_failure_mode_code",
))
FROM_CLAIM = dict.fromkeys(("claim_id", "coil_id", "customer_id", "claim_type", "claim_date", "claimed_tonnage", "defect_code"))
FROM_COIL = dict.fromkeys(("coil_id", "heat_no", "grade", "region", "line")) | {"product": "product_line", "coating": "coating_class"}
FROM_DEFECT = {"defect_code": None, "process_step": None, "defect_description": "description"}
FROM_SUPPLIER = {"recovery_supplier_" + part: "supplier_" + part for part in ("id", "name", "type")}
FROM_RISK = {
    "customer_id": None, "heat_no": None, "customer_heat_high_risk": "high_risk", "customer_heat_risk_score": "risk_score",
    "graph_cluster_id": "cluster_id", "graph_cluster_size": "cluster_size",
}
FROM_RECORD = dict.fromkeys((
    "adjudication_id", "over_claim_flag", "duplicate_flag", "warranty_covered", "cited_clause_ids",
    "authorities_source_sha256", "agent_model_name", "prompt_version", "schema_version",
)) | {
    "fraud_risk_flag": "flags_t.fraud_risk", "material_in_spec": "conforms", "decision_record_version": "record_version",
    "agent_recommended_verdict": "recommended_verdict", "agent_recommended_disposition": "recommended_disposition",
    "agent_recommended_amount": "approved_amount",
}
PUBLISHED_ORDER = """
    adjudication_id claim_id claim_date claim_type customer_id customer_name coil_id heat_no product grade coating region line
    claimed_tonnage failure_mode_code defect_description process_step verdict disposition decision_status recommended_verdict
    recommended_disposition override_flag claimed_amount approved_amount finalized_at cycle_time_days supplier_attributable
    recovery_supplier_id recovery_supplier_name recovery_supplier_type fraud_cluster_id fraud_risk_flag over_claim_flag
    duplicate_flag material_in_spec warranty_covered decision_record_version agent_recommended_verdict
    agent_recommended_disposition agent_recommended_amount agent_model_name prompt_version schema_version cited_clause_ids
    authorities_source_sha256 graph_cluster_id graph_cluster_size customer_heat_risk_score customer_heat_risky customer_heat_high_risk
""".split()


def _take(source: DataFrame, names: dict[str, str | None]) -> DataFrame:
    """The columns of a source under their published names; None where both are the same."""
    return source.select(*(F.col(column or name).alias(name) for name, column in names.items()))


def records_for_fact(typed_records: DataFrame) -> DataFrame:
    """The latest decision record of each adjudication, with only the fields that the fact reads."""
    read = {(column or name).split(".")[0] for name, column in FROM_RECORD.items()}
    return latest_decision_record(typed_records.select(*sorted(read | set(RECORD_ORDER))))


def build_fact(
    adjudications: DataFrame,
    claims: DataFrame,
    coils: DataFrame,
    customers: DataFrame,
    defects: DataFrame,
    latest_records: DataFrame,
    suppliers: DataFrame,
    risk: DataFrame,
) -> DataFrame:
    """Current adjudications with their claim and coil, and what else is known about them.

    Adjudications without a current claim or coil are left out. ``latest_records`` holds one
    decision record per adjudication, ``risk`` one row per customer and heat.
    """
    subject = _take(claims, FROM_CLAIM).join(_take(coils, FROM_COIL), "coil_id")
    fact = _take(adjudications, FROM_ADJUDICATION).join(subject, "claim_id")
    for key, extra in (
        (["adjudication_id"], _take(latest_records, FROM_RECORD)),
        (["customer_id", "heat_no"], _take(risk, FROM_RISK)),
        (["customer_id"], customers.select("customer_id", "customer_name")),
        (["defect_code"], _take(defects, FROM_DEFECT)),
        (["recovery_supplier_id"], _take(suppliers, FROM_SUPPLIER)),
    ):
        fact = fact.join(extra, key, "left")
    # Days since 1970 in UTC, whatever the session's time zone.
    final_day = F.date_from_unix_date(F.floor(F.unix_seconds("finalized_at") / 86400).cast("int"))
    return fact.withColumns({
        "failure_mode_code": F.coalesce("defect_failure_mode_code", "defect_code"),
        "cycle_time_days": F.datediff(final_day, "claim_date"),
        "duplicate_flag": F.coalesce(F.col("duplicate_flag"), F.col("disposition") == "DUPLICATE"),
        "customer_heat_risky": F.col("customer_heat_risk_score") > 0,
    }).fillna(False, ["fraud_risk_flag", "over_claim_flag", "customer_heat_risky", "customer_heat_high_risk"]).select(PUBLISHED_ORDER)
