"""Named queries: each takes a session and a lake folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each builds a ``Lake`` over the
folder and returns the lazily planned result; nothing is collected here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (
    authority, cdc, context, dims, evaluate, events, graph, linkage, marts, precedents, quality,
)
from ..session import run_path
from ..sources import policy, tables
from .catalog import Lake

# Histories, current state, dimensions -----------------------------------------------------------


def claims_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Claims history with validity intervals; raises when a claim breaks its invariants."""
    lake = Lake(spark, root)
    cdc.expect_all(cdc.opening_changes(lake.raw("claim_changes")), "claims_history", cdc.claim_expectations())
    return lake.claims_history


def claims_current(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).claims_current


def adjudications_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Typed adjudication history; raises when money or vocabulary invariants break."""
    lake = Lake(spark, root)
    cdc.expect_all(
        cdc.opening_changes(lake.raw("adjudication_changes")), "adjudications_history", cdc.adjudication_expectations()
    )
    return lake.adjudications_history


def adjudications_current(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).adjudications_current


def coils_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current coil table; raises when landed coil rows are impossible."""
    lake = Lake(spark, root)
    cdc.expect_all(lake.raw("heats_coils"), "heats_coils", dims.coil_expectations())
    return lake.coils_latest_upsert


def coils_latest_by_ship(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).coils_latest_by_ship.select(
        "coil_id", "heat_no", "grade", "product_line", "coating_class", "region", "line", "prod_date", "ship_date",
        "shipped_tonnage", "unit_price", "coating_supplier_id",
    )


def customers_dim(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return dims.customers_dim(lake.raw("customers"), validate=True)


def suppliers_dim(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).suppliers_dim


def defect_codes_dim(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).defect_codes_dim


def decision_records_gold(spark: SparkSession, root: str) -> DataFrame:
    """Published decision records; raises when a kept record breaks the record invariants."""
    lake = Lake(spark, root)
    return dims.decision_records_gold(lake.raw("decision_records"), validate=True)


# Fact and marts ----------------------------------------------------------------------------------


def adjudication_fact(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).adjudication_fact


def quality_kpis_daily(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).quality_kpis_daily


def failure_mode_pareto_monthly(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).failure_mode_pareto_monthly


def supplier_recovery_mart(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).supplier_recovery_mart


def cluster_incidence_mart(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).cluster_incidence_mart


def recommendation_alignment_mart(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).recommendation_alignment_mart


def citation_coverage_mart(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).citation_coverage_mart


def claims_metrics_by_product_region(spark: SparkSession, root: str) -> DataFrame:
    return marts.claims_metrics_by_product_region(Lake(spark, root).adjudication_fact)


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    return marts.executive_kpis(Lake(spark, root).adjudication_fact)


def average_cycle_time(spark: SparkSession, root: str) -> DataFrame:
    return marts.average_cycle_time(Lake(spark, root).quality_kpis_daily)


def failure_mode_top20(spark: SparkSession, root: str) -> DataFrame:
    return marts.failure_mode_top20(Lake(spark, root).failure_mode_pareto_monthly)


def quarantine_top50(spark: SparkSession, root: str) -> DataFrame:
    return marts.quarantine_top50(Lake(spark, root).failure_mode_pareto_monthly)


def approved_value_by_disposition(spark: SparkSession, root: str) -> DataFrame:
    return marts.approved_value_by_disposition(Lake(spark, root).adjudication_fact)


def supplier_opportunity(spark: SparkSession, root: str) -> DataFrame:
    return marts.supplier_opportunity(Lake(spark, root).supplier_recovery_mart)


def cluster_risk_top30(spark: SparkSession, root: str) -> DataFrame:
    return marts.cluster_risk_top30(Lake(spark, root).cluster_incidence_mart)


def alignment_and_citation_rollup(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return marts.alignment_and_citation_rollup(lake.recommendation_alignment_mart, lake.citation_coverage_mart)


def denial_rate_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return marts.denial_rate_by_customer(Lake(spark, root).adjudication_fact)


def decision_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return marts.decision_status_counts(Lake(spark, root).adjudications_current)


def outcome_distribution(spark: SparkSession, root: str) -> DataFrame:
    return marts.outcome_distribution(Lake(spark, root).adjudications_current)


def ring_profile(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return marts.ring_profile(lake.adjudications_current, lake.claims_current, lake.coils_latest_by_ship)


def money_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return marts.money_reconciliation(lake.adjudications_current, lake.adjudication_fact, lake.quality_kpis_daily)


def top_failure_mode_per_line(spark: SparkSession, root: str) -> DataFrame:
    return marts.top_failure_mode_per_line(Lake(spark, root).adjudication_fact)


def recent_overrides(spark: SparkSession, root: str) -> DataFrame:
    return marts.recent_overrides(Lake(spark, root).adjudications_current)


# Risk and graphs -------------------------------------------------------------------------------------


def customer_heat_risk(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).customer_heat_risk


def claim_connected_components(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    members = graph.claim_attribute_memberships(
        lake.claims_current, lake.coils_latest_by_ship, ["heat_no", "coating_supplier_lot", "raw_material_lot"]
    )
    return graph.connected_components(spark, lake.claims_current, members)


# Policy ----------------------------------------------------------------------------------------------


def policy_spec_params(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).spec_params


def policy_warranty_terms(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).warranty_terms


def policy_clauses(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).policy_clauses


def policy_reconcile_to_source(spark: SparkSession, root: str) -> DataFrame:
    return policy.reconcile_plan(Lake(spark, root).raw("policy_documents"))


def policy_resolution(spark: SparkSession, root: str) -> DataFrame:
    return authority.policy_resolution(Lake(spark, root).claim_inputs)


# Authorities and decisions -------------------------------------------------------------------------


def material_conformance(spark: SparkSession, root: str) -> DataFrame:
    return authority.material_conformance(Lake(spark, root).claim_inputs)


def material_inputs_missing(spark: SparkSession, root: str) -> DataFrame:
    return authority.material_inputs_missing(Lake(spark, root).claim_inputs)


def warranty_coverage(spark: SparkSession, root: str) -> DataFrame:
    return authority.warranty_coverage(Lake(spark, root).claim_inputs)


def claim_settlement(spark: SparkSession, root: str) -> DataFrame:
    return authority.claim_settlement(Lake(spark, root).claim_inputs)


def duplicate_claim_linkage(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).duplicate_linkage


def narrative_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return linkage.near_duplicate_pairs(Lake(spark, root).claims_current)


def batch_adjudication(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).batch_adjudication


# Ledger -------------------------------------------------------------------------------------------


# Events ---------------------------------------------------------------------------------------------


def submitted_events_stream(spark: SparkSession, root: str) -> DataFrame:
    return events.submitted_events(Lake(spark, root).raw("claim_changes")).drop("value")


def submission_dedup(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return events.submission_dedup(lake.raw("claim_changes"), lake.adjudications_current)


def masked_fact_view(spark: SparkSession, root: str) -> DataFrame:
    return events.masked_fact(Lake(spark, root).adjudication_fact, privileged=False)


def claim_context_bundle(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return context.context_bundle(
        lake.claims_current, lake.coils_latest_by_ship, lake.raw("mill_test_certs"), lake.customers_dim, lake.customer_heat_risk
    )


# Checks ---------------------------------------------------------------------------------------------


def integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return quality.integrity_checks(
        lake.raw("heats_coils"), lake.raw("mill_test_certs"), lake.raw("suppliers"), lake.customers_dim,
        lake.defect_codes_dim, lake.claims_current, lake.adjudications_current, lake.coils_latest_by_ship,
        lake.claims_history, lake.adjudications_history,
        [lake.claims_current, lake.adjudications_current, lake.adjudication_fact, lake.decision_records_gold],
    )


def decision_record_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.decision_record_checks(Lake(spark, root).raw("decision_records"))


def mart_checks(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    recon = marts.money_reconciliation(lake.adjudications_current, lake.adjudication_fact, lake.quality_kpis_daily)
    return quality.mart_checks(lake.adjudications_current, lake.adjudication_fact, recon)


def join_cardinality_checks(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    rels = [
        ("adjudications_current->claims_current:claim_id", lake.adjudications_current, "claim_id", lake.claims_current, "claim_id"),
        ("claims_current->coils_latest_upsert:coil_id", lake.claims_current, "coil_id", lake.coils_latest_upsert, "coil_id"),
        ("claims_current->customers_dim:customer_id", lake.claims_current, "customer_id", lake.customers_dim, "customer_id"),
        ("claims_current->defect_codes_dim:defect_code", lake.claims_current, "defect_code", lake.defect_codes_dim, "defect_code"),
        ("mill_test_certs->coils_latest_upsert:coil_id", lake.raw("mill_test_certs"), "coil_id", lake.coils_latest_upsert, "coil_id"),
        ("coils_latest_upsert->suppliers_dim:coating_supplier_id", lake.coils_latest_upsert, "coating_supplier_id", lake.suppliers_dim, "supplier_id"),
        ("customer_heat_risk->customers_dim:customer_id", lake.customer_heat_risk, "customer_id", lake.customers_dim, "customer_id"),
    ]
    return quality.union_all([quality.cardinality_check(*r) for r in rels])


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    named = {name: lake.raw(name) for name in tables.RAW_TABLES}
    named.update(
        claims_current=lake.claims_current,
        adjudications_current=lake.adjudications_current,
        coils_latest_by_ship=lake.coils_latest_by_ship,
        adjudication_fact=lake.adjudication_fact,
    )
    return quality.table_inventory(named)


def materialization_profile(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    named = {name: lake.raw(name) for name in ["claim_changes", "adjudication_changes", "heats_coils", "mill_test_certs"]}
    return quality.materialization_profile(named)


# Evaluation ---------------------------------------------------------------------------------------


def _gold(lake: Lake) -> DataFrame:
    return evaluate.gold_labels(lake.adjudications_history, lake.claims_history)


def _scores(lake: Lake) -> DataFrame:
    return evaluate.score_candidates(lake.raw("candidate_runs"), _gold(lake))


def _summary(lake: Lake) -> DataFrame:
    return evaluate.ablation_summary(_scores(lake), lake.raw("candidate_runs"))


def gold_label_extraction(spark: SparkSession, root: str) -> DataFrame:
    return _gold(Lake(spark, root)).select(*evaluate.GOLD_COLUMNS)


def stratum_labels(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.stratum_labels(_gold(Lake(spark, root)))


def entity_safe_holdout(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.entity_safe_holdout(_gold(Lake(spark, root)))


def candidate_scoring(spark: SparkSession, root: str) -> DataFrame:
    return _scores(Lake(spark, root))


def ablation_summary(spark: SparkSession, root: str) -> DataFrame:
    return _summary(Lake(spark, root))


def paired_contingency(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.paired_contingency(_scores(Lake(spark, root)))


def release_gate(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.release_gate(_summary(Lake(spark, root)))


def bootstrap_gate(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.bootstrap_gate(_summary(Lake(spark, root)))


def metric_threshold_report(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.metric_threshold_report(_summary(Lake(spark, root)))


def one_claim_per_pattern(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.one_claim_per_pattern(Lake(spark, root).adjudications_current)


def stratified_round_robin_sample(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.stratified_round_robin_sample(Lake(spark, root).adjudications_current)


def dataset_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.dataset_fingerprint(_gold(Lake(spark, root)).select(*evaluate.GOLD_COLUMNS))


# Retrieval ------------------------------------------------------------------------------------------


def _precedent_queries(lake: Lake) -> DataFrame:
    """Current claims with a narrative as search queries, keyed by the narrative hash."""
    q = lake.claims_current.filter(F.col("defect_narrative").isNotNull()).select(
        "claim_id", "coil_id", F.regexp_replace("defect_narrative", "\u0000", "").alias("defect_narrative")
    ).join(lake.coils_latest_by_ship.select("coil_id", "grade", "coating_class"), "coil_id", "left")
    return q.withColumn("nid", F.sha2("defect_narrative", 256))


def _corpus_claims(corpus: DataFrame) -> DataFrame:
    return corpus.select("claim_id", "coil_id", "grade", "coating_class", "defect_narrative", F.col("narrative_sha256").alias("nid"))


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole refresh chain into a fresh folder under the shared folder."""
    from .refresh import nightly_refresh as run

    return run(spark, root, run_path(spark, "nightly-refresh"))


def mixed_heldout_builder(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return evaluate.mixed_heldout(_gold(lake), lake.claims_current, rules=lake.batch_adjudication)
