"""The lake: raw tables of one folder and the published tables derived from them.

``Lake(spark, root)`` exposes every published table as a lazily built DataFrame. Nothing is
computed until a query acts on it; Catalyst sees each query's whole plan from the parquet
scans up, so column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import authority, cdc, decide, dims, fact, graph, linkage, marts
from ..sources import policy, tables


class Lake:
    """Published tables over the raw tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def raw(self, name: str) -> DataFrame:
        return tables.read(self.spark, self.root, name)

    # Histories and current state ---------------------------------------------------------

    @cached_property
    def claims_history(self) -> DataFrame:
        return cdc.claims_history(self.raw("claim_changes"))

    @cached_property
    def claims_current(self) -> DataFrame:
        return cdc.claims_current(self.raw("claim_changes"))

    def claims_current_of(self, columns: list[str]) -> DataFrame:
        """Current claims with only ``columns``: pruning before the per-key reduction keeps
        long narratives out of the shuffle when a consumer does not read them."""
        keep = ["claim_id", *[c for c in columns if c != "claim_id"], "_change_type", "_sort_by"]
        return cdc.claims_current(self.raw("claim_changes").select(*keep))

    def adjudications_current_of(self, columns: list[str]) -> DataFrame:
        keep = ["adjudication_id", *[c for c in columns if c != "adjudication_id"], "_change_type", "_sort_by"]
        return cdc.adjudications_current(self.raw("adjudication_changes").select(*keep))

    @cached_property
    def adjudications_history(self) -> DataFrame:
        return cdc.adjudications_history(self.raw("adjudication_changes"))

    @cached_property
    def adjudications_current(self) -> DataFrame:
        return cdc.adjudications_current(self.raw("adjudication_changes"))

    # Dimensions ------------------------------------------------------------------------------

    @cached_property
    def coils_latest_upsert(self) -> DataFrame:
        return dims.coils_latest_upsert(self.raw("heats_coils"))

    @cached_property
    def coils_latest_by_ship(self) -> DataFrame:
        return dims.coils_latest_by_ship(self.raw("heats_coils"))

    @cached_property
    def customers_dim(self) -> DataFrame:
        return dims.customers_dim(self.raw("customers"), validate=False)

    @cached_property
    def suppliers_dim(self) -> DataFrame:
        return dims.suppliers_dim(self.raw("suppliers"))

    @cached_property
    def defect_codes_dim(self) -> DataFrame:
        return dims.defect_codes_dim(self.raw("defect_codes"))

    @cached_property
    def decision_records_typed(self) -> DataFrame:
        return dims.type_decision_records(self.raw("decision_records"))

    @cached_property
    def decision_records_gold(self) -> DataFrame:
        """Published decision records, validation off."""
        return self.decision_records_typed.select(*dims.GOLD_COLUMNS)

    @cached_property
    def latest_decision_records(self) -> DataFrame:
        return fact.records_for_fact(self.decision_records_typed)

    # Policy ------------------------------------------------------------------------------------

    @cached_property
    def policy_latest(self) -> DataFrame:
        return policy.latest_document(self.raw("policy_documents"))

    @cached_property
    def spec_params(self) -> DataFrame:
        return policy.spec_params(self.policy_latest)

    @cached_property
    def warranty_terms(self) -> DataFrame:
        return policy.warranty_terms(self.policy_latest)

    @cached_property
    def policy_clauses(self) -> DataFrame:
        return policy.clauses(self.policy_latest)

    @cached_property
    def policy_source_sha(self) -> str | None:
        row = self.policy_latest.select("source_sha256").first()
        return row[0] if row else None

    # Risk and the fact ---------------------------------------------------------------------------

    def risk_from(self, claims: DataFrame) -> DataFrame:
        return graph.customer_heat_risk(claims, dims.latest_landed_heats(self.raw("heats_coils")))

    @cached_property
    def customer_heat_risk(self) -> DataFrame:
        """Risk over the same pruned current-claims plan the fact reads, so a plan holding
        both computes and shuffles current claims once (the exchange is reused)."""
        return self.risk_from(self.claims_current_of(list(fact.FROM_CLAIM)))

    @cached_property
    def adjudication_fact(self) -> DataFrame:
        return fact.build_fact(
            self.adjudications_current_of([*fact.FROM_ADJUDICATION, "cited_clause_ids"]),
            self.claims_current_of(list(fact.FROM_CLAIM)),
            self.coils_latest_by_ship,
            self.customers_dim,
            self.defect_codes_dim,
            self.latest_decision_records,
            self.suppliers_dim,
            self.customer_heat_risk,
        )

    @cached_property
    def quality_kpis_daily(self) -> DataFrame:
        return marts.quality_kpis_daily(self.adjudication_fact)

    @cached_property
    def failure_mode_pareto_monthly(self) -> DataFrame:
        return marts.failure_mode_pareto_monthly(self.adjudication_fact)

    @cached_property
    def supplier_recovery_mart(self) -> DataFrame:
        return marts.supplier_recovery_mart(self.adjudication_fact)

    @cached_property
    def cluster_incidence_mart(self) -> DataFrame:
        return marts.cluster_incidence_mart(self.adjudication_fact)

    @cached_property
    def recommendation_alignment_mart(self) -> DataFrame:
        return marts.recommendation_alignment_mart(self.adjudication_fact)

    @cached_property
    def citation_coverage_mart(self) -> DataFrame:
        return marts.citation_coverage_mart(self.adjudication_fact)

    # Adjudication inputs ----------------------------------------------------------------------------

    @cached_property
    def coil_policy(self) -> DataFrame:
        """Each coil with its governing spec and warranty term, resolved once per coil."""
        return authority.resolve_coil_policy(self.coils_latest_by_ship, self.spec_params, self.warranty_terms)

    @cached_property
    def claims_to_decide(self) -> DataFrame:
        return self.claims_current_of(decide.READ)

    @cached_property
    def claim_inputs(self) -> DataFrame:
        """Current claims with coil, governing policy and certificate. Narratives stay out: only
        duplicate linkage reads them."""
        base = authority.claim_inputs(self.claims_to_decide, self.coil_policy)
        return authority.with_certificates(base, self.raw("mill_test_certs"))

    @cached_property
    def duplicate_links(self) -> DataFrame:
        return linkage.duplicate_links(self.claims_current_of(linkage.READ))

    @cached_property
    def duplicate_linkage(self) -> DataFrame:
        return linkage.with_unlinked(self.claims_current_of([]), self.duplicate_links)

    @cached_property
    def decided(self) -> DataFrame:
        risk = self.risk_from(self.claims_to_decide)
        dinputs = decide.decision_inputs(self.claim_inputs, self.duplicate_links, risk)
        return decide.decide(dinputs)

    @cached_property
    def batch_adjudication(self) -> DataFrame:
        return decide.batch_adjudication(self.decided)

    @cached_property
    def records_v1(self) -> DataFrame:
        return self.decision_records_gold.filter(F.col("record_version") == 1)
