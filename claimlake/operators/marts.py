"""Aggregate marts over the adjudication fact and the dashboard datasets built on them.

All marts are single hash aggregations: Spark aggregates partially on the map side, so a
hot group (one customer filing a tenth of the claims) only ever sends one partial row per
task through the shuffle. Top-k reports order with a unique tie-break and take the k rows
with ``orderBy().limit()``, which Spark plans as a per-partition top-k, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio
from .metrics import (
    duplicate_blocked, in_spec_denial, is_approve, is_deny, is_pend, metrics, over_claim_reduced, reduction,
    warranty_exclusion,
)

MONEY_SUM = "decimal(28,2)"
TONNAGE_SUM = "decimal(22,3)"


def _zero_sum(value: Column, cond: Column) -> Column:
    """SUM(CASE WHEN cond THEN value ELSE 0 END): 0, not NULL, when nothing qualifies."""
    return F.sum(F.when(cond, value).otherwise(F.lit(0))).cast(MONEY_SUM)


def top_k(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank_no") -> DataFrame:
    """The first ``k`` rows of ``order`` numbered 1..k. ``order`` must end in a unique key."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def quality_kpis_daily(fact: DataFrame) -> DataFrame:
    keys = ["claim_date", "claim_type", "region", "product", "verdict", "disposition"]
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("claim_throughput"),
        F.count_if(is_approve()).cast("bigint").alias("approval_count"),
        F.count_if(is_deny()).cast("bigint").alias("denial_count"),
        F.count_if(is_pend()).cast("bigint").alias("pend_count"),
        safe_ratio(F.count_if(is_approve()), F.count(F.lit(1))).alias("approval_rate"),
        safe_ratio(F.count_if(is_deny()), F.count(F.lit(1))).alias("denial_rate"),
        safe_ratio(F.count_if(is_pend()), F.count(F.lit(1))).alias("pend_rate"),
        F.sum("claimed_amount").cast(MONEY_SUM).alias("claimed_amount"),
        F.sum("approved_amount").cast(MONEY_SUM).alias("approved_amount"),
        _zero_sum(F.col("claimed_amount"), in_spec_denial()).alias("in_spec_denial_amount"),
        _zero_sum(F.col("claimed_amount"), warranty_exclusion()).alias("warranty_exclusion_denial_amount"),
        _zero_sum(F.col("claimed_amount"), duplicate_blocked()).alias("duplicate_blocked_amount"),
        _zero_sum(reduction(), over_claim_reduced()).alias("over_claim_reduction_amount"),
        F.avg("cycle_time_days").cast("double").alias("average_cycle_time_days"),
    )


def failure_mode_pareto_monthly(fact: DataFrame) -> DataFrame:
    keys = ["period", "failure_mode_code", "defect_description", "process_step", "line", "grade", "coating", "heat_no"]
    return (
        fact.withColumn("period", F.trunc("claim_date", "month"))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            F.countDistinct("customer_id").alias("affected_customers"),
            F.sum("claimed_tonnage").cast(TONNAGE_SUM).alias("affected_tonnage"),
            F.sum("claimed_amount").cast(MONEY_SUM).alias("affected_claimed_amount"),
            F.sum("approved_amount").cast(MONEY_SUM).alias("affected_approved_amount"),
            F.count_if(is_pend() | F.coalesce(F.col("fraud_risk_flag"), F.lit(False))).alias("__flagged"),
        )
        .withColumn("quarantine_candidate", (F.col("claim_count") > 1) | (F.col("__flagged") > 0))
        .drop("__flagged")
    )


def supplier_recovery_mart(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("supplier_attributable"))
        .groupBy(
            F.col("recovery_supplier_id").alias("supplier_id"),
            F.col("recovery_supplier_name").alias("supplier"),
            F.col("recovery_supplier_type").alias("supplier_type"),
            "product",
            "line",
        )
        .agg(
            F.count(F.lit(1)).alias("supplier_attributable_count"),
            F.sum("approved_amount").cast(MONEY_SUM).alias("supplier_attributable_amount"),
            F.sum("claimed_amount").cast(MONEY_SUM).alias("supplier_attributable_claimed_amount"),
        )
    )


def cluster_incidence_mart(fact: DataFrame) -> DataFrame:
    risky = (
        F.coalesce(F.col("fraud_risk_flag"), F.lit(False))
        | F.coalesce(F.col("customer_heat_risky"), F.lit(False))
        | F.col("fraud_cluster_id").isNotNull()
    )
    return (
        fact.withColumn(
            "cluster_id", F.coalesce(F.col("fraud_cluster_id"), F.col("graph_cluster_id"), F.lit("UNCLUSTERED"))
        )
        .groupBy("cluster_id", "customer_id", "customer_name", "heat_no")
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            F.count_if(risky).cast("bigint").alias("risky_claim_count"),
            _zero_sum(F.col("claimed_amount"), risky).alias("risky_claimed_amount"),
            safe_ratio(F.count_if(is_pend()), F.count(F.lit(1))).alias("pend_rate"),
            F.max("customer_heat_risk_score").alias("customer_heat_risk_score"),
        )
    )


def recommendation_alignment_mart(fact: DataFrame) -> DataFrame:
    rec = F.coalesce(F.col("agent_recommended_verdict"), F.col("recommended_verdict"))
    agree = F.coalesce(rec == F.col("verdict"), F.lit(False))
    override = F.coalesce(F.col("override_flag"), F.lit(False)) | F.coalesce(rec != F.col("verdict"), F.lit(False))
    disp_agree = F.coalesce(
        F.coalesce(F.col("agent_recommended_disposition"), F.col("recommended_disposition"), F.col("disposition"))
        == F.col("disposition"),
        F.lit(False),
    )
    delta = F.abs(F.coalesce(F.col("agent_recommended_amount"), F.col("approved_amount")) - F.col("approved_amount"))
    n = F.count(F.lit(1))
    return (
        fact.groupBy(
            F.coalesce(F.col("agent_model_name"), F.lit("historical")).alias("model_name"),
            F.coalesce(F.col("prompt_version"), F.lit("historical")).alias("prompt_version"),
            F.coalesce(F.col("schema_version"), F.lit("historical")).alias("schema_version"),
            "claim_type",
        ).agg(
            n.alias("adjudication_count"),
            F.count_if(agree).cast("bigint").alias("verdict_agreement_count"),
            safe_ratio(F.count_if(agree), n).alias("verdict_agreement_rate"),
            safe_ratio(F.count_if(override), n).alias("override_rate"),
            safe_ratio(F.count_if(disp_agree), n).alias("disposition_agreement_rate"),
            F.avg(delta).cast("decimal(23,6)").alias("average_amount_delta"),
        )
    )


def citation_coverage_mart(fact: DataFrame) -> DataFrame:
    n_cited = F.coalesce(F.size("cited_clause_ids"), F.lit(0))
    n = F.count(F.lit(1))
    has_hash = F.col("authorities_source_sha256").isNotNull() & (F.col("authorities_source_sha256") != "")
    return (
        fact.filter(F.col("decision_record_version").isNotNull())
        .groupBy(F.col("agent_model_name").alias("model_name"), "prompt_version", "claim_type")
        .agg(
            n.alias("decision_record_count"),
            safe_ratio(F.count_if(n_cited > 0), n).alias("citation_coverage"),
            F.avg(n_cited).cast("double").alias("average_citation_count"),
            safe_ratio(F.count_if(has_hash), n).alias("authoritative_hash_coverage"),
        )
    )


# Metric-layer datasets -----------------------------------------------------------------------

HEADLINE = [
    "claim_count", "approval_rate", "denial_rate", "pend_rate", "claimed_amount", "approved_amount",
    "in_spec_denial_amount", "warranty_exclusion_denial_amount", "duplicate_blocked_amount",
    "over_claim_reduction_amount",
]


def _money(df: DataFrame) -> DataFrame:
    money = {
        "claimed_amount", "approved_amount", "blocked_amount", "in_spec_denial_amount",
        "warranty_exclusion_denial_amount", "duplicate_blocked_amount", "over_claim_reduction_amount",
    }
    return df.select(*[F.col(c).cast(MONEY_SUM).alias(c) if c in money else F.col(c) for c in df.columns])


def claims_metrics_by_product_region(fact: DataFrame) -> DataFrame:
    return _money(
        metrics(
            fact,
            ["product", "region"],
            [
                "claim_count", "approved_claims", "denied_claims", "pending_claims", "approval_rate", "denial_rate",
                "pend_rate", "claimed_amount", "approved_amount", "blocked_amount", "in_spec_denial_amount",
                "warranty_exclusion_denial_amount", "duplicate_blocked_amount", "over_claim_reduction_amount",
            ],
        )
    )


def executive_kpis(fact: DataFrame) -> DataFrame:
    return _money(metrics(fact, [], HEADLINE))


def approved_value_by_disposition(fact: DataFrame) -> DataFrame:
    return _money(metrics(fact, ["disposition", "product", "region"], ["approved_amount"]))


def denial_rate_by_customer(fact: DataFrame) -> DataFrame:
    out = metrics(fact, ["customer"], ["claim_count", "denied_claims", "denial_rate"])
    return out.withColumnRenamed("customer", "customer_name")


# Dashboard re-aggregations -------------------------------------------------------------------


def average_cycle_time(daily: DataFrame) -> DataFrame:
    """Unweighted mean of the daily groups' averages (each group weighs the same)."""
    return daily.agg(F.avg("average_cycle_time_days").cast("double").alias("average_cycle_time_days"))


def failure_mode_top20(pareto: DataFrame) -> DataFrame:
    keys = ["failure_mode_code", "defect_description", "line", "grade", "coating"]
    agg = pareto.groupBy(*keys).agg(
        F.sum("claim_count").cast("bigint").alias("claims"),
        F.sum("affected_tonnage").cast(TONNAGE_SUM).alias("affected_tonnage"),
        F.sum("affected_claimed_amount").cast(MONEY_SUM).alias("affected_claimed_amount"),
    )
    ranked = top_k(agg, 20, [F.col("claims").desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys])
    return ranked.select("rank_no", *keys, "claims", "affected_tonnage", "affected_claimed_amount")


def quarantine_top50(pareto: DataFrame) -> DataFrame:
    keys = ["heat_no", "line", "grade", "coating", "failure_mode_code"]
    agg = (
        pareto.filter(F.col("quarantine_candidate"))
        .groupBy(*keys)
        .agg(
            F.sum("claim_count").cast("bigint").alias("recurrence"),
            F.sum("affected_tonnage").cast(TONNAGE_SUM).alias("affected_tonnage"),
            F.sum("affected_claimed_amount").cast(MONEY_SUM).alias("affected_claimed_amount"),
        )
    )
    ranked = top_k(agg, 50, [F.col("recurrence").desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys])
    return ranked.select("rank_no", *keys, "recurrence", "affected_tonnage", "affected_claimed_amount")


def supplier_opportunity(recovery: DataFrame) -> DataFrame:
    name = F.when(F.col("supplier").isNull() | (F.col("supplier") == ""), F.lit("Unassigned")).otherwise(F.col("supplier"))
    return recovery.groupBy(name.alias("supplier")).agg(
        F.sum("supplier_attributable_amount").cast(MONEY_SUM).alias("supplier_attributable_amount"),
        F.sum("supplier_attributable_count").cast("bigint").alias("claim_count"),
    )


def cluster_risk_top30(incidence: DataFrame) -> DataFrame:
    keys = ["cluster_id", "customer_name", "heat_no"]
    agg = incidence.groupBy(*keys).agg(
        F.sum("risky_claim_count").cast("bigint").alias("risky_claims"),
        F.sum("risky_claimed_amount").cast(MONEY_SUM).alias("risky_claimed_amount"),
        F.max("customer_heat_risk_score").alias("risk_score"),
    )
    ranked = top_k(
        agg, 30, [F.col("risky_claimed_amount").desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]
    )
    return ranked.select("rank_no", *keys, "risky_claims", "risky_claimed_amount", "risk_score")


def alignment_and_citation_rollup(alignment: DataFrame, citation: DataFrame) -> DataFrame:
    a = alignment.agg(
        F.sum("adjudication_count").cast("bigint").alias("adjudications"),
        F.sum("verdict_agreement_count").alias("__agree"),
        F.sum(F.col("override_rate") * F.col("adjudication_count")).alias("__override"),
    )
    c = citation.agg(
        F.sum("decision_record_count").cast("bigint").alias("decision_records"),
        F.sum(F.col("citation_coverage") * F.col("decision_record_count")).alias("__cited"),
    )
    both = a.unionByName(c, allowMissingColumns=True).agg(
        *[F.max(x).alias(x) for x in ["adjudications", "__agree", "__override", "decision_records", "__cited"]]
    )
    return both.select(
        "adjudications",
        safe_ratio(F.col("__agree"), F.col("adjudications")).alias("verdict_agreement_rate"),
        safe_ratio(F.col("__override"), F.col("adjudications")).alias("override_rate"),
        "decision_records",
        safe_ratio(F.col("__cited"), F.col("decision_records")).alias("citation_coverage"),
    )


def top_failure_mode_per_line(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("line", "grade", "coating", "failure_mode_code").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("claimed_amount").cast(MONEY_SUM).alias("claimed_value")
    )
    w = Window.partitionBy("line", "grade", "coating").orderBy(F.col("claimed_value").desc_nulls_last())
    return agg.withColumn("__r", F.rank().over(w)).filter(F.col("__r") == 1).drop("__r")


def decision_status_counts(adjudications: DataFrame) -> DataFrame:
    return adjudications.groupBy("decision_status").agg(F.count(F.lit(1)).alias("n"))


def outcome_distribution(adjudications: DataFrame) -> DataFrame:
    return adjudications.groupBy("verdict", "disposition").agg(F.count(F.lit(1)).alias("n"))


def ring_profile(adjudications: DataFrame, claims: DataFrame, coils: DataFrame) -> DataFrame:
    rings = (
        adjudications.filter(F.col("fraud_cluster_id").isNotNull())
        .select("fraud_cluster_id", "claim_id")
        .join(claims.select("claim_id", "customer_id", "coil_id"), "claim_id")
        .join(coils.select("coil_id", "heat_no"), "coil_id")
    )
    return rings.groupBy("fraud_cluster_id").agg(
        F.countDistinct("claim_id").alias("claims"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("heat_no").alias("heats"),
    )


def recent_overrides(adjudications: DataFrame, k: int = 100) -> DataFrame:
    ranked = top_k(
        adjudications.filter(F.col("override_flag")),
        k,
        [F.col("finalized_at").desc_nulls_last(), F.col("adjudication_id").desc()],
    )
    return ranked.select(
        "rank_no", "adjudication_id", "claim_id", "verdict", "recommended_verdict", "decided_by", "override_reason",
        "finalized_at",
    )


def money_reconciliation(adjudications: DataFrame, fact: DataFrame, daily: DataFrame) -> DataFrame:
    src = adjudications.agg(F.sum("approved_amount").cast(MONEY_SUM).alias("v"))
    fct = fact.agg(F.sum("approved_amount").cast(MONEY_SUM).alias("v"))
    mart = daily.agg(F.sum("approved_amount").cast(MONEY_SUM).alias("v"))

    def check(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
        both = (
            left.withColumnRenamed("v", "left_amount")
            .unionByName(right.withColumnRenamed("v", "right_amount"), allowMissingColumns=True)
            .agg(F.max("left_amount").alias("left_amount"), F.max("right_amount").alias("right_amount"))
        )
        return both.select(
            F.lit(name).alias("check_name"),
            "left_amount",
            "right_amount",
            F.coalesce(F.abs(F.col("left_amount") - F.col("right_amount")) < F.lit(0.01), F.lit(False)).alias("passed"),
        )

    return check("approved_amount_reconciliation", src, fct).unionByName(
        check("quality_approved_amount_reconciliation", mart, fct)
    )
