"""The nightly refresh chain: histories, risk, precedent corpus, replica sync, then the fact
and its marts, each published to the output folder in that order.

Every step reads what the previous steps published (not their lineage), which both orders
the chain and cuts the plan at each table, so a lost executor only recomputes one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cdc, dims, events, fact, graph, marts, precedents, retrieval
from ..session import run_path
from ..sources import tables
from ..sources.keyed import KeyedTable

REFRESH_ORDER = [
    "claims_history", "adjudications_history", "customer_heat_risk", "prior_claims_corpus", "adjudications_replica",
    "adjudication_fact", "quality_kpis_daily", "failure_mode_pareto_monthly", "supplier_recovery_mart",
    "cluster_incidence_mart", "recommendation_alignment_mart", "citation_coverage_mart",
]


def nightly_refresh(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Run the chain into ``out`` and return (step, table_name, rows) in run order."""
    results: list[tuple[int, str, int]] = []

    def publish(name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        published = spark.read.parquet(path)
        results.append((len(results) + 1, name, published.count()))
        return published

    def raw(name: str) -> DataFrame:
        return tables.read(spark, root, name)

    claim_changes, adj_changes = raw("claim_changes"), raw("adjudication_changes")
    publish("claims_history", cdc.claims_history(claim_changes))
    publish("adjudications_history", cdc.adjudications_history(adj_changes))
    claims = spark.read.parquet(f"{out}/claims_history").filter(F.col("__END_AT").isNull()).drop("__START_AT", "__END_AT")
    adjs = spark.read.parquet(f"{out}/adjudications_history").filter(F.col("__END_AT").isNull()).drop("__START_AT", "__END_AT")
    heats = dims.latest_landed_heats(raw("heats_coils"))
    risk = publish(
        "customer_heat_risk", graph.customer_heat_risk(claims, heats).withColumn("computed_at", F.current_timestamp())
    )
    coatings = dims.coils_latest_by_ship(raw("heats_coils"), ["coil_id", "grade", "coating_class"])
    corpus_in = retrieval.corpus_inputs(adjs, claims, coatings)
    corpus = KeyedTable(spark, f"{out}/prior_claims_corpus", "claim_id", tables.schema_of("prior_claims_corpus"))
    embed = precedents.computed_vectors(retrieval.embed_udf)
    precedents.refresh_corpus(corpus, corpus_in, embed, "hashing-v1", run_path(spark, "corpus-changes"))
    results.append((len(results) + 1, "prior_claims_corpus", corpus.read().count()))
    publish("adjudications_replica", events.replica_apply(adj_changes, "adjudication_id").drop(*tables.CHANGE_COLUMNS))
    typed = dims.type_decision_records(raw("decision_records"))
    coils = dims.coils_latest_by_ship(raw("heats_coils"), [column or name for name, column in fact.FROM_COIL.items()])
    f = publish(
        "adjudication_fact",
        fact.build_fact(
            adjs, claims, coils, dims.customers_dim(raw("customers"), validate=False),
            dims.defect_codes_dim(raw("defect_codes")), fact.records_for_fact(typed),
            dims.suppliers_dim(raw("suppliers")), risk.drop("computed_at"),
        ),
    )
    for name in REFRESH_ORDER[6:]:
        publish(name, getattr(marts, name)(f))
    return spark.createDataFrame(results, "step int, table_name string, rows bigint")
