"""Claim graphs: connected components over shared production attributes and fraud-cluster risk.

Claims are nodes; two claims are linked when their coils share an attribute value (a heat, a
coating supplier lot, a raw material lot). Links are never materialised pairwise: every
attribute value is a hub node of a bipartite claim–value graph, so a value shared by a third
of all claims costs one row per claim instead of a quadratic number of edges.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ..session import ensure_checkpoint_dir

RISK_COLUMNS = [
    "customer_id", "heat_no", "cluster_id", "cluster_size", "n_customers", "distinct_heats_in_cluster",
    "repeat_customers", "risk_score", "high_risk", "risk_reason",
]

# Risk thresholds: a cluster is flagged at this score with at least this many claims;
# downstream review is suggested at the advisory score.
HIGH_RISK_SCORE = 0.75
HIGH_RISK_MIN_CLAIMS = 3
ADVISORY_RISK_SCORE = 0.5


def claim_attribute_memberships(claims: DataFrame, coils: DataFrame, attributes: list[str]) -> DataFrame:
    """(claim_id, value) memberships: one row per claim and non-null shared attribute value.

    Values are tagged with the attribute name so equal strings of different attributes do
    not link. Claims whose coil is unknown get no memberships.
    """
    joined = claims.select("claim_id", "coil_id").join(coils.select("coil_id", *attributes), "coil_id", "inner")
    parts = [
        joined.filter(F.col(a).isNotNull()).select("claim_id", F.concat(F.lit(a + ":"), F.col(a)).alias("value"))
        for a in attributes
    ]
    return reduce(lambda x, y: x.unionByName(y), parts)


def connected_components(spark: SparkSession, nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Components of the claim graph; ``component_id`` is the smallest node id reachable.

    Min-label propagation on the bipartite node–value graph: each round a value takes the
    smallest label of its members (a partial aggregate, so a hub value never concentrates
    rows in one task), then each node takes the smallest label of its values. Labels are
    checkpointed every round to cut lineage, and the loop stops when no label changes.
    Nodes without memberships are their own component.
    """
    ensure_checkpoint_dir(spark)
    members = memberships.dropDuplicates(["claim_id", "value"]).checkpoint()
    labels = nodes.select("claim_id").distinct().withColumn("label", F.col("claim_id")).checkpoint()
    while True:
        value_label = members.join(labels, "claim_id").groupBy("value").agg(F.min("label").alias("vlabel"))
        proposed = members.join(value_label, "value").groupBy("claim_id").agg(F.min("vlabel").alias("proposed"))
        stepped = labels.join(proposed, "claim_id", "left").select(
            "claim_id", F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("label")
        )
        # Pointer jumping: a node also takes the label its label node holds, so long chains
        # collapse in logarithmically many rounds instead of one hop per round.
        hop = stepped.select(F.col("claim_id").alias("__n"), F.col("label").alias("__hop"))
        updated = (
            stepped.join(hop, F.col("label") == F.col("__n"), "left")
            .select("claim_id", F.least(F.col("label"), F.coalesce(F.col("__hop"), F.col("label"))).alias("label"))
            .checkpoint()
        )
        changed = updated.join(labels.withColumnRenamed("label", "old"), "claim_id").filter(F.col("label") != F.col("old"))
        labels = updated
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "claim_id", F.col("label").alias("component_id"), F.col("component_size").cast("bigint")
    )


def heat_clusters(claims: DataFrame, coils: DataFrame) -> DataFrame:
    """Claim clusters linked by a shared heat, one row for each customer in a cluster (null included).
    Every claim has at most one heat, so the components are exactly the heat groups. Claims are counted by
    heat and customer first; heats are summed up from these counts."""
    members = claims.select("claim_id", "coil_id", "customer_id").join(
        coils.select("coil_id", "heat_no").filter(F.col("heat_no").isNotNull()), "coil_id", "inner"
    )
    customers = members.groupBy("heat_no", "customer_id").agg(F.min("claim_id").alias("first"), F.count(F.lit(1)).alias("n"))
    heat = Window.partitionBy("heat_no")
    return customers.select(
        "customer_id",
        "heat_no",
        F.min("first").over(heat).alias("cluster_id"),
        F.sum("n").over(heat).cast("int").alias("cluster_size"),
        F.count("customer_id").over(heat).cast("int").alias("n_customers"),
        F.lit(1).alias("distinct_heats_in_cluster"),
    )


@pandas_udf(StringType())
def two_decimals(values: pd.Series) -> pd.Series:
    """A double as text with two decimals, rounded the way the binary value rounds (0.625 is
    exactly representable and goes to the even 0.62). Runs on cluster rows only."""
    return values.map(lambda v: None if pd.isna(v) else f"{v:.2f}")


def score_clusters(clusters: DataFrame) -> DataFrame:
    """Concentration risk of each cluster: min(1, 1.5 × (1 − customers/claims)), 4 decimals
    half-up; high risk needs the score and a minimum size.

    The score is rounded once, in whole ten-thousandths: adding half the divisor before an
    integer division rounds half up."""
    ten_thousandths = F.expr("(30000L * (cluster_size - n_customers) + cluster_size) div (2L * cluster_size)")
    score = F.least(F.lit(1.0), ten_thousandths / 10000)
    concentration = F.lit(1.0) - F.col("n_customers").cast("double") / F.col("cluster_size").cast("double")
    scored = (
        clusters.withColumn("risk_score", score)
        .withColumn("repeat_customers", F.col("n_customers") < F.col("cluster_size"))
        .withColumn("high_risk", (F.col("risk_score") >= HIGH_RISK_SCORE) & (F.col("cluster_size") >= HIGH_RISK_MIN_CLAIMS))
        .withColumn("__conc", two_decimals(concentration))
    )
    reason = F.format_string(
        "Fraud cluster: %d %s from %d %s on heat %s (concentration %s).",
        F.col("cluster_size"),
        F.when(F.col("cluster_size") == 1, "claim").otherwise("claims"),
        F.col("n_customers"),
        F.when(F.col("n_customers") == 1, "customer").otherwise("customers"),
        F.col("heat_no"),
        F.col("__conc"),
    )
    return scored.withColumn("risk_reason", F.when(F.col("high_risk"), reason)).drop("__conc")


def customer_heat_risk(claims: DataFrame, coils: DataFrame) -> DataFrame:
    """One row per (customer, heat) with a non-null customer, scored from its heat cluster."""
    clusters = heat_clusters(claims, coils).filter(F.col("customer_id").isNotNull())
    return score_clusters(clusters).select(*RISK_COLUMNS)
