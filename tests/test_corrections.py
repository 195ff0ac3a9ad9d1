"""Results worked out by hand for rules that are easy to get subtly wrong."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from claimlake.operators import cdc, evaluate, graph
from claimlake.operators.fact import PUBLISHED_ORDER
from claimlake.plans import queries as q


def test_risk_score_is_rounded_once(spark):
    # 1.5 * (1 - 34 / 101) = 0.99504..., and exactly half a ten-thousandth goes up.
    clusters = spark.createDataFrame([("h1", "c", 101, 34), ("h2", "c", 3, 3), ("h3", "c", 9, 1)], "heat_no string, cluster_id string, cluster_size int, n_customers int")
    scores = {r.heat_no: r.risk_score for r in graph.score_clusters(clusters.withColumn("distinct_heats_in_cluster", F.lit(1))).collect()}
    assert scores == {"h1": 0.995, "h2": 0.0, "h3": 1.0}


def test_long_chain_is_one_component(spark):
    claims = spark.range(300).select(F.format_string("c%04d", "id").alias("claim_id"))
    links = spark.range(299).select(F.explode(F.array(F.col("id"), F.col("id") + 1)).alias("c"), F.col("id").cast("string").alias("value"))
    members = links.select(F.format_string("c%04d", "c").alias("claim_id"), "value")
    found = graph.connected_components(spark, claims, members)
    assert found.select("component_id", "component_size").distinct().collect() == [("c0000", 300)]


def test_only_rows_that_open_a_version_are_validated(spark):
    rows = spark.createDataFrame([(k,) for k in ("insert", "update_preimage", "update_postimage", "delete")], "_change_type string")
    assert {r[0] for r in cdc.opening_changes(rows).collect()} == {"insert", "update_postimage"}


def test_zoneless_times_are_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 02:30 does not exist in Los Angeles on this day.
        row = spark.sql("select timestamp_ntz'2026-03-08 02:30:00' as t").select(F.unix_seconds(cdc.ntz_as_utc(F.col("t")))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == int(dt.datetime(2026, 3, 8, 2, 30, tzinfo=dt.timezone.utc).timestamp())


def test_fact_keeps_one_row_per_adjudication(spark, data_dir):
    fact = q.adjudication_fact(spark, f"{data_dir}/sf0.001")
    assert fact.columns == PUBLISHED_ORDER
    row = fact.agg(
        F.count("*").alias("rows"), F.countDistinct("adjudication_id").alias("keys"),
        F.count_if(F.datediff(F.to_date("finalized_at"), "claim_date") != F.col("cycle_time_days")).alias("wrong_days"),
        F.count_if(F.col("fraud_risk_flag").isNull() | F.col("over_claim_flag").isNull()).alias("open_flags"),
    ).first()
    assert row.rows == row["keys"] > 0 and row.wrong_days == row.open_flags == 0



def test_fingerprint_ignores_order_but_not_content(spark):
    rows = [(i, None if i % 3 else str(i)) for i in range(50)]
    first, second = (evaluate.dataset_fingerprint(spark.createDataFrame(x, "a int, b string")).first() for x in (rows, rows[::-1]))
    assert first == second and first.rows == 50
    changed = evaluate.dataset_fingerprint(spark.createDataFrame([*rows[1:], rows[1]], "a int, b string")).first()
    assert changed.fingerprint != first.fingerprint


def test_holdout_is_exact_and_keeps_families_whole(spark, data_dir):
    chosen = q.entity_safe_holdout(spark, f"{data_dir}/sf0.01").toPandas()
    assert len(chosen) == 75 and chosen.adjudication_id.is_unique
    assert all((chosen.outcome_stratum == s).sum() >= 10 for s in evaluate.CRITICAL_STRATA)
    with pytest.raises(ValueError, match="no holdout"):
        q.entity_safe_holdout(spark, f"{data_dir}/sf0.001")


def test_holdout_reads_few_families_if_a_stratum_is_missing(spark, monkeypatch):
    gold = spark.range(500).select(
        F.format_string("a%03d", "id").alias("adjudication_id"), F.format_string("c%03d", "id").alias("claim_id"),
        F.lit("APPROVE").alias("verdict"), F.lit("CREDIT").alias("disposition"), F.lit("coating_warranty").alias("claim_type"),
        F.lit(None).cast("string").alias("duplicate_of_claim_id"), F.lit(None).cast("string").alias("fraud_cluster_id"),
        F.timestamp_seconds("id").alias("finalized_at"),
    )
    read, rows_of = [], type(gold).toLocalIterator
    monkeypatch.setattr(type(gold), "toLocalIterator", lambda self: (read.append(row) or row for row in rows_of(self)))
    with pytest.raises(ValueError, match="no holdout"):
        evaluate.entity_safe_holdout(gold, size=75)
    assert len(read) == 75
