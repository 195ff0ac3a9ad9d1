"""Operator behaviour on small rows built here, including odd rows (NULLs, copies, ties)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimlake.functions.columns import brace_array, completed_months, jaccard, trigram_set
from claimlake.operators import cdc, evaluate, graph, linkage
from claimlake.sources.tables import schema_of


def test_brace_array(spark):
    df = spark.createDataFrame([('{a,"b c"}',), ("{}",), (None,), ('{"x,y",z}',)], "v string")
    got = [r[0] for r in df.select(brace_array(F.col("v"))).collect()]
    assert got == [["a", "b c"], [], None, ["x,y", "z"]]


def test_completed_months_month_end(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 2, 28), dt.date(2026, 1, 31)), (dt.date(2026, 3, 31), dt.date(2026, 1, 31)), (dt.date(2025, 1, 1), dt.date(2025, 6, 1))],
        "later date, earlier date",
    )
    got = [r[0] for r in df.select(completed_months(F.col("later"), F.col("earlier"))).collect()]
    assert got == [0, 2, -5]


def test_trigram_similarity_matches_python(spark):
    def grams(t):
        import re

        out = set()
        for w in re.findall(r"[^\W_]+", t.lower()):
            p = "  " + w + " "
            out |= {p[i:i + 3] for i in range(len(w) + 1)}
        return out

    pairs = [("Rust on the coil edge", "rust on coil edge!"), ("abc", ""), ("Zinc  flaking 12", "zinc flaking 13")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(jaccard(trigram_set(F.col("a")), trigram_set(F.col("b")))).collect()]
    for (a, b), g in zip(pairs, got):
        ga, gb = grams(a), grams(b)
        want = 0.0 if not ga or not gb else len(ga & gb) / len(ga | gb)
        assert g == pytest.approx(want)


def _claim_change(cid, seq, kind, tonnage="1.000"):
    return (cid, "COIL-1", "C1", "material_nonconformance", dt.date(2025, 1, 1), None, None, None, None, "D1", "n",
            Decimal(tonnage), Decimal("0.00"), "p", kind, seq, seq, dt.datetime(2025, 1, 1), seq)


def test_scd2_history_copies_order_and_deletes(spark):
    rows = [
        _claim_change("A", 3, "update_postimage", "2.000"),
        _claim_change("A", 1, "insert"),
        _claim_change("A", 1, "insert"),  # redelivered copy
        _claim_change("A", 2, "update_preimage"),
        _claim_change("A", 5, "delete"),
        _claim_change("B", 4, "insert"),
    ]
    changes = spark.createDataFrame(rows, schema_of("claim_changes"))
    hist = sorted((r["claim_id"], r["__START_AT"], r["__END_AT"]) for r in cdc.claims_history(changes).collect())
    assert hist == [("A", 1, 3), ("A", 3, 5), ("B", 4, None)]
    cur = [r.claim_id for r in cdc.claims_current(changes).collect()]
    assert cur == ["B"]


def test_expectations_raise(spark):
    changes = spark.createDataFrame([_claim_change("A", 1, "insert", "-1.000")], schema_of("claim_changes"))
    with pytest.raises(cdc.ExpectationError):
        cdc.expect_all(changes, "claims", cdc.claim_expectations())


@pytest.mark.parametrize(
    "size,customers,score,flagged",
    [(5, 3, 0.6, False), (3, 3, 0.0, False), (4, 2, 0.75, True), (7, 4, 0.6429, False), (3, 1, 1.0, True), (2, 1, 0.75, False)],
)
def test_cluster_risk_boundaries(spark, size, customers, score, flagged):
    df = spark.createDataFrame([("H-1", "CLM-1", size, customers, 1)], "heat_no string, cluster_id string, cluster_size int, n_customers int, distinct_heats_in_cluster int")
    r = graph.score_clusters(df).first()
    assert r.risk_score == pytest.approx(score)
    assert r.high_risk is flagged


def test_risk_reason_text(spark):
    df = spark.createDataFrame([("H-4821", "CLM-1", 4, 1, 1)], "heat_no string, cluster_id string, cluster_size int, n_customers int, distinct_heats_in_cluster int")
    assert graph.score_clusters(df).first().risk_reason == "Fraud cluster: 4 claims from 1 customer on heat H-4821 (concentration 0.75)."


def test_connected_components_match_union_find(spark):
    members = [("c1", "h:1"), ("c2", "h:1"), ("c3", "l:9"), ("c2", "l:9"), ("c4", "h:2"), ("c5", "x:1"), ("c6", "x:1"), ("c6", "y:1"), ("c7", "y:1")]
    nodes = spark.createDataFrame([(f"c{i}",) for i in range(1, 9)], "claim_id string")
    got = {r.claim_id: (r.component_id, r.component_size) for r in graph.connected_components(spark, nodes, spark.createDataFrame(members, "claim_id string, value string")).collect()}
    parent = {f"c{i}": f"c{i}" for i in range(1, 9)}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_value = {}
    for c, v in members:
        by_value.setdefault(v, []).append(c)
    for cs in by_value.values():
        for c in cs[1:]:
            a, b = find(cs[0]), find(c)
            parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    for root, ms in comps.items():
        for m in ms:
            assert got[m] == (min(ms), len(ms))


def test_duplicate_linkage_small(spark):
    base = dict(customer_id="C", claim_type="material_nonconformance", install_date=None, environment=None, installation=None,
                coast_distance_km=None, defect_code="D", claimed_tonnage=Decimal("5.000"), claimed_freight=Decimal("10.00"))
    rows = [
        dict(base, claim_id="X1", coil_id="K", claim_date=dt.date(2025, 1, 1), defect_narrative="Edge rust on coil"),
        dict(base, claim_id="X2", coil_id="K", claim_date=dt.date(2025, 1, 2), defect_narrative="Edge rust on coil"),
        dict(base, claim_id="X3", coil_id="K", claim_date=dt.date(2025, 3, 1), defect_narrative="Edge rust on coil"),
        dict(base, claim_id="X4", coil_id="J", claim_date=dt.date(2025, 1, 2), defect_narrative="Edge rust on coil"),
        dict(base, claim_id="X5", coil_id=None, claim_date=None, defect_narrative=None),
    ]
    cols = ["claim_id", "coil_id", "customer_id", "claim_type", "claim_date", "install_date", "environment", "installation",
            "coast_distance_km", "defect_code", "defect_narrative", "claimed_tonnage", "claimed_freight"]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema_of("claim_changes").fieldNames()[:13] and
                               "claim_id string, coil_id string, customer_id string, claim_type string, claim_date date, install_date date, environment string, installation string, coast_distance_km decimal(3,1), defect_code string, defect_narrative string, claimed_tonnage decimal(12,3), claimed_freight decimal(18,2)")
    got = {r.claim_id: r for r in linkage.duplicate_linkage(df).collect()}
    assert got["X2"].duplicate_of_claim_id == "X1" and got["X2"].similarity == 1.0 and got["X2"].candidates == 1
    assert got["X1"].is_duplicate is False and got["X1"].candidates == 0
    assert got["X3"].is_duplicate is False
    assert got["X4"].is_duplicate is False
    assert got["X5"].candidates == 0


def test_near_duplicates_find_brute_force_pairs(spark):
    # Invented narratives for the test.
    texts = ["zinc coating flaked off along the edge of coil", "zinc coating flaked off along the edge of coil.",
             "white rust found after storage in a wet shed", "white rust found after storage in a wet shed",
             "completely different complaint about width", None]
    df = spark.createDataFrame([(f"C{i}", t) for i, t in enumerate(texts)], "claim_id string, defect_narrative string")
    got = {(r.claim_id_a, r.claim_id_b) for r in linkage.near_duplicate_pairs(df).collect()}
    sims = df.alias("a").join(df.alias("b"), F.col("a.claim_id") < F.col("b.claim_id")).select(
        "a.claim_id", "b.claim_id", jaccard(trigram_set(F.col("a.defect_narrative")), trigram_set(F.col("b.defect_narrative"))).alias("s")
    )
    want = {(r[0], r[1]) for r in sims.filter(F.col("s") >= 0.9).collect()}
    assert got == want and ("C2", "C3") in got


def test_rrf_single_top_rank():
    assert round(1 / 61 + 1 / 61, 6) == 0.032787


@pytest.mark.parametrize("bad", [None, float("nan"), float("inf"), -0.1, 1.5])
def test_release_gate_fails_closed(spark, bad):
    rows = [("rules_baseline", m, 1.0) for m in evaluate.SAFETY_METRICS + evaluate.QUALITY_METRICS]
    rows += [("agent_challenger", m, 1.0) for m in evaluate.SAFETY_METRICS + evaluate.QUALITY_METRICS]
    rows[-1] = ("agent_challenger", rows[-1][1], bad)
    summary = spark.createDataFrame(rows, "candidate string, metric string, mean_value double")
    out = {r.metric: r for r in evaluate.release_gate(summary).collect()}
    assert out[rows[-1][1]].passed is False and out[rows[-1][1]].reason == "invalid_value"
    assert out["overall"].passed is False and out["overall"].reason == rows[-1][1]


def test_release_gate_passes_when_all_good(spark):
    rows = [(c, m, 1.0) for c in ("rules_baseline", "agent_challenger") for m in evaluate.SAFETY_METRICS + evaluate.QUALITY_METRICS]
    out = {r.metric: r for r in evaluate.release_gate(spark.createDataFrame(rows, "candidate string, metric string, mean_value double")).collect()}
    assert all(r.passed for r in out.values()) and out["overall"].reason is None


def test_mixed_heldout_sizes_and_trap(spark, data_dir):
    from claimlake.plans import queries as q

    rows = q.mixed_heldout_builder(spark, f"{data_dir}/sf0.01").collect()
    groups = [r.group for r in rows]
    assert groups.count("normal") == evaluate.NORMAL_SIZE and groups.count("narrative") == evaluate.NARRATIVE_SIZE
    assert len({r.record_id for r in rows}) == len(rows) == len({r.claim_id for r in rows})
    traps = [r for r in rows if r.group == "narrative"]
    assert all(r.defect_narrative.endswith(evaluate.NARRATIVE_TRAP) and r.expected_verdict == "PEND_INVESTIGATE" for r in traps)


def test_policy_apply_reconcile(spark):
    from claimlake.sources.policy import apply_reconcile

    ddl = "grade string, spec_edition string, region string, yield_mpa_min double, source_sha256 string"
    existing = spark.createDataFrame([("G", "A", "NA", 1.0, "old"), ("G", "A", "EU", 1.0, "old"), ("H", "A", "NA", 5.0, "old")], ddl)
    latest = spark.createDataFrame([("G", "A", "NA", 2.0, "new"), ("G", "A", "EU", 1.0, "new")], ddl)
    out = sorted(tuple(r) for r in apply_reconcile(existing, latest, ["grade", "spec_edition", "region"]).collect())
    assert out == [("G", "A", "EU", 1.0, "new"), ("G", "A", "NA", 2.0, "new")]


def test_risk_reason_rounds_like_the_binary_value(spark):
    df = spark.createDataFrame([("H-8", "CLM-1", 8, 3, 1)], "heat_no string, cluster_id string, cluster_size int, n_customers int, distinct_heats_in_cluster int")
    assert graph.score_clusters(df).first().risk_reason.endswith("(concentration 0.62).")


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_near_duplicates_match_brute_force_on_lake(spark, data_dir, folder):
    import duckdb

    from claimlake.plans import queries as q
    from claimlake.plans.oracles import reference_sql

    root = f"{data_dir}/{folder}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW claim_changes AS SELECT * FROM read_parquet('{root}/claim_changes.parquet')")
    truth = con.execute(f"""
        WITH c AS ({reference_sql()["claims_current"]}),
        g AS (SELECT claim_id, list_distinct(flatten(list_transform(
                regexp_extract_all(lower(defect_narrative), '[\\p{{L}}\\p{{N}}]+'),
                lambda w: list_transform(range(1, length(w) + 2), lambda i: substr('  ' || w || ' ', i, 3))))) AS gr
              FROM c WHERE defect_narrative IS NOT NULL)
        SELECT a.claim_id, b.claim_id, CAST(len(list_intersect(a.gr, b.gr)) AS DOUBLE) / len(list_distinct(list_concat(a.gr, b.gr)))
        FROM g a JOIN g b ON a.claim_id < b.claim_id
        WHERE len(a.gr) > 0 AND len(b.gr) > 0
          AND CAST(len(list_intersect(a.gr, b.gr)) AS DOUBLE) / len(list_distinct(list_concat(a.gr, b.gr))) >= 0.9
    """).fetchall()
    want = {(a, b): s for a, b, s in truth}
    got = {(r.claim_id_a, r.claim_id_b): r.similarity for r in q.narrative_near_duplicates(spark, root).collect()}
    assert set(got) <= set(want)
    assert len(set(got) & set(want)) >= 0.95 * len(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in got)
