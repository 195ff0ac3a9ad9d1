"""Linkage, near copies and dense search move little data and still find everything."""

import datetime
import random

import numpy as np
import pytest

from claimlake.operators import authority, cdc, dims, graph, linkage
from claimlake.sources.tables import schema_of

CLAIM = "claim_id string, coil_id string, claim_date date, defect_code string, claimed_tonnage double, claimed_freight decimal(18,2), defect_narrative string"


def test_linkage_moves_narratives_not_trigrams(spark):
    # Made-up claims around 1970, on each day of several weeks, all on one coil.
    days = [datetime.date(1969, 12, 10) + datetime.timedelta(n) for n in range(40)]
    claims = spark.createDataFrame([(f"c{n:02}", "k", day, "D", 1.0, None, "edge rust") for n, day in enumerate(days)], CLAIM)
    assert not [name for name, kind in linkage._comparable(claims, "claim_id").dtypes if kind.startswith("array")]
    got = {r.claim_id: (r.candidates, r.duplicate_of_claim_id) for r in linkage.duplicate_linkage(claims).collect()}
    assert got == {f"c{n:02}": (min(n, 7), f"c{max(0, n - 7):02}" if n else None) for n in range(40)}


def test_near_copies_are_paired_last(spark, capsys):
    # Invented narratives: two groups of near copies, each text several times.
    texts = [f"{kind} along the whole strip edge near the winding core, please credit the lot {n}" for kind in ("Rust", "Dents") for n in (1, 2)]
    rows = [(f"c{n:02}", texts[n % 4]) for n in range(24)] + [("x", "?!"), ("y", "?!"), ("z", None)]
    pairs = linkage.near_duplicate_pairs(spark.createDataFrame(rows, "claim_id string, defect_narrative string"))
    found = [(r.claim_id_a, r.claim_id_b, r.similarity == 1) for r in pairs.collect()]
    same = lambda a, b: a % 4 == b % 4
    assert sorted(found) == [(f"c{a:02}", f"c{b:02}", same(a, b)) for a in range(24) for b in range(a + 1, 24) if a % 4 // 2 == b % 4 // 2]
    capsys.readouterr()
    pairs.explain(True)
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].strip().splitlines()
    assert optimized[0].startswith("Project") and "Join Inner" in optimized[1]


def test_latest_coils_are_shuffled_once_each(spark):
    # Made-up coils: two rows tie on both dates, and one has a later production date.
    rows = [{"coil_id": "k", "ship_date": datetime.date(2020, 1, 2), "prod_date": datetime.date(2020, 1, day), "heat_no": heat} for day, heat in ((1, "b"), (1, "c"), (2, "a"))]
    coils = spark.createDataFrame(rows[:2] + [{**r, "coil_id": "m"} for r in rows], schema_of("heats_coils"))
    for latest, heats in ((dims.coils_latest_by_ship, {"k": "c", "m": "a"}), (dims.coils_latest_upsert, {"k": "c", "m": "c"})):
        assert {r.coil_id: r.heat_no for r in latest(coils).collect()} == heats
        plan = latest(coils)._jdf.queryExecution().executedPlan().toString()
        assert [line.count("struct(") for line in plan.splitlines() if "partial_max" in line] == [1]


def _shuffles(df):
    """How the rows of each shuffle in the plan are partitioned."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    return [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "Exchange hashpartitioning(" in line]


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_claims_meet_coil_and_certificate_in_one_shuffle(spark, no_broadcast):
    # Made-up claims: on a coil with two certificates, on an unknown coil that has one, and on none.
    claims = spark.createDataFrame([("a", "k"), ("b", "x"), ("c", None)], "claim_id string, coil_id string")
    coils = spark.createDataFrame([("k", "h", 1, 1)], "coil_id string, heat_no string, spec int, warranty int")
    day = datetime.date(2020, 1, 1)
    certs = spark.createDataFrame([{"cert_id": c, "coil_id": k, "cert_date": day} for c, k in (("1", "k"), ("2", "k"), ("3", "x"))], schema_of("mill_test_certs"))
    found = authority.with_certificates(authority.claim_inputs(claims, coils), certs)
    assert {r.claim_id: r.cert and r.cert.cert_id for r in found.collect()} == {"a": "2", "b": None, "c": None}
    assert len(_shuffles(found)) == 3


def test_current_rows_join_on_their_key_without_another_shuffle(spark, no_broadcast):
    changes = spark.createDataFrame([("a", 1, "insert", 1), ("a", 2, "update_postimage", 2), ("b", 1, "insert", 1), ("b", 1, "delete", 2)], "id string, v int, _change_type string, _sort_by long")
    now = cdc.current_state(changes, "id")
    joined = now.join(spark.createDataFrame([("a", 5)], "id string, w int"), "id")
    assert [tuple(r) for r in joined.collect()] == [("a", 2, 5)]
    assert len(_shuffles(joined)) == 2


def test_linkage_leaves_out_claims_without_neighbours(spark, no_broadcast):
    # Made-up claims: two coils with claims eight days apart, and one with claims seven days apart and on one day.
    day = lambda n: datetime.date(2020, 1, n)
    rows = [("a1", "a", day(1)), ("a2", "a", day(9)), ("b1", "b", day(1)), ("c1", "c", day(1)), ("c2", "c", day(8)), ("c3", "c", day(8)), (None, "a", day(1))]
    claims = spark.createDataFrame([(*row, "D", 1.0, None, "edge rust") for row in rows], CLAIM)
    dates = linkage._comparable(claims, "claim_id")
    assert sorted(r.claim_id for r in linkage._with_neighbours(dates, dates).collect()) == ["c1", "c2", "c3"]
    links = {r.claim_id: (r.duplicate_of_claim_id, r.candidates) for r in linkage.duplicate_linkage(claims).collect()}
    assert links == {"a1": (None, 0), "a2": (None, 0), "b1": (None, 0), "c1": (None, 0), "c2": ("c1", 2), "c3": ("c1", 2), None: (None, 0)}
    # An older version of a claim finds other claims, and not the claim itself.
    old = spark.createDataFrame([("v1", "c1", "c", day(8), "D", 1.0, None, "edge rust"), ("v2", "b1", "b", day(2), "D", 1.0, None, "edge rust")], "version string, " + CLAIM)
    assert {r.version: (r.duplicate_of_claim_id, r.candidates) for r in linkage.duplicate_linkage(old, claims, "version").collect()} == {"v1": ("c2", 2), "v2": (None, 0)}


def test_heat_risk_reads_only_heats_and_joins_coils_once(spark, no_broadcast):
    # Made-up coils: two rows of one file differ in their heats, and a later file moves a coil to another.
    early, late = datetime.datetime(2020, 1, 1), datetime.datetime(2020, 1, 2)
    landed = [("k", "h1", "z", early), ("k", "h2", "a", early), ("m", "h1", "a", early), ("m", "h2", "a", late), ("n", None, "a", late)]
    coils = spark.createDataFrame([dict(zip(("coil_id", "heat_no", "grade", "_file_modified_at"), row), _source_file="f") for row in landed], schema_of("heats_coils"))
    heats = dims.latest_landed_heats(coils)
    assert sorted(heats.collect()) == sorted(dims.coils_latest_upsert(coils).select("coil_id", "heat_no").collect())
    claims = spark.createDataFrame([("1", "k", "c"), ("2", "m", "c"), ("3", "m", None), ("4", "m", "d"), ("5", "n", "d")], "claim_id string, coil_id string, customer_id string")
    risk = graph.customer_heat_risk(claims, heats)
    assert sorted((r.customer_id, r.heat_no, r.cluster_id, r.cluster_size, r.n_customers, r.risk_score) for r in risk.collect()) == [("c", "h2", "1", 4, 2, 0.75), ("d", "h2", "1", 4, 2, 0.75)]
    assert sum("coil_id" in keys for keys in _shuffles(risk)) == 2


@pytest.fixture
def whole_plans(spark):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    yield
    spark.conf.unset("spark.sql.debug.maxToStringFields")
