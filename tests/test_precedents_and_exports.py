"""Precedent search against brute force, and evaluation reports and exports on small made-up rows."""

import math
import random
import re
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimlake.operators import authority, evaluate, exports

# Invented narratives: few words, so that many are common.
WORDS = ["Rust", "on", "coil", "EDGE", "dents", "größer", "42", "lot", "strip", "the"]


def narrative(draw):
    return " ".join(draw.choices(WORDS, range(1, 11), k=draw.randint(1, 12)))


def test_settlement_is_rounded_once(spark):
    # 24421.82499951 has to become 24421.82; rounded to six digits first, it would become 24421.83.
    claim = spark.sql("select cast(10.916 as decimal(12,3)) t, cast(2629.47 as decimal(18,2)) price, 0.850837D factor")
    amount = F.round(authority.prorated(F.col("t") * F.col("price"), F.col("factor")), 2)
    assert claim.select(amount).first()[0] == Decimal("24421.82")


def test_report_leaves_out_measures_that_do_not_apply(spark):
    gold = spark.createDataFrame(
        [("1", "APPROVE", "CREDIT", Decimal("5.00"), ["a", "b"]), ("2", "PEND", None, None, []), ("3", "DENY", "DUPLICATE", Decimal(0), None)],
        "claim_id string, verdict string, disposition string, approved_amount decimal(18,2), cited_clause_ids array<string>",
    ).withColumn("adjudication_id", F.col("claim_id")).withColumn("finalized_at", F.current_timestamp())
    runs = spark.createDataFrame(
        [("m", "1", "APPROVE", "REWORK", Decimal("5.00"), ["b"], None), ("m", "2", "PEND_INVESTIGATE", None, None, ["x"], None),
         ("m", "3", None, None, None, None, "timeout"), ("m", "unknown", "DENY", None, None, None, None)],
        "candidate string, claim_id string, verdict string, disposition string, approved_amount decimal(18,2), cited_clause_ids array<string>, error string",
    )
    report = {(r.stratum, r.measure): (r.rate, r.n_measured) for r in evaluate.stratified_report(evaluate.applicable_measures(runs, gold)).collect()}
    assert len(report) == 4 * 9
    assert report["all", "verdict"] == (pytest.approx(2 / 3), 3) and report["DUPLICATE", "verdict"] == (0.0, 1)
    assert report["all", "approval_subchoice"] == (0.0, 1) and report["CREDIT", "disposition_class"] == (1.0, 1)
    assert report["all", "amount"] == (0.5, 2) and report["UNKNOWN", "amount"] == (None, 0)
    assert report["all", "citation"] == (1.0, 1) and report["all", "deciding_clause_cited"] == (0.0, 1)
    assert report["UNKNOWN", "false_escalation"] == (1.0, 1)
