"""Evaluation sets for others to answer: inputs under opaque ids, with the answers apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import verdict_class
from ..sources import bundles

INPUT_COLUMNS = [
    "coil_id", "customer_id", "claim_type", "claim_date", "install_date", "environment", "installation", "coast_distance_km",
    "defect_code", "defect_narrative", "claimed_tonnage", "claimed_freight",
]
ANSWER_COLUMNS = ["verdict", "disposition", "approved_amount", "cited_clause_ids"]


class LeakError(ValueError):
    """An evaluation set would give its answers away."""


def evaluation_cases(gold: DataFrame) -> DataFrame:
    """Gold decisions, with their claim ``version``, as cases: ``case_id``, ``claim_id``, inputs and answers.

    A case id is a hash of the decision's id and of a key that depends on all decisions and their
    answers. So it is the same on each run, and nobody who lacks the answers can find the decision by trying ids.
    """
    answers = F.struct("adjudication_id", *ANSWER_COLUMNS)
    parts = [F.sum(F.xxhash64(answers, F.lit(i)).cast("decimal(38,0)")).cast("string") for i in range(4)]
    key = "/".join(x or "" for x in gold.agg(*parts).first())
    case_id = F.sha2(F.concat_ws("/", F.lit(key), F.sha2(F.concat_ws("/", F.lit(key), "adjudication_id"), 256)), 256)
    return gold.select(
        case_id.alias("case_id"), "claim_id", *(F.col(f"version.{c}").alias(c) for c in INPUT_COLUMNS),
        verdict_class(F.col("verdict")).alias("verdict"), *ANSWER_COLUMNS[1:],
    )


def refuse_leaks(inputs: DataFrame, claim_ids: DataFrame) -> None:
    """Raise LeakError if inputs have a column that they shouldn't, or case ids that repeat or equal a claim_id."""
    if extra := set(inputs.columns) - {"case_id", *INPUT_COLUMNS}:
        raise LeakError(f"columns that are no inputs: {sorted(extra)}")
    ids = inputs.select("case_id")
    if not ids.groupBy("case_id").count().where("count > 1 or case_id is null").isEmpty():
        raise LeakError("case ids repeat or are missing")
    if not ids.join(claim_ids.select(F.col("claim_id").alias("case_id")), "case_id", "left_semi").isEmpty():
        raise LeakError("a case id is a claim_id")


def publish_cases(inputs: DataFrame, answers: DataFrame, claim_ids: DataFrame, folder: str) -> DataFrame:
    """Write inputs and answers as two tables, both or neither, and return the inputs as written."""
    refuse_leaks(inputs, claim_ids)
    bundles.publish(inputs.sparkSession, folder, {"inputs": inputs, "answers": answers})
    return bundles.read_latest(inputs.sparkSession, folder, "inputs")
