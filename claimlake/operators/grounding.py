"""Grounding of narrative conflicts claimed by a recommendation.

A recommendation may claim that the claim narrative conflicts with a policy clause, quoting
the narrative. The claim is kept only when the quote is a non-empty substring of the
claim's narrative and the clause is among the clauses retrieved for that decision;
anything else is dropped instead of being passed on as fabricated evidence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ground_conflicts(conflicts: DataFrame, claims: DataFrame, retrieved: DataFrame) -> DataFrame:
    """``conflicts``: adjudication_id, claim_id, narrative_quote, clause.
    ``retrieved``: adjudication_id, cited_clause_ids (the clauses the decision retrieved).
    Returns every conflict with ``grounded`` and the reason it was dropped, if it was."""
    c = conflicts.join(claims.select("claim_id", "defect_narrative"), "claim_id", "left").join(
        retrieved.select("adjudication_id", "cited_clause_ids"), "adjudication_id", "left"
    )
    quote_ok = F.col("narrative_quote").isNotNull() & (F.length("narrative_quote") > 0) & F.coalesce(
        F.instr(F.col("defect_narrative"), F.col("narrative_quote")) > 0, F.lit(False)
    )
    clause_ok = F.coalesce(F.array_contains(F.col("cited_clause_ids"), F.col("clause")), F.lit(False))
    reason = F.when(~quote_ok, "quote_not_in_narrative").when(~clause_ok, "clause_not_retrieved")
    return c.select(
        "adjudication_id", "claim_id", "narrative_quote", "clause", (quote_ok & clause_ok).alias("grounded"), reason.alias("dropped_because")
    )
