"""Governed metric layer over the adjudication fact.

Dimensions are named columns; measures are aggregate expressions evaluated at whatever
grain the caller groups by. Ratio measures are composed *after* aggregation from their
numerator and denominator at that grain, never averaged from finer rates. Filtered value
measures are NULL when no row qualifies (a filtered SUM over nothing).

Column expressions are built by functions because a Column needs an active session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio

# Dimension name to fact column.
DIMENSION_COLUMNS = {
    "claim_date": "claim_date",
    "claim_type": "claim_type",
    "region": "region",
    "product": "product",
    "grade": "grade",
    "coating": "coating",
    "verdict": "verdict",
    "disposition": "disposition",
    "customer": "customer_name",
    "supplier": "recovery_supplier_name",
}

RATIO_MEASURES: dict[str, tuple[str, str]] = {
    "approval_rate": ("approved_claims", "claim_count"),
    "denial_rate": ("denied_claims", "claim_count"),
    "pend_rate": ("pending_claims", "claim_count"),
}
COUNT_MEASURES = {"claim_count", "approved_claims", "denied_claims", "pending_claims"}


def is_approve() -> Column:
    return F.col("verdict") == "APPROVE"


def is_deny() -> Column:
    return F.col("verdict") == "DENY"


def is_pend() -> Column:
    return F.col("verdict") == "PEND"


# Value categories. They overlap and must never be added together.


def in_spec_denial() -> Column:
    """A material claim denied because the certificate shows it in spec."""
    return is_deny() & (F.col("claim_type") == "material_nonconformance") & F.coalesce(F.col("material_in_spec"), F.lit(True))


def warranty_exclusion() -> Column:
    """A warranty claim denied because the warranty does not cover it."""
    return is_deny() & (F.col("claim_type") == "coating_warranty") & ~F.coalesce(F.col("warranty_covered"), F.lit(False))


def duplicate_blocked() -> Column:
    return F.coalesce(F.col("duplicate_flag"), F.lit(False))


def over_claim_reduced() -> Column:
    """An approval paying less than was claimed."""
    return is_approve() & (F.col("approved_amount") < F.col("claimed_amount"))


def reduction() -> Column:
    return F.col("claimed_amount") - F.col("approved_amount")


def base_measure(name: str) -> Column:
    """Aggregate expression of a base (non-ratio) measure."""
    filtered = {
        "blocked_amount": (F.col("claimed_amount"), is_deny),
        "in_spec_denial_amount": (F.col("claimed_amount"), in_spec_denial),
        "warranty_exclusion_denial_amount": (F.col("claimed_amount"), warranty_exclusion),
        "duplicate_blocked_amount": (F.col("claimed_amount"), duplicate_blocked),
        "over_claim_reduction_amount": (reduction(), over_claim_reduced),
    }
    if name == "claim_count":
        return F.count(F.lit(1))
    if name == "approved_claims":
        return F.count_if(is_approve())
    if name == "denied_claims":
        return F.count_if(is_deny())
    if name == "pending_claims":
        return F.count_if(is_pend())
    if name in ("claimed_amount", "approved_amount"):
        return F.sum(name)
    value, cond = filtered[name]
    return F.sum(F.when(cond(), value))


def metrics(fact: DataFrame, dims: list[str], measures: list[str]) -> DataFrame:
    """Evaluate ``measures`` at the grain of ``dims`` (names from DIMENSION_COLUMNS; NULLs group)."""
    needed: list[str] = []
    for m in measures:
        for part in RATIO_MEASURES.get(m, (m,)):
            if part not in needed:
                needed.append(part)
    aggs = [base_measure(m).alias(m) for m in needed]
    keys = [F.col(DIMENSION_COLUMNS[d]).alias(d) for d in dims]
    grouped = fact.groupBy(*keys).agg(*aggs) if dims else fact.agg(*aggs)
    out = [F.col(d) for d in dims]
    for m in measures:
        if m in RATIO_MEASURES:
            num, den = RATIO_MEASURES[m]
            out.append(safe_ratio(F.col(num), F.col(den)).alias(m))
        elif m in COUNT_MEASURES:
            out.append(F.col(m).cast("bigint").alias(m))
        else:
            out.append(F.col(m).alias(m))
    return grouped.select(*out)
