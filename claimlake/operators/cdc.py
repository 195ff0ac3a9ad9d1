"""Change feeds to versioned history (SCD type 2), current state, and keyed upserts (SCD type 1).

A change feed row carries the entity payload plus ``_change_type`` (insert, update_preimage,
update_postimage, delete) and ``_sort_by``, the total order of changes. History is derived from
the whole change log by one window per key, so late and out-of-order rows are correct by
construction: re-deriving after new rows land gives the same answer as if they had arrived
in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import brace_array
from ..sources.tables import CHANGE_COLUMNS

OPENING_CHANGES = ("insert", "update_postimage")


class ExpectationError(RuntimeError):
    """A batch broke a declared invariant; nothing was written."""

    def __init__(self, table: str, counts: dict[str, int]):
        self.table = table
        self.counts = counts
        broken = ", ".join(f"{k}={v}" for k, v in counts.items() if v)
        super().__init__(f"{table}: expectations failed ({broken})")


def expect_all(df: DataFrame, table: str, checks: dict[str, Column]) -> None:
    """Evaluate every named predicate in one aggregation pass; raise when any row breaks one.

    A predicate that evaluates to NULL counts as a violation.
    """
    if not checks:
        return
    row = df.agg(*[F.count_if(~F.coalesce(pred, F.lit(False))).alias(name) for name, pred in checks.items()]).first()
    counts = {name: int(row[name] or 0) for name in checks}
    if any(counts.values()):
        raise ExpectationError(table, counts)


def effective_changes(changes: DataFrame) -> DataFrame:
    """Drop pre-images; they never open or close a version."""
    return changes.filter(F.col("_change_type") != "update_preimage")


def opening_changes(changes: DataFrame) -> DataFrame:
    """Inserts and post-images: the rows that open a version, and so must hold valid values."""
    return changes.filter(F.col("_change_type").isin(*OPENING_CHANGES))


def change_intervals(changes: DataFrame, key: str, seq: str = "_sort_by") -> DataFrame:
    """Every change that counts, with the sequence at which it starts and that of the key's next change.

    Redelivered copies of a change (equal key and sequence) count once. Deletes are rows too, so
    that a change which arrives late, before a delete, still ends there. Both windows share one
    shuffle and one sort, and take linear time however many changes a key has.
    """
    w = Window.partitionBy(key).orderBy(seq)
    once = effective_changes(changes).withColumn("__before", F.lag(seq).over(w))
    once = once.filter(F.col("__before").isNull() | (F.col("__before") != F.col(seq)))
    payload = [x for x in changes.columns if x not in CHANGE_COLUMNS]
    return once.select(*payload, "_change_type", F.col(seq).alias("__START_AT"), F.lead(seq).over(w).alias("__END_AT"))


def open_versions(intervals: DataFrame) -> DataFrame:
    """The versions among change intervals: what inserts and post-images opened."""
    return opening_changes(intervals).drop("_change_type")


def merge_intervals(known: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Known change intervals brought up to date with more changes of any age."""
    earlier = known.withColumnRenamed("__START_AT", "_sort_by").drop("__END_AT")
    return change_intervals(earlier.unionByName(changes.select(*earlier.columns)), key)


def scd2_history(changes: DataFrame, key: str, seq: str = "_sort_by") -> DataFrame:
    """Versioned history with ``__START_AT``/``__END_AT`` from a change log.

    Each insert or post-image opens a version at its sequence; the version ends at the key's
    next change (insert, post-image or delete); a delete opens nothing.
    """
    return open_versions(change_intervals(changes, key, seq))


def current_state(changes: DataFrame, key: str, seq: str = "_sort_by") -> DataFrame:
    """Rows whose last change is not a delete: the versions of ``scd2_history`` with an open end.

    Computed as ``max_by`` per key, which Spark aggregates partially before the shuffle, so
    only one candidate row per key and map task crosses the network.
    """
    c = effective_changes(changes)
    payload = [x for x in c.columns if x not in CHANGE_COLUMNS]
    values = [x for x in payload if x != key]
    last = c.groupBy(key).agg(F.max_by(F.struct(*values, "_change_type"), F.col(seq)).alias("__last"))
    # The key itself is kept, so that Spark knows how rows are partitioned and joins on it need no shuffle.
    kept = last.filter(F.col("__last._change_type") != "delete")
    return kept.select(*[F.col(x) if x == key else F.col(f"__last.{x}").alias(x) for x in payload])


def scd1_latest(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keyed upsert result: per key the row that is greatest in the columns ``order`` (most significant
    first) and then in the others, every column replaced including NULLs. Each row is shuffled once, as
    its own ordering."""
    cols = [x for x in df.columns if x != key]
    last = df.groupBy(key).agg(F.max(F.struct(*order, *[x for x in cols if x not in order])).alias("__r"))
    return last.select(key, *[F.col(f"__r.{x}").alias(x) for x in cols])


# Claims ---------------------------------------------------------------------------------


def claim_expectations() -> dict[str, Column]:
    """Invariants every claim insert or post-image must hold."""
    return {
        "claim_id_not_null": F.col("claim_id").isNotNull(),
        "claim_date_not_null": F.col("claim_date").isNotNull(),
        "claimed_tonnage_non_negative": F.col("claimed_tonnage") >= 0,
        "claimed_freight_non_negative": F.col("claimed_freight") >= 0,
    }


def claims_history(changes: DataFrame) -> DataFrame:
    return scd2_history(changes, "claim_id")


def claims_current(changes: DataFrame) -> DataFrame:
    return current_state(changes, "claim_id")


# Adjudications --------------------------------------------------------------------------

def valid_outcome() -> Column:
    """Verdict, disposition and amount agree."""
    return (
    ((F.col("verdict") == "APPROVE") & F.col("disposition").isin("CREDIT", "REPLACEMENT", "REWORK"))
    | ((F.col("verdict") == "DENY") & F.col("disposition").isin("DENY", "DUPLICATE") & (F.col("approved_amount") == 0))
    | ((F.col("verdict") == "PEND") & (F.col("disposition") == "PEND_INVESTIGATE") & (F.col("approved_amount") == 0))
)


def adjudication_expectations() -> dict[str, Column]:
    """Money and vocabulary invariants of adjudication inserts and post-images."""
    return {
        "adjudication_id_not_null": F.col("adjudication_id").isNotNull(),
        "approved_amount_in_range": (F.col("approved_amount") >= 0) & (F.col("approved_amount") <= F.col("claimed_amount")),
        "verdict_disposition_amount_agree": valid_outcome(),
    }


def type_adjudications(df: DataFrame) -> DataFrame:
    """Typed adjudication rows: array literal to array, zone-less finalization time read as UTC."""
    return df.withColumn("cited_clause_ids", brace_array(F.col("cited_clause_ids"))).withColumn(
        "finalized_at", ntz_as_utc(F.col("finalized_at"))
    )


def ntz_as_utc(c: Column) -> Column:
    """A zone-less timestamp read as UTC, whatever the session time zone is."""
    return F.concat(c.cast("string"), F.lit("Z")).cast("timestamp")


def adjudications_history(changes: DataFrame) -> DataFrame:
    return type_adjudications(scd2_history(changes, "adjudication_id"))


def adjudications_current(changes: DataFrame) -> DataFrame:
    return type_adjudications(current_state(changes, "adjudication_id"))
