"""Data-quality checks: named offending counts, zero meaning healthy.

Checks over one table are folded into a single aggregation each, then the named counts are
unpivoted into (check_name, n) rows, so a check suite costs a few scans, not one per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import CHANGE_COLUMNS


def named_counts(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One aggregation over ``df`` producing (check_name, n) rows for count-valued columns."""
    agg = df.agg(*[c.cast("bigint").alias(n) for n, c in checks.items()])
    return agg.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("n")) for n in checks])).alias("c")
    ).select("c.check_name", F.coalesce(F.col("c.n"), F.lit(0)).cast("bigint").alias("n"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _interval_checks(history: DataFrame, key: str, prefix: str, entity: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy("__START_AT")
    h = history.select(key, "__START_AT", "__END_AT").withColumn("__prev_end", F.lag("__END_AT").over(w)).withColumn(
        "__prev_exists", F.lag(F.lit(1)).over(w)
    )
    per_key = history.groupBy(key).agg(F.count_if(F.col("__END_AT").isNull()).alias("open"))
    multiple = per_key.agg(F.count_if(F.col("open") > 1).alias("n")).select(
        F.lit(f"multiple_current_{prefix}").alias("check_name"), F.col("n").cast("bigint")
    )
    overlap = (F.col("__prev_exists") == 1) & (
        F.col("__prev_end").isNull() | (F.col("__START_AT") < F.col("__prev_end"))
    )
    rest = named_counts(
        h,
        {
            f"invalid_{entity}_intervals": F.count_if(F.coalesce(F.col("__START_AT") >= F.col("__END_AT"), F.lit(False))),
            f"overlapping_{entity}_intervals": F.count_if(F.coalesce(overlap, F.lit(False))),
        },
    )
    return multiple.unionByName(rest)


def integrity_checks(
    coils_raw: DataFrame,
    certs: DataFrame,
    suppliers: DataFrame,
    customers: DataFrame,
    defects: DataFrame,
    claims: DataFrame,
    adjudications: DataFrame,
    coils_dim: DataFrame,
    claims_history: DataFrame,
    adjudications_history: DataFrame,
    published: list[DataFrame],
) -> DataFrame:
    """The twenty integrity counts over keys, references, money and history intervals."""
    per_coil = coils_raw.groupBy("coil_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("heat_no").alias("heats")
    )
    coil_counts = named_counts(
        per_coil,
        {
            "duplicate_coil_id": F.count_if(F.col("rows") > 1),
            "multiple_heats_per_coil": F.count_if(F.col("heats") > 1),
        },
    )
    cert_coils = certs.select("coil_id").distinct()
    missing_mtc = named_counts(
        coils_raw.select("coil_id").distinct().join(cert_coils, "coil_id", "left_anti"),
        {"missing_mtc": F.count(F.lit(1))},
    )
    sup = suppliers.select(F.col("supplier_id").alias("__sid")).distinct()
    coat = coils_raw.filter(F.col("coating_supplier_id").isNotNull()).join(
        sup, F.col("coating_supplier_id") == F.col("__sid"), "left_anti"
    )
    raw = coils_raw.filter(F.col("raw_material_supplier_id").isNotNull()).join(
        sup, F.col("raw_material_supplier_id") == F.col("__sid"), "left_anti"
    )
    supplier_counts = named_counts(coat, {"missing_supplier": F.count(F.lit(1))}).unionByName(
        named_counts(raw, {"missing_raw_supplier": F.count(F.lit(1))})
    )

    def missing_ref(child: DataFrame, col: str, parent: DataFrame, pcol: str, name: str) -> DataFrame:
        p = parent.select(F.col(pcol).alias("__p")).distinct()
        orphans = child.filter(F.col(col).isNotNull()).join(p, F.col(col) == F.col("__p"), "left_anti")
        return named_counts(orphans, {name: F.count(F.lit(1))})

    claim_refs = [
        missing_ref(claims, "coil_id", coils_dim, "coil_id", "missing_coil"),
        missing_ref(claims, "customer_id", customers, "customer_id", "missing_customer"),
        missing_ref(claims, "defect_code", defects, "defect_code", "missing_defect"),
        named_counts(claims.join(adjudications.select("claim_id"), "claim_id", "left_anti"), {"missing_adjudication": F.count(F.lit(1))}),
    ]
    target = claims.select(F.col("claim_id").alias("__t"), F.col("coil_id").alias("__tcoil"))
    own = claims.select(F.col("claim_id").alias("__o"), F.col("coil_id").alias("__ocoil"))
    dup = (
        adjudications.filter(F.col("disposition") == "DUPLICATE")
        .join(target, F.col("duplicate_of_claim_id") == F.col("__t"), "left")
        .join(own, F.col("claim_id") == F.col("__o"), "left")
    )
    invalid_dup = (F.col("verdict") != "DENY") | F.col("__t").isNull() | (F.col("__tcoil") != F.col("__ocoil"))
    adj_counts = named_counts(dup, {"invalid_duplicate": F.count_if(F.coalesce(invalid_dup, F.lit(False)))})
    money = (F.col("approved_amount") < 0) | (F.col("approved_amount") > F.col("claimed_amount")) | (
        (F.col("verdict") != "APPROVE") & (F.col("approved_amount") != 0)
    )
    adj_counts = adj_counts.unionByName(
        named_counts(
            adjudications,
            {
                "invalid_final_status": F.count_if(
                    F.coalesce((F.col("decision_status") == "FINAL") & ~F.col("verdict").isin("APPROVE", "DENY", "PEND"), F.lit(False))
                ),
                "invalid_money": F.count_if(F.coalesce(money, F.lit(False))),
            },
        )
    ).unionByName(
        named_counts(
            adjudications.join(claims.select("claim_id"), "claim_id", "left_anti"),
            {"orphan_current_adjudication": F.count(F.lit(1))},
        )
    )
    intervals = _interval_checks(claims_history, "claim_id", "claims", "claim").unionByName(
        _interval_checks(adjudications_history, "adjudication_id", "adjudications", "adjudication")
    )
    leaked = sum(1 for df in published for c in df.columns if c in CHANGE_COLUMNS)
    meta = adjudications.sparkSession.range(1).select(
        F.lit("cdf_metadata_in_gold").alias("check_name"), F.lit(leaked).cast("bigint").alias("n")
    )
    return union_all([coil_counts, missing_mtc, supplier_counts, *claim_refs, adj_counts, intervals, meta])


def decision_record_checks(records: DataFrame) -> DataFrame:
    """Five counts over insert rows of the decision-record feed after exact repeats collapse."""
    ins = records.filter(F.col("_change_type") == "insert").distinct()
    per_key = ins.groupBy("adjudication_id", "record_version").agg(F.count(F.lit(1)).alias("n"))
    dup = named_counts(per_key, {"duplicate_decision_record": F.count_if(F.col("n") > 1)})
    settle = F.get_json_object("settlement", "$.approved_amount").cast("decimal(20,4)")
    conforms = F.get_json_object("conformance", "$.conforms").cast("boolean")
    covered = F.get_json_object("coverage", "$.covered").cast("boolean")
    amt, v = F.col("approved_amount"), F.col("recommended_verdict")
    not_det = (amt < 0) | ((v == "APPROVE") & (F.abs(amt - settle) > F.lit(0.005))) | ((v != "APPROVE") & (amt != 0))
    dup_pay = F.col("duplicate_flag") & ((v != "DENY") | (F.col("recommended_disposition") != "DUPLICATE") | (amt != 0))
    rest = named_counts(
        ins,
        {
            "approved_amount_not_deterministic": F.count_if(F.coalesce(not_det, F.lit(False))),
            "duplicate_recommended_for_payment": F.count_if(F.coalesce(dup_pay, F.lit(False))),
            "inspec_material_approved": F.count_if(
                F.coalesce((F.col("claim_type") == "material_nonconformance") & conforms.eqNullSafe(F.lit(True)) & (v == "APPROVE"), F.lit(False))
            ),
            "uncovered_warranty_approved": F.count_if(
                F.coalesce((F.col("claim_type") == "coating_warranty") & covered.eqNullSafe(F.lit(False)) & (v == "APPROVE"), F.lit(False))
            ),
        },
    )
    return dup.unionByName(rest)


def mart_checks(adjudications: DataFrame, fact: DataFrame, reconciliation: DataFrame) -> DataFrame:
    fact_rows = fact.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("adjudication_id").isNull()).alias("null_keys"),
    )
    src = adjudications.agg(F.countDistinct("adjudication_id").alias("ids"))
    dups = fact.groupBy("adjudication_id").agg(F.count(F.lit(1)).alias("n")).agg(F.count_if(F.col("n") > 1).alias("dups"))
    stats = fact_rows.unionByName(src, allowMissingColumns=True).unionByName(dups, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ["rows", "null_keys", "ids", "dups"]]
    )
    grain = stats.select(
        F.explode(
            F.array(
                F.struct(F.lit("fact_grain_mismatch").alias("check_name"), F.abs(F.col("rows") - F.col("ids")).alias("n")),
                F.struct(F.lit("duplicate_fact_adjudication").alias("check_name"), F.col("dups").alias("n")),
                F.struct(F.lit("null_fact_grain_key").alias("check_name"), F.col("null_keys").alias("n")),
            )
        ).alias("c")
    ).select("c.check_name", F.col("c.n").cast("bigint").alias("n"))
    money = reconciliation.select("check_name", F.when(F.col("passed"), 0).otherwise(1).cast("bigint").alias("n"))
    return grain.unionByName(money)


def cardinality_check(name: str, child: DataFrame, ckey: str, parent: DataFrame, pkey: str) -> DataFrame:
    """Parent keys occurring more than once, child rows with no parent, child rows with a NULL key."""
    parents = parent.filter(F.col(pkey).isNotNull()).groupBy(F.col(pkey).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    repeats = parents.agg(F.count_if(F.col("__n") > 1).alias("parent_key_repeats"))
    j = child.select(F.col(ckey).alias("__c")).join(parents, F.col("__c") == F.col("__k"), "left")
    child_stats = j.agg(
        F.count_if(F.col("__c").isNotNull() & F.col("__k").isNull()).alias("orphan_children"),
        F.count_if(F.col("__c").isNull()).alias("null_keys"),
    )
    both = repeats.unionByName(child_stats, allowMissingColumns=True).agg(
        *[F.max(c).cast("bigint").alias(c) for c in ["parent_key_repeats", "orphan_children", "null_keys"]]
    )
    return both.select(
        F.lit(name).alias("relationship"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["parent_key_repeats", "orphan_children", "null_keys"]],
    ).withColumn("valid", (F.col("parent_key_repeats") == 0) & (F.col("orphan_children") == 0) & (F.col("null_keys") == 0))


def table_inventory(named: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        [df.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(F.lit(name).alias("table_name"), "n") for name, df in named.items()]
    )


def materialization_profile(named: dict[str, DataFrame]) -> DataFrame:
    """Force full evaluation of each table: rows and total serialized JSON size of all rows."""
    return union_all(
        [
            df.agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.length(F.to_json(F.struct(*df.columns)))), F.lit(0)).cast("bigint").alias("serialized_bytes"),
            ).select(F.lit(name).alias("table_name"), "rows", "serialized_bytes")
            for name, df in named.items()
        ]
    )


class AmbiguityError(ValueError):
    """A key maps to more than one value where exactly one is required."""


def guard_single_value(df: DataFrame, key: str, value: str, what: str = "mapping") -> DataFrame:
    """Fail when any ``key`` maps to more than one distinct non-NULL ``value`` (for example a
    claim reaching two heats through its coil); otherwise return the distinct pairs."""
    pairs = df.select(key, value).filter(F.col(value).isNotNull()).distinct()
    bad = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).limit(5).collect()
    if bad:
        raise AmbiguityError(f"{what}: {len(bad)}+ keys with several values, e.g. {bad[0][key]}")
    return pairs
