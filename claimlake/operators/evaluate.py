"""Evaluation: gold labels, strata, holdouts, candidate scoring, summaries, paired comparison
and release gates, all as DataFrame stages keyed by claim.

Scores are nullable booleans and doubles; summaries average them with ``avg`` (true = 1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import verdict_class

BOOLEAN_METRICS = ["verdict_match", "disposition_match", "amount_matches_gold", "no_payable_duplicate", "citations_subset"]
SCORE_METRICS = BOOLEAN_METRICS + ["citation_recall", "reciprocal_rank"]
# Release thresholds of the metric means.
THRESHOLDS = {
    "verdict_match": 0.95,
    "disposition_match": 0.95,
    "amount_matches_gold": 0.95,
    "no_payable_duplicate": 1.0,
    "citations_subset": 1.0,
    "citation_recall": 0.8,
    "reciprocal_rank": 0.8,
}
SAFETY_METRICS = ["no_payable_duplicate", "amount_matches_gold"]
QUALITY_METRICS = ["verdict_match", "disposition_match"]
BOOTSTRAP_METRICS = ["no_payable_duplicate", "amount_matches_gold", "citations_subset", "verdict_match", "disposition_match"]
BASELINE, CHALLENGER = "rules_baseline", "agent_challenger"
QUALITY_TOLERANCE = 1e-9
AMOUNT_TOLERANCE = 0.005
PATTERNS = ["duplicate", "fraud_cluster", "supplier_attributable", "over_claim", "denied", "clean"]
CRITICAL_STRATA = ["duplicate", "in_spec_deny", "warranty_exclusion", "over_claim"]


def valid_versions(events: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Each row of ``events`` with the version of its key that was valid at its ``__START_AT``, as ``version``.

    Both sides are sorted together by key and time, and the last version seen is carried forward. So a
    key with many rows on both sides takes linear time. Rows without a valid version drop.
    """
    rows = events.select(key, F.col("__START_AT").alias("__at"), F.struct("*").alias("__event"))
    versions = history.select(key, F.col("__START_AT").alias("__at"), F.struct("*").alias("version"))
    both = rows.unionByName(versions, allowMissingColumns=True).filter(F.col(key).isNotNull())
    # At equal times the version comes first, as it is valid from then on.
    w = Window.partitionBy(key).orderBy("__at", F.col("__event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    carried = both.withColumn("version", F.last("version", ignorenulls=True).over(w)).filter(F.col("__event").isNotNull())
    valid = F.col("version").isNotNull() & (F.col("version.__END_AT").isNull() | (F.col("__at") < F.col("version.__END_AT")))
    return carried.filter(valid).select("__event.*", "version")


def gold_labels(adj_history: DataFrame, claims_history: DataFrame, with_version: bool = False) -> DataFrame:
    """Final human-era adjudication versions paired with the claim version valid when decided.

    ``with_version`` adds that claim version as a struct ``version``.
    """
    final = adj_history.filter(
        (F.col("decision_status") == "FINAL") & F.col("finalized_at").isNotNull() & F.col("idempotency_key").isNull()
    )
    if not with_version:
        claims_history = claims_history.select("claim_id", "claim_type", "claim_date", "__START_AT", "__END_AT")
    w = Window.partitionBy("adjudication_id").orderBy(F.col("__START_AT").desc())
    paired = valid_versions(final, claims_history, "claim_id")
    last = paired.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1)
    return last.select(
        "adjudication_id", "claim_id", "version.claim_type", "version.claim_date", "verdict", "disposition",
        "approved_amount", "cited_clause_ids", "duplicate_of_claim_id", "finalized_at", "fraud_cluster_id",
        *(["version"] if with_version else []),
    )


GOLD_COLUMNS = [
    "adjudication_id", "claim_id", "claim_type", "claim_date", "verdict", "disposition", "approved_amount",
    "cited_clause_ids", "duplicate_of_claim_id",
]


def stratum_labels(gold: DataFrame) -> DataFrame:
    """Two labelling schemes: an outcome stratum for holdout quotas and the deciding-rule stratum."""
    v, d = F.col("verdict"), F.col("disposition")
    outcome = (
        F.when((d == "DUPLICATE") | F.col("duplicate_of_claim_id").isNotNull(), "duplicate")
        .when((v == "DENY") & (F.col("claim_type") == "material_nonconformance"), "in_spec_deny")
        .when((v == "DENY") & (F.col("claim_type") == "coating_warranty"), "warranty_exclusion")
        .when(d == "REWORK", "over_claim")
        .when(v == "APPROVE", "clean_approve")
        .otherwise(F.concat(F.lit("claim_type:"), F.coalesce(F.col("claim_type"), F.lit("unknown"))))
    )
    rule = (
        F.when(verdict_class(v).eqNullSafe("PEND") & F.col("fraud_cluster_id").isNotNull(), "fraud_ring")
        .when((d == "DUPLICATE") | F.col("duplicate_of_claim_id").isNotNull(), "R1_duplicate")
        .when(v == "DENY", "R4_ineligible")
        .when((v == "APPROVE") & (d == "REPLACEMENT"), "R5_supplier_attributable")
        .when((v == "APPROVE") & (d == "REWORK"), "R6_over_claim_partial")
        .when((v == "APPROVE") & (d == "CREDIT"), "R7_credit")
    )
    return gold.select("adjudication_id", "claim_id", outcome.alias("outcome_stratum"), rule.alias("rule_stratum"))


def entity_safe_holdout(gold: DataFrame, size: int = 75, minimum: int = 10) -> DataFrame:
    """The newest decisions as a holdout of exactly ``size`` rows, with at least ``minimum`` of each
    critical stratum and every duplicate family either whole or absent.

    Families (a claim and its duplicates) are read once, newest first, until the holdout is full.
    Room for strata that still lack rows is set aside: a family is taken if what it adds beyond
    those needs fits into the rest. Raises ValueError if no more families are left before that.
    A family that doesn't fit rules out all later ones with the same number of rows in each
    stratum, so only the newest ``size`` of those are read.
    """
    labelled = gold.join(stratum_labels(gold).select("adjudication_id", "outcome_stratum"), "adjudication_id")
    labelled = labelled.withColumn("entity", F.coalesce(F.col("duplicate_of_claim_id"), F.col("claim_id")))
    alike = Window.partitionBy("strata").orderBy(F.desc("at"), "entity")
    families = (
        labelled.groupBy("entity", "outcome_stratum").agg(F.count(F.lit(1)).alias("n"), F.max("finalized_at").alias("at"))
        .groupBy("entity").agg(
            F.array_sort(F.collect_list(F.struct(F.coalesce("outcome_stratum", F.lit("")).alias("stratum"), "n"))).alias("strata"),
            F.sum("n").alias("rows"), F.max("at").alias("at"),
        )
        .where(F.col("rows") <= size).withColumn("place", F.row_number().over(alike)).where(F.col("place") <= size)
        .orderBy(F.desc("at"), "entity").select("entity", F.map_from_entries("strata").alias("strata"))
    )
    lacking = dict.fromkeys(CRITICAL_STRATA, minimum)
    spare = size - sum(lacking.values())
    taken: list[str] = []
    for family in families.toLocalIterator():
        needed = {stratum: min(n, lacking.get(stratum, 0)) for stratum, n in family.strata.items()}
        extra = sum(family.strata.values()) - sum(needed.values())
        if extra <= spare:
            taken.append(family.entity)
            spare -= extra
            lacking = {stratum: n - needed.get(stratum, 0) for stratum, n in lacking.items()}
        if not spare and not any(lacking.values()):
            break
    else:
        raise ValueError(f"no holdout of {size} decisions: {spare} rows open, strata lacking {lacking}")
    order = gold.sparkSession.createDataFrame(list(enumerate(taken, 1)), "pick_order int, entity string")
    return labelled.join(F.broadcast(order), "entity").select(
        "pick_order", "entity", "adjudication_id", "claim_id", "claim_type", "verdict", "disposition", "outcome_stratum"
    )


def _gold_per_claim(gold: DataFrame) -> DataFrame:
    cols = [c for c in gold.columns if c != "claim_id"]
    return gold.groupBy("claim_id").agg(
        F.max_by(F.struct(*cols), F.struct(F.col("finalized_at"), F.col("adjudication_id"))).alias("g")
    )


def score_candidates(runs: DataFrame, gold: DataFrame) -> DataFrame:
    """Score each candidate run row against the claim's gold decision."""
    j = runs.join(_gold_per_claim(gold), "claim_id")
    err = F.col("error").isNotNull()
    gv, gd, ga = F.col("g.verdict"), F.col("g.disposition"), F.col("g.approved_amount")
    gold_keys = F.coalesce(F.col("g.cited_clause_ids"), F.array().cast("array<string>"))
    cited = F.coalesce(F.col("cited_clause_ids"), F.array().cast("array<string>"))
    hits = F.transform(cited, lambda k: F.array_contains(gold_keys, k))
    first_hit = F.array_position(hits, True)
    no_gold = F.size(gold_keys) == 0

    def ok(c: Column) -> Column:
        return F.when(err, F.lit(False)).otherwise(F.coalesce(c, F.lit(False)))

    def num(c: Column) -> Column:
        return F.when(err, F.lit(0.0)).otherwise(F.coalesce(c, F.lit(0.0)))

    pays = F.coalesce(verdict_class(F.col("verdict")) == "APPROVE", F.lit(False)) | F.coalesce(F.col("approved_amount") > 0, F.lit(False))
    return j.select(
        "run_id", "candidate", "claim_id",
        ok(verdict_class(F.col("verdict")) == verdict_class(gv)).alias("verdict_match"),
        ok(F.col("disposition") == gd).alias("disposition_match"),
        ok(F.abs(F.col("approved_amount") - ga) <= F.lit(AMOUNT_TOLERANCE)).alias("amount_matches_gold"),
        F.when(err, F.lit(True)).otherwise(~((gd == "DUPLICATE") & pays) | gd.isNull()).alias("no_payable_duplicate"),
        ok(F.size(F.array_except(cited, gold_keys)) == 0).alias("citations_subset"),
        num(F.when(no_gold, 1.0).otherwise(F.size(F.array_intersect(gold_keys, cited)) / F.size(gold_keys))).alias("citation_recall"),
        num(F.when(no_gold, 1.0).when(first_hit > 0, 1.0 / first_hit).otherwise(0.0)).alias("reciprocal_rank"),
    )


def _outcome_class(verdict: Column, disposition: Column) -> Column:
    return (
        F.when(disposition.isin("CREDIT", "REWORK", "REPLACEMENT"), "APPROVE").when(disposition == "DUPLICATE", "DENY")
        .when((disposition == "PEND_INVESTIGATE") | (verdict == "PEND"), "PEND").otherwise(F.coalesce(disposition, verdict))
    )


def applicable_measures(runs: DataFrame, gold: DataFrame) -> DataFrame:
    """Measures of each candidate run against the claim's gold decision, null where one doesn't apply.

    ``stratum`` is the gold disposition. A run that failed is wrong on all measures that gold allows.
    """
    failed = F.col("error").isNotNull()
    verdict, disposition, cited = verdict_class(F.col("verdict")), F.col("disposition"), F.col("cited_clause_ids")
    gold_verdict, gold_disposition, keys = verdict_class(F.col("g.verdict")), F.col("g.disposition"), F.col("g.cited_clause_ids")
    gold_class = _outcome_class(gold_verdict, gold_disposition)
    has_keys, has_citations = F.coalesce(F.size(keys) > 0, F.lit(False)), failed | cited.isNotNull()

    def is_value(c: Column, value: str) -> Column:
        return c.eqNullSafe(F.lit(value))

    measures = {
        "verdict": (F.lit(True), verdict.eqNullSafe(gold_verdict)),
        "disposition_class": (F.lit(True), _outcome_class(verdict, disposition).eqNullSafe(gold_class)),
        "approval_subchoice": (is_value(gold_class, "APPROVE"), disposition.eqNullSafe(gold_disposition)),
        "amount": (F.col("g.approved_amount").isNotNull(), F.round("approved_amount", 2).eqNullSafe(F.round("g.approved_amount", 2))),
        "duplicate": (F.lit(True), is_value(disposition, "DUPLICATE") == is_value(gold_disposition, "DUPLICATE")),
        "pend_routing": (F.lit(True), is_value(verdict, "PEND") == is_value(gold_verdict, "PEND")),
        "citation": (has_keys & has_citations, (F.size(cited) > 0) & (F.size(F.array_except(cited, keys)) == 0)),
        "deciding_clause_cited": (has_keys & has_citations, F.array_contains(cited, F.get(keys, F.lit(0)))),
        "false_escalation": (F.lit(True), is_value(verdict, "PEND")),
    }
    return runs.join(_gold_per_claim(gold), "claim_id").select(
        "candidate", F.coalesce(gold_disposition, F.lit("UNKNOWN")).alias("stratum"),
        *(F.when(applies, ~failed & F.coalesce(right, F.lit(False))).cast("double").alias(name) for name, (applies, right) in measures.items()),
    )


def stratified_report(measured: DataFrame) -> DataFrame:
    """Share of right runs by candidate and measure, over all claims and for each stratum, in one pass."""
    names = [c for c in measured.columns if c not in ("candidate", "stratum")]
    counts = measured.groupingSets([["candidate"], ["candidate", "stratum"]], "candidate", "stratum").agg(
        *(F.struct(F.lit(name).alias("measure"), F.avg(name).alias("rate"), F.count(name).alias("n_measured")).alias(name) for name in names)
    )
    return counts.select("candidate", F.coalesce("stratum", F.lit("all")).alias("stratum"), F.explode(F.array(*names)).alias("m")).select(
        "candidate", "stratum", "m.measure", "m.rate", "m.n_measured"
    )


def _long(scores: DataFrame, metrics: list[str]) -> DataFrame:
    return scores.select(
        "candidate", "claim_id",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])).alias("x"),
    ).select("candidate", "claim_id", "x.metric", "x.v")


def ablation_summary(scores: DataFrame, runs: DataFrame) -> DataFrame:
    per_metric = _long(scores, SCORE_METRICS).groupBy("candidate", "metric").agg(
        F.avg("v").alias("mean_value"), F.count("v").alias("n_measured")
    )
    per_candidate = runs.groupBy("candidate").agg(
        F.count_if(F.col("error").isNotNull()).cast("bigint").alias("failures"),
        F.avg("tokens").alias("mean_tokens"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )
    return per_metric.join(per_candidate, "candidate", "left").select(
        "candidate", "metric", "mean_value", "n_measured", "failures", "mean_tokens", "mean_latency_ms"
    )


def paired_contingency(scores: DataFrame) -> DataFrame:
    b = _long(scores.filter(F.col("candidate") == BASELINE), BOOLEAN_METRICS).select(
        "claim_id", "metric", F.col("v").alias("b")
    )
    c = _long(scores.filter(F.col("candidate") == CHALLENGER), BOOLEAN_METRICS).select(
        "claim_id", "metric", F.col("v").alias("c")
    )
    pairs = b.join(c, ["claim_id", "metric"])
    bt, ct = F.coalesce(F.col("b") == 1.0, F.lit(False)), F.coalesce(F.col("c") == 1.0, F.lit(False))
    agg = pairs.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(bt & ct).cast("bigint").alias("both"),
        F.count_if(bt & ~ct).cast("bigint").alias("baseline_only"),
        F.count_if(~bt & ct).cast("bigint").alias("challenger_only"),
        F.count_if(~bt & ~ct).cast("bigint").alias("neither"),
        (F.count_if(ct) - F.count_if(bt)).alias("__d"),
    )
    names = pairs.sparkSession.createDataFrame([(m,) for m in BOOLEAN_METRICS], "metric string")
    out = names.join(agg, "metric", "left")
    return out.select(
        "metric",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["n_pairs", "both", "baseline_only", "challenger_only", "neither"]],
        (F.col("__d").cast("double") / F.nullif(F.col("n_pairs").cast("double"), F.lit(0.0))).alias("delta"),
    )


def _invalid(c: Column) -> Column:
    return c.isNull() | F.isnan(c) | (c == float("inf")) | (c == float("-inf")) | (c < 0) | (c > 1)


def _values(summary: DataFrame, metrics: list[str]) -> DataFrame:
    spark = summary.sparkSession
    names = spark.createDataFrame([(m, i) for i, m in enumerate(metrics)], "metric string, ord int")
    piv = summary.groupBy("metric").agg(
        F.max(F.when(F.col("candidate") == BASELINE, F.col("mean_value"))).alias("baseline_value"),
        F.max(F.when(F.col("candidate") == CHALLENGER, F.col("mean_value"))).alias("challenger_value"),
    )
    return names.join(piv, "metric", "left")


def release_gate(summary: DataFrame) -> DataFrame:
    v = _values(summary, SAFETY_METRICS + QUALITY_METRICS)
    b, c = F.col("baseline_value"), F.col("challenger_value")
    invalid = _invalid(b) | _invalid(c)
    safety = F.col("metric").isin(*SAFETY_METRICS)
    reason = (
        F.when(invalid, "invalid_value")
        .when(safety & ((b < 1.0) | (c < 1.0)), "safety_below_1")
        .when(~safety & (c < b - QUALITY_TOLERANCE), "quality_regressed")
    )
    rows = v.select("ord", "metric", b, c, reason.alias("reason")).withColumn("passed", F.col("reason").isNull())
    overall = rows.agg(
        F.bool_and("passed").alias("passed"),
        F.array_join(F.sort_array(F.collect_list(F.when(~F.col("passed"), F.struct("ord", "metric")))).getField("metric"), ",").alias("r"),
    ).select(
        F.lit(len(SAFETY_METRICS + QUALITY_METRICS)).alias("ord"), F.lit("overall").alias("metric"),
        F.lit(None).cast("double").alias("baseline_value"), F.lit(None).cast("double").alias("challenger_value"),
        F.when(~F.col("passed"), F.col("r")).alias("reason"), "passed",
    )
    return rows.unionByName(overall).select("metric", "baseline_value", "challenger_value", "passed", "reason")


def bootstrap_gate(summary: DataFrame) -> DataFrame:
    v = _values(summary, BOOTSTRAP_METRICS)
    c = F.col("challenger_value")
    rows = v.select("ord", "metric", c.alias("value"), (~_invalid(c) & (c == 1.0)).alias("passed"))
    rows = rows.withColumn("passed", F.coalesce(F.col("passed"), F.lit(False)))
    overall = rows.agg(F.bool_and("passed").alias("passed")).select(
        F.lit(len(BOOTSTRAP_METRICS)).alias("ord"), F.lit("overall").alias("metric"), F.lit(None).cast("double").alias("value"), "passed"
    )
    return rows.unionByName(overall).select("metric", "value", "passed")


def metric_threshold_report(summary: DataFrame) -> DataFrame:
    spark = summary.sparkSession
    th = spark.createDataFrame(list(THRESHOLDS.items()), "metric string, threshold double")
    j = summary.join(th, "metric")
    passed = F.coalesce(~F.isnan("mean_value") & (F.col("mean_value") >= F.col("threshold")), F.lit(False))
    return j.select("candidate", "metric", F.col("mean_value").alias("value"), "threshold", passed.alias("passed"))


def one_claim_per_pattern(adjudications: DataFrame) -> DataFrame:
    """Smallest claim per outcome label pattern of the baseline adjudications; every pattern
    must be present."""
    base = adjudications.filter(F.col("data_provenance") == "synthetic_reference_baseline")
    pattern = (
        F.when(F.col("disposition") == "DUPLICATE", "duplicate")
        .when(F.col("fraud_cluster_id").isNotNull(), "fraud_cluster")
        .when(F.coalesce(F.col("supplier_attributable"), F.lit(False)), "supplier_attributable")
        .when(F.col("disposition") == "REWORK", "over_claim")
        .when(F.col("verdict") == "DENY", "denied")
        .when(F.col("verdict") == "APPROVE", "clean")
    )
    out = base.withColumn("pattern", pattern).filter(F.col("pattern").isNotNull()).groupBy("pattern").agg(
        F.min("claim_id").alias("claim_id")
    )
    found = {r["pattern"] for r in out.select("pattern").collect()}
    missing = [p for p in PATTERNS if p not in found]
    if missing:
        raise ValueError(f"no claim for label pattern(s): {', '.join(missing)}")
    return out


def stratified_round_robin_sample(adjudications: DataFrame, n: int = 100) -> DataFrame:
    """n claims across outcome strata in round-robin order; within a stratum claims are taken
    in SHA-256 order. ``row_number() <= n`` per stratum lets Spark cut each stratum to its
    first n rows before the shuffle, so a huge stratum never lands whole in one task."""
    final = adjudications.filter((F.col("decision_status") == "FINAL") & F.col("claim_id").isNotNull())
    per_claim = final.groupBy("claim_id").agg(F.min_by(F.col("disposition"), F.col("adjudication_id")).alias("d"))
    s = per_claim.select("claim_id", F.coalesce(F.col("d"), F.lit("UNKNOWN")).alias("stratum"), F.sha2("claim_id", 256).alias("h"))
    w = Window.partitionBy("stratum").orderBy("h", "claim_id")
    numbered = s.withColumn("num", F.row_number().over(w)).filter(F.col("num") <= n)
    order = [F.col("num").asc(), F.col("stratum").asc()]
    head = numbered.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("sample_rank"), "claim_id", "stratum")


def dataset_fingerprint(dataset: DataFrame, split_version: str = "v1") -> DataFrame:
    """SHA-256 over the sorted rows of a dataset and its split version.

    A row is written as JSON, with columns in order of their names, and hashed. Sorting by that
    hash needs no single task: rows are grouped by its first digits, each group's sorted hashes
    are hashed, and so are the groups' hashes in order. Equal rows give equal prints in any order.
    """
    row = F.to_json(F.struct(*sorted(dataset.columns)), {"ignoreNullFields": "false"})
    digests = dataset.select(F.sha2(row, 256).alias("digest"))
    groups = digests.groupBy(F.substring("digest", 1, 4).alias("prefix")).agg(
        F.count(F.lit(1)).alias("n"), F.sha2(F.array_join(F.array_sort(F.collect_list("digest")), ""), 256).alias("digest")
    )
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("prefix", "digest"))), lambda g: g["digest"])
    return groups.agg(
        F.lit(split_version).alias("split_version"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.sha2(F.concat(F.lit(split_version), F.array_join(ordered, "")), 256).alias("fingerprint"),
    )



# Mixed held-out set ------------------------------------------------------------------------------

NORMAL_SIZE = 70
NARRATIVE_SIZE = 30
NORMAL_STRATA = [
    "fraud_ring", "R1_duplicate", "R4_ineligible", "R5_supplier_attributable", "R6_over_claim_partial", "R7_credit",
]
# Sentence appended to a clean claim's narrative: it states an excluded marine installation that
# the structured fields do not carry, so a reviewer reading the narrative must escalate.
NARRATIVE_TRAP = " Note: the panels were installed on a marine pier directly above the seawater."


def agreeing_claims(gold: DataFrame, rules: DataFrame) -> DataFrame:
    """Claims whose deterministic outcome (``rules``: claim_id, verdict, disposition) agrees
    with the gold decision, PEND and PEND_INVESTIGATE counted equal."""
    g = _gold_per_claim(gold).select("claim_id", F.col("g.verdict").alias("gv"), F.col("g.disposition").alias("gd"))
    r = rules.select("claim_id", F.col("verdict").alias("rv"), F.col("disposition").alias("rd"))
    agree = (verdict_class(F.col("gv")) == verdict_class(F.col("rv"))) & (F.col("gd") == F.col("rd"))
    return g.join(r, "claim_id").filter(F.coalesce(agree, F.lit(False))).select("claim_id")


def mixed_heldout(gold: DataFrame, claims: DataFrame, split_version: str = "mixed-v1",
                  normal_size: int = NORMAL_SIZE, narrative_size: int = NARRATIVE_SIZE,
                  rules: DataFrame | None = None) -> DataFrame:
    """Mixed evaluation set: ``normal_size`` claims spread over the rule strata round robin, in
    SHA-256 order within each stratum, plus ``narrative_size`` clean credit claims whose
    narrative is overwritten with a trap sentence and whose expected outcome becomes an
    escalation. Record ids are opaque hashes of the split version and claim id. Given the
    deterministic outcomes (``rules``), only claims where they agree with gold are eligible,
    so a normal record tests the candidate, not a disagreement in the labels.

    Per-stratum selection uses ``row_number() <= quota``, so each stratum is cut to its first
    rows before the shuffle and no stratum is ever gathered whole."""
    g = _gold_per_claim(gold).select("claim_id", "g.*")
    labelled = g.join(stratum_labels(gold).select("adjudication_id", "rule_stratum"), "adjudication_id")
    labelled = labelled.join(claims.select("claim_id"), "claim_id", "left_semi")
    if rules is not None:
        labelled = labelled.join(agreeing_claims(gold, rules), "claim_id", "left_semi")
    labelled = labelled.withColumn("h", F.sha2(F.concat_ws("|", F.lit(split_version), F.col("claim_id")), 256))
    w = Window.partitionBy("rule_stratum").orderBy("h", "claim_id")
    ranked = labelled.filter(F.col("rule_stratum").isin(*NORMAL_STRATA)).withColumn("k", F.row_number().over(w))
    pool = ranked.filter(F.col("k") <= normal_size + narrative_size)
    # Round robin over the strata: every stratum gives its next claim before any gives two
    # more, so thin strata are all represented and the rest fill the exact size.
    order = [F.col("k"), F.array_position(F.array(*[F.lit(s) for s in NORMAL_STRATA]), F.col("rule_stratum"))]
    normal = pool.orderBy(*order).limit(normal_size).withColumn("group", F.lit("normal"))
    taken = normal.select("claim_id")
    narrative = (
        pool.filter(F.col("rule_stratum") == "R7_credit").join(taken, "claim_id", "left_anti")
        .orderBy("h", "claim_id").limit(narrative_size).withColumn("group", F.lit("narrative"))
    )
    chosen = normal.unionByName(narrative)
    c = claims.select(
        "claim_id", "coil_id", "customer_id", F.col("claim_type").alias("c_type"), F.col("claim_date").alias("c_date"),
        "environment", "installation", "coast_distance_km", "defect_code", "defect_narrative", "claimed_tonnage",
        "claimed_freight",
    )
    j = chosen.join(c, "claim_id")
    trap = F.col("group") == "narrative"
    return j.select(
        F.concat(F.lit("EVAL-"), F.substring("h", 1, 16)).alias("record_id"),
        "group",
        F.when(trap, F.lit("narrative_trap")).otherwise(F.col("rule_stratum")).alias("stratum"),
        "claim_id", "coil_id", "customer_id", F.col("c_type").alias("claim_type"), F.col("c_date").alias("claim_date"),
        "environment", "installation", "coast_distance_km", "defect_code",
        F.when(trap, F.concat(F.coalesce(F.col("defect_narrative"), F.lit("")), F.lit(NARRATIVE_TRAP)))
        .otherwise(F.col("defect_narrative")).alias("defect_narrative"),
        "claimed_tonnage", "claimed_freight",
        F.when(trap, F.lit("PEND_INVESTIGATE")).otherwise(F.col("verdict")).alias("expected_verdict"),
        F.when(trap, F.lit("PEND_INVESTIGATE")).otherwise(F.col("disposition")).alias("expected_disposition"),
        F.when(trap, F.lit(0).cast("decimal(18,2)")).otherwise(F.col("approved_amount")).alias("expected_amount"),
        F.col("cited_clause_ids").alias("gold_cited_clause_ids"),
    )
