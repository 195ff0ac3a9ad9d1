"""Deterministic authorities: which policy governs a claim, whether the material conforms,
whether a warranty covers it, and what is payable.

All four run set-at-a-time. Policy tables come from one document and are broadcast after a
row-count check; the policy is resolved once per coil and the result joined to claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import completed_months
from ..functions.sizing import broadcast_checked
from ..sources.policy import SPEC_KEY
from .cdc import scd1_latest

# Properties checked against a specification range, in the order failures are reported.
RANGE_PROPERTIES = ["carbon_pct", "manganese_pct", "yield_mpa", "tensile_mpa", "elongation_pct"]
# Every property a material claim can fail on, in reporting order.
CONFORMANCE_ORDER = RANGE_PROPERTIES + ["gauge_mm", "width_mm", "coating_weight_g_m2", "coating_adhesion"]
# Failures that make an eligible material claim a replacement rather than a credit.
COATING_FAILURES = ["coating_adhesion", "coating_weight_g_m2"]

MATERIAL = "material_nonconformance"
WARRANTY = "coating_warranty"

POLICY_ROW_LIMIT = 100_000



def resolve_coil_policy(coils: DataFrame, specs: DataFrame, terms: DataFrame) -> DataFrame:
    """Per coil: the governing spec row and the warranty term in force at ship date.

    Specs join on (grade, spec_edition, region). Warranty terms are grouped per
    (product_line, region) into one array sorted by effective_from descending, broadcast, and
    the first term whose window holds the ship date is taken: the latest-starting term, with
    no fan-out and no second shuffle.
    """
    spec = specs.groupBy(*SPEC_KEY).agg(F.first(F.struct(*[c for c in specs.columns if c not in SPEC_KEY])).alias("spec"))
    spec = broadcast_checked(spec, POLICY_ROW_LIMIT, "spec parameters")
    term_cols = [c for c in terms.columns if c not in ("product_line", "region")]
    grouped = terms.groupBy("product_line", "region").agg(
        F.sort_array(
            F.collect_list(F.struct(F.col("effective_from").alias("__from"), F.col("version").alias("__v"), *term_cols)),
            asc=False,
        ).alias("terms")
    )
    grouped = broadcast_checked(grouped, POLICY_ROW_LIMIT, "warranty terms")
    c = coils.alias("coil")
    with_spec = c.join(spec, [c.grade == spec.grade, c.spec_edition == spec.spec_edition, c.region == spec.region], "left")
    with_spec = with_spec.select("coil.*", "spec")
    with_terms = with_spec.join(
        grouped.select(F.col("product_line").alias("__pl"), F.col("region").alias("__rg"), "terms"),
        (F.col("product_line") == F.col("__pl")) & (F.col("region") == F.col("__rg")),
        "left",
    )
    in_force = F.filter(
        F.col("terms"), lambda t: (t["effective_from"] <= F.col("ship_date")) & (F.col("ship_date") < t["effective_to"])
    )
    return with_terms.withColumn("warranty", F.try_element_at(in_force, F.lit(1))).drop("__pl", "__rg", "terms")


def claim_inputs(claims: DataFrame, coil_policy: DataFrame) -> DataFrame:
    """Claims with their coil (struct ``coil``), spec and warranty; coil NULL when unknown."""
    cp = coil_policy.select(
        F.col("coil_id").alias("__coil_id"),
        F.struct(*[F.col(c) for c in coil_policy.columns if c not in ("spec", "warranty")]).alias("coil"),
        "spec",
        "warranty",
    )
    return claims.join(cp, claims.coil_id == cp.__coil_id, "left").drop("__coil_id")


def policy_resolution(inputs: DataFrame) -> DataFrame:
    spec_key = F.concat_ws("/", F.col("coil.grade"), F.col("coil.region"), F.col("coil.spec_edition"))
    warranty_key = F.concat_ws("/", F.col("coil.product_line"), F.col("coil.region"), F.col("warranty.version"))
    return inputs.select(
        "claim_id",
        F.col("coil").isNotNull().alias("coil_found"),
        F.col("spec").isNotNull().alias("spec_found"),
        F.when(F.col("spec").isNotNull(), spec_key).alias("spec_key"),
        F.col("warranty").isNotNull().alias("warranty_found"),
        F.when(F.col("warranty").isNotNull(), warranty_key).alias("warranty_key"),
        F.col("warranty.duration_months").alias("duration_months"),
        F.col("warranty.full_coverage_months").alias("full_coverage_months"),
        F.col("warranty.freight_cap").alias("freight_cap"),
    )


def latest_certificates(certs: DataFrame, key: str = "coil_id") -> DataFrame:
    """Per coil (or heat) the certificate with the latest cert_date, ties to the greatest cert_id."""
    latest = scd1_latest(certs.filter(F.col(key).isNotNull()), key, ["cert_date", "cert_id"])
    return latest.select(key, F.struct(*[c for c in certs.columns if c != key]).alias("cert"))


def with_certificates(inputs: DataFrame, certs: DataFrame) -> DataFrame:
    """Claim inputs with the latest certificate of the claim's coil, if the coil is known.

    The join is on the claim's own coil id, like that with the coil, so claims stay where they are."""
    latest = latest_certificates(certs).select(F.col("coil_id").alias("__cert_coil"), F.col("cert").alias("__cert"))
    found = inputs.join(latest, F.col("coil_id") == F.col("__cert_coil"), "left")
    return found.withColumn("cert", F.when(F.col("coil").isNotNull(), F.col("__cert"))).drop("__cert_coil", "__cert")


def conformance_failures() -> F.Column:
    """Ordered failing properties of the coil/certificate pair against the spec; a NULL
    measurement or bound skips its check."""
    checks = []
    for p in RANGE_PROPERTIES:
        v, lo, hi = F.col(f"cert.{p}"), F.col(f"spec.{p}_min"), F.col(f"spec.{p}_max")
        checks.append(F.when((v < lo) | (v > hi), F.lit(p)))
    checks.append(
        F.when(F.abs(F.col("coil.gauge_mm") - F.col("coil.ordered_gauge_mm")) > F.col("spec.gauge_tolerance_mm"), F.lit("gauge_mm"))
    )
    checks.append(
        F.when(F.abs(F.col("coil.width_mm") - F.col("coil.ordered_width_mm")) > F.col("spec.width_tolerance_mm"), F.lit("width_mm"))
    )
    checks.append(F.when(F.col("coil.coating_weight_g_m2") < F.col("spec.min_coating_g_m2"), F.lit("coating_weight_g_m2")))
    checks.append(
        F.when(
            F.coalesce(F.col("spec.coating_adhesion_required"), F.lit(False)) & (F.col("cert.coating_adhesion_pass") == F.lit(False)),
            F.lit("coating_adhesion"),
        )
    )
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def missing_inputs() -> F.Column:
    """Ordered list of missing decision inputs of a claim."""
    return F.filter(
        F.array(
            F.when(F.col("coil").isNull(), F.lit("coil")),
            F.when(F.col("cert").isNull(), F.lit("certificate")),
            F.when(F.col("spec").isNull(), F.lit("spec")),
            F.when((F.col("claim_type") == WARRANTY) & F.col("warranty").isNull(), F.lit("warranty")),
        ),
        lambda x: x.isNotNull(),
    )


def material_conformance(inputs: DataFrame) -> DataFrame:
    have = inputs.filter(F.col("coil").isNotNull() & F.col("cert").isNotNull() & F.col("spec").isNotNull())
    return have.select(
        "claim_id",
        F.col("cert.cert_id").alias("cert_id"),
        (F.size(conformance_failures()) == 0).alias("conforms"),
        conformance_failures().alias("nonconforming_properties"),
    )


def material_inputs_missing(inputs: DataFrame) -> DataFrame:
    return inputs.select("claim_id", missing_inputs().alias("missing")).filter(F.size("missing") > 0)


def coverage_columns() -> dict[str, F.Column]:
    """Warranty coverage of a claim with resolved terms: elapsed months, exclusions, proration."""
    elapsed = completed_months(F.col("claim_date"), F.col("coil.ship_date"))
    duration, full = F.col("warranty.duration_months"), F.col("warranty.full_coverage_months")
    env, inst = F.col("environment"), F.col("installation")
    exclusions = F.filter(
        F.array(
            F.when(elapsed > duration, F.lit("duration_expired")),
            F.when(
                env.isNotNull() & F.coalesce(F.array_contains(F.col("warranty.excluded_environments"), env), F.lit(False)),
                F.concat(F.lit("environment:"), env),
            ),
            F.when(
                inst.isNotNull() & F.coalesce(F.array_contains(F.col("warranty.excluded_installations"), inst), F.lit(False)),
                F.concat(F.lit("installation:"), inst),
            ),
            F.when(
                F.col("coast_distance_km").isNotNull()
                & (F.col("coast_distance_km").cast("double") < F.col("warranty.min_coast_distance_km")),
                F.lit("coast_distance"),
            ),
        ),
        lambda x: x.isNotNull(),
    )
    remaining = (duration - elapsed).cast("decimal(38,18)") / (duration - full).cast("decimal(38,18)")
    proration = (
        F.when(elapsed <= full, F.lit(1.0))
        .when(duration == full, F.lit(0.0))
        .otherwise(F.greatest(F.lit(0.0), F.round(remaining, 6).cast("double")))
    )
    return {
        "elapsed_months": elapsed,
        "covered": F.size(exclusions) == 0,
        "exclusions_hit": exclusions,
        "proration_factor": proration,
    }


def warranty_coverage(inputs: DataFrame) -> DataFrame:
    cov = coverage_columns()
    scope = inputs.filter((F.col("claim_type") == WARRANTY) & F.col("warranty").isNotNull() & F.col("coil").isNotNull())
    return scope.select("claim_id", *[c.alias(n) for n, c in cov.items()])


def prorated(value: Column, factor: Column) -> Column:
    """Value times factor with all 11 digits; wider types would cut the product before it is rounded."""
    return value.cast("decimal(30,5)") * factor.cast("decimal(7,6)")


def settlement_columns() -> dict[str, F.Column]:
    """Authoritative settlement in exact decimals, rounded half-up to cents at the end."""
    freight = F.coalesce(F.col("claimed_freight"), F.lit(0).cast("decimal(18,2)"))
    cap = F.coalesce(F.col("warranty.freight_cap").cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
    is_warranty = F.col("claim_type") == WARRANTY
    cov = coverage_columns()
    proration = F.when(is_warranty, F.coalesce(cov["proration_factor"], F.lit(0.0))).otherwise(F.lit(1.0))
    claimed_t, shipped_t, price = F.col("claimed_tonnage"), F.col("coil.shipped_tonnage"), F.col("coil.unit_price")
    covered_t = F.least(claimed_t, shipped_t)
    material_value = covered_t * price
    freight_amount = F.when(is_warranty, F.lit(0).cast("decimal(18,2)")).otherwise(F.least(freight, cap))
    approved = F.when(
        is_warranty, prorated(material_value, proration)
    ).otherwise(material_value + freight_amount)
    claimed = claimed_t * price + freight
    approved_r = F.round(approved, 2).cast("decimal(18,2)")
    claimed_r = F.round(claimed, 2).cast("decimal(18,2)")
    return {
        "covered_tonnage": covered_t.cast("decimal(12,3)"),
        "freight_amount": freight_amount.cast("decimal(18,2)"),
        "approved_amount": approved_r,
        "claimed_amount": claimed_r,
        "over_claim_detected": (claimed_t > shipped_t) | (freight > cap),
        "is_partial": approved_r < claimed_r,
        "freight_covered": freight_amount > 0,
    }


def claim_settlement(inputs: DataFrame) -> DataFrame:
    scope = inputs.filter(
        F.col("coil").isNotNull()
        & F.col("claimed_tonnage").isNotNull()
        & F.col("coil.shipped_tonnage").isNotNull()
        & F.col("coil.unit_price").isNotNull()
    )
    return scope.select("claim_id", *[c.alias(n) for n, c in settlement_columns().items()])
