"""The specification and warranty policy document, flattened into parameter and clause tables.

The policy is one JSON document per publication. Flattening is a handful of ``explode``s over
the parsed document, so it runs on executors like any other job; the results are bounded by
the size of one document, which is what makes broadcasting them to claim-sized joins safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RANGE = "struct<min:double,max:double>"

POLICY_SCHEMA = (
    "struct<"
    "specs:struct<regions:array<string>,entries:array<struct<"
    "grade:string,spec_edition:string,"
    f"chemistry:struct<carbon_pct:{_RANGE},manganese_pct:{_RANGE}>,"
    f"mechanical:struct<yield_mpa:{_RANGE},tensile_mpa:{_RANGE},elongation_pct:{_RANGE}>,"
    "gauge_tolerance_mm:double,width_tolerance_mm:double,min_coating_g_m2:double,"
    "coating_adhesion_required:boolean,clauses:map<string,string>>>>,"
    "warranties:struct<regions:array<string>,"
    "products:array<struct<product_line:string,coating_class:string,min_coating_g_m2:double>>,"
    "versions:array<struct<version:string,effective_from:string,effective_to:string,"
    "duration_months:int,full_coverage_months:int>>,"
    "coverage:struct<excluded_environments:array<string>,excluded_installations:array<string>,"
    "min_coast_distance_km:double,proration_method:string,freight_covered:boolean,freight_cap:double,"
    "clauses:map<string,string>>>"
    ">"
)

SPEC_COLUMNS = [
    "grade", "spec_edition", "region", "carbon_pct_min", "carbon_pct_max", "manganese_pct_min", "manganese_pct_max",
    "yield_mpa_min", "yield_mpa_max", "tensile_mpa_min", "tensile_mpa_max", "elongation_pct_min",
    "elongation_pct_max", "gauge_tolerance_mm", "width_tolerance_mm", "min_coating_g_m2",
    "coating_adhesion_required", "source_sha256",
]
SPEC_KEY = ["grade", "spec_edition", "region"]

WARRANTY_COLUMNS = [
    "product_line", "coating_class", "region", "version", "effective_from", "effective_to", "duration_months",
    "full_coverage_months", "min_coating_g_m2", "min_coast_distance_km", "excluded_environments",
    "excluded_installations", "proration_method", "freight_covered", "freight_cap", "source_sha256",
]
WARRANTY_KEY = ["product_line", "region", "version"]


def ranked_documents(documents: DataFrame) -> DataFrame:
    """Documents numbered by recency (1 = latest published), parsed, with the body's SHA-256."""
    from pyspark.sql import Window

    w = Window.orderBy(F.col("published_at").desc(), F.col("doc_id").desc())
    return documents.select(
        "doc_id",
        "published_at",
        F.row_number().over(w).alias("recency"),
        F.from_json("body", POLICY_SCHEMA).alias("doc"),
        F.sha2(F.col("body"), 256).alias("source_sha256"),
    )


def latest_document(documents: DataFrame, recency: int = 1) -> DataFrame:
    return ranked_documents(documents).filter(F.col("recency") == recency)


def spec_params(doc: DataFrame) -> DataFrame:
    """One row per spec entry and region of the document(s) given."""
    e = doc.select("source_sha256", F.explode("doc.specs.entries").alias("e"), F.col("doc.specs.regions").alias("regions"))
    e = e.select("source_sha256", "e", F.explode("regions").alias("region"))
    rng = {
        "carbon_pct": "e.chemistry.carbon_pct", "manganese_pct": "e.chemistry.manganese_pct",
        "yield_mpa": "e.mechanical.yield_mpa", "tensile_mpa": "e.mechanical.tensile_mpa",
        "elongation_pct": "e.mechanical.elongation_pct",
    }
    cols = [F.col("e.grade").alias("grade"), F.col("e.spec_edition").alias("spec_edition"), F.col("region")]
    for name, path in rng.items():
        cols += [F.col(f"{path}.min").alias(f"{name}_min"), F.col(f"{path}.max").alias(f"{name}_max")]
    cols += [
        F.col("e.gauge_tolerance_mm").alias("gauge_tolerance_mm"),
        F.col("e.width_tolerance_mm").alias("width_tolerance_mm"),
        F.col("e.min_coating_g_m2").alias("min_coating_g_m2"),
        F.col("e.coating_adhesion_required").alias("coating_adhesion_required"),
        F.col("source_sha256"),
    ]
    return e.select(*cols)


def warranty_terms(doc: DataFrame) -> DataFrame:
    """One row per warranty product × version × region."""
    w = doc.select("source_sha256", F.col("doc.warranties").alias("w"))
    w = w.select("source_sha256", "w", F.explode("w.products").alias("p"))
    w = w.select("source_sha256", "w", "p", F.explode("w.versions").alias("v"))
    w = w.select("source_sha256", "w", "p", "v", F.explode("w.regions").alias("region"))
    return w.select(
        F.col("p.product_line").alias("product_line"),
        F.col("p.coating_class").alias("coating_class"),
        "region",
        F.col("v.version").alias("version"),
        F.to_date("v.effective_from").alias("effective_from"),
        F.to_date("v.effective_to").alias("effective_to"),
        F.col("v.duration_months").alias("duration_months"),
        F.col("v.full_coverage_months").alias("full_coverage_months"),
        F.col("p.min_coating_g_m2").alias("min_coating_g_m2"),
        F.col("w.coverage.min_coast_distance_km").alias("min_coast_distance_km"),
        F.col("w.coverage.excluded_environments").alias("excluded_environments"),
        F.col("w.coverage.excluded_installations").alias("excluded_installations"),
        F.col("w.coverage.proration_method").alias("proration_method"),
        F.col("w.coverage.freight_covered").alias("freight_covered"),
        F.col("w.coverage.freight_cap").alias("freight_cap"),
        "source_sha256",
    )


def clauses(doc: DataFrame) -> DataFrame:
    """Citable clause rows of both corpora with their text hashes."""
    s = doc.select("source_sha256", F.explode("doc.specs.entries").alias("e"), F.col("doc.specs.regions").alias("regions"))
    s = s.select("source_sha256", "e", F.explode("regions").alias("region"))
    s = s.select("source_sha256", "e", "region", F.explode("e.clauses").alias("section_ref", "clause_text"))
    spec = s.select(
        F.concat_ws("/", F.col("e.grade"), F.col("region"), F.col("e.spec_edition"), F.col("section_ref")).alias(
            "citation_key"
        ),
        F.lit("spec").alias("corpus"),
        "section_ref",
        "clause_text",
        "source_sha256",
    )
    w = doc.select("source_sha256", F.col("doc.warranties").alias("w"))
    w = w.select("source_sha256", "w", F.explode("w.products").alias("p"))
    w = w.select("source_sha256", "w", "p", F.explode("w.versions").alias("v"))
    w = w.select("source_sha256", "w", "p", "v", F.explode("w.regions").alias("region"))
    w = w.select("source_sha256", "p", "v", "region", F.explode("w.coverage.clauses").alias("section_ref", "clause_text"))
    warranty = w.select(
        F.concat_ws("/", F.col("p.product_line"), F.col("region"), F.col("v.version"), F.col("section_ref")).alias(
            "citation_key"
        ),
        F.lit("warranty").alias("corpus"),
        "section_ref",
        "clause_text",
        "source_sha256",
    )
    both = spec.unionByName(warranty)
    return both.select(
        "citation_key", "corpus", "section_ref", "clause_text", F.sha2("clause_text", 256).alias("clause_sha256"),
        "source_sha256",
    )


def reconcile_plan(documents: DataFrame) -> DataFrame:
    """Upsert-and-reconcile plan from the previous to the latest document, per table row key.

    Rows only in the latest are inserts, only in the previous deletes (the reconcile step: a
    row whose source hash is not the latest document's is removed), in both with any
    non-hash column different updates, else unchanged.
    """
    latest = latest_document(documents, 1)
    previous = latest_document(documents, 2)

    def keyed(doc: DataFrame, side: str) -> DataFrame:
        spec = spec_params(doc)
        war = warranty_terms(doc)
        s = spec.select(
            F.lit("spec_params").alias("table_name"),
            F.concat_ws("/", *SPEC_KEY).alias("row_key"),
            F.to_json(F.struct(*[c for c in SPEC_COLUMNS if c != "source_sha256"])).alias(side),
        )
        w = war.select(
            F.lit("warranty_terms").alias("table_name"),
            F.concat_ws("/", *WARRANTY_KEY).alias("row_key"),
            F.to_json(F.struct(*[c for c in WARRANTY_COLUMNS if c != "source_sha256"])).alias(side),
        )
        return s.unionByName(w)

    both = keyed(latest, "new").join(keyed(previous, "old"), ["table_name", "row_key"], "full_outer")
    action = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(~F.col("new").eqNullSafe(F.col("old")), "update")
        .otherwise("unchanged")
    )
    return both.select("table_name", "row_key", action.alias("action"))


def apply_reconcile(existing: DataFrame, latest_rows: DataFrame, key: list[str]) -> DataFrame:
    """Upsert the latest document's rows into a parameter table, then reconcile to source:
    rows whose ``source_sha256`` is not the latest document's are deleted. Keys in both take
    the latest row; keys only in ``existing`` survive the upsert but fall to the reconcile."""
    latest_sha = latest_rows.select(F.col("source_sha256").alias("__sha")).distinct()
    upserted = existing.join(latest_rows.select(*key), key, "left_anti").unionByName(latest_rows.select(*existing.columns))
    return upserted.join(latest_sha, F.col("source_sha256") == F.col("__sha"), "left_semi")
