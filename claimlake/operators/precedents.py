"""The precedent corpus: final claims with the vectors of their narratives, kept up to date in part.

A refresh finds the claims whose row or vector is out of date, gets vectors only for narratives that
need one, and merges these changes. Everything else stays as it was published.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.keyed import KeyedTable
from .retrieval import CORPUS_COLUMNS, Embedder

#: Gives vectors (narrative_sha256, embedding) for narratives (narrative_sha256, defect_narrative).
VectorSource = Callable[[DataFrame], DataFrame]
#: The model whose vectors the embedding service delivers now.
DELIVERED_MODEL = "narrative-embed/v2/l2/32"


def delivered_vectors(vectors: DataFrame, provenance: str) -> VectorSource:
    """Vectors that an embedding service delivered as a table; narratives it hasn't embedded have none."""
    chosen = vectors.filter((F.col("embedding_provenance") == provenance) & F.col("embedding").isNotNull())
    chosen = chosen.select("narrative_sha256", "embedding").dropDuplicates(["narrative_sha256"])
    return lambda narratives: narratives.select("narrative_sha256").join(chosen, "narrative_sha256")


def computed_vectors(embed: Embedder) -> VectorSource:
    return lambda narratives: narratives.select("narrative_sha256", embed(F.col("defect_narrative")).alias("embedding"))


def corpus_changes(inputs: DataFrame, published: DataFrame, vectors: VectorSource, provenance: str) -> DataFrame:
    """The rows to change in the published corpus, with their ``action``.

    ``insert`` and ``update`` rows are complete. ``delete`` rows have only a claim_id: the claim is no
    longer final, or gone. Claims whose narrative has no vector yet stay out of the corpus until a later
    refresh finds one: ``withdraw`` if an outdated row is published, else ``wait``. A published vector is used again if the narrative and the
    provenance are the same.
    """
    now = inputs.select("claim_id", F.struct(*CORPUS_COLUMNS).alias("new"))
    before = published.select(
        "claim_id", F.struct(*CORPUS_COLUMNS).alias("old"),
        F.when(F.col("embedding_provenance") == provenance, F.struct("embedding", "embedded_at", "narrative_sha256")).alias("kept"),
    )
    both = now.join(before, "claim_id", "full_outer")
    reusable = F.coalesce(
        F.col("kept.embedding").isNotNull() & (F.col("kept.narrative_sha256") == F.col("new.narrative_sha256")), F.lit(False)
    )
    changed = both.filter(~(F.col("new").eqNullSafe(F.col("old")) & reusable)).withColumn("reusable", reusable)
    needed = changed.filter(F.col("new").isNotNull() & ~F.col("reusable")).select("new.narrative_sha256", "new.defect_narrative")
    found = vectors(needed.dropDuplicates(["narrative_sha256"])).select(
        F.col("narrative_sha256").alias("found_sha256"), F.col("embedding").alias("found")
    )
    looked_up = F.when(~F.col("reusable"), F.col("new.narrative_sha256")) == F.col("found_sha256")
    filled = changed.join(found, looked_up, "left").withColumn(
        "embedding", F.when(F.col("reusable"), F.col("kept.embedding")).otherwise(F.col("found"))
    )
    action = (
        F.when(F.col("new").isNull(), "delete")
        .when(F.col("old").isNull(), F.when(F.col("embedding").isNull(), "wait").otherwise("insert"))
        .otherwise(F.when(F.col("embedding").isNull(), "withdraw").otherwise("update"))
    )
    return filled.select(
        "claim_id", *[F.col(f"new.{c}").alias(c) for c in CORPUS_COLUMNS if c != "claim_id"], "embedding",
        F.lit(provenance).alias("embedding_provenance"),
        F.when(F.col("reusable"), F.col("kept.embedded_at")).otherwise(F.current_timestamp()).alias("embedded_at"),
        action.alias("action"), F.col("reusable").alias("embedding_reused"),
    )


def refresh_corpus(corpus: KeyedTable, inputs: DataFrame, vectors: VectorSource, provenance: str, scratch: str) -> DataFrame:
    """Bring the corpus up to date and return what changed, as written to the new folder ``scratch``."""
    spark = corpus.spark
    corpus_changes(inputs, corpus.read(), vectors, provenance).write.parquet(scratch)
    changes = spark.read.parquet(scratch)

    def apply(known: DataFrame, new: DataFrame) -> DataFrame:
        rows = new.filter(F.col("action").isin("insert", "update")).select(*known.columns)
        return known.join(new, "claim_id", "left_anti").unionByName(rows)

    corpus.merge(changes.filter("action != 'wait'"), apply)
    return changes
