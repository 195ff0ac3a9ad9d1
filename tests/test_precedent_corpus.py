"""A refresh of the precedent corpus embeds and rewrites only what changed."""

import datetime as dt

from claimlake.operators import precedents
from claimlake.sources.tables import schema_of


def test_delivered_vectors_are_of_one_model(spark):
    rows = [("h1", "v1", [1.0]), ("h1", "v2", [2.0]), ("h1", "v2", [2.0]), ("h2", "v1", [3.0]), ("h3", "v2", None)]
    vectors = spark.createDataFrame(rows, schema_of("narrative_embeddings"))
    asked = spark.createDataFrame([("h1", "x"), ("h2", "y"), ("h3", "z")], "narrative_sha256 string, defect_narrative string")
    found = precedents.delivered_vectors(vectors, "v2")(asked).collect()
    assert [(r.narrative_sha256, r.embedding) for r in found] == [("h1", [2.0])]
