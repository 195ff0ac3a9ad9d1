"""Keyed tables rewrite only what a merge touches, and show whole merges only."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlake.operators.evaluate import valid_versions

SCHEMA = StructType().add("id", "string").add("n", "integer")


def _upsert(known, new):
    return known.join(new, "id", "left_anti").unionByName(new.filter(F.col("n").isNotNull()))


def _state(table):
    return {r.id: r.n for r in table.read().collect()}


def test_valid_versions_carry_the_last_version_forward(spark):
    history = spark.createDataFrame(
        [("A", "v1", 1, 5), ("A", "v5", 5, 9), ("B", "w3", 3, None)], "k string, v string, __START_AT long, __END_AT long"
    )
    events = spark.createDataFrame(
        [("A", 0), ("A", 1), ("A", 4), ("A", 5), ("A", 9), ("B", 100), ("C", 1), (None, 1)], "k string, __START_AT long"
    )
    found = {(r.k, r["__START_AT"]): r.version.v for r in valid_versions(events, history, "k").collect()}
    assert found == {("A", 1): "v1", ("A", 4): "v1", ("A", 5): "v5", ("B", 100): "w3"}
