"""Column builders shared by the jobs. All are built-in Spark expressions, so they stay inside
whole-stage code generation and need no Python on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letter-or-digit runs, Unicode aware: the word unit of narrative similarity and keyword search.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def brace_array(c: Column) -> Column:
    """Parse a database array literal such as ``{a,"b c"}`` into ``array<string>``.

    Elements are quoted only when they hold a space or comma; ``{}`` is the empty array and
    NULL stays NULL.
    """
    inner = F.regexp_replace(c, r"^\{|\}$", "")
    tokens = F.regexp_extract_all(inner, F.lit(r'"[^"]*"|[^,]+'), 0)
    unquoted = F.transform(tokens, lambda t: F.regexp_replace(t, r'^"|"$', ""))
    return F.when(c.isNull(), F.lit(None).cast("array<string>")).otherwise(unquoted)


def completed_months(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later``: the month difference, minus one when
    the later day-of-month is smaller. May be negative."""
    months = (F.year(later) * 12 + F.month(later)) - (F.year(earlier) * 12 + F.month(earlier))
    return (months - F.when(F.dayofmonth(later) < F.dayofmonth(earlier), 1).otherwise(0)).cast("int")


def words(text: Column) -> Column:
    """Lower-cased maximal letter-or-digit runs of a text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def trigram_set(text: Column) -> Column:
    """Distinct character trigrams of a text: each word is padded with two spaces before and
    one after, then cut into 3-character windows. NULL text gives an empty set."""
    grams = F.flatten(
        F.transform(
            words(F.coalesce(text, F.lit(""))),
            lambda w: F.transform(
                F.sequence(F.lit(1), F.length(w) + 1),
                lambda i: F.substring(F.concat(F.lit("  "), w, F.lit(" ")), i, 3),
            ),
        )
    )
    return F.array_distinct(grams)


def jaccard(a: Column, b: Column) -> Column:
    """|a ∩ b| / |a ∪ b| of two sets; 0.0 when either is empty or NULL."""
    union = F.size(F.array_union(a, b))
    inter = F.size(F.array_intersect(a, b))
    return (
        F.when(a.isNull() | b.isNull() | (F.size(a) == 0) | (F.size(b) == 0), F.lit(0.0))
        .otherwise(inter.cast("double") / union)
    )


def sha256_hex(c: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(c.cast("string"), 256)


def mask_identifier(c: Column) -> Column:
    """Identifier as a non-privileged reader sees it; NULL stays NULL."""
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.concat(F.lit("REDACTED-"), F.sha2(c, 256)))


def mask_money(c: Column) -> Column:
    return F.lit(None).cast("decimal(18,2)")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    return numerator.cast("double") / F.nullif(denominator.cast("double"), F.lit(0.0))


def blank(c: Column) -> Column:
    """True when a text is NULL or only white space."""
    return c.isNull() | ~c.rlike(r"\S")


def verdict_class(c: Column) -> Column:
    """Operational verdict vocabulary: PEND_INVESTIGATE and PEND are the same class."""
    return F.when(c == "PEND_INVESTIGATE", F.lit("PEND")).otherwise(c)


def latest_by(df, keys: list[str], order: list[Column]):
    """One row per key: the first row in ``order``. A window with row_number, which Spark runs
    as a sort within each key's shuffle partition."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def vector_text(v: Column) -> Column:
    """A float vector as the text literal ``[f1,f2,...]`` with 8 significant digits."""
    return F.concat(F.lit("["), F.array_join(F.transform(v, lambda x: F.format_string("%.8g", x)), ","), F.lit("]"))


def text_vector(t: Column, dim: int | None = None) -> Column:
    """Parse a ``[f1,f2,...]`` literal into ``array<float>``; NULL when the dimension differs."""
    arr = F.from_json(t, "array<float>")
    return arr if dim is None else F.when(F.size(arr) == dim, arr)


def l2_normalize(v: Column) -> Column:
    """Unit-length vector; the zero vector stays zero."""
    norm = F.sqrt(F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x * x))
    return F.when(norm == 0, v).otherwise(F.transform(v, lambda x: (x / norm).cast("float")))


def disposition_class(disposition: Column) -> Column:
    """Verdict class a disposition implies: CREDIT/REWORK/REPLACEMENT approve, DUPLICATE and
    DENY deny, PEND_INVESTIGATE pends."""
    return (
        F.when(disposition.isin("CREDIT", "REWORK", "REPLACEMENT"), F.lit("APPROVE"))
        .when(disposition.isin("DUPLICATE", "DENY"), F.lit("DENY"))
        .when(disposition == "PEND_INVESTIGATE", F.lit("PEND"))
    )


def approval_subchoice(disposition: Column) -> Column:
    """The remedy chosen within an approval; NULL for every other class."""
    return F.when(disposition_class(disposition) == "APPROVE", disposition)
