"""Secrets in texts, with multipart credentials linked by place.

Some strings are secrets by their own form: assignments to names such as
``password``, access identifiers and long hexadecimal keys.  Others are weak
candidates: a string of 40 mixed characters or the address of a service means
little alone.  They count only when the other part of a credential, an access
identifier, stands within the same scope.

Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sinks.tables import write_version
from tillbook.sources.tables import read_table

# kind, pattern, group that must reach the least length, least length
STRONG = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
WEAK = (
    ("key_part", r"(?<![A-Za-z0-9/+])(?=[A-Za-z0-9/+]*[A-Z])(?=[A-Za-z0-9/+]*[a-z])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", 0, 40),
    ("endpoint", r"(?:https?|s3|ftps?|postgres|mysql|mongodb)://[^\s\"'<>]+", 0, 8),
)
KINDS = [k for k, *_ in STRONG + WEAK]
SCOPE = 400   # characters between the parts of one credential, at most


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches as ``(start, kind_no, end)`` in code points, found leftmost and
    without overlap.  The text between matches gives their places."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.zip_with(F.zip_with(F.slice(between, 1, F.size(found)), found,
                                  lambda b, m: F.struct(F.length(b).alias("gap"), F.length(m).alias("n"))),
                       value, lambda p, v: F.struct(p["gap"].alias("gap"), p["n"].alias("n"), F.length(v).alias("v")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    placed = F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + p["gap"] + p["n"]).alias("at"),
            F.when(p["v"] >= least, F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + p["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                (acc["at"] + p["gap"] + p["n"]).alias("end"))))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(none)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 scope: int = SCOPE) -> DataFrame:
    """``(id, strong, linked)`` for each row of ``docs``: two arrays of
    ``(start, kind, end)``, in code points, end exclusive.  ``kind`` counts
    from 0 in the order of ``KINDS``.

    ``strong`` holds what is a secret by itself.  ``linked`` holds the weak
    candidates that have a complementary part, no more than ``scope``
    characters away, in the same text: a key part needs an access identifier,
    an endpoint an access identifier or an assignment.  Null texts count as
    empty; repeated rows and null ids each keep their row.  Other columns are
    ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text"),
                        F.sort_array(F.concat(*(_spans(text, *k) for k in STRONG))).alias("strong"),
                        F.concat(*(_spans(text, *k) for k in WEAK)).alias("weak"))
    found = write_version(found, "secret_spans")
    linked = _linked(found, scope)
    return (found.join(linked, found["id"].eqNullSafe(linked["of"]) & (found["text"] == linked["in"]), "left")
            .select(F.col("id").alias(id_col), "strong",
                    F.coalesce("linked", F.array().cast(found.schema["weak"].dataType)).alias("linked")))


def _linked(found: DataFrame, scope: int) -> DataFrame:
    """Interval join of weak candidates and their complementary parts.  Places
    are cut into bins as wide as the scope, and a candidate stands in every bin
    that it touches, so that it meets only parts near it; a semi join keeps it
    once a bin, however many parts there are."""
    both = found.where((F.size("weak") > 0) & (F.size("strong") > 0)).distinct()
    weak = both.select("id", "text", F.explode("weak").alias("span")).select(
        F.col("id").alias("of"), F.col("text").alias("in"), "span",
        F.explode(F.sequence(F.floor(F.col("span.start") / scope), F.floor(F.col("span.end") / scope))).alias("bin"))
    parts = both.select("id", "text", F.explode("strong").alias("part")).where(
        F.col("part.kind") <= KINDS.index("access")).withColumn("near", F.explode(F.sequence(
            F.floor((F.col("part.start") - scope) / scope), F.floor((F.col("part.end") + scope) / scope))))
    gap = F.greatest(F.col("part.start") - F.col("span.end"), F.col("span.start") - F.col("part.end"))
    kinds = (F.col("part.kind") == KINDS.index("access")) | (F.col("span.kind") == KINDS.index("endpoint"))
    hits = weak.join(parts, F.col("of").eqNullSafe(F.col("id")) & (F.col("in") == F.col("text"))
                     & (F.col("bin") == F.col("near")) & (gap <= scope) & kinds, "left_semi")
    return hits.groupBy("of", "in").agg(F.sort_array(F.collect_set("span")).alias("linked"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k, *_ in STRONG),
        F.sha2(_listed(F.col("strong")), 256).alias("base_sha256"),
        _listed(F.sort_array(F.concat("strong", "linked"))).alias("spans"))
