"""Connected components of a link table, computed by joins and grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.session import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """Label every vertex of ``links`` (columns ``a`` and ``b``) with the
    smallest vertex it can reach.

    Alternates two steps until nothing changes: every vertex connects its
    larger neighbours to its smallest one, then its smaller neighbours to the
    smallest. Each step is a grouped minimum and a join, so a vertex with very
    many links is never gathered in one place, and the number of rounds grows
    with the logarithm of the longest path. Self links and links with a null
    end are ignored. Returns ``id`` and ``component``; vertices that link to
    nothing are absent.
    """
    a, b = F.col("a"), F.col("b")
    edges = (links.where(a != b)
             .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    edges, before = _staged(edges)
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        low = both.groupBy("u").agg(F.min("v").alias("low")).select(
            "u", F.least("u", "low").alias("low"))
        star = (both.where("v > u").join(low, "u")
                .select(F.col("v").alias("a"), F.col("low").alias("b")).distinct())
        low = star.groupBy("a").agg(F.min("b").alias("low"))
        star = (star.join(low, "a")
                .select(F.explode(F.array(
                    F.struct("a", F.col("low").alias("b")),
                    F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                .select("e.a", "e.b").where("a != b").distinct())
        edges, now = _staged(star)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _staged(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The written edges and a fingerprint of the set."""
    edges = stage_table(edges, "links")
    h = F.xxhash64("a", "b")
    return edges, tuple(edges.agg(F.count("*"), F.bit_xor(h), F.sum(h.bitwiseAND(0xFFFFFFFF))).first())
