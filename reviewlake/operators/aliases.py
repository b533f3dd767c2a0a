"""Group the identifiers that name one clinic into connected alias groups.

Scrapes, facility observations, search requests and seed rows each name a
clinic by several identifiers at once (place id, FID, seed id, map URL). Every
such record links its identifiers; the groups are the connected components of
those links.

Links are stored as a star per record (every identifier to the record's
smallest one), never as all pairs. Components are found with the alternating
large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014): each round is two grouped ``min``
aggregates and two equi-joins, and the edge set is written to the shared
checkpoint folder between rounds so lineage stays short. A node with a huge
neighbourhood (a chain clinic) is handled by partial aggregation and adaptive
skew joins, not by one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import jsonpath as J
from reviewlake.functions import text as TX
from reviewlake.operators.marts import REVIEW_VERSION_ORDER
from reviewlake.session import materialize


def identifier_sets(values: list[Column]) -> Column:
    """Distinct non-empty trimmed identifiers among ``values``, as an array."""
    trimmed = F.array(*[TX.utrim(v) for v in values])
    return F.array_distinct(F.filter(trimmed, lambda x: x.isNotNull() & (x != "")))


def json_identifier_set(doc: Column, fields: list[str]) -> Column:
    """Identifier set of a JSON record; only JSON strings count."""
    return identifier_sets([J.string_at(doc, "$." + f) for f in fields])


def star_links(sets: DataFrame, column: str = "ids") -> tuple[DataFrame, DataFrame]:
    """Vertices and star edges of identifier sets.

    Returns (vertices ``id``, edges ``src``/``dst`` with ``src > dst``), each
    identifier of a set linked to the set's smallest identifier.
    """
    with_min = sets.select(F.col(column).alias("ids")).filter(F.size("ids") > 0).select(
        "ids", F.array_min("ids").alias("root")
    )
    vertices = with_min.select(F.explode("ids").alias("id")).distinct()
    edges = with_min.select(F.explode("ids").alias("src"), "root").filter(
        F.col("src") != F.col("root")
    ).select("src", F.col("root").alias("dst")).distinct()
    return vertices, edges


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    mins = both.groupBy("src").agg(F.min("dst").alias("_m"))
    joined = both.join(mins, "src")
    target = F.least(F.col("src"), F.col("_m"))
    return joined.filter(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("src"), target.alias("dst")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    mins = edges.groupBy("src").agg(F.min("dst").alias("_m"))
    target = F.least(F.col("src"), F.col("_m"))
    moved = edges.join(mins, "src").select(F.col("dst").alias("src"), target.alias("dst"))
    own = mins.select("src", F.col("_m").alias("dst"))
    return moved.unionByName(own).filter(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Every source has one edge and every target is a root (never a source)."""
    multi = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).limit(1).count()
    if multi:
        return False
    sources = edges.select(F.col("src").alias("dst")).distinct()
    chained = edges.join(sources, "dst", "left_semi").limit(1).count()
    return chained == 0


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex ``id`` with ``component``, the smallest id of its component."""
    current = materialize(edges.select("src", "dst"))
    while True:
        current = materialize(_small_star(_large_star(current)))
        if _is_star_forest(current):
            break
    labels = current.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    return vertices.join(labels, "id", "left").select(
        "id", F.coalesce(F.col("component"), F.col("id")).alias("component")
    )


def alias_groups(sets: list[DataFrame]) -> DataFrame:
    """One row per identifier: its group's smallest identifier and the group size."""
    all_sets = reduce(lambda a, b: a.unionByName(b), [s.select("ids") for s in sets])
    # Vertices and edges both derive from the sets; write them once so the
    # payloads behind them are parsed once.
    stored_sets = materialize(all_sets.filter(F.size("ids") > 0))
    vertices, edges = star_links(stored_sets)
    labelled = connected_components(vertices, edges)
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, "component").select(
        F.col("id").alias("identifier"), F.col("component").alias("group_id"), "group_size"
    )


def unify_reviews(fact: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per clinic and review, whatever identifiers the review was scraped under.

    ``fact`` holds the latest version of each review under each facility id, so a
    clinic that most loads name has few rows here. A facility id belongs to the
    alias group that holds it, trimmed; one in no group is a clinic of its own.
    The latest version wins, with the greatest facility id among equals;
    ``merged_ids`` counts the facility ids that had the review.
    """
    named = fact.join(groups.select("identifier", "group_id"), TX.utrim(F.col("facility_id")) == F.col("identifier"), "left")
    order = [*REVIEW_VERSION_ORDER, "facility_id"]
    latest = named.groupBy(F.coalesce("group_id", "facility_id").alias("clinic_id"), "review_id").agg(
        F.max(F.struct(*order)).alias("latest"), F.count(F.lit(1)).alias("merged_ids"))
    columns = ["facility_id", "rating", "review_text", "review_date", "extracted_at", "loaded_at"]
    return latest.select("clinic_id", "review_id", *[F.col(f"latest.{c}").alias(c) for c in columns], "merged_ids")
