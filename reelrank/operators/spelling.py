"""Fuzzy matching of query titles to catalog titles within two edits, without a cross join.

A title of n characters has 2n + 1 *slots* for an edit: its characters and the gaps around them. A
*pattern* is a title with two wildcards, slot ranges that contain one edit each; the two may be the
same range. Titles are joined on a pattern's signature, a hash of all text outside its wildcards.

Each wildcard starts as a quarter of the title. When many titles share a signature, as the episodes
of a series do, the wildcards are quartered again, which splits the bucket on the text that differs.
Once both wildcards are single slots, all titles left in a bucket are at the same edit distance, so
the first ``k`` are enough. This bounds the number of candidates per query title and signature.
"""

import unicodedata
from functools import reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    count,
    expr,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
)

from reelrank.operators.catalog import resolve_titles
from reelrank.operators.joins import lookup
from reelrank.operators.ranking import top_k
from reelrank.runtime import (
    is_broadcastable,
    materialize,
    materialize_all,
    spread,
    store_with_metrics,
)

MAX_EDITS = 2
PARTS_PER_WILDCARD = 4

# A signature bucket is split further if it has more than max(k, CROWD) catalog titles.
CROWD = 16


def normalize_title(title: str) -> Column:
    """Normalize a title to lowercase Unicode NFC, trimming and collapsing whitespace; null if blank."""

    @arrow_udf("string")
    def to_nfc(texts: pa.Array) -> pa.Array:
        values = [
            text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()
        ]
        return pa.array(values, pa.string())

    collapsed = regexp_replace(lower(to_nfc(title)), r"\p{IsWhite_Space}+", " ")
    return nullif(trim(collapsed), lit(""))


def correct_titles(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Replace each request's ``title`` with the catalog title, adding ``movie_id`` and ``distance``.

    The ``outcome`` is ``exact`` if ``resolve_titles`` finds the title, even if an earlier movie
    normalizes to the same text. Otherwise it is ``corrected``, using the top ``nearest_titles``
    match, or ``unknown``, with nulls. Returns exactly one row per request.
    """
    resolved = materialize(resolve_titles(catalog, requests))
    exact = resolved.filter("n_matches > 0").selectExpr(
        "*", "0 AS distance", "'exact' AS outcome"
    )
    nearest = nearest_titles(
        catalog, resolved.filter("n_matches = 0")[requests.columns], k=1
    )
    inexact = nearest.selectExpr("*", "if(rank > 0, 'corrected', 'unknown') AS outcome")
    return exact.drop("n_matches").unionByName(inexact.drop("rank"))


def nearest_titles(catalog: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """Replace each request's ``title`` with the ``k`` nearest movies within two edits of it.

    Titles are compared after ``normalize_title``. The new columns are ``rank``, ``movie_id``,
    ``title`` and ``distance``, with ties broken by catalog order. An unmatched request keeps one
    row, with rank 0.
    """
    movies, requests = materialize_all(
        catalog.select(
            "movie_id", "row_id", "title", normalize_title("title").alias("known")
        ),
        requests.withColumn("typed", normalize_title("title")).drop("title"),
    )
    top_movies, query_titles = materialize_all(
        top_k(movies.dropna(subset="known"), "known", ["row_id"], k),
        requests.select("typed").dropna().distinct(),
    )
    # Skip the fuzzy search for titles that already have k exact matches.
    fully_matched = top_movies.filter(col("rank") == k).selectExpr(
        "known AS typed", "known"
    )
    to_search = query_titles.join(fully_matched, "typed", "left_anti")
    pairs = candidate_pairs(
        to_search, top_movies.filter("rank = 1")["known", "row_id"], k
    )
    pairs = pairs.union(query_titles.join(fully_matched, "typed"))
    matches = pairs.withColumn("distance", levenshtein("typed", "known", MAX_EDITS))
    matches = materialize(matches.filter("distance >= 0").distinct())
    ranked = top_k(
        lookup(matches, top_movies.drop("rank"), "known"),
        "typed",
        ["distance", "row_id"],
        k,
    )
    ranked = materialize(ranked["typed", "rank", "movie_id", "title", "distance"])
    return lookup(requests, ranked, "typed", "left").drop("typed").fillna(0, ["rank"])


def candidate_pairs(
    query_titles: DataFrame, catalog_titles: DataFrame, k: int
) -> DataFrame:
    """Return ``(typed, known)`` candidate pairs that include each query title's ``k`` nearest.

    The result may contain duplicates. Both inputs must hold distinct titles, and ``catalog_titles``
    must have the ``row_id`` used to break ties.
    """
    pairs = [
        query_titles.join(catalog_titles, col("typed") == col("known"))[
            "typed", "known"
        ]
    ]
    query_patterns = _initial_patterns(query_titles, "typed", growths=[-1, 0, 1])
    catalog_patterns = _initial_patterns(catalog_titles, "known", growths=[0])
    max_bucket_size = max(k, CROWD)
    while True:
        query_patterns = _refine_patterns(query_patterns, "typed")
        catalog_patterns = _refine_patterns(catalog_patterns, "known")
        probes, metrics = store_with_metrics(
            _build_probes(query_patterns, catalog_patterns, max_bucket_size),
            more=bool_or("goes_on"),
        )
        signatures = materialize(probes["signature", "goes_on"].distinct())
        members = materialize(_join_on_signature(catalog_patterns, signatures))
        top_members = top_k(
            members.filter("NOT goes_on"), "signature", ["row_id"], max_bucket_size
        )
        # When both edits fall in the same wildcard, only their total length change matters.
        final_probes = probes.filter(
            "NOT goes_on AND (from1 < from2 OR growth1 - growth2 IN (0, 1))"
        )
        matches = lookup(
            final_probes["typed", "signature"],
            top_members["known", "signature"],
            "signature",
        )
        pairs.append(matches["typed", "known"])
        if not metrics["more"]:
            return reduce(DataFrame.union, pairs)
        query_patterns, catalog_patterns = (
            side.filter("goes_on").drop("goes_on") for side in (probes, members)
        )


def _initial_patterns(titles: DataFrame, text: str, growths: list[int]) -> DataFrame:
    """Build patterns whose wildcards span the whole title.

    ``growths`` lists the possible length changes per edit, and ``size`` is the implied length of the
    catalog title before both edits.
    """
    sized = titles.selectExpr("*", _inline_pairs_sql(growths, "growth1, growth2"))
    sized = sized.withColumn(
        "size", expr(f"bigint(length({text}) - growth1 - growth2)")
    )
    wildcards = (
        f"{slot} AS {end}{n}"
        for n in "12"
        for end, slot in (("from", "0L"), ("to", "slots"))
    )
    return (
        sized.filter("size > 0")
        .selectExpr("*", "2 * size + 1 AS slots", *wildcards)
        .drop("slots")
    )


def _refine_patterns(patterns: DataFrame, text: str) -> DataFrame:
    """Enumerate all ways to narrow both wildcards, adding a ``signature`` and wildcard text hashes."""
    bounds = {
        f"{end}{n}": expr(
            f"from{n} + (to{n} - from{n}) * (part{n} + {offset}) div {PARTS_PER_WILDCARD}"
        )
        for n in "12"
        for offset, end in enumerate(("from", "to"))
    }
    # Character range of each wildcard, zero-based and end-exclusive. Slot 2i + 1 is character i.
    char_bounds = {
        "start1": "from1 div 2",
        "end1": "to1 div 2 + growth1 + if(from1 = from2, growth2, 0)",
        "start2": "from2 div 2 + if(from1 = from2, 0, growth1)",
        "end2": "to2 div 2 + growth1 + growth2",
    }

    def substr_sql(start: str, end: str) -> str:
        return f"substr({text}, int({start} + 1), int({end} - {start}))"

    unedited = (
        substr_sql("0", "start1"),
        substr_sql("end1", "start2"),
        substr_sql("end2", f"length({text})"),
    )
    hash_inputs = {
        "signature": f"size, from1, to1, from2, to2, {', '.join(unedited)}",
        "filling1": substr_sql("start1", "end1"),
        "filling2": substr_sql("start2", "end2"),
    }
    return (
        spread(patterns, text)
        .selectExpr("*", _inline_pairs_sql(range(PARTS_PER_WILDCARD), "part1, part2"))
        .withColumns(bounds)
        .withColumns({name: expr(sql) for name, sql in char_bounds.items()})
        .filter("from1 < to1 AND from2 < to2 AND from1 <= from2")
        .filter("start1 <= end1 AND start2 <= end2")
        .withColumns(
            {name: expr(f"xxhash64({args})") for name, args in hash_inputs.items()}
        )
        .drop("part1", "part2", *char_bounds)
    )


def _build_probes(
    query_patterns: DataFrame, catalog_patterns: DataFrame, max_bucket_size: int
) -> DataFrame:
    """Return the query patterns that can match; ``goes_on`` flags oversized, splittable buckets.

    A wildcard contains no edit if its text is the same in the query and every title in the bucket.
    """
    min_max_exprs = (
        f"{agg}(filling{n}) AS {agg}{n}" for n in "12" for agg in ("min", "max")
    )
    buckets = catalog_patterns.groupBy("signature").agg(
        count("*").alias("crowd"), *map(expr, min_max_exprs)
    )
    has_edits = " AND ".join(
        f"(filling{n} != min{n} OR filling{n} != max{n})" for n in "12"
    )
    needs_split = (
        f"crowd > {max_bucket_size} AND (to1 - from1 > 1 OR to2 - from2 > 1) AS goes_on"
    )
    matching = _join_on_signature(query_patterns, materialize(buckets)).filter(
        has_edits
    )
    return matching.selectExpr(*query_patterns.columns, needs_split)


def _join_on_signature(patterns: DataFrame, signatures: DataFrame) -> DataFrame:
    """Join patterns to a materialized table of signatures without ever broadcasting the patterns.

    Spark underestimates their size: it assumes one row per title, but a title has up to 90 patterns.
    """
    right = signatures if is_broadcastable(signatures) else signatures.hint("merge")
    return lookup(patterns, right, "signature")


def _inline_pairs_sql(values: range | list[int], names: str) -> str:
    rows = ", ".join(f"struct{pair}" for pair in product(values, repeat=2))
    return f"inline(array({rows})) AS ({names})"
