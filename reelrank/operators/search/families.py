"""Find large clusters (families) of near-duplicate sparse vectors and factor out their centroids.

Each member is a multiple of its family's unit centroid plus a sparse, signed residual:
``x = a c + r``. With ``s = x . c`` and ``p = r . c``, the dot product of two members is
``s s' - p p' + r . r'``. The shared component therefore reduces to two entries, and members
otherwise overlap only on the few terms where they differ from the centroid. Family assignment
affects cost only, never scores.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    map_keys,
    median,
    min_by,
    posexplode,
    size,
    xxhash64,
)

from reelrank.operators.joins import lookup
from reelrank.operators.ranking import dedupe_first, top_k
from reelrank.runtime import (
    materialize,
    materialize_all,
    store_with_count,
    run_concurrently,
)

# Vectors share an LSH bucket if all MinHashes of their frequent terms match within one band.
N_BANDS = 8
HASHES_PER_BAND = 3

# A centroid consists of the terms found in a majority of this many vectors sampled from a bucket.
N_CENTROID_SAMPLES = 15
MIN_COMMON_TERMS = 8

# Without materialized postings, family detection uses at most this many terms, which are broadcast.
_FREQUENT_TERMS = 200_000

# Residual entries below this fraction of the shared component are treated as rounding error.
_EPSILON = 1e-13

_SHARED_TERMS_EXPR = "map_zip_with(vector, centre, (term, x, c) -> struct(x / c AS ratio, x * c AS product))"
_RESIDUAL_EXPR = (
    "map_zip_with(vector, centre, (term, x, c) -> nvl(x, 0) - multiple * nvl(c, 0))"
)


def factor_families(
    queries: DataFrame,
    items: DataFrame,
    query_postings: DataFrame,
    item_postings: DataFrame,
    min_size: int,
) -> list[DataFrame]:
    """Return the member queries and member items, with their ``family`` and factored ``vector``.

    Both postings tables must include each term's document frequency as ``holders``. Factored
    vectors from different families have no terms in common. Returns an empty list if no family has
    roughly ``min_size`` items or more.
    """
    query_postings, item_postings = (
        df.filter(col("holders") >= min_size) for df in (query_postings, item_postings)
    )
    item_buckets, centroids = _find_centroids(item_postings, min_size)
    if centroids is None:
        return []
    return run_concurrently(
        items.sparkSession,
        lambda: _factor_vectors(
            queries, _lsh_buckets(query_postings, "query_id"), centroids, sign=-1
        ),
        lambda: _factor_vectors(items, item_buckets, centroids, sign=1),
    )


def find_candidate_members(
    queries: DataFrame, items: DataFrame, min_size: int
) -> list[DataFrame]:
    """Return the materialized query and item ids near a centroid, or an empty list if there is none."""
    term_counts = (
        items.select(explode(map_keys("vector")).alias("term")).groupBy("term").count()
    )
    frequent_terms = term_counts.filter(col("count") >= min_size).orderBy(
        desc("count"), "term"
    )
    frequent_terms = broadcast(
        materialize(frequent_terms.limit(_FREQUENT_TERMS).select("term"))
    )
    query_postings, item_postings = (
        df.select(key, explode("vector").alias("term", "weight")).join(
            frequent_terms, "term"
        )
        for df, key in ((queries, "query_id"), (items, "item_id"))
    )
    item_buckets, centroids = _find_centroids(item_postings, min_size)
    if centroids is None:
        return []
    buckets_by_key = {
        "query_id": _lsh_buckets(query_postings, "query_id"),
        "item_id": item_buckets,
    }
    candidate_ids = (
        lookup(df, centroids.select("bucket"), "bucket").select(key)
        for key, df in buckets_by_key.items()
    )
    return materialize_all(*(ids.distinct() for ids in candidate_ids))


def _find_centroids(
    item_postings: DataFrame, min_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the materialized item buckets and the centroids of the large ones (``None`` if none)."""
    buckets = materialize(_lsh_buckets(item_postings, "item_id"))
    large_buckets = buckets.groupBy("bucket").count().filter(col("count") >= min_size)
    large_buckets, n_large_buckets = store_with_count(large_buckets)
    if not n_large_buckets:
        return buckets, None
    centroids, n_centroids = store_with_count(
        _compute_centroids(lookup(buckets, large_buckets, "bucket"), item_postings)
    )
    return buckets, centroids if n_centroids else None


def _term_hash(band: Column, hash_index: int) -> Column:
    return xxhash64("term", band, lit(hash_index))


def _lsh_buckets(postings: DataFrame, key: str) -> DataFrame:
    """Return ``(key, band, bucket)`` for vectors with enough frequent terms to join a family."""
    band_hashes = (
        xxhash64(
            *(
                F.min(_term_hash(lit(band), hash_index))
                for hash_index in range(HASHES_PER_BAND)
            )
        )
        for band in range(N_BANDS)
    )
    signatures = postings.groupBy(key).agg(
        count("*").alias("size"), array(*band_hashes).alias("buckets")
    )
    eligible = signatures.filter(col("size") >= MIN_COMMON_TERMS)
    return eligible.select(key, posexplode("buckets").alias("band", "bucket"))


def _compute_centroids(members: DataFrame, item_postings: DataFrame) -> DataFrame:
    """Return ``(bucket, count, centre, family)``; centroids with the same terms share a family.

    Weights are scaled relative to the term of the band's first MinHash, which all members contain.
    """
    samples = top_k(
        members, "bucket", [xxhash64("item_id"), "item_id"], N_CENTROID_SAMPLES
    )
    reference_weight = min_by("weight", _term_hash(col("band"), 0)).over(
        Window.partitionBy("item_id", "bucket")
    )
    majority_terms = (
        item_postings.join(samples, "item_id")
        .withColumn("weight", col("weight") / reference_weight)
        .groupBy("bucket", "count", "term")
        .agg(count("*").alias("votes"), median("weight").alias("weight"))
        .filter(f"2 * votes > least(count, {N_CENTROID_SAMPLES})")
    )
    bucket_entries = majority_terms.groupBy("bucket", "count").agg(
        expr("sort_array(collect_list(struct(term, weight))) AS entries"),
        expr("sqrt(sum(weight * weight)) AS length"),
    )
    centroid_expr = (
        "transform_values(map_from_entries(entries), (term, weight) -> weight / length)"
    )
    return bucket_entries.filter(size("entries") >= MIN_COMMON_TERMS).selectExpr(
        "bucket",
        "count",
        f"{centroid_expr} AS centre",
        "xxhash64(entries.term) AS family",
    )


def _factor_vectors(
    vectors: DataFrame, buckets: DataFrame, centroids: DataFrame, sign: int
) -> DataFrame:
    """Factor each vector by its largest candidate family, keeping those with a sparse residual."""
    key = buckets.columns[0]
    passthrough_cols = vectors.drop("vector").columns
    support = F.sum("count").over(Window.partitionBy("family")).alias("support")
    candidates = lookup(
        buckets, centroids.select("bucket", "family", support), "bucket"
    )
    assignments = materialize(
        dedupe_first(candidates, key, [desc("support"), "family"])[key, "family"]
    )
    family_centroids = dedupe_first(centroids, "family", [desc("count"), "bucket"])[
        "family", "centre"
    ]
    common_expr = (
        f"map(xxhash64(family), s, xxhash64(~family), {sign} * (s - multiple))"
    )
    entries_expr = f"map_concat({common_expr}, transform_keys({_RESIDUAL_EXPR}, (term, r) -> xxhash64(family, term)))"
    return materialize(
        lookup(vectors.join(assignments, key), family_centroids, "family", costly=True)
        .selectExpr(
            "*",
            f"sort_array(filter(map_values({_SHARED_TERMS_EXPR}), x -> x.ratio > 0)) AS shared",
        )
        .selectExpr(
            "*",
            "nvl(get(shared, int(size(shared) / 2)).ratio, 0) AS multiple",
            "aggregate(shared.product, 0D, (total, product) -> total + product) AS s",
        )
        .selectExpr(
            *passthrough_cols,
            "family",
            "size(vector) AS n_terms",
            # The generator blocks pushdown of the filter below, which would evaluate the entries twice.
            f"explode(array(map_filter({entries_expr}, (_, x) -> abs(x) > {_EPSILON} * multiple))) vector",
        )
        .filter("2 * size(vector) <= n_terms")
        .drop("n_terms")
    )
