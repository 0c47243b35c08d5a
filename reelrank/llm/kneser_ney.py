"""Interpolated Kneser-Ney character models (Chen and Goodman 1999) stored in sorted hash arrays.

N-gram counts of all orders are computed as DataFrames over the whole corpus. Each model keeps a
bounded number of its most frequent n-grams in memory. The rest remain in a DataFrame and are used
to extend the model on demand for the texts being scored.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    left,
    length,
    lit,
    substr,
)

from reelrank.llm.batches import lengths_to_offsets, range_sums
from reelrank.llm.hashing import GOLDEN_RATIO_64, hash_windows
from reelrank.llm.selection import kth_largest
from reelrank.operators.tiles import expand_ranges
from reelrank.runtime import materialize

SPACE = ord(" ")

# The lowest order backs off to a uniform distribution over all Unicode code points.
ALPHABET_SIZE = 0x110000

# Floor on backoff weights, so rounding never gives an unseen character zero probability.
MIN_BACKOFF = float(np.finfo(float).eps)


@dataclass(frozen=True)
class SortedTable:
    """A lookup table keyed by sorted 64-bit hashes and queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash, or ``default`` if it is missing."""
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(self.hashes.searchsorted(hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)

    def updated(self, hashes: np.ndarray, values: np.ndarray) -> "SortedTable":
        """Return a new table with the given entries upserted."""
        hashes, first_indices = np.unique(
            np.append(hashes, self.hashes), return_index=True
        )
        return SortedTable(hashes, np.append(values, self.values)[first_indices])


@dataclass(frozen=True)
class CharacterModel:
    """P(c | context) = ``direct[context + c]`` + ``backoff[context]`` * P(c | shorter context)."""

    direct: SortedTable
    backoff: SortedTable


@dataclass(frozen=True)
class NGrams:
    """Dictionary-encoded n-grams, one ending at each character; ``which`` indexes ``distinct``."""

    distinct: np.ndarray
    which: np.ndarray
    offsets: np.ndarray


def extract_ngrams(texts: pa.Array, order: int) -> NGrams:
    """Extract character n-grams from normalized texts.

    Texts are lowercased, and each run of characters other than letters and combining marks is
    collapsed to one space. Each text is left-padded with spaces and ends with one. A text without
    letters has no n-grams.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    padded = pc.binary_join_element_wise(" " * (order - 1), lowercased, " ", "")
    code_points = np.frombuffer(
        "".join(padded.to_pylist()).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    text_offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())

    char_counts = np.bincount(code_points)
    categories = np.zeros(len(char_counts), np.uint8)
    seen_code_points = np.flatnonzero(char_counts)
    categories[seen_code_points] = [
        ord(unicodedata.category(chr(code_point))[0]) for code_point in seen_code_points
    ]
    categories = categories[code_points]
    is_letter = categories == ord("L")
    in_word = is_letter | (categories == ord("M"))
    is_kept = in_word | np.roll(in_word, 1)
    is_kept[text_offsets[:-1, None] + np.arange(order - 1)] = True
    code_points = np.where(in_word, code_points, SPACE)[is_kept]

    n_kept = range_sums(is_kept, text_offsets)
    ngrams_per_text = (n_kept - order + 1) * (range_sums(is_letter, text_offsets) > 0)
    starts = expand_ranges(lengths_to_offsets(n_kept)[:-1], ngrams_per_text)
    encoded = pa.array(
        hash_windows(code_points.view(np.uint64), order)[starts]
    ).dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.intp)
    distinct_starts = np.empty(len(encoded.dictionary), np.intp)
    distinct_starts[indices] = starts
    distinct = code_points[distinct_starts[:, None] + np.arange(order)].astype("<u4")
    return NGrams(distinct, indices, lengths_to_offsets(ngrams_per_text))


def count_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct n-grams of ``texts`` as strings, along with their counts."""
    ngrams = extract_ngrams(texts, order)
    return pa.array(ngrams.distinct.view(f"<U{order}")[:, 0], pa.string()), np.bincount(
        ngrams.which
    )


def compute_cross_entropies(
    ngrams: NGrams, models: Sequence[CharacterModel]
) -> np.ndarray:
    """Return bits per character for each text and model, or 0 for a text without n-grams."""
    probabilities = np.full((len(models), len(ngrams.distinct)), 1 / ALPHABET_SIZE)
    for start in reversed(range(ngrams.distinct.shape[1])):
        hashes, first_indices, inverse = np.unique(
            _hash_rows(ngrams.distinct[:, start:]),
            return_index=True,
            return_inverse=True,
        )
        context_hashes = _hash_rows(ngrams.distinct[first_indices, start:-1])
        for model, model_probs in zip(models, probabilities):
            model_probs *= model.backoff.get(context_hashes, 1.0)[inverse]
            model_probs += model.direct.get(hashes, 0.0)[inverse]
    bits = np.empty((len(ngrams.offsets) - 1, len(models)))
    for model_bits, surprisal in zip(bits.T, -np.log2(probabilities)):
        model_bits[:] = range_sums(surprisal[ngrams.which], ngrams.offsets)
    return bits / np.maximum(np.diff(ngrams.offsets), 1)[:, None]


def estimate_models(
    counts_df: DataFrame, order: int, max_ngrams: int
) -> tuple[dict[int, CharacterModel], DataFrame | None]:
    """Estimate one model per integer ``model`` id from highest-order ``(model, gram, count)`` rows.

    The models hold at most ``max_ngrams`` n-grams in total, chosen by highest relative frequency.
    The rest, if any, are returned as a DataFrame of ``(model, gram, is_context, value)``.
    """
    order_dfs = [materialize(counts_df).withColumn("weight", col("count"))]
    for _ in range(order - 1):
        # Lower orders use continuation counts: the number of distinct preceding characters.
        by_suffix = order_dfs[-1].groupBy("model", substr("gram", lit(2)).alias("gram"))
        order_dfs.append(
            by_suffix.agg(F.sum("count").alias("count"), count("*").alias("weight"))
        )
    ngrams_df = reduce(DataFrame.unionByName, order_dfs).withColumn(
        "length", length("gram")
    )
    # Each window partition is bounded: a context has at most one row per alphabet character.
    context_window = Window.partitionBy("model", left("gram", col("length") - 1))
    ngrams_df = materialize(
        ngrams_df.withColumn("context_weight", F.sum("weight").over(context_window))
    )

    n_singletons = count_if(col("weight") == 1)
    n_doubletons = count_if(col("weight") == 2)
    order_stats_df = ngrams_df.groupBy("model", "length").agg(
        ((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)).alias("discount"),
        F.sum("count").alias("total"),
    )
    ngrams_df = ngrams_df.join(order_stats_df, ["model", "length"]).selectExpr(
        "model",
        "gram",
        "(weight - discount) / context_weight AS direct",
        "count / total AS share",
    )
    ngrams_df = materialize(ngrams_df)
    cutoff = kth_largest(ngrams_df, "share", max_ngrams + 1)
    is_rare = lit(False) if cutoff is None else col("share") <= cutoff
    frequent_ngrams = ngrams_df.filter(~is_rare).toArrow().sort_by("gram")
    model_ids = (
        frequent_ngrams
        if cutoff is None
        else ngrams_df.select("model").distinct().toArrow()
    )
    models = {
        model_id: _model(frequent_ngrams.filter(pc.field("model") == model_id), order)
        for model_id in model_ids["model"].unique().to_pylist()
    }
    return models, (
        None
        if cutoff is None
        else _build_rare_entries(ngrams_df.withColumn("is_rare", is_rare))
    )


def get_required_entries(texts: pa.Array, order: int) -> pa.Table:
    """Return the ``(gram, is_context)`` lookup keys needed to score ``texts``."""
    highest_order_ngrams, _ = count_ngrams(texts, order)
    tables = []
    for start, end in product(range(order), (order - 1, order)):
        ngrams = pc.utf8_slice_codeunits(highest_order_ngrams, start, end).unique()
        tables.append(
            pa.table(
                {"gram": ngrams, "is_context": pa.repeat(end < order, len(ngrams))}
            )
        )
    return pa.concat_tables(tables)


def extend_model(
    model: CharacterModel, entries: pa.Table, order: int
) -> CharacterModel:
    """Return the model with rare ``entries`` added; it is exact for texts that need no others."""
    hashes = _hash_rows(_to_code_points(entries["gram"], order))
    values = entries["value"].to_numpy()
    is_context = entries["is_context"].to_numpy()
    return CharacterModel(
        model.direct.updated(hashes[~is_context], values[~is_context]),
        model.backoff.updated(hashes[is_context], values[is_context]),
    )


def _build_rare_entries(ngrams_df: DataFrame) -> DataFrame:
    """Return the rare n-grams and their contexts' backoff weights in the unpruned model."""
    contexts_df = ngrams_df.groupBy(
        "model", left("gram", length("gram") - 1).alias("gram")
    ).agg(
        greatest(1 - F.sum("direct"), lit(MIN_BACKOFF)).alias("value"),
        bool_or("is_rare").alias("is_rare"),
    )
    backoff_df = contexts_df.filter("is_rare").selectExpr(
        "model", "gram", "true is_context", "value"
    )
    direct_df = ngrams_df.filter("is_rare").selectExpr(
        "model", "gram", "false is_context", "direct value"
    )
    return materialize(direct_df.unionByName(backoff_df))


def _to_code_points(ngrams: pa.ChunkedArray, order: int) -> np.ndarray:
    # Leading zeros do not change a hash, so n-grams of all lengths fit one matrix.
    padded = np.array(pc.utf8_lpad(ngrams, order, "\0").to_pylist(), f"<U{order}")
    return padded.view("<u4").reshape(-1, order)


def _model(ngrams: pa.Table, order: int) -> CharacterModel:
    code_points = _to_code_points(ngrams["gram"], order)
    direct_probs = ngrams["direct"].to_numpy()
    hashes = _hash_rows(code_points)
    sort_indices = hashes.argsort()
    context_hashes, context_indices = np.unique(
        _hash_rows(code_points[:, :-1]), return_inverse=True
    )
    backoff_weights = np.maximum(
        1 - np.bincount(context_indices, direct_probs), MIN_BACKOFF
    )
    return CharacterModel(
        SortedTable(hashes[sort_indices], direct_probs[sort_indices]),
        SortedTable(context_hashes, backoff_weights),
    )


def _hash_rows(code_points: np.ndarray) -> np.ndarray:
    initial = np.zeros(len(code_points), np.uint64)
    return reduce(
        lambda acc, column: acc * GOLDEN_RATIO_64 + column, code_points.T, initial
    )
