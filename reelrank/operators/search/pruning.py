"""Search one large tile of sparse vectors with positive weights using suffix-norm pruning.

A pair accumulates a partial score only on terms where the product of its two suffix norms reaches
a fixed fraction of the query's score threshold (``floor``). Its other shared terms contribute less
than that fraction in total, so only pairs whose partial score covers the remainder are fully scored.
"""

from collections.abc import Iterator

import numpy as np

from reelrank.operators.search.products import (
    Entries,
    iter_dot_product_slices,
    to_sparse_entries,
)
from reelrank.operators.search.scan import SCORE_SLACK, Matches, Tile
from reelrank.operators.tiles import expand_ranges, slice_by_runs

_UNSCANNED_SHARE = 0.5

# A query that would scan more postings than this per item is cheaper to score by brute force.
_MAX_POSTINGS_PER_ITEM = 0.25

# Batching cost of a query and of each of its entries, in postings. Bounds the weight table's size.
_QUERY_COST = 2_048
_ENTRY_COST = 16

# Partial products are quantized to this many bits, rounding up, and packed with their pair for sorting.
_BITS = 16

# Relative tolerance for rounding error in a cumulative sum.
_SUM_SLACK = 1e-10


def score_by_tails(tile: Tile) -> Iterator[Matches]:
    """Yield each query's exact top matches among those that reach its score threshold."""
    queries, items = (
        side["vector"].combine_chunks() for side in (tile.queries, tile.items)
    )
    query_entries, item_entries, n_terms = to_sparse_entries(queries, items)
    doc_freq = np.bincount(item_entries.term, minlength=n_terms)
    query_entries = query_entries.pick(doc_freq[query_entries.term] > 0)
    term_ranks = np.argsort(np.argsort(-doc_freq))
    thresholds = np.maximum(tile.floors - SCORE_SLACK, np.finfo(np.float32).tiny)

    keys = _posting_keys(item_entries.term, _suffix_norms(item_entries, term_ranks))
    order = np.argsort(keys)
    cutoff_keys = _posting_keys(
        query_entries.term,
        _UNSCANNED_SHARE
        * thresholds[query_entries.row]
        / _suffix_norms(query_entries, term_ranks),
    )
    posting_starts = (doc_freq.cumsum() - doc_freq)[query_entries.term]
    counts = keys[order].searchsorted(cutoff_keys, "right") - posting_starts
    use_brute_force = np.bincount(
        query_entries.row, counts, len(queries)
    ) > _MAX_POSTINGS_PER_ITEM * len(items)
    counts[use_brute_force[query_entries.row]] = 0

    posting_rows = item_entries.row[order]
    posting_weights = item_entries.weight[order]
    item_offsets = item_entries.row.searchsorted(np.arange(len(items) + 1))
    costs = (
        counts
        + _ENTRY_COST
        + _QUERY_COST * (np.diff(query_entries.row, prepend=-1) > 0)
    )
    for batch in slice_by_runs(query_entries.row, costs):
        batch_entries = query_entries.pick(batch)
        hits = expand_ranges(posting_starts[batch], counts[batch])
        scaled_weights = (
            batch_entries.weight
            * 2**_BITS
            / ((1 - _UNSCANNED_SHARE) * thresholds[batch_entries.row])
        )
        products = np.ceil(
            np.minimum(
                np.repeat(scaled_weights, counts[batch]) * posting_weights[hits],
                2**_BITS,
            )
        )
        pairs = (
            np.repeat(batch_entries.row * len(items), counts[batch])
            + posting_rows[hits]
        )
        packed = np.sort(pairs << _BITS + 1 | products.astype(np.int64))
        pairs = packed >> _BITS + 1
        products = packed & 2 ** (_BITS + 1) - 1
        pair_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        candidates = pairs[
            pair_starts[np.add.reduceat(products, pair_starts) >= 2**_BITS]
        ]
        matches = Matches.of(
            _score_pairs(
                batch_entries,
                item_entries,
                item_offsets,
                *np.divmod(candidates, len(items)),
                n_terms,
            )
        )
        yield tile.keep_best(matches.pick(matches.scores > thresholds[matches.queries]))

    brute_force_rows = np.flatnonzero(use_brute_force)
    if len(brute_force_rows):
        for rows, dots in iter_dot_product_slices(
            tile.queries["vector"].take(brute_force_rows), tile.items["vector"]
        ):
            yield tile.keep_best(
                tile.contenders(brute_force_rows[rows], np.arange(len(items)), dots)
            )


def _suffix_norms(entries: Entries, term_ranks: np.ndarray) -> np.ndarray:
    """Return, per entry, an upper bound on its vector's norm over that term and all more frequent ones."""
    order = np.argsort(entries.row * len(term_ranks) + term_ranks[entries.term])
    cumulative_squares = np.r_[0, (entries.weight[order] ** 2).cumsum()]
    sizes = np.bincount(entries.row)
    squared_norms = np.empty(len(order))
    squared_norms[order] = cumulative_squares[1:] * (1 + _SUM_SLACK) - np.repeat(
        cumulative_squares[sizes.cumsum() - sizes], sizes
    )
    return np.sqrt(squared_norms)


def _posting_keys(terms: np.ndarray, suffix_norms: np.ndarray) -> np.ndarray:
    """Return sort keys that order postings by term, then by descending suffix norm."""
    return terms + 0.5 / (1 + suffix_norms)


def _score_pairs(
    query_entries: Entries,
    item_entries: Entries,
    bounds: np.ndarray,
    query_rows: np.ndarray,
    item_rows: np.ndarray,
    n_terms: int,
) -> Iterator[Matches]:
    """Yield full scores of candidate pairs by looking up item terms in a table of query weights."""
    unique_rows, row_indices = np.unique(query_entries.row, return_inverse=True)
    terms = np.unique(query_entries.term)
    term_to_column = np.zeros(n_terms, np.int32)
    term_to_column[terms] = np.arange(1, len(terms) + 1)
    weight_table = np.zeros((len(unique_rows), len(terms) + 1))
    weight_table[row_indices, term_to_column[query_entries.term]] = query_entries.weight
    sizes = bounds[item_rows + 1] - bounds[item_rows]
    for batch in slice_by_runs(np.arange(len(item_rows)), sizes):
        entry_indices = expand_ranges(bounds[item_rows[batch]], sizes[batch])
        row_offsets = np.repeat(
            unique_rows.searchsorted(query_rows[batch]) * weight_table.shape[1],
            sizes[batch],
        )
        products = (
            weight_table.ravel()[
                row_offsets + term_to_column[item_entries.term[entry_indices]]
            ]
            * item_entries.weight[entry_indices]
        )
        scores = np.add.reduceat(products, sizes[batch].cumsum() - sizes[batch])
        yield Matches(query_rows[batch], item_rows[batch], scores)
