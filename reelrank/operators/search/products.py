"""Task-local dot products of sparse vectors stored as term-to-weight maps."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from reelrank.operators.tiles import expand_ranges, slice_rows

# A term shared by more than this fraction of all pairs is cheaper as a dense column than as postings.
_DENSE_SHARE = 0.005
_MAX_DENSE_CELLS = 2**24


class Entries(NamedTuple):
    """A column of sparse vectors in coordinate (COO) format, with integer-encoded terms."""

    row: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def pick(self, selector: np.ndarray | slice) -> "Entries":
        """Select entries by index array, slice or boolean mask."""
        return Entries(*(values[selector] for values in self))


def rowwise_dot_product(left: str, right: str) -> Column:
    """Compute the dot product of two vector columns in time linear in their sizes; nulls give 0."""

    @arrow_udf("double")
    def dot_product(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        a, b, n_terms = to_sparse_entries(left_vectors, right_vectors)
        flat_indices = (a.row * n_terms + a.term, b.row * n_terms + b.term)
        _, a_indices, b_indices = np.intersect1d(
            *flat_indices, assume_unique=True, return_indices=True
        )
        # Sum in the left vector's order so the result does not depend on other rows in the batch.
        a_indices, b_indices = np.sort(a_indices), b_indices[np.argsort(a_indices)]
        sums = np.bincount(
            a.row[a_indices],
            a.weight[a_indices] * b.weight[b_indices],
            len(left_vectors),
        )
        return pa.array(sums, pa.float64())

    return dot_product(left, right)


def iter_dot_product_slices(
    queries: pa.ChunkedArray, items: pa.ChunkedArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(row indices, dot products)`` for each row slice of the query-by-item matrix."""
    query_entries, item_entries, n_terms = to_sparse_entries(
        queries.combine_chunks(), items.combine_chunks()
    )
    doc_freq = np.bincount(item_entries.term, minlength=n_terms)
    n_pairs = doc_freq * np.bincount(query_entries.term, minlength=n_terms)
    dense_terms = np.argsort(-n_pairs)[
        : _MAX_DENSE_CELLS // max(len(queries), len(items))
    ]
    dense_terms = dense_terms[
        n_pairs[dense_terms] > _DENSE_SHARE * len(queries) * len(items)
    ]
    term_to_column = np.full(n_terms, -1)
    term_to_column[dense_terms] = np.arange(len(dense_terms))

    def to_dense(entries: Entries, n_rows: int) -> np.ndarray:
        is_dense = term_to_column[entries.term] >= 0
        matrix = np.zeros((len(dense_terms), n_rows))
        matrix[term_to_column[entries.term[is_dense]], entries.row[is_dense]] = (
            entries.weight[is_dense]
        )
        return matrix

    dense_queries = to_dense(query_entries, len(queries)).T
    dense_items = to_dense(item_entries, len(items))
    term_order = np.argsort(item_entries.term, kind="stable")
    posting_starts = doc_freq.cumsum() - doc_freq
    postings = item_entries.pick(term_order)
    doc_freq[dense_terms] = 0
    for rows in slice_rows(np.arange(len(queries)), len(items)):
        dots = dense_queries[rows] @ dense_items
        batch = slice(*query_entries.row.searchsorted([rows[0], rows[-1] + 1]))
        counts = doc_freq[query_entries.term[batch]]
        hits = expand_ranges(posting_starts[query_entries.term[batch]], counts)
        flat_indices = (
            np.repeat((query_entries.row[batch] - rows[0]) * len(items), counts)
            + postings.row[hits]
        )
        np.add.at(
            dots.ravel(),
            flat_indices,
            np.repeat(query_entries.weight[batch], counts) * postings.weight[hits],
        )
        yield rows, dots


def to_sparse_entries(left: pa.Array, right: pa.Array) -> tuple[Entries, Entries, int]:
    """Return the entries of two map columns in row order, and their combined vocabulary size."""
    entry_type = pa.struct(
        [left.type.key_field, left.type.item_field.with_nullable(True)]
    )
    entry_lists = pa.concat_arrays(
        [side.cast(pa.list_(entry_type)) for side in (left, right)]
    )
    terms, weights = entry_lists.flatten().flatten()
    encoded_terms = terms.dictionary_encode()
    sizes = pc.list_value_length(entry_lists).fill_null(0).to_numpy()
    rows = np.repeat(np.r_[: len(left), : len(right)], sizes)
    columns = (rows, encoded_terms.indices.to_numpy(), weights.to_numpy())
    left_columns, right_columns = zip(
        *(np.split(column, [sizes[: len(left)].sum()]) for column in columns)
    )
    return (
        Entries(*left_columns),
        Entries(*right_columns),
        len(encoded_terms.dictionary),
    )
