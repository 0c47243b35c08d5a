"""Extracts the main text of web pages by detecting boilerplate repeated across a host's pages.

The token streams of a host's distinct pages are concatenated, and a suffix array gives the page
frequency of the long n-grams around each token. Blocks covered by n-grams that most pages share
are removed as site template. Outside article markup, long passages shared by a few pages that are
not near duplicates are also removed, such as a section- or language-specific footer. Unique text is
kept throughout the article, main element or headed section that contains the most of it. Repetition
cannot detect ads or comments that differ on every page, so elements marked up as such are excluded
up front.

The parsed pages are shuffled once. Three passes reuse that shuffle to count n-grams, classify
blocks and assemble the output text.
"""

from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, row_number, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.llm.batches import (
    to_byte_buffer,
    get_group_offsets,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    range_sums,
    to_struct_array,
)
from reelrank.llm.hashing import find_tokens, hash_spans
from reelrank.llm.host_groups import (
    get_distinct_pages,
    assign_page_groups,
    unpack_block_fields,
    get_host_groups,
    unpack_block_texts,
)
from reelrank.llm.run_counts import (
    BUCKETED_COUNTS_SCHEMA,
    lookup_ngram_counts,
    count_in_other_groups,
    bucket_ngram_counts,
    hash_ngrams,
)
from reelrank.llm.suffix_array import count_streams_sharing_ngrams
from reelrank.operators.tiles import expand_ranges

# Fraction of a block that repeated n-grams must cover to mark it as template, or links as a menu.
TEMPLATE_COVERAGE_THRESHOLD = 0.8
LINK_DENSITY_THRESHOLD = 0.6

# Container score multiplier, applied once for article markup and once for a non-template headline.
MARKUP_BONUS = 4.0

# Minimum page frequency for repeated text inside article markup to count as template.
MIN_PAGES_IN_ARTICLE = 6

# A page lacking a unique headline and body block is a near duplicate unless this fraction is new.
MIN_ORIGINAL_FRACTION = 0.1

# Pages with the same headline are near duplicates unless this fraction of their text differs.
MIN_DISTINCT_FRACTION = 0.5

# This n-gram hash is added to every page, so its count equals the number of pages.
_PAGE_COUNT_SENTINEL = 0

_CLASSIFICATION_SCHEMA = "struct<is_kept: array<boolean>, n_template_blocks: bigint>"
_CLASSIFIED_PAGE_SCHEMA = (
    "host bigint, n_groups bigint, group bigint, key binary, is_hot boolean, "
    f"varied {_CLASSIFICATION_SCHEMA}, uniform {_CLASSIFICATION_SCHEMA}, originality bigint"
)


@dataclass(frozen=True)
class TemplateConfig:
    """Template detection thresholds: ``min_tokens``-grams on ``page_share`` of a host's pages.

    Outside article markup, ``min_pages`` pages per near duplicate of the page are sufficient.
    """

    min_tokens: int = 8
    page_share: float = 0.7
    min_pages: int = 4


@dataclass(frozen=True)
class _TokenStreams:
    """Concatenated page tokens, the indices of non-padding words (``places``), and block sizes.

    ``page_offsets`` gives each page's first block, and ``token_offsets`` its first token.
    """

    tokens: np.ndarray
    places: np.ndarray
    n_words: np.ndarray
    chars: np.ndarray
    page_offsets: np.ndarray
    token_offsets: np.ndarray

    def mean(self, word_values: np.ndarray) -> np.ndarray:
        """Average per-word values within each block."""
        return range_sums(word_values, lengths_to_offsets(self.n_words)) / self.n_words


def extract_main_text(
    pages: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    group_pages: int | None = None,
    group_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return ``(page_id, url, text, n_blocks, n_template_blocks)`` for each row of ``pages``.

    ``text`` contains the kept blocks in page order, joined by newlines, with character references
    decoded and whitespace collapsed. A host's pages are processed in groups of about
    ``group_bytes`` of HTML and ``group_pages`` pages (by default, one task's share of all pages).
    N-gram counts are summed over all groups of the host, so group size does not affect the result.

    Null or empty ``html`` yields empty text, and malformed markup is parsed on a best-effort basis.
    Pages without a host are treated as one host. Exact duplicates count as one page, and text
    shared only by near duplicates is not template. Ties between containers go to the first. A very
    long page is processed in full by a single task. Other columns are ignored, and empty input
    returns no rows.
    """
    assigned_df, n_tasks = assign_page_groups(pages, group_pages, group_bytes)
    empty_counts, empty_classifications = (
        to_arrow_schema(StructType.fromDDL(ddl)).empty_table()
        for ddl in (BUCKETED_COUNTS_SCHEMA, _CLASSIFIED_PAGE_SCHEMA)
    )

    def partition_by_group(df: DataFrame) -> GroupedData:
        return df.repartition(n_tasks, "group").groupBy("group")

    def count_ngrams(group: pa.Table) -> pa.Table:
        distinct_pages = get_distinct_pages(group.filter(pc.field("n_groups") > 1))
        return (
            _count_group_ngrams(distinct_pages, config)
            if len(distinct_pages)
            else empty_counts
        )

    def classify_blocks(group: pa.Table, other_counts: pa.Table) -> pa.Table:
        distinct_pages = get_distinct_pages(group)
        return (
            _classify_group_blocks(distinct_pages, other_counts, config)
            if len(distinct_pages)
            else empty_classifications
        )

    other_counts_df = count_in_other_groups(
        partition_by_group(assigned_df).applyInArrow(
            count_ngrams, BUCKETED_COUNTS_SCHEMA
        )
    )
    classified_df = (
        partition_by_group(assigned_df)
        .cogroup(partition_by_group(other_counts_df))
        .applyInArrow(classify_blocks, _CLASSIFIED_PAGE_SCHEMA)
    )
    added_fields = StructType.fromDDL(
        "text string, n_blocks bigint, n_template_blocks bigint"
    )
    schema = StructType([*pages["page_id", "url"].schema, *added_fields]).toNullable()
    return (
        partition_by_group(assigned_df)
        .cogroup(partition_by_group(_route_to_groups(classified_df)))
        .applyInArrow(_assemble_texts, schema)
    )


def _count_group_ngrams(pages: pa.Table, config: TemplateConfig) -> pa.Table:
    streams = _tokenize_pages(pages, config.min_tokens)
    ngram_size = config.min_tokens
    host_bytes, *group_info = (
        pages[name][0].as_py() for name in ("host_bytes", "host", "group", "n_groups")
    )
    ngrams = hash_ngrams(streams.tokens, ngram_size, host_bytes)
    page_ngrams = (
        ngrams[start : end - ngram_size + 1]
        for start, end in pairwise(streams.token_offsets)
    )
    return pa.table(
        bucket_ngram_counts(
            [np.append(page, _PAGE_COUNT_SENTINEL) for page in page_ngrams],
            host_bytes,
            *group_info,
        )
    )


def _classify_group_blocks(
    pages: pa.Table, counts: pa.Table, config: TemplateConfig
) -> pa.Table:
    """Classify each page's blocks for both a ``varied`` and a ``uniform`` host.

    A uniform host consists mostly of near duplicates. ``counts`` holds the frequencies of these
    pages' n-grams in the host's other groups. A final summary row holds the group's
    ``originality``: the number of original pages minus the number of near duplicates.
    """
    streams = _tokenize_pages(pages, config.min_tokens)
    ngram_size = config.min_tokens
    page_offsets = streams.page_offsets
    other_counts = np.zeros(1 + len(streams.tokens), np.int64)
    if len(counts):
        ngrams = hash_ngrams(streams.tokens, ngram_size, pages["host_bytes"][0].as_py())
        other_counts[: 1 + len(ngrams)] = lookup_ngram_counts(
            counts, np.append(_PAGE_COUNT_SENTINEL, ngrams)
        )
    page_counts = count_streams_sharing_ngrams(
        streams.tokens, streams.token_offsets, ngram_size, other_counts[1:]
    )
    page_counts = page_counts[streams.places]

    blocks = dict(
        unpack_block_fields(pages),
        chars=streams.chars,
        own=streams.mean(1 / page_counts),
    )
    page_threshold = max(2, config.page_share * (len(pages) + other_counts[0]))
    page_threshold = np.where(
        blocks["in_article"], max(page_threshold, MIN_PAGES_IN_ARTICLE), page_threshold
    )
    coverage = streams.mean(page_counts >= np.repeat(page_threshold, streams.n_words))
    is_section_template = _is_section_template(blocks, streams, page_counts, config)
    classifications = {
        **{
            name: pages[name] for name in ("host", "n_groups", "group", "key", "is_hot")
        },
        "varied": _build_classification(
            blocks,
            is_section_template | (coverage >= TEMPLATE_COVERAGE_THRESHOLD),
            page_offsets,
        ),
        "uniform": _build_classification(blocks, is_section_template, page_offsets),
    }
    n_original = _is_original(
        blocks, coverage <= 1 - TEMPLATE_COVERAGE_THRESHOLD, page_offsets
    ).sum()
    summary_row = pages.select(["host", "n_groups"])[:1]
    summary_row = summary_row.append_column(
        "originality", [[2 * n_original - len(pages)]]
    )
    return pa.concat_tables(
        [pa.table(classifications), summary_row], promote_options="default"
    )


def _route_to_groups(judged: DataFrame) -> DataFrame:
    """Key classifications by ``group``, replicating hot pages and host totals to all host groups."""
    host_key_window = Window.partitionBy("host", "key")
    summed_df = judged.withColumns(
        {
            "originality": F.sum("originality").over(host_key_window),
            "place": row_number().over(host_key_window.orderBy("group")),
        }
    )
    target_groups = when(~col("is_hot"), array("group")).otherwise(get_host_groups())
    output_cols = "key", "varied", "uniform", "originality"
    return summed_df.where("place = 1").select(
        explode(target_groups).alias("group"), *output_cols
    )


def _assemble_texts(pages: pa.Table, judged: pa.Table) -> pa.Table:
    # If most pages are near duplicates, their shared text is article content rather than template.
    host_type = (
        "varied" if (pc.sum(judged["originality"]).as_py() or 0) > 0 else "uniform"
    )
    results_by_key = dict(zip(judged["key"].to_pylist(), judged[host_type].to_pylist()))
    empty_result = {"is_kept": [], "n_template_blocks": 0}
    results = [
        results_by_key.get(key, empty_result) for key in pages["key"].to_pylist()
    ]
    keep_masks = [result["is_kept"] for result in results]
    columns = {
        "page_id": pages["page_id"],
        "url": pages["url"],
        "text": pa.array(
            map("\n".join, map(compress, unpack_block_texts(pages), keep_masks)),
            pa.string(),
        ),
        "n_blocks": pa.array(map(len, keep_masks), pa.int64()),
        "n_template_blocks": pa.array(
            [result["n_template_blocks"] for result in results], pa.int64()
        ),
    }
    return pa.table(columns)


def _tokenize_pages(pages: pa.Table, min_tokens: int) -> _TokenStreams:
    """Tokenize pages, each of which must have at least one block.

    Short blocks are padded to ``min_tokens`` with a hash of the whole block, so that a block
    repeated verbatim forms a matching n-gram by itself.
    """
    texts = pa.array(unpack_block_texts(pages))
    page_offsets = lengths_to_offsets(texts.value_lengths().to_numpy())
    data, text_offsets = to_byte_buffer(texts.flatten())
    starts, ends, word_offsets = find_tokens(data, text_offsets)
    word_hashes = hash_spans(data, starts, ends)
    n_words = np.diff(word_offsets)
    block_offsets = lengths_to_offsets(np.maximum(n_words, min_tokens))
    tokens = np.repeat(~range_sums(word_hashes, word_offsets), np.diff(block_offsets))
    word_indices = expand_ranges(block_offsets[:-1], n_words)
    tokens[word_indices] = word_hashes
    char_counts = pc.utf8_length(texts.flatten()).to_numpy()
    return _TokenStreams(
        tokens,
        word_indices,
        n_words,
        char_counts,
        page_offsets,
        block_offsets[page_offsets],
    )


def _is_original(
    blocks: dict[str, np.ndarray], is_new: np.ndarray, page_offsets: np.ndarray
) -> np.ndarray:
    """Flag pages with enough new content not to count as near duplicates."""
    is_headline = blocks["heading"] == 1
    is_original = range_sums(is_new & is_headline, page_offsets) > 0
    is_original &= range_sums(is_new & ~is_headline, page_offsets) > 0
    return is_original | (
        range_sums(blocks["chars"] * (is_new - MIN_ORIGINAL_FRACTION), page_offsets) > 0
    )


def _is_section_template(
    blocks: dict[str, np.ndarray],
    streams: _TokenStreams,
    page_counts: np.ndarray,
    config: TemplateConfig,
) -> np.ndarray:
    """Flag non-article blocks in long passages that repeat beyond the page's near duplicates.

    ``page_counts`` has one entry per word. A short block, such as a common subheading, is never
    flagged on its own.
    """
    word_offsets = lengths_to_offsets(streams.n_words)
    page_offsets = streams.page_offsets
    sort_offsets = offsets_to_parent_indices(word_offsets) * (page_counts.max() + 1)
    medians = (np.sort(sort_offsets + page_counts) - sort_offsets)[
        word_offsets[:-1] + streams.n_words // 2
    ]
    is_headline = np.isin(blocks["heading"], (1, 2))
    is_paragraph = (blocks["heading"] == 0) & (streams.n_words >= config.min_tokens)
    is_paragraph &= blocks["link_chars"] <= LINK_DENSITY_THRESHOLD * blocks["chars"]
    columns = medians, blocks["chars"] - blocks["link_chars"], is_headline, is_paragraph
    pages = (
        [column[start:end] for column in columns]
        for start, end in pairwise(page_offsets)
    )
    page_threshold = config.min_pages * np.array(
        [_count_near_duplicates(*page) for page in pages]
    )

    coverage = streams.mean(
        page_counts >= np.repeat(page_threshold, np.diff(word_offsets[page_offsets]))
    )
    is_repeated = (coverage >= TEMPLATE_COVERAGE_THRESHOLD) & (
        blocks["in_article"] == 0
    )
    passage_offsets = get_group_offsets(
        2 * offsets_to_parent_indices(page_offsets) + is_repeated
    )
    is_long = range_sums(streams.n_words, passage_offsets) >= config.min_tokens
    return is_repeated & np.repeat(is_long, np.diff(passage_offsets))


def _count_near_duplicates(
    page_counts: np.ndarray,
    char_counts: np.ndarray,
    is_headline: np.ndarray,
    is_paragraph: np.ndarray,
) -> int:
    """Estimate how many pages, including this one, share the page's rarest content.

    That content is either a headline plus a paragraph, or a minimum fraction of the page's text.
    """
    order = page_counts.argsort()
    fraction = MIN_DISTINCT_FRACTION if is_headline.any() else MIN_ORIGINAL_FRACTION
    quantile_count = page_counts[
        order[char_counts[order].cumsum().searchsorted(fraction * char_counts.sum())]
    ]
    if is_headline.any() and is_paragraph.any():
        return min(
            quantile_count,
            max(page_counts[is_headline].min(), page_counts[is_paragraph].min()),
        )
    return quantile_count


def _build_classification(
    blocks: dict[str, np.ndarray], is_template: np.ndarray, page_offsets: np.ndarray
) -> pa.StructArray:
    """Build one struct per page with the ``is_kept`` block mask and ``n_template_blocks``."""
    blocks = blocks | {"is_template": is_template}
    is_main = np.zeros(len(is_template), bool)
    for start, end in pairwise(page_offsets):
        is_main[start:end] = _is_main_content(
            {name: column[start:end] for name, column in blocks.items()}
        )
    is_kept = to_list_array(is_main & ~is_template, page_offsets)
    return to_struct_array(
        is_kept=is_kept, n_template_blocks=range_sums(is_template, page_offsets)
    )


def _is_main_content(blocks: dict[str, np.ndarray]) -> np.ndarray:
    """Flag a page's blocks in the container with the most unique text, or in similar containers."""
    heading, is_template, in_article = (
        blocks[name] for name in ("heading", "is_template", "in_article")
    )
    unique_chars = (
        (blocks["chars"] - blocks["link_chars"]) * blocks["own"] * ~is_template
    )
    heading_levels = heading * ~is_template
    headlines = np.flatnonzero(
        heading_levels == heading_levels[heading_levels > 0].min(initial=2)
    )
    has_headline = headlines.searchsorted(blocks["end"]) > headlines.searchsorted(
        blocks["first"]
    )
    is_headed = has_headline | np.isin(blocks["first"] - 1, headlines)
    container_scores = np.bincount(blocks["container"], unique_chars)[
        blocks["container"]
    ]
    best_index = np.argmax(container_scores * MARKUP_BONUS ** (in_article + is_headed))

    is_main = np.zeros(len(unique_chars), bool)
    family_indices = np.flatnonzero(
        (blocks["family"] == blocks["family"][best_index]) & (unique_chars > 0)
    )
    for start, end in set(
        zip(blocks["part_first"][family_indices], blocks["part_end"][family_indices])
    ):
        is_main[start:end] = True
    if not has_headline[best_index]:
        is_main[headlines[headlines < best_index][-1:]] = True
    if len(family_indices) and not in_article[best_index]:
        # A template heading after the last paragraph starts a trailing section, such as comments.
        is_main[family_indices[-1] :] &= (heading * is_template)[
            family_indices[-1] :
        ].cumsum() == 0
    return is_main & ~_is_menu(blocks)


def _is_menu(blocks: dict[str, np.ndarray]) -> np.ndarray:
    """Flag blocks with high link density, except isolated links inside article markup."""
    is_link = (blocks["link_chars"] > LINK_DENSITY_THRESHOLD * blocks["chars"]) & (
        blocks["heading"] != 1
    )
    has_adjacent_link = np.append(False, is_link[:-1]) | np.append(is_link[1:], False)
    return is_link & (has_adjacent_link | (blocks["in_article"] == 0))
