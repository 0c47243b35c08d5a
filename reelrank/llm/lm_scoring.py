"""Text scoring with a hidden Markov language model and an add-one smoothed unigram baseline.

Texts are split on ASCII whitespace, A-Z are lower-cased, and an end token is appended. The hidden
states emit symbols. Each frequent word has a dedicated symbol; any other word shares a symbol with
similarly spelled words and gets a share of its probability based on add-one smoothed counts. This
makes the model a distribution over all texts while bounding the tables sent to tasks. The full word
counts, which grow with the corpus, stay in a DataFrame that rare words are joined to.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    log10,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from reelrank.llm.batches import (
    make_batch_udf,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    range_sums,
    iter_slices,
    to_struct_array,
)
from reelrank.llm.expressions import text_or_empty
from reelrank.llm.hashing import mix64
from reelrank.llm.hidden_markov import HiddenMarkovModel, baum_welch, get_symbol_dtype
from reelrank.llm.selection import limit_by_value
from reelrank.operators.joins import lookup
from reelrank.runtime import materialize

SLICE_BYTES = 4 * 2**20

# Symbol 0 is the end token; the other symbols below this value are spelling hash buckets.
N_SPELLING_SYMBOLS = 2_048
WORD_SYMBOLS = 8_192
MIN_SYMBOL_COUNT = 5

# Limits on the number and byte length of words whose counts tasks hold in memory. Word symbols
# beyond the default are allowed on top of that number.
MAX_COMMON_WORDS = 2**18
MAX_COMMON_WORD_BYTES = 32


@dataclass(frozen=True)
class CommonWords:
    """Top training words by descending count; the first ``n_own_symbols`` have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    n_own_symbols: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count; the count is 0 if it is not a common word."""
        indices = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        symbols = np.where(
            indices < self.n_own_symbols,
            N_SPELLING_SYMBOLS + indices,
            _get_spelling_symbols(words),
        )
        dtype = get_symbol_dtype(N_SPELLING_SYMBOLS + self.n_own_symbols)
        return symbols.astype(dtype), np.append(self.counts, 0)[indices]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. ``symbol_mass`` is the sum of count + 1 over each symbol's words."""

    word_counts: DataFrame
    n_tokens: int
    n_words: int
    common: CommonWords
    symbol_mass: np.ndarray
    states: HiddenMarkovModel
    training_curve: list[float]


def fit_language_model(
    docs: DataFrame,
    n_states: int = 16,
    max_passes: int = 12,
    tolerance: float = 0.01,
    seed: int = 0,
    word_symbols: int | None = WORD_SYMBOLS,
) -> LanguageModel:
    """Count all tokens in the ``text`` column and train the hidden Markov model on them.

    The ``word_symbols`` most frequent words get dedicated symbols. If None, every word that occurs
    at least ``MIN_SYMBOL_COUNT`` times gets one, and the emission table held by each task grows
    accordingly. Training stops when a pass improves by less than ``tolerance`` nats per token.
    Duplicate rows are counted every time. Long texts are not truncated and cost one small matrix
    operation per token and pass. Empty input produces a model with an empty vocabulary.
    """
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(
        _count_words, "word string, spelling int, count bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("word", "spelling").agg(F.sum("count").alias("count"))
    )
    spelling_totals = (
        word_counts.groupBy("spelling").agg(F.sum("count"), count("*")).collect()
    )
    spellings, n_tokens, n_words = np.array(spelling_totals, np.int64).reshape(-1, 3).T
    common_words = _collect_common_words(word_counts, word_symbols)

    symbol_vocab = CommonWords(
        common_words.words.take(np.arange(common_words.n_own_symbols)),
        common_words.counts[: common_words.n_own_symbols],
        common_words.n_own_symbols,
    )
    # Reserve one count per spelling bucket for out-of-vocabulary words; the end token is never one.
    mass = 1.0 + np.bincount(
        spellings, n_tokens + n_words * (spellings > 0), N_SPELLING_SYMBOLS
    )
    mass -= np.bincount(
        _get_spelling_symbols(symbol_vocab.words),
        symbol_vocab.counts + 1,
        N_SPELLING_SYMBOLS,
    )
    mass = np.append(mass, symbol_vocab.counts + 1)

    packed = make_batch_udf(
        lambda batch: _pack(batch, symbol_vocab), "binary", SLICE_BYTES
    )("text")
    # Batch sequences of similar length together so that few steps run on a nearly empty batch.
    sequences = texts.select(packed.alias("symbols")).sortWithinPartitions(
        length("symbols")
    )
    hmm, training_curve = baum_welch(
        materialize(sequences), mass / mass.sum(), n_states, max_passes, tolerance, seed
    )
    totals = int(n_tokens.sum()), int(n_words.sum())
    return LanguageModel(
        word_counts["word", "count"], *totals, common_words, mass, hmm, training_curve
    )


def score_documents(model: LanguageModel, docs: DataFrame) -> DataFrame:
    """Score each input row, returning its ``doc_id`` and:

    - ``n_tokens`` and ``n_known``: the number of tokens, and how many were seen in training;
    - ``base_score``: the sum of log10((count + 1) / (N + V + 1)) over the tokens, where N is the
      number of training tokens and V is the vocabulary size;
    - ``score`` and ``perplexity``: the log10 probability of the text and its per-token perplexity.

    Null and empty texts consist of just the end token. Rows with null or duplicate ids are scored
    normally, other columns are ignored, and empty input returns no rows. Long texts are scored in
    full by a single task, at one small matrix operation per token.
    """
    common_words = model.common
    mass = model.symbol_mass
    hmm = model.states
    schema = "n_tokens long, n_known long, log_counts double, log_rest double, rare array<string>"
    score_udf = make_batch_udf(
        lambda texts: _score(texts, common_words, mass, hmm), schema, SLICE_BYTES
    )
    partial_scores = docs.select(
        "doc_id", score_udf(text_or_empty()).alias("scores")
    ).select("doc_id", "scores.*")
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )

    rare_counts = lookup(
        partial_scores.select("row", explode("rare").alias("word")),
        model.word_counts,
        "word",
    )
    rare_counts = rare_counts.groupBy("row").agg(
        count("*").alias("rare_known"),
        F.sum(log10(col("count") + 1)).alias("rare_logs"),
    )
    log_counts = col("log_counts") + zeroifnull("rare_logs")
    log_total = float(np.log10(model.n_tokens + model.n_words + 1))
    scores = partial_scores.drop("rare").join(rare_counts, "row", "left")
    return scores.select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_rest")).alias("score"),
    ).withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all tokens and per-text offsets. An appended space produces the empty end token."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return tokens.flatten().dictionary_encode(), lengths_to_offsets(
        tokens.value_lengths().to_numpy()
    )


def _get_spelling_symbols(words: pa.Array) -> np.ndarray:
    """Hash the first two and last two bytes of each word to a symbol; the end token maps to 0."""
    data, offsets = to_byte_buffer(words)
    is_word = np.diff(offsets) > 0
    first = offsets[:-1][is_word]
    last = offsets[1:][is_word] - 1
    affix_indices = np.column_stack(
        [first, np.minimum(first + 1, last), np.maximum(last - 1, first), last]
    )
    hashes = mix64(data[affix_indices].view("<u4")[:, 0].astype(np.uint64))
    spellings = np.zeros(len(words), np.int32)
    spellings[is_word] = 1 + hashes % (N_SPELLING_SYMBOLS - 1)
    return spellings


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], 2 * SLICE_BYTES):
            tokens, _ = _tokenize(batch["text"][row_slice])
            words = tokens.dictionary
            counts = np.bincount(tokens.indices)
            yield pa.record_batch(
                {
                    "word": words,
                    "spelling": _get_spelling_symbols(words),
                    "count": counts,
                }
            )


def _collect_common_words(
    word_counts: DataFrame, word_symbols: int | None
) -> CommonWords:
    if word_symbols is None:
        table = word_counts.filter(col("count") >= MIN_SYMBOL_COUNT)
    else:
        short_words = word_counts.filter(octet_length("word") <= MAX_COMMON_WORD_BYTES)
        table = limit_by_value(
            short_words, "count", MAX_COMMON_WORDS + max(0, word_symbols - WORD_SYMBOLS)
        )
    table = table.withColumn("is_end", col("word") == "")
    sort_keys = [
        ("is_end", "ascending"),
        ("count", "descending"),
        ("word", "ascending"),
    ]
    table = table.toArrow().sort_by(sort_keys)
    counts = table["count"].to_numpy()
    is_frequent = (counts >= MIN_SYMBOL_COUNT) & ~table["is_end"].to_numpy()
    words = table["word"].combine_chunks().cast(pa.string())
    return CommonWords(words, counts, int(is_frequent[:word_symbols].sum()))


def _pack(texts: pa.Array, common_words: CommonWords) -> pa.Array:
    tokens, offsets = _tokenize(texts)
    symbols, _ = common_words.look_up(tokens.dictionary)
    return to_binary_array(symbols[tokens.indices], offsets * symbols.itemsize)


def _score(
    texts: pa.Array,
    common_words: CommonWords,
    symbol_mass: np.ndarray,
    hmm: HiddenMarkovModel,
) -> pa.StructArray:
    """Compute partial scores without rare-word counts, and list those words for a later join."""
    tokens, offsets = _tokenize(texts)
    symbols, counts = common_words.look_up(tokens.dictionary)
    token_ids = tokens.indices.to_numpy().astype(np.intp)
    rare_positions = np.flatnonzero((counts == 0)[token_ids])
    rare_offsets = np.searchsorted(rare_positions, offsets)
    log_mass = range_sums(np.log10(symbol_mass)[symbols][token_ids], offsets)
    return to_struct_array(
        n_tokens=np.diff(offsets),
        n_known=np.diff(offsets - rare_offsets),
        log_counts=range_sums(np.log10(counts + 1)[token_ids], offsets),
        log_rest=hmm.log10_likelihoods(symbols[token_ids], offsets) - log_mass,
        rare=to_list_array(
            tokens.dictionary.take(token_ids[rare_positions]), rare_offsets
        ),
    )
