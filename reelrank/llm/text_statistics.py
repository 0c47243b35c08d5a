"""Per-document statistics for quality rules, as Spark expressions that need no shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelrank.llm.expressions import WHITE_SPACE, let, index_range, total

REPEAT_WINDOW = 8

# Ratio features available to quality rules, as (numerator, denominator) pairs of counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "echoed_word_share": ("n_echoes", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "upper_case_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}
FEATURES = (*RATIOS, "n_words")


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text, splitting words on ASCII whitespace.

    - ``n_words``, ``n_distinct_words``, and ``n_echoes`` (words equal to the previous word);
    - ``word_chars``: code points in words; of these, ``n_symbols`` counts ``#*$%&|<>``, and
      ``n_upper``, ``n_digits`` and ``n_punctuation`` count uppercase, digits and punctuation;
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once.
    """
    words = array_remove(split(text, f"[{WHITE_SPACE}]+"), "")
    parts = struct(
        words.alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")).alias(
            "lines"
        ),
        # Text is mostly lowercase letters, so strip them once before counting rarer characters.
        regexp_replace(text, f"[a-z{WHITE_SPACE}]+", "").alias("rest"),
    )

    def build_counts(parts: Column, hashes: Column) -> Column:
        def count_chars(char_class: str) -> Column:
            return length(regexp_replace(parts.rest, f"[^{char_class}]+", ""))

        counts = {
            "n_words": size(hashes),
            "word_chars": length(concat_ws("", parts.words)),
            "n_symbols": count_chars(r"#*$%&|<>"),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(hashes),
            "n_lines": size(parts.lines),
            "n_distinct_words": size(array_distinct(hashes)),
            "n_echoes": _count_consecutive_duplicates(hashes),
            "n_upper": count_chars(r"\p{Lu}"),
            "n_digits": count_chars(r"\p{N}"),
            "n_punctuation": count_chars(r"\p{P}\p{S}"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def hash_and_count(parts: Column) -> Column:
        hashes = transform(parts.words, lambda word: xxhash64(word))
        return let(hashes, lambda hashes: build_counts(parts, hashes))

    return let(parts, hash_and_count)


def feature(statistics: Column, name: str) -> Column:
    """Compute one of ``FEATURES`` from a ``text_statistics`` struct; 0 if its counts are zero."""
    if name not in RATIOS:
        return statistics[name].cast("double")
    numerator, denominator = RATIOS[name]
    return statistics[numerator] / greatest(statistics[denominator], lit(1))


def _count_consecutive_duplicates(values: Column) -> Column:
    return size(F.filter(values, lambda value, i: value == get(values, i - 1)))


def _count_words_in_repeated_ngrams(hashes: Column) -> Column:
    """Sort the n-grams to make duplicates adjacent, then count the words the duplicates cover."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                get(sorted_entries, i - 1).window, get(sorted_entries, i + 1).window
            )

        return sort_array(F.filter(sorted_entries, is_duplicate).start)

    def compute_union_size(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return least(lit(REPEAT_WINDOW), start - get(starts, i - 1))

        return total(transform(starts, count_newly_covered))

    def count_covered_words(ngrams: Column) -> Column:
        entries = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        n_covered = let(
            let(sort_array(entries), find_duplicate_starts), compute_union_size
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), n_covered).otherwise(0)

    starts = index_range(size(hashes) - REPEAT_WINDOW + 1)
    ngrams = transform(
        starts, lambda start: xxhash64(F.slice(hashes, start + 1, REPEAT_WINDOW))
    )
    return let(ngrams, count_covered_words)
