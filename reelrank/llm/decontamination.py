"""Detect benchmark items in documents, even when their numbers, names and units have changed.

Each text is converted to a template by replacing numbers, names and units with typed placeholders.
Pronouns are replaced too, since they change with the names. Document and benchmark templates are
then joined on hashed token windows. An occurrence that fills the slots with different values counts
only if the substitution is consistent: values repeated in the item are still repeated, and distinct
names stay distinct. Windows of plain lowercased words are also joined, so changes in case or
punctuation cannot hide a copy. Texts with multi-word names or numbers are tokenized a second time
with each one merged into a single token, so it can fill one slot. All of this is implemented with
native Spark expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reelrank.llm.expressions import compute_once, let, row_key, text_or_empty
from reelrank.llm.sieve import split_by_bitmap_filter
from reelrank.operators.joins import lookup
from reelrank.runtime import materialize, store_with_metrics

# Scripts without spaces between words. Kana long vowel marks are not assigned to a single script.
UNSPACED_SCRIPTS = (
    "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet "
    "Javanese Balinese"
).split()
_UNSPACED_CHAR_CLASS = (
    "".join(rf"\p{{Is{script}}}" for script in UNSPACED_SCRIPTS) + r"\x{30FC}\x{FF70}"
)

# A token is a word, one letter of an unspaced script, a number with its internal separators, or a
# currency or percent sign. No unspaced script lies below U+0E00, which avoids most script lookups.
TOKEN_PATTERN = (
    rf"[[\p{{L}}\p{{M}}]&&[\x00-\x{{0DFF}}[^{_UNSPACED_CHAR_CLASS}]]]+|\p{{L}}\p{{M}}*"
    r"|\p{N}(?:[\p{N}.,:/]*\p{N})?|[\p{Sc}%]"
)

# English number words, singular units of measure and personal pronouns.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion"
).split()
UNITS = (
    "mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre "
    "inch inches ft foot feet yard mile mph kph mg g kg milligram gram kilogram ton tonne oz ounce "
    "lb pound ml l milliliter liter millilitre litre cup pint quart gallon "
    "s sec second min minute h hr hour day week month year cent dollar euro yen percent degree"
).split()
UNIT_SYMBOLS = ["$", "€", "£", "¥", "%"]
PRONOUNS = (
    "he him his himself she her hers herself they them their theirs themselves".split()
)

# Minimum non-placeholder words per template window; otherwise any run of numbers would match it.
MIN_FIXED_WORDS = 3

# The combining grapheme joiner is an invisible mark, so the tokenizer does not split on it.
_GRAPHEME_JOINER = "\u034f"
_NUMBER_WORD_PATTERN = f"(?i:{'|'.join(NUMBER_WORDS)})"

# A three-character prefix check rejects most words before the full alternation is tried.
_NUMBER_PREFIX_PATTERN = "".join(
    f"[{''.join(sorted(set(letters)))}]" for letters in zip(*NUMBER_WORDS)
)
_SLOT_SEPARATOR_PATTERN = (
    r"[ -](?:(?=\p{Lu}\p{Ll})(?<=\p{Lu}\p{Ll}{1,24}.)"
    rf"|(?={_NUMBER_PREFIX_PATTERN})(?={_NUMBER_WORD_PATTERN}(?!\p{{L}}))(?<=(?<!\p{{L}}){_NUMBER_WORD_PATTERN}.))"
)

_WORD, _NUMBER, _NAME, _UNIT, _PRONOUN = range(5)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for leak detection.

    An item has leaked if matching windows cover at least ``min_tokens`` of its tokens or a
    ``min_share`` fraction of them. Items with fewer than ``min_phrase`` tokens must match the
    entire document.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.6
    min_phrase: int = 3


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``(doc_id, item_id, n_matched, share, n_changed)`` for each document/item match.

    ``benchmark`` has ``item_id`` and ``text``. ``n_matched`` is the number of item tokens matched,
    ``share`` is their fraction of the item, and ``n_changed`` counts slots with substituted values.
    An item shorter than a window must match in full. In scripts without spaces, such as Chinese,
    Japanese and Thai, each letter is a token. Long texts are scanned in full, in linear time. Null
    texts never match, duplicate rows count once and other columns are ignored. If either input is
    empty, no rows are returned.
    """
    return _match_benchmark_items(docs, benchmark, config).drop("key")


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the worst leak for each row of ``docs``.

    The worst leak has the highest share, with ties broken by lowest ``item_id``. Rows with null or
    duplicate IDs are evaluated on their own text. If the benchmark is empty, no row is contaminated.
    """
    leak = struct("item_id", "n_matched", "share", "n_changed")
    worst_leak = min_by(leak, struct(-col("share"), leak)).alias("worst")
    leaks = (
        _match_benchmark_items(docs, benchmark, config)
        .groupBy("key")
        .agg(count("*").alias("n_items"), worst_leak)
    )
    keyed_docs = docs.select("doc_id", row_key().alias("key"))
    return (
        lookup(keyed_docs, materialize(leaks), "key", "left", costly=True)
        .select(
            "doc_id", isnotnull("worst").alias("contaminated"), "n_items", "worst.*"
        )
        .fillna(0, ["n_items", "n_matched", "share", "n_changed"])
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` flags and return the rest unchanged."""
    leaked_keys = materialize(
        _match_benchmark_items(docs, benchmark, config).select("key").distinct()
    )
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    return lookup(keyed_docs, leaked_keys, "key", "left_anti").select("row.*")


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    (index, widths), position = _build_benchmark_index(benchmark, config.window), col(
        "place"
    )
    windows = _explode_windows(
        _tokenize(docs, col("doc_id"), row_key().alias("key")), widths, config
    )
    windows, _ = split_by_bitmap_filter(windows, index, "window")
    windows = windows.withColumn("words", F.slice("words", position + 1, max(widths)))
    windows = windows["doc_id", "key", "is_fused", "window", "place", "words"]
    doc_words = F.slice("words", 1, F.size("expected"))
    aligned = zip_with(
        "expected", doc_words, lambda token, word: token.withField("found", word)
    )
    group_keys = "doc_id", "key", "is_fused", "item"
    # Windows of one occurrence share an offset, so a group is bounded by the item's window count.
    occurrences = (
        lookup(windows, index, "window", costly=True)
        .groupBy(*group_keys, position - col("expected")[0]["place"])
        .agg(collect_set(aligned).alias("windows"))
    )
    tokens = occurrences.select(
        *group_keys, inline(_get_accepted_tokens(col("windows")))
    )
    n_matched = F.size(collect_set("place"))
    changed_position = when(col("found") != col("word"), col("place"))
    leak = struct("n_matched", "share", "n_changed")
    best_match = max_by(leak, struct("share", -col("n_changed"), "n_matched"))
    return (
        tokens.groupBy(*group_keys)
        .agg(
            n_matched.alias("n_matched"),
            F.size(collect_set(changed_position)).alias("n_changed"),
        )
        .withColumn("share", col("n_matched") / col("item.n_tokens"))
        .filter(
            (col("n_matched") >= config.min_tokens) | (col("share") >= config.min_share)
        )
        .groupBy("doc_id", "key", "item.item_id", "item.version")
        .agg(best_match.alias("leak"))
        .select("doc_id", "key", "item_id", "leak.*")
    )


def _tokenize(texts: DataFrame, *id_cols: Column) -> DataFrame:
    """Return lowercased ``words``, ``kinds``, and ``plain`` and ``template`` hashes per text variant."""
    variants = let(
        text_or_empty(),
        lambda text: array(
            text, regexp_replace(text, _SLOT_SEPARATOR_PATTERN, _GRAPHEME_JOINER)
        ),
    )
    df = texts.select(
        *id_cols, posexplode(array_distinct(variants)).alias("is_fused", "text")
    )
    tokens = regexp_extract_all("text", lit(TOKEN_PATTERN), 0)
    df = df.select("*", compute_once(tokens=tokens)).drop("text")
    words = transform("tokens", lambda token: lower(token))
    df = df.select("*", compute_once(words=words))

    def classify_token(token: Column, word: Column) -> Column:
        return (
            when(word.isin(NUMBER_WORDS) | word.between("0", ":"), _NUMBER)
            .when(word.isin(UNIT_SYMBOLS), _UNIT)
            .when(word.isin(PRONOUNS), _PRONOUN)
            .when((token != word) & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), _NAME)
            .when((col("is_fused") == 1) & word.contains(_GRAPHEME_JOINER), _NUMBER)
            .otherwise(_WORD)
        )

    def tag_units(kinds: Column) -> Column:
        """Tag unit names only after a number, since short unit names are also ordinary words."""
        unit_names = [*UNITS, *(unit + "s" for unit in UNITS)]
        return transform(
            kinds,
            lambda kind, i: when(
                (get(kinds, i - 1) == _NUMBER) & col("words")[i].isin(unit_names), _UNIT
            ).otherwise(kind),
        )

    kinds = let(zip_with("tokens", "words", classify_token), tag_units)
    word_hashes = transform("words", lambda word: xxhash64(word))
    df = df.select("*", compute_once(kinds=kinds, plain=word_hashes)).drop("tokens")
    template = zip_with(
        "plain",
        "kinds",
        lambda word_hash, kind: when(kind == _WORD, word_hash).otherwise(kind),
    )
    return df.select("*", compute_once(template=template))


def _explode_windows(
    tokens: DataFrame, widths: list[int], config: MatchConfig
) -> DataFrame:
    """Return one ``window`` hash per start position (``place``), width and hash type."""

    def build_hash(col_name: str, width: int) -> Column:
        window_hash = _hash_window(col_name, width)
        return (
            window_hash
            if width >= config.min_phrase
            else when(F.size(col_name) == width, window_hash)
        )

    exploded = tokens.select("*", posexplode_outer("plain").alias("place", "unused"))
    hashes = [
        build_hash(col_name, width)
        for width in widths
        for col_name in ("plain", "template")
    ]
    return exploded.withColumn("window", explode(array(*hashes)))


def _hash_window(col_name: str, width: int) -> Column:
    tokens = (col(col_name)[col("place") + offset] for offset in range(width))
    return when(col("place") + width <= F.size(col_name), xxhash64(*tokens))


def _build_benchmark_index(
    benchmark: DataFrame, window_size: int
) -> tuple[DataFrame, list[int]]:
    """Return the ``(window, item, expected)`` index of each window's tokens, and the widths used."""
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    items = _tokenize(items, col("item_id"), xxhash64("text").alias("version"))
    n_tokens = F.size("words")
    position = col("place")
    width = least(n_tokens, lit(window_size))
    start_positions = when(n_tokens > 0, sequence(lit(0), n_tokens - width))
    expected = transform(
        sequence(position, position + width - 1),
        lambda i: struct(
            i.alias("place"),
            col("words")[i].alias("word"),
            col("kinds")[i].alias("kind"),
        ),
    )

    def build_hash(col_name: str) -> Column:
        sizes = range(1, window_size + 1)
        return coalesce(
            *(when(width == size, _hash_window(col_name, size)) for size in sizes)
        )

    n_fixed = F.size(F.filter(expected, lambda token: token.kind == _WORD))
    hashes = array(
        build_hash("plain"), when(n_fixed >= MIN_FIXED_WORDS, build_hash("template"))
    )
    index = items.withColumn("place", explode(start_positions)).select(
        explode(array_distinct(array_compact(hashes))).alias("window"),
        struct("item_id", "version", n_tokens.alias("n_tokens")).alias("item"),
        expected.alias("expected"),
    )
    index, metrics = store_with_metrics(index, widths=collect_set(F.size("expected")))
    return index, sorted(metrics["widths"]) or [window_size]


def _get_accepted_tokens(windows: Column) -> Column:
    """Return an occurrence's tokens, limited to unchanged windows if its slots are inconsistent.

    Grammatical variation is allowed: a unit may be singular in one place and plural in another,
    and one pronoun may map to two, such as "her" to "him" and "his".
    """

    def substitution_key(token: Column) -> Column:
        value = when(token.kind == _UNIT, _singularize(token.found)).otherwise(
            token.found
        )
        return concat_ws(" ", token.word, value)

    def is_consistent(slots: Column) -> Column:
        names = F.filter(slots, lambda token: token.kind == _NAME)
        has_unique_mapping = _count_distinct(
            transform(slots, substitution_key)
        ) == _count_distinct(slots.word)
        return has_unique_mapping & (
            _count_distinct(names.word) == _count_distinct(names.found)
        )

    slots = F.filter(
        flatten(windows), lambda token: token.kind.isin(_NUMBER, _NAME, _UNIT)
    )
    unchanged = F.filter(windows, lambda tokens: tokens.word == tokens.found)
    return flatten(when(let(slots, is_consistent), windows).otherwise(unchanged))


def _singularize(unit: Column) -> Column:
    return when(unit == "feet", "foot").otherwise(
        regexp_replace(unit, "(?<=ch)es$|s$", "")
    )


def _count_distinct(values: Column) -> Column:
    return F.size(array_distinct(values))
