"""Column expressions for tokenizing text and parsing serialized genre lists."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    format_string,
    from_json,
    get,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    when,
    zip_with,
)

# A token is a run of two or more Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# English function words, plus "name", which appears in every serialized genre entry.
STOP_WORDS = (
    "a about after again against all also among an and any are as at be because been before "
    "between both but by can could down each even ever every few for from had has have here how "
    "if in into is it its last less many may more most much must name never no nor not now of off "
    "on once one only or other our out over own same should since so some still such than that "
    "the their them then there these they this those through to too two under until up upon very "
    "was we were what when where which while who why will with without would yet you your"
).split()

GENRE_ENTRY = "id bigint, name string"
_QUOTED = "|".join(rf"{quote}(?:[^{quote}\\]++|\\.)*+{quote}" for quote in "\"'")


def tokens(text: Column) -> Column:
    """Extract lowercase tokens, including duplicates. Null text yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0)


def tokenize(text: Column, stop_words: Sequence[str]) -> Column:
    """Tokenize a text and remove stop words."""
    return F.filter(tokens(text), lambda token: ~token.isin(list(stop_words)))


def parse_genres(genres: Column) -> Column:
    """Parse a single- or double-quoted JSON array into ``(id, name)`` structs.

    Returns null unless the text is exactly one complete array. Entries are parsed individually, so
    a malformed entry gets a null id without affecting the others.
    """
    # Blank out string literals so that a string containing JSON is not mistaken for an object.
    masked_entries = _parse_list_entries(regexp_replace(genres, _QUOTED, '""'))
    return zip_with(
        _parse_list_entries(genres),
        masked_entries,
        lambda entry, masked: when(
            masked.startswith("{"), from_json(entry, GENRE_ENTRY)
        ),
    )


def _parse_list_entries(text: Column) -> Column:
    """Parse a JSON array into strings, or return null unless the text is exactly one array.

    Spark ignores trailing content after an array. To detect it, the text is wrapped in an outer
    array and followed by its own MD5 hash, a sentinel that the input cannot forge.
    """
    outer = from_json(
        format_string('[%s, ["%s"]]', text, md5(text)), "array<array<string>>"
    )
    return when(get(outer, 1) == array(md5(text)), get(outer, 0))
