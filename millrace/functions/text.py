"""Column expressions for text: tokenization, normalisation, prefixes, HTML stripping and edit distance."""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    decode,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    soundex,
    split,
    substring,
    transform,
    translate,
    trim,
    unhex,
    when,
)

from millrace.functions.columns import ColumnLike, as_column

WORD_CHARACTER = r"[\p{L}\p{N}]"
# Anchor email matches to the start of a run of local-part characters to keep the scan linear.
_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
EMAIL_PATTERN = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"

# Tokenizer name -> regex that matches one token.
TOKENIZERS = {
    "standard": f"{WORD_CHARACTER}+",
    "letters": r"\p{L}+",
    "whitespace": r"\S+",
    "keyword": r"(?s).+",
    "url_email": rf"""https?://[^\s<>"]*[^\s<>".,;:!?)]|{EMAIL_PATTERN}|{WORD_CHARACTER}+""",
}

# HTML entities to decode. The ampersand must come last to avoid double decoding.
HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&copy;": "©",
    "&middot;": "·",
    "&nbsp;": " ",
    "&amp;": "&",
}


def tokens(text: ColumnLike, tokenizer: str = "standard") -> Column:
    """Tokenize text using a named tokenizer or a regex that matches one token."""
    return regexp_extract_all(text, lit(TOKENIZERS.get(tokenizer, tokenizer)), 0)


def terms(text: ColumnLike) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return transform(tokens(text), lower)


def normalise_text(text: ColumnLike) -> Column:
    """Return the lowercase alphanumeric tokens joined by single spaces."""
    return lower(array_join(tokens(text), " "))


def inclusive_range(first: int | Column, last: Column) -> Column:
    """Return the integers from ``first`` to ``last`` inclusive, or null if ``last < first``."""
    return when(last >= first, sequence(lit(first), last))


def prefixes(term: Column, min_length: int, max_length: int) -> Column:
    """Return a term's prefixes (edge n-grams) of ``min_length`` to ``max_length`` characters."""
    lengths = inclusive_range(min_length, least(length(term), lit(max_length)))
    return coalesce(transform(lengths, lambda n: F.left(term, n)), array())


def path_prefixes(path: ColumnLike, separator: str = "/") -> Column:
    """Return every prefix of a path, shortest first, ignoring empty segments."""
    segments = array_remove(split(path, re.escape(separator)), "")
    return transform(
        segments, lambda _, i: array_join(F.slice(segments, 1, i + 1), separator)
    )


def replace_all(text: ColumnLike, replacements: Mapping[str, str]) -> Column:
    """Apply literal string replacements in order."""
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])),
        replacements.items(),
        as_column(text),
    )


def strip_markup(html: ColumnLike, keep: Sequence[str] = ()) -> Column:
    """Replace comments, scripts, styles and tags not in ``keep`` with spaces, then decode entities."""
    hidden_pattern = r"(?is)<!--.*?-->|<(script|style)(?=[\s/>])[^>]*+>.*?</\1\s*>"
    keep_lookahead = f"(?!/?(?:{'|'.join(map(re.escape, keep))})>)" if keep else ""
    visible = regexp_replace(html, hidden_pattern, " ")
    return replace_all(
        regexp_replace(visible, rf"(?i)<{keep_lookahead}[a-z/!][^>]*+>", " "),
        HTML_ENTITIES,
    )


def collapse_whitespace(text: ColumnLike) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r"\s{2,}|[^\S ]", " "))


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Build ``F.translate`` arguments for characters that decompose to one base character plus marks."""
    mapping = {}
    for character in filter(unicodedata.decomposition, map(chr, range(0x80, 0x30000))):
        decomposed = unicodedata.normalize("NFD", character)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != character:
            mapping[character] = base
    return "".join(mapping), "".join(mapping.values())


def _compose_hangul(text: Column) -> Column:
    """Compose conjoining Hangul jamo into syllables using the Unicode composition algorithm."""
    syllable_pattern = "[\u1100-\u1112][\u1161-\u1175][\u11a8-\u11c2]?"

    def compose_syllable(token: Column) -> Column:
        lead, vowel, tail = (F.ascii(substring(token, pos, 1)) for pos in (1, 2, 3))
        code = 0xAC00 + ((lead - 0x1100) * 21 + vowel - 0x1161) * 28
        code = code + greatest(tail - 0x11A7, lit(0))
        return when(
            length(token) > 1, decode(unhex(F.hex(code)), "UTF-16BE")
        ).otherwise(token)

    return array_join(
        transform(tokens(text, f"(?s){syllable_pattern}|."), compose_syllable), ""
    )


def strip_accents(text: ColumnLike) -> Column:
    """Remove accents: decompose canonically, drop combining marks and recompose."""
    text = as_column(text)
    unaccented = regexp_replace(translate(text, *_build_accent_mapping()), r"\p{M}", "")
    is_ascii = octet_length(text) == length(text)
    has_jamo = text.rlike("[\u1100-\u1112]")
    return (
        when(is_ascii, text)
        .when(has_jamo, _compose_hangul(unaccented))
        .otherwise(unaccented)
    )


def sound_key(name: ColumnLike) -> Column:
    """Return the Soundex code of each word in a name, joined by spaces."""
    return array_join(transform(tokens(strip_accents(name), "[A-Za-z]+"), soundex), " ")


def auto_fuzziness(term: ColumnLike) -> Column:
    """Return the maximum edit distance for a term: 0 for up to 2 characters, 1 for up to 5, otherwise 2."""
    return when(length(term) <= 2, 0).when(length(term) <= 5, 1).otherwise(2)


def _within_edits_pattern(max_edits: int, full_match: bool) -> str:
    """Build a regex matching ``a + "\\n" + b`` when ``a`` is within ``max_edits`` of ``b``.

    If ``full_match`` is false, ``a`` may match any prefix of ``b`` instead.
    """
    # The lookahead pins the longest common prefix. Each edit then transposes two characters or
    # consumes at most one from each side; the text up to the next edit must match on both sides.
    left = r"(?=(?<start>.*).*\n\k<start>)\k<start>"
    right = r"\k<start>"
    for n in range(max_edits):
        left += rf"(?:(?<x{n}>.)(?<y{n}>.)|.?(?<plain{n}>))(?<same{n}>.*)"
        right += rf"(?:\k<y{n}>\k<x{n}>|\k<plain{n}>.?)\k<same{n}>"
    return rf"(?d)\A{left}\n{right}" + (r"\z" if full_match else "")


def edit_distance(a: ColumnLike, b: ColumnLike, to_prefix: bool = False) -> Column:
    """Return the optimal string alignment distance from ``a`` to ``b``, or null if it exceeds 2.

    An edit is an insertion, deletion, substitution or adjacent transposition, and no character is
    edited twice. Spark's ``levenshtein`` does not support transpositions. With ``to_prefix``, the
    distance is to the closest prefix of ``b``. Neither input may contain a line feed.
    """
    pair = concat(a, lit("\n"), b)
    distances = (
        when(pair.rlike(_within_edits_pattern(n, not to_prefix)), n) for n in range(3)
    )
    return coalesce(*distances)
