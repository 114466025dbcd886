"""Column expressions for edit distance joins: segment keys, a prefilter and bit-parallel verification.

Only built-in Spark functions are used. Lengths and edits are measured in code points.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_size,
    bit_count,
    call_function,
    col,
    concat,
    get,
    getbit,
    least,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from millrace.functions.columns import with_column_evaluated_once

# The band of 2 * max_edits + 1 diagonals, plus a carry bit, must fit in a signed 64-bit word.
MAX_EDITS = 30
# Segment widths are multiples of this, so texts of similar length usually share a width.
_WIDTH_STEP = 4


def with_probes(
    df: DataFrame, text_col: str, salt: Column, max_edits: int
) -> DataFrame:
    """Add the text length (``chars``) and the substrings that may match a similar text's segments (``probes``).

    Among ``max_edits + 1`` segments, at least one is unedited and has no more edits than segments on
    either side of it (Li, Deng, Wang and Feng, 2011). Leading segments are therefore anchored to the
    start of the text and the rest to the end, so each needs only a few shifts. Segment width depends on
    text length, so a text near a width boundary also probes with the adjacent width.
    Each probe is ``(bucket, start, width)``; the first ``max_edits + 1`` are the text's own segments.
    """
    length = col("chars")
    own_width = col("own_width")
    other_width = col("other_width")
    # Short texts are allowed only one edit, and rounding would make their segments too narrow to be selective.
    step = _WIDTH_STEP if max_edits > 1 else 1

    def segment_width(length: Column) -> Column:
        return (length / (step * (max_edits + 1))).cast("int") * step

    def build_probe(width: Column, segment: int, shift: int) -> Column:
        segments_after = max_edits - segment
        start = (
            1
            + shift
            + (
                segment * width
                if segment <= segments_after
                else length - (segments_after + 1) * width
            )
        )
        bucket = xxhash64(salt, width, lit(segment), substring(text_col, start, width))
        return struct(
            bucket.alias("bucket"), start.alias("start"), width.alias("width")
        )

    def build_probes(width: Column) -> Column:
        shifts = sorted(range(-max_edits, max_edits + 1), key=abs)
        return array(
            *(
                build_probe(width, i, s)
                for s in shifts
                for i in range(abs(s), max_edits + 1 - abs(s))
            )
        )

    # Compute the widths as columns to keep the generated code small enough for the JVM to compile.
    widths_df = with_column_evaluated_once(df, "chars", F.length(text_col)).withColumn(
        "own_width", segment_width(length)
    )
    widths_df = widths_df.withColumn(
        "other_width",
        segment_width(length - max_edits)
        + segment_width(length + max_edits)
        - own_width,
    )
    probes = concat(
        build_probes(own_width),
        when(other_width != own_width, build_probes(other_width)).otherwise(array()),
    )
    return widths_df.select(*df.columns, "chars", probes.alias("probes"))


def bigram_parity(text: Column) -> Column:
    """Return a 64-bit signature in which each character bigram toggles one hashed bit."""
    bigrams = regexp_extract_all(text, lit("(?s)(?=(..))."), 1)
    one = lit(1).cast("bigint")
    return aggregate(
        bigrams,
        one,
        lambda acc, bigram: acc.bitwiseXOR(
            call_function("shiftleft", one, F.hash(bigram))
        ),
    )


def passes_parity_filter(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether two ``bigram_parity`` signatures could be within ``max_edits``. An edit flips at most four bits."""
    return bit_count(left.bitwiseXOR(right)) <= 4 * max_edits


def _let(value: Column, body) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]


def _common_affix_length(left: Column, right: Column, affix_fn) -> Column:
    """Binary search for the length of the common prefix (``affix_fn`` is ``F.left``) or suffix (``F.right``)."""
    max_length = least(F.length(left), F.length(right))

    def try_bit(matched: Column, bit: Column) -> Column:
        candidate = matched + call_function("shiftleft", lit(1), bit)
        return when(
            affix_fn(left, candidate) == affix_fn(right, candidate), candidate
        ).otherwise(matched)

    bits = sequence(log2(max_length + 1).cast("int"), lit(0))
    return least(aggregate(bits, lit(0), try_bit), max_length)


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Strip the common prefix and suffix from both texts, which preserves their edit distance."""
    without_prefix = _let(
        _common_affix_length(left, right, F.left),
        lambda prefix_length: transform(
            array(left, right), lambda text: substr(text, prefix_length + 1)
        ),
    )
    return _let(
        without_prefix,
        lambda pair: _let(
            _common_affix_length(pair[0], pair[1], F.right),
            lambda suffix_length: transform(
                pair, lambda text: F.left(text, F.length(text) - suffix_length)
            ),
        ),
    )


def _banded_myers_within_edits(
    row_chars: Column, column_chars: Column, max_edits: int
) -> Column:
    """Check two character arrays against ``max_edits`` with banded Myers bit vectors (Hyyrö, 2003).

    Bit ``b`` represents diagonal ``b - max_edits``. ``rises`` and ``falls`` are the positive and negative
    vertical deltas (VP and VN). ``distance`` tracks the diagonal that ends in the bottom-right cell. It
    never decreases along that diagonal, so evaluation short-circuits once it exceeds ``max_edits``.
    """
    band_mask = (1 << (2 * max_edits + 1)) - 1
    length_diff = array_size(row_chars) - array_size(column_chars)

    def build_state(column: Column, vp: Column, vn: Column, distance: Column) -> Column:
        deltas = vp.cast("bigint").alias("rises"), vn.cast("bigint").alias("falls")
        return struct(
            column.alias("column"), *deltas, distance.cast("int").alias("distance")
        )

    def nor(a: Column, b: Column) -> Column:
        return a.bitwiseOR(b).bitwiseXOR(band_mask)

    def advance(state: Column, character: Column) -> Column:
        column = state["column"]
        vp = state["rises"]
        vn = state["falls"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carried = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carried.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask)

        def compute_next_state(diagonal_zero: Column) -> Column:
            hp = vn.bitwiseOR(nor(diagonal_zero, vp))
            hn = diagonal_zero.bitwiseAND(vp)
            shifted = shiftright(diagonal_zero, 1)
            distance = (
                state["distance"] + 1 - getbit(diagonal_zero, length_diff + max_edits)
            )
            return build_state(
                column + 1,
                hn.bitwiseOR(nor(shifted, hp)),
                shifted.bitwiseAND(hp),
                distance,
            )

        match_bits = [
            when(get(row_chars, column + bit - max_edits) == character, 1 << bit)
            .otherwise(0)
            .cast("bigint")
            for bit in range(2 * max_edits + 1)
        ]
        next_state = _let(
            _let(sum(match_bits[1:], match_bits[0]), compute_diagonal_zero),
            compute_next_state,
        )
        return when(state["distance"] > max_edits, state).otherwise(next_state)

    # Virtual rows above the matrix mirror the first column: the distance decreases to 0 at the origin, then increases.
    virtual_rows_mask = (1 << max_edits) - 1
    initial_state = build_state(
        lit(0),
        lit(band_mask ^ virtual_rows_mask),
        lit(virtual_rows_mask),
        F.abs(length_diff),
    )
    return aggregate(
        column_chars,
        initial_state,
        advance,
        lambda state: state["distance"] <= max_edits,
    )


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two texts is at most ``max_edits``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"edits must be between 0 and {MAX_EDITS}")
    characters = transform(
        _strip_common_affixes(left, right),
        lambda text: array_remove(split(text, ""), ""),
    )
    return _let(
        characters, lambda pair: _banded_myers_within_edits(pair[0], pair[1], max_edits)
    )
