"""Document keys, and helpers for joining per-document decisions back to the input rows.

``doc_id`` may be null or duplicated, so operators use a composite key of the id and a hash of the text.
Rows with the same id and text share a key and therefore get the same decision.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

KEY_COLUMNS = ["id", "digest"]
KEY_SCHEMA = "id bigint, digest bigint"

# Replaces null ids and sorts after all other ids.
NULL_ID_SENTINEL = 2**63 - 1

# Fixed size of the broadcast Bloom filter, in 64-bit words.
_BLOOM_FILTER_WORDS = 1 << 18


def key_columns() -> list[Column]:
    """Return the document key expressions, derived from ``doc_id`` and ``text``."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL))
    return [doc_id.alias("id"), xxhash64("text").alias("digest")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the key and text of each document."""
    return docs.select(*key_columns(), "text")


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the key and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*key_columns(), struct("*").alias("row"))


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``keys_df`` and definite non-matches.

    This keeps most texts out of a join against a small key set. The Bloom filter has a fixed size, so
    more keys produce more false positives, but the join result is unaffected.
    """
    key_hash = xxhash64(*KEY_COLUMNS)
    word_index = pmod(shiftright(key_hash, 6), lit(_BLOOM_FILTER_WORDS)).alias("word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    joined_df = rows.select("*", word_index).join(broadcast(bitmap_df), "word", "left")
    is_set = zeroifnull("bits").bitwiseAND(bit_mask) != 0
    return joined_df.where(is_set).drop("word", "bits"), joined_df.where(~is_set).drop(
        "word", "bits"
    )


def fetch_texts(texts_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Inner join the output of ``select_keyed_texts`` to ``keys_df``, which is scanned twice."""
    return split_by_bloom_filter(texts_df, keys_df)[0].join(
        keys_df.hint("merge"), KEY_COLUMNS
    )


def join_decisions(rows: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Left join decisions on the document key. Rows rejected by the Bloom filter skip the shuffle."""
    candidates_df, unmatched_df = split_by_bloom_filter(rows, decisions_df)
    joined_df = candidates_df.join(decisions_df.hint("merge"), KEY_COLUMNS, "left")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def unpack_rows(rows: DataFrame, **added: Column) -> DataFrame:
    """Flatten the ``row`` struct. Columns in ``added`` replace those of the same name or are appended."""
    fields = {name: col("row")[name] for name in rows.schema["row"].dataType.names}
    columns = {
        name.lower() if name.lower() in added else name: value
        for name, value in fields.items()
    }
    return rows.select(
        *(value.alias(name) for name, value in (columns | added).items())
    )
