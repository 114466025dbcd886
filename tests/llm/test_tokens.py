"""Test vectorized byte-pair encoding against the tokenizers library."""

import os
import random
import string

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from millrace.llm import queries, tokens
from millrace.llm.inputs import default_tokenizer
from millrace.llm.tokens import BytePairEncoder, count_tokens
from tests.llm.corpus import documents, random_text, load_shared_rows
from tests.support import assert_rows, data_dir

FRAGMENTS = [
    *[
        "'",
        "s",
        "t",
        "re",
        "ve",
        "m",
        "ll",
        "d",
        "S",
        "a",
        "aaa",
        "é",
        "漢",
        "é",
        "1",
        "٣",
        "½",
    ],
    *[" ", "  ", "\n", "\r\n", "\t", "\xa0", "\x85", "\x1c", " ", "　", "​"],
    *["!", "==", "\0", "😀", "<|", "endoftext|>", "<|endoftext|>"],
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_ids_match_library_on_edge_cases(library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    texts += [
        f"a{chr(code)}1{chr(code)} "
        for code in rng.sample([*range(0xD800), *range(0xE000, 0x32000)], 5000)
    ]
    texts += [
        None,
        "a" * 100_001,
        " " * 5000,
        "=-" * 3000,
        random_text(rng, 2000).replace(" ", ""),
    ]
    encoder = BytePairEncoder(default_tokenizer())
    ids, offsets = encoder.encode(pa.array(texts))
    expected = list(map(library, texts))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected
    assert encoder.count(pa.array(texts)).tolist() == list(map(len, expected))


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_letters])
def test_long_pre_token_needs_few_merge_steps(library, monkeypatch, letters):
    text = "".join(random.Random(3).choices(letters, k=300_000))
    calls = []
    original_fn = tokens._without_overlaps
    monkeypatch.setattr(
        tokens,
        "_without_overlaps",
        lambda positions: calls.append(len(positions)) or original_fn(positions),
    )
    ids, _ = BytePairEncoder(default_tokenizer()).encode(pa.array([text]))
    assert ids.tolist() == library(text) and len(calls) < 100


def test_count_tokens_handles_edge_case_rows(cramped_spark, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(random.Random(2), 150_000)),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(library(text)))
        for doc_id, text in rows
    ]
    assert_rows(
        count_tokens(documents(cramped_spark, rows), default_tokenizer()), expected
    )
    assert count_tokens(documents(cramped_spark, []), default_tokenizer()).count() == 0


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xff").cast("string").alias("text")
    )
    assert_rows(count_tokens(docs, default_tokenizer()), [(0, 4, len(library("a�")))])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_counts_query_covers_every_document(spark, library):
    counts = [
        (doc_id, len(text.encode()), len(library(text)))
        for doc_id, text, *_ in load_shared_rows("documents")
    ]
    assert_rows(
        queries.token_counts(spark, data_dir("sf0.01")),
        [(*row, row[2] > 512) for row in counts],
    )
