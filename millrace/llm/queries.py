"""Queries that run each operator, with production settings, on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, regexp_replace, sha2, trim

from millrace.llm.embedding_dedup import link_near_duplicates
from millrace.llm.extraction import extract_main_text
from millrace.llm.inputs import default_tokenizer, read_corpus_table, spread
from millrace.llm.jaccard import jaccard_join
from millrace.llm.lexical_search import rank_documents
from millrace.llm.lines import dedup_lines
from millrace.llm.manifest import build_manifest
from millrace.llm.mixing import Mix, mix_sources
from millrace.llm.neighbours import build_index, search
from millrace.llm.packing import pack_documents
from millrace.llm.postings import index_documents
from millrace.llm.proofs import audit_copy, proof_digest
from millrace.llm.quality import fit_quality_model
from millrace.llm.substrings import remove_repeated_substrings
from millrace.llm.suffix_dedup import remove_repeated_bytes
from millrace.llm.tokens import count_tokens
from millrace.llm.words import WHITESPACE_PATTERN

TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
MIN_REPEAT_WORDS = 35
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
QUERY_EVERY = 20
NUM_NEIGHBOURS = 20
DUPLICATE_COSINE_THRESHOLD = 0.98
SEARCH_TOP_K = 20
MANIFEST_ARITY = 3
MIN_REPEAT_BYTES = 50


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"))


def build_training_mix(docs: DataFrame) -> Mix:
    """Run ``mix_sources`` with the production settings."""
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_EPOCHS)


def pack_training_sequences(docs: DataFrame) -> DataFrame:
    """Run ``pack_documents`` with the production settings."""
    pieces_df = pack_documents(docs, default_tokenizer(), SEQUENCE_TOKENS, EOS_TOKEN_ID)
    checksum = col("checksum").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def audit_against_manifest(docs: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Run ``audit_copy`` against the production manifest of ``docs``, reducing each proof to a digest."""
    audit_df = audit_copy(build_manifest(docs, MANIFEST_ARITY), copy_df)
    proof_hash = proof_digest("proof").alias("proof_sha256")
    return audit_df.select(
        "doc_id", "leaf", "subroot", "root", proof_hash, "folded_root", "verified"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens of each document, and flag those that exceed ``TOKEN_LIMIT``."""
    counts_df = count_tokens(_documents(spark, data_dir), default_tokenizer())
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into sequences of ``SEQUENCE_TOKENS`` tokens."""
    return pack_training_sequences(_documents(spark, data_dir)).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with its length in code points."""
    texts_df = extract_main_text(spread(read_corpus_table(spark, data_dir, "pages")))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated spans of at least ``MIN_REPEAT_WORDS`` words, and hash the rest."""
    deduped_df = remove_repeated_substrings(
        _documents(spark, data_dir), MIN_REPEAT_WORDS
    )
    normalized_text = trim(
        regexp_replace("text", rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the training mix."""
    mix = build_training_mix(_documents(spark, data_dir))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels``, then return each document's probability of good quality and its ``keep`` flag."""
    docs = _documents(spark, data_dir)
    scored_df = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).score(docs)
    return scored_df.select(
        "doc_id", "score", "keep", "content_score", "metadata_score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, allowing one edit per twelve characters, up to two edits."""
    return dedup_lines(_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ``NUM_NEIGHBOURS`` by inner product for each vector whose id is divisible by ``QUERY_EVERY``."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors_df),
        vectors_df.where(col("vec_id") % QUERY_EVERY == 0),
        NUM_NEIGHBOURS,
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors at ``DUPLICATE_COSINE_THRESHOLD``, and flag each component's representative."""
    linked_df = link_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), DUPLICATE_COSINE_THRESHOLD
    )
    return linked_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ``SEARCH_TOP_K`` documents by BM25 score for each ``benchmark`` item."""
    index = index_documents(_documents(spark, data_dir))
    return rank_documents(
        index, read_corpus_table(spark, data_dir, "benchmark"), SEARCH_TOP_K
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes in spans of ``MIN_REPEAT_BYTES`` or more that repeat an earlier document, and hash the rest."""
    deduped_df = remove_repeated_bytes(_documents(spark, data_dir), MIN_REPEAT_BYTES)
    n_spans = array_size("spans").cast("bigint").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )
