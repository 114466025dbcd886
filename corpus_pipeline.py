"""Pipeline from raw documents to packed training sequences, built on the ``millrace.llm`` operators.

Each stage takes the session, the previous stage's output, and the data directory. All stages except the
last preserve the input columns, including extra ones. Every stage returns empty output for empty input and
processes texts of any length without truncation. Each starts by releasing the Spark driver memory still
held from earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from millrace.llm.inputs import read_corpus_table, spread
from millrace.llm.jaccard import drop_near_duplicates, jaccard_join
from millrace.llm.lines import recover_original_texts, drop_duplicate_lines
from millrace.llm.memory import release_driver_memory
from millrace.llm.mixing import apply_mix
from millrace.llm.quality import fit_quality_model
from millrace.llm.queries import build_training_mix, pack_training_sequences
from millrace.llm.staging import stage, stage_and_clean_up
from millrace.llm.words import WORD_PATTERN


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    Duplicate rows are all kept or all dropped.
    """
    release_driver_memory(spark)
    docs = spread(docs)
    return fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels")).accepted(
        docs
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words.

    Null texts are also dropped. Duplicate rows count as one document, so they are not deduplicated
    against each other.
    """
    release_driver_memory(spark)
    return _recompute_n_chars(drop_duplicate_lines(spread(docs))).where(
        col("text").rlike(WORD_PATTERN)
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near duplicates.

    Line deduplication reduces a near duplicate to its edited lines, which no longer match anything.
    Documents are therefore compared twice: on their original text and on their current text. Duplicate
    rows collapse to one; all null and blank texts are kept.
    """

    def find_duplicate_ids() -> DataFrame:
        original_clusters = jaccard_join(
            recover_original_texts(docs, read_corpus_table(spark, sf_dir, "documents"))
        )
        return original_clusters.where(col("class_id") < col("doc_id")).select(
            col("doc_id").alias("fragment")
        )

    release_driver_memory(spark)
    duplicate_ids, docs = stage_and_clean_up(spark, find_duplicate_ids), spread(docs)
    release_driver_memory(spark)
    return drop_near_duplicates(
        docs.join(
            duplicate_ids, docs["doc_id"] == duplicate_ids["fragment"], "left_anti"
        )
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled copies keep their ``doc_id``.

    Every input row is counted, including duplicates. Null texts contribute no words.
    """
    release_driver_memory(spark)
    return _recompute_n_chars(apply_mix(docs, build_training_mix(spread(docs))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each chunk, with its token IDs, to a position in a sequence.

    Duplicate rows are packed separately, and a null text becomes a single end token. Other columns are ignored.
    """
    release_driver_memory(spark)
    return pack_training_sequences(spread(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_near_dedup", keep_one_per_class),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each intermediate result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
