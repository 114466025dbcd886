"""Jobs that preprocess raw text for search indexing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    substring_index,
)

from millrace.functions.columns import with_column_evaluated_once
from millrace.functions.text import (
    EMAIL_PATTERN,
    replace_all,
    collapse_whitespace,
    strip_markup,
    terms,
    tokens,
)
from millrace.operators import analysis, grams
from millrace.operators.views import union_tables
from millrace.sources.catalog import read_table

ALLOWED_TAGS = ("b", "i")
# Maps each emoji to the word it is indexed as.
EMOJI_WORDS = {"😊": "happy", "😢": "sad", "❤️": "love", "👍": "good"}
# Korean part-of-speech tags that are irrelevant to search: endings, particles, affixes and symbols.
STOP_TAGS = "E IC J MAG MAJ MM SP SSC SSO SC SE XPN XSA XSN XSV UNA NA VSV".split()
_HANGUL_OR_HAN = r"[가-힣\p{IsHan}]"


def _rules(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "text_rules").where(col("kind") == kind)


def clean_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup from pages and descriptions, replace emoji with words and normalize phone numbers."""
    columns_by_table = {
        "pages": ("page_id", "html"),
        "products": ("product_id", "description"),
    }
    sources = {
        name: read_table(spark, data_dir, name, spread=True).select(
            col(id_col).cast("string").alias("doc_id"), col(text_col).alias("text")
        )
        for name, (id_col, text_col) in columns_by_table.items()
    }
    emoji_replaced = replace_all(strip_markup("text", ALLOWED_TAGS), EMOJI_WORDS)
    phones_normalized = regexp_replace(
        emoji_replaced, r"(\d{3})-(\d{4})-(\d{4})", "$1$2$3"
    )
    texts = union_tables(sources, "source")
    return texts.select(
        "source", "doc_id", collapse_whitespace(phones_normalized).alias("clean_text")
    )


def analyze_descriptions(
    spark: SparkSession, data_dir: str, min_length: int = 2, max_length: int = 10
) -> DataFrame:
    """Return distinct terms per description after accent folding, stop word removal, synonym expansion and stemming."""
    products = read_table(spark, data_dir, "products").repartition("product_id")
    return (
        analysis.explode_tokens(
            analysis.with_accent_folded_terms(products, "description"), "product_id"
        )
        .transform(analysis.remove_stop_words, _rules(spark, data_dir, "stop"))
        .transform(analysis.expand_synonyms, _rules(spark, data_dir, "synonym"))
        .transform(analysis.stem, _rules(spark, data_dir, "suffix"))
        .where(length("term").between(min_length, max_length))
        .groupBy("product_id", "term")
        .agg(F.min("position").alias("first_position"))
    )


def gram_vocabulary(
    spark: SparkSession, data_dir: str, min_documents: int = 2
) -> DataFrame:
    """Build the shingle, character n-gram and edge n-gram vocabulary for phrase, infix and type-ahead matching."""
    blocks = grams.partition_documents(
        read_table(spark, data_dir, "documents"), "doc_id", terms("text")
    )
    shingles = grams.build_shingle_vocabulary(blocks, [2, 3]).withColumn(
        "kind", lit("shingle")
    )
    term_grams = grams.build_term_vocabulary(
        blocks, ngram=range(3, 5), edge=range(2, 11)
    )
    vocabulary = term_grams.replace("term", "shingle", ["kind"]).unionByName(shingles)
    return vocabulary.where(col("doc_count") >= min_documents)


def korean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize Korean words in descriptions into stems and compound parts using a morpheme dictionary."""
    products = read_table(spark, data_dir, "products", spread=True)
    non_ascii = products.where(octet_length("description") > length("description"))
    words = non_ascii.select(
        "product_id", posexplode(tokens("description")).alias("word_no", "word")
    )
    korean_words = words.where(col("word").rlike(_HANGUL_OR_HAN))
    segments = analysis.segment_words(korean_words, _rules(spark, data_dir, "morpheme"))
    tokenized = korean_words.join(
        analysis.segments_to_tokens(segments, STOP_TAGS), "word"
    )
    return tokenized.select(
        "product_id", "word_no", "segment_no", "piece_no", "token", "tag"
    )


def duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose names differ only in case, accents, punctuation, word order or repeated words."""
    tokenized = analysis.with_accent_folded_terms(
        read_table(spark, data_dir, "products"), "name"
    )
    fingerprint = array_join(sort_array(array_distinct("terms")), " ")
    keyed = with_column_evaluated_once(
        tokenized.where(size("terms") > 0), "fingerprint", fingerprint
    )
    first_product_id = F.min("product_id").alias("first_product_id")
    return analysis.find_duplicate_keys(
        keyed.select("product_id", "fingerprint"), "fingerprint", first_product_id
    )


def email_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the email addresses in each document and split them into searchable parts."""
    documents = read_table(spark, data_dir, "documents", spread=True).where(
        col("text").contains("@")
    )
    emails = documents.select(
        "doc_id", explode(tokens("text", EMAIL_PATTERN)).alias("written")
    )
    domain = substring_index("address", "@", -1)
    return (
        emails.groupBy("doc_id", lower("written").alias("address"))
        .count()
        .select(
            "doc_id",
            "address",
            substring_index("address", "@", 1).alias("local_part"),
            substring_index(domain, ".", 1).alias("domain_name"),
            domain.alias("domain"),
            col("count").alias("occurrences"),
        )
    )
