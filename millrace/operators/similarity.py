"""Find similar documents by the BM25 score of their top TF-IDF terms (keywords)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from millrace.functions.scoring import idf, bm25_tf_saturation
from millrace.operators.best_holders import find_top_matches
from millrace.operators.index import Index
from millrace.operators.joins import with_global_aggregates
from millrace.operators.ordered import (
    SLICES_PER_TASK,
    slice_hot_keys,
    shuffle_partition_count,
)
from millrace.operators.ranking import top_k_per_group
from millrace.operators.search import best_first, sum_term_weights, term_weights
from millrace.sources.scratch import broadcast_if_small, materialize

MAX_KEYWORDS = 12
# Weights are quantized to multiples of this so that scores do not depend on summation order.
_WEIGHT_PRECISION = 2.0**-40
# Sizes tiles so that each side has about as many terms as a pair of blocks has scores.
_TERMS_PER_ROW = 4


def _shared_term_postings(index: Index, postings: DataFrame) -> DataFrame:
    """Return the postings of terms that occur in more than one document, with their ``idf``."""
    shared = postings.join(index.terms.where(col("df") > 1), ["field", "term"])
    with_stats = with_global_aggregates(
        shared, index.fields, n_docs=F.max("n_docs"), avg_len=F.max("avg_len")
    )
    return with_stats.withColumn("idf", idf(col("df"), col("n_docs")))


def more_like_this(
    index: Index, field: str, requests: DataFrame, size: int
) -> DataFrame:
    """Return the exact top matches for each request (a ``search_id`` and a source document id)."""
    index, doc_id = index.only(field), index.doc_id
    source_postings = _shared_term_postings(
        index, index.postings.join(broadcast_if_small(requests), doc_id)
    )
    tf_idf_order = [(col("tf") * col("idf")).desc(), "term"]
    keywords = top_k_per_group(
        source_postings, ["search_id"], tf_idf_order, MAX_KEYWORDS
    )
    queries = keywords.groupBy("search_id", col(doc_id).alias("source")).agg(
        collect_list("term").alias("terms"), lit(1).alias("required")
    )
    weights = term_weights(index, queries, [field], "source", "required")
    scores = sum_term_weights(weights.where(col(doc_id) != col("source")), doc_id)
    return top_k_per_group(scores, ["search_id"], best_first(doc_id), size)


def _term_vectors(index: Index) -> DataFrame:
    """Return each document's shared ``terms`` (rarest first), their ``weights`` and its ``keywords``."""
    tf, term_idf = col("tf"), col("idf")
    weight = term_idf * bm25_tf_saturation(tf, col("doc_len"), col("avg_len"))
    weight = ceil(weight / _WEIGHT_PRECISION) * _WEIGHT_PRECISION
    entry = struct(
        "df", "term", weight.alias("weight"), (-tf * term_idf).alias("dullness")
    )
    docs = _shared_term_postings(index, index.postings).groupBy(
        col(index.doc_id).alias("id")
    )
    ranked = sort_array(arrays_zip("entries.dullness", "entries.term"))
    return docs.agg(sort_array(collect_list(entry)).alias("entries")).select(
        "id",
        col("entries.term").alias("terms"),
        col("entries.weight").alias("weights"),
        F.slice(ranked, 1, MAX_KEYWORDS)["term"].alias("keywords"),
    )


def _score_matrix(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    """Score every candidate against every query's keywords with a single matrix product."""
    query_terms = pc.unique(pc.list_flatten(queries["keywords"]))
    shared_terms = query_terms.filter(
        pc.is_in(query_terms, pc.unique(pc.list_flatten(candidates["terms"])))
    )

    def to_dense_matrix(terms: pa.ChunkedArray, values) -> np.ndarray:
        # Terms found on only one side map to an extra column, which is then dropped.
        matrix = np.zeros((len(terms), len(shared_terms) + 1))
        columns = pc.index_in(pc.list_flatten(terms), shared_terms).fill_null(
            len(shared_terms)
        )
        matrix[
            np.repeat(np.arange(len(terms)), pc.list_value_length(terms)),
            columns.to_numpy(),
        ] = values
        return matrix[:, :-1]

    weights = pc.list_flatten(candidates["weights"]).to_numpy()
    return (
        to_dense_matrix(queries["keywords"], 1.0)
        @ to_dense_matrix(candidates["terms"], weights).T
    )


def _score_lower_bounds(vectors: DataFrame, k: int, block_rows: int) -> DataFrame:
    """Compute a lower bound (``floor``) on the top ``k`` match scores of most documents.

    Each document is exploded to one row per keyword, with a sort key of that keyword and the document's
    more frequent terms, rarest first. Sorting clusters similar documents, so scoring within a block gives
    a tight bound.
    """
    suffix = F.slice(
        "terms", array_position("terms", col("head")).cast("int"), MAX_KEYWORDS
    )
    exploded = vectors.withColumn("head", explode("keywords")).withColumn(
        "heading", array_join(suffix, " ")
    )
    order = ["heading", "id"]
    sliced = slice_hot_keys(
        exploded,
        ["head"],
        order,
        SLICES_PER_TASK * shuffle_partition_count(vectors.sparkSession),
    )
    partitioned = (
        exploded.repartition("head")
        if sliced is None
        else sliced.repartition("head", "_slice")
    )

    def compute_block_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                block = batch.slice(start, block_rows)
                block = block.take(pc.index_in(pc.unique(block["id"]), block["id"]))
                if len(block) >= k:
                    kth_scores = np.partition(_score_matrix(block, block), -k)[:, -k]
                    yield pa.record_batch({"id": block["id"], "floor": kth_scores})

    schema = vectors.select("id", lit(0.0).alias("floor")).schema
    bounds = (
        partitioned.sortWithinPartitions(*order)
        .select(*vectors.columns)
        .mapInArrow(compute_block_bounds, schema)
    )
    return bounds.groupBy("id").agg(F.max("floor").alias("floor"))


def _slice_from_position(column: str) -> Column:
    """Slice an array column from the zero-based position ``at`` to its end."""
    return F.slice(column, col("at") + 1, F.size(column)).alias(column)


def _essential_keywords(queries: DataFrame, term_stats: DataFrame) -> DataFrame:
    """Return one row per query and essential ``term``, with the ``keywords`` from that term onward.

    Keywords are ordered rarest first. As in MaxScore, trailing keywords are pruned if their maximum
    weights sum to less than the query's score lower bound.
    """
    exploded = queries.select("*", posexplode("keywords").alias("at", "term"))
    keywords = exploded.select(
        "id", "floor", "at", "term", _slice_from_position("keywords")
    ).join(term_stats, "term")
    upper_bound = F.sum("ceiling").over(Window.partitionBy("id").orderBy(desc("at")))
    return (
        keywords.withColumn("reach", upper_bound)
        .where(col("reach") >= col("floor"))
        .drop("at", "ceiling", "reach")
    )


def _search_tiles(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Find each query's top ``k`` among the documents containing its essential keywords, in per-term tiles.

    Each row in a tile carries only the tile's term and its own more frequent terms. A pair therefore gets
    its full score in the tile of its rarest shared term, and a partial score in any other.
    """
    tile_rows = max(block_rows, block_rows**2 // _TERMS_PER_ROW)

    def hash_to_block(count_col: str) -> Column:
        return pmod(xxhash64("id"), ceil(col(count_col) / tile_rows))

    def explode_blocks(count_col: str) -> Column:
        return explode(sequence(lit(0), ceil(col(count_col) / tile_rows) - 1))

    def group_by_tile(side: DataFrame, *columns: str) -> GroupedData:
        # Both sides share lineage, so re-alias the columns to avoid ambiguous references.
        names = ["term", "row", "column", "id", *columns]
        return side.select(*names).toDF(*names).groupBy(*names[:3])

    exploded = vectors.select("*", posexplode("terms").alias("at", "term"))
    postings = exploded.select(
        "id", "term", _slice_from_position("terms"), _slice_from_position("weights")
    )
    term_stats = postings.groupBy("term").agg(
        F.max(get("weights", 0)).alias("ceiling"), count("*").alias("holders")
    )
    query_side = materialize(_essential_keywords(queries, term_stats))
    sizes = materialize(
        query_side.groupBy("term", "holders").agg(count("*").alias("seekers"))
    )

    query_side = query_side.select("id", "keywords", "floor", "term").join(
        sizes, "term"
    )
    query_side = query_side.withColumns(
        {"row": hash_to_block("seekers"), "column": explode_blocks("holders")}
    )
    candidate_side = postings.join(sizes, "term").withColumns(
        {"row": explode_blocks("seekers"), "column": hash_to_block("holders")}
    )
    schema = vectors.select(
        "id", col("id").alias("similar_id"), lit(0.0).alias("score")
    ).schema
    tiles = group_by_tile(query_side, "keywords", "floor").cogroup(
        group_by_tile(candidate_side, "terms", "weights")
    )
    matches = tiles.applyInArrow(
        lambda left, right: find_top_matches(left, right, k, tile_rows), schema
    )
    pairs = (
        matches.repartition("id")
        .groupBy("id", "similar_id")
        .agg(F.max("score").alias("score"))
    )
    return top_k_per_group(pairs, ["id"], [desc("score"), "similar_id"], k)


def more_like_this_for_all(
    index: Index, field: str, size: int, block_rows: int = 1000
) -> DataFrame:
    """Return the exact top matches (``similar_id``) for every document. Ties go to the smaller id.

    Running ``more_like_this`` for every document would join all pairs that share a frequent term. Instead,
    identical documents are deduplicated into one query. A cheap first pass computes a score lower bound per
    query, and only documents containing a keyword needed to reach that bound are then scored. ``block_rows``
    limits memory per task and does not affect the result.
    """
    vector_cols = ["terms", "weights", "keywords"]
    k = size + 1
    vectors = materialize(_term_vectors(index.only(field)))
    # k allows for a document matching itself. Among duplicates, only the k smallest ids can be selected.
    candidates = materialize(top_k_per_group(vectors, vector_cols, ["id"], k))
    representatives = candidates.where(col("rank_no") == 1)
    lower_bounds = _score_lower_bounds(candidates, k, max(block_rows // 4, k))
    rarest_first = F.filter(
        "terms", lambda term: array_contains("keywords", term)
    ).alias("keywords")
    queries = (
        representatives.select("id", rarest_first)
        .join(lower_bounds, "id", "left")
        .fillna(0.0, "floor")
    )

    matches = _search_tiles(queries, candidates, k, block_rows).groupBy("id")
    match_lists = matches.agg(
        collect_list(struct("rank_no", "similar_id", "score")).alias("best")
    )
    match_lists = representatives.join(match_lists, "id").select(
        *vector_cols, sort_array("best").alias("best")
    )
    non_self_matches = F.slice(
        F.filter("best", lambda match: match["similar_id"] != col("id")), 1, size
    )
    results = vectors.join(match_lists, vector_cols).select(
        "id", posexplode(non_self_matches).alias("at", "match")
    )
    rank_no = (col("at") + 1).alias("rank_no")
    return results.select(
        col("id").alias(index.doc_id), rank_no, "match.similar_id", "match.score"
    )
