"""Small test datasets. All texts, labels and vectors are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = """id digest row key node root rank size count length start offset line score keep spans
    blocks copies weight target draw words n_links n_bytes class_id odd.name""".split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random words that are unlikely to repeat."""
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, and repartition."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS)
    ).repartition(3)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame with clashing columns from tuples. Fields after ``text`` are optional."""
    return with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))


def load_shared_rows(name: str, scale: str = "sf0.01") -> list[tuple]:
    """Load a shared test table as a list of tuples."""
    table = pq.read_table(Path(data_dir(scale)) / f"{name}.parquet")
    return [tuple(row.values()) for row in table.to_pylist()]


def brute_force_components(ids: list, is_linked) -> list[tuple]:
    """Compute connected components by brute force, returning each node's id, degree and minimum reachable id."""
    adjacency = [
        [j for j in range(len(ids)) if j != i and is_linked(i, j)]
        for i in range(len(ids))
    ]
    results = []
    for start, neighbours in enumerate(adjacency):
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - visited
        results.append(
            (
                ids[start],
                len(neighbours),
                min(
                    (ids[node] for node in visited if ids[node] is not None),
                    default=None,
                ),
            )
        )
    return results
