"""Profiling and schema inference for raw logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    octet_length,
    sort_array,
    trim,
)

from millrace.functions.columns import first_matching_rule
from millrace.functions.json_leaves import with_json_leaves
from millrace.functions.logs import delimited_format, with_parsed_fields
from millrace.operators.mappings import DynamicTemplate, infer_mapping, mapped_type
from millrace.operators.typed_json import (
    VALUE_COLUMNS,
    first_seen_mapping,
    explode_leaves,
    build_typed_documents,
    cast_leaf_values,
)
from millrace.sources.catalog import read_table
from millrace.sources.scratch import materialize
from millrace.streaming.job import Job

# Field name patterns that override the inferred type; the first match takes precedence.
TEMPLATES = (
    DynamicTemplate("*_id", "text", "keyword"),
    DynamicTemplate("*_count", "long", "keyword"),
    DynamicTemplate("*_ko", "*", "korean_text"),
)
SERVER_LINE = delimited_format(
    ["time", "level", "component", "node", "text"], ["[", "][", "][", "] [", "] "]
)
LINE_KEY = ["file_path", "line_no"]


def _lines(spark: SparkSession, data_dir: str, *log_types: str) -> DataFrame:
    lines = read_table(spark, data_dir, "log_lines").where(
        col("log_type").isin(*log_types)
    )
    return lines.drop("read_at").distinct()


def mapping_inference(
    spark: SparkSession, data_dir: str, templates: Sequence[DynamicTemplate] = TEMPLATES
) -> DataFrame:
    """Infer the fields and types of schemaless JSON logs, flagging type conflicts."""
    fields = infer_mapping(
        _lines(spark, data_dir, "json", "slowlog"), "log_type", "line"
    )
    has_conflict = count("*").over(Window.partitionBy("log_type", "path")) > 1
    return fields.withColumns(
        {"mapped_type": mapped_type(templates), "conflict": has_conflict}
    )


def typed_event_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    templates: Sequence[DynamicTemplate] = TEMPLATES,
    max_columns: int = 1000,
) -> DataFrame:
    """Load schemaless JSON events into typed fields, and return every value with its field's mapped type.

    Each field's type is inferred from its first value and ``templates``, and saved to ``mapping``. Documents with
    a type mismatch and lines that are not JSON objects go to ``quarantine``; all others go to
    ``events``. See ``build_typed_documents`` for the ``events`` schema and for ``max_columns``.
    """
    job = Job(spark, data_dir, output)
    lines = (
        job.read("log_lines")
        .where(col("log_type") == "json")
        .select(*LINE_KEY, "read_at", "line")
        .distinct()
    )
    documents = materialize(with_json_leaves(lines, "line", "leaves"))
    leaves = explode_leaves(documents.drop("line"), "leaves")
    mapping = job.save(
        "mapping", first_seen_mapping(leaves, ["read_at", *LINE_KEY], templates)
    )
    values = job.save("values", cast_leaf_values(leaves, LINE_KEY, mapping))

    type_mismatches = (
        values.where("is_misfit")
        .groupBy(*LINE_KEY)
        .agg(sort_array(collect_set("path")).alias("misfit_paths"))
    )
    validated = (
        documents.withColumn("is_broken", isnull("leaves"))
        .drop("leaves")
        .join(type_mismatches, LINE_KEY, "left")
    )
    reason = first_matching_rule(
        {"not_an_object": col("is_broken"), "misfit": isnotnull("misfit_paths")}
    )
    validated = validated.withColumn("reason", reason).drop("is_broken")
    job.table("quarantine").overwrite(validated.where(isnotnull("reason")))
    accepted = validated.where(isnull("reason")).select(*LINE_KEY, "read_at")
    job.table("events").overwrite(
        build_typed_documents(accepted, values, LINE_KEY, max_columns)
    )
    return values.select(
        *LINE_KEY,
        "path",
        "value_no",
        "mapped_type",
        *VALUE_COLUMNS.values(),
        "rejected",
    )


def noisy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log volume and the number of WARN and ERROR lines per node and component."""
    lines = with_parsed_fields(
        _lines(spark, data_dir, "server"), "line", SERVER_LINE, "fields"
    )
    node, component, level = (
        trim(f"fields.{name}") for name in ("node", "component", "level")
    )
    return (
        lines.where(node.isNotNull())
        .groupBy(node.alias("node"), component.alias("component"))
        .agg(
            count("*").alias("line_count"),
            count_if(level.isin("WARN", "ERROR")).alias("problem_count"),
            F.sum(octet_length("line")).alias("line_bytes"),
        )
    )
