"""Stream stages whose rows are counted on their way through, by the very job that writes the result."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from millrace.functions.columns import create_single_row_df, with_column_evaluated_once
from millrace.sources.table import Table
from millrace.streaming.job import Step
from millrace.streaming.upkeep import Transform

COUNT_COLUMNS = ("rows_in", "rows_out", "error_count", "dropped_count")


class Stage(NamedTuple):
    """Passes on the rows that meet ``keeps``, after ``prepare`` has added whatever columns that needs.

    The other rows are errors if the stage ``rejects``, and merely dropped if not. ``prepare`` must work row
    by row: behind a shuffle, the rows of a task that is run again could be counted twice.
    """

    name: str
    keeps: Column
    rejects: bool = False
    prepare: Transform = lambda rows: rows


def _stage_counts_struct(number: int, stage: Stage, observation: Observation) -> Column:
    entered, left = (observation.get.get(name) or 0 for name in ("entered", "left"))
    errors = entered - left if stage.rejects else 0
    figures = zip(COUNT_COLUMNS, (entered, left, errors, entered - left - errors))
    named = (lit(figure).cast("bigint").alias(name) for name, figure in figures)
    return struct(lit(number).alias("stage_no"), lit(stage.name).alias("stage"), *named)


def run_stages_with_counts(
    stages: Sequence[Stage], records: Table, counts: Table
) -> Step:
    """Append the rows that pass all stages to ``records``, and keep each stage's totals in ``counts``.

    The figures are observed during the write. Only a micro-batch that was cut short between its two
    commits runs its stages once more, without writing.
    """

    def step(batch: DataFrame, batch_no: int) -> None:
        if counts.has(batch_no):
            return
        rows = batch
        observations = [Observation() for _ in stages]
        for stage, observation in zip(stages, observations):
            figures = count("*").alias("entered"), count_if("_kept").alias("left")
            # Were a condition seen to be constant, the optimizer would drop the counts before it.
            judged = with_column_evaluated_once(
                stage.prepare(rows), "_kept", stage.keeps
            )
            rows = judged.observe(observation, *figures).where("_kept").drop("_kept")
        if records.has(batch_no):
            rows.write.format("noop").mode("append").save()
        else:
            records.append(rows, batch_no)

        observed = (
            _stage_counts_struct(number, *pair)
            for number, pair in enumerate(zip(stages, observations), 1)
        )
        totals = create_single_row_df(batch.sparkSession).select(
            inline(array(*observed))
        )
        if counts.exists():
            both = totals.unionByName(counts.read())
            totals = both.groupBy("stage_no", "stage").agg(
                *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
            )
        counts.overwrite(totals, batch_no)

    return step
