"""Execution context for a job that writes tables: its input, output and checkpoint locations."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from millrace.session import configure
from millrace.sources import files
from millrace.sources.catalog import read_table, stream_table
from millrace.sources.scratch import scratch_path, scratch_scope
from millrace.sources.table import Table

Step = Callable[[DataFrame, int], None]

# Session config, e.g. "1 minute". If set, streams keep running instead of stopping after the available input.
TRIGGER_INTERVAL = "spark.millrace.triggerInterval"


class Job:
    """A single job run over a data directory.

    ``output`` stores the job's tables and ``progress`` its streaming checkpoint. They must be
    used as a pair: rerunning with the same two paths processes only the input that has arrived
    since the last run. Without ``output``, the job writes to a scratch directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | None = None,
        progress: str | None = None,
    ):
        self.spark = configure(spark)
        self.data_dir = data_dir
        self.output = str(output or scratch_path(spark)).rstrip("/")
        self.progress = str(progress or f"{self.output}/progress")

    def read(self, name: str, spread: bool = False) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.data_dir, name, spread)

    def stream(self, name: str, spread: bool = False) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(self.spark, self.data_dir, name, spread)

    def table(
        self, name: str, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> Table:
        """Return a handle to one of the job's output tables."""
        return Table(self.spark, f"{self.output}/{name}", key, partition_by)

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a DataFrame as the next version of an output table, and read it back."""
        table = self.table(name, partition_by=partition_by)
        table.overwrite(df)
        return table.read()

    def run(self, stream: DataFrame, *steps: Step) -> None:
        """Run the steps on all available input, one micro-batch at a time.

        An interrupted micro-batch is retried with the same batch ID, and steps that have
        already committed it skip their writes.
        """
        if not files.list_names(self.spark, self.progress):
            # With a new checkpoint, batch IDs would restart at 0 and be mistaken for committed batches.
            if any(
                self.table(name).is_streamed()
                for name in files.list_names(self.spark, self.output)
            ):
                raise ValueError(
                    f"{self.output} was written with another progress folder"
                )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                for step in steps:
                    step(batch, batch_id)

        self._drain(stream.writeStream.foreachBatch(process_batch))

    def append_stream(self, name: str, stream: DataFrame) -> DataFrame:
        """Write an append-only stream exactly once through Spark's file sink, and read it back."""
        path = f"{self.output}/{name}"
        self._drain(stream.writeStream.format("parquet").option("path", path))
        return self.spark.read.schema(stream.schema).parquet(path)

    def _drain(self, writer: DataStreamWriter) -> None:
        interval = self.spark.conf.get(TRIGGER_INTERVAL, None)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        query = (
            writer.option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
