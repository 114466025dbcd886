"""Clickstream sessionization by interval merging, so the cost of a new click is independent of session length."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from millrace.functions.columns import or_zero
from millrace.functions.times import add_seconds, slot
from millrace.sources.scratch import materialize
from millrace.sources.table import Table
from millrace.streaming.upkeep import append_deduplicated

SESSION_KEY_COLUMN = "session_key"
# ``label`` is the timestamp of one of the session's clicks. It stays stable as the session extends at either end.
SESSION_ID_COLUMNS = [SESSION_KEY_COLUMN, "label"]


class Sessionizer:
    """A step that maintains sessions under ``path`` from ``session_key``, ``ts``, ``event_id`` and ``page_url``.

    ``paths`` is an append-only table of deduplicated clicks, and ``pages`` lists each session's distinct pages.
    When a late click bridges sessions, they are merged into the one with the most pages, which inherits their pages.
    """

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int):
        self._gap = gap_seconds
        self._paths = Table(
            spark, f"{path}/paths", [SESSION_KEY_COLUMN, "ts", "event_id"]
        )
        self._pages = Table(spark, f"{path}/pages", [*SESSION_ID_COLUMNS, "page_url"])
        self._sessions = Table(spark, f"{path}/sessions", SESSION_ID_COLUMNS)

    def read(self) -> DataFrame:
        """Return one row per session."""
        page_cols = col("first.page_url").alias("entry_page"), col(
            "last.page_url"
        ).alias("exit_page")
        return self._sessions.read().select(
            SESSION_KEY_COLUMN,
            "started_at",
            "ended_at",
            "click_count",
            "unique_pages",
            *page_cols,
        )

    def paths(self) -> DataFrame:
        """Return every click with the ``started_at`` and ``ended_at`` of its session."""
        slots = explode(
            sequence(slot("started_at", self._gap), slot("ended_at", self._gap))
        ).alias("slot")
        session_slots = self._sessions.read().select(
            SESSION_KEY_COLUMN, slots, "started_at", "ended_at"
        )
        return (
            self._slotted(self._paths.read())
            .join(session_slots.hint("merge"), [SESSION_KEY_COLUMN, "slot"])
            .drop("slot")
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self._sessions.has(batch_id):
            return
        append_deduplicated(self._paths)(batch, batch_id)
        new_clicks = self._slotted(self._paths.written(batch_id))
        intervals = materialize(self._chained(self._pieces(new_clicks)))

        pages = new_clicks.join(
            intervals.select(*SESSION_ID_COLUMNS, "slot"), [SESSION_KEY_COLUMN, "slot"]
        ).select(*self._pages.key)
        label_mapping = (
            intervals.select(SESSION_KEY_COLUMN, "old_label", "label")
            .dropna()
            .toDF(*SESSION_ID_COLUMNS, "new")
        )
        if self._sessions.exists():
            merged_sessions = label_mapping.where(col("label") != col("new"))
            reassigned_pages = self._pages.lookup(
                merged_sessions, SESSION_ID_COLUMNS
            ).join(merged_sessions, SESSION_ID_COLUMNS)
            pages = pages.union(
                reassigned_pages.select(SESSION_KEY_COLUMN, "new", "page_url")
            )
        append_deduplicated(self._pages)(pages.dropna(), batch_id)

        sessions = intervals.groupBy(*SESSION_ID_COLUMNS).agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("click_count").alias("click_count"),
            F.max("unique_pages").alias("unique_pages"),
        )
        new_page_counts = (
            self._pages.written(batch_id).groupBy(*SESSION_ID_COLUMNS).count()
        )
        derived_cols = {
            "unique_pages": or_zero("unique_pages") + or_zero("count"),
            "started_at": col("first.ts"),
            "ended_at": col("last.ts"),
        }
        sessions = (
            sessions.join(new_page_counts, SESSION_ID_COLUMNS, "left")
            .withColumns(derived_cols)
            .drop("count")
        )
        self._sessions.replace(sessions, label_mapping, batch_id)

    def _slotted(self, clicks: DataFrame) -> DataFrame:
        """Bucket clicks into time slots one session gap wide. A key's clicks in the same slot always share a session."""
        return clicks.withColumn("slot", slot("ts", self._gap))

    def _pieces(self, new_clicks: DataFrame) -> DataFrame:
        """Build one interval per slot of new clicks, and one per stored session they could merge with."""
        click = struct("ts", "event_id", "page_url")
        new_intervals = new_clicks.groupBy(SESSION_KEY_COLUMN, "slot").agg(
            F.min(click).alias("first"),
            F.max(click).alias("last"),
            count("*").alias("click_count"),
        )
        if not self._sessions.exists():
            return new_intervals.selectExpr(
                "*", "timestamp(NULL) AS old_label", "bigint(NULL) AS unique_pages"
            )
        cutoff_micros = lit(
            new_clicks.agg(unix_micros(add_seconds(F.min("ts"), -self._gap))).first()[0]
        ).cast("bigint")
        candidate_sessions = self._sessions.lookup(
            new_clicks, [SESSION_KEY_COLUMN]
        ).where(col("ended_at") >= timestamp_micros(cutoff_micros))
        stored_intervals = candidate_sessions.drop(
            "started_at", "ended_at"
        ).withColumnRenamed("label", "old_label")
        return new_intervals.unionByName(stored_intervals, allowMissingColumns=True)

    def _chained(self, intervals: DataFrame) -> DataFrame:
        """Assign each interval its session's ``label``, keeping only sessions with new clicks.

        The number of intervals per key is bounded by the time range, not by click volume.
        """
        running_window = (
            Window.partitionBy(SESSION_KEY_COLUMN)
            .orderBy("from", "slot")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        previous_expiry = add_seconds(
            F.max("last.ts").over(
                running_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            self._gap,
        )
        with_start_df = intervals.withColumn("from", col("first.ts"))
        boundaries_df = with_start_df.withColumn(
            "opened", when(col("from") <= previous_expiry, None).otherwise(col("from"))
        )
        sessionized_df = boundaries_df.withColumn(
            "opened", F.max("opened").over(running_window)
        )
        session_window = Window.partitionBy(SESSION_KEY_COLUMN, "opened")
        retained_label = F.max(struct("unique_pages", "old_label")).over(
            session_window
        )["old_label"]
        labelled_df = sessionized_df.withColumns(
            {
                "label": coalesce(retained_label, "opened"),
                "news": count("slot").over(session_window),
            }
        )
        return labelled_df.where(col("news") > 0).select(*intervals.columns, "label")
