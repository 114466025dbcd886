"""Streaming jobs for host failure detection and pod metadata enrichment of service logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    isnull,
    lit,
    regexp_replace,
    substr,
    to_date,
    transform,
    unix_micros,
)

from millrace.functions.columns import or_zero
from millrace.functions.labels import label, label_set
from millrace.functions.times import MINUTE, slot
from millrace.operators.changes import first_by_key
from millrace.operators.machines import StateMachine
from millrace.sources.scratch import materialize
from millrace.streaming.folds import StreamFold
from millrace.streaming.job import Job
from millrace.streaming.upkeep import append, merge

HOST_KEY = ["host_name"]
POD_LABEL_PREFIX = "__meta_label_"


def build_failure_detector(failures: int, quiet_seconds: float) -> StateMachine:
    """Build a state machine that alerts after ``failures`` consecutive failures, then ignores requests for ``quiet_seconds``."""

    def transition(state: dict, request: dict) -> tuple[dict, list[dict]]:
        if (
            state["quiet_since"]
            and (request["ts"] - state["quiet_since"]).total_seconds() < quiet_seconds
        ):
            return state, []
        streak = state["streak"] + 1 if request["failed"] else 0
        if streak < failures:
            return {"streak": streak, "quiet_since": None}, []
        return {"streak": 0, "quiet_since": request["ts"]}, [
            {"flagged_at": request["ts"], "log_id": request["log_id"]}
        ]

    initial_state = {"streak": 0, "quiet_since": None}
    return StateMachine(
        "streak int, quiet_since timestamp",
        initial_state,
        transition,
        "flagged_at timestamp, log_id bigint",
    )


def _sum_traffic_by_host(traffic: DataFrame) -> DataFrame:
    return traffic.groupBy(*HOST_KEY).agg(
        *(F.sum(name).alias(name) for name in ("request_count", "failure_count"))
    )


def failing_hosts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    failures: int = 5,
    quiet_seconds: float = 30,
    snapshot_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Track consecutive 5xx responses per host, and write to the ``alerts`` table when they reach ``failures``.

    Requests are processed in event-time order, so a late success can retract an alert and a late failure
    can trigger one. ``snapshot_seconds`` must not change between runs with the same ``output``.
    """
    job = Job(spark, data_dir, output, progress)
    detector = build_failure_detector(failures, quiet_seconds)
    failure_tracker = StreamFold(
        job,
        HOST_KEY,
        ["ts", "log_id"],
        slot("ts", snapshot_seconds),
        detector,
        events="alerts",
    )
    traffic = job.table("traffic", HOST_KEY)

    def update_traffic_counts(requests: DataFrame, batch_id: int) -> None:
        count_cols = lit(1).alias("request_count"), col("failed").cast("int").alias(
            "failure_count"
        )
        merge(traffic, _sum_traffic_by_host)(
            requests.select(*HOST_KEY, *count_cols), batch_id
        )

    failed = col("http.status_code").between(500, 599).alias("failed")
    requests = job.stream("service_logs").select(
        col("host.name").alias("host_name"), "ts", "log_id", failed
    )
    job.run(requests.dropna(), failure_tracker, update_traffic_counts)

    alert_stats = (
        failure_tracker.events()
        .groupBy(*HOST_KEY)
        .agg(count("*").alias("flags"), F.max("flagged_at").alias("last_flagged_at"))
    )
    hosts = (
        traffic.read()
        .join(failure_tracker.states(), HOST_KEY)
        .join(alert_stats, HOST_KEY, "left")
    )
    flag_count = or_zero("flags").alias("flag_count")
    return hosts.select(
        *HOST_KEY,
        "request_count",
        "failure_count",
        flag_count,
        "last_flagged_at",
        "streak"
    )


def get_latest_pod_metadata(samples: DataFrame) -> DataFrame:
    """Return the most recently scraped ``pod``, ``namespace`` and ``pod_labels`` for each ``address`` (port stripped)."""
    pod_labels = F.filter(
        label_set(), lambda entry: entry["key"].startswith(POD_LABEL_PREFIX)
    )
    name_start = lit(len(POD_LABEL_PREFIX) + 1)
    label_pairs = transform(
        pod_labels,
        lambda entry: concat(
            substr(entry["key"], name_start), lit("="), entry["value"]
        ),
    )
    scrapes = samples.where(col("metric") == "up").select(
        regexp_replace(label("__address__"), r":[0-9]+\z", "").alias("address"),
        label("pod").alias("pod"),
        label("namespace").alias("namespace"),
        array_join(label_pairs, ",").alias("pod_labels"),
        (-unix_micros("ts")).alias("age"),
        isnull(label("namespace")).alias("lacks_namespace"),
    )
    order_by = ["age", "pod", "lacks_namespace", "namespace", "pod_labels"]
    return first_by_key(
        scrapes.dropna(subset=["address", "pod"]), ["address"], order_by
    ).drop("age", "lacks_namespace")


def pod_metadata_enrich(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    pods: DataFrame | None = None,
) -> DataFrame:
    """Enrich service logs with pod metadata joined on host IP, and write them partitioned by day.

    ``pods`` holds an ``address`` join key and any columns to add, and defaults to ``get_latest_pod_metadata``. It is read
    once at job start and deduplicated by address, keeping the first row in sort order, so the join never duplicates logs.
    """
    job = Job(spark, data_dir, output, progress)
    if pods is None:
        pods = get_latest_pod_metadata(job.read("metric_samples"))
    pods, logs = materialize(first_by_key(pods, ["address"], pods.columns)), job.table(
        "logs", partition_by=["day"]
    )

    def enrich_batch(batch: DataFrame) -> DataFrame:
        joined = batch.join(pods, col("host.ip") == col("address"), "left")
        return joined.drop("address").withColumn("day", to_date("ts"))

    job.run(job.stream("service_logs"), append(logs, enrich_batch))
    return logs.read().select(
        "log_id",
        "ts",
        col("host.name").alias("host_name"),
        *pods.drop("address").columns
    )
