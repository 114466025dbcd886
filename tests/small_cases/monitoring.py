"""Small test cases for the service log and metrics jobs."""

from tests.odd_rows import NOON, after, samples
from tests.small_cases import Case


def _log(
    log_id: int, seconds: float, level: str, service: str | None, **extra_fields
) -> dict:
    return {
        "log_id": log_id,
        "ts": after(seconds),
        "level": level,
        "service": service,
    } | extra_fields


def _request(url: str, status: int | None, response_time_ms: float) -> dict:
    return {"url": url, "status_code": status, "response_time": response_time_ms}


def _alert(**labels: str) -> list[dict]:
    return samples(
        "alert_firing", {"alertname": "Down"} | labels, (0, 1), (30, 1), (60, 0)
    )


LOGS = [
    _log(
        1,
        0,
        "ERROR",
        "a",
        error={"code": "E1", "message": "m"},
        http=_request("/x", 500, 3000.0),
    ),
    _log(
        2,
        299,
        "ERROR",
        None,
        http=_request("/x", None, 1000.0),
        message="Disk is FULL, disk!",
    ),
    _log(3, 300, "error", "a", http=_request("/y", 200, 1000.0), message="disk ok"),
    _log(4, 400, "INFO", "b"),
]
POD = {"namespace": "n", "pod": "p"}
REQUESTS = [
    *samples(
        "http_requests_total", {"service": "s", "status": "200"}, (0, 0), (60, 54)
    ),
    *samples("http_requests_total", {"service": "s", "status": "503"}, (0, 0), (60, 6)),
]
# Minute-aligned evaluation times whose five-minute lookback window includes the samples at both 0 and 60 seconds.
RATE_TIMESTAMPS = [after(seconds) for seconds in (60, 120, 180, 240)]
TARGET = {
    "__address__": "h:1",
    "__meta_port": "9",
    "__meta_path": "",
    "__meta_label_app": "new",
    "app": "old",
}

POD_LABELS = {"__meta_label_b": "", "__meta_label_a-b": "2", "__meta_label_a": "1"}
TARGET_SAMPLES = [
    *samples("up", {"__address__": "1:80", "pod": "old"}, (0, 1)),
    *samples("up", {"__address__": "1", "pod": "p"}, (9, 1)),
    *samples("up", POD | POD_LABELS | {"__address__": "1:81"}, (9, 0)),
    *samples("up", {"__address__": "1", "pod": None}, (10, 1)),
    *samples(
        "up",
        {"__address__": "2:x", "pod": "q", "__meta_label_a": None},
        (0, float("nan")),
    ),
]

CASES = {
    "error_hotspots": Case(
        {
            "service_logs": [
                _log(
                    1,
                    0,
                    "INFO",
                    "a",
                    error={"stack_trace": "E: x\nat f(1)\nat g(2)\nat f(1)"},
                ),
                _log(2, 5, None, None, error={"stack_trace": "E\nskipped\nat g(2)"}),
            ]
        },
        [
            ("E", "f", "1", 2, 1, 1, 1, NOON, NOON),
            ("E", "g", "2", 2, 2, 1, 1, NOON, after(5)),
        ],
    ),
    "failing_hosts": Case(
        {
            "service_logs": [
                _log(
                    log_id,
                    seconds,
                    "ERROR",
                    "a",
                    host={"name": "h"},
                    http=_request("/", 500, 1.0),
                )
                for log_id, seconds in enumerate([*range(12), 33.999, 34, 35])
            ]
        },
        [("h", 15, 15, 1, after(4), 2)],
    ),
    "pod_metadata_enrich": Case(
        {
            "service_logs": [
                _log(i, 0, "", "a", host={"ip": ip})
                for i, ip in enumerate(["1", "2:x", "2", None])
            ],
            "metric_samples": TARGET_SAMPLES,
        },
        [
            (0, "p", "n", "a=1,a-b=2,b="),
            (1, "q", None, ""),
            (2, None, None, None),
            (3, None, None, None),
        ],
        "log_id pod namespace pod_labels",
    ),
    "pod_rightsizing": Case(
        {
            "metric_samples": [
                *samples("container_cpu_usage_seconds_total", POD, (0, 100), (60, 30)),
                *samples(
                    "container_cpu_usage_seconds_total",
                    POD | {"container": "b"},
                    (0, 0),
                    (60, 6),
                ),
                *samples(
                    "container_cpu_usage_seconds_total",
                    POD | {"pod": "one sample"},
                    (0, 1),
                ),
                *samples(
                    "container_memory_usage_bytes",
                    POD | {"pod": "small"},
                    (0, 5),
                    (60, 3),
                ),
            ]
        },
        [
            ("n", "p", 0.6, 0.6, 1.2, None, None, None),
            ("n", "small", None, None, None, 5.0, 2.0**27, 2.0**28),
        ],
    ),
    "error_report": Case(
        {"service_logs": LOGS},
        [
            (NOON, 1, "E1", 1, 1, "m", 2, 1, 50.0),
            (NOON, 2, "N/A", 1, 2, None, 2, 1, 50.0),
        ],
    ),
    "error_timeline": Case(
        {"service_logs": LOGS},
        [
            (NOON, 0, None, 2),
            (NOON, 1, "a", 1),
            *((after(300 * n), 0, None, 0) for n in range(1, 12)),
        ],
    ),
    "slow_endpoints": Case(
        {"service_logs": LOGS},
        [(NOON, "/x", 2, 2000.0, 1000.0, 3000.0, 3000.0, 3000.0, [(500, 1)])],
    ),
    "service_report": Case(
        {"service_logs": LOGS},
        [(NOON, "a", 2, 1000.0, 3000.0, 2000.0, 4000.0, 50.0, 2 / 15)],
    ),
    "percolate_logs": Case(
        {
            "service_logs": LOGS,
            "saved_searches": [
                (1, "log", "disk full now", 70),
                (2, "log", "full disk"),
                (3, "search", "disk"),
            ],
        },
        [(2, 1, 2), (2, 2, 2), (3, 2, 1)],
    ),
    "namespace_cost": Case(
        {
            "metric_samples": [
                *samples("container_cpu_usage_seconds_total", POD, (0, 0), (60, 120)),
                *samples("container_memory_usage_bytes", POD, (60, 2**30)),
            ]
        },
        [
            ("n", after(300), 2.0, 1.0, 0.064, 0.004, 0.068),
            ("n", after(360), 2.0, 0.0, 0.064, 0.0, 0.064),
        ],
        where="minute(eval_time) in (5, 6)",
    ),
    "service_availability": Case(
        {"metric_samples": REQUESTS},
        [("s", minute, 1.0, 0.1, 0.9, True, True) for minute in RATE_TIMESTAMPS],
    ),
    "canary_checks": Case(
        {"metric_samples": REQUESTS}, [("s", NOON, 4, 4, 0.9, "failed")]
    ),
    "underused_pods": Case(
        {
            "metric_samples": [
                *samples("container_cpu_usage_seconds_total", POD, (0, 0), (60, 3)),
                *samples("container_spec_cpu_quota", POD, (60, 1)),
                *samples("container_memory_usage_bytes", POD, (60, 5)),
                *samples("container_spec_memory_limit_bytes", POD, (60, 0)),
            ]
        },
        [("n", "p", minute, 0.05, None) for minute in RATE_TIMESTAMPS],
    ),
    "series_cardinality": Case(
        {
            "metric_samples": [
                *samples("m", {"a": "1", "b": "1"}, (0, 0)),
                *samples("m", {"b": "1", "a": "1"}, (60, 0)),
                *samples("m", {"a": "2", "b": None}, (0, "nan")),
                *samples("n", {}, (0, 0)),
            ]
        },
        [(1, "m", 2, [("a", 2), ("b", 1)]), (2, "n", 1, [])],
    ),
    "relabel_targets": Case(
        {
            "metric_samples": [
                *samples("up", TARGET | {"__meta_scrape": "true"}, (0, 0), (0, 1)),
                *samples("up", TARGET | {"__meta_scrape": "True"}, (60, 1)),
            ]
        },
        [("app=new,instance=h:9", "/metrics", NOON, 1.0)],
    ),
    "alert_routing": Case(
        {
            "metric_samples": [
                *_alert(severity="critical", team="platform"),
                *_alert(severity="warning", team="platform"),
                *_alert(severity="warning", namespace="other"),
                *_alert(),
            ]
        },
        [
            ("critical", 1, 0),
            ("platform-team", 1, 0),
            ("warning", 1, 1),
            ("default", 1, 0),
        ],
        "receiver active_count muted_count",
    ),
}
