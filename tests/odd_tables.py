"""Generators for small input tables with many edge cases.

All data is synthetic, including the deliberately malformed responses and files.
"""

import json
import random
from datetime import timedelta

from fleettally.telemetry import (
    CPU_CAPACITY,
    GAUGES,
    INSTALL_ABNORMAL,
    INSTALL_SUCCEEDED,
    SUBSCRIPTION,
)
from tests.builders import END, ago, response_row

NAN, INF = float("nan"), float("inf")

CLUSTERS = ["0a", "1b", "4c", "5d", "6e", "7f", "8a", "9b", "C1", "c1", " c1", "群"]
DOMAINS = [
    "a.example",
    "b.example",
    "A.example",
    " a.example",
    "vendor.example",
    "Vendor.Example",
    "vendor.example\n",
    "vendorxexample",
    "lab.vendor.example",
    "parent.example",
    "x\ny.parent.example",
    "notparent.example",
    "",
    None,
]
SERVER_PACKAGES = ["packageserver", "packageserver.v1", "packageservers"]
OPTIONAL_PACKAGES = [
    "etcd.v0.9.0",
    "etcd.v0.10.0",
    "etcd.v0.10.0-rc1",
    "etcd.v0.010.0",
    "etcd.v99999999999999999999999.1",
    "etcd.nightly",
    "etcd.",
    "etcd",
    "Etcd.v1",
    ".v1",
    "kafka.v1",
    "kafka.v2",
    "kafka.v2.1",
    "my-packageserver.v1",
    "～.v1",
    "\U0001f4e6.v1",
]
REASONS = ["Replaced", "BeingReplaced", "replaced", "NotReplaced", "Failed", "", None]
GAUGE_METRICS = [*(gauge.metric for gauge in GAUGES.values()), CPU_CAPACITY]

# Hours before the report end time, covering day and week boundaries and skipping one week.
HOURS = [-1, 0, 1, 2, 3, 4, 24, 26, 167, 168, 169, 520]

# Offsets before the end of an hour, covering step, lookback window and hour boundaries.
OFFSETS = [
    timedelta(seconds=seconds, microseconds=micros)
    for seconds in (0, 1, 300, 301, 900, 1800, 3300, 3600)
    for micros in (-1, 0, 0, 1)
]


def metric_samples(seed: int = 1) -> list[tuple]:
    """Generate samples with ties, duplicates, shuffled and empty labels, and edge-case values."""
    rng = random.Random(seed)
    choice = rng.choice
    rows = []

    def add_samples(metric, cluster, hour, values, **labels):
        for _ in range(rng.randint(1, 4)):
            pairs = [("_id", cluster), *labels.items(), ("zone", choice(["", None]))]
            pairs = [pair for pair in pairs if pair[1] or rng.random() < 0.3]
            ts = ago(hours=hour) - choice(OFFSETS)
            for _ in range(choice([1, 1, 1, 2, 3])):
                is_edge_case = rng.random() < 0.06
                value = choice(
                    [None, NAN, INF, -INF, 0.0, -0.0, -64.0] if is_edge_case else values
                )
                delay = timedelta(
                    seconds=choice([-1, 0, 5, 5, 600, 600.000001, 200_000])
                )
                shuffled = rng.sample(pairs, len(pairs))
                rows.append(
                    (metric, shuffled, ts, value, choice([1, 1, 2]), ts + delay)
                )

    for cluster in [*CLUSTERS, "", None]:
        domains = rng.sample(DOMAINS, 2)
        names = rng.sample(OPTIONAL_PACKAGES, choice([1, 4, 9, 16]))
        source_labels = {"tenant_id": choice(["t1", "t2", None]), "prometheus": "main"}
        for hour in rng.sample(HOURS, 9):
            for _ in range(choice([0, 1, 2, 3])):
                owner_labels = {
                    "email_domain": choice(domains),
                    "support": choice(["a", "b", None]),
                }
                add_samples(
                    SUBSCRIPTION,
                    cluster,
                    hour,
                    [1.0, 2.0],
                    **owner_labels,
                    name=choice([None, "x.v1"]),
                )
            for name in [
                *rng.sample(SERVER_PACKAGES, choice([0, 1, 2])),
                *rng.choices(names, k=4),
                "",
            ]:
                labels = {
                    "name": name,
                    "namespace": choice(["a", "b", None]),
                    **source_labels,
                }
                versions = ["0.9.0", "0.10.0", None]
                install_values = [1.0, 1.0, 2.0, 0.0]
                add_samples(
                    INSTALL_SUCCEEDED,
                    cluster,
                    hour,
                    install_values,
                    version=choice(versions),
                    **labels,
                )
                if rng.random() < 0.5:
                    labels.update(
                        reason=choice(REASONS),
                        version=choice(versions),
                        message="a=1, b",
                    )
                    add_samples(INSTALL_ABNORMAL, cluster, hour, [1.0], **labels)
            for metric in rng.choices([*GAUGE_METRICS * 4, "agent_up", ""], k=10):
                role_labels = {
                    "role": choice(["a", None, None]),
                    "role2": choice(["b", None, None]),
                }
                add_samples(
                    metric,
                    cluster,
                    hour,
                    [0.0, 0.5, 2.0, 3.0, 40.0],
                    **role_labels,
                    **source_labels,
                )
    add_samples("agent_up", "c1", 73, [1.0])
    rng.shuffle(rows)
    return rows


def point_lookups(seed: int = 1) -> list[tuple]:
    """Generate lookups at lookback window boundaries, including nulls and duplicate keys."""
    choice = random.Random(seed).choice
    timestamps = [
        None,
        *(ago(hours=hour) - offset for hour in HOURS[:4] for offset in OFFSETS),
    ]
    clusters = [*CLUSTERS, "", None]
    metrics = [*GAUGE_METRICS[:2], INSTALL_SUCCEEDED, None]
    return [
        (lookup_id, choice(clusters), choice(metrics), choice(timestamps))
        for lookup_id in range(3000)
    ]


def query_responses(seed: int = 1) -> list[tuple]:
    """Generate query attempts for two overlapping runs, plus a third run with no valid response."""
    rng = random.Random(seed)
    choice = rng.choice
    presence_measures = ["email_clusters", "server_operators", "csv_operators"]
    measures = [
        *presence_measures,
        "server_retired",
        "retired_operators",
        *GAUGES,
        "Other",
        "",
    ]
    raw_values = [
        "4.5",
        "2",
        "0",
        "-1",
        "1e2",
        ".5",
        "NaN",
        "+Inf",
        "-Inf",
        "n/a",
        "",
        "1d",
        " 3",
    ]

    def make_element():
        labels = {
            "_id": choice([*CLUSTERS[-4:], "", None]),
            "email_domain": choice(DOMAINS),
            "name": choice(
                [*SERVER_PACKAGES[:2], *OPTIONAL_PACKAGES[:3], "kafka", "", None]
            ),
        }
        value = [
            choice([1704240000, 1704240000.25, 1704240000.1236, "soon", None]),
            choice(raw_values),
        ]
        well_formed = {"metric": labels, "value": value}
        return choice(
            [
                *[well_formed] * 12,
                {},
                {"metric": 5, "value": value[:1]},
                {**well_formed, "value": "x"},
            ]
        )

    def make_body():
        valid = json.dumps(
            [make_element() for _ in range(rng.randint(1, 8))], indent=choice([None, 1])
        )
        malformed = [
            valid[:-1],
            valid[: len(valid) // 2],
            f"{valid} x",
            valid * 2,
            f"[null,{valid[1:]}",
        ]
        edge_cases = [
            None,
            "",
            "[]",
            "[\n]",
            "[1]",
            "[[]]",
            "{}",
            "null",
            "[{'a':1}]",
            "<html></html>",
        ]
        return choice([valid, valid, choice(malformed), choice(edge_cases)])

    rows = [response_row(0, "clusters_cpu", None, end=ago(days=7))]
    response_ids = iter(rng.sample(range(1, 10_000), 1_000))
    for end in (END, ago(hours=1)):
        for slot in (
            {"shard": shard, "hour": hour} for shard in (1, 2) for hour in range(3)
        ):
            for measure in measures:
                for _ in range(rng.randint(0, 4)):
                    kind = choice(["range", "range", "point", "Range"])
                    attempt = choice([1, 2, 7])
                    row = response_row(
                        next(response_ids),
                        measure,
                        make_body(),
                        kind,
                        attempt,
                        end=end,
                        **slot,
                    )
                    rows += [row] * choice([1, 1, 2])
    return rows


def history_files(seed: int = 1) -> list[tuple]:
    """Generate CSVs with schema drift, duplicate columns, list notation, quoting and ragged rows."""
    rng = random.Random(seed)
    choice = rng.choice
    column_names = [
        "report_date",
        "total_customers",
        "server_clusters",
        "0.9.0 version",
    ]
    column_names += ["Note", "note", ""]
    dates = [
        "1/3/2024",
        "1/10/2024",
        "01/17/2024",
        "['1/24/2024']",
        "10/4/2023",
        " 9/27/2023 ",
    ]
    invalid_dates = ["2/30/2024", "2024-01-03", "1/3/24", "1/3/0000", ""]
    cells = [
        "3",
        "12.0",
        "[3]",
        " [4.5] ",
        "'7'",
        "0",
        "-2",
        "1e3",
        "[nan]",
        "inf",
        "1e999",
        "",
    ]
    edge_case_cells = [
        '"a, b"',
        '"say ""hi"""',
        '"two\nlines"',
        '"5"',
        '""',
        "[[3]]",
        "[ 3]",
        "NaN",
    ]
    contents = [
        None,
        "",
        "\n\r\n",
        "report_date,total_customers",
        ",".join(map(str, range(800))),
    ]
    for _ in range(25):
        header = rng.choices(column_names, k=4) + choice(
            [["report_date"], ["report_date"], []]
        )
        lines = [
            [
                choice(
                    dates * 3 + invalid_dates
                    if name == "report_date"
                    else cells * 3 + edge_case_cells
                )
                for name in [*header, "surplus"][: choice([2, 5, 5, 5, 6])]
            ]
            for _ in range(rng.randint(1, 12))
        ]
        newline = choice(["\n", "\r\n"])
        body = "".join(
            ",".join(line) + newline * choice([1, 1, 2]) for line in [header, *lines]
        )
        contents.append(choice([body, newline + body, body.rstrip("\r\n")]))
    return [
        (file_id, f"{file_id}.csv", content) for file_id, content in enumerate(contents)
    ]


REPORT_HISTORY = [
    (7, "1/10/2024", " 12.0 ", "[[3]]"),
    (2, "['1/3/2024']", "[3]", "[nan]"),
    (9, None, None, None),
    (11, 'soon, "maybe"\nlater\\', "inf", ""),
    (12, "1/31/2024", "1e2", "'4'"),
    (13, "[ 1/3/2024 ]", "\t5", "5"),
]

REPORT_REQUESTS = [
    (request_id, date, save, END)
    for request_id, (date, save) in enumerate(
        [
            ("01312024", "n"),
            ("01312024", "yes"),
            ("01302024", "Y"),
            ("01242024", None),
            ("02012024", "y"),
            ("02292024", "y "),
            ("01010001", "y"),
            ("12319999", "n"),
            ("01010000", "y"),
            ("02292023", "y"),
            ("01312024\n", "y"),
            ("٠١٣١٢٠٢٤", "y"),
            ("1312024", "y"),
            ("", "y"),
            (None, "y"),
        ]
    )
]


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    return {
        "metric_samples": metric_samples(seed),
        "point_lookups": point_lookups(seed),
        "query_responses": query_responses(seed),
        "history_files": history_files(seed),
        "report_history": REPORT_HISTORY,
        "report_requests": REPORT_REQUESTS,
    }
