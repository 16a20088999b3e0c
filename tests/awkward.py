"""Generate a small synthetic test dataset of edge cases and data quality problems.

It includes orphaned foreign keys, duplicate rows, and timestamps that are out of order, tied or one
microsecond apart. Tables are skewed towards a single run, task, wait or table name, with sequence
numbers that cross the operators' block boundaries. Text and binary values are deliberately malformed.
"""

import random
from datetime import datetime, timedelta

KEYWORDS = ["RESULT", "RESULT", "RESULT ", "", "rows=", "sum(*)", "résultat", None]
LINES = [
    "INFO read 12 records",
    "RESULT rows=12 batch=0a",
    "RESULT rows=7 rows=-8 note= a=b=c 9x=1 big=1234567890123456789",
    "  RESULT rows=1234567890123 \t",
    "RESULT rows=5\r",
    "RESULT  ",
    "result rows=3",
    "résultat 1",
    "résultat 2 ",
    "RÉSULTAT 3",
    "sum(*) 100%_ok",
    "100%xok sum(x)",
    "ERROR disk 7 is full\x1f",
    "WARN then ERROR 44",
    "ERROR",
    "    at step (job.src:4) ",
    "\tat ERROR handler",
    "   ",
    "",
    None,
    "10%\r90%​",
]
BYTES = [
    b"RESULT rows=1",
    b"\n",
    b"\n",
    b"\r\n",
    b" \xc2\xa0",
    "résultat 結果 📦".encode(),
    "résultat".encode("latin-1"),
    b"\xff",
    b"\x85",
    b"\xc0\xaf",
    b"\xed\xa0\x80",
    b"\xe2\x82",
    b"\xf4\x90\x80\x80",
    b"\\xff \xef\xbf\xbd",
    b"\xef\xbb\xbf",
    b"\x00",
]
# Dates around the period boundaries, the start of the final week and daylight saving time gaps.
DAYS = [
    (3, 2),
    (3, 3),
    (3, 9),
    (3, 16),
    (3, 17),
    (3, 23),
    (3, 24),
    (3, 28),
    (3, 29),
    (3, 30),
    (3, 31),
]
DELAYS = [
    0,
    0,
    1e-6,
    1,
    59.5,
    60,
    600,
    600.000001,
    3600,
    3600.000001,
    86400,
    86400.000001,
    -1,
    -700,
]
TABLES = [f"db.t{index}" for index in range(12)]
FEEDS = ["reads", "scans", "taps_2", "Upper", "", "bad name"]


def _add_random_delay(rng, timestamp):
    return timestamp + timedelta(seconds=rng.choice(DELAYS))


def _random_slot(rng):
    return datetime(2025, *rng.choice(DAYS), rng.choice([0, 0, 2, 23]))


def _maybe_null(rng, value, null_probability=0.1):
    return None if rng.random() < null_probability else value


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 6) + [rows[0]] * 30
    rng.shuffle(rows)
    return rows


def _generate_tasks(rng):
    return [
        {
            "task_id": task_id,
            "workflow": rng.choice(["w", "w", "W", "x"]),
            "task_name": "job",
            "kind": rng.choice(["command", "command", "sensor"]),
            "keyword": KEYWORDS[task_id % len(KEYWORDS)],
            "skip_codes": (
                rng.choice([None, [], [99], [99, 99, 3], [0], [None, 99]])
                if task_id
                else [99]
            ),
            "encoding": rng.choice([None, "utf-8", "latin-1"]),
            "table_name": _maybe_null(
                rng, rng.choice(TABLES[:4] + FEEDS + ["db.zeros"])
            ),
        }
        for task_id in range(24)
    ]


def _generate_links(rng):
    edges = [(task_id + 1, task_id) for task_id in range(10, 40)] + [
        (task_id, 0) for task_id in range(1, 12)
    ]
    edges += [(rng.randrange(27), rng.randrange(27)) for _ in range(10)] + [
        (5, 5),
        (0, 3),
        (12, 40),
    ]
    return _with_duplicates(
        rng,
        [
            {"task_id": task_id, "upstream_id": upstream_id}
            for task_id, upstream_id in edges
        ],
    )


def _generate_runs(rng):
    runs = []
    for index in range(400):
        slot = _random_slot(rng)
        started_at = _add_random_delay(rng, slot)
        runs.append(
            {
                # Space the ids out so that they fall into different shards.
                "run_id": index * 50_000 - 1,
                "task_id": (
                    rng.choice([0, rng.randrange(27), rng.randrange(27)])
                    if index
                    else 0
                ),
                "scheduled_for": slot,
                "host": [None, "a", "b", "b", "c"][index % 5],
                "attempt": rng.choice([1, 1, 2, 5]),
                "started_at": started_at,
                "ended_at": _maybe_null(rng, _add_random_delay(rng, started_at)),
                "exit_code": (
                    rng.choice([0, 0, 0, 0, 1, 1, 3, 99, -9, None]) if index else 0
                ),
            }
        )
    return runs


def _generate_lines(rng, runs):
    lines = []
    skewed_line_numbers = [
        *range(-1, 200),
        *range(16_300, 16_500),
        *range(32_760, 32_775),
        5_000_000_000,
    ]
    for index, run in enumerate(runs[:220]):
        for line_no in (
            skewed_line_numbers if index < 2 else range(1, rng.randrange(12))
        ):
            if rng.random() < 0.1:
                continue
            logged_at = _add_random_delay(rng, run["started_at"])
            lines.append(
                {
                    "run_id": run["run_id"],
                    "line_no": line_no,
                    "run_started_at": run["started_at"],
                    "logged_at": _maybe_null(rng, logged_at),
                    "shipped_at": _add_random_delay(rng, logged_at),
                    "line": rng.choice(LINES + LINES[12:17]),
                }
            )
    return _with_duplicates(rng, lines)


def _generate_content(rng, num_fragments):
    return b"".join(rng.choices(BYTES, k=num_fragments))


def _generate_chunks(rng, runs):
    chunks = []
    for index, run in enumerate(runs[:70]):
        content = _generate_content(rng, rng.randrange(25))
        if index < 2:
            content = (
                _generate_content(rng, 300) + b"x" * 3000 + _generate_content(rng, 50)
            )
        offsets = sorted(
            rng.choices(
                range(len(content) + 1), k=900 if index < 2 else rng.randrange(6)
            )
        )
        parts = [
            content[start:end]
            for start, end in zip([0, *offsets], [*offsets, len(content)])
        ]
        inject_faults = index > 45
        for chunk_no, part in enumerate(parts, 0 if index == 69 else 1):
            if not (inject_faults and rng.random() < 0.15):
                is_last = (chunk_no == len(parts)) != (
                    inject_faults and rng.random() < 0.2
                )
                chunks.append(
                    {
                        "run_id": run["run_id"],
                        "chunk_no": chunk_no,
                        "content": part,
                        "is_last": is_last,
                        "shipped_at": run["started_at"],
                    }
                )
    return _with_duplicates(rng, chunks)


def _generate_waits(rng):
    waits = []
    for index in range(200):
        slot = _random_slot(rng)
        waits.append(
            {
                "wait_id": index * 50_000,
                "task_id": rng.choice([1, rng.randrange(42), rng.randrange(24)]),
                "scheduled_for": slot,
                "started_at": _add_random_delay(rng, slot),
                "timeout_s": rng.choice([None, 0, 60, 600, 3600, 86400, -5, 2**31 - 1]),
            }
        )
    return waits


def _generate_pokes(rng, waits):
    pokes = [
        {
            "wait_id": wait["wait_id"],
            "poke_no": poke_no,
            "poked_at": _add_random_delay(rng, wait["started_at"]),
            "exit_code": rng.choice([0, 0, 1, 1, 1, 2, None]),
            "error_type": _maybe_null(rng, rng.choice(["OSError", ""]), 0.93),
        }
        for index, wait in enumerate(waits)
        for poke_no in rng.sample(range(1, 400), rng.randrange(6) if index else 300)
    ]
    return _with_duplicates(rng, pokes)


def _generate_catalog(rng):
    source_by_copy = {1: 0, 2: 1, 3: 0, 4: 5, 5: 4, 6: 4, 7: 7}
    copy_of = {TABLES[copy]: TABLES[source] for copy, source in source_by_copy.items()}
    copy_of |= {"db.t8": "db.gone", "db.t9": "db.t8", "DB.T0": "db.t11"}
    copy_of |= {
        f"db.c{index}": f"db.c{index - 1}" if index else "db.t2" for index in range(21)
    }
    return [
        {
            "table_name": name,
            "db_name": rng.choice(["db", "lake"]),
            "team": rng.choice(["amber", "birch", None]),
            "created_at": datetime(2024, 1, 1),
            "dropped_at": _maybe_null(rng, _random_slot(rng), 0.7),
            "copy_of": copy_of.get(name),
        }
        for name in [
            *TABLES[:10],
            "DB.T0",
            "db.é",
            *[f"db.c{index}" for index in range(21)],
        ]
    ]


def _generate_counts(rng):
    timestamps = sorted(
        {_add_random_delay(rng, _random_slot(rng)) for _ in range(40)}
        | {datetime(2025, 3, 31)}
    )
    counts = []
    for name in [*TABLES, "DB.T1", "DB.É", "db.c20"]:
        row_count = rng.choice([10, 10, 2**40])
        for ts in timestamps:
            row_count = max(
                0, row_count + rng.choice([0, 0, 0, 1, 1, -1, -row_count // 10])
            )
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                counts.append(
                    {
                        "insert_ts": ts,
                        "count": rng.choice([row_count] * 4 + [0]),
                        "table_name": name,
                    }
                )
    counts += [
        {"insert_ts": ts, "count": 0, "table_name": "db.zeros"} for ts in timestamps[:3]
    ]
    return _with_duplicates(rng, counts)


def _staged(rng):
    rows = []
    for record_id in range(150):
        slot = _random_slot(rng)
        rows.append(
            {
                "feed": rng.choice(FEEDS),
                "load_date": _maybe_null(rng, slot.date()),
                "record_id": _maybe_null(rng, record_id),
                "payload": _maybe_null(rng, "a;b"),
                "loaded_at": _add_random_delay(rng, slot),
            }
        )
    rows.append({"feed": "late_only", "loaded_at": datetime(2025, 3, 30)})
    return _with_duplicates(rng, rows)


def _generate_requests(rng):
    table_names = [
        *FEEDS,
        "READS",
        "`reads`",
        "reads ",
        "other.reads",
        "a b;",
        "Key",
        None,
    ]
    return [
        {
            "request_id": request_id,
            "requested_at": datetime(2025, 3, 9, 2, 30 + request_id % 2),
            "table_names": rng.choices(table_names, k=request_id % 7),
        }
        for request_id in range(12)
    ]


def _generate_schedules(rng):
    schedules = [
        {
            "task_id": rng.choice([0, rng.randrange(45)]),
            "first_slot": _add_random_delay(rng, _random_slot(rng))
            - timedelta(days=rng.choice([0, 0, 700])),
            "every_minutes": rng.choice(
                [None, 0, -60, 7, 60, 60, 1440, 40_320, 2**31 - 1]
            ),
            "ends_at": _maybe_null(rng, _add_random_delay(rng, _random_slot(rng)), 0.5),
        }
        for _ in range(60)
    ]
    return _with_duplicates(rng, schedules)


def generate_edge_case_tables(seed=1):
    """Return a mapping from each table name to its generated rows, as a list of dicts."""
    rng = random.Random(seed)
    runs = _generate_runs(rng)
    waits = _generate_waits(rng)
    outputs = [
        {
            "run_id": run["run_id"],
            "content": _maybe_null(
                rng, _generate_content(rng, rng.randrange(14)), 0.05
            ),
        }
        for run in runs[:200]
    ]
    return {
        "tasks": _generate_tasks(rng),
        "task_links": _generate_links(rng),
        "task_runs": [run for index, run in enumerate(runs) if index % 13 != 12],
        "run_outputs": outputs,
        "output_chunks": _generate_chunks(rng, runs),
        "run_lines": _generate_lines(rng, runs),
        "waits": [wait for index, wait in enumerate(waits) if index % 13 != 12],
        "pokes": _generate_pokes(rng, waits),
        "catalog_tables": _generate_catalog(rng),
        "table_counts": _generate_counts(rng),
        "staged_rows": _staged(rng),
        "audit_requests": _generate_requests(rng),
        "task_schedules": _generate_schedules(rng),
    }
