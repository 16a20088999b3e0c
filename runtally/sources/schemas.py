"""Declared schemas of the platform's tables. Timestamps are timezone-naive and represent UTC."""

SCHEMAS = {
    # One row per task definition; kind is 'command' or 'sensor'.
    "tasks": (
        "task_id bigint, workflow string, task_name string, kind string, command string, "
        "keyword string, skip_codes array<int>, encoding string, table_name string"
    ),
    # task_id depends on upstream_id.
    "task_links": "task_id bigint, upstream_id bigint",
    # The periods of a task's declared schedule; they may overlap, and ends_at is exclusive.
    "task_schedules": "task_id bigint, first_slot timestamp_ntz, every_minutes int, ends_at timestamp_ntz",
    # One row per attempt to run a command.
    "task_runs": (
        "run_id bigint, task_id bigint, scheduled_for timestamp_ntz, attempt int, host string, "
        "started_at timestamp_ntz, ended_at timestamp_ntz, exit_code int"
    ),
    # A run's full output as raw bytes.
    "run_outputs": "run_id bigint, content binary",
    # Output chunks as read from the pipe. Rows with the same run_id and chunk_no are duplicates.
    "output_chunks": (
        "run_id bigint, chunk_no bigint, content binary, is_last boolean, shipped_at timestamp_ntz"
    ),
    # Output shipped line by line. Rows with the same run_id and line_no are duplicates.
    "run_lines": (
        "run_id bigint, line_no bigint, run_started_at timestamp_ntz, logged_at timestamp_ntz, "
        "shipped_at timestamp_ntz, line string"
    ),
    # One row per schedule slot in which a sensor waited.
    "waits": (
        "wait_id bigint, task_id bigint, scheduled_for timestamp_ntz, started_at timestamp_ntz, "
        "timeout_s int"
    ),
    # Sensor pokes for each wait. Rows with the same wait_id and poke_no are duplicates.
    "pokes": (
        "wait_id bigint, poke_no bigint, poked_at timestamp_ntz, exit_code int, error_type string"
    ),
    # The warehouse's table listing; copy_of names the table that this one replicates.
    "catalog_tables": (
        "table_name string, db_name string, team string, created_at timestamp_ntz, "
        "dropped_at timestamp_ntz, copy_of string"
    ),
    # The audit's control table; insert_ts has one value per audit.
    "table_counts": "insert_ts timestamp_ntz, count bigint, table_name string",
    # Delivered records; feed names each record's target table.
    "staged_rows": (
        "feed string, load_date date, record_id bigint, payload string, loaded_at timestamp_ntz"
    ),
    # Lists of tables submitted for auditing.
    "audit_requests": "request_id bigint, requested_at timestamp_ntz, table_names array<string>",
}
