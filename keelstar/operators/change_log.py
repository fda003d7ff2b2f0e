"""Build SCD Type 2 history from a change log that may be heavily skewed by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstar.operators.frames import aggregate, derive
from keelstar.operators.ordering import in_range_chunks
from keelstar.operators.skew import has_hot_key


def build_change_log_versions(
    events: DataFrame,
    key: str,
    time: str,
    tracked: Sequence[str],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return one version per run of consecutive events with the same key and tracked values.

    Events are ordered by time, then the tie-break and tracked columns; those with a null key or time are
    dropped. A window partitioned by key would send a hot key to a single task. If a hot key is detected, events
    are range-partitioned into chunks instead, and runs are found per chunk and merged across chunk boundaries.
    """
    sort_columns = [key, time, *tie_break, *tracked]
    events = events.where(f"{key} IS NOT NULL AND {time} IS NOT NULL")
    if has_hot_key(events, [key]):
        chunked = in_range_chunks(
            aggregate(events, sort_columns, copies="count(*)"), sort_columns
        )
        runs = _merge_runs_across_chunks(
            _find_runs(chunked, ["chunk", key], time, tracked, sort_columns), key
        )
    else:
        runs = _find_runs(
            derive(events, copies="1"), [key], time, tracked, sort_columns
        )
    return runs.selectExpr(
        key,
        "int(run) AS scd_version",
        "state.*",
        "start AS valid_from",
        "next_start AS valid_to",
        "next_start IS NULL AS scd_is_current",
        "event_count",
    )


def _merge_runs_across_chunks(runs: DataFrame, key: str) -> DataFrame:
    joined = runs.join(
        F.broadcast(_resolve_chunk_boundaries(runs, key)), ["chunk", key], "left"
    )
    return derive(
        joined.where("NOT (run = 1 AND continues <=> true)"),
        run="run + coalesce(run_offset, 0)",
        next_start="IF(is_last, resumes_at, next_start)",
        event_count="event_count + IF(is_last, coalesce(later_events, 0), 0)",
    )


def _find_runs(
    events: DataFrame,
    partition_columns: Sequence[str],
    time: str,
    tracked: Sequence[str],
    sort_columns: list[str],
) -> DataFrame:
    partition_spec = f"PARTITION BY {', '.join(partition_columns)}"
    ordered_spec = f"{partition_spec} ORDER BY {', '.join(sort_columns[1:])}"
    window = f"OVER ({ordered_spec})"
    flagged_events = derive(
        derive(events, state=f"struct({', '.join(tracked)})"),
        repeats=f"state <=> lag(state) {window}",
        events_before=f"sum(copies) OVER ({ordered_spec} ROWS UNBOUNDED PRECEDING) - copies",
        all_events=f"sum(copies) OVER ({partition_spec})",
    )
    return flagged_events.where("NOT repeats").selectExpr(
        *partition_columns,
        "state",
        f"{time} AS start",
        f"row_number() {window} AS run",
        f"lead({time}) {window} AS next_start",
        f"lead({time}) {window} IS NULL AS is_last",
        f"coalesce(lead(events_before) {window}, all_events) - events_before AS event_count",
    )


def _resolve_chunk_boundaries(runs: DataFrame, key: str) -> DataFrame:
    """Compute cross-chunk run adjustments for the first and last key of each chunk (at most two rows per chunk).

    A segment is one key's runs within one chunk. ``continues`` is true if its first run belongs to a version
    opened in an earlier chunk. ``run_offset`` converts its run numbers to version numbers. Its last run
    includes ``later_events`` more events from subsequent chunks and ends at ``resumes_at``.
    """
    segments = aggregate(
        runs.where("run = 1 OR is_last"),
        ["chunk", key],
        run_count="max(run)",
        head="min_by(struct(state, start, next_start, event_count), run)",
        last_state="max_by(state, run)",
    )
    chunk_window = "OVER (PARTITION BY chunk)"
    boundary_segments = derive(
        segments,
        at_cut=f"{key} IN (min({key}) {chunk_window}, max({key}) {chunk_window})",
    ).where("at_cut")

    key_window = f"OVER (PARTITION BY {key} ORDER BY chunk)"
    later_chunks_frame = (
        "ORDER BY chunk DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    flagged_segments = derive(
        boundary_segments, continues=f"head.state <=> lag(last_state) {key_window}"
    )
    with_offsets = derive(
        flagged_segments,
        run_offset=f"sum(run_count - int(continues)) {key_window} - run_count",
        resumes_at=f"last(IF(continues, head.next_start, head.start), true) OVER (PARTITION BY {key} {later_chunks_frame})",
    )
    # Segments whose first runs belong to the same version have the same run_offset.
    with_carryover = derive(
        with_offsets,
        carried=f"sum(IF(continues, head.event_count, 0)) OVER (PARTITION BY {key}, run_offset)",
    )
    later_events_expr = f"lead(IF(continues, carried, 0)) {key_window} AS later_events"
    return with_carryover.selectExpr(
        "chunk", key, "continues", "run_offset", "resumes_at", later_events_expr
    )
