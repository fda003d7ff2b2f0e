"""Build SCD Type 2 history from periodic full extracts.

An extract is all rows with the same ``loaded_at``. The per-key windows below share one shuffle. If a key is
skewed, rows are first deduplicated to one per key and extract, on both sides of an additional shuffle.
Large extracts are mostly unchanged, so a pass over a few columns first filters them before full rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keelstar.operators.dedup import latest_per_key, first_per_key
from keelstar.operators.frames import aggregate, derive, union_by_name
from keelstar.operators.joins import lookup_join
from keelstar.operators.key_filter import KeyFilter
from keelstar.operators.sizing import has_small_source
from keelstar.operators.skew import repartition_unless_skewed


def versions(
    extracts: DataFrame,
    key: str,
    tracked: Sequence[str],
    open_versions: DataFrame | None = None,
) -> DataFrame:
    """Return the first row of each version, with ``valid_from``, ``valid_to`` and ``scd_version``.

    A key's first row opens a version, as does every change to a tracked column, including a revert.
    Changes to other columns are ignored, and a version stays open if its key is missing from an extract.

    To update a history incrementally, pass its ``open_versions`` and only newer extracts. The result then
    replaces those open versions; closed versions are final and need not be read.
    """
    df = derive(extracts, scd_version="1")
    if open_versions is not None:
        df = union_by_name(
            [
                df,
                open_versions.withColumnRenamed("valid_from", "loaded_at").select(
                    *df.columns
                ),
            ]
        )
    deduplicated = _deduplicate_extracts(
        df if has_small_source(df) else _drop_unchanged_rows(df, key, tracked), key
    )
    window = f"OVER (PARTITION BY {key} ORDER BY valid_from)"
    state_expr = f"struct({', '.join(tracked)})"
    version_starts = (
        derive(deduplicated, _same=f"{state_expr} <=> lag({state_expr}) {window}")
        .where("NOT _same")
        .drop("_same")
    )
    return derive(
        version_starts,
        valid_to=f"lead(valid_from) {window}",
        scd_version=f"CAST(first(scd_version) {window} + row_number() {window} - 1 AS smallint)",
    )


def build_versions_with_deletions(
    extracts: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Build versions of the tracked columns, also closing a version when its key is missing from an extract.

    ``end_reason`` is 'changed', 'missing', or null for open versions. A key that reappears opens a new version.
    """
    loads = extracts.select("loaded_at").distinct()
    next_loads = loads.selectExpr(
        "loaded_at AS valid_from",
        "lead(loaded_at) OVER (ORDER BY loaded_at) AS next_load",
    )
    deduplicated = _deduplicate_extracts(extracts, key).select(
        key, *tracked, "valid_from"
    )
    window = f"OVER (PARTITION BY {key} ORDER BY valid_from)"
    state_expr = f"struct({', '.join(tracked)})"
    flagged_rows = derive(
        lookup_join(deduplicated, next_loads, ["valid_from"], spread_by=[key]),
        continues=f"lag(next_load) {window} <=> valid_from AND lag({state_expr}) {window} <=> {state_expr}",
        in_next_load=f"lead(valid_from) {window} <=> next_load",
    )
    version_ranges = aggregate(
        derive(
            flagged_rows,
            scd_version=f"CAST(count_if(NOT continues) {window} AS smallint)",
        ),
        [key, "scd_version", *tracked],
        valid_from="min(valid_from)",
        valid_to="max_by(next_load, valid_from)",
        succeeded="max_by(in_next_load, valid_from)",
    )
    end_reason_expr = "CASE WHEN valid_to IS NULL THEN NULL WHEN succeeded THEN 'changed' ELSE 'missing' END"
    return version_ranges.selectExpr(
        key,
        "scd_version",
        "valid_from",
        "valid_to",
        f"{end_reason_expr} AS end_reason",
        *tracked,
    )


def overwrite_attributes(
    history: DataFrame, extracts: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Overwrite ``attributes`` in every version with the key's latest values, including nulls (SCD Type 1)."""
    latest = latest_per_key(extracts, [key]).select(key, *attributes)
    return history.drop(*attributes).join(latest, key).select(*history.columns)


def get_latest_rows(extracts: DataFrame, key: str) -> DataFrame:
    """Return each key's row from the latest extract containing it, breaking ties by the other columns ascending."""
    if not has_small_source(extracts):
        latest_loads = aggregate(extracts, [key], loaded_at="max(loaded_at)")
        extracts = KeyFilter(latest_loads, [key, "loaded_at"]).candidates(extracts)
    return latest_per_key(extracts, [key])


def _drop_unchanged_rows(
    extracts: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Drop most rows whose tracked values are unchanged since the key's previous extract.

    A key's rows in one extract are kept or dropped together. If they conflict, they and its next extract's are kept.
    """
    states = extracts.selectExpr(
        key, "loaded_at", f"struct({', '.join(tracked)}) AS state"
    )
    state_per_extract = aggregate(
        repartition_unless_skewed(states, [key]),
        [key, "loaded_at"],
        state="IF(min(state) <=> max(state), min(state), NULL)",
    )
    unchanged_expr = f"state IS NOT NULL AND state <=> lag(state) OVER (PARTITION BY {key} ORDER BY loaded_at)"
    changes = derive(state_per_extract, confirms=unchanged_expr).where("NOT confirms")
    return KeyFilter(changes, [key, "loaded_at"]).candidates(extracts)


def _deduplicate_extracts(extracts: DataFrame, key: str) -> DataFrame:
    deduplicated = first_per_key(
        repartition_unless_skewed(extracts, [key]), [key, "loaded_at"]
    )
    return deduplicated.withColumnRenamed("loaded_at", "valid_from")
