"""Expose warehouse tables as Spark SQL temporary views."""

from __future__ import annotations

from keelstar import tables
from keelstar.models.cleaning import cast_to_schema
from keelstar.models.dimensions import VERSIONED_DIMENSIONS
from keelstar.sources.warehouse import Snapshot


def create_views(snapshot: Snapshot) -> list[str]:
    """Create a temporary view for every table in the snapshot and return the view names.

    Mart views use the table name, such as ``fact_sales``, and the others are prefixed with their layer, such as
    ``audit_load_log``. Each staging table also gets a typed and cleaned view, such as ``clean_dim_customer``.
    """
    views = {
        table.removeprefix("mart/").replace("/", "_"): snapshot.read(table)
        for table in snapshot.table_names()
    }
    cleaners = {dimension.target: dimension.clean for dimension in VERSIONED_DIMENSIONS}
    for target in tables.TARGETS:
        df = cast_to_schema(snapshot.read(tables.staging(target)), target)
        views[f"clean_{target}"] = cleaners[target](df) if target in cleaners else df
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
