"""Read a directory of input tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keelstar import tables
from keelstar.sources.exports import FILE_COLUMNS, LINE_COLUMNS, Exports

# Maps each target to the input table that holds its previously staged rows.
STAGED_INPUTS = {
    "fact_sales": "staged_sales",
    "fact_returns": "staged_returns",
    "dim_customer": "customer_extracts",
    "dim_product": "product_extracts",
    "dim_territory": "territories",
}
# Maps each static lookup to its target warehouse table.
LOOKUPS = {
    "product_categories": tables.CATEGORY_TABLE,
    "product_subcategories": tables.SUBCATEGORY_TABLE,
    "territory_coordinates": tables.COORDINATE_TABLE,
    "access_roles": tables.GRANT_TABLE,
}
INPUT_COLUMNS = {
    **{name: tables.TARGETS[target] for target, name in STAGED_INPUTS.items()},
    **{name: tables.DECLARED[table] for name, table in LOOKUPS.items()},
    "load_log": tables.LOAD_ATTEMPTS,
    "export_files": FILE_COLUMNS,
    "export_lines": LINE_COLUMNS,
}


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables in a directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an input table. Known tables use their declared schema, which avoids a schema inference job."""
        reader = self.spark.read
        if name in INPUT_COLUMNS:
            reader = reader.schema(tables.ddl(INPUT_COLUMNS[name]))
        return reader.parquet(self.path(name))

    def staged(self, target: str) -> DataFrame:
        """Read the rows staged for a target table by earlier loads."""
        return self.read(STAGED_INPUTS[target])

    def exports(self) -> Exports:
        """Read the export files waiting to be loaded."""
        return Exports(self.read("export_files"), self.read("export_lines"))

    def lookups(self, *names: str) -> dict[str, DataFrame]:
        """Read static lookups, keyed by target warehouse table."""
        return {LOOKUPS[name]: self.read(name) for name in names}
