"""Builders for small test rows and tables. All people and products are fictional."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelstar.operators.frames import derive
from keelstar.sources.inputs import INPUT_COLUMNS
from keelstar.tables import SALES, Columns, ddl


def load_time(load: int) -> datetime:
    """Return the timestamp of a load. Loads are numbered by their day in March 2024."""
    return datetime(2024, 3, load, 2, 30)


def load_metadata(load: int) -> dict:
    return {
        "loaded_at": load_time(load),
        "batch_id": f"{load_time(load):%Y%m%d_%H%M%S}",
    }


def sale(order_number: str, load: int = 1, **changes) -> dict:
    defaults = {
        "order_number": order_number,
        "order_line_item": 1,
        "order_date": date(2024, 2, 10),
        "product_key": 1,
        "customer_key": 1,
        "order_quantity": 1,
        "territory_key": 1,
        "stock_date": date(2024, 1, 1),
    }
    return defaults | load_metadata(load) | changes


def sales_return(quantity: int, load: int = 1, **changes) -> dict:
    defaults = {
        "return_date": date(2024, 2, 20),
        "territory_key": 1,
        "product_key": 1,
        "return_quantity": quantity,
    }
    return defaults | load_metadata(load) | changes


def product(key: int, price: str = "10.00", load: int = 1, **changes) -> dict:
    defaults = {
        "product_key": key,
        "product_subcategory_key": 1,
        "product_sku": f"SKU-{key}",
        "product_name": f"Paddle {key}",
        "model_name": "Touring",
        "product_description": "Light and stiff",
        "product_color": "Red",
        "product_size": "M",
        "product_style": "U",
        "product_cost": Decimal("4.0000"),
        "product_price": Decimal(price),
    }
    return defaults | load_metadata(load) | changes


def customer(key: int, load: int = 1, **changes) -> dict:
    defaults = {
        "customer_key": key,
        "name_prefix": "MX.",
        "first_name": "ROBIN",
        "last_name": "EXAMPLE",
        "birth_date": date(1980, 5, 17),
        "marital_status": "S",
        "gender": None,
        "email_address": f"customer{key}@example.com",
        "annual_income": 50_000,
        "total_children": 0,
        "education_level": "Bachelors",
        "occupation": "Clerical",
        "home_owner": "N",
    }
    return defaults | load_metadata(load) | changes


def territory(key: int, country: str = "Norway", continent: str = "Europe") -> dict:
    return {
        "territory_key": key,
        "region_name": f"Region {key}",
        "country": country,
        "continent": continent,
    } | load_metadata(1)


def make_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from rows given as mappings, or as tuples in column order."""
    return spark.createDataFrame(
        _make_arrow_table(columns, rows), StructType.fromDDL(ddl(columns))
    )


def make_numbered_sales(
    spark: SparkSession, first: int, last: int, load: int
) -> DataFrame:
    """Generate sales rows for one load, with the load number as the quantity and order numbers hashed to resist compression."""
    template_df = make_df(spark, SALES, [sale("", load, order_quantity=load)])
    return derive(
        template_df,
        order_number=f"explode(transform(sequence({first}, {last}), number -> md5(string(number))))",
    )


def write_inputs(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in INPUT_COLUMNS.items():
        pq.write_table(
            _make_arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_csv(path: Path, *lines: str) -> str:
    """Write a CSV export in the source system's format: Latin-1 with CRLF line endings."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\r\n" for line in lines).encode("latin-1"))
    return str(path)


def _make_arrow_table(columns: Columns, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(ddl(columns)))
    )
