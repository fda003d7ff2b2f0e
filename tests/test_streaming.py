"""Streaming jobs must not lose or duplicate records, regardless of when they are stopped."""

from datetime import date

import pytest

from keelstar import tables
from keelstar.models.dimensions import PRODUCT
from keelstar.models.facts import SALES
from keelstar.reports.star_tables import StagedTables
from keelstar.sources.inputs import Inputs
from keelstar.streaming.sink import run_available_now
from tests.builders import make_df, product, sales_return, sale, territory, write_inputs
from tests.comparison import collect_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to a streaming source and resumes a job to process all available data."""

    def append_and_run(job, columns, *rows):
        source_path = str(tmp_path / "feed")
        if rows:
            make_df(spark, columns, rows).coalesce(1).write.mode("append").parquet(
                source_path
            )
        run_available_now(
            job(spark.readStream.schema(tables.ddl(columns)).parquet(source_path))
        )

    return append_and_run


def test_stored_products_are_not_recomputed_from_extracts(spark, tmp_path):
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path, product_extracts=[product(1), product(1, "12.00", load=2)]
        ),
    )
    products_df = StagedTables(inputs).with_stored(PRODUCT).current(PRODUCT)
    assert not any(
        path.endswith("product_extracts.parquet") for path in products_df.inputFiles()
    )
    assert collect_sorted_rows(products_df, "product_price") == [(12,)]
