"""Replay the streaming jobs over a directory of input tables, using a new scratch warehouse for each run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keelstar import tables
from keelstar.models.dimensions import PRODUCT
from keelstar.models.facts import MONTH, RETURNS, SALES, Fact
from keelstar.plans.facts import read_fact
from keelstar.plans.history import read_history
from keelstar.quality.loads import summarize_staged_files
from keelstar.reports.star import Star
from keelstar.reports.star_tables import StagedTables
from keelstar.runtime import session_setting
from keelstar.sources.csv_files import file_id_from_path
from keelstar.sources.inputs import Inputs
from keelstar.streaming import jobs
from keelstar.streaming.replay import (
    build_time_chunk_conditions,
    replay_exports,
    replay_rows,
)

# Daily counts are partially aggregated before the shuffle, so a few state partitions suffice for any row count.
_DAY_STATE_PARTITIONS = 4
