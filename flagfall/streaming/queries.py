"""Run the streaming jobs against a directory of input tables.

Each query replays a table into a new scratch warehouse, stops and resumes the job once partway through,
and returns the job's final stored output.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.clock import to_epoch_seconds
from flagfall.operators.loads import load_group
from flagfall.plans.raw_load import import_raw
from flagfall.plans.staging import bootstrap_warehouse
from flagfall.schema import FILE_NAME, RAW_SCHEMA, LOAD_TIMESTAMP
from flagfall.sources.dataset import AS_OF, CURRENT_LAYOUT, Dataset
from flagfall.sources.landing import file_names
from flagfall.sources.warehouse import Warehouse
from flagfall.streaming import daily_close, spells
from flagfall.streaming.follow import stream_landing_files

DELIVERIES = 3
