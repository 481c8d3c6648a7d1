"""Watch a landing directory with mixed file schemas and ingest each new file into raw and staging.

A streaming DataFrame has a single schema, so this job streams file paths instead of rows. The checkpoint tracks
which files have been seen, and each file is read with its own schema.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField
from pyspark.sql.streaming import DataStreamWriter

from flagfall.plans.raw_load import append_load, next_load_timestamp, prepare_load
from flagfall.plans.staging import stage_load, stage_pending_loads
from flagfall.schema import FILE_NAME
from flagfall.sources.files import FileSystemClient
from flagfall.sources.landing import FILE_SUFFIX, LandingFolder
from flagfall.sources.run_log import RunLog
from flagfall.sources.warehouse import Warehouse
from flagfall.streaming.runner import batch_sink, path_stream

_JOB, _STAMP = "follow", "stamp"
_LANDED_FILE_PATTERN = re.compile(f".*?{re.escape(FILE_SUFFIX)}(?=/|$)", re.DOTALL)


def _layouts_by_file(
    landing: LandingFolder, paths: list[str]
) -> dict[str, list[DataFrame]]:
    """Group paths by landed file and read one DataFrame per directory, since its part files share a schema."""
    part_files = defaultdict(list)
    dfs_by_file = defaultdict(list)
    for path in paths:
        file_name = _LANDED_FILE_PATTERN.match(path.removeprefix(f"{landing.path}/"))[0]
        part_files[file_name, path.rpartition("/")[0]].append(
            FileSystemClient.literal(path)
        )
    for (file_name, _), part_paths in sorted(part_files.items()):
        dfs_by_file[file_name].append(landing.spark.read.parquet(*part_paths))
    return dfs_by_file


def stream_landing_files(
    warehouse: Warehouse,
    landing: LandingFolder,
    timestamp_fn: Callable[[int], datetime] | None = None,
) -> DataStreamWriter:
    """Append each new file's unseen trips to raw with their ``file_name``, and stage the valid ones.

    Files in the same micro-batch are loaded sequentially in name order, each as a separate load. The load timestamp
    is the current time or, if given, the result of calling ``timestamp_fn`` with the number of earlier files.
    """

    def get_load_timestamp(run_log: RunLog) -> str:
        return (
            timestamp_fn(run_log.times_finished(_STAMP))
            if timestamp_fn
            else next_load_timestamp(warehouse)
        ).isoformat()

    def ingest_file(file_name: str, dfs: list[DataFrame], run_log: RunLog) -> None:
        load_timestamp = datetime.fromisoformat(
            run_log.remember(_STAMP, lambda: get_load_timestamp(run_log))
        )
        landed_df = prepare_load(warehouse, dfs).withColumn(FILE_NAME, lit(file_name))
        warehouse.raw.add_columns([StructField(FILE_NAME, StringType())])
        run_log.once(
            "load",
            lambda: append_load(warehouse, landed_df, load_timestamp, run_log.name),
        )
        run_log.once("stage", lambda: stage_load(warehouse, run_log.name))

    def process_batch(paths_df: DataFrame, batch_id: str) -> None:
        run_id = batch_id.removeprefix(f"{_JOB}-")
        RunLog(warehouse, _JOB, run_id).once(
            "catch-up", lambda: stage_pending_loads(warehouse)
        )
        dfs_by_file = _layouts_by_file(
            landing, [row.path for row in paths_df.collect()]
        )
        for index, (file_name, dfs) in enumerate(dfs_by_file.items()):
            ingest_file(file_name, dfs, RunLog(warehouse, _JOB, f"{run_id}-{index}"))

    return batch_sink(
        warehouse, _JOB, path_stream(landing.spark, landing.path), process_batch
    )
