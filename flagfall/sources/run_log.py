"""Checkpoints for the completed steps of a run, stored alongside the tables so that retries need no in-memory state."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any

from flagfall.sources.files import FileSystemClient
from flagfall.sources.table import validate_label
from flagfall.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_AUTO_RUN_PREFIX = "run"
_LAST_STEP = "done"


class RunLog:
    """Track a job run with one marker file per completed step. Exiting the ``with`` block cleanly completes the run.

    Attempts with the same ``run_id`` resume the same run. Without one, the job's latest run is resumed if it is
    incomplete, and otherwise a new run starts. ``afresh`` abandons an incomplete run and starts a new one.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        run_id: str | None = None,
        *,
        afresh: bool = False,
    ):
        self._files = FileSystemClient(warehouse.spark)
        self._folder = f"{warehouse.root}/runs/{job}"
        self._run_id = validate_label(run_id) if run_id else self._open_run(afresh)
        self.name, self.folder = (
            f"{job}-{self._run_id}",
            f"{self._folder}/{self._run_id}",
        )

    def __enter__(self) -> RunLog:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.once(_LAST_STEP, lambda: None)

    def has_finished(self, step: str) -> bool:
        return self._files.exists(self._marker(self._run_id, step))

    def remember(self, step: str, compute: Callable[[], Any]) -> Any:
        """Return the saved result of ``step``, computing and saving it first if needed. It must be JSON-serializable."""
        marker_path = self._marker(self._run_id, step)
        if self.has_finished(step):
            logger.info("%s: %s (finished earlier)", self.name, step)
        else:
            logger.info("%s: %s", self.name, step)
            self._files.write_text(marker_path, json.dumps(compute()))
        return json.loads(self._files.read_text(marker_path))

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless an earlier attempt completed it.

        The action must be idempotent, because an attempt may fail after running it but before writing the marker.
        """

        def run_action() -> str:
            action()
            return datetime.now(UTC).isoformat()

        self.remember(step, run_action)

    def history(self, step: str) -> list[Any]:
        """Return the saved result of ``step`` from each run of this job that completed it."""
        return [
            json.loads(self._files.read_text(path))
            for path in self._files.glob(self._folder, f"*/{step}.json")
        ]

    def times_finished(self, step: str) -> int:
        """Count the runs of this job that have completed ``step``."""
        return len(self._files.glob(self._folder, f"*/{step}.json"))

    def _marker(self, run_id: str, step: str) -> str:
        return f"{self._folder}/{run_id}/{step}.json"

    def _open_run(self, afresh: bool) -> str:
        entries = (
            self._files.children(self._folder)
            if self._files.exists(self._folder)
            else []
        )
        suffixes = [
            entry.name.removeprefix(_AUTO_RUN_PREFIX)
            for entry in entries
            if entry.name.startswith(_AUTO_RUN_PREFIX)
        ]
        latest_run = max(
            (int(suffix) for suffix in suffixes if suffix.isdigit()), default=0
        )
        is_incomplete = latest_run > 0 and not self._files.exists(
            self._marker(f"{_AUTO_RUN_PREFIX}{latest_run}", _LAST_STEP)
        )
        return f"{_AUTO_RUN_PREFIX}{latest_run if is_incomplete and not afresh else latest_run + 1}"
