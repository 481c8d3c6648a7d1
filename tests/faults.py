"""Fault injection helpers that fail a job at a chosen point."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from flagfall.sources.scratch import unique_suffix
from flagfall.sources.warehouse import Warehouse


@contextmanager
def stopped_at(
    target: object,
    method_name: str,
    *,
    after: bool = False,
    when: Callable[..., bool] | None = None,
) -> Iterator:
    """Inject a fault into a method and assert that the block fails with it.

    The first call matching ``when`` raises. If ``after`` is set, the original method runs first.
    """
    original = getattr(target, method_name)

    def inject_fault(*args, **kwargs):
        if when and not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise OSError("made-up fault")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up fault"
    ):
        patch.setattr(target, method_name, inject_fault)
        yield


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse directory with no catalog entries, simulating a new process without a metastore."""
    return Warehouse(warehouse.spark, warehouse.root, f"again_{unique_suffix()}")
