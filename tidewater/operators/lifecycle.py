"""Maps with a per-task setup and teardown.

A map function that must open something before its first row (a
connection, a model, a lookup file) and close it after its last one runs
as ``mapInPandas``: the function gets the task's whole iterator of Arrow
batches, so setup runs once before the first batch and teardown once after
the last -- also when the task has no rows, or fails.  Both see the task's
identity from ``TaskContext``.  The per-row work itself is vectorized over
each batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TaskInfo:
    """Identity of the running task."""

    partition: int
    attempt: int
    stage: int


def current_task() -> TaskInfo:
    ctx = TaskContext.get()
    if ctx is None:
        return TaskInfo(-1, 0, -1)
    return TaskInfo(ctx.partitionId(), ctx.attemptNumber(), ctx.stageId())


class TaskLifecycle:
    """Per-task hooks: override :meth:`setup`, :meth:`map` and :meth:`teardown`."""

    def setup(self, task: TaskInfo) -> None:
        """Runs once per task, before its first batch."""

    def map(self, batch: pd.DataFrame, task: TaskInfo) -> pd.DataFrame:
        raise NotImplementedError

    def teardown(self, task: TaskInfo, error: BaseException | None) -> None:
        """Runs once per task, after its last batch or when it fails."""


def map_with_lifecycle(df: DataFrame, hooks: TaskLifecycle, schema: str) -> DataFrame:
    """Apply ``hooks.map`` to every Arrow batch, inside setup and teardown."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = current_task()
        hooks.setup(task)
        error: BaseException | None = None
        try:
            for batch in batches:
                yield hooks.map(batch, task)
        except BaseException as exc:
            error = exc
            raise
        finally:
            hooks.teardown(task, error)

    return df.mapInPandas(run, schema)


class FunctionLifecycle(TaskLifecycle):
    """A :class:`TaskLifecycle` built from plain functions."""

    def __init__(
        self,
        fn: Callable[[pd.DataFrame, TaskInfo], pd.DataFrame],
        setup: Callable[[TaskInfo], None] | None = None,
        teardown: Callable[[TaskInfo, BaseException | None], None] | None = None,
    ):
        self._fn = fn
        self._setup = setup
        self._teardown = teardown

    def setup(self, task: TaskInfo) -> None:
        if self._setup:
            self._setup(task)

    def map(self, batch: pd.DataFrame, task: TaskInfo) -> pd.DataFrame:
        return self._fn(batch, task)

    def teardown(self, task: TaskInfo, error: BaseException | None) -> None:
        if self._teardown:
            self._teardown(task, error)
