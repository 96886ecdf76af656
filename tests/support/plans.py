"""Helpers for inspecting the physical plans a job executed, including write plans."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the formatted plan of every query executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_executions_newest_first() -> Iterator:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    previous_execution_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    for execution in iter_executions_newest_first():
        if execution.executionId() <= previous_execution_id:
            break
        plans.insert(0, execution.physicalPlanDescription())


def get_shuffle_keys(plans: list[str]) -> list[set[str]]:
    """Return the hash partitioning columns of each shuffle in the plans."""
    shuffles = re.findall(r"Arguments: hashpartitioning\((.*)", "\n".join(plans))
    return [set(re.findall(r"(\w+)#\d+", shuffle)) for shuffle in shuffles]


def get_write_plans(plans: list[str], path_suffix: str) -> list[str]:
    """Return the plans that write to a path ending in ``path_suffix``, asserting that there is at least one."""
    write_plans = [
        plan
        for plan in plans
        if re.search(rf"Arguments: file:[^,]*/{path_suffix},", plan)
    ]
    assert write_plans, f"Nothing was written to {path_suffix}"
    return write_plans


def get_sort_keys(plans: list[str]) -> set[str]:
    """Return all columns used as sort keys in the plans."""
    return set(re.findall(r"(\w+)#\d+L? (?:ASC|DESC)", "\n".join(plans)))
