"""Helpers for inspecting Spark physical plans."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_metric_values(df: DataFrame, metric_name: str) -> list[int]:
    """Return the metric's value for each plan operator that reports it. The DataFrame must be collected first."""
    values = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        if node.metrics().contains(metric_name):
            values.append(node.metrics().apply(metric_name).value())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return values


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with every physical plan run in the block, including fit iterations."""
    store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    plans = []
    last_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    for execution in iter_executions_newest_first():
        if execution.executionId() <= last_id:
            break
        plans.append(execution.physicalPlanDescription())
