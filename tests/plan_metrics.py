"""Helpers for reading runtime metrics from an executed physical plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the number of rows shuffled when the DataFrame was collected."""
    return sum(_iter_plan_metrics(collected_df, "Exchange", "shuffleRecordsWritten"))


def max_aggregation_groups(collected_df: DataFrame) -> int:
    """Return the largest group count of any hash aggregation, summed across its tasks."""
    return max(_iter_plan_metrics(collected_df, "HashAggregate", "numOutputRows"))


def _iter_plan_metrics(
    collected_df: DataFrame, operator_name: str, metric: str
) -> Iterator[int]:
    nodes = [collected_df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(n) for n in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == operator_name:
            yield node.metrics().apply(metric).value()
