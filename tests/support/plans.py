"""Helpers for reading runtime metrics from a query's executed plan."""


def _iter_plan_nodes(plan):
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
        yield from _iter_plan_nodes(
            plan.plan() if node_name.endswith("QueryStage") else plan.executedPlan()
        )
        return
    yield plan
    for i in range(plan.children().size()):
        yield from _iter_plan_nodes(plan.children().apply(i))


def count_shuffled_rows(collected_df, column):
    """Count rows written by shuffles whose schema includes `column`. The DataFrame must already be collected."""
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _iter_plan_nodes(collected_df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames())
    )
