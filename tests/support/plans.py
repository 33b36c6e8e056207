"""Helpers for checking physical plans for operators that do not scale."""

from pyspark.sql import DataFrame

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no cross join, nested loop join or row-at-a-time Python UDF."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    found = [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert not found, f"the plan has the unscalable steps {found}"


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    count = 0
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(n) for n in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "Exchange":
            count += node.metrics().apply("shuffleRecordsWritten").value()
    return count
