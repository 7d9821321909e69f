"""Helpers for inspecting the shuffles in a query's physical plan."""


def _find_shuffles(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        return _find_shuffles(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return _find_shuffles(node.plan())
    child_shuffles = [
        shuffle
        for child in _seq_to_list(node.children())
        for shuffle in _find_shuffles(child)
    ]
    return [*child_shuffles, node] if node.nodeName() == "Exchange" else child_shuffles


def _seq_to_list(sequence):
    return [sequence.apply(i) for i in range(sequence.size())]


def get_shuffled_columns(df):
    """Return the set of column names for each shuffle in the physical plan."""
    shuffles = _find_shuffles(df._jdf.queryExecution().executedPlan())
    return [
        {column.name() for column in _seq_to_list(shuffle.output())}
        for shuffle in shuffles
    ]


def count_shuffled_rows(df):
    """Run the query and return the total number of shuffle records written."""
    df.collect()
    shuffles = _find_shuffles(df._jdf.queryExecution().executedPlan())
    return sum(
        shuffle.metrics().apply("shuffleRecordsWritten").value() for shuffle in shuffles
    )
