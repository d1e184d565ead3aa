"""Measure the shuffle volume of a query."""

import re


def get_shuffle_row_counts(df) -> list[int]:
    """Execute `df` and return the row count of each shuffle stage in its final plan."""
    df.collect()
    query_execution = df._jdf.queryExecution()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )
    row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*?rowCount=([\d.E+]+)", plan
    )
    assert row_counts, plan
    return [int(float(count)) for count in row_counts]
