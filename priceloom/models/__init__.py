"""Fitted models. Spark prepares and partitions the data; numpy only solves subproblems of bounded size."""
