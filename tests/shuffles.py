"""What a query shuffles, read from the metrics of its own run."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffled(df: DataFrame) -> tuple[int, int]:
    """Runs `df`; returns the rows that its shuffles wrote and their bytes before compression."""
    df.collect()
    rows = size = 0
    plans = [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        elif kind != "ReusedExchangeExec":
            if kind == "ShuffleExchangeExec":
                rows += plan.metrics().apply("shuffleRecordsWritten").value()
                size += plan.metrics().apply("dataSize").value()
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return rows, size
