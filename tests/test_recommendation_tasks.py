"""How the work of recommending is spread over tasks."""

from __future__ import annotations

from unittest.mock import patch

from orderloom.ml import recommendations
from orderloom.operators import joins
from tests.support import assert_same_rows, recorded_stages


def test_more_buyers_mean_more_tasks_rather_than_larger_ones(spark, monkeypatch):
    n_buyers, per_task = 4000, 2000
    monkeypatch.setattr(recommendations, "_ENTRIES_PER_TASK", per_task, raising=False)
    purchases = spark.range(n_buyers).selectExpr(
        "string(id)", "id", "concat('p', id % 10)"
    )
    with patch.multiple(joins, HOT_KEY_ROWS=1000, SAMPLED_SHARE=1.0, MIN_KEY_BYTES=0):
        result = recommendations.recommend(
            purchases.toDF(recommendations.PERSON, "order_id", "product_id")
        )
    with recorded_stages(spark) as stages:
        found = result.toArrow()
    others = {
        buyer: [item for item in range(6) if item != buyer % 10][:5]
        for buyer in range(n_buyers)
    }
    assert_same_rows(
        found,
        [
            (str(n), rank, f"p{item}")
            for n in others
            for rank, item in enumerate(others[n], 1)
        ],
    )

    reading = max(stages, key=lambda stage: stage.shuffleWriteRecords())
    tasks = (
        spark.sparkContext._jsc.sc()
        .statusStore()
        .taskList(reading.stageId(), reading.attemptId(), 1000)
    )
    written = [
        tasks.apply(n).taskMetrics().get().shuffleWriteMetrics().recordsWritten()
        for n in range(tasks.size())
    ]
    assert sum(written) >= 6 * n_buyers and max(written) < 4 * per_task
