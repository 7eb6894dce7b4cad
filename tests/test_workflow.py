"""Stage retries and resumable runs of the batch workflow."""

from paylake.plans.workflow import run_stage
from paylake.session import work_dir
from paylake.sources import files


def test_retry_then_skip(spark):
    run_dir = work_dir(spark, "test-workflow")
    calls, waits = [], []

    def flaky(out):
        calls.append(out)
        if len(calls) < 3:
            raise OSError("transient")
        spark.range(3).write.parquet(out)

    res = run_stage(spark, run_dir, "bronze", flaky, attempts=3, delay=30, sleep=waits.append)
    assert res == {"stage": "bronze", "status": "SUCCEEDED", "attempts": 3}
    assert waits == [30, 60]
    assert files.exists(spark, f"{run_dir}/bronze/_DONE")
    again = run_stage(spark, run_dir, "bronze", flaky, sleep=waits.append)
    assert again["status"] == "SKIPPED" and len(calls) == 3
