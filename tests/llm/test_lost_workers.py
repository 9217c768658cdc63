"""Tests that every operator returns the same result when repeated worker loss forces shuffle recomputation."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from nudgeworks.llm import queries

# Together with the pipeline stages, these queries cover all operators.
OTHER_QUERIES = [
    queries.languages,
    queries.nearest_vectors,
    queries.language_model_scores,
    queries.rule_verdicts,
    queries.repeated_passages,
]


def report_losses(spark, finished):
    """Report the only worker as lost to the scheduler, at most once per job. Returns the number of simulated losses."""
    scala_context = spark.sparkContext._jsc.sc()
    host = scala_context.env().blockManager().blockManagerId().host()
    tracker = spark.sparkContext.statusTracker()
    affected_jobs, n_losses = set(), 0
    while not finished.wait(0.02):
        active_jobs = set(tracker.getActiveJobsIds())
        if active_jobs and not active_jobs & affected_jobs:
            scala_context.dagScheduler().workerRemoved(
                "worker", host, "lost for the test"
            )
            affected_jobs = active_jobs | set(tracker.getActiveJobsIds())
            n_losses = n_losses + 1
    return n_losses


def collect_sorted_rows(df):
    rounded = (
        [round(value, 6) if isinstance(value, float) else value for value in row]
        for row in df.collect()
    )
    return sorted(rounded, key=repr)


@pytest.mark.parametrize("query", [*OTHER_QUERIES, corpus_pipeline.run])
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, query):
    expected = collect_sorted_rows(query(spark, small_dir))
    finished = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(report_losses, spark, finished)
        try:
            actual = collect_sorted_rows(query(spark, small_dir))
        finally:
            finished.set()
    assert loss_count_future.result() > 0 and expected and actual == expected
