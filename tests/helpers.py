"""Helpers for comparing results and inspecting Spark execution."""

import uuid
from collections import Counter

import pyarrow as pa

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def collect_records(df):
    return df.toArrow().to_pylist()


def assert_rows(df, expected):
    """Assert that the DataFrame's rows equal ``expected`` as a multiset, ignoring extra keys."""
    assert_records(collect_records(df), df.columns, expected)


def assert_records(rows, columns, expected):
    actual_counts = Counter(tuple(row.values()) for row in rows)
    expected_counts = Counter(
        tuple(row[column] for column in columns) for row in expected
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{columns}\nextra {extra[:3]}\nmissing {missing[:3]}"


def get_final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_with_task_counts(spark, action):
    """Run an action and return its result and the task count of each executed stage, in order."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = map(
        tracker.getStageInfo, sorted({stage for job in jobs for stage in job.stageIds})
    )
    return result, [s.numCompletedTasks for s in stages if s and s.numCompletedTasks]


def get_max_batch_bytes(df):
    """Return the size in bytes of the largest Arrow batch sent to a Python worker."""

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    return max(
        size for (size,) in df.mapInArrow(get_batch_sizes, "size long").collect()
    )


def find_connected_components(edges):
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        if src not in components or dst not in components[src]:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
