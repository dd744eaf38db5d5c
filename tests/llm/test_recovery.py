"""Recovery from mid-stage shuffle file loss, as happens when executors are lost."""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pytest
from pyspark.sql.functions import expr, raise_error, xxhash64

from tests.llm.corpus import create_documents_df, generate_text
from tests.support import to_multiset
from tillwind.llm.shingles import find_shared_shingles
from tillwind.llm.staging import materialize


@contextmanager
def _simulate_shuffle_file_loss(spark) -> Iterator[set[int]]:
    """Unregister all shuffle outputs once in each of the first few partially completed stages."""
    sc = spark.sparkContext
    affected_stages = set()
    stop_event = Event()
    status_tracker = sc.statusTracker()
    output_tracker = sc._jsc.sc().env().mapOutputTracker()

    def remove_shuffle_outputs() -> None:
        while not stop_event.wait(0.01) and len(affected_stages) < 3:
            for stage_id in set(status_tracker.getActiveStageIds()) - affected_stages:
                if (
                    info := status_tracker.getStageInfo(stage_id)
                ) and info.numCompletedTasks:
                    output_tracker.removeOutputsOnExecutor("driver")
                    affected_stages.add(stage_id)

    thread = Thread(target=remove_shuffle_outputs)
    thread.start()
    try:
        yield affected_stages
    finally:
        stop_event.set()
        thread.join()


@pytest.fixture
def waves(spark) -> Iterator[int]:
    """Configure more shuffle partitions than can run concurrently, and yield the count."""
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = 6 * spark.sparkContext.defaultParallelism
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, num_partitions)
    yield num_partitions
    spark.conf.set(conf_key, original_value)


def test_nondeterministic_stage_retry_does_not_drop_or_duplicate_rows(spark, waves):
    nondeterministic_key = expr("reflect('java.lang.System', 'nanoTime')")
    df = spark.range(2000, numPartitions=2).withColumn("chance", nondeterministic_key)
    with _simulate_shuffle_file_loss(spark) as affected_stages:
        materialized_df = materialize(df.repartition(waves, "chance"))
    assert affected_stages
    assert to_multiset(materialized_df.select("id")) == to_multiset(spark.range(2000))


def test_shared_shingles_recover_from_shuffle_file_loss(spark, waves):
    rng = random.Random(1)
    texts = [generate_text(rng, 80) for _ in range(100)]
    docs_df = create_documents_df(spark, enumerate(rng.choices(texts, k=400)))
    shingles_df = find_shared_shingles(docs_df, 5, 80).select(
        "id", "size", xxhash64("shingles").alias("shared")
    )
    with _simulate_shuffle_file_loss(spark) as affected_stages:
        materialized_df = materialize(shingles_df)
    assert affected_stages
    assert to_multiset(materialized_df) == to_multiset(shingles_df)


def test_materialize_propagates_non_shuffle_errors(spark):
    with pytest.raises(Exception, match="broken row"):
        materialize(
            spark.range(1).select(raise_error("broken row").cast("int").alias("value"))
        )
