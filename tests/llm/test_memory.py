"""Tests for releasing Spark driver memory between operators."""

from millrace.llm.memory import release_driver_memory
from millrace.llm.staging import stage


def test_release_triggers_gc_and_preserves_staged_dataframes(spark):
    staged_df = stage(spark.range(5))
    collectors = (
        spark._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
    )

    def get_gc_count() -> int:
        return sum(collector.getCollectionCount() for collector in collectors)

    gc_count_before = get_gc_count()
    release_driver_memory(spark)
    assert get_gc_count() > gc_count_before and staged_df.count() == 5
