import pyarrow as pa
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from funnelmill.llm.tasks import (
    ARROW_BATCH_BYTES_CONF,
    MEGABYTE,
    rebatch_by_size,
    limit_arrow_batch_size,
    map_batches,
)


def test_map_batches_limits_arrow_batch_size_for_long_texts(spark):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = (
        spark.newSession()
        .range(0, 300, 1, 1)
        .select(F.repeat(F.lit("x"), 100_000).alias("text"))
    )
    batch_sizes = [
        size
        for (size,) in map_batches(texts_df, measure_batch_sizes, "size long").collect()
    ]
    assert sum(batch_sizes) >= 300 * 100_000 and max(batch_sizes) < 5 * MEGABYTE


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_CONF, "32MB")
    limit_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES_CONF) == "32MB"


@settings(deadline=None)
@given(strategies.lists(strategies.text(max_size=40)), strategies.integers(1, 5))
def test_rebatching_is_independent_of_input_batch_size(texts, rows_per_batch):
    def rebatch(input_batch_size):
        batches = pa.table({"text": pa.array(texts, pa.string())}).to_batches(
            input_batch_size
        )
        return [
            batch["text"].to_pylist()
            for batch in rebatch_by_size(batches, "text", limit=50, row_bytes=4)
        ]

    assert rebatch(rows_per_batch) == rebatch(None)
    assert [text for batch in rebatch(None) for text in batch] == texts
