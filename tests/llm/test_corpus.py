from pyspark.sql.functions import expr

from flagfall.llm.corpus import hash_sample
from flagfall.llm.workers import BLOCK_BYTES, map_batches
from tests.llm.tables import collect_sorted_tuples


def test_hash_sample_returns_lowest_hash_rows_up_to_sample_size(spark):
    df = spark.range(20_000, numPartitions=5)
    assert collect_sorted_tuples(hash_sample(df, 100, "id")) == collect_sorted_tuples(
        df.orderBy(expr("xxhash64(id) >>> 1")).limit(100)
    )
    assert [hash_sample(spark.range(count), 100, "id").count() for count in (0, 7)] == [
        0,
        7,
    ]


def test_map_batches_limits_arrow_batch_size_unless_already_configured(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(config_key, "1000")
    for session in (default_session, configured_session):
        map_batches(session.range(1), lambda batches: batches, "id long")
    assert [
        session.conf.get(config_key)
        for session in (default_session, configured_session)
    ] == [str(BLOCK_BYTES), "1000"]
