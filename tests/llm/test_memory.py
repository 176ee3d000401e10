import pyarrow as pa

from marketlake.llm.memory import limit_arrow_batch_size

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_bytes_without_dropping_rows(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows], "size": [batch.nbytes]})

    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts_df = session.range(300, numPartitions=1).selectExpr(
        "id || repeat('x', 100000) AS text"
    )
    row_counts, batch_bytes = zip(
        *texts_df.mapInArrow(measure_batches, "rows long, size long").collect()
    )
    assert sum(row_counts) == 300 and max(batch_bytes) < 4 << 20


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"
