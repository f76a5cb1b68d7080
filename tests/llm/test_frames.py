from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

from ratinglab.llm.frames import MAX_BATCH_BYTES_KEY, use_small_batches


def test_small_batches_are_bounded_without_splitting_long_texts(spark):
    def get_lengths_by_batch(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [pc.binary_length(batch["text"]).to_pylist()]}
            )

    session = spark.newSession()
    use_small_batches(session)
    texts = session.range(101, numPartitions=1).selectExpr(
        "repeat('x', if(id < 100, 100000, 5000000)) AS text"
    )
    batches = [
        row.lengths
        for row in texts.mapInArrow(
            get_lengths_by_batch, "lengths array<bigint>"
        ).collect()
    ]
    assert sum(batches, []) == [100_000] * 100 + [5_000_000]
    assert all(sum(lengths[:-1]) < 2 << 20 for lengths in batches)


def test_preserves_existing_session_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "16m")
    use_small_batches(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "16m"
