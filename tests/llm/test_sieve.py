import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tests.helpers import rows
from tillmark.llm.hashing import mix_bits
from tillmark.llm.sampling import bounded_sample
from tillmark.llm.sieve import Sieve


def test_finds_all_duplicates_without_shard_skew_from_hot_key(spark):
    row_ids = np.arange(9000)
    # The hot key dominates two tasks and occurs once in the third. Two more keys occur once in each of two tasks.
    values = np.where((row_ids % 2 == 0) & (row_ids <= 6000), 0, row_ids)
    values[[8998, 8999]] = 1, 3
    keys = mix_bits(values.astype(np.uint64)).view(np.int64)

    sieve = Sieve(("key", "number"), shards=16)
    task_outputs = [
        sieve.pack([{"key": keys[partition], "number": partition}])
        for partition in np.split(row_ids, 3)
    ]
    packed = pa.Table.from_batches(
        batch for batches in task_outputs for batch in batches
    )
    assert (
        np.bincount(packed["shard"], pc.list_value_length(packed["key"])).max() < 1000
    )

    duplicate_row_ids = {*range(0, 6001, 2), 1, 3, 8998, 8999}
    assert rows(sieve.repeated(spark.createDataFrame(packed)), "number") == [
        (row_id,) for row_id in sorted(duplicate_row_ids)
    ]
    assert sieve.unique(spark.createDataFrame(packed)).count() == len(row_ids) - len(
        duplicate_row_ids
    )


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    sample = rows(bounded_sample(spark.range(5000, numPartitions=2), "id", 100))
    assert len(sample) == 100 and sample == rows(
        bounded_sample(spark.range(5000, numPartitions=7), "id", 100)
    )
    assert bounded_sample(spark.range(100), "id", 100).count() == 100
