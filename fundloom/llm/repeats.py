"""Find duplicate hashes in a very large column of mostly unique values."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundloom.llm import arrays
from fundloom.llm.frames import stored

_VALUES_PER_TASK = 1 << 19


def repeated_values(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated values of the non-null 64-bit column `key` as a materialised table. Scans `df` twice.

    A groupBy count would shuffle one row per value. Instead, each task packs its values into hash buckets,
    keeping at most two copies of each, with enough buckets for each one to be sorted in memory.
    """
    num_buckets = df.count() // _VALUES_PER_TASK + 1

    def pack_buckets(chunks: list[np.ndarray]) -> pa.RecordBatch:
        values = np.sort(np.concatenate(chunks))
        values = np.delete(values, np.flatnonzero(values[2:] == values[:-2]))
        bucket_ids = (arrays.mix64(values.view(np.uint64)) % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        unique_ids, counts = np.unique(bucket_ids, return_counts=True)
        packed = arrays.to_binary_array(
            values[np.argsort(bucket_ids, kind="stable")],
            arrays.offsets_from_counts(counts),
        )
        return pa.record_batch({"cell": unique_ids.astype(np.int64), "pack": packed})

    def bucket_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in batches:
            chunks.append(batch[key].to_numpy())
            if sum(map(len, chunks)) >= _VALUES_PER_TASK:
                yield pack_buckets(chunks)
                chunks = []
        if chunks:
            yield pack_buckets(chunks)

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        values, counts = np.unique(
            np.frombuffer(b"".join(bucket["pack"].to_numpy()), np.int64),
            return_counts=True,
        )
        return pa.table({key: values[counts > 1]})

    bucketed = df.select(key).mapInArrow(bucket_partition, "cell bigint, pack binary")
    return stored(
        bucketed.groupBy("cell").applyInArrow(find_duplicates, f"{key} bigint"),
        "repeated-values",
    )
