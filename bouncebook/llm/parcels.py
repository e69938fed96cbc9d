"""Serialize the small records a task sends to one bucket as a single compressed blob (a parcel).

With one Spark row per record, the row overhead would exceed the size of the record itself.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import SparkSession

_MIN_BUCKETS = 128


def compute_bucket_count(
    spark: SparkSession, total_size: int, bucket_size: int, least: int = _MIN_BUCKETS
) -> int:
    """Return a bucket count that targets ``bucket_size`` and keeps all shuffle partitions busy."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(total_size // bucket_size + 1, 2 * num_partitions, least)


def pack(*columns: np.ndarray) -> bytes:
    """Byte-shuffle each column (group its bytes by significance) and compress it separately."""
    codec = pa.Codec("zstd", 3)
    planes = [
        column.view(np.uint8).reshape(-1, column.itemsize).T.tobytes()
        for column in columns
    ]
    frames = [codec.compress(plane, asbytes=True) for plane in planes]
    sizes = np.array(
        [(len(plane), len(frame)) for plane, frame in zip(planes, frames)], "<u4"
    )
    return b"".join([sizes.tobytes(), *frames])


def unpack(blobs: Iterable[bytes], *dtypes: DTypeLike) -> list[np.ndarray]:
    """Decompress one or more blobs and concatenate their values column by column."""
    codec = pa.Codec("zstd")
    columns: list[list[np.ndarray]] = [[] for _ in dtypes]
    for blob in blobs:
        sizes = np.frombuffer(blob, "<u4", 2 * len(dtypes)).reshape(-1, 2)
        offset = sizes.nbytes
        for column, dtype, (raw_size, frame_size) in zip(
            columns, dtypes, sizes.tolist()
        ):
            planes = np.frombuffer(
                codec.decompress(blob[offset : offset + frame_size], raw_size), np.uint8
            )
            column.append(
                planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)
            )
            offset += frame_size
    return [np.concatenate(chunks) for chunks in columns]
