"""Group large numbers of small records by bucket, shuffling compressed packets instead of individual rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from matchform.functions.hashing import splitmix64
from matchform.llm.arrays import lengths_to_offsets, iter_chunks, run_start_mask

Records = dict[str, np.ndarray]
PACKET_SCHEMA = "bucket long, n_records int, payload binary"


def select(records: Records, indexer: np.ndarray) -> Records:
    return {name: values[indexer] for name, values in records.items()}


@dataclass(frozen=True)
class Exchange:
    """Shuffles records with the given NumPy ``fields`` to bucket ``key(records) % n_buckets``.

    A packet is one row holding a sender's records for one bucket. With many buckets, packets would shrink to a single
    record, so a sender emits at most ``fan_out`` packets, each covering a range of buckets that a later shuffle splits.
    Each range is distributed over as many groups as it has buckets, so no group is larger than a bucket.
    """

    fields: Mapping[str, str]
    key: Callable[[Records], np.ndarray]
    n_buckets: int
    fan_out: int = 1_024

    @property
    def _range_widths(self) -> list[int]:
        """The number of buckets a packet covers at each shuffle stage."""
        n_shuffles = next(n for n in count(1) if self.fan_out**n >= self.n_buckets)
        return [
            math.ceil(self.n_buckets ** (1 / n_shuffles)) ** power
            for power in reversed(range(n_shuffles))
        ]

    def send(self, records: Records, stage: int = 0) -> pa.Table:
        """Serialize records into compressed packets for the given shuffle stage."""
        width = self._range_widths[stage]
        destinations = self.key(records) % self.n_buckets
        salt = (
            int(splitmix64(destinations.sum(dtype=np.uint64, keepdims=True))[0]) % width
        )
        buckets = (destinations // width).astype(
            np.min_scalar_type(self.n_buckets // width)
        )
        order = np.argsort(buckets, kind="stable")
        offsets = np.append(np.flatnonzero(run_start_mask(buckets[order])), len(order))
        # Split each field into byte planes so that near-constant bytes compress well.
        fields = (
            records[name].astype(dtype, copy=False).take(order)
            for name, dtype in self.fields.items()
        )
        planes = [
            values.view(np.uint8).reshape(-1, values.itemsize).T for values in fields
        ]
        codec = pa.Codec("zstd", 1)
        payloads = [
            codec.compress(
                b"".join(plane[:, start:end].copy() for plane in planes), asbytes=True
            )
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.table(
            {
                "bucket": buckets[order[offsets[:-1]]].astype(np.int64) * width + salt,
                "n_records": np.diff(offsets).astype(np.int32),
                "payload": pa.array(payloads, pa.binary()),
            }
        )

    def _by_bucket(self, packets: DataFrame) -> GroupedData:
        def make_splitter(stage: int) -> Callable[[pa.Table], pa.Table]:
            return lambda group: self.send(self._unpack(group), stage)

        for stage in range(1, len(self._range_widths)):
            packets = packets.groupBy("bucket").applyInArrow(
                make_splitter(stage), PACKET_SCHEMA
            )
        return packets.groupBy("bucket")

    def receive(
        self, packets: DataFrame, func: Callable[[int, Records], pa.Table], schema: str
    ) -> DataFrame:
        """Call ``func`` with each bucket's id and all of its records. Record order is not guaranteed."""

        def process_bucket(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            return func(key[0].as_py(), self._unpack(group))

        return self._by_bucket(packets).applyInArrow(process_bucket, schema)

    def receive_in_parts(
        self,
        packets: DataFrame,
        func: Callable[[int, Iterator[Records]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like ``receive``, but stream records a few packets at a time so a bucket need not fit in memory."""

        def process_chunks(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield from func(
                key[0].as_py(), map(self._unpack, iter_chunks(batches, "payload"))
            ).to_batches()

        return self._by_bucket(packets).applyInArrow(process_chunks, schema)

    def _unpack(self, packets: pa.Table | pa.RecordBatch) -> Records:
        offsets = lengths_to_offsets(packets["n_records"].to_numpy())
        records = {
            name: np.empty(offsets[-1], dtype) for name, dtype in self.fields.items()
        }
        planes = [
            plane
            for values in records.values()
            for plane in values.view(np.uint8).reshape(len(values), -1).T
        ]
        codec = pa.Codec("zstd")
        for payload, start, end in zip(packets["payload"], offsets, offsets[1:]):
            decompressed = np.frombuffer(
                codec.decompress(payload.as_buffer(), len(planes) * (end - start)),
                np.uint8,
            )
            for plane, plane_bytes in zip(
                planes, decompressed.reshape(len(planes), -1)
            ):
                plane[start:end] = plane_bytes
        return records
