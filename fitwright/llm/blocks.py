"""Shuffle billions of small records, such as hashes, between document blocks and key shards.

The overhead of one Spark row per record would far exceed the payload. Instead, each task
pre-aggregates by key and sends one *packet* per destination: a row with `address`, `sender` and one
value per field. Even for hot keys, a shard receives at most one record per key from each sender.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.llm.arrays import run_offsets
from fitwright.llm.tasks import (
    Columns,
    Rows,
    column,
    map_group_pairs,
    map_groups,
    map_texts,
    numbers,
)
from fitwright.llm.words import from_bytes, text_bytes

MIN_BLOCK_BYTES = 4 * 2**20
MAX_BLOCK_BYTES = 64 * 2**20
MODEL_BROADCAST_BYTES = 192 * 2**20
_BROADCAST_PIECE_BYTES = 16 * 2**20
_MIN_BLOCKS = 8
_ROW_BYTES = 16
_PACKET_BYTES = 32

Probe = Callable[[np.ndarray], np.ndarray]
Finalizer = Callable[[np.ndarray], Columns]


def plan_blocks(docs: DataFrame, block_bytes: int | None = None) -> tuple[int, int]:
    """Return the number of document blocks and the target bytes of text per block.

    A shard can receive a packet from every block, so for very large corpora the default block size
    scales with the square root of the corpus size. This keeps a shard's packets to about one block.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    default_bytes = min(
        max(isqrt(n_bytes * _PACKET_BYTES), MIN_BLOCK_BYTES), MAX_BLOCK_BYTES
    )
    block_bytes = block_bytes or default_bytes
    return max(_MIN_BLOCKS, -(-n_bytes // block_bytes)), block_bytes


def assign_blocks(docs: DataFrame, n_blocks: int) -> DataFrame:
    """Add a block `address` by hashing `doc_id`, which spreads duplicate texts across blocks."""
    return docs.withColumn(
        "address", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int")
    )


def shard_of(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition uint64 hashes into equal-width shards and return the shard IDs."""
    return ((keys >> 33) * n_shards >> 31).astype(np.int32)


def shard_column(keys: Column, n_shards: int) -> Column:
    """Compute the same shard IDs as `shard_of` for a column with the same 64-bit patterns."""
    return F.shiftright(F.shiftrightunsigned(keys, 33) * n_shards, 31).cast("int")


class PacketFormat:
    """Serialization format for packets of records whose fields are NumPy types or `bytes`.

    Numeric fields use byte stream split encoding: the first byte of every value, then the second,
    and so on. The high bytes of small or sorted numbers form long runs that Spark compresses well.
    """

    def __init__(self, **types: type):
        self._types = types
        fields = (
            f"{n} {'array<binary>' if t is bytes else 'binary'}"
            for n, t in types.items()
        )
        self.schema = ", ".join(["address int", "sender int", "n_records int", *fields])

    def pack(
        self, sender: int, addresses: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> Columns:
        """Serialize records into one packet per address, preserving order within each packet."""
        sort_keys = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
        order = np.argsort(sort_keys, stable=True)
        offsets = run_offsets(sort_keys[order])
        packets = {
            "address": addresses[order[offsets[:-1]]],
            "n_records": np.diff(offsets),
        }
        for name, data_type in self._types.items():
            values = fields[name].take(order)
            if data_type is bytes:
                packets[name] = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), values
                )
                continue
            width = np.dtype(data_type).itemsize
            data = values.astype(data_type, copy=False).view(np.uint8)
            byte_planes = np.empty_like(data)
            for byte_index, positions in enumerate(_byte_positions(offsets, width)):
                byte_planes[positions] = data[byte_index::width]
            packets[name] = from_bytes(byte_planes, width * offsets)
        return packets | {"sender": np.full(len(offsets) - 1, sender)}

    def unpack(self, packets: Rows, name: str) -> np.ndarray | pa.Array:
        """Deserialize one field for all records in the packets."""
        data_type = self._types[name]
        if data_type is bytes:
            return column(packets, name).flatten()
        byte_planes, offsets = text_bytes(column(packets, name))
        data = np.empty_like(byte_planes)
        width = np.dtype(data_type).itemsize
        for byte_index, positions in enumerate(
            _byte_positions(offsets // width, width)
        ):
            data[byte_index::width] = byte_planes[positions]
        return data.view(data_type)


def _byte_positions(offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield the packed buffer positions of every record's first byte, then second, and so on."""
    counts = np.diff(offsets)
    positions = np.arange(offsets[-1]) + np.repeat((width - 1) * offsets[:-1], counts)
    strides = np.repeat(counts, counts)
    for _ in range(width):
        yield positions
        positions += strides


def sender_ids(packets: Rows) -> np.ndarray:
    """Return the sender ID of each record."""
    return np.repeat(numbers(packets, "sender"), numbers(packets, "n_records"))


_LOOKUP_REQUESTS = PacketFormat(key=np.uint64)


@dataclass(frozen=True)
class ShardedModel:
    """A model that maps hashes to numeric vectors, stored as one table row per `shard_of` range.

    `shards` has the columns `address` and `n_bytes`. `load` takes any subset of its rows, sorted by
    address, and returns a lookup function from sorted keys to a matrix with one row per key. The
    matrix columns are serialized as `value_types`.
    """

    shards: DataFrame
    n_shards: int
    value_types: tuple[type, ...]
    load: Callable[[Rows], Probe]

    def apply(
        self,
        docs: DataFrame,
        prepare: Callable[[Rows], tuple[np.ndarray, Finalizer]],
        schema: str,
        broadcast_threshold: int = MODEL_BROADCAST_BYTES,
    ) -> DataFrame:
        """Score documents. `prepare` returns a batch's keys and a finalizer for their values.

        Models up to `broadcast_threshold` bytes are broadcast to avoid shuffling documents. Larger
        models stay sharded and are queried for each block's distinct keys. Results are identical.
        """
        n_bytes = self.shards.agg(F.sum("n_bytes")).first()[0] or 0
        if n_bytes <= broadcast_threshold:
            return self._broadcast(
                docs, prepare, schema, 1 + n_bytes // _BROADCAST_PIECE_BYTES
            )
        return self._ask_shards(docs, prepare, schema)

    def _broadcast(
        self, docs: DataFrame, prepare, schema: str, n_chunks: int
    ) -> DataFrame:
        """Score documents, broadcasting the model in chunks so the driver never holds all of it."""
        n_shards = self.n_shards
        load = self.load
        chunks = []
        bounds = [n_shards * i // n_chunks for i in range(n_chunks + 1)]
        for start, end in pairwise(bounds):
            chunk = self.shards.filter(
                F.col("address").between(start, end - 1)
            ).toArrow()
            chunk = chunk.sort_by("address").combine_chunks()
            chunks.append(docs.sparkSession.sparkContext.broadcast(chunk))

        def score(rows: Rows) -> Columns:
            keys, finalize = prepare(rows)
            distinct, inverse = np.unique(keys, return_inverse=True)
            parts = np.split(
                distinct, np.searchsorted(shard_of(distinct, n_shards), bounds[1:-1])
            )
            values = [
                load(chunk.value)(part)
                for chunk, part in zip(chunks, parts, strict=True)
            ]
            return finalize(np.concatenate(values)[inverse])

        return map_texts(docs, score, schema)

    def _ask_shards(self, docs: DataFrame, prepare, schema: str) -> DataFrame:
        blocks = assign_blocks(docs, plan_blocks(docs)[0])
        n_shards = self.n_shards
        load = self.load
        fields = {
            f"value{n}": value_type for n, value_type in enumerate(self.value_types)
        }
        response_format = PacketFormat(**fields)

        def build_requests(block_id: int, rows: Rows) -> Columns:
            keys, _ = np.unique(prepare(rows)[0], return_counts=True)
            return _LOOKUP_REQUESTS.pack(block_id, shard_of(keys, n_shards), key=keys)

        def probe(shard_id: int, requests: Rows, shard_rows: Rows) -> Columns:
            keys, inverse = np.unique(
                _LOOKUP_REQUESTS.unpack(requests, "key"), return_inverse=True
            )
            values = dict(zip(fields, load(shard_rows)(keys)[inverse].T, strict=True))
            return response_format.pack(shard_id, sender_ids(requests), **values)

        def score(_: int, rows: Rows, responses: Rows) -> Columns:
            (keys, finalize), responses = prepare(rows), responses.sort_by("sender")
            values = np.column_stack(
                [response_format.unpack(responses, name) for name in fields]
            )
            return finalize(values[np.unique(keys, return_inverse=True)[1]])

        requests = map_groups(
            blocks, "address", build_requests, _LOOKUP_REQUESTS.schema
        )
        responses = map_group_pairs(
            requests, self.shards, "address", probe, response_format.schema
        )
        return map_group_pairs(blocks, responses, "address", score, schema)
