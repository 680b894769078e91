"""Compute corpus-wide key counts for each block of a corpus without exploding to a row per token.

Exploding would shuffle many times the corpus size. Instead the corpus is packed into blocks. Each
block pre-aggregates its keys and sends each distinct key to a bucket, sorted and delta-encoded in
a few bytes. The bucket responds with the global counts in the same order, and the responses are
joined back to their blocks. Even a hot key reaches its bucket at most once per block.

With very many buckets, a block would have hardly one key per bucket. Requests then go through
relays, which merge many blocks' requests for a range of buckets and forward them as a block would.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from casebook.llm import corpus
from casebook.llm.words import lengths_to_offsets
from casebook.sources.workspace import checkpoint

# Target bytes of text per block. A task needs about 25 times as much memory to process a block.
BLOCK_BYTES = 8 << 20

# Above this bucket count, requests are routed through relays. Does not affect results.
MAX_DIRECT_BUCKETS = 1 << 14

REQUEST_SCHEMA = "bucket long, block long, size long, keys binary, counts binary"
_RESPONSE_SCHEMA = (
    "tally string, bucket long, block long, counts binary, summary array<long>"
)

SummaryFunction = Callable[[np.ndarray], list[int]]

_VARINT_LIMITS = np.array([1 << 7 * n for n in range(1, 10)], np.uint64)


class BlockStore:
    """Rows with a non-null `text`, checkpointed to shared storage as compressed blocks with ids.

    Checkpointing keeps each block identical across passes and after executor loss.
    """

    def __init__(self, rows: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        packed_df = rows.mapInArrow(
            lambda batches: _pack_blocks(batches, block_bytes),
            "text_bytes long, rows binary",
        )
        self._frame = checkpoint(
            packed_df.withColumn("block", monotonically_increasing_id())
        )
        self.text_bytes = self._frame.agg(F.sum("text_bytes")).first()[0] or 0
        self.buckets = self.text_bytes // block_bytes + 1

    def tally(self, name: str, columns: int = 1, spare_bits: int = 64) -> "Tally":
        """Create a tally sized for this corpus, where one key in `2 ** spare_bits` collides."""
        key_bits = min(self.text_bytes.bit_length() + spare_bits, 64)
        return Tally(name, self.buckets, columns, key_bits)

    def map(
        self, func: Callable[[int, pa.RecordBatch], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each block's id and rows."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, rows in zip(batch["block"].to_pylist(), batch["rows"]):
                    yield from func(block_id, _decompress_block(rows)).to_batches()

        return self._frame.mapInArrow(map_partition, schema)

    def join(
        self,
        other_df: DataFrame,
        func: Callable[[int, pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with `other_df` on `block` and apply `func` to each block and its matches."""

        def apply_to_cogroup(block: pa.Table, other_rows: pa.Table) -> pa.Table:
            return func(
                block["block"][0].as_py(),
                _decompress_block(block["rows"][0]),
                other_rows,
            )

        cogrouped = self._frame.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(apply_to_cogroup, schema)


@dataclass(frozen=True)
class Tally:
    """A distributed aggregation of `columns` sums per hashed key, truncated to `key_bits` bits."""

    name: str
    buckets: int
    columns: int
    key_bits: int

    def ask(self, block_id: int, keys: np.ndarray, *weights: np.ndarray) -> pa.Table:
        """Build a block's requests. The first column counts occurrences; the rest sum `weights`."""
        unique_keys, inverse = self._distinct(keys)
        return self._requests(
            block_id,
            unique_keys,
            _sum_by_group(inverse, [None, *weights]),
            self._fan_out,
        )

    def totals(
        self, requests_df: DataFrame, summary_func: SummaryFunction | None = None
    ) -> DataFrame:
        """Aggregate all requests and return the responses with the global sums.

        `summary_func` is applied to each bucket's sums. Its result is returned in the `summary`
        column of an extra row with a negative block id.
        """
        fan_out = self._fan_out
        if fan_out == self.buckets:
            return self._answered(requests_df, summary_func)

        def forward_requests(requests: pa.Table) -> pa.Table:
            unique_keys, _, sums = self._merged(requests)
            return self._requests(
                requests["relay"][0].as_py(), unique_keys, sums, fan_out**2
            )

        def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            if not len(requests):
                return responses
            return self._answers(
                requests, self._sums(responses)[self._merged(requests)[1]]
            )

        relay_id = expr(f"bucket * {fan_out} + pmod(xxhash64(block), {fan_out})")
        by_relay = requests_df.withColumn("relay", relay_id).groupBy("relay")
        responses_df = self._answered(
            by_relay.applyInArrow(forward_requests, REQUEST_SCHEMA), summary_func
        )
        return by_relay.cogroup(responses_df.groupBy("block")).applyInArrow(
            route_responses, _RESPONSE_SCHEMA
        )

    def look_up(self, responses: pa.Table, keys: np.ndarray) -> np.ndarray:
        """Return the sums with shape `(columns, len(keys))`.

        `keys` must be exactly the keys that the block requested.
        """
        return self._sums(responses).view(np.int64).T[:, self._distinct(keys)[1]]

    @property
    def _fan_out(self) -> int:
        is_direct = self.buckets <= MAX_DIRECT_BUCKETS
        return self.buckets if is_direct else math.ceil(math.sqrt(self.buckets))

    def _distinct(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(keys >> 64 - self.key_bits, return_inverse=True)

    def _requests(
        self, block_id: int, keys: np.ndarray, sums: np.ndarray, n_buckets: int
    ) -> pa.Table:
        """Range-partition sorted keys and their sums into one request row per bucket."""
        high_bits = keys << 64 - self.key_bits >> 32
        bucket_ids, starts, sizes = np.unique(
            (high_bits * n_buckets >> 32).view(np.int64),
            return_index=True,
            return_counts=True,
        )
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[starts] = keys[starts]
        return pa.table(
            {
                "bucket": bucket_ids,
                "block": np.full(len(bucket_ids), block_id),
                "size": sizes,
                "keys": _encode_varints(deltas, sizes),
                "counts": _encode_varints(sums.ravel(), sizes * self.columns),
            }
        )

    def _answered(
        self, requests_df: DataFrame, summary_func: SummaryFunction | None
    ) -> DataFrame:
        def aggregate_bucket(requests: pa.Table) -> pa.Table:
            _, inverse, sums = self._merged(requests)
            responses = self._answers(requests, sums[inverse])
            if summary_func is None:
                return responses
            summary = {
                "block": -1 - requests["bucket"][0].as_py(),
                "summary": summary_func(sums),
            }
            return pa.concat_tables(
                [responses, pa.Table.from_pylist([summary], responses.schema)]
            )

        return requests_df.groupBy("bucket").applyInArrow(
            aggregate_bucket, _RESPONSE_SCHEMA
        )

    def _merged(self, requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge requests and return the unique keys, the inverse indices and the sums per key."""
        sizes = requests["size"].to_numpy()
        deltas = _decode_varints(requests["keys"])
        keys = deltas.cumsum()
        starts = lengths_to_offsets(sizes)[:-1]
        keys -= np.repeat(keys[starts] - deltas[starts], sizes)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        counts = _decode_varints(requests["counts"]).reshape(-1, self.columns)
        return unique_keys, inverse, _sum_by_group(inverse, counts.T)

    def _answers(self, requests: pa.Table, sums: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "tally": pa.repeat(self.name, len(requests)),
                "bucket": requests["bucket"],
                "block": requests["block"],
                "counts": _encode_varints(
                    sums.ravel(), requests["size"].to_numpy() * self.columns
                ),
                "summary": pa.nulls(len(requests), pa.list_(pa.int64())),
            }
        )

    def _sums(self, responses: pa.Table) -> np.ndarray:
        tally_responses = responses.filter(
            pc.equal(responses["tally"], self.name)
        ).sort_by("bucket")
        return _decode_varints(tally_responses["counts"]).reshape(-1, self.columns)


def _sum_by_group(
    group_ids: np.ndarray, columns: Iterable[np.ndarray | None]
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, weights) for weights in columns], axis=1
    ).astype(np.uint64)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    chunks, buffered_bytes = [], 0
    for chunk in corpus.chunk_batches(batches, block_bytes // 16 + 1):
        chunks.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= block_bytes:
            yield _compress_block(chunks, buffered_bytes)
            chunks, buffered_bytes = [], 0
    if chunks:
        yield _compress_block(chunks, buffered_bytes)


def _compress_block(chunks: list[pa.RecordBatch], text_bytes: int) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, chunks[0].schema, options=options) as writer:
        writer.write_batch(pa.concat_batches(chunks))
    return pa.record_batch(
        {"text_bytes": [text_bytes], "rows": [sink.getvalue().to_pybytes()]}
    )


def _decompress_block(rows: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_buffer()).read_next_batch()


def _encode_varints(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode integers as base-128 varints, with one binary value per segment length in `sizes`."""
    value_offsets = lengths_to_offsets(_VARINT_LIMITS.searchsorted(values, "right") + 1)
    data = np.empty(value_offsets[-1], np.uint8)
    positions = value_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    segment_offsets = value_offsets[lengths_to_offsets(sizes)].astype(np.int32)
    buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _decode_varints(encoded: pa.ChunkedArray) -> np.ndarray:
    data = np.frombuffer(b"".join(encoded.to_pylist()), np.uint8)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        has_more = data[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
        values[pending] = values[pending] << 7 | data[positions] & 127
    return values
