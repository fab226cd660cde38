"""Conversions between Arrow batches and numpy arrays inside Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists or ``to_binary_array`` rows to a float64 matrix."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if pa.types.is_list(array.type):
        return (
            array.flatten()
            .to_numpy()
            .astype(np.float64, copy=False)
            .reshape(len(array), -1)
        )
    return unpack_records(array, np.dtype(np.float64)).reshape(len(array), -1)


def unpack_records(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack all records from the non-null rows of a binary column."""
    return np.frombuffer(
        b"".join(column.drop_null().to_numpy(zero_copy_only=False)), dtype
    )


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Encode a matrix as a binary column of doubles. Spark copies binary values in bulk, but arrays per element."""
    n_rows, n_cols = matrix.shape
    return pack_records(
        matrix.astype(np.float64, copy=False).ravel(), np.arange(n_rows) * n_cols
    )


def pack_records(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack consecutive records into a binary column, starting a new row at each index in ``starts``."""
    offsets = (np.append(starts, len(records)) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def as_raw_records(records: np.ndarray) -> np.ndarray:
    """View structured records as raw bytes, so numpy copies them whole instead of field by field."""
    return records.view(f"V{records.itemsize}")


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row, preserving the element type."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(n_rows + 1) * n_cols, pa.int32()), matrix.ravel()
    )


def compress_table(table: pa.Table) -> bytes:
    """Serialize a table to compressed Arrow IPC. Columnar data compresses several times better than shuffle rows."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def decompress_tables(payloads: Iterable[bytes]) -> pa.Table:
    """Decompress and concatenate one or more tables serialized by ``compress_table``."""
    return pa.concat_tables(
        pa.ipc.open_stream(payload).read_all() for payload in payloads
    )


def compress_array(values: np.ndarray) -> bytes:
    """Compress a numeric array to bytes. Each byte plane is compressed separately for a better ratio."""
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        for plane in values.ravel().view(np.uint8).reshape(-1, values.itemsize).T:
            stream.write(np.ascontiguousarray(plane))
            stream.flush()
    return sink.getvalue().to_pybytes()


def decompress_array(payload: bytes, dtype: type) -> np.ndarray:
    """Losslessly decompress the output of ``compress_array`` into a flat array."""
    planes = np.frombuffer(
        pa.CompressedInputStream(pa.BufferReader(payload), "zstd").read(), np.uint8
    )
    return (
        np.column_stack([*planes.reshape(np.dtype(dtype).itemsize, -1)])
        .view(dtype)
        .ravel()
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of about ``target_rows``, for steps that benefit from larger inputs."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def pack_by_block(table: pa.Table, block_ids: np.ndarray) -> pa.RecordBatch:
    """Group rows by block id into one ``(block, rows)`` row per block, compressing each group in input order."""
    order, table = np.argsort(block_ids, kind="stable"), table.combine_chunks()
    starts, _ = find_runs(block_ids[order])
    payloads = [
        compress_table(table.take(indices)) for indices in np.split(order, starts[1:])
    ]
    return pa.record_batch({"block": block_ids[order[starts]], "rows": payloads})


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of consecutive equal values."""
    return np.arange(len(values)) - np.repeat(*find_runs(values))
