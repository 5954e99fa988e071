"""Pack many small integers into a few compressed rows to reduce shuffle cost.

One row per integer costs several times more than the integer itself, in both size and time. Instead,
each message holds all the key-value pairs that one ``block`` of texts sends to one ``bucket``.
"""

import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa

MESSAGE_FIELDS = "bucket long, block long, keys binary, values binary"

# The number of integers, followed by the byte width of the largest.
_HEADER_FORMAT = "<IB"


def pack_integers(numbers: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with zstd."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    header = struct.pack(_HEADER_FORMAT, len(numbers), width)
    return header + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_integers` into 64-bit integers."""
    size, width = struct.unpack_from(_HEADER_FORMAT, packed)
    planes = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :], size * width, "zstd", asbytes=True
    )
    numbers = np.zeros((size, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(width, size)
    ):
        numbers[:, byte_index] = plane
    return numbers.view("<i8").ravel()


def encode_messages(
    block: int, keys: np.ndarray, values: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Encode a block as one message per bucket (``key % n_buckets``), delta-encoding the keys."""
    local_keys, buckets = np.divmod(keys, n_buckets)
    order = np.argsort(buckets * (local_keys.max(initial=0) + 1) + local_keys)
    local_keys, buckets, values = local_keys[order], buckets[order], values[order]
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    deltas = np.diff(local_keys, prepend=0)
    deltas[starts] = local_keys[starts]
    bounds = list(pairwise([*starts, len(keys)]))
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "block": np.full(len(starts), block, np.int64),
            "keys": pa.array(
                [pack_integers(deltas[start:end]) for start, end in bounds], pa.binary()
            ),
            "values": pa.array(
                [pack_integers(values[start:end]) for start, end in bounds], pa.binary()
            ),
        }
    )


def decode_messages(
    messages: pa.Table, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode one bucket's messages, in order, into keys, values and per-message entry counts."""
    local_keys = [
        np.cumsum(unpack_integers(deltas)) for deltas in messages["keys"].to_pylist()
    ]
    keys = np.concatenate(local_keys) * n_buckets + messages["bucket"][0].as_py()
    values = np.concatenate(
        [unpack_integers(packed) for packed in messages["values"].to_pylist()]
    )
    return keys, values, np.array([len(message_keys) for message_keys in local_keys])
