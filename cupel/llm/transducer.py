"""A minimal acyclic transducer that maps words to token ids, in a memory-mappable format.

Words share states for common prefixes, as in a trie. Ids are emitted on the earliest arc that
determines them, which lets words share states for common suffixes too (Mihov and Maurel,
"Direct Construction of Minimal Acyclic Subsequential Transducers", 2001).
"""

from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cupel.llm.batches import to_list_array, lengths_to_offsets

# Words never contain a space, so it is a safe terminator. Its arc leads to the only final state.
_END_OF_WORD = " "
_FINAL_STATE = 0

_WORD_BATCH_SIZE = 4096

_ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int64(), "output": pa.list_(pa.int32())}
)


class Transducer:
    """A table of arcs sorted by ``key = 256 * state + byte``. The last state is the start state."""

    def __init__(self, arcs: pa.RecordBatch) -> None:
        self._arcs = arcs
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()

    @classmethod
    def compile(cls, lexicon: Mapping[str, Sequence[int]]) -> "Transducer":
        """Build the minimal transducer that maps exactly the words in ``lexicon`` to their ids."""
        words = pa.array(list(lexicon), pa.string())
        return cls.compile_words(words, lambda batch: [lexicon[word] for word in batch])

    @classmethod
    def compile_words(
        cls,
        words: pa.Array,
        encode_batch: Callable[[list[str]], Iterable[Sequence[int]]],
    ) -> "Transducer":
        """Like :meth:`compile`, but take distinct ``words`` and compute their ids in batches.

        Only words sharing a first byte are held as Python objects at once, and completed states
        are stored as packed integers, so peak memory is only slightly above the result's size.
        """
        states = {b"": _FINAL_STATE}
        keys = array("q")
        targets = array("q")
        lengths = array("i")
        outputs = array("i")

        def iter_sorted_entries() -> Iterator[tuple[bytes, tuple]]:
            order = pc.sort_indices(_append_end_of_word(words))
            for start in range(0, len(words), _WORD_BATCH_SIZE):
                batch = words.take(order[start : start + _WORD_BATCH_SIZE]).to_pylist()
                for word, ids in zip(batch, encode_batch(batch), strict=True):
                    yield (word + _END_OF_WORD).encode(), tuple(ids)

        def get_or_create_state(arcs: list[tuple[int, int, tuple]]) -> int:
            signature = [
                n for byte, target, ids in arcs for n in (byte, target, len(ids), *ids)
            ]
            new_state = len(states)
            state = states.setdefault(array("i", signature).tobytes(), new_state)
            if state == new_state:
                for byte, target, ids in arcs:
                    keys.append(256 * state + byte)
                    targets.append(target)
                    lengths.append(len(ids))
                    outputs.extend(ids)
            return state

        def build_state(
            entries: Iterable[tuple[bytes, tuple]], depth: int, n_emitted: int
        ) -> int:
            arcs = []
            remaining = (entry for entry in entries if len(entry[0]) > depth)
            for byte, group in groupby(remaining, lambda entry: entry[0][depth]):
                branch = list(group)
                prefix = _common_prefix([ids for _, ids in branch])
                arcs.append(
                    (
                        byte,
                        build_state(branch, depth + 1, len(prefix)),
                        prefix[n_emitted:],
                    )
                )
            return get_or_create_state(arcs)

        build_state(iter_sorted_entries(), 0, 0)
        # The recursive closure is a reference cycle that would keep this alive until the next GC.
        states.clear()
        columns = [
            np.asarray(keys),
            np.asarray(targets),
            to_list_array(np.asarray(outputs), lengths),
        ]
        return cls(pa.record_batch(columns, schema=_ARC_SCHEMA))

    @classmethod
    def memory_map(cls, path: str) -> "Transducer":
        """Memory-map a file in :meth:`to_bytes` format, so workers on a node share one copy."""
        return cls(pa.ipc.open_file(pa.memory_map(path)).get_batch(0))

    def to_bytes(self) -> bytes:
        """Serialise the arcs in the Arrow IPC file format."""
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, _ARC_SCHEMA) as writer:
            writer.write_batch(self._arcs)
        return sink.getvalue().to_pybytes()

    @property
    def n_states(self) -> int:
        """The number of states, including the final state."""
        return int(self._keys[-1]) // 256 + 1 if len(self._keys) else 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known ``words``, and the token ids of those words.

        The traversal is vectorised: each iteration advances all active words by one byte.
        """
        terminated = _append_end_of_word(words)
        lengths = pc.binary_length(terminated).to_numpy()
        offsets = lengths_to_offsets(lengths)
        word_bytes = np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1])

        is_known = np.zeros(len(words), bool)
        arcs_taken = np.zeros(len(word_bytes), np.int32)
        active = np.arange(len(words) if len(self._keys) else 0)
        states = np.full(len(active), self.n_states - 1)
        depth = 0
        while len(active):
            positions = offsets[active] + depth
            keys = 256 * states + word_bytes[positions]
            arcs = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            has_arc = self._keys[arcs] == keys
            states = self._targets[arcs]
            arcs_taken[positions] = arcs
            is_known[active[has_arc & (states == _FINAL_STATE)]] = True
            still_active = has_arc & (states != _FINAL_STATE)
            active = active[still_active]
            states = states[still_active]
            depth = depth + 1

        outputs = self._arcs["output"].take(arcs_taken[np.repeat(is_known, lengths)])
        output_offsets = outputs.offsets.take(lengths_to_offsets(lengths[is_known]))
        return is_known, pa.ListArray.from_arrays(output_offsets, outputs.values)


def _append_end_of_word(words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(words.cast(pa.string()), _END_OF_WORD, "")


def _common_prefix(sequences: list[tuple]) -> tuple:
    if len(sequences) == 1:
        return sequences[0]
    pairs = zip(min(sequences), max(sequences), strict=False)
    return tuple(a for a, _ in takewhile(lambda pair: pair[0] == pair[1], pairs))
