"""One shard of a trigram model: an Elias-Fano trie in a memory-mapped file.

The trigram "u v w" is stored under the path v, w, u. A single traversal therefore finds the
longest known n-gram ending in w, and the pair "v w" is the shard key.
"""

from __future__ import annotations

import uuid
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.fs

from slotcast.llm.arrays import run_offsets
from slotcast.llm.elias_fano import PackedInts, TrieLevel

# A key packs two word ids, or a bigram's index within its shard and one word id.
ID_BITS = 32
ID_MASK = (1 << ID_BITS) - 1
# Log10 probabilities are stored as integer multiples of 1 / QUANTISATION_STEPS.
QUANTISATION_STEPS = 256


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to integer log10 steps. Integer sums are exact, so scores do not depend on partitioning."""
    return np.rint(np.log10(probabilities) * QUANTISATION_STEPS).astype(np.int64)


def pack_id_pair(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Pack two ids into one 64-bit key."""
    return first.astype(np.int64, copy=False) << ID_BITS | second


def _resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the filesystem and path. Local or mounted shards are memory-mapped; others are read in full."""
    uri = urlsplit(location)
    if uri.scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(use_mmap=True), uri.path
    return pyarrow.fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def write_trie(
    location: str,
    bigrams: np.ndarray,
    bigram_steps: np.ndarray,
    backoff_steps: np.ndarray,
    trigrams: np.ndarray,
    trigram_steps: np.ndarray,
) -> int:
    """Write sorted keys ``(v, w)`` and ``(bigram index, u)`` with their quantised scores, and return the size in bytes.

    The write is atomic and idempotent: a retried task writes the same bytes.
    """
    first_ids, parents = np.unique(bigrams >> ID_BITS, return_inverse=True)
    buffers = {
        "firsts": TrieLevel.encode(np.zeros(len(first_ids), np.int64), first_ids, 1),
        "bigrams": TrieLevel.encode(parents, bigrams & ID_MASK, len(first_ids)),
        "trigrams": TrieLevel.encode(
            trigrams >> ID_BITS, trigrams & ID_MASK, len(bigrams)
        ),
        "bigram_steps": PackedInts.encode(bigram_steps),
        "backoff_steps": PackedInts.encode(backoff_steps),
        "trigram_steps": PackedInts.encode(trigram_steps),
    }
    batch = pa.record_batch({name: [buffer] for name, buffer in buffers.items()})
    filesystem, path = _resolve_filesystem(location)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(temp_path, path)
    return batch.nbytes


class Trie:
    """A trie shard opened for lookups."""

    def __init__(self, location: str):
        filesystem, path = _resolve_filesystem(location)
        with filesystem.open_input_file(path) as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        buffers = [
            np.frombuffer(column[0].as_buffer(), np.uint8) for column in batch.columns
        ]
        self._firsts, self._bigrams, self._trigrams = map(TrieLevel, buffers[:3])
        self._bigram_steps, self._backoff_steps, self._trigram_steps = map(
            PackedInts, buffers[3:]
        )

    def look_up(
        self, pairs: np.ndarray, earlier: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up sorted keys ``(v, w)`` with their preceding word u; return the indices and scores of known bigrams.

        Each quantised score is that of the longest known n-gram plus the back-off weight of "v w". The back-off
        is applied in advance for the next word; stored trigram probabilities already compensate for it.
        """
        nodes = np.zeros(len(pairs), np.int64)
        for level, paths in ((self._firsts, pairs >> ID_BITS), (self._bigrams, pairs)):
            runs = run_offsets(paths)
            nodes = np.repeat(
                level.find(nodes[runs[:-1]], paths[runs[:-1]] & ID_MASK), np.diff(runs)
            )
        matched = np.flatnonzero(nodes >= 0)
        bigram_nodes = nodes[matched]
        trigram_nodes = self._trigrams.find(bigram_nodes, earlier[matched])
        steps = self._bigram_steps[bigram_nodes]
        steps[trigram_nodes >= 0] = self._trigram_steps[
            trigram_nodes[trigram_nodes >= 0]
        ]
        return matched, steps + self._backoff_steps[bigram_nodes]
