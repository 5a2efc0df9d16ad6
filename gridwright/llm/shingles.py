"""Word shingle sets, represented as sorted 64-bit hashes.

Text is lowercased (A to Z only) and tokenized on ASCII whitespace. Shingles with equal hashes are treated as
identical; for two texts of a million words each, a hash collision occurs about once in ten million comparisons.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from gridwright.llm.batches import as_bytes, slice_by_bytes

_SLICE_BYTES = 1 << 17
# Words up to this length use vectorized hashing, eight bytes at a time. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
        encoded_texts = as_bytes(texts[row_slice]).to_pylist()
        word_offsets, word_hashes = _hash_words(
            b" ".join([b"", *encoded_texts, b" " * 8]).lower()
        )
        ngram_hashes = [word_hashes]
        for extra_words in range(1, width):
            ngram_hashes.append(
                mix64(ngram_hashes[-1][:-1]) + word_hashes[extra_words:]
            )
        text_boundaries = word_offsets.searchsorted(
            np.cumsum([1, *(len(text) + 1 for text in encoded_texts)])
        )
        for start, stop in pairwise(text_boundaries.tolist()):
            extra_words = max(min(stop - start, width) - 1, 0)
            hashes = np.sort(ngram_hashes[extra_words][start : stop - extra_words])
            is_duplicate = hashes[1:] == hashes[:-1]
            yield (
                np.delete(hashes, np.flatnonzero(is_duplicate))
                if is_duplicate.any()
                else hashes
            )


def _hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and hash of each word. ``text`` must have one leading and eight trailing spaces."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(text) - 7, "<u8", text, strides=1)
    hashes = mix64(lengths.astype(np.uint64))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        remaining = np.flatnonzero(lengths > offset) if offset else slice(None)
        chunk = (
            uint64_view[starts[remaining] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
        )
        hashes[remaining] = mix64(hashes[remaining] ^ chunk)
    for index in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[index] = xxhash.xxh3_64_intdigest(
            text[starts[index] : starts[index] + lengths[index]]
        )
    return starts, hashes
