"""Encode documents to BPE token ids and decode them, matching the output of the ``tokenizers`` library.

No shuffle is needed. Each task splits a bounded batch of texts on whitespace, deduplicates the chunks, then
splits those into words and deduplicates again. Only distinct words go through the trie (see ``bpe_trie``). Arrow
then gathers the word tokens back into chunks, and the chunk tokens into documents.
"""

from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from gridwright.llm.batches import byte_buffer, iter_bytes, slice_by_bytes
from gridwright.llm.bpe_trie import TrieEncoder
from gridwright.llm.bpe_vocabulary import Vocabulary

# Size limits for the texts deduplicated together, the texts in one output batch, and the words in one trie.
INPUT_BATCH_BYTES = 16 << 20
OUTPUT_BATCH_BYTES = 1 << 20
WORDS_PER_TRIE = 4096


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): doc_id, n_tokens and ``token_ids array<int>``.

    ``tokenizer`` is the path of a JSON file; only the submitting machine needs it. With ``packed``, token_ids is
    binary: little-endian unsigned 32-bit integers, as trainers map them. With ``decoded``, a column of that name
    holds what the ids decode to. Texts are encoded whole and no special tokens are added; null and empty texts
    have no tokens, and invalid UTF-8 counts as U+FFFD. Null ids and repeated rows are passed through, other
    columns are ignored, and an empty table gives no rows.
    """
    encode = partial(
        _encode_batches,
        description=_read_tokenizer(tokenizer_path),
        packed=packed,
        decoded=decoded,
    )
    schema = f"doc_id bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    texts = docs.selectExpr("bigint(doc_id) doc_id", "string(text) text")
    return texts.mapInArrow(encode, f"{schema}, decoded string" if decoded else schema)


def decode(token_ids: Column | str, tokenizer_path: str | Path) -> Column:
    """Decode an ``array<int>`` of ids, including special tokens. Null decodes to empty text; unknown ids are skipped."""
    tokenizer_json = _read_tokenizer(tokenizer_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(Vocabulary(tokenizer_json)).decode, batches)

    return arrow_udf(decode_batches, "string")(token_ids)


def _read_tokenizer(path: str | Path) -> str:
    """Return the tokenizer JSON after validating that it is supported."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    Vocabulary(tokenizer_json)
    return tokenizer_json


def _encode_batches(
    batches: Iterable[pa.RecordBatch], description: str, packed: bool, decoded: bool
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(description)
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def encode_batch(input_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows, ids in encoder.encode(input_batch["text"]):
            columns = {
                "doc_id": input_batch["doc_id"][rows],
                "n_tokens": ids.value_lengths().cast(pa.int64()),
            }
            columns["token_ids"] = _pack(ids) if packed else ids
            yield pa.record_batch(
                columns | ({"decoded": decoder.decode(ids)} if decoded else {})
            )

    for batch in batches:
        for rows in slice_by_bytes(batch["text"], INPUT_BATCH_BYTES):
            yield from encode_batch(batch[rows])
            # The worker outlives the task, and Arrow's pool would otherwise retain the temporary arrays' memory.
            pa.default_memory_pool().release_unused()


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._trie = TrieEncoder(vocabulary.symbols, vocabulary.merges)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Tokenize the texts, yielding (row slice, token ids) for each output batch."""
        batches = [
            (rows, *_split_into_chunks(texts[rows]))
            for rows in slice_by_bytes(texts, OUTPUT_BATCH_BYTES)
        ]
        chunks = _dictionary_encode([batch_chunks for _, batch_chunks, _ in batches])
        chunk_tokens = self._chunk_tokens(chunks.dictionary)
        start = 0
        for rows, batch_chunks, chunk_offsets in batches:
            yield rows, _concatenate(
                chunk_tokens.take(chunks.indices[start : start + len(batch_chunks)]),
                chunk_offsets,
            )
            start += len(batch_chunks)

    def _chunk_tokens(self, chunks: pa.Array) -> pa.ListArray:
        word_arrays, word_offsets = [], array("q", [0])
        for rows in slice_by_bytes(chunks, OUTPUT_BATCH_BYTES // 8):
            words, base_offset = [], word_offsets[-1]
            for chunk in chunks[rows].to_numpy(zero_copy_only=False):
                words += self._vocabulary.words(chunk.decode(errors="replace"))
                word_offsets.append(base_offset + len(words))
            word_arrays.append(pa.array(words, pa.large_binary()))
        words = _dictionary_encode(word_arrays)
        return _concatenate(
            self._word_tokens(words.dictionary).take(words.indices),
            np.asarray(word_offsets),
        )

    def _word_tokens(self, words: pa.Array) -> pa.ListArray:
        """Return each word's tokens. Words are encoded in sorted order, so only one trie branch is in memory at a time."""
        order = pc.sort_indices(words).to_numpy().astype(np.int64)
        tokens = array("i")
        offsets = array("i", [0])
        result_idx = np.empty(len(words), np.int64)
        special_tokens = self._vocabulary.specials
        for start in range(0, len(order), WORDS_PER_TRIE):
            word_idx = order[start : start + WORDS_PER_TRIE]
            batch_words = words.take(word_idx).to_numpy(zero_copy_only=False).tolist()
            visit_order = []
            for index, encoding in self._trie.encode(batch_words):
                tokens.extend(
                    [special_tokens[batch_words[index]]]
                    if batch_words[index] in special_tokens
                    else encoding
                )
                offsets.append(len(tokens))
                visit_order.append(index)
            result_idx[word_idx[visit_order]] = np.arange(start, start + len(word_idx))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(tokens)).take(
            result_idx
        )


class Decoder:
    def __init__(self, vocabulary: Vocabulary):
        self._pieces = pa.array(
            map(vocabulary.pieces.get, range(max(vocabulary.pieces) + 2)), pa.binary()
        )
        self._known = self._pieces.is_valid().to_numpy(zero_copy_only=False)
        self._joint = vocabulary.joint

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = np.clip(
            token_ids.flatten().fill_null(-1).to_numpy(), -1, len(self._known) - 1
        )
        offsets = np.cumsum([0, *token_ids.value_lengths().fill_null(0).to_numpy()])
        is_known = self._known[ids]
        offsets -= np.flatnonzero(~is_known).searchsorted(offsets)
        pieces = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._pieces.take(ids[is_known])
        )
        texts = iter_bytes(pc.binary_join(pieces, self._joint))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all chunks and each text's chunk offset. Splitting before a whitespace run never breaks a word."""
    data, offsets = byte_buffer(texts)
    space_idx = np.flatnonzero((data[3:] == 0x20) | (data[3:] == 0x0A)) + 3
    prev1 = data[space_idx - 1]
    prev2 = data[space_idx - 2]
    prev3 = data[space_idx - 3]
    # Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    after_word = (
        ((0x20 < prev1) & (prev1 < 0x80))
        | ((0xC2 < prev2) & (prev2 < 0xE0))
        | (prev3 == 0xE0)
        | (prev3 > 0xE3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[space_idx[after_word]] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ), boundaries.searchsorted(offsets)


def _dictionary_encode(arrays: list[pa.Array]) -> pa.DictionaryArray:
    return (
        pa.chunked_array(arrays, pa.large_binary()).combine_chunks().dictionary_encode()
    )


def _concatenate(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _pack(ids: pa.ListArray) -> pa.Array:
    offsets = 4 * ids.offsets.to_numpy()
    values = ids.values.to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )
