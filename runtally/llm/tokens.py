"""Tokenize documents and split their token ids into bounded-length pieces."""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from runtally.llm import batches
from runtally.llm.safe_cuts import (
    byte_level_cuts,
    split_at_offsets,
    is_plain_byte_level,
)

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_SLICE_BYTES = 4 << 20
_FRAGMENT_CACHE_SIZE = 2_000_000
_FRAGMENTS_PER_STRING = 100
_STRINGS_PER_CALL = 50


class Encoder:
    """Tokenizer wrapper that encodes whole texts as token ids.

    Words repeat and tokenization is slow, so for a plain byte-level tokenizer, texts are split at
    its own boundaries and each distinct fragment is tokenized once per task and cached.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.token_bytes = self._token_bytes(json.loads(definition))
        self._forget()

    def _token_bytes(self, config: dict) -> np.ndarray | None:
        """Return each token's byte length, or ``None`` if splitting into fragments could change the tokens."""
        if not is_plain_byte_level(config):
            return None
        vocabulary = self.tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.large_list(pa.uint32()))

    def _tokenize(self, inputs: list, pretokenized: bool = False) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(
            inputs, pretokenized, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def _learn(self, fragments: pa.Array) -> None:
        # To reduce per-string overhead, keep fragments concatenated where the tokenizer will split them itself.
        data, fragment_offsets = batches.utf8_bytes(fragments)
        needs_split = ~byte_level_cuts(data)[fragment_offsets]
        needs_split[::_FRAGMENTS_PER_STRING] = needs_split[-1] = True
        strings = split_at_offsets(data, fragment_offsets[needs_split])
        ids = [np.empty(0, np.uint32)]
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL].to_pylist()
            ids.append(
                np.array(self._tokenize([batch], pretokenized=True)[0], np.uint32)
            )
        ids = np.concatenate(ids)
        token_offsets = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), fragment_offsets, "right"
        )
        self.known = pa.concat_arrays([self.known, fragments])
        self.known_ids = pa.concat_arrays(
            [self.known_ids, pa.LargeListArray.from_arrays(token_offsets, ids)]
        )

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        texts = batches.sanitize_utf8(texts)
        if self.token_bytes is None:
            id_lists = pa.array(
                self._tokenize(texts.to_pylist()), pa.large_list(pa.uint32())
            )
            return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()

        data, text_offsets = batches.utf8_bytes(texts)
        splits = byte_level_cuts(data)
        # The split rule uses lookahead, which must not cross into the next text.
        splits[text_offsets[text_offsets > 0] - 1] = False
        splits[text_offsets] = True
        splits = np.flatnonzero(splits)
        fragments = split_at_offsets(data, splits).dictionary_encode()
        if len(self.known) > _FRAGMENT_CACHE_SIZE:
            self._forget()
        cache_indices = (
            pc.index_in(fragments.dictionary, self.known)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.known) + np.arange(len(cache_misses))
        self._learn(fragments.dictionary.take(cache_misses))
        id_lists = self.known_ids.take(cache_indices).take(fragments.indices)
        return (
            id_lists.flatten().to_numpy(),
            id_lists.offsets.to_numpy()[np.searchsorted(splits, text_offsets)],
        )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) into ``(doc_id, piece, start, length, ids)``.

    Each document is encoded as its token ids followed by ``end_id``. Documents longer than ``capacity`` are
    split into pieces of exactly that length, with the remainder in the first piece. ``start`` is the piece's
    token offset in the document, and ``ids`` holds unsigned 32-bit little-endian integers. Executors do not
    need ``tokenizer_file``, a definition for the ``tokenizers`` library.

    A null or empty text produces only ``end_id``. Each row is a separate document, even with a null
    or duplicate id. Other columns are never read, and empty input returns no rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in input_batches:
            encoder = encoder or Encoder(definition.value)
            doc_ids = batch["doc_id"]
            for texts in batches.iter_text_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                lengths = np.diff(offsets) + 1
                n_pieces = -(-lengths // capacity)
                rows = np.repeat(np.arange(len(texts)), n_pieces)
                piece_indices = (
                    np.arange(len(rows)) - (np.cumsum(n_pieces) - n_pieces)[rows]
                )
                stops = lengths[rows] - (n_pieces[rows] - 1 - piece_indices) * capacity
                starts = np.maximum(stops - capacity, 0)
                byte_offsets = pa.py_buffer(
                    (4 * np.append(0, np.cumsum(stops - starts))).astype(np.int32)
                )
                packed = pa.Array.from_buffers(
                    pa.binary(), len(rows), [None, byte_offsets, pa.py_buffer(ids)]
                )
                columns = [
                    doc_ids.take(rows),
                    piece_indices.astype(np.int32),
                    starts,
                    stops - starts,
                    packed,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "start", "length", "ids"]
                )
                doc_ids = doc_ids[len(texts) :]

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(
        tokenize_partition, PIECE_SCHEMA
    )
