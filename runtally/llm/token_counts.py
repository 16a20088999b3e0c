"""Count tokens per document without sending token ids to the JVM.

An Arrow UDF concatenates its texts and encodes them in batches of equal byte size, so memory use
does not depend on document length. Long texts are split into chunks, and across batches, at
boundaries where the tokenizer would split anyway (:mod:`runtally.llm.safe_cuts`). Only one count
per text is returned. This takes a single scan and no shuffle.
"""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runtally.llm import batches, safe_cuts
from runtally.llm.tokens import Encoder
from runtally.llm.words import text_or_empty

BATCH_BYTES = 4 << 20

_PART_BYTES = 1 << 14


class TokenizersCounter:
    """Token counter backed by a ``.json`` definition for the ``tokenizers`` library."""

    def __init__(self, definition: bytes) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.encoder = Encoder(definition.decode())
        self.cuts = (
            safe_cuts.no_cuts
            if self.encoder.token_bytes is None
            else safe_cuts.byte_level_cuts
        )

    def lengths(
        self, chunks: pa.LargeStringArray, is_continuation: np.ndarray
    ) -> np.ndarray:
        """Return the token count of each chunk. ``is_continuation`` has no effect."""
        return np.diff(self.encoder.encode(chunks)[1])


class SentencePieceCounter:
    """Token counter backed by a ``.model`` file for the ``sentencepiece`` library."""

    def __init__(self, definition: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=definition)
        pieces = self.model.id_to_piece(list(range(len(self.model))))
        spans_words = any("▁" in piece.lstrip("▁") or " " in piece for piece in pieces)
        is_splittable = self.model.normalize("a b") == "▁a▁b" and not spans_words
        self.cuts = safe_cuts.lone_space_cuts if is_splittable else safe_cuts.no_cuts

    def lengths(
        self, chunks: pa.LargeStringArray, is_continuation: np.ndarray
    ) -> np.ndarray:
        """Count tokens per chunk, dropping the leading space of continuations because the model prepends one."""
        strings = pc.if_else(
            is_continuation, pc.utf8_slice_codeunits(chunks, 1), chunks
        ).to_pylist()
        return np.fromiter(
            map(len, self.model.encode(strings, num_threads=1)), np.int64
        )


COUNTERS = {".json": TokenizersCounter, ".model": SentencePieceCounter}


def iter_byte_batches(
    data: np.ndarray,
    offsets: np.ndarray,
    find_splits: Callable[[np.ndarray], np.ndarray],
    batch_bytes: int,
) -> Iterator[np.ndarray]:
    """Split the texts at ``offsets`` into batches and yield each batch's chunk boundaries as byte offsets.

    A batch holds at most ``batch_bytes``, unless it starts with a longer span that cannot be split.
    """
    start, window_bytes = 0, batch_bytes
    while start < len(data):
        is_split = find_splits(data[start : start + window_bytes])
        text_offsets = (
            offsets[slice(*np.searchsorted(offsets, [start, start + len(is_split)]))]
            - start
        )
        # Split rules use lookahead, which must not cross into the next text.
        is_split[text_offsets[text_offsets > 0] - 1] = False
        is_split[text_offsets] = is_split[0] = True
        split_offsets = np.flatnonzero(is_split)
        if len(split_offsets) == 1:
            window_bytes *= 2
            continue
        chunk_offsets = split_offsets[
            np.searchsorted(
                split_offsets,
                [*range(0, split_offsets[-1], _PART_BYTES), split_offsets[-1]],
            )
        ]
        yield start + np.union1d(chunk_offsets, text_offsets)
        start = start + split_offsets[-1]
        window_bytes = batch_bytes


def count_text_tokens(
    counter: TokenizersCounter | SentencePieceCounter,
    texts: pa.Array,
    batch_bytes: int = BATCH_BYTES,
) -> np.ndarray:
    """Return the total token count of each text, or 0 for null."""
    data, offsets = batches.utf8_bytes(
        batches.sanitize_utf8(texts.cast(pa.large_string()).fill_null(""))
    )
    totals = np.zeros(len(texts), np.int64)
    for chunk_offsets in iter_byte_batches(data, offsets, counter.cuts, batch_bytes):
        rows = np.searchsorted(offsets, chunk_offsets[:-1], "right") - 1
        token_counts = counter.lengths(
            safe_cuts.split_at_offsets(data, chunk_offsets),
            chunk_offsets[:-1] != offsets[rows],
        )
        np.add.at(totals, rows, token_counts)
    return totals


def count_tokens(
    docs: DataFrame, tokenizer_file: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size) and ``n_tokens`` columns for each ``text`` in ``docs``.

    ``tokenizer_file`` is a ``.json`` file for ``tokenizers`` or a ``.model`` for ``sentencepiece``;
    executors need that library, but not the file. No special tokens, padding or truncation are applied,
    and special-token strings in the text follow the library's default handling. Long texts are chunked
    for byte-level tokenizers and word-bounded sentencepiece models, and passed whole to other tokenizers.

    A null or empty text has 0 bytes and 0 tokens, and invalid UTF-8 bytes are tokenized as U+FFFD.
    Texts may have any length. All rows, including duplicates, and all columns are preserved, except that
    existing ``n_bytes`` and ``n_tokens`` columns are overwritten. Empty input returns no rows.
    """
    path = Path(tokenizer_file)
    if path.suffix not in COUNTERS:
        raise ValueError(
            f"The tokenizer's file name must end in {' or '.join(COUNTERS)}"
        )
    if batch_bytes < 1:
        raise ValueError("batch_bytes must be positive")
    counter_cls = COUNTERS[path.suffix]
    definition = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    @F.arrow_udf("bigint")
    def count_tokens_udf(input_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for texts in input_batches:
            counter = counter or counter_cls(definition.value)
            yield pa.array(count_text_tokens(counter, texts, batch_bytes))

    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": count_tokens_udf("text")})
