"""Near-duplicate document detection using ProbMinHash signatures, LSH banding and exact verification.

Documents with identical weighted shingles are linked directly and reduced to one representative. The
remaining documents become candidates if a band of their signatures matches, and are linked only if
their exact probability Jaccard similarity reaches the threshold. Large buckets are handled as
described in :mod:`runtally.llm.buckets`. Texts are scanned twice: once to compute the signatures and
once to fetch the candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runtally.llm import batches, buckets
from runtally.llm.components import connected_components
from runtally.llm.documents import exclude_doc_ids
from runtally.llm.probminhash import (
    probability_jaccard,
    shingle_sets,
    compute_signatures,
    similarity_bounds,
)
from runtally.llm.scratch import shuffle_partitions, store, stored_step
from runtally.operators.joins import lookup_join

# Each side of a tile holds about this many documents or bytes of text, whichever limit is reached first.
DOCS_PER_SLICE = 1024
BYTES_PER_SLICE = 2 << 20

_TOLERANCE = 1e-9
_BOUND_TOLERANCE = 1e-3


def _compute_sketches(
    docs: DataFrame, shingle_words: int, bands: int, band_size: int
) -> DataFrame:
    """Return ``(doc_id, n_bytes, content, bands)``, with a hash of all weighted shingles and one per band."""

    def sketch_batches(inputs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in inputs:
            ids = batch["doc_id"]
            for texts in batches.iter_text_slices(batch["text"]):
                sets = shingle_sets(texts, shingle_words)
                registers = compute_signatures(sets, bands * band_size).reshape(
                    len(texts), bands, band_size
                )
                band_hashes = np.arange(1, bands + 1, dtype=np.uint64)
                for register in range(band_size):
                    band_hashes = batches.mix64(
                        (band_hashes << 32) ^ band_hashes ^ registers[:, :, register]
                    )
                weight_bits = sets.weights.astype(np.float32).view(np.uint32)
                content_hashes = np.add.reduceat(
                    batches.mix64(batches.mix64(sets.keys) + weight_bits),
                    sets.offsets[:-1],
                )
                offsets = np.arange(len(texts) + 1) * bands
                band_lists = pa.ListArray.from_arrays(
                    offsets, band_hashes.view(np.int64).ravel()
                )
                columns = [
                    ids[: len(texts)],
                    pc.binary_length(texts),
                    content_hashes.view(np.int64),
                    band_lists,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "n_bytes", "content", "bands"]
                )
                ids = ids[len(texts) :]

    return docs.mapInArrow(
        sketch_batches, "doc_id long, n_bytes long, content long, bands array<long>"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the ``(pivot, node)`` pairs whose exact similarity reaches ``threshold``."""

    def verify_batches(inputs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in inputs:
            sizes = sum(
                pc.binary_length(batch[name]).fill_null(0).to_numpy()
                for name in ("first", "second")
            )
            for rows in np.split(
                np.arange(len(batch)),
                np.flatnonzero(np.diff(np.cumsum(sizes) >> 21)) + 1,
            ):
                chunk = batch.take(rows)
                left, right = shingle_sets(chunk["first"], shingle_words), shingle_sets(
                    chunk["second"], shingle_words
                )
                exact_scores = (
                    probability_jaccard(left.one(i), right.one(i))
                    for i in range(len(chunk))
                )
                similarity = np.fromiter(exact_scores, float)
                yield chunk.select(["pivot", "node"]).filter(
                    similarity >= threshold - _TOLERANCE
                )

    with_pivot_text = lookup_join(
        store(pairs), texts.toDF("pivot", "first"), ["pivot"], ["node"]
    )
    text_pairs = with_pivot_text.repartition(shuffle_partitions(pairs), "node").join(
        texts.toDF("node", "second"), "node"
    )
    return text_pairs.mapInArrow(verify_batches, "pivot long, node long")


def _spanning_links(
    tile: pa.Table, shingle_words: int, threshold: float
) -> list[tuple[int, int]]:
    """Return a subset of a tile's links that preserves its connected components."""
    low, high = (
        tile.filter(pc.equal(tile["slice"], tile[side])) for side in ("low", "high")
    )
    if len(tile) < 2 or not len(low) or not len(high):
        return []
    is_diagonal = len(low) == len(tile)
    left = shingle_sets(low["text"], shingle_words)
    right = left if is_diagonal else shingle_sets(high["text"], shingle_words)
    candidate_mask = similarity_bounds(left, right) >= threshold - _BOUND_TOLERANCE
    candidate_mask = np.tril(candidate_mask, -1) if is_diagonal else candidate_mask

    # Track each right-side member's group. Rows marked "settled" are already connected through their pivot.
    groups = np.where(high["settled"].to_numpy(), 0, np.arange(len(right)))
    links = []
    for i in np.flatnonzero(candidate_mask.any(axis=1)):
        current_group = groups[i] if is_diagonal else -1
        candidates = np.flatnonzero(candidate_mask[i])
        while len(candidates := candidates[groups[candidates] != current_group]):
            j, candidates = candidates[0], candidates[1:]
            if probability_jaccard(left.one(i), right.one(j)) >= threshold - _TOLERANCE:
                links.append((low["node"][i].as_py(), high["node"][j].as_py()))
                groups[groups == current_group] = groups[j]
                current_group = groups[j]
    return links


def _tile_links(
    tiles: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    def find_links(tile: pa.Table) -> pa.Table:
        links = np.array(
            _spanning_links(tile, shingle_words, threshold), np.int64
        ).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    partitioned = tiles.join(texts, "node").repartition(
        shuffle_partitions(tiles), *buckets.TILE_COLUMNS
    )
    return partitioned.groupBy(*buckets.TILE_COLUMNS).applyInArrow(
        find_links, "a long, b long"
    )


@stored_step
def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 24,
    band_size: int = 6,
) -> DataFrame:
    """Return ``(doc_id, component_id)`` for only those documents with an exact or near duplicate.

    ``component_id`` is the smallest id in the connected component. A pair with similarity s is compared
    with probability ``1 - (1 - s**band_size)**bands``, by default 0.9993 at 0.8, and no pair below
    ``threshold`` is linked. Case and punctuation are ignored, and texts are not truncated.

    ``docs`` has ``doc_id`` and ``text``; other columns are never read. Null text is treated as empty.
    Texts with fewer than ``shingle_words`` words match only if their words are identical, and texts
    without words only if their bytes are. The threshold is inclusive. Rows with a null id are ignored,
    rows with the same id are treated as one document, and empty input returns no rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").dropna(
        subset="doc_id"
    )
    sketches = store(_compute_sketches(docs, shingle_words, bands, band_size))
    dedup_key = ["content", F.xxhash64("bands").alias("signature")]
    representatives = store(
        sketches.groupBy("content", "bands").agg(
            F.min("doc_id").alias("node"),
            F.min("n_bytes").alias("n_bytes"),
            F.count(F.lit(1)).alias("copies"),
        )
    )
    duplicate_groups = representatives.filter(F.col("copies") > 1).select(
        "node", *dedup_key
    )
    exact_links = sketches.select("doc_id", *dedup_key).join(
        duplicate_groups, ["content", "signature"]
    )

    members = buckets.with_pivots(
        representatives.select(F.explode("bands").alias("bucket"), "node", "n_bytes")
    )
    candidates = store(members.select("node").distinct())
    texts = store(
        docs.toDF("node", "text").join(
            candidates.hint("shuffle_hash"), "node", "left_semi"
        )
    )
    pivot_links = store(
        _verify_pairs(buckets.pivot_pairs(members), texts, shingle_words, threshold)
    )
    load = F.greatest(F.col("n_bytes") / BYTES_PER_SLICE, F.lit(1 / DOCS_PER_SLICE))
    tile_links = _tile_links(
        buckets.outlier_tiles(members, pivot_links, load),
        texts,
        shingle_words,
        threshold,
    )

    links = exact_links.select("doc_id", "node").union(pivot_links).union(tile_links)
    return connected_components(links).withColumnRenamed("node", "doc_id")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each :func:`near_duplicates` group and all columns."""
    duplicates = near_duplicates(docs, **options).filter(
        F.col("doc_id") != F.col("component_id")
    )
    return exclude_doc_ids(docs, duplicates)
