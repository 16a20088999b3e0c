"""Bin packing of document pieces into as few fixed-length training sequences as the solver can find.

Spark computes a histogram of piece lengths, which has at most one entry per length regardless of
corpus size, and :mod:`runtally.llm.bin_completion` packs it. Spark then ranks the pieces of each
length and assigns them to slots in the plan. The packing is therefore global and wastes no space at
partition boundaries, even though each task processes only its own pieces.
"""

import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runtally.frames import create_local_dataframe
from runtally.llm import bin_completion
from runtally.llm.documents import passthrough_struct
from runtally.llm.scratch import store
from runtally.operators.ordered import with_running_aggregate

MAX_STEPS = 20_000

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, base long"


def _build_slots(packing: bin_completion.Packing) -> list[tuple[int, ...]]:
    """Return one slot per packing pattern and length, mapping piece ranks to sequences and offsets."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for pattern, n_sequences in packing:
        base_offset = 0
        for length, count in pattern:
            rank_range = (
                assigned_counts[length],
                assigned_counts[length] + count * n_sequences,
            )
            slots.append((length, *rank_range, first_sequence, count, base_offset))
            assigned_counts[length] += count * n_sequences
            base_offset += count * length
        first_sequence += n_sequences
    return slots


def pack_pieces(
    pieces: DataFrame, capacity: int, max_steps: int | None = MAX_STEPS
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``optimality_gap`` to ``(doc_id, piece, length)`` rows.

    Sequences are numbered from 0, filled contiguously and hold at most ``capacity`` tokens. The result
    never uses more sequences than best-fit decreasing. ``max_steps`` limits the search for a better
    packing, and so the size of the broadcast plan; with ``None`` the search is exact.
    ``optimality_gap`` is 0 if the packing is optimal. Otherwise the search stopped early, and the gap
    is an upper bound on the number of sequences that could still be saved.

    Every input row is returned once with its columns, including duplicate rows and null ids; existing
    columns with the three new names are replaced. Pieces of equal length are assigned by a hash of
    their ids. A null length, or one outside 1 to ``capacity``, raises ``ValueError``. Empty input
    returns no rows.
    """
    rows = store(
        pieces.select(
            F.col("length").cast("bigint").alias("length"),
            F.xxhash64("doc_id", "piece").alias("draw"),
            passthrough_struct(pieces, "sequence_id", "offset", "optimality_gap").alias(
                "piece"
            ),
        )
    )
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = dict(rows.groupBy(length).count().collect())
    solution = bin_completion.solve(histogram, capacity, max_steps)
    slots = create_local_dataframe(
        pieces.sparkSession, _build_slots(solution.packing), _SLOT_SCHEMA
    )

    # Rank the n pieces of the most frequent length in about sqrt(n) blocks of sqrt(n) pieces each.
    block = F.pmod("draw", F.lit(math.isqrt(max(histogram.values(), default=1))))
    ranked = with_running_aggregate(
        rows, "rank", F.sum, F.lit(1), ["length"], ["draw"], block
    )
    index_in_slot = F.col("rank") - 1 - F.col("first_rank")
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        "rank > first_rank AND rank <= end_rank"
    )
    return assigned.withColumn("place", index_in_slot).selectExpr(
        "piece.*",
        "first_sequence + place DIV per_sequence AS sequence_id",
        "base + place % per_sequence * length AS offset",
        f"BIGINT({solution.bins - solution.lower_bound}) AS optimality_gap",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build ``(sequence_id, length, doc_ids, offsets, ids)`` from packed pieces with an ``ids`` column.

    A sequence has at most one piece per token, so every group is small.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, piece_ids: F.concat(acc, piece_ids),
            ).alias("ids"),
        )
    )
