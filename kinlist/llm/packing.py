"""Pack the document pieces of a corpus into training sequences.

Pieces of equal length are interchangeable, so Spark aggregates them into a length histogram whose
size is bounded by the sequence capacity, and ``packing_plan`` packs that histogram. Spark then
numbers the pieces of each length and joins each row number to its placement in the plan.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlist.llm.columns import unique_column_name, with_struct_fields
from kinlist.llm.packing_plan import N_GROUPS, Run, plan_sequences
from kinlist.llm.pieces import SEQUENCE_TOKENS
from kinlist.llm.scratch import store
from kinlist.operators.numbering import number_rows
from kinlist.runtime import create_literal_df

_PLACEMENT_SCHEMA = "length long, first long, last long, copies long, first_sequence long, first_offset long"


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, n_groups: int = N_GROUPS
) -> DataFrame:
    """Assign each (doc_id, piece, length) row a ``sequence_id`` and an ``offset`` in that sequence.

    Sequence ids start at 0, and pieces are contiguous from offset 0. Every row gets its own
    placement, including duplicates and rows with a null id; pieces of equal length are placed in id
    order. Raises an error if a length is null or outside the range 1 to ``capacity``.
    """
    row_id_col = unique_column_name(pieces, "row_id")
    placement_col = unique_column_name(pieces, "place")
    # Materialize to make row ids stable, so the wide columns can be joined back after numbering.
    materialized = store(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    piece_keys = materialized.select(row_id_col, "length", "doc_id", "piece")
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    runs = plan_sequences(
        dict(piece_keys.groupBy(length_or_zero).count().collect()), capacity, n_groups
    )
    # Safe to broadcast: each length adds at most three runs, so the capacity bounds the plan size.
    placements = F.broadcast(
        create_literal_df(
            pieces.sparkSession, list(_iter_placements(runs)), _PLACEMENT_SCHEMA
        )
    )
    assignments = (
        number_rows(piece_keys, "length", ["doc_id", "piece", row_id_col], "number")
        .join(placements, "length")
        .filter("number BETWEEN first AND last")
        .selectExpr(
            row_id_col,
            f"""struct(first_sequence + (number - first) div copies AS sequence_id,
                       first_offset + (number - first) % copies * length AS offset) AS {placement_col}""",
        )
    )
    return with_struct_fields(
        materialized.join(assignments, row_id_col), F.col(placement_col)
    ).drop(row_id_col, placement_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return (sequence_id, ids, doc_ids, offsets) with each sequence's tokens and piece offsets."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _iter_placements(runs: list[Run]) -> Iterator[tuple[int, ...]]:
    """Yield the row number range, first sequence id and start offset for each length in each run."""
    n_placed, first_sequence = Counter(), 0
    for run in runs:
        offset = 0
        for length, copies in run.contents:
            first_number = n_placed[length] + 1
            n_placed[length] += run.count * copies
            yield length, first_number, n_placed[length], copies, first_sequence, offset
            offset += length * copies
        first_sequence += run.count
