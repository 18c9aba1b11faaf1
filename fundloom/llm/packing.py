"""Pack tokenized documents into fixed-length training sequences with little padding.

`split_into_pieces` tokenizes and splits documents, `assign_pieces_to_sequences` gives each piece a sequence and
offset, and `assemble_sequences` concatenates the pieces. A document is split only if it exceeds the context window.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fundloom.llm import arrays
from fundloom.llm.frames import Columns, explode_texts, stored
from fundloom.llm.packing_plan import PackingPattern, plan_sequences
from fundloom.llm.tokenizing import Encoder, Vocabulary
from fundloom.operators.ranks import add_exclusive_prefix_sum

_ID_BYTES = 4


def split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, window: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split the token IDs into full windows plus any remainder.

    Returns `doc_id`, `start` (the piece's token offset in the document), `length`, `doc_tokens` and `ids`,
    encoded as little-endian unsigned 32-bit integers. A null or empty text yields one piece containing `end_id`.
    Every row is packed, even if its ID is null or duplicated, because a mixture repeats rows intentionally.
    Other columns are ignored, and empty input produces no pieces.
    """
    encode = Encoder(vocabulary)

    def tokenize_and_split(texts: pa.Array) -> Columns:
        ids, offsets = encode(texts)
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // window)
        row = arrays.row_indices(arrays.offsets_from_counts(piece_counts))
        start = arrays.concat_ranges(0, piece_counts) * window
        length = np.minimum(doc_lengths[row] - start, window)
        piece_tokens = arrays.to_binary_array(ids, arrays.offsets_from_counts(length))
        return {
            "row": row,
            "start": start,
            "length": length,
            "doc_tokens": doc_lengths[row],
            "ids": piece_tokens,
        }

    schema = "start bigint, length bigint, doc_tokens bigint, ids binary"
    return explode_texts(documents, ["doc_id"], tokenize_and_split, schema)


def assign_pieces_to_sequences(
    pieces: DataFrame,
    window: int,
    num_classes: int = 256,
    depth: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based `sequence_id` and an `offset` to every piece, leaving no gaps within a sequence.

    `pieces` needs `doc_id`, `start` and a `length` from 1 to `window`; other columns are passed through.
    The planner receives only the length histogram, along with `num_classes` and `depth`.
    Pieces are then ranked by length, with ties broken in seeded random order, and each rank maps to a slot.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pieces = stored(
        pieces.select(
            monotonically_increasing_id().alias("piece"), struct("*").alias("row")
        ),
        "pieces",
    )
    lengths = pieces.select(
        "piece",
        "row.length",
        xxhash64("row.doc_id", "row.start", lit(seed)).alias("order"),
    )
    valid_length = when(col("length").between(1, window), col("length"))
    histogram = dict(lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must have a length from 1 to {window}")
    slot_index = _SlotIndex(plan_sequences(histogram, window, num_classes, depth))

    @arrow_udf("sequence_id bigint, offset bigint")
    def lookup_slot(ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            slot_index.locate(ranks.to_numpy()), ["sequence_id", "offset"]
        )

    ranked = add_exclusive_prefix_sum(
        lengths, [], ["length", "order", "piece"], lit(1), "rank"
    )
    assignments = ranked.select("piece", lookup_slot("rank").alias("place"))
    return pieces.join(assignments, "piece").select("row.*", "place.*")


def assemble_sequences(
    assigned_pieces: DataFrame,
    window: int,
    pad_id: int,
    spare_powers_of_two: bool = False,
) -> DataFrame:
    """Concatenate pieces into one row per sequence: `sequence_id`, `n_tokens`, padded `ids` and ordered `pieces`.

    If `spare_powers_of_two` is set, sequences whose length is a power of two are not padded.
    """
    piece = struct("offset", "doc_id", "start", "length", "ids")
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    skip_padding = lit(spare_powers_of_two) & (bit_count("n_tokens") == 1)
    padded_bytes = (
        when(skip_padding, col("n_tokens")).otherwise(window).cast("int") * _ID_BYTES
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(
            concatenated_ids, padded_bytes, lit(pad_id.to_bytes(_ID_BYTES, "little"))
        ).alias("ids"),
        transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )


class _SlotIndex:
    """Run-length encoded index of a packing plan's slots, sorted by length to match the piece ranks."""

    def __init__(self, plan: list[PackingPattern]):
        runs, first_sequence = [], 0
        for pattern in plan:
            offset = 0
            for length, count in pattern.runs:
                runs.append((length, first_sequence, offset, count, pattern.repeats))
                offset += length * count
            first_sequence += pattern.repeats
        table = np.array(sorted(runs), np.int64).reshape(-1, 5)
        self._length, self._sequence, self._offset, self._count, repeats = table.T
        self._first_rank = arrays.offsets_from_counts(self._count * repeats)

    def locate(self, ranks: np.ndarray) -> list[np.ndarray]:
        """Return the sequence ID and offset for each rank."""
        run = np.searchsorted(self._first_rank, ranks, "right") - 1
        repeat, position = np.divmod(ranks - self._first_rank[run], self._count[run])
        return [
            self._sequence[run] + repeat,
            self._offset[run] + position * self._length[run],
        ]
