"""Pack documents into training sequences using cutting-stock patterns.

Documents are tokenised and split only if they exceed the sequence length. Patterns are planned from
the histogram of piece lengths, which has at most one row per length. Pieces are then ranked by
length, and the rank alone determines each piece's pattern and slot.
"""

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus import rebatch_by_size, encode_utf8, map_rows, materialise
from pitwall.llm.cutting_stock import plan_patterns
from pitwall.llm.tokens import Encoder
from pitwall.operators.running import surrogate_key

# Larger batches tokenise slightly faster, but a batch needs twenty times its size in memory.
_TOKENISE_BATCH_SIZE = 2**21
_PIECE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")]
    + [("ids", pa.binary())]
)


def tokenise_and_split(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenise each row, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    ``tokenizer`` is the path to a ``tokenizers`` file and defaults to
    ``$TOKENIZER_DIR/byte_bpe_50k.json``. The file is only needed on the driver.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (token ids encoded as
    little-endian uint32). Null or empty text produces only ``end_id``. Rows with null or duplicate
    ids are kept, since mixing repeats documents intentionally. Other columns are ignored, and empty
    input produces empty output.
    """
    path = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer_json = path.read_text(encoding="utf-8")
    eos_bytes = np.array([end_id], "<u4").tobytes()

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for batch in rebatch_by_size(batches, _TOKENISE_BATCH_SIZE):
            pieces = []
            texts = batch["text"].to_pylist()
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(texts)
            ):
                token_bytes = token_ids.tobytes() + eos_bytes
                num_tokens = len(token_ids) + 1
                for start in range(0, num_tokens, capacity):
                    piece = token_bytes[4 * start : 4 * (start + capacity)]
                    pieces.append((doc_id, start, len(piece) // 4, num_tokens, piece))
            yield pa.record_batch(list(map(list, zip(*pieces))), schema=_PIECE_SCHEMA)

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return encode_utf8(docs).mapInArrow(tokenise_batches, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, gap: float = 1e-4
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset``, packing contiguously.

    Pieces require ``doc_id``, ``start`` and a ``length`` between 1 and ``capacity``. Other columns
    are preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten. Pieces of
    equal length are assigned in ``doc_id``, ``start`` order. ``gap`` is the relative optimality gap
    allowed in the linear program's sequence count.
    """
    df = pieces.drop("sequence_id", "offset")
    df = materialise(
        df.select("length", "doc_id", "start", F.struct("*").alias("piece"))
    )
    histogram = dict(df.groupBy("length").count().collect())
    slot_ranges = df.sparkSession.createDataFrame(
        _build_slot_ranges(plan_patterns(histogram, capacity, gap))
    )

    ranked = surrogate_key(df, ["length", "doc_id", "start"], "rank")
    slot_index = F.col("rank") - F.col("first_rank")
    # Small enough to broadcast: the pattern count is at most a few times the capacity, and each
    # pattern has one row per distinct length.
    joined = ranked.join(F.broadcast(slot_ranges), "length").withColumn(
        "turn", slot_index
    )
    return joined.filter("turn >= 0 AND turn < sequences * times").selectExpr(
        "piece.*",
        "first_sequence + turn % sequences AS sequence_id",
        "first_offset + (turn DIV sequences) * length AS offset",
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``input_ids`` and its piece ``lengths``.

    Each sequence is padded to ``capacity`` unless its length is a power of two.
    """

    def concat_and_pad(sequence_id: int, pieces: list[bytes]) -> Iterator[tuple]:
        token_ids = np.frombuffer(b"".join(pieces), "<u4").astype(np.int64)
        padding = 0 if len(token_ids).bit_count() == 1 else capacity - len(token_ids)
        lengths = [len(piece) // 4 for piece in pieces]
        yield sequence_id, np.pad(
            token_ids, (0, padding), constant_values=pad_id
        ), lengths

    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    return map_rows(
        packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts")),
        concat_and_pad,
        "sequence_id bigint, input_ids array<bigint>, lengths array<int>",
    )


def _build_slot_ranges(plan: Mapping[tuple[int, ...], int]) -> pa.Table:
    """Return the range of piece ranks assigned to the slots of each (pattern, length) pair."""
    slot_ranges, first_sequence = [], 0
    for pattern, num_sequences in plan.items():
        offset = 0
        for length, num_slots in Counter(pattern).items():
            slot_ranges.append(
                (length, num_slots, num_sequences, first_sequence, offset)
            )
            offset += length * num_slots
        first_sequence += num_sequences
    column_names = ("length", "times", "sequences", "first_sequence", "first_offset")
    columns = dict(
        zip(
            column_names,
            np.array(sorted(slot_ranges), np.int64).reshape(-1, len(column_names)).T,
        )
    )
    piece_counts = columns["times"] * columns["sequences"]
    return pa.table(
        {**columns, "first_rank": 1 + np.cumsum(piece_counts) - piece_counts}
    )
