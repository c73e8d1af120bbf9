"""Pack documents into sequences of multiple context sizes (Yao et al., "Hierarchical Balance Packing", 2025).

One seeded shuffle hash-partitions the texts into blocks of a few megabytes, which also mixes the corpus. Each task
tokenizes and packs one block at a time, so token ids are never shuffled and no source or duplicate group causes skew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from lanetally.llm.columns import null_to_empty
from lanetally.llm.tiers import Tiers, pack_windows, group_windows_by_step
from lanetally.llm.token_ids import TokenEncoder
from lanetally.llm.words import build_list_array, sizes_to_offsets, build_struct_array
from lanetally.operators.lookup import LookupTable
from lanetally.runtime import materialize, materialize_with_metrics, get_parallelism

END_OF_DOCUMENT = 0
ID_BYTES = 4
# Holds a few thousand documents, enough for bin packing to fill nearly every gap.
BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 32

SEQUENCE_SCHEMA = (
    "sequence_id long, step_id long, device int, context_size int, n_tokens int, ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64


def pack_sequences(
    documents: DataFrame,
    encoder: TokenEncoder,
    tiers: Tiers = Tiers(),
    *,
    end_id: int = END_OF_DOCUMENT,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and return one row per packed sequence. Each token is packed once.

    - ``ids``: ``n_tokens`` token ids as little-endian uint32, not yet padded to ``context_size``
    - ``pieces``: the ordered document chunks, with ``doc_id``, ``start`` in ``doc_tokens``, ``length`` and ``offset``
    - ``step_id`` and ``device``: the training step and device. Steps can run in any order; one per block may be short.

    Null or empty text produces only ``end_id``, a null ``doc_id`` is preserved, duplicate rows are packed separately,
    other columns are ignored, and empty input returns no rows. A very long text is tokenized in one piece, using about
    ten times its size in memory. Ties are broken by a hash of id and text, so the result is deterministic given the
    rows and seed, unless a row has enough duplicates to fill a block.
    """
    df = documents.select(
        col("doc_id").cast("long"),
        null_to_empty(col("text").cast("string")).alias("text"),
    )
    df = df.withColumn("draw", xxhash64("doc_id", "text", lit(seed)))
    size_bytes = F.sum(octet_length("text") + _ROW_BYTES).alias("bytes")
    size_by_key = df.groupBy("draw").agg(size_bytes, F.count("*").alias("copies"))
    key_sizes, metrics = materialize_with_metrics(size_by_key, total=F.sum("bytes"))
    num_blocks = -(-(metrics["total"] or 1) // block_bytes)

    skewed_keys = LookupTable(
        key_sizes.where((col("copies") > 1) & (col("bytes") > block_bytes)).drop(
            "bytes"
        )
    )
    if not skewed_keys.is_empty:
        with_row_ids = materialize(df.withColumn("id", monotonically_increasing_id()))
        salted_key = when(col("copies") > 1, xxhash64("draw", "id")).otherwise(
            col("draw")
        )
        df = skewed_keys.join(with_row_ids, ["draw"], "left").select(
            "doc_id", "text", salted_key.alias("draw")
        )

    def pack_block(block: pa.Table) -> pa.Table:
        return _pack_block(block.sort_by("draw"), encoder, tiers, end_id)

    num_partitions = max(
        get_parallelism(documents.sparkSession), num_blocks // BLOCKS_PER_TASK
    )
    partitioned = df.withColumn(
        "block", pmod("draw", lit(num_blocks)).cast("int")
    ).repartitionById(num_partitions, "block")
    return partitioned.groupBy("block").applyInArrow(pack_block, SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_sequences`` output into one row per piece, with the CRC-32 of its packed token ids."""
    piece_token_ids = substring(
        "ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES
    )
    pieces = sequences.select("*", inline("pieces")).withColumn(
        "ids_crc32", crc32(piece_token_ids)
    )
    placement_cols = "sequence_id", "offset", "context_size", "step_id", "device"
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", *placement_cols
    )


def _pack_block(
    block: pa.Table, encoder: TokenEncoder, tiers: Tiers, end_id: int
) -> pa.Table:
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    encoded_docs = [
        encoder.encode(text).astype("<u4").tobytes() + end_bytes
        for text in block["text"].to_pylist()
    ]
    doc_lengths = np.array([len(encoded) // ID_BYTES for encoded in encoded_docs])
    groups = group_windows_by_step(pack_windows(doc_lengths.tolist(), tiers), tiers)
    steps, devices, windows = zip(
        *(
            (step, *assignment)
            for step, group in enumerate(groups)
            for assignment in group
        )
    )

    window_idx = np.repeat(
        np.arange(len(windows)), [len(window.pieces) for window in windows]
    )
    length, doc_idx, start = np.array(
        [piece for window in windows for piece in window.pieces]
    ).T
    token_counts = np.array([window.used for window in windows])
    pieces = build_struct_array(
        doc_id=block["doc_id"].take(doc_idx).combine_chunks(),
        start=start,
        length=length,
        doc_tokens=doc_lengths[doc_idx],
        offset=sizes_to_offsets(length)[:-1]
        - sizes_to_offsets(token_counts)[window_idx],
    )
    packed_ids = (
        b"".join(
            encoded_docs[idx][first * ID_BYTES : (first + count) * ID_BYTES]
            for count, idx, first in window.pieces
        )
        for window in windows
    )
    base_id = block["block"][0].as_py() << 32
    return pa.table(
        {
            "sequence_id": base_id + np.arange(len(windows)),
            "step_id": base_id + np.array(steps),
            "device": pa.array(devices, pa.int32()),
            "context_size": pa.array([window.size for window in windows], pa.int32()),
            "n_tokens": token_counts.astype(np.int32),
            "ids": pa.array(packed_ids, pa.binary()),
            "pieces": build_list_array(window_idx, pieces, len(windows)),
        }
    )
