"""Packing documents into training sequences by power-of-two decomposition.

Each document's tokens are cut into pieces whose lengths are powers of two, the longest
first: as many full-length pieces as fit, then the binary digits of what is left. Every
piece is a sequence of its own, and sequences of one length form a bucket from which a
trainer draws its batches. No sequence crosses documents and none needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.tokens import encoder

PIECES = "start long, length int, ids binary, doc_tokens long"
#: Token bytes gathered before a batch of pieces is handed on.
BATCH_BYTES = 8 << 20


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, largest first, that sum to ``tokens``; none above ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [
        1 << bit for bit in reversed(range(longest.bit_length())) if rest >> bit & 1
    ]


def pack(
    docs: DataFrame,
    tokenizer: str,
    longest: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One row per piece: the document's id and its columns in ``carry``, ``start`` (its tokens before the piece),
    ``length``, ``ids`` (the token ids as little-endian unsigned 32-bit integers, ready
    to be appended to a token file), ``doc_tokens`` (the document's tokens, with the
    closing ``end_id``), ``sequence_id`` and ``offset`` (always 0).

    ``tokenizer`` is the path of a tokenizer definition, readable on every executor;
    ``longest`` is a power of two. A null or empty text has the closing id alone.
    Repeated rows are packed once each. Other columns of ``docs`` are not read. The work
    is one pass without a shuffle, and a batch of pieces holds a bounded number of bytes
    beyond one document, so long documents and large groups need no special care.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            rows, starts, lengths, pieces, totals, held = [], [], [], [], [], 0
            for row, text in enumerate(batch.column(0)):
                ids = np.array([*encode(text.as_py() or ""), end_id], dtype="<u4")
                data, at = ids.tobytes(), 0
                for length in piece_lengths(len(ids), longest):
                    rows.append(row)
                    starts.append(at)
                    lengths.append(length)
                    pieces.append(data[4 * at:4 * (at + length)])
                    totals.append(len(ids))
                    at += length
                held += len(data)
                if held >= BATCH_BYTES or row == batch.num_rows - 1:
                    own = batch.take(pa.array(rows, pa.int64())).columns[1:]
                    made = [pa.array(starts, pa.int64()), pa.array(lengths, pa.int32()),
                            pa.array(pieces, pa.binary()), pa.array(totals, pa.int64())]
                    yield pa.record_batch([*own, *made], names)
                    rows, starts, lengths, pieces, totals, held = [], [], [], [], [], 0

    kept = docs.select(id_col, *carry)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in kept.schema)}, {PIECES}"
    names = [*kept.columns, "start", "length", "ids", "doc_tokens"]
    return (
        docs.select(F.col(text_col).alias("text"), *[F.col(c) for c in kept.columns]).mapInArrow(cut, schema)
        # Every piece is a sequence, so a number unique to the row identifies it.
        .withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    )


def write_buckets(pieces: DataFrame, path: str) -> DataFrame:
    """Store ``pieces`` in a folder for each ``length``, and return them as stored.

    A trainer draws a batch of one length by reading one bucket: ``where("length = 512")`` opens
    that folder only.
    """
    pieces.write.partitionBy("length").parquet(path)
    return pieces.sparkSession.read.schema(pieces.schema).parquet(path).select(*pieces.columns)
