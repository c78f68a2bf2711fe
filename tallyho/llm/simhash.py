"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found through their segment popcounts: the
number of set bits in each two-bit segment. The Manhattan distance between two such
vectors never exceeds the number of differing bits, so a range join on the vectors loses
no pair, and the bits decide at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.components import smallest_reachable

SEED = 42
#: Shingles hashed before their bits are summed, which bounds memory for long texts.
CHUNK = 1 << 16
#: The low bit of every two-bit segment.
LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number.

    ASCII letters are lower-cased and words separated by ASCII white space. A shingle is
    ``words`` consecutive words joined by spaces, repeats included; a shorter text is one
    shingle, and a text without words has fingerprint zero.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(parts))
    spans = list(zip(starts[:len(parts) - width + 1].tolist(), ends[width - 1:].tolist()))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(spans), CHUNK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[at:at + CHUNK]], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans)).view(">u8")[0])


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text_key`` (a hash of the text) and ``print`` (the fingerprint's 64 bits as a
    signed long) of each document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(2)),
                                 np.uint64, batch.num_rows)
            yield pa.record_batch([*batch.columns[:2], pa.array(prints.view(np.int64))], ["id", "text_key", "print"])

    return docs.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")
    ).mapInArrow(hashed, "id long, text_key long, print long")


def group_masks(max_bits: int, agreeing: int) -> list[int]:
    """Bit masks that select ``agreeing`` of the groups of segments, one for each choice."""
    cuts = np.array_split(np.arange(32), max_bits + agreeing)
    groups = [sum(3 << (2 * int(s)) for s in cut) for cut in cuts]
    masks = [sum(chosen) for chosen in combinations(groups, agreeing)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: DataFrame, max_bits: int, agreeing: int = 3) -> DataFrame:
    """Pairs (``print``, ``other``) of distinct fingerprints that differ in at most
    ``max_bits`` bits, the smaller first.

    The 32 segments are dealt into ``max_bits`` + ``agreeing`` groups. A Manhattan distance of at
    most ``max_bits`` leaves at least ``agreeing`` groups with equal counts, so joining on the
    counts of each choice of so many groups, the grid cells, meets every pair.

    Unlike fingerprints also share cells by chance, and such pairs grow with the square of the input.
    With 3 agreeing groups of 6, a key covers half of the segments and each fingerprint has 20 keys:
    about one chance pair in 3 * 10^5 of all. Each further group makes cells smaller and keys more: 6 of 9
    cover two thirds, with 84 keys. Take 3 up to some hundred million fingerprints, and more beyond.
    """
    low = F.lit(LOW_BITS)
    high_bit, low_bit = F.shiftrightunsigned("print", 1).bitwiseAND(low), F.col("print").bitwiseAND(low)
    # In each segment, the bits 00 01 10 11 become the counts 0 1 1 2.
    counts = F.shiftleft(high_bit.bitwiseAND(low_bit), 1).bitwiseOR(high_bit.bitwiseXOR(low_bit))
    cells = prints.withColumn("counts", counts).select(
        "print", "counts",
        F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in group_masks(max_bits, agreeing)])).alias("choice", "cell"),
    )
    other = cells.select(*[F.col(c).alias(f"other_{c}") for c in cells.columns])
    # Counts differ by 1 or 2 in a segment: the two-bit difference is odd, or else 0 against 2.
    x = F.col("counts").bitwiseXOR(F.col("other_counts"))
    odd = x.bitwiseAND(low)
    even = F.shiftrightunsigned(x, 1).bitwiseAND(low).bitwiseAND(F.bitwise_not(odd))
    manhattan = F.bit_count(odd) + 2 * F.bit_count(even)
    return (
        cells.join(other, (F.col("choice") == F.col("other_choice")) & (F.col("cell") == F.col("other_cell"))
                   & (F.col("print") < F.col("other_print")) & (manhattan <= max_bits)
                   & (F.bit_count(F.col("print").bitwiseXOR(F.col("other_print"))) <= max_bits))
        .select("print", F.col("other_print").alias("other")).distinct()
    )


def near_duplicates(
    docs: DataFrame,
    words: int = 3,
    max_bits: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    agreeing: int = 3,
) -> DataFrame:
    """``id``, ``text_key``, ``print`` and ``component`` of each document: documents are linked where
    their fingerprints differ in at most ``max_bits`` bits, and a component is named by the
    smallest id that links reach.

    Texts without a word, null ones included, have fingerprint zero and are linked like any
    others. A group of rows without an id has a null component. Repeated rows are returned once each. Equal fingerprints are joined as one, so
    a large group of copies costs no more than its rows. ``agreeing`` sets the size of the grid's cells,
    see ``close_pairs``; it changes the cost, not the result.
    """
    prints = fingerprints(docs, words, id_col, text_col).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("id").alias("first")).checkpoint()
    first = distinct.select(F.col("print").alias("p"), "first")
    links = (
        close_pairs(distinct.select("print"), max_bits, agreeing)
        .join(first, F.col("print") == F.col("p")).select("other", F.col("first").alias("one"))
        .join(first, F.col("other") == F.col("p")).select("one", F.col("first").alias("two"))
    )
    named = distinct.join(smallest_reachable(links), F.col("first") == F.col("node"), "left").select(
        F.col("print").alias("p"), F.coalesce("component", "first").alias("component")
    )
    return prints.join(named, F.col("print") == F.col("p")).select("id", "text_key", "print", "component")


def keep_one_of_each(
    docs: DataFrame, words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with the document of smallest id of each group of near duplicates.

    Repeated rows count as one document. Different texts that share an id, or have none, are
    documents of their own.
    """
    kept = (
        near_duplicates(docs, words, max_bits, id_col, text_col).where(F.col("id").eqNullSafe(F.col("component")))
        .groupBy(F.col("id").alias("__kept"), "print").agg(F.min("text_key").alias("__key"))
    )
    repeat = Window.partitionBy(id_col, "__text").orderBy("__text")
    return (
        docs.withColumn("__text", F.xxhash64(text_col))
        .join(kept, F.col(id_col).eqNullSafe(F.col("__kept")) & (F.col("__text") == F.col("__key")), "left_semi")
        .withColumn("__repeat", F.row_number().over(repeat))
        .where("__repeat = 1").select(*[f"`{c}`" for c in docs.columns])
    )
