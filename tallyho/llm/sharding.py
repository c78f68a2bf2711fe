"""Dealing documents into shards of nearly equal bytes by Karmarkar-Karp differencing.

Documents with equal texts stay together, so the groups to deal are indivisible and of
very different sizes. Differencing keeps partial partitions, each a list of sums sorted
by size. It repeatedly takes the two with the largest spread and adds the largest sum of
one to the smallest of the other, so that differences cancel out.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.numbering import number_within

#: Groups that one run of differencing holds in memory.
CHUNK_GROUPS = 200_000


def difference(partials: list[list[int]]) -> list[list[int]]:
    """Combine partial partitions into one.

    Each is a list of sums, largest first, all of one length. Returns, for each partial
    partition, the final part that each of its sums goes to.
    """
    if not partials:
        return []
    parts = len(partials[0])
    heap = [(sums[-1] - sums[0], i, sums) for i, sums in enumerate(partials)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, one, a = heapq.heappop(heap)
        _, two, b = heap[0]
        sums = [x + y for x, y in zip(a, reversed(b))]
        order = sorted(range(parts), key=sums.__getitem__, reverse=True)
        sums = [sums[i] for i in order]
        heapq.heapreplace(heap, (sums[-1] - sums[0], len(partials) + len(merges), sums))
        merges.append((one, two, order))
    labels: dict[int, list[int]] = {heap[0][1]: list(range(parts))}
    for made in reversed(range(len(merges))):
        one, two, order = merges[made]
        mine = labels.pop(len(partials) + made)
        first, second = [0] * parts, [0] * parts
        for label, i in zip(mine, order):
            first[i], second[parts - 1 - i] = label, label
        labels[one], labels[two] = first, second
    return [labels[i] for i in range(len(partials))]


def deal_groups(groups: DataFrame, shards: int) -> DataFrame:
    """``key`` and ``shard`` for each row of ``groups`` (``key``, ``bytes``).

    Tasks difference their own groups, ``CHUNK_GROUPS`` at a time, into partial
    partitions; only these, one sum for each shard and chunk, meet on the driver, where
    the same differencing combines them.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, chunk = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= CHUNK_GROUPS:
                yield from dealt(held, chunk)
                held, rows, chunk = [], 0, chunk + 1
        if rows:
            yield from dealt(held, chunk)

    def dealt(held: list[pa.RecordBatch], chunk: int) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        sizes = table.column("bytes").to_pylist()
        part = [final[0] for final in difference([[size] + [0] * (shards - 1) for size in sizes])]
        table = table.append_column("part", pa.array(part, pa.int32()))
        yield from table.append_column("chunk", pa.array([chunk] * len(part), pa.int64())).to_batches()

    placed = groups.select("key", "bytes").mapInArrow(parts, "key binary, bytes long, part int, chunk long").checkpoint()
    sums: dict[int, list[int]] = {}
    for row in placed.groupBy("chunk", "part").agg(F.sum("bytes").alias("bytes")).toLocalIterator():
        sums.setdefault(row.chunk, [0] * shards)[row.part] = row.bytes
    chunks = sorted(sums)
    orders = [sorted(range(shards), key=sums[c].__getitem__, reverse=True) for c in chunks]
    final = difference([[sums[c][i] for i in order] for c, order in zip(chunks, orders)])
    rows = [(c, part, shard) for c, order, labels in zip(chunks, orders, final) for part, shard in zip(order, labels)]
    labels = groups.sparkSession.createDataFrame(rows, "c long, p int, shard int")
    return placed.join(labels, (F.col("chunk") == F.col("c")) & (F.col("part") == F.col("p"))).select("key", "shard")


def shard_by_bytes(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``size`` (UTF-8 bytes of the text plus 1 for its separator), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (the place in the shard, from 0 without gaps).

    Equal texts share a shard; null and empty texts count as equal. Repeated rows are
    placed once each. Shards are as even in bytes as the largest group allows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("key"),
    ).checkpoint()
    dealt = deal_groups(sized.groupBy("key").agg(F.sum("size").alias("bytes")), shards)
    placed = sized.join(dealt, "key").select("id", "size", "text_crc32", "shard").checkpoint()
    return number_within(placed, "shard", ["id", "text_crc32"], "slot")
