"""How the sources of a language differ in their choice of terms.

Two passes go over the corpus. The first finds, exactly, the terms that enough documents of
a language use. These are dealt into shards, each with a minimal perfect hash: a function that
gives every term of the shard a slot of its own, without gaps. The second pass counts every
source's terms in dense arrays of slots. A term that was left out also hashes to some slot, so
the terms themselves are stored beside the hash and compared.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: ASCII letters in lower case and all other characters beyond ASCII make up terms.
LETTERS = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))
#: Terms of a shard on average, and bytes of stored hashes that a pass over the corpus broadcasts.
SHARD_TERMS, PASS_BYTES = 8192, 64 << 20
#: Terms longer than this are stored by their digest.
LONG_TERM = 64
#: Different terms, and slots of sources, that a task holds before it hands its counts on.
HELD_TERMS, HELD_SLOTS = 1 << 19, 1 << 23
#: Parts in which the counts of one source and shard are summed before they meet.
PARTS = 32
#: The seed with which Spark hashes, so that tasks find a term's shard as Spark does.
SEED = 42
UNIT = 1_000_000_000


def terms(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def stored(term: bytes) -> bytes:
    return term if len(term) <= LONG_TERM else b"\0" + hashlib.sha256(term).digest()


def mixed(hashes: np.ndarray, level: int) -> np.ndarray:
    x = hashes + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class PerfectHash:
    """A slot from 0 to n - 1 for each of n terms.

    Each level is a bit field twice as long as the terms left. Terms that no other one shares a
    bit with stay there, the others go on to the next level. A term's slot is the number of set
    bits before its own.
    """

    seed: int
    levels: list[int]
    bits: np.ndarray
    before: np.ndarray
    terms: pa.Array

    @classmethod
    def of(cls, keys: list[bytes]) -> tuple[PerfectHash, np.ndarray]:
        """The hash, and the slot of each of ``keys``."""
        for seed in count(1):
            hashes = cls.hashed(keys, seed)
            if len(np.unique(hashes)) == len(keys):
                break
        levels, fields, left = [], [], hashes
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = (mixed(left, len(levels)) % np.uint64(size)).astype(np.int64)
            taken = np.bincount(at, minlength=size)
            levels.append(size)
            fields.append(taken == 1)
            left = left[taken[at] > 1]
        bits = np.packbits(np.concatenate(fields), bitorder="little").view("<u8")
        before = np.cumsum(np.bitwise_count(bits), dtype="<i4") - np.bitwise_count(bits)
        made = cls(seed, levels, bits, before, pa.array([], pa.binary()))
        slots = made.slots(hashes)
        made.terms = pa.array([stored(keys[i]) for i in np.argsort(slots)], pa.binary())
        return made, slots

    @staticmethod
    def hashed(keys: list[bytes], seed: int) -> np.ndarray:
        return np.fromiter((xxhash.xxh3_64_intdigest(key, seed) for key in keys), np.uint64, len(keys))

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash; -1, or that of another term, for terms not in the shard."""
        out, left, start = np.full(len(hashes), -1, np.int64), np.arange(len(hashes)), 0
        for level, size in enumerate(self.levels):
            at = mixed(hashes[left], level) % np.uint64(size) + np.uint64(start)
            word, place = self.bits[at >> np.uint64(6)], at & np.uint64(63)
            hit = (word >> place & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << place) - np.uint64(1)))
            out[left[hit]] = (self.before[at >> np.uint64(6)] + below)[hit]
            left, start = left[~hit], start + size
        return out

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The slot of each of ``keys``, -1 for those not in the shard."""
        slots = self.slots(self.hashed(keys, self.seed))
        found = np.flatnonzero(slots >= 0)
        same = pc.equal(self.terms.take(pa.array(slots[found])), pa.array([stored(keys[i]) for i in found], pa.binary()))
        slots[found[~same.to_numpy(zero_copy_only=False)]] = -1
        return slots


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang`` and ``term`` (UTF-8) of the terms in at least ``min_docs`` of a language's ``docs``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(2)):
                seen[lang].update(set(terms(text.as_buffer().to_pybytes())))
                if len(seen[lang]) >= HELD_TERMS:
                    yield from told(lang, seen.pop(lang))
        for lang, own in seen.items():
            yield from told(lang, own)

    def told(lang: str, own: Counter) -> Iterator[pa.RecordBatch]:
        if own:
            yield from pa.table({"lang": pa.array([lang] * len(own)), "term": pa.array(own.keys(), pa.binary()),
                                 "docs": pa.array(own.values(), pa.int64())}).to_batches(1 << 16)

    return (
        docs.mapInArrow(counted, "lang string, term binary, docs long")
        .groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).select("lang", "term")
    )


def hashed_shards(kept: DataFrame, shards: dict[str, int]) -> DataFrame:
    """``lang``, ``shard``, ``terms`` (in the order of their slots) and ``hash`` (stored) of each shard."""

    def built(table: pa.Table) -> pa.Table:
        keys = table.column("term").to_pylist()
        made, slots = PerfectHash.of(keys)
        return pa.table({
            "lang": table.column("lang")[:1], "shard": table.column("shard")[:1],
            "terms": pa.array([[keys[i] for i in np.argsort(slots)]], pa.list_(pa.binary())),
            "hash": pa.array([pickle.dumps(made)], pa.binary()),
        })

    number = F.create_map(*[F.lit(x) for item in shards.items() for x in item])
    shard = F.pmod(F.xxhash64("term"), F.element_at(number, F.col("lang"))).cast("int")
    return kept.select("lang", shard.alias("shard"), "term").groupBy("lang", "shard").applyInArrow(
        built, "lang string, shard int, terms array<binary>, hash binary")


class Slots:
    """Counts in dense arrays, one for each language, source and shard."""

    def __init__(self) -> None:
        self.counts: dict[tuple, np.ndarray] = {}
        self.held = 0

    def add(self, key: tuple, slots: np.ndarray, n: np.ndarray, size: int) -> None:
        if key not in self.counts:
            self.counts[key] = np.zeros(size, np.int64)
            self.held += size
        self.counts[key][slots] += n  # each slot comes once

    def told(self, part: int) -> Iterator[pa.RecordBatch]:
        """All counts that are not zero, as packed slots and numbers; the arrays start afresh."""
        for (lang, source, shard), own in self.counts.items():
            slots = np.flatnonzero(own)
            yield pa.record_batch({
                "lang": pa.array([lang]), "source": pa.array([source]), "shard": pa.array([shard], pa.int32()),
                "part": pa.array([part], pa.int32()), "size": pa.array([len(own)], pa.int32()),
                "slots": pa.array([slots.astype("<u4").tobytes()], pa.binary()), "n": pa.array([own[slots].tobytes()], pa.binary()),
                "total": pa.array([int(own.sum())], pa.int64()),
            })
        self.counts, self.held = {}, 0


COUNTS = "lang string, source string, shard int, part int, size int, slots binary, n binary, total long"


def source_counts(docs: DataFrame, table: dict[tuple[str, int], PerfectHash], shards: dict[str, int]) -> DataFrame:
    """``COUNTS`` of the terms in ``table``: how often each source uses each of them."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, slots, seen, held = TaskContext.get().partitionId() % PARTS, Slots(), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                own = seen[lang, source]
                held -= len(own)
                own.update(terms(text.as_buffer().to_pybytes()))
                held += len(own)
                if held >= HELD_TERMS:
                    looked_up(seen, slots)
                    seen, held = defaultdict(Counter), 0
                    if slots.held >= HELD_SLOTS:
                        yield from slots.told(part)
        looked_up(seen, slots)
        yield from slots.told(part)

    def looked_up(seen: dict[tuple[str, str], Counter], slots: Slots) -> None:
        for (lang, source), own in seen.items():
            if not own or lang not in shards:
                continue
            keys, n = list(own), np.fromiter(own.values(), np.int64, len(own))
            hashes = np.fromiter((xxhash.xxh64_intdigest(key, SEED) for key in keys), np.uint64, len(keys))
            shard = hashes.view(np.int64) % shards[lang]
            order = np.argsort(shard, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                hashed = shared.value.get((lang, int(shard[rows[0]])))
                if hashed is not None:
                    found = hashed.find([keys[i] for i in rows])
                    known = found >= 0
                    if known.any():
                        slots.add((lang, source, int(shard[rows[0]])), found[known], n[rows[known]], len(hashed.terms))

    return docs.mapInArrow(counted, COUNTS)


def summed(counts: DataFrame) -> DataFrame:
    """One row of ``COUNTS`` for each source, shard and part, as far as tasks can hold them."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, part = Slots(), 0
        for batch in batches:
            for row in batch.to_pylist():
                part = row["part"]
                slots.add((row["lang"], row["source"], row["shard"]), np.frombuffer(row["slots"], "<u4"),
                          np.frombuffer(row["n"], np.int64), row["size"])
            if slots.held >= HELD_SLOTS:
                yield from slots.told(part)
        yield from slots.told(part)

    return counts.repartition("lang", "source", "shard", "part").mapInArrow(merged, COUNTS)


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(``UNIT`` * (counts + 1) / total), exact: the unit is applied in two steps, so that
    no product leaves 64 bits."""
    whole, rest = np.divmod((counts + 1) * 32_000, total)
    return 1 + whole * (UNIT // 32_000) + rest * (UNIT // 32_000) // total


def surplus(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def compared_shard(counts: pa.Table, sources: pa.Table, top: int) -> pa.Table:
    """The parts of each pair's value that come from one shard, and each source's best terms in it."""
    names, totals = sources.column("source").to_pylist(), sources.column("tokens").to_numpy()
    lang, shard, kept, size = (sources.column(c)[0].as_py() for c in ("lang", "shard", "kept", "size"))
    row_of, n = {name: i for i, name in enumerate(names)}, np.zeros((len(names), size), np.int64)
    for source, slots, own in zip(counts.column("source").to_pylist(), counts.column("slots"), counts.column("n")):
        n[row_of[source], np.frombuffer(slots.as_buffer(), "<u4")] += np.frombuffer(own.as_buffer(), np.int64)
    p = shares(n, totals[:, None] + kept) if size else n
    whole = shares(n.sum(0), int(totals.sum()) + kept) if size else n.sum(0)
    out: dict[str, list] = {"source": [], "other": [], "slot": [], "value": []}
    for i, name in enumerate(names):
        others = [j for j in range(len(names)) if j != i]
        out["source"] += [name] * len(others)
        out["other"] += [names[j] for j in others]
        out["slot"] += [None] * len(others)
        out["value"] += np.fromiter((surplus(p[i], p[j]).sum() for j in others), np.int64, len(others)).tolist()
        more = np.flatnonzero((n[i] > 0) & (p[i] > whole))
        value = surplus(p[i][more], whole[more])
        if len(more) > top:
            best = value >= np.partition(value, -top)[-top]
            more, value = more[best], value[best]
        out["source"] += [name] * len(more)
        out["other"] += [None] * len(more)
        out["slot"] += more.tolist()
        out["value"] += value.tolist()
    rows = len(out["value"])
    return pa.table({
        "lang": pa.array([lang] * rows, pa.string()), "shard": pa.array([shard] * rows, pa.int32()),
        "source": pa.array(out["source"], pa.string()), "other": pa.array(out["other"], pa.string()),
        "slot": pa.array(out["slot"], pa.int32()), "value": pa.array(out["value"], pa.int64()),
    })


def source_divergence(
    docs: DataFrame, min_docs: int = 3, top: int = 200, lang_col: str = "lang", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, ties by item).

    Only terms in at least ``min_docs`` documents of the language count. A source's share p of a term is
    1 + floor(10^9 (count + 1) / (tokens + terms)), and its surplus over another share q is
    floor((p - q)^2 / q). In the part ``pair``, the items are the other sources of the language
    and the value is the surplus summed over all terms. In the part ``term``, they are the ``top`` terms
    that the source uses more than the language does as a whole.

    Null texts, languages and sources are read as empty. Repeated rows count each time. A source without terms
    is compared like any other, and a language without terms has pairs of value 0.
    """
    given = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for name, c in (("lang", lang_col), ("source", source_col), ("text", text_col))])
    kept = frequent_terms(given, min_docs).checkpoint()
    sizes = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    shards = {lang: -(-n // SHARD_TERMS) for lang, n in sizes.items()}
    spark, schema = docs.sparkSession, "lang string, shard int, size int, bytes long"
    if sizes:
        hashes = hashed_shards(kept, shards).checkpoint()
        found = hashes.select("lang", "shard", F.size("terms").alias("size"), F.octet_length("hash").cast("long").alias("bytes")).collect()
    else:
        hashes, found = spark.createDataFrame([], "lang string, shard int, terms array<binary>, hash binary"), []
    # As many passes as the hashes need, each with a bounded broadcast.
    passes: list[list] = []
    for row in sorted(found, key=lambda r: (r["shard"], r["lang"])):
        if not passes or sum(r["bytes"] for r in passes[-1]) + row["bytes"] > PASS_BYTES:
            passes.append([])
        passes[-1].append(row)
    counts = spark.createDataFrame([], COUNTS)
    for rows in passes:
        chosen = spark.createDataFrame([(r["lang"], r["shard"]) for r in rows], "lang string, shard int")
        table = hashes.join(F.broadcast(chosen), ["lang", "shard"]).select("lang", "shard", "hash").toArrow().to_pylist()
        counts = counts.union(source_counts(given, {(r["lang"], r["shard"]): pickle.loads(r["hash"]) for r in table}, shards))
    counts = summed(counts).checkpoint()

    tokens = counts.groupBy("lang", "source").agg(F.sum("total").alias("tokens"))
    groups = given.select("lang", "source").distinct().join(tokens, ["lang", "source"], "left").fillna(0, ["tokens"])
    sharded = spark.createDataFrame([tuple(r) for r in found], schema).drop("bytes")
    kept_terms = spark.createDataFrame(list(sizes.items()), "lang string, kept long")
    sources = groups.join(sharded, "lang", "left").join(kept_terms, "lang", "left").fillna(0, ["shard", "size", "kept"])

    by_shard = ["lang", "shard"]
    values = counts.groupBy(*by_shard).cogroup(sources.groupBy(*by_shard)).applyInArrow(
        lambda own, of: compared_shard(own, of, top), "lang string, shard int, source string, other string, slot int, value long"
    ).checkpoint()
    pairs = (
        values.where("other is not null").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    words = hashes.select("lang", "shard", F.posexplode("terms").alias("slot", "term"))
    most = (
        values.where("slot is not null").withColumn("place", F.rank().over(best)).where(F.col("place") <= top)
        .join(words, ["lang", "shard", "slot"])
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value")
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return pairs.union(most).withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
