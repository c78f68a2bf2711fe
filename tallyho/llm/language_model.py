"""Scoring documents by cross-entropy difference between two language models.

A target model counts the word pairs of wanted documents, a background model those of all
documents. Both know every pair of the corpus, in whatever script. A document whose loss per
word is lower under the target model than under the background model resembles the wanted kind.

The counts are a table of blocks, each with the pairs of some hashes, and no task or driver holds
them all. Documents are taken in chunks. A chunk asks the blocks for its pairs, and each block
answers with its part of the documents' losses. For a pair that many documents of a chunk share, the chunk
asks once and works the losses out itself, so a pair found in a third of all documents costs its block
no more than one question from each chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.word_hashes import WordHashes, joined

#: How often a pair counts as seen beyond its real number.
UNSEEN = 0.1
#: Bytes of text in a chunk, and word pairs in a block on average.
CHUNK_BYTES, BLOCK_PAIRS = 12 << 20, 2_500_000
#: Documents of a chunk that may ask for the same pair on their own.
ASKING = 16
#: A pair's count in one document of a chunk; neighbouring questions of one document; its answer.
SHARED = np.dtype([("pair", "<u4"), ("doc", "<u4"), ("n", "<u4")])
ASKED = np.dtype([("doc", "<u4"), ("pairs", "<u4")])
LOSS = np.dtype([("doc", "<u4"), ("target", "<f4"), ("background", "<f4")])

QUESTIONS = "block int, chunk long, pairs binary, n binary, wanted binary, docs binary"
ANSWERS = "chunk long, pairs binary, n binary, wanted binary, docs binary, losses binary"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where rows begin that differ from the row before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def bits(counts: np.ndarray) -> np.ndarray:
    return -np.log2(counts + UNSEEN)


def questions(texts: list[bytes | None], wanted: np.ndarray, known: WordHashes, blocks: int) -> tuple[dict, list[dict]]:
    """What a chunk keeps for itself, and what it asks the blocks: its word pairs with their
    number, and the number in wanted documents."""
    pairs = []
    for text in texts:
        hashes = known.of(words_of(text))
        pairs.append(joined(np.append(np.uint64(0), hashes[:-1]), hashes) if len(hashes) else hashes)
    length = np.array([len(p) for p in pairs], "<u4")
    pair, doc = np.concatenate(pairs), np.repeat(np.arange(len(pairs), dtype="<u4"), length)
    order = np.argsort(pair, kind="stable")
    pair, doc = pair[order], doc[order]
    first = runs(pair, doc)
    n = np.diff(np.append(first, len(pair))).astype("<u4")
    pair, doc = pair[first], doc[first]
    own = np.where(wanted[doc], n, 0).astype("<u4")
    begin = runs(pair)
    docs = np.diff(np.append(begin, len(pair)))
    often = docs > ASKING
    shared = np.repeat(often, docs)

    keeps = np.empty(int(shared.sum()), SHARED)
    keeps["pair"], keeps["doc"], keeps["n"] = np.repeat(np.arange(int(often.sum())), docs[often]), doc[shared], n[shared]
    kept = {"pairs": pair[begin[often]].tobytes(), "n": length.tobytes(), "wanted": wanted.astype("<u4").tobytes(), "docs": keeps.tobytes()}

    def dealt(pair: np.ndarray, n: np.ndarray, own: np.ndarray, doc: np.ndarray | None) -> Iterator[dict]:
        block = (pair % np.uint64(blocks)).astype("<i4")
        order = np.argsort(block, kind="stable") if doc is None else np.lexsort((doc, block))
        begin = runs(block[order]) if len(order) else order
        for rows in np.split(order, begin[1:]):
            if len(rows):
                asked = {"block": int(block[rows[0]]), "pairs": pair[rows].tobytes(), "n": n[rows].tobytes(), "wanted": own[rows].tobytes()}
                if doc is not None:
                    of = runs(doc[rows])
                    spans = np.empty(len(of), ASKED)
                    spans["doc"], spans["pairs"] = doc[rows][of], np.diff(np.append(of, len(rows)))
                    asked["docs"] = spans.tobytes()
                yield asked

    alone = ~shared
    asked = list(dealt(pair[alone], n[alone], own[alone], doc[alone]))
    if often.any():
        total, own = (np.add.reduceat(x, begin)[often].astype("<u4") for x in (n, own))
        asked += dealt(pair[begin[often]], total, own, None)
    return kept, asked


def answers(rows: list[dict], ratio: float) -> list[dict]:
    """A block's answers: the losses of documents that ask on their own, without what they
    contribute to the counts themselves, and the counts of pairs that a chunk asks for."""
    pair, n, own = (np.concatenate([np.frombuffer(row[c], kind) for row in rows])
                    for c, kind in (("pairs", "<u8"), ("n", "<u4"), ("wanted", "<u4")))
    order = np.argsort(pair, kind="stable")
    begin = runs(pair[order])
    every, wanted = np.empty(len(pair), np.int64), np.empty(len(pair), np.int64)
    for out, column in ((every, n), (wanted, own)):
        out[order] = np.repeat(np.add.reduceat(column[order].astype(np.int64), begin), np.diff(np.append(begin, len(pair))))
    found, at = [], 0
    for row in rows:
        part = slice(at, at + len(row["pairs"]) // 8)
        at = part.stop
        if row["docs"] is None:
            found.append({"chunk": row["chunk"], "pairs": row["pairs"], "n": every[part].tobytes(), "wanted": wanted[part].tobytes()})
            continue
        spans = np.frombuffer(row["docs"], ASKED)
        starts = np.cumsum(spans["pairs"], dtype=np.int64) - spans["pairs"]
        losses = np.empty(len(spans), LOSS)
        losses["doc"] = spans["doc"]
        losses["target"] = np.add.reduceat(n[part] * bits(wanted[part] - own[part]), starts)
        losses["background"] = np.add.reduceat(n[part] * bits(ratio * (every[part] - n[part])), starts)
        found.append({"chunk": row["chunk"], "losses": losses.tobytes()})
    return found


def settled(kept: dict, found: list[dict], ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a chunk's documents and their summed losses under both models."""
    length, wanted = np.frombuffer(kept["n"], "<u4"), np.frombuffer(kept["wanted"], "<u4").astype(bool)
    target, background = np.zeros(len(length)), np.zeros(len(length))
    for row in found:
        if row["losses"] is not None:
            losses = np.frombuffer(row["losses"], LOSS)
            target[losses["doc"]] += losses["target"]  # a document comes once in an answer
            background[losses["doc"]] += losses["background"]
    own = np.frombuffer(kept["docs"], SHARED)
    if len(own):
        told = [row for row in found if row["losses"] is None]
        pair, every, of_wanted = (np.concatenate([np.frombuffer(row[c], kind) for row in told])
                                  for c, kind in (("pairs", "<u8"), ("n", "<i8"), ("wanted", "<i8")))
        order = np.argsort(pair)
        at = order[np.searchsorted(pair[order], np.frombuffer(kept["pairs"], "<u8"))][own["pair"]]
        n = own["n"].astype(np.int64)
        np.add.at(target, own["doc"], n * bits(of_wanted[at] - np.where(wanted[own["doc"]], n, 0)))
        np.add.at(background, own["doc"], n * bits(ratio * (every[at] - n)))
    return length.astype(np.int64), target, background


def corpus_words(docs: DataFrame, marks: DataFrame) -> tuple[int, int]:
    """The words of all ``docs``, and of the wanted ones."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [len(text.as_buffer().to_pybytes().split()) if text.is_valid else 0 for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(words, pa.int64())], ["id", "words"])

    kind = docs.schema["id"].dataType.simpleString()
    sizes = docs.mapInArrow(counted, f"id {kind}, words long").join(marks, F.col("id") == F.col("wanted_id"), "left")
    found = sizes.agg(F.sum("words"), F.sum(F.when(F.col("wanted_id").isNotNull(), F.col("words")))).first()
    return found[0] or 0, found[1] or 0


def cross_entropy_difference(
    docs: DataFrame, wanted: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``tokens``, ``target_loss``, ``background_loss`` (bits per word) and
    ``score``, their difference: the lower, the more a text is like the wanted ones.

    ``wanted`` names the target documents by ``id_col``; the background is all of ``docs``. Words are
    separated by ASCII white space, with ASCII letters in lower case. A pair's loss is
    -log2((c + u) / (t + u b)), where c is its count, u is ``UNSEEN``, and t and b are the words of
    the wanted and of all documents. The background's counts are scaled to the
    target's total, so that u weighs the same in both. A document's own pairs are taken off the counts
    first, so wanted documents aren't recognised by themselves.

    A null or empty text has no words and null losses. Repeated rows count and are scored each time.
    Without any wanted text, no pair counts as seen by the target model.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = wanted.select(F.col(id_col).alias("wanted_id")).distinct()
    every, target = corpus_words(given, marks)
    ratio, blocks = target / every if target else 1.0, max(1, -(-every // BLOCK_PAIRS))
    offset = float(np.log2((target or every) + UNSEEN * every)) if every else 0.0
    # The merge join also hands documents on in the order of their ids: if a task runs again, it cuts the same chunks.
    flagged = given.join(marks.hint("merge"), F.col("id") == F.col("wanted_id"), "left").select(
        "id", "text", F.col("wanted_id").isNotNull().alias("wanted"))
    kind = given.schema["id"].dataType.simpleString()

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, chunk, ids, texts, flags, held = WordHashes(), TaskContext.get().partitionId() << 32, [], [], [], 0
        for batch in batches:
            for at, text in enumerate(batch.column(1)):
                texts.append(text.as_buffer().to_pybytes() if text.is_valid else None)
                held += len(texts[-1] or b"")
                ids.append(batch.column(0)[at])
                flags.append(batch.column(2)[at].as_py())
                if held >= CHUNK_BYTES:
                    yield from told(chunk, ids, *questions(texts, np.array(flags), known, blocks))
                    chunk, ids, texts, flags, held = chunk + 1, [], [], [], 0
        if ids:
            yield from told(chunk, ids, *questions(texts, np.array(flags), known, blocks))

    def told(chunk: int, ids: list[pa.Scalar], kept: dict, rows: list[dict]) -> Iterator[pa.RecordBatch]:
        yield record(questions_schema, kept | {"block": chunk % blocks, "chunk": chunk, "ids": [i.as_py() for i in ids]})
        for row in rows:
            yield record(questions_schema, row | {"chunk": chunk})

    def record(schema: pa.Schema, row: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([row], schema)

    def answered(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        found = [row for row in rows if row["ids"] is not None]
        asking = [row for row in rows if row["ids"] is None]
        return pa.Table.from_pylist(found + (answers(asking, ratio) if asking else []), answers_schema)

    def scored(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        kept = next(row for row in rows if row["ids"] is not None)
        n, near, far = settled(kept, [row for row in rows if row["ids"] is None], ratio)
        empty = n == 0
        near, far = (x / np.maximum(n, 1) + offset for x in (near, far))
        return pa.table([pa.array(kept["ids"], id_type), pa.array(n), *(pa.array(x, mask=empty) for x in (near, far, near - far))],
                        ["id", "tokens", "target_loss", "background_loss", "score"])

    id_type = given.select("id").limit(0).toArrow().schema.field("id").type
    fields = {"block": pa.int32(), "chunk": pa.int64(), "losses": pa.binary(), "ids": pa.list_(id_type)}
    questions_schema, answers_schema = (
        pa.schema([(name, fields.get(name, pa.binary())) for name in [*(c.split()[0] for c in columns.split(", ")), "ids"]])
        for columns in (QUESTIONS, ANSWERS)
    )
    return (
        flagged.mapInArrow(asked, f"{QUESTIONS}, ids array<{kind}>")
        .groupBy("block").applyInArrow(answered, f"{ANSWERS}, ids array<{kind}>")
        .groupBy("chunk").applyInArrow(scored, f"id {kind}, tokens long, target_loss double, background_loss double, score double")
    )
