"""Removing passages that occur earlier in the corpus, by relative Lempel-Ziv parsing.

A document is parsed against the text before it: a factor is a stretch of words copied from
one earlier place. Factors of at least a window's length are repeated passages.

The earlier text is too large for one index, so it is dealt into reference blocks by content.
Each window of words goes to the block that the smallest hash among its shorter word groups
names. Equal windows therefore meet in one block wherever they stand, and neighbouring windows
mostly go to the same one. A factor may end where a document's windows change
blocks; as windows overlap, those that cross the border are looked up in the next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.word_hashes import WordHashes, joined

#: Bytes of text that one task parses together, and on average the bytes whose windows a block holds.
CHUNK_BYTES, BLOCK_BYTES = 12 << 20, 16 << 20
#: A stretch of windows: its document, the first one's place, and how many there are.
STRETCH = np.dtype([("id", "<i8"), ("text_key", "<i4"), ("start", "<i4"), ("windows", "<i4")])


def over_stretches(values: np.ndarray, length: int, combine) -> np.ndarray:
    """``combine`` over each ``length`` neighbouring values, in steps that double: each combines
    two shorter stretches, the second of which starts where the first one ends."""
    whole, width, done, at = values, 1, None, 0
    while True:
        if length & width:
            done = whole if done is None else combine(done[:len(whole) - at], whole[at:])
            at += width
        if 2 * width > length:
            return done[:len(values) - length + 1]
        whole = combine(whole[:-width], whole[width:])
        width *= 2


def window_hashes(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each ``window`` neighbouring words, and the smallest hash of the word groups of
    two fifths its length in it."""
    group = max(1, window * 2 // 5)
    groups = over_stretches(words, group, joined)
    return over_stretches(words, window, joined), over_stretches(groups, window - group + 1, np.minimum)


def stretches(docs: np.ndarray, starts: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of neighbouring windows begin, and how many each has. ``breaks`` begins more."""
    new = np.ones(len(starts), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1) | breaks[1:]
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(starts)))


def earlier(hashes: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For windows in the order of documents and places: the first one with the same hash, and
    whether that one stands at another place, which then is an earlier one."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.append(True, ranked[1:] != ranked[:-1])[:len(order)]
    first = np.empty(len(order), np.int64)
    first[order] = order[new][np.cumsum(new) - 1]
    return first, (doc[first] != doc) | (start[first] != start)


def stretches(ids: np.ndarray, text_keys: np.ndarray, doc: np.ndarray, start: np.ndarray, breaks: np.ndarray | None = None) -> np.ndarray:
    """Runs of neighbouring windows of one document; ``breaks`` marks windows that begin another."""
    new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1))[:len(doc)]
    begin = np.flatnonzero(new if breaks is None else new | breaks)
    out = np.empty(len(begin), STRETCH)
    out["id"], out["text_key"], out["start"] = ids[doc[begin]], text_keys[doc[begin]], start[begin]
    out["windows"] = np.diff(np.append(begin, len(doc)))
    return out


def parsed_chunk(rows: dict[tuple[int, int], bytes], known: WordHashes, window: int, blocks: int) -> Iterator[tuple]:
    """``block``, ``hashes`` and ``places`` (stretches) of the windows of some documents, given
    by id and a key of their text.

    Windows that occur earlier in the chunk are repeated whatever other chunks hold. They are
    given without hashes, so a passage that a third of all documents share is sent once a chunk.
    """
    names, found = sorted(rows), []
    for doc, name in enumerate(names):
        words = rows[name].split()
        if len(words) >= window:
            hashes, route = window_hashes(known.of(words), window)
            block = (route % np.uint64(blocks)).astype("<i4")
            found.append((hashes, block, np.full(len(hashes), doc, "<i4"), np.arange(len(hashes), dtype="<i4")))
    if not found:
        return
    hashes, block, doc, start = (np.concatenate(parts) for parts in zip(*found))
    del found
    ids, text_keys = np.array([n[0] for n in names], "<i8"), np.array([n[1] for n in names], "<i4")
    repeated = earlier(hashes, doc, start)[1]
    if repeated.any():
        yield int(ids[0] % blocks), None, stretches(ids, text_keys, doc[repeated], start[repeated]).tobytes()
    sent = np.flatnonzero(~repeated)
    sent = sent[np.argsort(block[sent], kind="stable")]
    ends = np.flatnonzero(np.append(np.diff(block[sent]) != 0, True)) + 1
    for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
        own = sent[a:b]
        yield int(block[own[0]]), hashes[own].tobytes(), stretches(ids, text_keys, doc[own], start[own]).tobytes()


def factors(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Parse a block's stretches against the earlier ones: the stretches of windows that are
    copied, each as far as it follows one earlier place."""
    order = np.lexsort((places["start"], places["text_key"], places["id"]))
    begins = (np.cumsum(places["windows"]) - places["windows"])[order]
    places = places[order]
    within = np.arange(len(hashes)) - np.repeat(np.cumsum(places["windows"]) - places["windows"], places["windows"])
    hashes = hashes[np.repeat(begins, places["windows"]) + within]
    start = (np.repeat(places["start"], places["windows"]) + within).astype("<i4")
    ids, text_keys = places["id"], places["text_key"]
    new = np.append(True, (ids[1:] != ids[:-1]) | (text_keys[1:] != text_keys[:-1]))[:len(ids)]
    doc = np.repeat(np.cumsum(new) - 1, places["windows"])
    first, repeated = earlier(hashes, doc, start)
    doc_of, start_of = doc[first[repeated]], start[first[repeated]]
    moved = np.append(True, (doc_of[1:] != doc_of[:-1]) | (start_of[1:] != start_of[:-1] + 1))[:len(doc_of)]
    return stretches(ids[new], text_keys[new], doc[repeated], start[repeated], moved)


def repeated_stretches(docs: DataFrame, window: int) -> DataFrame:
    """``id``, ``text_key``, ``start`` and ``windows`` of the factors of ``docs`` (``id``, ``text_key``, ``text``)."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rows, held = WordHashes(), {}, 0
        for batch in batches:
            for key, text_key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                rows[key, text_key] = text.as_buffer().to_pybytes() if text.is_valid else b""
                held += len(rows[key, text_key])
                if held >= CHUNK_BYTES:
                    yield from sent(parsed_chunk(rows, known, window, blocks))
                    rows, held = {}, 0
        yield from sent(parsed_chunk(rows, known, window, blocks))

    def sent(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        for block, hashes, places in found:
            yield pa.record_batch([pa.array([block], pa.int32()), pa.array([hashes], pa.binary()), pa.array([places], pa.binary())],
                                  ["block", "hashes", "places"])

    def parsed(table: pa.Table) -> pa.Table:
        hashes, places, found = [], [], [np.empty(0, STRETCH)]
        for own, where in zip(table.column("hashes"), table.column("places")):
            stretch = np.frombuffer(where.as_buffer(), STRETCH)
            if own.is_valid:
                hashes.append(np.frombuffer(own.as_buffer(), np.uint64))
                places.append(stretch)
            else:
                found.append(stretch)
        if hashes:
            found.append(factors(np.concatenate(hashes), np.concatenate(places)))
        found = np.concatenate(found)
        return pa.table({name: np.ascontiguousarray(found[name]) for name in STRETCH.names})

    return (
        docs.mapInArrow(dealt, "block int, hashes binary, places binary")
        .groupBy("block").applyInArrow(parsed, "id long, text_key int, start int, windows int")
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and ``text`` (the words left, joined by one space) of each
    document, without the words of passages that occur earlier in the corpus.

    Words are separated by ASCII white space. A word goes if it lies in ``window`` neighbouring words
    of its document that also stand, in the same order, in a document of smaller id or further up in
    the same one; what else is removed makes no difference. Null and empty texts have no words.
    Repeated rows count as one document and are returned once each. Different texts that share an
    id, or have none, are documents of their own, ordered by a hash of their text; a null id is
    smaller than others.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    named = docs.select(
        F.col(id_col).alias("own_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
        F.hash(text_col).alias("text_key"), F.col(text_col).alias("text"),
    )
    gone = repeated_stretches(named.select("id", "text_key", "text"), window).groupBy("id", "text_key").agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, texts = [], [], []
            for text, starts, windows in zip(*batch.columns[1:]):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                depth = np.zeros(len(words) + 1, np.int32)
                if starts.is_valid:
                    begin = starts.values.to_numpy()
                    np.add.at(depth, begin, 1)
                    np.add.at(depth, begin + windows.values.to_numpy() + window - 1, -1)
                keep = np.cumsum(depth[:-1]) == 0
                sizes.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                texts.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "text"])

    return (
        named.join(gone, ["id", "text_key"], "left").select("own_id", "text", "starts", "windows")
        .mapInArrow(left, f"id {id_type}, n_words long, n_removed long, text string")
    )
