"""Language identification in two steps: first the family, then the language within it.

Languages of one family share spellings and are easily confused, so each pair of them gets
a linear support vector machine of its own, as does each pair of families. All work on
counts of hashed three-byte sequences of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Families of common languages by ISO 639-1 code. Those of other languages are learned.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "bg": "slavic", "sr": "slavic",
}
UNKNOWN = "und"
#: Buckets that three-byte sequences are hashed to, as a power of two.
BUCKET_BITS = 13
#: Bytes taken at a time, which bounds memory for long texts.
CHUNK = 1 << 22
#: ASCII letters stay, in lower case; other ASCII characters become spaces.
LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalpha() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def features(text: str) -> np.ndarray:
    """Square roots of hashed three-byte counts, scaled to length one."""
    data = f" {text.lower()} ".encode("utf-8", "replace").translate(LETTERS)
    counts = np.zeros(1 << BUCKET_BITS)
    for at in range(0, len(data) - 2, CHUNK):
        b = np.frombuffer(data[at:at + CHUNK + 2], np.uint8).astype(np.uint32)
        grams = (b[:-2] << 16 | b[1:-1] << 8 | b[2:])
        grams = grams[grams != 0x202020]
        counts += np.bincount(grams * np.uint32(2654435761) >> (32 - BUCKET_BITS), minlength=len(counts))
    length = np.sqrt(counts.sum())
    return np.sqrt(counts) / length if length else counts


def separate(rows: np.ndarray, positive: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights, the last one a constant, of a linear SVM with squared hinge loss.

    Each step solves the least-squares problem of the rows inside the margin; it ends when
    these stay the same. Works on the rows' inner products, so few rows make it fast.
    """
    signs, products = np.where(positive, 1.0, -1.0), (rows @ rows.T).astype(float) + 1
    inside = np.ones(len(rows), bool)
    for _ in range(30):
        part = np.flatnonzero(inside)
        dual = np.zeros(len(rows))
        dual[part] = np.linalg.solve(products[np.ix_(part, part)] + ridge * np.eye(len(part)), signs[part])
        now = signs * (products @ dual) < 1
        if not now.any() or (now == inside).all():
            break
        inside = now
    return np.append(dual.astype(rows.dtype) @ rows, dual.sum())


@dataclass
class Duels:
    """One linear separator for each pair of labels."""

    labels: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> Duels:
        names = sorted(set(labels))
        weights = []
        for a, b in combinations(names, 2):
            mine = np.isin(labels, [a, b])
            weights.append(separate(rows if mine.all() else rows[mine], labels[mine] == a))
        return cls(names, np.array(weights).reshape(len(weights), rows.shape[1] + 1))

    def winner(self, row: np.ndarray) -> tuple[str, float]:
        """The label with the largest sum of pairwise probabilities, and its lowest one."""
        n = len(self.labels)
        if n == 1:
            return self.labels[0], 1.0
        odds = 1 / (1 + np.exp(-4 * (self.weights[:, :-1] @ row + self.weights[:, -1])))
        table = np.ones((n, n))
        table[np.triu_indices(n, 1)] = odds
        table[np.triu_indices(n, 1)[::-1]] = 1 - odds
        best = int(table.sum(1).argmax())
        return self.labels[best], float(table[best].min())


def families_of(rows: np.ndarray, langs: np.ndarray, known: dict[str, str]) -> dict[str, str]:
    """A family for each of the ``langs``. Languages that are not ``known`` join the one whose mean
    features are most like theirs, until there are no more families than languages in the
    largest one, about the square root of all. So the separators of n languages grow as n ** 1.5."""
    names = sorted(set(langs))
    most = max(1, int(np.ceil(np.sqrt(len(names)))))
    groups: dict[str, list[str]] = {}
    for lang in names:
        groups.setdefault(known.get(lang, lang), []).append(lang)
    means = {lang: rows[langs == lang].astype(float).mean(0) for lang in names}
    learned = [family for family, own in groups.items() if not any(lang in known for lang in own)]
    while learned and len(groups) > most:
        middle = {family: np.mean([means[lang] for lang in own], axis=0) for family, own in groups.items()}
        middle = {family: m / max(np.sqrt(m @ m), 1e-12) for family, m in middle.items()}
        alike = [(middle[one] @ middle[two], one, two) for one in learned for two in groups
                 if one != two and len(groups[one]) + len(groups[two]) <= 2 * most]
        if not alike:
            break
        _, one, two = max(alike)
        groups[two] += groups.pop(one)
        learned.remove(one)
    return {lang: family for family, own in groups.items() for lang in own}


@dataclass
class Model:
    families: Duels
    languages: dict[str, Duels]

    def predict(self, text: str) -> tuple[str, float]:
        row = features(text)
        family, sure = self.families.winner(row)
        language, among = self.languages[family].winner(row)
        return language, min(sure, among)


def drawn_texts(labelled: DataFrame, rows_per_language: int) -> DataFrame | None:
    """``text`` and ``lang`` of about ``rows_per_language`` texts of each language, drawn by a
    hash of the text. Copies count as one text, so a large group of them can't fill the
    sample."""
    given = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text"))).withColumn("hash", F.xxhash64("text"))
    sizes = {r["lang"]: r["texts"] for r in given.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).collect()}
    if not sizes:
        return None
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, rows_per_language / n)]), F.col("lang"))
    drawn = given.where(F.shiftrightunsigned("hash", 1) <= share * float(1 << 63))
    return drawn.groupBy("lang", "hash").agg(F.first("text").alias("text")).select("text", "lang")


def train(
    labelled: DataFrame,
    rows_per_language: int = 400,
    text_col: str = "text",
    lang_col: str = "lang",
    families: dict[str, str] = FAMILIES,
) -> Model | None:
    """Fit on about ``rows_per_language`` different texts of each language; None if no
    document has a label and a letter.

    Their features, of fixed size, reach the driver in half precision, not their texts. Languages that
    ``families`` doesn't name are put into families by their likeness.
    """
    drawn = drawn_texts(labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")), rows_per_language)
    if drawn is None:
        return None

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py()).astype("<f2").tobytes() for text in batch.column(0)]
            yield pa.record_batch([pa.array(rows, pa.binary()), batch.column(1)], ["row", "lang"])

    found = drawn.mapInArrow(described, "row binary, lang string").toArrow()
    if not found.num_rows:
        return None
    rows = np.empty((found.num_rows, 1 << BUCKET_BITS), "<f4")
    for row, packed in zip(rows, found.column("row")):
        row[:] = np.frombuffer(packed.as_buffer(), "<f2")
    langs = np.array(found.column("lang").to_pylist(), dtype=object)
    del found
    found_in = families_of(rows, langs, families)
    family = np.array([found_in[lang] for lang in langs], dtype=object)
    return Model(Duels.fit(rows, family),
                 {f: Duels.fit(rows[family == f], langs[family == f]) for f in set(family)})


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language_of(spark: SparkSession, model: Model | None, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1, the confidence of the least certain
    decision) for a column of whole texts.

    A text that is null or has no letter is ``und`` with score 0, as is every text without a
    model. A score below one half means that no language wins against all others.
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        found = [(UNKNOWN, 0.0) if text is None else shared.value.predict(text) for text in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    # Otherwise Spark runs it once for a filter on the result and again for the result.
    return predicted.asNondeterministic()(F.when(has_letter(text), text))
