"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before it kept, and the data
folder. Its result is written as Parquet and read again as the next stage's documents. All
stages but the last return the columns of ``documents``. A table without rows passes through
every stage as such.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm import boilerplate, language, mixing, packing, simhash
from tallyho.llm.tokens import tokenizer_file
from tallyho.plans.tables import read_table
from tallyho.session import fresh_path
from tallyho.sources.files import commit_output, path_exists


def with_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that wins against all others, which also fills a missing ``lang``.

    Null texts and texts without letters go. Repeated rows are all kept. In a corpus without any
    label no language can be learned, so all documents with a letter stay as they are.
    """
    model = language.train(docs)
    if model is None:
        return docs.where(language.has_letter(F.col("text")))
    found = language.language_of(spark, model, F.col("text"))
    return (
        docs.withColumn("__found", found)
        .where((F.col("__found.lang_pred") != language.UNKNOWN) & (F.col("__found.score") >= 0.5))
        .withColumn("lang", F.coalesce("lang", "__found.lang_pred")).drop("__found")
    )


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more sources share. Null texts and repeated rows
    stay; a null source counts as none."""
    return boilerplate.remove_shared_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most three bits. Repeated rows
    count as one document, and texts without a word, null ones included, as equal."""
    return simhash.keep_one_of_each(docs, words=3, max_bits=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, laid out so that sources take turns at tempered weights. A null source is a
    source of its own; repeated rows are all kept."""
    return mixing.mixed_layout(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences. Sorted by ``file``, ``row`` and ``start``, they follow the mixture. A null
    text makes a sequence of the closing id alone; repeated rows are packed once each."""
    placed = docs.withColumns({
        "file": F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1), "row": F.monotonically_increasing_id(),
    })
    return packing.pack(placed, tokenizer_file(), carry=("file", "row"))


STAGES = [
    ("language", with_a_language),
    ("shared lines", without_shared_lines),
    ("near duplicates", without_near_duplicates),
    ("source mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder; the packed sequences.

    Each stage's result goes to a folder of its own in ``output_dir``, by default a new one under
    the session's shared folder. A run that was stopped goes on after the last stage that
    finished, if it is given the same ``output_dir``.
    """
    output_dir = output_dir or fresh_path(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{output_dir}/{number}-{name.replace(' ', '-')}"
        if not path_exists(spark, path):
            commit_output(spark, path, stage(spark, docs, data_dir).write.parquet)
        docs = spark.read.parquet(path)
    return docs
