"""Plain-text corpus reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of a text file, or of every file in a folder: ``(text)``.

    Lines end only at line breaks (LF, CR or CRLF); form feed, vertical tab and
    no-break space stay inside the line, and nothing is trimmed. Large files are
    split across tasks by ``spark.sql.files.maxPartitionBytes``.
    """
    return spark.read.text(path).select(F.col("value").alias("text"))
