"""Parser for word count dumps from other collections: one number per book, separated by blank lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, replace, split, trim

from flyleaf.functions.text import parse_unsigned_int


def parse_length_dumps(files: DataFrame) -> DataFrame:
    """Parse files ``(path, content)`` into one row ``(path, entry, n_words)`` per non-empty entry.

    Entries are delimited by a blank CRLF line or a comma; a single CRLF is a line wrap within an entry.
    ``n_words`` is null if the entry is not an unsigned integer.
    """
    comma_separated = replace(
        replace("content", lit("\r\n\r\n"), lit(",")), lit("\r\n")
    )
    return (
        files.select("path", explode(split(comma_separated, ",")).alias("entry"))
        .withColumn("entry", trim("entry"))
        .filter("entry != ''")
        .withColumn("n_words", parse_unsigned_int(col("entry")).cast("long"))
    )
