"""The labelled sentiment file: `<id>;<label>;<text>` lines.

Each line splits at its first two `;` only, so the text keeps any further `;`.
Lines without a numeric label or without text are dropped, which also drops
headers (however often they recur) and blank lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.functions.text import escape_java_regex

LABEL_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ID_FORM = r"^[+-]?[0-9]+$"


def parse_labelled(lines: DataFrame, line_col: str = "line", sep: str = ";") -> DataFrame:
    """`(line_no, id, label, text)` from a table of raw lines.

    `lines` carries `line_no` (the line's position) and the raw line.
    """
    parts = F.split(F.col(line_col), escape_java_regex(sep), 3)
    raw_id = F.get(parts, 0)
    raw_label = F.get(parts, 1)
    text = F.get(parts, 2)
    return (
        lines.select(
            "line_no",
            F.when(raw_id.rlike(ID_FORM), raw_id.try_cast("bigint")).alias("id"),
            F.when(raw_label.rlike(LABEL_FORM), raw_label.try_cast("double")).alias("label"),
            text.alias("text"),
        )
        .where(F.col("label").isNotNull() & F.col("text").isNotNull() & (F.col("text") != ""))
    )


def read_labelled_text(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Parse a labelled text file.

    `line_no` increases with the position of the line in the scan; it comes
    from the scan's partitions, so no single task numbers all lines.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("line_no"),
    )
    return parse_labelled(raw, sep=sep)
