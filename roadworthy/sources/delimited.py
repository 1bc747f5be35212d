"""Headed, delimited text files (tab-separated by default) with exact round trips.

Cells holding the separator, a double quote, a line break or white space at an
edge are quoted with inner quotes doubled; NULL is an empty unquoted cell and '' an empty quoted
cell. Nothing is trimmed, inferred or parsed: every column keeps its text, so
'4,0' and '4.0' or 'KORRAS' and ' KORRAS' stay distinct.

Spark's CSV reader returns NULL for both kinds of empty cell unless told what
an empty quoted cell reads as; the reader marks it with a private-use
sentinel and turns that back into ''. ``multi_line`` (on by default) allows
line breaks inside quoted cells; it reads each file in one task, so the
writer begins a new file after every ``FILE_ROWS`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands for an empty quoted cell while reading: private-use code points
# around a word, which delivered text never holds.
EMPTY_SENTINEL = "\ue000empty\ue001"

# Rows per written file.
FILE_ROWS = 500_000


def quoted_cell(c: Column, sep: str) -> Column:
    """A cell as it stands in the file; see the module's rules."""
    text = c.cast("string")
    special = text.rlike(r"[\r\n]|^\s|\s$") | text.contains(sep) | text.contains('"') | (text == "")
    return F.when(special, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(
        F.coalesce(text, F.lit(""))
    )


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "overwrite", file_rows: int = FILE_ROWS) -> None:
    """Writes ``df`` as headed delimited UTF-8 text files under ``path``; an empty table gives a file without a header."""
    header = sep.join('"' + c.replace('"', '""') + '"' if sep in c or '"' in c else c for c in df.columns)
    line = F.concat_ws(sep, *[quoted_cell(df[c], sep) for c in df.columns])
    # The low 33 bits of this id count the rows of a task, which fill one file after the other.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) % file_rows == 0
    lines = df.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("line"))
    lines.write.mode(mode).option("maxRecordsPerFile", file_rows).text(path)


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t", multi_line: bool = True
) -> DataFrame:
    """Reads headed delimited files with a declared schema: no inference, no trimming."""
    raw = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", EMPTY_SENTINEL)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(EMPTY_SENTINEL), F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return raw.select(*cols)
