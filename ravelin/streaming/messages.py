"""Raw edit messages to typed edit records, with unparseable lines kept in a dead-letter output.

Line format, one edit per line (the shape of a wiki change feed):

    [[<page>]] <flags> <diff url> * <user> * (<signed byte change>) <message>

`flags` is any of N (new page), M (minor), B (bot), ! (unpatrolled). A line that does not match,
or whose byte change does not fit an int, goes to the dead letter with its raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ravelin.streaming.common import drain, write_batch

MESSAGE_PATTERN = r"^\[\[(.+?)\]\] ([NMB!]*) (\S+) \* (.+?) \* \(([+-][0-9]+)\) ?(.*)$"


def _group(line: Column, i: int) -> Column:
    return F.regexp_extract(line, MESSAGE_PATTERN, i)


def parse_messages(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed fields and `_ok`; other columns (channel, times) are carried along."""
    line = F.col(line_col)
    matched = line.rlike(MESSAGE_PATTERN)
    flags = _group(line, 2)
    change = _group(line, 5).try_cast("int")
    return df.select(
        "*",
        F.when(matched, _group(line, 1)).alias("wikipage"),
        F.when(matched, _group(line, 3)).alias("diffurl"),
        F.when(matched, _group(line, 4)).alias("username"),
        F.when(matched, change).alias("bytechange"),
        F.when(matched, _group(line, 6)).alias("commitmessage"),
        F.when(matched, flags.contains("N")).alias("isnew"),
        F.when(matched, flags.contains("M")).alias("isminor"),
        F.when(matched, flags.contains("B")).alias("isbot"),
        F.when(matched, flags.contains("!")).alias("isunpatrolled"),
        (line.isNotNull() & matched & change.isNotNull()).alias("_ok"),
    )


def dead_letter_writer(parsed_path: str, dead_path: str, line_col: str = "line"):
    """foreachBatch writer: parsed records to one output, raw failing lines to the other."""

    def write(batch: DataFrame, batch_id: int) -> None:
        p = parse_messages(batch, line_col).persist()
        write_batch(p.where(F.col("_ok")).drop("_ok", line_col), batch_id, parsed_path)
        write_batch(p.where(~F.col("_ok")).select(*batch.columns), batch_id, dead_path)
        p.unpersist()

    return write


def run_message_parser(stream: DataFrame, parsed_path: str, dead_path: str, checkpoint: str, available_now=True):
    return drain(stream.writeStream.foreachBatch(dead_letter_writer(parsed_path, dead_path)), checkpoint, available_now)
