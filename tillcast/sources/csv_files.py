"""A reader for CSV files with potentially inconsistent headers, and a writer for well-formed CSV.

A leading byte order mark is stripped, lines end in LF or CRLF, and empty lines are skipped. The first line is
the header and each subsequent line is one record. A record is malformed if it has an unclosed quote or its
field count differs from that of its own file's header.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.csv_text import quotes_closed, split_fields
from tillcast.operators.columns import with_column_no_pushdown
from tillcast.scratch import materialize
from tillcast.sources import files
from tillcast.sources.partitioned import PartitionedTable

LARGE_FILE_BYTES = 1 << 20

# Unicode reserves these two code points, so they can serve as placeholders to disable CSV syntax options.
NONCHARACTERS = ("\uffff", "\ufffe")


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _with_header(contents: DataFrame) -> DataFrame:
    """Strip the byte order mark from ``content`` and add the parsed ``header``."""
    content = F.col("content")
    text = F.when(content.startswith("\ufeff"), F.substr(content, F.lit(2))).otherwise(
        content
    )
    first_line = _strip_carriage_return(
        F.regexp_extract(content, r"\A(?:\r?\n)*+([^\n]*+)", 1)
    )
    header_df = with_column_no_pushdown(
        contents.withColumn("content", text), "header", F.nullif(first_line, F.lit(""))
    )
    return header_df.withColumn("header", split_fields(F.col("header")))


def _non_empty_lines(text_col: str) -> Column:
    return F.array_remove(F.split(text_col, r"\r?\n|\r\z"), "")


def _explode_lines(contents: DataFrame) -> DataFrame:
    lines = F.posexplode(_non_empty_lines("content")).alias("line_no", "line")
    return (
        _with_header(contents)
        .select("object_key", "header", lines)
        .filter(F.col("line_no") > 0)
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    records = with_column_no_pushdown(lines, "fields", split_fields(F.col("line")))
    return records.withColumn(
        "is_broken",
        (F.size("fields") != F.size("header")) | ~quotes_closed(F.col("line")),
    )


@dataclass(frozen=True)
class CsvFiles:
    """The parsed headers and records of a set of CSV files.

    ``headers`` has one row per file: ``object_key`` and ``header``, an array that is null for an empty file.
    ``records`` has one row per record: those two columns plus ``line``, ``fields`` and ``is_broken``.
    """

    headers: DataFrame
    records: DataFrame

    @classmethod
    def from_contents(
        cls, contents: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
    ) -> "CsvFiles":
        """Parse files given as rows of ``object_key`` and ``content``. Records also include ``line_no``.

        Small files are parsed without a shuffle. Lines from large files are first repartitioned across the cluster.
        """
        is_large = F.octet_length("content") > large_file_bytes
        large_file_lines = _explode_lines(contents.filter(is_large)).repartition(
            "object_key", "line_no"
        )
        lines = _explode_lines(contents.filter(~is_large)).unionByName(large_file_lines)
        return cls(
            _with_header(contents).select("object_key", "header"), _parse_records(lines)
        )

    @classmethod
    def from_listing(
        cls, listing: DataFrame, root: str, block_bytes: int = files.BLOCK_BYTES
    ) -> "CsvFiles":
        """Read the files in a listing of ``root``. Headers also include ``size_bytes`` and ``modified_ns``.

        Each header is read from the start of its file and attached to every block of that file's lines.
        """
        first_lines = materialize(files.read_first_lines(listing, root), "headers")
        header_columns = F.col("name").alias("object_key"), split_fields(
            F.col("line")
        ).alias("header")
        blocks = files.read_bodies(first_lines, root, block_bytes).select(
            *header_columns, "text"
        )
        lines = blocks.select(
            "object_key", "header", F.explode(_non_empty_lines("text")).alias("line")
        )
        return cls(
            first_lines.select(*header_columns, "size_bytes", "modified_ns"),
            _parse_records(lines),
        )

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        root: str,
        folders: Sequence[str],
        block_bytes: int = files.BLOCK_BYTES,
    ) -> "CsvFiles":
        """Read all files under the given ``folders`` of ``root``. Object keys are relative to ``root``."""
        return cls.from_listing(
            files.list_files(spark, root, folders), root, block_bytes
        )


class CsvTable(PartitionedTable):
    """A partitioned table of CSV files with headers. Values are quoted only when necessary and never trimmed."""

    def _scan(self, paths: list[str]) -> DataFrame:
        options = {
            "header": True,
            "escape": '"',
            "multiLine": True,
            "enforceSchema": False,
            "basePath": self.root,
        }
        return self.spark.read.schema(self.schema).options(**options).csv(paths)

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        verbatim_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "comment": NONCHARACTERS[0],
        }
        writer.options(header=True, escape='"', emptyValue="", **verbatim_options).csv(
            path
        )
