"""Read and write CSV with a header. Nulls are empty fields; strings, timestamps and 64-bit IDs round-trip exactly.

Spark's built-in reader either splits files and breaks on quoted newlines, or reads each file in a single task and
infers one line separator for the whole file. This reader always splits files into lines. A record ends at an unquoted
LF or CRLF, detected from the running quote count, so only the lines of multiline records need to be reassembled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    format_string,
    get,
    inline,
    isnotnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from shopreach.functions.parsing import parse_strict
from shopreach.schemas import BIGINT, TEXT, TIMESTAMP
from shopreach.sources.compression import GZIP_WRITE_OPTIONS
from shopreach.sources.scratch import ScratchFolder

DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Number of low bits in monotonically_increasing_id() that hold the row index within a partition.
_ROW_BITS = 33

_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",\n][^,\n]*+|),'
_RECORD_PATTERN = r'\G((?:[^"\n]++|"[^"]*+"?)*+)(?:\n|\z)'
_BLANK_LINES = ("", "\r")

# Column names by position, or a function that derives them from the header.
Columns = Sequence[str] | Callable[[list[str]], Sequence[str]]


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(
    source: str, actual_columns: Sequence[str], required_columns: Iterable[str]
) -> None:
    """Raise an error naming the source and all missing columns if any required column is absent."""
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise MissingColumnError(
            f"{source} lacks the column(s) {', '.join(missing)}; it has {', '.join(actual_columns)}"
        )


def _raise_malformed_record(reason: str, record: Column) -> Column:
    message = format_string(
        f"MALFORMED CSV in %s, {reason}: %s", col("file"), left(record, lit(200))
    )
    return raise_error(message)


def _split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Fail on misplaced quotes, which may have merged several records."""
    stripped = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )

    def unquote_field(field: Column) -> Column:
        inner = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), inner).otherwise(field)

    raw_fields = regexp_extract_all(concat(stripped, lit(",")), lit(_FIELD_PATTERN), 1)
    return (
        when(~record.contains('"'), F.split(stripped, ","))
        .when(
            array_join(raw_fields, ",") == stripped,
            transform(raw_fields, unquote_field),
        )
        .otherwise(_raise_malformed_record("a quote is out of place", record))
    )


def _fields_to_columns(
    records: DataFrame,
    names: Sequence[str],
    schema: StructType | None,
    *extra_cols: Column,
) -> DataFrame:
    """Expand ``fields`` into string columns. Given a ``schema``, apply its types and validate the field count."""
    fields = col("fields")
    if schema is not None:
        field_count_error = _raise_malformed_record(
            f"{len(names)} fields were expected", array_join(fields, ",")
        )
        fields = when(size(fields) == len(names), fields).otherwise(field_count_error)
    raw_df = records.withColumns(
        {f"_{i}": nullif(get(fields, i), lit("")) for i in range(len(names))}
    )
    column_types = {field.name: field.dataType for field in schema or []}
    parsed_cols = (
        parse_strict(f"_{i}", column_types.get(name, TEXT), name).alias(name)
        for i, name in enumerate(names)
    )
    return raw_df.select(*parsed_cols, *extra_cols)


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)


def with_file_and_split(lines: DataFrame) -> DataFrame:
    """Tag each line from an LF-separated text source with its ``file`` path and input ``split`` offset."""
    return lines.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF("file", "split", "line")


def _pin_partitions(rows: DataFrame) -> DataFrame:
    """Keep partitioning stable across queries. Otherwise each query splits the files by the current cluster size."""
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.javaRDD(), rows._jdf.schema()),
        spark,
    )


def _get_common_header(splits: DataFrame) -> list[str]:
    headers = (
        splits.filter(isnotnull("header_line"))
        .select(_split_fields(col("header_line")))
        .distinct()
        .take(2)
    )
    if len(headers) > 1:
        raise MissingColumnError(
            f"the files have different headers: {' and '.join(str(row[0]) for row in headers)}"
        )
    return headers[0][0] if headers else []


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return one row per split, with its global line offset (``shift``) and its file's ``header`` line number.

    A line with an odd quote count opens or closes a quoted field. ``spans`` pairs each opening and closing line.
    """
    row, line = col("row"), col("line")
    has_odd_quotes = (
        octet_length(line) - octet_length(replace(line, lit('"')))
    ) % 2 == 1
    nonblank_row = when(~line.isin(*_BLANK_LINES), row)
    split_stats = lines.groupBy("file", "split").agg(
        count("*").alias("lines"),
        F.min(row).alias("first"),
        F.min(nonblank_row).alias("first_filled"),
        min_by(line, nonblank_row).alias("first_line"),
        sort_array(collect_list(when(has_odd_quotes, row))).alias("odd"),
    )

    # These windows process one row per split, not one per record.
    asc_window, desc_window = (
        Window.partitionBy("file").orderBy(order)
        for order in (asc("split"), desc("split"))
    )
    line_offset = (
        F.sum("lines").over(Window.orderBy("file", "split"))
        - col("lines")
        - col("first")
    )
    first_nonblank, first_odd_quote = (
        col(name) + col("shift") for name in ("first_filled", "first_odd")
    )
    split_offsets = (
        split_stats.withColumns({"odd": size("odd"), "first_odd": get("odd", 0)})
        .withColumn("shift", line_offset)
        .select(
            "file",
            "split",
            "shift",
            F.min(first_nonblank).over(asc_window).alias("header"),
            (F.sum("odd").over(asc_window) - col("odd")).alias("odd_before"),
            F.min(first_odd_quote)
            .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("next_odd"),
        )
    )

    def build_span(odd_quote_row: Column, index: Column) -> Column:
        start = odd_quote_row + col("shift")
        end = coalesce(get("odd", index + 1) + col("shift"), "next_odd", start)
        return when(
            (col("odd_before") + index) % 2 == 0,
            struct(start.alias("start"), end.alias("end")),
        )

    header_line = when(first_nonblank == col("header"), col("first_line")).alias(
        "header_line"
    )
    spans = array_compact(transform("odd", build_span)).alias("spans")
    return split_stats.join(split_offsets, ["file", "split"]).select(
        "file", "split", "shift", "header", header_line, spans
    )


def _parse_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Return each record's ``file``, starting line ``number`` and ``fields``, skipping headers and blank lines."""
    numbered = lines.join(splits.drop("spans"), ["file", "split"]).withColumn(
        "number", col("row") + col("shift")
    )
    span_lines = splits.select(inline("spans")).select(
        "start", explode(sequence("start", "end")).alias("number")
    )
    sorted_lines = sort_array(collect_list(struct("number", "line")))["line"]
    multiline = (
        numbered.join(span_lines, "number")
        .groupBy("file", "header", "start")
        .agg(array_join(sorted_lines, "\n"))
    )
    records = (
        numbered.join(span_lines, "number", "left_anti")
        .select("file", "header", "number", "line")
        .union(multiline)
    )

    line = col("line")
    header_check = when(
        line.rlike(r"(?s)\r[^\n]"),
        _raise_malformed_record("lines must end in LF or CRLF", line),
    ).otherwise(False)
    is_data_row = when(col("number") == col("header"), header_check).otherwise(
        ~line.isin(*_BLANK_LINES)
    )
    return records.filter(is_data_row).select(
        "file", "number", _split_fields(line).alias("fields")
    )


def parse_lines(
    lines: DataFrame,
    schema: StructType | None = None,
    columns: Columns = list,
    order: str | None = None,
    file: str | None = None,
    scratch: ScratchFolder | None = None,
) -> DataFrame:
    """Parse complete files from :func:`with_file_and_split` and materialize them in ``scratch``. See :func:`read_csv`.

    The lines are rescanned rather than copied, so they must come directly from files that do not change.
    """
    lines = _pin_partitions(lines.withColumn("row", _row_index_in_partition()))
    with ScratchFolder(lines.sparkSession) as temp_scratch:
        splits = temp_scratch.save(_summarize_splits(lines))
        names = columns(_get_common_header(splits)) if callable(columns) else columns
        if not names:
            return lines.sparkSession.range(0).select()
        metadata_sources = {order: "number", file: "file"}
        extra_cols = [
            col(source).alias(name)
            for name, source in metadata_sources.items()
            if name and name not in names
        ]
        parsed_df = _fields_to_columns(
            _parse_records(lines, splits), names, schema, *extra_cols
        )
        return (scratch or ScratchFolder(lines.sparkSession)).save(
            parsed_df, compact=True
        )


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    columns: Columns = list,
    order: str | None = None,
    file: str | None = None,
    scratch: ScratchFolder | None = None,
) -> DataFrame:
    """Read CSV files or folders. Column names come from ``columns``, which defaults to the files' common header.

    Without a ``schema``, all columns are strings, missing fields are null and extra fields are ignored. With one, the
    columns it lists are parsed to their types, and an invalid value or a wrong field count fails the read.
    ``order`` names a row order column (by file name, then position in the file) and ``file`` names a source file
    column. Each is added only if the input has no column of that name.
    """
    lines = spark.read.text(
        paths if isinstance(paths, str) else list(paths), lineSep="\n"
    )
    return parse_lines(
        with_file_and_split(lines), schema, columns, order, file, scratch
    )


def parse_whole_files(files: DataFrame, header: Sequence[str]) -> DataFrame:
    """Parse rows that each hold a whole CSV file into string columns. Needs no shuffle, so it supports streaming."""
    content = regexp_replace("value", r"\A\uFEFF", "")
    records = F.filter(
        regexp_extract_all(content, lit(_RECORD_PATTERN), 1),
        lambda record: ~record.isin(*_BLANK_LINES),
    )
    indexed_df = files.select(
        col("_metadata.file_path").alias("file"),
        posexplode(records).alias("place", "line"),
    )
    line = col("line")
    header_check = when(_split_fields(line) == lit(list(header)), False).otherwise(
        _raise_malformed_record("the header is wrong", line)
    )
    rows = indexed_df.filter(when(col("place") == 0, header_check).otherwise(True))
    return _fields_to_columns(
        rows.withColumn("fields", _split_fields(line)), header, None
    )


def with_file_order(
    rows: DataFrame, column_name: str, scratch: ScratchFolder
) -> DataFrame:
    """Add a row order column, by file name and then position in the file, to rows read directly from files."""
    split = struct("_metadata.file_path", "_metadata.file_block_start")
    indexed_df = scratch.save(
        rows.withColumns({"_split": split, "_row": _row_index_in_partition()})
    )
    splits = (
        indexed_df.select("_split")
        .distinct()
        .withColumn("_rank", row_number().over(Window.orderBy("_split")))
    )
    order = shiftleft(col("_rank").cast(BIGINT), _ROW_BITS) + col("_row")
    return indexed_df.join(splits, "_split").select(
        *(indexed_df[f"`{column}`"] for column in rows.columns),
        order.alias(column_name),
    )


def write_csv(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compressed: bool = False,
) -> None:
    """Write CSV files with headers to a new folder, using gzip if ``compressed`` is set."""
    timestamp_casts = {
        field.name: col(field.name).cast(TEXT)
        for field in rows.schema
        if field.dataType == TIMESTAMP
    }
    options = DIALECT | GZIP_WRITE_OPTIONS if compressed else DIALECT
    rows.withColumns(timestamp_casts).write.options(**options).partitionBy(
        *partition_by
    ).csv(path)
