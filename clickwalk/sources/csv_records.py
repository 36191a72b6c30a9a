"""A distributed reader for multiline CSV files of any size that accounts for every input line.

Spark's reader processes each multiline file in a single task, applies one header to all files, and silently loses
records after a stray quote. This reader splits files across tasks by line, then reassembles each *span* (the lines of
a multiline quoted record). Records are parsed with Spark's CSV parser and mapped to columns by their file's header.

Two stray quotes also look like a span, so before a span is merged, its lines are checked for standalone records.
Any found are returned separately, and the line with the opening quote is reported along with their count.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwalk.errors import ConservationError, SchemaError
from clickwalk.functions.text import first_match
from clickwalk.operators import sequences as seq
from clickwalk.operators.sequences import OrderedGroups
from clickwalk.operators.skew import skew_safe_join, materialize_for_skew_check
from clickwalk.sinks.scratch import materialize, scratch_scope
from clickwalk.sources.schemas import Schema

# Bucket size for the range join of lines to spans. Keeps the join cheap for both long spans and many short ones.
_LINES_PER_BUCKET = 64
# Appended as an extra field to mark the end of a record, even if its trailing fields are empty.
_END_SENTINEL = "\x1eend of record\x1e"
# Matches an unclosed quoted field. Possessive quantifiers keep matching linear and avoid stack overflows.
_OPEN_QUOTE_PATTERN = '"(?:[^"]++|"")*+'


@dataclass(frozen=True)
class CsvLayout:
    """The schema and format of a CSV source. A header such as "Pages Viewed" maps to the column ``pages_viewed``.

    Attributes:
        landmark: A column name and a regex its values match, used to distinguish records from lines of free text.
        optional: Columns of ``schema`` that may be missing from a file, in which case they are null.
    """

    schema: Schema
    landmark: tuple[str, str]
    separator: str = ","
    optional: Collection[str] = ()

    def _quoting(self, text: Column, last_field_pattern: str) -> Column:
        """Check that quoting follows RFC 4180, except that unquoted fields may contain quotes."""
        separator = re.escape(self.separator)
        field_pattern = rf'(?:{_OPEN_QUOTE_PATTERN}"|(?!")[^{separator}\r\n]*+)'
        return text.rlike(
            rf"^(?:{field_pattern}{separator})*+{last_field_pattern or field_pattern}\r?\z"
        )

    def ends_in_quotes(self, text: Column) -> Column:
        """Check whether ``text``, parsed from the start of a record, ends inside a quoted field."""
        return text.contains('"') & self._quoting(text, _OPEN_QUOTE_PATTERN)

    def is_complete(self, text: Column) -> Column:
        """Check whether ``text`` is a syntactically complete record."""
        return self._quoting(text, "")

    def values(self, record: Column, num_fields: int) -> Column:
        """Parse the first ``num_fields`` fields of a record into a struct of strings. Empty fields become null."""
        # Prepend a dummy field because the parser strips a byte order mark from the first one. Override
        # charToEscapeQuoteEscaping because the parser otherwise drops a NUL that follows a quote.
        schema_ddl = ", ".join(f"value_{i} string" for i in range(num_fields + 1))
        options = {
            "sep": self.separator,
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "lineSep": "\n",
        }
        return F.from_csv(
            F.concat(F.lit(f"-{self.separator}"), record), schema_ddl, options
        )


@dataclass(frozen=True)
class CsvRecords:
    """Parsed CSV records and the number of ``files`` they were read from.

    Attributes:
        rows: One row per record, with its ``file_path``, 1-based starting ``line``, and a ``position`` that
            increases across all files. Valid records have the declared columns. Malformed records have only a
            ``fault`` and their raw text in ``unparsed``; for a stray quote, ``swallowed`` counts the records
            that would have been merged into it. Blank lines and headers are excluded.
    """

    rows: DataFrame
    files: int

    def require_sound(self) -> DataFrame:
        """Return the rows, or raise a :class:`SchemaError` identifying the first malformed record."""
        first_error = F.min(F.struct("position", "file_path", "line", "fault"))
        error, count = (
            self.rows.where(F.col("fault").isNotNull())
            .agg(first_error, F.count("*"))
            .first()
        )
        if error:
            raise SchemaError(
                f"{unquote(error.file_path)} has {error.fault} in line {error.line} (1 of {count})"
            )
        return self.rows


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add a per-file ``line`` number and a global ``position``, both contiguous regardless of how files are split."""
    split_key = ["file_path", "file_block_start"]
    text = F.col("text")
    row_id = F.col("row")
    lines = materialize(
        text_df.select(
            *(f"_metadata.{name}" for name in split_key),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("text"),
        )
    )

    def compute_offset(window: Window) -> Column:
        return (
            F.sum("lines").over(window.orderBy(*split_key))
            - F.col("lines")
            - F.col("first_row")
        )

    # These windows only process one row per input split.
    file_window = Window.partitionBy("file_path")
    non_blank_id = F.when(~text.isin("", "\r"), row_id)
    offsets = materialize(
        lines.groupBy(*split_key)
        .agg(
            F.count("*").alias("lines"),
            F.min(row_id).alias("first_row"),
            F.min(non_blank_id).alias("first_filled"),
        )
        .withColumns(
            {
                "to_position": compute_offset(Window.partitionBy()),
                "to_line": compute_offset(file_window) + 1,
            }
        )
        .withColumn(
            "header_line",
            F.min(F.col("first_filled") + F.col("to_line")).over(file_window),
        )
    )
    index_cols = {
        "position": row_id + F.col("to_position"),
        "line": row_id + F.col("to_line"),
    }
    return (
        lines.join(offsets, split_key)
        .withColumns(index_cols)
        .select("file_path", *index_cols, "header_line", "text")
    )


def _extract_headers(lines: DataFrame, layout: CsvLayout) -> tuple[DataFrame, int, int]:
    """Return each file's ``header`` and normalized ``columns``, the file count, and the maximum column count."""
    header = _strip_carriage_return(F.col("text"))
    separator = re.escape(layout.separator)
    field_pattern = F.lit(rf'\G((?:"[^"]*+"|[^{separator}])*+){separator}')
    raw_names = F.regexp_extract_all(
        F.concat(header, F.lit(layout.separator)), field_pattern, 1
    )
    names = F.transform(
        raw_names, lambda raw_name: F.translate(F.lower(raw_name), ' "', "_")
    )
    header_lines = lines.where(F.col("line") == F.col("header_line"))
    headers = materialize(
        header_lines.select("file_path", header.alias("header"), names.alias("columns"))
    )

    missing_cols = F.array_except(
        F.lit([name for name in layout.schema if name not in layout.optional]),
        "columns",
    )
    first_error = F.min(
        F.when(
            F.size(missing_cols) > 0,
            F.struct("file_path", missing_cols.alias("lacking")),
        )
    )
    file_count, max_columns, error = headers.agg(
        F.count("*"), F.max(F.size("columns")), first_error
    ).first()
    if error:
        raise SchemaError(
            f"{unquote(error.file_path)} lacks the columns: {', '.join(error.lacking)}"
        )
    return headers, file_count, max_columns or 0


def _find_quoted_spans(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the ``first`` and ``last`` position of each quoted span, with one row per bucket (``stretch``) it covers.

    Whether a line ends inside quotes can depend on whether it started inside them. Each line sets, preserves or
    toggles that state, so two running aggregates give the state before every line. Only the few lines that could
    open or close a quote need to be sorted. An unclosed quote does not produce a span.
    """
    text = F.col("text")
    continuation = F.concat(F.lit('"'), "text")
    quote_flags = {
        "opens": layout.ends_in_quotes(text),
        "stays_open": layout.ends_in_quotes(continuation),
        "closes": layout.is_complete(continuation),
    }
    opens, stays_open, closes = map(F.col, quote_flags)
    boundaries = (
        lines.where(text.contains('"')).withColumns(quote_flags).where(opens | closes)
    )
    is_toggle = closes & opens
    odd_toggles = F.col("turns") % 2 == 1
    starts_in_quotes = F.col("settled_as").eqNullSafe(True) != (
        odd_toggles != is_toggle
    )
    return (
        OrderedGroups.of(
            materialize_for_skew_check(
                boundaries.select("file_path", "position", *quote_flags)
            ),
            ["file_path"],
            ["position"],
        )
        .annotate(turns=seq.running_count(is_toggle))
        .annotate(
            settled_as=seq.previous_non_null(F.when(~is_toggle, opens != odd_toggles))
        )
        .annotate(span=seq.running_count(~(starts_in_quotes & (stays_open | closes))))
        .rows()
        .groupBy("file_path", "span")
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.max_by(closes, "position").alias("is_closed"),
        )
        .where(F.col("is_closed") & (F.col("last") > F.col("first")))
        .select(
            "first",
            "last",
            F.explode(
                F.sequence(_position_bucket("first"), _position_bucket("last"))
            ).alias("stretch"),
        )
    )


def _position_bucket(position_col: str) -> Column:
    return F.floor(F.col(position_col) / _LINES_PER_BUCKET)


def _find_stray_quote_spans(span_lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the ``first`` position and ``swallowed`` record count of each span caused by stray quotes.

    A span is spurious if it encloses a complete record, both starts and ends with one, or has invalid quoting. A file
    with a quoted header is assumed to quote all fields, so its spans are not checked for records.
    """
    text, continuation, (marker_col, pattern) = (
        F.col("text"),
        F.concat(F.lit('"'), "text"),
        layout.landmark,
    )
    is_first, is_last = (
        F.col("position") == F.col(bound) for bound in ("first", "last")
    )
    raw_fields = F.split(text, re.escape(layout.separator))
    is_record = (
        ~F.col("header").startswith('"')
        & (F.size(raw_fields) == F.size("columns"))
        & F.get(
            raw_fields, F.array_position("columns", marker_col).cast("int") - 1
        ).rlike(pattern)
    )
    is_enclosed = ~F.replace(text, F.lit('""')).contains('"')
    quoting_ok = is_first | is_last | layout.ends_in_quotes(continuation)
    is_spurious = F.bool_or(is_record & is_enclosed | ~quoting_ok) | (
        F.count_if(is_record & (is_first | is_last)) == 2
    )
    record_count = F.count_if(is_record & ~is_first)
    classified_spans = span_lines.groupBy("first").agg(
        is_spurious.alias("is_false"), record_count.alias("swallowed")
    )
    return classified_spans.where(F.col("is_false")).drop("is_false")


def _assemble_records(
    lines: DataFrame, headers: DataFrame, layout: CsvLayout
) -> DataFrame:
    """Merge lines into records with ``text`` and ``n_lines``. A spurious span's first line also has ``swallowed``."""
    spans = materialize(_find_quoted_spans(lines, layout))
    position = F.col("position")
    in_span = (_position_bucket("position") == F.col("stretch")) & position.between(
        F.col("first"), F.col("last")
    )
    lines = lines.withColumn("n_lines", F.lit(1))
    span_lines = materialize(lines.join(spans, in_span))
    spurious_spans = materialize(
        _find_stray_quote_spans(
            skew_safe_join(span_lines, headers, ["file_path"]), layout
        )
    )
    span_lines = skew_safe_join(span_lines, spurious_spans, ["first"])

    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(position, "text")))["text"], "\n"
    )
    multiline_records = (
        span_lines.where(F.col("swallowed").isNull())
        .groupBy("file_path", F.col("first").alias("position"))
        .agg(
            F.min("line").alias("line"),
            F.count("*").alias("n_lines"),
            merged_text.alias("text"),
        )
    )
    recovered_count = F.when(position == F.col("first"), F.col("swallowed")).alias(
        "swallowed"
    )
    recovered_records = span_lines.where(F.col("swallowed").isNotNull()).select(
        *multiline_records.columns, recovered_count
    )
    single_line_records = lines.join(spans, in_span, "left_anti").select(
        *multiline_records.columns
    )
    return single_line_records.union(multiline_records).unionByName(
        recovered_records, allowMissingColumns=True
    )


def _parse_records(
    records: DataFrame, headers: DataFrame, layout: CsvLayout, max_columns: int
) -> DataFrame:
    """Parse each record into the declared columns or a ``fault``. ``is_record`` is false for blanks and headers."""
    text = F.col("text")
    num_columns = F.size("columns")
    is_valid = F.col("fault").isNull()
    suffix = F.concat(
        F.lit(layout.separator + _END_SENTINEL),
        F.repeat(F.lit(layout.separator), max_columns - num_columns),
    )
    error_rules = [
        (F.col("swallowed") > 0, "a stray quote"),
        (text.contains('"') & ~layout.is_complete(text), "an unclosed quote"),
        (
            ~F.get("values", num_columns + 1).eqNullSafe(_END_SENTINEL),
            "the wrong number of values",
        ),
    ]

    def extract_column(name: str, data_type: str) -> Column:
        value = F.get(
            "values", F.nullifzero(F.array_position("columns", name)).cast("int")
        )
        return F.when(is_valid, value.try_cast(data_type)).alias(name)

    # Nothing downstream relies on this join's partitioning, so AQE can split the skewed partition of a large file.
    return (
        records.withColumn("text", _strip_carriage_return(text))
        .join(headers, "file_path", "left")
        .withColumn("parsed", layout.values(F.concat(text, suffix), max_columns + 1))
        .withColumn("values", F.array("parsed.*"))
        .withColumn("fault", first_match(error_rules))
        .select(
            *(extract_column(*column) for column in layout.schema.items()),
            *("file_path", "line", "n_lines", "position", "fault", "swallowed"),
            F.when(~is_valid, text).alias("unparsed"),
            ((text != "") & (text != F.col("header"))).alias("is_record"),
        )
    )


def read_csv_records(
    spark: SparkSession, path: str, layout: CsvLayout, file_pattern: str = "*"
) -> CsvRecords:
    """Read a CSV file, or a directory's files matching ``file_pattern``, as UTF-8 with an optional byte order mark.

    Empty fields and values that cannot be cast to their declared type become null. Other strings keep their
    whitespace, separators, quotes and line endings. A record may span any number of lines.

    Raises:
        SchemaError: If a file is missing a required column.
    """
    with scratch_scope() as retain:
        lines = _add_line_numbers(
            spark.read.text(path, lineSep="\n", pathGlobFilter=file_pattern)
        )
        headers, file_count, max_columns = _extract_headers(lines, layout)
        parsed_df = materialize(
            _parse_records(
                _assemble_records(lines, headers, layout), headers, layout, max_columns
            )
        )
        if (
            lines_parsed := parsed_df.agg(F.sum("n_lines")).first()[0] or 0
        ) != lines.count():
            raise ConservationError(
                f"{path} has {lines.count()} lines, but its records and headers take up {lines_parsed}"
            )
        return CsvRecords(
            retain(parsed_df).where(F.col("is_record")).drop("is_record", "n_lines"),
            file_count,
        )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV part files with headers, quoted so that every value round-trips."""
    df.select(*(F.col(name).cast("string") for name in df.columns)).write.csv(
        path,
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
