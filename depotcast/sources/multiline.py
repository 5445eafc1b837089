"""Reassemble multiline CSV records without loading a whole file into a single task.

Lines are merged only if the resulting record has balanced quotes and the expected field count.
Every other line is treated as its own record, so an unmatched quote never consumes later records.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
)

from depotcast.domain import LINE_NO
from depotcast.functions import csv
from depotcast.sources.csv_files import with_line_numbers
from depotcast.sources.workspace import materialize

_LINE_BREAK_PATTERN = r"(?:\r\n?|\n)"
_LINES_PER_BLOCK = 10_000


def read_multiline_records(
    spark: SparkSession, path: str, num_fields: int
) -> DataFrame:
    """Read records expected to have `num_fields` fields as ``line_no, file_name, raw_line``.

    Records are numbered from 1. Files are split across tasks at line feeds, and line breaks within
    a field are preserved verbatim.
    """
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    terminated_lines = regexp_extract_all(
        concat("value", lit("\n")), lit(rf"[^\r\n]*+{_LINE_BREAK_PATTERN}"), 0
    )
    lines = with_line_numbers(
        raw_df.select("_metadata", explode(terminated_lines).alias("raw_line")),
        with_path=True,
    )
    line_to_record = _drop_overlapping_records(_candidates(lines, num_fields)).select(
        "first", explode(sequence("first", LINE_NO)).alias(LINE_NO)
    )
    tagged_lines = materialize(
        lines.drop("file_path").join(line_to_record, LINE_NO, "left")
    )
    sorted_lines = sort_array(collect_list(struct(LINE_NO, "raw_line")))["raw_line"]
    multiline_df = (
        tagged_lines.filter(isnotnull("first"))
        .groupBy(col("first").alias(LINE_NO), "file_name")
        .agg(
            array_join(sorted_lines, "").alias("raw_line"),
            (count("*") - 1).alias("breaks"),
        )
    )
    single_line_df = (
        tagged_lines.filter(isnull("first")).drop("first").withColumn("breaks", lit(0))
    )
    records = _with_exclusive_running_totals(
        single_line_df.unionByName(multiline_df),
        F.sum,
        add,
        breaks_before=col("breaks"),
    )
    record_no = col(LINE_NO) - col("breaks_before")
    return materialize(
        records.select(
            record_no.alias(LINE_NO),
            "file_name",
            _strip_line_ending().alias("raw_line"),
        )
    )


def _strip_line_ending() -> Column:
    return regexp_replace("raw_line", rf"{_LINE_BREAK_PATTERN}\z", "")


def _candidates(lines: DataFrame, num_fields: int) -> DataFrame:
    """Find the candidate end lines of multiline records and their possible start lines.

    A *stop* is a line that ends outside a quoted field when parsed as starting inside one. A record
    ends at the first stop after its start line. The start line is either the previous stop
    (``at_stop``) or the earliest match between the two stops (``between``). ``stops`` is the number
    of stops before the end line.
    """
    continuation_line = concat(lit('"'), _strip_line_ending())
    line_stats = lines.select(
        LINE_NO,
        "file_path",
        when(
            csv.has_unclosed_quote(_strip_line_ending()),
            csv.count_separators(_strip_line_ending()),
        ).alias("opening"),
        csv.count_separators(continuation_line).alias("added"),
        (~csv.has_unclosed_quote(continuation_line)).alias("is_stop"),
        csv.is_complete(continuation_line).alias("closes"),
    )
    is_stop, start = col("is_stop"), col("start")
    running_counts = _with_exclusive_running_totals(
        line_stats, F.sum, add, stops=is_stop.cast("int"), commas=col("added")
    )
    running_counts = materialize(
        running_counts.filter(isnotnull("opening") | col("closes"))
    )
    comma_count = col("commas") + col("added")
    start_lines = running_counts.filter(isnotnull("opening")).select(
        "file_path",
        (col("stops") + is_stop.cast("int")).alias("stops"),
        (comma_count + num_fields - 1 - col("opening")).alias("commas"),
        col(LINE_NO).alias("start"),
        is_stop,
    )
    end_lines = running_counts.filter("closes").select(
        "file_path", "stops", comma_count.alias("commas"), LINE_NO
    )
    return (
        end_lines.join(start_lines, ["file_path", "stops", "commas"])
        .groupBy(LINE_NO, "stops")
        .agg(
            F.min(when(is_stop, start)).alias("at_stop"),
            F.min(when(~is_stop, start)).alias("between"),
        )
    )


def _drop_overlapping_records(candidates: DataFrame) -> DataFrame:
    """Return the ``first`` and last line of each record that a sequential parser would select.

    A line that ends one record cannot start the next. In a chain of overlapping candidates with no
    alternative start line, every second candidate after the last unambiguous record is kept.
    """
    chained_df = _with_exclusive_running_totals(
        candidates, F.max, greatest, last_end=col(LINE_NO)
    )
    overlaps = col("at_stop").eqNullSafe(col("last_end"))
    unambiguous_stop = when(~overlaps | isnotnull("between"), col("stops"))
    chained_df = _with_exclusive_running_totals(
        chained_df, F.max, greatest, last_certain=unambiguous_stop
    )
    is_start_consumed = overlaps & ((col("stops") - col("last_certain")) % 2 == 1)
    first_line = coalesce(when(~is_start_consumed, col("at_stop")), "between")
    return chained_df.select(first_line.alias("first"), LINE_NO).dropna()


def _with_exclusive_running_totals(
    df: DataFrame, agg_func: Callable, merge_func: Callable, **columns: Column
) -> DataFrame:
    """Add a running `agg_func` of each of `columns` over all preceding lines, defaulting to 0.

    `merge_func` combines two partial aggregates. Lines are sorted within blocks, so only the block
    totals, one row per block, are shuffled to a single partition.
    """

    def aggregate_preceding(name: str, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(agg_func(name).over(frame), lit(0))

    df = materialize(
        df.withColumns({**columns, "block": floor(col(LINE_NO) / _LINES_PER_BLOCK)})
    )
    block_totals = df.groupBy("block").agg(
        *(agg_func(name).alias(name) for name in columns)
    )
    prefix_totals = struct(
        *(
            aggregate_preceding(name, Window.orderBy("block")).alias(name)
            for name in columns
        )
    )
    block_window = Window.partitionBy("block").orderBy(LINE_NO)
    running_totals = {
        name: merge_func(aggregate_preceding(name, block_window), col("carried")[name])
        for name in columns
    }
    block_prefixes = block_totals.select("block", prefix_totals.alias("carried"))
    return (
        df.join(block_prefixes, "block")
        .withColumns(running_totals)
        .drop("block", "carried")
    )
