"""Merge the lines of CSV records whose quoted fields contain line breaks.

Whether a line starts inside quotes depends on all preceding lines in its file. However, each line
applies one of three transitions to the quote state: preserve it, toggle it, or set it to a fixed
value. Files can therefore be processed in blocks of lines, with only each block's net transition
propagated to the next.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from claimsift.functions.basic import flag
from claimsift.functions.csv_fields import ends_inside_quotes
from claimsift.sources.scratch import materialize

# Longer records, e.g. after an unclosed quote, are split into chunks of this many lines.
MAX_RECORD_LINES = 10_000
BLOCK_LINES = 50_000

_BLOCK_KEYS = ["file_name", "block"]


def merge_multiline_records(
    lines: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Return one row per record, with its first line's ID and number and newline-joined text."""
    text = col("line_text")
    if lines.filter(ends_inside_quotes(text)).isEmpty():
        return lines
    marked = _mark_continuations(
        lines.withColumn("block", floor(col("line_no") / block_lines))
    )
    is_single_line = (col("starts_inside") == 0) & (col("ends_inside") == 0)

    fragments = marked.filter(~is_single_line)
    start_marker = when(col("starts_inside") == 0, col("line_no"))
    blocks = fragments.groupBy(*_BLOCK_KEYS).agg(F.max(start_marker).alias("last"))
    prev_starts = blocks.select(
        *_BLOCK_KEYS, F.max("last").over(_preceding_blocks_window()).alias("carried")
    )
    record_start = coalesce(
        start_marker, F.max(start_marker).over(_preceding_lines_window()), "carried"
    )
    chunk_index = floor((col("line_no") - col("start")) / MAX_RECORD_LINES)
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    records = (
        fragments.join(prev_starts, _BLOCK_KEYS)
        .withColumn("start", record_start)
        .groupBy("file_name", "start", chunk_index)
        .agg(
            F.min("line_id").alias("line_id"),
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines["line_text"], "\n").alias("line_text"),
        )
    )
    return materialize(
        marked.filter(is_single_line)
        .select(lines.columns)
        .union(records[lines.columns])
    )


def _mark_continuations(lines: DataFrame) -> DataFrame:
    """Add the ``starts_inside`` and ``ends_inside`` flags, which are 1 inside a quoted field."""
    text = col("line_text")
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    transitions = lines.withColumns(
        {
            "from_outside": flag(ends_inside_quotes(text)),
            "from_inside": flag(ends_inside_quotes(concat(lit('"'), text))),
        }
    ).withColumns(
        {
            "flips": flag(from_outside > from_inside),
            "sets": when(from_outside == from_inside, from_inside),
        }
    )
    transitions = materialize(
        _accumulate_quote_transitions(transitions, _preceding_lines_window())
    )

    flip_parity = bit_xor("flips")
    last_anchor = max_by("anchor", when(col("anchor").isNotNull(), col("line_no")))
    blocks = transitions.groupBy(*_BLOCK_KEYS).agg(
        flip_parity, last_anchor.bitwiseXOR(flip_parity)
    )
    blocks = _accumulate_quote_transitions(
        blocks.toDF(*_BLOCK_KEYS, "flips", "sets"), _preceding_blocks_window()
    )
    with_entry_state = transitions.join(
        blocks.select(*_BLOCK_KEYS, _quote_state(lit(0)).alias("entry")), _BLOCK_KEYS
    )
    starts_inside = _quote_state(col("entry"))
    ends_inside = when(starts_inside == 1, from_inside).otherwise(from_outside)
    return with_entry_state.withColumns(
        {"starts_inside": starts_inside, "ends_inside": ends_inside}
    )


def _accumulate_quote_transitions(
    transitions: DataFrame, window: WindowSpec
) -> DataFrame:
    """Add the parity of preceding flips, and the last set state XOR the parity at that point."""
    with_parity = transitions.withColumn(
        "flipped", coalesce(bit_xor("flips").over(window), lit(0))
    )
    with_anchor = with_parity.withColumn("anchor", expr("sets ^ flipped ^ flips"))
    return with_anchor.withColumn(
        "last_anchor", last("anchor", ignorenulls=True).over(window)
    )


def _quote_state(entry_state: Column) -> Column:
    return coalesce("last_anchor", entry_state).bitwiseXOR(col("flipped"))


def _preceding_lines_window() -> WindowSpec:
    return (
        Window.partitionBy(*_BLOCK_KEYS)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _preceding_blocks_window() -> WindowSpec:
    window = Window.partitionBy("file_name").orderBy("block")
    return window.rowsBetween(Window.unboundedPreceding, -1)
