"""Deduplicate repeated runs of lines using only the DataFrame API.

Each line is identified by a 128-bit hash, so text is never shuffled for comparison. A suffix array
over the hashes finds duplicates within and across documents. Blank lines are not counted, and
leading and trailing spaces, tabs and carriage returns are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gatehold.llm.arrays import indices, let
from gatehold.llm.frames import (
    broadcast_if_small,
    deduplicate_by_key,
    stored,
    unique_column_name,
)
from gatehold.llm.suffix_array import SuffixArray

_CLOSING_BRACKETS = r"^[)\]}]++[;,]?\z"


@dataclass(frozen=True)
class LineDedup:
    """Removes duplicate runs of at least ``min_lines`` lines or ``min_chars`` characters.

    By default a single repeated line qualifies, regardless of length or frequency. A line of only
    closing brackets belongs to the surrounding text and counts as zero characters, so it is removed
    only as part of a longer run. The first occurrence, by ``doc_id`` and then line, is kept. Null
    and empty texts have no lines, long texts are never truncated, and ``deduplicate_by_key``
    handles null and duplicate IDs.
    """

    min_lines: int = 2
    min_chars: int = 1

    def __post_init__(self):
        if self.min_lines < 1:
            raise ValueError("min_lines must be positive")

    def later_copies(self, docs: DataFrame) -> DataFrame:
        """Return maximal duplicate runs as ``doc_id``, ``first_line`` (0-based) and ``n_lines``.

        ``source_id`` and ``source_line`` locate the first of the run's ``occurrences``, which is
        not itself reported as a duplicate.
        """
        return self._later_copies(
            deduplicate_by_key(docs.select("doc_id", "text"))
        ).drop("first_new")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate runs from ``text`` and add an ``n_removed_lines`` column.

        Blank lines after a removed line are removed too. Text without duplicates is unchanged,
        and fully duplicated text becomes empty.
        """
        docs = deduplicate_by_key(docs)
        temp_col = unique_column_name(docs, "removed")
        positions = sequence("first_new", col("first_line") + col("n_lines") - 1)
        removals = (
            self._later_copies(docs)
            .groupBy("doc_id")
            .agg(flatten(collect_list(positions)))
        )
        joined = docs.join(
            broadcast_if_small(stored(removals.toDF("doc_id", temp_col))),
            "doc_id",
            "left",
        )
        removed_positions = col(temp_col)
        text = col("text")
        updates = {
            "text": when(removed_positions.isNull(), text).otherwise(
                _drop_lines(text, removed_positions)
            ),
            "n_removed_lines": coalesce(array_size(removed_positions), lit(0)).cast(
                "long"
            ),
        }
        return joined.withColumns(updates).drop(temp_col)

    def _later_copies(self, docs: DataFrame) -> DataFrame:
        lines = docs.select("doc_id", inline(self._lines(col("text"))))
        suffix_array = SuffixArray.build(stored(lines), ["hash_a", "hash_b"])
        # Deeper intervals are redundant: repeats of length ``min_lines`` already cover their lines.
        duplicates = suffix_array.suffixes.join(
            suffix_array.intervals(self.min_lines), "rank"
        ).filter(
            (struct("doc_id", "position") > col("earliest")) & expr("shared >= enough")
        )
        window = Window.partitionBy("doc_id").orderBy("position", desc("shared"))
        end = col("position") + col("shared")
        prev_max_end = F.max(end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            duplicates.withColumn("first_new", greatest("position", prev_max_end))
            .filter(col("first_new") < end)
            .select(
                "doc_id",
                col("position").alias("first_line"),
                col("shared").alias("n_lines"),
                col("earliest.doc_id").alias("source_id"),
                col("earliest.position").alias("source_line"),
                "occurrences",
                "first_new",
            )
        )

    def _lines(self, text: Column) -> Column:
        """Return each line's position, hash and minimum qualifying run length (``enough``)."""

        def build_line_struct(lines: Column, line: Column, position: Column) -> Column:
            min_run_length, n_chars = lit(1), lit(0)
            for offset in range(self.min_lines - 1):
                n_chars += _effective_line_length(lines, position + offset)
                min_run_length += (n_chars < self.min_chars).cast("int")
            return struct(
                position.alias("position"),
                xxhash64(line).alias("hash_a"),
                xxhash64(lit(1), line).alias("hash_b"),
                min_run_length.alias("enough"),
            )

        non_blank = array_remove(transform(split(text, "\n"), _strip_whitespace), "")
        return let(
            non_blank,
            lambda lines: transform(
                lines, lambda line, i: build_line_struct(lines, line, i)
            ),
        )


def _effective_line_length(lines: Column, position: Column) -> Column:
    line = get(lines, position)
    is_closing_line = line.rlike(_CLOSING_BRACKETS) & (size(lines) > 1)
    return when(line.isNull() | is_closing_line, 0).otherwise(length(line))


def _strip_whitespace(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _drop_lines(text: Column, positions: Column) -> Column:
    """Drop the non-blank lines at ``positions``, along with their associated blank lines."""

    def rebuild_text(lines: Column) -> Column:
        def retain_groups(bounds: Column) -> Column:
            def slice_group(i: Column) -> Column:
                return F.slice(lines, bounds[i] + 1, bounds[i + 1] - bounds[i])

            return transform(
                array_except(indices(size(bounds) - 1), positions), slice_group
            )

        non_blank = F.filter(
            indices(size(lines)), lambda i: _strip_whitespace(lines[i]) != ""
        )
        inner_bounds = F.slice(non_blank, 2, size(lines))
        bounds = concat(array(lit(0)), inner_bounds, array(size(lines)))
        return array_join(flatten(let(bounds, retain_groups)), "\n")

    return let(split(text, "\n"), rebuild_text)
