"""Line-level deduplication: remove boilerplate lines that appear on many distinct sites.

Raw line frequency is a weak signal, because a single site can repeat its own content any number of
times. Boilerplate such as cookie notices and licence text is identified by its presence on
unrelated sites.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    every,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from panelcast.functions.values import column
from panelcast.llm.columns import row_key, unique_column_name
from panelcast.operators.joins import join_large
from panelcast.sources.files import Scratch, materialize

WHITESPACE_CHARS = " \t\r\x0b\x0c"
STANDARD_ERRORS = 6


@dataclass(frozen=True)
class BoilerplateLineFilter:
    """Detects and removes lines that occur on at least ``min_sites`` distinct sites.

    Text is split on line feeds, and lines are compared by a 64-bit hash after trimming whitespace.
    Blank lines are always kept. Rows with a null site do not count towards the threshold but are
    still cleaned. Each line's HyperLogLog sketch has ``2 ** sketch_bits`` registers.

    A text duplicated in full across many sites consists entirely of boilerplate lines. With
    ``keep_one_copy``, the copy with the smallest id is kept intact so that the text is not lost
    from the corpus. Null ids sort last, and all copies tied for the smallest id are kept.
    """

    min_sites: int = 10
    sketch_bits: int = 12
    keep_one_copy: bool = False

    def __post_init__(self) -> None:
        if self.min_sites < 2:
            raise ValueError(
                "min_sites must be at least 2, or every line would be removed"
            )

    @property
    def margin(self) -> int:
        """Error margin around the threshold within which an estimate needs an exact count."""
        relative_error = 1.04 / math.sqrt(2**self.sketch_bits)
        return math.ceil(STANDARD_ERRORS * relative_error * self.min_sites) + 1

    def remove(
        self,
        docs: DataFrame,
        site_col: str = "source",
        id_col: str = "doc_id",
        text_col: str = "text",
        count: str = "n_removed",
    ) -> DataFrame:
        """Remove boilerplate lines from each text and add the number removed as column ``count``.

        Texts without boilerplate, including nulls, are unchanged. A text with every line removed
        becomes empty. Texts are shuffled at most once, keyed on id and text, so a hot site or a
        large group of duplicate texts does not cause skew. Adaptive query execution handles skew
        from fully duplicated rows.
        """
        key_col = unique_column_name(docs, "row")
        positions_col = unique_column_name(docs, "cuts")
        with Scratch() as scratch:
            lines_df = materialize(hash_lines(docs, site_col, id_col, text_col))
            positions_df = scratch.keep(self._positions_to_cut(lines_df))
        joined_df = docs.withColumn(key_col, row_key(id_col, text_col)).join(
            positions_df.toDF(key_col, positions_col), key_col, "left"
        )
        output_cols = {
            text_col: coalesce(
                _remove_lines(column(text_col), col(positions_col)), column(text_col)
            ),
            count: coalesce(array_size(positions_col), lit(0)).cast("long"),
        }
        return joined_df.withColumns(output_cols).drop(key_col, positions_col)

    def widespread(self, lines_df: DataFrame) -> DataFrame:
        """Find the boilerplate lines in the output of ``hash_lines``.

        Returns ``line``, its distinct site count ``sites``, and whether that count ``is_exact``.

        Each task builds partial HyperLogLog sketches of the sites per line, which the aggregation
        merges, so even a line on a third of all pages costs one small sketch per task. Exact
        distinct counts are computed only for lines within ``margin`` of the threshold.
        """
        line_sites_df = lines_df.where(col("site").isNotNull()).select("line", "site")
        site_count = col("sites")
        approx_site_count = hll_sketch_estimate(
            hll_sketch_agg("site", self.sketch_bits)
        )
        candidates_df = materialize(
            line_sites_df.groupBy("line")
            .agg(approx_site_count.alias("sites"))
            .where(site_count >= self.min_sites - self.margin)
        )
        is_above_margin = site_count > self.min_sites + self.margin
        exact_counts_df = (
            join_large(
                line_sites_df,
                candidates_df.where(~is_above_margin),
                ["line"],
                "left_semi",
            )
            .groupBy("line")
            .agg(count_distinct("site").alias("sites"))
            .where(site_count >= self.min_sites)
        )
        return exact_counts_df.withColumn("is_exact", lit(True)).union(
            candidates_df.where(is_above_margin).withColumn("is_exact", lit(False))
        )

    def _positions_to_cut(self, lines_df: DataFrame) -> DataFrame:
        """Return each affected ``row`` key with the positions of the lines to remove."""
        is_boilerplate = col("sites").isNotNull()
        joined_df = join_large(
            lines_df, materialize(self.widespread(lines_df)), ["line"], "left"
        )
        if not self.keep_one_copy:
            return (
                joined_df.where(is_boilerplate)
                .groupBy("row")
                .agg(collect_set("position"))
            )
        per_doc_df = joined_df.groupBy("row", "id").agg(
            collect_set(when(is_boilerplate, col("position"))).alias("positions"),
            every(is_boilerplate).alias("loses_all"),
        )
        affected_df = materialize(per_doc_df.where(size("positions") > 0))
        canonical_key = min_by("row", struct(isnull("id"), "id")).alias("row")
        canonical_df = (
            affected_df.where("loses_all").groupBy("row.text").agg(canonical_key)
        )
        return affected_df.join(canonical_df, "row", "left_anti").select(
            "row", "positions"
        )


def hash_lines(docs: DataFrame, site_col: str, id_col: str, text_col: str) -> DataFrame:
    """Explode documents into one row per non-blank line and hash each line.

    Returns the columns ``row``, ``id``, ``site``, ``position`` and ``line``.
    """
    keyed_df = docs.select(
        row_key(id_col, text_col).alias("row"),
        column(id_col).alias("id"),
        when(column(site_col).isNotNull(), xxhash64(column(site_col))).alias("site"),
        column(text_col).alias("text"),
    )
    # Explode in a separate select to avoid rehashing the full text for every line.
    lines_df = keyed_df.select(
        "*", posexplode(split("text", "\n")).alias("position", "content")
    )
    trimmed = btrim("content", lit(WHITESPACE_CHARS))
    line_hash = xxhash64(trimmed).alias("line")
    return lines_df.where(trimmed != "").select(
        "row", "id", "site", "position", line_hash
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at ``positions`` in linear time. Returns null if ``positions`` is null."""

    def join_remaining(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(remaining_positions, lambda i: lines[i]), "\n")

    # Wrap the lines in a single-element array so the text is split once, not once per line.
    return when(
        positions.isNotNull(), transform(array(split(text, "\n")), join_remaining)[0]
    )
