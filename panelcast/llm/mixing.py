"""Mix sources by target weight into shuffled, equally sized shards.

Each source's documents are concatenated in a seeded random order. The resulting word stream is
repeated up to the source's target and split into blocks; the block count is the source's quota. A
splitting tree assigns the blocks to shards. Planning uses only word counts, so document text is
not shuffled until ``render``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    transform,
)

from panelcast.functions.values import column
from panelcast.llm.columns import row_key, unique_column_name, text_of
from panelcast.llm.draws import DRAWS_SCHEMA, SplittingTree
from panelcast.llm.sampling import luck
from panelcast.operators.joins import PIECES_PER_TASK, join_large, join_lookup
from panelcast.operators.sizing import estimate_shuffle_partitions
from panelcast.sources.files import Scratch, materialize, ship_package
from panelcast.sources.tables import create_small_dataframe

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

SOURCES_SCHEMA = "source string, source_no long, source_size long, target double, words long, ranges long"
MAX_COPIES_PER_RUN = 1024


@dataclass(frozen=True)
class Mixer:
    """Plans a mix of ``volume`` times the corpus word count, allocated to sources by weight.

    ``weights`` maps sources to weights; missing sources default to 0. It can also be a function
    that takes the sources, sorted by code point with null last, and returns their weights. Null is
    treated as a regular source. No source or document is used more than ``max_epochs`` times.
    Words are delimited by ASCII whitespace.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 2048
    shard_blocks: int = 512
    seed: int = 0

    def plan(
        self,
        docs: DataFrame,
        source_col: str = "source",
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> Mix:
        """Assign words to shards. Each source contributes its target, rounded to a whole word.

        Duplicate rows count as separate documents, and documents with no words are never sampled.
        The plan depends only on the rows and the seed, not on row order or partitioning. One row
        per source is collected to the driver because the splitting tree needs all quotas.
        """
        spark = docs.sparkSession
        with Scratch() as scratch:
            sizes = materialize(
                docs.select(
                    column(id_col).alias("doc_id"),
                    row_key(id_col, text_col, source_col).alias("row"),
                    column(source_col).cast("string").alias("source"),
                    regexp_count(text_of(text_col), lit(r"\S+"))
                    .cast("long")
                    .alias("size"),
                )
            )
            sources = self._describe_sources(sizes)
            layout = scratch.keep(
                self._lay_out(
                    sizes, create_small_dataframe(spark, sources, SOURCES_SCHEMA)
                )
            )
        quotas = np.array(
            [-(-n_words // self.block_words) for *_, n_words, _ in sources], np.int64
        )
        tree = SplittingTree(
            quotas, math.ceil(quotas.sum() / self.shard_blocks), self.seed
        )
        ship_package(spark)
        assignments = spark.range(tree.shards).mapInArrow(
            tree.draw_shards, DRAWS_SCHEMA
        )
        # Force a sort-merge join: Spark would underestimate the assignments from the few shard ids.
        pieces = self._cut(layout).join(
            assignments.hint("merge"), ["source_no", "block"]
        )
        return Mix(docs, source_col, id_col, text_col, layout, pieces)

    def _describe_sources(self, sizes: DataFrame) -> list[tuple]:
        """Build one ``SOURCES_SCHEMA`` row per source, with ``ranges`` scaled to its row count."""
        totals = sizes.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
        totals.sort(key=lambda row: (row[0] is None, row[0]))
        names, word_counts, row_counts = ([row[i] for row in totals] for i in range(3))
        if callable(self.weights):
            weights = self.weights(names)
        else:
            weights = [self.weights.get(name, 0) for name in names]
        targets = compute_capped_targets(
            word_counts, weights, self.volume, self.max_epochs
        )
        rows_per_range = max(
            sum(row_counts) / (PIECES_PER_TASK * estimate_shuffle_partitions(sizes)), 1
        )
        return [
            (
                name,
                i,
                size,
                float(target),
                round(target),
                math.ceil(count / rows_per_range),
            )
            for i, (name, size, target, count) in enumerate(
                zip(names, word_counts, targets, row_counts)
            )
        ]

    def _lay_out(self, sizes: DataFrame, sources: DataFrame) -> DataFrame:
        """Compute the ``start`` offset of each ``copy`` of each ``row`` in its source's stream.

        To handle skew, the running sum is partitioned by ranges of the random sort key, which
        spreads a hot source over many tasks. Heavily duplicated rows are spread out too, because
        each run of copies gets its own sort key.
        """
        # Wrap the join key in an array to make the join null-safe.
        runs, sources = (
            df.withColumn("source", array("source"))
            for df in (_run_length_encode(sizes), sources)
        )
        enriched = join_lookup(runs, sources, ["source"])
        sort_key = luck(self.seed, col("row"), col("first_copy"))
        bucketed = materialize(
            enriched.withColumns(
                {"luck": sort_key, "range": floor(sort_key * col("ranges"))}
            )
        )
        with_offsets = join_lookup(
            bucketed, _compute_range_offsets(bucketed), ["source_no", "range"]
        )
        window = Window.partitionBy("source_no", "range").orderBy(
            "luck", "row", "first_copy"
        )
        running_sum = F.sum("run_size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        with_starts = with_offsets.withColumn(
            "run_start", col("offset") + running_sum - col("run_size")
        )
        copies = with_starts.withColumn(
            "in_run", explode(sequence(lit(0), col("copies") - 1))
        )
        return copies.select(
            *("doc_id", "row", "size", "source_no", "source_size", "target", "words"),
            (col("first_copy") + col("in_run")).alias("copy"),
            (col("run_start") + col("in_run") * col("size")).alias("start"),
        )

    def _cut(self, layout: DataFrame) -> DataFrame:
        """Split documents into pieces at block boundaries, one row per (document, epoch, block)."""
        epochs = layout.withColumn("epoch", explode(lit(list(range(self.max_epochs)))))
        start = col("start") + col("epoch") * col("source_size")
        end = least(start + col("size"), "words")
        first_block, last_block = (
            floor(pos / self.block_words) for pos in (start, end - 1)
        )
        blocks = epochs.where(start < end).withColumn(
            "block", explode(sequence(first_block, last_block))
        )
        block_start = col("block") * self.block_words
        piece_start = greatest(start, block_start)
        return blocks.select(
            *("row", "copy", "source_no", "block", "epoch"),
            (piece_start - block_start).alias("block_offset"),
            (piece_start - start).alias("first_word"),
            (least(end, block_start + self.block_words) - piece_start).alias("n_words"),
        )


@dataclass(frozen=True)
class Mix:
    """A planned mix: document ``pieces`` and their shard assignments."""

    docs: DataFrame
    source: str
    doc_id: str
    text: str
    laid_out: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's id, ``size``, ``source_size``, ``target`` and words ``taken``."""
        words_taken = self.pieces.groupBy("row", "copy").agg(
            F.sum("n_words").alias("taken")
        )
        return self.laid_out.join(words_taken, ["row", "copy"], "left").select(
            col("doc_id").alias(self.doc_id),
            *("size", "source_size", "target"),
            coalesce("taken", lit(0)).alias("taken"),
        )

    def render(self) -> DataFrame:
        """Build the mixed corpus: one row per piece, with its text and its document's columns.

        Each partition holds whole shards, sorted by ``shard``, ``position`` (of the block) and
        ``block_offset``. ``epoch``, ``first_word`` and ``n_words`` record the piece's provenance.
        A document's pieces within an epoch concatenate to its exact text. Rows with the same id,
        source and text are duplicates, and all take their other columns from one of those rows.
        """
        key_col = unique_column_name(self.docs, "row")
        pieces_col = unique_column_name(self.docs, "pieces")
        fields = ["shard", "position", "block_offset", "epoch", "first_word", "n_words"]
        pieces_by_copy = self.pieces.groupBy(col("row").alias(key_col), "copy").agg(
            collect_list(struct(*fields)).alias(pieces_col)
        )
        keyed = self.docs.withColumn(
            key_col, row_key(self.doc_id, self.text, self.source)
        )
        doc_struct = struct(*map(column, self.docs.columns)).alias("doc")
        deduplicated = keyed.dropDuplicates([key_col]).select(key_col, doc_struct)
        joined = join_large(
            materialize(pieces_by_copy.drop("copy")), deduplicated, [key_col]
        )
        exploded_piece = explode(_attach_texts(col(pieces_col), text_of(self.text)))
        pieces = joined.select("doc.*", pieces_col).withColumn(
            pieces_col, exploded_piece
        )
        output_cols = {
            self.text: col(pieces_col)["text"],
            **{name: col(pieces_col)[name] for name in fields},
        }
        rendered = pieces.withColumns(output_cols).drop(pieces_col)
        n_partitions = estimate_shuffle_partitions(rendered)
        partitioned = rendered.repartitionById(
            n_partitions, (col("shard") % n_partitions).cast("int")
        )
        return partitioned.sortWithinPartitions(*fields[:3])


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: int
) -> list[Fraction]:
    """Allocate ``volume`` times the total size by weight, redistributing any excess over a cap.

    Sources are processed in the order they reach their epoch caps, so a single pass is enough.
    """
    if min(weights, default=0) < 0 or volume < 0 or max_epochs < 1:
        raise ValueError(
            "weights and volume must not be negative, and max_epochs not below 1"
        )
    exact_weights = [Fraction(weight) for weight in weights]
    remaining_words = Fraction(volume) * sum(sizes)
    remaining_weight = sum(exact_weights)
    targets = [Fraction(0)] * len(sizes)
    nonzero_indices = (i for i, weight in enumerate(exact_weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: sizes[i] / exact_weights[i]):
        uncapped_target = remaining_words * exact_weights[i] / remaining_weight
        targets[i] = min(uncapped_target, Fraction(max_epochs * sizes[i]))
        remaining_words -= targets[i]
        remaining_weight -= exact_weights[i]
    return targets


def _run_length_encode(sizes: DataFrame) -> DataFrame:
    """Collapse duplicate rows into runs of at most ``MAX_COPIES_PER_RUN``.

    ``copies`` is the run length and ``first_copy`` is the index of the run's first duplicate.
    """
    count = col("count")
    first_copy = explode(sequence(lit(0), count - 1, lit(MAX_COPIES_PER_RUN)))
    runs = sizes.groupBy(sizes.columns).count().withColumn("first_copy", first_copy)
    copies = least(count - col("first_copy"), lit(MAX_COPIES_PER_RUN))
    return runs.withColumns({"copies": copies, "run_size": copies * col("size")}).drop(
        "count"
    )


def _compute_range_offsets(bucketed: DataFrame) -> DataFrame:
    """Compute each range's starting word offset within its source.

    Collecting to the driver is safe because there are only a few ranges per source and per task.
    """
    offsets, running_totals = [], Counter()
    totals = bucketed.groupBy("source_no", "range").sum("run_size")
    for source_no, range_no, n_words in sorted(totals.collect()):
        offsets.append((source_no, range_no, running_totals[source_no]))
        running_totals[source_no] += n_words
    return create_small_dataframe(
        bucketed.sparkSession, offsets, "source_no long, range long, offset long"
    )


def _attach_texts(pieces: Column, text: Column) -> Column:
    """Add a ``text`` field to each piece, containing its words and their trailing whitespace."""

    def slice_words(words: Column) -> Column:
        def add_text(piece: Column) -> Column:
            start = (piece["first_word"] + 1).cast("int")
            length = piece["n_words"].cast("int")
            return piece.withField(
                "text", array_join(F.slice(words, start, length), "")
            )

        return transform(pieces, add_text)

    # Wrap the words in a single-element array so the text is tokenized once, not once per piece.
    return transform(
        array(regexp_extract_all(text, lit(r"\s*+\S++\s*+"), 0)), slice_words
    )[0]
