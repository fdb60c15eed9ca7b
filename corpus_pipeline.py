"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All input
columns are preserved, including extra ones, and the last stage adds more. Stages filter on the text
column, so nulls in other columns pass through unchanged. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from panelcast.llm import jobs
from panelcast.llm.boilerplate import BoilerplateLineFilter
from panelcast.llm.columns import unique_column_name
from panelcast.llm.decontamination import Benchmark
from panelcast.llm.simhash import SimHash
from panelcast.operators.sizing import repartition_if_small
from panelcast.session import build_session
from panelcast.sources import files


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on ``sf_dir`` labels. Keep null, empty and duplicate rows."""
    return jobs.fit_toxicity(spark, sf_dir).drop_toxic(repartition_if_small(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop documents that contain only those lines.

    If an entire text is duplicated across many sources, one copy is kept intact. ``n_chars`` is
    recomputed for modified texts. Texts that were already null or empty are kept.
    """
    removed_count_col = unique_column_name(docs, "removed")
    cleaned_df = BoilerplateLineFilter(keep_one_copy=True).remove(
        docs, count=removed_count_col
    )
    is_unchanged = col(removed_count_col) == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = cleaned_df.where(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).drop(removed_count_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id.

    Repeated rows are duplicates too, and all texts without words form one group.
    """
    return SimHash().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``. Keep null, empty and duplicate rows."""
    return Benchmark(jobs.read_table(spark, sf_dir, "benchmark")).remove_from(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as shuffled shards, with one row per document chunk used.

    A null source is treated like any other source. Texts without words produce no chunks.
    """
    chunks_df = jobs.build_training_mixer().plan(docs).render()
    return chunks_df.withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in the data directory and return the training mix.

    Each stage's output is written as a Parquet table and read back as input to the next stage.
    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    output_root = files.resolve_output_folder(spark, out_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for stage_number, (stage_name, stage) in enumerate(STAGES, start=1):
        path = f"{output_root}/{stage_number}_{stage_name}"
        if files.exists(spark, path):
            docs = spark.read.parquet(path)
        else:
            with files.Scratch():
                docs = files.write_table(stage(spark, docs, sf_dir), path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="the folder that gets each stage's table")
    options = parser.parse_args()
    print(
        run(build_session(), options.data_dir, options.out_dir).count(),
        "pieces in the mix",
    )
