"""Job entry points that run each corpus operator on a data directory with our standard parameters.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding), each stored as ``<name>.parquet``. A job requires only the tables it reads.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from panelcast.llm.boilerplate import BoilerplateLineFilter
from panelcast.llm.decontamination import Benchmark
from panelcast.llm.language_id import LanguageIdentifier
from panelcast.llm.mixing import Mixer, Source
from panelcast.llm.quality import QualityClassifier
from panelcast.llm.search import ExactSearch, is_finite
from panelcast.llm.secret_scan import SECRET_PATTERNS, find_secrets
from panelcast.llm.simhash import SimHash
from panelcast.llm.templates import SiteTemplates
from panelcast.llm.toxicity import ToxicityClassifier, ToxicityModel
from panelcast.operators.sizing import repartition_if_small

SOURCE_WEIGHTS = (5, 2, 1)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageIdentifier().fit(docs.where(~_is_held_out()))
    predictions = model.predict(repartition_if_small(docs))
    return predictions.select("doc_id", _held_out_flag(), "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each document its SimHash fingerprint and the smallest id among its near duplicates."""
    groups = SimHash().group(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model fitted on the training split."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    scored = fit_toxicity(spark, data_dir).score(docs)
    return scored.select("doc_id", _held_out_flag(), "score", "predicted")


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing the site template."""
    pages = SiteTemplates().extract(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return pages.select("page_id", "url", "text", n_chars, "n_template_blocks")


def search_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    levels: int = 64,
) -> DataFrame:
    """Run an exact top-k search for each vector whose id is a multiple of ``query_every``.

    Each component x is quantized to floor(levels * x), so scores are integers and reproducible
    across machines.
    """
    vectors = read_table(spark, data_dir, "embeddings").where(
        is_finite(col("embedding"))
    )
    quantized = transform(
        "embedding", lambda value: floor(levels * value.cast("double"))
    )
    candidates = vectors.select("vec_id", quantized.alias("embedding"))
    return ExactSearch(k).nearest(
        candidates.where(col("vec_id") % query_every == 0), candidates
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = QualityClassifier().fit(docs, _read_training_labels(spark, data_dir))
    scored = model.score(repartition_if_small(docs))
    return scored.select("doc_id", _held_out_flag(), "score", "predicted")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: matched word counts, items and spans."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    annotated = Benchmark(read_table(spark, data_dir, "benchmark")).mark(docs)
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(col("matches"), "item_id").alias("spans"),
    )


def remove_boilerplate_lines(
    spark: SparkSession, data_dir: str, min_sites: int = 10
) -> DataFrame:
    """Remove lines that occur in at least ``min_sites`` sources from each document."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    n_chars = length("text").cast("long").alias("n_chars")
    return (
        BoilerplateLineFilter(min_sites)
        .remove(docs)
        .select("doc_id", "text", n_chars, "n_removed")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix samples per document, with the source's target."""
    return (
        build_training_mixer()
        .plan(repartition_if_small(read_table(spark, data_dir, "documents")))
        .usage()
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document without exposing their values."""
    scanned = find_secrets(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(_format_spans(filter_secrets(*SECRET_PATTERNS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets"), "kind").alias("spans"),
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fit_toxicity(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the training split of a data directory."""
    docs = read_table(spark, folder, "documents")
    return ToxicityClassifier().fit(docs, _read_training_labels(spark, folder))


def build_training_mixer() -> Mixer:
    """Build a mixer that targets 1.5x the corpus size, capped at two epochs per source."""
    return Mixer(_cycle_source_weights, volume=1.5, max_epochs=2)


def _cycle_source_weights(sources: Sequence[Source]) -> list[int]:
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(~_is_held_out())


def _is_held_out() -> Column:
    """Flag a deterministic 25% of ids as held out from training. Returns null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def _held_out_flag() -> Column:
    return coalesce(_is_held_out(), lit(False)).alias("held_out")


def _format_spans(spans: Column, label: str) -> Column:
    """Format an array of spans as a string, such as ``hex:0:32,hex:40:72``."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span[label], span["start"], span["end"])
    )
    return array_join(formatted, ",")
