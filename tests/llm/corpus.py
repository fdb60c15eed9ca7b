"""Small test corpora with synthetic languages, insults and low-quality text."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelcast.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "ka": "ka ri to mu se na po li".split(),
    "öz": "öz ün gür şe ça bı dö rek".split(),
    "жи": "жи ра но ве ду ми ко ст".split(),
}
INSULTS = ["grubwort", "snivelkin", "dolthead"]
# Names that collide with the operators' output or temporary columns, plus some that need quoting.
CLASHING_COLUMNS = (
    """score predicted fingerprint component_id line row key id label luck size position
shard matches secrets n_removed page host _row _row_ _cuts _scan _salt _key _salts _pieces _removed
_template a.b `q`""".split()
)


def prose(seed: int, words: int = 60, lang: str = "ka") -> str:
    """Generate text from words of one to four syllables, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def insulting(seed: int, words: int = 60) -> str:
    """Generate text with two insults inserted at random positions."""
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, source[, lang]])`` tuples."""
    padded_rows = [(*row, *(None, None, "site", "ka")[len(row) :]) for row in rows]
    records = [
        (i, text, lang, source, text and len(text) or 0)
        for i, text, source, lang in padded_rows
    ]
    return create_small_dataframe(spark, records, DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CLASHING_COLUMNS``, with its own name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_columns_passed_through(df: DataFrame, replaced: Iterable[str] = ()) -> None:
    """Assert that column names are unique and clashing columns not in ``replaced`` are unchanged."""
    assert len(df.columns) == len(set(df.columns))
    first_row = df.first()
    assert all(
        first_row[name] == name for name in CLASHING_COLUMNS if name not in replaced
    )


def count_value_combinations(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))
