"""Detect benchmark contamination in training text with an Aho-Corasick automaton.

Each normalised question and answer is indexed once, as non-overlapping seed n-grams of half the
window size. Every full window contains a seed, so a single pass over a text finds all occurrences.
Each seed hit is then extended word by word and mapped back to offsets in the original text.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from panelcast.functions.values import column
from panelcast.llm.columns import map_texts, row_key, unique_column_name, text_of
from panelcast.operators.columns import union_by_name
from panelcast.sources.files import Scratch, materialize

# A word is a sequence of ASCII alphanumeric or non-ASCII characters.
WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
NORMALIZATION_TABLE = bytes(
    code if WORD_PATTERN.match(chr(code)) else 0x20 for code in range(256)
).lower()

POSITION_FIELDS = ("first_word", "end_word", "start", "end")
MATCH_TYPE = pa.struct(
    [*((name, pa.int64()) for name in POSITION_FIELDS), ("item_id", pa.string())]
)
SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("matches", pa.list_(MATCH_TYPE))]
)


@dataclass(frozen=True)
class Benchmark:
    """Finds documents that share ``window`` consecutive words with a benchmark item.

    Each of an item's ``fields``, such as its question and answer, is matched independently. A field
    shorter than the window must match in full, and a field that is null or has no words never
    matches. Matching ignores ASCII case, punctuation and whitespace. Rows with the same id form one
    item. Items with a null id still produce matches but are omitted from ``item_ids``.

    Each automaton indexes about ``max_automaton_bytes`` of item text, which limits how much data is
    collected and broadcast; a worker needs roughly 70 times that in memory. Larger benchmarks are
    sharded across several automata, with one scan per shard and identical results.
    """

    items: DataFrame
    item_id: str = "item_id"
    fields: Sequence[str] = ("text",)
    window: int = 10
    max_automaton_bytes: int = 4 << 20

    def mark(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Add ``n_words``, ``matches``, ``n_hit``, ``item_ids`` and ``contaminated`` to each row.

        A match is a maximal span of words covered by windows from one item, reported as word
        indices and as code point offsets in the original text, both end-exclusive. ``n_hit`` counts
        the words covered by any match, and ``item_ids`` are sorted as strings.
        """
        scan_col = unique_column_name(docs, "scan")
        matches = col(scan_col)["matches"]
        output_cols = {
            "n_words": col(scan_col)["n_words"],
            "matches": sort_array(matches),
            "n_hit": _count_covered_words(matches),
            "item_ids": sort_array(array_distinct(array_compact(matches["item_id"]))),
            "contaminated": size(matches) > 0,
        }
        return (
            self._scan(docs, id_col, text_col, scan_col)
            .withColumns(output_cols)
            .drop(scan_col)
        )

    def remove_from(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Drop rows that match the benchmark, leaving the remaining rows unchanged."""
        scan_col = unique_column_name(docs, "scan")
        scanned_df = self._scan(docs, id_col, text_col, scan_col)
        return scanned_df.where(size(col(scan_col)["matches"]) == 0).drop(scan_col)

    def _scan(
        self, docs: DataFrame, id_col: str, text_col: str, scan_col: str
    ) -> DataFrame:
        """Add a ``SCAN_RESULT_TYPE`` struct as ``scan_col``.

        The documents are not shuffled if the benchmark fits in a single automaton.
        """
        passages_df = self.items.select(
            column(self.item_id).cast("string").alias("item_id"),
            explode(F.array(*map(text_of, self.fields))).alias("passage"),
        ).distinct()
        total_bytes = (
            passages_df.agg(F.sum(octet_length("passage") + 1)).first()[0] or 1
        )
        num_shards = math.ceil(total_bytes / self.max_automaton_bytes)

        def scan_shard(shard: int) -> Column:
            shard_df = passages_df.where(
                pmod(xxhash64("item_id", "passage"), num_shards) == shard
            )
            matcher = PassageMatcher(
                [tuple(row) for row in shard_df.collect()], self.window
            )
            return map_texts(
                docs.sparkSession,
                matcher.scan_batch,
                SCAN_RESULT_TYPE,
                text_of(text_col),
            )

        first_scan = scan_shard(0)
        if num_shards == 1:
            return docs.withColumn(scan_col, first_scan)
        key_col = unique_column_name(docs, "row")
        extra_matches_col = unique_column_name(docs, "more")
        keyed_df = docs.withColumn(key_col, row_key(id_col, text_col))
        with Scratch() as scratch:
            shard_match_dfs = (
                keyed_df.select(key_col, explode(scan_shard(i)["matches"]))
                for i in range(1, num_shards)
            )
            matches_df = union_by_name(
                materialize(df.toDF(key_col, extra_matches_col))
                for df in shard_match_dfs
            )
            matches_df = scratch.keep(
                matches_df.groupBy(key_col).agg(
                    collect_set(extra_matches_col).alias(extra_matches_col)
                )
            )
        joined_df = keyed_df.join(matches_df, key_col, "left")
        matches = concat(first_scan["matches"], coalesce(extra_matches_col, F.array()))
        return joined_df.withColumn(
            scan_col, first_scan.withField("matches", matches)
        ).drop(key_col, extra_matches_col)


@dataclass
class PassageMatcher:
    """Aho-Corasick matcher over (item id, passage) pairs. Each worker builds the automaton once."""

    passages: list[tuple[str | None, str]]
    window: int

    def scan_batch(self, texts: pa.Array) -> pa.Array:
        """Scan a batch of texts and return one ``SCAN_RESULT_TYPE`` struct per text."""
        return pa.array(map(self._scan_text, texts.to_pylist()), SCAN_RESULT_TYPE)

    @cached_property
    def _passage_words(self) -> list[list[bytes]]:
        return [_tokenize(passage) for _, passage in self.passages]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each seed to its (passage index, exclusive end word index) pairs."""
        seed_occurrences = defaultdict(list)
        for passage_idx, words in enumerate(self._passage_words):
            seed_len = (
                (self.window + 1) // 2 if len(words) >= self.window else len(words) or 1
            )
            for end in range(seed_len, len(words) + 1, seed_len):
                seed_occurrences[_join_with_spaces(words[end - seed_len : end])].append(
                    (passage_idx, end)
                )
        automaton = ahocorasick.Automaton()
        for pattern, occurrences in seed_occurrences.items():
            automaton.add_word(pattern, occurrences)
        automaton.make_automaton()
        return automaton

    def _scan_text(self, text: str) -> tuple[int, list[tuple]]:
        words = _tokenize(text)
        spans_by_item = defaultdict(list)
        for start, end, passage_idx in sorted(self._shared_runs(words)):
            item_spans = spans_by_item[self.passages[passage_idx][0]]
            if item_spans and start <= item_spans[-1][1]:
                item_spans[-1][1] = max(item_spans[-1][1], end)
            else:
                item_spans.append([start, end])
        char_spans = (
            word.span() for word in WORD_PATTERN.finditer(text if spans_by_item else "")
        )
        char_offsets = array("q", chain.from_iterable(char_spans))
        return len(words), [
            (start, end, char_offsets[2 * start], char_offsets[2 * end - 1], item_id)
            for item_id, item_spans in spans_by_item.items()
            for start, end in item_spans
        ]

    def _shared_runs(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, passage index) for each maximal word span shared with a passage.

        A span must cover a full window, or the whole passage if that is shorter.
        """
        if not len(self._automaton):
            return
        normalized_text = _join_with_spaces(words)
        word_pos, char_pos, end_by_alignment = 0, 0, {}
        for last_space, occurrences in self._automaton.iter(normalized_text):
            word_pos += normalized_text.count(" ", char_pos, last_space)
            char_pos = last_space
            for passage_idx, seed_end in occurrences:
                offset = seed_end - word_pos
                if end_by_alignment.get((passage_idx, offset), 0) >= word_pos:
                    continue
                passage_words = self._passage_words[passage_idx]
                start = end = word_pos
                while (
                    start > max(0, -offset)
                    and words[start - 1] == passage_words[start - 1 + offset]
                ):
                    start -= 1
                max_end = min(len(words), len(passage_words) - offset)
                while end < max_end and words[end] == passage_words[end + offset]:
                    end += 1
                end_by_alignment[passage_idx, offset] = end
                if end - start >= min(self.window, len(passage_words)):
                    yield start, end, passage_idx


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(NORMALIZATION_TABLE).split()


def _join_with_spaces(words: list[bytes]) -> str:
    """Join words with spaces, pad both ends with a space and decode one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match."""

    def make_state(word_count: Column, end: Column) -> Column:
        return struct(
            word_count.cast("long").alias("words"), end.cast("long").alias("end")
        )

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["end_word"])
        return make_state(
            acc["words"] + end - greatest(acc["end"], match["first_word"]), end
        )

    return aggregate(sort_array(matches), make_state(lit(0), lit(0)), merge_match)[
        "words"
    ]
