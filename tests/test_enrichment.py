"""Tests for holiday flags, disaster features, one-hot encoding and enrichment job outputs."""

from __future__ import annotations

from datetime import date, timedelta
from unittest.mock import patch

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelcast import DEFAULTS, InputError
from panelcast.models.training_data import TrainingData
from panelcast.operators.disasters import DisasterEffect
from panelcast.operators.encoding import Vocabulary
from panelcast.operators.holidays import add_holiday_flag
from panelcast.plans import enrichment, features
from panelcast.sources.tables import Inputs, create_small_dataframe
from tests import chain
from tests.comparison import values

LOCATION_SCHEMA = "date date, store_nbr int, city string, state string"


def june_date(day: int) -> date:
    return date(2017, 5, 31) + timedelta(day)


def make_holiday_events(spark, events):
    return spark.createDataFrame(chain.make_arrow_table("holiday_events", events))


def test_holiday_flag_matches_store_locale_without_duplicating_rows(spark):
    stores = [(1, "c1", "s1"), (2, "c2", "s1"), (3, "c3", "s2"), (4, None, None)]
    df = create_small_dataframe(
        spark,
        [(june_date(d), *store) for d in range(1, 6) for store in stores],
        LOCATION_SCHEMA,
    )
    events = [
        (june_date(1), "Holiday", "Local", "c1", None, False),
        (june_date(2), "Event", "Regional", "s1", None, False),
        (june_date(3), "Holiday", "National", None, None, True),
        (june_date(4), "Holiday", "National", None, None, False),
        (june_date(4), "Holiday", "National", None, None, False),
        (june_date(5), "Holiday", "Local", None, None, False),
    ]
    flagged_rows = (
        add_holiday_flag(df, make_holiday_events(spark, events))
        .orderBy("date", "store_nbr")
        .collect()
    )
    assert (
        "".join(str(int(row.is_holiday)) for row in flagged_rows)
        == "10001100000011110000"
    )


def test_disaster_effect_decays_from_onset_and_resets_on_new_disaster(spark):
    effect = DisasterEffect(half_life_days=1, aftermath_days=2)
    events = [
        (june_date(day), "Event", "Regional", "s1", "Flood relief", False)
        for day in (2, 3, 7)
    ]
    events += [(june_date(1), "Holiday", "Regional", "s1", "Storm Day", False)]
    events += [(june_date(1), "Event", "Regional", "s2", "Storm relief", False)]
    df = create_small_dataframe(
        spark, [(june_date(day), 1, "c1", "s1") for day in range(1, 9)], LOCATION_SCHEMA
    )
    features_df = effect.add(df, make_holiday_events(spark, events))
    assert values(features_df, "days_since_disaster") == [None, 0, 1, 2, 3, None, 0, 1]
    assert values(features_df, "disaster_effect") == [0, 1, 0.5, 0.25, 0.125, 0, 1, 0.5]


def test_first_unseen_and_null_categories_encode_as_all_zeros(spark):
    train_df = create_small_dataframe(spark, zip(["B", "A", "C", None]), "type string")
    vocabulary = Vocabulary.fit(train_df, ["type"])
    df = create_small_dataframe(
        spark, enumerate(["B", "A", "C", None, "Z"]), "id int, type string"
    )
    wide_df = vocabulary.add_columns(df)
    assert wide_df.columns == ["id", "type", "type_B", "type_C"]
    expected = [[1, 0], [0, 0], [0, 1], [0, 0], [0, 0]]
    assert [
        [row.type_B, row.type_C] for row in wide_df.orderBy("id").collect()
    ] == expected
    vectors = values(vocabulary.add_vector(df), "one_hot", "id")
    assert [vector.toArray().tolist() for vector in vectors] == expected


def test_large_vocabulary_is_fitted_and_applied_without_collecting_to_driver(
    spark, tmp_path, without_broadcasts
):
    history = [(n, june_date(1), 1, f"F{n:06}", 1.0, 0) for n in range(150_000)]
    data_dir = chain.write_tables(
        tmp_path / "in", sales_history=history, stores=chain.STORES
    )
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect

    def collect_with_size_check(df):
        rows = original_collect(df)
        assert len(rows) < 100
        return rows

    with patch.object(dataframe_cls, "collect", collect_with_size_check):
        vocabulary_df = enrichment.one_hot_vocabulary(
            spark, data_dir, f"{tmp_path}/out"
        )
        enriched_df = enrichment.enrich_history(spark, data_dir, f"{tmp_path}/out")
    assert vocabulary_df.where("column_name = 'family'").count() == 150_000
    assert (
        vocabulary_df.where(
            "indicator = printf('family_F%06d', feature_no + 1)"
        ).count()
        == 149_999
    )
    assert (
        enriched_df.where("indicators = array('family_' || family)").count() == 149_999
    )


def test_national_holidays_apply_to_unknown_and_null_stores(spark, tmp_path):
    keys = [
        (day, store) for day in (june_date(5), june_date(7)) for store in (1, 99, None)
    ]
    history = [(n, *key, "BREAD", 1.0, 0) for n, key in enumerate(keys)]
    data_dir = chain.write_tables(
        tmp_path,
        sales_history=history,
        stores=chain.STORES,
        holiday_events=chain.HOLIDAYS,
    )
    flagged_df = enrichment.holiday_flag(spark, data_dir)
    assert values(flagged_df, "is_holiday", "id") == [
        True,
        True,
        True,
        True,
        False,
        False,
    ]
    assert values(flagged_df, "is_local", "id") == [True] + [False] * 5


def test_one_hot_encodes_all_series_but_fits_on_known_stores_only(spark, tmp_path):
    series_keys = [(1, "A"), (1, "B"), (2, None), (99, "B"), (99, "C"), (None, "B")]
    history = [(n, june_date(1), *key, 1.0, 0) for n, key in enumerate(series_keys)]
    data_dir = chain.write_tables(tmp_path, sales_history=history, stores=chain.STORES)
    encoded_df = enrichment.one_hot(spark, data_dir)
    assert encoded_df.columns == [
        "store_nbr",
        "family",
        "family_B",
        "city_Birch",
        "type_B",
    ]
    assert sorted(map(tuple, encoded_df.collect())) == [
        (1, "A", 0, 0, 0),
        (1, "B", 1, 0, 0),
        (99, "B", 1, 0, 0),
        (99, "C", 0, 0, 0),
    ]


def test_indicator_column_name_collision_raises(spark):
    df = create_small_dataframe(spark, [("b", 1)], "type string, type_B int")
    with pytest.raises(InputError, match="type_b"):
        Vocabulary.fit(
            create_small_dataframe(spark, zip("ab"), "type string"), ["type"]
        ).add_columns(df)


def test_one_hot_matches_pandas_get_dummies_for_known_stores(spark, messy_dir):
    history, stores = (
        pd.read_parquet(f"{messy_dir}/{name}.parquet")
        for name in ("sales_history", "stores")
    )
    keys = ["store_nbr", "family"]
    series = history[keys].dropna().drop_duplicates().merge(stores).sort_values(keys)
    expected = pd.get_dummies(
        series[["family", "city", "state", "type"]], drop_first=True
    )
    actual = (
        enrichment.one_hot(spark, messy_dir).toArrow().to_pandas().sort_values(keys)
    )
    actual = actual[actual.store_nbr != chain.UNKNOWN_STORE].drop(columns=keys)
    assert [name.split("#")[0] for name in actual.columns] == list(expected.columns)
    assert (actual.to_numpy() == expected.to_numpy()).all()


def test_requests_are_encoded_with_saved_vocabulary(spark, messy_dir, tmp_path):
    enrichment.enrich_history(spark, messy_dir, f"{tmp_path}/out")
    no_history_dir = chain.write_tables(
        tmp_path / "in", **chain.generate_messy_tables() | {"sales_history": []}
    )
    enrichment.enrich_requests(spark, no_history_dir, f"{tmp_path}/out")

    vocabulary = Vocabulary.load(spark, f"{tmp_path}/out/vocabulary")
    names = values(vocabulary.indicators, "indicator", "feature_no")
    for table in ("enriched_history", "enriched_requests"):
        rows = spark.read.parquet(f"{tmp_path}/out/{table}").collect()
        assert {row.one_hot.size for row in rows} == {len(names)}
        assert any(row.indicators for row in rows)
        assert all(
            [names[i] for i in row.one_hot.indices] == row.indicators for row in rows
        )


def test_extra_columns_pass_through_and_numeric_ones_become_features(spark, tmp_path):
    data_dir = chain.write_tables(tmp_path, **chain.generate_messy_tables())
    for table_name, column, value in (
        ("sales_history", "till.no", 4),
        ("stores", "manager", "x"),
    ):
        table = pq.read_table(tmp_path / f"{table_name}.parquet")
        extended_table = table.append_column(column, pa.array([value] * len(table)))
        pq.write_table(extended_table, tmp_path / f"{table_name}.parquet")
    row = enrichment.enrich_history(spark, data_dir).first()
    assert (row["till.no"], row["manager"]) == (4, "x")
    data = TrainingData.build(Inputs(spark, data_dir), DEFAULTS)
    assert "manager" not in data.layout.names
    assert data.matrix().rows.first().features[data.layout.names.index("till.no")] == 4


def test_exported_features_match_saved_feature_list(spark, messy_dir, tmp_path):
    training_rows = features.training_table(spark, messy_dir, str(tmp_path)).collect()
    layout = TrainingData.load(spark, f"{tmp_path}/training_table").layout
    exported = {
        row[:3]: row for row in features.features_and_label(spark, messy_dir).collect()
    }
    assert len(layout.plain) == 13 and len(exported) == len(training_rows)
    feature_list_df = spark.read.parquet(f"{tmp_path}/training_table/features")
    assert values(feature_list_df, "feature", "position") == layout.names

    def get_expected_value(row, name):
        if name not in layout.plain:
            return name in row.indicators
        source_columns = [name, *layout.levels] if name in layout.levels else [name]
        return next(
            (row[column] for column in source_columns if row[column] is not None), -1
        )

    for row in training_rows:
        assert exported[row[:3]].features == [
            get_expected_value(row, name) for name in layout.names
        ]
        assert exported[row[:3]].label == row.label
