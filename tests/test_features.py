"""Tests for feature rows, fundamentals and scaling against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from equity_engine.operators.features import FeatureSpec, feature_rows
from equity_engine.operators.fundamentals import current_fundamentals
from equity_engine.operators.point_in_time import as_of_features
from equity_engine.operators.scaling import Quartiles, fit_quartiles
from equity_engine.plans.preparation import extend_features, prepare, read_clean_table
from equity_engine.sources.tables import Table
from equity_engine.workspace import create_small_df
from tests.builders import NAN, make_bar, make_raw_tables, make_statement
from tests.comparison import assert_same_rows, to_sorted_tuples


def test_feature_rows_keep_restatements_and_remove_duplicates(spark):
    bars = [
        make_bar(symbol, day)
        for symbol in "AAB"
        for day in ("2023-10-09", "2040-01-01", "2021-01-01")
    ]
    statements = [
        make_statement(symbol, year) for symbol in "AAB" for year in ("2023", "2040")
    ]
    restatements = [
        make_statement("A", "2023", eps=2.0),
        make_statement("A", "2023", eps=NAN),
        make_statement("A", "2023", "42", eps=3.0),
    ]
    features_df = feature_rows(
        make_raw_tables(spark, bars, statements, income=statements + restatements)
    )
    expected = [(1696809600, 42, 1), (1696809600, 42, 2), (2208988800, 42, 1)]
    assert to_sorted_tuples(features_df["epoch_seconds", "cik", "eps"]) == expected


def test_extra_column_becomes_feature_unless_name_collides(spark):
    tables = make_raw_tables(spark, [make_bar()], [make_statement()])
    tables["income"] = tables["income"].withColumn("tax.paid", F.lit(" 7 "))
    assert (
        feature_rows(tables, FeatureSpec().dropping("no_such_column")).first()[
            "tax.paid"
        ]
        == 7
    )
    assert current_fundamentals(tables).first()["tax.paid"] == 7
    with pytest.raises(ValueError, match="inventory"):
        feature_rows(tables, FeatureSpec(cash_flow_drop=()))


def test_join_keys_are_configurable(spark):
    tables = make_raw_tables(
        spark, [make_bar()], [make_statement()], income=[make_statement(cik="another")]
    )
    assert feature_rows(tables).isEmpty()
    assert (
        feature_rows(
            tables, FeatureSpec(join_keys=("symbol", "calendar_year")).dropping("cik")
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "settings", [{"precision": "float16"}, {"join_keys": ("cik",)}]
)
def test_feature_spec_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        FeatureSpec(**settings)


def test_current_fundamentals_do_not_fall_back_to_other_years(spark):
    statements = [
        make_statement(),
        make_statement(year="2021", operating_cash_flow=5.0, revenue=5.0),
    ]
    fundamentals_df = current_fundamentals(
        make_raw_tables(
            spark, [], statements, balance_sheet=[make_statement(total_assets=NAN)]
        )
    )
    assert to_sorted_tuples(
        fundamentals_df[
            "calendar_year", "total_assets", "operating_cash_flow", "revenue"
        ]
    ) == [("2020", 0, 0, 1)]


def test_as_of_join_uses_statement_from_day_after_all_parts_are_published(spark):
    older_filing = make_statement(year="2018", accepted_date="2019-02-01")
    filings = [
        older_filing,
        make_statement(year="2019", accepted_date="2020-02-01 08:00:00"),
    ]
    late_income = [
        older_filing,
        make_statement(year="2019", accepted_date="2020-02-03"),
        {**older_filing, "accepted_date": "2020-03-01"},
    ]
    expected_year_by_date = {
        "2019-02-01": None,
        "2019-02-02": "2018",
        "2020-02-03": "2018",
        "2020-02-04": "2019",
        "2030-01-01": "2019",
    }
    features_df = as_of_features(
        make_raw_tables(
            spark,
            [make_bar(day=day) for day in expected_year_by_date],
            filings,
            income=late_income,
        )
    )
    assert to_sorted_tuples(features_df["trade_date", "calendar_year"]) == [
        pair for pair in expected_year_by_date.items() if pair[1]
    ]


def test_scales_by_interquartile_range(spark):
    records = [
        (1.0, 7.0, None),
        (2.0, 7.0, None),
        (3.0, 7.0, None),
        (4.0, 7.0, None),
        (5.0, 100.0, None),
    ]
    df = create_small_df(
        spark, [*records, (NAN, None, None)], "spread double, flat double, empty double"
    )
    quartiles = fit_quartiles(df, df.columns, tolerance=0)
    assert (quartiles.q1, quartiles.q3) == ((2, 7, 0), (4, 7, 0))
    assert to_sorted_tuples(quartiles.apply(df)) == [
        (value, 0, 0) for value in (-0.5, 0, 0, 0.5, 1, 1.5)
    ]
    with pytest.raises(ValueError, match="flat"):
        quartiles.apply(df.drop("flat"))


def test_clean_table_is_overwritten_and_read_with_matching_quartiles(
    spark, odd_dir, folder
):
    prepare(spark, odd_dir, folder)
    written_table = prepare(
        spark, odd_dir, folder, FeatureSpec(precision="float32").dropping("eps")
    )
    orphaned_quartiles = Quartiles(("other",), (0.0,), (1.0,))
    Table(spark, folder, "quartiles").replace(
        orphaned_quartiles.to_frame(spark), "fit-3"
    )

    clean_table = read_clean_table(spark, folder)
    assert clean_table.quartiles == written_table.quartiles
    assert {data_type for _, data_type in clean_table.rows.dtypes} == {"float"}
    assert_same_rows(clean_table.rows, written_table.rows)


def test_incremental_feature_append_matches_full_rebuild(spark, folder):
    old_bars = [make_bar(), make_bar("B"), make_bar(day="2021-06-01")]
    old_statements = [make_statement(), make_statement("B", cik="7")]
    new_bars = [make_bar(volume=1.0), make_bar("B", close=11.0)]
    new_statements = [make_statement(year="2021")]
    merged_tables = make_raw_tables(
        spark, old_bars + new_bars, old_statements + new_statements
    )
    incremental_tables = make_raw_tables(spark, new_bars, new_statements)
    feature_table = Table(spark, folder)
    feature_table.replace(
        feature_rows(make_raw_tables(spark, old_bars, old_statements))
    )

    assert [
        extend_features(feature_table, merged_tables, incremental_tables).count()
        for _ in range(2)
    ] == [2, 0]
    assert_same_rows(feature_table.read(), feature_rows(merged_tables))
