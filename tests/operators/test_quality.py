"""Tests for key validation, column selection and type casting. The malformed values are synthetic."""

from pyspark.sql.types import StructType

from fundstrata.operators import quality
from fundstrata.operators.frames import local_frame
from tests.support import to_multiset, day, collect_tuples


def test_key_validation_rejects_only_nulls(spark):
    df = local_frame(
        spark,
        [("", " "), (None, "x"), (None, None)],
        "`DEAL ID` string, `A/B ID.` string",
    )
    assert collect_tuples(quality.drop_null_keys(df, df.columns)) == [("", " ")]
    failure_counts = quality.count_key_failures(df, df.columns)
    assert failure_counts == {
        "deal_id_not_null": 2,
        "a/b_id._not_null": 1,
        "dropped_rows": 2,
    }


def test_selects_columns_and_adds_missing_columns_as_nulls(spark):
    df = local_frame(spark, [(1, "x", 2.5)], "a int, `b.c` string, d double")
    selected_df = quality.select_columns(df, include=["b.c", "a", "d"], exclude=["d"])
    assert selected_df.columns == ["b.c", "a"]
    restored_df = quality.ensure_columns(selected_df, ["a", "d"], like=df)
    assert (
        collect_tuples(restored_df) == [("x", 1, None)]
        and dict(restored_df.dtypes)["d"] == "double"
    )


def test_conform_to_schema_casts_by_name_and_reports_failing_columns(spark):
    rows = [("1/2/2025", " 07", "x"), ("soon", "7.0", "3"), ("2025", None, "4")]
    df = local_frame(spark, rows, "day string, id string, n string")
    schema = StructType.fromDDL(
        "id bigint NOT NULL, day date NOT NULL, n int, absent string"
    )
    valid_df, rejected_df = quality.conform_to_schema(df, schema)
    assert to_multiset(valid_df) == {(7, day(2), None, None): 1}
    assert dict(collect_tuples(rejected_df.select("n", "failing_columns"))) == {
        "3": ["id", "day"],
        "4": ["id"],
    }
