"""Tests for vendor file ingestion, marts and the monthly run. Names and file contents are synthetic."""

import json
import os

import pytest

from fundstrata.advisors import marts
from fundstrata.advisors.extracts import EXTRACTS, load_extracts
from fundstrata.operators.frames import local_frame
from fundstrata.plans.monthly import CampaignInputs, mart_row_counts, run_campaign
from fundstrata.sources.inputs import read_input
from tests.support import (
    assert_same_result,
    to_multiset,
    day,
    create_input_df,
    make_timestamp,
    stop_before_writing,
    collect_tuples,
)

SEGMENT = {
    "asset_class": "Real Estate",
    "vehicle_wrapper": "DST 1031 - Opportunity Zone Fund",
}


@pytest.fixture
def inputs(spark) -> CampaignInputs:
    names = ["Ann", None, "house style", "Dee", "Houseman"]
    overall_rows = [
        {
            "contact_id": n,
            "crd_number": n,
            "contact_name": name,
            "rank_aum": float(n),
            "firm_crd": 7 if n < 4 else 8,
        }
        for n, name in enumerate(names, 1)
    ]
    vehicle_rows = [
        {"crd_number": n, "sales_rank_12mo": rank}
        for n, rank in [(1, 1.0), (2, 2.0), (3, None)]
    ]
    accounts = [
        {"account_id": "x", "firm_crd": " 007", "funds_available": "OZ II"},
        {"account_id": "y", "firm_crd": "8", "funds_available": "#N/A"},
    ]
    contacts = [
        {
            "rep_crd": "01",
            "account_id": "x",
            "contact_id_18digit": "eligible",
            "last_modified_date": make_timestamp(1),
        },
        {
            "rep_crd": "01",
            "account_id": "y",
            "contact_id_18digit": "newer",
            "last_modified_date": make_timestamp(2),
        },
    ]
    return CampaignInputs(
        create_input_df(spark, "advisor_overall", overall_rows, as_of_date=day(31)),
        create_input_df(
            spark, "advisor_vehicle", vehicle_rows, as_of_date=day(31), **SEGMENT
        ),
        create_input_df(spark, "crm_accounts", accounts, store="live"),
        create_input_df(spark, "crm_contacts", contacts, store="live"),
        create_input_df(spark, "crm_record_types", []),
    )


def test_campaign_recovers_from_failure_between_marts_and_preserves_earlier_months(
    spark, warehouse, inputs
):
    overall_mart = warehouse.mart(marts.OVERALL_MART)
    with stop_before_writing(overall_mart):
        run_campaign(warehouse, inputs)
    assert run_campaign(warehouse, inputs) == day(31)
    february_df = create_input_df(
        spark, "advisor_vehicle", [{"as_of_date": day(59), "asset_class": "Energy"}]
    )
    assert run_campaign(warehouse, inputs._replace(vehicle=february_df)) == day(59)

    scores_df = (
        overall_mart.read()
        .filter("loaded_at IS NOT NULL")
        .select(
            "crd_number",
            "contact_id_18digit",
            "overall_alt_quintile",
            "oz_sales_rank_12mo",
            "oz_quintile",
        )
    )
    assert to_multiset(scores_df) == to_multiset(
        [
            (1, "eligible", 5, 1.0, 4),
            (2, None, 4, 2.0, 3),
            (3, None, 3, 0.0, 5),
            (4, None, None, None, None),
        ]
    )
    assert [
        len(warehouse.mart(name).read().columns) for name in marts.MART_SCHEMAS
    ] == [25, 33, 60]
    assert to_multiset(
        mart_row_counts(warehouse).groupBy("mart", "as_of_date").sum("row_count")
    ) == to_multiset(
        [
            ("firm_attributes", day(31), 2),
            ("firm_attributes", day(59), 2),
            ("campaign_vehicle", day(31), 3),
            ("campaign_overall", day(31), 4),
        ]
    )


def test_campaign_raises_without_as_of_date(spark, warehouse, inputs):
    with pytest.raises(ValueError, match="no as_of_date"):
        run_campaign(
            warehouse,
            inputs._replace(
                vehicle=create_input_df(spark, "advisor_vehicle", [SEGMENT])
            ),
        )


def test_overwrite_date_clears_date_on_empty_input_and_rejects_other_dates(
    spark, warehouse
):
    table = warehouse.mart("m")
    df = local_frame(spark, [(day(1),), (day(2),), (None,)], "as_of_date date")
    table.overwrite(df)
    marts.overwrite_date(table, day(1), df.limit(0))
    with pytest.raises(Exception, match="another date"):
        marts.overwrite_date(table, day(2), df)
    assert to_multiset(table.read()) == to_multiset([(day(2),), (None,)])


def test_vendor_files_load_once_match_columns_by_name_and_rescue_invalid_data(
    warehouse, tmp_path
):
    folder = tmp_path / "documents/advisor_vehicle/2025"
    folder.mkdir(parents=True)
    (folder / "January.csv").write_text(
        'As Of Date,Contact ID,Asset Class,AUM\r\n1/31/2025,1,"Real, Estate",1.5\r\n'
    )
    load_extracts(warehouse, str(tmp_path / "documents"))
    (folder / "February.csv").write_text(
        "aum,Remark,contact_id,as_of_date\n#N/A,call back,2,2025-02-28"
    )
    os.utime(folder / "February.csv", (make_timestamp(1).timestamp(),) * 2)
    (folder / "notes.txt").write_text("not\nan extract")
    load_extracts(warehouse, str(tmp_path / "documents"))
    loaded_df = (
        warehouse.advisor_extract("advisor_vehicle").read().orderBy("contact_id")
    )
    january_row, february_row = collect_tuples(
        loaded_df.select(
            "as_of_date", "contact_id", "asset_class", "aum", "_rescued_data"
        )
    )
    assert january_row == (day(31), 1, "Real, Estate", 1.5, None)
    assert february_row[:4] == (day(59), 2, None, None)
    assert json.loads(february_row[4]) == {"aum": "#N/A", "Remark": "call back"}
    assert warehouse.advisor_extract("advisor_overall").read().isEmpty()


def upload_and_load(warehouse, folder, files: dict[str, str]) -> list[tuple]:
    """Write and load the files, then return all advisor_overall rows as sorted (day of year, contact_id, aum) tuples."""
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(f"contact_id,aum,as_of_date\n{text}")
    load_extracts(warehouse, str(folder))
    loaded_df = warehouse.advisor_extract("advisor_overall").read()
    return sorted(
        collect_tuples(
            loaded_df.selectExpr("dayofyear(as_of_date)", "contact_id", "aum")
        )
    )


def test_corrected_month_replaces_original_with_same_or_new_file_name(
    warehouse, tmp_path
):
    folder = tmp_path / "documents"
    original_files = {
        "JAN 100%+.CSV": "1,10,2025-01-31",
        "rest.csv": "2,20,2025-01-31\n1,30,2025-02-28",
    }
    original_files = {
        f"advisor_overall/{name}": text for name, text in original_files.items()
    }
    assert upload_and_load(warehouse, folder, original_files) == [
        (31, 1, 10),
        (31, 2, 20),
        (59, 1, 30),
    ]
    corrected_files = {"advisor_overall/JAN 100%+.CSV": "1,99,2025-01-31"}
    assert upload_and_load(warehouse, folder, corrected_files) == [
        (31, 1, 99),
        (31, 2, 20),
        (59, 1, 30),
    ]
    with stop_before_writing(warehouse.vendor_files):
        upload_and_load(
            warehouse, folder, {"advisor_overall/again.csv": "1,77,2025-01-31"}
        )
    assert upload_and_load(warehouse, folder, {}) == [(31, 1, 77), (59, 1, 30)]


def test_keeps_highest_delivery_version_regardless_of_part_arrival_order(
    warehouse, tmp_path
):
    folder = tmp_path / "documents"
    format_name = "overall_20250131_v{}_{}.csv".format
    ignored_files = dict.fromkeys(
        [
            f"~${format_name(11, 1)}",
            f"{format_name(11, 1)}.part",
            format_name(11, "1 - Copy"),
            "read me.txt",
        ],
        "9,9,",
    )
    assert upload_and_load(
        warehouse,
        folder,
        {format_name(1, 1): "1,1,", format_name(1, 2): "2,1,"} | ignored_files,
    ) == [(31, 1, 1), (31, 2, 1)]
    assert upload_and_load(
        warehouse, folder, {format_name(10, 1).upper(): "1,10,"}
    ) == [(31, 1, 10)]
    assert upload_and_load(
        warehouse, folder, {format_name(9, 1): "1,9,", format_name(10, 2): "3,10,"}
    ) == [(31, 1, 10), (31, 3, 10)]
    assert warehouse.vendor_files.read().filter("extract_name IS NULL").count() == len(
        ignored_files
    )


def test_vendor_extracts_round_trip_through_csv(spark, rough_data, warehouse, tmp_path):
    csv_options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    for name in EXTRACTS:
        read_input(spark, rough_data, name).repartition(3).write.csv(
            str(tmp_path / "documents" / name), **csv_options
        )
    load_extracts(warehouse, str(tmp_path / "documents"))
    for name in EXTRACTS:
        original_df = read_input(spark, rough_data, name).replace("", None)
        assert_same_result(
            warehouse.advisor_extract(name).read().select(*original_df.columns),
            original_df.toArrow(),
        )
