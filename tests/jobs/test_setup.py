"""Tests for warehouse setup and the command-line interface."""

import pytest
from pyspark.sql.functions import col

from fundstrata.cli import main
from fundstrata.crm.archive import archive_versions
from fundstrata.crm.replication import replicate
from fundstrata.operators.frames import local_frame
from fundstrata.plans.setup import build_inventory, set_up_warehouse
from fundstrata.sources.inputs import read_input
from fundstrata.warehouse import Warehouse
from tests.jobs.test_replication import LEADS, pulls
from tests.support import to_multiset, day, make_timestamp


def test_setup_preserves_existing_data_and_views_reflect_table_updates(
    spark, warehouse, tiny_data
):
    endpoints_df = read_input(spark, tiny_data, "endpoint_registry")
    versions_df = local_frame(
        spark,
        [("closed", make_timestamp(1)), ("open", None)],
        "name string, end_at timestamp",
    )
    warehouse.crm_replica("lead").overwrite(versions_df.filter("end_at IS NULL"))
    tables = set_up_warehouse(warehouse, endpoints_df, ["lead"])
    tables["lead_history"].append(versions_df)
    tables["firm_attributes"].append(local_frame(spark, [(day(1),)], "as_of_date date"))
    assert to_multiset(spark.sql("SELECT * FROM lead_all")) == to_multiset(versions_df)
    inventory_df = build_inventory(
        warehouse, set_up_warehouse(warehouse, endpoints_df, ["lead"])
    ).filter("row_count > 0")
    assert to_multiset(inventory_df) == to_multiset(
        [
            ("registry", "table", 11, endpoints_df.count()),
            ("firm_attributes", "table", 25, 1),
            ("lead_history", "table", 2, 2),
            ("lead_all", "view", 2, 2),
        ]
    )


def test_views_in_new_session_reflect_subsequent_writes(
    spark, warehouse, tiny_data, capsys
):
    replica = replicate(warehouse, LEADS, pulls(spark, ("a", "old", 1, 10)))
    mart = set_up_warehouse(
        warehouse, read_input(spark, tiny_data, "endpoint_registry"), ["lead"]
    )["firm_attributes"]
    reader_session = spark.newSession()
    Warehouse(reader_session, warehouse.root).attach()
    assert (
        reader_session.sql("SELECT * FROM firm_attributes").dtypes == mart.read().dtypes
    )

    for firm in ("replaced", "current"):
        mart.replace_slices(
            [day(1)],
            local_frame(spark, [(day(1), firm)], "as_of_date date, firm_crd string"),
        )
    assert to_multiset(reader_session.sql("SELECT firm_crd FROM firm_attributes")) == {
        ("current",): 1
    }
    replicate(warehouse, LEADS, pulls(spark, ("a", "new", 5, 11)))
    all_versions = to_multiset(
        [
            ("a", "old", make_timestamp(1), make_timestamp(5)),
            ("a", "new", make_timestamp(5), None),
        ]
    )
    assert to_multiset(reader_session.sql("SELECT * FROM lead")) == all_versions
    archive_versions(replica, warehouse.crm_archive("lead"), "Id", closed_before=day(9))
    assert to_multiset(reader_session.sql("SELECT * FROM lead_all")) == all_versions
    main(["sql", "--root", warehouse.root, "SELECT `Stage.Name` FROM lead_history"])
    assert "|old " in capsys.readouterr().out


def test_view_raises_after_merge_on_keys_unknown_at_attach_time(spark, warehouse):
    table = warehouse.table("rollups/late_keys")
    table.overwrite(spark.range(2))
    warehouse.attach()
    table.merge(spark.range(1), ["id"])
    with pytest.raises(Exception, match="attach again"):
        spark.table("late_keys").collect()
    assert warehouse.compact() == ["rollups/late_keys"]
    assert spark.table("late_keys").count() == 2


def test_cli_lists_queries_and_does_not_overwrite_output(
    spark, tiny_data, tmp_path, capsys
):
    main(["list"])
    assert "overall_campaign " in capsys.readouterr().out
    command = [
        "query",
        "route_endpoints",
        "--data",
        tiny_data,
        "--output",
        str(tmp_path / "routes"),
    ]
    main(command)
    with pytest.raises(Exception, match="already exists"):
        main(command)
    assert "load_group" in spark.read.parquet(str(tmp_path / "routes")).columns


def test_cli_builds_marts_from_crm_extracts_and_vendor_files(
    spark, warehouse, tiny_data, tmp_path
):
    table_by_object = {
        "account": "crm_accounts",
        "contact": "crm_contacts",
        "recordtype": "crm_record_types",
        "investment": "crm_investment_extracts",
    }
    for name, table in table_by_object.items():
        extracts_df = read_input(spark, tiny_data, table).withColumn(
            "extracted_at", col("system_modstamp")
        )
        extracts_df.write.parquet(str(tmp_path / "pulls" / name))
    for name in ("advisor_overall", "advisor_vehicle"):
        read_input(spark, tiny_data, name).write.csv(
            str(tmp_path / "documents" / name), header=True, escape='"'
        )
    main(["crm", "--root", warehouse.root, "--pulls", str(tmp_path / "pulls")])
    main(
        ["vendor", "--root", warehouse.root, "--documents", str(tmp_path / "documents")]
    )
    main(["monthly", "--root", warehouse.root])
    enriched_df = (
        warehouse.mart("campaign_overall")
        .read()
        .select("institution_type", "contact_id_18digit", "oz_quintile")
    )
    assert not enriched_df.dropna().isEmpty()
