"""Test delimited text parsing and the landing zone. All file contents are synthetic, some deliberately malformed."""

import csv
import io
import json
import random
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest

from fundstrata.feed.typed import read_typed
from fundstrata.operators.frames import local_frame
from fundstrata.sources import delimited
from fundstrata.sources.files import list_files
from fundstrata.sources.landing import land_extracts, list_landed_files
from fundstrata.sources.records import read_records
from fundstrata.sources.rescue import rescue_unbound
from tests.support import (
    to_multiset,
    day,
    create_input_df,
    make_timestamp,
    collect_tuples,
)


@pytest.fixture(params=["cells", "files"])
def records(request, spark, tmp_path):
    """Return a function that parses delimited text into records, from either a DataFrame column or files."""

    def parse_records(*texts: str) -> list[tuple]:
        texts_df = local_frame(spark, [(text,) for text in texts], "text string")
        columns = delimited.column_names(
            sorted(delimited.header_names(texts_df)), reserved=[]
        )
        if request.param == "cells":
            return collect_tuples(
                rescue_unbound(delimited.split_records(texts_df, columns))
            )
        for index, text in enumerate(texts):
            (tmp_path / f"{index}.csv").write_bytes(text.encode())
        files_df = list_files(spark, str(tmp_path)).select("path")
        return collect_tuples(
            rescue_unbound(read_records(files_df, str(tmp_path), columns)).drop("path")
        )

    return parse_records


def test_csv_writer_output_round_trips(records):
    rng, texts, expected = random.Random(1), [], []
    for _ in range(40):
        rows = [
            {
                name: "".join(rng.choices('ab |"\n\\é😀,', k=rng.randint(0, 5)))
                for name in "ABC"
            }
            for _ in range(rng.randint(1, 6))
        ]
        rows.append({"A": "x\r\ny", "B": '""', "C": '"'})
        line_end = rng.choice(["\n", "\r\n"])
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, rng.sample("ABC", 3), delimiter="|", lineterminator=line_end
        )
        writer.writeheader()
        writer.writerows(rows)
        texts.append(
            rng.choice([buffer.getvalue(), buffer.getvalue().removesuffix(line_end)])
        )
        expected += [(*(row[name] or None for name in "ABC"), None) for row in rows]
    assert to_multiset(records(*texts)) == to_multiset(expected)


def test_malformed_records_are_preserved(records):
    text = (
        '\N{BYTE ORDER MARK}A|B\n\nshort\r\n\r\n1|2|3|\n5" pipe|6\n \n|\na\rb|"c\r"\r\n'
    )
    expected = [
        ("short", None, None),
        ("1", "2", '{"_c2":"3","_c3":""}'),
        ('5" pipe', "6", None),
        (" ", None, None),
        (None, None, None),
        ("a\rb", "c\r", None),
    ]
    assert to_multiset(records(text)) == to_multiset(expected)


def test_duplicate_header_maps_first_column_and_rescues_the_rest(records):
    assert records("A|A|B\n1|2|3") == [("1", "3", '{"_c1":"2"}')]


def test_header_names_are_treated_as_literals(spark):
    names = ["${env:HOME}", "a`b", "it's", "x.y"]
    texts_df = local_frame(spark, [("|".join(names) + "\n1|2|3|4",)], "text string")
    parsed_df = delimited.split_records(
        texts_df, {name: name for name in delimited.header_names(texts_df)}
    )
    assert list(parsed_df.first().asDict().items())[:4] == list(
        zip(names, "1234", strict=True)
    )


def test_long_fields_with_many_quotes_are_not_truncated(records):
    value = 'a"\n' * 200_000
    assert records('A\n"' + value.replace('"', '""') + '"') == [(value, None)]


def test_small_files_are_combined_into_size_limited_arrow_batches(spark, tmp_path):
    long_value = "x" * 10_000
    for index, text in enumerate(["", "A|B", "B\n1|2", *[f"A|B\n|{long_value}"] * 120]):
        (tmp_path / f"{index}.csv").write_text(text)
    files_df = list_files(spark, str(tmp_path)).select("path").coalesce(1)
    with patch.object(
        files_df, "mapInArrow", wraps=files_df.mapInArrow
    ) as map_in_arrow_spy:
        records_df = rescue_unbound(
            read_records(files_df, str(tmp_path), {"A": "A", "B": "B"})
        ).drop("path")
    assert to_multiset(records_df) == {
        (None, long_value, None): 120,
        (None, "1", '{"_c1":"2"}'): 1,
    }
    read_partition = map_in_arrow_spy.call_args.args[0]
    batch_sizes = [
        batch.nbytes for batch in read_partition(files_df.toArrow().to_batches())
    ]
    assert len(batch_sizes) == 3 and max(batch_sizes) <= 2**19
    assert not list(read_partition([]))


def test_colliding_header_names_get_unique_column_names():
    names = delimited.column_names(
        ["Name", "NAME", "load_dts", ""], ["load_dts"], known={"name": "name"}
    )
    assert names == {
        "name": "name",
        "Name": "Name_",
        "NAME": "NAME__",
        "load_dts": "load_dts_",
        "": "_",
    }


def test_values_that_fail_to_cast_become_null_and_are_rescued(spark):
    text = "DEAL ID|DEAL DATE|SIZE (MN)|NOTE\n7|1/2/2025|1.5|x|\nseven|2025-02-30|1,250||extra"
    valid_row, invalid_row = collect_tuples(
        read_typed(local_frame(spark, [(text,)], "text string")).orderBy(
            "DEAL ID", ascending=False
        )
    )
    assert valid_row == (7, day(2), Decimal("1.50"), "x", None)
    assert invalid_row[:4] == (None,) * 4
    assert json.loads(invalid_row[4]) == {
        "DEAL ID": "seven",
        "DEAL DATE": "2025-02-30",
        "SIZE (MN)": "1,250",
        "_c4": "extra",
    }


def land_feed_calls(spark, root: Path, *calls: dict) -> None:
    calls_df = create_input_df(
        spark,
        "feed_calls",
        calls,
        api_domain="deals",
        target_table="t",
        started_at=make_timestamp(2, 23),
    )
    land_extracts(calls_df, str(root)).count()


def test_landing_skips_empty_extracts_and_preserves_bytes(spark, tmp_path):
    texts = [
        None,
        "",
        "A|B",
        "A|B\r\n\r\n\n",
        '"A\nB"\n',
        "A\r\nü😀",
        'A\n"1\n2"\n\n3\n',
    ]
    land_feed_calls(
        spark,
        tmp_path,
        *({"run_id": n, "csv_text": text} for n, text in enumerate(texts)),
    )
    land_feed_calls(
        spark, tmp_path, {"run_id": 7, "csv_text": "A\n1", "api_domain": ""}
    )
    assert to_multiset(list_landed_files(spark, str(tmp_path))) == to_multiset(
        [
            (5, "deals/t/t_5_20250102.csv", day(2), 1, 9),
            (6, "deals/t/t_6_20250102.csv", day(2), 2, 11),
        ]
    )
    assert (tmp_path / "deals/t/t_5_20250102.csv").read_bytes() == texts[5].encode()


def test_landing_rerun_overwrites_only_the_file_with_the_same_run_id(spark, tmp_path):
    land_feed_calls(
        spark,
        tmp_path,
        {"run_id": 1, "csv_text": "A\nold"},
        {"run_id": 2, "csv_text": "A\nother"},
    )
    land_feed_calls(spark, tmp_path, {"run_id": 1, "csv_text": "A\nnew"})
    assert [path.read_text() for path in sorted((tmp_path / "deals/t").iterdir())] == [
        "A\nnew",
        "A\nother",
    ]


def test_landing_prevents_path_traversal_and_hidden_files(spark, tmp_path):
    root = tmp_path / "a/b/landing"
    names = ["..", "../../out", "_hidden", "a*b", "deals[eu]", "%41+", "my table"]
    calls = (
        {"run_id": n, "api_domain": x, "target_table": x, "csv_text": "A\n1"}
        for n, x in enumerate(names)
    )
    land_feed_calls(spark, root, *calls)
    assert all(path.parents[2] == root for path in tmp_path.rglob("*.csv"))
    paths = dict(
        collect_tuples(
            list_landed_files(spark, str(root)).select("run_id", "file_path")
        )
    )
    assert paths == {
        n: f"{name}/{name}/{name}_{n}_20250102.csv" for n, name in enumerate(names)
    }
