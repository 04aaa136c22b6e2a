"""Test CSV document parsing. All file contents are synthetic, some deliberately malformed."""

from fundstrata.sources.documents import read_documents
from fundstrata.sources.rescue import convert_or_rescue
from tests.support import to_multiset


def read(spark, directory, files: dict[str, str]):
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    records_df = read_documents(
        spark, [str(directory / name) for name in files], ["id", "full_name"]
    )
    return to_multiset(convert_or_rescue(records_df, {}, {}).drop("path"))


def test_columns_are_mapped_per_file_header_and_extra_fields_are_rescued(
    spark, tmp_path
):
    files = {
        "plain.csv": 'id,full_name\n1,"Doe, ""J""\nJr"\n\n2,a\\b,surplus',
        "June [final] 100%+.csv": '\N{BYTE ORDER MARK}"Full\nName",ID,Note,Note\r\n Ann ,3,x,y\r\n',
        "late long header.csv": f"\n\n{'é' * 9000},id\n,4\n",
        "blank.csv": "\n",
        "header only.csv": "id,other\n",
    }
    assert read(spark, tmp_path, files) == to_multiset(
        [
            ("1", 'Doe, "J"\nJr', None),
            ("2", "a\\b", r'{"_record":"2,a\\b,surplus"}'),
            ("3", " Ann ", '{"Note":"x","_c3":"y"}'),
            ("4", None, None),
        ]
    )


def test_file_larger_than_max_partition_bytes_is_read_with_one_header(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    text = "full_name,id\n" + "".join(f'"two\nlines",{n}\n' for n in range(500))
    assert read(spark, tmp_path, {"large.csv": text}) == to_multiset(
        (str(n), "two\nlines", None) for n in range(500)
    )
