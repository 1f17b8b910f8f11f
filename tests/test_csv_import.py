"""Ordinary CSV files. All records, the broken ones included, are made up for the tests."""

import csv
import io
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from airtide.sources import csv_records
from tests.tables import START


def read_csv_fields(spark, input_dir):
    records_df = csv_records.read_records(spark, str(input_dir)).orderBy(
        "path", "line_id"
    )
    return [
        row[0]
        for row in records_df.select(csv_records.fields(F.col("line_text"))).collect()
    ]


@pytest.mark.parametrize("piece_bytes", [97, 1 << 20])
def test_fields_match_pandas_regardless_of_split_boundaries(
    spark, setting, tmp_path, piece_bytes
):
    rng, buffer = random.Random(3), io.StringIO()
    fragments = [
        "a",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        '",',
        ',"',
        "é",
        "\\",
        "x\n" * 30,
    ]
    for quoting in [csv.QUOTE_MINIMAL, csv.QUOTE_ALL] * 20:
        row = ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(3)]
        csv.writer(buffer, quoting=quoting).writerow(row)
    buffer.write('5" of rain,"half"way, "not quoted"')
    (tmp_path / "odd.csv").write_bytes(buffer.getvalue().encode("utf-8-sig"))
    setting("spark.sql.files.maxPartitionBytes", piece_bytes)
    expected = pd.read_csv(
        tmp_path / "odd.csv", header=None, dtype=str, keep_default_na=False
    )
    assert read_csv_fields(spark, tmp_path) == expected.values.tolist()


def test_unclosed_quote_invalidates_only_its_own_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 20)
    (tmp_path / "a.csv").write_text('1,"never closed\n2,b\n')
    (tmp_path / "b.csv").write_text('3,"closed too late\n4,d\n5,e"\n6,"f\ng"\n')
    expected = [None, ["2", "b"], None, ["4", "d"], ["5", 'e"'], ["6", "f\ng"]]
    assert read_csv_fields(spark, tmp_path) == expected
