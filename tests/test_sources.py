"""Tests for reading raw files. The malformed lines and documents are synthetic."""

from datetime import date, datetime

import pytest

from tests.comparing import assert_same_rows
from tests.making import collect_by_key, make_transaction, make_transactions_df
from tillwatch.operators.core.frames import create_local_dataframe
from tillwatch.plans.ingest import load_transaction_files
from tillwatch.sources import account_documents as documents
from tillwatch.sources.outputs import publish
from tillwatch.sources.tables import load_table, with_default_columns
from tillwatch.sources.transaction_files import read_lines


def parse_uploads(spark, bodies):
    return documents.parse_account_documents(
        create_local_dataframe(spark, zip(bodies), "body string")
    )


def test_account_document_must_be_single_json_object_with_string_id(spark):
    expected_reasons = {
        '\n{"account_id": "a",\n "more": {"x": 1, "x": 2}} ': None,
        None: documents.EMPTY_BODY,
        " ": documents.EMPTY_BODY,
        '[{"account_id": "a"}]': documents.NOT_AN_OBJECT,
        "null": documents.NOT_AN_OBJECT,
        '{"account_id": "a", "lat": 1': documents.MALFORMED_JSON,
        '{"account_id": "a"} trailing': documents.MALFORMED_JSON,
        '{"account_id": "a"}, {"account_id": "b"}': documents.MALFORMED_JSON,
        '{"account_id": "a"}]': documents.MALFORMED_JSON,
        "{'account_id': 'a'}": documents.MALFORMED_JSON,
        '{"account_id": ""}': documents.NO_ACCOUNT_ID,
        '{"account_id": 7}': documents.NO_ACCOUNT_ID,
        '{"inner": {"account_id": "a"}}': documents.NO_ACCOUNT_ID,
    }
    assert (
        collect_by_key(parse_uploads(spark, expected_reasons), "reason", "body")
        == expected_reasons
    )


def test_account_fields_respect_json_types(spark):
    bodies = [
        r'{"account_id": "a", "zip": " 007\t", "lat": -2, "long": 1.5e1,'
        ' "city_pop": 9, "dob": "2000-02-29"}',
        '{"account_id": "b", "zip": null, "lat": "2", "long": true,'
        ' "city_pop": 9.0, "dob": "2001-02-29"}',
    ]
    parsed_df = parse_uploads(spark, bodies).select(
        "account_id", "zip", "lat", "long", "city_pop", "dob"
    )
    assert_same_rows(
        parsed_df,
        [("a", " 007\t", -2.0, 15.0, 9, date(2000, 2, 29)), ("b", *[None] * 5)],
    )


def test_mixed_schema_files_load_once_and_invalid_lines_are_quarantined(
    spark, tmp_path, folder
):
    long_name = 'a, ""b"" ' * 20_000
    (tmp_path / "one.csv").write_text(
        ",amt,merchant,trans_date_trans_time\n"
        f'0, 1.5e1 ,"{long_name}",2025-04-08 10:00:00\n'
        '1,2,"cut short\n'
        "\n"
        "2,3\n"
        "3,$4, padded ,yesterday\n"
    )
    (tmp_path / "two.csv").write_text("trans_num,amt\nt1,5\n")
    load_transaction_files(read_lines(spark, f"{tmp_path}/one.csv"), folder)
    result = load_transaction_files(read_lines(spark, f"{tmp_path}/*.csv"), folder)

    accepted_df = result.accepted.read().select(
        "line_no", "trans_num", "amt", "merchant", "trans_ts", "is_fraud"
    )
    first_row = (
        1,
        "0",
        15.0,
        long_name.replace('""', '"'),
        datetime(2025, 4, 8, 10),
        0,
    )
    assert_same_rows(accepted_df, [first_row, (5, "1", None, " padded ", None, 0)])
    rejected_rows = [
        (2, "unclosed_quote"),
        (4, "wrong_field_count"),
        (1, "no_time_column"),
    ]
    assert_same_rows(
        result.quarantine.read().select("line_no", "reason"), rejected_rows
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    (tmp_path / "long.csv").write_text("".join(f"{n}\n" for n in range(1000)))
    lines_df = read_lines(spark, str(tmp_path)).select("line_no", "line_text")
    assert_same_rows(lines_df, [(n, str(n)) for n in range(1000)])


def test_generated_keys_follow_file_name_order_regardless_of_file_size(spark, tmp_path):
    for name, amounts in {"a": range(2), "b": range(2, 50), "c": range(50, 60)}.items():
        (tmp_path / f"{name}.csv").write_text(
            "amt\n" + "".join(f"{n}\n" for n in amounts)
        )
    keyed_df = with_default_columns(load_table(spark, f"{tmp_path}/*.csv"))
    assert_same_rows(keyed_df, [(float(n), str(n), 0) for n in range(60)])


def test_integer_columns_accept_zero_fractional_part(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "city_pop,is_fraud,zip\n7700.0,1.0,10.0\n100,0.5,\n"
    )
    loaded_df = load_table(spark, f"{tmp_path}/export.csv")
    assert_same_rows(loaded_df, [(7700, 1, "10.0"), (100, None, None)])


def test_loads_partitioned_parquet_directory_without_extension(spark, folder):
    df = make_transactions_df(
        spark, [make_transaction("1"), make_transaction("2", category="fuel")]
    )
    df.write.partitionBy("category").parquet(folder)
    assert collect_by_key(load_table(spark, folder), "category") == {
        "1": "food",
        "2": "fuel",
    }


def test_csv_round_trip_preserves_values(spark, folder):
    row = make_transaction(
        "1", merchant=' Café "Zwölf", Ltd ', zip="00404", dob=date(1990, 1, 2), amt=1e-7
    )
    df = make_transactions_df(spark, [row, {"trans_num": "2"}])
    with publish(spark, folder) as output:
        output.write_csv(output.write_table(df))
    assert_same_rows(load_table(spark, output.csv_path), df, tolerance=0)
    assert_same_rows(load_table(spark, folder), df, tolerance=0)
