"""Test ingestion of CSV extracts and landed records. All malformed records here are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, replace, transform, when

from orderloom.functions import csv_text
from orderloom.ingest import extracts, landed, plain_sql, records
from orderloom.sources.inputs import read_input, create_local_df
from orderloom.sources.schemas import EXTRACTS, RAW_TABLES
from orderloom.streaming.queries import stream_raw_load
from tests.awkward_tables import generate_edge_case_tables, format_csv_record
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
    stopped_before_publishing,
    write_tables,
)


def write_extracts(spark, data_dir, output_dir, names=tuple(EXTRACTS)):
    for name in names:
        extracts.write_extract(
            read_input(spark, data_dir, f"raw_{name}"),
            extracts.extract_path(str(output_dir), name),
        )
    return str(output_dir)


def assert_fully_loaded(warehouse, data_dir):
    for name, expected_sql in plain_sql.LOADED_TABLES.items():
        assert_matches_sql(warehouse.read(f"raw.{name}"), data_dir, expected_sql)
    columns = ", ".join(records.REJECT_COLUMNS)
    rejects_sql = f"SELECT {columns} FROM ({plain_sql.VALIDATED_RECORDS}) WHERE reject_reason IS NOT NULL"
    assert_matches_sql(warehouse.read(records.REJECTS_TABLE), data_dir, rejects_sql)


def parse_expected_fields(text):
    """Parse a CSV record character by character and return its fields, or None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in text:
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
            fields[-1] += character.strip('"')
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1], state = fields[-1] + '"' * (state == "closed"), "quoted"
        elif state == "closed" or character in '"\r\n':
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else fields


def test_split_record_matches_reference_parser_for_all_short_records(spark):
    texts = [
        "".join(chars)
        for length in range(8)
        for chars in product('a",\n', repeat=length)
    ]
    text = col("text")
    fields = transform(
        csv_text.split_record(text), lambda field: replace(field, lit('""'), lit('"'))
    )
    parsed_df = create_local_df(spark, zip(texts), "text string").select(
        text, when(csv_text.is_well_formed(text), fields)
    )
    assert dict(collect_rows(parsed_df)) == {
        record: parse_expected_fields(record) for record in texts
    }


def test_timestamp_pattern_matches_only_valid_dates(spark):
    def is_valid_date(year, month, day):
        try:
            return bool(date(year, month, day))
        except ValueError:
            return False

    dates = [
        *product([0, 1, 2023, 2024], range(14), range(33)),
        *((year, 2, 29) for year in range(10_000)),
    ]
    expected = {
        f"{year:04}-{month:02}-{day:02} 23:59:59": is_valid_date(year, month, day)
        for year, month, day in dates
    }
    df = create_local_df(spark, zip(expected), "text string")
    assert (
        dict(
            collect_rows(
                df.select(
                    "text",
                    csv_text.matches_pattern(df.text, csv_text.TIMESTAMP_PATTERN),
                )
            )
        )
        == expected
    )


def test_csv_load_preserves_all_values_except_empty_strings(
    spark, warehouse, data_dir, tmp_path
):
    counts_df = extracts.load_extracts(
        warehouse, write_extracts(spark, data_dir, tmp_path)
    )
    assert_matches_sql(counts_df, data_dir, plain_sql.LOAD_ROW_COUNTS)
    expected_profile = []
    for name, schema in RAW_TABLES.items():
        rows = [
            [None if value == "" else value for value in row]
            for row in fetch_sql_rows(data_dir, f"FROM {name}")
        ]
        assert_same_rows(warehouse.read(f"raw.{name}"), rows)
        for index, column in enumerate(schema):
            values = [row[index] for row in rows if row[index] is not None]
            n_chars = (
                sum(map(len, values))
                if column.dataType.typeName() == "string"
                else None
            )
            expected_profile.append(
                (
                    name,
                    column.name,
                    len(rows),
                    len(rows) - len(values),
                    len(set(values)),
                    n_chars,
                )
            )
    assert_same_rows(extracts.profile_raw_tables(warehouse), expected_profile)


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "payments.csv"
    path.write_text(
        "\ufeffpayment_value,note,order_id,payment_installments,payment_type\r\n5,007,o1,2,wallet\r\n"
    )
    loaded_df = extracts.read_extract(spark, str(path), EXTRACTS["payments"])
    assert collect_rows(loaded_df.select(*EXTRACTS["payments"].names, "note")) == [
        ("o1", "wallet", 2, 5, "007")
    ]
    with pytest.raises(ValueError, match="lacks the columns customer_id"):
        extracts.read_extract(spark, str(path), EXTRACTS["orders"])


@pytest.fixture(params=["128m", "1k"])
def read_payments(request, spark, tmp_path):
    """Return a function that reads payments CSV text as either one input partition or many small ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", request.param)

    def read(text):
        (tmp_path / "payments.csv").write_bytes(text.encode())
        return collect_rows(
            extracts.read_extract(
                session, str(tmp_path / "payments.csv"), EXTRACTS["payments"]
            )
        )

    return read


@pytest.mark.parametrize(("header_end", "row_end"), [("\n", "\r\n"), ("\r\n", "\n")])
def test_special_characters_are_preserved_for_any_split_size(
    read_payments, header_end, row_end
):
    header = format_csv_record(EXTRACTS["payments"].names)
    payment_types = [
        'a "gift", card',
        "two\nlines",
        "a\r\nx",
        "a\rx\r",
        'a\0"b',
        '"\n\n"',
        " ",
    ]
    payment_types += [f"\n{header}\n", "long\n" * 500]
    rows = [(f"o{i}", payment_types[i % len(payment_types)], 1, i) for i in range(100)]
    text = (
        header
        + header_end
        + "".join(format_csv_record(row) + row_end for row in rows)
        + row_end
    )
    assert sorted(read_payments(text)) == sorted(rows)


@pytest.mark.parametrize(
    "record", ["   ", "o1,wallet,1", 'o1,"wallet,1,5', 'o1,wal"l"et,1,5']
)
def test_malformed_record_fails_read_for_any_split_size(read_payments, record):
    with pytest.raises(
        (ValueError, Py4JJavaError, PySparkException), match="payments.csv"
    ):
        read_payments(
            "\n".join(
                [
                    format_csv_record(EXTRACTS["payments"].names),
                    *["o0,wallet,1,5"] * 200,
                    record,
                ]
            )
        )


def test_extract_round_trip_preserves_control_characters_and_header_like_rows(
    spark, tmp_path
):
    schema = EXTRACTS["category_translation"]
    rows = [('a\0"b', "a\r\nx"), tuple(schema.names), ("\\", '""')]
    extracts.write_extract(
        create_local_df(spark, rows, schema), str(tmp_path / "extract.csv")
    )
    assert_same_rows(
        extracts.read_extract(spark, str(tmp_path / "extract.csv"), schema), rows
    )


def test_missing_or_unreadable_extract_leaves_tables_unchanged(
    spark, warehouse, shop, tmp_path
):
    extract_dir = write_extracts(spark, shop, tmp_path, EXTRACTS.keys() - {"payments"})
    with pytest.raises(FileNotFoundError, match="payments.csv"):
        extracts.load_extracts(warehouse, extract_dir)
    (tmp_path / "payments.csv").write_text(
        ",".join(EXTRACTS["payments"].names) + "\no1,wallet,many,5.00\n"
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="payments.csv"):
        extracts.load_extracts(warehouse, extract_dir)
    assert not any(warehouse.table(f"raw.{name}").exists() for name in RAW_TABLES)


def test_full_load_overwrites_previous_incremental_loads(spark, warehouse, awkward):
    landed_df = read_input(spark, awkward, "landed_records")
    landed.load_new_files(
        warehouse, landed.files_landed_before(landed_df, datetime(2024, 3, 10))
    )
    landed.load_new_files(warehouse, landed_df)
    landed.load_landed_records(warehouse, landed_df)
    assert_fully_loaded(warehouse, awkward)


def test_interrupted_load_resumes_without_duplicates(spark, warehouse, awkward):
    landed_df = read_input(spark, awkward, "landed_records")
    landed.load_new_files(
        warehouse, landed.files_landed_before(landed_df, datetime(2024, 3, 10))
    )
    for failing_table in ("raw.raw_payments", landed.LOADED_FILES_TABLE):
        with stopped_before_publishing(failing_table):
            landed.load_new_files(warehouse, landed_df)
    landed.load_new_files(warehouse, landed_df)
    assert_fully_loaded(warehouse, awkward)

    version_after_load = warehouse.table("raw.raw_orders").version_number()
    landed.load_new_files(warehouse, landed_df)
    assert warehouse.table("raw.raw_orders").version_number() == version_after_load


def test_mixed_batch_and_streaming_loads_append_each_record_exactly_once(
    spark, warehouse, shop, tmp_path
):
    extracts.load_extracts(warehouse, write_extracts(spark, shop, tmp_path))
    landed_rows = generate_edge_case_tables(seed=7)["landed_records"]
    data_dir = write_tables(tmp_path / "data", landed_records=landed_rows[0::3])
    stream_raw_load(spark, data_dir, warehouse)
    append_parquet_file(data_dir, "landed_records", landed_rows[1::3])
    with stopped_before_publishing(landed.LOADED_RECORDS_TABLE):
        stream_raw_load(spark, data_dir, warehouse)
    append_parquet_file(data_dir, "landed_records", landed_rows[2::3])
    landed.load_new_files(warehouse, read_input(spark, data_dir, "landed_records"))
    stream_raw_load(spark, data_dir, warehouse)
    for name, appended_sql in plain_sql.LOADED_TABLES.items():
        published_df = spark.table(warehouse.catalog_name(f"raw.{name}")).select(
            RAW_TABLES[name].names
        )
        assert_same_rows(
            published_df,
            fetch_sql_rows(shop, f"FROM {name}")
            + fetch_sql_rows(data_dir, appended_sql),
        )


def test_incremental_load_is_rejected_after_interrupted_full_load(
    spark, warehouse, shop, awkward
):
    landed_df = read_input(spark, awkward, "landed_records")
    warehouse.link_raw_tables(shop)
    with stopped_before_publishing("raw.raw_payments"):
        landed.load_landed_records(warehouse, landed_df)
    with pytest.raises(RuntimeError, match="Run it again"):
        landed.load_new_files(warehouse, landed_df)
    landed.load_landed_records(warehouse, landed_df)
    landed.load_new_files(warehouse, landed_df)
    assert_fully_loaded(warehouse, awkward)
