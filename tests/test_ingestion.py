"""Tests for CSV ingestion into the bronze and feature tables. All lines, including malformed ones, are synthetic."""

import pytest
from churnmill.operators.encoding import model_inputs
from churnmill.plans.ingestion import (
    ingest_and_featurize,
    ingest_bronze,
    get_feature_table,
    quarantine_lines,
)
from churnmill.plans.training import fit_classifier
from churnmill.schema import NUMERIC_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from churnmill.sources.csv_files import read_csv
from churnmill.streaming.records import ingest_files
from tests.compare import to_sorted_tuples

HEADER = ",".join(RAW_COLUMNS)


def make_csv_line(customerid, **overrides):
    defaults = dict.fromkeys(RAW_COLUMNS, "No") | dict.fromkeys(NUMERIC_COLUMNS, "1")
    return ",".join((defaults | {"customerid": customerid} | overrides).values())


def write(directory, name, *lines):
    directory.mkdir(exist_ok=True)
    (directory / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(directory)


def test_bronze_ingestion_maps_fields_by_position_and_keeps_all_records(
    spark, database, tmp_path
):
    landing = write(
        tmp_path / "landing",
        "export.csv",
        "   ",
        "any,header",
        make_csv_line("a", gender=" é\\ ", tenure=" -12.5 "),
        "",
        make_csv_line('"b"', gender='"x, y"', tenure='"2,790.23"') + ",surplus",
        make_csv_line("c", gender='""', tenure="12d"),
        "d,short",
        HEADER,
    )
    for _ in range(2):
        bronze = ingest_bronze(spark, landing, str(tmp_path / "out"), database)
        assert to_sorted_tuples(
            bronze.select("customerid", "gender", "tenure", "churnstring")
        ) == [
            ("a", " é\\ ", -12.5, "No"),
            ("b", "x, y", None, "No"),
            ("c", None, None, "No"),
            ("customerid", "gender", None, "churnstring"),
            ("d", "short", None, None),
        ]


def test_every_data_line_is_either_accepted_or_quarantined(spark, frame, tmp_path):
    raw_lines = [
        "",
        HEADER,
        make_csv_line("a", gender='"x, ""y"""', tenure=" ", churnstring=""),
        HEADER.upper(),
        "a;b;c",
        make_csv_line("b") + ',"' + "long, " * 5000 + '"',
        make_csv_line("c", totalcharges="$64.10"),
        make_csv_line('"d"', monthlycharges='"+.5"', gender='6" nail'),
    ]
    lines_df = frame(
        "file_name string, line_no bigint, line_text string",
        [("f", n, text) for n, text in enumerate(raw_lines, 1)],
    )
    assert to_sorted_tuples(
        quarantine_lines(lines_df, str(tmp_path)).select(
            "line_no", "reason", "n_fields"
        )
    ) == [
        (4, "stray_header", 21),
        (5, "too_few_fields", 1),
        (6, "too_many_fields", 22),
        (7, "bad_number", 21),
    ]
    accepted_df = spark.read.parquet(str(tmp_path / "accepted")).select(
        "customerid", "tenure", "monthlycharges", "churnstring"
    )
    assert to_sorted_tuples(accepted_df) == [
        ("a", None, 1.0, None),
        ("d", 1.0, 0.5, "No"),
    ]


def test_conflicting_customers_are_quarantined_and_rerun_is_idempotent(
    spark, database, tmp_path
):
    valid = make_csv_line("kept", gender="Female", churnstring="Yes")
    conflicting = make_csv_line("twin", gender="Female")
    incomplete = make_csv_line("dropped", gender="Rare", tenure="")
    landing = write(
        tmp_path / "landing",
        "a.csv",
        HEADER,
        valid,
        valid,
        conflicting,
        conflicting,
        make_csv_line("twin", gender="female"),
        incomplete,
    )
    for _ in range(2):
        df = ingest_and_featurize(spark, landing, str(tmp_path / "out"), database)
        assert to_sorted_tuples(
            df.select("customerid", "churn", "gender_female", "gender_rare")
        ) == [("kept", 1, 1, 0)]
    assert dict(df.dtypes)["gender_rare"] == "bigint"
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out" / "churn_features_withheld")
    )
    assert to_sorted_tuples(
        quarantined_df.select("customerid", "gender", "copies")
    ) == [("twin", "Female", 2), ("twin", "female", 1)]


def test_stream_ingests_each_file_exactly_once_across_restarts(spark, tmp_path):
    for name, customer in [("first.csv", "a"), ("100% né+w.csv", "b")]:
        landing = write(tmp_path / "landing", name, HEADER, make_csv_line(customer))
        df = ingest_files(spark, landing, str(tmp_path / "out")).finish()
    assert to_sorted_tuples(df.select("customerid", "file_name")) == [
        ("a", "first.csv"),
        ("b", "100% né+w.csv"),
    ]


def test_tab_only_and_very_wide_lines_produce_one_row_each(spark, tmp_path):
    wide_line = make_csv_line("wide") + ",x" * 30_000
    landing = write(
        tmp_path / "landing",
        "a.csv",
        HEADER,
        "\t",
        " \t\t ",
        "  ",
        wide_line,
        make_csv_line("last"),
    )
    write(tmp_path / "landing", "b.csv", "\t", make_csv_line("below a header of tabs"))
    expected = [
        ("\t", None),
        (" \t\t ", None),
        ("below a header of tabs", "No"),
        ("last", "No"),
        ("wide", "No"),
    ]
    for df in (
        read_csv(spark, landing, RAW_SCHEMA),
        ingest_files(spark, landing, str(tmp_path / "out")).finish(),
    ):
        assert to_sorted_tuples(df.select("customerid", "churnstring")) == expected


def test_read_csv_skips_only_header_when_file_spans_partitions(spark, tmp_path):
    landing = write(
        tmp_path / "landing",
        "a.csv",
        "",
        *(make_csv_line(f"{i:03}") for i in range(500)),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = read_csv(session, landing, RAW_SCHEMA).select("customerid")
    assert df.rdd.getNumPartitions() > 5 and to_sorted_tuples(df) == [
        (f"{i:03}",) for i in range(1, 500)
    ]


def test_database_reset_invalidates_feature_table_until_rebuilt(
    spark, database, tmp_path
):
    ingest_args = (
        write(tmp_path / "landing", "a.csv", HEADER, make_csv_line("a")),
        str(tmp_path / "out"),
        database,
    )
    ingest_and_featurize(spark, *ingest_args)
    ingest_bronze(spark, *ingest_args)
    with pytest.raises(FileNotFoundError):
        get_feature_table(spark, *ingest_args[1:]).read()
    assert ingest_and_featurize(spark, *ingest_args).count() == 1
