"""Tests that CSV ingestion round-trips values exactly. All edge-case strings are synthetic."""

from __future__ import annotations

import csv
import io
from collections import Counter
from itertools import product
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from lapsewise.plans import tables
from lapsewise.plans.jobs import customer_features
from lapsewise.sources import csv_folder, csv_records, jobs, schemas
from lapsewise.sources.csv_exports import ingest_csv
from lapsewise.sources.warehouse import Warehouse
from tests.samples import SIX_CUSTOMERS
from tests.support import assert_frames_equal, reopen, rows, setting, sorted_rows

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
CHARACTERS = [
    "a",
    " ",
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "\t",
    "#",
    "\0",
    "é",
    "😀",
    BYTE_ORDER_MARK,
]
EDGE_CASE_VALUES = [
    None,
    "007",
    "NULL",
    *map("".join, product(["", *CHARACTERS], CHARACTERS, CHARACTERS)),
]
COLUMNS = ["one", "two", "three"]


def record(values, line_end: str = "\n", quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n") + line_end


def write_exports(folder: Path, rows_by_table: dict, line_end: str = "\n") -> str:
    """Write the five exports as CSV files with reversed column order and return the folder path."""
    folder.mkdir()
    for name, schema in schemas.EXPORTS.items():
        csv_rows = (schema.names, *rows_by_table.get(f"raw_{name}", ()))
        lines = [record(row[::-1], line_end) for row in csv_rows]
        (folder / f"{name}.csv").write_bytes("".join(lines).encode())
    return str(folder)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_landing_preserves_values_duplicates_and_blank_rows(
    spark, tmp_path, warehouse, line_end
):
    input_rows = [(text, None, text) for text in EDGE_CASE_VALUES] + [
        (None, None, None),
        (" 1 ", "x", None),
    ] * 2
    source = write_exports(tmp_path / "csv", {"raw_churn_labels": input_rows}, line_end)
    for _ in range(2):
        totals_df = jobs.land_raw_layer(spark, source, warehouse.root.uri)
        assert Counter(
            rows(reopen(warehouse).read(tables.RAW_CHURN_LABELS))
        ) == Counter(input_rows)
    assert len(rows(totals_df)) == 30
    assert ("churn_labels", "churn_date", len(input_rows), 2, 1, 2) in rows(totals_df)
    assert ("usage", "logins", 0, 0, 0, 0) in rows(totals_df)


def test_warehouse_builds_from_its_own_raw_layer(spark, tmp_path, warehouse, six_built):
    root = warehouse.root.uri
    jobs.land_raw_layer(
        spark, write_exports(tmp_path / "csv", SIX_CUSTOMERS, "\r\n"), root
    )
    expected_df = Warehouse(spark, six_built).read(tables.CUSTOMER_FEATURES)
    assert_frames_equal(customer_features(spark, root, root), expected_df)
    assert jobs.stored_folders(spark, root).filter("NOT is_current").isEmpty()


@pytest.mark.parametrize("value", ['a "quoted", value', "two\r\nlines"])
def test_single_file_is_read_into_multiple_partitions(spark, tmp_path, value):
    input_rows = [(str(i), value, None) for i in range(300)]
    source = write_exports(tmp_path / "csv", {"raw_churn_labels": input_rows})
    with setting(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        loaded_df = ingest_csv(spark, f"{source}/churn_labels.csv", "churn_labels")
        assert loaded_df.rdd.getNumPartitions() > 1
        assert Counter(rows(loaded_df)) == Counter(input_rows)


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_multiline_assembly_does_not_shuffle_single_line_records(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    input_rows = [(str(i), "a\nb\nc" if i == 62 else "a", None) for i in range(5000)]
    source = write_exports(tmp_path / "csv", {"raw_churn_labels": input_rows})
    shuffle_counts = []
    assemble = csv_records._assemble

    def assemble_spy(lines):
        shuffle_counts.append(lines.count())
        return assemble(lines)

    monkeypatch.setattr(csv_records, "_assemble", assemble_spy)
    monkeypatch.setattr(
        csv_records, "MAX_BROADCAST_KEYS", broadcast_limit, raising=False
    )
    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        loaded_df = ingest_csv(spark, f"{source}/churn_labels.csv", "churn_labels")
        assert Counter(rows(loaded_df)) == Counter(input_rows)
    # Only the header and the three lines of the multiline record are shuffled.
    assert shuffle_counts == [4]


def test_landing_raises_on_missing_export_or_column(spark, tmp_path):
    with pytest.raises(
        schemas.ExportError, match="missing from .*: customers, subscriptions"
    ):
        jobs.land_raw_layer(spark, str(tmp_path))
    source = write_exports(tmp_path / "csv", {})
    Path(source, "churn_labels.csv").write_text("customer_id,churn_date\n")
    with pytest.raises(schemas.ExportError, match="churn_flag is missing"):
        jobs.land_raw_layer(spark, source)


@pytest.mark.parametrize(
    "records, complaint",
    [
        ('1,"open,x\n2,b,c\n', "quote is never closed in .*notes.csv"),
        ("1,b\n", "notes.csv is malformed: 2 fields instead of 3"),
        ('1,5" by 7",c\n', "notes.csv is malformed: stray quotes"),
    ],
)
def test_ingest_csv_raises_on_malformed_file(spark, tmp_path, records, complaint):
    (tmp_path / "notes.csv").write_text(f"customer_id,churn_date,churn_flag\n{records}")
    with pytest.raises((schemas.ExportError, PySparkException), match=complaint):
        ingest_csv(spark, str(tmp_path), "churn_labels").collect()


@pytest.mark.parametrize("split_bytes", [200, 900, 10**8])
def test_multiline_headers_and_fields_can_span_input_splits(
    spark, tmp_path, split_bytes
):
    long_field = "looks,like,a,record\r\n\n" * 300
    records = [
        ["a\r\nnote " * 40, *COLUMNS],
        ["x", "1", long_field, None],
        ["y", "2", '"', "\r\n"],
    ]
    text = BYTE_ORDER_MARK + "".join(record(values, "\r\n") for values in records)
    (tmp_path / "a.csv").write_bytes(text.encode())
    with setting(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        loaded_df, malformed_df = csv_folder.read_csv_folder(
            spark, str(tmp_path), COLUMNS
        )
    assert sorted_rows(loaded_df) == [("a.csv", *values[1:]) for values in records[1:]]
    assert malformed_df.isEmpty()


def write_mixed_format_files(folder: Path) -> tuple[Counter, Counter]:
    """Write CSV files in mixed formats and return counters of valid rows and malformed records."""
    rng = Random(0)
    valid = Counter()
    malformed = Counter()
    for file_index in range(12):
        name = f"part {file_index}+50%.csv"
        header = rng.sample([*COLUMNS, "ignored, this"], rng.randint(2, 4))
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        text = rng.choice(["", BYTE_ORDER_MARK, "\r\n\n"]) + record(
            header, "\r\n", quoting
        )
        for _ in range(rng.choice([0, 5, 300])):
            field_count = len(header) + rng.choice([0] * 20 + [-1, 1])
            values = [
                rng.choice([None, "plain", *rng.choices(EDGE_CASE_VALUES, k=3)])
                for _ in range(field_count)
            ]
            text += record(
                values, rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"]), quoting
            )
            if field_count == len(header):
                valid[name, *map(dict(zip(header, values)).get, COLUMNS)] += 1
            else:
                malformed[name, record(values, "", quoting)] += 1
        (folder / name).write_bytes(
            (text.rstrip("\r\n") if file_index % 2 else text).encode()
        )
    (folder / "empty.csv").write_bytes(b"")
    (folder / "blank.csv").write_bytes(b"\n\r\n")
    return valid, malformed


@pytest.mark.parametrize("split_bytes", [900, 10**8])
def test_mixed_format_parsing_is_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    expected_valid, expected_malformed = write_mixed_format_files(tmp_path)
    with setting(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        loaded_df, malformed_df = csv_folder.read_csv_folder(
            spark, str(tmp_path), COLUMNS
        )
    assert Counter(rows(loaded_df)) == expected_valid
    assert Counter(rows(malformed_df.drop("reason"))) == expected_malformed


def test_malformed_records_are_quarantined_with_source_file_name(
    spark, tmp_path, warehouse
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text('monthly_fee,subscription_id\n"9,99",1\n9,99,2\n')
    loaded_df = jobs.ingest_csv_folder(spark, str(input_dir), warehouse.root.uri)

    assert rows(loaded_df) == [("a.csv", "1", *[None] * 6, "9,99")]
    quarantine_df = reopen(warehouse).read(
        csv_folder.malformed_records_table("subscriptions")
    )
    assert sorted_rows(quarantine_df) == [("a.csv", "9,99,2", "3 fields instead of 2")]
