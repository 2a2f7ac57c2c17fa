"""Tests for reading CSV exports and uploads. The malformed files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tallyline.__main__ import main
from tallyline.plans.intake.consolidation import (
    COMBINED_MASTER,
    consolidate_uploaded_orders,
)
from tallyline.plans.intake.csv_inputs import (
    export_inputs,
    import_campaigns_and_returns,
    load_raw_inputs,
)
from tallyline.plans.intake.order_files import (
    QUARANTINE,
    ingest_order_files,
    validate_order_files,
)
from tallyline.plans.ledger.shop import Shop
from tallyline.session import overriding
from tallyline.sources.csv_files import InputError, read_csv
from tallyline.sources.csv_syntax import NULL_TOKENS
from tallyline.sources.schemas import ORDER_COLUMNS, exported_schema
from tallyline.sources.tables import CSV_EXPORTS, read_table
from tests.support import (
    CATALOG,
    CHANNELS,
    assert_same_rows,
    make_edge_case_tables,
    line,
    query,
    collect_rows,
    write_tables,
)

NAME_COUNT_SCHEMA = StructType().add("name", "string").add("count", "integer")
HEADER = ",".join(ORDER_COLUMNS)


def without_tokens(value):
    return None if value in NULL_TOKENS else value


def test_read_csv_handles_mixed_file_layouts(spark, tmp_path):
    windows_csv = b'\xef\xbb\xbf"count",Name,name,,a.b `c`\r\n1,x,"two\r\nlines"\r\n\r\nN/A,,b\\\r\n'
    (tmp_path / "1 first+50%.csv").write_bytes(windows_csv)
    (tmp_path / "2 [copy].csv").write_bytes(
        b'name,count\n" say ""hi"", ok ",3\n#c\n"NULL",5.0'
    )
    (tmp_path / "10.csv.gz").write_bytes(gzip.compress("name,count\nไฟ,6\n".encode()))
    assert collect_rows(
        read_csv(spark, str(tmp_path), NAME_COUNT_SCHEMA)
        .orderBy("ingest_seq")
        .drop("ingest_seq")
    ) == [
        ("two\r\nlines", 1),
        ("b\\", None),
        (' say "hi", ok ', 3),
        ("#c", None),
        (None, 5),
        ("ไฟ", 6),
    ]


@pytest.mark.parametrize(
    ("header_end", "block_bytes"), [("\r\n", 700), ("\n", 5000), ("\r\n", 10**8)]
)
def test_read_csv_splits_file_with_mixed_line_endings_and_quoted_newlines(
    spark, tmp_path, header_end, block_bytes
):
    rng = random.Random(block_bytes)
    tokens = ['"', '"', ",", "\n", "\r\n", "\r", "a", "é "]
    names = ["x" * rng.randint(1, 9) for _ in range(300)] + [
        "".join(rng.choices(tokens, k=5)) for _ in range(600)
    ]
    names += ["long\n" * 600, '",\n' * 400, "\n"]
    fields = [(name, '"' + name.replace('"', '""') + '"') for name in names]
    fields += [(name, name) for name in ("plain", '14" pan', 'pan 14"')] * 50
    rng.shuffle(fields)
    lines = [
        f"{field},{index}" + rng.choice(["\n", "\r\n", "\n\r\n"])
        for index, (_, field) in enumerate(fields)
    ]
    (tmp_path / "input.csv").write_bytes(
        f"name,count{header_end}{''.join(lines)}".encode("utf-8-sig")
    )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}):
        loaded_df = read_csv(spark, str(tmp_path), NAME_COUNT_SCHEMA)
    assert (len(loaded_df.inputFiles()) > 2) == (block_bytes < 10**8)
    expected = [(name, index) for index, (name, _) in enumerate(fields)]
    assert collect_rows(loaded_df.orderBy("ingest_seq").drop("ingest_seq")) == expected


def test_read_csv_handles_long_multiline_header(spark, tmp_path):
    (tmp_path / "input.csv").write_bytes(
        b'\n"' + b"note\n" * 20_000 + b'",count,name\nx,1,a\r\n'
    )
    loaded_df = read_csv(spark, str(tmp_path), NAME_COUNT_SCHEMA).drop("ingest_seq")
    assert (
        collect_rows(loaded_df)
        == collect_rows(loaded_df.filter("count > 0"))
        == [("a", 1)]
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("name,count\n฿1,090,2\n", "surplus cells"),
        ('name,count\n"open,1\nb,2\n', "never closed"),
        ("name,count,note\ra,1,x\r", "CR alone"),
        ("\n\n", "lacks the column name, count"),
        ("", "lacks the column name, count"),
    ],
)
def test_malformed_file_raises_error_with_file_name(
    spark, tmp_path, content, complaint
):
    (tmp_path / "damaged.csv").write_bytes(content.encode())
    with pytest.raises(
        (InputError, PySparkException), match=rf"damaged\.csv.*{complaint}"
    ):
        read_csv(spark, str(tmp_path / "damaged.csv"), NAME_COUNT_SCHEMA).collect()


def test_read_csv_raises_on_type_mismatch(spark, tmp_path):
    (tmp_path / "input.csv").write_text("name,count\na,several\n")
    with pytest.raises(
        PySparkException, match="column count: expected int, found several"
    ):
        read_csv(spark, str(tmp_path / "input.csv"), NAME_COUNT_SCHEMA).collect()


def test_export_round_trip_preserves_rows_and_order(
    spark, as_if_large, odd_tables, tmp_path
):
    export_inputs(Shop.from_parquet(spark, odd_tables), str(tmp_path))
    csv_shop = Shop.from_csv(spark, str(tmp_path))
    for table in ("order_transaction", "channel_master"):
        columns = ", ".join(exported_schema(table).names)
        source_rows = query(
            odd_tables, f"SELECT {columns} FROM {table} ORDER BY ingest_seq"
        )
        ordered_df = csv_shop.table(table).orderBy("ingest_seq").drop("ingest_seq")
        assert collect_rows(ordered_df) == [
            tuple(map(without_tokens, row)) for row in source_rows
        ]


def test_import_campaigns_and_returns_preserves_rows_and_order(spark, tmp_path):
    tables = make_edge_case_tables(seed=3, lines=60)
    expected = []
    columns = "label start_date end_date voucher_id voucher_name discount_value order_item_id returned_at".split()
    for table in ("promo_periods", "voucher_terms", "return_notices"):
        tables[table] += [{"ingest_seq": 100}, {"ingest_seq": 101}]
        tables[table][0][exported_schema(table).names[0]] = ' a,"b"\\\r\nc '
        for row_no, row in enumerate(
            sorted(tables[table], key=lambda row: row.get("ingest_seq", 0)), 1
        ):
            values = (
                float(value) if isinstance(value, Decimal) else value
                for value in map(row.get, columns)
            )
            expected.append(
                (
                    table,
                    None if table == "return_notices" else row_no,
                    *map(without_tokens, values),
                )
            )
    imported_df = import_campaigns_and_returns(
        spark, write_tables(tmp_path / "in", **tables), str(tmp_path / "out")
    )
    assert imported_df.columns == ["input_name", "row_no", *columns]
    assert_same_rows(imported_df, expected)

    (tmp_path / "voucher_terms.csv").write_text(
        "discount_value,voucher_id,voucher_name\n0.5,V9,Half\n"
    )
    path_args = ["--input", str(tmp_path), "--tables", str(tmp_path / "out")]
    assert main(["import-tables", *path_args]) == 1
    assert main(["import-tables", *path_args, "--only", "voucher_terms"]) == 0
    assert collect_rows(read_table(spark, str(tmp_path / "out"), "voucher_terms")) == [
        (1, "V9", "Half", Decimal("0.5"))
    ]


def test_load_report_profiles_every_column(spark, odd_tables):
    expected = []
    for table in CSV_EXPORTS:
        for column in exported_schema(table).names:
            values = [
                without_tokens(value)
                for (value,) in query(odd_tables, f"SELECT {column} FROM {table}")
            ]
            expected.append(
                (
                    table,
                    column,
                    len(values),
                    values.count(None),
                    len(set(values) - {None}),
                )
            )
    assert_same_rows(load_raw_inputs(spark, odd_tables), expected)


def parse_upload(content: str | None) -> tuple[str, list[str], list[tuple | None]]:
    """Parse with Python's CSV reader and return the status, missing columns and records (None if rejected)."""
    records = [
        row
        for row in csv.reader(
            io.StringIO((content or "").removeprefix("\ufeff"), newline="")
        )
        if row
    ]
    if not records:
        return "empty", [], []
    header, *data = records
    if missing := sorted(set(ORDER_COLUMNS) - set(header)):
        return "bad_header", missing, [None] * len(data)
    return "ok", [], [parse_record(header, row) for row in data]


def parse_record(header: list[str], fields: list[str]) -> tuple | None:
    values = {
        name: without_tokens(dict(zip(header, fields)).get(name))
        for name in ORDER_COLUMNS
    }
    quantity = values["quantity"]
    cost = values["cost_price"]
    if len(fields) > len(header):
        return None
    if quantity is not None:
        if (
            not re.fullmatch(r" *[+-]?\d+ *", quantity)
            or not -(2**31) <= int(quantity) < 2**31
        ):
            return None
        values["quantity"] = int(quantity)
    if cost is not None:
        if (
            not re.fullmatch(r" *[+-]?\d+(\.\d+)? *", cost)
            or abs(Decimal(cost)) >= 10**16
        ):
            return None
        values["cost_price"] = float(
            Decimal(cost).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
    return tuple(values.values())


def make_random_upload(rng: random.Random) -> str:
    text_values = [
        "a",
        "",
        "N/A",
        " padded ",
        '14" pan',
        '"',
        "x,y",
        "two\nlines",
        "cr\r\nlf",
        "\n\n",
    ]
    text_values += ["back\\", "🌿", "z" * 9000]
    numeric_values = ["1", "-2", "7", "", "null"] * 4 + [
        "two",
        "1.5",
        "2147483648",
        "1" * 17,
    ]
    header = rng.sample([*ORDER_COLUMNS, "note"], len(ORDER_COLUMNS) + 1)
    buffer = io.StringIO(newline="")
    buffer.write(rng.choice(["", "\ufeff", "\n"]))
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(header)
    for _ in range(rng.randrange(20)):
        fields = [
            rng.choice(
                numeric_values if name in ("quantity", "cost_price") else text_values
            )
            for name in header
        ]
        writer.writerow(
            rng.choice([fields] * 6 + [[], fields[:1], fields[:5], [*fields, ""]])
        )
    return buffer.getvalue()


@pytest.fixture(params=["supplied", "odd"])
def uploads(request, tmp_path, medium_tables) -> str:
    if request.param == "supplied":
        return medium_tables
    rng = random.Random(5)
    contents = [make_random_upload(rng) for _ in range(40)]
    contents += [
        None,
        None,
        "",
        "",
        "\ufeff",
        "\ufeff\r\n\n",
        HEADER,
        HEADER.upper() + "\na,b",
        contents[0],
    ]
    contents += [HEADER + '\n"' + 'x""' * 30_000 + '"\n ']
    files = [
        {"file_id": index, "file_name": "upload.csv", "content": text}
        for index, text in enumerate(contents)
    ]
    return write_tables(tmp_path, order_files=files)


def test_upload_parsing_matches_python_csv_reader(spark, uploads, tmp_path):
    files = query(uploads, "FROM order_files ORDER BY file_id")
    lines = []
    checks = []
    quarantined = []
    first_id_by_content = {}
    for file_id, name, content in files:
        status, missing, records = parse_upload(content)
        good = [
            (file_id, record_no, *record)
            for record_no, record in enumerate(records, 1)
            if record
        ]
        bad = [
            (file_id, record_no)
            for record_no, record in enumerate(records, 1)
            if not record
        ]
        dup_of = None if content is None else first_id_by_content.get(content)
        first_id_by_content.setdefault(content, file_id)
        lines += good
        quarantined += bad if status == "ok" else [(file_id, None)]
        checks.append(
            (
                file_id,
                name,
                status,
                ",".join(missing) or None,
                len(records),
                len(good),
                len(bad),
                dup_of,
            )
        )

    assert_same_rows(validate_order_files(spark, uploads), checks)
    assert_same_rows(
        ingest_order_files(spark, uploads, str(tmp_path / "output")), lines
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "output" / QUARANTINE))
    assert_same_rows(
        quarantine_df.filter("reason IS NOT NULL").select("file_id", "record_no"),
        quarantined,
    )


def test_malformed_quoting_does_not_affect_other_files(spark, tmp_path):
    contents = [HEADER + '\n"never closed,O1\nL2,O2', '"a"b"\x00,"', HEADER + "\nL3,O3"]
    files = [
        {"file_id": index, "file_name": "upload.csv", "content": text}
        for index, text in enumerate(contents)
    ]
    checks = (
        validate_order_files(spark, write_tables(tmp_path, order_files=files))
        .orderBy("file_id")
        .collect()
    )
    assert [check.file_status for check in checks] == ["ok", "bad_header", "ok"]
    assert checks[2].good_records == 1


def test_consolidation_deduplicates_lines_across_uploads_and_export(
    spark, as_if_large, tmp_path
):
    def make_upload(*records: tuple[str, str]) -> str:
        return "\n".join(
            [
                HEADER,
                *(
                    f"{key},O9,2024-01-05,U1,MKT,A,Lamp,{units},100,60,,"
                    for key, units in records
                ),
            ]
        )

    first_upload = make_upload(
        ("L1", "5"), ("L7", "two"), ("L7", "2"), ("L7", "3"), ("", "4")
    )
    contents = {
        -3: first_upload,
        4: first_upload,
        5: "not,a,header",
        6: make_upload(("L8", "1")),
    }
    tables = write_tables(
        tmp_path / "tables",
        order_transaction=[
            line(1),
            line(2, order_item_id="L1"),
            line(2**63 - 1, order_item_id=None, sku="ghost"),
        ],
        order_files=[
            {"file_id": key, "file_name": "upload.csv", "content": text}
            for key, text in contents.items()
        ],
        product_catalog=CATALOG,
        channel_master=CHANNELS,
    )
    assert_same_rows(
        consolidate_uploaded_orders(spark, tables, str(tmp_path)),
        [
            (None, 3, 2, 1, 1, 100.0, 90.0, 30.0),
            (-3, 4, 1, 3, 1, 200.0, 180.0, 60.0),
            (4, 4, 0, 4, 0, 0.0, 0.0, 0.0),
            (5, 0, 0, 0, 0, 0.0, 0.0, 0.0),
            (6, 1, 1, 0, 1, 100.0, 90.0, 30.0),
        ],
    )
    lineage_df = spark.read.parquet(str(tmp_path / COMBINED_MASTER)).select(
        "ingest_seq", "file_id", "record_no"
    )
    assert_same_rows(
        lineage_df,
        [(1, None, None), (2**63 - 1, None, None), (None, -3, 3), (None, 6, 1)],
    )
    assert spark.read.parquet(str(tmp_path / QUARANTINE)).count() == 3
