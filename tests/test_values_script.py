"""Tests for SQL VALUES scripts. The statements are synthetic, and many are intentionally malformed."""

import re
from datetime import datetime
from decimal import Decimal
from itertools import groupby
from pathlib import Path

from poolbuy import Database, Store
from poolbuy.plans import loading
from poolbuy.schema import BASE_TABLES, MEMBER, SCRIPT_LINE
from poolbuy.sources import values_script
from tests import marketplace
from tests.by_hand import ReferenceDatabase
from tests.compare import assert_same_rows, rows

NON_STATEMENT_LINES = [
    None,
    "",
    "COMMIT;",
    "-- INSERT INTO gb_member VALUES (1,'a','active');",
    " INSERT INTO gb_member VALUES (1,'a','active');",
    "insert into gb_member values (1,'a','active');",
    "INSERT INTO gb_coupon VALUES (1,'a','active');",
    "INSERT INTO gb_order_change VALUES (1);",
    "INSERT INTO gb_member VALUES(1,'a','active');",
]
MALFORMED_VALUES = [
    "",
    ";",
    "();",
    "(1,'a','active')",
    "(1,'a','active'),;",
    "(1,'a','active');;",
    "(1,'a','active'); ",
    "(1,'a','active');\n",
    "(1, 'a','active');",
    "(1,'a','active')(2,'b','active');",
    "(1,a','active');",
    "(1,'a\\','active');",
    "(1,,'active');",
    "(1.,'a','active');",
    "(1e3,'a','active');",
    "(+1,'a','active');",
    "(１,'a','active');",
    "(null,'a','active');",
]
TUPLES = [
    ("gb_member", "(1,'d''Arc','active')", "1|d'Arc|active"),
    ("gb_member", r"(1,'\'a\\\n','')", "1|'a\\n|"),
    ("gb_member", "(1,'''','a\\\n')", "1|'|a\n"),
    ("gb_member", "(1,'),(2,''x'');','NULL')", "1|),(2,'x');|NULL"),
    (
        "gb_member",
        "(-9223372036854775808,' 小林 🎁$1','odd')",
        "-9223372036854775808| 小林 🎁$1|odd",
    ),
    ("gb_member", "(007.00,'a','b')", "007.00|a|b"),
    ("gb_member", "(9223372036854775808,'a','b')", None),
    ("gb_member", "(1.5,'a','b')", None),
    ("gb_member", "('1','a','b')", None),
    ("gb_member", "(1,2,'b')", None),
    ("gb_member", "(1,NULL,'b')", None),
    ("gb_member", "(1,'a')", None),
    ("gb_member", "(1,'a','b','c')", None),
    ("gb_order", "(1,2,3,2147483647,'pending')", "1|2|3|2147483647|pending"),
    ("gb_order", "(1,2,3,2147483648,'pending')", None),
    ("gb_payment", "(1,2,-9999999999.990,'paid')", "1|2|-9999999999.990|paid"),
    ("gb_payment", "(1,2,100,'paid')", "1|2|100|paid"),
    ("gb_payment", "(1,2,10000000000,'paid')", None),
    ("gb_payment", "(1,2,1.005,'paid')", None),
    ("gb_payment", f"(1,2,1.{'0' * 50}1,'paid')", None),
    ("gb_fulfillment", "(1,2,'2024-02-29 23:59:59','x')", "1|2|2024-02-29 23:59:59|x"),
    ("gb_fulfillment", "(1,2,'2023-03-12 02:30:00','x')", "1|2|2023-03-12 02:30:00|x"),
    ("gb_fulfillment", "(1,2,'2023-02-29 00:00:00','x')", None),
    ("gb_fulfillment", "(1,2,'2023-02-28 24:00:00','x')", None),
    ("gb_fulfillment", "(1,2,'2023-02-28 23:59:60','x')", None),
    ("gb_fulfillment", "(1,2,'0000-01-01 00:00:00','x')", None),
    ("gb_fulfillment", "(1,2,'2023-02-28','x')", None),
    ("gb_fulfillment", "(1,2,'2023-2-28 00:00:00','x')", None),
]


def parse(spark, lines):
    parsed_df = values_script.parse(
        spark.createDataFrame(list(enumerate(lines)), SCRIPT_LINE.schema)
    )
    return rows(
        parsed_df.select("line_id", "tuple_no", "outcome", "row_values", "text")
    )


def test_ignores_non_statement_lines(spark):
    assert parse(spark, NON_STATEMENT_LINES) == []


def test_malformed_statement_yields_one_error_row_with_raw_text(spark):
    lines = [f"INSERT INTO gb_member VALUES {values}" for values in MALFORMED_VALUES]
    assert_same_rows(
        parse(spark, lines),
        [(line_id, 0, "bad_syntax", None, line) for line_id, line in enumerate(lines)],
    )


def test_tuple_is_valid_only_if_all_values_match_schema_exactly(spark):
    assert_same_rows(
        parse(
            spark, [f"INSERT INTO {table} VALUES {text};" for table, text, _ in TUPLES]
        ),
        [
            (
                (line_id, 1, "ok", values, None)
                if values
                else (line_id, 1, "bad_value", None, text)
            )
            for line_id, (_, text, values) in enumerate(TUPLES)
        ],
    )


def test_parses_long_statements_and_strings_without_truncation(spark):
    many_tuples = "INSERT INTO gb_member VALUES " + ",".join(
        f"({key},'a','b')" for key in range(20_000)
    )
    many_escapes = "INSERT INTO gb_member VALUES (1,'" + "x''\\\\" * 50_000 + "','b');"
    parsed = parse(spark, [many_tuples + ";", many_tuples, many_escapes])
    assert_same_rows(
        [row[:4] for row in parsed],
        [(0, key + 1, "ok", f"{key}|a|b") for key in range(20_000)]
        + [(1, 0, "bad_syntax", None), (2, 1, "ok", "1|" + "x'\\" * 50_000 + "|b")],
    )


def tokenize_statement(text):
    """Scan a VALUES clause into one list of (is_string, content) tokens per tuple, or return None if malformed."""
    tuples, pos = [], 0
    while text[pos : pos + 1] == "(":
        tuples.append([])
        while text[pos : pos + 1] == ("," if tuples[-1] else "("):
            pos += 1
            if unquoted_match := re.match(
                r"NULL|-?[0-9]+(\.[0-9]+)?", text[pos : pos + 100]
            ):
                tuples[-1].append((False, unquoted_match[0]))
                pos += unquoted_match.end()
                continue
            if text[pos : pos + 1] != "'":
                return None
            content, pos = "", pos + 1
            while pos < len(text) and (text[pos] != "'" or text[pos : pos + 2] == "''"):
                pos += text[pos] in "'\\"
                content = content + text[pos : pos + 1]
                pos = pos + 1
            tuples[-1].append((True, content))
            pos += 1
        if text[pos:] == ");":
            return tuples
        if text[pos : pos + 2] != "),":
            return None
        pos += 2
    return None


def convert_literal(data_type, is_string, content):
    if is_string != (data_type in ("string", "timestamp_ntz")) or (
        content == "NULL" and not is_string
    ):
        return None
    if data_type == "string":
        return content
    if data_type == "timestamp_ntz":
        try:
            return datetime.strptime(content, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    scale_factor, limit = {
        "bigint": (1, 2**63),
        "int": (1, 2**31),
        "decimal(12,2)": (100, 10**10),
    }[data_type]
    number = Decimal(content)
    if number * scale_factor % 1 or abs(number) >= limit:
        return None
    return int(number) if scale_factor == 1 else number.quantize(Decimal("0.01"))


def test_script_load_matches_reference_parser(spark, sample, target):
    expected_report = []
    expected_rows = {table: [] for table in BASE_TABLES}
    for line in marketplace.read_export(sample)[SCRIPT_LINE]:
        for table in BASE_TABLES:
            prefix, data_types = f"INSERT INTO {table.name} VALUES ", [
                table.columns[name] for name in table.required
            ]
            if not (line["line_text"] or "").startswith(prefix):
                continue
            tuples = tokenize_statement(line["line_text"].removeprefix(prefix))
            if tuples is None:
                expected_report.append(
                    (line["line_id"], 0, table.name, "bad_syntax", None)
                )
            for tuple_no, tokens in enumerate(tuples or [], start=1):
                row = [
                    convert_literal(data_type.simpleString(), *token)
                    for data_type, token in zip(data_types, tokens)
                ]
                if len(tokens) == len(data_types) and None not in row:
                    expected_report.append(
                        (
                            line["line_id"],
                            tuple_no,
                            table.name,
                            "ok",
                            "|".join(text for _, text in tokens),
                        )
                    )
                    expected_rows[table].append(row + [None] * len(table.optional))
                else:
                    expected_report.append(
                        (line["line_id"], tuple_no, table.name, "bad_value", None)
                    )

    loading.load_values_script(spark, sample, target)
    assert_same_rows(loading.load_values_script(spark, sample, target), expected_report)
    store = Store(spark, target)
    for table in BASE_TABLES:
        assert store.read(table.name).schema == table.schema
        assert_same_rows(store.read(table.name), expected_rows[table])
    quarantined_df = (
        store.read("script_quarantine").filter("text IS NOT NULL").drop("text")
    )
    assert_same_rows(
        quarantined_df, [row[:4] for row in expected_report if row[3] != "ok"]
    )


def test_duplicate_line_is_stored_twice_and_deduplicated_on_read(
    spark, tmp_path, target
):
    line = "INSERT INTO gb_member VALUES (1,'Bo','active');"
    script = {SCRIPT_LINE: marketplace.make_rows(SCRIPT_LINE, (1, line), (2, line))}
    loading.load_values_script(
        spark, marketplace.write_export(tmp_path / "export", script), target
    )
    db = Database.open(spark, target)
    assert (db[MEMBER].count(), db.rows(MEMBER).count()) == (2, 1)


def test_preserves_line_numbers_across_input_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    lines = [
        f"INSERT INTO gb_member VALUES ({key},'小林','active');" if key % 7 else ""
        for key in range(1, 200)
    ]
    script_path = tmp_path / "values.sql"
    script_path.write_bytes("\r\n".join(lines).encode())
    assert_same_rows(
        loading.load_values_script(spark, str(script_path)).select(
            "line_id", "row_values"
        ),
        [(key, f"{key}|小林|active") for key in range(1, 200) if key % 7],
    )


def test_dump_with_side_tables_round_trips_all_values(
    spark, configure, messy, tmp_path, target
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    report = {
        row[0]: row[1:]
        for row in rows(
            loading.dump_values_script(spark, messy, str(tmp_path / "dump"))
        )
    }
    dump_store = Store(spark, str(tmp_path / "dump"))
    script_path = dump_store.read("script_report").first().script
    part_files = sorted(Path(script_path.removeprefix("file:")).glob("part-*"))
    statement_tables = [
        line.split()[2]
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert len(part_files) > 1 and [name for name, _ in groupby(statement_tables)] == [
        table.name for table in BASE_TABLES
    ]

    outcomes = rows(loading.load_values_script(spark, script_path, target))
    assert {row[3] for row in outcomes} == {"ok"}
    assert sorted({(row[0], row[2]) for row in outcomes}) == list(
        enumerate(statement_tables, start=1)
    )
    reference_db = ReferenceDatabase(messy)
    store = Store(spark, target)
    for table in BASE_TABLES:
        loaded_rows, side_table_rows = rows(store.read(table.name)), rows(
            dump_store.read(f"{table}_unscripted")
        )
        omitted_rows = [row[:-1] for row in side_table_rows if not row[-1]]
        num_required = len(table.required)
        optional_by_key = {
            row[0]: row[num_required:-1] for row in side_table_rows if row[-1]
        }
        restored_rows = [
            row[:num_required] + optional_by_key.get(row[0], row[num_required:])
            for row in loaded_rows
        ]
        assert_same_rows(restored_rows + omitted_rows, reference_db.tuples(table))
        assert omitted_rows and report[table.name] == (
            len(loaded_rows),
            len(omitted_rows),
            len(optional_by_key),
        )
