"""Tests for fuzzy name matching. All names are synthetic, and misspellings are intentional."""

import random
import re
import unicodedata

from poolbuy.reports import jobs
from poolbuy.reports.names import NAME_COLUMNS
from poolbuy.schema import CREATE_REQUEST
from tests import marketplace
from tests.compare import assert_same_rows


def normalize_name(name):
    return re.sub(
        r"[^\S\x1c-\x1f]", "", unicodedata.normalize("NFKC", name or "").lower()
    )


def is_within_edit_distance(a, b, max_edits):
    if abs(len(a) - len(b)) > max_edits or not max_edits:
        return a == b
    first_diff = next((pos for pos, (x, y) in enumerate(zip(a, b)) if x != y), None)
    return first_diff is None or any(
        is_within_edit_distance(a[first_diff + i :], b[first_diff + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def compare_all_pairs(export):
    tables = marketplace.read_export(export)
    for table, column in NAME_COLUMNS.items():
        candidates = [
            (normalize_name(row[column]), row[table.key]) for row in tables[table]
        ]
        for request in (
            row for row in tables[CREATE_REQUEST] if row["target_table"] == table.name
        ):
            name = normalize_name(request[column])
            matches = [
                (
                    next(
                        edits
                        for edits in range(3)
                        if is_within_edit_distance(name, candidate, edits)
                    ),
                    key,
                )
                for candidate, key in candidates
                if name and candidate and is_within_edit_distance(name, candidate, 2)
            ]
            distance, key = min(matches, default=(None, None))
            yield request["request_id"], table.name, key, distance, len(matches)


def test_name_matches_equal_brute_force(spark, export):
    assert_same_rows(
        jobs.match_requested_names(spark, export), compare_all_pairs(export)
    )


def test_matches_names_of_any_length_with_edits_at_any_position(spark, tmp_path):
    rng, alphabet = random.Random(3), "abcde茶🎁"

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", rng.choice(alphabet)])
                + name[pos + rng.randrange(2) :]
            )
        return name

    edge_cases = [
        None,
        "",
        " \u3000",
        "ＣＡＦÉ ﬁne",
        "cafe\u0301\u00a0fine\x85",
        "a\x1cb",
        "ΟΔΟΣ",
    ]
    existing_names = [
        *edge_cases,
        *(
            "".join(rng.choices(alphabet, k=length))
            for length in [*range(1, 24), 1200]
            for _ in range(3)
        ),
    ]
    tables = {
        table: [
            {table.key: -key, NAME_COLUMNS[table]: name}
            for key, name in enumerate(existing_names)
        ]
        for table in NAME_COLUMNS
    }
    tables[CREATE_REQUEST] = [
        {"request_id": key, "target_table": rng.choice(list(NAME_COLUMNS)).name}
        | dict.fromkeys(NAME_COLUMNS.values(), name)
        for key, name in enumerate(
            [
                *edge_cases,
                *(
                    add_typos(name)
                    for name in existing_names[len(edge_cases) :]
                    for _ in range(40)
                ),
            ]
        )
    ]
    export = marketplace.write_export(tmp_path, tables)
    assert_same_rows(
        jobs.match_requested_names(spark, export), compare_all_pairs(export)
    )
