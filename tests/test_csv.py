"""Tests for CSV import and export. The malformed sheets and edge-case strings are synthetic."""

import csv
import random
from pathlib import Path

import pytest

from forecourt import schema
from forecourt.errors import ForecourtError
from forecourt.plans import export, maintenance
from forecourt.sources.exports import CsvExport
from forecourt.sources.sheets import read_sheet_files, parse_sheet_offers
from forecourt.sources.store import OfferStore
from tests.plain import sheets as plain
from tests.support import (
    assert_rows_equal,
    day,
    create_df,
    make_offer,
    make_attributes,
    collect_rows,
    create_seeded_store,
    values,
)

EDGE_CASE_TEXTS = [
    *(
        " padded ",
        "\ttab\t",
        "a,b",
        'say "hi"',
        '"',
        '""',
        '"quoted"',
        "back\\slash\\",
        '\\"',
    ),
    *(
        "two\nlines",
        "dos\r\nlines",
        "old\rmac",
        "\n",
        "\r",
        "#comment",
        "null",
        "\\N",
        " ",
    ),
    *("żółć 🚗", "﻿mark", "nul\x00byte", "\x00", "line separator", "long " * 9000),
]


def make_sheet_rows(*contents: str | None) -> list[dict]:
    return [
        {"sheet_id": i, "file_name": "old.csv", "loaded_at": day(7), "content": content}
        for i, content in enumerate(contents)
    ]


def read_csv_files(directory: str) -> list[list[list[str]]]:
    tables = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            tables.append(list(csv.reader(file, strict=True)))
    return tables


class TestImport:
    def test_random_input_matches_strict_reference_parser(self, spark):
        rng = random.Random(4)
        tokens = [
            "a",
            "b ",
            ",",
            ",",
            '"',
            '""',
            '"x"',
            '"\n,"',
            "\n",
            "\n",
            "\r\n",
            "\r",
            "ż",
        ]
        headers = ["url\n", "url,Opis\r\n", '﻿"url",Opis\n', "\n\nOpis,url,url\n", ""]
        contents = [
            rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(8)))
            for _ in range(5000)
        ]
        expected = plain.offers(make_sheet_rows(*contents))
        assert len(expected) > 300
        parsed_df = parse_sheet_offers(
            create_df(spark, make_sheet_rows(*contents), schema.SHEETS)
        )
        assert_rows_equal(parsed_df.drop("attributes"), expected)

    def test_only_missing_columns_get_defaults(self, spark):
        sheets = make_sheet_rows(
            "url,Kolor,VIN\na,Szary,\n", "is_active,first_seen,last_seen\n,soon,\n"
        )
        defaulted, blank = collect_rows(
            parse_sheet_offers(create_df(spark, sheets, schema.SHEETS)).orderBy(
                "sheet_id"
            )
        )
        assert (
            defaulted["is_active"],
            defaulted["first_seen"],
            defaulted["last_seen"],
        ) == (True, day(7), day(7))
        assert (blank["is_active"], blank["first_seen"], blank["last_seen"]) == (
            None,
            None,
            None,
        )
        assert defaulted["attributes"] == make_attributes(("Kolor", "Szary"))

    def test_large_cells_and_sheets_do_not_overflow_stack(self, spark):
        content = 'url,Opis\nbig,"' + 'x""\n' * 100_000 + '"\n' + 'a,"b"\n' * 20_000
        parsed_df = parse_sheet_offers(
            create_df(spark, make_sheet_rows(content), schema.SHEETS)
        )
        assert parsed_df.count() == 20_001
        assert parsed_df.filter("url = 'big'").first().description == 'x"\n' * 100_000

    def test_malformed_sheets_are_reported_and_not_partially_loaded(
        self, spark, tmp_path
    ):
        sheets = make_sheet_rows(
            None, 'url\na\n"b', 'url\na\nb"c"', "url,Moc\na,1\nb", "url\n", "url\nok"
        )
        result = maintenance.load_sheets(
            create_df(spark, sheets, schema.SHEETS), str(tmp_path)
        )
        assert values(result.rows, "url") == ["ok"]
        assert values(result.reports["unreadable_sheets"], "sheet_id", "reason") == [
            (0, "no header"),
            (1, "misplaced or unclosed quote"),
            (2, "misplaced or unclosed quote"),
            (3, "cell count differs from the header's"),
        ]

    def test_merge_keeps_stored_row_on_tie_and_is_idempotent(self, spark, tmp_path):
        store = create_seeded_store(
            spark,
            tmp_path,
            [make_offer(1, "tie", last_seen=day(7)), make_offer(2, "older")],
        )
        sheets_df = create_df(
            spark,
            make_sheet_rows("url,Kolor\ntie,A\nolder,B\nolder,C\n"),
            schema.SHEETS,
        )
        merged_df = maintenance.merge_sheets(store, sheets_df).rows
        assert values(merged_df, "url", "row_id", "record_no") == [
            ("older", None, 2),
            ("tie", 1, None),
        ]
        maintenance.merge_sheets(store, sheets_df)
        assert_rows_equal(store.read(), collect_rows(store.read(1)))


class TestExport:
    @pytest.fixture
    def awkward(self):
        return [
            make_offer(
                i,
                f"u{i}",
                title=text,
                price_details=text,
                attributes=make_attributes((text, text)),
            )
            | {"last_seen": day(34.1 + i * 1e-9)}
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ]

    def test_preserves_edge_case_strings(self, spark, tmp_path, awkward):
        result = export.export_offers(
            create_seeded_store(spark, tmp_path, awkward), f"{tmp_path}/a/b"
        )
        assert_rows_equal(result.rows, awkward)
        ((header, *records),) = read_csv_files(result.written_to)
        assert [record[header.index("Tytuł")] for record in records] == EDGE_CASE_TEXTS

    def test_export_import_round_trip(self, spark, tmp_path, awkward):
        rows = [
            row | {"attributes": make_attributes(("Kolor", row["title"]))}
            for row in awkward
        ]
        result = export.export_wide_sheet(
            create_seeded_store(spark, tmp_path, rows), f"{tmp_path}/out"
        )
        target_store = OfferStore(spark, tmp_path / "copy")
        maintenance.merge_sheets(
            target_store, read_sheet_files(spark, result.written_to)
        )
        assert_rows_equal(target_store.read().drop("row_id"), rows)

    def test_new_export_supersedes_previous_export(self, spark, tmp_path):
        store = create_seeded_store(
            spark,
            tmp_path,
            [make_offer(1, "a", title=""), make_offer(2, "b", is_active=None)],
        )
        output_dir = f"{tmp_path}/out"
        assert (
            export.export_offers(store, output_dir, include_inactive=True).rows.count()
            == 2
        )
        assert export.export_offers(store, output_dir).figures == {"exported_rows": 1}
        current_dir = Path(
            output_dir, Path(output_dir, "CURRENT_EXPORT.txt").read_text().strip()
        )
        assert [len(table) for table in read_csv_files(current_dir)] == [2]
        assert values(CsvExport.latest(spark, output_dir).read(), "url", "Tytuł") == [
            ("a", None)
        ]

    def test_writes_nothing_without_offers(self, spark, tmp_path):
        inactive_store = create_seeded_store(
            spark, tmp_path, [make_offer(1, "a", is_active=False)]
        )
        assert export.export_offers(inactive_store, f"{tmp_path}/out").rows.isEmpty()
        missing_store = OfferStore(spark, tmp_path / "absent")
        assert export.export_wide_sheet(missing_store, f"{tmp_path}/out").rows.isEmpty()
        assert not (tmp_path / "out").exists()

    def test_max_columns_is_enforced_only_when_set(self, spark, tmp_path):
        attributes = make_attributes(*[(f"label {n}", "v") for n in range(5)])
        store = create_seeded_store(
            spark, tmp_path, [make_offer(1, "a", attributes=attributes)]
        )
        with pytest.raises(ForecourtError, match="24 columns"):
            export.export_wide_sheet(store, f"{tmp_path}/out", max_columns=24)
        assert export.export_wide_sheet(store, f"{tmp_path}/out").rows.count() == 25

    def test_wide_export_can_exceed_spreadsheet_column_limit(self, spark, tmp_path):
        labels = [f"label {n}" for n in range(17_000)]
        df = spark.range(0, 17_000, 999, 1).selectExpr(
            "id", "map('label ' || id, 'v') AS more"
        )
        (table,) = read_csv_files(
            CsvExport.write_wide(df, f"{tmp_path}/out", labels).path
        )
        assert table[0] == ["id", *labels]
        assert table[1:] == [
            [str(n), *[""] * n, "v", *[""] * (16_999 - n)]
            for n in range(0, 17_000, 999)
        ]

    def test_wide_export_writes_one_header_per_file(self, spark, tmp_path):
        df = spark.range(0, 14, 1, 2).selectExpr(
            "id", "map('b', concat(id, ',\"')) AS more"
        )
        csv_export = CsvExport.write_wide(
            df, f"{tmp_path}/out", ["a", "b"], rows_per_file=3
        )
        tables = read_csv_files(csv_export.path)
        assert [table[0] for table in tables] == [["id", "a", "b"]] * 6
        records = sorted(record for table in tables for record in table[1:])
        assert records == sorted([str(n), "", f'{n},"'] for n in range(14))

    @pytest.mark.parametrize("job", [export.export_offers, export.export_wide_sheet])
    def test_splits_output_by_target_file_size(self, spark, tmp_path, monkeypatch, job):
        monkeypatch.setattr("forecourt.sources.exports._BYTES_PER_FILE", 50_000)
        large_fields = {
            "description": "x" * 2000,
            "attributes": make_attributes(("Kolor", "y" * 2000)),
        }
        store = create_seeded_store(
            spark,
            tmp_path,
            [make_offer(n, f"u{n}", **large_fields) for n in range(100)],
        )
        path = job(store, f"{tmp_path}/out").written_to
        assert max(file.stat().st_size for file in Path(path).glob("*.csv")) < 55_000
        assert sum(len(table) - 1 for table in read_csv_files(path)) == 100

    def test_attribute_labels_become_columns_in_every_file(self, spark, tmp_path):
        labels = sorted(
            [
                "Kolor",
                "kolor",
                " Kolor",
                "URL",
                "a.b",
                "`",
                'x,"y"',
                "two\nlines",
                "title",
            ]
        )
        ignored_attributes = make_attributes(
            (None, "x"), ("", "x"), ("Cena", "x"), ("url", "x")
        )
        rows = [
            make_offer(
                1,
                "a",
                attributes=make_attributes(*[(label, "v") for label in labels])
                + ignored_attributes,
            ),
            make_offer(
                2,
                "b",
                attributes=make_attributes(
                    ("Kolor", "v"), ("Kolor", None), ("kolor", "v")
                ),
            ),
            dict.fromkeys(schema.OFFERS.names),
        ]
        store = OfferStore(spark, tmp_path / "store")
        store.publish(create_df(spark, rows).repartition(3))
        result = export.export_wide_sheet(store, f"{tmp_path}/out")
        header = [*schema.TRACKING_COLUMNS, *schema.SOURCE_LABELS.values(), *labels]
        tables = read_csv_files(result.written_to)
        assert len(tables) > 1 and all(table[0] == header for table in tables)
        manifest = result.rows.orderBy("column_no").collect()
        assert [(row.column_name, row.total_rows) for row in manifest] == [
            (c, 3) for c in header
        ]
        fill_counts = {row.column_name: row.filled_cells for row in manifest}
        assert (
            fill_counts["Kolor"],
            fill_counts["kolor"],
            fill_counts["Cena"],
            fill_counts["url"],
        ) == (1, 2, 0, 2)
        assert spark.conf.get("spark.sql.caseSensitive") == "false"
