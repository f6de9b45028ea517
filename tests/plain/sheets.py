"""Reference CSV parser that reads sheets one character at a time."""

import re
from datetime import datetime

from forecourt.schema import SOURCE_LABELS


def parse_records(content: str | None) -> list[list[str]] | None:
    """Return the CSV records, header first, or None if the content is empty or malformed."""
    content = (content or "").removeprefix("\ufeff")
    records, cells, cell, state = [], [], "", "start"
    for i, char in enumerate(content + "\n"):
        if state == "quoted":
            state, cell = ("closed", cell) if char == '"' else (state, cell + char)
        elif char == '"':
            if state == "bare":
                return None
            state, cell = "quoted", cell + '"' * (state == "closed")
        elif char in ",\n":
            if char == "," or cells or state != "start":
                cells.append(cell)
            if char == "\n" and cells:
                records, cells = [*records, cells], []
            state, cell = "start", ""
        elif content[i : i + 2] != "\r\n":
            if state == "closed":
                return None
            state, cell = "bare", cell + char
    return (
        records
        if state != "quoted" and len({len(cells) for cells in records}) == 1
        else None
    )


def _parse_timestamp(cell: str | None) -> datetime | None:
    if re.fullmatch(
        r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?", cell or "", re.ASCII
    ):
        try:
            return datetime.fromisoformat(cell)
        except ValueError:
            pass
    return None


def offers(sheets: list[dict]) -> list[dict]:
    boolean_values = {"true": True, "1": True, "false": False, "0": False}
    rows = []
    for sheet in sheets:
        header, *records = parse_records(sheet["content"]) or [None]
        for record_no, record in enumerate(records, 1):
            cells = {name: record[header.index(name)] or None for name in header}
            timestamp_columns = ("first_seen", "last_seen")
            rows.append(
                {"row_id": None, "sheet_id": sheet["sheet_id"], "record_no": record_no}
                | {name: cells.get(name) for name in ("url", "search_url")}
                | {
                    name: (
                        _parse_timestamp(cells[name])
                        if name in cells
                        else sheet["loaded_at"]
                    )
                    for name in timestamp_columns
                }
                | {
                    "is_active": boolean_values.get(
                        (cells.get("is_active", "1") or "").lower()
                    )
                }
                | {name: cells.get(label) for name, label in SOURCE_LABELS.items()}
            )
    return rows
