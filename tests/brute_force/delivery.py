"""Reference parser that reads a delivered file character by character."""

from collections import Counter, defaultdict
from functools import cache, cached_property

import regex

from tests.brute_force.base import cell_value, clean, table, trim
from tests.brute_force.names import (
    AMOUNT_COLUMNS,
    CHARGE_COLUMNS,
    METADATA_FIELDS,
    METADATA_KEYS,
    NULL_MARKERS,
    PAYER_MEASURES,
    RATE_FIELDS,
    TABULAR_HINTS,
)


@cache
def deliveries(data_dir, endings=""):
    lines_by_file = defaultdict(list)
    for line in sorted(table(data_dir, "file_lines"), key=lambda line: line["line_no"]):
        lines_by_file[line["file_id"]].append(line["line_bytes"])
    prefixes = tuple(row["payer_prefix"] for row in table(data_dir, "payer_prefixes"))
    return [
        Delivery(row, lines_by_file[row["file_id"]], prefixes)
        for row in sorted(
            table(data_dir, "landed_files"), key=lambda row: row["file_id"]
        )
        if row["file_name"].lower().endswith(endings)
    ]


def is_utf8(data):
    return data.decode("utf-8", errors="ignore").encode() == data


def read_records(text, delimiter):
    """Parse ``text`` into one (line count, cells) tuple per record, including blank records."""
    records = []
    cells = []
    cell = ""
    line_count = 1
    state = "start"
    for char in text:
        if state == "quoted":
            line_count += char == "\n"
            state, cell = ("closed", cell) if char == '"' else (state, cell + char)
        elif char == '"' and state != "plain":
            state, cell = "quoted", cell + '"' * (state == "closed")
        elif char == delimiter:
            cells, cell, state = [*cells, cell], "", "start"
        elif char == "\n":
            records.append((line_count, [*cells, cell]))
            cells = []
            cell = ""
            line_count = 1
            state = "start"
        else:
            state, cell = "plain", cell + char
    return [*records, (line_count, [*cells, cell])]


def metadata_token(key):
    normalized = regex.sub(
        r"[-/\p{White_Space}]+", " ", trim(key.replace("﻿", "").split("|")[0])
    )
    return regex.sub("[^a-z0-9_ ]", "", normalized.lower()).strip()


def metadata_field(token):
    if token.startswith("hospital name") or token.endswith("name"):
        return "hospital_name"
    if "update" in token:
        return "last_updated_on"
    if "version" in token:
        return "version"
    if "address" in token or token.startswith("street"):
        return "hospital_address"
    if "location" in token or token in ("city state", "citystate"):
        return "hospital_location"
    return "license_number" if "license" in token or token.endswith("lic") else None


def standard_name(raw):
    text = trim(raw.replace("﻿", "")).lower()
    if "notes" in text:
        return None
    if match := regex.fullmatch("code[|_]([0-9]+)([|_]type)?", text):
        return f"code_type: {match[1]}" if match[2] else f"code: {match[1]}"
    first, *rest = map(trim, text.split("|"))
    if (
        len(rest) > 1
        and first == "standard_charge"
        and rest[-1] in RATE_FIELDS
        and any(rest[:-1])
    ):
        return f"standard_charge_{rest[-1]} : " + " ".join(filter(None, rest[:-1]))
    if len(rest) > 1 and first == "estimated_amount" and any(rest):
        return "estimated_amount: " + " ".join(filter(None, rest))
    return text.replace("|", "_")


def normalize_header_text(name):
    text = regex.sub(
        r"\p{White_Space}*:\p{White_Space}*", " : ", trim(name.replace("﻿", ""))
    )
    return regex.sub(r"\p{White_Space}+", " ", text)


def build_column_map(names):
    """Map each (charge field, group key) to its zero-based index in ``names``, skipping None."""
    column_map = {}
    for index, name in enumerate(names):
        text = normalize_header_text(name or "")
        measure, _, payer = text.partition(" : ")
        if match := regex.fullmatch(
            r"code(?: : |\|)([0-9]+)((?: : |\|)type)?", text.lower()
        ):
            column_map.setdefault(
                ("code_type" if match[2] else "code", match[1]), index
            )
        elif match := regex.fullmatch("code_type : ([0-9]+)", text.lower()):
            column_map.setdefault(("code_type", match[1]), index)
        elif measure.lower() in PAYER_MEASURES and payer:
            column_map.setdefault((measure.lower(), payer), index)
        elif text in CHARGE_COLUMNS:
            column_map.setdefault((text, None), index)
    return column_map


@cache
def split_payer(text, prefixes):
    known_prefixes = {prefix.lower() for prefix in prefixes}
    match_lengths = [
        size
        for size in range(1, len(text) + 1)
        if text[:size].lower() in known_prefixes
    ]
    split_index = max(match_lengths, default=len(text.partition(" ")[0]))
    return trim(text[:split_index]) or None, trim(text[split_index:]) or None


class Delivery:
    def __init__(self, row, lines, prefixes):
        self.id = row["file_id"]
        self.name = row["file_name"]
        self.folder = row["folder"]
        self.landed_at = row["landed_at"]
        self.raw_lines, self.prefixes = lines, prefixes
        self.invalid_lines = sum(not is_utf8(line) for line in lines)
        self.encoding = "cp1252" if self.invalid_lines else "utf-8"
        self.has_bom = bool(lines) and lines[0].startswith(b"\xef\xbb\xbf")

    @cached_property
    def lines(self):
        lines = (
            [self.raw_lines[0][3:], *self.raw_lines[1:]]
            if self.has_bom
            else self.raw_lines
        )
        if self.encoding == "utf-8":
            return [line.decode() for line in lines]
        charmap = [
            bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in range(256)
        ]
        return ["".join(charmap[byte] for byte in line) for line in lines]

    @cached_property
    def dialect(self):
        """Detect the delimiter; return (delimiter, matching line count, delimiters per line)."""
        sample = ["".join(line.split('"')[::2]) for line in self.lines if trim(line)][
            :5
        ]
        best = (",", 0, 0)
        for delimiter in ",\t;|":
            for count, line_count in Counter(
                line.count(delimiter) for line in sample
            ).items():
                if count and (line_count, count) > best[1:]:
                    best = (delimiter, line_count, count)
        return best

    @cached_property
    def records(self):
        text = "\n".join(line.removesuffix("\r") for line in self.lines)
        return [
            record
            for record in read_records(text, self.dialect[0])
            if any(map(trim, record[1]))
        ]

    def cells(self, record_no):
        return (
            self.records[record_no - 1][1] if len(self.records) >= record_no else None
        )

    @cached_property
    def shape(self):
        first, second, third = (
            [trim(cell) for cell in self.cells(record_no)] for record_no in (1, 2, 3)
        )
        width = len(third)

        def has_long_cell(cells):
            return any(len(cell) > 200 for cell in cells)

        def is_metadata_like(cells):
            width_differs = width >= 2 and abs(len(cells) - width) >= width // 2
            return len(cells) == 1 or has_long_cell(cells) or width_differs

        return (
            len({cell.lower() for cell in first} & set(METADATA_KEYS)),
            len({cell.lower() for cell in third} & set(TABULAR_HINTS)),
            width >= 2
            and not has_long_cell(third)
            and sum(bool(regex.search(r"[\p{L}_]", cell)) for cell in third)
            >= width // 2
            and sum(bool(regex.fullmatch("[0-9.+-]+", cell)) for cell in third)
            < width / 2,
            is_metadata_like(first),
            is_metadata_like(second),
        )

    @cached_property
    def reason(self):
        line_count = sum(count for count, _ in self.records)
        if line_count < 3:
            return f"Insufficient lines ({line_count}); need at least 3"
        if len(self.records) < 3:
            return f"Could not parse 3 rows with dialect ({self.dialect[0]})"
        (
            key_count,
            hint_count,
            third_is_header,
            first_is_metadata,
            second_is_metadata,
        ) = self.shape
        if key_count >= 3 and hint_count >= 2:
            return "OK (metadata-table layout detected)"
        if not third_is_header:
            return "Third row does not look like a tabular header"
        if first_is_metadata:
            return "OK"
        return "row 1 not metadata-like" + (
            "" if second_is_metadata else "; row 2 not metadata-like"
        )

    @property
    def status(self):
        return "ready" if self.reason.startswith("OK") else "failed"

    @cached_property
    def metadata(self):
        """Return the six metadata field values, or None if the file is skipped."""
        keys, values = self.cells(1), self.cells(2) or []
        if keys is None or len(values) > len(keys):
            return None
        fields = [metadata_field(metadata_token(key)) for key in keys]
        values_by_field = {
            field: None if value in ("", *NULL_MARKERS) else trim(value)
            for field, value in zip(fields, values + [""] * len(keys))
        }
        return tuple(values_by_field.get(name) for name in METADATA_FIELDS)

    def header_score(self, record_no):
        if self.cells(record_no) is None:
            return -1
        names = [normalize_header_text(cell).lower() for cell in self.cells(record_no)]
        scored_columns = set(CHARGE_COLUMNS) - {"payer_name", "plan_name"}
        code_pattern = regex.compile(r"(code|code_type)( : |\||\| )[0-9]+(\|type)?")
        return sum(
            2 * (name.split(" : ")[0] in scored_columns)
            + 2 * bool(code_pattern.fullmatch(name))
            for name in names
        )

    @property
    def skip_rows(self):
        return 2 if self.header_score(3) >= self.header_score(1) else 0

    @cache
    def data_rows(self, skip_rows=2):
        """Return (row number, cells, repaired flag) for each non-empty row after the header."""
        header, *body = [cells for _, cells in self.records[skip_rows:]]
        width, rows = len(header), []
        for row_no, cells in enumerate(body, 1):
            padded = cells + [""] * (width - len(cells))
            repaired_cells = [
                *padded[: width - 1],
                self.dialect[0].join(padded[width - 1 :]),
            ]
            values = [cell_value(cell) for cell in repaired_cells]
            if any(value is not None for value in values):
                rows.append((row_no, values, len(cells) != width))
        return rows

    @cached_property
    def kept_names(self):
        """Return the standardized name of each column, or None for dropped columns."""
        names = [standard_name(raw) for raw in self.cells(3)]
        return [
            None if name in names[:index] else name for index, name in enumerate(names)
        ]

    @cached_property
    def columns(self):
        return build_column_map(self.kept_names)

    def families(self, column_map, cells):
        """Return the (code family, code, code type) tuples for one data row."""
        return self._grouped(column_map, cells, ("code", "code_type"))

    def payers(self, column_map, cells):
        """Return the (payer text, payer, plan, five measures) tuples for one data row."""
        groups = self._grouped(
            column_map, cells, ("payer_name", "plan_name", *PAYER_MEASURES)
        )
        return [
            (
                (text, *map(clean, split_payer(text, self.prefixes)), *values[2:])
                if text
                else (text, *values)
            )
            for text, *values in groups
        ]

    @cache
    def unpivoted(self, as_is=False):
        """Unpivot the file into one dict of charge columns per data row, code family and payer."""
        skip_rows = self.skip_rows if as_is else 2
        if self.cells(skip_rows + 1) is None:
            return []
        return self.unpivoted_by(
            build_column_map(self.cells(skip_rows + 1)) if as_is else self.columns,
            skip_rows,
        )

    def unpivoted_by(self, column_map, skip_rows):
        rows = []
        for _, cells, _ in self.data_rows(skip_rows):
            for payer in self.payers(column_map, cells):
                for family in self.families(column_map, cells):
                    row = {
                        name: self._value(column_map, cells, name, None)
                        for name in CHARGE_COLUMNS
                    }
                    row.update(zip(("code", "code_type"), family[1:]))
                    row.update(
                        zip(("payer_name", "plan_name", *PAYER_MEASURES), payer[1:])
                    )
                    for name in AMOUNT_COLUMNS:
                        row[name] = row[name] and clean(
                            row[name].replace(",", "").replace("%", "")
                        )
                    rows.append(row)
        return rows

    def charges(self, as_is=False):
        """Return the rows that pass the load filters, with the file name as the last value."""
        if self.status == "failed" and not as_is:
            return []
        loaded_rows = (row for row in self.unpivoted(as_is) if fate(row) == "loaded")
        return [(*row.values(), self.name) for row in loaded_rows]

    def _grouped(self, column_map, cells, fields):
        keys = {key for field, key in column_map if field in fields and key is not None}
        return [
            (
                key or "",
                *(self._value(column_map, cells, field, key) for field in fields),
            )
            for key in keys or [None]
        ]

    @staticmethod
    def _value(column_map, cells, field, key):
        return (
            clean(cells[column_map[field, key]]) if (field, key) in column_map else None
        )


def fate(row):
    if row["code"] is None and row["code_type"] is None:
        return "no_code"
    if row["code_type"] != "CPT":
        return "not_cpt"
    has_charge = any(row[name] for name in row if name.startswith("standard_charge"))
    return "loaded" if has_charge else "no_charge"
