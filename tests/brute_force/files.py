"""Expected rows for the jobs that process delivered files."""

from collections import Counter, defaultdict
from difflib import SequenceMatcher
from functools import cache
from itertools import pairwise

import regex

from tests.brute_force.base import name_variants, trim
from tests.brute_force.delivery import (
    build_column_map,
    deliveries,
    fate,
    metadata_field,
    metadata_token,
    split_payer,
    standard_name,
)
from tests.brute_force.names import (
    LONG_COLUMNS,
    RATE_FIELDS,
    SINGLE_PAYER_COLUMNS,
    STANDARD_NAMES,
)

DELIMITED = (".csv", ".tsv", ".txt")


def get_ready_deliveries(data_dir):
    return [file for file in deliveries(data_dir, ".csv") if file.status == "ready"]


def inventory_landed_files(data_dir):
    first_ids = {}
    for file in deliveries(data_dir, DELIMITED):
        content = b"".join(line + b"\n" for line in file.raw_lines)
        path = f"{file.folder}/{file.name}"
        first_id = first_ids.setdefault(content, file.id)
        yield file.id, path, file.name[-3:].lower(), len(file.raw_lines), len(
            content
        ), first_id


def detect_file_encoding(data_dir):
    for file in deliveries(data_dir):
        non_ascii_count = sum(
            not char.isascii() for line in file.lines for char in line
        )
        yield file.id, file.encoding, file.has_bom, file.invalid_lines, non_ascii_count


def detect_file_delimiter(data_dir):
    return [(file.id, *file.dialect) for file in deliveries(data_dir)]


def parse_file_records(data_dir):
    for file in deliveries(data_dir):
        for record_no, record in enumerate(file.records, 1):
            yield file.id, record_no, *record


def preview_landed_files(data_dir):
    for file_id, record_no, _, cells in parse_file_records(data_dir):
        if record_no <= 5:
            for column_no, cell in enumerate(cells, 1):
                yield file_id, record_no, column_no, len(cells), cell


def check_preamble_shape(data_dir):
    return [(file.id, *file.shape) for file in deliveries(data_dir) if file.cells(3)]


def detect_header_record(data_dir):
    for file in deliveries(data_dir):
        yield file.id, file.header_score(1), file.header_score(3), file.skip_rows


def map_metadata_keys(data_dir):
    key_counts = Counter(
        key for file in deliveries(data_dir) for key in file.cells(1) or []
    )
    for key, count in key_counts.items():
        yield key, metadata_token(key), metadata_field(metadata_token(key)), count


def logged_metadata(data_dir):
    return [
        (f.id, *f.metadata, f.name) for f in deliveries(data_dir, ".csv") if f.metadata
    ]


def gate_verdicts(data_dir):
    for file in deliveries(data_dir, ".csv"):
        yield file.id, file.name, file.status, file.reason, file.encoding, file.dialect[
            0
        ]


def strip_preamble_and_repair(data_dir):
    for file in get_ready_deliveries(data_dir):
        yield file.id, 0, file.cells(3), False
        yield from ((file.id, *row) for row in file.data_rows())


def count_row_repairs(data_dir):
    for file in get_ready_deliveries(data_dir):
        width, *row_widths = (len(cells) for _, cells in file.records[2:])
        n_long = sum(n > width for n in row_widths)
        n_short = sum(n < width for n in row_widths)
        n_empty = len(row_widths) - len(file.data_rows())
        yield file.id, width, len(
            row_widths
        ), n_long, n_short, n_long + n_short, n_empty


def standardize_headers(data_dir):
    for file in get_ready_deliveries(data_dir):
        for column_no, (raw_name, output_name) in enumerate(
            zip(file.cells(3), file.kept_names), 1
        ):
            yield file.id, column_no, raw_name, standard_name(
                raw_name
            ), output_name is not None


def standardize_file_columns(data_dir):
    for file in get_ready_deliveries(data_dir):
        for row_no, cells, _ in [(0, file.kept_names, False), *file.data_rows()]:
            selected = [
                cell for cell, name in zip(cells, file.kept_names) if name is not None
            ]
            yield file.id, row_no, selected


def clean_cell_values(data_dir):
    for file_id, row_no, cells in standardize_file_columns(data_dir):
        cleaned = [cell and regex.sub("[,%]", "", trim(cell)) for cell in cells]
        if row_no:
            yield file_id, row_no, cleaned, sum(
                old != new for old, new in zip(cells, cleaned)
            )


def header_drift(data_dir):
    for old, new in pairwise(
        sorted(
            get_ready_deliveries(data_dir), key=lambda f: (f.name, f.landed_at, f.id)
        )
    ):
        before = set(old.kept_names) - {None}
        after = set(new.kept_names) - {None}
        if old.name == new.name:
            changes = (
                sorted(after - before),
                sorted(before - after),
                len(before & after),
            )
            yield new.id, old.id, new.name, *changes


def layout_name(cell):
    name = regex.sub("[^a-z0-9#-]+", "_", cell.lower()).strip("_")
    if match := regex.fullmatch("code[#_-]?([0-9]+)", name):
        return f"code_{match[1]}"
    if match := regex.fullmatch("code[_-]*([0-9]+)[_-]*type", name):
        return f"code_{match[1]}_type"
    for standard in STANDARD_NAMES:
        pattern = standard.replace("standard_charge", "(std|standard)_chg").replace(
            "_", "[_-]*"
        )
        has_alias = standard.startswith(
            ("standard_charge", "drug", "additional", "billing")
        )
        if has_alias and regex.fullmatch(pattern, name):
            return standard
    return name


def layout_names(file):
    name_counts = Counter()
    for name in map(layout_name, file.cells(3) or []):
        name_counts[name] += 1
        yield name if name_counts[name] == 1 else f"{name}__{name_counts[name]}"


@cache
def closest_standard(name):
    """Fuzzy-match a header and return (closest standard name, similarity, mapped name)."""
    neg_similarity, best_match = min(
        (-SequenceMatcher(None, name, standard).ratio(), standard)
        for standard in STANDARD_NAMES
    )
    return best_match, -neg_similarity, best_match if -neg_similarity >= 0.86 else name


def payer_groups(column_names):
    groups = defaultdict(set)
    for name in column_names:
        matches = [
            (name.removesuffix(f"_{field}").replace("standard_charge_", ""), field)
            for field in RATE_FIELDS
            if name.startswith("standard_charge_") and name.endswith(f"_{field}")
        ] + [
            (name.replace(f"{field}_", ""), field)
            for field in ("estimated_amount", "additional_payer_notes")
            if name.startswith(f"{field}_")
        ]
        for key, field in matches:
            groups[regex.sub("_+", "_", key).strip("_")].add(field)
    return groups


def mapped_names(file):
    return {closest_standard(name)[2] for name in layout_names(file)}


def normalize_layout_headers(data_dir):
    for file in deliveries(data_dir, DELIMITED):
        yield from (
            (file.id, *indexed_name)
            for indexed_name in enumerate(layout_names(file), 1)
        )


def fuzzy_match_headers(data_dir):
    names = {name for _, _, name in normalize_layout_headers(data_dir)}
    return [(name, *closest_standard(name)) for name in names]


def detect_payer_column_groups(data_dir):
    for file in deliveries(data_dir, DELIMITED):
        for key, fields in payer_groups(mapped_names(file)).items():
            yield file.id, key, sorted(fields), len(fields)


def classify_layout(file):
    """Return (layout, payer group count, payer field count, highest code number) for a file."""
    names = mapped_names(file)
    groups = payer_groups(names)
    n_fields = sum(map(len, groups.values()))
    code_matches = (regex.fullmatch("code_([0-9]+)(__[0-9]+)?", name) for name in names)
    max_code = max((int(match[1]) for match in code_matches if match), default=0)
    min_fields = 3 if "billing_class" in names else 6
    if n_fields >= 15 or len(groups) >= 5 or max_code >= 2 and n_fields >= min_fields:
        layout = "wide"
    elif names >= set(SINGLE_PAYER_COLUMNS):
        layout = "single_payer_multi_code"
    else:
        layout = "long" if names >= set(LONG_COLUMNS) else None
    return layout, len(groups), n_fields, max_code


def route_files(data_dir):
    classified = [
        (file, classify_layout(file)) for file in deliveries(data_dir, DELIMITED)
    ]
    reserved = {f"{layout_info[0]}/{file.name}" for file, layout_info in classified}
    assigned = set()
    for file, layout_info in classified:
        preferred = f"{layout_info[0]}/{file.name}"
        path = next(
            p
            for p in name_variants(preferred)
            if p not in assigned | (reserved - {preferred})
        )
        assigned.add(path)
        yield file.id, *layout_info, layout_info[0] and path


def map_charge_columns(data_dir):
    for file in get_ready_deliveries(data_dir):
        yield from ((file.id, index + 1, *role) for role, index in file.columns.items())


def split_payer_plan(data_dir):
    file_ids_by_split = defaultdict(set)
    for file in get_ready_deliveries(data_dir):
        for field, key in file.columns:
            if key is not None and field not in ("code", "code_type"):
                file_ids_by_split[key, *split_payer(key, file.prefixes)].add(file.id)
    return [(*split, len(ids)) for split, ids in file_ids_by_split.items()]


def unpivot_code_families(data_dir):
    for file in get_ready_deliveries(data_dir):
        for row_no, cells, _ in file.data_rows():
            yield from (
                (file.id, row_no, *family)
                for family in file.families(file.columns, cells)
            )


def unpivot_payer_columns(data_dir):
    for file in get_ready_deliveries(data_dir):
        for row_no, cells, _ in file.data_rows():
            yield from (
                (file.id, row_no, *payer) for payer in file.payers(file.columns, cells)
            )


def count_load_drops(data_dir):
    for file in get_ready_deliveries(data_dir):
        outcomes = Counter(map(fate, file.unpivoted()))
        counts = (
            outcomes[name] for name in ("no_code", "not_cpt", "no_charge", "loaded")
        )
        yield file.id, len(file.data_rows()), outcomes.total(), *counts


def find_unmapped_columns(data_dir):
    file_ids_by_column = defaultdict(list)
    for file in get_ready_deliveries(data_dir):
        mapped_indices = set(file.columns.values())
        for index, name in enumerate(file.kept_names):
            if name is not None and index not in mapped_indices:
                file_ids_by_column[name].append(file.id)
    return [(name, len(ids), min(ids)) for name, ids in file_ids_by_column.items()]


def count_code_types(data_dir):
    file_ids_by_type = defaultdict(list)
    for file_id, *_, code_type in unpivot_code_families(data_dir):
        if code_type is not None:
            file_ids_by_type[code_type].append(file_id)
    for code_type, ids in file_ids_by_type.items():
        contains_cpt = "cpt" in "".join(filter(str.isalpha, code_type)).lower()
        status = (
            "loaded" if code_type == "CPT" else "near_miss" if contains_cpt else "other"
        )
        yield code_type, len(ids), len(set(ids)), status


def loaded_charges(data_dir, as_is=False):
    return [
        (*row, file.id)
        for file in deliveries(data_dir, ".csv")
        for row in file.charges(as_is)
    ]


def rescued_charges(data_dir):
    for file in deliveries(data_dir, ".csv"):
        for skip, (_, cells) in enumerate([] if file.charges() else file.records):
            columns = build_column_map(map(standard_name, cells))
            fields = {field for field, _ in columns}
            if "code_type" in fields and any(
                name.startswith("standard_charge") for name in fields
            ):
                loaded = (
                    row
                    for row in file.unpivoted_by(columns, skip)
                    if fate(row) == "loaded"
                )
                yield from ((*row.values(), file.name, file.id, skip) for row in loaded)
                break


def summarize_ingest_run(data_dir):
    totals = defaultdict(Counter)
    for file in deliveries(data_dir):
        is_csv = file.name.lower().endswith(".csv")
        n_rows = len(file.charges()) if is_csv else 0
        if not is_csv or file.status == "failed":
            outcome = "failed" if is_csv else "ignored"
        else:
            outcome = "loaded" if n_rows else "no_charges"
        totals[file.landed_at.date(), outcome].update(
            files=1, lines=len(file.raw_lines), rows=n_rows
        )
    return [
        (*key, sums["files"], sums["lines"], sums["rows"])
        for key, sums in totals.items()
    ]
