"""Expected rows for the jobs that merge deliveries into the warehouse or link its source files."""

import hashlib
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal
from statistics import median

import regex

from tests.brute_force.base import name_variants, nulls_first_key, table, trim
from tests.brute_force.delivery import Delivery, deliveries
from tests.brute_force.files import get_ready_deliveries
from tests.brute_force.names import CHARGE_COLUMNS, METADATA_FIELDS
from tests.brute_force.payers import connected_components, standard_payer

LOADED_COLUMNS = (*CHARGE_COLUMNS, "source_file", "loaded_at")


def parse_valid_amount(text):
    match = regex.fullmatch(r"\$?(-?[0-9]{1,13}(\.[0-9]+)?)", trim(text or ""))
    if not match:
        return None
    value = Decimal(match[1]).quantize(
        Decimal("0.0001"), ROUND_HALF_UP, Context(prec=60)
    )
    return value if 0 < value < 999_999_999 else None


def filter_priced_rows(rows, *required_columns):
    """Yield rows with a valid price and non-null ``required_columns``, adding a ``price`` field."""
    for row in rows:
        price = parse_valid_amount(row["standard_charge_negotiated_dollar"])
        if price and all(row[name] is not None for name in required_columns):
            yield {**row, "price": price}


def replace_redelivered_charges(data_dir):
    latest = {
        f.name: f
        for f in sorted(
            get_ready_deliveries(data_dir), key=lambda f: (f.landed_at, f.id)
        )
    }
    for row in table(data_dir, "staged_charges"):
        if row["source_file"] not in latest:
            yield tuple(row[name] for name in LOADED_COLUMNS)
    for file in latest.values():
        yield from ((*row, file.landed_at) for row in file.charges())


def upsert_hospital_metadata(data_dir):
    versions_by_file = defaultdict(list)
    for row in table(data_dir, "hospital_metadata"):
        values = tuple(row[name] for name in METADATA_FIELDS)
        versions_by_file[row["source_file"]].append((row["logged_at"], False, values))
    for file in deliveries(data_dir, ".csv"):
        if file.metadata:
            versions_by_file[file.name].append((file.landed_at, True, file.metadata))
    versions_by_file.pop(None, None)
    for name, versions in versions_by_file.items():
        logged_at, is_new, values = max(
            versions, key=lambda v: (*v[:2], nulls_first_key(v[2]))
        )
        outcome = "updated" if is_new else "kept"
        yield name, *values, logged_at, (
            "inserted" if all(v[1] for v in versions) else outcome
        )


def build_price_mart(data_dir):
    rows = [
        dict(zip(LOADED_COLUMNS, row)) for row in replace_redelivered_charges(data_dir)
    ]
    latest_loaded_at = dict(
        sorted((row["source_file"], row["loaded_at"]) for row in rows)
    )
    hospital_names = {row[0]: row[1] for row in upsert_hospital_metadata(data_dir)}
    groups = defaultdict(list)
    for row in filter_priced_rows(rows, "code", "payer_name"):
        if row["loaded_at"] == latest_loaded_at[row["source_file"]]:
            payer = standard_payer(data_dir, row["payer_name"]) or row["payer_name"]
            groups[row["source_file"], row["code"], payer].append(row["price"])
    for key, prices in groups.items():
        price_stats = min(prices), float(median(prices)), max(prices)
        yield *key, hospital_names.get(key[0]), len(prices), *price_stats


def archive_index(data_dir):
    paths = sorted(
        (row["file_path"] for row in table(data_dir, "archive_files")), reverse=True
    )
    return {
        path.split("/")[-1].lower(): path
        for path in paths
        if path.lower().endswith(".csv")
    }


def archive_contents(data_dir):
    """Return the bytes of each readable archive file, keyed by path."""
    blocks_by_path = defaultdict(list)
    for row in sorted(
        table(data_dir, "archive_blocks"), key=lambda row: row["block_no"]
    ):
        blocks_by_path[row["file_path"]].append(row["block_bytes"])
    return {
        path: b"".join(blocks)
        for path, blocks in blocks_by_path.items()
        if None not in blocks
    }


def restore_missing_files(data_dir):
    """Yield the expected restore results, with a boolean flag in place of the error message."""
    contents = archive_contents(data_dir)
    for name, request_no, status, source, path in recover_missing_files(data_dir):
        if source in contents:
            size_and_checksum = (
                len(contents[source]),
                hashlib.sha256(contents[source]).hexdigest(),
            )
            yield name, request_no, status, source, path, *size_and_checksum, False
        else:
            status = "error" if source else status
            yield name, request_no, status, source, path, None, None, bool(source)


def backfill_missing_charges(data_dir):
    index = archive_index(data_dir)
    contents = archive_contents(data_dir)
    processed = {
        trim(row["source_file"]).lower() for row in table(data_dir, "staged_charges")
    }
    logged = (
        row
        for row in table(data_dir, "hospital_metadata")
        if row["source_file"] is not None
    )
    for _, name in sorted((row["logged_at"], row["source_file"]) for row in logged):
        key = trim(name).lower()
        if key in processed:
            continue
        processed.add(key)
        if (path := index.get(key)) not in contents:
            yield key, name, path, "unreadable" if path else "missing", None, 0, 0
            continue
        row = {"file_id": 0, "file_name": name, "folder": "", "landed_at": None}
        file = Delivery(row, contents[path].removesuffix(b"\n").split(b"\n"), ())
        codes = [charge[1] for charge in file.charges()]
        outcome = (
            "failed" if file.status == "failed" else "loaded" if codes else "no_charges"
        )
        yield key, name, path, outcome, file.reason, len(codes), len(
            set(codes) - {None}
        )


def recover_missing_files(data_dir):
    loaded = {row["source_file"] for row in table(data_dir, "staged_charges")} | {None}
    logged = (row["source_file"] for row in table(data_dir, "hospital_metadata"))
    request_counts = Counter(trim(name) for name in logged if name not in loaded)
    index = archive_index(data_dir)
    archive_paths = {
        name: index[name.lower()] for name in request_counts if name.lower() in index
    }
    reserved = {path.split("/")[-1] for path in archive_paths.values()}
    assigned = {row["file_name"] for row in table(data_dir, "landed_files")}
    for name, count in sorted(request_counts.items()):
        for request_no in range(1, count + 1):
            if name not in archive_paths:
                yield name, request_no, "missing", None, name
                continue
            preferred = archive_paths[name].split("/")[-1]
            target = next(
                v
                for v in name_variants(preferred)
                if v not in assigned | (reserved - {preferred})
            )
            assigned.add(target)
            yield name, request_no, "copied", archive_paths[name], target


def resolve_hospital_identities(data_dir):
    keys = defaultdict(set)
    for row in table(data_dir, "hospital_metadata"):
        license_key = regex.sub("[^0-9]", "", row["license_number"] or "").lstrip("0")
        address_key = regex.sub(
            r"[^\p{L}\p{N}]", "", (row["hospital_address"] or "").lower()
        )
        keys[row["source_file"]] |= {
            key for key in enumerate((license_key, address_key)) if key[1]
        }
    keys.pop(None, None)
    hospitals = connected_components(keys, lambda left, right: keys[left] & keys[right])
    return [(name, min(files), len(files)) for name, files in hospitals.items()]
