"""Small input tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chargeloom.columns import AMOUNT_COLUMNS
from chargeloom.sources.tables import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

FILE_NAMES = [
    "a.csv",
    "a.csv",
    "a.csv",
    "A.CSV",
    "a__1.csv",
    "a__3.csv",
    "a__01.csv",
    "b c.csv",
    "Año.v2.csv",
    "50% [new]+{x}#?.csv",
    "d.tsv",
    "e.TXT",
    "f.json",
    "g.csv.zip",
    "h.csv",
    "i.csv",
]
ARCHIVE_PATHS = [
    f"{parent}{name}"
    for parent in ("", "z/", "Z/y.csv/")
    for name in sorted({*FILE_NAMES, "m.csv", "M.csv", "m__1.csv", "m__4.csv"})
]
METADATA_KEYS = [
    "hospital_name",
    "last_updated_on",
    "version",
    "hospital_location",
    "hospital_address",
    "license_number|FL",
    " Facility-Name ",
    "City/State",
    "City, State",
    "Street",
    "State Lic",
    "",
    "﻿Updated",
    "é",
    "x" * 201,
]
HEADER_CELLS = [
    "description",
    "Description ",
    "code|1",
    "code|1|type",
    "CODE_2",
    "code_2_type",
    "code|02",
    "code",
    "code_type",
    "Code : 3",
    "code:3:type",
    "code_type:4",
    "code| 5",
    "code#1",
    "code--7-type",
    "",
    "setting",
    "modifiers",
    "payer_name",
    "plan_name",
    "billing class",
    "std chg gross",
    "12.5",
    "standard_charge|gross",
    "standard_charge_gross",
    "standard_charge|min",
    "standard_charge_mx",
    "standard_charge|negotiated_dollar",
    "standard_charge||negotiated_dollar",
    "estimated_amount",
    "standard_charge|Acme|Gold|negotiated_dollar",
    "standard_charge| ACME || gold |methodology",
    "standard_charge|Acme Gold|negotiated_dollar",
    "estimated_amount|Acme",
    "estimated_amount|Acme|",
    "standard_charge|Acmeda\xa0Care|P:1|negotiated_percentage",
    "estimated_amount|Banknotes|X",
    "Standard_Charge_Negotiated_Dollar : İzmir Sağlık PPO",
    "estimated_amount:",
    "estimated_amount: None",
    "standard_charge|Zed|nan|negotiated_algorithm",
    "additional_payer_notes|Acme|Gold",
    "﻿setting",
]
AMOUNTS = [
    "10",
    "10.00",
    "$12.5",
    " 7\xa0",
    "0",
    "-3",
    "$-4",
    "0.00004",
    "0.00005",
    "99.99995",
    "100",
    "0.5",
    "1,200.50",
    "45%",
    "45 %",
    ",",
    "1.2E+3",
    "5.",
    ".5",
    "999999999",
    "999999998.99996",
    "1000.01",
    "12345678901234",
    "9999999999999.99999",
    "1.",
    "3" * 50,
    "see list",
    "",
    "nan",
    "N/A",
    "n,an",
]
CELLS = [
    *AMOUNTS,
    "CPT",
    " CPT",
    "cpt",
    "00123",
    " ",
    "　",
    "NULL",
    " NA",
    "NoNe",
    'a 3" probe',
    "a\\",
    "one\ntwo",
    "\n",
    "\n\n \n",
    '"',
    '""',
    'x,"y";z|\t',
    "a\rb",
    "é“”€",
    "𝒳",
    "\x1c",
    "\x85",
]
PAYERS = [
    "Acme",
    "ACME Inc.",
    "acme_gold",
    "Gold Acme",
    "Acmeda Care",
    "Acmeda Cure",
    "Acmeda Cures",
    "Acmeda Curbs",
    "Zed",
    "The Plan",
    "",
    " ",
    None,
    "L.L.C.",
    "Peña Salud",
    "Peña Salud",
    "Bluewater Mutual",
    "Bluewatr Mutual",
    "Mutual",
    "Bluewater Mutuals East",
    "w2w trust",
    "𝒳𝒴 保险",
    "𝒳𝒴 保险 abc",
    "𝒳𝒳 保险 abc",
    "O'Neil {x} \\ $1",
    "Northstar",
    "Northstars",
    "Nortstar",
    "½ star",
]
LABELS = ["Acme", "other", None]
LOADED_NAMES = ["a.csv", "a.csv", "A.CSV", "h.csv ", "j.csv", "k.csv", "l.csv"]
LOGGED_NAMES = [
    *FILE_NAMES,
    None,
    "",
    " ",
    " a.csv",
    "a.csv\xa0",
    "j.csv",
    "m.csv",
    "M.CSV",
    "m__1.csv",
]
DESCRIPTIONS = [*CELLS[-16:], None, "", " Knee  Scope", "KNEE\xa0scope", "a\r\nb", "#1"]
MOSTLY_VALID_AMOUNTS = [None, *AMOUNTS, *AMOUNTS[:4] * 5]
DATES = [
    None,
    "2024-02-29",
    "2023-02-29",
    " 2021-01-05T08:30",
    "2022-03-04 x\ny",
    "2022-03-04x",
    "0000-01-01",
    "0001-01-01",
    "1/2/2023",
    "12/31/2031",
    "13/1/2023",
    "1/2/23",
    "2023-1-2",
    "1582-10-10",
]
START = datetime(2024, 9, 28, 22, tzinfo=timezone.utc)


def write_tables(folder, **tables):
    """Write the input tables to ``folder`` from tuples or dicts; omitted tables are left empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        fields = [column.split() for column in columns.split(", ")]
        schema = pa.schema(
            [(field, ARROW_TYPES[sql_type]) for field, sql_type in fields]
        )
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def _random_timestamp(rng):
    return START + timedelta(hours=rng.choice([0, 1, 2, 24, 25, 49, 50, 800]))


def _generate_charges(rng):
    rows = [
        {
            "source_file": rng.choice(LOADED_NAMES),
            "description": rng.choice(DESCRIPTIONS),
            "code": rng.choice(
                ["20610", "20610", "20611", " 20610", "00123", "123", "", None]
            ),
            "code_type": "CPT",
            "setting": rng.choice([None, "", "Both ", "both", "(all)"]),
            "payer_name": rng.choice(PAYERS),
            "plan_name": rng.choice([None, "", "Gold", " g old", "da care", "None"]),
            "standard_charge_methodology": rng.choice(
                [None, "\xa0", "Case Rate", "case rate"]
            ),
            "loaded_at": _random_timestamp(rng),
            **{
                name: rng.choice(MOSTLY_VALID_AMOUNTS)
                for name in AMOUNT_COLUMNS.values()
            },
        }
        for _ in range(700)
    ]
    return rows + rows[:60]


def _generate_metadata(rng):
    def random_number():
        return rng.randrange(70)

    rows = [
        {
            "source_file": rng.choice(LOGGED_NAMES),
            "hospital_name": rng.choice([None, "", "General", "general", "𝒳", "Ｚ"]),
            "last_updated_on": rng.choice(DATES),
            "hospital_address": rng.choice(
                [None, "-", f"{random_number()} Élm St.", f"{random_number()}"]
            ),
            "license_number": rng.choice(
                [None, "0", "pending", f"LIC-00{random_number()}"]
            ),
            "logged_at": _random_timestamp(rng)
            - timedelta(hours=rng.choice([0, 0, 24, 30])),
        }
        for _ in range(80)
    ]
    return rows + rows[:8]
