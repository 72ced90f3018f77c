"""Generators for small test snapshots.

All data is synthetic, including the passwords and corrupted text. The edge-case (`awkward`)
snapshot has hot keys, negative ids and ids beyond 32 bits, nulls in every column, duplicate
keys and rows, and the edge cases of every cleaning rule.
"""

import datetime
import random
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import pyarrow
import pyarrow.parquet

from mealmart import schemas
from mealmart.schemas import FEEDS, FOOD, MENU, ORDERS, RESTAURANT, USERS, Entity

# Each kind has a `<kind>_dir` fixture. "sample" is the generated data in TEST_DATA_DIR.
SNAPSHOT_KINDS = ("sample", "awkward", "empty")
TABLE_SCHEMAS = {
    **{source.dataset: source.columns for source in (*schemas.ENTITIES, *FEEDS)},
    "csv_lines": schemas.CSV_LINE_COLUMNS,
    "exchange_rates": schemas.RATE_COLUMNS,
}

_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "int": pyarrow.int32(),
    "double": pyarrow.float64(),
    "string": pyarrow.string(),
    "timestamp_ntz": pyarrow.timestamp("us"),
}

_IDS = [*range(1, 40), 0, -5, 2**31, 2**40 + 1, 2**63 - 1, -(2**63)]
_DISH_IDS = [
    *(f"fd{n}" for n in range(9)),
    "FD1",
    " fd1",
    "",
    "f" * 50,
    "f" * 51,
    "fd😀",
]
_MENU_IDS = [
    *(f"mn{n}" for n in range(900)),
    "MN1",
    "",
    "m" * 51,
    "mn😀",
    "mn～",
    "mné",
]
_NAMES = [
    "Fig",
    " fig ",
    "FIG",
    "",
    "  ",
    "\tTab ",
    " Café",
    'The "Q"',
    "a,b\\",
    "रसोई",
    "\\N",
]
_CUISINES = [
    "Soup",
    "Soup,Pie",
    " Pie , Soup,,Pie",
    "soup",
    "",
    ",",
    "Unknown",
    "A,B,C,D,E,F,Pie",
]
_DATES = [
    *(
        "",
        "  ",
        "\t",
        " 2024-01-15",
        "2024-01-15 ",
        "2024-1-5",
        "15/01/2024",
        "2023-02-29",
    ),
    *(
        "2024-02-29",
        "2024-01-15 10:00:00",
        "0000-01-01",
        "1500-03-01",
        "1970-01-01",
        "2042-03-09",
    ),
    *("2024-09-30", "2024-10-01", "२०२४-०१-१५"),
]
_VALUES_BY_COLUMN = {
    "item": _NAMES,
    "veg_or_non_veg": ["Veg", " veg ", "Non-veg", "", "Veg\t", "é" * 20, "v" * 21],
    "name": _NAMES,
    "city": ["Oak", "Oak", " Oak ", "oak", "Oak\t", "Elm", "", "Unknown City", "Öre"],
    "rating": [
        "4.1",
        "3.5",
        "4.",
        ".5",
        ".",
        "--",
        "",
        "4.2.1",
        "4.1/5",
        "4,1",
        "0",
        "0.0",
        "٤",
    ],
    "rating_count": [
        "75+ votes",
        "1K+ votes",
        "none",
        "",
        "2147483647",
        "2147483648",
        "0" * 20,
    ],
    "cost": ["₹ 1,200", "Rs. 300", "300 for 2", "free", "-250", "99999999999"],
    "cuisine": _CUISINES,
    "lic_no": [*(f"L{n}" for n in range(60)), " L1", "pending", "pending", "", " "],
    "link": [*(f"https://eat.example/{n}" for n in range(90)), "L1", ""],
    "address": [*(f"Unit {n}, Elm Road" for n in range(90)), "back\\slash, here", " "],
    "menu": ["cards/1.json", ""],
    "price": [
        0.0,
        -0.0,
        -12.5,
        1e-9,
        218.5,
        219.5,
        2147483647.5,
        3e9,
        float("nan"),
        float("inf"),
    ]
    + [float("-inf"), *map(float, range(80, 400, 10))],
    "email": [" A@Example.COM", "É@example.com", ""],
    "password": ["made-up", " made up "],
    "age": [-11, -1, 0, 17, 18, 27, 27, 33, 45, 61, 100, 101, 2**31 - 1],
    "gender": ["Female", " female ", "Male", "", "ü" * 20, "g" * 21],
    "marital_status": ["Married", " Married", "married", "Single", " "],
    "occupation": ["Student", "Student ", "Cook", "Clerk", ""],
    "monthly_income": [
        "31500",
        "₹ 31,500",
        " No Earnings ",
        "Under Rs.12000",
        "12001 to 24000",
    ]
    + [
        "24001 to 48000",
        "Above 480000",
        "9999.99",
        "1 2 90000",
        "under 20000",
        "",
        "n/a",
    ]
    + ["9" * 400],
    "educational_qualifications": ["Diploma", " "],
    "family_size": [1, 2, 3, 4, 6, -1],
    "sales_qty": [1, 2, 3, 0, -1, 2**31 - 1],
    "sales_amount": [*range(100, 700, 7), 0, -5, 9000, 2**31 - 1, -(2**31)],
    "currency": ["INR"] * 12
    + [" inr ", "USD", "usd", "", " ", "INR\t", "r" * 10, "r" * 11],
}
_EDGE_CASE_CSV_FIELDS = [
    *("₹240.0", '"1,250"', "315.5", " 2", "+7", "2.5e2", "4000000000", "9" * 19, "1f"),
    *('""', 'a"b', '"3"'),
]
_ACTIONS = [
    "upsert",
    " Upsert ",
    "UPSERT",
    "delete",
    " DELETE",
    "delete\t",
    "merge",
    None,
]
_KEYS_BY_COLUMN = {
    "id": _IDS,
    "r_id": _IDS,
    "user_id": _IDS,
    "f_id": _DISH_IDS,
    "menu_id": _MENU_IDS,
}
_ROW_COUNTS = {FOOD: 30, RESTAURANT: 90, MENU: 1200, USERS: 90, ORDERS: 1500}


def write_table(
    path: Path, columns: Mapping[str, str], rows: Sequence[Mapping]
) -> None:
    schema = pyarrow.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    pyarrow.parquet.write_table(pyarrow.Table.from_pylist(list(rows), schema), path)


def write_snapshot(output_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all snapshot tables, creating empty ones for any missing from `tables`."""
    for dataset, columns in TABLE_SCHEMAS.items():
        write_table(output_dir / f"{dataset}.parquet", columns, tables.get(dataset, []))
    return str(output_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        entity.dataset: _make_rows(rng, entity, n_rows)
        for entity, n_rows in _ROW_COUNTS.items()
    }
    for feed in FEEDS:
        tables[feed.dataset] = _make_feed_rows(
            rng, feed.entity, tables[feed.entity.dataset]
        )
    for row in tables[schemas.USER_UPDATES.dataset]:
        row["action"] = _ACTIONS[row["serial_no"] % len(_ACTIONS)]
    tables["csv_lines"] = _make_csv_lines(rng)
    tables["exchange_rates"] = [
        _make_rate_quote(rng, serial_no) for serial_no in range(150)
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_value(rng: random.Random, column: str) -> object:
    if rng.random() < 0.05:
        return None
    if column in _KEYS_BY_COLUMN:
        return (
            _KEYS_BY_COLUMN[column][1]
            if rng.random() < 1 / 3
            else rng.choice(_KEYS_BY_COLUMN[column])
        )
    if column == "order_date":
        order_date = datetime.date(2024, 1, 1) + datetime.timedelta(rng.randrange(330))
        return rng.choice(_DATES) if rng.random() < 0.15 else str(order_date)
    return rng.choice(_VALUES_BY_COLUMN[column])


def _make_rows(
    rng: random.Random, entity: Entity, n_rows: int, first_serial_no: int = 0
) -> list[dict]:
    rows: list[dict] = []
    for serial_no in range(first_serial_no, first_serial_no + n_rows):
        is_duplicate = rows and rng.random() < 0.1
        values = (
            rng.choice(rows)
            if is_duplicate
            else {c: _random_value(rng, c) for c in entity.fields}
        )
        rows.append({**values, "serial_no": serial_no})
    return rows


def _make_feed_rows(
    rng: random.Random, entity: Entity, export_rows: list[dict]
) -> list[dict]:
    """Combine new rows, the export's last rows, duplicates with a new `serial_no`, and redeliveries."""
    n_rows = len(export_rows)
    duplicates = [
        {**row, "serial_no": 2 * n_rows + n}
        for n, row in enumerate(export_rows[:10] * 2)
    ]
    rows = []
    for row in (
        export_rows[-10:] + duplicates + _make_rows(rng, entity, n_rows // 2, n_rows)
    ):
        delay = datetime.timedelta(
            days=rng.randrange(12) * 5, microseconds=rng.randrange(2)
        )
        rows.append(
            {**row, "exported_at": datetime.datetime(2024, 10, 1, 23, 30) + delay}
        )
    return rows + rng.choices(rows, k=len(rows) // 5)


def _make_rate_quote(rng: random.Random, serial_no: int) -> dict:
    delay = datetime.timedelta(days=rng.randrange(12) * 20, hours=rng.choice([0, 23]))
    return {
        "serial_no": serial_no,
        "quoted_at": datetime.datetime(2024, 2, 1) + delay,
        "currency": rng.choice(["USD", "USD", " usd ", "INR", "", None, "r" * 10]),
        "inr_per_unit": _random_value(rng, "price"),
    }


def _make_csv_lines(rng: random.Random) -> list[dict]:
    header_builders: list[Callable[[list[str]], list[str] | None]] = [
        lambda names: ["", *names],
        lambda names: ["", *names],
        lambda names: [
            '"row, no"',
            *(f" {name.replace('_', ' ').title()} " for name in names),
        ],
        lambda names: names,
        lambda names: ["", *reversed(names)],
        lambda names: ["", *names, ""],
        lambda names: [""],
        lambda names: None,
    ]
    files = {"drop_0/notes.csv": ["a,b", "1,2"], "orders.csv": [",x", "1,2"]}
    for entity in schemas.ENTITIES:
        files[f"bare/{entity.file_name}"] = [",".join(["", *entity.fields])]
        for drop_no, make_header in enumerate(header_builders):
            names = make_header(list(entity.fields))
            header = None if names is None else ",".join(names)
            records = [
                _make_csv_record(rng, entity, row)
                for row in _make_rows(rng, entity, 40)
            ]
            files[f"drop_{drop_no}/{entity.file_name}"] = [
                header,
                *records,
                "",
                "  ",
                "\t",
                header,
            ]
    lines = [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
        if text is not None
    ]
    return [{**line, "line_id": 2**33 + line_id} for line_id, line in enumerate(lines)]


def _make_csv_record(rng: random.Random, entity: Entity, row: Mapping) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value).replace("\\", "/")
        needs_quotes = "," in text or '"' in text
        return '"' + text.replace('"', '\\"') + '"' if needs_quotes else text

    fields = [format_field(row[column]) for column in entity.columns]
    corruption_draw = rng.random()
    if corruption_draw < 0.25:
        fields[rng.randrange(len(fields))] = rng.choice(_EDGE_CASE_CSV_FIELDS)
    elif corruption_draw < 0.4:
        fields = rng.choice(
            [fields[:-1], [*fields, ""], [*fields[:-2], '"open, \\"quote']]
        )
    return ",".join(fields)
