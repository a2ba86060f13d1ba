"""Builders for small test snapshots. All names, addresses and corrupted values are synthetic."""

import csv
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow
import pyarrow.parquet

from tillworks.schema import CUSTOMER_REVENUE, EXPORTS, TABLES, Datasets
from tillworks.sources.snapshot import (
    PENDING_INPUT_SCHEMAS,
    get_raw_schema,
    get_snapshot_table_name,
)

EARLIER = datetime(2026, 7, 1, tzinfo=timezone.utc)

SCHEMAS = {
    **{f"raw_{export.name}": get_raw_schema(export) for export in EXPORTS},
    **{
        get_snapshot_table_name(table): table.ddl
        for table in (*TABLES, CUSTOMER_REVENUE)
    },
    **PENDING_INPUT_SCHEMAS,
}

ARROW_TYPES = {
    "string": pyarrow.string(),
    "bigint": pyarrow.int64(),
    "double": pyarrow.float64(),
    "date": pyarrow.date32(),
    "timestamp": pyarrow.timestamp("us", "UTC"),
}

# Sample data in which every cleaning rule determines the outcome of at least one row.
SAMPLE_EXPORTS = Datasets(
    customers=[
        ("c1", "Ada", "ada@example.com"),
        ("c2", "Bo", None),
        ("c3", "Cy", "user..name@example.com"),
        ("c4", "Di", "ada@example.com"),
        ("c1", "Ed", "ed@example.com"),
        ("c5", "Flo", "ed@example.com"),
        ("c4", "Gus", "ADA@example.com"),
        ("c6", "Hal", "a..b@example.com"),
        ("c7", "Ivy", "user@example.c"),
    ],
    products=[
        ("1", "Lamp", "HOME", "20"),
        ("2", "Lamp", "home", "25"),
        ("3", "Atlas", "bOOks", "abc"),
        ("3", "Atlas", "Books", "15"),
        ("4", "Radio", "ELECTRONICS", "10000"),
        ("5", "Drone", "Electronics", "10000.01"),
        ("6", "Rake", "garden", "12.5"),
        ("7", "Rake", "Garden", "13"),
        ("8", "Pen", "Home", "0"),
    ],
    transactions=[
        ("t1", "c1", "1", "10.50", "2024-01-15"),
        ("t1", "c1", "1", "10.50", "2024/01/15"),
        ("t2", "c1", "4", "20", "2023-02-30"),
        ("t2", "c1", "004", "30", "15-01-2024"),
        ("t3", "c4", "1", "-5", "2024-02-29"),
        ("t3", "c4", "1", "5", "2024-02-29"),
        (None, None, None, None, None),
        ("t4", "c4", "6.0", "10000", "24-01-15"),
        ("t5", "c2", "1", "7", "2024-1-5"),
        ("t6", "c1", "2", "8", "2024-1-5"),
        ("t7", "c1", "1", "9", "1899-12-31"),
        ("t8", "c1", "1", "10.50", "2100-12-31"),
        ("t9", "c6", "1", "4", "2101-01-01"),
    ],
)

DIRTY_STRINGS = (
    None,
    "",
    "NA",
    " NA",
    "none",
    " ",
    "#N/A N/A",
    'a,"b"\r\n\\',
    "\U0001f600",
    "Ａ",
    "x" * 1200,
)
NUMBERS = (
    "7",
    "007",
    " 7.0\t",
    "0.7e1",
    "7.5",
    "1e4",
    "10000.01",
    "-0",
    "0",
    "1e999",
    "1d",
    "2.005",
)
DATES = (
    "1/2/24",
    "13.1.77",
    "2/2/2024",
    "5 jAN 2024",
    "20240229T23:59",
    "2023-02-29",
    "1899-12-31",
)

MALFORMED_UPLOADS = (
    "",
    "\ufeff\r\n\n",
    " ",
    "customer_id,name\nc1,Ada",
    'customer_id,email\nc1,"cut off',
    'customer_id,email\nc1,"cut off""',
    "customer_id,email\nc1,a@example.com,",
    "customer_id,email",
    'email,email,customer_id\r"a"b"@example.com,other,c"1\r\r""\r \r,\n',
)


def add_row_numbers(records) -> list[tuple]:
    """Prepend a row number to each record, leaving gaps as in a real export."""
    return [(10 * index, *record) for index, record in enumerate(records, start=1)]


def create_raw_df(spark, export, records):
    """Create a raw export DataFrame whose partition order differs from the record order."""
    schema = ", ".join(
        ["row_no bigint", *(f"{column} string" for column in export.columns)]
    )
    return spark.createDataFrame(add_row_numbers(records)[::-1], schema)


def write_csv_exports(folder: Path, datasets: Datasets) -> Datasets[str]:
    """Write each of the three exports to its own CSV file."""
    paths = [folder / f"{export.name}.csv" for export in EXPORTS]
    for path, export, records in zip(paths, EXPORTS, datasets):
        with path.open("w", newline="") as file:
            csv.writer(file).writerows([export.columns, *records])
    return Datasets(*map(str, paths))


def write_snapshot(folder: Path, **tables) -> str:
    """Write a snapshot from rows keyed by table name. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.replace("`", "").split(", ")]
        schema = pyarrow.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in columns]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pyarrow.Table.from_pylist(rows, schema)
        pyarrow.parquet.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with dirty values, ties, duplicates and hot keys (a third of the rows)."""
    rng = random.Random(seed)

    def add_noise(value, noise_values=DIRTY_STRINGS):
        return rng.choice(noise_values) if rng.random() < 0.15 else value

    def skewed_key(num_keys: int) -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(num_keys)

    def random_date() -> date:
        return date(2022, 1, 1) + timedelta(rng.randrange(1800))

    def make_customer():
        email = f"{rng.choice('pP')}{skewed_key(250)}@example.com" + add_noise(
            "", ["\n", " ", "\r", "@"]
        )
        return (
            add_noise(f"c{rng.randrange(200)}"),
            add_noise(f"Name {skewed_key(90)}"),
            add_noise(email),
        )

    def make_product():
        category = rng.choice(
            ["books", "BOOKS", "Home", "home ", "Toys", "electronics"]
        )
        price = add_noise(add_noise("12.50", NUMBERS))
        product_id = add_noise(str(skewed_key(60)), NUMBERS)
        return (
            product_id,
            add_noise(f"Item {skewed_key(50)}"),
            add_noise(category),
            price,
        )

    def make_transaction():
        if rng.random() < 0.02:
            return None, "", "NA", "null", None
        return (
            add_noise(f"t{skewed_key(2500)}"),
            add_noise(f"c{skewed_key(220)}"),
            add_noise(str(skewed_key(70)), NUMBERS),
            add_noise(add_noise(f"{rng.randrange(1, 9000) / 100}", NUMBERS)),
            add_noise(add_noise(random_date().isoformat(), DATES)),
        )

    def make_upload(index: int):
        export, make_record = list(
            zip(EXPORTS, (make_customer, make_product, make_transaction))
        )[index % 3]
        order = rng.sample(range(len(export.columns)), len(export.columns))
        rows = [export.columns, *(make_record() for _ in range(rng.randrange(25)))]
        quoted = [
            ['"' + (row[i] or "").replace('"', '""') + '"' for i in order]
            for row in rows
        ]
        text = rng.choice(["\n", "\r\n", "\r"]).join(map(",".join, quoted))
        return f"{rng.choice('aZé')}/{index}.csv", export.name, EARLIER, text

    def make_stored_transaction(index: int):
        if index % 3 == 0:
            return f"t{index}", "c0", 0, 5.0, date(2024, 3, 1), EARLIER
        amount = rng.choice([0.5, 0.499, 5.0, 5.005, 50.0, 50.01, 10000.0])
        return (
            f"t{index}",
            f"c{skewed_key(170)}",
            skewed_key(55),
            amount,
            random_date(),
            EARLIER,
        )

    def random_arrival_time() -> datetime:
        return datetime(2025, 12, 1, tzinfo=timezone.utc) + timedelta(
            hours=rng.randrange(1500)
        )

    def make_feed_transaction():
        *fields, raw_date = make_transaction()
        free_form_date = rng.choice(
            ["Mon, 2nd May 2022", "2023-04-05T06:07:08+09:00", "May 2024"]
        )
        return (
            rng.choice(["a", "A", ""]),
            *fields,
            add_noise(raw_date, [free_form_date]),
        )

    categories = ("Books", "Home", "Electronics", "home ", "")
    malformed = [
        (f"odd/{n}.csv", "customers", EARLIER, text)
        for n, text in enumerate(MALFORMED_UPLOADS)
    ]
    return {
        "raw_customers": add_row_numbers(make_customer() for _ in range(400)),
        "raw_products": add_row_numbers(make_product() for _ in range(200)),
        "raw_transactions": add_row_numbers(
            (*make_transaction(), random_arrival_time()) for _ in range(3000)
        ),
        "csv_uploads": [*map(make_upload, range(30)), *malformed],
        "stored_customers": [
            *((f"c{n}", "Name", f"p{n + 9}@example.com", EARLIER) for n in range(150)),
            *(
                (name, name, f"{name}@example.com", EARLIER)
                for name in ("\U0001f600", "Ａ", "")
            ),
        ],
        "stored_products": [
            (n, f"Item {n}", categories[n % 5], 9.5, EARLIER) for n in range(-2, 50)
        ],
        "stored_transactions": [*map(make_stored_transaction, range(3000))],
        "stored_revenue": [
            (f"c{n}", "Name", "e", n * 1.005, EARLIER) for n in range(100, 160)
        ]
        + [
            ("gone", "Gone", "e", 12345678.505, EARLIER),
            ("", "", "@example.com", 0.0, EARLIER),
        ],
        "feed_transactions": add_row_numbers(
            [
                *(make_feed_transaction() for _ in range(900)),
                ("junk", *DIRTY_STRINGS[:5]),
            ]
        ),
        "erasure_requests": add_row_numbers(
            zip([*DIRTY_STRINGS, "c0", "c0", "C1", " c2", "c155", "gone"])
        ),
    }
