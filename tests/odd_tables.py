"""Small edge-case input tables with nulls, ties, duplicates and skewed keys. All people and products are fictional."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from starload.model.retail import CUSTOMERS, PRODUCTS, SALES
from tests.support import APRIL, FEBRUARY, MARCH

# The first ID is a hot key (a third of the rows). The last two sort differently in code point and UTF-16 order.
CUSTOMER_IDS = [
    *["C0"] * 14,
    *(f"C{i}" for i in range(1, 22)),
    "c1",
    " C1",
    "",
    None,
    None,
    "Ａ",
    "😀",
]
PRODUCT_KEYS = [
    *[("P0", "S0")] * 5,
    *((f"P{i}", f"S{i}") for i in range(1, 7)),
    ("P1", "S1b"),
    ("P7", "S2"),
    (None, "S3"),
    ("P4", None),
    (None, None),
]

# Low cardinality makes ties frequent. One timestamp falls in New York's daylight saving time gap.
TIMESTAMPS = [
    *(datetime(2022, 12, 20) + timedelta(days=14 * step) for step in range(27)),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 1, 31, 23, 59, 59, 999999),
    datetime(2023, 2, 1),
    datetime(2023, 2, 1, 0, 0, 0, 1),
    datetime(2024, 1, 1),
    None,
    None,
]
PRICES = [
    Decimal("1.50"),
    Decimal("1.50"),
    Decimal("2.25"),
    Decimal("0.00"),
    Decimal("9999999.99"),
    None,
]
ADDRESSES = [
    "s|Town|St|Land|1",
    "t|Town|St|Land|1",
    "s|Town|St|Éire|1|more",
    "s|Town",
    "s|TownSt||Land|2",
    "",
    None,
]

# Synthetic, deliberately malformed values; each replaces one field of a CSV record.
MALFORMED_FIELDS = [
    '"open',
    'in"side',
    '"a"b',
    "two\nlines",
    "a,b",
    '""',
    "x" * 101,
    " 1",
    "1e3",
    "2023-02-30",
    "9" * 11,
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    customers = [_generate_customer(rng) for _ in range(260)]
    products = [_generate_product(rng) for _ in range(160)]
    sales = [_generate_sale(rng) for _ in range(1100)]
    return {
        "customer_load": _generate_load_rows(rng, customers),
        "product_load": _generate_load_rows(rng, products),
        "sales_load": _generate_load_rows(rng, sales),
        "dim_customer": _add_duplicates(
            rng, [_generate_customer_version(rng) for _ in range(110)]
        ),
        "dim_customer_profile": _add_duplicates(
            rng,
            [
                _generate_customer(rng) | _sample_existing_customer_id(rng)
                for _ in range(30)
            ],
        ),
        "dim_product": _add_duplicates(
            rng,
            [
                _generate_product(rng) | {"update_time": rng.choice(TIMESTAMPS)}
                for _ in range(10)
            ],
        ),
        "customer_audit": [
            _generate_customer(rng) | {"customer_id": customer_id}
            for customer_id in ("C0", "C2", "C3", "C4", "C5", "gone")
        ],
        "feed_records": _generate_feed_records(
            rng, {CUSTOMERS: customers, PRODUCTS: products, SALES: sales}
        ),
    }


def _sample_with_edge_cases(rng, default, *edge_cases):
    return default if rng.random() < 0.93 else rng.choice([*edge_cases, None])


def _generate_customer(rng):
    customer_id = rng.choice(CUSTOMER_IDS)
    return {
        "customer_id": customer_id,
        "account_status": _sample_with_edge_cases(rng, 1, 0, 2),
        "customer_type": _sample_with_edge_cases(rng, "S", "P", "s", ""),
        "name": _sample_with_edge_cases(
            rng, "Zoë Test", "ZOË TEST ", "Zoe Tst", "Zed Other", 'a "b", c', ""
        ),
        "gender": _sample_with_edge_cases(rng, "F", "M", "x"),
        "email": _sample_with_edge_cases(
            rng,
            f"{customer_id}@mail.example",
            "",
            "none@shop.example",
            " C3@MAIL.example",
        ),
        "dob": _sample_with_edge_cases(rng, date(1970, 1, 1), date(1500, 5, 5)),
        "phone_number": _sample_with_edge_cases(
            rng, "000-000", "+1 (555) 01", "155501", "n/a"
        ),
        "address": _sample_with_edge_cases(rng, ADDRESSES[0], *ADDRESSES),
        "customer_class": _sample_with_edge_cases(rng, 1, 5, 6),
        "customer_band": rng.choice(["A", "A", "B", "C", "D", "E", "e", None]),
        "credit_score": _sample_with_edge_cases(
            rng, rng.randrange(801), -1, 0, 800, 801
        ),
        "income_level": _sample_with_edge_cases(rng, 2, 0, 5),
        "customer_occupation_category": _sample_with_edge_cases(rng, "Job", "job", ""),
        "created_time": rng.choice(TIMESTAMPS),
    }


def _sample_existing_customer_id(rng):
    return {
        "customer_id": rng.choice(
            [*CUSTOMER_IDS[:24], None, *(f"old{i}" for i in range(12))]
        )
    }


def _generate_customer_version(rng):
    address_fields = {
        "city": _sample_with_edge_cases(rng, "Town", ""),
        "state": "St",
        "country": _sample_with_edge_cases(rng, "Land", "Éire"),
        "zipcode": "1",
    }
    timestamp_fields = {
        name: rng.choice(TIMESTAMPS)
        for name in ("created_time", "effective_start_date")
    }
    scd_fields = {
        "effective_end_date": rng.choice([None, rng.choice(TIMESTAMPS)]),
        "update_time": rng.choice(TIMESTAMPS[:3]),
        "is_active": rng.choice([0, 0, 1, 1, 2]),
    }
    return (
        _generate_customer(rng)
        | _sample_existing_customer_id(rng)
        | address_fields
        | timestamp_fields
        | scd_fields
    )


def _generate_product(rng):
    product_id, sku = rng.choice(PRODUCT_KEYS)
    return {
        "product_id": product_id,
        "sku": sku,
        "name": _sample_with_edge_cases(rng, "Soap", "😀" * 20),
        "product_description": rng.choice(
            ['two\nlines, "quoted"', "back\\slash\\", "a\r\nb", "", None]
        ),
        "product_category": rng.choice(["bath", "bath", "BATH", "", None]),
        "package_weight_unit": _sample_with_edge_cases(rng, "gm", "lb", ""),
        "brand_name": rng.choice(["Foam", "Suds", None]),
        "price": rng.choice(PRICES),
        "last_price": rng.choice(PRICES),
        "status": _sample_with_edge_cases(rng, 1, 0, 7),
        "created_time": rng.choice(TIMESTAMPS),
    }


def _generate_sale(rng):
    product_id, sku = _sample_with_edge_cases(
        rng, rng.choice(PRODUCT_KEYS), ("P9", "S9")
    ) or ("P0", "S9")
    sale_time = rng.choice(TIMESTAMPS)
    return {
        "sales_date_key": _sample_with_edge_cases(
            rng,
            sale_time and int(sale_time.strftime("%Y%m%d")),
            20230230,
            -1,
            0,
            230615,
            99991231,
        ),
        "customer_id": _sample_with_edge_cases(
            rng, rng.choice(CUSTOMER_IDS), "stranger", "old1"
        ),
        "product_id": product_id,
        "product_sku": sku,
        "order_id": _sample_with_edge_cases(
            rng,
            rng.choice(["O0", f"O{rng.randrange(40)}", f"O{rng.randrange(40)}"]),
            "",
        ),
        "unit_price": rng.choice(PRICES),
        "unit_cost": rng.choice(PRICES),
        "quantity": _sample_with_edge_cases(
            rng, rng.choice([1, 2]), 0, -3, 2**31 - 1, -(2**31)
        ),
        "sales_timestamp": sale_time,
        "created_time": _sample_with_edge_cases(rng, sale_time, *TIMESTAMPS),
    }


def _add_duplicates(rng, rows):
    return [*rows, *rng.choices(rows, k=len(rows) // 5), *[rows[0]] * (len(rows) // 5)]


def _generate_load_rows(rng, rows):
    return [
        row | {"load_date": rng.choice([FEBRUARY, MARCH, APRIL])}
        for row in _add_duplicates(rng, rows)
    ]


def _generate_feed_records(rng, rows_by_feed):
    """Generate CSV records per feed: a large valid file, a header-only file and small files with one malformed field."""
    files = []
    for feed, rows in rows_by_feed.items():
        files += [(feed, [_fields(rng, feed, row) for row in rows[:120]]), (feed, [])]
        for malformed_field in MALFORMED_FIELDS * 2:
            valid_record, corrupt_record = (
                _fields(rng, feed, row) for row in rng.sample(rows, 2)
            )
            corrupt_record[rng.randrange(len(corrupt_record))] = malformed_field
            files.append((feed, [valid_record, corrupt_record, valid_record]))
    return [
        {
            "file_id": file_id,
            "feed": feed.subject,
            "record_no": record_no,
            "record_text": ",".join(fields),
        }
        for file_id, (feed, records) in enumerate(files)
        for record_no, fields in enumerate([feed.columns, *records], start=1)
    ]


def _fields(rng, feed, row):
    def format_csv_field(value):
        if value is None:
            return ""
        must_quote = value == "" or any(char in str(value) for char in ',"\r\n')
        return (
            '"' + str(value).replace('"', '""') + '"'
            if must_quote or rng.random() < 0.05
            else str(value)
        )

    return [format_csv_field(row.get(name)) for name in feed.columns]
