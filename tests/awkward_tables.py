"""Random synthetic tables that satisfy the few input constraints and violate every other assumption.

Values are drawn from small pools, so ties, duplicates, nulls and boundary cases are common.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from orderloom.sources.schemas import EXTRACTS

# An accented letter in NFC and NFD form, then two characters whose code point and UTF-16 sort orders differ.
UNICODE_TEXTS = ["\u00e9", "e\u0301", "\uff5e", "\U0001f600"]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    *UNICODE_TEXTS,
]
STATUSES = ["delivered"] * 16 + [
    "shipped",
    "created",
    "canceled",
    "unavailable",
    "Delivered",
    "delivered ",
    "",
    None,
]
STATES = ["XA", "XA", "xa", "Xb", "xa ", "ß", "", None]
CATEGORIES = ["livros", "casa", "Casa", "jogos", "moda", "flores", "", "unknown", None]
TRANSLATIONS = {
    "livros": "books",
    "casa": "home",
    "jogos": "home",
    "moda": None,
    "unused": "spare",
}
AMOUNTS = [
    None,
    *map(
        Decimal,
        ["-5.00", "0", "0.01", "10.00", "10.0", "25.00", "49.99", "100", "400", "2500"],
    ),
]
PAYMENT_TYPES = ["credit_card", "voucher", "Voucher", "", *EDGE_CASE_TEXTS[-2:], None]

# Dates around month ends, a leap day, the prediction cutoff and daylight saving time transitions.
DAYS = [
    datetime.fromisoformat(day)
    for day in (
        "2023-01-31",
        "2023-02-01",
        "2023-03-12",
        "2023-09-30",
        "2023-11-05",
        "2024-01-20",
        "2024-02-29",
    )
]
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TIMES_OF_DAY = [
    0 * HOUR,
    HOUR,
    1.5 * HOUR,
    2 * HOUR + TICK,
    2.5 * HOUR,
    3.5 * HOUR,
    12 * HOUR,
    DAY - TICK,
]
DELAYS = [
    -2 * DAY,
    0 * DAY,
    TICK,
    HOUR,
    HOUR + TICK,
    DAY,
    3 * DAY,
    4 * DAY,
    7 * DAY,
    7 * DAY + TICK,
    12 * DAY,
]

# Deliberately malformed CSV fields and valid boundary values.
EDGE_CASE_FIELDS = [
    *(
        "2023-02-29 10:00:00",
        "2023-04-31 10:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 23:59:60",
        "2023-1-1 10:00:00",
    ),
    *(
        "0000-01-01 00:00:00",
        "2023-01-01T10:00:00",
        "2023-01-01 10:00:00.5",
        '"2023-01-01 10:00:00\n"',
        "2023-01-01",
    ),
    *(
        "1e3",
        "+1",
        " 1",
        "1.",
        ".5",
        "1.234",
        "-0",
        "007",
        "99999999.99",
        "123456789",
        "1234567890",
        "١",
        "NaN",
    ),
    *('"open', 'mid"dle', '"a"b', "bare\nbreak", '""', '""""', "a,b"),
]


def generate_edge_case_tables(seed: int, n_orders: int = 300) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = _generate_extracts(rng, n_orders)
    tables["raw_reviews"] = _with_duplicates(
        rng, [_generate_review(rng, tables["raw_orders"]) for _ in range(n_orders)]
    )
    changes = [
        _generate_change(rng, change_id, n_orders) for change_id in range(n_orders)
    ]
    tables["raw_order_changes"] = _with_duplicates(rng, changes)
    tables["landed_records"] = _with_duplicates(
        rng, _generate_landed_records(rng, _generate_extracts(rng, n_orders // 2))
    )
    return tables


def format_csv_record(values: list, quote_all: bool = False) -> str:
    def format_field(value: object) -> str:
        text = (
            ""
            if value is None
            else str(value)[:19] if isinstance(value, datetime) else str(value)
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or set(text) & set('",\r\n')
            else text
        )

    return ",".join(map(format_field, values))


def make_landed_file_rows(
    file_name: str, extract: str, landed_at: datetime, texts: list[str]
) -> list[dict]:
    """Build the rows for one landed file. The first element of ``texts`` is the header."""
    file_metadata = {
        "file_name": file_name,
        "extract_name": extract,
        "landed_at": landed_at,
    }
    return [
        {**file_metadata, "record_no": record_no, "record_text": text}
        for record_no, text in enumerate(texts)
    ]


def _generate_extracts(rng: Random, n_orders: int) -> dict[str, list[dict]]:
    pick = rng.choice
    product_ids = [f"p{i}" for i in range(20)] + EDGE_CASE_TEXTS[-2:]
    person_ids = [None, "", *(f"u{i}" for i in range(n_orders // 10))]

    def make_table(name: str, rows: list[tuple]) -> list[dict]:
        return [dict(zip(EXTRACTS[name].names, row, strict=True)) for row in rows]

    def pick_order_id() -> str:
        return f"o{rng.randrange(n_orders + 10)}"

    def make_order_item() -> tuple:
        product_id = pick([None, "unlisted", *product_ids[1:]])
        seller_id = pick([None, "", "s1", "s2", "s3", pick_order_id()])
        return (
            pick_order_id(),
            rng.randint(1, 4),
            product_id,
            seller_id,
            _generate_timestamp(rng),
            pick(AMOUNTS),
            pick(AMOUNTS),
        )

    def make_payment() -> tuple:
        return (
            pick_order_id(),
            pick(PAYMENT_TYPES),
            pick([None, 0, 1, 12]),
            pick(AMOUNTS),
        )

    def make_customer(index: int) -> tuple:
        return (
            f"c{index}",
            pick(person_ids),
            pick(["01151", "90210", None]),
            pick([None, *EDGE_CASE_TEXTS]),
            pick(STATES),
        )

    def make_product(product_id: str) -> tuple:
        return (
            product_id,
            pick(CATEGORIES),
            *(pick([None, 0, 10, 500, 1200]) for _ in range(4)),
        )

    return {
        "raw_orders": _with_duplicates(
            rng, [_generate_order(rng, f"o{i}", n_orders) for i in range(n_orders)]
        ),
        "raw_order_items": _with_duplicates(
            rng,
            make_table("order_items", [make_order_item() for _ in range(n_orders * 3)]),
        ),
        "raw_customers": make_table(
            "customers",
            list(map(make_customer, rng.sample(range(n_orders + 20), n_orders))),
        ),
        "raw_products": make_table("products", list(map(make_product, product_ids))),
        "raw_payments": _with_duplicates(
            rng, make_table("payments", [make_payment() for _ in range(n_orders * 2)])
        ),
        "raw_category_translation": make_table(
            "category_translation", list(TRANSLATIONS.items())
        ),
    }


def _generate_timestamp(rng: Random) -> datetime:
    return rng.choice(DAYS) + rng.choice(TIMES_OF_DAY)


def _generate_order(rng: Random, order_id: str, n_customers: int) -> dict:
    purchased_at = _generate_timestamp(rng)
    timestamps = [purchased_at, *(purchased_at + rng.choice(DELAYS) for _ in range(4))]
    values = [f"c{rng.randrange(n_customers)}", rng.choice(STATUSES), *timestamps]
    values_with_nulls = (None if rng.random() < 0.08 else value for value in values)
    return dict(
        zip(EXTRACTS["orders"].names, [order_id, *values_with_nulls], strict=True)
    )


def _generate_review(rng: Random, orders: list[dict]) -> dict:
    order = rng.choice(orders)
    delivered_at = order["order_delivered_customer_date"] or _generate_timestamp(rng)
    return {
        "review_id": f"r{rng.randrange(len(orders))}",
        "order_id": order["order_id"] if rng.random() < 0.97 else "unknown order",
        "review_score": rng.choice([None, 0, 1, 2, 3, 4, 5, 6]),
        "review_comment_message": rng.choice([None, None, *EDGE_CASE_TEXTS]),
        "review_answer_timestamp": (
            delivered_at + rng.choice(DELAYS) if rng.random() < 0.85 else None
        ),
    }


def _generate_change(rng: Random, change_id: int, n_orders: int) -> dict:
    changed_at = rng.choice(DAYS[-3:]) + rng.choice(TIMES_OF_DAY)
    return {
        **_generate_order(
            rng, f"o{n_orders + 10 - rng.randrange(n_orders // 4)}", n_orders
        ),
        "change_id": change_id,
        "changed_at": changed_at,
        "received_at": changed_at + rng.choice(DELAYS),
        "is_deleted": rng.random() < 0.2,
    }


def _generate_landed_records(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    def make_record(row: dict, quote_all: bool, corruption_rate: float) -> str:
        fields = [format_csv_record([value], quote_all) for value in row.values()]
        if rng.random() < corruption_rate:
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
        return ",".join(
            fields[: rng.randrange(len(fields))]
            if rng.random() < corruption_rate / 5
            else fields
        )

    cutoff = datetime(2024, 3, 10)
    records = [
        *make_landed_file_rows(
            "returns.csv", "returns", cutoff, ["id,,reason", "1,2.5,x", "-7,3,"]
        ),
        *make_landed_file_rows(
            "header_only.csv",
            "payments",
            cutoff - DAY,
            ["order_id,payment_type,installments,value"],
        ),
        *make_landed_file_rows(
            "no_header.csv",
            "customers",
            cutoff,
            ["", "c1,u1,01000,Town,xa", ",u2,01000,Town,xa"],
        )[1:],
        *make_landed_file_rows(
            "broken_header.csv", "customers", cutoff, ['"id', "c1,u1,02000,City,xb"]
        ),
    ]
    for extract, schema in EXTRACTS.items():
        for part, landed_at in enumerate([cutoff - TICK, cutoff, cutoff + 5 * DAY]):
            texts = [
                make_record(row, part == 1, part * 0.3)
                for row in tables[f"raw_{extract}"][part::3]
            ]
            records += make_landed_file_rows(
                f"{extract}_{part}.csv",
                extract,
                landed_at,
                [format_csv_record(schema.names), *texts],
            )
    return records


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 6)
    rng.shuffle(all_rows)
    return all_rows
