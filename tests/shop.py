"""A synthetic shop dataset small enough to verify by hand. It passes all blocking data quality tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from orderloom.sources.schemas import EXTRACTS


def parse_timestamp(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def make_order(
    order_id,
    customer_id,
    status,
    purchased_at,
    delivered_at=None,
    estimated_delivery_at=None,
) -> dict:
    values = (
        order_id,
        customer_id,
        status,
        parse_timestamp(purchased_at),
        None,
        None,
        parse_timestamp(delivered_at),
        parse_timestamp(estimated_delivery_at),
    )
    return _make_row("orders", values)


def make_change(change_id, changed_at, record, is_deleted=False) -> dict:
    timestamps = dict.fromkeys(
        ["changed_at", "received_at"], parse_timestamp(changed_at)
    )
    return {"change_id": change_id, "is_deleted": is_deleted, **timestamps, **record}


def make_order_item(order_id, number, product_id, price, freight) -> dict:
    return _make_row(
        "order_items",
        (
            order_id,
            number,
            product_id,
            "seller",
            None,
            Decimal(price),
            Decimal(freight),
        ),
    )


def make_payment(order_id, payment_type, amount, installments=1) -> dict:
    return _make_row(
        "payments", (order_id, payment_type, installments, Decimal(amount))
    )


def make_shop_tables() -> dict[str, list[dict]]:
    return {
        "raw_orders": [
            make_order(
                "overnight",
                "c1",
                "delivered",
                "2024-01-06 23:59",
                "2024-01-07 00:01",
                "2024-01-07 00:01",
            ),
            make_order(
                "late",
                "c2",
                "delivered",
                "2024-01-20 10:00",
                "2024-01-30 10:00",
                "2024-01-25 00:00",
            ),
            make_order(
                "no_promise", "c3", "delivered", "2024-02-01 10:00", "2024-02-05 10:00"
            ),
            make_order("no_date", "c4", "delivered", "2024-02-02 10:00"),
            make_order(
                "no_lines", "c4", "delivered", "2024-02-03 10:00", "2024-02-04 10:00"
            ),
            make_order("on_its_way", "c4", "shipped", "2024-03-01 10:00"),
        ],
        "raw_order_items": [
            make_order_item("overnight", 1, "novel", "60", "5"),
            make_order_item("overnight", 2, "lamp", "30", "5"),
            make_order_item("late", 1, "novel", "180", "10.01"),
            make_order_item("no_promise", 1, "nameless", "90", "10"),
            make_order_item("no_date", 1, "unlisted", "20", "0.01"),
            make_order_item("on_its_way", 1, "lamp", "30", "5"),
            make_order_item("not_yet_known", 1, "lamp", "7", "1"),
        ],
        "raw_payments": [
            make_payment("overnight", "voucher", "30"),
            make_payment("overnight", "credit_card", "70", installments=3),
            *[make_payment("late", "voucher", "40")] * 3,
            make_payment("late", "credit_card", "70"),
            make_payment("no_promise", "bank_slip", "50"),
            make_payment("no_promise", "wallet", "50"),
            make_payment("no_date", None, "15"),
            make_payment("no_date", "voucher", "5"),
        ],
        "raw_customers": [
            _make_row("customers", ("c1", "regular", "01151", "Northport", "xa")),
            _make_row("customers", ("c2", "regular", "01151", "Northport", "XA")),
            _make_row("customers", ("c3", "regular", "90000", "Southport", "XB")),
            _make_row(
                "customers", ("c4", "newcomer", "90000", 'The "Old",\nTown', "XB")
            ),
        ],
        "raw_products": [
            _make_row("products", (product_id, category, 500, 10, 10, 10))
            for product_id, category in (
                ("novel", "livros"),
                ("lamp", "casa"),
                ("nameless", None),
            )
        ],
        "raw_category_translation": [
            _make_row("category_translation", ("livros", "books"))
        ],
    }


def _make_row(extract: str, values: tuple) -> dict:
    return dict(zip(EXTRACTS[extract].names, values, strict=True))
