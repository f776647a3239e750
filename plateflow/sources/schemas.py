"""Declared schemas of the source tables.

Nothing in the feeds declares a key or a NOT NULL, so every column is
nullable.  Ids are 64-bit; order times are wall-clock timestamps with no
zone (``timestamp_ntz``).  The courier feed and the modification lists are
kept as raw text: cleaning them is a job of its own.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Restaurant and loyalty club.
LOYALTY = {
    "purchases": "customer_id string, order_date date, product_id bigint",
    "menu": "product_id bigint, product_name string, price int",
    "memberships": "customer_id string, join_date date",
}

# Pizza delivery service: raw order feed, raw courier feed and the catalogue.
DELIVERY = {
    "order_lines": ("order_id bigint, customer_id bigint, pizza_id bigint, "
                    "exclusions string, extras string, order_time timestamp_ntz"),
    "courier_trips": ("order_id bigint, courier_id bigint, pickup_time string, "
                      "distance string, duration string, cancellation string"),
    "couriers": "courier_id bigint, registration_date date",
    "pizza_types": "pizza_id bigint, pizza_name string",
    "pizza_recipes": "pizza_id bigint, toppings string",
    "toppings": "topping_id bigint, topping_name string",
}

# Price lists of the delivery service, kept by its accounts.
PRICES = {
    "pizza_prices": "pizza_id bigint, price int",
    "topping_prices": "topping_id bigint, price int",
}

DECLARED = {**LOYALTY, **DELIVERY, **PRICES}


def declared_schema(name: str) -> StructType:
    """The declared schema of source table ``name`` as a StructType."""
    return StructType.fromDDL(DECLARED[name])
