"""Building small feeds for tests."""

import datetime as dt

from starbuild.operators.staging import FEED_COLUMNS

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)

# A made-up sales line; tests override single fields.
BASE = {
    "row_id": "1",
    "order_id": "OR-1",
    "order_date": "3/7/2021",
    "ship_date": "03/09/2021",
    "ship_mode": "Ground",
    "customer_id": "C-1",
    "customer_name": "Ana Ruiz",
    "segment": "Retail",
    "country": "Northland",
    "city": "Alpha",
    "state": "North",
    "postal_code": "00100",
    "region": "East",
    "product_id": "P-1",
    "category": "Tools",
    "sub_category": "Saws",
    "product_name": "Saw",
    "sales": "10.5",
    "quantity": "2.5",
    "discount": ".2",
    "profit": "1.25",
}


def feed(spark, rows):
    """rows: (load_date, overrides) pairs; every other column takes its BASE value."""
    data = []
    for load_date, over in rows:
        r = dict(BASE, **over)
        data.append(tuple(r[c] for c in FEED_COLUMNS) + (f"file_{load_date}.csv", load_date))
    schema = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", source_file string, load_date date"
    return spark.createDataFrame(data, schema)
