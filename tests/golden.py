"""A hand-sized marketplace, made up for the tests, whose every figure is worked out by hand.

Eight orders of five persons exercise the key swap, both revenue
populations, midnight-crossing day counts, timestamp on-time checks, tied
purchase times and orders without lines or reviews.
"""

import datetime as dt
from decimal import Decimal

from marketstar.sources.schemas import RAW_SCHEMAS
from marketstar.sources.tables import RawTables


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


# order, person, state, status, purchased, delivered, estimated
ORDERS = [
    ("o1", "u1", "SP", "delivered", "2017-01-01 23:00", "2017-01-02 01:00", "2017-01-10 00:00"),
    ("o2", "u1", "RJ", "delivered", "2017-03-01 10:00", "2017-03-10 15:00", "2017-03-10 00:00"),
    ("o3", "u2", "MG", "canceled", "2017-01-05 09:00", None, "2017-01-20 00:00"),
    ("o4", "u2", "MG", "delivered", "2017-03-05 09:00", "2017-03-20 00:00", "2017-03-20 00:00"),
    ("o5", "u3", "BA", "unavailable", "2017-04-29 12:00", None, "2017-05-15 00:00"),
    ("o6", "u4", "SP", "created", "2017-04-30 12:00", None, "2017-05-15 00:00"),
    ("o7", "u5", "PR", "shipped", "2017-04-01 08:00", None, "2017-04-20 00:00"),
    ("o8", "u5", "SC", "delivered", "2017-04-01 08:00", "2017-04-25 08:00", "2017-04-20 00:00"),
]
# order, line, product, price, freight
LINES = [("o1", 1, "p1", "100.00", "10.00"), ("o1", 2, "p2", "50.00", "5.00"), ("o2", 1, "p1", "20.00", "0.00"),
         ("o3", 1, "p3", "70.00", "7.00"), ("o4", 1, "p1", "30.00", "3.00"), ("o7", 1, "p1", "10.00", "1.00"),
         ("o8", 1, "p2", "10.00", "1.01")]
REVIEWS = [("o1", 4), ("o1", 5), ("o2", 2), ("o8", 1)]


def golden_tables(spark) -> RawTables:
    def frame(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    headers = [(o, f"k{o[1:]}", status, ts(p), ts(p), None, ts(d) if d else None, ts(e))
               for o, _, _, status, p, d, e in ORDERS]
    customers = [(f"k{o[1:]}", person, "01234", "city", state) for o, person, state, *_ in ORDERS]
    items = [(o, n, p, "s1", ts("2017-01-01 00:00"), Decimal(price), Decimal(freight))
             for o, n, p, price, freight in LINES]
    reviews = [(f"r{i}", o, score, None, None, ts("2017-05-01 00:00"), ts("2017-05-02 00:00"))
               for i, (o, score) in enumerate(REVIEWS)]
    products = [("p1", "brinquedos", 10, 100, 1, 100.0, 10.0, 10.0, 10.0),
                ("p2", "sem_traducao", 10, 100, 1, 200.0, 20.0, 20.0, 20.0),
                ("p3", None, None, None, None, 300.0, 30.0, 30.0, 30.0)]
    return RawTables({
        "order_headers": frame("order_headers", headers),
        "order_customers": frame("order_customers", customers),
        "order_items": frame("order_items", items),
        "order_reviews": frame("order_reviews", reviews),
        "order_payments": frame("order_payments", [("o1", 1, "credit_card", 1, Decimal("165.00"))]),
        "products": frame("products", products),
        "sellers": frame("sellers", [("s1", "01001", "city", "SP")]),
        "category_translation": frame("category_translation", [("brinquedos", "toys")]),
        "geolocation": frame("geolocation", []),
    })
