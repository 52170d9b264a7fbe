"""Streams that wait for each other, stopped and restarted between deliveries. All rows are made up."""

import uuid
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sparkvault.functions.columns import instant_micros, ntz_of_micros

START = datetime(2021, 3, 1, 12)
SALE = "transaction_id long, customer_id long, product_id long, quantity decimal(10,2), sale_date timestamp_ntz, received_at timestamp_ntz"


def day(n):
    return START + timedelta(days=n, microseconds=7)


#: (transaction, customer, product, day received); the rows of each list arrive in one delivery.
SALES = [
    [(1, 10, 100, 0), (2, 20, 100, 0), (3, 10, 200, 1), (4, 30, 100, 2), (5, None, 100, 2), (6, 40, 400, 3), (6, 40, 400, 3)],
    [(7, 20, 200, 20), (8, 30, 100, 20), (9, 50, 500, 21), (2, 20, 100, 21)],
    [(10, 50, 100, 90)],
]
#: (id, day received), by delivery. Customer 10 and product 100 are there from the start.
CUSTOMERS = [[(20, 2), (10, 3)], [(30, 20), (20, 21), (40, 21)], [(50, 90)]]
PRODUCTS = [[(200, 3)], [(400, 13), (500, 21)], [(200, 90)]]
WAIT = 10


def expected():
    def first(rows, start):
        known = {start: day(-999)}
        for i, d in (r for part in rows for r in part):
            known[i] = min(known.get(i, day(d)), day(d))
        return known

    customers, products = first(CUSTOMERS, 10), first(PRODUCTS, 100)
    out = Counter()
    for t, c, p, d in (r for part in SALES for r in part):
        both = [customers.get(c), products.get(p)]
        last = day(d + WAIT)
        linked = None not in both and max(both) <= last
        out[t, "linked" if linked else "given up", max(day(d), *both) if linked else last] += 1
    return out


@pytest.fixture
def feeds(spark):
    """Folders of the three feeds, and a function that puts the next delivery into them."""
    root = f"{spark.conf.get('spark.checkpoint.dir')}/feeds-{uuid.uuid4().hex[:8]}"
    schemas = {"sales": SALE, "customer": "customer_id long, received_at timestamp_ntz, income_range string",
               "product": "product_id long, received_at timestamp_ntz"}

    def deliver(n):
        rows = {"sales": [(t, c, p, None, START, day(d)) for t, c, p, d in SALES[n]],
                "customer": [(i, day(d), f"r{n}") for i, d in CUSTOMERS[n]], "product": [(i, day(d)) for i, d in PRODUCTS[n]]}
        for name, schema in schemas.items():
            spark.createDataFrame(rows[name], schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}")

    deliver(0)
    return root, deliver, lambda: {n: spark.readStream.schema(s).parquet(f"{root}/{n}") for n, s in schemas.items()}


def test_instants_do_not_depend_on_the_time_zone(spark):
    times = [datetime(2021, 3, 28, 2, 30, 1, 123456), datetime(1969, 12, 31, 23, 59, 59, 999999), datetime(9999, 12, 31)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(
            "t", instant_micros("t").alias("m"), ntz_of_micros(instant_micros("t")).alias("back"), F.lit(1)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert all(r["back"] == r["t"] and r["m"] == (r["t"] - datetime(1970, 1, 1)) // timedelta(microseconds=1) for r in rows)
