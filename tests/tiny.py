"""A small input folder for end-to-end tests. All values are made up for the tests."""

import tempfile
from datetime import datetime
from decimal import Decimal


def ts(*a):
    return datetime(*a)


CAL = [(0, ts(2021, 7, 1, 2), "initial"), (1, ts(2021, 10, 1, 2), "incremental"), (2, ts(2022, 1, 1, 2), "incremental")]

LANDING = [
    ("customers_000.csv", 1, "customer_id,personal_id,country,year_of_birth,income_range,merge_key,first_name,last_name\r"),
    ("customers_000.csv", 2, "10,P-10,Norway,1980,<25k,m,Ann,Berg\r"),
    ("customers_000.csv", 3, "20,P-20,Chile,1975,>100k,m,Bob,Diaz\r"),
    ("customers_000.csv", 4, "30,P-30,Peru,1990,50k-75k,m,Cy,Lu\r"),
    ("customers_000.csv", 5, "not,a,customer\r"),
    ("products.csv", 1, "product_id,company,premium,merge_key,product_category,product_detail"),
    ("products.csv", 2, "100,Acme,300,m,Motor,Basic"),
    ("products.csv", 3, "200,Beta,500,m,Health,Plus"),
    ("sales_000.csv", 1, "transaction_id,customer_id,product_id,quantity,sale_date"),
    ("sales_000.csv", 2, "1,10,100,2,2021-01-01"),
    ("sales_000.csv", 3, "2,20,200,1.50,2021-02-01 10:00:00"),
    ("sales_000.csv", 4, "2,20,200,1.50,2021-02-01 10:00:00"),
]

C = "customer_id long, personal_id string, country string, year_of_birth int, income_range string, merge_key string, first_name string, last_name string, batch_no int, received_at timestamp_ntz"
CUSTOMERS = [
    (10, "P-10", "Norway", 1980, "25k-50k", "m", "Ann", "Berg", 1, ts(2021, 9, 1)),
    (20, "P-20", "Chile ", 1975, ">100k", "m", "Bob", "Diaz", 1, ts(2021, 9, 1)),
    (40, "P-40", "Peru", 1999, "<25k", "m", "Di", "Ho", 1, ts(2021, 9, 2)),
    (None, "P-00", "Peru", 1999, "<25k", "m", "No", "Key", 1, ts(2021, 9, 2)),
    (10, "P-10", "Norway", 1980, "<25k", "m", "Ann", "Berg", 2, ts(2021, 12, 1)),
    (20, "P-20", "Chile", 1975, ">100k", "m", "BOB ", "Diaz", 2, ts(2021, 12, 1)),
    (30, "P-30", "Peru", 1990, "50k-75k", "m", "Cy", None, 2, ts(2021, 12, 1)),
    (50, "P-50", "Cuba", 1960, None, "m", "Ed", "Fa", 2, ts(2021, 12, 2)),
]
P = "product_id long, company string, premium int, merge_key string, product_category string, product_detail string, batch_no int, received_at timestamp_ntz"
PRODUCTS = [
    (100, "Acme", 300, "m", "motor", "Basic", 1, ts(2021, 9, 1)),
    (300, "Gamma", 100, "m", "Life", "Term", 1, ts(2021, 9, 1)),
    (200, "Beta", 900, "m", "Health", "Plus", 2, ts(2021, 12, 1)),
]
S = "transaction_id long, customer_id long, product_id long, quantity decimal(10,2), sale_date timestamp_ntz, batch_no int, received_at timestamp_ntz"
SALES = [
    (3, 10, 100, Decimal("1.00"), ts(2021, 8, 1), 1, ts(2021, 9, 1)),
    (4, 40, 300, Decimal("2.00"), ts(2021, 8, 2), 1, ts(2021, 9, 1)),
    (5, 99, 100, Decimal("3.00"), ts(2021, 8, 3), 1, ts(2021, 9, 1)),
    (6, None, None, Decimal("4.00"), ts(2021, 8, 4), 1, ts(2021, 9, 1)),
    (7, 50, 200, Decimal("5.00"), ts(2021, 8, 5), 1, ts(2021, 9, 1)),
    (8, 10, 100, None, ts(2021, 8, 6), 1, ts(2021, 9, 1)),
    (7, 50, 200, Decimal("5.00"), ts(2021, 8, 5), 2, ts(2021, 12, 1)),
    (9, 10, 100, Decimal("1.00"), ts(2021, 6, 1), 2, ts(2021, 12, 1)),
]


def write_inputs(spark) -> str:
    folder = tempfile.mkdtemp(prefix="sparkvault-inputs-")
    tables = {
        "load_batches": (CAL, "batch_no int, load_ts timestamp_ntz, batch_kind string"),
        "landing_lines": (LANDING, "file_name string, line_no long, line string"),
        "customer_feed": (CUSTOMERS, C),
        "product_feed": (PRODUCTS, P),
        "sales_feed": (SALES, S),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
