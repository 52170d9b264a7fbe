"""Input-level jobs against the same results stated in SQL and run by DuckDB."""

import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from sparkvault.plans import approx, build, ingest, sales

CASES = [
    (ingest.parse_customer_file, ingest.PARSED_CUSTOMER_LINES_SQL),
    (ingest.parse_product_file, ingest.PARSED_PRODUCT_LINES_SQL),
    (ingest.parse_sales_file, ingest.PARSED_SALES_LINES_SQL),
    (ingest.admit_staged_rows, ingest.REFUSED_FEED_ROWS_SQL),
    (ingest.assign_surrogate_keys, ingest.CUSTOMER_SURROGATE_KEYS_SQL),
    (ingest.duplicate_sales_report, ingest.SALES_DUPLICATES_SQL),
]


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return str(value.quantize(Decimal("0.01")))
    if hasattr(value, "isoformat"):
        return str(value)
    return value


def _duck(folder, sql):
    con = duckdb.connect()
    for name in ("load_batches", "landing_lines", "customer_feed", "product_feed", "sales_feed"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, sf, job, sql):
    folder = os.path.join(data_dir, sf)
    cols, expected = _duck(folder, sql)
    df = job(spark, folder).select(*cols)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    assert got == want
