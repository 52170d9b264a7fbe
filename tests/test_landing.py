from sparkvault.sources.landing import (
    BAD_VALUE,
    CUSTOMER_FILE,
    SALES_FILE,
    WRONG_FIELD_COUNT,
    malformed_lines,
    parse_file,
)

HEADER_C = "customer_id,personal_id,country,year_of_birth,income_range,merge_key,first_name,last_name\r"
HEADER_S = "transaction_id,customer_id,product_id,quantity,sale_date"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_customer_lines_parse_by_position(spark):
    # Made-up customer lines for the test.
    rows = [
        ("customers_000.csv", 1, HEADER_C),
        ("customers_000.csv", 2, '10,P-1,Norway ,1980,<25k,m,"Ann",Berg\r'),
        ("customers_000.csv", 3, "20,,Chile,,25k-50k,m,,Diaz\r"),
        ("customers_000.csv", 4, HEADER_C),
        ("customers_000.csv", 5, "30,P-3,Peru,19x0,<25k,m,Lu,Ma\r"),
        ("customers_000.csv", 6, "40,P-4,Peru\r"),
        ("customers_000.csv", 7, "+50,P-5,Peru,1990,<25k,m,Al,Bo\r"),
    ]
    got = {r["line_no"]: r for r in parse_file(_lines(spark, rows), CUSTOMER_FILE).collect()}
    assert sorted(got) == [2, 3, 7]
    assert got[2]["first_name"] == '"Ann"' and got[2]["country"] == "Norway "
    assert got[3]["personal_id"] is None and got[3]["year_of_birth"] is None and got[3]["first_name"] is None
    assert got[7]["customer_id"] == 50
    bad = {r["line_no"]: r["reason"] for r in malformed_lines(_lines(spark, rows), [CUSTOMER_FILE]).collect()}
    assert bad == {4: BAD_VALUE, 5: BAD_VALUE, 6: WRONG_FIELD_COUNT}


def test_sales_lines_convert_quantity_and_dates(spark):
    rows = [
        ("sales_000.csv", 1, HEADER_S),
        ("sales_000.csv", 2, "1,10,5,3,2021-05-01"),
        ("sales_000.csv", 3, "2,10,5,2.50,2021-05-01 13:45:00"),
        ("sales_000.csv", 4, "3,10,5,2,2020-02-30 09:15:00"),
        ("sales_000.csv", 5, "4,10,5,abc,2021-05-01"),
        ("sales_000.csv", 6, "5,,5,,"),
        ("sales_000.csv", 7, "6,10,5,123456789,2021-05-01"),
    ]
    got = {r["line_no"]: r for r in parse_file(_lines(spark, rows), SALES_FILE).collect()}
    assert sorted(got) == [2, 3, 6]
    assert str(got[2]["quantity"]) == "3.00" and str(got[2]["sale_date"]) == "2021-05-01 00:00:00"
    assert str(got[3]["quantity"]) == "2.50" and str(got[3]["sale_date"]) == "2021-05-01 13:45:00"
    assert got[6]["customer_id"] is None and got[6]["quantity"] is None and got[6]["sale_date"] is None


def test_a_file_over_the_tolerance_fails(spark):
    rows = [("sales_001.csv", 1, HEADER_S)] + [("sales_001.csv", i, "x") for i in range(2, 14)]
    rows += [("sales_002.csv", 1, HEADER_S)] + [("sales_002.csv", i, "x") for i in range(2, 12)]
    fails = {r["file_name"]: r["file_fails"] for r in malformed_lines(_lines(spark, rows), [SALES_FILE]).collect()}
    assert fails == {"sales_001.csv": True, "sales_002.csv": False}


def test_each_field_is_read_as_its_type_once(spark):
    from sparkvault.sources.landing import SALES_FILE, split_lines

    lines = spark.range(3).selectExpr("'sales_000.csv' AS file_name", "id + 2 AS line_no", "'1,10,100,2,2021-01-01' AS line")
    plan = split_lines(lines, SALES_FILE)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("^([0-9]{4})-(") == 1, plan
