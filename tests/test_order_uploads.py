"""Uploaded order files against a reading of each file by itself.

The retail operators on one upload's rows say what its report has to hold."""

import pytest

from tests.oracle import spark_rows
from tillsight.plans import uploads

LINES = "upload_id long, username string, file_name string, uploaded_at timestamp, line_no int, line string"
# files made up for the test
FILES = {
    1: ["Client;Order Date;SKU;Qty;Sales;Area", " Ann ;01/31/2025;P1;2;$1,000.50;East", "Bo;20250201;P2;0;5;NA", "Cy;soon;;x;7;West", "too;short"],
    2: ["customer_id,amount", "C1,5"],
    3: ["date,revenue,price,units"],
    4: ["order day|total|cost price", "2025-03-01T10:00:00|9|3"],
}


@pytest.fixture(scope="module")
def made_up(spark, scratch_dir):
    rows = [(i, "u", f"{i}.csv", None, n + 1, line) for i, lines in FILES.items() for n, line in enumerate(lines)]
    base = f"{scratch_dir}/made-up-uploads"
    spark.createDataFrame(rows, LINES).write.mode("overwrite").parquet(f"{base}/upload_lines.parquet")
    return base


def test_rows_of_made_up_files(spark, made_up, scratch_dir):
    refused = f"{scratch_dir}/refused"
    rows = {(r["upload_id"], r["line_no"]): r for r in spark_rows(uploads.uploaded_order_lines(spark, made_up, refused))}
    assert set(rows) == {(1, 2), (1, 3), (1, 4), (4, 2)}
    first, second, third, other = (rows[key] for key in sorted(rows))
    assert (first["customer"], first["product"], first["amount"], first["unit_price"], first["region"]) == ("Ann", "P1", 1000.5, 500.25, "East")
    assert str(first["order_date"]).startswith("2025-01-31") and str(second["order_date"]).startswith("2025-02-01")
    assert second["unit_price"] is None and second["region"] is None
    assert third["order_date"] is None and third["product"] is None and third["quantity"] is None
    assert other["amount"] == 9.0 and other["unit_price"] == 3.0 and other["customer"] is None
    assert {(r.upload_id, *r.missing) for r in spark.read.parquet(refused).collect()} == {
        (2, "order_date", "product", "quantity", "region", "unit_price")}
