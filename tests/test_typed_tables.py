"""One typed table per uploaded file, written and read back."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests.test_order_uploads import LINES
from tillsight.plans import uploads
from tillsight.sources import typed_tables

# files made up for the test
FILES = {
    1: ["When;Paid;Done;Note", "01/31/2025;$1,000.50;Yes; a ", "2025-02-01;5%;no;NA", "2025-02-01;5%;no;NA", "soon;7;TRUE;b", "2025-02-02;1;yes;c",
        "2025-02-03;1;no;c", "2025-02-04;1;no;c", "2025-02-05;1;no;c"],
    2: ["sku,stock"],
    3: ["only", "x"],
}


@pytest.fixture(scope="module")
def written(spark, scratch_dir):
    rows = [(i, "u", f"{i}.csv", None, n + 1, line) for i, lines in FILES.items() for n, line in enumerate(lines)]
    base = f"{scratch_dir}/typed-files"
    spark.createDataFrame(rows, LINES).repartition(3).write.mode("overwrite").parquet(f"{base}/upload_lines.parquet")
    path = f"{scratch_dir}/typed-tables"
    return path, uploads.typed_upload_table(spark, base, path).collect()


def test_rows_come_back_with_their_types(written):
    rows = {(r.upload_id, r.line_no): [tuple(cell) for cell in r.cells] for r in written[1]}
    assert set(rows) == {(1, n) for n in range(2, 10)} | {(3, 2)}
    assert rows[1, 2] == [
        ("when", "datetime", None, dt.datetime(2025, 1, 31), None, None), ("paid", "currency", None, None, 1000.5, None),
        ("done", "boolean", True, None, None, None), ("note", "categorical", None, None, None, "a")]
    assert rows[1, 3] == rows[1, 4] and rows[1, 3][1][4] == 5.0 and rows[1, 3][3][2:] == (None,) * 4
    assert rows[1, 5][0][2:] == (None,) * 4 and rows[1, 5][2][2] is True


def test_each_upload_has_its_own_columns(written):
    path = written[0].removeprefix("file:")
    columns = {i: pq.read_table(f"{path}/table_id={i}", partitioning=None).schema for i in FILES}
    assert columns[1].names == ["line_no", "when", "paid", "done", "note"]
    assert [str(kind) for kind in columns[1].types[1:]] == ["timestamp[us, tz=UTC]", "double", "bool", "string"]
    assert columns[2].names == ["line_no", "sku", "stock"]


def test_a_failed_job_leaves_nothing_to_read(spark, scratch_dir):
    typed_tables.register(spark)
    path = f"{scratch_dir}/failed-tables"
    fails = "if(id < 3, 'text', raise_error('made to fail for the test'))"
    cells = f"array(named_struct('name', 'a', 'type', {fails}, 'flag', null, 'moment', null, 'number', null, 'text', 'x'))"
    rows = spark.range(5).selectExpr("id as table_id", "1 as line_no", f"cast({cells} as {typed_tables.SCHEMA.split('cells ')[1]}) as cells")
    with pytest.raises(Exception, match="made to fail"):
        rows.write.format("typed_tables").mode("append").save(path)
    with pytest.raises(Exception):
        spark.read.format("typed_tables").load(path).count()
