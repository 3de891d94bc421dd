"""File readers, type inference of read frames, connectors' helpers and log
readers, on small files the tests write."""

import json

import pytest
from tillsight.sources import files, logs


@pytest.fixture()
def folder(tmp_path):
    return tmp_path


def test_latin1_and_json_shapes(spark, folder):
    latin = folder / "latin.csv"
    latin.write_bytes("city,amount\nMünchen,10\nZürich,12\n".encode("latin-1"))
    assert files.sniff_encoding(spark, str(latin)) == "iso-8859-1"
    assert {r["city"] for r in files.read_any(spark, str(latin)).collect()} == {"München", "Zürich"}

    arr = folder / "rows.json"
    arr.write_text(json.dumps([{"a": 1, "b": "x"}, {"a": 2, "b": "y"}]))
    assert files.read_any(spark, str(arr)).count() == 2
    one = folder / "one.json"
    one.write_text(json.dumps([{"order": 7, "items": [{"a": 1}, {"a": 2}]}]))
    assert [r["order"] for r in files.read_any(spark, str(one)).collect()] == [7]
    obj = folder / "wrapped.json"
    obj.write_text(json.dumps({"meta": {"n": 2}, "rows": [{"a": 1}, {"a": 2}]}))
    assert sorted(r["a"] for r in files.read_any(spark, str(obj)).collect()) == [1, 2]
    named = folder / "lines.json"
    named.write_text("".join(json.dumps({"a": i}) + "\n" for i in range(3)))
    assert files.read_any(spark, str(named)).count() == 3
    several = folder / "several.json"
    several.write_text(json.dumps({"rows": [{"a": 1}, {"a": 2}], "errors": [{"b": 1}]}, indent=1))
    assert files.read_any(spark, str(several)).columns == ["a"]
    lines = folder / "rows.jsonl"
    lines.write_text('{"a": 1, "s": {"x": 5}}\n{"a": 2, "s": {"x": 6}}\n')
    out = files.read_any(spark, str(lines))
    assert set(out.columns) == {"a", "s_x"} and out.count() == 2


def test_connector_helpers():
    # made-up credentials for the test
    assert files.redact("postgresql://ann:secret@db:5432/shop") == "postgresql://ann:***@db:5432/shop"
    assert "secret" not in files.redact("jdbc:postgresql://db/shop?user=ann&password=secret")
    assert files.safe_identifier("public.orders") == "public.orders"
    with pytest.raises(ValueError):
        files.safe_identifier("orders; drop table x")
    assert files.s3_path("s3://bucket/a/b.parquet") == "s3a://bucket/a/b.parquet"
    assert files.object_store_options("http://minio:9000")["spark.hadoop.fs.s3a.path.style.access"] == "true"


def test_log_readers(spark, folder, root):
    actions = spark.read.parquet(f"{root}/sf0.001/action_log.parquet")
    from pyspark.sql import functions as F

    newest = logs.newest_rows(actions, 5, "ts", "action_id").select(F.unix_micros("ts").alias("us")).collect()
    top = actions.select(F.unix_micros("ts").alias("us")).orderBy(F.col("us").desc()).limit(5).collect()
    assert [r["us"] for r in newest] == [r["us"] for r in top]
    legacy = folder / "actions.csv"
    legacy.write_text("timestamp,region,product_id,action,outcome\n"
                      "2025-10-01 10:00:00,East,P1,boost_ads,\n2025-10-01 11:00:00,West,P2,log_only,success\n")
    imported = logs.import_action_log(spark, str(legacy), first_id=100).orderBy("action_id").collect()
    assert [r["action_id"] for r in imported] == [100, 101] and imported[0]["outcome"] == "pending"
