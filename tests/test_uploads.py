"""Upload ingestion checked against a plain-Python reading of the same rules."""

import csv
import io
import re
from datetime import datetime

import pytest

from tests.oracle import duck, duck_rows, spark_rows
from tillsight.plans import uploads as q

NULLS = {"", "NA", "N/A", "null", "NULL", "None", "nan", "NaN"}


def _split(line, delim):
    return next(csv.reader(io.StringIO(line), delimiter=delim, quotechar='"'))


def _norm_names(raw):
    out, seen = [], []
    for c in raw:
        n = re.sub(r"[^a-z0-9]+", "_", c.strip().lower()).strip("_") or "col"
        k = seen.count(n)
        seen.append(n)
        out.append(n if k == 0 else f"{n}_{k + 1}")
    return out


def _is_date(v):
    for pat, fmt in [(r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"), (r"^\d{1,2}/\d{1,2}/\d{4}$", "%m/%d/%Y"),
                     (r"^\d{8}$", "%Y%m%d"), (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$", None),
                     (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}$", None)]:
        if re.match(pat, v):
            try:
                datetime.strptime(v.replace("T", " "), fmt) if fmt else datetime.fromisoformat(v)
                return True
            except ValueError:
                return False
    return False


def _num(v):
    try:
        float(re.sub(r"[$€£¥₹,%]", "", v).strip())
        return True
    except ValueError:
        return False


def expected_types(lines):
    by_upload = {}
    for r in lines:
        by_upload.setdefault(r["upload_id"], []).append(r)
    out = {}
    for uid, rows in by_upload.items():
        rows = sorted((r for r in rows if r["line"].strip()), key=lambda r: r["line_no"])
        header = rows[0]["line"]
        counts = [header.count(d) for d in [",", "\t", ";", "|"]]
        delim = [",", "\t", ";", "|"][counts.index(max(counts))]
        names = _norm_names(_split(header, delim))
        data = [f for f in (_split(r["line"], delim) for r in rows[1:]) if len(f) == len(names)]
        n = len(data)
        for i, name in enumerate(names):
            vals = [f[i].strip() for f in data]
            vals = [None if v in NULLS else v for v in vals]
            nn = [v for v in vals if v is not None]
            u = len(set(nn)) / len(nn) if nn else 0.0
            low = {v.lower() for v in nn}
            if u >= 0.95 and (name == "id" or name.endswith("_id") or name.endswith("number") or "uuid" in name):
                t = "id"
            elif nn and low <= {"true", "false", "yes", "no", "y", "n", "t", "f", "1", "0"} and len(low) <= 4:
                t = "boolean"
            elif nn and sum(_is_date(v) for v in nn) >= 0.85 * len(nn):
                t = "datetime"
            elif nn and sum(_num(v) for v in nn) >= 0.9 * len(nn):
                t = "currency" if any(re.search(r"[$€£¥₹]", v) for v in nn) else (
                    "percent" if any("%" in v for v in nn) else "numeric")
            elif u <= 0.5 and len(set(nn)) <= max(50, n / 20):
                t = "categorical"
            else:
                t = "text"
            out[(uid, i + 1)] = (name, t, (n - len(nn)) / n if n else None, n)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_python_reading(spark, root, scratch_dir, folder):
    base = f"{root}/{folder}"
    lines = duck_rows(duck(base), "SELECT upload_id, line_no, line FROM upload_lines")
    want = expected_types(lines)
    got = {(r["upload_id"], r["position"]): (r["column_name"], r["logical_type"], r["null_fraction"], r["data_lines"])
           for r in spark_rows(q.ingest_uploads(spark, base, typed_path=f"{scratch_dir}/typed-{folder}"))}
    assert got.keys() == want.keys()
    for k in want:
        g, w = got[k], want[k]
        assert g[:2] == w[:2] and g[3] == w[3], (k, g, w)
        assert abs(g[2] - w[2]) < 1e-12


def test_typed_table_written_per_upload(spark, root, scratch_dir):
    path = f"{scratch_dir}/typed-check"
    types = q.ingest_uploads(spark, f"{root}/sf0.001", typed_path=path).collect()
    typed = spark.read.parquet(path)
    assert {r["upload_id"] for r in types} == {r["upload_id"] for r in typed.select("upload_id").distinct().collect()}
    numbers = typed.where("logical_type in ('numeric', 'currency', 'percent')")
    assert numbers.where("number_value is not null").count() > 0.5 * numbers.count()
