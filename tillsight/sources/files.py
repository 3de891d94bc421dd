"""Readers for delimited text, JSON and Parquet files and for databases.

Every reader returns a Spark DataFrame read in parallel. Delimited text is read
with all columns as strings (types are inferred afterwards, see
``operators.ingest.infer_frame_types``); the delimiter is sniffed from the
first non-empty line and the encoding from a byte sample of the first file.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.operators.ingest import DELIMITERS, NULL_TOKENS

# File suffixes and the reader each one selects.
SUFFIX_FORMATS = {
    ".csv": "delimited", ".tsv": "delimited", ".txt": "delimited", ".csv.gz": "delimited", ".gz": "delimited",
    ".json": "json", ".jsonl": "jsonl", ".ndjson": "jsonl", ".parquet": "parquet", ".pq": "parquet",
}


def _first_line(spark: SparkSession, path: str) -> str:
    """The first non-empty line, or an empty one."""
    first = spark.read.text(path).where(F.trim("value") != "").limit(1).collect()
    return first[0][0] if first else ""


def sniff_delimiter(spark: SparkSession, path: str) -> str:
    """The candidate delimiter occurring most in the first non-empty line
    (ties in the order comma, tab, semicolon, pipe)."""
    line = _first_line(spark, path)
    counts = [line.count(d) for d in DELIMITERS]
    return DELIMITERS[counts.index(max(counts))]


def sniff_encoding(spark: SparkSession, path: str) -> str:
    """utf-8 when every line of all files is valid UTF-8, else ISO-8859-1
    (latin-1, which decodes every byte)."""
    broken = spark.read.text(path).where(~F.is_valid_utf8("value")).limit(1)
    return "utf-8" if broken.isEmpty() else "iso-8859-1"


def normalise_nulls(df: DataFrame) -> DataFrame:
    """Blank cells and null tokens (NA, N/A, null, None, nan, ...) become null
    in every string column."""
    return df.select(*[
        F.when(F.trim(F.col(f.name)).isin(NULL_TOKENS), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def read_delimited(spark: SparkSession, path: str, sep: str | None = None, encoding: str | None = None,
                   header: bool = True) -> DataFrame:
    """Delimited text as all-string columns; malformed lines are dropped, for
    which every line is parsed whole, also to count rows.
    Gzip files are read as well (one task per file, since gzip does not
    split)."""
    sep = sep or sniff_delimiter(spark, path)
    encoding = encoding or sniff_encoding(spark, path)
    raw = (spark.read.option("header", header).option("sep", sep).option("encoding", encoding)
           .option("mode", "DROPMALFORMED").option("columnPruning", False).option("inferSchema", False).option("quote", '"').option("escape", '"')
           .csv(path))
    return normalise_nulls(raw)


def _is_json_lines(spark: SparkSession, path: str) -> bool:
    """Whether the first line is a whole JSON object and not all there is."""
    head = [row.value for row in spark.read.text(path).where(F.trim("value") != "").limit(2).collect()]
    try:
        return isinstance(json.loads(head[0].lstrip("\ufeff")), dict) and (len(head) > 1 or not path.endswith(".json"))
    except (IndexError, ValueError):
        return False


def read_json(spark: SparkSession, path: str, lines: bool | None = None) -> DataFrame:
    """JSON Lines, a JSON array of rows, or an object whose first array of
    records is the table (nested objects are flattened one level). Without
    ``lines`` the content decides, as JSON Lines often lie in ``.json`` files."""
    if lines is None:
        lines = _is_json_lines(spark, path)
    df = spark.read.option("multiLine", not lines).json(path)
    arrays = [f.name for f in df.schema.fields
              if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType)]
    if not lines and arrays and _first_line(spark, path).lstrip("\ufeff \t").startswith("{"):
        # a JSON object, not an array of rows: its first array of records is the table
        names = spark.read.text(path, wholetext=True).select(F.json_object_keys("value")).first()[0]
        df = df.select(F.inline(min(arrays, key=names.index)))
    structs = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StructType)]
    if structs:
        df = df.select(*[c for c in df.columns if c not in structs],
                       *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in structs for c in df.select(f"{s}.*").columns])
    return df


def read_any(spark: SparkSession, path: str, fmt: str | None = None, **options) -> DataFrame:
    """Read a file or folder by its suffix: delimited text, JSON, JSON Lines or
    Parquet."""
    if fmt is None:
        lower = path.lower().rstrip("/")
        fmt = next((f for s, f in sorted(SUFFIX_FORMATS.items(), key=lambda kv: -len(kv[0])) if lower.endswith(s)),
                   "parquet")
    if fmt == "delimited":
        return read_delimited(spark, path, **options)
    if fmt == "json":
        return read_json(spark, path)
    if fmt == "jsonl":
        return read_json(spark, path, lines=True)
    return spark.read.parquet(path)


# -- databases ----------------------------------------------------------------

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def safe_identifier(name: str) -> str:
    """A table name usable in a query: letters, digits and underscores, with
    an optional schema prefix."""
    if not _IDENTIFIER.match(name or ""):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def redact(url: str) -> str:
    """The connection string with any password replaced by ***."""
    url = re.sub(r"(://[^:/@]+:)[^@]+@", r"\1***@", url)
    return re.sub(r"(?i)(password=)[^&;]+", r"\1***", url)


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              user: str | None = None, password: str | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8,
              fetch_size: int = 10_000) -> DataFrame:
    """A database table or query read over JDBC; with a partition column the
    read is split into ``num_partitions`` parallel range queries."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    if user:
        reader = reader.option("user", user)
    if password:
        reader = reader.option("password", password)
    if table:
        reader = reader.option("dbtable", safe_identifier(table))
        if partition_column:
            reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                      .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    else:
        reader = reader.option("query", query)
    return reader.load()


def object_store_options(endpoint: str | None = None, access_key: str | None = None,
                         secret_key: str | None = None) -> dict[str, str]:
    """Hadoop S3A settings for an object store (pass to the session builder)."""
    conf = {}
    if endpoint:
        conf["spark.hadoop.fs.s3a.endpoint"] = endpoint
        conf["spark.hadoop.fs.s3a.path.style.access"] = "true"
    if access_key:
        conf["spark.hadoop.fs.s3a.access.key"] = access_key
    if secret_key:
        conf["spark.hadoop.fs.s3a.secret.key"] = secret_key
    return conf


def s3_path(uri: str) -> str:
    """s3://bucket/key as the s3a:// path Spark reads."""
    m = re.match(r"^s3a?://([^/]+)/?(.*)$", uri)
    if not m:
        raise ValueError(f"not an object-store uri: {uri!r}")
    return f"s3a://{m.group(1)}/{m.group(2)}"


@dataclass
class SourceResult:
    df: DataFrame
    source: str
    columns: list[str]
    extras: dict = field(default_factory=dict)


def read_source(spark: SparkSession, spec: dict) -> SourceResult:
    """Read a source described by a dict: ``{"kind": "file", "path": ...}``,
    ``{"kind": "s3", "uri": ...}`` or ``{"kind": "jdbc", "url": ..., "table"
    or "query": ...}``. The source label never carries a password."""
    kind = spec.get("kind")
    if kind == "file":
        df = read_any(spark, spec["path"], spec.get("format"))
        label = spec["path"]
    elif kind == "s3":
        df = read_any(spark, s3_path(spec["uri"]), spec.get("format"))
        label = spec["uri"]
    elif kind == "jdbc":
        df = read_jdbc(spark, spec["url"], spec.get("table"), spec.get("query"), spec.get("user"),
                       spec.get("password"), spec.get("partition_column"), spec.get("lower_bound"),
                       spec.get("upper_bound"), spec.get("num_partitions", 8))
        label = redact(spec["url"])
    else:
        raise ValueError(f"unknown source kind: {kind!r}")
    return SourceResult(df, label, df.columns, {"kind": kind})
