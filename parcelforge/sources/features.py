"""Read a paged GeoJSON feature service as a DataFrame.

The driver asks the service for the number of matching features and plans one partition per
page; each executor fetches its page (ordered by OBJECTID, `resultOffset` and
`resultRecordCount`), with a timeout and retries.  Every feature becomes one row with the
address-point schema; the geometry's coordinates are kept as JSON text, so any nesting fits.
The `where` filter is sent to the service, so only the wanted municipality crosses the network.
`max_parallel_requests` caps how many pages are fetched at the same time: pages are then
grouped into that many tasks, each fetching its pages one after another.

`fields` names the property fields to fetch, separated by commas (default: all); the schema follows it.

`fetcher` selects where pages come from: `http` (the service at `url`) or `files`, pages saved
earlier: `count.json` and one GeoJSON `page-<offset>.json` per page, or the same saved by a
Spark job as folders `count/` and `offset=<offset>/` of JSON lines, one feature per line.  `folder` is
a path or an address such as `file:/data` or `hdfs://host/data`, opened through Arrow's file systems on
the driver and the executors.
Numbers keep the exact text the service sent (`897707.790` stays `897707.790`).
"""

from __future__ import annotations

import json
import logging
import math
import re
import sys
import time
import urllib.parse
import urllib.request
from collections.abc import Sequence
from decimal import Decimal

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from parcelforge.plans.addresses import PAGE_SIZE
from parcelforge.session import stage
from parcelforge.sources.snapshots import snapshot_or_load

log = logging.getLogger(__name__)

PROPERTY_FIELDS = ("OBJECTID", "MCDNAME", "PRINTKEY", "ST_NUMBER", "ST_NAME", "SUFFIX", "ZIPCODE")


def schema_ddl(fields: Sequence[str] = PROPERTY_FIELDS) -> str:
    """Schema of features with the given property fields: OBJECTID is a number, all others text."""
    unknown = sorted(set(fields) - set(PROPERTY_FIELDS))
    if unknown or not fields:
        raise ValueError(f"the service has no property fields {unknown}" if unknown else "name at least one field")
    kinds = ", ".join(f"{f}: {'bigint' if f == 'OBJECTID' else 'string'}" for f in fields)
    return f"id bigint, type string, geometry struct<type: string, coordinates: string>, properties struct<{kinds}>"


def asked_fields(options: dict) -> list[str]:
    """The property fields that reader options ask for."""
    return [f.strip() for f in options["fields"].split(",")] if options.get("fields") else list(PROPERTY_FIELDS)


class HttpPages:
    """Count and page requests against a feature service query endpoint."""

    def __init__(self, url: str, timeout: float = 60.0, retries: int = 3):
        self.url, self.timeout, self.retries = url, timeout, retries

    def _get(self, params: dict) -> dict:
        query = f"{self.url}?{urllib.parse.urlencode(params)}"
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(query, timeout=self.timeout) as response:
                    body = json.loads(response.read().decode("utf-8"), parse_float=Decimal)
                if "error" in body:
                    raise RuntimeError(f"feature service error: {body['error']}")
                return body
            except Exception:
                if attempt == self.retries:
                    raise
                time.sleep(2 ** attempt)
        raise AssertionError("unreachable")

    def count(self, where: str) -> int:
        return int(self._get({"where": where, "returnCountOnly": "true", "f": "json"})["count"])

    def page(self, where: str, offset: int, size: int, fields: Sequence[str] = ("*",)) -> list[dict]:
        return self._get({"where": where, "f": "geojson", "outFields": ",".join(fields), "orderByFields": "OBJECTID",
                          "resultOffset": offset, "resultRecordCount": size})["features"]


class FilePages:
    """Pages saved from the service, as single files or as Spark-written folders."""

    def __init__(self, folder: str):
        # Hadoop writes a local folder as file:/data, Arrow as file:///data.
        self.fs, path = FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))
        self.folder = path.rstrip("/")

    def _exists(self, name: str) -> bool:
        return self.fs.get_file_info(f"{self.folder}/{name}").type != FileType.NotFound

    def _text(self, path: str) -> str:
        with self.fs.open_input_stream(path) as file:
            return file.read().decode("utf-8")

    def _lines(self, name: str):
        for part in sorted(self.fs.get_file_info(FileSelector(f"{self.folder}/{name}")), key=lambda f: f.path):
            if part.base_name.startswith("part-"):
                # JSON lines end with line feeds alone; other separators may stand inside a text.
                yield from (json.loads(line, parse_float=Decimal) for line in self._text(part.path).split("\n") if line.strip())

    def count(self, where: str) -> int:
        if self._exists("count.json"):
            return int(json.loads(self._text(f"{self.folder}/count.json"))["count"])
        counts = [int(row["count"]) for row in self._lines("count")] if self._exists("count") else []
        if not counts:
            raise FileNotFoundError(f"{self.folder} has no feature count")
        return sum(counts)

    def page(self, where: str, offset: int, size: int, fields: Sequence[str] = ("*",)) -> list[dict]:
        if self._exists(f"page-{offset}.json"):
            return json.loads(self._text(f"{self.folder}/page-{offset}.json"), parse_float=Decimal)["features"]
        return list(self._lines(f"offset={offset}")) if self._exists(f"offset={offset}") else []


def _pages(options: dict):
    if options.get("fetcher", "http") == "files":
        return FilePages(options["folder"])
    return HttpPages(options["url"], float(options.get("timeout", 60)), int(options.get("retries", 3)))


class _Pages(InputPartition):
    """The page offsets one task fetches, in order, of `total` features in all."""

    def __init__(self, offsets: list[int], total: int):
        self.offsets, self.total = offsets, total


def json_text(value) -> str:
    """JSON text of a parsed value whose numbers were read as `Decimal`, digits kept as sent."""
    if isinstance(value, list):
        return "[" + ", ".join(json_text(v) for v in value) + "]"
    if isinstance(value, Decimal):
        return str(value)
    return json.dumps(value)


def feature_row(feature: dict, fields: Sequence[str] = PROPERTY_FIELDS) -> tuple:
    """One GeoJSON feature as a row of the address-point schema."""
    geometry = feature.get("geometry") or {}
    props = feature.get("properties") or {}
    coordinates = geometry.get("coordinates")
    return (feature.get("id"), feature.get("type"),
            (geometry.get("type"), None if coordinates is None else json_text(coordinates)),
            tuple(props.get(f) for f in fields))


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.where = self.options.get("where", "1=1")
        self.page_size = int(self.options.get("page_size", PAGE_SIZE))
        self.fields = asked_fields(self.options)

    def partitions(self):
        total = _pages(self.options).count(self.where)
        offsets = [i * self.page_size for i in range(math.ceil(total / self.page_size))]
        tasks = min(len(offsets), int(self.options.get("max_parallel_requests", len(offsets) or 1)))
        return [_Pages(offsets[i::tasks], total) for i in range(tasks)] or [_Pages([], 0)]

    def read(self, partition: _Pages):
        pages = _pages(self.options)
        for offset in partition.offsets:
            # A service may cap its answers below the page size, so ask on until the page is full.
            end = min(offset + self.page_size, partition.total)
            while offset < end and (features := pages.page(self.where, offset, end - offset, self.fields)):
                yield from (feature_row(f, self.fields) for f in features)
                offset += len(features)


class FeatureService(DataSource):
    """`spark.read.format("feature_service")` after `register(spark)`."""

    @classmethod
    def name(cls) -> str:
        return "feature_service"

    def schema(self) -> str:
        return schema_ddl(asked_fields(self.options))

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options)


def register(spark: SparkSession) -> None:
    """Register the reader, shipping this module's code with it so that the Python workers
    need not have the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FeatureService)


def read_features(spark: SparkSession, mode: str = "fail", **options) -> DataFrame:
    """Read all matching features and check them against the service's count.

    The rows are fetched once and stored; what is returned is what was checked.  The loaded rows and
    distinct ids are compared with the count; a mismatch (for example
    pages that shifted while being read) is logged in 'warn' mode and raises in 'fail' mode.
    """
    register(spark)
    df = spark.read.format("feature_service").options(**options).load()
    df = stage(df, "features")
    check_count(df, options, mode)
    return df


def check_count(df: DataFrame, options: dict, mode: str = "fail") -> None:
    """Compare the rows and distinct ids of `df` with the number of features the service reports."""
    expected = _pages(options).count(options.get("where", "1=1"))
    loaded = df.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("ids")).first()
    if loaded["rows"] != expected or loaded["ids"] != expected:
        message = (f"service reports {expected} features, loaded {loaded['rows']} rows with "
                   f"{loaded['ids']} distinct ids")
        if mode == "fail":
            raise RuntimeError(message)
        log.warning(message)


def address_snapshot(spark: SparkSession, root: str, refresh: bool = False,
                     fields: Sequence[str] = PROPERTY_FIELDS, **options) -> DataFrame:
    """The address points of a feature service as last stored below `root`; fetched if none are stored
    or `refresh` is set.

    Fetched rows are stored first and then compared with the service's count.  Only a snapshot that
    agrees with it becomes visible; otherwise this raises, and an earlier snapshot stays in use.  The
    result has the address-point schema with the property `fields` asked for, each choice of which has
    its own snapshot.  `Tables(..., given={"address_points": snapshot})` lets an import read it.
    """
    register(spark)
    options = {"fields": ",".join(fields), **options}
    schema = T.StructType.fromDDL(schema_ddl(fields))
    return snapshot_or_load(
        spark, f"{root.rstrip('/')}/{'-'.join(fields)}",
        lambda: spark.read.format("feature_service").options(**options).load(), schema, refresh=refresh,
        check=lambda stored: check_count(stored, options))
