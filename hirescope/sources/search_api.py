"""Collect the paged postings search API with a Spark Python Data Source.

Each collection run (one set of search parameters) is one input partition,
so runs are fetched in parallel on executors while each run stays a polite,
paced, serial walk over its pages. A run sends a first request without a
page to learn `jobs.total`, then exactly ceil(total / page_size) pages from
`first_page`. Every response is returned as (run, page, status, body);
parsing and flattening happen afterwards with `from_json` in the JVM.

The transport is pluggable: `transport` names a `module:factory` importable
on executors; the factory receives the reader options and returns an
object with `fetch(params: dict, page: int | None) -> (status, body)`.
The default is an HTTP GET transport whose API key is read on the executor
from the environment variable named by `key_env`, so it never appears in
plans, options or logs.
"""

from __future__ import annotations

import importlib
import json
import math
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from hirescope.schemas import ENVELOPE_DDL, PAGE_SIZE

PAGE_SCHEMA = "run string, page int, status int, body string"


class HttpTransport:
    """GET `base_url` with the run's parameters plus `start` and `count`."""

    def __init__(self, options: dict):
        import os

        self.base_url = options["base_url"]
        self.timeout = float(options.get("timeout_seconds", "30"))
        self.page_size = int(options.get("page_size", PAGE_SIZE))
        key_env = options.get("key_env")
        self.key = os.environ.get(key_env, "") if key_env else ""

    def fetch(self, params: dict, page: int | None) -> tuple[int, str]:
        query = dict(params, count=self.page_size)
        if page is not None:
            query["start"] = page
        if self.key:
            query["access-key"] = self.key
        url = f"{self.base_url}?{urllib.parse.urlencode(query)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as reply:
                return reply.status, reply.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


def http_transport(options: dict) -> HttpTransport:
    return HttpTransport(options)


def load_transport(spec: str, options: dict):
    module_name, _, factory = spec.partition(":")
    return getattr(importlib.import_module(module_name), factory)(options)


class RunPartition(InputPartition):
    def __init__(self, run: dict):
        super().__init__(json.dumps(run, sort_keys=True))
        self.run = run


class PagedSearchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.runs = json.loads(self.options.get("runs", "[]"))

    def partitions(self):
        return [RunPartition(run) for run in self.runs]

    def read(self, partition: RunPartition):
        opts = self.options
        transport = load_transport(opts.get("transport", f"{__name__}:http_transport"), opts)
        page_size = int(opts.get("page_size", PAGE_SIZE))
        first_page = int(opts.get("first_page", "0"))
        pace = float(opts.get("pace_seconds", "1.0"))
        skip_errors = opts.get("on_error", "fail") == "skip"
        run = partition.run
        key = json.dumps(run, sort_keys=True)
        status, body = transport.fetch(run, None)
        total = _total(status, body)
        if total is None:
            raise RuntimeError(f"first request of run {key} failed with status {status}")
        yield (key, None, status, body)
        for page in range(first_page, first_page + math.ceil(total / page_size)):
            if pace > 0:
                time.sleep(pace)
            status, body = transport.fetch(run, page)
            if status != 200 and not skip_errors:
                raise RuntimeError(f"page {page} of run {key} failed with status {status}")
            yield (key, page, status, body)


def _total(status: int, body: str) -> int | None:
    if status != 200:
        return None
    try:
        jobs = json.loads(body).get("jobs")
        return int(jobs["total"]) if jobs else None
    except (ValueError, TypeError, KeyError):
        return None


class PagedSearchDataSource(DataSource):
    """`spark.read.format("paged_search")`: one row per API response."""

    @classmethod
    def name(cls) -> str:
        return "paged_search"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema):
        return PagedSearchReader(self.options)


def collect_pages(
    spark: SparkSession, runs: list[dict], transport: str | None = None, **options: str
) -> DataFrame:
    """Fetch every page of each run; one row per response (page NULL = first request)."""
    spark.dataSource.register(PagedSearchDataSource)
    reader = spark.read.format("paged_search").option("runs", json.dumps(runs))
    if transport:
        reader = reader.option("transport", transport)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def page_items(pages: DataFrame) -> DataFrame:
    """Postings of the successful responses, parsed with the declared envelope schema."""
    parsed = pages.where(F.col("status") == 200).select(
        "run", "page", F.from_json("body", ENVELOPE_DDL).alias("envelope")
    )
    return parsed.select(
        "run", "page", F.posexplode("envelope.jobs.job").alias("item_no", "posting")
    ).select("run", "page", F.col("item_no").cast("int").alias("item_no"), "posting.*")
