"""The notice API as a Spark data source: one input partition per requested date.

Executors fetch the pages of their date with a per-attempt timeout and a
bounded number of attempts, so a month of requests runs in parallel across the
cluster and a slow date never blocks the driver. The result has the layout of
the response log (one row per page response), ready for ``fetchlog``.

``url`` is a template with ``{date}`` (``yyyyMMdd``) and ``{page}`` placeholders;
the caller supplies the service key inside it. Any scheme ``urllib`` can open
works, which is how tests read landed bodies from ``file://`` paths.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.request
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RESPONSE_SCHEMA = ("request_date string, page_no int, polled_at timestamp, http_status int, "
                   "attempts int, body string")


def _fetch(url: str, timeout: float, attempts: int):
    """(status, body, attempts used) of the first reply with status 200, else of the last error.

    Status and body are None when no attempt was answered.
    """
    status = body = None
    for attempt in range(1, attempts + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                status, body = getattr(resp, "status", None) or 200, resp.read().decode("utf-8", errors="replace")
            if status == 200:
                return status, body, attempt
        except urllib.error.HTTPError as err:
            status, body = err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            continue
    return status, body, attempts


def _full_page(body: str | None) -> bool:
    """Whether a JSON page lists as many items as its page size (more may follow)."""
    try:
        b = json.loads(body)["response"]["body"]
        items = b["items"]["item"] if isinstance(b.get("items"), dict) else []
        return isinstance(items, list) and len(items) == int(b.get("numOfRows", -1))
    except (TypeError, ValueError, KeyError):
        return False


class _DateReader(DataSourceReader):
    def __init__(self, options: dict):
        self.dates = [d for d in options.get("dates", "").split(",") if d]
        self.url = options["url"]
        self.timeout = float(options.get("timeout", "3"))
        self.attempts = int(options.get("attempts", "10"))
        self.max_pages = int(options.get("max_pages", "0"))

    def partitions(self):
        return [InputPartition(d) for d in self.dates]

    def read(self, partition):
        date = partition.value
        for page in count(1):
            if self.max_pages and page > self.max_pages:
                raise RuntimeError(f"{date}: page {self.max_pages} was full, and max_pages allows no further one")
            status, body, used = _fetch(self.url.format(date=date, page=page), self.timeout, self.attempts)
            yield (date, page, dt.datetime.now(dt.timezone.utc), status, used, body)
            if status != 200 or not _full_page(body):
                break


class NoticeApiSource(DataSource):
    """``spark.read.format("notice_api")`` with options dates, url, timeout, attempts, max_pages."""

    @classmethod
    def name(cls) -> str:
        return "notice_api"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema):
        return _DateReader(self.options)


def fetch_run(spark: SparkSession, run_kind: str, run_ts: dt.datetime, dates: list[str], url: str,
              timeout: float = 3.0, attempts: int = 10, max_pages: int = 0) -> DataFrame:
    """Fetch every date of one run; rows in the response-log layout (``response_id`` from the run).

    Pages of a date are fetched until one is not full. A ``max_pages`` above 0 fails
    the run when a date has more pages.
    """
    spark.dataSource.register(NoticeApiSource)
    pages = (spark.read.format("notice_api").option("dates", ",".join(dates)).option("url", url)
             .option("timeout", str(timeout)).option("attempts", str(attempts))
             .option("max_pages", str(max_pages)).load())
    run_us = int(run_ts.timestamp() * 1_000_000)
    rid = F.xxhash64(F.lit(run_kind), F.lit(run_us), F.col("request_date"), F.col("page_no"))
    return pages.select(rid.alias("response_id"), F.lit(run_kind).alias("run_kind"),
                        F.timestamp_micros(F.lit(run_us)).alias("run_ts"), "request_date", "page_no",
                        "polled_at", "http_status", "attempts", "body")
