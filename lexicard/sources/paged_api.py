"""The paged card API as a Spark data source.

``spark.read.format("paged_card_api")`` fetches pages ``first``..``last`` of
a URL template on the executors: each input partition covers a range of
pages, so the download runs in parallel with one HTTP client per task. Every
attempt becomes one row of the fetch log (the same shape as the stored
``api_pages`` table), retries included, so the ingest jobs choose the usable
response per page exactly as they do for stored logs.

Options:

* ``url``: template with ``{page}`` and ``{page_size}`` (``http(s)://`` or
  ``file://``, the latter for offline runs and tests)
* ``first``, ``last``: page range (default 1 and 1)
* ``page_size``: cards asked for per page (default 150)
* ``run_date``: ISO date the fetches belong to (default today, UTC)
* ``pages_per_partition``: pages per task (default 8)
* ``timeout``: seconds per request (default 30)
* ``retries``: extra attempts after a non-200 answer or an error (default 2),
  with exponential backoff starting at ``backoff`` seconds (default 1)
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import http.client
import time
import urllib.error
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from lexicard.sinks.workspace import ensure_checkpoint_dir

FETCH_LOG_SCHEMA = ("fetch_id bigint, run_date date, page int, page_size int, "
                    "fetched_at timestamp, http_status int, body string")


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first, self.last = first, last


def fetch_id(run_date: str, page: int, attempt: int) -> int:
    """A stable id per (run, page, attempt), so a re-run task logs the same ids."""
    digest = hashlib.sha256(f"{run_date}/{page}/{attempt}".encode()).digest()
    return int.from_bytes(digest[:8], "big") & 0x7FFFFFFFFFFFFFFF


def fetch_once(url: str, timeout: float) -> tuple[int, str]:
    """Status and body text of one request; transport errors give status 0.

    A download that was cut short counts as one, with the part that arrived as its body.
    """
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else ""
        return err.code, body
    except http.client.IncompleteRead as err:
        return 0, err.partial.decode("utf-8", errors="replace")
    except (urllib.error.URLError, http.client.HTTPException, OSError) as err:
        return 0, f'{{"error": "{type(err).__name__}"}}'


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.first = int(options.get("first", 1))
        self.last = int(options.get("last", self.first))
        self.page_size = int(options.get("page_size", 150))
        self.run_date = options.get("run_date") or _dt.datetime.now(_dt.timezone.utc).date().isoformat()
        self.per_task = max(1, int(options.get("pages_per_partition", 8)))
        self.timeout = float(options.get("timeout", 30))
        self.retries = int(options.get("retries", 2))
        self.backoff = float(options.get("backoff", 1))

    def partitions(self):
        return [PageRange(p, min(p + self.per_task - 1, self.last))
                for p in range(self.first, self.last + 1, self.per_task)]

    def read(self, partition: PageRange):
        day = _dt.date.fromisoformat(self.run_date)
        for page in range(partition.first, partition.last + 1):
            url = self.url.format(page=page, page_size=self.page_size)
            for attempt in range(self.retries + 1):
                status, body = fetch_once(url, self.timeout)
                yield (fetch_id(self.run_date, page, attempt), day, page, self.page_size,
                       _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), status, body)
                if status == 200:
                    break
                if attempt < self.retries:
                    time.sleep(self.backoff * (2 ** attempt))


class PagedApiSource(DataSource):
    """Fetch log rows of one run of the paged card API."""

    @classmethod
    def name(cls) -> str:
        return "paged_card_api"

    def schema(self) -> str:
        return FETCH_LOG_SCHEMA

    def reader(self, schema) -> PagedApiReader:
        return PagedApiReader(self.options)


def register(spark) -> None:
    """Make ``format("paged_card_api")`` available in this session."""
    spark.dataSource.register(PagedApiSource)


def read_pages(spark, url: str, first: int, last: int, run_date: str | None = None,
               page_size: int = 150, pages_per_partition: int = 8, store: bool = True,
               **options):
    """Fetch a run's pages in parallel and return its fetch log.

    With ``store`` (the default) the responses are written once to the
    shared checkpoint folder and read from there: the API is called once per
    page however many Spark actions follow, every action sees the same
    responses, and a lost executor's work is recovered from storage instead
    of being fetched again.
    """
    register(spark)
    reader = (spark.read.format("paged_card_api").option("url", url)
              .option("first", first).option("last", last).option("page_size", page_size)
              .option("pages_per_partition", pages_per_partition))
    if run_date:
        reader = reader.option("run_date", run_date)
    for k, v in options.items():
        reader = reader.option(k, v)
    log = reader.load()
    if store:
        ensure_checkpoint_dir(spark)
        log = log.checkpoint(eager=True)
    return log
