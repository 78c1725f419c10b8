"""Rate-limited document downloads on the executors."""

from __future__ import annotations

import urllib.error
import urllib.request
from abc import ABC, abstractmethod
from dataclasses import dataclass
from http import HTTPStatus
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom import schemas
from paperloom.operators.joins import lookup
from paperloom.operators.tasks import CallLimits, RateLimiter, Record, call_per_row
from paperloom.sources.files import write_file

DOWNLOAD_RESULT_SCHEMA = "stored boolean, attempts int, last_status int, error string"


class Response(NamedTuple):
    """A response from a file host. ``status`` is None if no response was received."""

    status: int | None = None
    content: bytes | None = None


class Fetcher(ABC):
    """Interface for fetching a file. Instances are pickled and called on the executors."""

    def prepare(self, requests: DataFrame, max_attempts: int) -> DataFrame:
        """Add any columns that ``fetch`` needs to the requests."""
        return requests

    @abstractmethod
    def fetch(self, request: Record, attempt: int) -> Response:
        """Fetch ``request['pdf_url']``. An exception counts as an attempt with no response."""


@dataclass(frozen=True)
class HttpFetcher(Fetcher):
    """Fetches with a plain HTTP GET. URLs come from an external feed, so other schemes, such as file:, are rejected."""

    timeout_seconds: float = 60.0

    def fetch(self, request: Record, attempt: int) -> Response:
        url = request["pdf_url"]
        if not url.lower().startswith(("http://", "https://")):
            raise ValueError(f"not an HTTP address: {url}")
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_seconds) as response:
                return Response(response.status, response.read())
        except urllib.error.HTTPError as exc:
            return Response(exc.code)


@dataclass(frozen=True)
class RecordedHost(Fetcher):
    """Replays recorded responses from a Parquet table keyed by URL and attempt number."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.DOWNLOADS).parquet(self.path)

    def prepare(self, requests: DataFrame, max_attempts: int) -> DataFrame:
        recorded = (
            self.read(requests.sparkSession)
            .filter(F.col("attempt").between(1, max_attempts))
            .groupBy("pdf_url")
            .agg(
                F.collect_list(F.struct("attempt", "status", "content")).alias(
                    "recorded"
                )
            )
        )
        return lookup(requests, recorded, ["pdf_url"])

    def fetch(self, request: Record, attempt: int) -> Response:
        for response in request["recorded"] or []:
            if response["attempt"] == attempt:
                return Response(response["status"], response["content"])
        return Response()


def download(requests: DataFrame, fetcher: Fetcher, limits: CallLimits) -> DataFrame:
    """Download each row's ``pdf_url`` to ``volume_path`` and add the ``DOWNLOAD_RESULT_SCHEMA`` columns.

    Tasks write file contents directly to storage, so they are never shuffled. A download failure is recorded on
    its row. A storage failure fails the task so that Spark retries it.
    """

    def download_one(request: Record, rate_limiter: RateLimiter) -> Record:
        result = {
            "stored": False,
            "attempts": limits.attempts,
            "last_status": None,
            "error": "no URL",
        }
        for attempt in (
            rate_limiter.attempts() if request["pdf_url"] is not None else ()
        ):
            try:
                response = fetcher.fetch(request, attempt)
                error = (
                    "no answer"
                    if response.status is None
                    else f"status {response.status} without a document"
                )
            except Exception as exc:
                response, error = Response(), repr(exc)
            result |= {
                "attempts": attempt,
                "last_status": response.status,
                "error": error,
            }
            if response.status == HTTPStatus.OK and response.content is not None:
                write_file(request["volume_path"], response.content)
                return request | result | {"stored": True, "error": None}
        return request | result

    schema = f"{requests.schema.toNullable().toDDL()}, {DOWNLOAD_RESULT_SCHEMA}"
    return call_per_row(
        fetcher.prepare(requests, limits.attempts),
        "volume_path",
        download_one,
        schema,
        limits,
    )
