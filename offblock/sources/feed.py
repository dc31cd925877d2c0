"""Batch and streaming reader for the remote, paginated flight-status feed.

    read_feed(LiveFeed(spark, url, access_key), PollingConfig(hubs=("BLR", "DEL")))

Each hub and date is polled in its own task. The result has one row per request attempt, like the landed ``feed_pages``
table, so a page that exhausts its retries fails only its own poll. Feed responses are not reproducible, so write the
rows to storage before using them. ``RecordedFeed`` replays landed responses to the same requests, which lets a job
be tested on real traffic without consuming the API quota.
"""

import http.client
import itertools
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from typing import NamedTuple, Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offblock import config
from offblock.config import DEFAULT_HUB, PaginationConfig, utc_now
from offblock.functions.times import timestamp
from offblock.operators.skew import skew_safe_join
from offblock.schemas import FEED_PAGES_SCHEMA

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(config)

# The query parameter that selects the hub's departures (direction 0) or arrivals (1).
DIRECTION_PARAMETERS = ("dep_iata", "arr_iata")

_RESPONSES_PER_BATCH = 64


@dataclass(frozen=True)
class PollingConfig:
    """Feed polling options. ``dates`` are flight dates; if empty, the feed's current flights are read.

    Retries use linear backoff: the n-th retry of a page waits n times ``backoff_seconds``.
    """

    hubs: tuple[str, ...] = (DEFAULT_HUB,)
    dates: tuple[str, ...] = ()
    paging: PaginationConfig = PaginationConfig()
    backoff_seconds: float = 2.0
    page_pause_seconds: float = 1.0

    def only_hub(self) -> str:
        """Return the hub for a single-hub job. Raises ``ValueError`` unless exactly one is configured."""
        if len(self.hubs) != 1:
            raise ValueError(
                f"a warehouse holds the flights of one hub, not of {self.hubs}"
            )
        return self.hubs[0]


class FeedRequest(NamedTuple):
    direction: int
    page_offset: int
    attempt: int


class FeedResponse(NamedTuple):
    """A feed response. Status and body are None on timeout; ``polled_at`` is set only for replayed responses."""

    http_status: int | None = None
    body: str | None = None
    polled_at: datetime | None = None


class FeedClient(NamedTuple):
    """Per-task callables for sending a request (``ask``) and sleeping between requests (``wait``)."""

    ask: Callable[[FeedRequest], FeedResponse]
    wait: Callable[[float], None]


class Transport(Protocol):
    """A source of feed responses. Each poll is sharded across ``lanes`` tasks, which are assigned pages round-robin."""

    def lanes_of(self, polling: PollingConfig) -> DataFrame:
        """Return rows for each ``poll_id`` and ``lane``, with ``polled_at``, ``lanes`` and the columns ``connector`` needs."""

    def connector(self, polling: PollingConfig) -> Callable[[pa.Table], FeedClient]:
        """Return a factory that runs on the executor and creates a client from one lane's rows."""


@dataclass(frozen=True)
class LiveFeed:
    """HTTP transport for the feed at ``url``. Polls once per batch read, or once per micro-batch if ``streaming``."""

    spark: SparkSession
    url: str
    access_key: str = field(default="", repr=False)
    streaming: bool = False
    lanes: int = 1
    timeout_seconds: float = 30.0

    def lanes_of(self, polling: PollingConfig) -> DataFrame:
        if self.streaming:
            trigger_df = self.spark.readStream.format("rate-micro-batch").load(
                rowsPerBatch=1, numPartitions=1
            )
            now = timestamp(datetime(1970, 1, 1)) + F.expr(
                "INTERVAL 1 MICROSECOND * unix_micros(now())"
            )
        else:
            trigger_df = self.spark.range(1, numPartitions=1)
            now = timestamp(utc_now())
        dimensions = {
            "hub": polling.hubs,
            "date": polling.dates or ("",),
            "lane": range(self.lanes),
        }
        lanes_df = trigger_df.select(
            now.alias("polled_at"), F.lit(self.lanes).alias("lanes")
        )
        for name, values in dimensions.items():
            lanes_df = lanes_df.withColumn(name, F.explode(F.lit(list(values))))
        # Set the partition count explicitly: AQE sees only a few rows and can't know that each triggers many requests.
        num_partitions = len(dimensions["hub"]) * len(dimensions["date"]) * self.lanes
        return lanes_df.withColumn(
            "poll_id", F.xxhash64("polled_at", "hub", "date")
        ).repartition(num_partitions, "poll_id", "lane")

    def connector(self, polling: PollingConfig) -> Callable[[pa.Table], FeedClient]:
        return partial(
            _create_live_client,
            self.url,
            self.access_key,
            polling.paging.page_size,
            self.timeout_seconds,
        )


@dataclass(frozen=True)
class RecordedFeed:
    """Transport that replays landed responses for one ``hub`` and ``date``, as a batch or a stream of complete polls.

    Every recorded poll is replayed. A request receives the matching row with the lowest ``response_id``, or times
    out if there is none. Delays are skipped. Hubs, dates or a page size that differ from the recording are rejected.
    """

    pages: DataFrame
    hub: str = DEFAULT_HUB
    date: str | None = None
    page_size: int = PaginationConfig.page_size
    responses_per_lane: int = 1024

    def lanes_of(self, polling: PollingConfig) -> DataFrame:
        recorded = (self.hub,), (self.date,) if self.date else (), self.page_size
        if (
            requested := (polling.hubs, polling.dates, polling.paging.page_size)
        ) != recorded:
            raise ValueError(
                f"the feed was recorded for the hubs, dates and page size {recorded}, not {requested}"
            )
        if self.pages.isStreaming:
            return self.pages.withColumns({"lanes": F.lit(1), "lane": F.lit(0)})
        polls_df = self.pages.groupBy("poll_id").agg(
            F.min("polled_at").alias("polled_at"),
            F.ceil(F.count("*") / self.responses_per_lane).alias("lanes"),
        )
        lane = F.pmod(F.floor(F.col("page_offset") / self.page_size), "lanes")
        responses_df = skew_safe_join(
            self.pages, polls_df.drop("polled_at"), ["poll_id"]
        ).withColumn("lane", lane)
        all_lanes_df = polls_df.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        )
        return responses_df.unionByName(all_lanes_df, allowMissingColumns=True)

    def connector(self, polling: PollingConfig) -> Callable[[pa.Table], FeedClient]:
        return _create_replay_client


def read_feed(
    transport: Transport, polling: PollingConfig = PollingConfig()
) -> DataFrame:
    """Poll the feed and return one row per request attempt. Use the same ``polling.paging`` to load the responses."""
    create_client = transport.connector(polling)
    schema = StructType.fromDDL(FEED_PAGES_SCHEMA)[1:]
    arrow_schema = to_arrow_schema(schema)

    def poll_lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        poll_id, lane, num_lanes, started_at = (
            pc.min(rows[name]).as_py()
            for name in ("poll_id", "lane", "lanes", "polled_at")
        )
        responses = (
            request._asdict()
            | response._asdict()
            | {"poll_id": poll_id, "polled_at": response.polled_at or started_at}
            for request, response in paginate(
                create_client(rows), polling, lane, num_lanes
            )
        )
        while chunk := list(itertools.islice(responses, _RESPONSES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    responses_df = (
        transport.lanes_of(polling)
        .groupBy("poll_id", "lane")
        .applyInArrow(poll_lane, schema)
    )
    return responses_df.select(F.xxhash64(*schema.names).alias("response_id"), "*")


def paginate(
    client: FeedClient, polling: PollingConfig, lane: int = 0, num_lanes: int = 1
) -> Iterator[tuple[FeedRequest, FeedResponse]]:
    """Yield each request and response for one lane. A partial page ends a direction; exhausted retries abort the poll.

    With multiple lanes, a failed page is indistinguishable from one past the last page, so the lane continues
    with the next direction instead of aborting.
    """
    paging = polling.paging
    for direction in paging.directions:
        for page in range(lane, paging.max_pages or sys.maxsize, num_lanes):
            pause_seconds = polling.page_pause_seconds if page > lane else 0
            record_count = None
            for retry_count in range(paging.max_attempts):
                client.wait(
                    polling.backoff_seconds * retry_count
                    if retry_count
                    else pause_seconds
                )
                request = FeedRequest(
                    direction, page * paging.page_size, retry_count + 1
                )
                yield request, (response := client.ask(request))
                if (record_count := count_response_records(response)) is not None:
                    break
            if record_count is None and num_lanes == 1:
                return
            if record_count is None or record_count < paging.page_size:
                break


def count_response_records(response: FeedResponse) -> int | None:
    """Return the number of records in a response, or None if the request must be retried."""
    if response.http_status is None or response.http_status >= 400:
        return None
    try:
        # NaN and Infinity are not valid JSON; parsing them with int() raises ValueError.
        payload = json.loads(response.body or "", parse_constant=int)
    except (ValueError, RecursionError):
        return None
    if not isinstance(payload, dict) or payload.get("error") not in (None, "", {}, []):
        return None
    return len(payload["data"]) if isinstance(payload.get("data"), list) else 0


def http_get(url: str, timeout_seconds: float) -> FeedResponse:
    """Send a GET request and return its status and body. Both are None if no complete response is received."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
            return FeedResponse(
                response.status or 200, response.read().decode(errors="replace")
            )
    except urllib.error.HTTPError as error:
        return FeedResponse(error.code)
    except (OSError, http.client.HTTPException):
        return FeedResponse()


def _create_live_client(
    url: str, access_key: str, page_size: int, timeout_seconds: float, rows: pa.Table
) -> FeedClient:
    def send_request(request: FeedRequest) -> FeedResponse:
        params = {
            "access_key": access_key,
            DIRECTION_PARAMETERS[request.direction]: rows["hub"][0].as_py(),
            "flight_date": rows["date"][0].as_py(),
            "limit": page_size,
            "offset": request.page_offset,
        }
        query = urllib.parse.urlencode(
            {name: value for name, value in params.items() if value != ""}
        )
        return http_get(f"{url}{'&' if '?' in url else '?'}{query}", timeout_seconds)

    return FeedClient(send_request, time.sleep)


def _create_replay_client(rows: pa.Table) -> FeedClient:
    responses_by_request = {
        FeedRequest(*map(row.get, FeedRequest._fields)): FeedResponse(
            *map(row.get, FeedResponse._fields)
        )
        for row in rows.sort_by([("response_id", "descending")]).to_pylist()
    }
    return FeedClient(
        lambda request: responses_by_request.get(request, FeedResponse()),
        lambda seconds: None,
    )
