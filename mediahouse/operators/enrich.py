"""Calling the metadata extractor and the captioning model as distributed jobs.

Both services are reached from executors, never through the driver: the work
is spread over ``partitions`` tasks with ``mapInPandas`` and each task calls
its service sequentially, so ``partitions`` bounds the concurrent calls.  A
failed call becomes a row with an error, never a failed job, and the failed
keys simply stay in their backlog for the next run.

Call results feed several outputs (the table, the log, the summary), so the
callers write them once and read them back instead of calling twice.
"""

from __future__ import annotations

import base64
import json
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediahouse.sources.tables import EXTRACTOR_REPLIES

# Default number of concurrent calls to a service.
DEFAULT_PARTITIONS = 8
DEFAULT_TIMEOUT = 30.0

CAPTION_RESULT = "hash string, caption string, error string"

# The functions below run on executors; shipping this module with the job
# means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A captioner maps a batch of requests (columns hash, request) to one
# (caption, error) pair per row, in order; exactly one of the two is None.
Captioner = Callable[[pd.DataFrame], list[tuple[str | None, str | None]]]


def _http(url: str, payload: dict, method: str, timeout: float) -> tuple[int, str | None]:
    data = json.dumps(payload).encode()
    req = urllib.request.Request(url, data=data, method=method, headers={"Content-Type": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, None
    except (urllib.error.URLError, TimeoutError, OSError) as err:
        return 0, str(err)


# -- metadata extractor ----------------------------------------------------------

# An extractor maps a batch of paths (column abs_filename) to one
# (status, body) reply per row, in order; status 0 marks a failed call.
Extractor = Callable[[pd.DataFrame], list[tuple[int, str | None]]]


def http_extractor(url: str, timeout: float = DEFAULT_TIMEOUT) -> Extractor:
    """An extractor that sends a GET with JSON body ``{path}`` to the metadata
    service and keeps its status and reply text."""

    def run(batch: pd.DataFrame) -> list[tuple[int, str | None]]:
        return [_http(url, {"path": path}, "GET", timeout) for path in batch["abs_filename"]]

    return run


def call_extractor(
    paths: DataFrame,
    extractor: Extractor,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Ask the extractor about each path, in ``partitions`` parallel tasks.

    Returns raw replies with the schema of the reply log (``abs_filename, status,
    body, received_ts``), to be decoded like logged replies.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            try:
                replies = extractor(batch)
            except Exception as err:  # a broken backend fails its rows, not the job
                replies = [(0, f"error {type(err).__name__}")] * len(batch)
            now = datetime.now(timezone.utc)
            yield pd.DataFrame(
                {
                    "abs_filename": batch["abs_filename"].to_numpy(),
                    "status": pd.array([s for s, _ in replies], dtype="int32"),
                    "body": [b for _, b in replies],
                    "received_ts": [now] * len(batch),
                }
            )

    return paths.select("abs_filename").repartition(partitions).mapInPandas(fetch, EXTRACTOR_REPLIES)


# -- captioner -----------------------------------------------------------------


def caption_requests(backlog: DataFrame, conf: DataFrame) -> DataFrame:
    """One model request per backlog hash: a JSON object with ``model``, ``prompt``,
    ``stream: false`` and ``images`` holding the preview in standard base64
    (padding, no line breaks).  ``conf`` is the one-row current configuration."""
    image = F.translate(F.base64("preview"), "\r\n", "")
    request = F.to_json(
        F.struct(
            F.col("model"),
            F.col("prompt"),
            F.lit(False).alias("stream"),
            F.array(image).alias("images"),
        )
    )
    return backlog.crossJoin(F.broadcast(conf.select("model", "prompt"))).select(
        "hash", request.alias("request")
    )


def http_captioner(url: str, timeout: float = DEFAULT_TIMEOUT) -> Captioner:
    """A captioner that POSTs each request to a model server and reads the
    ``response`` field of its JSON reply."""

    def run(batch: pd.DataFrame) -> list[tuple[str | None, str | None]]:
        out: list[tuple[str | None, str | None]] = []
        for request in batch["request"]:
            status, body = _http(url, json.loads(request), "POST", timeout)
            if status != 200 or body is None:
                out.append((None, f"status {status}"))
                continue
            try:
                text = json.loads(body)["response"]
            except (ValueError, KeyError, TypeError):
                out.append((None, "malformed"))
                continue
            out.append((text, None) if isinstance(text, str) else (None, "malformed"))
        return out

    return run


def describe_captioner(batch: pd.DataFrame) -> list[tuple[str | None, str | None]]:
    """An offline captioner for dry runs: describes the request it got as
    ``<model>: <n> byte preview`` without looking at the picture."""
    out: list[tuple[str | None, str | None]] = []
    for request in batch["request"]:
        req = json.loads(request)
        size = len(base64.b64decode(req["images"][0])) if req.get("images") else 0
        out.append((f"{req['model']}: {size} byte preview", None))
    return out


def call_captioner(
    requests: DataFrame, captioner: Captioner, partitions: int | None = DEFAULT_PARTITIONS
) -> DataFrame:
    """Run ``captioner`` over the requests in ``partitions`` parallel tasks, or with None in
    one task for each partition that ``requests`` has.

    Returns ``hash, caption, error``: exactly one of caption and error is set.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            try:
                results = captioner(batch)
            except Exception as err:  # a broken backend fails its rows, not the job
                results = [(None, f"error {type(err).__name__}")] * len(batch)
            yield pd.DataFrame(
                {
                    "hash": batch["hash"].to_numpy(),
                    "caption": [c for c, _ in results],
                    "error": [e for _, e in results],
                }
            )

    requests = requests.select("hash", "request")
    return (requests.repartition(partitions) if partitions else requests).mapInPandas(run, CAPTION_RESULT)
