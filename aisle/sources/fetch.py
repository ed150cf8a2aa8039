"""Fetching requests over HTTP and landing the responses once.

A request plan is an ordinary DataFrame, one row per request.  It is spread
over ``partitions`` tasks (which also caps how many requests run at once) and
each task sends its requests with a transport and yields status, body and
error per request.  The result should be written (landed) right away: every
later step parses the landed copy, so task retries and repeated actions never
send a request twice for the same landed table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# (method, url, headers, payload) -> (status, body, error)
Transport = Callable[[str, str, dict, str | None], tuple[int | None, str | None, str | None]]

LANDED_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
]


def http_transport(timeout: float = 30.0) -> Transport:
    """A standard-library HTTP client; network failures become an error text."""

    def send(method, url, headers, payload):
        import urllib.error
        import urllib.request

        data = payload.encode("utf-8") if payload is not None else None
        try:
            req = urllib.request.Request(url, data=data, method=method, headers=dict(headers or {}))
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", errors="replace"), None
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"

    return send


def fetch(requests: DataFrame, transport: Transport, partitions: int | None = None) -> DataFrame:
    """Send every request row and return it with ``status, body, error, fetched_at``.

    ``requests`` needs ``method``, ``url``, ``headers`` (map<string,string>) and
    ``payload`` (string, null for GET); other columns pass through.
    """
    schema = T.StructType(list(requests.schema.fields) + LANDED_FIELDS)
    names = requests.columns

    def send_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                rec = dict(zip(names, row))
                headers = rec.get("headers")
                if headers is not None and not isinstance(headers, dict):
                    headers = dict(headers)
                status, body, error = transport(rec["method"], rec["url"], headers or {}, rec.get("payload"))
                rec.update(status=status, body=body, error=error,
                           fetched_at=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                out.append(rec)
            frame = pd.DataFrame(out, columns=[f.name for f in schema.fields])
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    plan = requests.repartition(partitions) if partitions else requests
    return plan.mapInPandas(send_all, schema)


def land(responses: DataFrame, path: str) -> DataFrame:
    """Write fetched responses once and return the landed copy."""
    responses.write.mode("append").parquet(path)
    return responses.sparkSession.read.parquet(path)
