"""Acquisition: which monthly files exist, which to fetch, and fetching them.

The manifest (one row per fleet and month) is small and its size is checked
before it is broadcast; the storage listing can be large, so it is only ever
filtered against the broadcast manifest keys, never shuffled whole.
"""

from __future__ import annotations

import socket
import time
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabspark.functions.columns import url_object_key
from cabspark.operators.sizing import DEFAULT_BROADCAST_ROWS, has_at_most
from cabspark.sources.files import CHUNK, filesystem_of

MANIFEST_COLUMNS = ("fleet", "month", "url", "key")
TRANSFER_STATUSES = ("skipped", "uploaded", "failed")


def file_manifest(fleet_ranges: DataFrame) -> DataFrame:
    """Every monthly file per fleet, ends inclusive: ``fleet, month, url, key``."""
    months = fleet_ranges.select(
        "fleet",
        "base_url",
        "key_prefix",
        F.explode(F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    url = F.concat(F.col("base_url"), F.col("fleet"), F.lit("_tripdata_"), F.date_format("month", "yyyy-MM"), F.lit(".parquet"))
    return months.select(
        "fleet",
        F.col("month").cast("date").alias("month"),
        url.alias("url"),
        url_object_key(F.col("key_prefix"), url).alias("key"),
    )


def _bounded(df: DataFrame, max_rows: int) -> DataFrame:
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def stored_manifest_objects(
    manifest: DataFrame, objects: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Storage objects whose key is exactly a manifest key: ``key, size_bytes``."""
    keys = _bounded(manifest.select("key").distinct(), max_broadcast_rows)
    return objects.select("key", "size_bytes").join(keys, "key", "left_semi")


def missing_files(manifest: DataFrame, objects: DataFrame) -> DataFrame:
    """Manifest rows with no object of exactly that key (an empty object counts as present)."""
    stored = stored_manifest_objects(manifest, objects).select("key")
    return manifest.join(stored, "key", "left_anti").select(*MANIFEST_COLUMNS)


def orphan_objects(manifest: DataFrame, objects: DataFrame, prefix: str = "trip-data/") -> DataFrame:
    """Objects under ``prefix`` (exact case) whose key is no manifest key, folder markers included."""
    keys = _bounded(manifest.select("key").distinct(), DEFAULT_BROADCAST_ROWS)
    return objects.where(F.col("key").startswith(prefix)).join(keys, "key", "left_anti").select("key", "size_bytes")


def transfer_plan(manifest: DataFrame, objects: DataFrame, overwrite: bool = False) -> DataFrame:
    """``fetch`` or ``skip`` per manifest file: fetch when overwriting or not yet stored."""
    stored = stored_manifest_objects(manifest, objects).select("key", F.lit(True).alias("stored")).distinct()
    action = F.when(F.lit(overwrite) | F.col("stored").isNull(), F.lit("fetch")).otherwise(F.lit("skip"))
    return manifest.join(stored, "key", "left").select(*MANIFEST_COLUMNS, action.alias("action"))


def repair_plan(manifest: DataFrame, objects: DataFrame) -> DataFrame:
    """The manifest files that storage lacks or holds empty, to be fetched."""
    sound = stored_manifest_objects(manifest, objects).where("size_bytes > 0").select("key")
    return manifest.join(sound, "key", "left_anti").select(*MANIFEST_COLUMNS, F.lit("fetch").alias("action"))


def storage_coverage(manifest: DataFrame, objects: DataFrame) -> DataFrame:
    """Per fleet: expected files and how many are stored, stored empty or missing."""
    stored = stored_manifest_objects(manifest, objects)
    size = F.col("size_bytes")
    return (
        manifest.join(stored, "key", "left")
        .groupBy("fleet")
        .agg(
            F.count(F.lit(1)).alias("expected"),
            F.count_if(size > 0).alias("stored"),
            F.count_if(size == 0).alias("empty"),
            F.count_if(size.isNull()).alias("missing"),
        )
    )


def list_stored_objects(objects: DataFrame, prefix: str) -> DataFrame:
    """Objects at any depth under ``prefix`` (exact case), folder markers left out."""
    return objects.where(F.col("key").startswith(prefix) & ~F.col("key").endswith("/")).select(
        "key", "size_bytes", F.col("last_modified").cast("timestamp_ntz").alias("last_modified")
    )


FETCH_SCHEMA = "fleet string, month date, url string, key string, status string, attempts int, detail string"
LONGEST_PAUSE = 30.0

# Opens a URL from some byte on: the stream, the byte it really starts at, and the whole file's size if known.
Source = Callable[[str, int], tuple[BinaryIO, int, int | None]]


def open_url(url: str, start: int, timeout: float = 60.0) -> tuple[BinaryIO, int, int | None]:
    """A :data:`Source` for ``http(s)`` and ``file`` URLs. Servers that know no ranges start at 0 again."""
    request = urllib.request.Request(url, headers={"Range": f"bytes={start}-"} if start else {})
    response = urllib.request.urlopen(request, timeout=timeout)
    begins = start if getattr(response, "status", None) == 206 else 0
    length = response.headers.get("Content-Length")
    return response, begins, None if length is None else begins + int(length)


def is_lasting(error: Exception) -> bool:
    """Whether it is pointless to try again, as the file or its host isn't there or access is refused."""
    code = getattr(error, "code", None)
    if isinstance(code, int):
        return 400 <= code < 500 and code not in (408, 425, 429)  # these ask for patience
    return isinstance(getattr(error, "reason", error), (FileNotFoundError, socket.gaierror))


def download(source: Source, url: str, out, attempts: int, pause: float) -> tuple[int, Exception | None]:
    """Write the file at ``url`` to ``out``; a broken download is taken up where it stopped.

    Pauses between attempts start at ``pause`` seconds and double. Returns the attempts made,
    and the last one's error if it failed.
    """
    got, size = 0, None
    for attempt in range(1, attempts + 1):
        try:
            stream, begins, total = source(url, got)
            with stream:
                if size not in (None, total):
                    return attempt, OSError(f"the file changed from {size} to {total} bytes")
                size, known = total, got - begins
                while chunk := stream.read(CHUNK):
                    got += out.write(chunk[known:]) if known < len(chunk) else 0
                    known = max(0, known - len(chunk))
            if size is None or got == size:
                return attempt, None
            raise OSError(f"got {got} of {size} bytes")
        except Exception as error:  # whatever broke the connection
            if attempt == attempts or is_lasting(error):
                return attempt, error
        time.sleep(min(pause * 2 ** (attempt - 1), LONGEST_PAUSE))
    raise ValueError("no attempt allowed")


def _fetcher(dest: str, source: Source, run_id: str, overwrite: bool, attempts: int, pause: float):
    def fetch_one(filesystem, target: str, url: str) -> tuple[str, int, str | None]:
        partial = f"{target}.{run_id}-{TaskContext.get().taskAttemptId()}.partial"
        try:
            if not overwrite and (filesystem.get_file_info(target).size or 0) > 0:
                return "skipped", 0, None
            filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
            with filesystem.open_output_stream(partial) as out:
                tried, error = download(source, url, out, attempts, pause)
            if error is None:
                filesystem.move(partial, target)
                return "uploaded", tried, None
            filesystem.delete_file(partial)
        except Exception as problem:  # any error becomes a failed row, never an abort
            tried, error = 0, problem
        return "failed", tried, f"{type(error).__name__}: {error}"

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dest_fs, dest_root = filesystem_of(dest)
        for pdf in batches:
            rows = []
            for action, url, key in zip(pdf["action"], pdf["url"], pdf["key"]):
                target = f"{dest_root.rstrip('/')}/{key}"
                rows.append(("skipped", 0, None) if action == "skip" else fetch_one(dest_fs, target, url))
            status, tried, detail = zip(*rows) if rows else ((), (), ())
            columns = {"status": list(status), "attempts": list(tried), "detail": list(detail)}
            yield pdf.assign(**columns).drop(columns=["action"])

    return fetch


def fetch_files(
    plan: DataFrame,
    dest: str,
    partitions: int = 32,
    source: Source = open_url,
    overwrite: bool = False,
    attempts: int = 10,
    pause: float = 0.5,
) -> DataFrame:
    """Download the plan's ``fetch`` rows into ``dest/<key>``; one status row per manifest file.

    Downloads run on executors, spread over ``partitions`` tasks, streaming
    in chunks to a temporary name that is renamed when complete. A broken one is taken up again, up to
    ``attempts`` times; only a missing file fails at once. Files already in
    ``dest`` are skipped unless ``overwrite``. The result
    is lazy: materialise it once (for example by writing it), since every
    evaluation fetches again.
    """
    rows = plan.select("fleet", "month", "url", "key", "action").repartition(partitions)
    return rows.mapInPandas(_fetcher(dest, source, uuid.uuid4().hex[:8], overwrite, attempts, pause), FETCH_SCHEMA)


def transfer_summary(results: DataFrame) -> DataFrame:
    """Counts of skipped, uploaded and failed transfers, and their total."""
    return results.agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in TRANSFER_STATUSES],
        F.count(F.lit(1)).alias("total"),
    )
