"""File collections on storage: listing, Parquet footers and byte copies.

Listing uses Spark's ``binaryFile`` source without its ``content`` column, so
only file metadata is read. Footer reads and copies run on executors, one
task per slice of the listing, with PyArrow's filesystem layer (local, HDFS
or object stores); the driver only sees the per-schema summary.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOOTER_SCHEMA = (
    "path string, file_name string, num_rows bigint, schema_text string, null_columns array<string>, "
    "with_nulls array<string>, uncounted array<string>"
)
COPY_SCHEMA = "path string, file_name string, size_bytes bigint, sha256 string, status string"
CHUNK = 8 << 20


def list_files(spark: SparkSession, paths: str | Sequence[str], pattern: str = "*.parquet") -> DataFrame:
    """``path, size, modified`` of every file under ``paths`` matching ``pattern``.

    Zero-byte files are not reported by the binary-file source.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select(
            "path",
            F.col("length").alias("size"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
        )
    )


def filesystem_of(uri: str):
    """PyArrow filesystem and in-filesystem path for a Spark file URI."""
    from pyarrow import fs

    if uri.startswith("file:"):
        local = uri[len("file:") :]
        while local.startswith("//"):
            local = local[1:]
        from urllib.parse import unquote

        return fs.LocalFileSystem(), unquote(local)
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    if uri.startswith(("s3a://", "s3n://")):
        uri = "s3://" + uri.split("://", 1)[1]
    return fs.FileSystem.from_uri(uri)


def base_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _null_counts(meta) -> tuple[list[str], list[str]]:
    """Columns a Parquet footer counts NULLs in, and those it has no count for."""
    found, uncounted = set(), set()
    for group in (meta.row_group(i) for i in range(meta.num_row_groups)):
        for column in (group.column(i) for i in range(group.num_columns)):
            name, stats = column.path_in_schema, column.statistics
            if "." in name:  # a part of a nested column tells nothing about the whole
                uncounted |= {name, name.split(".")[0]}
            elif stats is None or not stats.has_null_count:
                uncounted.add(name)
            elif stats.null_count:
                found.add(name)
    return sorted(found), sorted(uncounted - found)


def _read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow as pa
    import pyarrow.parquet as pq

    for pdf in batches:
        rows = []
        for path in pdf["path"]:
            filesystem, inner = filesystem_of(path)
            with filesystem.open_input_file(inner) as handle:
                meta = pq.ParquetFile(handle).metadata
                schema = meta.schema.to_arrow_schema().remove_metadata()
            nulls = [f.name for f in schema if pa.types.is_null(f.type)]
            text = ";".join(f"{f.name}:{f.type}" for f in schema)
            rows.append((path, base_name(path), meta.num_rows, text, nulls, *_null_counts(meta)))
        names = ["path", "file_name", "num_rows", "schema_text", "null_columns", "with_nulls", "uncounted"]
        yield pd.DataFrame(rows, columns=names)


def parquet_footers(spark: SparkSession, listing: DataFrame) -> DataFrame:
    """One row per Parquet file: row count, schema text, null-typed columns and where NULLs are.

    Footers are read on executors; the listing is spread over tasks so a
    collection of thousands of files is inspected in parallel.
    """
    n = max(1, spark.sparkContext.defaultParallelism)
    return listing.select("path").repartition(n).mapInPandas(_read_footers, FOOTER_SCHEMA)


def columns_with_nulls(spark: SparkSession, path: str) -> dict[str, bool]:
    """Whether each column (in lower case) of the Parquet table at ``path`` holds a NULL, as far as all footers tell.

    A column that some file of the table lacks is NULL there. Columns without counts are left out.
    """
    state = lambda c: F.when(F.array_contains("with_nulls", c), 2).when(F.array_contains("uncounted", c), 1).otherwise(0)
    entry = lambda c: F.struct(F.lower(c).alias("name"), state(c).alias("state"))
    # One entry more, without a name, counts the files.
    names = F.concat(F.regexp_extract_all("schema_text", F.lit("(?:^|;)([^:;]+):"), 1), F.array(F.lit("")))
    footers = parquet_footers(spark, list_files(spark, path)).where("num_rows > 0")
    told = footers.select(F.inline(F.transform(names, entry))).groupBy("name").agg(F.max("state"), F.count("*")).collect()
    told = {name: (state, files) for name, state, files in told}
    _, total = told.pop("", (0, 0))
    lacking = lambda files: files < total
    return {c: lacking(files) or state == 2 for c, (state, files) in told.items() if lacking(files) or state != 1}


def sha256_of(filesystem, path: str, out=None) -> tuple[int, str]:
    """Size and SHA-256 of a file, which is also written to ``out`` if given."""
    digest, size = hashlib.sha256(), 0
    with filesystem.open_input_stream(path) as source:
        while chunk := source.read(CHUNK):
            digest.update(chunk)
            size += len(chunk)
            if out is not None:
                out.write(chunk)
    return size, digest.hexdigest()


def _placer(dest: str, run_id: str):
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dest_fs, dest_root = filesystem_of(dest)
        for pdf in batches:
            out = []
            for path, name, move in zip(pdf["path"], pdf["file_name"], pdf["move"]):
                target = f"{dest_root.rstrip('/')}/{name}"
                partial = f"{dest_root.rstrip('/')}/_copying-{run_id}-{TaskContext.get().taskAttemptId()}-{name}"
                source_fs, source = filesystem_of(path)
                try:
                    if move:
                        if exists(path):  # else an earlier attempt of this task has moved it
                            dest_fs.move(source, target)
                        size, digest = sha256_of(dest_fs, target)
                    else:
                        with dest_fs.open_output_stream(partial) as copy:
                            size, digest = sha256_of(source_fs, source, copy)
                        dest_fs.move(partial, target)
                    out.append((path, name, size, digest, "copied"))
                except Exception as exc:  # a failed copy is reported, the others proceed
                    out.append((path, name, None, None, f"failed: {type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["path", "file_name", "size_bytes", "sha256", "status"])

    return place


def copy_files(spark: SparkSession, listing: DataFrame, dest: str) -> DataFrame:
    """Copy each listed file byte for byte into ``dest``, under its own name or the listing's ``file_name``.

    Each copy goes to a temporary name first and is renamed when complete, so
    a file appears whole or not at all; files whose listing says ``move`` are themselves renamed. Files
    that share a name are refused rather than copied over each other. Returns one status row per
    file, with a checksum of what was read; call an action once on it (it is the copy).
    """
    if "move" not in listing.columns:
        listing = listing.withColumn("move", F.lit(False))
    if "file_name" not in listing.columns:
        listing = listing.withColumn("file_name", F.regexp_extract("path", r"([^/]+)$", 1))
    clashes = listing.groupBy("file_name").count().where(F.col("count") > 1).limit(5).collect()
    if clashes:
        raise ValueError(f"files share a name and would overwrite each other: {[r['file_name'] for r in clashes]}")
    dest_fs, dest_root = filesystem_of(dest)
    dest_fs.create_dir(dest_root, recursive=True)
    n = max(1, spark.sparkContext.defaultParallelism)
    rows = listing.select("path", "file_name", "move").repartition(n)
    return rows.mapInPandas(_placer(dest, uuid.uuid4().hex[:12]), COPY_SCHEMA)


def altered_files(copies: DataFrame, folder: str) -> DataFrame:
    """The copies (``file_name``, ``sha256``) that are no longer in ``folder`` as they were made."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = filesystem_of(folder)
        for pdf in batches:
            same = []
            for name, expected in zip(pdf["file_name"], pdf["sha256"]):
                path = f"{root.rstrip('/')}/{name}"
                same.append(exists(path) and sha256_of(filesystem, path)[1] == expected)
            yield pdf[[not s for s in same]]

    n = max(1, copies.sparkSession.sparkContext.defaultParallelism)
    return copies.select("file_name", "sha256").repartition(n).mapInPandas(compare, "file_name string, sha256 string")


def fresh_directory(root: str, label: str) -> str:
    """A new, empty directory under ``root`` private to one run."""
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    filesystem, inner = filesystem_of(path)
    filesystem.create_dir(inner, recursive=True)
    return path


def local_path(uri: str) -> str:
    """Plain path for a ``file:`` URI, unchanged otherwise."""
    if uri.startswith("file:"):
        return filesystem_of(uri)[1]
    return uri


def exists(uri: str) -> bool:
    from pyarrow import fs

    filesystem, inner = filesystem_of(uri)
    return filesystem.get_file_info(inner).type != fs.FileType.NotFound


def child_folders(uri: str) -> list[str]:
    """Names of the folders directly under ``uri`` (empty when it does not exist)."""
    from pyarrow import fs

    filesystem, inner = filesystem_of(uri)
    if filesystem.get_file_info(inner).type != fs.FileType.Directory:
        return []
    infos = filesystem.get_file_info(fs.FileSelector(inner, recursive=False))
    return sorted(i.base_name for i in infos if i.type == fs.FileType.Directory)


def child_files(uri: str) -> list[str]:
    """Names of the files directly under ``uri``, in order (empty when it does not exist)."""
    from pyarrow import fs

    filesystem, inner = filesystem_of(uri)
    infos = filesystem.get_file_info(fs.FileSelector(inner, recursive=False, allow_not_found=True))
    return sorted(i.base_name for i in infos if i.type == fs.FileType.File)


def read_text(uri: str) -> str:
    filesystem, inner = filesystem_of(uri)
    with filesystem.open_input_stream(inner) as handle:
        return handle.read().decode()


def write_text(uri: str, text: str) -> None:
    """Write a small new file that appears whole or not at all."""
    filesystem, inner = filesystem_of(uri)
    folder, name = inner.rsplit("/", 1)
    filesystem.create_dir(folder, recursive=True)
    partial = f"{folder}/_writing-{uuid.uuid4().hex[:12]}-{name}"
    with filesystem.open_output_stream(partial) as handle:
        handle.write(text.encode())
    filesystem.move(partial, inner)


def remove_folder(uri: str) -> None:
    """Delete a folder and its contents; callers pass only folders they made in the same run."""
    filesystem, inner = filesystem_of(uri)
    filesystem.delete_dir(inner)


def join_path(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


__all__ = [
    "altered_files",
    "base_name",
    "child_files",
    "child_folders",
    "columns_with_nulls",
    "filesystem_of",
    "copy_files",
    "exists",
    "fresh_directory",
    "join_path",
    "remove_folder",
    "list_files",
    "local_path",
    "parquet_footers",
    "read_text",
    "write_text",
]
