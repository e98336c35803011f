"""File listing, footers and byte copies on a small file collection built here."""

import filecmp
import os

import pyarrow as pa
import pyarrow.parquet as pq

from cabspark.sources.files import copy_files, fresh_directory, list_files, parquet_footers


def make_files(folder):
    os.makedirs(os.path.join(folder, "nested"))
    pq.write_table(pa.table({"a": [1, 2, 3]}), os.path.join(folder, "yellow_tripdata_2020-01.parquet"))
    pq.write_table(pa.table({"a": [1.5], "b": pa.array([None], pa.null())}),
                   os.path.join(folder, "nested", "yellow_tripdata_2020-02.parquet"))
    open(os.path.join(folder, "empty.parquet"), "wb").close()
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a trip file")


def test_listing_and_footers(spark, scratch):
    make_files(scratch)
    listing = list_files(spark, scratch)
    names = sorted(os.path.basename(r.path) for r in listing.collect())
    assert names == ["yellow_tripdata_2020-01.parquet", "yellow_tripdata_2020-02.parquet"]
    footers = {r.file_name: r for r in parquet_footers(spark, listing).collect()}
    assert footers["yellow_tripdata_2020-01.parquet"].num_rows == 3
    assert list(footers["yellow_tripdata_2020-02.parquet"].null_columns) == ["b"]
    assert footers["yellow_tripdata_2020-01.parquet"].schema_text != footers["yellow_tripdata_2020-02.parquet"].schema_text


def test_copies_are_whole_and_keep_names(spark, scratch):
    src = os.path.join(scratch, "src")
    make_files(src)
    for _ in range(2):
        dest = fresh_directory(os.path.join(scratch, "staging"), "stage")
        statuses = copy_files(spark, list_files(spark, src), dest).collect()
        assert {r.status for r in statuses} == {"copied"}
        assert sorted(os.listdir(dest)) == ["yellow_tripdata_2020-01.parquet", "yellow_tripdata_2020-02.parquet"]
        assert filecmp.cmp(os.path.join(src, "nested", "yellow_tripdata_2020-02.parquet"),
                           os.path.join(dest, "yellow_tripdata_2020-02.parquet"), shallow=False)


def test_copy_refuses_files_sharing_a_name(spark, scratch):
    import pytest

    src = os.path.join(scratch, "src")
    make_files(src)
    pq.write_table(pa.table({"a": [9]}), os.path.join(src, "nested", "yellow_tripdata_2020-01.parquet"))
    with pytest.raises(ValueError):
        copy_files(spark, list_files(spark, src), os.path.join(scratch, "dest"))
