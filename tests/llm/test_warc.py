"""Hash trees find exactly the records that were damaged. The damage is made up for the test."""

import re

from pyspark.sql import functions as F

from cairn.llm.warc import archive_files, as_records, damaged_records, write_tree
from cairn.session import scratch_path


def test_records_lie_end_to_end(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "é" * i) for i in range(40)] + [(None, None, None), (3, "http://x/3", "é" * 3)], "page_id long, url string, html string")
    by_file = {}
    for row in as_records(pages, 3).orderBy("file", "offset").collect():
        assert row.offset == by_file.get(row.file, 0)
        by_file[row.file] = row.offset + len(row.record)
        head, body = bytes(row.record).split(b"\r\n\r\n", 1)
        assert head.startswith(b"WARC/1.1\r\n") and re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", head) and int(head.rsplit(b": ", 1)[1]) == len(body) - 4
    assert len(by_file) == 3


def test_records_bear_the_time_of_capture_and_files_follow_the_bytes(spark):
    pages = spark.createDataFrame([(1, "http://x/1", "page" * 100)], "page_id long, url string, html string")
    row = as_records(pages, 1, F.timestamp_seconds(F.lit(86400 + 3661))).first()
    assert b"\r\nWARC-Date: 1970-01-02T01:01:01Z\r\n" in bytes(row.record)
    assert archive_files(pages) == archive_files(pages.limit(0)) == 64 and archive_files(pages, file_bytes=4) == 100


def test_damage_is_found(spark):
    records = spark.range(3000).select((F.col("id") % 3).alias("file"), (F.col("id") * 300_000).alias("offset"), F.encode(F.col("id").cast("string"), "utf-8").alias("record"))
    changed = records.withColumn("record", F.when(F.col("offset") % 7_000_000 == 0, F.lit(b"rot")).otherwise(F.col("record")))
    replica = changed.where("offset % 11000000 != 0").union(records.limit(1).select("file", F.lit(5).cast("bigint"), "record"))
    paths = [scratch_path(spark, "tree") for _ in range(4)]
    for path, side in zip(paths, (records, replica, records.repartition(7), records.limit(0))):
        write_tree(side, path)
    found = {(r.file, r.offset): r.state for r in damaged_records(spark, *paths[:2]).collect()}
    expected = {(i % 3, i * 300_000): "missing" if i * 300_000 % 11_000_000 == 0 else "changed" for i in range(3000)
                if i * 300_000 % 11_000_000 == 0 or i * 300_000 % 7_000_000 == 0}
    assert found == expected | {(0, 5): "extra"}
    assert damaged_records(spark, paths[0], paths[2]).count() == 0
    assert damaged_records(spark, paths[3], paths[0]).where("state = 'extra'").count() == 3000
