import base64
import gzip
import hashlib
import io

import pytest

from talentflow.llm import warc
from talentflow.sources.workspace import scratch_path

# Made-up pages for the tests.
PAGES = [(1, "http://a.example/", "same"), (2, "http://b.example/ä?x=1\n", "same"), (3, None, "same"), (4, "u", None),
         (5, "u", ""), (6, "u", "é" * 300_000), (7, "u", "WARC/1.1\r\n\r\n\x1f\x08")]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, record_type string")


def test_round_trip(spark, pages):
    folder = scratch_path(spark, "warc-test")
    archives = warc.write_archives(pages, folder)
    listed = warc.archives_in(spark, folder)
    assert {r["size"] for r in listed.collect()} == {r["size"] for r in archives.collect()}
    for source, step in ((archives, warc.RANGE_BYTES), (listed, 37)):
        found = {int(r.key): r for r in warc.read_archives(source, range_bytes=step)
                 .select(warc.record_key("record_id").alias("key"), "*").collect()}
        assert len(found) == len(PAGES)
        for key, _, html in PAGES:
            payload, row = (html or "").encode(), found[key]
            assert row.payload_bytes == len(payload)
            assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert row.payload is None if row.record_type == "revisit" else bytes(row.payload) == payload
        revisits = {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"}
        assert revisits == {1: "urn:record:3", 2: "urn:record:3", 4: "urn:record:5"}


def test_short_payloads_are_kept_and_empty_tables(spark, pages):
    archives = warc.write_archives(pages, scratch_path(spark, "warc-test"), least_bytes=1)
    types = {warc_id: kind for warc_id, kind in warc.read_archives(archives, payloads=False)
             .select(warc.record_key("record_id"), "record_type").collect()}
    assert types["4"] == types["5"] == "response" and types["1"] == "revisit"
    none = warc.write_archives(pages.where("false"), scratch_path(spark, "warc-test"))
    assert none.count() == 0 and warc.read_archives(none).count() == 0


def test_false_magic_is_skipped_and_each_record_has_one_owner():
    records = [warc.record_bytes(str(i), None, b"x" * i, warc.payload_digest(b"x" * i), None) for i in range(20)]
    data = b"".join(records[:10]) + warc.MAGIC + b"junk" + gzip.compress(b"no record") + b"".join(records[10:])
    for step in (1, 50, 333, len(data)):
        found = [r for start in range(0, len(data), step)
                 for r in warc.records_in_range(io.BytesIO(data), len(data), start, min(len(data), start + step))]
        assert found == [gzip.decompress(r) for r in records]


def test_repeated_ids_are_records_of_their_own(spark):
    pages = spark.createDataFrame([(1, "u", "a"), (1, "u", "a"), (1, "u", "b"), (2, "u", "b"), (None, "u", "c")],
                                  "page_id long, url string, html string")
    records = warc.read_archives(warc.write_archives(pages, scratch_path(spark, "warc-test")))
    found = sorted((r.record_id[-1], r.record_type, r.payload and bytes(r.payload)) for r in records.collect())
    assert found == [("1", "response", b"a"), ("1", "response", b"a"), ("1", "revisit", None), ("2", "response", b"b")]


def test_spark_paths_are_written_as_arrow_expects_them():
    paths = {"s3a://bucket/a:b": "s3://bucket/a:b", "file:/x/y": "file:///x/y", "file:///x": "file:///x", "/x/y": "/x/y",
             "hdfs://host:8020/x": "hdfs://host:8020/x"}
    assert {path: warc.arrow_uri(path) for path in paths} == paths
