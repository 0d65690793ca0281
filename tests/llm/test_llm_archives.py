import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo

from quotaflow.llm import archives
from quotaflow.llm.storage import new_folder

BODIES = [b"", b"", b"<html>\r\n\r\nWARC/1.1\r\n</html>", bytes(range(256)), None, b"same", b"same", b"same"]


def written(spark, **options):
    archives.register(spark)
    rows = [(i, f"urn:x:{i}", None if i == 3 else f"http://a.example/{i} b\n", body, "old") for i, body in enumerate(BODIES)]
    records = spark.createDataFrame(rows, "n long, record_id string, target_uri string, payload binary, refers_to string")
    folder = new_folder(spark, "test-archives")
    marked = archives.mark_revisits(records, newest="n", min_bytes=1).drop("n")
    marked.write.format("warc").options(**options).mode("append").save(folder)
    return folder


def test_round_trip(spark):
    folder = written(spark, maxFileBytes="300")
    rows = {r["record_id"]: r for r in spark.read.format("warc").load(folder).collect()}
    assert len(rows) == len(BODIES)
    for i, body in enumerate(BODIES):
        row, body = rows[f"urn:x:{i}"], body or b""
        revisit = i in (5, 6)
        assert row["record_type"] == ("revisit" if revisit else "response")
        assert row["refers_to"] == ("urn:x:7" if revisit else None)
        assert row["payload"] == (None if revisit else body)
        assert row["payload_length"] == len(body)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert row["target_uri"] == (None if i == 3 else f"http://a.example/{i}%20b%0A")


def test_filters_reach_the_reader(spark):
    found = spark.read.format("warc").schema("record_id string, record_type string").load(written(spark))
    revisits = found.where((F.col("record_type") == "revisit") & F.col("record_id").startswith("urn:x:6"))
    assert [r["record_id"] for r in revisits.collect()] == ["urn:x:6"]
    assert "Filter" not in revisits._jdf.queryExecution().executedPlan().toString().replace("RuntimeFilters", "")
    assert found.where(F.col("record_type") != "revisit").count() == 6


def test_unwanted_payloads_are_skipped():
    class Counting(io.BytesIO):
        taken = 0

        def read(self, *size):
            data = super().read(*size)
            self.taken += len(data)
            return data

    record = archives.format_record({"record_type": "response", "record_id": "a", "payload": b"x" * 10_000})
    stream = Counting(record * 3)
    rows = list(archives.parse_records(stream, ["record_id", "payload_length"]))
    assert rows == [{"record_id": "a", "payload_length": 10_000}] * 3
    assert stream.taken == 0


def test_packed_payloads_are_jumped_over():
    payload = random.Random(1).randbytes(3_000_000)
    packed = b"".join(
        archives.gzip_member(archives.format_record({"record_type": kind, "record_id": kind, "payload": payload}), 1) for kind in ("a", "b", "c")
    )
    assert gzip.decompress(packed).count(b"WARC/1.1") == 3

    class Counting(io.BytesIO):
        taken = 0

        def read(self, *size):
            data = super().read(*size)
            self.taken += len(data)
            return data

    raw, found = Counting(packed), []
    for stream, single in archives.open_records(raw, packed=True):
        found += archives.parse_records(stream, ["record_id"], [EqualTo(("record_type",), "c")], single)
    assert found == [{"record_id": "c"}]
    assert raw.taken < len(packed) / 4


def test_archives_from_elsewhere_are_read_and_stay(spark):
    archives.register(spark)
    folder = Path(new_folder(spark, "test-archives").removeprefix("file:"))
    (folder / "more").mkdir(parents=True)
    record = lambda name: archives.format_record({"record_type": "response", "record_id": name, "payload": name.encode()})
    (folder / "plain.warc").write_bytes(record("a") + record("b"))
    # Other writers give no sizes.
    (folder / "more" / "packed.warc.gz").write_bytes(gzip.compress(record("c")) + gzip.compress(record("d")))
    (folder / f"{'0' * 32}.warc.gz").write_bytes(b"left from a job that failed")
    ids = lambda: sorted(r["record_id"] for r in spark.read.format("warc").schema("record_id string, payload binary").load(str(folder)).collect())
    one = spark.createDataFrame([("e", "response", b"e")], "record_id string, record_type string, payload binary")
    for known in ("abcde", "abcdee"):
        one.write.format("warc").mode("append").save(str(folder))
        assert ids() == list(known)


def test_no_records(spark):
    archives.register(spark)
    empty = spark.createDataFrame([], "n long, record_id string, payload binary")
    folder = new_folder(spark, "test-archives")
    archives.mark_revisits(empty, newest="n").drop("n").write.format("warc").mode("append").save(folder)
    assert spark.read.format("warc").load(folder).count() == 0
