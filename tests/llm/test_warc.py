import glob
import gzip
import os
import random

import pytest

from sigframe.llm import warc
from sigframe.sources.sinks import new_work_dir

SCHEMA = "page_id long, url string, html string, digest string"


def archive(spark, rows, **options):
    path = new_work_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA), path, **options)
    return path


def test_round_trip_with_revisits(spark):
    long = "ä<p>" * 100_000
    rows = [(5, "http://a.example/?q=ü x", "same"), (2, None, "same"), (9, "u", None), (4, "u", ""), (7, "u", long)]
    found = {r.page_id: r for r in warc.read_archives(spark, archive(spark, rows), with_payload=True).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        2: ("response", None), 5: ("revisit", 2), 4: ("response", None), 9: ("revisit", 4), 7: ("response", None)}
    assert all(r.intact for r in found.values())
    assert bytes(found[7].payload).decode() == long and found[5].payload_bytes == 4 and found[5].payload is None
    assert found[5].url == rows[0][1] and found[2].url is None


def test_short_payloads_are_never_revisits(spark):
    found = warc.read_archives(spark, archive(spark, [(1, "u", "same"), (2, "u", "same")], revisit_from_bytes=5))
    assert {r.record_type for r in found.collect()} == {"response"}


def test_empty_table_and_null_ids(spark):
    assert warc.read_archives(spark, archive(spark, [(None, None, "a"), (None, None, "a")])).count() == 2


def test_files_are_plain_gzip(spark):
    path = archive(spark, [(1, "u", "text")]).removeprefix("file:")
    content = b"".join(gzip.open(f).read() for f in sorted(glob.glob(f"{path}/part-*")))
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response") and content.endswith(b"text\r\n\r\n")


def test_archives_are_limited_by_bytes(spark):
    rng = random.Random(4)
    # Texts that hardly compress, one of them many times longer than the share of a row.
    rows = [(i, "u", rng.randbytes(40_000 if i == 50 else 1_000).hex()) for i in range(300)]
    pages = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).coalesce(1)
    path = new_work_dir(spark, "warc-limits")
    warc.write_archives(pages, path, archive_bytes=64_000)
    sizes = sorted(os.path.getsize(f) for f in glob.glob(f"{path.removeprefix('file:')}/part-*"))
    assert len(sizes) > 4 and sizes[-2] <= 64_000 and sizes[-1] <= 64_000 + 50_000
    found = warc.read_archives(spark, path, with_payload=True).collect()
    assert sorted((r.page_id, bytes(r.payload).decode()) for r in found) == [(i, text) for i, _, text in rows]


def test_damage_is_noticed():
    record = warc.record(1, "u", b"payload", None, False, "2024-01-01T00:00:00Z")
    assert warc.read_record(record)["intact"]
    assert not warc.read_record(record.replace(b"payload", b"pAyload"))["intact"]
    assert list(warc.members(gzip.compress(record) * 2)) == [record, record]
    with pytest.raises(ValueError):
        list(warc.members(gzip.compress(record)[:-9]))
