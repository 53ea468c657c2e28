"""Archives: round trips with ranges of every size, gzip's own view of the files, odd pages."""

from __future__ import annotations

import gzip
import hashlib
import io
import random

import pytest

from tarmac.llm.warc import (MAGIC, _open_folder, _record, first_member, members, page_number, parse_record,
                             read_archives, write_archives)

SCHEMA = "page_id long, url string, html string"


def _pages():
    rng = random.Random(3)
    letters = "abcdefgh <>\r\n\x1fäö漢"
    texts = ["".join(rng.choices(letters, k=n)) for n in (0, 5, 999, 1000, 3000, 70_000)]
    rows = [(i, f"https://example.org/{i}", rng.choice(texts)) for i in range(120)]
    return rows + [(120, None, None), (121, "bad\r\nWARC-Type: x", texts[4]), (5, "again", texts[4])]


def _expected(pages):
    latest, rows = {}, []
    for page, _, html in pages:
        latest[html] = max(page, latest.get(html, page))
    for page, _, html in pages:
        data = (html or "").encode()
        original = latest[html] if len(data) >= 1000 and latest[html] != page else None
        rows.append((page, len(data), hashlib.sha1(data).hexdigest(),
                     "response" if original is None else "revisit", original))
    return sorted(rows, key=str)


@pytest.mark.parametrize("range_bytes", [700, 5000, 1 << 25])
def test_round_trip(spark, tmp_path, range_bytes):
    pages = _pages()
    files = write_archives(spark.createDataFrame(pages, SCHEMA).repartition(4), str(tmp_path / "a"),
                           file_bytes=20_000)
    found = read_archives(files, range_bytes).withColumn("page", page_number("record_id")).collect()
    assert sorted(((r.page, r.payload_bytes, r.payload_digest, r.record_type,
                    int(r.refers_to[10:-1]) if r.refers_to else None) for r in found), key=str) == _expected(pages)
    texts = {p: (h or "").encode() for p, _, h in pages if p != 5}
    assert all(bytes(r.payload) == texts[r.page] for r in found if r.payload is not None and r.page != 5)
    assert [r.target_uri for r in found if r.page == 121] == ["bad%0D%0AWARC-Type:%20x"]
    whole = b"".join(gzip.decompress(open(f.path, "rb").read()) for f in files.collect())
    assert whole.count(b"WARC/1.1\r\n") == len(pages) == sum(f.records for f in files.collect())


def test_members_are_owned_by_the_range_they_start_in():
    digest = hashlib.sha1(b"x").hexdigest()
    parts = [_record(i, "u", b"x" * i, digest, None, "2024-01-01T00:00:00Z") for i in range(1, 30)]
    # Bytes that look like a member but hold no record: made up to mislead the search.
    data = MAGIC + b"\0\0" + gzip.compress(b"WARC is not here") + b"".join(parts)
    file = io.BytesIO(data)
    for size in (1, 37, 1000, len(data)):
        found = []
        for start in range(0, len(data), size):
            first = first_member(file, start, start + size)
            if first is not None:
                found += [parse_record(m)[5] for m in members(file, first, start + size)]
        assert found == list(range(1, 30))
    with pytest.raises(ValueError):
        list(members(io.BytesIO(parts[0][:-9]), 0, 100))


def test_no_pages(spark, tmp_path):
    files = write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "a"))
    assert files.count() == 0 and read_archives(files).count() == 0


def test_folders_by_uri(tmp_path):
    assert _open_folder(f"file:{tmp_path}")[1] == _open_folder(f"file://{tmp_path}")[1] == str(tmp_path)
