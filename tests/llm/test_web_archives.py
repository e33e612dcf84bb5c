"""Web archives: round trip, revisits and damage.  The pages are made up for the tests."""

import base64
import hashlib
import io

import pytest

from seqprep.llm.web_archives import ArchiveError, frames, parse_record, payload_digest, read_archives, record_bytes, write_archive, write_archives

PAGES = [(i, f"http://a.example/{i} b\n", f"<p>page é {i % 40}</p>" * (1 + i % 40 * 30)) for i in range(200)] + [
    (-5, None, None), (300, "", ""), (301, "x", ""), (None, "y", "<p>page é 1</p>" * 31), (302, "z", "\r\n\r\nWARC/1.1"), (303, "z", "\x00" * 100_000), (7, "again", "<p>page é 7</p>" * 211)]


@pytest.mark.parametrize("min_bytes", [0, 1000])
def test_round_trip(spark, tmp_path, min_bytes):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, sha1 string")
    got = read_archives(write_archives(pages.repartition(3), str(tmp_path / "a"), min_bytes)).collect()
    want = []
    for page, _, html in PAGES:
        body = (html or "").encode()
        same = [p for p, _, h in PAGES if (h or "").encode() == body and p is not None]
        refers = min(same) if page is not None and page > min(same) and len(body) >= min_bytes else None
        want.append((f"urn:page:{'' if page is None else page}", len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                     "response" if refers is None else "revisit", None if refers is None else f"urn:page:{refers}", body if refers is None else b""))
    rows = [(r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, bytes(r.payload)) for r in got]
    assert sorted(rows, key=repr) == sorted(want, key=repr)


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, str(tmp_path / "a"))).collect() == []


def archive(records):
    out = io.BytesIO()
    write_archive(out, iter(records))
    return out.getvalue()


def test_damage_is_an_error():
    records = [record_bytes(f"urn:page:{i}", None, b"text %d" % i * 50, payload_digest(b"text %d" % i * 50), None) for i in range(500)]
    data = archive(records)
    assert data[:4] == b"\x5D\x2A\x4D\x18"
    assert list(frames(io.BytesIO(data))) == records
    for cut in (6, 100, len(data) // 2, len(data) - 1):
        with pytest.raises(ArchiveError):
            list(frames(io.BytesIO(data[:cut])))
    r = records[0]
    for bad in (r[:-1], r.replace(b"text 0", b"test 0", 1), r.replace(b"WARC/1.1", b"WORC/1.1"), r.replace(b"WARC-Date: ", b"Date: "),
                r.replace(b"Content-Length: ", b"Content-Length: 1"), r + b"x"):
        with pytest.raises(ArchiveError):
            parse_record(bad)
