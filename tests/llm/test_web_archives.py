"""Archives made up for the tests."""

import gzip

from promolens.llm import web_archives

V1 = "1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = "2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def answer(payload: bytes) -> bytes:
    return b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n" + payload


def arc(path, about, records, more=""):
    body = f"filedesc://{path.name} 0.0.0.0 19990101000000 text/plain{more} {len(about)}\n{about}".encode()
    for url, date, block in records:
        body += f"\n{url} 192.0.2.7 {date} text/html{more} {len(block)}\n".encode() + block
    path.write_bytes(gzip.compress(body + b"\n"))


def rows(frame):
    return sorted(frame.collect(), key=lambda r: (r["url"] or "", r["date"] or ""))


def test_both_versions_come_back_from_warc(spark, tmp_path):
    old, new = tmp_path / "arc", str(tmp_path / "warc")
    old.mkdir()
    # Payloads that look like the ends and starts of records, and bytes that are no text.
    tricky = b"\n\nhttp://x 1.2.3.4 19990101000000 text/html 5\nhello\r\n\r\nWARC/1.0\r\n\r\n"
    binary = bytes(range(256)) * 3
    arc(old / "a.arc.gz", V1, [("http://a/", "19990102030405", answer(tricky)), ("http://b/ with space", "1999", answer(binary)),
                               ("dns:a", "19990102030405", b"a. 60 IN A 192.0.2.7\n")])
    arc(old / "b.arc.gz", V2, [("http://c/", "20010102030405", answer(tricky)), ("http://d/", "20010102030405", answer(b""))], " 200 - - 0 b.arc")
    web_archives.convert(spark, str(old), new)
    got = rows(web_archives.read_warc(spark, new))
    assert [(r["url"], r["record_type"], r["date"]) for r in got] == [
        ("dns:a", "resource", "1999-01-02T03:04:05Z"), ("http://a/", "response", "1999-01-02T03:04:05Z"),
        ("http://b/ with space", "response", "1999-01-01T00:00:00Z"), ("http://c/", "revisit", "2001-01-02T03:04:05Z"),
        ("http://d/", "response", "2001-01-02T03:04:05Z")]
    by_url = {r["url"]: r for r in got}
    assert bytes(by_url["http://a/"]["payload"]) == tricky and bytes(by_url["http://b/ with space"]["payload"]) == binary
    assert by_url["http://c/"]["refers_to_id"] == by_url["http://a/"]["record_id"]
    assert by_url["http://c/"]["payload_digest"] == by_url["http://a/"]["payload_digest"] and not by_url["http://c/"]["payload"]
    assert all(r["problem"] is None for r in got) and len({r["record_id"] for r in got}) == 5
    # Every record is written as the format asks: a header, an empty line, a block and two line ends.
    text = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").glob("*.gz"))
    assert text.endswith(b"\r\n\r\n") and text.count(b"WARC-Record-ID: <urn:uuid:") == 5


def test_payloads_below_the_limit_are_stored_again(spark, tmp_path):
    old = tmp_path / "arc"
    old.mkdir()
    arc(old / "a.arc.gz", V1, [(f"http://{n}/", "1999", answer(p)) for n, p in enumerate((b"ab", b"ab", b"abcd", b"abcd"))])
    web_archives.convert(spark, str(old), str(tmp_path / "warc"), least_bytes=3)
    assert sorted(r["record_type"] for r in web_archives.read_warc(spark, str(tmp_path / "warc")).collect()) == ["response"] * 3 + ["revisit"]


def test_damaged_archives_are_reported_and_the_rest_is_read(spark, tmp_path):
    old = tmp_path / "arc"
    old.mkdir()
    good = [("http://a/", "1999", answer(b"one")), ("http://b/", "1999", answer(b"two"))]
    arc(old / "a.arc.gz", V1, good)
    whole = gzip.decompress((old / "a.arc.gz").read_bytes())
    (old / "cut.arc.gz").write_bytes(gzip.compress(whole[:-6]))
    (old / "odd.arc.gz").write_bytes(gzip.compress(b"no archive\n"))
    (old / "empty.arc.gz").write_bytes(gzip.compress(b""))
    arc(old / "header.arc.gz", V1, [good[0], ("http://c/", "no-date", answer(b""))])
    got = web_archives.read_arc(spark, str(old)).collect()
    assert sum(r["problem"] is None for r in got) == 4
    assert sorted(r["problem"].split(":")[0] for r in got if r["problem"]) == ["broken off", "no ARC archive", "record 2"]
