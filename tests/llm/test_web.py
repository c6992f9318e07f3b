"""URL rules and WARC archives; all pages are made up."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from stakelens.llm import url_filters, warc


def test_url_rules(spark):
    cases = [
        (1, "http://Shop.Example.NET/en/1?x", "shop.example.net", "/en/1", "example.net/en/", "allow", None),
        (2, "https://example.net/EN/", "example.net", "/EN/", "net/", "block", None),
        (3, "https://notexample.com/de/", "notexample.com", "/de/", None, "allow", None),
        (4, "https://a.example.com/de/?q", "a.example.com", "/de/", "example.com/de/", "block", None),
        (5, "https://cheap-pills.example.com/fr/", "cheap-pills.example.com", "/fr/", None, "block", "pills"),
        (6, "https://pillsbury.example.com", "pillsbury.example.com", "", None, "allow", None),
        (7, None, "", "", None, "allow", None), (8, "no address", "", "", None, "allow", None), (9, "", "", "", None, "allow", None),
        (9, "", "", "", None, "allow", None), (None, "x://h.org#f", "h.org", "", None, "allow", None)]
    urls = spark.createDataFrame([(*case[:2], "x", "y") for case in cases], "page_id long, url string, host string, rank string")
    judge = lambda rows: url_filters.judge_urls(rows, url_filters.default_rules(spark))
    rows = judge(urls).collect()
    key = lambda row: str(row)
    assert sorted(map(tuple, rows), key=key) == sorted([(case[0], *case[2:]) for case in cases], key=key)
    assert judge(urls.limit(0)).collect() == []


def test_a_large_table_of_rules(spark, monkeypatch):
    """Made-up hosts, judged by 100,000 rules of which the longest that fits decides, whether the rules are broadcast or not."""
    sites = spark.range(100_000).selectExpr(
        "concat('host', id div 2, '.example', id % 3, '.org', if(id % 2 = 0, '', concat('/a', id % 5))) as site", "if(id % 4 < 2, 'block', 'allow') as verdict")
    rules = [(row.site, row.verdict) for row in sites.collect()]
    by_host = {}
    for site, verdict in rules:
        by_host.setdefault(site.partition("/")[0], []).append((site, verdict))
    urls = [(i, f"http://www.host{i * 37 % 60_000}.example{i % 3}.org/a{i % 5}b/x") for i in range(3000)]
    want = {}
    for i, url in urls:
        host, slash, path = url[11:].partition("/")
        fit = [(len(site), site, verdict) for site, verdict in by_host.get(host, []) if (slash + path).startswith(site[len(host):])]
        want[i] = max(fit)[1:] if fit else (None, "allow")
    table = spark.createDataFrame(urls, "page_id long, url string")
    for most in (url_filters.BROADCAST_RULES, 10):
        monkeypatch.setattr(url_filters, "BROADCAST_RULES", most)
        found = url_filters.judge_urls(table, url_filters.site_rules(sites)).collect()
        assert {row.page_id: (row["rule"], row.verdict) for row in found} == want
    assert len({rule for rule, _ in want.values()}) > 500
    odd = spark.createDataFrame([("a.b", "block"), (r"x\Ey.org/q\E.", "block"), ("\u00e9/", "block")], "site string, verdict string")
    pages = spark.createDataFrame([(1, "u://a.b"), (2, "u://axb"), (3, "u://a.bc/"), (4, r"u://x\ey.org/q\E.z"), (5, "u://z.a.b/c")], "page_id long, url string")
    assert {row.page_id for row in url_filters.judge_urls(pages, url_filters.site_rules(odd)).where("verdict = 'block'").collect()} == {1, 5}


def test_archives(spark, tmp_path):
    pages = [(1, "http://a/ä b", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "u", None), (4, "u", ""), (5, "u\r\nWARC-Type: x", "ü" * 300_000), (5, "v", "other"), (None, "w", "<p>one</p>"), (None, "w", "alone")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = warc.archive_table(table, str(tmp_path / "archives")).collect()
    digest = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    twins = {(1, "<p>one</p>"): 2, (None, "<p>one</p>"): 2, (3, None): 4}
    assert sorted(map(tuple, rows), key=str) == sorted([(i, len((html or "").encode()), digest(html), "revisit" if (i, html) in twins else "response",
                                                       twins.get((i, html))) for i, _, html in pages], key=str)
    assert warc.archive_table(table.limit(0), str(tmp_path / "none")).collect() == []


def test_damaged_archives_are_refused(tmp_path):
    archive = warc.Archive(str(tmp_path), [b"payload"])
    archive.add(warc.record_bytes("1", "u", b"payload", None))
    archive.file.close()
    data = open(archive.uri, "rb").read()
    assert [record["payload"] for record in warc.read_records(io.BytesIO(data))] == [b"payload"]
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(io.BytesIO(data[:-5])))
    with pytest.raises(ValueError, match="dictionary"):
        list(warc.read_records(io.BytesIO(struct.pack("<II", 1, 0) + data[8:])))
    with pytest.raises(ValueError, match="bytes, but"):
        warc.parse_record(warc.record_bytes("1", "u", b"payload", None).replace(b"payload", b"pay"))


def test_archives_of_other_writers():
    """Made-up records with a trained dictionary, plain and compressed, and with headers that writers may leave out."""
    body = b"<p>" + b"river stone " * 40
    block = b"HTTP/1.1 200 OK\r\nServer: \xe9\r\n\r\n" + body
    record = lambda kind, content, extra=b"": (b"WARC/1.0\r\nWARC-Type: " + kind + b"\r\nWARC-Record-ID: <urn:uuid:1>\r\n" + extra +
                                              b"Content-Length: %d\r\n\r\n" % len(content) + content + b"\r\n\r\n")
    records = [record(b"warcinfo", b"software: x"), record(b"response", block, b"Content-Type: application/http; msgtype=response\r\n"),
               record(b"resource", body, b"Content-Type: text/html\r\n"), record(b"request", b"GET / HTTP/1.1\r\n\r\n", b"Content-Type: application/http\r\n")]
    samples = [record(b"response", bytes([65 + i % 26]) * 50 + body[i % 90:]) for i in range(300)]
    trained = zstandard.train_dictionary(2048, samples)
    encoder = zstandard.ZstdCompressor(dict_data=trained)
    for carried in (trained.as_bytes(), zstandard.compress(trained.as_bytes())):
        archive = struct.pack("<II", warc.DICTIONARY_FRAME, len(carried)) + carried + b"".join(map(encoder.compress, records))
        found = list(warc.read_records(io.BytesIO(archive)))
        assert [(row["record_type"], row["payload"]) for row in found] == [
            ("warcinfo", b"software: x"), ("response", body), ("resource", body), ("request", b"GET / HTTP/1.1\r\n\r\n")]
