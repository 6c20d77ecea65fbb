import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from tessera.llm.warc import derive_records, write_warc

PAGES = [  # made up for these tests
    ("<urn:a>", "http://a.example/", "HTTP/1.1 200 OK\r\nServer: x\r\nVia: y", "sha1:AAAA",
     "<html><head><title>A &amp; B\n page</title><style>p {}</style></head><body><p>One  <b>two</b></p><div>x &lt; y</div>"
     "<!-- no --><script>var a = '<p>';</script><p>end</p></body></html>"),
    ("<urn:b>", "http://b.example/", None, None, None),
    ("<urn:c>", None, "", "sha1:CCCC", "plain ünicode text, 1 < 2"),
    ("<urn:d>", "http://d.example/", "HTTP/1.1 200 OK", "sha1:DDDD", "<p>cut off <script>never closed"),
]
SCHEMA = "record_id string, target_uri string, http_headers string, payload_digest string, payload string"


def responses(spark):
    return spark.createDataFrame(PAGES, SCHEMA).selectExpr("*", "'2024-07-01T00:00:00Z' as date", "'clashes' as content", "1 as mark")


def test_two_linked_records_for_every_response(spark):
    rows = derive_records(responses(spark)).collect()
    assert len(rows) == 2 * len(PAGES) == len({r.warc_record_id for r in rows})
    found = {(r.refers_to, r.warc_type): r for r in rows}
    for source, uri, headers, digest, _ in PAGES:
        for kind in ("metadata", "conversion"):
            row = found[source, kind]
            content = row.content.encode()
            assert row.target_uri == uri and row.mark == 1 and row.content_length == len(content)
            assert row.block_digest == "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()
        lines = found[source, "metadata"].content.split("\r\n")
        assert f"source-payload-digest: {digest or ''}" in lines
        assert [v for v in lines if v.startswith("source-http: ")] == [f"source-http: {v}" for v in (headers or "").split("\r\n") if v]
    assert found["<urn:a>", "metadata"].content.startswith("title: A & B page\r\n")
    assert [found[p[0], "conversion"].content for p in PAGES] == [
        "One two\nx < y\nend", "", "plain ünicode text, 1 < 2", "cut off"]


def contents(spark, page):
    rows = derive_records(responses(spark).limit(1).withColumn("payload", F.lit(page))).collect()
    return {r.warc_type: r.content for r in rows}


def test_all_character_references_are_resolved_once(spark):
    found = contents(spark, "<title>&copy;&#10;&Eacute;t&eacute;</title><p>&copy; 2024 &middot; &euro;5 &#8211; &#x1F600; &hellip;"
                            "<p>&amp;lt; &amp;copy; &#38;amp; &l<b>t; AT&T &unknown; a&nbsp;b&#160;c&#10;d</p>&#" + "9" * 5000 + ";")
    assert found["metadata"].startswith("title: © Été\r\n")
    assert found["conversion"] == "© 2024 · €5 – 😀 …\n&lt; &copy; &amp; &lt; AT&T &unknown; a b c d\n\ufffd"


def test_a_head_without_end_tag_keeps_the_body(spark):
    for page in ("<html><head><title>T</title><body><p>Whole text</p>", "<head><meta name='a'><title>T</title><p>Whole text",
                 "<head><style>p {}</style><title>T</title></head><title-bar>Whole text</title-bar>"):
        found = contents(spark, page)
        assert found["conversion"] == "Whole text" and found["metadata"].startswith("title: T\r\n")


def test_written_files_hold_one_compressed_record_each(spark, tmp_path):
    records = derive_records(responses(spark))
    files = write_warc(records, f"file://{tmp_path}/out").collect()
    assert sum(f.n_records for f in files) == 2 * len(PAGES)
    text = b"".join(gzip.decompress(open(f.path.removeprefix("file://"), "rb").read()) for f in files)
    assert text.count(b"WARC/1.0\r\n") == text.count(b"WARC-Refers-To: <urn:") == 2 * len(PAGES)


def test_empty_table(spark):
    assert derive_records(responses(spark).limit(0)).count() == 0
