"""Derivatives of web captures: metadata and plain-text records linked to their response records.

Every response yields two records.  The conversion record holds the page's plain
text; the metadata record holds the title, the response's HTTP headers and its
digest.  Both name their source in WARC-Refers-To, keep its address and date, and
carry SHA-1 digests of their own blocks.  Record ids follow from the source's id
and the record's type, so a repeated run writes the same ids.

A response without a payload (NULL or empty) gets a metadata record and an empty
conversion record.  Repeated responses get repeated records.
"""

from __future__ import annotations

import gzip
import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import free_names
from tessera.llm.storage import WholeFile

# A head ends where the body's first text or element stands, whether or not it has an end tag.  So only those of its
# elements that hold text are taken out, each by itself.
_UNSEEN = r"(?is)<(script|style|noscript|template|title)(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
_BREAKS = (r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|blockquote|pre|hr|title)"
           r"\b[^>]*+>")
_TAGS = r"<[/!?a-zA-Z][^>]*+>"
_REFERENCES = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z][a-zA-Z0-9]{1,31};?)"
# White space written as a reference is a space like any other, also the one that does not break.
_SPACES = dict.fromkeys(map(ord, "\t\n\x0b\f\r\xa0"), " ")
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _character(found: re.Match) -> str:
    """The text that a character reference stands for; none for a tag."""
    if found[0][0] == "<":
        return ""
    try:
        return html.unescape(found[0]).translate(_SPACES)
    except ValueError:  # a number of thousands of digits
        return "\ufffd"


def _resolved(text: Column, pattern: str = _REFERENCES) -> Column:
    """``text`` with all character references of HTML resolved in one pass, so none arises from another's result."""
    def resolve(texts: pa.Array) -> pa.Array:
        found = re.compile(pattern)
        return pa.array([None if t is None else found.sub(_character, t) for t in texts.to_pylist()], pa.string())

    return F.arrow_udf(resolve, "string")(text)


def plain_text(page: Column) -> Column:
    """The visible text of a page: block elements end lines, white space is made single."""
    text = F.regexp_replace(page, _UNSEEN, " ")
    text = F.regexp_replace(F.regexp_replace(text, r"\s+", " "), _BREAKS, "\n")
    text = _resolved(text, f"{_TAGS}|{_REFERENCES}")
    return F.btrim(F.regexp_replace(text, r" *\n[ \n]*", "\n"), F.lit(" \n"))


def digest(content: Column) -> Column:
    """A labelled SHA-1 in base 32, as WARC files write it."""
    def written(sha1: Column) -> Column:
        number = lambda i: F.conv(F.substring(sha1, i * 5 + 1, F.lit(5)), 16, 10).cast("int")
        letter = lambda i, shift: F.substring(
            F.lit(_BASE32), F.shiftright(number(i), shift).bitwiseAND(F.lit(31)) + 1, F.lit(1))
        return F.array_join(F.transform(
            F.sequence(F.lit(0), F.lit(7)), lambda i: F.concat(*[letter(i, s) for s in (15, 10, 5, 0)])), "")

    # The array's one entry is hashed once, not again for every letter.
    return F.concat(F.lit("sha1:"), F.element_at(F.transform(F.array(F.sha1(content)), written), 1))


def _record_id(source: Column, kind: str) -> Column:
    h = F.md5(F.concat_ws("|", source, F.lit(kind)))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[
        F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records per response, with all columns of ``responses`` but the payload.

    ``responses`` has record_id, target_uri, date (text), http_headers (text),
    payload_digest and payload (HTML).  Added columns: warc_type, warc_record_id,
    refers_to, content_type, content, block_digest and content_length (bytes).
    """
    payload = F.coalesce(F.col("payload").cast("string"), F.lit(""))
    title = F.btrim(F.regexp_replace(F.regexp_extract(payload, r"(?is)<title\b[^>]*+>(.*?)</title", 1), r"\s+", " "))
    # Header lines stay as they came, each marked as the source's own.
    headers = F.nullif(F.btrim("http_headers"), F.lit(""))
    headers = F.coalesce(F.concat(F.regexp_replace(headers, r"(?m)^", "source-http: "), F.lit("\r\n")), F.lit(""))
    fields = F.concat(F.lit("title: "), _resolved(title), F.lit("\r\nsource-payload-digest: "),
                      F.coalesce("payload_digest", F.lit("")), F.lit("\r\n"), headers)
    kinds = F.array(
        F.struct(F.lit("metadata").alias("warc_type"), _record_id(F.col("record_id"), "metadata").alias("warc_record_id"),
                 F.lit("application/warc-fields").alias("content_type"), fields.alias("content")),
        F.struct(F.lit("conversion").alias("warc_type"), _record_id(F.col("record_id"), "conversion").alias("warc_record_id"),
                 F.lit("text/plain").alias("content_type"), plain_text(payload).alias("content")))
    made = ("warc_type", "warc_record_id", "content_type", "content", "refers_to", "block_digest", "content_length")
    kept = [c for c in responses.columns if c != "payload" and c not in made]
    record, = free_names(responses, "made")
    return responses.select(*kept, F.explode(kinds).alias(record)).select(*kept, f"{record}.*").withColumns({
        "refers_to": F.col("record_id"), "block_digest": digest(F.col("content")),
        "content_length": F.octet_length("content").cast("long")})


def record_header(records: DataFrame) -> Column:
    """The WARC header of each record, up to and including the empty line."""
    fields = [("WARC-Type", "warc_type"), ("WARC-Record-ID", "warc_record_id"), ("WARC-Refers-To", "refers_to"),
              ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"), ("WARC-Block-Digest", "block_digest"),
              ("Content-Type", "content_type"), ("Content-Length", "content_length")]
    lines = [F.concat(F.lit(f"{name}: "), records[column].cast("string")) for name, column in fields]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.0"), *lines), F.lit("\r\n\r\n"))


def write_warc(records: DataFrame, folder: str) -> DataFrame:
    """Write records as .warc.gz files, each record compressed on its own; returns path and n_records."""
    def write(batches):
        from pyspark import TaskContext

        path, n = f"{folder}/derived-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with WholeFile(path) as stream:
            for batch in batches:
                for header, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    stream.write(gzip.compress(header.encode() + content.encode() + b"\r\n\r\n", 4, mtime=0))
                    n += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    return records.select(record_header(records).alias("header"), "content").mapInArrow(write, "path string, n_records long")
