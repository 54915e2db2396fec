"""Derivative records of web-archive responses.

From every response come a metadata record (title, links, and the source's headers) and a
conversion record (the page as plain text). Both name the response they refer to, keep its
target and date, and carry a digest of their own block and the one of the source's payload."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.texts import slices

COLUMNS = ("record_id", "record_type", "refers_to", "target_uri", "date", "content_type", "block_digest", "source_digest", "block")
GIVEN = ("record_id", "target_uri", "date", "http_header", "text", "payload_digest")
#: Elements whose content is no text of the page; of these, the first two hold no links either.
SILENT = ("script", "style", "noscript", "template", "head")
BLOCKS = frozenset("p div br li ul ol h1 h2 h3 h4 h5 h6 tr table section article nav header footer blockquote pre".split())
NAME = re.compile(r"</?([a-zA-Z][a-zA-Z0-9]*)|<[/!?]")
ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in (*SILENT, "title")}
HREF = re.compile(r"\bhref\s*=\s*", re.I)
BARE = re.compile(r"[^\s>]+")
#: Far beyond any character; Python refuses to read numbers of so many digits.
HUGE_NUMBER = re.compile(r"&#[0-9]{1000,};?")


def derived_records(responses: DataFrame) -> DataFrame:
    """Two rows, ``metadata`` and ``conversion``, for every row of ``responses``, with its
    columns as row and the records' as COLUMNS.

    ``responses`` has record_id, target_uri and date (strings), http_header (status line and
    header fields as received) and text (the decoded payload), and may have payload_digest, the
    digest that the archive gives; where it is null, it is taken from the text. A null payload
    counts as empty and gives empty records; null headers and targets stay null. Records of repeated rows have
    the same identifiers, as these depend on the source's alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            columns = [part[c].to_pylist() for c in GIVEN]
            records = [r for source in zip(*columns) for r in _derived(*source)]
            twice = part["row"].take(pa.array([k // 2 for k in range(len(records))], pa.int64()))
            yield pa.RecordBatch.from_arrays([twice, *(pa.array(c, pa.string()) for c in zip(*records))], ["row", *COLUMNS])

    given = [(F.col(c) if c in responses.columns else F.lit(None)).cast("string").alias(c) for c in GIVEN]
    rows = responses.select(F.struct("*").alias("row"), *given)
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, " + ", ".join(f"{c} string" for c in COLUMNS))


def serialised(record: dict) -> bytes:
    """A record in the archive format, ready to be compressed and appended to a file."""
    block = record["block"].encode()
    fields = {
        "WARC-Type": record["record_type"], "WARC-Record-ID": record["record_id"], "WARC-Refers-To": record["refers_to"],
        "WARC-Target-URI": record["target_uri"], "WARC-Date": record["date"], "WARC-Block-Digest": record["block_digest"],
        "Content-Type": record["content_type"], "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def markup(page: str, silent: tuple[str, ...]) -> Iterator[tuple[int, int, str | None]]:
    """(start, end, name) of a page's comments and tags in order. The name is None for a comment
    and for an element in ``silent``, which are passed over up to their end, and empty for
    declarations. What is never closed counts as a tag of its own, or as text if no tag ends
    after it. Ends that no longer occur are looked for once, so this takes one walk."""
    gone, place = set(), 0

    def after(mark: str, start: int) -> int:
        """The place after the next ``mark``, or -1."""
        if mark in gone:
            return -1
        if mark in ENDS:
            found = ENDS[mark].search(page, start)
            end = found.end() if found else -1
        else:
            found = page.find(mark, start)
            end = found + len(mark) if found >= 0 else -1
        if end < 0:
            gone.add(mark)
        return end

    while (place := page.find("<", place)) >= 0:
        tag = NAME.match(page, place)
        if not tag:
            place += 1
            continue
        name = (tag[1] or "").lower()
        end = after("-->", place + 4) if page.startswith("<!--", place) else after(name, tag.end()) if name in silent and page[place + 1] != "/" else -1
        if end >= 0:
            yield place, end, None
        elif (end := after(">", place)) >= 0:
            yield place, end, name
        else:
            return
        place = end


def plain_text(page: str) -> str:
    """The text that a page shows, a line for each block."""
    parts, shown = [], 0
    for start, end, name in markup(page, SILENT):
        parts += [page[shown:start], " " if name is None else "\n" if name in BLOCKS else ""]
        shown = end
    lines = _unescaped("".join([*parts, page[shown:]])).split("\n")
    return "\n".join(line for line in (" ".join(x.split()) for x in lines) if line)


def title_and_links(page: str) -> tuple[str | None, list[str]]:
    """A page's first title, and the addresses of its links as written."""
    title, links = None, []
    for start, end, name in markup(page, SILENT[:2]):
        if name == "title" and title is None and page[start + 1] != "/":
            close = ENDS["title"].search(page, end)
            title = " ".join(_unescaped(page[end : close.start()]).split()) if close else ""
        elif name == "a" and page[start + 1] != "/" and (href := HREF.search(page, start, end)):
            quote = page[href.end()]
            close = page.find(quote, href.end() + 1) if quote in "\"'" else -1
            bare = BARE.match(page, href.end())
            if close >= 0 or bare:
                links.append(_unescaped(page[href.end() + 1 : close] if close >= 0 else bare[0]))
    return title, links


def _unescaped(text: str) -> str:
    return html.unescape(HUGE_NUMBER.sub("\ufffd", text))


def digest(data: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data.encode()).digest()).decode()


def _derived(record_id: str | None, target: str | None, date: str | None, header: str | None, page: str | None, known: str | None) -> list[tuple]:
    page = page or ""
    title, links = title_and_links(page)
    source = known or digest(page)
    described = {
        "headers": [line.partition(":")[::2] for line in (header or "").split("\r\n")[1:] if line],
        "status": (header or "").split("\r\n")[0], "payload_digest": source,
        "title": title,
        "links": list(dict.fromkeys(_joined(target or "", x) for x in links)),
    }
    described["headers"] = [[k.strip(), v.strip()] for k, v in described["headers"]]
    blocks = (("metadata", "application/json", json.dumps(described, ensure_ascii=False)), ("conversion", "text/plain; charset=utf-8", plain_text(page)))
    return [
        (f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id}#{kind}')}>", kind, record_id, target, date, media, digest(block), source, block)
        for kind, media, block in blocks
    ]


def _joined(base: str, link: str) -> str:
    try:
        return urljoin(base, link)
    except ValueError:  # not an address
        return link
