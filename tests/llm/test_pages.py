"""Page texts and archive records on small made-up pages."""

from __future__ import annotations

import gzip
import json
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from loanbook.llm.html_text import build_tree, render, visible_text
from loanbook.llm.warc import derive_records, labelled_digest, split_file


@pytest.mark.parametrize("html, text", [
    ("<p>one<p>two<br>three", "one\n\ntwo\nthree"),
    ("<title>no</title><h1>A &amp;  b</h1>text", "A & b\n\ntext"),
    ("<ul><li>a<li>b<ol start=3><li>c</ol></ul>", "- a\n- b\n  3. c"),
    ("<table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table>", "Name       Qty\napple pie  3"),
    ("<style>.x{display:none}</style><p class='a x'>no<p hidden>no<p style='display: none'>no<p>yes", "yes"),
    ("<pre>a\n  b</pre>", "a\n  b"),
    ("a <3 b<!-- c --><script>'<p>'</script>", "a <3 b"),
    ("<p class=it's>hello it's me</p><p>second</p>", "hello it's me\n\nsecond"),
    ("""<img alt="a"">one<b id="y"">two""", "onetwo"),
    ("""<a title='x > "y' href=/b/>c</a><p title="never closed>d""", "c\n\nd"),
    ("<p style='visibility:hidden'>no<b style='visibility: visible'>yes</b>no", "yes"),
    ("<style>@media a{.h{visibility:hidden}} #s{visibility:visible}</style><div class=h>no<i id=s>yes</i></div>", "yes"),
    ("<dialog>no</dialog><dialog open>yes</dialog>", "yes"),
    ("", ""), ("<", "<"), ("<a href='", "<a href='"), ("</p></td>", ""),
])
def test_rendering(html, text):
    assert render(build_tree(html)) == text


def test_depth_is_no_limit():
    assert render(build_tree("<b>" * 20_000 + "x")) == "x"
    assert render(build_tree("<table><tr><td>" * 2000 + "x")) == "x"


# Made-up markup that never ends, a megabyte each.
@pytest.mark.parametrize("part", ["<a ", "<a b='", '<a b="c" d=', "</script ", "<script></script ", "<style>a", "<!-- ", "<p a=b"])
def test_time_grows_with_the_page_only(part):
    start = time.process_time()
    render(build_tree(part * (1_000_000 // len(part))))
    assert time.process_time() - start < 10


def test_words_of_odd_pages_are_kept():
    # Made-up pages: words stand between tags with random attributes, which hold no words.
    draw = random.Random(4)
    for _ in range(300):
        words, page = [], ""
        for number in range(draw.randint(1, 12)):
            values = draw.choices(["a='>'", 'b=">"', "c=it's", 'd=e"', "f", "/", 'g="h""', "i = '\"'"], k=draw.randint(0, 4))
            page += f"<{draw.choice(['b', 'i', 'p', 'div', '/b', 'td', 'li'])} {' '.join(values)} >word{number} "
            words.append(f"word{number}")
        assert re.findall(r"word\d+", render(build_tree(page))) == words, page


def test_null_page_is_empty(spark):
    table = spark.createDataFrame([(None,), ("<p>a",)], "html string")
    assert [row[0] for row in table.select(visible_text(F.col("html"))).collect()] == ["", "a"]


def _response(page: bytes, headers: str = "Content-Type: text/html") -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + page
    return (
        "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\n"
        f"WARC-Payload-Digest: {labelled_digest(page)}\r\nContent-Length: {len(block)}\r\n\r\n"
    ).encode() + block + b"\r\n\r\n"


def test_derived_records_refer_to_their_response(spark):
    packed = _response(gzip.compress(b"<p>zip"), "Content-Encoding: gzip\r\nContent-Type: text/html")
    chunked = _response(b"3\r\n<p>\r\n2\r\nok\r\n0\r\n\r\n", "Transfer-Encoding: chunked\r\nContent-Type: text/html")
    image = _response(b"\x00", "Content-Type: image/png")
    rows = [(row,) for row in (packed, chunked, image, None, b"", b"broken", b"WARC/1.0\r\nWARC-Type: request\r\n\r\n")]
    found = derive_records(spark.createDataFrame(rows, "record binary")).collect()
    assert [row["kind"] for row in found] == ["metadata", "conversion"] * 2 + ["metadata"]
    assert {(row["refers_to"], row["digest_valid"]) for row in found} == {("<urn:uuid:1>", True)}
    bodies = [next(split_file(bytes(row["record"]))).partition(b"\r\n\r\n")[2] for row in found]
    assert bodies[1] == b"zip" and bodies[3] == b"ok"
    assert json.loads(bodies[4])["http_headers"] == {"content-type": "image/png"}


def test_files_compressed_by_record():
    records = [_response(b"a"), _response(b"b")]
    assert len([*split_file(b"".join(map(gzip.compress, records)))]) == len([*split_file(b"".join(records))]) == 2


# Made-up damage: no length, a header that is cut off, and bytes that belong to no record.
@pytest.mark.parametrize("damage", [
    b"WARC/1.0\r\nWARC-Type: response\r\n\r\nlost\r\n\r\n", b"WARC/1.0\r\nWARC-Type: resp\r\n", b"lost\r\n",
])
def test_records_after_a_broken_one_are_read(damage):
    record = _response(b"a")
    assert [*split_file(record + damage + record)] == [record.removesuffix(b"\r\n\r\n")] * 2
