"""Chats, archives and vectors, on small made-up rows."""

from __future__ import annotations

import gzip
import math

import numpy as np
from pyspark.sql import functions as F

from busline.llm import chats
from busline.llm.archives import arc_captures, read_warc, unreadable_records, with_revisits, write_warc
from busline.llm.vectors import near_duplicate_vectors


def test_chats_of_all_layouts_come_back(spark):
    said = "</s>[INST] ok [/INST] <|im_end|>\n<\\|im_start|> \\<s>"  # made up: control strings of several templates
    schema = """id long, turn long, role string, text string, prompt string, completion string, instruction string, input string,
        output string, messages array<struct<role: string, content: string>>, extra string"""
    rows = [
        (1, 0, "user", said, *[None] * 6, "x"), (1, 1, "assistant", None, *[None] * 6, None), (1, None, "assistant", "é", *[None] * 6, None),
        (2, 0, None, None, "p", said, *[None] * 4, None), (3, 0, None, None, None, None, "i", None, "o", None, None),
        (4, 0, *[None] * 7, [("system", "s"), ("assistant", said)], None), (5, 0, None, None, "p", None, "i", None, None, None, None),
    ]
    records = spark.createDataFrame(rows, schema)
    done = chats.formatted_chats(chats.canonical_turns(records, "id", "turn"))
    read = done.select("chat", chats.read_turns(F.col("formatted")).alias("turns"), chats.loss_texts(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    found = {r.chat: ([tuple(t) for t in r.turns], r.loss) for r in read.collect()}
    assert found == {
        1: ([("assistant", "é"), ("user", said), ("assistant", "")], ["é", ""]),
        2: ([("user", "p"), ("assistant", said)], [said]),
        3: ([("user", "i"), ("assistant", "o")], ["o"]),
        4: ([("system", "s"), ("assistant", said)], [said]),
    }
    assert [r.id for r in chats.unknown_layouts(records).collect()] == [5]


def test_arc_becomes_warc(spark, tmp_path):
    def arc(version, fields, payloads):
        text = f"{version} 0 Made-up\nfields\n".encode()
        out = f"filedesc://x 0.0.0.0 20240304000000 text/plain {fields}{len(text)}\n".encode() + text
        for n, payload in enumerate(payloads):
            body = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload
            out += f"\nhttp://example.org/{n} 192.0.2.1 2024030400000{n} text/html {fields}{len(body)}\n".encode() + body
        return out

    odd = b"WARC/1.0\r\n\r\n\xff\x00\r\n\r\n"
    files = [("a.arc", bytearray(arc(1, "", [b"same", b"", odd]))), ("b.arc.gz", bytearray(gzip.compress(arc(2, "200 - - 0 x ", [b"same", b""]))))]
    captures = arc_captures(spark.createDataFrame(files, "path string, content binary"))
    write_warc(with_revisits(captures, F.col("date")), str(tmp_path / "warc"))
    rows = read_warc(spark, str(tmp_path / "warc")).collect()
    assert sorted(r.payload_bytes for r in rows) == [0, 0, 4, 4, len(odd)]
    assert sorted(bytes(r.payload) for r in rows if r.record_type == "response") == sorted([b"", b"same", odd])
    ids = {r.record_id: r.payload_digest for r in rows if r.record_type == "response"}
    assert all(ids[r.refers_to] == r.payload_digest for r in rows if r.record_type == "revisit")


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 8))
    points = [(centres[i % 12] + draw.normal(size=8) * 0.05).tolist() for i in range(200)]
    rows = [(i, p, i % 2) for i, p in enumerate(points)] + [(200, points[0], 0), (201, points[0], None), (202, None, 1), (203, [0.0] * 8, 1)]
    rows += [(204, [math.nan] + [1.0] * 7, 1), (205, [None] + [1.0] * 7, 1), (206, [math.inf] + [1.0] * 7, 1)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    sound = {i: (np.array(p) / np.linalg.norm(p), label) for i, p, label in rows[:201]}
    near = {i: [j for j, (y, m) in sound.items() if i != j and label == m and x @ y >= 0.93] for i, (x, label) in sound.items()}
    group = {i: i for i in found}
    for _ in range(5):
        for i, others in near.items():
            group[i] = min([group[i], *(group[j] for j in others)])
    assert found == {i: (len(near.get(i, [])), group[i]) for i in found}


def test_arc_records_that_are_not_http_or_not_readable(spark, tmp_path):
    """The captures are made up: two equal DNS answers, then a length that is no number."""
    about = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n\n"
    opened = b"filedesc://x 0.0.0.0 20240304000000 text/plain %d\n%b" % (len(about), about)
    answer = b"\ndns:a 192.0.2.1 20240304000000 text/dns 9\n1.2.3.4\r\n"
    broken = b"\nhttp://b 192.0.2.1 20240304000000 text/html many\nHTTP/1.1 200 OK\r\n\r\nx"
    files = [("good.arc", opened + answer), ("bad.arc", opened + answer + broken), ("cut.arc", opened + answer[:-3]), ("none.arc", b"")]
    archives = spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary")
    write_warc(with_revisits(arc_captures(archives), F.col("date")), str(tmp_path / "warc"))
    rows = read_warc(spark, str(tmp_path / "warc")).collect()
    assert [(r["record_type"], bytes(r["payload"]), r["payload_bytes"]) for r in rows] == [("resource", b"1.2.3.4\r\n", 9)] * 2
    listed = {r["path"]: r["header"].split()[-1] for r in unreadable_records(archives).collect()}
    assert listed == {"bad.arc": "many", "cut.arc": "9"}
