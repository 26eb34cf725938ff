"""Text folders: the identity dump of two files, success markers, refusal of an
existing folder, sorted shards, and the restart of the two-stage job."""

from __future__ import annotations

import glob
import io as io_module
import os
import random
import re

import pytest

from corpusflow.plans import corpus as C
from corpusflow.sources import text_folders as io
from corpusflow.sources.byte_ranges import range_lines, read_lines_with_offsets

from conftest import rows


def _concat(folder: str) -> bytes:
    return b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(folder, "part-*"))))


def test_identity_dump_of_two_files(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/f1.txt", "wb") as f:
        f.write(b"sadfsadf\nasdfasdf\nqwerwqer\n\n")
    with open(f"{scratch}/in/f2.txt", "wb") as f:
        f.write(b"asdfasfd\nqwerqwer\nqwer qwer\n\n")
    C.identity_dump_files(spark, [f"{scratch}/in"], f"{scratch}/out")
    data = _concat(f"{scratch}/out")
    assert data == b"0\tasdfasfd\n0\tsadfsadf\n9\tasdfasdf\n9\tqwerqwer\n18\tqwer qwer\n18\tqwerwqer\n27\t\n28\t\n"
    assert len(data) == 77
    assert os.path.exists(f"{scratch}/out/_SUCCESS")


def offsets_by_hand(data: bytes) -> list[tuple[int, bytes]]:
    mark = 3 if data.startswith(b"\xef\xbb\xbf") else 0
    starts = [0, *(m.end() for m in re.finditer(rb"\r\n|\r|\n", data))]
    lines = [(s, data[max(s, mark) :]) for s in starts if s < len(data)]
    return [(s, re.split(rb"[\r\n]", line)[0]) for s, line in lines]


def test_lines_keep_their_offsets_wherever_a_file_is_cut():
    """Made-up bytes with terminators and marks at all borders of ranges and blocks."""
    draw = random.Random(3)
    pieces = [b"\r", b"\n", b"\r\n", b"\xef\xbb\xbf", b"a", b"bb", b"\xc3\xb1", b"\n\n", b"\r\r\n"]
    for _ in range(3000):
        data = b"".join(draw.choices(pieces, k=draw.randint(0, 12)))
        data = b"\xef\xbb\xbf" + data if draw.random() < 0.4 else data
        step, block, got = draw.randint(1, 12), draw.randint(1, 9), []
        for first in range(0, len(data), step):
            for offsets, lines in range_lines(io_module.BytesIO(data), first, min(len(data), first + step), len(data), block):
                got += zip(offsets.tolist(), [x.as_buffer().to_pybytes() for x in lines])
        assert got == offsets_by_hand(data)


def test_offsets_of_files_in_small_ranges(spark, scratch):
    os.makedirs(f"{scratch}/in")
    made = {"a.txt": b"\xef\xbb\xbfa\xc3\xb1o\r\nb\rc\n\nd", "b.txt": b"", "c.txt": b"\xef\xbb\xbf", "d.txt": b"long line " * 400_000 + b"\r\nend\r"}
    for name, data in made.items():
        with open(f"{scratch}/in/{name}", "wb") as f:
            f.write(data)
    for size in (7, 1 << 20):
        if size == 7:
            paths = [f"{scratch}/in/{n}" for n in ("a.txt", "b.txt", "c.txt")]
        else:
            paths = [f"{scratch}/in"]
        got = read_lines_with_offsets(spark, *paths, range_bytes=size).collect()
        want = [(os.path.basename(n), o, line.decode()) for n, data in made.items() if size > 7 or n != "d.txt" for o, line in offsets_by_hand(data)]
        assert sorted((os.path.basename(r.path), r.offset, r.line) for r in got) == sorted(want)


def test_second_write_fails(spark, sf0001, scratch):
    out = f"{scratch}/wc"
    C.word_count(spark, sf0001, out)
    assert os.path.exists(f"{out}/_SUCCESS")
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        C.word_count(spark, sf0001, out)


def test_sharded_export_sorted_and_disjoint(spark, sf001, scratch):
    out = f"{scratch}/shards"
    got = C.sharded_word_count_export(spark, sf001, out, shards=8)
    seen = set()
    for folder in glob.glob(f"{out}/shard=*"):
        parts = glob.glob(f"{folder}/part-*")
        assert len(parts) == 1
        words = [line.rsplit(b"\t", 1)[0] for line in open(parts[0], "rb").read().split(b"\n") if line]
        assert words == sorted(words)
        assert not seen & set(words)
        seen |= set(words)
    assert os.path.exists(f"{out}/_SUCCESS")
    assert rows(got.select("word", "n")) == rows(C.word_counts(spark, sf001))


def test_sorted_word_count_positions(spark, sf001):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        df = C.word_count_sorted(spark, sf001)
        got = df.collect()
        assert df.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set(key, before)
    assert [r.position for r in got] == list(range(1, len(got) + 1))
    words = [r.word.encode("utf-8") for r in got]
    assert words == sorted(words)


def test_resume_reuses_finished_stage_and_replaces_partial_output(spark, sf0001, scratch):
    base = f"{scratch}/job"
    C.run_next_word(spark, sf0001, f"{base}/intermediate", f"{base}/output")
    want = rows(C.read_next_words(spark, f"{base}/output"))
    # a stop during stage two: the final output lost its marker and a part file
    os.remove(f"{base}/output/_SUCCESS")
    for p in sorted(glob.glob(f"{base}/output/part-*"))[:1]:
        os.remove(p)
    stamp = os.path.getmtime(f"{base}/intermediate/_SUCCESS")
    C.resume_next_word(spark, sf0001, f"{base}/intermediate", f"{base}/output")
    assert os.path.getmtime(f"{base}/intermediate/_SUCCESS") == stamp
    assert rows(C.read_next_words(spark, f"{base}/output")) == want
    # a stop during stage one: no marker, stage one runs again from scratch
    base2 = f"{scratch}/job2"
    os.makedirs(f"{base2}/intermediate")
    with open(f"{base2}/intermediate/part-00000-stale.txt", "w") as f:
        f.write("stale-pair\t999\n")
    C.resume_next_word(spark, sf0001, f"{base2}/intermediate", f"{base2}/output")
    assert rows(C.read_next_words(spark, f"{base2}/output")) == want


def test_resume_refuses_foreign_files(spark, sf0001, scratch):
    os.makedirs(f"{scratch}/intermediate")
    with open(f"{scratch}/intermediate/notes.md", "w") as f:
        f.write("not written by the job\n")
    with pytest.raises(FileExistsError):
        C.resume_next_word(spark, sf0001, f"{scratch}/intermediate", f"{scratch}/output")
