"""Short license declarations, recall on altered license texts, and archive files read back record
by record. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import licenses, quality, warc


@pytest.mark.parametrize(
    "text,names",
    [
        ("# SPDX-License-Identifier: MIT", ["MIT"]),
        ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause */", ["BSD", "GPL-2.0"]),
        ("// SPDX-License-Identifier: Zlib\nint x;", ["Zlib"]),
        ("Licensed under GPLv3", ["GPL-3.0"]),
        ("Licensed under the GPL v2", ["GPL-2.0"]),
        ("Released under the LGPL-2.1.", ["LGPL-2.1"]),
        ("License: MIT", ["MIT"]),
        ("Licence = Apache 2.0", ["Apache-2.0"]),
        ("Photo: A. Person, CC BY-SA 3.0", ["CC-BY-SA-3.0"]),
        ("licensed under the GPL", ["GPL"]),
        ("She studied under MIT professors and has a driving license: mitigating nothing.", []),
        ("The license was available under glass; CC BY rail", []),
    ],
)
def test_short_declarations(text, names):
    assert sorted(licenses.LicenseScanner(licenses.TEMPLATES).scan(text.encode())) == names


def test_recall_on_altered_license_texts():
    """Words are changed at random places; by plain sets of shingles, each text still holds enough."""
    rng = random.Random(4)
    scanner = licenses.LicenseScanner(licenses.TEMPLATES)
    found = total = 0
    for name, texts in licenses.TEMPLATES.items():
        for text in (t for t in texts if len(t.split()) > 40):
            original = text.encode().translate(licenses._PLAIN).split()
            own = {tuple(original[i : i + 5]) for i in range(len(original) - 4)}
            for _ in range(20):
                words = list(original)
                for at in rng.sample(range(len(words)), rng.randint(1, max(1, len(words) // 40))):
                    words[at] = b"changed%d" % at
                held = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
                if len(own & held) >= 0.82 * len(own):
                    around = [b"filler%d" % i for i in range(rng.randint(0, 3000))]
                    total += 1
                    found += name in scanner.scan(b" ".join(around + words + around[:50]))
    assert total > 100 and found >= 0.97 * total, (found, total)


def test_archive_members_read_back(spark, tmp_path):
    rows = [(None, "http://a/", f"<p>capture {i} é\n</p>", f"2025-01-0{i}T00:00:00Z") for i in range(1, 6)] + [(7, None, None, None)]
    records = warc.derivative_records(spark.createDataFrame(rows, "page_id long, url string, html string, date string"))
    wanted = {r.record_id: r for r in records.collect()}
    assert len(wanted) == 2 * len(rows) and len({r.refers_to for r in wanted.values()}) == len(rows)
    warc.write_warc(records, str(tmp_path / "out"))
    seen = []
    for file in (tmp_path / "out").glob("part-*"):
        left = file.read_bytes()
        while left:
            member = zlib.decompressobj(31)
            record = member.decompress(left)
            assert member.eof
            left = member.unused_data
            head, block = record.split(b"\r\n\r\n", 1)
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            length = int(fields["Content-Length"])
            assert block[length:] == b"\r\n\r\n" and warc.digest(block[:length]) == fields["WARC-Block-Digest"]
            assert block[:length].decode() == wanted[fields["WARC-Record-ID"]].content
            seen.append(fields["WARC-Record-ID"])
    assert sorted(seen) == sorted(wanted)


def test_members_of_long_records_end_with_zero():
    packed = warc.gzip_member(bytes(1 << 24))
    assert packed[-1] == 0 and zlib.decompressobj(31).decompress(packed) == bytes(1 << 24)


def test_rules_are_ordered_on_stored_and_made_tables(spark, tmp_path):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a few words").alias("text"))
    docs.repartition(20).write.parquet(str(tmp_path / "docs"))
    rules = quality.BASE_RULES + quality.TEXT_RULES
    for table in (docs, spark.read.parquet(str(tmp_path / "docs")), docs.limit(0)):
        assert {r.name for r in quality.rule_order(table, rules)} == {r.name for r in rules}
    assert quality.rule_order(docs, rules)[0].name == "few_words"
