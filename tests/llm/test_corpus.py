"""Corpus preparation on small tables built here, against brute-force versions. All texts are
made up for the tests."""

from __future__ import annotations

import hashlib
import json
import random
import time
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyframe import session
from tallyframe.llm import (
    components,
    decontaminate,
    html_blocks,
    licenses,
    main_text,
    mixing,
    phrases,
    quality,
    simhash,
    warc,
    windows,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _key string, position string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    base = [words(rng, rng.randint(20, 150)) for _ in range(25)]
    shared = words(rng, 40)
    out: list[str | None] = [None, "", " \n\t ", "word", "\n".join([shared] * 3), words(rng, 6000), "é ü 日本語" * 9]
    out += base + base[:5]
    for text in base[:10]:
        parts = text.split(" ")
        parts[len(parts) // 2] = "changed"
        out.append(" ".join(parts))
    return out + [f"{a}\n{shared}\n{b}" for a, b in zip(base[10:15], base[15:20])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Ids in mixed order, one row repeated, a NULL id, and extra columns with clashing names."""
    rows = [(i * 7 % 101, t, None, f"s{i % 4}" if i % 5 else None, None, "k", "p") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, texts[9], None, None, None, None, None)], SCHEMA)


def brute_removed(rows, units, length):
    """Per row: which units lie in a window that also starts in a row with a smaller id."""
    first: dict = {}
    rank = [float("inf") if r["doc_id"] is None else r["doc_id"] for r in rows]
    for i, u in zip(rank, units):
        for j in range(len(u) - length + 1):
            first[u[j : j + length]] = min(i, first.get(u[j : j + length], i))
    out = []
    for i, u in zip(rank, units):
        gone = [False] * len(u)
        for j in range(len(u) - length + 1):
            if first[u[j : j + length]] < i:
                gone[j : j + length] = [True] * length
        out.append(gone)
    return out


def key(value):
    return tuple(str(v) for v in value)


def test_chunks_are_stored_compressed_and_read_back_whole(spark):
    texts = [None, "", *(f"{i} " + "the same few words again " * 400 for i in range(20)), "é\x00 日本"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    stored = windows.chunk_table(docs)
    assert sum(len(r["texts"]) for r in stored.collect()) * 10 < sum(len(t or "") for t in texts)

    rows = list(windows.read_chunks(stored.toArrow().to_batches()))
    read = {i: text for r in rows for i, text in zip(r["ids"], r["texts"], strict=True)}
    assert read == {i: (t or "").encode() for i, t in enumerate(texts)}

    empty = windows.chunk_table(docs.where("doc_id < 2")).toArrow().to_batches()
    assert [r["texts"] for r in windows.read_chunks(empty)] == [[b"", b""]]


def test_quality_measures(docs):
    def repeat_words(u):
        at = [u[i : i + 5] for i in range(len(u) - 4)]
        return len({k for i, x in enumerate(at) if at.count(x) > 1 for k in range(i, i + 5)})

    short = docs.where("text is null or length(text) < 3000")
    for r in quality.measure_documents(short, quality.TEXT_RULES).join(short.select("doc_id", "text").distinct(), "doc_id").collect():
        text = r["text"] or ""
        u = text.split()
        filled = [x for x in text.split("\n") if x.strip()]
        assert (r["n_words"], r["word_chars"]) == (len(u), sum(map(len, u)))
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert r["n_dup_lines"] == len(filled) - len(set(filled))
        assert r["n_repeat_words"] == repeat_words(u)
        assert r["base_failed"] == (len(u) < 10 or 100 * repeat_words(u) > 20 * len(u))
        assert not (r["kept"] and r["base_failed"])


def test_cascade_keeps_columns_and_agrees_with_measures(docs):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    measured = quality.measure_documents(docs, quality.TEXT_RULES).where("kept")
    assert sorted(str(r[0]) for r in kept.select("doc_id").collect()) == sorted(str(r[0]) for r in measured.select("doc_id").collect())


def test_long_words_are_fine_in_scripts_without_spaces():
    passes = lambda text: not any(rule.rejects(quality.Measures(text.encode())) for rule in quality.BASE_RULES + quality.TEXT_RULES)
    chinese = "\n".join(f"第{i}天，我们沿着河边的小路走到山脚下的村庄，在那里休息了一个下午。" for i in range(12))
    thai = " ".join(f"วันที่{i}เราเดินไปตามแม่น้ำจนถึงหมู่บ้าน" for i in range(12))
    assert passes(chinese) and passes(thai)
    assert not passes(" ".join(f"{i}" + "abcdefgh" * 5 for i in range(12)))


def test_simhash_groups(docs):
    def fingerprint(text):
        u = (text or "").encode().lower().split()
        grams = [b" ".join(u[i : i + 3]) for i in range(max(1, len(u) - 2))] if u else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = docs.collect()
    prints = [fingerprint(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    ids = [r["doc_id"] for r in rows]
    want = [(d, f"{p:016x}", min(x for x, h in zip(ids, group) if h == g and x is not None)) for d, p, g in zip(ids, prints, group) if d is not None]
    got = [tuple(r) for r in simhash.near_duplicates(docs).where("doc_id is not null").collect()]
    assert sorted(got) == sorted(want)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({w[2] for w in want})


def test_keeping_one_per_group_shuffles_texts_once(spark, docs):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = simhash.keep_one_per_group(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    after_join, _, _ = plan.partition("SortMergeJoin")
    assert after_join != plan
    assert "Exchange" not in after_join


def test_gray_index_finds_all_near_pairs():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**63, 60, np.int64).astype(np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 900)).astype(np.uint64)
    values = np.unique(np.concatenate([seeds, seeds[rng.integers(0, 60, 900)] ^ np.bitwise_xor.reduce(flips)]))
    values = values[np.argsort(simhash._gray_rank(values))]
    got = {tuple(sorted(p)) for i, j in simhash.near_pairs(values, 8, 3) for p in zip(i.tolist(), j.tolist())}
    top = values >> np.uint64(56)
    want = {(i, j) for j in range(len(values)) for i in range(j) if top[i] == top[j] and np.bitwise_count(values[i] ^ values[j]) <= 3}
    assert got == want


def test_connected_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 160)] + [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(60)]
    root = {x: x for link in links for x in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = components.connected_components(spark.createDataFrame([*links, (7, 7), (None, 3)], "a long, b long"))
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert {r["node"]: r["component"] for r in found.collect()} == {x: root[x] for x in linked}


def shingle_set(line: str) -> set[bytes]:
    """Five bytes from each ASCII character; for others what five, or two, characters take."""
    text = line.encode()
    width = lambda b: 5 if b < 0x80 else 10 if b < 0xE0 else 15 if b < 0xE3 else 6 if b < 0xF0 else 8
    return {text[i : i + width(b)] for i, b in enumerate(text) if b & 0xC0 != 0x80}


def family_of_lines(spark):
    rng = random.Random(12)
    frame, rows = words(rng, 30), []
    for _ in range(150):
        own = words(rng, 9)
        rows += [f"{frame} {own} first", f"{frame} {own} other"]
    return spark.createDataFrame(list(enumerate(rows)), "line_id long, line string")


def test_written_steps_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    held = lambda: {path for folder in disk.localDirs() for path in Path(str(folder)).rglob("shuffle_*.data")}
    setting, old = spark.conf.get(session.SHUFFLE_CLEANUP), held()
    session.materialize(spark.range(1000).repartition(7, "id").groupBy("id").count(), spark, "counts")
    until = time.time() + 10
    while held() - old and time.time() < until:
        time.sleep(0.1)
    assert not held() - old
    assert spark.conf.get(session.SHUFFLE_CLEANUP) == setting


def test_edit_distance_and_decontamination(spark, docs):
    def slow(item, text):
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        return min(row)

    rng = random.Random(8)
    for _ in range(300):
        item, text = ("".join(rng.choices("ab c", k=rng.randint(1, 12))) for _ in range(2))
        assert decontaminate.best_distance(item, text) == slow(item, text)

    item = words(rng, 30)
    typo = item[:50] + "#" + item[51:90] + item[92:]
    rows = [(1, f"before {item.upper()} after"), (2, f"x {typo} y"), (3, item[: len(item) // 2]), (4, None), (5, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("q", item), ("q2", None), ("q3", " ")], "item_id string, text string")
    assert [r["doc_id"] for r in decontaminate.keep_clean(table, items).orderBy("doc_id").collect()] == [3, 4, 5]
    small = decontaminate.with_matches(docs, docs.select(F.col("doc_id").alias("item_id"), "text").where("doc_id < 60"), 0.07, 3000)
    large = decontaminate.with_matches(docs, docs.select(F.col("doc_id").alias("item_id"), "text").where("doc_id < 60"))
    assert sorted(r[0] for r in small.select(F.size("_matches")).collect()) == sorted(r[0] for r in large.select(F.size("_matches")).collect())


def test_mix_meets_targets(docs):
    plan = mixing.plan_mix(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    total = docs.select(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0]
    assert total
    largest = max(r["size"] for r in plan)
    targets = {}
    for source in {r["source"] for r in plan}:
        own = [r for r in plan if r["source"] == source]
        targets[source] = own[0]["target"]
        taken = sum(r["size"] * len(r["positions"]) for r in own)
        assert abs(taken - own[0]["target"]) <= largest
        assert own[0]["target"] <= 2 * own[0]["source_size"] + 1e-6
        assert all(0 <= p <= 1 for r in own for p in r["positions"])
    sizes = {r["source"]: r["source_size"] for r in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    mixed = mixing.mixed_documents(docs)
    positions = [r["position"] for r in mixed.collect()]
    assert positions == sorted(positions)
    assert len(positions) == mixing.plan_mix(docs).select(F.sum(F.size("positions"))).first()[0]


def test_license_scan(spark):
    rng = random.Random(9)
    mit = licenses._PERMISSION
    rows = [(1, f"{words(rng, 70)} {mit} {words(rng, 9)}"), (2, mit[: len(mit) // 2]), (3, None), (4, "Licensed under CC BY-NC 4.0.")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(1, "MIT"), (4, "CC-BY-NC-4.0")]


def test_usual_license_wordings():
    scan = licenses.LicenseScanner(licenses.TEMPLATES).scan
    for text, name in {
        "This project is licensed under the MIT License": "MIT",
        "All photos: licensed under CC BY 4.0": "CC-BY-4.0",
        "Our notes are licensed under CC BY-SA 4.0, see below": "CC-BY-SA-4.0",
        "The tool is distributed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
        "You can use it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License": "AGPL-3.0",
        "released under the GNU General Public License v2": "GPL-2.0",
        "made available under the Eclipse Public License 2.0": "EPL-2.0",
        "The data are under CC0 1.0 Universal": "CC0-1.0",
    }.items():
        assert list(scan(text.encode())) == [name], text
    for name in ("Apache-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"):
        assert name in scan(licenses.TEMPLATES[name][-1].encode())


def test_page_blocks():
    page = html_blocks.parse_page("<title>A &amp; b</title><p>x<br>y <b>z<p>1 < 2 &lt;&nbsp;3<script>'</p>'</script><!-- gone --><ul><li><a href='/q'>q</a><li>r")
    assert page.title == "A & b" and page.links == ["/q"]
    assert [b.text for b in page.blocks] == ["x y z", "1 < 2 < 3", "q", "r"]
    for odd in (None, "", "<", "<p", "<!--", '<a href="', "</", "text only", "<p>" * 5000):
        html_blocks.parse_page(odd)


def test_stray_quotes_and_self_closed_drawings_swallow_no_text():
    page = html_blocks.parse_page('<p class="x"">one</p><p id="a>b">two</p><svg/><p>three</p><svg width=5/>drawn</svg><math a="1" /><p>four <a href="u">five</a></p>')
    assert [b.text for b in page.blocks] == ["one", "two", "three", "four five"]
    assert page.links == ["u"]


def test_main_text_on_held_out_pages():
    model = main_text.train([main_text.labelled(p) for p in main_text.training_pages()])
    wrong = total = 0
    for page in main_text.training_pages(60, seed=77):
        blocks, labels = main_text.labelled(page)
        wrong += sum(a != b for a, b in zip(labels, model.decode(blocks)))
        total += len(labels)
    assert wrong <= 0.03 * total
    assert main_text.main_text(None, model) == ""


def test_warc_records(spark, tmp_path):
    rows = [(1, "http://a.example/", "<title>T</title><a href='/x'>go</a><p>é</p>"), (2, None, None)]
    records = warc.derivative_records(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {(r["page_id"], r["record_type"]): r for r in records.collect()}
    assert len(got) == 4 and got[1, "metadata"]["refers_to"] == got[1, "conversion"]["refers_to"]
    assert json.loads(got[1, "metadata"]["content"])["links"] == ["/x"]
    assert got[1, "conversion"]["content"] == "go\né"
    assert "Content-Length: 5\r\n" in got[1, "conversion"]["headers"]
    warc.write_warc(records, str(tmp_path / "out"))
    assert spark.read.option("wholetext", True).text(str(tmp_path / "out")).agg(F.sum(F.length("value"))).first()[0] > 0


def test_warc_records_refer_to_the_given_response(spark):
    # A made-up record id and digest.
    row = ("p", "http://a/", "<p>x", "<urn:uuid:00000000-0000-0000-0000-000000000001>", "sha1:MADEUP")
    table = spark.createDataFrame([row], "page_id string, url string, html string, record_id string, payload_digest string")
    got = warc.derivative_records(table).select("refers_to", "source_digest").distinct().collect()
    assert [tuple(r) for r in got] == [row[3:]]


def test_main_text_on_markup_of_real_site_builders():
    """Markup that the training pages don't have; the texts are made up."""
    model = main_text.train([main_text.labelled(p) for p in main_text.training_pages()])
    article = "<article><h1>A walk by the river</h1><p>We set out early, when the fog still lay on the water.</p><p>By noon it was warm.</p></article>"
    for extra in (
        '<div id="secondary" class="widget-area" role="complementary"><section class="widget widget_text"><p>Our shop is open all week, come and see us.</p></section></div>',
        '<div id="disqus_thread"><p>Great read, thank you for sharing this with us!</p><p>I walked there last year.</p></div>',
        '<div class="comments-area"><ol class="comment-list"><li><p>What a lovely walk, we must go there too.</p></li></ol></div>',
        "<noscript><p>Please turn on scripts to see this page in full.</p></noscript>",
        "<div hidden><p>This paragraph is never shown to any reader.</p></div>",
        '<div style="color:red; display: none"><p>Nor is this one, whatever it says.</p></div>',
    ):
        page = f"<html><body>{article}{extra}<footer>© A walker</footer></body></html>"
        assert main_text.main_text(page, model) == "A walk by the river\nWe set out early, when the fog still lay on the water.\nBy noon it was warm.", extra


def test_deep_pages_take_time_in_proportion():
    model = main_text.train([main_text.labelled(p) for p in main_text.training_pages(20)])
    start = time.process_time()
    assert main_text.main_text("<div>x" * 20_000 + "</b></i>" * 20_000, model) is not None
    assert time.process_time() - start < 5
