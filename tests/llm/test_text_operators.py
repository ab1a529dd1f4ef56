"""Passages, token files, archives, page text, vectors and classifiers against brute force, round trips and held-out rows."""

import os
import random
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from librarium.llm import decontamination, main_text, quality, token_files, toxicity, vectors, warc

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark, rows):
    """(doc_id, text) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, id string, label long")


# ---------------------------------------------------------------- passages

def plain_hits(text, items, n):
    words, hit, found = decontamination.words_of(text), set(), set()
    for item, passage in items:
        phrase = decontamination.words_of(passage)
        for i in range(max(1, len(phrase) - n + 1) if phrase else 0):
            part = phrase[i:i + n]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(item)
    return len(words), len(hit), found


def test_passages_equal_those_of_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SEGMENT_WORDS", 300)
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 20)
    rng = random.Random(1)
    words = lambda k: " ".join(rng.choices("a b C dé e".split(), k=k))
    items = [(i, words(rng.randrange(0, 12))) for i in range(12)] + [(90, None), (91, "A-b, c!"), (3, "dé dé dé dé")]
    docs = [(i, words(rng.randrange(0, 80))) for i in range(60)] + [(70, None), (71, ""), (72, items[1][1]), (5, "a b c")]
    found = decontamination.find_passages(decontamination.build_index(documents(spark, docs)),
                                          spark.createDataFrame(items, "item_id long, text string"), window=4)
    got = sorted((r["id"], r["n_words"], r["hit"], sorted(r["items"])) for r in
                 found.withColumn("hit", decontamination.covered_words()).collect())
    assert got == sorted((i, *plain_hits(t, items, 4)[:2], sorted(plain_hits(t, items, 4)[2])) for i, t in docs)


def test_tasks_hold_few_segments_at_once(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SEGMENT_WORDS", 10)
    index = decontamination.build_index(documents(spark, [(i, "a b c d e") for i in range(60)]).coalesce(1))
    groups = [pq.ParquetFile(file.removeprefix("file:")).metadata for file in index.inputFiles()]
    held = [m.row_group(i).num_rows for m in groups for i in range(m.num_row_groups)]
    assert sum(held) == 30 and max(held) <= decontamination.SEGMENTS_AT_ONCE


def test_nearby_words_match_with_slop(spark):
    index = decontamination.build_index(documents(spark, [(1, "one two and three four"), (2, "four three two one")]))
    item = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    count = lambda slop: decontamination.find_passages(index, item, slop=slop).where("size(spans) > 0").count()
    assert (count(0), count(1)) == (0, 1)


def test_phrases_end_with_their_document(spark):
    docs = spark.createDataFrame([(1, "x a"), (2, "b y"), (3, "b a")], "doc_id long, text string").coalesce(1)
    item = spark.createDataFrame([("i", "a b")], "item_id string, text string")
    found = decontamination.find_passages(decontamination.build_index(docs), item, slop=2)
    assert {r["id"]: len(r["spans"]) for r in found.collect()} == {1: 0, 2: 0, 3: 1}
    nothing = decontamination.find_passages(decontamination.build_index(docs), item.limit(0))
    assert nothing.where("size(spans) = 0").count() == 3


def test_no_documents_and_no_items(spark):
    none = documents(spark, []).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_passages(decontamination.build_index(none), items).count() == 0
    only = decontamination.find_passages(decontamination.build_index(documents(spark, [(1, "a b")])), items)
    assert [tuple(r) for r in only.collect()] == [(1, 2, [], [])]


# ---------------------------------------------------------------- token files

def test_elias_fano_reads_each_number():
    rng = random.Random(2)
    for n in (1, 2, 255, 256, 257, 3000):
        values = np.cumsum([rng.choice([0, 1, 7, 5000]) for _ in range(n)])
        coded = token_files.EliasFano.encode(values)
        assert coded.decode().tolist() == values.tolist()
        assert [coded.select(i) for i in range(n)] == values.tolist()


def test_token_files_hold_the_ids_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 500)
    plain = Tokenizer.from_file(TOKENIZER)
    texts = [None, "", " ", "a  b\n\n c", "It's<|endoftext|>x", "naïve café\x85 \x1c!", "x" * 30_000, "é, ü. ñ?!  1,2",
             "tab\tand\r\nlines \n", "日本語 テキスト", *[f" word{i} the,cat.sat!" for i in range(200)]]
    rows = [(i * 7 % 211, t) for i, t in enumerate(texts)]
    files = token_files.write_token_files(documents(spark, rows), TOKENIZER)
    got = token_files.read_token_files(files).orderBy("start").collect()
    assert [r["id"] for r in got] == sorted(i for i, _ in rows)
    assert [r["start"] for r in got] == np.cumsum([0, *[r["n_ids"] for r in got[:-1]]]).tolist()
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}
    assert {r["id"]: list(r["ids"]) for r in got} == want
    first = token_files.TokenFile(files.orderBy("place").first()["file"])
    assert first.document(1).tolist() == want[first.keys[1].as_py()]
    assert token_files.write_token_files(documents(spark, []).limit(0), TOKENIZER).count() == 0


# ---------------------------------------------------------------- archives

def test_archives_reject_records_inside_payloads(spark):
    inner = warc.record("99", "http://in.side/", b"x" * 50, "2026-01-01T00:00:00Z", None).decode()
    rows = [(i, f"http://a.b/{i}", "p" * (i * 37 % 900)) for i in range(60)]
    rows += [(100, None, inner * 3), (101, "http://c d/\né", inner), (102, "u", None), (103, "u", ""), (104, "u", inner)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, first string")
    records = warc.read_archives(warc.write_archives(pages.coalesce(2), "2026-01-01T00:00:00Z"), part_bytes=700).collect()
    first = {}
    for i, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", i)
    want = {str(i): (len(h or ""), None if first[h or ""] == i else str(first[h or ""])) for i, _, h in rows}
    assert {r["page"]: (r["payload_bytes"], r["refers_to"]) for r in records} == want and len(records) == len(rows)
    assert all((r["payload"] is None) == (r["record_type"] == "revisit") for r in records)
    assert warc.read_archives(warc.write_archives(pages.limit(0), "2026-01-01T00:00:00Z")).count() == 0


# ---------------------------------------------------------------- page text

def test_main_text_of_pages(spark):
    article = "<h1>Title &amp; more</h1><p>First  one<br>goes\non.<p>Short.</p><ul><li>a point</ul><p>" + "Long text, it is. " * 20
    around = ("<html><head><title>T</title></head><body class='has-sidebar'><header><a href='/'>Site</a></header><nav><li>Home"
              "</nav><div class='cookie notice'>We use cookies</div>{}<aside>Other</aside><form>Search<input></form>"
              "<section id=comments><article><p>I like it, a lot, really, as a reader.</article></section><footer>(c)</footer>")
    want = ["Title & more", "First one goes on.", "Short.", "a point", ("Long text, it is. " * 20).strip()]
    pages = {around.format(f"<article>{article}<div class=ad>Buy!</div></article>"): "\n\n".join(want),
             around.format(f"<div class='post-content'>{article}</div>"): "\n\n".join(want),
             None: "", "": "", "<script>x": "", "<p>" * 3000: "", "<nav>only a menu</nav>": ""}
    for html, text in pages.items():
        assert main_text.main_text(html) == text
    rows = spark.createDataFrame([(i, None, h, "x") for i, h in enumerate(pages)], "page_id long, url string, html string, text string")
    assert {r["id"]: r["text"] for r in main_text.extract_main_text(rows).collect()} == dict(enumerate(pages.values()))


def test_main_text_survives_wrappers():
    text = "Long text, it is. " * 20
    page = "<body><p>The site for all readers of long texts<nav>Home</nav>{}<div class='related'><article>Also read</article></div>"
    for around in ("<div class='layout has-sidebar'><article>{}</article></div>", "<div class='sidebar-right'><article>{}</article></div>",
                   "<div class='page comments-open'><div class=content>{}</div></div>", "<div class='post comments-open'>{}</div>",
                   "<form id=page><div class='content'>{}</div></form>", "<form><div>{}</div></form>",
                   "<div class='layout has-sidebar'><p>{}</p></div>"):
        found = main_text.main_text(page.format(around.format(f"<p>{text}</p><div class=share>Share this</div><p>{text}</p>")))
        assert found.count(text.strip()) == 2, around
        assert not any(part in found for part in ("Home", "Share this", "Also read")), around
    assert main_text.main_text(f"<div class='layout sidebar'><p>{text}</p></div>") == text.strip()


def test_names_of_passages_do_not_outweigh_their_text():
    text = "Long text, it is. " * 20
    for name in ("share-price", "login", "menu", "related-work"):
        own = f"The {name} rose again, as all who follow the market had said it would."
        page = f"<body><nav>Home</nav><article><p>{text}</p><p class='{name}'>{own}</p><p class='{name}'>Click!</p><p>{text}</p></article>"
        assert main_text.main_text(page).split("\n\n") == [text.strip(), own, text.strip()], name
    formula = "<math><mi>a</mi><mo>+</mo><mi>b</mi><annotation>a+b</annotation></math>"
    assert "is a+b here" in main_text.main_text(f"<article><p>{text}</p><p>The sum is {formula} here, and so on it goes.</p></article>")


def test_unclosed_tags_take_time_in_proportion():
    text = "Long text, it is. " * 20
    start = time.process_time()
    found = main_text.main_text("<article>" + "<font>" * 100_000 + f"<p>{text}</b></p>" + "<font><div></div></i>" * 50_000)
    assert text.strip() in found and time.process_time() - start < 30


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randrange(1, 9)
        gains = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5]

        def cost(kept):
            return (sum(abs(g) for g, k in zip(gains, kept, strict=True) if (g > 0) != k)
                    + sum(w for a, b, w in edges if kept[a] != kept[b]))

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(main_text.minimum_cut(gains, edges)) == pytest.approx(best)


# ---------------------------------------------------------------- vectors

def test_vector_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 16))
    near = base[rng.integers(0, 40, 300)] + rng.normal(size=(300, 16)) * 0.12
    rows = [v.tolist() for v in np.concatenate((base, near))] + [base[3].tolist()] * 30 + [(2 * base[3]).tolist()]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [], [float("inf")] + [1.0] * 15]
    x = np.array(rows)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = x @ x.T >= 0.95
    np.fill_diagonal(links, False)
    label = np.arange(len(x))
    while not np.array_equal(label, new := np.minimum(label, np.where(links, label, len(x)).min(1))):
        label = new
    table = spark.createDataFrame([(i, v, 7) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>, n long")
    got = {r["id"]: (r["n_links"], r["component"]) for r in vectors.similar_vectors(table).collect()}
    want = {i: (int(links[i].sum()), int(label[i])) for i in range(len(x))}
    want |= {i: (0, i) for i in range(len(x), len(x) + len(odd))}
    assert got == want
    assert vectors.similar_vectors(table.limit(0)).count() == 0


def test_vectors_of_each_length_are_compared(spark):
    rows = [[1.0, 2.0, 3.0]] * 3 + [[5.0, -1.0], [10.0, -2.0], [1.0, 5.0], [4.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in vectors.similar_vectors(table).collect())
    assert got == [(0, 2, 0), (1, 2, 0), (2, 2, 0), (3, 1, 3), (4, 1, 3), (5, 0, 5), (6, 0, 6)]


def test_links_between_lists_count_for_both_ends(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST_SIZE", 60)
    random = np.random.default_rng(8)
    centres = random.normal(size=(150, 24))
    rows = np.repeat(centres, 6, axis=0) + random.normal(size=(900, 24)) * 0.22
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r["id"]: r["n_links"] for r in vectors.similar_vectors(table).collect()}
    found, want = np.array([got[i] for i in range(len(rows))]), linked.sum(1) - 1
    assert want.sum() > 500 and (found <= want).all()
    assert found.sum() >= 0.99 * want.sum() and found.sum() % 2 == 0



# ---------------------------------------------------------------- classifiers

def labelled_texts():
    """Made-up texts for the test: some hold insults of an invented language, some are junk."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices(["ba", "ko", "ri", "tu", "me"], k=rng.randrange(1, 4)))
    rows, labels = [], []
    for i in range(600):
        toxic, good = int(rng.random() < 0.2), int(rng.random() < 0.7)
        words = [word() for _ in range(rng.randrange(20, 120))]
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = "zvark" + word()
        rows.append((i, " ".join(words if good else [w + "$$%" for w in words])))
        labels.append((i, good, toxic))
    return rows, labels


def test_classifiers_tell_held_out_texts(spark):
    rows, labels = labelled_texts()
    docs = documents(spark, [*rows, (900, None), (901, ""), (902, "ba " * 100_000)])
    table = spark.createDataFrame([*labels, (903, 1, 1), (0, None, None)], "doc_id long, quality int, toxic int")
    for module, column in ((quality, 1), (toxicity, 2)):
        scores = {r["id"]: r["score"] for r in module.score(docs, module.fit(docs, table.where("doc_id < 400"))).collect()}
        assert len(scores) == 603 and all(0 <= s <= 1 for s in scores.values())
        right = sum((scores[row[0]] >= 0.5) == bool(row[column]) for row in labels[400:])
        assert right >= 190


def test_classifiers_without_labels(spark):
    docs = documents(spark, [(1, "a"), (2, None)])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r["score"] for r in quality.score(docs, quality.fit(docs, none)).collect()} == {0.5}
    assert {r["score"] for r in toxicity.score(docs, toxicity.fit(docs, none)).collect()} == {0.0}
    assert quality.score(docs.limit(0), quality.fit(docs, none)).where(F.lit(True)).count() == 0


def test_probes_reach_neighbours_that_differ_in_few_directions():
    rng, similarity = np.random.default_rng(1), 0.95
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    scale = 1 / np.arange(1, 129) ** 0.8
    sample = unit(rng.normal(size=(6_000, 128)) * scale)
    quantiser = vectors.fit(sample, 100 * vectors.LIST_SIZE)
    queries, turn = sample[:1_500], rng.normal(size=(1_500, 128)) * scale
    turn = unit(turn - (turn * queries).sum(1, keepdims=True) * queries)
    neighbours = similarity * queries + (1 - similarity ** 2) ** 0.5 * turn
    query, lists = quantiser.probes(queries, similarity)
    reached = set(zip(query.tolist(), lists.tolist(), strict=True))
    homes = (neighbours @ quantiser.centroids.T).argmax(1).tolist()
    assert len(quantiser.centroids) == 100
    assert sum(pair in reached for pair in enumerate(homes)) >= 0.95 * len(homes)
    assert len(reached) < 25 * len(queries)
