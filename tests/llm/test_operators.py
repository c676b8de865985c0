"""Operators for training data against brute force, on small rows made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest

from eventgate.llm import exact_dedup, html_text, mixing, near_dedup, pieces, sharding, token_files, topk, url_filter, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, digest string"


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, ties, nulls, an empty and a long text, and a column named as one used inside."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=60)) for _ in range(12)]
    texts = [None, "", " \t", "one", "one", "ONE two", base[0], base[0] + " ", base[0].upper(), " ".join(rng.choices(words, k=9000))]
    for text in base:
        for _ in range(6):
            changed = text.split()
            changed[rng.randrange(60)] = "new"
            texts.append(" ".join(changed))
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "x") for i, t in enumerate(texts)], SCHEMA)


def _texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_exact_groups_match_brute_force(docs):
    groups = {}
    for i, text in _texts(docs).items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), i))
    want = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    for counters in (2, 1024):
        got = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.exact_groups(docs, counters=counters).collect()}
        assert got == want
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({keep for keep, _ in want.values()})


def test_near_groups_match_brute_force(docs):
    sets = {}
    for i, text in _texts(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    home = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and home[a] != home[b]:
                low, high = sorted((home[a], home[b]))
                home = {i: low if h == high else h for i, h in home.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_groups(docs).collect()}
    assert got == {i: (len(sets[i]), home[i]) for i in sets}


def test_rows_that_share_an_id_or_have_none_are_compared_by_text(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, one), (2, one + " new"), (2, two), (None, two + " new"), (None, three), (None, three + " new"), (None, three), (None, None), (None, None), (3, "short")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in near_dedup.drop_near_copies(table).collect()]
    assert sorted(r for r in kept if r[0]) == [(1, one), (2, two), (3, "short")]
    unnamed = [text for i, text in kept if i is None]
    assert len(unnamed) == 3 and unnamed.count(None) == 2 and set(unnamed) < {None, three, three + " new"}
    groups = [(r["doc_id"], r["component_id"]) for r in near_dedup.near_groups(table).collect()]
    assert len(groups) == len(rows) and sorted(g for g in groups if g[0]) == [(1, 1), (2, 1), (2, 2), (3, 3)] and groups.count((None, 2)) == 1


def test_a_word_of_any_length_has_one_hash():
    long = "abcdefg" * 700_000
    alone, among, other = word_hashes.word_hashes([long, f"one two {long} three", long[:-1] + "x"])
    one, two, three = next(word_hashes.word_hashes(["one two three"]))
    assert len(alone) == len(other) == 1 and alone[0] != other[0]
    assert among.tolist() == [one, two, alone[0], three]
    words = " ".join(f"w{i}" for i in range(400_000))
    (whole,) = word_hashes.word_hashes([words])
    assert whole.tolist() == [h[0] for h in word_hashes.word_hashes(words.split())]


def test_mix_reaches_its_targets(docs):
    rows = mixing.mix_amounts(docs).collect()
    assert len(rows) == docs.count()
    total = sum(r["size"] for r in rows)
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    targets = {source[r["doc_id"]]: (r["source_size"], r["target"]) for r in rows}.values()
    assert sum(t for _, t in targets) == pytest.approx(1.5 * total)
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows) and all(t <= 2 * s for s, t in targets)


def test_shards_hold_every_document_once(docs, scratch):
    rows = sharding.write_shards(docs, f"{scratch}/shards", shards=4, pieces=3).collect()
    assert {r["doc_id"]: r["text"] or "" for r in rows} == _texts(docs)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_strings_that_begin_alike_get_steps_of_their_own(spark):
    names = ["common_crawl_a", "common_crawl_b", "common_crawl_c", None]
    table = spark.createDataFrame([(i, names[i % 4], 1) for i in range(40)], "doc_id long, source string, size long")
    key = sharding._curve_key(table, [(table[c], table.schema[c].dataType) for c in ("source", "size")], "doc_id")
    cells = {(r["source"], r["cell"]) for r in table.select("source", (key / 2**23).cast("long").alias("cell")).collect()}
    assert len(cells) == len({cell for _, cell in cells}) == 4


def test_hilbert_neighbours_are_one_step_apart():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    path = cells[np.argsort(sharding.hilbert_index(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(300, 6)).round(1)  # rounding makes ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(300, None), (301, [float("nan")] * 6), (302, [None] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(1024 * values).astype(int)
    want = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:10]
        want |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in topk.top_k(table, table.where("vec_id % 50 = 0")).collect()} == want


def test_top_k_over_many_blocks_broadcasts_no_vectors(spark):
    values = np.random.default_rng(2).integers(-9, 9, size=(240, 4))
    table = spark.createDataFrame([(i, (v / 1024).tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>").repartition(7)
    found = topk.top_k(table, table.where("vec_id % 40 = 0"), k=5)
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
    want = {q: sorted((-int(values[i] @ values[q]), i) for i in range(240) if i != q)[:5] for q in range(0, 240, 40)}
    assert {tuple(r) for r in found.collect()} == {(q, rank, i, -score) for q, best in want.items() for rank, (score, i) in enumerate(best, 1)}


def test_token_files_read_back_what_the_tokenizer_gives(spark, docs, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(docs, f"file://{scratch}/ids", file)
    got = sorted(tuple(r) for r in token_files.read_token_files(spark, f"file://{scratch}/ids", files).collect())
    start, want = 0, []
    for i, text in sorted(_texts(docs).items()):
        ids = [*Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_split_texts_get_the_librarys_pieces(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = pieces.load(file).library
    for r in pieces.encode_documents(docs, file, giant=100, chunk=37).collect():
        assert r["token_ids"] == library.encode(r["text"] or "")


def test_article_is_read_without_its_surroundings():
    page = "<body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>x\n y<br>z<p><b>b</b>c<div class=comments>no</div></article><footer>f"
    parsed = html_text.parse_page(page)
    assert html_text.text_at(parsed, html_text.best_path(parsed)[0]) == "A & B x y z bc"
    assert html_text.text_at(html_text.parse_page(None), None) == ""


def _article(html):
    return html_text.text_at(html_text.parse_page(html), None)


def test_layout_names_do_not_drop_the_article():
    text = "A long enough article about nothing."
    for around in ("div class='content has-sidebar'", "main class=no-sidebar", "div class=elementor-widget-text", "div class=widget", "form id=page"):
        assert _article(f"<body><{around}><p>{text}</p></{around.split()[0]}><div class=site-footer>Imprint</div></body>") == text
    assert _article(f"<body><div class=ad>{text}</div><article>Short.<div class=comments>{text}</div></article></body>") == "Short."


def test_article_keeps_what_lies_around_its_longest_part():
    text = "A long text about nothing. " * 20
    parts = f"<h1>Title</h1><p>Lead</p><div class=entry-content>{text}</div><div class=sources>Sources</div>"
    for around in ("article", "main", "div"):
        assert _article(f"<html><body><{around}>{parts}</{around}><div class=box>Note</div></body></html>") == f"Title Lead {text}Sources"
    assert _article(f"<html><body><main><h1>Title</h1><article>{text}</article></main></body></html>") == f"Title {text}".strip()


def test_a_small_box_at_the_hosts_path_is_not_the_article(spark):
    text = "A long text about nothing. " * 20
    usual = f"<html><body><div class=story>{text}</div></body></html>"
    other = f"<html><body><article>{text}</article><div class=story>Box</div></body></html>"
    pages = spark.createDataFrame([(i, f"http://x.net/{i}", other if i == 3 else usual) for i in range(4)], "page_id int, url string, html string")
    assert {r["main_text"] for r in html_text.extract_text(pages).collect()} == {text.strip()}


def test_article_of_a_page_without_optional_tags():
    assert _article("<p>A long article about nothing.</p><div>Note</div>") == "A long article about nothing. Note"
    assert _article("<head><title>T</title><body><p>A long article.") == "A long article."


def test_unclosed_anchors_do_not_make_the_article_a_link():
    text = "A long enough article about nothing. " * 5
    for anchor in ("<a name=top>", "<p><a href=/home>Home</p>", "<a href=/home>Home<a name=x>"):
        assert text.strip() in _article(f"<html><body>{anchor}<div class=story><p>{text}</p></div><div class=box>note</div></body></html>")


def test_empty_tables_give_empty_results(spark, docs, scratch):
    none = docs.limit(0)
    assert sharding.write_shards(none, f"{scratch}/none").count() == 0
    assert mixing.mix_amounts(none).count() == 0
    assert near_dedup.near_groups(none).count() == 0
    assert exact_dedup.exact_groups(none).count() == 0


def test_rules_come_before_the_list(spark):
    urls = [None, "no scheme", "http://A.Example.net/en/1", "http://x.net", "https://www.listed.org/a/?utm_source=x#top", "http://listed.org/b"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    blocked = spark.createDataFrame([("http://listed.org/a",)], "url string")
    rows = url_filter.judge_urls(pages, [("block", "net/"), ("allow", "example.net/en/")], blocked).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in rows] == [(None, "allow"), (None, "allow"), ("example.net/en/", "allow"), (None, "allow"), (None, "block"), (None, "allow")]


def test_pages_that_share_only_a_template_are_not_paired(spark, monkeypatch):
    template = " ".join(f"t{i}" for i in range(84))
    pages = spark.createDataFrame([(i, " ".join(f"p{i}x{k}" for k in range(17)) + " " + template) for i in range(40)], "doc_id long, text string")
    seen, early_pairs = [], near_dedup.early_pairs
    monkeypatch.setattr(near_dedup, "early_pairs", lambda cells: seen.append((cells, early_pairs(cells))) or seen[-1][1])
    assert all(r["doc_id"] == r["component_id"] for r in near_dedup.near_groups(pages).collect())
    ((cells, pairs),) = seen
    assert cells.groupBy("token").count().where("count = 40").count() > 0
    assert pairs.count() == 0


def test_pages_that_share_a_rare_passage_are_not_paired(spark, monkeypatch):
    def words(name, count):
        return " ".join(f"{name}x{k}" for k in range(count))

    pages = spark.createDataFrame([(i, words(f"own{i}", 800) + " " + words(f"passage{i // 3}", 200)) for i in range(30)], "doc_id long, text string")
    seen, early_pairs = [], near_dedup.early_pairs
    monkeypatch.setattr(near_dedup, "early_pairs", lambda cells: seen.append((cells, early_pairs(cells))) or seen[-1][1])
    assert all(r["doc_id"] == r["component_id"] for r in near_dedup.near_groups(pages).collect())
    ((cells, pairs),) = seen
    assert cells.groupBy("token").count().where("count = 3").count() > 0
    assert pairs.count() == 0


def test_texts_with_many_changes_to_one_source_are_not_paired(spark, monkeypatch):
    """In a large table the shingles of such a family are too few to stand out."""
    texts = [" ".join(f"own{i}x{k}" if k % 20 == i % 20 else f"w{k}" for k in range(400)) for i in range(40)]
    pages = spark.createDataFrame(list(enumerate([*texts, texts[0] + " end"])), "doc_id long, text string")
    seen, early_pairs = [], near_dedup.early_pairs
    monkeypatch.setattr(near_dedup, "shingle_ranks", lambda rows: np.zeros(near_dedup.CELLS, dtype="uint8"))
    monkeypatch.setattr(near_dedup, "early_pairs", lambda cells: seen.append((cells, early_pairs(cells))) or seen[-1][1])
    assert {r["doc_id"]: r["component_id"] for r in near_dedup.near_groups(pages).collect()} == {i: i % 40 for i in range(41)}
    ((cells, pairs),) = seen
    assert cells.groupBy("token").count().where("count > 20").count() > 0
    assert pairs.count() == 0


def test_large_groups_are_compared_in_small_batches(spark, monkeypatch):
    """Pairs of blocks hold the shingles of many documents, so few may be in Python's memory at once."""
    def watched(batches, links=near_dedup._first_links, most=2):
        for batch in batches:
            assert len(batch) <= most
            yield from links(iter([batch]))

    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    monkeypatch.setattr(near_dedup, "_first_links", watched)
    text = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(i, f"{text} end{i}") for i in range(60)], "id long, text string")
    members = spark.createDataFrame([(i, i // 30 * 30, 57, i // 30 * 30) for i in range(60)], "id long, grp long, n long, component long")
    large = spark.createDataFrame([(30, 30)], "grp long, component long")
    asked = spark.createDataFrame([(0, 30)], "grp long, to long")
    ranks = spark.sparkContext.broadcast(near_dedup.shingle_ranks(rows))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    links = near_dedup._links_to_large(asked, large, members, rows, ranks).collect()
    assert {r["a"] for r in links} == set(range(30)) and all(r["b"] >= 30 for r in links)
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
