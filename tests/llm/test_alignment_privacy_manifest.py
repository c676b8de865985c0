"""Tokenizer alignment, personal data and the Merkle manifest against plain statements of them.

All texts, addresses and numbers are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventgate.llm import alignment, merkle, personal_data, pieces
from eventgate.llm.token_files import byte_letters

SCHEMA = "doc_id long, text string, lang string, row string"


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty, odd and long texts, repeated rows, and a column named as one used inside."""
    rng = random.Random(3)
    words = ["the", "thing", "naïve", "été", "漢字", "a@b.org", "10.0.0.1", "\n", "  ", "<s>", "▁", "🙂", "don't"]
    texts = [None, "", " ", "one", "one", "a ▁ b", " ".join(rng.choices(words, k=4000))] + [" ".join(rng.choices(words[:7], k=rng.randrange(30))) for _ in range(40)]
    rows = [(i, t, ("en", "fr", None, "漢")[min(i % 5, 3)], "x") for i, t in enumerate(texts)] + [(3, "one", "en", "x")] * 2
    return spark.createDataFrame(rows, SCHEMA)


def _aligned(rows):
    import sentencepiece
    from tokenizers import Tokenizer

    folder, letters = os.environ["TOKENIZER_DIR"], byte_letters()
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    counts, out = Counter(), []
    for doc, text in rows:
        whole = f" {text}".encode()
        a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text or "")
        parts = [[bytes(letters[c] for c in first.id_to_token(i)) for i in a], [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(second.id_to_piece, b)]]
        if not text or any(b"".join(p) != whole for p in parts):
            out.append((doc, 0, 0, [], ""))
            continue
        ends = [{sum(map(len, side[: i + 1])): i for i in range(len(side))} for side in parts]
        groups, links, at = [], [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            i, j = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(map(str, a[at[0] : i])) + "|" + ",".join(map(str, b[at[1] : j])))
            links.append((a[i - 1], b[j - 1]))
            at = i, j
        counts.update(links)
        out.append((doc, len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return sorted((doc, a, b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest) for doc, a, b, links, digest in out)


def test_alignment_counts_every_link(docs):
    docs = docs.withColumn("text", F.substring("text", 1, 3000))
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    want = _aligned([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert sorted(map(tuple, alignment.align_tokenizers(docs, *files).collect())) == want
    # Many small runs, merged in several steps.
    assert sorted(map(tuple, alignment.align_tokenizers(docs.repartition(3), *files, run=40, fan_in=3).collect())) == want
    assert alignment.align_tokenizers(docs.limit(0), *files).count() == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_patterns_find_what_plain_expressions_find():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices("a1.@-+ _(%5", k=rng.randrange(50)))
        want = [(kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, text) if personal_data.is_valid(kind, m.group())]
        assert personal_data.pattern_spans(text) == want
    assert personal_data.pattern_spans("4111 1111 1111 1111, 4111 1111 1111 1112, 300.1.1.1") == [("card", 0, 19)]
    assert personal_data.pattern_spans("1" * 300_000 + "a" * 300_000) == []


def _labelled(count, seed):
    rng, rows = random.Random(seed), []
    word = lambda: "".join(rng.choices("abcdeilnorst", k=rng.randrange(3, 8)))
    for _ in range(count):
        kind = rng.choice(["email", "phone", None])
        number = "".join(rng.choices("0123456789", k=10))
        item = {"email": f"{word()} (at) {word()} (dot) org", "phone": f"({number[:3]}) {number[3:6]}-{number[6:]}", None: rng.choice([f"{number[:4]}-{number[4:6]}", f"{word()} at {word()}", number])}[kind]
        before = f"{word()} {word()} "
        rows.append((f"{before}{item}, {word()} {word()}", [(kind, len(before), len(before) + len(item))] if kind else []))
    return rows


def test_the_field_finds_other_spellings():
    field = personal_data.train(*zip(*_labelled(400, 1)))
    held_out = _labelled(200, 2)
    found = personal_data.find_spans([text for text, _ in held_out], field)
    right = sum([s[:3] for s in spans] == known for spans, (_, known) in zip(found, held_out))
    assert right >= 190


def test_best_labels_match_a_plain_search():
    import numpy as np

    rng = np.random.default_rng(4)
    field = personal_data.Field(rng.normal(size=(5, personal_data.SHAPES, personal_data.LABELS)), personal_data._allowed() + rng.normal(size=(9, 9)))
    for size in (1, 2, 7, 60):
        shape = np.append(rng.integers(2, 200, size), 0)  # chains end with a break
        score, best = field.scores(shape), [(0.0, [0])] + [(personal_data.NEVER, [k]) for k in range(1, 9)]
        for row in score:
            best = [max((total + field.steps[path[-1], k] + row[k], [*path, k]) for total, path in best) for k in range(9)]
        assert field.labels(shape).tolist() == max(best)[1][1:]


def test_personal_data_keeps_rows_and_positions(spark, docs):
    none = spark.createDataFrame([], "text string, spans array<struct<kind: string, start: int, end: int>>")
    rows = personal_data.mark_personal_data(docs, none).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert [tuple(s)[:3] for s in r["spans"]] == sorted(personal_data.pattern_spans(r["text"] or ""), key=lambda s: (s[1], personal_data.KINDS.index(s[0])))
        assert all(r["text"][s["start"] : s["end"]] in ("a@b.org", "10.0.0.1") for s in r["spans"])
    assert personal_data.count_personal_data(docs.limit(0), none).count() == 0


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, fanout):
    """Root of ``digest, members`` nodes, and per member all siblings on its way, each level before and after."""
    paths = {m: [] for _, members in nodes for m in members}
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i, (_, members) in enumerate(run):
                for m in members:
                    paths[m].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1 :])))
        nodes = [(_hash(*(d for d, _ in run)), [m for _, members in run for m in members]) for run in runs]
    return nodes[0][0], paths


@pytest.mark.parametrize("fanout, height", [(2, 9), (2, 2), (3, 1)])
def test_manifest_matches_a_plain_tree(docs, fanout, height):
    columns = ["doc_id", "lang", "text"]
    docs = docs.dropDuplicates(["doc_id"])
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {r["doc_id"]: _hash(*(part(r[c]) for c in columns)) for r in docs.collect()}
    langs = {}
    for r in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        langs.setdefault(r["lang"], []).append(r["doc_id"])
    trees = {lang: _tree([(leaves[i], [i]) for i in ids], fanout) for lang, ids in langs.items()}
    ordered = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    root, above = _tree([(trees[lang][0], [lang]) for lang in ordered], fanout)
    rows = merkle.manifest(docs, columns, fanout=fanout, height=height).withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("path"))).collect()
    assert len(rows) == len(leaves)
    for r in rows:
        lang = next(x for x, ids in langs.items() if r["doc_id"] in ids)
        assert (r["leaf"], r["subroot"], r["root"], r["folded"]) == (leaves[r["doc_id"]], trees[lang][0], root, root)
        assert [tuple(level) for level in r["path"]] == trees[lang][1][r["doc_id"]] + above[lang]


def test_manifest_of_repeated_rows_and_of_none(docs):
    rows = merkle.manifest(docs, ["doc_id", "text"]).withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("path")))
    assert rows.where("folded = root").count() == docs.count()
    assert merkle.manifest(docs.limit(0), ["doc_id", "text"]).count() == 0


def test_products_of_a_tree_equal_those_in_order():
    import numpy as np

    rng = np.random.default_rng(2)
    for count in range(1, 12):
        sizes = [1, *rng.integers(1, 5, count)]
        matrices = [rng.integers(-9, 9, (a, b)).astype(float) for a, b in zip(sizes, sizes[1:])]
        want = [matrices[0]]
        for m in matrices[1:]:
            want.append(pieces.combine(want[-1], m))
        assert all((a == b).all() for a, b in zip(pieces.running(matrices), want, strict=True))
