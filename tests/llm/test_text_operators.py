"""Text operators against brute force, on small rows with odd ones among them.

All texts are made up for the tests.
"""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from lakeloom.llm import (
    chunked_encoding,
    language,
    license_notices,
    nearest_vectors,
    page_text,
    passage_quality,
    phrase_index,
    repeated_text,
    simhash,
    token_store,
)
from lakeloom.llm.components import connected_components
from lakeloom.workspace import new_lake_root

DOCS = "doc_id long, text string, row string, kept string"
WORDS = "river stone light garden window paper morning bridge letter music winter silver forest market".split()


def _text(seed, words=80):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + chosen.choice(["", "", "", ",", ".\n", "s"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    passage = _text(99, 90)
    return [
        (1, _text(1) + passage, "x", None), (2, passage + _text(2), None, "y"), (3, None, "x", "y"), (4, "", "", ""),
        (5, "ab" * 400, "x", "y"), (6, _text(6), "x", "y"), (7, _text(6), "x", "y"), (8, _text(6) + " end", "x", "y"),
        (9, "  \n\t ", "x", "y"), (10, "é" * 500 + " don't <|endoftext|>  stop!", "x", "y"), (11, _text(11, 4000), "x", "y"),
    ]  # two columns carry names that the operators use themselves


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_is_that_of_the_whole_text(docs, rows):
    path = _tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r for r in chunked_encoding.encode_documents(docs, path, decode=True).collect()}
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[doc_id]["ids"], "<u4").tolist() == ids
        assert got[doc_id]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert chunked_encoding.encode_documents(docs.limit(0), path).count() == 0


def test_token_store_round_trip(spark, docs, rows):
    path = _tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    store = token_store.write_store(docs.union(docs.where("doc_id = 6")), path, new_lake_root(spark, "store"))
    got = token_store.read_documents(store, store.entries).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(got, sorted([(r[0], r[1] or "") for r in [*rows, rows[5]]]), strict=True):
        ids = library.encode(text, add_special_tokens=False).ids + [0]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    unknown = spark.createDataFrame([(77, 0), (2, 0)], "doc_id long, copy int")
    assert [r["doc_id"] for r in token_store.find_documents(store, unknown).collect()] == [2]


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(docs, rows):
    got = {r[0]: (r[1] % 2**64, r[2]) for r in simhash.near_copies(simhash.fingerprints(docs)).collect()}
    prints = {doc_id: _fingerprint(text) for doc_id, text, *_ in rows}
    groups = {doc_id: doc_id for doc_id in prints}
    for _ in prints:
        for a in prints:
            near = [b for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3]
            groups[a] = min(groups[b] for b in near)
    assert got == {doc_id: (prints[doc_id], groups[doc_id]) for doc_id in prints}
    assert got[7][1] == 6 and got[3][1] == got[4][1] == got[9][1] == 3


def test_bit_sliced_neighbours():
    chosen = np.random.default_rng(3)
    values = np.repeat(chosen.integers(0, 2**63, 20, np.uint64), 12)
    for _ in range(3):
        values = values ^ (np.uint64(1) << chosen.integers(0, 64, len(values)).astype(np.uint64))
    near = np.unpackbits(simhash.neighbours(values, 3).view(np.uint8), axis=1, bitorder="little")[:, : len(values)]
    assert (near.astype(bool) == (np.bitwise_count(values[:, None] ^ values) <= 3)).all()


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (101, 100)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


def _without_repeats(rows, length):
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    times = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    kept = {}
    for doc_id, text in texts.items():
        gone = {b for i in range(len(text) - length + 1) if times[text[i : i + length]] > 1 for b in range(i, i + length)}
        kept[doc_id] = bytes(c for i, c in enumerate(text) if i not in gone)
    return kept


@pytest.mark.parametrize("length", [60, 400])
def test_repeats_are_removed(docs, rows, length):
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeated_text.remove_repeats(docs.drop("kept"), length).collect()}
    assert got == _without_repeats(rows, length)


def test_one_copy_of_a_passage_can_stay(spark):
    passage = _text(5, 120)
    docs = spark.createDataFrame([(i, f"{_text(i, 30)} é{passage}é {_text(i + 50, 30)}") for i in range(20, 24)], "doc_id long, text string")
    texts = [r["kept"].decode() for r in repeated_text.remove_repeats(docs, 200, True, True).collect()]
    assert sum(passage in text for text in texts) == 1
    assert sum(passage[200:400] in text for text in texts) == 1


def test_benchmark_passages(spark, docs, rows):
    items = [(1, rows[10][1][500:700]), (2, "Winter, SILVER"), (3, None), (None, _text(6)[:120]), (4, "..."), (2, "Winter, SILVER")]
    got = {r["doc_id"]: r for r in phrase_index.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    for doc_id, text, *_ in rows:
        words, hit, found = find((text or "").lower()), set(), set()
        for item, wanted in items:
            wanted = find((wanted or "").lower())
            size = min(13, len(wanted))
            for i in range(len(wanted) - size + 1 if size else 0):
                for j in range(len(words) - size + 1):
                    if words[j : j + size] == wanted[i : i + size]:
                        hit |= set(range(j, j + size))
                        found |= {str(item)} if item else set()
        row = got[doc_id]
        assert (row["n_words"], row["words"], row["items"]) == (len(words), sorted(hit), sorted(found))
        assert row["contaminated"] == (bool(hit) and 20 * len(hit) >= len(words))


def test_top_scores(spark):
    chosen = np.random.default_rng(4)
    vectors = [(i, chosen.normal(0, 0.3, 8).tolist()) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 340)]
    odd = [(900, None), (901, []), (902, [float("nan")] * 8), (903, [None] * 8)]
    table = nearest_vectors.whole_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"))
    got = nearest_vectors.top_scores(table, table.where("vec_id % 20 = 0"), 5, pivots=6)
    whole = {i: np.floor(64 * np.array(v, np.float32).astype(float)) for i, v in vectors}
    wanted = set()
    for query in range(0, 340, 20):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        wanted |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == wanted


def test_licence_notices(spark):
    mit = next(text for name, text in license_notices.TEMPLATES if name == "MIT" and len(text) > 200)
    texts = [(1, f"Intro\nreleased under the mit licence\nReleased under the MIT License!\n\n{mit[:150]}\n{mit[150:]}\n\nEnd"), (2, None), (3, "")]
    got = license_notices.find_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["kind"], r["place"], r["license"]) for r in got) == [(1, "line", 2, "MIT"), (1, "paragraph", 1, "MIT")]


def test_licence_notices_within_other_text(spark):
    header = next(text for name, text in license_notices.TEMPLATES if name == "Apache-2.0" and text.startswith("Unless"))
    texts = [
        (1, "Copyright 2020 Jane Doe. Licensed under the Apache License, Version 2.0. All is well."),
        (2, f"{_text(1, 300)} {header} {_text(2, 300)}".replace("\n", " ")),
        (3, "Released under the MIT License\nCode by Jo, and much more of it. Released under the MIT License, as said above."),
    ]
    got = license_notices.find_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["kind"], r["place"], r["license"]) for r in got) == [
        (1, "words", 4, "Apache-2.0"), (2, "words", 300, "Apache-2.0"), (3, "line", 0, "MIT"), (3, "words", 13, "MIT"),
    ]
    assert {r["doc_id"]: r["passage"] for r in got}[1] == "Licensed under the Apache License, Version 2.0."


def test_licence_variants_and_versions_are_told_apart(spark):
    notices = {
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
        "Licensed under the MIT License": "MIT",
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "This work is licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Neither the name of Acme nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.": "BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
    }
    texts = [*notices, *(f"We met at noon. {notice.rstrip('.')}. Then we went home." for notice in notices)]
    got = license_notices.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == list(enumerate([*notices.values()] * 2))


def test_full_licence_texts(spark):
    full = {name: text for name, text in license_notices.TEMPLATES if len(text) > 600}
    texts = [(i, f"{_text(i, 50)}\n\n{text}\n\n{_text(i + 99, 50)}") for i, text in enumerate(full.values())]
    got = license_notices.find_notices(spark.createDataFrame(texts, "doc_id long, text string").repartition(4)).where("kind = 'words'").collect()
    longest = {}
    for r in got:
        longest[r["doc_id"]] = max(longest.get(r["doc_id"], (0, "")), (len(r["passage"]), r["license"]))
    assert len(full) > 15 and [longest[i][1] for i in range(len(full))] == list(full)


def test_main_text_of_pages(spark):
    body = "<p>One &amp; two,\n  three. It was a long day, and nobody wanted to go home.</p><p>Four<br>five <b>six</b></p>"
    page = f"<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><article><h1>Title</h1>{body}<script>p('</p>')</script></article><div class=comments><p>Nice one!</p></div><footer>Foot"
    rows = [(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<div>" * 3000)]
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    main = "Title\n\nOne & two, three. It was a long day, and nobody wanted to go home.\n\nFour five six"
    assert got == {1: main, 2: "", 3: "", 4: ""}


def test_head_without_end_tag_and_formulas():
    words = "It was a long day, and nobody wanted to go home. " * 3
    article = f"<article><h1>Title</h1><p>{words}</p><p>Here <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>TeX</annotation></semantics></math> holds. {words}</p></article>"
    head = "<html><head>\n<title>T</title><script>p('<div>')</script>\n<meta charset=utf-8>"
    main = f"Title\n\n{words.strip()}\n\nHere x=2 holds. {words.strip()}"
    model = page_text.page_model()
    assert model.main_text(head + article) == main
    assert model.main_text(f"{head}</head><body>{article}</body></html>") == main
    assert model.main_text(f"<html><head><title>T</head><body>{article}</body></html>") == main


def test_quality_is_learned_from_labels(spark):
    good = [(i, _text(i, 200)) for i in range(60)]
    bad = [(i, " ".join(["BUY!!"] * 90) if i % 2 else _text(i).replace(" ", " | $$ ")) for i in range(60, 120)]
    docs = spark.createDataFrame([*good, *bad, (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3] + [(3, None)], "doc_id long, quality int")
    model = passage_quality.learn_quality(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", passage_quality.quality_score(model)("text")).collect()}
    right = [(scores[i] >= 0.7) == (i < 60) for i in range(0, 120, 3)]
    assert np.mean(right) > 0.95 and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 122
    assert passage_quality.learn_quality(docs, labels.limit(0)) is None


def test_languages_by_cross_parsing(spark):
    other = {"river": "fluss", "stone": "stein", "light": "licht", "garden": "gärten", "window": "fenster"}
    texts = [(i, _text(i) if i % 2 else " ".join(other.get(w, w[::-1] + "en") for w in _text(i).split()), "ab"[i % 2]) for i in range(40)]
    docs = spark.createDataFrame([*texts, (90, None, "a"), (91, " 12 !", "b"), (92, _text(3), None)], "doc_id long, text string, lang string")
    found = language.identify_languages(docs, language.reference_texts(docs.where("doc_id < 20 or doc_id >= 90")))
    got = {r["doc_id"]: r["language"] for r in found.collect()}
    assert all(got[i] == "ab"[i % 2] for i in range(20, 40)) and got[90] == got[91] == "und" and got[92] == "b"
    assert {r["language"] for r in language.identify_languages(docs, ()).collect()} == {"und"}


def test_articles_of_many_short_parts_stay_whole():
    words = "It was a long day, and nobody wanted to go home."
    menu = "<nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>"
    items = ["200 g flour", "2 eggs", "salt", "a little oil", "50 g sugar", "one lemon", "butter", "milk"]
    listed = "".join(f"<li>{item}</li>" for item in items)
    model = page_text.page_model()
    for page, main in [
        (f"<div class=content><h1>Pancakes</h1><ul>{listed}</ul><p>{words * 4}</p></div>", ["Pancakes", *items, words * 4]),
        (f"<article><ul>{listed}</ul><p>{words}</p></article>", [*items, words]),
        ("<article><p>See <a href=/a>the report</a>.</p><p>Then <a href=/b>one</a> came.</p></article>", ["See the report.", "Then one came."]),
        (f"<article><p>{words}</p><p title=it's>One's own.</p><p data-x='>'>{words}</p></article>", [words, "One's own.", words]),
    ]:
        assert model.main_text(f"<html><body>{menu}{page}<footer>© Us</footer></body></html>") == "\n\n".join(main)


def test_marginals_are_those_of_all_labellings():
    model = page_text.page_model()
    nodes = page_text.parse("<div class=menu><p>Home</p></div><article><p>One, two.</p><ul><li>three</li></ul></article>")
    totals = np.zeros((len(nodes), 2))
    for labels in itertools.product((0, 1), repeat=len(nodes)):
        chance = 1.0
        for node, label in zip(nodes, labels):
            if node.parent >= 0:
                chance *= model._edge(node, nodes[node.parent])[labels[node.parent]][label]
            chance *= model._odds(node, nodes[node.parent]) if label else 1
        totals[range(len(nodes)), labels] += chance
    assert np.allclose(model.marginals(nodes), totals[:, 1] / totals.sum(axis=1))


def test_words_of_any_length_are_told_apart():
    long = b"x" * (phrase_index.LIMIT + 5)
    text = b"one " + long + b" two " + long + b"y " + long
    hashes, starts = phrase_index.words(text, np.array([len(text)]))
    assert len(starts) == 5 and hashes[1] == hashes[4] and len(set(hashes.tolist())) == 4


def test_every_letter_of_large_scripts_counts():
    # Made-up text: two languages that use 3,000 and 2,500 characters of one script.
    draw = random.Random(5)
    scripts = {"a": range(0x4E00, 0x4E00 + 3000), "b": range(0x4E00 + 3000, 0x4E00 + 5500)}
    texts = {name: "".join(chr(draw.choice(script)) for _ in range(20_000)) for name, script in scripts.items()}
    parser = language.Parser(tuple(texts.items()))
    symbols = {tuple(parser.clean(np.array([ord(c)], np.uint32)).tolist()) for text in texts.values() for c in set(text)}
    assert len(symbols) == len(set("".join(texts.values())))
    for number, script in enumerate(scripts.values()):
        text = "".join(chr(draw.choice(script)) for _ in range(200))
        counts = parser.phrases([parser.clean(np.frombuffer(text.encode("utf-32-le"), np.uint32))])[0]
        assert counts.argmin() == number
