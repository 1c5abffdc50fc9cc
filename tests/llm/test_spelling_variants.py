"""Spelling variants against a comparison of all words with all others. All words are made up."""

import random
import re
from collections import Counter

from lakeloom.llm import spelling_variants


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _expected(counts):
    rows = {}
    for word, n in counts.items():
        near = [other for other in counts if _near(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        rows[word] = (best if best and counts[best] >= 5 * n else None, n, len(near))
    found = set()
    for word, (form, n, near) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        found.add((word, form, root, n, near, counts[form] if form else None))
    return found


def test_variants_of_random_words(spark):
    chosen = random.Random(8)
    counts = {}
    for _ in range(250):
        word = "".join(chosen.choice("abé") for _ in range(chosen.choice([2, 3, 6, 7, 9, 11])))
        for _ in range(4):
            counts[word] = chosen.choice([1, 2, 5, 30, 200])
            place = chosen.randrange(max(1, len(word)))
            word = word[:place] + chosen.choice(["", "a", "b", "ab", "éé"]) + word[place + 1 :]
    long = "".join(chosen.choice("acgt") for _ in range(300))
    counts |= {long: 9, long[1:]: 1, long[:-1]: 1, long[:150] + "x" + long[150:]: 1, long[:70] + "x" + long[71:]: 45}
    counts = {word: n for word, n in counts.items() if len(word) > 1}
    got = spelling_variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in got.collect()} == _expected(counts)


def test_words_of_texts(spark):
    texts = ["Straße ÉCOLES écoles-Écoles river4rivers"] * 5 + ["RIVERS rivers", None, "", "rivers×Rivers \u0100rivers"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    runs = re.findall("[A-Za-zÀ-ÿ]+", "\n".join(filter(None, texts)))
    counts = Counter(re.sub("[A-Z]", lambda letter: letter[0].lower(), run) for run in runs)
    wanted = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    assert dict(spelling_variants.frequent_words(docs.repartition(3)).collect()) == wanted and len(wanted) == 4
    assert spelling_variants.group_variants(spelling_variants.frequent_words(docs.limit(0))).count() == 0
