import random

from lakeloom.llm.phrase_index import contamination


def _near(words, wanted, window):
    """Whether all words of a passage of ``wanted`` stand close together, by trying every stretch."""
    size = min(window, len(wanted))
    reach = size + size // 2
    return bool(size) and any(
        set(wanted[i : i + size]) <= set(words[j : j + reach])
        for i in range(len(wanted) - size + 1)
        for j in range(len(words))
    )


def test_near_items_equal_a_search_of_every_stretch(spark):
    chance = random.Random(8)
    letters = [c * 2 for c in "abcdefghijkl"]
    docs = [(i, " ".join(chance.choices(letters, k=chance.randrange(60)))) for i in range(60)] + [(60, None), (61, "")]
    items = [(i, " ".join(chance.choices(letters, k=size))) for i, size in enumerate([1, 2, 3, 4, 5, 6, 7, 9, 4, 5, 0])] + [(11, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = contamination(table, spark.createDataFrame(items, "item_id long, text string"), window=5, near=True)
    wanted = {
        doc: sorted(str(item) for item, text in items if _near((words or "").split(), (text or "").split(), 5))
        for doc, words in docs
    }
    rows = got.collect()
    assert {row["doc_id"]: row["near"] for row in rows} == wanted
    assert all(set(row["items"]) <= set(row["near"]) for row in rows)
    assert any(set(row["near"]) - set(row["items"]) for row in rows)
