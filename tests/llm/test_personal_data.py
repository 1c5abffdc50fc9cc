"""Personal data against plain patterns and enumeration. All texts and values are made up."""

import itertools
import random
import re

import numpy as np

from lakeloom.llm import personal_data
from lakeloom.llm.labelled_contacts import labelled_texts

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _plain(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            fits = [
                True, all(int(part) < 256 for part in re.findall("[0-9]+", match[0])),
                14 <= len(digits) <= 19 and _luhn(digits), 10 <= len(digits) <= 15,
            ][kind]
            found += [(match.start(), kind, match.end())] * fits
    return sorted(found)


def test_plain_cases_are_those_of_the_patterns():
    chosen = random.Random(5)
    pieces = ["@", ".", "-", " ", "+", "a", "é", "1", "25", "300", "4111 1111 1111 1111", "jo@a.b", "\n", "(", "0.0.0.1", "+44 20 7946 0000"]
    texts = ["".join(chosen.choices(pieces, k=chosen.randrange(1, 25))) for _ in range(20000)]
    for text in [*texts, *(text for text, _ in labelled_texts(200, 3))]:
        assert personal_data.plain_spans(text) == _plain(text), text
    assert sum(len(personal_data.plain_spans(text)) for text in texts) > 5000
    long = "a" * 300_000 + "1" * 300_000 + "@" + "b" * 300_000
    assert personal_data.plain_spans(long) == []


def test_messages_give_the_marginals_of_a_tree():
    chosen = np.random.default_rng(2)
    own, potentials = chosen.normal(size=(5, 3)), chosen.normal(size=(2, 3, 3))
    ties = np.array([(0, 1, 0), (1, 2, 0), (1, 4, 1), (3, 4, 1)])
    wanted = np.zeros((5, 3))
    for labels in itertools.product(range(3), repeat=5):
        score = sum(own[range(5), labels]) + sum(potentials[kind][labels[a], labels[b]] for a, b, kind in ties)
        wanted[range(5), labels] += np.exp(score)
    assert np.allclose(np.exp(personal_data.pass_messages(own, ties, potentials)[0]), wanted / wanted.sum(axis=1, keepdims=True))


def test_gradients_are_slopes_of_the_likelihood():
    text = "Call +1 (212) 555-0101 or 5550101 now"  # no circle of ties: the likelihood is exact
    found = personal_data.tokens([text], [[]])
    labels = personal_data.true_labels(found, [[(5, 22, "phone"), (26, 33, "phone")]])
    chosen = np.random.default_rng(3)
    weights, potentials = chosen.normal(size=(personal_data.N_FEATURES, 5)), chosen.normal(size=(2, 5, 5))

    def likelihood(weights):
        own = np.zeros((found.nodes, 5))
        own[: len(found.spans)] = found.features @ weights

        def score(labels):
            return own[range(found.nodes), labels].sum() + sum(potentials[k][labels[a], labels[b]] for a, b, k in found.ties)

        return score(labels) - np.log(sum(np.exp(score(some)) for some in itertools.product(range(5), repeat=found.nodes)))

    slopes = personal_data.gradients(personal_data.Field(weights, potentials), found, labels)[0]
    for place in [(0, 4), (0, 0), tuple(np.argwhere(found.features[1])[-1]) + (2,)]:
        moved = weights.copy()
        moved[place] += 1e-5
        assert abs((likelihood(moved) - likelihood(weights)) / 1e-5 - slopes[place]) < 1e-3


def test_distant_alike_tokens_share_a_label(spark):
    field = personal_data.personal_data_field()
    known = labelled_texts(300, seed=77)
    found = wrong = total = 0
    for (text, spans), (plain, every) in zip(known, personal_data.all_spans([text for text, _ in known], field)):
        assert set(plain) <= set(every)
        for start, end, kind in spans:
            total += 1
            found += any(personal_data.KINDS[k] == kind and a < end and start < b for a, k, b in every)
        wrong += sum(not any(a < end and start < b for start, end, _ in spans) for a, _, b in every)
    assert found > 0.85 * total and wrong < 0.01 * total
    filler = "It was a long day, and nobody wanted to go home. " * 40
    text = f"Call +1 (212) 555-0143. {filler} Ann has 5550143 too. {filler} Row 5550199 is empty."
    rows = [(1, text, "x"), (2, None, "x"), (3, "", "x"), (1, text, "x"), (4, "7 " * 50_000, "x")]
    got = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, plain string")).collect()
    assert [r["doc_id"] for r in got] == [1, 2, 3, 1, 4]
    assert [text[s["start"] : s["end"]] for s in got[0]["spans"]] == ["+1 (212) 555-0143", "5550143"]
    assert got[0] == got[3] and not any(r["spans"] for r in (got[1], got[2], got[4]))
