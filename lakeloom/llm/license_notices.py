"""Find licence notices in documents with DataFrame functions alone.

Texts are normalised to words and compared with licence templates by the Dice
coefficient of their sets of word pairs. Compared are whole lines, whole paragraphs of
several lines and, for notices that share their line with other text or span several
paragraphs, runs of as many words as a template has. A match has to hold most pairs of
its template; ``keywords`` picks words that cannot all be missing. Documents without
any of them are dropped first, and a run is laid wherever a pair with a keyword stands
at the place that it has in the template.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.license_templates import TEMPLATES

SIMILARITY = 0.8
#: Words of any text; they are keywords only where a template has no others.
COMMON = frozenset("a all an and any are as at be by for from if in is it may not of on or other such terms that the this to under version with you your".split())
#: Long texts repeat their keywords, so this many pairs with one are enough to find them.
PAIRS_WITH_KEYWORD = 20
WORD = "[\\p{L}\\p{N}]+"
NO_WORD = "[^\\p{L}\\p{N}]"


def word_pairs(text: str) -> list[str]:
    """Neighbouring words of a template in their order, normalised as passages are."""
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def keywords(templates: list[set[str]], similarity: float) -> list[str]:
    """A few words of which every match of every template holds one at least.

    A match misses at most a share ``1 - s / (2 - s)`` of a template's pairs, so words
    that occur in more pairs than that cannot all be missing. The word that serves
    most templates is taken first; numbers and words that any text has come last.
    """
    chosen: list[str] = []
    short = [min(PAIRS_WITH_KEYWORD, int(len(pairs) * (1 - similarity / (2 - similarity)) + 1e-9) + 1) for pairs in templates]
    left = [set(pairs) for pairs in templates]
    while any(need > 0 for need in short):
        gains: Counter[str] = Counter()
        for pairs, need in zip(left, short):
            if need > 0:
                own = Counter(word for pair in pairs for word in set(pair.split()))
                gains.update({word: min(times, need) / need for word, times in own.items()})
        best = max(gains, key=lambda word: (word not in COMMON and not word.isdigit(), gains[word], word))
        chosen.append(best)
        for at, pairs in enumerate(left):
            held = {pair for pair in pairs if best in pair.split()}
            short[at] -= len(held)
            left[at] = pairs - held
    return chosen


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _constant(value: object, ddl: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), ddl)


def _pairs(words: Column) -> Column:
    """Neighbouring words; ``words`` may carry the marks that follow them."""
    plain = F.transform(words, lambda x: F.regexp_replace(F.lower(x), NO_WORD, ""))
    return _let(plain, lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b)))


def _words(text: Column) -> Column:
    """Words of a text, each with the marks and spaces up to the next one."""
    return F.regexp_extract_all(text, F.lit(f"{WORD}{NO_WORD}*"), F.lit(0))


def _match(pairs: Column, template: Column) -> Column:
    """How well distinct pairs match a template; ``rank`` is the shared pairs less those that only one side has."""
    shared = F.size(F.array_intersect(pairs, template["pairs"]))
    both = F.size(pairs) + F.size(template["pairs"])
    return _let(shared, lambda n: F.struct((3 * n - both).alias("rank"), (2 * n / both).alias("similarity"), template["license"].alias("license")))


def find_notices(
    docs: DataFrame, templates: list[tuple[str, str]] | None = None, similarity: float = SIMILARITY
) -> DataFrame:
    """Passages that match a licence template: one row for each.

    ``templates`` are pairs of a licence name and a text of two words or more. Returns
    ``doc_id``, ``kind`` (``line``, ``paragraph`` or ``words``), ``place`` (number of the
    line, paragraph or first word in the document, from 0), ``license``, ``similarity``
    and the ``passage`` as written. The template with the most shared pairs, less those
    that only one side has, counts; the later name on ties. Runs of words do not overlap
    each other, and are left out within a line or paragraph that matches as a whole.
    NULL and empty texts hold none; repeated rows are reported each; other columns of
    ``docs`` are ignored.
    """
    known = [(name, pairs) for name, text in (TEMPLATES if templates is None else templates) if (pairs := word_pairs(text))]
    if not known:
        return docs.sparkSession.createDataFrame([], "doc_id long, kind string, place int, license string, similarity double, passage string")
    chosen = set(keywords([set(pairs) for _, pairs in known], similarity))
    hint = f"(?:^|{NO_WORD})(?:{'|'.join(sorted(chosen))})(?:$|{NO_WORD})"
    places: dict[str, list[dict[str, int]]] = defaultdict(list)
    for number, (_, pairs) in enumerate(known):
        times = Counter(pairs)
        for at, pair in enumerate(pairs):
            # In long texts, pairs that occur once are enough and fix the place.
            if not chosen.isdisjoint(pair.split()) and (times[pair] == 1 or len(pairs) <= 3 * PAIRS_WITH_KEYWORD):
                places[pair].append({"template": number, "at": at})
    all_templates = _constant(
        [{"license": name, "length": len(pairs), "pairs": sorted(set(pairs))} for name, pairs in known],
        "array<struct<license: string, length: int, pairs: array<string>>>",
    )
    all_places = _constant(places, "map<string, array<struct<template: int, at: int>>>")
    low, high = similarity / (2 - similarity), (2 - similarity) / similarity

    def whole(kind: str, parts: Column, fits: Callable[[Column], Column]) -> Column:
        """Lines or paragraphs that match, with the numbers of their first word and of the word after them."""

        def best(pairs: Column) -> Column:
            near = F.filter(all_templates, lambda t: F.size(pairs).between(F.size(t["pairs"]) * low - 1e-9, F.size(t["pairs"]) * high + 1e-9))
            return F.array_max(F.filter(F.transform(near, lambda t: _match(pairs, t)), lambda m: m["similarity"] >= similarity))

        def matched(all_parts: Column) -> Column:
            hits = F.filter(
                F.transform(all_parts, lambda x, i: F.struct(i.alias("place"), x.alias("passage"))),
                lambda x: fits(x["passage"]) & F.lower(x["passage"]).rlike(hint),
            )
            scored = F.transform(hits, lambda x: F.struct(x["place"], x["passage"], _let(F.array_distinct(_pairs(_words(x["passage"]))), best).alias("best")))
            return F.transform(
                F.filter(scored, lambda x: x["best"].isNotNull()),
                lambda x: _let(
                    F.size(_words(F.array_join(F.slice(all_parts, F.lit(1), x["place"]), "\n"))),
                    lambda first: F.struct(
                        F.lit(kind).alias("kind"), x["place"].alias("place"), x["best"].alias("best"), x["passage"].alias("passage"),
                        first.alias("first"), (first + F.size(_words(x["passage"]))).alias("end"),
                    ),
                ),
            )

        return _let(parts, matched)

    def runs(words: Column, taken: Column) -> Column:
        """Runs of words that match, best first, without those that a better match overlaps."""

        def found(pairs: Column) -> Column:
            hits = F.filter(F.transform(pairs, lambda x, i: F.when(x.isin(list(places)), F.struct(x.alias("pair"), i.alias("at")))), lambda x: x.isNotNull())
            starts = F.transform(
                hits,
                lambda x: F.transform(F.element_at(all_places, x["pair"]), lambda p: F.struct(p["template"], F.greatest(x["at"] - p["at"], F.lit(0)).alias("first"))),
            )

            def scored(x: Column) -> Column:
                return _let(
                    F.get(all_templates, x["template"]),
                    lambda t: F.struct(
                        _let(F.array_distinct(F.slice(pairs, x["first"] + 1, t["length"])), lambda own: _match(own, t)).alias("best"),
                        x["first"].alias("first"), F.least(x["first"] + t["length"] + 1, F.size(pairs) + 1).alias("end"),
                    ),
                )

            good = F.filter(F.transform(F.array_distinct(F.flatten(starts)), scored), lambda x: x["best"]["similarity"] >= similarity)
            free = F.filter(
                good,
                lambda x: ~F.exists(
                    taken,
                    lambda y: (x["first"] < y["end"]) & (y["first"] < x["end"])
                    & (((x["first"] >= y["first"]) & (x["end"] <= y["end"])) | (x["best"]["rank"] <= y["best"]["rank"])),
                ),
            )
            return _let(
                F.sort_array(free, asc=False),
                lambda all_runs: F.aggregate(
                    all_runs,
                    F.slice(all_runs, 1, 0),
                    lambda kept, x: F.when(F.exists(kept, lambda y: (x["first"] < y["end"]) & (y["first"] < x["end"])), kept).otherwise(F.concat(kept, F.array(x))),
                ),
            )

        return F.transform(
            _let(_pairs(words), found),
            lambda x: F.struct(
                F.lit("words").alias("kind"), x["first"].alias("place"), x["best"].alias("best"),
                F.rtrim(F.array_join(F.slice(words, x["first"] + 1, x["end"] - x["first"]), "")).alias("passage"), x["first"].alias("first"), x["end"].alias("end"),
            ),
        )

    text = F.col("text")
    passages = F.concat(
        whole("line", F.split(text, "\r?\n"), lambda x: F.lit(True)),
        whole("paragraph", F.split(text, "\r?\n\\s*\n"), lambda x: F.trim(x).contains("\n")),
    )
    every = _let(passages, lambda taken: F.concat(taken, _let(_words(text), lambda words: runs(words, taken))))
    return (
        docs.select("doc_id", "text")
        .where(F.lower("text").rlike(hint))
        .select("doc_id", F.explode(every).alias("part"))
        .select("doc_id", "part.kind", "part.place", "part.best.license", "part.best.similarity", "part.passage")
    )
