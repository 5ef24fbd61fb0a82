"""Spelling variants against comparing every form with every other."""

from __future__ import annotations

import unicodedata
from collections import Counter

from wordbond.plans.corpus_jobs import records
from wordbond.plans.spelling_jobs import spelling_variants, standard_spellings


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[same:], b[same:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:] or (a[:2] == b[:2][::-1] and a[2:] == b[2:])


def plainly(words: dict[tuple[str, str], int]) -> set[tuple]:
    words = {key: n for key, n in words.items() if n > 0}
    form = {key: unicodedata.normalize("NFKC", key[1]).lower() for key in words}
    forms: Counter = Counter()
    for (lang, word), n in words.items():
        forms[lang, form[lang, word]] += n

    def last(lang: str, name: str) -> str:
        near = [(-n, other.encode()) for (l, other), n in forms.items()
                if l == lang and n >= 100 * forms[lang, name] and len(name) >= 5 and one_edit(name, other)]
        return last(lang, min(near)[1].decode()) if near else name

    found = set()
    for (lang, word), n in words.items():
        end = last(lang, form[lang, word])
        standard = min((-m, w.encode()) for (l, w), m in words.items() if l == lang and form[l, w] == end)[1].decode()
        if word != standard:
            found.add((lang, word, n, standard))
    return found


def test_small_vocabulary_with_every_kind_of_edit(spark):
    # Made-up misspellings of one another.
    counts = {
        "weather": 10**9, "Weather": 10**6, "wether": 400, "waether": 300, "weatherr": 9, "weathen": 10**7, "weathem": 10**4, "wheater": 5,
        "eatherw": 5, "ﬁnish": 3, "finish": 2, "finnish": 500, "café": 7, "café": 8, "cafés": 1, "caté": 900, "house": 10, "houses": 1000,
        "horse": 1000, "hosue": 10, "four": 1, "fours": 100, "x" * 400: 1, "x" * 401: 100, "never": 0, "𝒂bcde": 1, "abcdé": 100,
    }
    rows = [(lang, word, n) for lang in ("eng", "heb") for word, n in counts.items()]
    found = standard_spellings(spark.createDataFrame(rows, "lang string, word string, cnt long")).collect()
    assert sorted(map(tuple, found)) == sorted(plainly({(lang, word): n for lang, word, n in rows}))
    assert ("eng", "weathem", 10**4, "weather") in {tuple(row) for row in found}


def test_corpus(spark, data_root):
    tables = f"{data_root}/sf0.001"
    words: Counter = Counter()
    for row in records(spark, tables).where("w2 is null").collect():
        words[row.lang, row.w1] += row.occurrences
    found = [tuple(row) for row in spelling_variants(spark, tables).collect()]
    assert sorted(found) == sorted(plainly(words)) and found
