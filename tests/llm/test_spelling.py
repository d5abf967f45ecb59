"""Spelling variants, against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from mixweek.llm import spelling


def near_pairs(words: set) -> dict:
    """Each word's words that are equal but for one letter, by blanking or deleting every letter in turn."""
    near, blanked = {w: set() for w in words}, defaultdict(set)
    for w in words:
        for k in range(len(w)):
            blanked[w[:k] + "?" + w[k + 1:]].add(w)
            shorter = w[:k] + w[k + 1:]
            if shorter in words:
                near[w].add(shorter)
                near[shorter].add(w)
    for alike in blanked.values():
        for w in alike:
            near[w] |= alike - {w}
    return near


def by_comparison(texts: list) -> list:
    runs = re.compile("[A-Za-zÀ-ÿ]+")
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    n = Counter(w for t in texts for w in map(lower, runs.findall(t or "")) if len(w) >= 7)
    n = {w: c for w, c in n.items() if c >= 2}
    near = near_pairs(set(n))
    form = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: f for w, f in form.items() if n[f] >= 10 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w) or "", root(w), n[w], len(near[w]), n[form[w]] if w in form else -1) for w in n)


def found_in(table) -> list:
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, -1 if r.form_n is None else r.form_n)
                  for r in spelling.spelling_variants(table).collect())


@pytest.mark.parametrize("block", [40, 20_000])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    chance = random.Random(8)
    # Made up for the test: few letters, so that many words are near; most share an ending or a beginning.
    stems = ["".join(chance.choice("abé") for _ in range(chance.choice([7, 7, 8, 9, 13]))) for _ in range(40)]
    stems += [s[:4] + "aaaa" for s in stems[:20]] + ["a" * 7, "a" * 8, "a" * 9, "ÀÉ" * 5, "abcdefg", "bcdefgh"]

    def worn(word: str) -> str:
        for _ in range(chance.choice([0, 0, 0, 0, 1, 1, 2])):
            k = chance.randrange(len(word))
            word = word[:k] + chance.choice(["", "a", "x", word[k] * 2]) + word[k + 1:]
        return word

    texts = [" ".join(worn(chance.choice(stems[:1 + 3 * (k % 20)])) for _ in range(60)) for k in range(150)]
    texts += [None, "", "short one", "a" * 3000 + " " + "a" * 3000 + " " + "a" * 3001 + "-" + "a" * 3001, "ABCDEFG1abcdefg", texts[0]]
    table = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    expected = by_comparison(texts)
    assert sum(row[4] for row in expected) > 500 and any(row[1] != row[2] for row in expected if row[1])
    assert found_in(table) == expected


def test_blocks_stay_small_when_most_words_begin_alike(spark, monkeypatch):
    chance, near_words, most = random.Random(5), spelling.near_words, 600
    # Made up for the test: 3,000 words with one beginning, half of them with six letters in common.
    words = {"and" + chance.choice(["", "ers"]) + "".join(chance.choice("abcdeo") for _ in range(6)) for _ in range(3000)}
    texts = [" ".join(sorted(words))] * 2

    def checked(rows, backwards):
        assert len(rows) <= most, f"{len(rows)} words in one block"
        return near_words(rows, backwards)

    monkeypatch.setattr(spelling, "BLOCK_WORDS", 100)
    monkeypatch.setattr(spelling, "near_words", checked)
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    assert found_in(table) == by_comparison(texts)


def test_words_without_near_words(spark):
    texts = ["nothing resembles anything"] * 2
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    assert found_in(table) == by_comparison(texts)


def test_no_words(spark):
    table = spark.createDataFrame([(None,), ("a few words",)], "text string")
    assert found_in(table) == [] and found_in(table.limit(0)) == []


def test_documents_of_a_data_folder(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert found_in(table) == by_comparison([r.text for r in table.select("text").collect()])
