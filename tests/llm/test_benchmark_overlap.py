"""Test passages in documents, against a search for every window."""

from __future__ import annotations

import random
import re

from mixweek.llm import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_search(docs: list, items: list) -> list:
    """Every window of every item, looked up at every place of every document."""
    windows: dict[tuple, set] = {}
    for item_id, text in items:
        item = words(text)
        for k in range(max(1, len(item) - 9) if item else 0):
            windows.setdefault(tuple(item[k:k + 10]), set()).add(str(item_id))
    found = []
    for doc_id, text in docs:
        doc, hit, ids = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(doc) - size + 1):
                match = windows.get(tuple(doc[k:k + size]))
                if match:
                    hit.update(range(k, k + size))
                    ids |= match
        found.append((doc_id, len(doc), len(hit), sorted(ids)))
    return sorted(found, key=str)


def test_passages_equal_a_search_for_every_window(spark):
    chance = random.Random(4)
    some = lambda n, names=30: [f"w{chance.randrange(names)}" for _ in range(n)]
    items = [(k, " ".join(some(chance.choice([10, 11, 25, 60])))) for k in range(30)]
    # Made up for the test: short, repeated, empty and null items, and one of a word that occurs everywhere.
    items += [(40, "Only THREE words"), (41, "w1 w2"), (42, "été 7"), (43, ""), (44, None), (45, "?!"), (45, "one two three four five"),
              (46, items[0][1]), (47, "a " * 30), (0, items[0][1])]
    docs = []
    for k in range(300):
        text = some(chance.randrange(80))
        for _ in range(chance.randrange(4)):
            source = words(items[chance.randrange(len(items))][1])
            cut = chance.randrange(len(source) + 1)
            at = chance.randrange(len(text) + 1)
            text[at:at] = source[cut:cut + chance.choice([5, 9, 10, 11, 40])]
        docs.append((k, chance.choice([" ", "\n", ", ", "-"]).join(text).upper() if k % 3 else " ".join(text)))
    docs += [(1000, None), (1001, ""), (1002, "\x00 ."), (1003, "x" * 100_000 + " " + items[3][1]), (1003, items[4][1]),
             (1003, items[4][1]), (1004, "a " * 20_000), (None, items[5][1]), (1005, "ÉTÉ 7 été 7"),
             (1006, " ".join(some(50_000, 2000)) + " only three words")]
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in docs], "doc_id long, text string, items string, row int")
    tests = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id int, text string, gram string")
    found = benchmark_overlap.find_passages(table, tests).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=str) == by_search(docs, items)
    assert benchmark_overlap.find_passages(table.limit(0), tests).count() == 0
    clean = benchmark_overlap.find_passages(table, tests.limit(0)).collect()
    assert len(clean) == len(docs) and all(r.n_hit == 0 and r["items"] == [] for r in clean)


def test_items_without_an_id_mark_words_only(spark):
    docs = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "b c")], "item_id long, text string")
    row = benchmark_overlap.find_passages(docs, items).first()
    assert (row.n_hit, row["items"], [tuple(p) for p in row.passages]) == (2, [], [(1, 3)])


def test_report_of_a_data_folder(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()
    found = benchmark_overlap.benchmark_overlap(spark, small_dir).collect()
    expected = {i: rest for i, *rest in by_search(docs, items)}
    from hashlib import sha256
    for r in found:
        n_words, n_hit, ids = expected[r.doc_id]
        assert tuple(r)[1:] == (n_words, n_hit, len(ids), sha256(",".join(ids).encode()).hexdigest(), n_hit > 0)
    assert len(found) == len(docs)
