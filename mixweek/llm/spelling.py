"""Spelling variants: words that differ by one letter, found in an index of suffixes.

If two words differ by one inserted, deleted or replaced letter, one half of
either word is unchanged. The search matches a half exactly, from the word's
end or beginning inwards, and goes on through the other half with one error
allowed. It runs on an FM-index of the delimited vocabulary, where all words
that continue a match are an interval of suffix ranks. An index of the words
read backwards serves the matches that start at a word's beginning.

Spark brings the words together that have such a half in common, so that each
index covers a bounded part of the vocabulary, and only words that may be near
one of its own are looked up in it.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixweek import config

#: Letters that a word has at least.
LEAST_LETTERS = 7
#: Words in one index.
BLOCK_WORDS = 20_000
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 300_000
#: How many times as often as the variant the usual form must occur.
LEAST_RATIO = 10


def count_words(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """How often each word of ``least`` letters or more occurs in all texts: columns word and n.

    Words are runs of the letters A to Z and \\u00C0 to \\u00FF; A to Z count as lower case.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, found = re.compile("[a-zÀ-ÿ]{%d,}" % least), Counter()
        report = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch["text"]:
                found.update(runs.findall((text.as_py() or "").encode().lower().decode()))  # A to Z only
                if len(found) > COUNTED_AT_ONCE:
                    yield report()
                    found.clear()
        yield report()

    return docs.select("text").mapInArrow(add, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class SuffixRanks:
    """FM-index of sorted words, each ended by a delimiter of the lowest rank.

    A match is an interval of suffix ranks. ``before`` narrows it to suffixes
    with a given letter in front. With the delimiter in front, ranks are
    places in the list of words.
    """

    def __init__(self, words: list[str]):
        letters = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        self.alphabet, ranks = np.unique(letters, return_inverse=True)
        self.words, count = len(words), len(letters)
        symbols, place = ranks.astype(np.int64), np.arange(count)
        ends = np.flatnonzero(letters == 0)
        left = np.repeat(ends, np.diff(ends, prepend=-1)) - place  # letters up to the delimiter
        ranks, step = symbols, 1
        while step <= left.max():  # ranks by the first 1, 2, 4, ... letters
            following = np.where(left >= step, ranks[np.minimum(place + step, count - 1)] + 1, 0)
            ranks = np.unique(ranks * (count + 2) + following, return_inverse=True)[1].astype(np.int64)
            step *= 2
        order = np.argsort(ranks, kind="stable")
        self.in_front = np.where(np.isin(order - 1, ends) | (order == 0), 0, symbols[order - 1])
        self.width = count + 1
        self.places = np.sort(self.in_front * self.width + np.arange(count))

    def symbols(self, letters: np.ndarray) -> np.ndarray:
        """Ranks of letters in the index's alphabet; -1 for letters that it lacks."""
        found = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        return np.where(self.alphabet[found] == letters, found, -1)

    def before(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = np.asarray(symbol) * self.width
        return np.searchsorted(self.places, start + low), np.searchsorted(self.places, start + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The letters that occur in front of each interval: its number, and the letter's symbol."""
        sizes, most = high - low, len(self.alphabet)
        few, many = np.flatnonzero(sizes <= most), np.flatnonzero(sizes > most)
        owner = np.repeat(few, sizes[few])
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes[few]) - sizes[few], sizes[few])
        pairs = np.unique(owner * most + self.in_front[low[owner] + inside])
        pairs = np.concatenate((pairs, (many[:, None] * most + np.arange(most)).ravel()))
        pairs = pairs[pairs % most > 0]
        return pairs // most, pairs % most


def one_error(index: SuffixRanks, words: list[str], exact: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexed words that end like a word in ``exact`` letters and differ by one letter before them.

    ``known`` marks words that are in the index themselves. Returns pairs of
    places: in ``words`` and in the index.
    """
    letters = index.symbols(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32))
    sizes = np.array([len(w) for w in words], np.int64)
    starts = np.cumsum(sizes) - sizes
    # Matches so far: the word, its letters still to match, and the interval.
    word, rest = np.arange(len(words)), sizes.copy()
    low, high = np.zeros(len(words), np.int64), np.full(len(words), index.words)

    def match(state: np.ndarray) -> np.ndarray:
        """Match the next letter, or the delimiter in front of the word."""
        word, rest, low, high = state
        symbol = np.where(rest > 0, letters[starts[word] + rest - 1], 0)
        low, high = index.before(symbol, low, high)
        state = np.stack((word, rest - 1, low, high))
        return state[:, (low < high) & (symbol >= 0)]

    exactly, ready = np.stack((word, rest, low, high)), []
    while exactly.shape[1]:
        done = exactly[1] == sizes[exactly[0]] - exact[exactly[0]]
        ready.append(exactly[:, done])
        exactly = match(exactly[:, ~done])
    waiting = np.concatenate(ready, 1) if ready else exactly
    wrong, found = np.zeros((4, 0), np.int64), []
    while waiting.shape[1] or wrong.shape[1]:
        # An interval of one suffix that is the word's own leads nowhere else.
        waiting = waiting[:, waiting[3] - waiting[2] > known[waiting[0]]]
        owner, symbol = index.letters_before(waiting[2], waiting[3])
        word, rest, low, high = waiting[:, owner]
        low, high = index.before(symbol, low, high)
        inserted = np.stack((word, rest, low, high))[:, low < high]
        replaced = np.stack((word, rest - 1, low, high))[
            :, (low < high) & (rest > 0) & (symbol != letters[starts[word] + np.maximum(rest, 1) - 1])]
        deleted = (waiting - np.array([[0], [1], [0], [0]]))[:, waiting[1] > 0]
        wrong = match(np.concatenate((wrong, inserted, replaced, deleted), 1))
        found.append(wrong[:, wrong[1] < 0])
        wrong = wrong[:, wrong[1] >= 0]
        waiting = match(waiting[:, waiting[1] > 0])
    pairs = np.concatenate([f[0] * index.words + f[2] for f in found]) if found else np.zeros(0, np.int64)
    return np.divmod(np.unique(pairs), max(index.words, 1))


def near_words(rows: pd.DataFrame, backwards: bool) -> pd.DataFrame:
    """For each looked-up word of a block: how many near words the block's index has, and the most frequent of them."""
    wanted, own = rows[~rows["indexed"]], rows[rows["indexed"]].drop_duplicates("word")
    if wanted.empty or own.empty:
        return pd.DataFrame(columns=["word", "n_near", "form_n", "form"], dtype=object)
    turn = (lambda w: w[::-1]) if backwards else (lambda w: w)
    words = [turn(w) for w in wanted["word"]]
    listed = sorted((turn(w), n) for w, n in zip(own["word"], own["n"]))
    sizes = np.array([len(w) for w in words], np.int64)
    # Of an odd number of letters, the second half has one more.
    exact = sizes // 2 if backwards else sizes - sizes // 2
    a, b = one_error(SuffixRanks([w for w, _ in listed]), words, exact, wanted["word"].isin(own["word"]).to_numpy(int))
    found = pd.DataFrame({"word": wanted["word"].to_numpy()[a], "form": [turn(listed[k][0]) for k in b],
                          "form_n": np.array([n for _, n in listed], np.int64)[b]})
    if backwards:
        # Words with both halves unchanged, but for a letter between them, are found from the end.
        found = found[np.array([not form.endswith(word[len(word) // 2:])
                                for word, form in zip(found["word"], found["form"])], bool)]
    found = found.sort_values(["word", "form_n", "form"], ascending=[True, False, True])
    return found.groupby("word", as_index=False).agg(
        n_near=("form", "size"), form_n=("form_n", "first"), form=("form", "first")).astype({"word": object, "form": object})


def search_side(words: DataFrame, backwards: bool) -> DataFrame:
    """Near words with an unchanged second half, or first half (``backwards``), block by block.

    Each word is looked up once among the words that share this half.
    """
    end, size = F.left if backwards else F.right, F.char_length("word")
    half = lambda letters: F.floor((letters + (0 if backwards else 1)) / 2).cast("int")
    # Near words may have a letter more or less, and so a longer or shorter half.
    halves = F.array_distinct(F.array(half(F.greatest(size - 1, F.lit(LEAST_LETTERS))), half(size), half(size + 1)))
    keyed = words.select("word", "n", F.lit(True).alias("indexed"), F.explode(halves).alias("letters")).union(
        words.select("word", "n", F.lit(False), half(size))).select(
        "word", "n", "indexed", F.xxhash64(end("word", F.col("letters"))).alias("half"))
    # A common half gets several indexes, and its words are looked up in each of them, also part by part.
    common = config.cut_lineage(keyed.where("indexed").groupBy("half").agg(F.count("*").alias("size")).where(
        F.col("size") > BLOCK_WORDS).select("half", F.ceil(F.col("size") / BLOCK_WORDS).cast("int").alias("parts")), "common")
    blocks = 2 * words.count() // BLOCK_WORDS + 1
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    placed = keyed.join(F.broadcast(common), "half", "left").select(
        "*", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("other")).select(
        "word", "n", "indexed",
        F.when(F.col("parts").isNull(), F.pmod("half", F.lit(blocks))).otherwise(F.col("half")).alias("block"),
        F.when(F.col("indexed"), part).when(F.col("parts") > 1, F.col("other")).alias("index_part"),
        F.when(~F.col("indexed"), part).when(F.col("parts") > 1, F.col("other")).alias("word_part"))
    # Blocks are small but take long, so that Spark must not put many into one task.
    tasks = blocks + (common.agg(F.sum(F.col("parts") * F.col("parts"))).first()[0] or 0)
    key = ["block", "index_part", "word_part"]
    return placed.repartition(tasks, *key).groupBy(*key).applyInPandas(
        lambda rows: near_words(rows, backwards), "word string, n_near long, form_n long, form string")


def follow(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to: columns word and root.

    ``forms`` has word and form. As a form is always more frequent than its
    word, chains are short and end. Each turn doubles the steps taken.
    """
    reached = config.cut_lineage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = config.cut_lineage(reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        reached = moved.drop("moved")


def spelling_variants(docs: DataFrame, least_count: int = 2, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Words of at least seven letters, their near words, and the usual spelling that each is a variant of.

    ``docs`` needs ``text``; null and empty texts have no words, and repeated
    rows count each time. Words that occur less than ``least_count`` times are
    left out. Returns word, form (the most frequent word that differs by one
    letter, if it occurs ``least_ratio`` times as often; of equally frequent
    ones the first in code-point order), root (where following forms ends; the
    word itself without a form), n (occurrences), n_near (words that differ by
    one letter) and form_n (the form's occurrences).
    """
    config.pickle_by_value(sys.modules[__name__])
    words = config.cut_lineage(count_words(docs).where(F.col("n") >= least_count), "words")
    near = search_side(words, False).unionByName(search_side(words, True)).groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    usual = -F.col("best.less") >= least_ratio * F.col("n")
    found = config.cut_lineage(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "near")
    roots = follow(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
