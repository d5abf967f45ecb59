"""Find credentials in texts, by known patterns and by how random a string looks.

Two first-order Markov models of characters are counted: one of random strings
over every alphabet that keys use, one of the corpus' long strings that no known
pattern marks as secret, and of identifiers built from them. A long string that
the first explains far better than the second is reported too. All work is done
by Spark's own expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek.llm import groups

#: Kind, pattern, the group that holds the secret, and its least length. Patterns match as
#: written, leftmost first and without overlap; matches whose secret is shorter are dropped.
ASSIGNMENT = (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
PATTERNS = (("assign", ASSIGNMENT, 2, 6), ("access", r"AKIA[A-Z0-9]{16,}", 0, 20), ("hex", r"[0-9a-f]{24,}", 0, 24))
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Shortest strings that are learned from and that are judged, and the log-likelihood ratio per
#: character from which a string counts as random.
LEARNED_FROM, JUDGED_FROM, LEAST_RATIO = 12, 20, 1.0
#: Alphabets of keys, and the number and length of random strings over each that are learned from.
_UPPER, _LOWER, _DIGITS = ALPHABET[:26], ALPHABET[26:52], ALPHABET[52:62]
KEY_ALPHABETS = (_DIGITS + "abcdef", _DIGITS + "ABCDEF", _LOWER, _UPPER, _LOWER + _DIGITS, _UPPER + _DIGITS,
                 _UPPER + _LOWER, ALPHABET[:62], ALPHABET[:62] + "+/", ALPHABET[:62] + "_-")
SAMPLES, SAMPLE_LENGTH = 1000, 40

SPANS = "array<struct<start:int,end:int,kind:int>>"


def spans_of(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """Spans of a pattern's matches in code points; ``end`` is exclusive.

    Between the matches lie the parts that ``split`` returns, so the lengths
    of both add up to the places.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    lengths = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("match"),
        F.transform(values, F.length).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        end = begin + F.coalesce(x["match"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind")))
        kept = F.when(x["value"] >= least, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    found = F.aggregate(lengths, start, add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def base_spans(text: Column) -> Column:
    """Spans of all known patterns, by start and then by kind."""
    found = F.concat(*(spans_of(text, pattern, kind, group, least)
                       for kind, (_, pattern, group, least) in enumerate(PATTERNS)))
    return by_place(found)


def by_place(spans: Column) -> Column:
    key = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return F.transform(F.array_sort(key), lambda s: F.struct(s["start"], s["end"], s["kind"]).cast(
        "struct<start:int,end:int,kind:int>"))


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def strings_from(length: int) -> str:
    return rf"[A-Za-z0-9+/_=-]{{{length},}}"


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Every long string of the corpus, labelled secret where a known pattern found its whole."""
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = F.concat(*(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) for _, pattern, group, _ in PATTERNS))
    long_ones = F.regexp_extract_all(text, F.lit(strings_from(LEARNED_FROM)), F.lit(0))
    return (docs.select(marked.alias("marked"), long_ones.alias("strings"))
            .select("marked", F.explode("strings").alias("string"))
            .select("string", F.exists("marked", lambda m: F.col("string").contains(m) & (F.length(m) >= LEARNED_FROM))
                    .alias("secret")))


def random_strings(spark: SparkSession) -> DataFrame:
    """Equally many random strings over each alphabet of keys, the same in every run."""
    letters = F.get(F.array(*map(F.lit, KEY_ALPHABETS)), F.pmod("id", F.lit(len(KEY_ALPHABETS))).cast("int"))
    pick = lambda i: F.col("letters").substr(
        F.pmod(F.xxhash64("id", i), F.length("letters")).cast("int") + 1, F.lit(1))
    return spark.range(SAMPLES * len(KEY_ALPHABETS)).withColumn("letters", letters).select(
        F.array_join(F.transform(F.sequence(F.lit(1), F.lit(SAMPLE_LENGTH)), pick), "").alias("string"))


def identifiers(strings: DataFrame) -> DataFrame:
    """Identifiers in common styles, built from the letters of ordinary strings.

    A corpus of plain prose has few of its own, and those would look random.
    """
    letters = F.regexp_replace("string", "[^A-Za-z]", "")
    number = lambda below: F.pmod(F.xxhash64("string", F.lit(below)), F.lit(below)).cast("string")
    a, b, c = letters.substr(1, 4), letters.substr(5, 4), F.substring(letters, 9, 1000)
    day = F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), number(14_000).cast("int")), "yyyy-MM-dd")
    styles = (F.concat_ws("_", a, b, c, number(10_000)), F.concat(F.initcap(a), F.initcap(b), F.initcap(c), number(100)),
              F.concat(F.initcap(b), F.initcap(c)), F.concat_ws("-", a, b, c, day),
              F.concat(F.lit("/"), F.concat_ws("/", a, b, c), F.lit("/v"), number(10), F.lit("/")),
              F.upper(F.concat(a, F.lit("_"), b, F.lit("="), number(1000), F.lit("+"), c)))
    return strings.where(F.length(letters) >= LEARNED_FROM).select(F.explode(F.array(*styles)).alias("string"))


def learn(strings: DataFrame, smoothing: float = 20) -> list[float]:
    """Log-likelihood ratios of character pairs: random strings against ordinary identifiers.

    ``strings`` needs ``string`` and ``secret``; secret ones are left out, as
    their alphabets are those that the known patterns happen to find. Pairs are
    counted over all distinct strings, so that copied texts don't weigh more;
    what reaches the driver is one count per pair and label, however many rows
    there are. Without ordinary strings their pairs count as equally likely.
    """
    ordinary = strings.where(~F.col("secret")).select("string").distinct()
    strings = (ordinary.union(identifiers(ordinary)).withColumn("secret", F.lit(False))
               .union(random_strings(strings.sparkSession).withColumn("secret", F.lit(True))))
    pairs = F.explode(F.transform(F.sequence(F.lit(1), F.length("string") - 1), lambda i: F.col("string").substr(i, F.lit(2))))
    counts = (strings.where(F.length("string") > 1).select("secret", pairs.alias("pair"))
              .groupBy("secret", "pair").count().collect())
    size, logs = len(ALPHABET), {}
    for label in (True, False):
        seen = [0.0] * size ** 2
        for row in counts:
            first, second = (ALPHABET.find(c) for c in row["pair"])
            if row["secret"] == label and first >= 0 and second >= 0:
                # A pair that one ordinary string has may come from a secret that no pattern knows.
                seen[first * size + second] += row["count"] - (not label)
        # Rare pairs lean on how common their second character is.
        single = [sum(seen[k::size]) + 1 for k in range(size)]
        share = [n / sum(single) for n in single]
        totals = [sum(seen[k * size:(k + 1) * size]) for k in range(size)]
        logs[label] = [math.log((n + smoothing * share[k % size]) / (totals[k // size] + smoothing))
                       for k, n in enumerate(seen)]
    return [a - b for a, b in zip(logs[True], logs[False])]


def ratio_per_character(string: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio over a string's character pairs."""
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in model)), ",").cast("array<double>")
    place = lambda i: F.instr(F.lit(ALPHABET), string.substr(i, F.lit(1))) - 1
    total = F.aggregate(F.sequence(F.lit(1), F.length(string) - 1), F.lit(0.0),
                        lambda done, i: done + F.get(table, place(i) * len(ALPHABET) + place(i + 1)))
    return total / (F.length(string) - 1)


def find_secrets(docs: DataFrame, model: list[float]) -> DataFrame:
    """Add ``base`` (spans of known patterns) and ``spans`` (those and random-looking strings).

    Spans are structs of start, end (exclusive) and kind (a place in KINDS), in
    code points, ordered by start and then kind. A null text has none. Columns
    called base or spans are replaced; repeated rows are each scanned.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    looks_random = lambda s: ratio_per_character(text.substr(s["start"] + 1, s["end"] - s["start"]), model) >= LEAST_RATIO
    strings = spans_of(text, strings_from(JUDGED_FROM), KINDS.index("random"))
    return (docs.drop("base", "spans").withColumn("base", base_spans(text)).withColumn("_strings", strings)
            .withColumn("spans", by_place(F.concat("base", F.filter(
                "_strings", lambda s: ~overlaps(s, F.col("base")) & looks_random(s)))))
            .drop("_strings"))


def redact(docs: DataFrame, model: list[float], mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by a mark and keep all else, rows and columns included.

    ``n_chars``, where present, is counted anew for changed texts.
    """
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def copy(done: Column, span: Column) -> Column:
        before = F.when(span["start"] >= done["at"], F.concat(
            F.col("text").substr(done["at"] + 1, span["start"] - done["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.concat(done["text"], before).alias("text"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    names = docs.columns
    # Columns that have the names of what is found here keep their values under other names meanwhile.
    held = {c: groups.free_name(docs, f"_{c}") for c in names if c.lower() in ("base", "spans", "_strings")}
    docs = docs.withColumnsRenamed(held)
    clean = F.aggregate("spans", start, copy, lambda done: F.concat(
        done["text"], F.col("text").substr(done["at"] + 1, F.length("text"))))
    found = find_secrets(docs, model)
    changed = F.size("spans") > 0
    found = found.withColumn("text", F.when(changed, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        found = found.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars")))
    return found.select(*[F.col(f"`{held.get(c, c)}`").alias(c) for c in names])


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document, with models counted over the whole corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, learn(labelled_strings(docs)))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select("doc_id", *(number(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
                        F.sha2(as_text(F.col("base")), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
