"""Finding and masking secrets in text, with built-in Spark functions only.

Three patterns find secrets by their form. Any other long run of code characters is tested
for randomness: keys and tokens are drawn at random, names and words aren't. How strict the
test is follows from the corpus, so that few of the strings found are chance finds.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A named credential with its value, an access key id, and a long lower-case hexadecimal string.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")
MIN_VALUE = 6

CANDIDATE = r"[A-Za-z0-9+/_-]{24,}"
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
BINS = 20
BLOCK = 256


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def _running(numbers: Column) -> Column:
    """Running sums of an array, built in blocks so that long arrays don't cost their square."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / BLOCK).cast("int")), lambda i: F.slice(numbers, i * BLOCK + 1, BLOCK))

    def inside(at: Column, block: Column) -> Column:
        start = F.struct(at.alias("at"), F.array().cast("array<long>").alias("sums"))
        return F.aggregate(block, start, lambda s, x: F.struct((s["at"] + x).alias("at"), F.array_append(s["sums"], s["at"] + x).alias("sums")), lambda s: s["sums"])

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<array<long>>").alias("sums"))
    step = lambda s, b: F.struct((s["at"] + _total(b)).alias("at"), F.array_append(s["sums"], inside(s["at"], b)).alias("sums"))
    return F.aggregate(blocks, start, step, lambda s: F.flatten(s["sums"]))


def _matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, found) of the leftmost non-overlapping matches, in characters; empty without any."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    sizes = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, x: (F.length(gap) + F.length(x)).cast("long"))
    spans = F.zip_with(_running(sizes), found, lambda end, x: F.struct((end - F.length(x)).alias("start"), end.alias("end"), x.alias("found")))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:bigint,end:bigint,found:string>>"))


def _of_kind(kind: str, matches: Column) -> Column:
    """Spans that sort by start, then by kind."""
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def _encoding(found: Column) -> Column:
    """The narrowest alphabet that has all characters of the string."""
    return F.when(found.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex").when(found.rlike("^[A-Z2-7]+$"), "base32").otherwise("base64")


def _tail(z: Column) -> Column:
    """Chance that a normal variable exceeds z, to about 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070565992 * z * z * z))


def _chance_of_random(found: Column, alphabet: str) -> Column:
    """How likely a random string over the alphabet looks at least this orderly, from three tests.

    Chi-squared asks whether all symbols are equally common, runs whether the string changes
    between the alphabet's halves as often as a coin, serial correlation whether neighbours are
    related. The smallest of the three chances counts, times three.
    """
    k, n = len(alphabet), F.length(found).cast("double")
    counts = F.transform(F.lit(list(alphabet)), lambda c: n - F.length(F.replace(found, c, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c)
    uniform = _tail((squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n))
    places = F.transform(F.filter(F.split(found, ""), lambda c: c != ""), lambda c: F.position(c, F.lit(alphabet)) - (k + 1) / 2)
    pairs = F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + F.when(p["a"] * p["b"] < 0, 1.0).otherwise(0.0))
    product = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p["a"] * p["b"])
    runs = 2 * _tail(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
    serial = 2 * _tail(F.abs(product) / ((k * k - 1) / 12 * F.sqrt(n - 1)))
    return F.least(F.lit(1.0), 3 * F.least(uniform, runs, serial))


def _tested(text: Column) -> Column:
    """Every candidate string with its class (encoding and doubling of length) and its chance of being random."""

    def test(m: Column) -> Column:
        code = _encoding(m["found"])
        plain = F.translate(m["found"], "-_", "+/")
        chance = F.when(code == "hex", _chance_of_random(F.lower(plain), ALPHABETS["hex"]))
        chance = chance.when(code == "base32", _chance_of_random(plain, ALPHABETS["base32"])).otherwise(_chance_of_random(plain, ALPHABETS["base64"]))
        size = F.floor(F.log2(F.length(m["found"]))).cast("string")
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), m["found"].alias("found"), F.concat(code, size).alias("class"), chance.alias("chance"))

    return F.transform(_matches(text, CANDIDATE), test)


def randomness_cuts(docs: DataFrame, false_share: float = 0.05) -> dict[str, float]:
    """For each class of candidate strings, the least chance at which at most ``false_share`` of those found aren't random.

    Chances of random strings spread evenly over 0 to 1 while those of ordinary strings crowd
    near 0. So twice the strings above one half estimates the random ones, and what exceeds
    their even share above a cut is false. Long strings separate better and get lower cuts.
    """
    tested = docs.select(F.explode(_tested(F.coalesce("text", F.lit("")))).alias("s"))
    bins = tested.groupBy(F.col("s.class").alias("class"), F.least(F.floor(F.col("s.chance") * BINS), F.lit(BINS - 1)).alias("bin")).count().collect()
    counts: dict[str, list[int]] = defaultdict(lambda: [0] * BINS)
    for row in bins:
        counts[row["class"]][row["bin"]] = row["count"]
    cuts = {}
    for name, by_bin in counts.items():
        random = 2 * sum(by_bin[BINS // 2 :])
        fits = (i for i in range(BINS) if (above := sum(by_bin[i:])) - random * (1 - i / BINS) <= false_share * above)
        cuts[name] = max(next(fits), 1) / BINS
    return cuts


def _is_random(s: Column, cuts: dict[str, float]) -> Column:
    return reduce(lambda a, c: a | ((s["class"] == c[0]) & (s["chance"] >= c[1])), cuts.items(), F.lit(False))


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """``docs`` with ``spans``: sorted (start, order, end, kind) of every secret in the text, in characters, end exclusive.

    Kinds may overlap each other. A null or empty text has no spans. A column named spans is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(_matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["found"], ASSIGN, 2)) >= MIN_VALUE)
    cuts = randomness_cuts(docs, false_share)
    found = [_of_kind("assign", assigned), _of_kind("access", _matches(text, ACCESS)), _of_kind("hex", _matches(text, HEX))]
    found.append(_of_kind("random", F.filter(_tested(text), lambda s: _is_random(s, cuts))))
    return docs.withColumn("spans", F.array_sort(F.concat(*found)))


def mask_secrets(docs: DataFrame, mask: str = "[secret]", false_share: float = 0.05) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; a credential's name stays. A null text stays null."""
    cuts = randomness_cuts(docs, false_share)
    text = F.regexp_replace("text", ASSIGN.removesuffix("+)") + f"{{{MIN_VALUE},}})", f"$1{mask}")
    text = F.regexp_replace(F.regexp_replace(text, ACCESS, mask), HEX, mask)
    shown = F.transform(_tested(text), lambda s: F.when(_is_random(s, cuts), mask).otherwise(s["found"]))
    pieces = F.zip_with(F.split(text, CANDIDATE, -1), shown, lambda gap, x: F.concat(gap, F.coalesce(x, F.lit(""))))
    return docs.withColumn("text", F.when(text.rlike(CANDIDATE), F.array_join(pieces, "")).otherwise(text))
