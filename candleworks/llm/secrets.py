"""Secret scan: known credential formats, and strings that pass tests of randomness.

A long mixed string may be a key or an ordinary identifier, path or word.
Each is put through a battery of tests against the hypothesis that its
symbols were drawn at random from the alphabet of its encoding: a chi-squared
test of uniformity, a runs test and lag-one serial correlation.  A string is
cleared only when randomness is rejected under false-discovery control among
strings of its encoding and length class, because short strings reach small
p-values by chance more easily than their number suggests.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.functions.once import with_column_once
from candleworks.llm.text import documents

#: Assigned values, cloud access keys and hexadecimal strings.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_VALUE = 6

#: Strings worth testing: long, with letters and digits.
MIXED = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": string.ascii_uppercase + "234567",
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/_-",
}
#: Share of real secrets among the strings cleared as not random.
FALSE_DISCOVERIES = 0.05
#: p-values are counted in bins of this width of their decimal logarithm.
BIN = 0.05
LOWEST_P = 1e-12


#: Matches of a text that are placed at once.
GROUP = 200


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` evaluated once however often it is used."""
    return F.transform(F.array(value), use)[0]


def located(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: array of (start, end, value), in code points, end exclusive."""
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")

    def length(pair: Column) -> Column:
        return (F.length(pair["gap"]) + F.length(pair["value"])).cast("long")

    def step(done: Column, pair: Column) -> Column:
        end = done["at"] + length(pair)
        span = F.struct((end - F.length(pair["value"])).alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    def spans(group: Column) -> Column:
        first = F.struct(group["start"].alias("at"), none.alias("spans"))
        return F.aggregate(group["pairs"], first, step, lambda done: done["spans"])

    def next_group(done: Column, pairs: Column) -> Column:
        total = F.aggregate(pairs, F.lit(0).cast("long"), lambda total, pair: total + length(pair))
        group = F.struct(done["at"].alias("start"), pairs.alias("pairs"))
        return F.struct((done["at"] + total).alias("at"), F.array_append(done["groups"], group).alias("groups"))

    def walked(pairs: Column) -> Column:
        # Appending copies an array, so long lists are walked in groups.
        starts = F.sequence(F.lit(1), F.size(pairs), F.lit(GROUP))
        groups = F.transform(starts, lambda start: F.slice(pairs, start, GROUP))
        empty = F.array().cast("array<struct<start:bigint,pairs:array<struct<gap:string,value:string>>>>")
        first = F.struct(F.lit(0).cast("long").alias("at"), empty.alias("groups"))
        return F.flatten(F.transform(F.aggregate(groups, first, next_group, lambda done: done["groups"]), spans))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What follows the last match has no value.
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("value"))
    found = _let(pairs, lambda pairs: _let(F.slice(pairs, 1, F.size(pairs) - 1), walked))
    return F.when(text.rlike(pattern), found).otherwise(none)


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of the standard normal, by its logistic approximation (within 2e-4)."""
    z = F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _battery(value: Column, encoding: str) -> Column:
    """Bonferroni-combined p-value of the three tests of randomness over an encoding's alphabet."""
    alphabet = ALPHABETS[encoding]
    k = len(alphabet)
    value = F.lower(value) if encoding == "hex" else value
    n = F.length(value).cast("double")

    counts = F.transform(
        F.array(*map(F.lit, alphabet)), lambda c: n - F.length(F.replace(value, c, F.lit("")))
    )
    squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
    uniform = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)

    bits = F.translate(value, alphabet, "0" * (k // 2) + "1" * (k - k // 2))
    ones = n - F.length(F.replace(bits, F.lit("1"), F.lit("")))
    pairs = 2 * ones * (n - ones)
    runs = F.length(F.regexp_replace(bits, "0+|1+", "r"))
    spread = F.sqrt(pairs * (pairs - n) / (n * n * (n - 1)))
    # One symbol class only leaves a single run: as far from random as can be.
    uneven = F.when(spread > 0, F.abs(runs - pairs / n - 1) / spread).otherwise(12.0)

    codes = F.transform(
        F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double") - (k + 1) / 2
    )
    products = F.zip_with(F.slice(codes, 1, F.length(value) - 1), F.slice(codes, 2, F.length(value)), lambda a, b: a * b)
    serial = F.abs(F.aggregate(products, F.lit(0.0), lambda t, x: t + x)) / (
        F.sqrt(n - 1) * (k * k - 1) / 12
    )
    smallest = F.least(_upper_tail(uniform), 2 * _upper_tail(uneven), 2 * _upper_tail(serial))
    return F.least(F.lit(1.0), 3 * smallest)


def _tested(text: Column) -> Column:
    """Mixed strings of a text: array of (start, end, tested_as, p)."""

    def test(span: Column) -> Column:
        value = span["value"]
        encoding = (
            F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex")
            .when(value.rlike("^[A-Z2-7]+$"), "base32")
            .otherwise("base64")
        )
        p = (
            F.when(encoding == "hex", _battery(value, "hex"))
            .when(encoding == "base32", _battery(value, "base32"))
            .otherwise(_battery(value, "base64"))
        )
        length_class = F.least(F.floor(F.log2(F.length(value) / 5.0)), F.lit(8))
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.concat_ws(":", encoding, length_class.cast("string")).alias("tested_as"),
            p.alias("p"),
        )

    return F.transform(located(text, MIXED), test)


def rejection_limits(docs: DataFrame) -> dict[str, float]:
    """Largest p-value that rejects randomness, per encoding and length class.

    Benjamini-Hochberg over all mixed strings of the table, from counts per
    bin of the p-value; a class appears only if it rejects anything.  At most
    27 classes exist, so the limits fit in a literal.
    """
    floor = F.greatest(F.col("p"), F.lit(LOWEST_P))
    bins = (
        docs.select(F.inline(_tested(F.coalesce("text", F.lit("")))))
        .groupBy("tested_as", F.ceil(F.log10(floor) / BIN).alias("bin"))
        .count()
    )
    rising = Window.partitionBy("tested_as").orderBy("bin")
    whole = Window.partitionBy("tested_as")
    limit = F.pow(F.lit(10.0), F.col("bin") * BIN)
    kept = (
        bins.withColumn("rank", F.sum("count").over(rising))
        .withColumn("tests", F.sum("count").over(whole))
        .where(limit * F.col("tests") <= FALSE_DISCOVERIES * F.col("rank"))
        .groupBy("tested_as")
        .agg(F.max(limit).alias("limit"))
    )
    return {r.tested_as: r.limit for r in kept.collect()}


def secret_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: array of (start, kind_order, kind, end) in text order.

    Kinds are ``assign``, ``access``, ``hex`` and ``random``; positions are
    code points, end exclusive.  Null and empty texts have an empty array.
    """
    limits = rejection_limits(docs)
    text = F.coalesce("text", F.lit(""))
    table = [F.lit(x) for pair in limits.items() for x in pair]
    limit = (lambda key: F.coalesce(F.create_map(*table)[key], F.lit(0.0))) if table else lambda _: F.lit(0.0)

    def named(spans: Column, order: int, kind: str) -> Column:
        return F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), s["end"].alias("end")
            ),
        )

    assigned = F.filter(
        located(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= MIN_VALUE
    )
    random = F.filter(_tested(text), lambda s: s["p"] > limit(s["tested_as"]))
    return with_column_once(
        docs,
        "secrets",
        F.array_sort(
            F.concat(
                named(assigned, 0, "assign"),
                named(located(text, ACCESS), 1, "access"),
                named(located(text, HEX), 2, "hex"),
                named(random, 3, "random"),
            )
        ),
    )


def secret_scan(docs: DataFrame) -> DataFrame:
    """Secrets of each document: counts per known format, a digest of those spans, all spans.

    One row per input row.  A document without secrets has counts of 0, the
    digest of the empty string and empty spans.
    """
    secrets = F.col("secrets")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_spans(docs.select("doc_id", "text")).select(
        "doc_id",
        number("assign"),
        number("access"),
        number("hex"),
        number("random"),
        F.sha2(listed(F.filter(secrets, lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(secrets).alias("spans"),
    )


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Credentials and random-looking keys in every document."""
    return secret_scan(documents(spark, root))
