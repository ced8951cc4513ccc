"""Secrets in texts, found by known forms and by tests of randomness.

Known forms are an assignment to a name such as ``token``, access key ids and long hexadecimal
runs.  Keys of unknown form are found among long unbroken runs of letters and digits: for the
smallest encoding that holds all characters of a run (hexadecimal and base 36 in either case,
base 32, base 64)
a chi-squared test asks if all characters are equally frequent, a runs test and a serial
correlation test ask if their order is random.  A run is a discovery if its order passes and
its frequencies are too even for written language.  How even that is depends on the length, so
the share of false discoveries is controlled for each class of lengths by itself
(Benjamini and Hochberg), over the runs of all documents.

Everything is an expression on the text column: no join, no Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known forms, in the order in which spans that start together are listed.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
KINDS = ("assign", "access", "hex", "random")

# Alphabets by increasing size, with the chance that two characters of written text in that
# alphabet are equal.
ENCODINGS = (
    ("0123456789abcdef", 0.12),
    ("0123456789ABCDEF", 0.12),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.075),
    ("0123456789abcdefghijklmnopqrstuvwxyz", 0.07),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.07),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.065),
)
LENGTH_CLASSES = (20, 32, 64, 128)
FALSE_DISCOVERIES = 0.01
ORDER_LIMIT = 3.3  # standard deviations that the order tests allow
BINS = 400


def matches(text: Column, pattern: str, kind: int) -> Column:
    """Spans of all leftmost non-overlapping matches: ``start``, ``kind``, ``end``, ``found``.

    The pieces between the matches and the matches themselves give the positions, counted in
    characters.  Texts without a match cost one search.
    """
    pieces = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,found:string>>)")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["piece"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(pieces, F.lit(1), F.size(found)), found, lambda p, f: F.struct(p.alias("piece"), f.alias("found")))
    listed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), listed).otherwise(empty)


def known_spans(text: Column) -> tuple[Column, Column, Column]:
    """Spans of the three known forms; an assigned value has at least six characters."""
    value = lambda span: F.regexp_extract(span["found"], ASSIGN, 2)
    return (
        F.filter(matches(text, ASSIGN, 0), lambda s: F.length(value(s)) >= 6),
        matches(text, ACCESS, 1),
        matches(text, HEX, 2),
    )


def _upper_tail(x: Column) -> Column:
    """Chance of a standard normal value above ``x`` >= 0, by a rational approximation."""
    top = x * x + 5.575192695 * x + 12.77436324
    below = x * x * x * math.sqrt(2 * math.pi) + 14.38718147 * x * x + 31.53531977 * x + 25.548726
    return top / below * F.exp(-x * x / 2)


def _tests(run: Column, alphabet: str, alike: float) -> Column:
    """``order_z`` and ``evenness`` of a run in one encoding.

    ``order_z``: the larger of the runs test and the serial correlation, in standard deviations
    of a random order.  ``evenness``: -log2 of the chance that written text of the run's length
    has frequencies as even as these.
    """
    k, n = len(alphabet), F.length(run).cast("double")
    squares = sum((F.pow(n - F.length(F.replace(run, F.lit(c), F.lit(""))), F.lit(2)) for c in alphabet), F.lit(0.0))
    chi = squares * k / n - n
    excess = k * alike - 1
    expected, spread = (k - 1) + (n - 1) * excess, F.sqrt(2 * (k - 1) + 4 * (n - 1) * excess)
    too_even = F.greatest((expected - chi) / spread, F.lit(0.0))

    halves = F.translate(run, alphabet, "0" * (k // 2) + "1" * (k - k // 2))
    turns = sum(((n - F.length(F.replace(halves, F.lit(x), F.lit("")))) / 2 for x in ("01", "10")), F.lit(0.0))
    runs_z = (turns - (n - 1) / 2) / (F.sqrt(n - 1) / 2)

    middle, variance = (k + 1) / 2, (k * k - 1) / 12
    places = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(alphabet), c) - middle)
    products = F.zip_with(
        F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places) - 1), lambda a, b: a * b
    )
    serial = F.aggregate(products, F.lit(0.0), lambda total, x: total + x) / variance
    order = F.greatest(F.abs(runs_z), F.abs(serial / F.sqrt(n - 1)))
    return F.struct(order.alias("order_z"), (-F.log2(_upper_tail(too_even))).alias("evenness"))


def random_runs(text: Column) -> Column:
    """Long runs that hold letters and digits, each with the tests of its encoding."""
    spans = F.filter(matches(text, RUN, 3), lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[A-Za-z]"))

    def tested(span: Column) -> Column:
        plain = F.translate(span["found"], "-_", "+/")
        result = None
        for alphabet, alike in reversed(ENCODINGS):
            tests = _tests(plain, alphabet, alike)
            result = tests if result is None else F.when(plain.rlike(f"^[{alphabet}]+$"), tests).otherwise(result)
        size = span["end"] - span["start"]
        step = sum(((size >= least).cast("int") for least in LENGTH_CLASSES[1:]), F.lit(0))
        return F.struct(span["start"], span["kind"], span["end"], step.alias("step"), result.alias("tests"))

    return F.transform(spans, tested)


def evenness_limits(docs: DataFrame, text_col: str = "text") -> list[float]:
    """For each class of lengths, how even a run must be; one number a class leaves the executors."""
    runs = docs.select(F.explode(random_runs(F.coalesce(F.col(text_col), F.lit("")))).alias("run"))
    level = F.least(F.floor(F.col("run.tests.evenness") * 4), F.lit(BINS)).alias("level")
    counts = runs.where(F.col("run.tests.order_z") <= ORDER_LIMIT).groupBy(F.col("run.step").alias("step"), level).count().collect()
    limits = []
    for step in range(len(LENGTH_CLASSES)):
        levels = sorted(((r["level"], r["count"]) for r in counts if r["step"] == step), reverse=True)
        total, above, limit = sum(n for _, n in levels), 0, math.inf
        for value, n in levels:
            above += n
            if 2.0 ** (-value / 4) <= FALSE_DISCOVERIES * above / total:
                limit = value / 4
        limits.append(limit)
    return limits


def found_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its secrets as positions in characters, the end exclusive.

    Columns: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (digest of the
    spans of known forms), ``spans`` (``kind:start:end`` of all, in order of start, joined by
    commas) and ``n_random``.  Random runs that overlap a known form are part of it.

    Null and empty texts have no spans.  Repeated rows are searched alike, other columns are
    ignored and an empty table gives no rows.
    """
    limits = evenness_limits(docs, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))
    assign, access, hexed = known_spans(text)
    rows = docs.select(
        F.col(id_col).alias("doc_id"), bare(assign).alias("assign"), bare(access).alias("access"), bare(hexed).alias("hex"), random_runs(text).alias("runs")
    )
    known = F.array_sort(F.concat("assign", "access", "hex"))
    step_limit = lambda run: F.element_at(F.array(*map(F.lit, limits)), run["step"] + 1)
    new = F.filter(
        "runs",
        lambda r: (r["tests"]["order_z"] <= ORDER_LIMIT)
        & (r["tests"]["evenness"] >= step_limit(r))
        & ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])),
    )
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")
    return rows.withColumn("known", known).withColumn("new", bare(new)).select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(joined(F.col("known")), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat("known", "new"))).alias("spans"),
        F.size("new").cast("long").alias("n_random"),
    )
