"""Finds and masks personal data: e-mail and IP addresses, payment card and phone numbers.

Strict patterns with checks (Luhn, number ranges, digit counts) give the base spans. Forms they
miss, such as phone numbers without a country code, come from generous generators whose
candidates may overlap anything. Boosted trees score each candidate by its format and what
stands around it. They learn from candidates whose nature the base spans settle: inside a span
of the same kind, or inside another kind's span or a longer token. A candidate is
taken if its score passes its kind's threshold, the lowest that reached the wanted precision
on candidates held back from training.

All of it is DataFrame expressions; the trees become one too, so no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
_LOCAL = "[A-Za-z0-9._%+-]"
# Possessive quantifiers and the conditions on where a match starts change no match; they keep
# the time in proportion to the text.
BASE = {
    "email": rf"(?:\G|(?<!{_LOCAL}))({_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)",
    "ip": r"(?:\G|(?<![0-9]))([0-9]++(?:\.[0-9]++){3})",
    "card": r"(?<![0-9])(?<![0-9][ -])([0-9](?:[ -]?[0-9]){15,18}(?![ -]?[0-9]))",
    "phone": r"(\+[0-9][ ().0-9-]+[0-9])",
}
GENERATORS = {
    "email": rf"(?:\G|(?<!{_LOCAL}))({_LOCAL}++ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]++"
             r"(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++)",
    "card": r"(?<![0-9])(?<![0-9][ -])([0-9](?:[ -]?[0-9]){12,18}(?![ -]?[0-9]))",
    "phone": r"(?<![0-9(])(\(?[0-9]{2,5}\)?(?:[ .-]{1,2}[0-9]{2,5}){1,4}+)",
}
_SPAN = "struct<kind:int,start:int,end:int,text:string>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _matches(kind: str, pattern: str) -> Column:
    """Spans (code points, end exclusive) of all matches in ``_text``, leftmost first."""
    # The first \\G keeps a search that found nothing from starting again at every character.
    whole = F.lit(r"(?s)\G(.*?)" + pattern)
    parts = F.zip_with(F.regexp_extract_all("_text", whole, 1), F.regexp_extract_all("_text", whole, 2),
                       lambda skipped, found: F.struct(F.char_length(skipped).alias("skip"),
                                                       found.alias("text")))
    state = f"struct<at:int,found:array<{_SPAN}>>"
    start = F.struct(F.lit(0), F.array()).cast(state)

    def step(s: Column, x: Column) -> Column:
        begin = s.at + x.skip
        end = begin + F.char_length(x.text)
        span = F.struct(F.lit(KINDS.index(kind)), begin, end, x.text)
        return F.struct(end, F.concat(s.found, F.array(span.cast(_SPAN)))).cast(state)

    return F.aggregate(parts, start, step, lambda s: s.found)


def _valid(kind: str) -> Callable[[Column], Column]:
    """The check that a match of a base pattern has to pass."""
    n = lambda s: F.length(_digits(s.text))
    return {"email": lambda s: F.lit(True),
            "ip": lambda s: F.forall(F.split(s.text, r"\."), lambda part: part.cast("double") <= 255),
            "card": lambda s: n(s).between(16, 19) & F.call_function("luhn_check", _digits(s.text)),
            "phone": lambda s: n(s).between(8, 15)}[kind]


def _features(c: Column) -> Column:
    """What the trees see of a candidate: its format and its surroundings."""
    digits, flag = _digits(c.text), lambda x: x.cast("double")
    return F.array(
        c.kind.cast("double"), F.length(digits).cast("double"),
        F.char_length(c.text).cast("double") - F.length(digits),
        flag(F.call_function("luhn_check", digits)), flag(F.contains(c.text, F.lit("("))),
        F.length(F.regexp_replace(c.text, r"[^.]", "")).cast("double"),
        F.length(F.regexp_extract(c.text, r"([0-9]*)$", 1)).cast("double"),
        F.length(F.regexp_extract(c.text, r"^\(?([0-9]*)", 1)).cast("double"),
        flag(c.before.rlike(r"[A-Za-z0-9_.\"'=+-]$")), flag(c.after.rlike(r"^[A-Za-z0-9_\"'=-]")))


def find_candidates(docs: DataFrame) -> DataFrame:
    """Adds ``_base`` (spans of the strict patterns) and ``_candidates`` (with features, settled)."""
    # Most texts have neither a digit nor an at sign and are done here.
    some = F.col("_text").rlike(r"[0-9@]|\[at\]|\(at\)")
    none = F.array().cast(f"array<{_SPAN}>")
    base = F.concat(*[F.filter(_matches(k, p), _valid(k)) for k, p in BASE.items()])
    found = docs.withColumn("_text", F.coalesce("text", F.lit(""))) \
        .withColumn("_base", F.when(some, base).otherwise(none))
    raw = found.withColumn("_raw", F.when(some, F.concat(
        *[_matches(k, p) for k, p in GENERATORS.items()])).otherwise(none))

    def settle(c: Column) -> Column:
        same = F.exists("_base", lambda b: (b.kind == c.kind) & (b.start <= c.start) & (b.end >= c.end))
        other = F.exists("_base", lambda b: (b.kind != c.kind) & (b.start < c.end) & (b.end > c.start))
        digits = _digits(c.text)
        wrong = (c.kind == KINDS.index("card")) & ~F.call_function("luhn_check", digits)
        inner = c.after.rlike("^[A-Za-z0-9_]") | c.before.rlike("[A-Za-z0-9_]$")
        taken = F.exists("_base", lambda b: (b.kind == c.kind) & (b.start < c.end) & (b.end > c.start))
        return F.struct(c.kind, c.start, c.end, _features(c).alias("features"), taken.alias("taken"),
                        F.when(same, 1.0).when(other | wrong | inner, 0.0).alias("label"))

    around = F.transform("_raw", lambda c: F.struct(
        c.kind.alias("kind"), c.start.alias("start"), c.end.alias("end"), c.text.alias("text"),
        F.substring("_text", F.greatest(c.start - 1, F.lit(1)), F.least(c.start, F.lit(2))).alias("before"),
        F.substring("_text", c.end + 1, F.lit(1)).alias("after")))
    return raw.withColumn("_around", around).withColumn("_candidates", F.transform("_around", settle)) \
        .drop("_raw", "_around")


def _tree(node, x: Column) -> Column:
    """A fitted tree as an expression."""
    if not node.getClass().getSimpleName().startswith("Internal"):
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(F.get(x, F.lit(split.featureIndex())) <= float(split.threshold()),
                  _tree(node.leftChild(), x)).otherwise(_tree(node.rightChild(), x))


def train(docs: DataFrame, precision: float = 0.98, trees: int = 15) -> dict | None:
    """Boosted trees and thresholds by kind, from all settled candidates of the texts.

    Candidates with the same features count as one row with a weight, so the trees see each of them
    while the table they read grows with the variety of formats only. A third, by a hash of document
    and place, is held back to set the thresholds. None if the texts have no candidates of both sorts.
    """
    held = F.pmod(F.xxhash64("doc_id", "c.start", "c.kind"), F.lit(3)) == 0
    settled = (find_candidates(docs.select("doc_id", "text")).select("doc_id", F.explode("_candidates").alias("c"))
               .filter("c.label IS NOT NULL").groupBy("c.features", "c.label", "c.kind", held.alias("held"))
               .agg(F.count(F.lit(1)).cast("double").alias("n")).checkpoint())
    learn = (settled.filter("NOT held").groupBy("features", "label").agg(F.sum("n").alias("n"))
             .orderBy("features", "label").select(array_to_vector("features").alias("features"), "label", "n").cache())
    if learn.agg(F.count_distinct("label")).first()[0] < 2:
        learn.unpersist()
        return None
    fit = GBTClassifier(maxIter=trees, maxDepth=3, maxBins=32, stepSize=0.3, seed=1, weightCol="n").fit(learn)
    learn.unpersist()
    model = {"trees": [(w, t._call_java("rootNode")) for w, t in zip(fit.treeWeights, fit.trees)]}
    # The lowest score from which on enough candidates are right; equal scores are taken together.
    above = Window.partitionBy("kind").orderBy(F.desc("s"))
    scores = (settled.filter("held").select("kind", "label", "n", score(F.col("features"), model).alias("s"))
              .groupBy("kind", "s").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right")))
    found = (scores.select("kind", "s", F.sum("n").over(above).alias("n"), F.sum("right").over(above).alias("right"))
             .filter(F.col("right") >= precision * F.col("n")).groupBy("kind").agg(F.min("s").alias("s")))
    model["thresholds"] = {r.kind: r.s for r in found.collect()}
    return model


def score(features: Column, model: dict) -> Column:
    """Probability that a candidate is personal data."""
    total = sum((F.lit(w) * _tree(t, features) for w, t in model["trees"]), F.lit(0.0))
    return 1 / (1 + F.exp(-2 * total))


def find_personal_data(docs: DataFrame, model: dict | None) -> DataFrame:
    """Adds ``base`` and ``spans``: arrays of (kind, start, end), by kind as in KINDS, then start.

    ``spans`` are the base spans and the candidates that the model takes; positions are code
    points, ends exclusive. A null or empty text has none. Rows are judged one by one, so
    repeated rows and other columns do not matter.
    """
    plain = lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))
    found = find_candidates(docs).withColumn("base", F.array_sort(F.transform("_base", plain)))
    if not model or not model["thresholds"]:
        return found.withColumn("spans", F.col("base")).drop("_text", "_base", "_candidates")
    least = F.create_map(*[F.lit(x) for kv in model["thresholds"].items() for x in kv])
    new = F.filter("_candidates", lambda c: ~c.taken & (c.label.isNull()) & (
        score(c.features, model) >= F.coalesce(F.try_element_at(least, c.kind), F.lit(2.0))))
    return found.withColumn("spans", F.array_sort(F.array_distinct(F.concat(
        "base", F.transform(new, plain))))).drop("_text", "_base", "_candidates")


def mask(docs: DataFrame, spans: str = "spans") -> DataFrame:
    """Replaces every span in ``text`` by its kind in capitals; overlapping spans become one."""
    state = "struct<at:int,text:string>"
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("a"), s.end.alias("b"),
                                                                 s.kind.alias("k"))))
    step = lambda s, x: F.when(x.a < s.at, F.struct(F.greatest(s.at, x.b), s.text).cast(state)).otherwise(
        F.struct(x.b, F.concat(s.text, F.substring("text", s.at + 1, x.a - s.at), F.get(names, x.k))).cast(state))
    masked = F.aggregate(ordered, F.struct(F.lit(0), F.lit("")).cast(state), step,
                         lambda s: F.concat(s.text, F.substring("text", s.at + 1, F.lit(2**31 - 1))))
    return docs.withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(F.col("text")))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")
