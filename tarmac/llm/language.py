"""Language identification in two steps: the family first, then the language within it.

Both steps are votes of one-versus-one linear support vector machines over hashed byte
trigrams of the whole text. Closely related languages are thus told apart by machines that
were trained on nothing else.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.perplexity import gram_codes, symbols
from tarmac.llm.workers import map_arrow, record, slices, utf8
from tarmac.session import ship_package, stored

#: Language codes by family; others form a family of their own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk pl cs sk bg sr hr sl mk be bs",
    "uralic": "fi et hu",
    "baltic": "lt lv",
    "celtic": "ga cy gd br",
    "turkic": "tr az kk uz ky tk",
    "indic": "hi ur bn pa mr gu ne",
    "semitic": "ar he mt am",
}
FEATURES = 2048
#: Features are kept as whole multiples of 1 / STEPS while machines are trained.
STEPS = 255
#: The constant that stands beside a text's features; as small as they are, so that training converges soon.
BIAS = 76 / STEPS
PENALTY = 1e-4


def family(lang: str) -> str:
    return next((f for f, langs in FAMILIES.items() if lang.split("-")[0] in langs.split()), "other")


def features(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed trigrams, so that length does not matter."""
    codes = gram_codes(symbols(text), 3).astype(np.uint32) * np.uint32(2654435761)
    return np.sqrt(np.bincount(codes >> np.uint32(21), minlength=FEATURES) / max(1, len(codes)))


def _machines(langs: list[str]) -> dict[tuple[str, str], tuple[list[str], list[str]]]:
    """The languages on both sides of every machine: pairs of families, and pairs within a family."""
    groups = sorted({family(x) for x in langs})
    sides = {(a, b): ([x for x in langs if family(x) == a], [x for x in langs if family(x) == b])
             for a, b in combinations(groups, 2)}
    return sides | {(a, b): ([a], [b]) for a, b in combinations(langs, 2) if family(a) == family(b)}


def train(labelled: DataFrame, passes: int = 20) -> dict:
    """Machines by pair of families or of languages, learned from all (text, lang) rows with both values.

    Every language of a machine's side weighs the same, however many texts it has. The trigrams are counted
    once; each pass then adds up over all texts how the machines have to change.
    """
    known = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    langs = sorted(counts)
    sides = _machines(langs)
    if not sides:
        return {"languages": langs, "machines": {}}
    share = np.zeros((len(langs), len(sides)))  # a text's weight in each machine, below 0 on its second side
    for k, pair in enumerate(sides.values()):
        for sign, side in zip((1, -1), pair):
            for x in side:
                share[langs.index(x), k] = sign / (len(side) * counts[x])

    def count(batches):
        for batch in slices(batches, 256):
            found = [np.rint(STEPS * np.append(features(t), BIAS)).astype(np.uint8).tobytes()
                     for t in utf8(batch.column("text"))]
            yield record(batch, ["lang"], features=pa.array(found, pa.binary()))

    rows = stored(map_arrow(known.select("lang", "text"), count, "lang string, features binary"), "trigrams")
    weights = _fit(rows, langs, share, passes)
    return {"languages": langs, "machines": {k: (w[:-1], float(BIAS * w[-1])) for k, w in zip(sides, weights)}}


def _fit(rows: DataFrame, langs: list[str], share: np.ndarray, passes: int) -> np.ndarray:
    """The weights of every machine, found by gradient steps as long as the last two gradients suggest."""
    rows = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)  # each task returns one sum
    place = {x: i for i, x in enumerate(langs)}

    def add_up(weights: np.ndarray) -> np.ndarray:
        """Gradient and, in the last column, value of the squared hinge loss over all texts, by machine."""
        scaled = (weights.T / STEPS).astype(np.float32)

        def run(batches):
            total = np.zeros((len(weights), FEATURES + 2))
            for batch in slices(batches, 1024):
                x = np.frombuffer(b"".join(batch.column("features").to_pylist()), np.uint8) \
                    .reshape(-1, FEATURES + 1).astype(np.float32)
                own = share[[place[a] for a in batch.column("lang").to_pylist()]]
                short = np.maximum(0, 1 - np.sign(own) * (x @ scaled))
                total[:, :-1] -= (x.T @ (own * short).astype(np.float32)).T / STEPS
                total[:, -1] += (np.abs(own) * short ** 2).sum(0) / 2
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

        found = map_arrow(rows, run, "total binary").collect()
        total = sum(np.frombuffer(r.total).reshape(len(weights), -1) for r in found)
        return total + np.c_[PENALTY * weights, PENALTY / 2 * (weights ** 2).sum(1)]

    weights = best = np.zeros((share.shape[1], FEATURES + 1))
    least, before, moved = np.full(len(weights), np.inf), None, None
    for _ in range(passes):
        total = add_up(weights)
        slope, loss = total[:, :-1], total[:, -1]
        best = np.where((loss < least)[:, None], weights, best)
        least = np.minimum(loss, least)
        step = np.ones(len(weights))
        if before is not None:
            bend = (moved * (slope - before)).sum(1)
            step = np.divide((moved ** 2).sum(1), bend, out=step, where=bend > 0)
        before, moved = slope, -step[:, None] * slope
        weights = weights + moved
    return best


def _vote(names: list[str], x: np.ndarray, machines: dict) -> tuple[str, float]:
    """The name that wins most duels, and the mean certainty of its duels."""
    points = dict.fromkeys(names, 0.0)
    for a, b in combinations(names, 2):
        if (a, b) in machines:
            weights, bias = machines[a, b]
            sure = 1 / (1 + np.exp(-np.clip(4 * (x @ weights + bias), -50, 50)))
            points[a] += (sure > 0.5) + sure / len(names)
            points[b] += (sure <= 0.5) + (1 - sure) / len(names)
    best = max(names, key=points.get)
    duels = max(1, len(names) - 1)
    return best, min(1.0, (points[best] % 1 if len(names) > 1 else 1 / len(names)) * len(names) / duels)


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to every row by its text alone.

    A null text, one without a letter, or any text if nothing was learned is ``und`` with score 0.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        langs, machines = sent.value["languages"], sent.value["machines"]
        groups = sorted({family(x) for x in langs})
        found = []
        for at in range(0, len(texts), 64):  # few long texts at once
            for text in texts.slice(at, 64).to_pylist():
                if not langs or not any(c.isalpha() for c in text or ""):
                    found.append(("und", 0.0))
                    continue
                x = features(text.encode())
                group, sure = _vote(groups, x, machines)
                lang, surer = _vote([a for a in langs if family(a) == group], x, machines)
                found.append((lang, float(sure * surer)))
        pred, score = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(pred, pa.string()), pa.array(score, pa.float64())],
                                          names=["lang_pred", "score"])

    # Only the texts go to Python, and only the answers come back. Spark would predict again for a filter on
    # the answer if it took the function for deterministic.
    keep = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score", "_said")]
    answer = F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()(F.col("text"))
    return docs.select(*keep, answer.alias("_said")).select(*keep, "_said.lang_pred", "_said.score")
