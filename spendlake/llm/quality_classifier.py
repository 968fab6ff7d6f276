"""Rejects low-quality and toxic documents with a classifier trained on weak labels.

Several cheap labellers look at every document: one for each sign of junk
(symbols, capitals, separators, repetition) or of abuse (insults), and one for
plain prose. Each speaks up only when it is sure. Human labels, where there are some, count as one more labeller.
Expectation-maximisation over all documents estimates how often each labeller
is right from how they agree, and turns their votes into a probability. It
needs only the counts of vote patterns, a few hundred at most.

Those probabilities then train a linear scorer over hashed words and text
shapes, which also recognises what no labeller looks for, such as insults in
other languages. It is fitted on at most `training_documents` documents with
human labels and at most OTHER_DOCUMENTS of the others on which a labeller voted,
both even samples by hash; every document is scored. Where no labeller for a
question spoke, a first scorer, fitted on the human labels alone, gives the target.

Null and blank texts are kept; texts of digits and symbols alone are scored. Repeated rows get equal
scores. Human labels that contradict each other for an id are left out; there
need not be any. Where a table is too small or too uniform to give any feature a
weight, the labellers' votes decide. An empty table gives an empty result. Other columns pass through untouched, whatever
their names.
"""

from collections import Counter
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.common import even_sample, read_documents, read_labels, saved

TRAINING_DOCUMENTS = 20_000
# Most documents without human labels that the scorer learns from.
OTHER_DOCUMENTS = 10_000
# Features that fewer training documents have are ignored, as are those whose number
# of bad documents is within so many standard deviations of chance.
FEATURE_DOCUMENTS = 5
TELLING = 5.0
# Most features with a weight.
SCORED_FEATURES = 400

# Word beginnings of so many bytes count as features where this share of the words
# has them: they tell what a text keeps saying in inflected and compound words.
STEM_BYTES = 5
STEM_SHARE = 0.01

# English insults that the abuse labellers know.
INSULT_NOUNS = "idiot moron loser scum clown trash imbecile fool jerk creep"
INSULT_ADJECTIVES = "stupid pathetic worthless disgusting dumb ugly useless"

SIGNS = ("symbols", "capitals", "separators", "repeats")
LOW_QUALITY = (*SIGNS, "plain prose")
TOXIC = ("nouns", "adjectives")

_SYMBOLS = b"#*$%&<>{}[]^~=\\"
_UPPER, _LETTERS = bytes(range(65, 91)), bytes([*range(65, 91), *range(97, 123)])
_WORDS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_NOUNS, _ADJECTIVES = ({w.encode() for w in words.split()} for words in (INSULT_NOUNS, INSULT_ADJECTIVES))


def _others(kept: bytes) -> bytes:
    return bytes(c for c in range(256) if c not in kept)


_NOT_SYMBOLS, _NOT_UPPER, _NOT_LETTERS = map(_others, (_SYMBOLS, _UPPER, _LETTERS))


class Look(NamedTuple):
    """What the labellers and the scorer see of a text."""

    words: set[bytes]
    stems: list[bytes]
    shares: dict[str, float]

    def votes(self) -> list[int | None]:
        """1 for bad, 0 for fine, None for unsure: LOW_QUALITY, then TOXIC labellers."""
        signs = [self.shares[name] for name in SIGNS]
        plain = 0 if max(signs) < 0.1 else None
        return [*(1 if s > 0.25 else None for s in signs), plain, *(1 if self.words & known else None for known in (_NOUNS, _ADJECTIVES))]

    def features(self) -> np.ndarray:
        """Distinct 32-bit hashes of the words, the common stems and the shares in eighths."""
        shapes = [f"\0{name} {min(int(share * 8), 8)}".encode() for name, share in self.shares.items()]
        return np.unique(np.fromiter(map(crc32, [*self.words, *self.stems, *shapes]), np.uint32))


def look(text: str) -> Look:
    raw = text.encode("utf-8", "replace")
    words = text.lower().encode("utf-8", "replace").translate(_WORDS).split()
    n = max(len(words), 1)
    shares = {
        "symbols": len(raw.translate(None, _NOT_SYMBOLS)) / n,
        "capitals": len(raw.translate(None, _NOT_UPPER)) / max(len(raw.translate(None, _NOT_LETTERS)), 1),
        "separators": raw.count(b"|") / n,
        "repeats": sum(map(eq, words, words[1:])) / n,
    }
    starts = Counter([w[:STEM_BYTES] for w in words])
    return Look(set(words), [b"\0" + stem for stem, held in starts.items() if held >= STEM_SHARE * n], shares)


def estimate(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = 100) -> np.ndarray:
    """Each labeller's accuracy, by expectation-maximisation.

    `patterns` lists vote patterns with their numbers of documents. Votes are
    taken as independent given the truth; silence says nothing. Estimates lean
    on a few hundred imagined votes that are right nine times in ten.
    """
    votes = np.array([[np.nan if v is None else v for v in p] for p, _ in patterns], float)
    counts = np.array([n for _, n in patterns], float)
    accuracy = np.full(votes.shape[1], 0.9)
    for _ in range(rounds):
        bad = posterior(votes, accuracy)
        right = np.where(np.isnan(votes), 0, np.where(votes == 1, bad[:, None], 1 - bad[:, None]))
        cast = (~np.isnan(votes)) * counts[:, None]
        accuracy = (((right * counts[:, None]).sum(0) + 180) / (cast.sum(0) + 200)).clip(0.5, 0.999)
    return accuracy


def posterior(votes: np.ndarray, accuracy: np.ndarray) -> np.ndarray:
    """The probability of a bad document for each row of votes (NaN: silent).

    Labellers speak only when sure, so votes are weighed without a prior.
    """
    weight = np.log(accuracy / (1 - accuracy))
    signs = np.where(np.isnan(votes), 0, 2 * np.nan_to_num(votes) - 1)
    return 1 / (1 + np.exp(-(signs @ weight)))


def bad_chance(accuracy: dict[int, float]) -> Column:
    """`posterior` as a column over `votes`; `accuracy` maps places in `votes` to accuracies."""
    heard = [F.coalesce((2 * F.col("votes")[i] - 1) * float(np.log(a / (1 - a))), F.lit(0.0)) for i, a in accuracy.items()]
    return 1 / (1 + F.exp(-sum(heard)))


def telling_features(sample: DataFrame, target: str) -> list[int]:
    """The features that go with `target` beyond chance, SCORED_FEATURES at most."""
    prior = float(np.clip(sample.agg(F.avg(target)).first()[0] or 0.1, 0.01, 0.99))
    held = sample.select(F.explode("features").alias("feature"), target).groupBy("feature").agg(F.count("*").alias("held"), F.sum(target).alias("bad"))
    excess = F.abs(F.col("bad") - F.col("held") * prior) / F.sqrt(F.col("held") * prior * (1 - prior))
    found = held.where(F.col("held") >= FEATURE_DOCUMENTS).select("feature", F.round(excess, 6).alias("excess")).where(F.col("excess") > TELLING)
    return [r.feature for r in found.orderBy(F.desc("excess"), "feature").limit(SCORED_FEATURES).collect()]


class Scorer(NamedTuple):
    """A linear scorer over hashed features; features without a weight count as zero.

    `labellers` has the accuracies of the labellers by their places in the votes.
    """

    weights: dict[int, float]
    bias: float
    labellers: dict[int, float] = {}

    def probability(self, features: np.ndarray) -> float:
        weight = self.weights.get
        total = self.bias + sum([weight(f, 0.0) for f in features.tolist()])
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    def judge(self, seen: Look, features: np.ndarray) -> float:
        """The probability that a text is bad; without any weights the votes decide."""
        votes = [] if self.weights else seen.votes()
        heard = {i: a for i, a in self.labellers.items() if i < len(votes) and votes[i] is not None}
        if not heard:
            return self.probability(features)
        return float(posterior(np.array([[votes[i] for i in heard]], float), np.array([*heard.values()]))[0])


def train(features: list[np.ndarray], targets: np.ndarray, rounds: int = 25) -> Scorer:
    """Logistic regression on the features that go with the targets beyond chance."""
    n, prior = len(features), float(np.clip(targets.mean() if len(features) else 0.1, 0.01, 0.99))
    rows = np.repeat(np.arange(n), np.fromiter(map(len, features), np.int64, n))
    names, columns, held = np.unique(np.concatenate([np.zeros(0, np.uint32), *features]), return_inverse=True, return_counts=True)
    excess = (np.bincount(columns, targets[rows], len(names)) - held * prior) / np.sqrt(held * prior * (1 - prior))
    telling = np.argsort(-np.abs(excess), kind="stable")[:SCORED_FEATURES]
    telling = telling[(np.abs(excess[telling]) > TELLING) & (held[telling] >= FEATURE_DOCUMENTS)]
    place = np.full(len(names), -1)
    place[telling] = np.arange(len(telling))
    used = place[columns] >= 0
    table = np.zeros((n, len(telling) + 1))
    table[:, -1] = 1
    table[rows[used], place[columns[used]]] = 1
    del rows, columns, used
    weights, ridge = np.zeros(len(telling) + 1), np.ones(len(telling) + 1)
    weights[-1], ridge[-1] = np.log(prior / (1 - prior)), 1e-3

    def loss(w):
        total = table @ w
        return (np.logaddexp(0, total) - targets * total).sum() + (ridge * w * w).sum() / 2

    for _ in range(rounds if n else 0):  # Newton's method with shortened steps
        expected = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        curve = np.diag(ridge)
        for at in range(0, n, 1000):
            part = table[at : at + 1000]
            curve += (part * (expected * (1 - expected))[at : at + 1000, None]).T @ part
        step, now = np.linalg.solve(curve, table.T @ (targets - expected) - ridge * weights), loss(weights)
        while loss(weights + step) > now and np.abs(step).max() > 1e-6:
            step /= 2
        weights += step
    return Scorer(dict(zip(names[telling].tolist(), weights[:-1].tolist())), float(weights[-1]))


class Judge(NamedTuple):
    """The trained classifier."""

    low_quality: Scorer
    toxic: Scorer


def human_labels(labels: DataFrame, most: int) -> DataFrame:
    """At most `most` ids with undisputed labels, spread evenly by hash of the id."""
    one = lambda c: F.when(F.min(c) == F.max(c), F.max(c)).cast("int").alias(c)
    agreed = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(one("quality"), one("toxic"))
    return even_sample(agreed, "doc_id", most)


def labelled(docs: DataFrame, labels: DataFrame, training_documents: int, id_col: str, text_col: str) -> DataFrame:
    """Every document's votes, and the features of those that may train the scorer, as a written table.

    `draw` orders the documents without human labels by chance.
    """
    people = F.broadcast(human_labels(labels, training_documents).withColumnRenamed("doc_id", "id"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(people, "id", "left")
    draw = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30))
    rows = rows.select("text", (1 - F.col("quality")).alias("poor"), "toxic", draw.alias("draw"))
    # A little more than needed, so that features are computed for few documents.
    drawn = (1 << 30) * min(1.0, (1.2 * OTHER_DOCUMENTS + 100) / max(docs.count(), 1))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            votes, features = [], []
            for text, poor, toxic, draw in zip(*(c.to_pylist() for c in b.columns)):
                seen = look(text)
                votes.append([*seen.votes(), poor, toxic])
                told = poor is not None or toxic is not None
                trains = told or draw <= drawn and text.strip() and any(v is not None for v in votes[-1])
                features.append(seen.features().astype(np.int64) if trains else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(votes, pa.list_(pa.int32())), pa.array(features, pa.list_(pa.int64())), b.column(3)], ["votes", "features", "draw"]
            )

    return saved(rows.mapInArrow(vote, "votes array<int>, features array<long>, draw long"), "votes")


def fit(sample: DataFrame) -> list[Scorer]:
    """A scorer for each of the targets bad0 and bad1 of `sample`, from the rows that have it."""
    targets = ("bad0", "bad1")
    names = sorted({f for target in targets for f in telling_features(sample.where(F.col(target).isNotNull()), target)})
    # Only features that can get a weight leave the executors.
    kept = F.array_intersect("features", F.lit(np.array(names, np.int64))) if names else F.array().cast("array<long>")
    rows = sample.select(kept.alias("features"), *targets).toArrow()
    features = [np.array(f, np.uint32) for f in rows.column("features").to_pylist()]
    goals = [rows.column(target).to_numpy() for target in targets]  # NaN for null
    return [train([f for f, g in zip(features, goal) if g == g], goal[~np.isnan(goal)]) for goal in goals]


def with_opinions(sample: DataFrame, first: list[Scorer]) -> DataFrame:
    """`sample` with the scorers' probabilities where bad0 or bad1 is null."""
    # Scorers without weights have learnt nothing and stay neutral.
    first = [s if s.weights else train([], np.zeros(0)) for s in first]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            features = [np.array(f, np.int64) for f in b.column(0).to_pylist()]
            bad = [[s.probability(f) if t is None else t for f, t in zip(features, b.column(i + 1).to_pylist())] for i, s in enumerate(first)]
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(x, pa.float64()) for x in bad)], ["features", "bad0", "bad1"])

    return saved(sample.mapInArrow(fill, "features array<long>, bad0 double, bad1 double"), "training")


def train_judge(
    docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text"
) -> Judge:
    """The classifier for `docs`; `labels` has doc_id, quality (1 good) and toxic (1 toxic)."""
    table = labelled(docs, labels, training_documents, id_col, text_col)
    patterns = [(tuple(r.votes), r["count"]) for r in table.groupBy("votes").count().collect()]  # a few hundred at most
    chances, heard, labellers, q = [], [], [], len(LOW_QUALITY)
    people = q + len(TOXIC)
    for voters in ([*range(q), people], [*range(q, people), people + 1]):
        accuracy = estimate([(tuple(p[i] for i in voters), n) for p, n in patterns] or [((None,) * len(voters), 0)])
        labellers.append(dict(zip(voters, accuracy.tolist())))
        chances.append(bad_chance(labellers[-1]))
        heard.append(F.coalesce(*(F.col("votes")[i] for i in voters)).isNotNull())
    asked = [F.col("votes")[people + i].isNotNull() for i in range(2)]
    told = asked[0] | asked[1]
    sample = table.where("features IS NOT NULL")
    targets = lambda known: [F.when(k, c).alias(f"bad{i}") for i, (k, c) in enumerate(zip(known, chances))]
    first = fit(sample.where(told).select("features", *targets(asked)))
    sample = sample.where(told).union(sample.where(~told).orderBy("draw").limit(OTHER_DOCUMENTS))
    scorers = fit(with_opinions(sample.select("features", *targets(heard)), first))
    return Judge(*(s._replace(labellers=known) for s, known in zip(scorers, labellers)))


def judged(docs: DataFrame, judge: Judge, text_col: str = "text", carry: str = "*") -> DataFrame:
    """(row, low_quality, toxic): the columns `carry` and the probabilities that a document is bad."""
    rows = docs.select(F.struct(carry).alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(judge)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for text in b.column("text").to_pylist():
                seen, filled = look(text), text.strip()
                features = seen.features()
                found.append([s.judge(seen, features) if filled else 0.0 for s in model.value])
            scores = np.array(found, float).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([b.column("row"), *map(pa.array, scores.T)], ["row", "low_quality", "toxic"])

    schema = rows.select("row", F.lit(0.0).alias("low_quality"), F.lit(0.0).alias("toxic")).schema
    return rows.mapInArrow(score, schema)


KEPT = "low_quality < 0.5 AND toxic < 0.5"


def drop_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that are neither low in quality nor toxic, unchanged."""
    return judged(docs, train_judge(docs, labels)).where(KEPT).select("row.*")


def judged_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probabilities of being low in quality and toxic, and whether it is kept."""
    docs, labels = read_documents(spark, folder), read_labels(spark, folder)
    scores = judged(docs, train_judge(docs, labels), carry="doc_id")
    return scores.select("row.doc_id", "low_quality", "toxic", F.expr(KEPT).alias("kept"))
