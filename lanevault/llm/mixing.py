"""Mixing a corpus to target weights when documents belong to several domains at once.

A classifier learnt from labelled documents gives each document its chances of
belonging to each domain. A document's rate says how often it should be used:
1 leaves it as it is, 0 drops it. The rates are the non-negative ones for which
the domains' expected token totals meet their targets in the least-squares
sense, reached by projected gradient steps from rates of 1, so that a
document changes no more than the targets ask.

Everything per document is a DataFrame expression; only one total per domain
comes to the driver in each step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanevault.config import shared_dir
from lanevault.llm.words import SPACES

#: Bounds of the classifier: labelled documents it learns from, and telling words it keeps.
TRAINING_DOCUMENTS = 8000
VOCABULARY = 2000
#: A word must be in so many training documents to count, and differ so much (chi-squared) between domains.
MIN_DOCUMENTS = 5
LEAST_SURPRISE = 20.0

MAX_STEPS = 40
#: Remaining error per domain, relative to an even share of all wanted tokens.
TOLERANCE = 0.001
#: Decimal digits of the chances that rates are fitted for.
DIGITS = 3


def _distinct_words(text: Column) -> Column:
    """The hashes of a text's lower-cased words; numbers are told apart much faster than strings."""
    return F.array_distinct(F.transform(F.split(F.lower(text), SPACES), lambda word: F.xxhash64(word)))


@dataclass(frozen=True)
class DomainModel:
    """What each domain's documents look like.

    ``words(word, evidence)`` has a word's hash and, for each domain, the log-odds
    that a document holds it; ``prior`` the log-likelihood of a document without any of the words.
    """

    domains: tuple[str, ...]
    prior: tuple[float, ...]
    words: DataFrame


def fit_domains(docs: DataFrame, labels: DataFrame, domains: Sequence[str]) -> DomainModel:
    """A naive Bayes model of which words occur in the documents of each domain.

    ``labels(doc_id, domain)`` names one domain per document; labels with other
    domains or nulls are left out. At most ``TRAINING_DOCUMENTS`` labelled
    documents are used, chosen by a hash of doc_id, and the ``VOCABULARY`` words whose
    presence tells most about the domain are kept.
    """
    known = labels.where(F.col("domain").isin(*domains) & F.col("doc_id").isNotNull()).select("doc_id", "domain")
    sample = known.orderBy(F.xxhash64(F.lit("mixing"), "doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("domain", _distinct_words(F.col("text")).alias("words"))
    texts = texts.checkpoint()
    sizes = {row.domain: row["count"] for row in texts.groupBy("domain").count().collect()}
    counts = [float(sizes.get(domain, 0)) for domain in domains]
    total = sum(counts)
    prior = tuple(float(np.log((n + 1) / (total + len(domains)))) for n in counts)

    within = [F.sum((F.col("domain") == domain).cast("double")).alias(f"n{k}") for k, domain in enumerate(domains)]
    words = texts.select("domain", F.explode("words").alias("word")).groupBy("word").agg(*within)
    everywhere = reduce(Column.__add__, (F.col(f"n{k}") for k in range(len(domains))))
    expected = [everywhere * (n / max(total, 1.0)) for n in counts]
    surprise = reduce(Column.__add__, ((F.col(f"n{k}") - e) ** 2 / (e + 1) for k, e in enumerate(expected)))
    # a domain with few documents is taken to use words like the others do
    chances = [F.least((F.col(f"n{k}") + everywhere / max(total, 1.0)) / (n + 1), F.lit(1 - 0.5 / (n + 1))) for k, n in enumerate(counts)]
    telling = words.where((everywhere >= MIN_DOCUMENTS) & (surprise >= LEAST_SURPRISE)).orderBy(surprise.desc(), "word").limit(VOCABULARY)
    evidence = F.array(*[F.log(chance / (1 - chance)) for chance in chances])
    telling = telling.select("word", evidence.alias("evidence"), *[F.log(1 - chance).alias(f"absent{k}") for k, chance in enumerate(chances)]).checkpoint()
    absent = telling.agg(*[F.sum(f"absent{k}") for k in range(len(domains))]).first()
    return DomainModel(tuple(domains), tuple(p + (a or 0.0) for p, a in zip(prior, absent)), telling.select("word", "evidence"))


def memberships(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``(doc_id, tokens, chances array<double>)`` per doc_id: its words, and its chance of each domain.

    Rows that share a doc_id count as one document. A text without telling words
    gets the domains' shares in the training documents.
    """
    text = F.coalesce("text", F.lit(""))
    n_words = F.size(F.filter(F.split(text, SPACES), lambda word: word != ""))
    texts = docs.select("doc_id", n_words.cast("double").alias("tokens"), _distinct_words(text).alias("words"))
    words = texts.select("doc_id", "tokens", F.posexplode("words").alias("n", "word"))
    told = words.join(F.broadcast(model.words), "word", "left")  # at most VOCABULARY words
    numbers = range(len(model.domains))
    sums = [F.sum(F.coalesce(F.col("evidence")[k], F.lit(0.0))).alias(f"e{k}") for k in numbers]
    found = told.groupBy("doc_id").agg(F.sum(F.when(F.col("n") == 0, F.col("tokens"))).alias("tokens"), *sums)
    logs = [F.col(f"e{k}") + model.prior[k] for k in numbers]
    most = F.greatest(*logs) if len(logs) > 1 else logs[0]
    parts = [F.exp(log - most) for log in logs]
    whole = reduce(Column.__add__, parts)
    return found.select("doc_id", "tokens", F.array(*[part / whole for part in parts]).alias("chances"))


def fit_rates(members: DataFrame, targets: Sequence[float]) -> DataFrame:
    """``members(tokens, chances, ...)`` with the column ``rate``.

    ``targets`` are the wanted token totals of the domains. Errors are weighed
    by each domain's own size, so that small domains are met as well as large
    ones. A target that no non-negative rates can reach is approached as far as possible.

    A document without tokens cannot change a total and keeps its rate of 1. Any other
    rate depends on the document's chances alone. The steps therefore run
    over the tokens summed per distinct rounded chances, a table whose size the
    rounding bounds.
    """
    numbers = range(len(targets))
    rounded = members.withColumn("chances", F.transform("chances", lambda chance: F.round(chance, DIGITS)))
    cells = rounded.groupBy("chances").agg(F.sum("tokens").alias("tokens")).withColumn("rate", F.lit(1.0)).checkpoint()
    chance = [F.col("chances")[k] for k in numbers]
    reached = [F.sum(F.col("tokens") * F.col("rate") * c) for c in chance]
    products = [F.sum(F.when(F.col("rate") > 0, F.col("tokens") * a * b)) for a in chance for b in chance]
    wanted = np.array(targets, dtype=float)
    for _ in range(MAX_STEPS):
        sums = np.array(cells.agg(*reached, *products).first(), dtype=float)
        totals, gram = np.nan_to_num(sums[: len(wanted)]), np.nan_to_num(sums[len(wanted) :]).reshape(len(wanted), -1)
        missing = wanted - totals
        if np.all(np.abs(missing) <= TOLERANCE * wanted.sum() / len(wanted)):
            break
        # the longest safe step for the documents that still have a rate
        weights = 1 / np.maximum(np.diag(gram), 1e-9 + 1e-6 * np.trace(gram))
        step = 1 / max(np.linalg.eigvalsh(np.sqrt(np.outer(weights, weights)) * gram).max(), 1e-9)
        change = reduce(Column.__add__, (c * float(m) for c, m in zip(chance, step * weights * missing)))
        cells = cells.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") + change)).checkpoint()
    # at most one row per rounded combination of chances, however many documents there are
    fitted = rounded.join(F.broadcast(cells.drop("tokens")), "chances", "left")
    return fitted.withColumn("rate", F.when(F.col("tokens") > 0, F.col("rate")).otherwise(1.0))


def mixing_rates(docs: DataFrame, labels: DataFrame, weights: Mapping[str, float], examples: DataFrame | None = None) -> DataFrame:
    """``(doc_id, tokens, chances, rate)`` per doc_id for the wanted shares of tokens per domain.

    The domain with the greatest weight is used about once, and its total sets those
    of the others; the documents of a domain with fewer tokens than its share get rates
    above 1. ``weights`` need not add up to 1. An empty table gives an empty result.

    The classifier learns from the labelled rows of ``examples(doc_id, text)``, by
    default ``docs``. Where ``docs`` were filtered before, give the unfiltered
    documents: what is left of a domain that the filter removed says little about it.
    """
    shared_dir(docs.sparkSession)
    domains = list(weights)
    members = memberships(docs, fit_domains(docs if examples is None else examples, labels, domains)).checkpoint()
    main = max(domains, key=lambda domain: weights[domain])
    supply = members.agg(F.sum(F.col("tokens") * F.col("chances")[domains.index(main)])).first()[0] or 0.0
    return fit_rates(members, [supply * weights[domain] / weights[main] for domain in domains])


def apply_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as often as its rate says.

    The fraction is decided by a hash of doc_id, so that rates are met on average
    and a rerun chooses the same rows. The columns are those of ``docs``.
    """
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    copies = rates.select(F.col("doc_id").alias("rated_id"), F.floor(F.col("rate") + chance).cast("int").alias("copies"))
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), "doc_id")
    chosen = rows.join(copies.where("copies > 0"), F.col("doc_id").eqNullSafe(F.col("rated_id")))
    return chosen.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
