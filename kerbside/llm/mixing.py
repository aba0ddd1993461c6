"""Resample a corpus to target domain weights using soft domain assignments. Uses only DataFrame operations."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode_outer,
    shiftrightunsigned,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbside.functions.numeric import total
from kerbside.llm.common import (
    KEY,
    join_on_document_key,
    document_key,
    unique_column_name,
    materialise,
)

N_BUCKETS = 1 << 14
EXAMPLES_PER_DOMAIN = 2000
SMOOTHING = 0.5
MAX_RATE = 4.0
TOLERANCE = 1e-4
MAX_STEPS = 200
STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes classifier over hashed words, with uniform class priors.

    `evidence` has one row per hash bucket (at most `N_BUCKETS`), holding its log-likelihood ratio
    against an unseen word in each domain. `unseen` is each domain's log probability of an unseen word.
    """

    domains: tuple[str, ...]
    evidence: DataFrame
    unseen: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        label_column: str,
        domains: Sequence[str],
        examples: int = EXAMPLES_PER_DOMAIN,
    ) -> "DomainClassifier":
        """Fit on a hash-based sample of about `examples` texts per domain. Domains with no rows are skipped."""
        uniform = _hash_to_uniform(xxhash64(lit("example"), "doc_id", "text"))
        labelled = labelled.select(
            col(label_column).alias("domain"), "text", uniform.alias("draw")
        )
        doc_counts = dict(
            labelled.filter(col("domain").isin(list(domains)))
            .groupBy("domain")
            .count()
            .collect()
        )
        known_domains = tuple(domain for domain in domains if domain in doc_counts)
        domain_filters = [col("domain") == domain for domain in known_domains]
        fraction = coalesce(
            *(
                when(cond, examples / doc_counts[name])
                for cond, name in zip(domain_filters, known_domains)
            ),
            lit(0.0),
        )
        counts = (
            labelled.filter(col("draw") < fraction)
            .select("domain", explode(_words()).alias("word"))
            .filter(col("word") != "")
            .groupBy(_word_bucket())
            .agg(
                count("*").alias("n"),
                *(
                    count_if(cond).alias(f"n{i}")
                    for i, cond in enumerate(domain_filters)
                ),
            )
        )
        counts = materialise(counts, "domain-counts")
        domain_columns = counts.columns[2:]
        total_words, *domain_totals = counts.agg(
            *(total(col(name)) for name in ["n", *domain_columns])
        ).first()
        # Scale smoothing by each domain's word count so that unseen words do not favour small domains.
        pseudocounts = [SMOOTHING * (n + 1) / (total_words + 1) for n in domain_totals]
        log_ratios = [
            log1p(col(name) / alpha).alias(name)
            for name, alpha in zip(domain_columns, pseudocounts)
        ]
        unseen_log_probs = tuple(
            math.log(alpha / (n + alpha * N_BUCKETS))
            for n, alpha in zip(domain_totals, pseudocounts)
        )
        return cls(
            known_domains, counts.select("bucket", *log_ratios), unseen_log_probs
        )

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return one row per document key, with its row count `n_rows`, `n_tokens` per row and the `posteriors` array.

        Words are far from independent, so the summed log-likelihood is divided by the square root of the word count.
        """
        domain_columns = self.evidence.columns[1:]
        is_word = col("word") != ""
        doc_totals = (
            docs.select(*document_key(), _words().alias("words"))
            .select(*KEY, posexplode_outer("words").alias("position", "word"))
            .withColumn("bucket", when(is_word, _word_bucket()))
            .join(broadcast(self.evidence), "bucket", "left")
            .groupBy(*KEY)
            .agg(
                count_if(col("position") == 0).alias("n_rows"),
                count("bucket").alias("n"),
                *(total(col(name)).alias(name) for name in domain_columns),
            )
        )
        temperature = sqrt(greatest(col("n") * col("n_rows"), lit(1)))
        logits = [
            (col(name) + col("n") * log_prob) / temperature
            for name, log_prob in zip(domain_columns, self.unseen)
        ]
        return (
            doc_totals.withColumn("logs", array(*logits).cast("array<double>"))
            .withColumn(
                "odds", transform("logs", lambda logit: exp(logit - array_max("logs")))
            )
            .select(
                *KEY,
                "n_rows",
                expr("n div n_rows").alias("n_tokens"),
                transform("odds", lambda odds: odds / _array_sum(col("odds"))).alias(
                    "posteriors"
                ),
            )
        )


class Mixture(NamedTuple):
    """The posteriors with a sampling `rate` per document, and the target and expected token counts per domain."""

    rates: DataFrame
    wanted: list[float]
    expected: list[float]


def fit_rates(
    posteriors: DataFrame,
    weights: Sequence[float],
    tokens: float | None = None,
    max_rate: float = MAX_RATE,
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_STEPS,
) -> Mixture:
    """Fit a sampling rate in [0, `max_rate`] per document, so expected domain totals split `tokens` by `weights`.

    Uses projected gradient descent. The loss is the sum of squared errors, each divided by its domain's
    token count in the corpus. With rates measured per token its curvature is at most 1, so a unit step
    is safe. Each step updates and clips every rate, using Nesterov momentum while the loss decreases,
    then computes the domain totals in one aggregation. Iteration stops when the error is at most
    `tolerance` * `tokens`, or the totals change by at most a hundredth of that.
    """
    rates = materialise(posteriors, "posteriors").withColumn("rate", lit(1.0))
    domain_tokens = _expected_tokens(rates, len(weights))
    if not sum(domain_tokens) or not sum(weights):
        return Mixture(
            rates.withColumn("rate", lit(min(1.0, max_rate))),
            domain_tokens,
            domain_tokens,
        )
    tokens = sum(domain_tokens) if tokens is None else tokens
    targets = [tokens * weight / sum(weights) for weight in weights]
    initial_rate = min(tokens / sum(domain_tokens), max_rate)
    rates = rates.withColumns(
        dict.fromkeys(("rate", "earlier"), lit(float(initial_rate)))
    )
    expected = previous = [initial_rate * n_tokens for n_tokens in domain_tokens]
    improving_steps = 0

    for step in range(1, max_steps + 1):
        if math.dist(expected, targets) <= tolerance * tokens:
            break
        momentum = max(improving_steps - 1, 0) / (improving_steps + 2)
        domain_gradients = [
            (curr + momentum * (curr - prev) - target) / max(n_tokens, 1e-9)
            for curr, prev, target, n_tokens in zip(
                expected, previous, targets, domain_tokens
            )
        ]
        rates = _gradient_step(rates, domain_gradients, momentum, max_rate)
        if step % STEPS_PER_CHECKPOINT == 0:
            rates = materialise(rates, "rates")
        previous, expected = expected, _expected_tokens(rates, len(weights))
        if math.dist(previous, expected) <= tolerance * tokens / 100:
            break
        improving_steps = (
            improving_steps + 1
            if _loss(expected, targets, domain_tokens)
            < _loss(previous, targets, domain_tokens)
            else 0
        )
    return Mixture(rates.drop("earlier"), targets, expected)


def plan_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    target_weights: Mapping[str, float],
    tokens: float | None = None,
    max_rate: float = MAX_RATE,
) -> DataFrame:
    """Add `n_tokens` (words), `posteriors` by domain, the fitted `rate`, and `copies` (the rate after hash-based rounding).

    `target_weights` are relative shares of the `tokens` budget, which defaults to the corpus token count.
    Domains unknown to the classifier are ignored and the remaining weights are renormalised. Targets
    that are infeasible under `max_rate` are approximated in the least-squares sense.

    A null or empty text has uniform posteriors and adds no tokens. Long texts are not truncated.
    Rows with the same `doc_id` and `text` each count and get the same rate, but are rounded independently;
    ids may be null. If no domain is known or no text has a word, every row keeps a rate of 1.
    """
    plan = _build_plan(docs, classifier, target_weights, tokens, max_rate)
    return _with_copies(docs, plan, "copies", "n_tokens", "posteriors", "rate")


def resample_corpus(
    docs: DataFrame,
    classifier: DomainClassifier,
    target_weights: Mapping[str, float],
    tokens: float | None = None,
    max_rate: float = MAX_RATE,
) -> DataFrame:
    """Return each row unchanged, repeated by the number of `copies` that `plan_mixture` assigns it."""
    copies_column = unique_column_name(docs, "copies")
    df = _with_copies(
        docs,
        _build_plan(docs, classifier, target_weights, tokens, max_rate),
        copies_column,
    )
    return df.withColumn(
        copies_column, explode(array_repeat(lit(0), col(copies_column)))
    ).drop(copies_column)


def _build_plan(
    docs: DataFrame,
    classifier: DomainClassifier,
    target_weights: Mapping[str, float],
    tokens: float | None,
    max_rate: float,
) -> DataFrame:
    if (
        min(target_weights.values(), default=0) < 0
        or max_rate <= 0
        or (tokens or 0) < 0
    ):
        raise ValueError(
            "weights and tokens cannot be negative, and the highest rate must be positive"
        )
    weights = [target_weights.get(domain, 0.0) for domain in classifier.domains]
    rates = fit_rates(classifier.posteriors(docs), weights, tokens, max_rate).rates
    posteriors_by_domain = map_from_arrays(
        array(*map(lit, classifier.domains)).cast("array<string>"), "posteriors"
    )
    return rates.withColumn("posteriors", posteriors_by_domain)


def _with_copies(
    docs: DataFrame, plan: DataFrame, copies_column: str, *plan_columns: str
) -> DataFrame:
    """Add `plan_columns` and `copies_column`, each row's rate stochastically rounded using a hash of its key.

    Duplicate rows also hash their row id, since rounding them all the same way could skew the whole mixture.
    """
    rounding_column = unique_column_name(docs, "terms")
    row_id_column = unique_column_name(docs, "place")
    rounding = struct(
        "rate", "n_rows", xxhash64(lit("copies"), *KEY).alias("lot")
    ).alias(rounding_column)
    joined = join_on_document_key(
        docs.withColumn(row_id_column, monotonically_increasing_id()),
        plan.select(*KEY, *plan_columns, rounding),
    )
    rate, n_rows, key_hash = (
        col(rounding_column)[field] for field in ("rate", "n_rows", "lot")
    )
    uniform = _hash_to_uniform(
        when(n_rows > 1, xxhash64(key_hash, row_id_column)).otherwise(key_hash)
    )
    return joined.withColumn(copies_column, floor(rate + uniform).cast("int")).drop(
        rounding_column, row_id_column
    )


def _gradient_step(
    rates: DataFrame,
    domain_gradients: Sequence[float],
    momentum: float,
    max_rate: float,
) -> DataFrame:
    gradient = sum(
        col("posteriors")[domain] * grad for domain, grad in enumerate(domain_gradients)
    )
    new_rate = col("rate") + momentum * (col("rate") - col("earlier")) - gradient
    return rates.withColumns(
        {
            "rate": least(greatest(new_rate, lit(0.0)), lit(max_rate)),
            "earlier": col("rate"),
        }
    )


def _loss(
    expected: Sequence[float], targets: Sequence[float], domain_tokens: Sequence[float]
) -> float:
    return sum(
        (value - target) ** 2 / max(n_tokens, 1e-9)
        for value, target, n_tokens in zip(expected, targets, domain_tokens)
    )


def _expected_tokens(rates: DataFrame, n_domains: int) -> list[float]:
    tokens = col("rate") * col("n_rows") * col("n_tokens")
    sums = [
        total(col("tokens") * col("posteriors")[domain]) for domain in range(n_domains)
    ]
    return (
        list(rates.select(tokens.alias("tokens"), "posteriors").agg(*sums).first())
        if sums
        else []
    )


def _words() -> Column:
    """Split `text` on ASCII whitespace. The result may contain empty strings and always has at least one element."""
    return split(coalesce("text", lit("")), r"[\x20\x09-\x0D]")


def _word_bucket() -> Column:
    return F.hash("word").bitwiseAND(N_BUCKETS - 1).alias("bucket")


def _hash_to_uniform(digest: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return shiftrightunsigned(digest, 11) / 2.0**53


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
