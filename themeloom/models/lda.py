"""Latent Dirichlet allocation by variational Bayes (Blei, Ng and Jordan, 2003).

MLlib's online LDA keeps the whole topic-term matrix in one process and copies it to every task, and its
vectors have 32-bit indices. Here the matrix stays partitioned (see `themeloom.models.matrix`), and every
iteration sees every document. Weights may be fractional, as TF-IDF is.

The result depends on the data and the seed, not on partitioning or row order, up to float precision.
Inside an iteration, an amount plus its prior counts as at least 0.04, so priors below that act alike there.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.functions.numbers import array_argmax
from themeloom.models.block import Allocation, Block, keyed_uniform
from themeloom.models.matrix import DocumentMatrix, TermSums
from themeloom.models.topic_model import TopicModel
from themeloom.operators.vectors import Features
from themeloom.operators.vocabulary import Vocabulary

# A document's rare terms vote for whichever topic the random start gave it, and so freeze that start.
# Heavy smoothing mutes them at first; it then fades, reaching the prior after this share of the run.
_WARM_UP_FRACTION = 0.7
_INITIAL_SMOOTHING_FACTOR = 4.0

_INFERENCE_TOLERANCE = 1e-4
# Even shares are close to a saddle, where a document moves little although it has not settled.
_MIN_PASSES = 5
_MAX_PASSES = 500
_PRIOR_GRID = np.geomspace(1e-3, 1e3, 4000)
_PRIOR_SPREAD = 0.02
_NEGLIGIBLE_PRIOR_FRACTION = 1e-4
# exp(digamma(0.04)) is about 1e-11. Smaller amounts count as this, so no product underflows a float32.
_MIN_AMOUNT = 0.04
_TERMS_AT_A_TIME = 10_000
_SCORES_SCHEMA = "n_entries bigint, weight double, shares array<double>, log_likelihoods array<double>"


@dataclass(frozen=True)
class Lda:
    """The settings of one model.

    :param doc_prior: the Dirichlet prior of each topic in a document, by default ``1 / n_topics``.
    :param term_prior: that of each term in a topic, with the same default.
    :param learn_doc_prior: fit one ``doc_prior`` per topic after every iteration, at the cost of one more job each.
    :param tolerance: a document has settled when a pass moves less than this share of its weight between topics.
    """

    n_topics: int = 10
    iterations: int = 20
    seed: int = 42
    doc_prior: float | None = None
    term_prior: float | None = None
    learn_doc_prior: bool = False
    tolerance: float = 0.03

    def __post_init__(self):
        if self.n_topics < 2 or self.iterations < 1 or self.seed < 0:
            raise ValueError(
                f"LDA needs at least 2 topics, 1 iteration and a seed from 0, got {self}"
            )
        if any(
            value is not None and value <= 0
            for value in (self.doc_prior, self.term_prior, self.tolerance)
        ):
            raise ValueError(
                f"LDA needs positive priors and a positive tolerance, got {self}"
            )

    @property
    def prior(self) -> float:
        """The term prior in force."""
        return self.term_prior or 1 / self.n_topics

    @property
    def first_doc_priors(self) -> np.ndarray:
        return np.full(self.n_topics, self.doc_prior or 1 / self.n_topics)


def train_lda(features: Features, lda: Lda) -> TopicModel:
    """Train one model. Raises `EmptyVocabularyError` if there are no terms."""
    return LdaRun.on(features, [lda]).model(features.vocabulary)


class LdaRun:
    """One or more models, trained side by side in the same passes over the documents.

    Wherever a result has a value per topic, the topics of all models follow each other in order.
    """

    def __init__(self, matrix: DocumentMatrix, settings: Sequence[Lda]):
        if len({lda.iterations for lda in settings}) != 1:
            raise ValueError(
                "models that are trained together need the same number of iterations"
            )
        self._matrix, self._settings = matrix, settings
        self._sums = None
        self._doc_priors = np.concatenate([lda.first_doc_priors for lda in settings])
        learns = any(lda.learn_doc_prior for lda in settings)
        numbers = range(settings[0].iterations)
        totals = partial(_compute_topic_totals, settings)
        traces = _get_sparsity_thresholds(settings)
        with matrix:
            for stretch in [[number] for number in numbers] if learns else [numbers]:
                steps = [
                    partial(
                        _train_step,
                        settings,
                        self._doc_priors,
                        number,
                        matrix.mean_weight,
                    )
                    for number in stretch
                ]
                offsets = [
                    _get_warmup_smoothing(settings, number, matrix.mean_weight)
                    for number in stretch
                ]
                self._sums = matrix.iterate(steps, self._sums, totals, traces, offsets)
                if learns and matrix.n_docs:
                    self._doc_priors = self._fit_doc_priors()

    @classmethod
    def on(cls, features: Features, settings: Sequence[Lda]) -> "LdaRun":
        features.vocabulary.require_terms()
        width = sum(lda.n_topics for lda in settings)
        return cls(
            DocumentMatrix(features.rows, width, features.count_entries()), settings
        )

    @property
    def doc_priors(self) -> tuple[float, ...]:
        """The document prior of each topic after the last iteration."""
        return tuple(self._doc_priors.tolist())

    def term_weights(
        self, heaviest: int | None = None, labels: DataFrame | None = None
    ) -> DataFrame:
        """``term_index, topic_weights`` for the terms that occur in the vectors.

        :param heaviest: leave out terms that cannot be among so many heaviest of any topic.
        :param labels: a table with one row per ``term_index`` to join the weights to.
        """
        settings = self._settings

        def finish(
            terms: np.ndarray, sums: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            weights = _add_priors(settings, terms, sums)
            if heaviest and heaviest < len(terms):
                kept = (
                    weights >= np.partition(weights, -heaviest, axis=0)[-heaviest]
                ).any(axis=1)
                return terms[kept], weights[kept]
            return terms, weights

        return self._matrix.term_table(self._sums, finish, labels).withColumnRenamed(
            "weights", "topic_weights"
        )

    def model(self, vocabulary: Vocabulary) -> TopicModel:
        """The trained weights next to the vocabulary's terms, ``df`` and ``idf``."""
        return self._model_of(vocabulary, self.term_weights(labels=vocabulary.terms))

    def top_terms(self, vocabulary: Vocabulary, n: int) -> DataFrame:
        """The same as the model's `TopicModel.top_terms`, without joining its whole vocabulary."""
        terms = vocabulary.terms.join(self.term_weights(n).hint("merge"), "term_index")
        return self._model_of(vocabulary, terms).top_terms(n)

    def scores(self) -> DataFrame:
        """What `score_vectors` gives, for the training documents."""
        sizes = [lda.n_topics for lda in self._settings]
        priors = np.repeat([lda.prior for lda in self._settings], sizes)
        doc_priors = self._doc_priors

        def readout(block: Block, sums: np.ndarray, _) -> dict[str, np.ndarray]:
            return _score_block(
                block,
                sums + priors,
                block.totals(sums) + priors * block.vocabulary_sizes,
                doc_priors,
                sizes,
            )

        return self._matrix.document_table(readout, self._sums, _SCORES_SCHEMA)

    def overlaps(self) -> np.ndarray:
        """For every two topics, the sum over all terms of the root of the amounts that both received."""
        return self._matrix.total_over_terms(
            lambda sums: np.sqrt(sums).T @ np.sqrt(sums), self._sums
        ).reshape(sum(lda.n_topics for lda in self._settings), -1)

    def _model_of(self, vocabulary: Vocabulary, terms: DataFrame) -> TopicModel:
        return TopicModel(
            terms,
            vocabulary.size,
            tuple(self._sums.summary().tolist()),
            self.doc_priors,
        )

    def _fit_doc_priors(self) -> np.ndarray:
        priors = self._doc_priors
        spans = _sizes_to_slices([lda.n_topics for lda in self._settings])

        def summed_log_shares(amounts: np.ndarray) -> np.ndarray:
            posteriors = [amounts[:, span] + priors[span] for span in spans]
            return np.hstack(
                [
                    _digamma(part) - _digamma(part.sum(axis=1))[:, None]
                    for part in posteriors
                ]
            ).sum(axis=0)

        means = (
            self._matrix.total_over_states(summed_log_shares, self._sums)
            / self._matrix.n_docs
        )
        fitted = (
            (
                _fit_dirichlet(priors[span], means[span])
                if lda.learn_doc_prior
                else priors[span]
            )
            for lda, span in zip(self._settings, spans, strict=True)
        )
        return np.concatenate(list(fitted))


def score_vectors(
    vectors: DataFrame, model: TopicModel, sizes: Sequence[int] | None = None
) -> DataFrame:
    """Infer each non-empty vector's topics: ``doc_id, n_entries, weight, shares, log_likelihoods``.

    ``weight`` is the vector's sum. A log-likelihood is the weighted sum of its terms' log-probabilities
    under its own ``shares``.

    :param sizes: the numbers of topics, if ``model`` holds several models side by side.
    """
    sizes, totals = sizes or [model.n_topics], np.array([model.totals])
    priors = np.array(model.doc_priors or np.repeat(1 / np.array(sizes), sizes))
    matrix = DocumentMatrix(vectors, model.n_topics)
    return matrix.document_table(
        lambda block, weights, _: _score_block(block, weights, totals, priors, sizes),
        _load_topic_weights(matrix, model),
        _SCORES_SCHEMA,
    )


def get_topic_mixtures(scores: DataFrame) -> DataFrame:
    """``doc_id, topic, share, is_main`` for one model's scored documents that have any weight."""
    weighted = scores.filter(F.col("weight") > 0).withColumn(
        "main", array_argmax(F.col("shares"))
    )
    rows = weighted.select(
        "doc_id", "main", F.posexplode("shares").alias("topic", "share")
    )
    return rows.select(
        "doc_id", "topic", "share", (F.col("topic") == F.col("main")).alias("is_main")
    )


def init_topic_weights(numbered_terms: DataFrame, lda: Lda) -> DataFrame:
    """The table of a model that has seen no document: the prior, varied a little by the seed."""
    weights = F.transform(
        F.sequence(F.lit(1), F.lit(lda.n_topics)),
        lambda topic: lda.prior
        * (
            1
            + _PRIOR_SPREAD * F.xxhash64("term_index", topic, F.lit(lda.seed)) / 2.0**64
        ),
    )
    return numbered_terms.withColumn("topic_weights", weights)


def update_topic_weights(
    model: TopicModel, matrix: DocumentMatrix, lda: Lda
) -> DataFrame:
    """The model's table after it has also learnt, in ``lda.iterations``, from the documents of ``matrix``.

    This is streaming variational Bayes (Broderick et al., 2013): the old posterior is the new prior, so
    neither earlier documents nor the size of the corpus are needed. Every batch gets the random start and the
    fading smoothing of a fresh run. They hardly move a topic that has learnt much, and set idle ones to work.
    """
    totals = np.array([model.totals])
    steps = [
        partial(_incremental_train_step, lda, totals, number, matrix.mean_weight)
        for number in range(lda.iterations)
    ]
    with matrix:
        learnt = matrix.term_table(
            matrix.iterate(
                steps,
                _load_topic_weights(matrix, model),
                traces=_get_sparsity_thresholds([lda]),
            )
        )
    summed = F.zip_with("topic_weights", "weights", lambda old, new: old + new)
    terms = model.terms.join(learnt, "term_index", "left")
    return terms.withColumn("topic_weights", F.coalesce(summed, "topic_weights")).drop(
        "weights"
    )


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """``exp(digamma(x))`` to five digits: three steps of its recurrence, then its asymptotic series."""
    shifted = x + 2.5
    series = shifted + (1 / 24 - 37 / 5760 / shifted**2) / shifted
    return series * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2))


def _digamma(x: np.ndarray) -> np.ndarray:
    return np.log(exp_digamma(x + 1)) - 1 / x


def _fit_dirichlet(priors: np.ndarray, mean_log_shares: np.ndarray) -> np.ndarray:
    """The likeliest Dirichlet parameters within `_LEARNT_PRIORS`, by the fixed point of Minka (2000)."""
    digammas = _digamma(_PRIOR_GRID)
    while True:
        before = priors
        priors = np.interp(
            _digamma(priors.sum()) + mean_log_shares, digammas, _PRIOR_GRID
        )
        if not (np.abs(priors - before) > 1e-5 * before).any():
            return priors


def _load_topic_weights(matrix: DocumentMatrix, model: TopicModel) -> TermSums:
    return matrix.load(
        model.terms.select("term_index", F.col("topic_weights").alias("weights"))
    )


def _sizes_to_slices(sizes: Sequence[int]) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise(accumulate(sizes, initial=0))]


def _clipped_exp_digamma(amounts: np.ndarray) -> np.ndarray:
    return exp_digamma(np.maximum(amounts, _MIN_AMOUNT, dtype=np.float32))


def _apply_in_chunks(
    function: Callable[[np.ndarray], np.ndarray], rows: np.ndarray
) -> np.ndarray:
    """Apply a function of each term's row to a few terms at a time, which keeps its intermediate arrays small."""
    portions = np.split(rows, range(_TERMS_AT_A_TIME, len(rows), _TERMS_AT_A_TIME))
    return np.concatenate([function(portion) for portion in portions])


def _build_allocation(block: Block, weights: np.ndarray) -> Allocation:
    return Allocation(block, _apply_in_chunks(_clipped_exp_digamma, weights))


def _run_e_step(
    block: Block,
    allocation: Allocation,
    totals: np.ndarray,
    priors: np.ndarray,
    tolerance: float,
    start: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Alternate between the documents' shares and the amounts that the topics receive; return both.

    Each document stops as soon as it is within ``tolerance``, so its result does not depend on its block.
    """
    # The topics' totals divide the shares, because a document knows its corpus and a term's row does not.
    scale = 1 / _clipped_exp_digamma(totals)
    scale = np.broadcast_to(
        scale / scale.max(axis=1, keepdims=True), (block.n_docs, len(priors))
    )
    shares = np.empty(scale.shape)
    amounts = np.ones(scale.shape) if start is None else start.copy()
    for docs, run in allocation.runs():
        moving = np.ones(len(docs), bool)
        for _ in range(1, _MIN_PASSES):
            amounts[docs] = run.per_document(
                _clipped_exp_digamma(amounts.take(docs, axis=0) + priors) * scale[docs]
            )
        for _ in range(_MIN_PASSES, _MAX_PASSES + 1):
            before = amounts.take(docs, axis=0)
            tried = _clipped_exp_digamma(before + priors) * scale[docs]
            received = run.per_document(tried)
            moved = np.abs(received - before).sum(axis=1) / 2
            shares[docs[moving]], amounts[docs[moving]] = (
                tried[moving],
                received[moving],
            )
            moving &= moved > tolerance * received.sum(axis=1)
            if not moving.any():
                break
            if moving.mean() < 0.5:
                run = run.only(moving)
                docs = docs[moving]
                moving = moving[moving]
    return shares.astype(np.float32), amounts.astype(np.float32)


def _get_smoothing(lda: Lda, iteration: int, mean_weight: float) -> tuple[float, bool]:
    """What is added to every term of every topic in an iteration, and whether that is still in the warm-up."""
    warmth = min(
        1.0, max(0.0, 1 - (iteration - 1) / (_WARM_UP_FRACTION * lda.iterations))
    )
    return (
        lda.prior
        * max(1.0, _INITIAL_SMOOTHING_FACTOR * mean_weight / lda.prior) ** warmth,
        warmth > 0,
    )


def _get_warmup_smoothing(
    settings: Sequence[Lda], iteration: int, mean_weight: float
) -> np.ndarray | None:
    """Per topic, what the warm-up will add to an iteration's sums. Later sums and the final ones have nothing."""
    smoothings, warming = zip(
        *(_get_smoothing(lda, iteration + 1, mean_weight) for lda in settings),
        strict=True,
    )
    if iteration + 1 == settings[0].iterations or not all(warming):
        return None
    return np.repeat(smoothings, [lda.n_topics for lda in settings]).astype(np.float32)


def _init_random_topics(lda: Lda, block: Block) -> np.ndarray:
    def draw(keys: np.ndarray) -> np.ndarray:
        return -np.log(keyed_uniform(keys, lda.n_topics, lda.seed)).astype(np.float32)

    return _apply_in_chunks(draw, block.keys)


def _train_step(
    settings: Sequence[Lda],
    doc_priors: np.ndarray,
    iteration: int,
    mean_weight: float,
    block: Block,
    sums: np.ndarray | None,
    last_amounts: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    per_term, per_document = [], []
    for lda, span in zip(
        settings, _sizes_to_slices([lda.n_topics for lda in settings]), strict=True
    ):
        smoothing, is_warming = _get_smoothing(lda, iteration, mean_weight)
        if sums is None:
            allocation = Allocation(block, _init_random_topics(lda, block))
            totals = np.ones((1, lda.n_topics))
        else:
            allocation = _build_allocation(block, sums[:, span] + smoothing)
            totals = block.totals(sums)[:, span] + smoothing * block.vocabulary_sizes
        start = None if is_warming else last_amounts[:, span]
        shares, amounts = _run_e_step(
            block, allocation, totals, doc_priors[span], lda.tolerance, start
        )
        per_term.append(allocation.per_term(shares, amounts))
        per_document.append(amounts)
    # During the warm-up every iteration starts its documents afresh, so their amounts need not travel.
    # Nor do they after the last one, because scoring starts afresh too.
    is_needed = any(
        lda.learn_doc_prior
        or (
            iteration + 1 < lda.iterations
            and not _get_smoothing(lda, iteration + 1, mean_weight)[1]
        )
        for lda in settings
    )
    return np.hstack(per_term, dtype=np.float32), (
        np.hstack(per_document) if is_needed else None
    )


def _incremental_train_step(
    lda: Lda,
    old_totals: np.ndarray,
    iteration: int,
    mean_weight: float,
    block: Block,
    sums: np.ndarray,
    old_weights: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Like `_train` on top of an old model. Its weights arrive as the first ``sums`` and stay as the block's state."""
    extra = _get_smoothing(lda, iteration, mean_weight)[0] - lda.prior
    totals = old_totals + extra * block.vocabulary_sizes
    if old_weights is None:
        old_weights = sums.astype(np.float32)
        allocation = _build_allocation(
            block, old_weights + extra * _init_random_topics(lda, block)
        )
    else:
        allocation = _build_allocation(block, old_weights + sums + extra)
        totals = totals + block.totals(sums)
    shares, amounts = _run_e_step(
        block, allocation, totals, lda.first_doc_priors, lda.tolerance
    )
    return allocation.per_term(shares, amounts), old_weights


def _get_sparsity_thresholds(settings: Sequence[Lda]) -> np.ndarray:
    """Most terms end up in one topic. Zeroing their traces in the others lets the shuffle compress them away."""
    return np.repeat(
        [_NEGLIGIBLE_PRIOR_FRACTION * lda.prior for lda in settings],
        [lda.n_topics for lda in settings],
    )


def _add_priors(
    settings: Sequence[Lda], terms: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Add the prior, varied a little by the seed so that even topics that no document uses differ."""
    priors = [
        lda.prior
        * (1 + _PRIOR_SPREAD * (keyed_uniform(terms, lda.n_topics, lda.seed) - 0.5))
        for lda in settings
    ]
    return sums + np.hstack(priors)


def _compute_topic_totals(
    settings: Sequence[Lda], keys: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    return _add_priors(settings, keys[keys >= 0], sums[keys >= 0]).sum(axis=0)


def _score_block(
    block: Block,
    weights: np.ndarray,
    totals: np.ndarray,
    priors: np.ndarray,
    sizes: Sequence[int],
) -> dict[str, np.ndarray]:
    shares, log_likelihoods = [], []
    for span in _sizes_to_slices(sizes):
        allocation = _build_allocation(block, weights[:, span])
        amounts = (
            _run_e_step(
                block, allocation, totals[:, span], priors[span], _INFERENCE_TOLERANCE
            )[1]
            + priors[span]
        )
        shares.append(amounts / amounts.sum(axis=1, keepdims=True))
        probabilities = block.mix(
            shares[-1] / totals[:, span], block.per_entry(weights[:, span])
        )
        log_likelihoods.append(
            block.sum_per_document(block.weights * np.log(probabilities))
        )
    return {
        "n_entries": block.n_entries,
        "weight": block.sum_per_document(block.weights),
        "shares": np.hstack(shares),
        "log_likelihoods": np.column_stack(log_likelihoods),
    }
