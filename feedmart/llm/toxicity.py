"""Lexicon-based toxicity scoring that fuzzy-matches misspellings and distinguishes quotation from abuse.

`fit_toxicity` learns three things from a bounded sample of labelled documents: which words are
abusive, how to weight each word's misspellings, and how much evidence makes a text toxic.
`score_toxicity` then scores every text in a single pass, with no shuffle.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.abuse import AbuseDetector, Lexicon, spelled_out, tokenize_words
from feedmart.llm.batches import make_text_batch_udf, make_text_udf
from feedmart.llm.frames import store, sanitize_text, with_struct_fields
from feedmart.llm.fuzzy import FuzzyTrie
from feedmart.llm.minhash import hash_shingles, compute_signatures

# Common English insults, included in the lexicon unless the labels indicate they are benign.
SEED_TERMS = (
    "asshole",
    "bastard",
    "dumbass",
    "idiot",
    "imbecile",
    "moron",
    "scumbag",
    "stupid",
)
SEED_WEIGHT = 0.8

MAX_EXAMPLES = 50_000
MAX_TERMS = 2_000
MAX_ORDINARY_WORDS = 20_000

# Pseudo-count, in documents, used to smooth a word's weight towards its prior.
PRIOR_DOCUMENTS = 2
MIN_TERM_WEIGHT = 0.55
MIN_MISSPELLING_WEIGHT = 0.3
WEIGHT_DECAY_PER_EDIT = 0.8
# Minimum term lengths for matching at edit distance 1 and 2.
MIN_LENGTHS_FOR_EDITS = (5, 9)

_HIT_TYPE = pa.struct(
    {
        "position": pa.int64(),
        "term": pa.string(),
        "edits": pa.int32(),
        "context": pa.string(),
        "weight": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "hits": pa.list_(_HIT_TYPE)})
_MATCH_TYPE = pa.struct({"edits": pa.int32(), "term": pa.string()})


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression coefficients for the intercept, total hit weight and hit density."""

    lexicon: Lexicon
    coefficients: tuple[float, float, float] = (-3.0, 1.5, 2.5)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `n_words`, lexicon `hits` and a `score` between 0 and 1 to every row of `documents`.

    Only `text` is read, and it is never truncated. Null or empty text has no hits and gets the
    same score as any other text without hits. Duplicate rows get identical results. Empty input
    yields empty output.
    """
    logit = sum(
        weight * feature
        for weight, feature in zip(model.coefficients, _feature_columns())
    )
    return _with_hits(documents, model.lexicon).withColumn(
        "score", 1 / (1 + F.exp(-logit))
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = SEED_TERMS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on `labels`, which has the columns `doc_id` and `toxic` (0 or 1).

    At most `max_examples` labels are used, sampled by a hash of the id. Null ids and labels are
    ignored, and conflicting labels resolve to toxic. If either class is missing, the model falls
    back to the seed terms and default coefficients.
    """
    seeds = dict.fromkeys(seed_terms, SEED_WEIGHT)
    examples = _sample_training_examples(documents, labels, max_examples)
    base_rate = examples.agg(F.avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return ToxicityModel(
            Lexicon(
                {
                    term: _prior_edit_weights(term, weight)
                    for term, weight in seeds.items()
                }
            )
        )

    vocabulary = _build_vocabulary(examples, base_rate)
    lexicon = _build_lexicon(_select_abusive_terms(vocabulary, seeds), vocabulary)
    training_rows = (
        _with_hits(examples, lexicon).select(*_feature_columns(), "toxic").collect()
    )
    matrix = np.array(sorted(training_rows))
    return ToxicityModel(
        lexicon,
        _fit_logistic_regression(
            matrix[:, :-1], matrix[:, -1], np.array(ToxicityModel.coefficients)
        ),
    )


def _with_hits(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    return with_struct_fields(
        documents,
        make_text_udf(AbuseDetector(lexicon), _SCAN_RESULT_TYPE)(sanitize_text()),
    )


def _feature_columns() -> list[Column]:
    """Return the intercept, log total hit weight, and log hit weight per 100 words (smoothed for short texts)."""
    total_weight = F.aggregate("hits", F.lit(0.0), lambda acc, hit: acc + hit["weight"])
    return [
        F.lit(1.0),
        F.log1p(total_weight),
        F.log1p(100 * total_weight / (F.col("n_words") + 50)),
    ]


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, keeping about one per near-duplicate cluster.

    Without deduplication, every rare word in a duplicated toxic text would look abusive.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = documents.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    cluster_key = make_text_batch_udf(_minhash_signature, pa.int32())("text").alias(
        "family"
    )
    examples = store(
        labelled.groupBy(cluster_key, "toxic").agg(F.min("text").alias("text"))
    )
    if examples.count() <= max_examples:
        return examples
    return store(examples.orderBy("family", "toxic").limit(max_examples))


def _minhash_signature(texts: pa.Array) -> pa.Array:
    """Pack two MinHash values per text into a signature that near-duplicates usually share."""
    return pa.array(
        compute_signatures(*hash_shingles(texts, 3), 2).view(np.int32).ravel()
    )


def _build_vocabulary(examples: DataFrame, base_rate: float) -> DataFrame:
    """Return each `word` with its document frequency (`documents`) and the toxic count attributed to it (`excess`)."""
    distinct_words = make_text_udf(
        lambda text: list(set(map(spelled_out, set(tokenize_words(text))))),
        pa.list_(pa.string()),
    )
    excess = (F.sum("toxic") - base_rate * F.count("*")) / (1 - base_rate)
    occurrences = examples.select(
        F.explode(distinct_words("text")).alias("word"), "toxic"
    )
    return store(
        occurrences.groupBy("word").agg(
            F.count("*").alias("documents"), excess.alias("excess")
        )
    )


def _smoothed_weight(
    excess: Column | float, documents: Column | int, prior: float
) -> Column | float:
    return (excess + PRIOR_DOCUMENTS * prior) / (documents + PRIOR_DOCUMENTS)


def _select_abusive_terms(
    vocabulary: DataFrame, seeds: Mapping[str, float]
) -> dict[str, float]:
    is_abusive = (
        _smoothed_weight(F.col("excess"), F.col("documents"), 0.0) >= MIN_TERM_WEIGHT
    )
    learned_terms = (
        vocabulary.filter(is_abusive).orderBy(F.desc("excess"), "word").limit(MAX_TERMS)
    )
    weights = dict(seeds)
    for row in learned_terms.unionByName(
        vocabulary.filter(F.col("word").isin(*seeds))
    ).collect():
        weights[row.word] = _smoothed_weight(
            row.excess, row.documents, seeds.get(row.word, 0.0)
        )
    return {
        term: weight for term, weight in weights.items() if weight >= MIN_TERM_WEIGHT
    }


def _prior_edit_weights(term: str, weight: float) -> tuple[float, ...]:
    """Return a term's prior weights by edit distance. Higher-weight terms decay less per edit."""
    max_edits = sum(len(term) >= min_length for min_length in MIN_LENGTHS_FOR_EDITS)
    return _prune_edit_weights(
        [weight * (weight * WEIGHT_DECAY_PER_EDIT) ** n for n in range(max_edits + 1)]
    )


def _prune_edit_weights(weights: list[float]) -> tuple[float, ...]:
    running_min = np.minimum.accumulate(weights)
    return tuple(running_min[running_min >= MIN_MISSPELLING_WEIGHT].tolist())


def _build_lexicon(terms: Mapping[str, float], vocabulary: DataFrame) -> Lexicon:
    """Build the lexicon, estimating each term's misspelling weights from its fuzzy matches in the vocabulary.

    Frequent, benign matches are allowlisted as ordinary words. The rest serve as a proxy for unseen
    misspellings, so a term with many rare, benign matches is restricted to exact matching.
    """
    weights = {
        term: list(_prior_edit_weights(term, weight)) for term, weight in terms.items()
    }
    trie = FuzzyTrie(
        {term: len(edit_weights) - 1 for term, edit_weights in weights.items()}
    )
    matched = store(
        with_struct_fields(
            vocabulary, make_text_udf(trie.nearest, _MATCH_TYPE)(F.col("word"))
        )
    )
    fuzzy_matches = matched.filter(F.col("edits") > 0)
    is_benign = F.col("excess") < MIN_MISSPELLING_WEIGHT * F.col("documents")
    is_ordinary = is_benign & (F.col("documents") > PRIOR_DOCUMENTS)

    misspellings = (
        fuzzy_matches.filter(~is_ordinary)
        .groupBy("term", "edits")
        .agg(F.sum("excess"), F.sum("documents"))
    )
    for term, edits, excess, n_documents in misspellings.collect():
        weights[term][edits] = round(
            _smoothed_weight(excess, n_documents, weights[term][edits]), 6
        )
    allowlist = (
        fuzzy_matches.filter(is_ordinary)
        .orderBy(F.desc("documents"), "word")
        .limit(MAX_ORDINARY_WORDS)
    )
    return Lexicon(
        {
            term: _prune_edit_weights(edit_weights)
            for term, edit_weights in weights.items()
        },
        frozenset(row.word for row in allowlist.select("word").collect()),
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, penalty: float = 0.1
) -> tuple:
    """Fit logistic regression by damped Newton steps, L2-regularized towards `prior` for stability on small samples."""
    coefficients = prior.copy()
    for _ in range(200):
        predicted = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = features.T @ (predicted - labels) + penalty * (coefficients - prior)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-9:
            break
    return tuple(coefficients.tolist())
