"""Toxicity scoring with a weighted lexicon that can learn a corpus's vocabulary and languages from labelled data."""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgercast.errors import MissingInputError
from ledgercast.functions.sql import columns
from ledgercast.llm.arrays import rebatch_by_text_size
from ledgercast.llm.corpus import store, select_texts, exclude_documents
from ledgercast.llm.lexicon import Lexicon, LexiconMatcher, fold
from ledgercast.operators.frames import draw
from ledgercast.operators.partitioning import broadcast_if_small
from ledgercast.sources.files import VersionedDocument

THRESHOLD = 0.7
SHORTEST_STEM, LONGEST_STEM = 3, 10
_SCORE_SCHEMA = "doc_id long, n_words long, matches map<string, long>, score double"


@dataclass(frozen=True)
class LexiconFitSettings:
    """Settings to fit a lexicon on a seeded sample of up to ``max_labelled`` documents, adding up to ``max_terms``."""

    max_labelled: int = 30_000
    max_terms: int = 1000
    least_lift: float = (
        20.0  # minimum ratio of a new term's relative frequency in toxic text to that in clean text
    )
    pull: float = (
        0.02  # L2 regularization strength toward the initial lexicon's weights
    )
    seed: int = 42


def toxicity_scores(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return ``n_words``, per-term ``matches`` and a ``score`` from 0 to 1 for each ``doc_id``, based only on text.

    Null or empty text is scored as having no matches, and long texts are never truncated. Null IDs, duplicate IDs and
    extra columns are handled as in ``select_texts``. Empty input gives no rows.
    """
    return select_texts(docs).mapInArrow(
        partial(_score_batches, lexicon=lexicon), _SCORE_SCHEMA
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, keeping all columns."""
    return exclude_documents(
        docs, toxicity_scores(docs, lexicon).filter(f"score >= {threshold}")
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    initial: Lexicon = Lexicon(),
    fitting: LexiconFitSettings = LexiconFitSettings(),
) -> Lexicon:
    """Extend ``initial`` with words and stems that predict toxicity, then fit all weights by logistic regression.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels and labels for unknown documents are ignored, and a
    document with conflicting labels counts as toxic. Returns ``initial`` unchanged unless both classes are present.
    """
    texts = select_texts(docs)
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(*columns(toxic="max(int(toxic)) > 0"))
        .filter("toxic IS NOT NULL")
    )
    sampled_labels = draw(
        doc_labels.join(texts, "doc_id", "left_semi"),
        ["doc_id"],
        fitting.max_labelled,
        fitting.seed,
    )
    sample = store(
        texts.join(
            broadcast_if_small(store(sampled_labels), fitting.max_labelled), "doc_id"
        )
    )
    label_by_id = dict(sample.select("doc_id", "toxic").collect())
    if len(set(label_by_id.values())) < 2:
        return initial
    extended = replace(
        initial,
        weights=dict.fromkeys(_select_discriminative_terms(sample, fitting), 0.0)
        | dict(initial.weights),
    )
    scored = (
        sample.mapInArrow(partial(_score_batches, lexicon=extended), _SCORE_SCHEMA)
        .toArrow()
        .sort_by("doc_id")
    )
    return _fit_weights(
        extended,
        scored,
        np.array([label_by_id[doc_id] for doc_id in scored["doc_id"].to_pylist()]),
        fitting.pull,
    )


def save_lexicon(spark: SparkSession, lexicon: Lexicon, path: str) -> None:
    """Save a lexicon as the latest version in the directory ``path``, in human-readable JSON."""
    VersionedDocument(spark, path).write(asdict(lexicon))


def load_lexicon(spark: SparkSession, path: str) -> Lexicon:
    """Load the latest lexicon version from ``path``."""
    if (saved := VersionedDocument(spark, path).read()) is None:
        raise MissingInputError(["lexicon"], path)
    return Lexicon(**saved | {"exceptions": tuple(saved["exceptions"])})


def _select_discriminative_terms(
    sample: DataFrame, fitting: LexiconFitSettings
) -> list[str]:
    """Return the words and stems significantly associated with toxic documents, correcting for multiple comparisons."""
    stem_lengths = (
        f"filter(sequence({SHORTEST_STEM}, {LONGEST_STEM}), n -> n < length(word))"
    )
    sums = columns(toxic="sum(toxic)", clean="sum(clean)")
    word_counts = store(
        sample.mapInArrow(_count_words, "word string, toxic long, clean long")
        .groupBy("word")
        .agg(*sums)
    )
    vocab_size, toxic_total, clean_total = word_counts.selectExpr(
        "count(*)", "sum(toxic)", "sum(clean)"
    ).first()
    if not toxic_total or not clean_total:
        return []
    toxic_rate = toxic_total / (toxic_total + clean_total)
    log_likelihood_ratio = " + ".join(
        f"coalesce({name} * ln({name} / (toxic + clean) / {expected!r}D), 0)"
        for name, expected in (("toxic", toxic_rate), ("clean", 1 - toxic_rate))
    )
    terms = (
        word_counts.selectExpr(
            "*",
            f"explode(array_append(transform({stem_lengths}, n -> left(word, n) || '*'), word)) AS term",
        )
        .groupBy("term")
        .agg(*sums)
        .filter(
            f"toxic / {toxic_total} >= {fitting.least_lift} * clean / {clean_total}"
        )
        .selectExpr("term", "toxic", f"{log_likelihood_ratio} AS evidence")
        .filter(f"evidence >= {math.log(vocab_size) + 3}")
    )
    top_terms = terms.orderBy(terms.evidence.desc(), terms.term.desc()).limit(
        fitting.max_terms
    )
    return _drop_redundant_stems({row.term: row.toxic for row in top_terms.collect()})


def _drop_redundant_stems(toxic_counts: dict[str, int]) -> list[str]:
    """Drop stems whose count comes almost entirely from one longer term, e.g. ``dis*`` from ``disgusting``."""
    redundant = {
        stem
        for term, count in toxic_counts.items()
        for stem in (
            term[:length] + "*"
            for length in range(min(len(term.rstrip("*")), LONGEST_STEM + 1))
        )
        if count >= 0.8 * toxic_counts.get(stem, math.inf)
    }
    return [term for term in toxic_counts if term not in redundant]


def _fit_weights(
    lexicon: Lexicon,
    scored: pa.Table,
    labels: np.ndarray,
    l2_penalty: float,
    n_epochs: int = 30,
) -> Lexicon:
    """Fit a non-negative ridge logistic regression by coordinate descent with damped Newton steps."""
    entries = {term: ([], []) for term in lexicon.weights}
    for row, (n_words, matches) in enumerate(
        zip(scored["n_words"].to_pylist(), scored["matches"].to_pylist())
    ):
        for term, count in matches:
            entries[term][0].append(row)
            entries[term][1].append(count * lexicon.dilution(n_words))
    features = {
        term: (np.array(rows), np.array(values))
        for term, (rows, values) in entries.items()
        if rows
    }
    weights = dict(lexicon.weights)
    logits = np.full(len(labels), lexicon.bias)
    for term, (rows, values) in features.items():
        logits[rows] += weights[term] * values
    for _ in range(n_epochs):
        for term, (rows, values) in features.items():
            probs = 0.5 + 0.5 * np.tanh(logits[rows] / 2)
            gradient = (labels[rows] - probs) @ values - l2_penalty * (
                weights[term] - lexicon.weights[term]
            )
            step = max(
                float(
                    np.clip(
                        gradient / ((probs * (1 - probs)) @ values**2 + l2_penalty),
                        -1,
                        1,
                    )
                ),
                -weights[term],
            )
            weights[term] += step
            logits[rows] += step * values
    return replace(
        lexicon,
        weights={term: weight for term, weight in weights.items() if weight > 0},
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency among the toxic and clean documents of each batch."""
    for batch in rebatch_by_text_size(batches):
        toxic_counts, total_counts = Counter(), Counter()
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["toxic"].to_pylist()
        ):
            words = set(fold(text))
            total_counts.update(words)
            toxic_counts.update(words if is_toxic else ())
        n_toxic = np.array(
            [toxic_counts.get(word, 0) for word in total_counts], np.int64
        )
        n_clean = np.array(list(total_counts.values()), np.int64) - n_toxic
        yield pa.record_batch(
            {
                "word": pa.array(list(total_counts), pa.string()),
                "toxic": n_toxic,
                "clean": n_clean,
            }
        )


def _score_batches(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    matcher = LexiconMatcher(lexicon)
    for batch in rebatch_by_text_size(batches):
        n_words, matches = zip(*map(matcher.match, batch["text"].to_pylist()))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": list(n_words),
                "matches": pa.array(
                    [list(counts.items()) for counts in matches],
                    pa.map_(pa.string(), pa.int64()),
                ),
                "score": list(map(lexicon.score, n_words, matches)),
            }
        )
