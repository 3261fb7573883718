"""Toxicity scoring by the density of weighted lexicon terms, matched in normalized text with Aho-Corasick."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import append_columns, map_batches, split_batches
from fleetledger.llm.folding import TextNormalizer
from fleetledger.llm.labels import sample_labelled_docs
from fleetledger.llm.words import Words, hash_ngrams
from fleetledger.sources.scratch import materialize

# Common English abusive terms, plus milder ones that are often harmless. A trailing * matches any suffix.
_ABUSIVE_TERMS = "asshole* bastard* bitch* dumbass* fuck* idiot* imbecile* moron* scum scumbag*".split()
_ABUSIVE_PHRASES = ["go to hell", "kill yourself", "piece of shit"]
_MILD_TERMS = (
    "disgusting dumb jerk loser* pathetic shit* stupid* trash worthless".split()
)
DEFAULT_TERMS = dict.fromkeys(_ABUSIVE_TERMS + _ABUSIVE_PHRASES, 1.0) | dict.fromkeys(
    _MILD_TERMS, 0.5
)
# Allowlist of harmless phrases that contain a lexicon term.
DEFAULT_EXCEPTIONS = (
    "circus clown*",
    "clown fish",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "shitake",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can*",
    "trash collection",
)
# Smoothing added to every word count, so that one mild term does not flag a short text as toxic.
PRIOR_WORDS = 100
STEM_LENGTHS = range(4, 9)
MAX_TERM_LENGTH = 40


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, allowlisted phrases in which terms are ignored, and the density that scores 0.5.

    A term or exception is one or more whole words; a trailing * matches any suffix of the last word.
    """

    terms: Mapping[str, float] = field(default_factory=DEFAULT_TERMS.copy)
    exceptions: Sequence[str] = DEFAULT_EXCEPTIONS
    borderline_density: float = 0.005

    def learn(
        self,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 20_000,
        max_terms: int = 5_000,
        min_precision: float = 0.7,
        min_evidence: float = 6.0,
    ) -> "Lexicon":
        """Return this lexicon extended with toxic words and stems learned from `labels` (`doc_id`, `toxic`).

        Uses at most `max_documents`; see `sample_labelled_docs` for label edge cases. A term needs a
        precision of at least `min_precision` and a log-likelihood ratio of at least `min_evidence` against
        the base rate. The top `max_terms` by that ratio are selected and weighted by precision.
        `borderline_density` is set to a third of the median density of the toxic documents. The lexicon
        is returned unchanged unless the sample contains both classes.
        """
        sample_df = sample_labelled_docs(docs, labels, "toxic", max_documents)
        # Deduplicate so that near-duplicates of one toxic document do not inflate the evidence for its rare words.
        fingerprinted_df = append_columns(
            sample_df, ["text"], _fingerprints, "fingerprint long"
        )
        sample_df = materialize(
            fingerprinted_df.groupBy("fingerprint", "label").agg(
                F.min_by("text", "lot").alias("text")
            )
        )
        base_rate = sample_df.agg(F.avg("label")).first()[0]
        if base_rate in (None, 0, 1):
            return self

        counts_df = (
            _count_terms(sample_df)
            .groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        )
        toxic, clean = F.col("toxic"), F.col("clean")
        precision = toxic / (toxic + clean)
        clean_llr = F.when(
            clean > 0, clean * F.log((1 - precision) / (1 - base_rate))
        ).otherwise(0)
        candidates_df = counts_df.filter(
            precision >= max(min_precision, (1 + base_rate) / 2)
        )
        scored_df = candidates_df.withColumn(
            "evidence", toxic * F.log(precision / base_rate) + clean_llr
        )
        top_terms_df = (
            scored_df.filter(F.col("evidence") >= min_evidence)
            .orderBy(F.desc("evidence"), "term")
            .limit(max_terms)
        )
        term_stats = top_terms_df.select(
            "term", "evidence", toxic / (toxic + clean + 1)
        ).collect()
        lexicon = replace(
            self, terms={**self.terms, **_prune_redundant_stems(term_stats)}
        )

        median_density = (
            lexicon.score(sample_df.filter("label = 1"))
            .agg(F.median("density"))
            .first()[0]
        )
        return replace(
            lexicon, borderline_density=median_density / 3 or self.borderline_density
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the columns `score` (0 to 1), `density` and `matched_terms` (distinct).

        When several terms start at the same word, only the highest weight counts. Density is the total
        weight divided by the smoothed word count. Only `text` is read, without truncation, so duplicate
        rows get the same score. Null or empty text scores 0, and empty input produces empty output.
        """
        normalizer = TextNormalizer()
        automaton = self._automaton(normalizer)

        def score_texts(texts):
            densities = np.zeros(len(texts))
            matched_terms = []
            for i, text in enumerate(normalizer(texts)):
                matches = _find_term_matches(automaton, text) if len(automaton) else []
                densities[i] = sum(weight for weight, _ in matches) / (
                    text.count(" ") - 1 + PRIOR_WORDS
                )
                matched_terms.append(sorted({term for _, term in matches}))
            scores = densities**2 / (densities**2 + self.borderline_density**2)
            return [scores, densities, pa.array(matched_terms, pa.list_(pa.string()))]

        return append_columns(
            docs,
            ["text"],
            score_texts,
            "score double, density double, matched_terms array<string>",
        )

    def _automaton(self, normalizer: TextNormalizer) -> ahocorasick.Automaton:
        """Build an automaton mapping normalized patterns to (length, term, weight); exceptions have weight None."""
        entries = {**self.terms, **dict.fromkeys(self.exceptions)}
        automaton = ahocorasick.Automaton()
        for pattern, (term, weight) in zip(
            normalizer(pa.array(list(entries), pa.string())), entries.items()
        ):
            pattern = pattern.rstrip() if term.endswith("*") else pattern
            if pattern.strip():
                automaton.add_word(pattern, (len(pattern), term, weight))
        automaton.make_automaton()
        return automaton


def _find_term_matches(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[float, str]]:
    best_matches, excluded_positions = {}, set()
    for end, (length, term, weight) in automaton.iter(text):
        start = end + 1 - length
        if weight is None:
            excluded_positions.update(range(start, end))
        else:
            best_matches[start] = max(
                best_matches.get(start, (0.0, "")), (weight, term)
            )
    return [
        match
        for start, match in best_matches.items()
        if start not in excluded_positions
    ]


def _prune_redundant_stems(
    term_stats: Sequence[tuple[str, float, float]],
) -> dict[str, float]:
    """Return term weights from (term, evidence, weight) rows.

    A stem is kept only if it has stronger evidence than every term it covers.
    """
    max_covered_evidence = Counter()
    for term, evidence, _ in term_stats:
        for stem in {f"{term.rstrip('*')[:length]}*" for length in STEM_LENGTHS} - {
            term
        }:
            max_covered_evidence[stem] = max(max_covered_evidence[stem], evidence)
    return {
        term: weight
        for term, evidence, weight in term_stats
        if evidence > max_covered_evidence[term]
    }


def _fingerprints(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's maximum word trigram hash, which most of its near-duplicates share."""
    words = Words.of(texts)
    hashes_by_text = np.split(words.hashes(), words.bounds[1:-1])
    return [
        np.array(
            [
                hash_ngrams(hashes, min(3, len(hashes))).max(initial=0)
                for hashes in hashes_by_text
            ],
            np.uint64,
        ).view(np.int64)
    ]


def _count_terms(sample_df: DataFrame) -> DataFrame:
    """Return partial (per-batch) counts of the toxic and clean documents containing each word or stem."""
    normalizer = TextNormalizer()

    def count_batch_terms(batches):
        for batch in split_batches(batches, "text"):
            clean, toxic = Counter(), Counter()
            for text, label in zip(
                normalizer(batch["text"]), batch["label"].to_pylist()
            ):
                words = {word for word in text.split() if len(word) <= MAX_TERM_LENGTH}
                stems = {
                    f"{word[:length]}*"
                    for length in STEM_LENGTHS
                    for word in words
                    if len(word) >= length
                }
                (toxic if label else clean).update(words | stems)
            terms = list(clean.keys() | toxic.keys())
            counts = [
                pa.array([counter[term] for term in terms], pa.int64())
                for counter in (toxic, clean)
            ]
            yield pa.record_batch(
                [pa.array(terms, pa.string()), *counts],
                names=["term", "toxic", "clean"],
            )

    return map_batches(
        sample_df, count_batch_terms, "term string, toxic long, clean long"
    )
