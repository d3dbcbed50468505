"""Span-level language identification.

The scripts used in a text determine its candidate languages. Each word is scored against the candidates by its
character n-grams, and Viterbi decoding with a penalty for each language switch labels the spans.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airtrust.llm.columns import apply_arrow_udf, text_as_utf8, expand_struct

UNDETERMINED = "und"

# Unicode blocks of the major scripts. All other letters are grouped into one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_MARK, _UNSEEN = _OTHER_SCRIPT + 1, 255
# Minimum fraction of a language's text that must be in a script for the language to count as using it.
_MIN_SCRIPT_SHARE = 0.01

_NGRAM_HASH_BITS = 16
# Weight of a language's own n-gram frequencies when interpolating with the mean over all languages.
_INTERPOLATION_WEIGHT = 0.9
# Cap, in nats, on how much a single word (such as a name) can penalize a language.
_MAX_WORD_LOSS = 10.0
_BLOCK_CHARS = 8192
_RESULT_SCHEMA = "struct<lang_pred:string,score:double,lang_spans:array<struct<lang:string,start:bigint,end:bigint>>>"


class _NgramTokenizer:
    """Tokenize text into single-script words and hashed n-grams, caching each character's properties on first use."""

    def __init__(self) -> None:
        self.scripts = np.full(0x110000, _UNSEEN, np.uint8)
        self.folded = np.zeros(0x110000, np.uint32)

    def _learn(self, code_point: int) -> None:
        char, script = chr(code_point), 0
        if char.isalpha():
            in_script = [
                any(low <= code_point <= high for low, high in ranges)
                for ranges in SCRIPT_RANGES.values()
            ]
            script = [*in_script, True].index(True) + 1
        elif unicodedata.category(char).startswith("M"):
            script = _MARK
        self.scripts[code_point], self.folded[code_point] = script, (
            ord(char.lower()[0]) if script else 0
        )

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return each character's script (0 outside words) and the hash buckets of four in-word n-grams around it."""
        code_points = np.frombuffer(
            f"  {text.decode(errors='replace')} ".encode("utf-32-le"), "<u4"
        )
        scripts = self.scripts.take(code_points)
        if scripts.max() >= _MARK:
            for code_point in np.unique(code_points[scripts == _UNSEEN]).tolist():
                self._learn(code_point)
            scripts = self.scripts.take(code_points)
            # A combining mark inherits the script of the preceding character.
            scripts = scripts[
                np.maximum.accumulate(np.arange(len(code_points)) * (scripts != _MARK))
            ]
        letters = self.folded.take(code_points)
        hash_multiplier = np.uint32(0x9E3779B1)
        ngrams = np.empty((4, len(code_points) - 3), np.uint32)
        ngrams[0] = letters[2:-1] * hash_multiplier
        for order, context in enumerate(
            (letters[1:-2], letters[3:], letters[:-3] * (letters[1:-2] > 0))
        ):
            ngrams[order + 1] = (ngrams[order] + context + 1) * hash_multiplier
        return scripts[2:-1], ngrams >> (32 - _NGRAM_HASH_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability ``weights`` by n-gram bucket and language, and a ``writes`` mask of each language's scripts."""

    languages: tuple[str, ...]
    weights: np.ndarray
    writes: np.ndarray


def fit_language_model(
    training_df: DataFrame, max_model_bytes: int = 2**29
) -> LanguageModel:
    """Fit a model by counting n-grams and scripts in each full ``text`` per ``lang``. Duplicate rows count each time.

    Rows with a null in either column, and languages with no letters, are ignored. Only the aggregated counts are
    collected, 256 KB per language. The model is sent to every task, so its size is checked against
    ``max_model_bytes``, which by default allows 2,048 languages.
    """
    training_df = training_df.select(
        col("lang").cast("string"), text_as_utf8().alias("text")
    ).filter(col("lang").isNotNull())
    max_languages = max_model_bytes // (np.float32().nbytes * 2**_NGRAM_HASH_BITS)
    languages = sorted(
        row[0] for row in training_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"a model of over {max_languages} languages needs a larger max_model_bytes"
        )
    language_ids = {language: lang_id for lang_id, language in enumerate(languages)}
    n_buckets = 2**_NGRAM_HASH_BITS

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _NgramTokenizer()
        totals = defaultdict(partial(np.zeros, n_buckets + _MARK, np.int64))
        for batch in batches:
            for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
                (scripts, ngrams), lang_counts = (
                    tokenizer.read(text.as_py()),
                    totals[language_ids[language]],
                )
                np.add.at(
                    lang_counts,
                    ngrams.compress(scripts > 0, axis=1).ravel().astype(np.intp),
                    1,
                )
                lang_counts[n_buckets:] += np.bincount(scripts, minlength=_MARK)
        for lang_id, lang_counts in totals.items():
            features = np.flatnonzero(lang_counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(features), lang_id),
                    "feature": features,
                    "n": lang_counts[features],
                }
            )

    feature_counts = training_df.mapInArrow(
        count_features, "language bigint, feature bigint, n bigint"
    )
    feature_counts = (
        feature_counts.groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((n_buckets + _MARK, len(languages)), np.float32)
    counts[
        feature_counts["feature"].to_numpy(), feature_counts["language"].to_numpy()
    ] = feature_counts["n"].to_numpy()
    counts[n_buckets] = 0
    fitted_ids = np.flatnonzero(counts.any(axis=0))
    ngram_freqs, script_freqs = (
        part[:, fitted_ids] / part[:, fitted_ids].sum(axis=0)
        for part in np.split(counts, [n_buckets])
    )
    background = ngram_freqs.sum(axis=1, keepdims=True) / max(
        len(fitted_ids), 1
    ) + np.float32(0.01 / n_buckets)
    weights = np.ascontiguousarray(
        np.log(
            _INTERPOLATION_WEIGHT * ngram_freqs
            + (1 - _INTERPOLATION_WEIGHT) * background
        )
    )
    return LanguageModel(
        tuple(languages[lang_id] for lang_id in fitted_ids),
        weights,
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 25.0
) -> DataFrame:
    """Add ``lang_spans`` (code points, end exclusive), ``lang_pred`` (the language with most letters) and ``score``.

    The score is that language's fraction of the letters times its probability on those letters. Each language switch
    costs ``switch_penalty`` nats, so by default an embedded passage needs at least six words to be detected.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. For a script
    that no language uses, all languages are candidates. Ties go to the language that sorts first. Each row's result
    depends only on its own text, and empty input gives empty output. Texts are never truncated, and added columns
    overwrite existing columns of the same name.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))
    return expand_struct(
        documents,
        apply_arrow_udf(
            partial(_make_language_identifier, broadcast_model, switch_penalty),
            _RESULT_SCHEMA,
            text_as_utf8(),
        ),
    )


class Viterbi:
    """Viterbi decoder with a constant penalty per label switch. Scores are supplied block by block."""

    def __init__(self, labels: int, penalty: float) -> None:
        self.penalty = penalty
        self.totals = np.zeros(labels)
        self.switched: list[np.ndarray] = []
        self.leaders: list[np.ndarray] = []

    def feed(self, scores: np.ndarray) -> None:
        """Extend the trellis with a block of scores, one row per label.

        A label's best total is its cumulative sum plus the score of the best point to switch to it. Each vectorized
        pass over the block resolves one more switch, so most blocks take two passes instead of one step per word.
        """
        cumulative = np.cumsum(scores, axis=1)
        entry_scores = np.full((len(scores), scores.shape[1] + 1), -np.inf)
        entry_scores[:, 0], entry_scores[:, 1] = (
            self.totals,
            self.totals.max() - self.penalty,
        )
        best = None
        while True:
            best_entry_scores = np.maximum.accumulate(entry_scores, axis=1)
            trellis = cumulative + best_entry_scores[:, 1:]
            previous_best, best = best, trellis.max(axis=0)
            if previous_best is not None and np.array_equal(previous_best, best):
                break
            entry_scores[:, 2:] = best[:-1] - self.penalty - cumulative[:, :-1]
        self.totals = trellis[:, -1] - best[-1]
        self.switched.append(entry_scores[:, 1:] > best_entry_scores[:, :-1])
        self.leaders.append(trellis.argmax(axis=0))

    def segments(self) -> list[tuple[int, int, int]]:
        """Return the best path as ordered ``(label, start, end)`` segments, end exclusive."""
        switched = np.concatenate(self.switched, axis=1)
        best_labels = np.concatenate(self.leaders)
        switched[:, 0] = True
        switch_points = [np.flatnonzero(row) for row in switched]
        path = []
        end = len(best_labels)
        while end:
            label = int(best_labels[end - 1])
            start = int(
                switch_points[label][np.searchsorted(switch_points[label], end) - 1]
            )
            path.append((label, start, end))
            end = start
        return path[::-1]


def _make_language_identifier(shared: Broadcast, switch_penalty: float):
    model = LanguageModel(**shared.value)
    tokenizer = _NgramTokenizer()

    def score_words(
        ngrams: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Sum the n-gram weights per word and language. Very long words are summed over several blocks."""
        scores = np.zeros((len(starts), len(model.languages)))
        for offset in range(starts[0], ends[-1], 2 * _BLOCK_CHARS):
            block = ngrams[:, offset : min(offset + 2 * _BLOCK_CHARS, ends[-1])]
            cumulative = np.zeros((block.shape[1] + 1, len(model.languages)))
            np.cumsum(
                model.weights.take(block, axis=0).sum(axis=0),
                axis=0,
                dtype=float,
                out=cumulative[1:],
            )
            scores += cumulative.take(ends - offset, 0, mode="clip") - cumulative.take(
                starts - offset, 0, mode="clip"
            )
        return scores

    def identify(text: bytes) -> tuple:
        scripts, ngrams = tokenizer.read(text)
        bounds = np.flatnonzero(
            np.diff(scripts, prepend=np.uint8(0), append=np.uint8(0))
        )
        if not len(bounds) or not model.languages:
            return UNDETERMINED, 0.0, []
        is_word = scripts[bounds[:-1]] > 0
        starts = bounds[:-1][is_word]
        ends = bounds[1:][is_word]
        uses_script = model.writes[np.flatnonzero(np.bincount(scripts[starts]))].any(
            axis=0
        )
        candidates = np.flatnonzero(uses_script | ~uses_script.any())
        is_excluded = (
            ~model.writes[:, candidates] & model.writes.any(axis=1, keepdims=True)
        ).T

        decoder = Viterbi(len(candidates), switch_penalty)
        relative_scores = []
        block_bounds = [
            0,
            *(np.flatnonzero(np.diff(starts // _BLOCK_CHARS)) + 1).tolist(),
            len(starts),
        ]
        for word_slice in map(slice, block_bounds, block_bounds[1:]):
            scores = score_words(ngrams, starts[word_slice], ends[word_slice]).T[
                candidates
            ]
            scores[is_excluded[:, scripts[starts[word_slice]]]] = -np.inf
            relative_scores.append(
                np.maximum(scores - scores.max(axis=0), -_MAX_WORD_LOSS)
            )
            decoder.feed(relative_scores[-1])

        relative_scores = np.concatenate(relative_scores, axis=1)
        spans = []
        letter_counts = np.zeros(len(candidates))
        log_likelihoods = np.zeros((len(candidates), len(candidates)))
        for label, start, end in decoder.segments():
            spans.append(
                (
                    model.languages[candidates[label]],
                    int(starts[start]),
                    int(ends[end - 1]),
                )
            )
            letter_counts[label] += (ends[start:end] - starts[start:end]).sum()
            log_likelihoods[label] += relative_scores[:, start:end].sum(axis=1)
        dominant = letter_counts.argmax()
        odds = np.exp(log_likelihoods[dominant] - log_likelihoods[dominant].max())
        return (
            model.languages[candidates[dominant]],
            float(
                letter_counts[dominant]
                / letter_counts.sum()
                * odds[dominant]
                / odds.sum()
            ),
            spans,
        )

    return identify
