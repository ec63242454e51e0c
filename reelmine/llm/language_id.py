"""Language identification in two steps: the family first, then the language among its close relatives.

Both steps are one-versus-one votes of linear support vector machines, after Goutte, Léger and Carpuat,
"The NRC System for Discriminating Similar Languages" (2014).
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmine.llm.frames import annotate, with_small_arrow_batches
from reelmine.llm.kernels.batches import text_slices
from reelmine.llm.kernels.svm import (
    FEATURE_BITS,
    LanguageModel,
    OneVersusOne,
    fit_linear_svm,
    ngram_features,
)
from reelmine.llm.language_families import (
    FAMILIES,
    Family,
    group_known_languages,
    flatten_family,
    cluster_languages,
)
from reelmine.llm.text import has_letter
from reelmine.sources.scratch import materialize, materialize_with_count

# The model goes to every task and has about 50 kB per language. More labels than ISO 639-3 has are not languages.
MAX_LANGUAGES = 8_000

_AMONG_FAMILIES = ""
_CONTEST = ["vote", "first", "second"]


def fit_language_model(
    labelled: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    examples_per_class: int = 1_000,
    cost: float = 10.0,
) -> LanguageModel:
    """Learn from ``text`` and ``lang``, leaving out rows with a null label or without a letter.

    Every machine is trained in a task, on at most ``examples_per_class`` whole texts for each of its two sides.
    They are chosen by a hash of the text, so the model does not depend on the order of the rows, and copies count
    once. A family's share is divided evenly among its languages.

    Labels that ``families`` does not list are grouped by their n-gram profiles into learned families of bounded size,
    and many such families into families of families. Other columns are ignored, and no rows give no languages.
    """
    examples = _sample_examples(with_small_arrow_batches(labelled), examples_per_class)
    languages = [
        language for (language,) in examples.select("lang").distinct().collect()
    ]
    tree = group_known_languages(languages, families)
    if unlisted := sorted(set(languages) - set(flatten_family(tree))):
        tree |= cluster_languages(
            _compute_language_profiles(examples.filter(F.col("lang").isin(unlisted)))
        )

    sides = [
        (
            vote,
            *pair,
            language,
            side == pair[0],
            max(1, examples_per_class // len(members[side])),
        )
        for vote, members in _iter_classifiers(_AMONG_FAMILIES, tree)
        for pair in combinations(sorted(members), 2)
        for side in pair
        for language in members[side]
    ]
    machines = _fit_svms(examples, sides, cost) if sides else {}

    def model(vote: str, family: Family) -> OneVersusOne | LanguageModel:
        weights = [machines[vote, *pair] for pair in combinations(sorted(family), 2)]
        ballot = OneVersusOne(
            sorted(family),
            np.array(weights, np.float32).reshape(-1, (1 << FEATURE_BITS) + 1),
        )
        if isinstance(family, list):
            return ballot
        return LanguageModel(
            ballot, {name: model(name, member) for name, member in family.items()}
        )

    return model(_AMONG_FAMILIES, tree)


def _iter_classifiers(
    name: str, family: Family
) -> Iterator[tuple[str, dict[str, list[str]]]]:
    """The vote within a family and those within its subfamilies, each with the languages behind its candidates."""
    if isinstance(family, list):
        yield name, {language: [language] for language in family}
        return
    yield name, {own: flatten_family(member) for own, member in family.items()}
    for own, member in family.items():
        yield from _iter_classifiers(own, member)


def _compute_language_profiles(examples: DataFrame) -> dict[str, np.ndarray]:
    """The mean features of each language's examples."""

    def average(own: pa.Table) -> pa.Table:
        texts = own.sort_by("rank")["text"].combine_chunks()
        total = sum(
            ngram_features(texts[rows]).sum(axis=0) for rows in text_slices(texts)
        )
        return own.select(["lang"])[:1].append_column(
            "profile", pa.array([total / len(texts)])
        )

    means = (
        examples.groupBy("lang")
        .applyInArrow(average, "lang string, profile array<float>")
        .toArrow()
    )
    return {
        language: mean.values.to_numpy()
        for language, mean in zip(means["lang"].to_pylist(), means["profile"])
    }


def _sample_examples(labelled: DataFrame, limit: int) -> DataFrame:
    """``(lang, text, rank)`` of each language's ``limit`` texts of least hash.

    A histogram of the hashes, in bins that each are 9% wider than the last, tells how far to go. So little more than
    the chosen texts is shuffled or ranked, however large a language is.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & has_letter(F.col("text")))
    hashed = usable.select(
        "lang", "text", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("hash")
    )
    hash_bin = F.floor(8 * F.log2(F.col("hash") + 1.0))
    language = Window.partitionBy("lang")
    histogram = (
        hashed.select("lang", "hash")
        .distinct()
        .groupBy("lang", hash_bin.alias("bin"))
        .count()
    )
    n_before = F.sum("count").over(language.orderBy("bin")) - F.col("count")
    needed = histogram.withColumn("n_before", n_before).filter(
        F.col("n_before") < limit
    )
    cutoffs, n_languages = materialize_with_count(
        needed.groupBy("lang").agg(F.max("bin").alias("last_bin"))
    )
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"{n_languages} different labels are too many to be languages")

    least = (
        hashed.join(F.broadcast(cutoffs), "lang")
        .filter(hash_bin <= F.col("last_bin"))
        .distinct()
    )
    ranked = least.select(
        "lang", "text", F.row_number().over(language.orderBy("hash")).alias("rank")
    )
    return materialize(ranked.filter(F.col("rank") <= limit))


def _fit_svms(
    examples: DataFrame, sides: list[tuple], cost: float
) -> dict[tuple, np.ndarray]:
    """The weights of every contest, given which languages stand on its sides and with how many examples."""

    def fit(contest: pa.Table) -> pa.Table:
        contest = contest.sort_by([("lang", "ascending"), ("rank", "ascending")])
        texts = contest["text"].combine_chunks()
        features = np.concatenate(
            [ngram_features(texts[rows]) for rows in text_slices(texts)]
        )
        weights = fit_linear_svm(features, contest["is_first"].to_numpy(), cost)
        return contest.select(_CONTEST)[:1].append_column(
            "weights", pa.array([weights.astype(np.float32)])
        )

    columns = dict(zip([*_CONTEST, "lang", "is_first", "quota"], zip(*sides)))
    table = examples.sparkSession.createDataFrame(pa.table(columns))
    entered = examples.join(F.broadcast(table), "lang").filter(
        F.col("rank") <= F.col("quota")
    )
    schema = "vote string, first string, second string, weights array<float>"
    fitted = entered.groupBy(*_CONTEST).applyInArrow(fit, schema).toArrow()
    keys = zip(*(fitted[name].to_pylist() for name in _CONTEST))
    return {
        key: weights.values.to_numpy() for key, weights in zip(keys, fitted["weights"])
    }


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, from the whole text alone and without a shuffle.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the model has learned
    no language. Tied votes go to the label whose closest contest was clearest, then to the first in sort order.
    A column named like a result is replaced, all others stay, and an empty table gives an empty one.
    """
    return annotate(docs, model.predict, "lang_pred string, score double")
