"""Group languages for hierarchical classification, using known families and clustering all other labels."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np

# ISO 639-1 codes by language family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}
# Maximum members per learned family. Keeps the SVM count linear in the number of languages instead of quadratic.
FAMILY_SIZE = 8

_LEARNED_FAMILY_NAME = "other"
_POWER_STEPS = 20

# Either a list of languages or a mapping from name to subfamily.
Family = list[str] | dict[str, "Family"]


def group_known_languages(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> dict[str, Family]:
    """Group languages by family, dropping any that are not listed in ``families``."""
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    languages_by_family = defaultdict(list)
    for language in sorted(family_by_language.keys() & set(languages)):
        languages_by_family[family_by_language[language]].append(language)
    return dict(languages_by_family)


def cluster_languages(
    profiles: Mapping[str, np.ndarray], name: str = _LEARNED_FAMILY_NAME
) -> dict[str, Family]:
    """Cluster languages by mean feature vector, bisecting the largest cluster until the target count is reached."""
    clusters = [sorted(profiles)] if profiles else []
    while len(clusters) < min(math.sqrt(len(profiles)), FAMILY_SIZE):
        largest = max(clusters, key=len)
        clusters.remove(largest)
        clusters += _bisect_languages(
            largest, np.array([profiles[language] for language in largest])
        )
    names = (
        [f"{name}.{index}" for index in range(len(clusters))]
        if len(clusters) > 1
        else [name]
    )
    return {
        family: (
            langs
            if len(langs) <= FAMILY_SIZE
            else cluster_languages({x: profiles[x] for x in langs}, family)
        )
        for family, langs in zip(names, sorted(clusters))
    }


def flatten_family(family: Family) -> list[str]:
    """Return all languages in a family and its subfamilies."""
    return (
        family
        if isinstance(family, list)
        else [lang for child in family.values() for lang in flatten_family(child)]
    )


def _bisect_languages(languages: list[str], profiles: np.ndarray) -> list[list[str]]:
    """Split languages into two clusters by their projection onto the first principal component.

    The split maximises between-cluster variance while keeping at least a quarter of the languages in each cluster.
    """
    centred = profiles - profiles.mean(axis=0)
    projections = centred @ centred[np.square(centred).sum(axis=1).argmax()]
    for _ in range(_POWER_STEPS):
        projections = centred @ (
            projections / (np.abs(projections).max() or 1) @ centred
        )
    order = np.argsort(projections, kind="stable")
    n = len(languages)
    sizes = np.arange(math.ceil(n / 4), n - math.ceil(n / 4) + 1)
    split_idx = sizes[
        np.argmax(np.cumsum(projections[order])[sizes - 1] ** 2 / (sizes * (n - sizes)))
    ]
    return [
        sorted(languages[index] for index in cluster)
        for cluster in np.split(order, [split_idx])
    ]
