"""Reference character and word frequencies for each language supported by the quality rules."""

from collections.abc import Mapping
from dataclasses import dataclass

CHARACTER_CLASSES = (
    "small letter",
    "capital",
    "digit",
    "white space",
    "punctuation",
    "other",
)


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of the `CHARACTER_CLASSES` among all characters, and of common words among all words."""

    characters: tuple[float, ...]
    words: Mapping[str, float]


def zipf_frequencies(words: str, top_frequency: float = 0.06) -> dict[str, float]:
    """Estimate relative frequencies with Zipf's law, given words ordered from most to least common."""
    return {
        word: top_frequency / rank**0.85 for rank, word in enumerate(words.split(), 1)
    }


# Approximate character class frequencies in prose, and each language's most common words in typical rank order.
LANGUAGE_PROFILES = {
    "en": LanguageProfile(
        (0.770, 0.027, 0.005, 0.168, 0.027, 0.003),
        zipf_frequencies(
            "the of and to a in is that it for was on with as be by at this from are"
        ),
    ),
    "de": LanguageProfile(
        (0.780, 0.045, 0.005, 0.142, 0.025, 0.003),
        zipf_frequencies(
            "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
            0.05,
        ),
    ),
    "fr": LanguageProfile(
        (0.775, 0.022, 0.005, 0.162, 0.033, 0.003),
        zipf_frequencies(
            "de la le et les des en un du une que est pour qui dans à par sur pas au"
        ),
    ),
    "es": LanguageProfile(
        (0.780, 0.023, 0.005, 0.165, 0.024, 0.003),
        zipf_frequencies(
            "de la que el en y a los se del las un por con no una su para es al", 0.07
        ),
    ),
}
