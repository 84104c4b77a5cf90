"""Features derived from the class names, ids and roles of HTML elements."""

import re
import zlib

import numpy as np

# Keywords that indicate main content, and keywords that indicate boilerplate.
CONTENT_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert author banner breadcrumb breadcrumbs byline comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog discussion disclaimer foot footer gdpr"
    " header legal login masthead menu meta modal nav navbar navigation newsletter notice pager pagination"
    " paywall popular popup promo rail recommended related replies reply respond responses search share sharing"
    " side sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar trending widget"
    " adsbygoogle adsense disqus"
    " anzeige kommentar kommentare werbung commentaire commentaires publicite comentario comentarios publicidad".split()
)
# Words that carry no signal on their own but often form compounds with the keywords above, as in "adbox".
NEUTRAL_WORDS = frozenset(
    "area bar block bottom box container form item left links list page posts reader right section site slot"
    " top unit user wrap wrapper".split()
)

# Sentinel token added to the names of an element that is hidden from screen readers.
ARIA_HIDDEN_TOKEN = "unspoken"

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_KNOWN_WORDS_PATTERN = "|".join(
    sorted(CONTENT_WORDS | BOILERPLATE_WORDS | NEUTRAL_WORDS)
)
_COMPOUND_PATTERN = re.compile(f"({_KNOWN_WORDS_PATTERN})({_KNOWN_WORDS_PATTERN})")
# Modifiers such as "has-comments" or "tag-social" describe an element's context or topic, not its role.
_MODIFIER_PATTERN = re.compile(
    r"(?<![A-Za-z])(?:has|with|without|no|tag|category)(?=[-_A-Z])\S*|comments-(?:open|closed)"
)


def tokenize_names(names: str) -> list[str]:
    """Split an element's names into lowercase words. Each compound is followed by its two parts."""
    words = []
    for word in map(str.lower, _WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", names))):
        compound = (
            _COMPOUND_PATTERN.fullmatch(word) if word not in BOILERPLATE_WORDS else None
        )
        words += [word, *compound.groups()] if compound else [word]
    return words


def extract_name_features(names: list[str]) -> np.ndarray:
    """Return a content keyword flag, a boilerplate keyword flag and a name hash (ignoring digits) per node."""
    features_by_name = {}
    for name in set(names):
        words = tokenize_names(name)
        has_boilerplate_word = (
            ARIA_HIDDEN_TOKEN in words or not BOILERPLATE_WORDS.isdisjoint(words)
        )
        features_by_name[name] = (
            not CONTENT_WORDS.isdisjoint(words),
            has_boilerplate_word,
            zlib.crc32(" ".join(words).encode()),
        )
    return np.array([features_by_name[name] for name in names], np.int64).T
