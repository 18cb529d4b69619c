"""Keyword matching on class, id and role attributes to identify content and boilerplate."""

import re
from functools import lru_cache

# Attribute keywords that indicate user comments, other boilerplate and article content.
COMMENT_WORDS = frozenset(
    "comment discussion disqus replies reply respond responses".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    """ad adsbygoogle advert advertisement advertising alert alertdialog aside banner breadcrumb
    complementary consent contentinfo cookie copyright dialog footer gdpr header masthead menu modal
    nav navigation newsletter notice pager pagination popup promo recommended related search share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = ARTICLE_WORDS | {"content", "main"}

# Affixes often concatenated with the keywords, as in "sitefooter" or "commentlist".
_PREFIXES = "bottom left main page right side site sub top".split()
_SUFFIXES = (
    "area bar block box container form links list slot unit wrap wrapper".split()
)

_COMPOUND_RE = re.compile(
    "(?:{})??({})s?(?:{})?".format(
        *map(
            "|".join, (_PREFIXES, sorted(BOILERPLATE_WORDS | CONTENT_WORDS), _SUFFIXES)
        )
    )
)
# Avoid false positives: "has-sidebar" and "comments-open" describe the page, and "post-header" is
# part of the article.
_IGNORED_NAMES_RE = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*"
    r"|\b[a-z]++[-_]++(?:open|closed|enabled|disabled|free)\b"
    r"|\b(?:article|entry|post|story)[-_]+header\b"
)
_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=4096)
def telling_words(names: str) -> frozenset[str]:
    """Extract boilerplate and content keywords from attribute values, in any case or compound."""
    words = _WORD_RE.findall(_IGNORED_NAMES_RE.sub("", names))
    return frozenset(
        match[1] for word in words if (match := _COMPOUND_RE.fullmatch(word.lower()))
    )
