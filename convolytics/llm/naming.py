"""Boilerplate hints from an element's tag, class, id and role. Its text takes precedence."""

import re
from enum import IntEnum
from functools import lru_cache


class BoilerplateHint(IntEnum):
    """How strongly an element's tag and attributes indicate that it is not article content."""

    NONE = 0
    DOUBTFUL = 1
    FURNITURE = 2
    APART = 3


_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Tags and roles that the HTML and ARIA standards define as separate from a page's main content.
_NON_CONTENT_NAMES = frozenset(
    "aside complementary contentinfo dialog footer menu nav navigation".split()
)
_BOILERPLATE_TAGS = frozenset(["form", "header"])
# Keywords in class names and ids that mark, in order: user comments, other boilerplate, either
# boilerplate or content, article content, generic layout containers, and page state modifiers.
_COMMENT_WORDS = frozenset(
    "comentario comentarios comment commentaire commentaires commenti commentlist comments disqus "
    "kommentar kommentare replies reply respond".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs "
    "consent cookie cookies dialog foot footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
_AMBIGUOUS_WORDS = frozenset(["discussion", "widget"])
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content form inner item left links "
    "list message outer panel posts right section slot stories text thread top unit widget wrap "
    "wrapper".split()
)
_MODIFIER_WORDS = frozenset("category has is no tag with".split())


def _classify_name(words: list[str]) -> BoilerplateHint:
    """Classify by the last non-layout word: ``post-ads-box`` is an ad, ``ads-enabled`` is not."""
    head_word = next(
        (word for word in reversed(words) if word not in _LAYOUT_WORDS), ""
    )
    if head_word in _COMMENT_WORDS:
        return BoilerplateHint.APART
    if head_word in _BOILERPLATE_WORDS and words[0] != "content":
        return BoilerplateHint.FURNITURE
    return (
        BoilerplateHint.NONE
        if (_COMMENT_WORDS | _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS).isdisjoint(words)
        else BoilerplateHint.DOUBTFUL
    )


@lru_cache(maxsize=4_096)
def hint_of(tag: str, role: str, names: str) -> BoilerplateHint:
    """Return an element's boilerplate hint. ``names`` is its space-separated classes and id."""
    if tag in _NON_CONTENT_NAMES or role in _NON_CONTENT_NAMES:
        return BoilerplateHint.APART
    tokenized_names = (
        [word.lower() for word in _WORD.findall(name)]
        for name in [role, *names.split()]
    )
    relevant_names = [
        words for words in tokenized_names if words and words[0] not in _MODIFIER_WORDS
    ]
    hint = max(map(_classify_name, relevant_names), default=BoilerplateHint.NONE)
    if hint == BoilerplateHint.FURNITURE and any(
        map(_ARTICLE_WORDS.issuperset, relevant_names)
    ):
        hint = BoilerplateHint.DOUBTFUL
    return max(hint, BoilerplateHint.FURNITURE) if tag in _BOILERPLATE_TAGS else hint
