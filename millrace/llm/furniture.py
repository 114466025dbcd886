"""Boilerplate detection from the tags and names that mark menus, ads, comments and similar elements.

Each name (a class, id or role) is evaluated as a whole. ``comment-list`` identifies its element as
boilerplate, whereas ``comments-open`` is only a partial match and just lowers the score.
"""

from collections import Counter
from collections.abc import Iterable

from millrace.llm.markup import HEADING_TAGS, Element, Page, Run

ARTICLE_TAGS = ("article", "main")
FRAME_TAGS = frozenset(("", "html", "body"))

# Tags and keywords (in five languages) that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright
    dialog disclaimer discussion disqus foot footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply respond responses share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    anzeige kommentar kommentare werbung commentaire commentaires publicite anuncio comentario comentarios
    publicidad commenti pubblicita""".split()
)
# Generic words that only describe an element's position, shape or owner.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons col column container content entry
    form global google holder icons inline inner item items left link links list main media mobile outer
    overlay page panel post posts primary reader right secondary section side site slot sticky stories sub
    text thread top unit user wrap wrapper zone""".split()
)
# Keywords that mark an element as the article.
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Score multiplier for a name that partially matches the boilerplate keywords.
_PARTIAL_MATCH_WEIGHT = 0.6
# Boilerplate containing the title and more than this fraction of the text is treated as a mislabeled wrapper.
_WRAPPER_TEXT_FRACTION = 0.5


def text_lengths(page: Page, runs: Iterable[Run]) -> Counter[Element]:
    """Return the total text length of the given runs under each element, including its descendants."""
    lengths: Counter[Element] = Counter()
    for run in runs:
        lengths[run.element] += len(run.text.strip())
    for element in reversed(page.elements[1:]):
        lengths[element.parent] += lengths[element]
    return lengths


def find_article_wrappers(page: Page) -> set[Element]:
    """Find the elements that wrap the article, regardless of their names.

    These are articles with a title, and elements that enclose ``main``, the title and most of the prose,
    or all the text of a multi-section page.
    """
    prose_runs = (
        run
        for run in page.runs
        if not run.element.in_link and run.element.tag not in HEADING_TAGS
    )
    prose_lengths = text_lengths(page, prose_runs)
    total_lengths = text_lengths(page, page.runs)
    root = page.elements[0]

    def is_wrapper(element: Element) -> bool:
        tag, nested_tags = element.tag, element.holds
        if "main" in nested_tags or tag == "main" or tag in FRAME_TAGS:
            return True
        if "h1" in nested_tags and tag != "header":
            return (
                tag == "article"
                or prose_lengths[element] > _WRAPPER_TEXT_FRACTION * prose_lengths[root]
            )
        wraps_page = (
            tag in ("div", "form") and total_lengths[element] == total_lengths[root]
        )
        return (
            wraps_page
            and not nested_tags.isdisjoint(HEADING_TAGS)
            and not nested_tags.isdisjoint(("article", "div"))
        )

    return set(filter(is_wrapper, page.elements))


def _significant_words(name: tuple[str, ...]) -> set[str]:
    """Return the words in a name, excluding layout words and short prefixes such as ``js``."""
    return {
        word
        for word in name
        if word in _BOILERPLATE_WORDS or len(word) > 2 and word not in _LAYOUT_WORDS
    }


def is_article_element(element: Element) -> bool:
    """Return whether the tag, or a name such as ``post`` or ``entry-content``, marks an element as the article."""
    has_article_name = any(
        _ARTICLE_WORDS.intersection(name) and _significant_words(name) <= _ARTICLE_WORDS
        for name in element.names
    )
    return has_article_name or element.tag in ARTICLE_TAGS


def boilerplate_kinds(element: Element) -> set[str]:
    """Return the kinds of boilerplate indicated by an element's tag and names."""
    name_matches = (
        words
        for words in map(_significant_words, element.names)
        if words <= _BOILERPLATE_WORDS
    )
    return set(_BOILERPLATE_TAGS.intersection([element.tag])).union(*name_matches)


def name_weight(element: Element) -> float:
    """Return the score multiplier for an element's subtree, based on its own tag and names."""
    if (
        element.tag in ("th", "thead")
        or element.tag == "tr"
        and element.holds == {"th"}
    ):
        return 1.0
    if boilerplate_kinds(element):
        return 0.0
    is_partial_match = any(
        _BOILERPLATE_WORDS.intersection(name) for name in element.names
    )
    return (
        _PARTIAL_MATCH_WEIGHT
        if is_partial_match and not is_article_element(element)
        else 1.0
    )
