"""Main content extraction from web pages by scoring the element tree.

Paragraphs are scored by length and comma count, and the scores propagate to their ancestors with
decaying weight. A container is penalised for link density, and for names or structure that
suggest navigation, adverts or user comments. The top-scoring container is kept along with any
siblings that score well or look like prose, and boilerplate descendants are removed.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolytics.llm import texts
from convolytics.llm.markup import HEADING_TAGS, Block, Element, parse_page
from convolytics.llm.naming import BoilerplateHint

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_COMMAS = ",،、，"
_FULL_PARAGRAPH_CHARS = 25
_SIBLING_SCORE_RATIO = 0.2
_HEADING_WEIGHT = 0.1
_LANDMARK_TAGS = ("article", "main")
_DOUBTFUL_WEIGHT, _FURNITURE_WEIGHT = 0.5, 0.1
# Boilerplate is capped just below one full paragraph's score, and needs several to score at all.
_FURNITURE_CEILING = 0.95
_FURNITURE_FLOOR = 0.6
_FURNITURE_BLOCKS = 3
# Matches the start of a user comment: a short standalone line, or a name followed by a colon.
_BYLINE_PATTERN = re.compile(r"[^!?]{1,60}(?<!\.)\Z|[^.!?:]{1,40}:\s")
_LETTERS = re.compile(r"[^\W\d]+")
_DATED = re.compile(r"\d[-/.:]\d|\d.*\bago\b")
_PROSE_LINKS, _MENU_LINKS = 0.25, 0.5
_PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}
_TEXT_CONTAINER_TAGS = _PARAGRAPH_TAGS | {"li", "td"}
# Elements treated as part of the text flow rather than as candidate containers.
_FLOW_TAGS = _PARAGRAPH_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure hgroup li ol table tbody tfoot thead tr ul".split()
)


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _link_density(element: Element) -> float:
    return element.link_chars / max(element.chars, 1)


def _score_block(block: Block) -> float:
    score = 1 + sum(map(block.text.count, _COMMAS)) + min(len(block.text) // 100, 3)
    score *= min(len(block.text) / _FULL_PARAGRAPH_CHARS, 1)
    return score * (_HEADING_WEIGHT if block.element.tag in HEADING_TAGS else 1)


def _accumulate_text_stats(elements: list[Element], blocks: list[Block]) -> None:
    """Aggregate character counts, block counts and prose scores up the tree."""
    for block in blocks:
        block.element.chars += len(block.text)
        block.element.link_chars += block.link_chars
        block.element.blocks += 1
        block.element.prose += _score_block(block)
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.blocks += element.blocks
        element.parent.prose += element.prose


def _collect_subtrees(elements: list[Element], roots: set[Element]) -> set[Element]:
    """Return the roots and all their descendants."""
    collected = set(roots)
    for element in elements:
        if element.parent in collected:
            collected.add(element)
    return collected


def _find_comment_threads(
    elements: list[Element], blocks: list[Block], in_article: set[Element]
) -> Iterator[Element]:
    """Detect user comments: sibling containers that follow prose and start with differing
    bylines. Inside an article or next to paragraphs, bylines must also have a date or a link.
    """
    prose_indices = (
        i
        for i, block in enumerate(blocks)
        if _score_block(block) >= 1 and not block.link_chars
    )
    first_prose_idx = next(prose_indices, len(blocks))
    sibling_groups = defaultdict(list)
    for element in elements:
        is_container = (
            element.tag in ("article", "div", "section") or element.blocks > 1
        )
        if (
            is_container
            and element.tag not in ("td", "tr")
            and element.first_block > first_prose_idx
        ):
            sibling_groups[element.parent, element.tag] += [element] * bool(
                element.blocks
            )
    paragraph_parents = {element.parent for element in elements if element.tag == "p"}

    for (parent, _), siblings in sibling_groups.items():
        first_blocks = [blocks[sibling.first_block] for sibling in siblings]
        bylines = [
            (container, first_block, byline[0])
            for container, first_block in zip(siblings, first_blocks)
            if first_block.element.tag not in HEADING_TAGS
            and (byline := _BYLINE_PATTERN.match(first_block.text))
            if container.chars > byline.end()
        ]
        if parent in in_article or not paragraph_parents.isdisjoint(
            [parent, parent.parent]
        ):
            bylines = [
                entry
                for entry in bylines
                if entry[1].link_chars or _DATED.search(entry[2])
            ]
        authors = {tuple(_LETTERS.findall(byline)) for _, _, byline in bylines}
        if len(authors) > 1 and 4 * len(bylines) >= 3 * len(siblings):
            comments = [container for container, _, _ in bylines]
            fills_parent = (
                parent.blocks <= sum(comment.blocks for comment in comments) + 2
            )
            yield from (
                [parent]
                if fills_parent and parent.first_block > first_prose_idx
                else comments
            )


def _assign_weights(elements: list[Element], blocks: list[Block]) -> None:
    """Convert boilerplate hints to weights, taking each element's content into account.

    An element containing the first title or article and most of the text is a page wrapper,
    regardless of its name. Headings in an article's own header are treated as its title.
    """
    first_by_tag = {element.tag: element for element in reversed(elements)}
    ancestors = (
        e
        for tag in (*_LANDMARK_TAGS, "h1")
        for e in _iter_self_and_ancestors(first_by_tag.get(tag))
    )
    wrappers = {
        e for e in ancestors if e.tag != "header" and 2 * e.chars > elements[0].chars
    }
    main_or_h1_ancestors = {
        e
        for tag in ("main", "h1")
        for e in _iter_self_and_ancestors(first_by_tag.get(tag))
    }
    in_article = _collect_subtrees(
        elements, {element for element in elements if element.tag == "article"}
    )
    in_header = _collect_subtrees(
        elements, {element for element in in_article if element.tag == "header"}
    )
    comment_threads = set(_find_comment_threads(elements, blocks, in_article))
    is_paragraph = (block.element.tag in ("p", "pre") for block in blocks)
    paragraphs_before = list(accumulate(is_paragraph, initial=0))

    def is_prose(element: Element) -> bool:
        start = element.first_block
        end = element.first_block + element.blocks
        has_text = (
            element.blocks > 1 or paragraphs_before[end] > paragraphs_before[start]
        )
        return has_text and _link_density(element) < _PROSE_LINKS

    for element in elements[1:]:
        hint = BoilerplateHint.APART if element in comment_threads else element.hint
        if element in in_header and hint != BoilerplateHint.APART:
            leading_element = (
                blocks[element.first_block].element if element.blocks else element
            )
            is_title = element.tag == "header" or leading_element.tag in HEADING_TAGS
            hint = BoilerplateHint.NONE if is_title else BoilerplateHint.APART
        if hint == BoilerplateHint.NONE or (
            element in wrappers
            and (hint != BoilerplateHint.APART or element in main_or_h1_ancestors)
        ):
            element.weight = 1
        elif hint == BoilerplateHint.APART:
            element.weight = 0
        elif hint == BoilerplateHint.DOUBTFUL and is_prose(element):
            element.weight = _DOUBTFUL_WEIGHT
        else:
            element.weight = min(
                _FURNITURE_WEIGHT, _FURNITURE_CEILING / max(element.prose, 1)
            )
        element.standing = element.weight * element.parent.standing


def _is_boilerplate(element: Element) -> bool:
    return element.weight <= _FURNITURE_WEIGHT


def _propagate_scores(elements: list[Element], blocks: list[Block]) -> None:
    """Propagate block scores to containers. Scores and text stats stop at boilerplate elements."""
    nearest_container = {None: None}
    for element in elements:
        is_container = element.tag not in _FLOW_TAGS or _is_boilerplate(element)
        nearest_container[element] = (
            element if is_container else nearest_container[element.parent]
        )
        element.chars = element.link_chars = 0

    for block in blocks:
        element = block.element
        score = _score_block(block) * block.element.standing
        element.chars += len(block.text)
        element.link_chars += block.link_chars
        # An element with a single block is the paragraph itself, not its container.
        is_paragraph = element.blocks == 1 and element.tag not in (
            *_LANDMARK_TAGS,
            "body",
        )
        ancestor = (
            element.parent if is_paragraph and not _is_boilerplate(element) else element
        )
        for weight in _ANCESTOR_WEIGHTS:
            if container := nearest_container[ancestor]:
                container.points += score * weight
                ancestor = None if _is_boilerplate(container) else container.parent
    for element in reversed(elements[1:]):
        if not _is_boilerplate(element):
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars


def _score_element(element: Element) -> float:
    score = element.points
    if element.standing <= _FURNITURE_WEIGHT:
        score *= score >= _FURNITURE_FLOOR and element.blocks >= _FURNITURE_BLOCKS
    elif score and element.tag in _LANDMARK_TAGS:
        score = 2 * score + 1
    return score * (1 - _link_density(element))


def _select_article_elements(elements: list[Element]) -> set[Element]:
    """Select the top-scoring container and qualifying siblings, or its enclosing ``article``."""
    best = max(reversed(elements), key=_score_element)
    min_sibling_score = _SIBLING_SCORE_RATIO * _score_element(best)
    if not min_sibling_score:
        return set()
    for element in _iter_self_and_ancestors(best):
        if element.tag == "article":
            return {element}
        if _is_boilerplate(element):
            break

    def should_include(sibling: Element) -> bool:
        if _is_boilerplate(sibling):
            return False
        if sibling.tag in _FLOW_TAGS or sibling.tag == best.tag == "section":
            return _link_density(sibling) < _PROSE_LINKS
        return (
            sibling.hint <= best.hint and _score_element(sibling) >= min_sibling_score
        )

    children = defaultdict(list)
    for element in elements:
        children[element.parent].append(element)
    # If the selection covers all of the parent's text, move up and check the parent's siblings.
    while best.parent and best.tag != "main":
        selected = {best, *filter(should_include, children[best.parent])}
        if _is_boilerplate(best) or sum(e.chars for e in selected) < best.parent.chars:
            return selected
        best = best.parent
    articles = [
        e
        for e in _collect_subtrees(elements, {best})
        if e.tag == "article" and _score_element(e) > 1
    ]
    return {article for article in articles if 2 * article.chars > best.chars} or {best}


def extract_main_text(html: str) -> str:
    """Return the article's blocks in page order, joined by blank lines, or "" if there is none."""
    elements, blocks = parse_page(html)
    _accumulate_text_stats(elements, blocks)
    _assign_weights(elements, blocks)
    _propagate_scores(elements, blocks)
    selected = _select_article_elements(elements)
    for element in elements:
        is_menu = (
            element.tag not in _TEXT_CONTAINER_TAGS
            and _link_density(element) > _MENU_LINKS
        )
        if element.parent in selected and not is_menu and not _is_boilerplate(element):
            selected.add(element)
    blocks = [
        block
        for block in blocks
        if block.element in selected and block.element.tag != "header"
    ]
    is_article = any(
        block.link_chars <= _MENU_LINKS * len(block.text) for block in blocks
    )
    return "\n\n".join(block.text for block in blocks) if is_article else ""


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html`` and its ``n_chars`` for each row.

    Character references are decoded and whitespace within a block is collapsed. Malformed HTML is
    parsed on a best-effort basis. A null page, or one without an article, yields empty text.
    Score ties go to the last container in the page. Time and memory are linear in page size.
    Duplicate rows are preserved, and empty input returns no rows.
    """
    html = F.make_valid_utf8(F.coalesce(F.col("html").cast("string"), F.lit("")))
    articles_df = texts.map_texts(
        pages.select("page_id", "url", html.alias("text")),
        lambda batch: [[extract_main_text(page) for page in batch["text"].to_pylist()]],
        "text string",
    )
    return articles_df.withColumn("n_chars", F.length("text").cast("long"))
