"""Extract the main text of web pages by scoring the element tree.

Boilerplate identifiable by tag, role or class is removed first. Each remaining paragraph is scored by its length and
comma count, and the score is propagated to its ancestor containers. Container scores are penalised by link density.
The highest-scoring container is kept, along with any siblings that belong to the same article.
"""

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from askmill.llm.html_tree import HEADING_TAGS, TextBlock, Element, parse

_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset("blockquote dd dt li p pre td th tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Tokens in class names and IDs: boilerplate hints, article hints, and modifiers that cause a name to be ignored.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright discussion disqus foot footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply respond share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
_MODIFIER_WORDS = frozenset("category has is no tag with without".split())
_NAME_TOKEN_RE = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Fraction of a paragraph's score added to each ancestor container, nearest first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_MAX_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``page_id, url, html``, without a shuffle.

    ``text`` is the article with its headline, as blocks in page order joined by single spaces. Character references
    are decoded. It is empty if the page is null, empty or all furniture. Pages of any length and with broken markup
    are read whole. Of containers that tie, the first wins. Ids and addresses are only passed on, so they may be null
    or repeated, and no rows give no rows.
    """

    @arrow_udf("string")
    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py() or "") for html in htmls], pa.string()
        )

    texts = pages.select("page_id", "url", extract_batch("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    elements, blocks = parse(html)
    page = _Page(elements, _drop_boilerplate_blocks(_Page(elements, blocks)))
    if not page.blocks or page.link_density(elements[0]) == 1:
        return ""
    best = page.best_container()
    selected = {
        best,
        *(
            sibling
            for sibling in elements
            if sibling.parent is best.parent and page.continues(best, sibling)
        ),
    }
    for element in elements:
        if element.parent in selected and (
            element.tag in _PARAGRAPH_TAGS
            or page.link_density(element) <= _MAX_LINK_DENSITY
        ):
            selected.add(element)
    return " ".join(block.text for block in page.blocks if block.owner in selected)


class _Page:
    """A page's text blocks, with statistics aggregated over each element's subtree."""

    def __init__(self, elements: list[Element], blocks: list[TextBlock]):
        self.elements, self.blocks = elements, blocks
        self.chars = dict.fromkeys(elements, 0)
        self.link_chars = dict.fromkeys(elements, 0)
        self.points: Counter[Element] = Counter()
        self.own_points: Counter[Element] = Counter()
        self.headlined = {block.owner for block in blocks if block.owner.tag == "h1"}
        for owner, text, link_chars in blocks:
            self.chars[owner] += len(text)
            self.link_chars[owner] += link_chars
        for element in reversed(elements[1:]):
            self.chars[element.parent] += self.chars[element]
            self.link_chars[element.parent] += self.link_chars[element]
            if element in self.headlined:
                self.headlined.add(element.parent)

    def link_density(self, element: Element) -> float:
        return self.link_chars[element] / max(self.chars[element], 1)

    def best_container(self) -> Element:
        """Score the containers and return the best, or its enclosing ``article`` or wrapper with no other text."""
        parent_container: dict[Element, Element | None] = {self.elements[0]: None}
        enclosing_article: dict[Element, Element | None] = {self.elements[0]: None}
        for element in self.elements[1:]:
            parent_container[element] = (
                element.parent
                if element.parent.tag in _CONTAINER_TAGS
                else parent_container[element.parent]
            )
            enclosing_article[element] = (
                element
                if element.tag == "article"
                else enclosing_article[element.parent]
            )
        for owner, text, link_chars in self.blocks:
            block_score = (
                1 + sum(map(text.count, ",，、،")) + min(len(text) / 100, 3)
            ) * (1 - link_chars / len(text))
            is_candidate = (
                self.chars[owner] > len(text)
                or owner.parent is None
                or _looks_like_article(owner)
            )
            container = (
                owner
                if owner.tag in _CONTAINER_TAGS and is_candidate
                else parent_container[owner]
            )
            self.own_points[container] += block_score
            for weight in _ANCESTOR_WEIGHTS:
                if container is not None:
                    self.points[container] += weight * block_score
                    container = parent_container[container]

        def ranking_key(element: Element) -> tuple[bool, float]:
            article_signals = (
                _looks_like_article(element)
                + (element in self.headlined)
                + 2 * (enclosing_article[element] is not None)
            )
            score = (
                self.points[element]
                * (1 - self.link_density(element))
                * 1.5**article_signals
            )
            return score > 0 and enclosing_article[element] in self.headlined, score

        best = max(self.points, key=ranking_key)
        if enclosing_article[best] is not None:
            return enclosing_article[best]
        while best.parent is not None and self.chars[best.parent] == self.chars[best]:
            best = best.parent
        return best

    def continues(self, best: Element, sibling: Element) -> bool:
        """Return whether a sibling of the best container belongs to the same article."""
        if not self.chars[sibling] or self.link_density(sibling) > _MAX_LINK_DENSITY:
            return False
        same_tag_and_class = (sibling.tag, sibling.attributes.get("class")) == (
            best.tag,
            best.attributes.get("class"),
        )
        meets_threshold = self.own_points[sibling] >= max(
            _SIBLING_POINTS, _SIBLING_SHARE * self.points[best]
        )
        if sibling in self.headlined and best not in self.headlined:
            return True
        if best.tag in ("article", "main"):
            return same_tag_and_class and meets_threshold
        if sibling.tag not in _CONTAINER_TAGS:
            return True
        return meets_threshold or (
            same_tag_and_class and (best.tag == "section" or "class" in best.attributes)
        )


def _drop_boilerplate_blocks(page: _Page) -> list[TextBlock]:
    """Return the blocks outside boilerplate elements, keeping headings in an article's own header.

    A form or an element with a boilerplate-like name is treated as a layout wrapper and kept if it contains the
    ``main`` element, or the headline together with an ``article`` or most of the page's text.
    """
    body = page.elements[0]
    wrappers = set()
    for element in reversed(page.elements):
        has_main_content = (
            element.tag == "article" or 2 * page.chars[element] > page.chars[body]
        )
        if (
            element in wrappers
            or element.tag == "main"
            or (element in page.headlined and has_main_content)
        ):
            wrappers.update((element, element.parent))

    boilerplate = set()
    headers = set()
    in_article = set()
    for element in page.elements[1:]:
        if element.parent in boilerplate:
            boilerplate.add(element)
        elif page.chars[element]:
            hints = ({element.tag} & _BOILERPLATE_TAGS) | (
                {element.attributes.get("role")} & _BOILERPLATE_ROLES
            )
            if element not in wrappers:
                hints |= ({element.tag} & {"form"}) | (
                    _extract_name_tokens(element) & _BOILERPLATE_WORDS
                )
            if hints - {"header"} or (hints and element.parent not in in_article):
                boilerplate.add(element)
            elif hints or element.parent in headers:
                headers.add(element)
            if element.parent in in_article or _looks_like_article(element):
                in_article.add(element)
    dropped = boilerplate | {
        element for element in headers if element.tag not in HEADING_TAGS
    }
    return [block for block in page.blocks if block.owner not in dropped]


def _looks_like_article(element: Element) -> bool:
    return element.tag in ("article", "main") or not _ARTICLE_WORDS.isdisjoint(
        _extract_name_tokens(element)
    )


def _extract_name_tokens(element: Element) -> set[str]:
    """Tokenise an element's class, id, itemprop and role, skipping modifier names such as ``has-sidebar``."""
    tokens = set()
    for attribute in ("class", "id", "itemprop", "role") if element.attributes else ():
        for name in element.attributes.get(attribute, "").split():
            words = {word.lower() for word in _NAME_TOKEN_RE.findall(name)}
            if _MODIFIER_WORDS.isdisjoint(words):
                tokens |= words
    return tokens
