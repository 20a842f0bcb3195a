"""Identify the text slots in a host's wrapper that contain a page's article.

Template text repeats across pages and menus consist of links, so the article is the container whose
paragraphs have the most novel, non-link text per page. Semantic markup, such as `article` or
`class="sidebar"`, is trusted; it is the only signal available for a host with a single page.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

from tillsight.llm.markup import is_furniture
from tillsight.llm.wrappers import (
    GROUP,
    PROSE_TAGS,
    TEXT,
    Tally,
    Term,
    apply_wrapper,
    is_prose,
)

TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
HEADLINE_TAGS = frozenset({"h1", "h2"})
# Boilerplate elements that some sites also use to wrap the whole page.
CONTAINER_KEYWORDS = frozenset({"form", "widget"})

MAX_LINK_DENSITY = 0.6
PAGE_CONTAINER_WEIGHT_RATIO = 0.9
# An element is template content if its novelty is at most this fraction of the article's.
STALE_NOVELTY_RATIO = 0.5
# A repeated element that starts with a line this short, such as a name, is a reader comment.
BYLINE_CHARACTERS = 40
# Weight multiplier for comment text when scoring candidate article containers.
COMMENT_DISCOUNT = 0.1
# A paragraph above this share of its own and its siblings' text is treated as the whole article.
MAX_FRAGMENT_SHARE = 2 / 3


def find_article_positions(
    wrapper: Term, layout: Term, totals: Sequence[Tally] = ()
) -> list[int]:
    """Return the positions of a layout's article terms, given its host's wrapper and `totals`."""
    page = apply_wrapper(wrapper, layout, totals)
    body = _remove_boilerplate(page, _current_page_weight(page))
    containers = [term for term in body.walk() if not is_prose(term) or term is body]
    base_novelty = _novelty(
        _paragraphs(max(containers, key=lambda term: _weight(*_paragraphs(term))))
    )

    region = _find_article_region(body, [term for term in containers if term.places])
    if (
        region.tag != "article"
        and _novelty(region.walk()) <= STALE_NOVELTY_RATIO**2 * base_novelty
    ):
        return []
    novelty_threshold = STALE_NOVELTY_RATIO * min(base_novelty, _novelty(region.walk()))
    part_ids = {
        id(term)
        for term in (
            region,
            *_find_external_article_parts(body, region, novelty_threshold),
        )
    }

    def iter_positions(term: Term, in_article: bool) -> Iterator[int]:
        if in_article and term.label == TEXT:
            yield from term.places
        excluded_ids = (
            {id(child) for child in _find_non_article_children(term, novelty_threshold)}
            if in_article
            else ()
        )
        for child in _members(term):
            # An article may continue in other elements of the same class.
            if id(child) in part_ids or child.label == region.label != region.tag:
                yield from iter_positions(child, True)
            elif id(child) not in excluded_ids:
                yield from iter_positions(child, in_article)

    return sorted(iter_positions(body, region is body))


def _remove_boilerplate(term: Term, page_weight: float) -> Term:
    """Drop elements marked up as boilerplate, unless they wrap the whole page.

    The headline in an article's own header is preserved.
    """
    retained_children = []
    for child in term.children:
        if not is_furniture(child.label) or _is_page_container(child, page_weight):
            retained_children.append(_remove_boilerplate(child, page_weight))
        elif term.tag == "article" and "header" in child.label.split():
            retained_children += [node for node in child.walk() if node.tag == "h1"][:1]
    return term._replace(children=tuple(retained_children))


def _is_page_container(term: Term, page_weight: float) -> bool:
    tags = {node.tag for node in term.walk()}
    if "main" in tags or {"article", "h1"} <= tags:
        return True
    if {"h1", "p"} <= tags:
        return _current_page_weight(term) > page_weight / 2
    may_wrap = tags & HEADLINE_TAGS and CONTAINER_KEYWORDS.intersection(
        term.label.split()
    )
    return (
        bool(may_wrap)
        and _current_page_weight(term) > PAGE_CONTAINER_WEIGHT_RATIO * page_weight
    )


def _find_article_region(body: Term, containers: list[Term]) -> Term:
    """Return the element that encloses the article."""
    titled_ids = {id(term) for term in _titled_containers(containers)}
    main_ids = _subtree_ids(term for term in containers if term.tag == "main")
    comment_ids = _subtree_ids(
        comment for term in _elements(body) for comment in _find_comments(term)
    )

    def score_text(term: Term) -> float:
        slots = _paragraphs(term)
        total = sum(
            _weight(s) * (COMMENT_DISCOUNT if id(s) in comment_ids else 1)
            for s in slots
        )
        return total / max(term.tally.count, 1)

    best = max(
        containers,
        key=lambda t: (id(t) in main_ids, score_text(t) * (1 + (id(t) in titled_ids))),
    )
    if articles := [
        term for term in containers if term.tag == "article" and not term.repeated
    ]:
        article = max(
            articles, key=lambda term: (_has_headline(term), _mean_weight(term))
        )
        # Teasers and comments also use the `article` tag, but do not contain the headline.
        is_outscored = id(best) in titled_ids and score_text(best) > _mean_weight(
            article
        )
        if (
            _has_headline(article)
            or id(best) in _subtree_ids([article])
            or not is_outscored
        ):
            return article
    while best is not body and (
        best.repeated or best.tag == "section" or _is_article_fragment(body, best)
    ):
        best = _parent(body, best)
    return _single_block(best) or best


def _is_article_fragment(body: Term, term: Term) -> bool:
    """Return whether a term is one of several individually wrapped paragraphs under a headline."""
    parent = _parent(body, term)
    members = [child for child in _members(parent) if child.places]
    if parent is body or not any(child.tag in HEADLINE_TAGS for child in members):
        return False
    fragments = [
        child
        for child in members
        if [(node.tag, node.repeated) for node in child.children] == [("p", False)]
    ]
    is_candidate = len(fragments) > 2 and any(
        fragment is term for fragment in fragments
    )
    return is_candidate and _mean_weight(term) <= MAX_FRAGMENT_SHARE * sum(
        map(_mean_weight, fragments)
    )


def _titled_containers(containers: list[Term]) -> Iterator[Term]:
    """Yield the elements that directly contain or follow a headline."""
    for term in containers:
        members = [child for child in _members(term) if child.places]
        if any(child.tag == "h1" for child in members):
            yield term
            yield from (
                current
                for previous, current in pairwise(members)
                if previous.tag == "h1"
            )


def _single_block(container: Term) -> Term | None:
    """Return the dominant text block, if any, of a container without paragraph tags.

    Its siblings are treated as separate parts of the page.
    """
    members = [
        child for child in _members(container) if child.places and is_prose(child)
    ]
    if not members or any(child.tag == "p" for child in members):
        return None
    block = max(members, key=_weight)
    is_standalone = (
        block.tag == "td" or block.tag == "div" and not _is_repeated(block, container)
    )
    return block if is_standalone and _weight(block) > _weight(container) / 2 else None


def _find_external_article_parts(
    body: Term, region: Term, novelty_threshold: float
) -> Iterator[Term]:
    """Yield the article parts outside `region`: the headline, lead and continuation blocks."""
    if region is body or _has_headline(region):
        return
    parent = _parent(body, region)
    members = [child for child in _members(parent) if child.places]
    region_index = [child is region for child in members].index(True)
    preceding = [
        child
        for child in members[:region_index]
        if not _is_template(child, novelty_threshold)
    ]
    start = next(
        (i for i, child in enumerate(preceding) if child.tag in HEADLINE_TAGS), None
    )
    if start is None:
        yield from (
            t
            for t in body.walk()
            if t.tag == "h1" and not _is_template(t, novelty_threshold)
        )
        return
    yield from (
        t for t in preceding[start:] if t.tag in HEADLINE_TAGS or _is_body_text(t)
    )
    if parent is not body:
        following = (
            t
            for t in members[region_index + 1 :]
            if t.tag == region.tag and _is_body_text(t)
        )
        yield from (term for term in following if _weight(term) > _weight(region) / 2)


def _find_non_article_children(
    parent: Term, novelty_threshold: float
) -> Iterator[Term]:
    """Yield the children to exclude from an element within the article."""
    comment_ids = {id(term) for term in _find_comments(parent)}
    paragraph_weight = _weight(*(term for term in _members(parent) if term.tag == "p"))

    def is_callout(term: Term) -> bool:
        """Check for a small `div` with its own class, structured unlike the surrounding text."""
        if (
            term.tag != "div"
            or term.label == "div"
            or _weight(term) >= paragraph_weight / 3
        ):
            return False
        return is_prose(term) or any(map(_is_link_list, term.walk()))

    for term in _members(parent):
        if term.label == TEXT or term.label in PROSE_TAGS or term.label in TABLE_TAGS:
            if _is_link_list(term):
                yield term
        elif (
            id(term) in comment_ids
            or _is_template(term, novelty_threshold)
            or is_callout(term)
        ):
            yield term


def _find_comments(parent: Term) -> Iterator[Term]:
    for term in _members(parent):
        if term.tag in ("article", "div", "li") and _is_repeated(term, parent):
            slots = [node.tally for node in term.walk() if node.label == TEXT]
            has_byline = (
                len(slots) > 1
                and slots[0].characters <= BYLINE_CHARACTERS * slots[0].count
            )
            if has_byline and not any(
                node.tag in ("h1", "h2", "h3") for node in term.walk()
            ):
                yield term


def _is_repeated(term: Term, parent: Term) -> bool:
    sibling_matches = (
        other.kind == term.kind and other is not term for other in _members(parent)
    )
    return (
        term.repeated or term.tally.count > parent.tally.count or any(sibling_matches)
    )


def _is_template(term: Term, novelty_threshold: float) -> bool:
    return (
        _linked(term) > MAX_LINK_DENSITY or _novelty(term.walk()) <= novelty_threshold
    )


def _is_link_list(term: Term) -> bool:
    return term.tag in ("ul", "ol", "td") and _linked(term) > MAX_LINK_DENSITY


def _is_body_text(term: Term) -> bool:
    """Return whether a term always contains only paragraphs and has more text than a byline."""
    only_paragraphs = term.tag == "p" or all(
        t.tag == "p" and not t.optional for t in term.children
    )
    return only_paragraphs and _mean_weight(term) > 2 * BYLINE_CHARACTERS


def _has_headline(term: Term) -> bool:
    return any(node.tag == "h1" and node.places for node in term.walk())


def _members(term: Term) -> Iterator[Term]:
    for child in term.children:
        yield from child.children if child.label == GROUP else [child]


def _elements(body: Term) -> Iterator[Term]:
    return (term for term in body.walk() if term.label not in (TEXT, GROUP))


def _parent(body: Term, member: Term) -> Term:
    return next(
        t for t in _elements(body) if any(child is member for child in _members(t))
    )


def _subtree_ids(terms: Iterable[Term]) -> set[int]:
    """Return the object ids of `terms` and their descendants.

    Identity is used because equal terms may occur elsewhere in the tree.
    """
    return {id(node) for term in terms for node in term.walk()}


def _paragraphs(term: Term) -> Iterator[Term]:
    """Yield a container's own text slots, excluding those of nested containers."""
    for child in filter(is_prose, term.children):
        yield from [child] if child.label == TEXT else _paragraphs(child)


def _weight(*terms: Term) -> float:
    """Return the novelty-weighted count of non-link characters `terms` matched across the host."""
    tallies = (node.tally for term in terms for node in term.walk())
    return sum((tally.characters - tally.linked) * tally.novelty for tally in tallies)


def _mean_weight(term: Term) -> float:
    return _weight(term) / max(term.tally.count, 1)


def _current_page_weight(term: Term) -> float:
    """Return the weight of only the slots populated on the current page."""
    return _weight(
        *(node for node in term.walk() if node.label == TEXT and node.places)
    )


def _novelty(terms: Iterable[Term]) -> float:
    tallies = [term.tally for term in terms]
    total_chars = sum(tally.characters for tally in tallies)
    return sum(tally.characters * tally.novelty for tally in tallies) / max(
        total_chars, 1
    )


def _linked(term: Term) -> float:
    tallies = [node.tally for node in term.walk()]
    return sum(tally.linked for tally in tallies) / max(
        sum(t.characters for t in tallies), 1
    )
