"""Wrapper induction for web pages, following Crescenzi et al. (2001).

A wrapper is a union-free regular expression over tags and text. A page is a wrapper that matches
only itself. Aligning two wrappers resolves each mismatch so the result matches the pages of both:

* differing texts become a slot;
* differing numbers of similar elements become a repeated term;
* terms present on only one side become optional;
* elements that recur in varying order become a repeated group of optional terms.

Terms also track match statistics, which are later used to separate articles from page templates.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import reduce
from hashlib import blake2b
from itertools import count, groupby
from operator import attrgetter
from typing import NamedTuple
from zlib import crc32

from tillsight.llm.markup import HEADING_TAGS, Element, Text, is_furniture

TEXT, GROUP, RARE = "#text", "#group", "#rare"
# Elements that define text structure rather than page layout.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
# Adjacent siblings with one of these tags form a repeated term, even within a single page.
LIST_TAGS = frozenset({"p", "li", "option"})
MOST_OPTIONAL_TERMS = 1_000
SKETCH_SIZE = 32
HASHES = 2**32


class Tally(NamedTuple):
    """Match statistics for a term. `sketch` is a k-minimum-values sketch of its distinct texts."""

    count: int = 0
    characters: int = 0
    linked: int = 0
    sketch: tuple[int, ...] = ()

    @classmethod
    def of(cls, blocks: Sequence[Element | Text]) -> Tally:
        """Compute the tally for a term that matched these blocks."""
        texts = [block for block in blocks if isinstance(block, Text)]
        hashes = sorted({crc32(text.encode()) for text, _ in texts})
        n_chars = sum(len(text) for text, _ in texts)
        n_link_chars = sum(n for _, n in texts)
        return cls(len(blocks), n_chars, n_link_chars, tuple(hashes[:SKETCH_SIZE]))

    def plus(self, other: Tally) -> Tally:
        """Sum the counts of two tallies and merge their sketches."""
        if not (self.count and other.count):
            return self if self.count else other
        sketch = tuple(sorted({*self.sketch, *other.sketch})[:SKETCH_SIZE])
        return Tally(*(a + b for a, b in zip(self[:3], other[:3])), sketch)

    def minus(self, other: Tally) -> Tally:
        """Subtract counts, clamping at zero. The sketch cannot be subtracted and is unchanged."""
        return Tally(*(max(a - b, 0) for a, b in zip(self[:3], other[:3])), self.sketch)

    @property
    def novelty(self) -> float:
        """The estimated ratio of distinct texts to matched texts."""
        n_distinct = len(self.sketch)
        if n_distinct == SKETCH_SIZE:
            n_distinct = max(n_distinct, (SKETCH_SIZE - 1) * HASHES / self.sketch[-1])
        return min(1.0, n_distinct / max(self.count, 1))


class Term(NamedTuple):
    """A node in a wrapper: an element, a text or a group.

    `kind` appends the first child's label, to distinguish terms with the same label.
    `places` holds the `walk` indices of one page's terms that were aligned with this term.
    `rare` is empty, or the `_summarise_terms` result for the children pruned by `generalise`.
    """

    label: str
    kind: str
    children: tuple[Term, ...] = ()
    optional: bool = False
    repeated: bool = False
    tally: Tally = Tally()
    places: frozenset[int] = frozenset()
    rare: tuple[Tally, ...] = ()

    @property
    def tag(self) -> str:
        """The element's tag name."""
        return self.label.partition(" ")[0]

    def walk(self) -> Iterator[Term]:
        """Yield this term and its descendants in document order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def expression(self) -> str:
        """Format the wrapper as a readable expression; `#text` is constant and `#slot` varies."""
        body = "".join(child.expression() for child in self.children)
        if self.label == TEXT:
            body = "#slot" if len(self.tally.sketch) > 1 else TEXT
        elif self.label != GROUP:
            body = f"<{self.label}>{body}</{self.tag}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def is_prose(term: Term) -> bool:
    """Return whether a term is text content rather than a layout container."""
    if term.tag in ("article", "main"):
        return False
    is_text_only = all(child.label == TEXT for child in term.children)
    return is_text_only or term.label == GROUP or term.tag in PROSE_TAGS


def extract_shape(root: Element) -> tuple[str, list[list[Element | Text]]]:
    """Return a page's shape (its tag tree as JSON) and the blocks matched by each of its terms."""
    matched_blocks: list[list[Element | Text]] = []

    def get_group_key(block: Element | Text) -> str | int:
        """Return the key for grouping adjacent list items, separating link-only items from text."""
        if isinstance(block, Element) and len(block.children) == 1:
            (child,) = block.children
            if isinstance(child, Text) and block.label.partition(" ")[0] in LIST_TAGS:
                is_link = block.label == "li" and child.linked == len(child.text)
                return "li link" if is_link else block.label
        return id(block)

    def build_shape(label: str | int, run: list[Element | Text]) -> list:
        matched_blocks.append(run)
        if isinstance(run[0], Text):
            return [TEXT, False]
        if isinstance(label, str):
            return [
                label,
                len(run) > 1,
                build_shape(TEXT, [item.children[0] for item in run]),
            ]
        runs = groupby(run[0].children, get_group_key)
        return [
            run[0].label,
            False,
            *[build_shape(key, list(blocks)) for key, blocks in runs],
        ]

    return (
        json.dumps(build_shape(id(root), [root]), separators=(",", ":")),
        matched_blocks,
    )


def from_shape(shape: str, tallies: Iterable[Tally]) -> Term:
    """Build a *layout*: the wrapper for pages with the same shape, with a tally for each term."""
    tallies = iter(tallies)

    def build_term(label: str, repeated: bool, *child_shapes: list) -> Term:
        tally = next(tallies)
        children = tuple([build_term(*child) for child in child_shapes])
        kind = f"{label}>{children[0].label}" if children else label
        return Term(label, kind, children, repeated=repeated, tally=tally)

    return build_term(*json.loads(shape))


def to_json(wrapper: Term) -> str:
    """Serialise a wrapper to JSON, discarding its `places`."""
    return json.dumps(wrapper, separators=(",", ":"), default=lambda places: None)


def from_json(text: str) -> Term:
    """Deserialise a wrapper written by `to_json`."""

    def parse_tally(fields: list) -> Tally:
        return Tally(*fields[:3], tuple(fields[3]))

    def parse_term(
        label, kind, children, optional, repeated, tally_fields, _, rare
    ) -> Term:
        child_terms = tuple([parse_term(*child) for child in children])
        rare = tuple(map(parse_tally, rare))
        return Term(
            label,
            kind,
            child_terms,
            optional,
            repeated,
            parse_tally(tally_fields),
            rare=rare,
        )

    return parse_term(*json.loads(text))


def align(known: Term, new: Term) -> Term:
    """Merge two terms with the same label into one that generalises both."""
    if known.label == GROUP:
        children = _make_repeated_group([known, new]).children
    else:
        children = tuple(_align_children(known.children, new.children))
    return Term(
        known.label,
        known.kind,
        children,
        known.optional or new.optional,
        known.repeated or new.repeated,
        known.tally.plus(new.tally),
        known.places | new.places,
        _added(known.rare, new.rare),
    )


def generalise(wrappers: Iterable[Term]) -> Term:
    """Align any number of wrappers into one of bounded size.

    Markup that differs on every page would add optional terms without limit, so the rarest are
    pruned and summarised in their parent. For a page that contains them, `apply_wrapper` restores
    them using the host's totals for their `paths`.
    """

    def prune(term: Term, threshold: int) -> Term:
        retained, pruned = [], []
        for child in term.children:
            (
                pruned
                if child.optional and child.tally.count <= threshold
                else retained
            ).append(child)
        summary = _added(term.rare, _summarise_terms(pruned)) if pruned else term.rare
        return term._replace(
            children=tuple([prune(child, threshold) for child in retained]),
            rare=summary,
        )

    def merge_and_prune(known: Term, new: Term) -> Term:
        merged = align(known, new)
        counts = sorted(term.tally.count for term in merged.walk() if term.optional)
        exceeds_limit = len(counts) > MOST_OPTIONAL_TERMS
        return (
            prune(merged, counts[-MOST_OPTIONAL_TERMS // 2])
            if exceeds_limit
            else merged
        )

    return reduce(merge_and_prune, wrappers)


def is_pruned(wrapper: Term) -> bool:
    """Return whether `generalise` has pruned any terms from a wrapper."""
    return any(term.rare for term in wrapper.walk())


def paths(layout: Term, path: bytes = b"") -> Iterator[bytes]:
    """Yield a hash of each term's label path in `walk` order, comparable across layouts.

    Siblings with the same label are distinguished by their first child's tag, then by position.
    """
    yield path
    label_counts = Counter(child.label for child in layout.children)
    seen = Counter()
    for child in layout.children:
        first_tag = (
            child.children[0].tag
            if label_counts[child.label] > 1 and child.children
            else ""
        )
        seen[child.label, first_tag] += 1
        segment = f"{child.label}>{first_tag}>{seen[child.label, first_tag]}"
        yield from paths(
            child, blake2b(path + segment.encode(), digest_size=12).digest()
        )


def apply_wrapper(wrapper: Term, layout: Term, totals: Sequence[Tally] = ()) -> Term:
    """Align a layout with its host's wrapper, recording the layout's term indices in `places`.

    A pruned wrapper requires `totals` for the layout's `paths` across all the host's pages. These
    restore the tallies of pruned terms, including terms re-added later with their counts reset.
    """
    tallies = totals or [term.tally for term in layout.walk()]
    indices = count()

    def assign_indices(term: Term) -> Term:
        term = term._replace(tally=Tally(), places=frozenset([next(indices)]))
        return term._replace(children=tuple(map(assign_indices, term.children)))

    def restore_tallies(term: Term) -> Term:
        tally = term.tally
        children = tuple(map(restore_tallies, term.children))
        if totals or not tally.count:
            total = reduce(Tally.plus, (tallies[i] for i in term.places), Tally())
            tally = max(tally, total, key=attrgetter("count"))
        if term.rare:
            summary = _added(term.rare, _summarise_terms(term.children))
            children += _build_placeholders(
                *map(Tally.minus, summary, _summarise_terms(children))
            )
        return term._replace(children=children, tally=tally, rare=())

    return restore_tallies(align(wrapper, assign_indices(layout)))


def _summarise_terms(children: Iterable[Term]) -> tuple[Tally, ...]:
    """Return tallies of bare text, paragraph text and container text, excluding boilerplate."""
    bare = prose = nested = Tally()
    for child in children:
        if child.label == TEXT:
            bare = bare.plus(child.tally)
        elif child.label == RARE:
            nested = nested.plus(child.tally)
        elif not is_furniture(child.label):
            child_bare, child_prose, child_nested = _added(
                child.rare, _summarise_terms(child.children)
            )
            if is_prose(child):
                prose = prose.plus(child_bare).plus(child_prose)
                nested = nested.plus(child_nested)
            else:
                nested = reduce(
                    Tally.plus, (child_bare, child_prose, child_nested), nested
                )
    return bare, prose, nested


def _added(known: tuple[Tally, ...], new: tuple[Tally, ...]) -> tuple[Tally, ...]:
    return tuple(map(Tally.plus, known, new)) if known and new else known or new


def _build_placeholders(bare: Tally, prose: Tally, nested: Tally) -> tuple[Term, ...]:
    """Build optional terms with the same weight in their parent as a `_summarise_terms` result."""
    slot = Term(TEXT, TEXT, tally=prose)
    terms = (
        Term(TEXT, TEXT, optional=True, tally=bare),
        Term("p", RARE, (slot,), optional=True, tally=Tally(prose.count)),
        Term(RARE, RARE, optional=True, tally=nested),
    )
    return tuple([term for term in terms if term.tally.count])


def _align_children(known: Sequence[Term], new: Sequence[Term]) -> list[Term]:
    if [term.kind for term in known] == [term.kind for term in new]:
        return list(map(align, known, new))
    groups = [term for term in (*known, *new) if term.label == GROUP]
    if grouped_kinds := {
        term.kind for group in groups for term in (group, *group.children)
    }:
        known, new = _collapse_runs(known, grouped_kinds), _collapse_runs(
            new, grouped_kinds
        )
    return _group_recurring(
        _align_runs(known, new, attrgetter("label"), _resolve_labels)
    )


def _align_runs(
    known: Sequence[Term],
    new: Sequence[Term],
    key: Callable[[Term], str],
    resolve: Callable[[list[Term], list[Term]], list[Term]],
) -> list[Term]:
    """Align runs with equal keys in order, and mark unmatched terms as optional."""
    known_runs, new_runs = (
        [list(run) for _, run in groupby(terms, key)] for terms in (known, new)
    )
    matcher = SequenceMatcher(
        None, *([key(run[0]) for run in runs] for runs in (known_runs, new_runs))
    )
    merged = []
    for opcode, known_start, known_end, new_start, new_end in matcher.get_opcodes():
        left, right = known_runs[known_start:known_end], new_runs[new_start:new_end]
        if opcode == "equal":
            for pair in zip(left, right):
                merged += resolve(*pair)
        else:
            merged += [
                term._replace(optional=True) for run in left + right for term in run
            ]
    return merged


def _resolve_labels(known: list[Term], new: list[Term]) -> list[Term]:
    """Align single terms or equal-length runs of fixed terms by position, and others by kind."""
    all_fixed = not any(term.optional or term.repeated for term in known + new)
    if len(known) == len(new) and (all_fixed or len(known) == 1):
        return list(map(align, known, new))
    return _align_runs(known, new, attrgetter("kind"), _resolve_kinds)


def _resolve_kinds(known: list[Term], new: list[Term]) -> list[Term]:
    if len(known) == len(new):
        return list(map(align, known, new))
    return [reduce(align, known + new)._replace(repeated=True)]


def _group_recurring(terms: list[Term]) -> list[Term]:
    """Collapse the span containing recurring optional kinds into one repeated group."""
    run_counts = Counter(kind for kind, _ in groupby(terms, attrgetter("kind")))
    recurring_kinds = {
        term.kind for term in terms if term.optional and run_counts[term.kind] > 1
    }
    indices = [i for i, term in enumerate(terms) if term.kind in recurring_kinds]
    if not indices:
        return terms
    start, end = indices[0], indices[-1] + 1
    return [*terms[:start], _make_repeated_group(terms[start:end]), *terms[end:]]


def _collapse_runs(terms: Sequence[Term], grouped_kinds: set[str]) -> list[Term]:
    """Collapse each run of `grouped_kinds` into a group so it can align with an existing group."""
    runs = groupby(terms, lambda term: term.kind in grouped_kinds)
    return [
        term
        for in_group, run in runs
        for term in ([_make_repeated_group(list(run))] if in_group else run)
    ]


def _make_repeated_group(terms: list[Term]) -> Term:
    by_kind: dict[str, Term] = {}
    for term in terms:
        for member in term.children if term.label == GROUP else [term]:
            known = by_kind.get(member.kind)
            by_kind[member.kind] = (
                align(known, member) if known else member._replace(optional=True)
            )
    tally = Tally(max((member.tally.count for member in by_kind.values()), default=0))
    rare = reduce(_added, (term.rare for term in terms if term.label == GROUP), ())
    return Term(
        GROUP, GROUP, tuple(by_kind.values()), repeated=True, tally=tally, rare=rare
    )
