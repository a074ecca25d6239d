"""Container scoring and main content extraction for a single HTML page."""

from collections import Counter
from collections.abc import Collection, Hashable, Iterable, Sequence
from itertools import takewhile

import xxhash

from lootlens.llm.html_outline import HEADINGS, LAYOUT_TRUST, Block, Box

_CONTAINERS = frozenset(["article", "body", "div", "form", "main", "section", "td"])
# Keywords in class names, ids and roles that indicate an article, or the lead between its headline and body.
_POST_WORDS = frozenset(["article", "entry", "post", "story"])
_ARTICLE_WORDS = _POST_WORDS | {"body", "content", "main", "text"}
_LEAD_WORDS = frozenset(
    ["abstract", "intro", "lead", "lede", "standfirst", "subtitle", "summary"]
)
_TITLE_WORDS = frozenset(["heading", "headline", "title"])
_MENU_LINK_SHARE = 0.8
_HEADING_WEIGHT = 0.1
# Roughly the score of one or two lines of text. A low-trust box with no article signals must exceed it.
_NOTICE_SCORE = 300


class PageLayout:
    """A page with explicit boilerplate removed: menus, headers, footers, sidebars and hidden elements.

    A container's score is its own text length minus a penalty for link text, plus a share of the scores of its nested
    containers and its sibling group. The innermost box enclosing the article therefore outscores both its paragraphs
    and the whole page. Forms and boxes with boilerplate-like names are *low-trust*: they are excluded from their
    ancestors' text, and the containers inside them are penalized. Such a container can still score highest or win the
    per-host vote.
    """

    def __init__(self, boxes: list[Box], blocks: list[Block]):
        _hoist_headlines(boxes)
        boilerplate = set()
        wrappers = _find_article_wrappers(boxes, blocks)
        for box in boxes:
            if (
                box.parent in boilerplate
                or box.element.is_furniture
                and box not in wrappers
            ):
                boilerplate.add(box)
        self._boxes = [box for box in boxes if box not in boilerplate]
        self._blocks = [block for block in blocks if block.box not in boilerplate]
        self._doubted = {box for box in self._boxes if box.element.trust < 1} - wrappers
        self._left_out = self._doubted | _find_link_lists(
            self._boxes, self._blocks, self._doubted
        )
        self._scores = self._with_doubts(self._prose_scores())

    def best_path(self) -> str | None:
        """Return the path from the body to the best container, or None if it is the body itself or has no prose."""
        return _path(self._own_choice())

    def outline(self) -> tuple[list[str], list[int], list[int]]:
        """Return the last step and parent index of each distinct container path, plus the page's vote.

        The vote lists the index of the :meth:`best_path`, followed by the indices of the containers it outranks.
        """
        path_indices, steps, parents = self._paths()
        best = path_indices[self._own_choice()]
        return (
            steps,
            parents,
            [
                best,
                *sorted(
                    {path_indices[box] for box in self._scores if box.parent} - {best}
                ),
            ],
        )

    def extract(self, path_hash: int | None = None) -> tuple[str, str | None]:
        """Return the text and path of the best container.

        If a ``path_hash`` from :func:`hash_paths` is given, only containers at that path are considered.
        """
        if path_hash is None:
            container = self._own_choice()
        else:
            path_indices, *paths = self._paths()
            hashes = hash_paths(*paths)
            container = self._best(
                box for box in self._scores if hashes[path_indices[box]] == path_hash
            )
        return self._text(container), _path(container)

    def _prose_scores(self) -> dict[Box, float]:
        text_scores, group_scores = Counter(), Counter()
        for box, text, link_chars in self._blocks:
            text_scores[box] += (len(text) - 1.5 * link_chars) * (
                _HEADING_WEIGHT if box.element.tag in HEADINGS else 1
            )
        for box in reversed(self._boxes):
            text_scores[box.parent] += (
                text_scores[box]
                * _score_propagation_factor(box)
                * (box not in self._doubted)
            )
        with_h1 = self._around({"h1"}) - {self._boxes[0]}
        containers = [box for box in self._boxes if box.element.tag in _CONTAINERS]
        for box in containers:
            group_scores[_sibling_group_key(box)] += text_scores[box]
        return {
            box: (text_scores[box] + group_scores[_sibling_group_key(box)])
            * _content_boost(box)
            * (1.5 if box in with_h1 else 1)
            for box in containers
        }

    def _with_doubts(self, scores: dict[Box, float]) -> dict[Box, float]:
        """Penalize the scores of low-trust containers.

        If the page has a trusted ``article`` element, they need a post-like name or a heading to remain eligible.
        """
        trust, in_post = {None: 1.0}, {None: False}
        for box in self._boxes:
            trust[box] = min(
                trust[box.parent], box.element.trust if box in self._doubted else 1
            )
            in_post[box] = in_post[box.parent] or _is_post(box)
        articles = {b for b in scores if b.element.tag == "article" and trust[b] == 1}
        with_heading = self._around(HEADINGS)
        has_headline = bool(articles & self._around({"h1"}))
        for box, score in scores.items():
            if trust[box] < (LAYOUT_TRUST if in_post[box] else 1):
                is_eligible = (
                    not articles
                    or box in with_heading
                    and trust[box] == LAYOUT_TRUST
                    and not has_headline
                )
                score = (
                    score - _NOTICE_SCORE * (box not in with_heading)
                    if is_eligible
                    else 0
                )
            scores[box] = score * trust[box]
        return scores

    def _around(self, tags: Collection[str]) -> set[Box]:
        return _ancestors(
            block.box for block in self._blocks if block.box.element.tag in tags
        )

    def _own_choice(self) -> Box:
        best = self._best(self._scores)
        return best if self._scores[best] > 0 else self._boxes[0]

    def _best(self, boxes: Iterable[Box]) -> Box:
        return max(reversed(list(boxes)), key=self._scores.get)

    def _paths(self) -> tuple[dict[Box, int], list[str], list[int]]:
        """Return each box's index into the distinct container paths, and each path's last step and parent index."""
        path_indices = {None: -1}
        paths = {}
        ancestors = _ancestors(self._scores)
        for box in filter(ancestors.__contains__, self._boxes):
            path_indices[box] = paths.setdefault(
                (box.element.step, path_indices[box.parent]), len(paths)
            )
        return (
            path_indices,
            [step for step, _ in paths],
            [parent for _, parent in paths],
        )

    def _text(self, container: Box) -> str:
        """Return the headline, lead and sibling group text, excluding nested low-trust boxes and link lists."""
        siblings = {
            box
            for box in self._scores
            if _sibling_group_key(box) == _sibling_group_key(container)
        }
        included = self._within(
            {container} | siblings - (self._left_out - self._doubted)
        )
        indices = [
            index for index, block in enumerate(self._blocks) if block.box in included
        ]
        blocks = [self._blocks[index] for index in indices]
        if (
            blocks
            and container.parent
            and (first_tag := blocks[0].box.element.tag) != "h1"
        ):
            blocks[:0] = self._opening(
                container.parent, self._blocks[: indices[0]], first_tag in HEADINGS
            )
        return "\n\n".join(block.text for block in blocks)

    def _opening(
        self, parent: Box, preceding_blocks: list[Block], has_heading: bool
    ) -> list[Block]:
        """Return the headline and lead blocks that precede a container within its ``parent``.

        A headline is an ``h1``, or any title directly before the lead, that is a child of the parent or of a box with
        a title-like name. If the parent is the body, only paragraphs and leads may follow the headline. When
        ``has_heading`` is set, a second heading could be the site name, so it is only added if there is a lead or the
        parent is a post.
        """

        def is_lead(block: Block) -> bool:
            boxes = (block.box, block.box.parent or parent)
            return block.box.element.tag not in HEADINGS and any(
                box.element.words & _LEAD_WORDS for box in boxes
            )

        def is_headline(box: Box) -> bool:
            words = box.parent.element.words
            return (
                box.parent is parent
                or bool(words & (_TITLE_WORDS | _POST_WORDS))
                and "site" not in words
            )

        subtree = self._within({parent})
        candidates = [
            block for block in reversed(preceding_blocks) if block.box in subtree
        ]
        num_selected = num_leads = len(list(takewhile(is_lead, candidates)))
        if (
            num_leads
            or not has_heading
            or _is_post(parent)
            or parent.element.tag == "main"
        ):
            for index, block in enumerate(candidates):
                tag, words = block.box.element.tag, block.box.element.words
                is_title = (
                    tag in HEADINGS or words & _TITLE_WORDS and "site" not in words
                )
                if (
                    (tag == "h1" or is_title and index == num_leads)
                    and is_headline(block.box)
                    and not block.linked
                ):
                    num_selected = index + 1
                    if tag == "h1":
                        break
                elif parent.parent is None and not (
                    is_lead(block) or tag == "p" and block.box.parent is parent
                ):
                    break
        return candidates[:num_selected][::-1]

    def _within(self, roots: set[Box]) -> set[Box]:
        """Extend ``roots`` in place with their descendants, skipping excluded subtrees, and return the set."""
        for box in self._boxes:
            if box.parent in roots and box not in self._left_out:
                roots.add(box)
        return roots


def hash_paths(steps: Sequence[str], parents: Sequence[int]) -> list[int]:
    """Return a 63-bit hash of each outline path. Unlike building full paths, this takes linear time at any depth."""
    hashes = []
    for step, parent in zip(steps, parents):
        hashes.append(
            xxhash.xxh3_64_intdigest(step.encode(), hashes[parent] if hashes else 0)
            >> 1
        )
    return hashes


def _find_article_wrappers(boxes: list[Box], blocks: list[Block]) -> set[Box]:
    """Find boxes that wrap the article regardless of name: those containing ``main``, or a headline and most prose."""
    prose_chars = Counter()
    for box, text, link_chars in blocks:
        prose_chars[box] += (len(text) - link_chars) * (box.element.tag not in HEADINGS)
    for box in reversed(boxes):
        prose_chars[box.parent] += prose_chars[box]
    with_h1 = _ancestors(box for box in boxes if box.element.tag == "h1")
    wrappers = {
        box
        for box in with_h1
        if 2 * prose_chars[box] > prose_chars[None] and not _is_header(box)
    }
    return wrappers | _ancestors(
        box.parent for box in boxes if box.element.tag == "main"
    )


def _hoist_headlines(boxes: list[Box]) -> None:
    """Move headings from an article's header up into the article, since the rest of the header is boilerplate."""
    for box in boxes:
        header = box.parent
        if (
            box.element.tag in HEADINGS
            and _is_header(header)
            and (_is_post(header) or _is_post(header.parent))
        ):
            box.parent = header.parent


def _find_link_lists(
    boxes: list[Box], blocks: list[Block], low_trust_boxes: set[Box]
) -> set[Box]:
    """Find boxes with high link density. A single linked paragraph does not count as a link list."""
    excess_link_chars = Counter()
    block_counts = Counter()
    for box, text, link_chars in blocks:
        excess_link_chars[box] += link_chars - _MENU_LINK_SHARE * len(text)
        block_counts[box] += 1
    for box in reversed(boxes):
        if box not in low_trust_boxes:
            excess_link_chars[box.parent] += excess_link_chars[box]
            block_counts[box.parent] += block_counts[box]
    return {
        box
        for box in boxes
        if excess_link_chars[box] > 0
        and (block_counts[box] > 1 or box.element.tag == "div")
    }


def _sibling_group_key(box: Box) -> Hashable:
    """Equal for the parts of an interrupted article: sibling sections, or siblings with the same named start tag."""
    element = box.element
    return (
        (box.parent, id(element))
        if element.step != element.tag or element.tag == "section"
        else box
    )


def _is_post(box: Box) -> bool:
    return box.element.tag == "article" or not _POST_WORDS.isdisjoint(box.element.words)


def _is_header(box: Box) -> bool:
    return box.element.tag == "header" or "header" in box.element.words


def _score_propagation_factor(box: Box) -> float:
    tag = box.element.tag
    if tag == "section":
        return 0.75
    return (
        0.5
        if tag in _CONTAINERS or tag in ("ol", "ul") and box.element.step != tag
        else 1.0
    )


def _content_boost(box: Box) -> float:
    if box.element.tag == "article":
        return 3.0
    return (
        1.5 if box.element.tag == "main" or box.element.words & _ARTICLE_WORDS else 1.0
    )


def _ancestors(boxes: Iterable[Box]) -> set[Box]:
    """Return the given boxes and all their ancestors."""
    visited = set()
    for box in boxes:
        while box and box not in visited:
            visited.add(box)
            box = box.parent
    return visited


def _path(box: Box) -> str | None:
    """Return the path from the body to ``box``, or None for the body itself."""
    steps = []
    while box:
        steps.append(box.element.step)
        box = box.parent
    return " ".join(reversed(steps)) if len(steps) > 1 else None
