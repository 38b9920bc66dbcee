"""Extract the main text of web pages from the content slots of each host's template.

The template identifies static text, slots that only hold rotating notices or link lists, and slots
with unique content. Elements that a page marks up as menus, ads or comments are also removed, so
extraction still works for hosts with too few pages to infer a template.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from shoptally.llm.frames import save
from shoptally.llm.html_outline import Block, Element, Outline
from shoptally.llm.html_templates import infer_templates, with_host
from shoptally.llm.words import map_chunks

# A slot is stale if less than this fraction of its text is fresh (unique, non-link text).
_MIN_NON_TEMPLATE_SHARE = 0.3
# Weight of text in repeated records, such as comments, when scoring article candidates.
_RECORD_WEIGHT = 0.1
# Distance from the headline, in characters of other content, at which a slot's weight is halved.
_MAX_HEADLINE_DISTANCE = 600
# Maximum length of a comment's byline (author or date).
_BYLINE_CHARS = 80

_SUBHEADING_TAGS = ("h2", "h3")
_CONTAINER_TAGS = ("article", "div", "section")
_BYLINE_TAGS = ("address", "div", "header", "p")


def extract_main_text(
    pages_df: DataFrame, templates_df: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url`, `text` and `n_chars` for each input row (`page_id`, `url`, `html`).

    `text` is the article, including its headline. Character references are decoded, whitespace is
    collapsed within each block, and blocks are separated by a blank line. It is empty if `html` is
    null or the page has no article. Pages without a URL have no template. Ids are passed through.

    `templates_df` defaults to the result of `infer_templates` on `pages_df`.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        templates_by_host, texts = {}, []
        for row, host in enumerate(batch["host"].to_pylist()):
            if host not in templates_by_host:
                templates_by_host[host] = _Template(batch["classes"][row].as_py() or [])
            blocks = _extract_article(
                Outline(batch["html"][row].as_py()), templates_by_host[host]
            )
            texts.append("\n\n".join(block.text for block in blocks))
        lengths = [len(text) for text in texts]
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "n_chars": lengths,
        }

    templates_df = (
        save(infer_templates(pages_df)) if templates_df is None else templates_df
    )
    joined_df = with_host(pages_df).join(templates_df, "host", "left")
    return map_chunks(
        joined_df, extract_batch, "page_id long, url string, text string, n_chars long"
    )


class _Template:
    """A host's valid equivalence classes, indexed by token."""

    def __init__(self, classes: list[dict]) -> None:
        tokens = [
            (token, eq_class) for eq_class in classes for token in eq_class["tokens"]
        ]
        slots = [token for token, _ in tokens if token["chars"]]
        self.class_of = {
            token["token"]: eq_class["vector"] for token, eq_class in tokens
        }
        self.in_record = {
            token["token"] for token, eq_class in tokens if eq_class["is_record"]
        }
        self.fresh = {slot["token"]: slot["fresh"] for slot in slots}
        self.stale = {
            s["token"]
            for s in slots
            if s["fresh"] < _MIN_NON_TEMPLATE_SHARE * s["chars"]
        }

    def fixes(self, block: Block) -> bool:
        """Return whether the block is static text that always occurs with an enclosing element."""
        vector = self.class_of.get(block.token)
        ancestor_vectors = (
            self.class_of.get(element.token)
            for element in _iter_self_and_ancestors(block.element)
        )
        return vector is not None and vector in ancestor_vectors


def _extract_article(outline: Outline, template: _Template) -> list[Block]:
    boilerplate = _find_boilerplate_elements(outline)
    elements = [element for element in outline.elements if element not in boilerplate]
    root = _find_content_root(elements)
    blocks = [
        b for b in outline.blocks[root.first : root.end] if b.element not in boilerplate
    ]
    if not blocks:
        return []
    comment_tokens = _find_comment_tokens(elements, blocks)
    record_tokens = _find_record_slots(blocks, template) | comment_tokens
    body = _find_main_slot(blocks, template, record_tokens)
    if fallback_body := _find_dropped_body(blocks, template, comment_tokens, body):
        body = fallback_body
        template = _build_notice_template(blocks, template, fallback_body)
        record_tokens = comment_tokens
    first, end = _find_article_range(outline, elements, body)
    first = _find_headline_start(blocks, template, body, first)
    article_blocks = outline.blocks[max(first, root.first) : min(end, root.end)]
    content_blocks = [
        block for block in article_blocks if block.element not in boilerplate
    ]
    return _remove_boilerplate(content_blocks, body, template, record_tokens)


def _find_dropped_body(
    blocks: list[Block], template: _Template, comment_tokens: set[int], body: Element
) -> Element | None:
    """Return the template-free main slot if the template drops it and finds no other article."""
    remaining = [
        b
        for b in blocks
        if not (template.fixes(b) or b.element.token in template.stale)
    ]
    if any(_is_heading(block.element) for block in remaining):
        return None
    fallback_body = _find_main_slot(blocks, _Template([]), comment_tokens)

    def count_chars(candidates: list[Block], slot: Element) -> int:
        return sum(
            block.plain_chars
            for block in candidates
            if block.element.token == slot.token
        )

    avg_chars = template.fresh.get(body.token, 0) if count_chars(remaining, body) else 0
    retained_chars = max(
        count_chars(remaining, fallback_body), count_chars(remaining, body), avg_chars
    )
    return (
        fallback_body
        if retained_chars < _MIN_NON_TEMPLATE_SHARE * count_chars(blocks, fallback_body)
        else None
    )


def _build_notice_template(
    blocks: list[Block], template: _Template, body: Element
) -> _Template:
    """Build a template for duplicates of one article that drops only rotating notice slots."""
    notice_template = _Template([])
    static_slots = {block.element.token for block in blocks if template.fixes(block)}
    if body.token in static_slots:
        notice_template.stale = template.stale - static_slots
    return notice_template


def _remove_boilerplate(
    blocks: list[Block], body: Element, template: _Template, record_tokens: set[int]
) -> list[Block]:
    """Remove static text, rotating notices, link lists and trailing records from the article."""
    # If the body is also stale, the repeated text comes from article versions, not a template.
    is_versioned = body.token in template.stale and (
        template.fresh[body.token] > 0 or _find_enclosing_article(body) is not None
    )
    net_plain_chars = Counter()
    for block in blocks:
        net_plain_chars[block.element.container] += block.plain_chars - block.link_chars
    link_lists = {
        container
        for container, net_chars in net_plain_chars.most_common()[1:]
        if net_chars < 0
    }

    def is_content(block: Block) -> bool:
        slot = block.element
        container = block.element.container
        is_body_or_headline = (
            container.token == body.container.token or slot.name == "h1"
        )
        if is_versioned and is_body_or_headline:
            return True
        is_notice = slot.token in template.stale and not _is_heading(slot)
        in_link_list = container in link_lists and slot.name != "h1"
        is_trailing_record = (
            slot.token in record_tokens
            and slot.first >= body.end
            and not _is_heading(body)
        )
        return not (
            template.fixes(block)
            or is_notice
            or in_link_list
            or is_trailing_record
            and not is_body_or_headline
        )

    return list(filter(is_content, blocks))


def _find_boilerplate_elements(outline: Outline) -> set[Element]:
    """Return the elements marked as boilerplate, along with their descendants.

    The marking is ignored on elements that clearly wrap the article or its headline, and on forms
    that wrap most of the page, including other boilerplate.
    """
    char_offsets = [0, *accumulate(block.plain_chars for block in outline.blocks)]
    has_headline, has_boilerplate = set(), set()
    for element in reversed(outline.elements[1:]):
        if element.name in ("h1", "main") or element in has_headline:
            has_headline |= {element, element.parent.block}
        if element.furniture or element in has_boilerplate:
            has_boilerplate.add(element.parent.block)

    def is_content_wrapper(element: Element) -> bool:
        has_most_text = (
            2 * (char_offsets[element.end] - char_offsets[element.first])
            > char_offsets[-1]
        )
        is_nested_header = (
            element.name == "header" and element.parent.parent is not None
        )
        is_candidate = (
            has_most_text or is_nested_header or element.name in ("article", "main")
        )
        is_page_form = (
            has_most_text and element.name == "form" and element in has_boilerplate
        )
        return is_page_form or is_candidate and element in has_headline

    boilerplate = set()
    for element in outline.elements[1:]:
        if (
            element.parent.block in boilerplate
            or element.furniture
            and not is_content_wrapper(element)
        ):
            boilerplate.add(element)
    return boilerplate


def _find_content_root(elements: list[Element]) -> Element:
    """Return the <article> containing the only <h1>, falling back to <main>, then the page root."""
    headlines = [element for element in elements if element.name == "h1"]
    if len(headlines) == 1 and (article := _find_enclosing_article(headlines[0])):
        return article
    return next(
        (element for element in elements if element.name == "main"), elements[0]
    )


def _find_record_slots(blocks: list[Block], template: _Template) -> set[int]:
    """Return the slots in repeated records. Records with a subheading count as article sections."""
    section_tokens = {
        block.element.container.token
        for block in blocks
        if block.element.name in _SUBHEADING_TAGS
    }
    record_tokens = template.in_record - section_tokens
    return {
        block.element.token
        for block in blocks
        if block.element.container.token in record_tokens
    }


def _find_comment_tokens(elements: list[Element], blocks: list[Block]) -> set[int]:
    """Return the tokens in comment containers, detected from this page alone.

    Comment containers repeat, and each has a short byline with a separate token before or after its
    text. They follow the headline and some body text. Lists among paragraphs count as body text.
    """
    headline = next(
        (b.element for b in blocks if _is_heading(b.element)), blocks[0].element
    )
    following = (block.element for block in blocks if block.number >= headline.first)
    intro = next((element for element in following if not _is_heading(element)), None)
    if intro is None:
        return set()
    prose_containers = {
        intro.container,
        *(b.element.parent for b in blocks if b.element.name == "p"),
    }
    block_indices = [block.number for block in blocks]
    containers_by_token = defaultdict(list)
    for element in elements:
        if (
            element.name in _CONTAINER_TAGS
            or element.name == "li"
            and element.container not in prose_containers
        ):
            containers_by_token[element.token].append(element)

    def find_byline_token(container: Element, direction: int) -> int | None:
        first = bisect_left(block_indices, container.first)
        end = bisect_left(block_indices, container.end)
        if end - first < 2 or container.first < intro.end:
            return None
        line, text = (blocks[first], blocks[end - 1])[::direction]
        is_candidate = line.element is container or line.element.name in _BYLINE_TAGS
        looks_like_byline = (
            len(line.text) <= _BYLINE_CHARS and line.element.token != text.element.token
        )
        return (
            line.element.token
            if is_candidate and looks_like_byline and not _is_heading(text.element)
            else None
        )

    def have_consistent_bylines(containers: list[Element]) -> bool:
        bylines = (
            {find_byline_token(container, direction) for container in containers}
            for direction in (1, -1)
        )
        return any(len(tokens) == 1 and None not in tokens for tokens in bylines)

    comment_tokens = {
        token
        for token, containers in containers_by_token.items()
        if len(containers) > 1 and have_consistent_bylines(containers)
    }
    for element in elements[1:]:
        if element.parent.token in comment_tokens:
            comment_tokens.add(element.token)
    return comment_tokens


def _find_main_slot(
    blocks: list[Block], template: _Template, record_tokens: set[int]
) -> Element:
    """Return the last element of the top-scoring slot in the container with the most unique text.

    Scores use the template's per-page averages, so unusually short articles are still found.
    """
    slots = {}
    chars_by_slot = Counter()
    distances = {}
    chars_since_headline = None
    for block in blocks:
        slot = slots[block.element.token] = block.element
        n_chars = (
            0
            if template.fixes(block) or slot.token in template.stale
            else block.plain_chars
        )
        chars_by_slot[slot.token] += n_chars
        if slot.name == "h1":
            chars_since_headline = 0
        if chars_since_headline is not None:
            distances.setdefault(slot.token, chars_since_headline)
            chars_since_headline += n_chars

    slot_scores, container_scores = {}, Counter()
    for token, slot in slots.items():
        weight = _MAX_HEADLINE_DISTANCE / (
            _MAX_HEADLINE_DISTANCE + distances.get(token, _MAX_HEADLINE_DISTANCE)
        )
        weight *= _RECORD_WEIGHT if token in record_tokens else 1
        slot_scores[slot] = weight * template.fresh.get(token, chars_by_slot[token])
        container_scores[slot.container.token] += slot_scores[slot]
    return max(
        slot_scores,
        key=lambda s: (
            container_scores[s.container.token],
            not _is_heading(s),
            slot_scores[s],
        ),
    )


def _find_article_range(
    outline: Outline, elements: list[Element], body: Element
) -> tuple[int, int]:
    """Return the block range of the body's containers, expanded to any enclosing <article>.

    Unlabeled layout containers share a token regardless of their role, so only the top-scoring one
    is used, along with adjacent containers that continue its text.
    """

    def score_container(container: Element) -> tuple[bool, int]:
        blocks = outline.blocks[container.first : container.end]
        n_chars = sum(
            block.plain_chars for block in blocks if block.element.token == body.token
        )
        return (
            n_chars > 0 and any(block.element.name == "h1" for block in blocks),
            n_chars,
        )

    body_container = body.container
    containers = [
        element for element in elements if element.token == body_container.token
    ]
    is_layout = body_container.name in ("div", "td") and any(
        c.end - c.first > 1 for c in containers
    )
    if is_layout and not body_container.label:
        containers = _extend_main_container(
            outline, containers, max(containers, key=score_container), body
        )
    first, last = (
        _find_enclosing_article(container) or container
        for container in (containers[0], containers[-1])
    )
    return first.first, last.end


def _extend_main_container(
    outline: Outline, containers: list[Element], main: Element, body: Element
) -> list[Element]:
    """Return `main` and the adjacent containers that continue its text under the same headline.

    Stops at a container with a link-only line or a byline. A short trailing line without terminal
    punctuation is also excluded.
    """

    def get_layout_parent(container: Element) -> Element:
        parent = container.parent.block
        if container.name != "td":
            return parent
        return (
            parent.parent
            if (parent.first, parent.end) == (container.first, container.end)
            else container
        )

    headlines = [block.number for block in outline.blocks if block.element.name == "h1"]
    first = max((index for index in headlines if index < main.end), default=0)
    end = min(
        (index for index in headlines if index >= main.end), default=len(outline.blocks)
    )
    if first not in headlines and _is_heading(outline.blocks[main.first].element):
        first = main.first

    def is_continuation(container: Element) -> bool:
        blocks = outline.blocks[container.first : container.end]
        non_body_blocks = [
            block for block in blocks if block.element.token != body.token
        ]
        has_byline = any(
            b.element is container and len(b.text) <= _BYLINE_CHARS
            for b in non_body_blocks
        )
        is_prose = len(non_body_blocks) < len(blocks) and all(
            block.plain_chars for block in blocks
        )
        return first < container.end <= end and is_prose and not has_byline

    def is_fragment(container: Element) -> bool:
        text = outline.blocks[container.first].text
        return (
            container.end - container.first == 1
            and len(text) <= _BYLINE_CHARS
            and text[-1] not in ".!?"
        )

    siblings = [
        c
        for c in containers
        if c.end > c.first and get_layout_parent(c) is get_layout_parent(main)
    ]
    main_index = siblings.index(main)
    before = list(takewhile(is_continuation, reversed(siblings[:main_index])))
    after = list(takewhile(is_continuation, siblings[main_index + 1 :]))
    if after and is_fragment(after[-1]):
        after.pop()
    return [*reversed(before), main, *after]


def _find_headline_start(
    blocks: list[Block], template: _Template, body: Element, first: int
) -> int:
    """Return the headline's block index if it precedes `first`, otherwise `first`.

    The headline is the nearest <h1>, unless that is the site title: it is identical above every
    article, or a menu separates it from the article's own heading.
    """
    preceding = [block for block in blocks if block.number < first]
    boundary_blocks = blocks[max(len(preceding) - 1, 0) : len(preceding) + 1]
    headings = [block.number for block in boundary_blocks if _is_heading(block.element)]
    titles = [b for b in blocks if b.element.name == "h1" and b.number < body.end]
    if titles:
        title = titles[-1]
        n_links = sum(
            b.number > title.number and b.link_chars > b.plain_chars for b in preceding
        )
        is_static = template.fixes(title) and body.token not in template.stale
        if not (is_static or headings and n_links > 1):
            return min(first, title.number)
    return min([first, *headings])


def _find_enclosing_article(element: Element) -> Element | None:
    return next(
        (
            ancestor
            for ancestor in _iter_self_and_ancestors(element)
            if ancestor.name == "article"
        ),
        None,
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _is_heading(element: Element) -> bool:
    return element.name in ("h1", "h2", "h3", "h4", "h5", "h6")
