"""Infer a site's template from nested token equivalence classes and use it to extract article text."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from sensorloom.llm.html_page import CONTAINER_TAGS, HEADING_TAGS, Block, Element, Page

NO_CLASS = 0

_RECORD_ROOT_TAGS = ("article", "div", "li")
_MIN_RECORD_ELEMENTS = 3
# With fewer pages, articles may share a paragraph or have the same section count by chance.
_MIN_TEMPLATE_TEXT_PAGES = 8
# Score multiplier, applied once if a slot is within <article> or <main> and again if it follows the headline.
_SCORE_BONUS = 4
_LEAD_CHARS = 80
_MENU_LINK_SHARE = 0.7


def nest_classes(
    tokens: Iterable[int], class_by_token: Mapping[int, int]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(class, token order hash, parent class)`` for each equivalence class that is valid on a page.

    A class is valid if its tokens appear in the same order in every occurrence, and each occurrence is
    nested within a single gap between the tokens of every class that started before it.
    """
    sequence = [
        (token, class_by_token[token]) for token in tokens if token in class_by_token
    ]
    seen = defaultdict(list)
    for token, class_id in sequence:
        seen[class_id].append(token)
    orders = {class_id: seq[: len(set(seq))] for class_id, seq in seen.items()}
    orders = {
        class_id: seq
        for class_id, seq in orders.items()
        if seen[class_id] == seq * (len(seen[class_id]) // len(seq))
    }

    stack, remaining, parents = [NO_CLASS], {}, {}
    for _, class_id in sequence:
        if class_id not in orders:
            continue
        if not remaining.get(class_id):
            parents.setdefault(class_id, stack[-1])
            stack.append(class_id)
            remaining[class_id] = len(orders[class_id])
        while stack[-1] != class_id:
            del orders[stack.pop()]
        remaining[class_id] -= 1
        if not remaining[class_id]:
            stack.pop()
    return (
        (class_id, hash(tuple(order)), parents[class_id])
        for class_id, order in orders.items()
    )


def assign_slots(page: Page) -> dict[Element, Element]:
    """Map each element to its slot, the container its text belongs to.

    Sibling containers that hold only text are treated as paragraphs rather than slots.
    """
    slots = {}
    for element in page.elements:
        is_slot = element.name in CONTAINER_TAGS and (
            element.kin or not element.has_twins
        )
        slots[element] = element if is_slot else slots[element.parent]
    return slots


def _subtree_elements(page: Page, roots: Iterable[Element]) -> set[Element]:
    subtree = set(roots)
    subtree.update(element for element in page.elements if element.parent in subtree)
    return subtree


def _count_chars(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements in subtrees marked up as boilerplate (menus, ads, etc.), ignoring article wrappers."""
    chars = dict.fromkeys(page.elements, 0)
    for block in page.blocks:
        chars[block.element] += len(block.text) if block.element.name != "h1" else 0
    enclosing = {
        name: {element for element in page.elements if element.name == name}
        for name in ("main", "h1")
    }
    for element in reversed(page.elements[1:]):
        chars[element.parent] += chars[element]
        for ancestors in enclosing.values():
            if element in ancestors:
                ancestors.add(element.parent)
    wrappers = enclosing["main"] | {
        element
        for element in enclosing["h1"]
        if 2 * chars[element] > chars[page.elements[0]]
    }
    return _subtree_elements(
        page,
        (
            element
            for element in page.elements
            if element.is_furniture and element not in wrappers
        ),
    )


def _find_template_texts(texts: list[dict], elements: dict[int, dict]) -> list[dict]:
    """Return template texts: those in their own element's class, or in any element's class with enough support."""
    markup_classes = {element["class"] for element in elements.values()}
    return [
        text
        for text in texts
        if elements.get(text["element"], {}).get("class") == text["class"]
        or (
            text["class"] in markup_classes
            and text["support"] >= _MIN_TEMPLATE_TEXT_PAGES
        )
    ]


def _find_record_elements(
    elements: dict[int, dict], template_texts: list[dict]
) -> frozenset[int]:
    """Return the tokens of elements whose count varies and whose class has several elements or nested template text."""
    classes_with_text = {
        text[key] for text in template_texts for key in ("class", "parent")
    }
    class_sizes = Counter(element["class"] for element in elements.values())
    return frozenset(
        token
        for token, element in elements.items()
        if element["name"] in _RECORD_ROOT_TAGS and element["varies"]
        if element["class"] in classes_with_text
        or class_sizes[element["class"]] >= _MIN_RECORD_ELEMENTS
    )


def _count_non_template_chars(texts: list[dict], elements: dict[int, dict]) -> Counter:
    chars = Counter({token: element["chars"] for token, element in elements.items()})
    for text in texts:
        chars[text["element"]] -= text["chars"]
    return chars


class Template(NamedTuple):
    """The structure and text shared by a site's pages. Empty if the site has too few pages to infer a template.

    ``wording`` holds static texts and containers that rotate through a few texts, such as ads. ``records`` holds
    list items, such as comments. ``columns`` holds similar siblings whose count never varies, so each has a
    distinct role. ``slot_chars`` is the mean length of each container's variable text.
    """

    wording: frozenset[int] = frozenset()
    records: frozenset[int] = frozenset()
    columns: frozenset[int] = frozenset()
    slot_chars: Mapping[int, float] = {}

    @classmethod
    def deduce(cls, tokens: list[dict]) -> "Template":
        """Infer a template from a site's frequent tokens, each with a ``class`` and, if that is valid, a ``parent``."""
        elements = {
            token["token"]: token
            for token in tokens
            if token["name"] and token["parent"] is not None
        }
        texts = [token for token in tokens if not token["name"]]
        template_texts = _find_template_texts(texts, elements)
        variable_chars = _count_non_template_chars(template_texts, elements)
        rare_chars = _count_non_template_chars(texts, elements)
        static_tokens = {text["token"] for text in template_texts}
        columns = set()
        slot_chars = Counter()
        for token, element in elements.items():
            if (
                element["name"] in CONTAINER_TAGS
                and 2 * rare_chars[token] < element["chars"]
            ):
                static_tokens.add(token)
            if (
                element["occurrences"] > element["support"] >= _MIN_TEMPLATE_TEXT_PAGES
                and not element["varies"]
            ):
                columns.add(token)
            if slot := elements.get(element["slot"]):
                slot_chars[slot["token"]] += variable_chars[token] / slot["occurrences"]
        return cls(
            frozenset(static_tokens),
            _find_record_elements(elements, template_texts),
            frozenset(columns),
            slot_chars,
        )

    def to_json(self) -> str:
        """Serialise the template to JSON for storage in a string column."""
        return json.dumps(
            [sorted(field) for field in (*self[:-1], self.slot_chars.items())]
        )

    @classmethod
    def from_json(cls, json_str: str | None) -> "Template":
        """Deserialise the output of ``to_json``. Return an empty template for null input."""
        if json_str is None:
            return cls()
        *token_sets, slot_chars = json.loads(json_str)
        return cls(*map(frozenset, token_sets), dict(slot_chars))

    def article(self, page: Page) -> str:
        """Extract the non-template text blocks of the page's highest-scoring slot, one per line."""
        slots = assign_slots(page)
        boilerplate = _find_boilerplate(page)
        main_slot = self._main_slot(page, slots, boilerplate)
        scope = self._widen(page, main_slot)
        record_tokens = self.records - {
            element.token for element in _self_and_ancestors(main_slot)
        }
        records = _subtree_elements(
            page, (element for element in scope if element.token in record_tokens)
        )
        excluded = boilerplate | records | self._menus(page, main_slot, slots)
        blocks = [
            block
            for block in page.blocks
            if block.element in scope and block.element not in excluded
        ]

        # If a site's pages are duplicates of one article, avoid stripping that article as template text.
        variable_blocks = [block for block in blocks if not self._writes(block)]
        if _count_chars(blocks) - _count_chars(variable_blocks) <= max(
            _count_chars(variable_blocks), self.slot_chars.get(main_slot.token, 0) / 2
        ):
            blocks = variable_blocks
        selected_ids = {
            id(block) for block in (*blocks, *self._headline(page, scope, boilerplate))
        }
        return "\n".join(
            block.text for block in page.blocks if id(block) in selected_ids
        )

    def _writes(self, block: Block) -> bool:
        return block.token in self.wording or block.element.token in self.wording

    def _main_slot(
        self, page: Page, slots: dict[Element, Element], boilerplate: set[Element]
    ) -> Element:
        """Return the slot that scores highest for variable, non-link text on this page and across the site."""
        content_chars = {slot: 0 for slot in slots.values() if slot not in boilerplate}
        lead_slot, after_headline = None, False
        for block in page.blocks:
            if block.element in boilerplate:
                continue
            slot, chars = slots[block.element], len(block.text) - block.link_chars
            if self._writes(block):
                # Template text only breaks ties between slots with no other content.
                content_chars[slot] += chars / 1000
                continue
            content_chars[slot] += chars
            if block.element.name == "h1":
                lead_slot, after_headline = slot, True
            elif after_headline and (slot is lead_slot or chars >= _LEAD_CHARS):
                lead_slot, after_headline = slot, False
        article_elements = _subtree_elements(
            page, (slot for slot in content_chars if slot.name in ("article", "main"))
        )

        def score_slot(slot: Element) -> float:
            chars = content_chars[slot] + self.slot_chars.get(
                slot.token, content_chars[slot]
            )
            return chars * _SCORE_BONUS ** (
                (slot in article_elements) + (slot is lead_slot)
            )

        return max(content_chars, key=score_slot)

    def _widen(self, page: Page, main_slot: Element) -> set[Element]:
        """Expand the main slot to its enclosing article, or else to similar sections and their sibling paragraphs."""
        for element in _self_and_ancestors(main_slot):
            if element.name == "article":
                return _subtree_elements(page, [element])
        is_section = main_slot.name == "section"
        roots = {main_slot} | {
            element
            for element in page.elements
            if (
                element.token == main_slot.token and main_slot.token not in self.columns
            )
            or (
                is_section
                and element.signature == main_slot.signature
                and element.parent is main_slot.parent
            )
        }
        while len(parents := {root.parent for root in roots}) > 1:
            roots = parents
        (parent,) = parents
        if parent and parent.parent:
            roots |= {
                child
                for child in page.elements
                if child.parent is parent and child.name not in CONTAINER_TAGS
            }
        return _subtree_elements(page, roots)

    @staticmethod
    def _menus(
        page: Page, main_slot: Element, slots: dict[Element, Element]
    ) -> set[Element]:
        """Return elements whose token has a high link density, except the main slot's paragraphs and headings."""
        link_excess = Counter()
        for block in page.blocks:
            link_excess[
                block.element.token
            ] += block.link_chars - _MENU_LINK_SHARE * len(block.text)
        link_heavy = {
            block.element
            for block in page.blocks
            if link_excess[block.element.token] > 0
        }
        content = (
            el
            for el in link_heavy
            if slots[el] is main_slot
            and (el.signature == "p" or el.name in HEADING_TAGS)
        )
        return link_heavy - set(content)

    def _headline(
        self, page: Page, scope: set[Element], boilerplate: set[Element]
    ) -> list[Block]:
        """Return the first ``h1`` block in the article, including its header.

        Fall back to the last variable ``h1`` block, which must appear in the page title if there is one.
        """
        headings = [block for block in page.blocks if block.element.name == "h1"]
        in_scope = [block for block in headings if block.element in scope]
        fallbacks = (
            block
            for block in headings
            if block.element not in boilerplate and block.token not in self.wording
        )
        return (
            in_scope[:1]
            or [
                block
                for block in fallbacks
                if block.text in page.title or not page.title
            ][-1:]
        )
