"""Products on pages of unknown layout: elements that repeat under one parent, each with one price.

A per-page helper like the described layouts; class names play no part.
"""

from __future__ import annotations

import re

from mercurio.functions.html import Element, Text

PRICE = re.compile(r"(\d{1,3}([.,]\d{3})+|\d+)[.,]\d{2}(?![.,]?\d)", re.ASCII)


def price_value(text: str) -> float:
    """The first price in a text; its last separator is the decimal point."""
    digits = re.sub("[.,]", "", PRICE.search(text).group())
    return float(f"{digits[:-2]}.{digits[-2:]}")


def repeated_records(root: Element, nodes: list[Text]) -> list[tuple[str | None, float]]:
    """``(name, price)`` of each element of the largest group on the page.

    The name is the text at the position that differs most from element to element, as
    labels repeat and names don't.
    """
    texts = [(n, n.data.strip()) for n in nodes if n.kind == "text" and n.data.strip()]
    prices: dict[int, int] = {}
    for node, text in texts:
        if PRICE.search(text):
            for element in (node.parent, *node.parent.ancestors()):
                prices[id(element)] = prices.get(id(element), 0) + 1
    groups: dict[tuple, list[Element]] = {}
    for element in root.iter_elements():
        if prices.get(id(element)) == 1:
            groups.setdefault((id(element.parent), element.tag), []).append(element)
    group = max(groups.values(), key=len, default=[])
    if len(group) < 2:
        return []
    own: dict[int, list[str]] = {id(e): [] for e in group}
    for node, text in texts:
        holder = next((e for e in (node.parent, *node.parent.ancestors()) if id(e) in own), None)
        if holder is not None:
            own[id(holder)].append(text)
    found = [([t for t in own[id(e)] if not PRICE.search(t)], next(t for t in own[id(e)] if PRICE.search(t))) for e in group]
    places = range(max(len(others) for others, _ in found))
    place = max(places, key=lambda i: len({others[i] for others, _ in found if i < len(others)}), default=0)
    return [(others[place] if place < len(others) else None, price_value(price)) for others, price in found]
