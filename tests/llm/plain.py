"""Plain single-process versions of what the operators compute, for small rows."""

from __future__ import annotations

import re

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def blank_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def letter_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def shingles(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    words = blank_words(text)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label
