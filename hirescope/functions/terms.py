"""Expressions for skill matching and for word / word-pair grams."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.text import WORD_CLASS

# A token: a maximal run of two or more word characters.
TOKEN_PATTERN = WORD_CLASS + "{2,}"


def _is_word_char(ch: str) -> bool:
    return ch.isalnum() or ch == "_"


def _escape(term: str) -> str:
    """Escape a literal for a Java regex (backslash before non-alphanumerics)."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in term)


def term_pattern(term: str) -> str:
    """Boundary-aware pattern of one term.

    A term starting with a word character needs no word character before it;
    one starting with another character needs a word character before it.
    The end is judged the same way, so 'c++' only matches when a word
    character follows ('c++11').
    """
    before = f"(?<!{WORD_CLASS})" if _is_word_char(term[0]) else f"(?<={WORD_CLASS})"
    after = f"(?!{WORD_CLASS})" if _is_word_char(term[-1]) else f"(?={WORD_CLASS})"
    return before + _escape(term) + after


def _end(last: str, symmetric: bool) -> str:
    """What must follow a term whose last character is ``last``."""
    return f"(?!{WORD_CLASS})" if symmetric or _is_word_char(last) else f"(?={WORD_CLASS})"


def _render(node: dict, last: str, symmetric: bool) -> str:
    """Pattern of a prefix-tree node reached by character ``last``."""
    alternatives = [_escape(ch) + _render(child, ch, symmetric) for ch, child in sorted(node.items()) if ch]
    if "" in node:
        # A term ends here; longer terms are tried first.
        alternatives.append(_end(last, symmetric))
    if len(alternatives) == 1:
        return alternatives[0]
    return "(?:" + "|".join(alternatives) + ")"


def skills_pattern(terms: Iterable[str], symmetric: bool = False) -> str:
    """One pattern that reports every term occurrence, overlapping ones included.

    The terms are merged into a prefix tree, so at each position the regex
    engine follows one branch instead of trying every term.  The whole tree
    sits in a look-ahead, so every position is tested and a match does not
    hide a term starting inside it; at one position the longest term is
    reported, and :func:`terms_within` tells which others it stands for.
    Each term carries its own start and end conditions (see
    :func:`term_pattern`); with ``symmetric``, no term may touch a word
    character, so 'c++' is found in 'C++ developer'.
    """
    trees: dict[bool, dict] = {True: {}, False: {}}
    for term in set(terms):
        if not term:
            continue
        node = trees[symmetric or _is_word_char(term[0])]
        for ch in term:
            node = node.setdefault(ch, {})
        node[""] = {}
    branches = []
    for word_start, before in ((True, f"(?<!{WORD_CLASS})"), (False, f"(?<={WORD_CLASS})")):
        root = trees[word_start]
        if root:
            firsts = [_escape(ch) + _render(child, ch, symmetric) for ch, child in sorted(root.items())]
            branches.append(before + "(?:" + "|".join(firsts) + ")")
    return "(?=(" + "|".join(branches) + "))"


def terms_within(terms: Iterable[str], symmetric: bool = False) -> dict[str, list[str]]:
    """For each term, the terms found wherever it is found first: itself and those it begins with.

    A shorter term counts if its end condition holds inside the longer one, as
    for 'machine' in 'machine learning'.
    """
    known = set(terms) - {""}

    def ends(term: str, n: int) -> bool:
        return _is_word_char(term[n]) != (symmetric or _is_word_char(term[n - 1]))

    return {term: [term[:n] for n in range(1, len(term) + 1)
                   if term[:n] in known and (n == len(term) or ends(term, n))] for term in known}


def find_skills(text: Column, term_to_skill: Mapping[str, str], symmetric: bool = False) -> Column:
    """Sorted distinct skill names whose term occurs in the lower-cased text."""
    if not term_to_skill:
        return F.array().cast("array<string>")
    pattern = skills_pattern(term_to_skill, symmetric)
    lookup = F.create_map(*[x for term, found in sorted(terms_within(term_to_skill, symmetric).items())
                            for x in (F.lit(term), F.array(*[F.lit(term_to_skill[t]) for t in found]))])
    found = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 1))
    return F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda t: lookup[t]))))


def tokens(text: Column) -> Column:
    """Lower-cased tokens of the text, in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def grams(token_array: Column) -> Column:
    """The tokens followed by each pair of consecutive tokens joined by a space."""
    pairs = F.transform(
        F.slice(token_array, 2, 1 << 30),
        lambda t, i: F.concat(F.element_at(token_array, i + 1), F.lit(" "), t),
    )
    return F.concat(token_array, pairs)
