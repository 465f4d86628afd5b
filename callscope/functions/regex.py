"""Python-syntax screening patterns, run by Spark's Java regex engine with Python's meaning.

Rules are written as Python regular expressions on Unicode text: ``\\d``, ``\\s``,
``\\w`` and ``\\b`` are Unicode-aware, ``.`` excludes only a newline, and ``(?i)``
folds Unicode case. Java's classes differ at the edges (``(?U)\\s`` misses
U+001C..U+001F, ``\\w`` takes combining marks), so each shorthand class is
rewritten to an explicit class with Python's membership before the pattern
reaches ``rlike`` or ``regexp_replace``. The result is a literal, so Spark
compiles it once per task.
"""

from __future__ import annotations

# Unicode white space beyond Latin-1, as (first, last) code points.
_WIDE_SPACES = ((0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000))
# Characters Python's str.isspace() accepts (its \s): ASCII controls and the
# Unicode white space, U+001C..U+001F included.
PY_SPACE = r"\t\n\x0B\f\r\x1C-\x20\x85\xA0" + "".join(
    f"\\u{lo:04X}" if lo == hi else f"\\u{lo:04X}-\\u{hi:04X}" for lo, hi in _WIDE_SPACES
)
# Python's \w: letters, numbers and underscore.
PY_WORD = r"\p{L}\p{N}_"
# Python's \d: decimal digits of any script.
PY_DIGIT = r"\p{Nd}"

_WORD_AHEAD = f"(?=[{PY_WORD}])"
_WORD_BEHIND = f"(?<=[{PY_WORD}])"
_NO_WORD_AHEAD = f"(?![{PY_WORD}])"
_NO_WORD_BEHIND = f"(?<![{PY_WORD}])"
_BOUNDARY = f"(?:{_WORD_BEHIND}{_NO_WORD_AHEAD}|{_NO_WORD_BEHIND}{_WORD_AHEAD})"
_NOT_BOUNDARY = f"(?:{_WORD_BEHIND}{_WORD_AHEAD}|{_NO_WORD_BEHIND}{_NO_WORD_AHEAD})"

_OUTSIDE = {
    "d": PY_DIGIT,
    "D": f"[^{PY_DIGIT}]",
    "s": f"[{PY_SPACE}]",
    "S": f"[^{PY_SPACE}]",
    "w": f"[{PY_WORD}]",
    "W": f"[^{PY_WORD}]",
    "b": _BOUNDARY,
    "B": _NOT_BOUNDARY,
}
_INSIDE = {"d": PY_DIGIT, "s": PY_SPACE, "w": PY_WORD}


def java_pattern(pattern: str, ignore_case: bool = False) -> str:
    """Rewrite a Python pattern so Java's engine matches exactly what Python's would.

    ``ignore_case`` adds Unicode case folding, as ``re.IGNORECASE`` does; a
    leading inline ``(?i)`` is honoured the same way.
    """
    if pattern.startswith("(?i)"):
        pattern = pattern[4:]
        ignore_case = True
    out: list[str] = []
    i = 0
    in_class = False
    class_start = -1
    while i < len(pattern):
        c = pattern[i]
        if c == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            table = _INSIDE if in_class else _OUTSIDE
            if nxt in table:
                out.append(table[nxt])
            elif in_class and nxt in "DSW":
                raise ValueError(f"negated class \\{nxt} inside [...] is not supported: {pattern!r}")
            else:
                out.append(pattern[i : i + 2])
            i += 2
            continue
        if not in_class and c == "[":
            in_class = True
            class_start = i
            out.append(c)
            if pattern.startswith("^", i + 1):
                out.append("^")
                i += 1
                class_start = i
            i += 1
            continue
        if in_class and c == "]" and i != class_start + 1:
            in_class = False
        out.append(c)
        i += 1
    flags = "(?d" + ("iu" if ignore_case else "") + ")"
    return flags + "".join(out)
