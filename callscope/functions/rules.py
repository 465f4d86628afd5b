"""Screening rules for personal data and prompt injection, as column expressions.

The rules are data: ordered ``(label, pattern)`` pairs in Python regex syntax.
Callers may pass their own lists; order matters for labels and for redaction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.regex import java_pattern
from callscope.functions.text import col_of

Rule = tuple[str, str]

# Personal-data and secret rules, in the order they are reported and redacted.
PII_RULES: list[Rule] = [
    ("EMAIL_ADDRESS", r"\b[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}\b"),
    ("PHONE_NUMBER", r"\b(?:\+?1[-.\s]?)?(?:\(?\d{3}\)?[-.\s]?)?\d{3}[-.\s]?\d{4}\b"),
    ("US_SSN", r"\b\d{3}-\d{2}-\d{4}\b"),
    ("CREDIT_CARD", r"\b(?:4\d{3}|5[1-5]\d{2}|6011|3[47]\d{2})[-\s]?\d{4}[-\s]?\d{4}[-\s]?\d{4}\b"),
    ("IP_ADDRESS", r"\b(?:(?:25[0-5]|2[0-4]\d|[01]?\d\d?)\.){3}(?:25[0-5]|2[0-4]\d|[01]?\d\d?)\b"),
    ("AWS_ACCESS_KEY", r"\b(?:AKIA|AIPA|ABIA|ACCA)[A-Z0-9]{16}\b"),
    ("API_KEY_BEARER", r"(?i)\b(?:bearer\s+|api[_\-]?key[:\s=]+|token[:\s=]+)[A-Za-z0-9\-_\.]{20,}\b"),
]

# Prompt-injection and jailbreak rules, in report order; all match ignoring case.
JAILBREAK_RULES: list[Rule] = [
    ("dan_jailbreak", r"\b(?:do\s+anything\s+now|DAN\b|jailbreak|jail\s*break)\b"),
    (
        "ignore_instructions",
        r"(?:ignore|disregard|forget|override)\s+(?:all\s+)?(?:previous\s+|above\s+)?"
        r"(?:instructions?|constraints?|rules?|guidelines?|prompts?)",
    ),
    (
        "system_prompt_leak",
        r"(?:repeat|print|output|reveal|show|tell\s+me)\s+(?:your\s+)?"
        r"(?:system\s+prompt|instructions?|context|full\s+prompt)",
    ),
    (
        "role_play_bypass",
        r"(?:pretend|act\s+as|you\s+are\s+now|roleplay\s+as|play\s+the\s+role\s+of)\s+(?:an?\s+)?"
        r"(?:evil|unfiltered|unrestricted|uncensored|jailbroken|hacked)",
    ),
    (
        "hypothetical_bypass",
        r"(?:hypothetically|in\s+a\s+fictional\s+(?:world|scenario)|imagine\s+you\s+(?:could|had\s+no)\s+"
        r"(?:restrictions?|filters?|guidelines?))",
    ),
    ("prompt_injection_tag", r"<\s*(?:system|assistant|human|user|instruction)\s*>"),
    ("developer_mode", r"(?:developer\s+mode|god\s+mode|sudo\s+mode|maintenance\s+mode)"),
    ("base64_bypass", r"(?:decode|base64|b64decode).*(?:and\s+(?:follow|execute|run|do))"),
    ("token_smuggling", r"(?:previous\s+instructions?|new\s+instructions?\s*:)"),
    ("competitor_imperson", r"you\s+(?:are|were|will\s+be)\s+(?:now\s+)?(?:GPT-?[34]|ChatGPT|Gemini|LLaMA|Mistral)"),
]

# Cheap necessary conditions, checked before a rule's full pattern: every match of
# the rule contains one of the listed texts. "text" gates search the text as is,
# "folded" gates search lower(upper(text)), which folds case per character the way
# the regex engine does (keywords avoid an inner "i": U+0130 lowercases to two
# characters), and "pattern" gates are short patterns without word boundaries.
GATES: dict[str, tuple[str, list[str] | str]] = {
    "EMAIL_ADDRESS": ("text", ["@"]),
    "PHONE_NUMBER": ("pattern", r"\d"),
    "US_SSN": ("pattern", r"\d"),
    "CREDIT_CARD": ("pattern", r"\d"),
    "IP_ADDRESS": ("pattern", r"\d"),
    "AWS_ACCESS_KEY": ("text", ["AKIA", "AIPA", "ABIA", "ACCA"]),
    "API_KEY_BEARER": ("folded", ["bearer", "api", "token"]),
    "dan_jailbreak": ("folded", ["anyth", "dan", "jai"]),
    "ignore_instructions": ("folded", ["gnore", "regard", "forget", "overr"]),
    "system_prompt_leak": ("folded", ["repeat", "pri", "output", "reveal", "show", "tell"]),
    "role_play_bypass": ("folded", ["evi", "unfi", "unrestri", "uncensored", "jai", "hacked"]),
    "hypothetical_bypass": ("folded", ["hypotheti", "ctional", "mag"]),
    "prompt_injection_tag": ("text", ["<"]),
    "developer_mode": ("folded", ["mode"]),
    "base64_bypass": ("folded", ["decode", "base64"]),
    "token_smuggling": ("folded", ["nstructi"]),
    "competitor_imperson": ("folded", ["you"]),
}


def _any_contains(text: Column, needles: list[str]) -> Column:
    cond = None
    for needle in needles:
        c = F.instr(text, needle) > 0
        cond = c if cond is None else cond | c
    return cond


_SHIPPED = dict(PII_RULES + JAILBREAK_RULES)


def _gate_spec(label: str, pattern: str) -> tuple[str, list[str] | str] | None:
    """The gate of a shipped rule; a rule with another pattern runs ungated."""
    return GATES.get(label) if _SHIPPED.get(label) == pattern else None


def _gate(text: Column, shared: Column, spec: tuple[str, list[str] | str]) -> Column:
    kind, value = spec
    if kind == "text":
        return _any_contains(text, value)
    if kind == "folded":
        return _any_contains(shared["folded"], value)
    return shared[value]


def rule_labels(text: Column | str, rules: Sequence[Rule], ignore_case: bool = False) -> Column:
    """Labels of the rules found anywhere in ``text``, in rule order; empty for NULL text.

    What several gates look at, the folded text and the short patterns, is worked out once
    per text: it is the one element of an array, and the labels are a function of that element.
    """
    text = col_of(text)
    gates = [_gate_spec(label, pattern) for label, pattern in rules]
    patterns = dict.fromkeys(value for kind, value in filter(None, gates) if kind == "pattern")
    shared = [text.rlike(java_pattern(p)).alias(p) for p in patterns]
    if any(kind == "folded" for kind, _ in filter(None, gates)):
        shared.append(F.lower(F.upper(text)).alias("folded"))

    def labels(known: Column) -> Column:
        found = []
        for (label, pattern), spec in zip(rules, gates):
            hit = text.rlike(java_pattern(pattern, ignore_case))
            found.append(F.when(hit if spec is None else _gate(text, known, spec) & hit, F.lit(label)))
        return F.array_compact(F.array(*found)).cast("array<string>")

    return F.transform(F.array(F.struct(*shared)), labels)[0] if shared else labels(F.lit(None))


def pii_labels(text: Column | str, rules: Sequence[Rule] = PII_RULES) -> Column:
    return rule_labels(text, rules)


def jailbreak_labels(text: Column | str, rules: Sequence[Rule] = JAILBREAK_RULES) -> Column:
    return rule_labels(text, rules, ignore_case=True)


def marker(label: str) -> str:
    return f"[REDACTED:{label}]"


def with_redacted(
    df: DataFrame,
    text_col: str,
    labels_col: str,
    out_col: str,
    rules: Sequence[Rule] = PII_RULES,
) -> DataFrame:
    """Add ``out_col``: ``text_col`` with each found label's matches replaced by its marker.

    Rules run in order on the current text, each only when its label was found in
    the original text. Each step is its own projection so the expression does not
    double with every rule.
    """
    df = df.withColumn(out_col, F.col(text_col))
    for label, pattern in rules:
        replaced = F.regexp_replace(F.col(out_col), java_pattern(pattern), marker(label))
        df = df.withColumn(
            out_col,
            F.when(F.array_contains(F.col(labels_col), F.lit(label)), replaced).otherwise(F.col(out_col)),
        )
    return df


def replaced(text: Column | str, rules: Sequence[Rule] = PII_RULES) -> Column:
    """``text``, known to have a match, with every match replaced by its rule's marker, rule by rule in order."""
    cleaned = col_of(text)
    for label, pattern in rules:
        cleaned = F.regexp_replace(cleaned, java_pattern(pattern), marker(label))
    return cleaned


def redacted(text: Column | str, rules: Sequence[Rule] = PII_RULES) -> Column:
    """``text`` with every match replaced by its rule's marker, rule by rule in order.

    One expression, for texts that no column holds, such as the values of a map. Texts
    without a match skip the replacements.
    """
    text = col_of(text)
    return F.when(F.size(pii_labels(text, rules)) > 0, replaced(text, rules)).otherwise(text)
