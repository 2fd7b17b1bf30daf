"""A chat template whose marks cannot be forged by the texts inside."""

from __future__ import annotations

import re

START, STOP = "<|im_start|>", "<|im_end|>\n"
#: Strings that this or another common template gives a meaning: <|...|>, <s>, </s>, [INST], [/INST].
_CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string, escaped or not."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _escape_role(role: str) -> str:
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def _unescape_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def format_turn(role: str, text: str) -> tuple[str, int]:
    """The formatted turn, and where its text begins."""
    head = f"{START}{_escape_role(role)}\n"
    return f"{head}{escape(text)}{STOP}", len(head)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]
