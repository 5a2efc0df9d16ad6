"""Render and parse ChatML, escaping message text so it cannot inject turn markers."""

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

START, END = "<|im_start|>", "<|im_end|>"

_OPENER = re.compile(r"<(\\*\|)")
_ESCAPED_OPENER = re.compile(r"<\\(\\*\|)")
_TURN = re.compile(f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    """Escape the control token prefix ``<|`` by adding a backslash between its characters, even if already escaped."""
    return _OPENER.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED_OPENER.sub(r"<\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's header, body and footer. The role is percent-encoded so it cannot contain a newline."""
    return f"{START}{quote(role, safe='')}\n", escape(text), f"{END}\n"


def parse_turns(rendered: str) -> Iterator[tuple[str, str]]:
    """Parse rendered ChatML and yield each turn's original role and text."""
    offset = 0
    while offset < len(rendered):
        turn_match = _TURN.match(rendered, offset)
        if not turn_match:
            raise ValueError(f"no turn starts at character {offset}")
        yield unquote(turn_match[1]), unescape(turn_match[2])
        offset = turn_match.end()
