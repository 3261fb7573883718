r"""Chat template renderer and parser, with round-trip validation of the rendered output.

    conversation = { turn }
    turn         = "### " role ": " text "</turn>" LF
    role         = "System" | "User" | "Assistant" | "Tool" | "[" text "]"

Within text, a backslash escapes a following control string or backslash. Any other backslash
is literal, so most code and paths need no escaping.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

OPEN, CLOSE = "### ", "</turn>"
ROLE_NAMES = {
    "system": "System",
    "user": "User",
    "assistant": "Assistant",
    "tool": "Tool",
}

_ROLES = {name: role for role, name in ROLE_NAMES.items()}
_ROLE_NAME_PATTERN = re.compile("|".join(_ROLES))
_TEXT_CONTROLS = f"{re.escape(OPEN)}|{re.escape(CLOSE)}"
_ROLE_CONTROLS = rf"{_TEXT_CONTROLS}|\]"
_UNESCAPED, _CONTROLS_ESCAPED, _ALL_ESCAPED = range(3)


class ChatSyntaxError(ValueError):
    """Raised when text does not match the chat template."""


class Turn(NamedTuple):
    """A parsed turn. `start` and `end` are the offsets of its escaped text in the rendered string."""

    role: str
    text: str
    start: int
    end: int


def render(turns: Sequence[tuple[str, str]]) -> tuple[str, list[Turn]]:
    """Render (role, text) pairs as a string that round-trips exactly, and return it with the parsed turns.

    Each turn is first rendered unescaped. If it fails the round trip, its control strings are escaped.
    If it still fails, its backslashes are escaped too, which removes all ambiguity.
    """
    escape_levels = [_UNESCAPED] * len(turns)
    while max(escape_levels, default=0) <= _ALL_ESCAPED:
        rendered_turns = [
            _write_turn(*turn, level) for turn, level in zip(turns, escape_levels)
        ]
        rendered = "".join(rendered_turns)
        position = 0
        parsed_turns = []
        for i, expected in enumerate(turns):
            stop = position + len(rendered_turns[i])
            if turn := _read_matching_turn(rendered, position, stop, expected):
                parsed_turns.append(turn)
            else:
                escape_levels[i] += 1
            position = stop
        if len(parsed_turns) == len(turns):
            return rendered, parsed_turns
    raise ChatSyntaxError("a turn does not parse back even when fully escaped")


def parse(rendered: str) -> list[Turn]:
    """Parse the turns from left to right, without backtracking."""
    turns, position = [], 0
    while position < len(rendered):
        turn, position = _read_turn(rendered, position)
        turns.append(turn)
    return turns


def unescape(text: str) -> str:
    """Remove template escaping from a rendered turn's text."""
    return re.sub(rf"\\(\\|{_TEXT_CONTROLS})", r"\1", text)


def _write_turn(role: str, text: str, level: int) -> str:
    role_name = ROLE_NAMES.get(role) or f"[{_escape(role, _ROLE_CONTROLS, level)}]"
    return f"{OPEN}{role_name}: {_escape(text, _TEXT_CONTROLS, level)}{CLOSE}\n"


def _escape(text: str, control_pattern: str, level: int) -> str:
    if level == _UNESCAPED:
        return text
    return re.sub(
        control_pattern if level == _CONTROLS_ESCAPED else rf"\\|{control_pattern}",
        r"\\\g<0>",
        text,
    )


def _read_matching_turn(
    rendered: str, position: int, stop: int, expected: tuple[str, str]
) -> Turn | None:
    """Return the turn at `position` if it matches `expected` and ends at `stop`, otherwise None."""
    try:
        turn, next_position = _read_turn(rendered, position)
    except ChatSyntaxError:
        return None
    return turn if (turn.role, turn.text, next_position) == (*expected, stop) else None


def _read_turn(rendered: str, position: int) -> tuple[Turn, int]:
    position = _expect(rendered, position, OPEN)
    if role_match := _ROLE_NAME_PATTERN.match(rendered, position):
        role = _ROLES[role_match[0]]
        position = role_match.end()
    else:
        role, position = _read_text(
            rendered, _expect(rendered, position, "["), _ROLE_CONTROLS
        )
        position = _expect(rendered, position, "]")
    start = _expect(rendered, position, ": ")
    text, end = _read_text(rendered, start, _TEXT_CONTROLS)
    return Turn(role, text, start, end), _expect(rendered, end, f"{CLOSE}\n")


def _read_text(rendered: str, position: int, control_pattern: str) -> tuple[str, int]:
    """Read up to the first unescaped control string, returning the unescaped text and the control string's offset."""
    parts = []
    for token in re.compile(rf"\\(\\|{control_pattern})|{control_pattern}").finditer(
        rendered, position
    ):
        parts.append(rendered[position : token.start()])
        if token[1] is None:
            return "".join(parts), token.start()
        parts.append(token[1])
        position = token.end()
    raise ChatSyntaxError(f"the text at {position} never ends")


def _expect(rendered: str, position: int, delimiter: str) -> int:
    if not rendered.startswith(delimiter, position):
        raise ChatSyntaxError(f"expected {delimiter!r} at {position}")
    return position + len(delimiter)
