"""A declarative chat template defining turn markers, loss masking and role transitions."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

START_STATE = "start"

# Transition table: state -> {allowed role: next state}.
STANDARD_TRANSITIONS = {
    START_STATE: {"system": "briefed", "user": "asked"},
    "briefed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "informed"},
    "informed": {"assistant": "answered", "tool": "informed"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, the role, a newline, the text, ``turn_end`` and a newline.

    Turn markers and ``reserved`` strings inside a role or text are replaced with ``escape`` and a
    numeric code, and ``escape`` itself is doubled. This prevents turn injection and is always
    reversible.

    Each role always transitions to the same state, even when its turn is out of order. An unknown
    role resets the state machine. The state therefore depends only on the last role, so a long
    conversation can be validated in independent slices.
    """

    turn_start: str = "<turn>"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>")
    escape: str = "\\"
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=STANDARD_TRANSITIONS.copy
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        if len(self.escape) != 1 or re.match(r"[\w;\n]", self.escape):
            raise ValueError("The escape must be one symbol other than a semicolon.")
        if any(
            self.escape in token or not re.match(r"[^\w;]", token)
            for token in self._controls
        ):
            raise ValueError(
                "A control string must start with a symbol and lack the escape."
            )
        if any(
            self.turn_end.endswith(self.turn_end[:n])
            for n in range(1, len(self.turn_end))
        ):
            raise ValueError("The end marker must not overlap itself.")
        edges = [
            edge for allowed in self.transitions.values() for edge in allowed.items()
        ]
        if any(self.state_after(role) != state for role, state in edges):
            raise ValueError("Each role must always lead to the same state.")

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.reserved)

    @cached_property
    def _states(self) -> dict[str, str]:
        return {
            role: state
            for allowed in self.transitions.values()
            for role, state in allowed.items()
        }

    @cached_property
    def _codes(self) -> dict[str, str]:
        control_codes = {
            token: f"{self.escape}{i};" for i, token in enumerate(self._controls)
        }
        return {self.escape: 2 * self.escape, **control_codes}

    @cached_property
    def _originals(self) -> dict[str, str]:
        return {
            f"{self.escape}n": "\n",
            **{code: token for token, code in self._codes.items()},
        }

    @cached_property
    def _escapable(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._codes)))

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._originals)))

    def allows(self, state: str, role: str) -> bool:
        return role in self.transitions.get(state, ())

    def state_after(self, role: str | None) -> str:
        return self._states.get(role, START_STATE)

    def escaped(self, text: str) -> str:
        return self._escapable.sub(lambda match: self._codes[match[0]], text)

    def unescaped(self, text: str) -> str:
        return self._escaped.sub(lambda match: self._originals[match[0]], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Format one turn as ``(text, loss)`` segments, where ``loss`` marks text to train on."""
        is_loss_role = role in self.loss_roles
        escaped_role = self.escaped(role).replace("\n", f"{self.escape}n")
        return [
            (f"{self.turn_start}{escaped_role}\n", False),
            (self.escaped(text), is_loss_role),
            (f"{self.turn_end}\n", is_loss_role and self.loss_on_turn_end),
        ]

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation into its original ``(role, text)`` pairs."""
        for turn in formatted.split(f"{self.turn_end}\n")[:-1]:
            role, _, text = turn.removeprefix(self.turn_start).partition("\n")
            yield self.unescaped(role), self.unescaped(text)
