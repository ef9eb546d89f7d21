"""Ratio, growth and flag expressions with the null and zero handling the features require."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass


def nonzero(value: str) -> str:
    """Guard against division by zero: zero becomes 1 and null stays null."""
    return f"if({value} = 0, 1, {value})"


def nonzero_nonnull(value: str) -> str:
    """Like ``nonzero``, but also replace null with 1."""
    return f"coalesce(nullif({value}, 0), 1)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, because decimal division would lose precision."""
    return f"(double({numerator}) / double({denominator}))"


def ratio_preserving_comparison(numerator: str, denominator: str) -> str:
    """Divide two amounts, preserving whether the exact ratio is above, below or equal to 1.

    If unequal amounts give a quotient that rounds to 1, adjust it by machine epsilon.
    """
    quotient = ratio(numerator, denominator)
    direction = f"signum({numerator} - {denominator}) * signum({denominator})"
    return f"if({quotient} = 1, 1 + {direction} * {2.0**-52!r}D, {quotient})"


def ratio_exceeds_percent(numerator: str, denominator: str, percent: int) -> str:
    """Compare a ratio to ``percent`` by cross-multiplying, so exactly 80% never exceeds 80%."""
    scaled = f"100 * {numerator}"
    threshold = f"{percent} * {denominator}"
    return f"if({denominator} > 0, {scaled} > {threshold}, {scaled} < {threshold})"


def growth(current: str, previous: str) -> str:
    """Return the relative change, or null if either value is null."""
    return ratio(f"{current} - {previous}", nonzero(previous))


def flag(condition: str) -> str:
    """Return 1 if the condition is true, 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def greatest_or_null(left: str, right: str) -> str:
    """Return the greater value, or null if either is null; ``greatest`` alone skips nulls."""
    return f"if({left} IS NULL OR {right} IS NULL, NULL, greatest({left}, {right}))"


def signed_log(value: str) -> str:
    """Apply a signed log1p transform, which is also defined for zero and negative values."""
    return f"(signum({value}) * log1p(abs(double({value}))))"


def cast_to_money(amount: str) -> str:
    """Cast a summed amount to the published decimal type."""
    return f"CAST({amount} AS decimal(28,2))"


def sum_money(amount: str) -> str:
    """Sum amounts, returning 0 instead of null when there are no values."""
    return cast_to_money(f"coalesce(sum({amount}), 0)")


@dataclass(frozen=True)
class Rules:
    """Calculation conventions that vary by lender; the defaults produce the published figures.

    divisor: guards every divisor that comes from the data.
    growth: computes the growth of a value relative to an earlier one.
    growth_factor: multiply the average loan-to-value growth by the number of holding months
        plus two, as the published figure does. False gives the true average.
    """

    divisor: Callable[[str], str] = nonzero
    growth: Callable[[str, str], str] = growth
    growth_factor: bool = True

    def written_out(self) -> dict[str, str | bool]:
        """Serialise the rules as SQL templates for storage and comparison."""
        return {
            "divisor": self.divisor("{0}"),
            "growth": self.growth("{0}", "{1}"),
            "growth_factor": self.growth_factor,
        }

    @classmethod
    def from_written(cls, config: Mapping) -> Rules:
        return cls(
            config["divisor"].format, config["growth"].format, config["growth_factor"]
        )

    @property
    def tag(self) -> str:
        """A short hash of the rules, used to identify outputs that are only valid under them."""
        return hashlib.sha256(repr(self.written_out()).encode()).hexdigest()[:8]


PUBLISHED_RULES = Rules()
REVISED_RULES = Rules(divisor=nonzero_nonnull, growth_factor=False)
NAMED_RULES = {
    "published": PUBLISHED_RULES,
    "true-growth": Rules(growth_factor=False),
    "null-as-one": Rules(divisor=nonzero_nonnull),
    "revised": REVISED_RULES,
}
