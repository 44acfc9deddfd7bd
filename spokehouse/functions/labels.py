"""Expressions that derive report labels from numeric and string columns."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.names import text_literal


@dataclass(frozen=True)
class Bands:
    """Bins defined as ``(low, high, label)`` with inclusive bounds; the first match is used.

    ``high`` may be ``math.inf``. Unmatched values, including null, get the ``otherwise`` label.
    """

    ranges: tuple[tuple[float, float, str], ...]
    otherwise: str

    @property
    def labels(self) -> list[str]:
        """All distinct labels that :meth:`label` can return."""
        return list(
            dict.fromkeys([*(label for _, _, label in self.ranges), self.otherwise])
        )

    def label(self, value: str) -> Column:
        """Return the label of the first range containing ``value``."""
        # Avoiding null checks keeps the generated code small enough for the JVM to compile.
        value = f"coalesce({value}, {min(low for low, _, _ in self.ranges) - 1})"
        cases = []
        for low, high, label in self.ranges:
            upper_bound_clause = "" if math.isinf(high) else f" AND {value} <= {high}"
            cases.append(
                f"WHEN {value} >= {low}{upper_bound_clause} THEN {text_literal(label)}"
            )
        return F.expr(f"CASE {' '.join(cases)} ELSE {text_literal(self.otherwise)} END")


def sentence_case(text: str) -> Column:
    """Uppercase the first character and, unlike ``initcap``, leave the rest unchanged."""
    return F.expr(f"upper(substring({text}, 1, 1)) || substring({text}, 2)")
