"""Reference SQL definitions (DuckDB dialect) of each job's output, written against the raw tables.

Each `.sql` file sits next to the code it describes. The queries omit all scaling optimizations, so
analysts can use them to verify a number, and the tests validate every job against them. For
estimates and models, they define the ground truth that the result is evaluated against.
A file can read the results of other files by declaring them as dependencies in `-- uses:` lines.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)

# DuckDB divides in doubles, so the `half_even(a, b, digits)` macro rounds a / b exactly using integer arithmetic.
_HALF_EVEN_PATTERN = re.compile(r"half_even\(([^,]+), ([^,]+), (\d)\)")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _find_sql_files()


def build_query(name: str) -> str:
    """Build a single query for the named definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_find_sql_files()[cte_name].read_text('utf-8')})"
        for cte_name in _resolve_dependencies(name)
    )
    return _HALF_EVEN_PATTERN.sub(
        _expand_half_even_macro, f"WITH {ctes}\nSELECT * FROM {name}"
    )


def _resolve_dependencies(name: str) -> list[str]:
    uses_lines = _USES_PATTERN.findall(_find_sql_files()[name].read_text("utf-8"))
    dependencies = [
        dep
        for line in uses_lines
        for direct_dep in line.split(", ")
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def _expand_half_even_macro(call: re.Match) -> str:
    numerator = call[1]
    divisor = call[2]
    scale_factor = 10 ** int(call[3])
    int_numerator, int_divisor = (
        f"(abs({value})::DECIMAL(38,10) * 10000000000)::HUGEINT"
        for value in (numerator, divisor)
    )
    dividend = f"(2 * {scale_factor} * {int_numerator} + {int_divisor})"
    int_divisor = f"nullif({int_divisor}, 0)"
    quotient = f"{dividend} // (2 * {int_divisor}) - ({dividend} % (4 * {int_divisor}) = 2 * {int_divisor})::INT"
    return f"(sign({numerator}) * sign({divisor}) * ({quotient}) / {scale_factor})"
