"""Spark SQL string builders for expressions applied to every column of a wide table.

Each ``Column`` operation makes about a dozen Py4J calls, which adds up to seconds over a few dozen
columns. An expression written as a SQL string needs only one.
"""

from collections.abc import Iterable, Sequence


def quoted(*names: str) -> str:
    """Format column names as comma-separated, backtick-quoted identifiers."""
    return ", ".join("`" + name.replace("`", "``") + "`" for name in names)


def number(value: float) -> str:
    """Format a finite number as a full-precision double literal."""
    return f"{float(value)!r}D"


def text(value: str) -> str:
    """Format a string as a hex-encoded literal to prevent SQL injection and escaping issues."""
    return f"string(X'{value.encode().hex()}')"


def balanced_sum(terms: Iterable[str]) -> str:
    """Build SQL that sums the terms as a balanced tree to limit expression depth."""
    terms = list(terms)
    if len(terms) < 2:
        return terms[0] if terms else "0"
    middle = len(terms) // 2
    return f"({balanced_sum(terms[:middle])} + {balanced_sum(terms[middle:])})"


def has_value(name: str, data_type: str = "double") -> str:
    """Build a predicate that a column is not null, NaN or infinite. It never evaluates to null."""
    not_null = f"{quoted(name)} IS NOT NULL"
    if data_type in ("float", "double"):
        return f"({not_null} AND abs({quoted(name)}) < double('Infinity'))"
    return f"({not_null})"


def finite_or_null(name: str) -> str:
    """Build SQL that casts a numeric column to double, replacing NaN and infinities with null."""
    value = f"double({quoted(name)})"
    return f"if(abs({value}) < double('Infinity'), {value}, NULL)"


def bin_code(name: str, splits: Sequence[float]) -> str:
    """Build SQL for a value's bin index as a double, or null if the value is not finite.

    The index is the number of distinct ``splits`` less than or equal to the value.
    """
    value = f"double({quoted(name)})"
    bounds = [*map(number, sorted(set(splits))), "double('Infinity')"]
    branches = " ".join(
        f"WHEN {value} < {bound} THEN {code}D" for code, bound in enumerate(bounds)
    )
    return f"CASE WHEN {value} = double('-Infinity') THEN NULL {branches} END"


def category_code(name: str, categories: Sequence[str]) -> str:
    """Build SQL for a value's zero-based index in ``categories`` as a double, or null if absent.

    A map lookup generates the same code at any size, whereas a CASE expression would exceed the
    JVM's method size limit for compilation.
    """
    entries = ", ".join(
        f"{text(category)}, {code}D" for code, category in enumerate(categories)
    )
    return f"CAST(map({entries}) AS map<string, double>)[{quoted(name)}]"
