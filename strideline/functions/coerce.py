"""Coerce JSON values to declared column types.

Each coerced column comes with a problem column: NULL when the value fits,
``malformed`` when the JSON value is not of the expected kind, and
``out_of_range`` when a number does not fit its column after rounding.
Numbers round half away from zero to the column's scale (``1800.5`` seconds
is stored as 1801), which is Spark's ``round`` on decimals.

Numeric columns of one type share one expression over an array of their
values. Written out for every key, the generated code would outgrow the size
that the JVM compiles, and typing would run interpreted. Text and timestamps
are laid out as three projections (look up and inspect, check, pick), each
referring to the previous one's columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

MALFORMED = "malformed"
OUT_OF_RANGE = "out_of_range"
TOO_LONG = "too_long"

_WIDE = "decimal(38,18)"
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

#: Local start times must have exactly this shape.
LOCAL_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


@dataclass(frozen=True)
class Field:
    """One JSON path mapped to one typed column.

    ``kind`` is ``int``, ``bigint``, ``decimal``, ``double``, ``timestamp`` or
    ``text``. ``default`` replaces a missing key (an explicit JSON null stays
    NULL); ``None`` means a missing key is NULL too.
    """

    path: str
    column: str
    kind: str
    default: object = None
    precision: int = 0
    scale: int = 0

    @property
    def dtype(self) -> str:
        return {
            "int": "int",
            "bigint": "bigint",
            "decimal": f"decimal({self.precision},{self.scale})",
            "double": "double",
            "timestamp": "timestamp_ntz",
            "text": "string",
        }[self.kind]


def int_field(path, column, default=None):
    return Field(path, column, "int", default)


def bigint_field(path, column, default=None):
    return Field(path, column, "bigint", default)


def decimal_field(path, column, precision, scale, default=None):
    return Field(path, column, "decimal", default, precision, scale)


def double_field(path, column, default=None):
    return Field(path, column, "double", default)


def timestamp_field(path, column):
    return Field(path, column, "timestamp")


def text_field(path, column, default=None):
    return Field(path, column, "text", default)


def problem_column(f: Field) -> str:
    return f"{f.column}__problem"


def _range(f: Field) -> tuple[int, int] | None:
    if f.kind == "int":
        return -(2**31), 2**31 - 1
    if f.kind == "bigint":
        return -(2**63), 2**63 - 1
    if f.kind == "decimal":
        limit = 10 ** (f.precision - f.scale)
        return -limit, limit
    return None


def _q(name: str) -> str:
    return f"`{name}`"


def _read(f: Field, var: str) -> str:
    """SQL that reads the variant ``var`` widely: as exact decimal at the column's scale, double or text."""
    if f.kind in ("int", "bigint", "decimal"):
        return f"round(try_variant_get({var}, '$', '{_WIDE}'), {f.scale})"
    return f"try_variant_get({var}, '$', '{'double' if f.kind == 'double' else 'string'}')"


def _problem(f: Field, schema: str, value: str) -> str:
    """SQL for why a present value of JSON type ``schema``, read as ``value``, cannot be stored; NULL if it can."""
    types = ", ".join(f"'{t}'" for t in _NUMBER_TYPES)
    is_number = f"({schema} IN ({types}) OR startswith({schema}, 'DECIMAL'))"
    if f.kind in ("int", "bigint", "decimal"):
        lo, hi = _range(f)
        outside = f"{value} <= {lo} OR {value} >= {hi}" if f.kind == "decimal" else f"{value} < {lo} OR {value} > {hi}"
        return f"CASE WHEN NOT {is_number} THEN '{MALFORMED}' WHEN {value} IS NULL OR {outside} THEN '{OUT_OF_RANGE}' END"
    if f.kind == "double":
        return (
            f"CASE WHEN NOT {is_number} THEN '{MALFORMED}' "
            f"WHEN {value} IS NULL OR abs({value}) = double('inf') THEN '{OUT_OF_RANGE}' END"
        )
    if f.kind == "timestamp":
        pattern = LOCAL_TIMESTAMP_PATTERN.replace("\\", "\\\\")
        good = f"({schema} = 'STRING' AND {value} RLIKE '{pattern}' AND try_cast({value} AS timestamp_ntz) IS NOT NULL)"
        return f"CASE WHEN {schema} = 'STRING' AND {value} = '' THEN NULL WHEN NOT {good} THEN '{MALFORMED}' END"
    return "CAST(NULL AS string)"


def _alike(fields: Sequence[Field]) -> list[list[Field]]:
    """The fields grouped by column type."""
    groups: dict[tuple, list[Field]] = {}
    for f in fields:
        groups.setdefault((f.kind, f.precision, f.scale), []).append(f)
    return list(groups.values())


def _typed_numbers(source: str, same: Sequence[Field]) -> str:
    """SQL for an array with ``missing``, ``problem`` and ``value`` of each of several numeric fields of one type."""
    values = ", ".join(f"try_variant_get({_q(source)}, '$.{f.path}', 'variant')" for f in same)
    looked = f"x IS NULL AS missing, x IS NULL OR is_variant_null(x) AS absent, schema_of_variant(x) AS found, {_read(same[0], 'x')} AS number"
    problem = f"CASE WHEN NOT x.absent THEN {_problem(same[0], 'x.found', 'x.number')} END"
    value = f"CASE WHEN NOT x.absent AND x.problem IS NULL THEN CAST(x.number AS {same[0].dtype}) END"
    out = f"transform(array({values}), x -> struct({looked}))"
    out = f"transform({out}, x -> struct(x.missing, x.absent, x.number, {problem} AS problem))"
    return f"transform({out}, x -> struct(x.missing, x.problem, {value} AS value))"


def any_problem_sql(source: str, fields: Sequence[Field]) -> str:
    """SQL that is true when the JSON object ``source`` holds a value that its field's column cannot store.

    For callers that need only the verdict: fields of one type share one check
    over an array of their values, so the expression stays small.
    """
    checks = []
    for same in _alike([f for f in fields if f.kind != "text"]):
        values = ", ".join(f"try_variant_get({source}, '$.{f.path}', 'variant')" for f in same)
        problem = _problem(same[0], "schema_of_variant(x)", _read(same[0], "x"))
        checks.append(f"exists(array({values}), x -> x IS NOT NULL AND NOT is_variant_null(x) AND {problem} IS NOT NULL)")
    return f"({' OR '.join(checks)})"


def with_typed_fields(df: DataFrame, source: str, fields: Sequence[Field]) -> DataFrame:
    """Add a typed column and a problem column for every field of the JSON object in variant ``source``.

    The expressions are written as SQL text, so a payload kind with many keys
    costs three calls into the JVM rather than hundreds.
    """
    numeric = _alike([f for f in fields if f.kind not in ("text", "timestamp")])
    typed = {f.column: f"__numbers_{g}[{i}]" for g, same in enumerate(numeric) for i, f in enumerate(same)}
    every, fields = fields, [f for f in fields if f.column not in typed]
    v = {f.column: f"__v_{f.column}" for f in fields}
    t = {f.column: f"__t_{f.column}" for f in fields}
    n = {f.column: f"__n_{f.column}" for f in fields}
    # Look up each key and inspect it: its JSON type, and the value read
    # widely (exact decimal, double or text).
    looked = [f"{_typed_numbers(source, same)} AS __numbers_{g}" for g, same in enumerate(numeric)]
    for f in fields:
        var = f"try_variant_get({_q(source)}, '$.{f.path}', 'variant')"
        looked.append(f"{var} AS {_q(v[f.column])}")
        looked.append(f"schema_of_variant({var}) AS {_q(t[f.column])}")
        looked.append(f"{_read(f, var)} AS {_q(n[f.column])}")
    df = df.selectExpr("*", *looked)
    # Check why a present value cannot be stored.
    checked = [f"{typed[f.column]}.problem AS {_q(problem_column(f))}" for same in numeric for f in same]
    for f in fields:
        var, sch, num = _q(v[f.column]), _q(t[f.column]), _q(n[f.column])
        problem = _problem(f, sch, num)
        absent = f"({var} IS NULL OR is_variant_null({var}))"
        checked.append(f"CASE WHEN {absent} THEN CAST(NULL AS string) ELSE {problem} END AS {_q(problem_column(f))}")
    df = df.selectExpr("*", *checked)
    # Pick the stored value, and keep only the caller's columns plus the new ones.
    internal = {*v.values(), *t.values(), *n.values(), *[f"__numbers_{g}" for g in range(len(numeric))]}
    picked = []
    for f in every:
        if f.column in typed:
            missing, value = f"{typed[f.column]}.missing", f"{typed[f.column]}.value"
        else:
            var, num, prob = _q(v[f.column]), _q(n[f.column]), _q(problem_column(f))
            stored = f"CASE WHEN {num} <> '' THEN try_cast({num} AS timestamp_ntz) END" if f.kind == "timestamp" else num
            missing = f"{var} IS NULL"
            value = f"CASE WHEN is_variant_null({var}) OR {prob} IS NOT NULL THEN CAST(NULL AS {f.dtype}) ELSE {stored} END"
        if f.default is not None:
            default = f"'{f.default}'" if isinstance(f.default, str) else str(f.default)
            value = f"CASE WHEN {missing} THEN CAST({default} AS {f.dtype}) ELSE {value} END"
        picked.append(f"{value} AS {_q(f.column)}")
    keep = [_q(c) for c in df.columns if c not in internal]
    return df.selectExpr(*keep, *picked)


def first_problem_sql(problems: Sequence[str]) -> str:
    """The most serious of several problems (SQL expressions): malformed, then out of range, then too long."""
    found = f"array({', '.join(problems)})"
    return (
        f"CASE WHEN coalesce(array_contains({found}, '{MALFORMED}'), false) THEN '{MALFORMED}' "
        f"WHEN coalesce(array_contains({found}, '{OUT_OF_RANGE}'), false) THEN '{OUT_OF_RANGE}' "
        f"WHEN coalesce(array_contains({found}, '{TOO_LONG}'), false) THEN '{TOO_LONG}' END"
    )
