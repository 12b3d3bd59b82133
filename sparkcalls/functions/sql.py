"""Named, typed SQL functions: define, replace, drop and call them.

SQL functions are kept in Spark's own catalog; this module only writes the
DDL. A SQL function whose body is a query over a view is inlined by the
analyzer, so a call with a literal argument is planned like the query itself:
the filter reaches the Parquet scan and only the needed columns are read.
Python callables are registered as Arrow-batched UDFs and can be put behind a
declared SQL signature.
"""

from __future__ import annotations

import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


@dataclass(frozen=True)
class Param:
    """One parameter of a SQL function."""

    name: str
    type: str
    comment: str | None = None
    default: str | None = None


def quote_ident(name: str) -> str:
    """A backquoted SQL identifier; dotted names are quoted part by part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def sql_string(text: str) -> str:
    """A SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _param_sql(p: Param) -> str:
    out = f"{quote_ident(p.name)} {p.type}"
    if p.default is not None:
        out += f" DEFAULT {p.default}"
    if p.comment:
        out += f" COMMENT {sql_string(p.comment)}"
    return out


def define_sql(
    spark: SparkSession,
    name: str,
    params: Sequence[Param],
    returns: str,
    body: str,
    comment: str | None = None,
    temporary: bool = True,
    replace: bool = True,
    deterministic: bool = True,
) -> str:
    """Create (or replace) a SQL function whose body is an expression or a query.

    A body starting with ``SELECT`` is wrapped as a scalar subquery. Parameters
    should be referred to as ``function_name.parameter`` inside the body: a
    column of the same name would otherwise win silently. Temporary functions
    may read temporary views; catalog functions (``temporary=False``) must read
    saved tables and may use a three-part name. Returns the DDL it ran.
    """
    ddl = "CREATE "
    if replace:
        ddl += "OR REPLACE "
    if temporary:
        ddl += "TEMPORARY "
    ddl += f"FUNCTION {quote_ident(name)}({', '.join(_param_sql(p) for p in params)}) RETURNS {returns}"
    if comment:
        ddl += f" COMMENT {sql_string(comment)}"
    if deterministic:
        ddl += " DETERMINISTIC"
    text = body.strip()
    if text.upper().startswith("SELECT"):
        text = f"({text})"
    ddl += f" RETURN {text}"
    spark.sql(ddl)
    return ddl


def in_schema(name: str, schema: str | None) -> str:
    """The name of a function of ``schema``, or of the session if that is None."""
    return f"{schema}.{name}" if schema else name


def drop_function(spark: SparkSession, name: str, temporary: bool = True) -> None:
    """Drop a function if it exists, so later queries no longer see it."""
    kind = "TEMPORARY FUNCTION" if temporary else "FUNCTION"
    spark.sql(f"DROP {kind} IF EXISTS {quote_ident(name)}")


def function_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.functionExists(name)


def define_python(
    spark: SparkSession,
    fn: Callable,
    return_type: DataType | str,
    name: str | None = None,
    params: Sequence[Param] | None = None,
    comment: str | None = None,
) -> str:
    """Register a Python callable for use on table columns and from SQL.

    The callable runs as an Arrow-batched UDF (rows cross to Python in
    batches). When ``params`` are given, the UDF is also put behind a declared
    SQL signature: arguments are cast to the declared types before they reach
    Python, and the function can be called with named arguments. Returns the
    name callers should use.
    """
    fname = name or fn.__name__
    udf = F.udf(fn, return_type, useArrow=True)
    if params is None:
        spark.udf.register(fname, udf)
        return fname
    impl = f"{fname}__impl"
    spark.udf.register(impl, udf)
    returns = return_type if isinstance(return_type, str) else return_type.simpleString()
    args = ", ".join(f"CAST({quote_ident(fname)}.{quote_ident(p.name)} AS {p.type})" for p in params)
    define_sql(spark, fname, params, returns, f"{quote_ident(impl)}({args})", comment=comment)
    return fname


_SQL_TYPES = {str: "STRING", float: "DOUBLE", int: "BIGINT", bool: "BOOLEAN", bytes: "BINARY"}


def _hinted_type(hint: object) -> str:
    """The SQL type of a type hint; ``X | None`` is that of ``X``."""
    kinds = [t for t in typing.get_args(hint) or [hint] if t is not type(None)]
    if len(kinds) != 1 or kinds[0] not in _SQL_TYPES:
        raise TypeError(f"no SQL type for {hint}")
    return _SQL_TYPES[kinds[0]]


def define_hinted(spark: SparkSession, fn: Callable, name: str | None = None) -> str:
    """Register a Python callable under the signature that its type hints state.

    Its docstring becomes the comment. Registering again replaces the function
    for later calls.
    """
    hints = typing.get_type_hints(fn)
    params = [Param(p, _hinted_type(hints[p])) for p in inspect.signature(fn).parameters]
    return define_python(spark, fn, _hinted_type(hints["return"]), name, params, inspect.getdoc(fn))


def call_on_columns(name: str, arguments: Mapping[str, str]) -> Column:
    """The registered function ``name`` on columns, given by parameter name in any order."""
    return F.expr(f"{quote_ident(name)}({', '.join(f'{quote_ident(p)} => {quote_ident(c)}' for p, c in arguments.items())})")


def call_named(spark: SparkSession, name: str, arguments: Mapping[str, object]) -> DataFrame:
    """Call ``name`` with arguments bound by parameter name; one ``output`` column.

    Values travel as query parameters, never spliced into the SQL text.
    Parameters with defaults may be left out.
    """
    bindings = {f"p{i}": v for i, v in enumerate(arguments.values())}
    named = ", ".join(f"{quote_ident(k)} => :p{i}" for i, k in enumerate(arguments))
    return spark.sql(f"SELECT IDENTIFIER(:fn)({named}) AS output", args={"fn": name, **bindings})


def project_call(df: DataFrame, name: str, args: Sequence[str], alias: str = "output") -> DataFrame:
    """``df`` plus the result of the registered function ``name`` applied to columns ``args``."""
    return df.withColumn(alias, F.call_function(name, *[F.col(a) for a in args]))
