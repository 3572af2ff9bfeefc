"""The portfolio tables: declared types, typed reads and the `PortfolioBook` bundle.

Every table is read with its declared column types. A file whose columns cannot take those
types fails the read instead of being silently coerced, because a widened or renamed column
would otherwise change money, keys or flags further down the plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(16, 2)
RATE = T.DecimalType(12, 6)

_S, _L, _I, _D, _TS, _B = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DateType(),
    T.TimestampNTZType(),
    T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ADDRESS = T.StructType(
    [
        T.StructField("is_default", _S, True),
        T.StructField("kind", _S, True),
        T.StructField("detail", _S, True),
    ]
)

# Declared column types of the twelve portfolio tables.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "operations": _schema(
        ("operation_id", _L), ("company_id", _S), ("status", _S), ("operation_type", _I),
        ("product_code", _I), ("credit_type", _I), ("currency_code", _S), ("amount", MONEY),
        ("start_date", _D), ("under_line_flag", _S), ("parent_operation_id", _L),
        ("amendment_flag", _S), ("amended_operation_id", _L), ("approved_on", _D),
        ("unit_code", _I),
    ),
    "loans": _schema(
        ("loan_id", _L), ("company_id", _S), ("operation_id", _L), ("status", _S),
        ("line_flag", _S), ("credit_type", _I), ("currency_code", _S), ("credit_amount", MONEY),
        ("opened_on", _D), ("matures_on", _D), ("next_review_on", _D), ("analyst_id", _S),
        ("executive_id", _S), ("balance_current", MONEY), ("balance_available", MONEY),
    ),
    "parties": _schema(
        ("company_id", _S), ("operation_id", _L), ("person_id", _S), ("role", _S),
        ("holder_flag", _S), ("unsecured_flag", _S),
    ),
    "installments": _schema(
        ("company_id", _S), ("loan_id", _L), ("installment_no", _I), ("status", _S),
        ("due_on", _D), ("paid_at", _TS),
    ),
    "receipts": _schema(
        ("receipt_id", _L), ("company_id", _S), ("loan_id", _L), ("deferred_ledger", _B),
        ("created_at", _TS), ("loaded_at", _TS), ("principal", MONEY), ("interest", MONEY),
        ("penalty", MONEY), ("channel", _S),
    ),
    "loan_snapshots": _schema(
        ("company_id", _S), ("loan_id", _L), ("operation_id", _L), ("snapshot_date", _D),
        ("status", _S), ("account_no", _S), ("days_overdue", _L), ("direct_balance", MONEY),
        ("contingent_balance", MONEY), ("paid_principal", MONEY), ("deferred_principal", MONEY),
        ("deferred_paid", MONEY), ("post_paid_principal", MONEY),
        ("post_paid_accrued_interest", MONEY), ("post_paid_interest", MONEY),
    ),
    "ratings": _schema(
        ("company_id", _S), ("operation_id", _L), ("run_id", _L), ("provision", MONEY),
        ("deferred_provision", MONEY), ("contingent_provision", MONEY),
    ),
    "persons": _schema(("person_id", _S), ("name", _S), ("addresses", T.ArrayType(ADDRESS, True))),
    "provision_runs": _schema(
        ("company_id", _S), ("run_id", _L), ("rated_at", _TS), ("posted_flag", _S),
    ),
    "fx_rates": _schema(
        ("company_id", _S), ("from_currency", _S), ("to_currency", _S), ("rate_date", _D),
        ("rate", RATE),
    ),
    "employees": _schema(
        ("company_id", _S), ("employee_id", _S), ("role_id", _S), ("active_flag", _S),
    ),
    "codes": _schema(
        ("domain", _S), ("company_id", _S), ("scope_code", _I), ("code", _S),
        ("description", _S), ("abbreviation", _S),
    ),
}

PORTFOLIO_TABLES: tuple[str, ...] = tuple(TABLE_SCHEMAS)

# 'S'/'N' flag columns of each table, and the boolean column each is exposed as.
FLAG_COLUMNS: dict[str, dict[str, str]] = {
    "operations": {"under_line_flag": "is_under_line", "amendment_flag": "is_amendment"},
    "loans": {"line_flag": "is_line"},
    "parties": {"holder_flag": "is_holder", "unsecured_flag": "is_unsecured"},
    "provision_runs": {"posted_flag": "is_posted"},
    "employees": {"active_flag": "is_active"},
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


_WHOLE_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _widens(stored: T.DataType, declared: T.DataType) -> bool:
    """Whether every stored value fits the declared type unchanged."""
    if isinstance(stored, _WHOLE_NUMBERS) and isinstance(declared, _WHOLE_NUMBERS):
        return _WHOLE_NUMBERS.index(type(stored)) <= _WHOLE_NUMBERS.index(type(declared))
    if isinstance(stored, T.DecimalType) and isinstance(declared, T.DecimalType):
        whole = stored.precision - stored.scale <= declared.precision - declared.scale
        return whole and stored.scale <= declared.scale
    return False


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _same_type(stored.elementType, declared.elementType)
    if isinstance(declared, T.StructType) and isinstance(stored, T.StructType):
        got = {f.name: f.dataType for f in stored.fields}
        return all(f.name in got and _same_type(got[f.name], f.dataType) for f in declared.fields)
    if isinstance(declared, T.TimestampNTZType):
        # Parquet timestamps written without a zone surface as NTZ; older writers mark them
        # as instants, which hold the same wall-clock value when the session zone is UTC.
        return isinstance(stored, (T.TimestampNTZType, T.TimestampType))
    return stored == declared


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one portfolio table with its declared types, failing where values could be lost.

    Only the footer schema is inspected up front; the columns are then selected in the
    declared order so that later projections prune the parquet scan.
    """
    declared = TABLE_SCHEMAS[name]
    df = spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"{f.name}: missing")
        elif not (_same_type(stored[f.name], f.dataType) or _widens(stored[f.name], f.dataType)):
            problems.append(f"{f.name}: stored {stored[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    cols = []
    for f in declared.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampNTZType) and isinstance(stored[f.name], T.TimestampType):
            c = c.cast(T.TimestampNTZType())
        elif stored[f.name] != f.dataType and _widens(stored[f.name], f.dataType):
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def flag(column: str) -> F.Column:
    """'S' is true, 'N' is false, anything else (blanks, case, NULL) is NULL."""
    c = F.col(column)
    return F.when(c == F.lit("S"), F.lit(True)).when(c == F.lit("N"), F.lit(False))


def normalize(df: DataFrame, name: str) -> DataFrame:
    """Cleaned view of a raw table: empty strings become NULL, flags gain boolean twins.

    The raw flag columns stay next to their boolean twins; flags are derived from the raw
    text before blanks are nulled, so an empty flag reads as NULL either way.
    """
    flags = FLAG_COLUMNS.get(name, {})
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            out.append(F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    out += [flag(raw).alias(boolean) for raw, boolean in flags.items()]
    return df.select(*out)


@dataclass
class PortfolioBook:
    """The portfolio tables of one location, read lazily with their declared types.

    `book.operations` and friends are the raw typed tables, exactly as stored: the business
    rules compare codes and flags exactly, so blanks and malformed values must survive.
    `book.clean(name)` gives the normalised view.
    """

    spark: SparkSession
    location: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _memo: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location, name)
        return self._cache[name]

    def optional(self, name: str) -> DataFrame | None:
        """A table that not every book has, as stored; None where it is missing."""
        def read() -> DataFrame | None:
            try:
                return self.spark.read.parquet(f"{self.location.rstrip('/')}/{name}.parquet")
            except AnalysisException as missing:
                if missing.getCondition() != "PATH_NOT_FOUND":
                    raise
                return None

        return self.memo(("optional", name), read)

    def replaced(self, **tables: DataFrame) -> PortfolioBook:
        """The same book with some tables cut down, for jobs that need a part of it."""
        return PortfolioBook(self.spark, self.location, {**self._cache, **tables}, self._memo)

    def memo(self, key, factory):
        """Build a derived value once per book: checked lookup tables, resolved settings."""
        if key not in self._memo:
            self._memo[key] = factory()
        return self._memo[key]

    def clean(self, name: str) -> DataFrame:
        return normalize(self.table(name), name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def load_book(spark: SparkSession, location: str) -> PortfolioBook:
    return PortfolioBook(spark, location)


def load_portfolio(book: PortfolioBook) -> DataFrame:
    """Row count of every portfolio table, repeated rows included.

    Reading all twelve tables validates their schemas eagerly; the counts are one
    metadata-only aggregate per table, combined into one small result.
    """
    parts = [
        book.table(name).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), F.col("row_count"))
        for name in PORTFOLIO_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LOAD_PORTFOLIO_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*)::BIGINT AS row_count FROM {n}" for n in PORTFOLIO_TABLES
)
