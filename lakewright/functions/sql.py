"""DuckDB expressions for type conversion and rounding, shared by the SQL statements of all domains."""


def text(value: str) -> str:
    return f"nullif({value}, '')"


def whole_number(value: str) -> str:
    return f"CASE WHEN regexp_full_match({value}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({value}) AS INTEGER) END"


def number(value: str, data_type: str = "DECIMAL(18,2)") -> str:
    is_numeric = rf"regexp_full_match({value}, ' *[+-]?[0-9]+(\.[0-9]+)? *')"
    return f"CASE WHEN {is_numeric} THEN try_cast(trim({value}) AS {data_type}) END"


def date(value: str) -> str:
    return rf"CASE WHEN regexp_full_match({value}, '\d{{4}}-\d\d-\d\d') THEN try_cast({value} AS DATE) END"


def timestamp(value: str) -> str:
    pattern = r"^(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)\D*$"
    return f"timezone('UTC', try_cast(regexp_extract({value}, '{pattern}', 1) AS TIMESTAMP))"


def flag(value: str) -> str:
    return f"coalesce(trim({value}, ' ') IN ('Y', 'y'), false)"


def title(value: str) -> str:
    words = f"string_split(trim({value}, ' '), ' ')"
    return (
        f"array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN {words}], ' ')"
    )


def utc_date(value: str) -> str:
    return f"timezone('UTC', {value})::DATE"


def utc_month(value: str) -> str:
    return f"date_trunc('month', {utc_date(value)})::DATE"


def ratio(dividend: str, divisor: str, scale: int, precision: int = 18) -> str:
    """Divide exactly with integer arithmetic and round half up. Assumes a positive divisor and up to six decimals."""
    numerator, denominator = (
        f"(({value})::DECIMAL(30,6) * 1000000)::HUGEINT"
        for value in (dividend, divisor)
    )
    unscaled = f"sign({numerator}) * ((2 * abs({numerator}) * {10**scale} + {denominator}) // nullif(2 * {denominator}, 0))"
    return f"(({unscaled})::DECIMAL(30,0) * {10**-scale:.{scale}f})::DECIMAL({precision},{scale})"


def percentage(dividend: str, divisor: str) -> str:
    return ratio(f"100 * ({dividend})", divisor, 1)


def mean(value: str, scale: int) -> str:
    return ratio(f"sum({value})", f"count({value})", scale)


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def order_desc_nulls_last(*columns: str) -> str:
    """Build an ``ORDER BY`` list that sorts each column in descending order with nulls last."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns)
