"""Statement date parsing and Portuguese calendar attributes.

All expressions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names starting from Monday, and month names starting from January.
WEEKDAYS = (
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
    "Domingo",
)
MONTHS = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)

# The second alternative consumes any other input so that the later cast cannot parse it as an ISO date.
_DAY_MONTH_YEAR_PATTERN = (
    r"(?Us)\A\s*+([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\s*+\z|\A.+"
)
_SECONDS_PER_DAY = 86_400


def purchase_date(text: Column) -> Column:
    """Parse ``text`` as a day/month/year date, returning null for any other input."""
    return F.regexp_replace(text, _DAY_MONTH_YEAR_PATTERN, "$3-$2-$1").try_cast("date")


def _string_array(names: tuple[str, ...]) -> Column:
    return F.split(F.lit(",".join(names)), ",")


def calendar_columns(date: Column) -> dict[str, Column]:
    """Return the date dimension attributes for ``date``, keyed by column name."""
    return {
        "dia": F.dayofmonth(date),
        "mes": F.month(date),
        "trimestre": F.quarter(date),
        "ano": F.year(date),
        "dia_semana": F.get(_string_array(WEEKDAYS), F.weekday(date)),
        "nome_mes": F.element_at(_string_array(MONTHS), F.month(date)),
    }


def weekday_number(name: Column) -> Column:
    """Map a weekday name to its number, from 1 ('Segunda-feira') to 7 ('Domingo')."""
    return F.array_position(_string_array(WEEKDAYS), name)


def month_index(date: Column) -> Column:
    """Return a sequential month index that is continuous across year boundaries."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a :func:`month_index` value."""
    return F.make_date(
        F.floor(index / 12).cast("int"), F.pmod(index, F.lit(12)) + 1, F.lit(1)
    )


def month_label(date: Column) -> Column:
    """Format ``date`` as a month label, e.g. '2025-02'."""
    return F.substring_index(date.cast("string"), "-", 2)


def year_label(date: Column) -> Column:
    """Format ``date`` as a year label, e.g. '2025'."""
    return F.substring_index(date.cast("string"), "-", 1)


def quarter_label(date: Column) -> Column:
    """Format ``date`` as a quarter label, e.g. '2025-T1'."""
    return F.concat(year_label(date), F.lit("-T"), F.quarter(date).cast("string"))


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
