"""Spark SQL expressions that split, validate and cast the cells of feed CSV lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetide.definitions import MEASURE_LABELS

# Matches a cell and its trailing comma. Possessive quantifiers prevent backtracking on long cells.
CELL_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
BYTE_ORDER_MARK = r"\A\x{FEFF}"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COUNT_PATTERN = r"\A[+-]?[0-9]+\z"


def name_or_empty(col_name: str) -> Column:
    """Replace nulls in a name column with ``''`` so that it can be used as a key."""
    return F.coalesce(col_name, F.lit("")).alias(col_name)


def split_cells(line: str) -> str:
    """Return SQL that splits a CSV line into cells, preserving their original quoting."""
    regex_split = f"regexp_extract_all({line} || ',', r'{CELL_PATTERN}')"
    return f"""if(contains({line}, '"'), {regex_split}, split({line}, ','))"""


def unquote(cell: str) -> str:
    """Return SQL that strips a cell's outer quotes and unescapes doubled quotes."""
    inner = f"substr({cell}, 2, length({cell}) - 2)"
    return f"""if({cell} like '"%"', replace({inner}, '""', '"'), {cell})"""


def parse_header(line: str) -> str:
    """Return SQL that parses a header line into column names, ignoring a leading BOM."""
    without_bom = f"regexp_replace({line}, r'{BYTE_ORDER_MARK}', '')"
    return f"transform({split_cells(without_bom)}, cell -> {unquote('cell')})"


def is_date(cell: str) -> str:
    """Return SQL that checks whether a cell is a valid date in ``yyyy-MM-dd`` format."""
    return f"(try_cast({cell} as date) is not null and {cell} rlike r'{DATE_PATTERN}')"


def is_measure_label(cell: str) -> str:
    """Return SQL that checks whether a cell exactly matches one of the three report type labels."""
    return f"({cell} is not null and {cell} in {tuple(MEASURE_LABELS.values())})"


def is_optional_count(cell: str, data_type: str = "int") -> str:
    """Return SQL that checks whether a cell is null, empty or a plain integer within ``data_type``."""
    is_integer = f"{cell} rlike r'{COUNT_PATTERN}' and try_cast({cell} as {data_type}) is not null"
    return f"({cell} is null or {cell} = '' or {is_integer})"


# Identifies the first invalid cell in a row of strings, or is null if all cells are valid.
FIRST_ERROR_SQL = f"""
    case when not {is_date("report_date")} then 'date'
         when not {is_measure_label("report_type")} then 'type'
         when not {is_optional_count("number")} then 'number'
         when not {is_optional_count("number_cumulative")} then 'cumulative'
    end
"""

# Casts validated string cells to the report columns. Each failed cast incurs the cost of an
# exception, so empty counts, which are common, are converted to null first.
CELL_CAST_EXPRS = (
    "try_cast(report_date as date) as report_date",
    "coalesce(municipality, '') as municipality",
    "coalesce(province, '') as province",
    "report_type",
    "try_cast(nullif(number, '') as int) as number",
    "try_cast(nullif(number_cumulative, '') as int) as number_cumulative",
)
