"""Column expressions for parsing raw CSV text and cleaning cells in legacy report rows.

Spark's CSV reader applies one header to all files and does not preserve line order. Report
histories need both per file, so each file is loaded as one row and split with regular expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quoting only begins at the start of a cell. Possessive quantifiers avoid overflowing the stack
# on long cells.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"?+'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_LINE_PATTERN = rf"(?!\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"

_ALPHABET_SIZE = 26
_MAX_COLUMN_LETTERS = 7


def split_csv_lines(text: Column) -> Column:
    """Split CSV text into non-empty lines, preserving line breaks inside quoted cells."""
    return F.regexp_extract_all(text, F.lit(_LINE_PATTERN), 0)


def csv_cells(line: Column) -> Column:
    """Split a CSV line into an array of unquoted cells."""
    cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CELL_PATTERN})"), 1
    )
    return F.when(line.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def clean_cell(cell: Column) -> Column:
    """A cell without padding and list notation, so ``['1/4/2023']`` gives ``1/4/2023``.

    The first line of an old history holds each figure as a one-element list. Empty cells and
    ``nan`` are missing values.
    """
    text = F.trim(cell)
    unwrapped = F.regexp_replace(
        text, r"(?s)\A(?:\['(.*)'\]|\[(.*)\]|'(.*)')\z", "$1$2$3"
    )
    cleaned = F.when(text.startswith("[") | text.startswith("'"), unwrapped).otherwise(
        text
    )
    return F.when(~cleaned.isin("", "nan"), cleaned)


def column_letters(position: Column) -> Column:
    """Convert a column position to spreadsheet letters: 1 is ``A``, 26 is ``Z``, 27 is ``AA``."""
    letters, first_position = [], 0
    for exponent in range(_MAX_COLUMN_LETTERS):
        first_position += _ALPHABET_SIZE**exponent
        digit = (
            F.floor((position - first_position) / _ALPHABET_SIZE**exponent)
            % _ALPHABET_SIZE
        )
        letters.append(F.when(position >= first_position, F.char(digit + ord("A"))))
    return F.concat_ws("", *reversed(letters))


def _unquote(cell: Column) -> Column:
    pattern = r'(?s)\A(?:"((?:[^"]++|"")*+)"?)?(.*)'
    quoted, remainder = (F.regexp_extract(cell, pattern, group) for group in (1, 2))
    return F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), remainder)
