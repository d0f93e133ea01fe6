"""Encode and decode CSV cells. All functions return SQL expression strings.

Values containing a comma or a quote use standard CSV quoting. Cells cannot contain line breaks, so such
values are percent-encoded and written as ``e"two%0Alines"``. A standard CSV writer would quote that
entire cell, so output from other programs is never mistaken for this escape format.
"""

from dustline.functions.sql import literal

NULL_TEXT = "None"

_ESCAPED_CELL_PATTERN = r'\Ae"[^",]*"\z'
_NEEDS_ESCAPING_PATTERN = rf"[\x00-\x02\r\n\uFEFF]|{_ESCAPED_CELL_PATTERN}"
_NEEDS_QUOTING_PATTERN = r'[\x00-\x02\r\n\uFEFF,"]|\A#|\A\z'
_QUOTED_CELL_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_DELIMITED_CELL_PATTERN = f"({_QUOTED_CELL_PATTERN}|[^,]*+),"


def encode_cell(text: str, null_text: str = "") -> str:
    """Encode ``text`` as a CSV cell. Null becomes ``null_text``, and strings equal to that marker are escaped."""
    is_null_marker = f"{text} = {literal(null_text)}" if null_text else "false"
    return f"""CASE
        WHEN {text} IS NULL THEN {literal(null_text)}
        WHEN NOT ({is_null_marker} OR {text} RLIKE {literal(_NEEDS_QUOTING_PATTERN)}) THEN {text}
        WHEN {is_null_marker} OR {text} RLIKE {literal(_NEEDS_ESCAPING_PATTERN)} THEN 'e"' || url_encode({text}) || '"'
        ELSE '"' || replace({text}, '"', '""') || '"' END"""


def unescape_cell(cell: str) -> str:
    """Decode an unquoted cell if it is escaped; otherwise return it unchanged."""
    decoded = f"coalesce(try_url_decode(substr({cell}, 3, length({cell}) - 3)), {cell})"
    return f"""IF(endswith({cell}, '"') AND {cell} RLIKE {literal(_ESCAPED_CELL_PATTERN)}, {decoded}, {cell})"""


def parse_csv_line(line: str) -> str:
    """Parse a CSV line into an array of decoded cell values."""
    is_quoted = f"cell RLIKE {literal(rf'\A{_QUOTED_CELL_PATTERN}\z')}"
    decoded = f"""IF({is_quoted}, replace(substr(cell, 2, length(cell) - 2), '""', '"'), {unescape_cell("cell")})"""
    cells = f"transform(regexp_extract_all({line} || ',', {literal(_DELIMITED_CELL_PATTERN)}), cell -> {decoded})"
    return f"""IF(contains({line}, '"'), {cells}, split({line}, ','))"""
