"""SQL expressions for trimming, splitting, searching, parsing and formatting text.

Whitespace means space, tab, CR and LF throughout. Lengths and positions are measured in code points.
"""

from collections.abc import Callable

from tallyforge.functions.literals import literal
from tallyforge.functions.numeric import DECIMAL_PATTERN

LINE_FEED = literal("\n")
SPACE = r"[ \t\r\n]"
NOT_SPACE = r"[^ \t\r\n]"
SENTENCE_BREAK = rf"(?<=[.!?]){SPACE}+"
WORD_PATTERN = r"[\p{L}\p{N}]+"
QUOTED_PATTERN = r"""(?:'[^'\\]*+'|"[^"\\]*+")"""


def strip(text: str) -> str:
    """Remove leading and trailing whitespace."""
    return f"btrim({text}, {literal(' \t\r\n')})"


def fields(text: str) -> str:
    """Split text into whitespace-delimited fields."""
    return f"regexp_extract_all({text}, {literal(NOT_SPACE + '+')}, 0)"


def parse_numbers(text: str, count: int) -> str:
    """Parse exactly `count` whitespace-delimited decimal numbers as doubles, returning null for any other input."""
    pattern = literal(
        rf"\A{SPACE}*+(?:{DECIMAL_PATTERN}(?:{SPACE}++|\z)){{{count}}}+\z"
    )
    return (
        f"if({text} RLIKE {pattern}, try_cast({fields(text)} AS array<double>), NULL)"
    )


def sentences(text: str) -> str:
    """Split text into sentences at whitespace after '.', '!' or '?'. Null or blank text produces an empty array."""
    return f"array_remove(split(coalesce({strip(text)}, ''), {literal(SENTENCE_BREAK)}), '')"


def words(text: str) -> str:
    """Tokenize text into lowercase words, defined as maximal runs of letters and digits."""
    return f"transform(regexp_extract_all({text}, {literal(WORD_PATTERN)}, 0), word -> lower(word))"


def name_title(full_name: str) -> str:
    """Extract the title from 'Surname, Title. Given names', or return null if the ', ' separator is missing."""
    return f"substring_index(get(split({full_name}, ', '), 1), '.', 1)"


def path_leaf(path: str) -> str:
    """Return the last segment of a dotted path in uppercase, or null if there is no dot."""
    return f"if(contains({path}, '.'), upper(substring_index({path}, '.', -1)), NULL)"


def find_ignore_case(text: str, substring: str) -> str:
    """Return the zero-based index of the first case-insensitive match of `substring`, or -1 if it is not found."""
    return f"(instr(lower({text}), lower({substring})) - 1)"


def contains_ignore_case(text: str, substring: str) -> str:
    """Check whether the text contains a non-empty `substring`, ignoring case. Never returns null."""
    return f"coalesce({substring} != '' AND contains(lower({text}), lower({substring})), false)"


def last_bracketed(text: str) -> str:
    """Return the substring from the last '[' through the last ']', or null if either is missing or out of order."""
    tail = f"substring_index({text}, '[', -1)"
    through_bracket = (
        f"left({tail}, length({tail}) - length(substring_index({tail}, ']', -1)))"
    )
    return f"if(contains({text}, '[') AND contains({tail}, ']'), concat('[', {through_bracket}), NULL)"


def parse_string_list(text: str) -> str:
    """Parse a bracketed list of quoted strings without escapes, returning null for any other input."""
    item_pattern = f"{QUOTED_PATTERN}{SPACE}*+"
    list_pattern = literal(
        rf"\A\[{SPACE}*+(?:{item_pattern}(?:,{SPACE}*+{item_pattern})*+)?+\]\z"
    )
    items = f"regexp_extract_all({text}, {literal(QUOTED_PATTERN)}, 0)"
    return f"if({text} RLIKE {list_pattern}, transform({items}, item -> substr(item, 2, length(item) - 2)), NULL)"


def python_string(text: str) -> str:
    """Format text as a Python string literal, using double quotes only when that avoids escaping."""
    escaped = text
    for char, escape in (
        ("\\", r"\\"),
        ("\n", r"\n"),
        ("\r", r"\r"),
        ("\t", r"\t"),
        ("\0", r"\x00"),
    ):
        escaped = f"replace({escaped}, {literal(char)}, {literal(escape)})"
    single_quote = literal("'")
    double_quote = literal('"')
    escaped_quote = literal("\\'")
    return f"""if(contains({text}, {single_quote}) AND NOT contains({text}, {double_quote}),
                  concat({double_quote}, {escaped}, {double_quote}),
                  concat({single_quote}, replace({escaped}, {single_quote}, {escaped_quote}), {single_quote}))"""


def format_python_list(
    items: str, format_item: Callable[[str], str] = python_string
) -> str:
    """Format an array as a Python list literal. `format_item` builds the SQL expression that formats one element."""
    return f"concat('[', array_join(transform({items}, item -> {format_item('item')}), ', '), ']')"
