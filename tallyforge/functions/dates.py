"""SQL expressions for calendar dates."""

from tallyforge.functions.literals import literal, recode

# Month labels used in reports and feature names, in calendar order.
MONTH_LABELS = (
    "JAN",
    "FEB",
    "MARCH",
    "APRIL",
    "MAY",
    "JUNE",
    "JULY",
    "AUG",
    "SEPT",
    "OCT",
    "NOV",
    "DEC",
)


def parse_date(text: str) -> str:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    pattern = literal(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return f"if({text} RLIKE {pattern}, try_cast({text} AS date), NULL)"


def month_label(month_number: str) -> str:
    """Return the label for a month number from 1 to 12, or null if it is out of range."""
    return recode(month_number, dict(enumerate(MONTH_LABELS, start=1)))
