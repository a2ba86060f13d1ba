"""Email address validation. Addresses are not trimmed or case-folded before they are checked."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column

# The entire address must match this pattern.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# Malformed form defaults that are rejected by exact match. Five of them match the pattern.
DENIED_EMAILS = (
    "invalid_email",
    "user@.com",
    "user@",
    "@example.com",
    "user..name@example.com",
    "user name@example.com",
    "user@example..com",
    "user@.example.com",
    "user@example.com.",
    "user@-example.com",
    "user@example-.com",
)


def is_denied_email(email: ColumnOrName) -> Column:
    """Check whether the address is on the deny list. Returns false for null."""
    return F.isnotnull(email) & as_column(email).isin(*DENIED_EMAILS)


def matches_email_pattern(email: ColumnOrName) -> Column:
    """Check for a full pattern match, allowing one trailing newline. Returns false for null."""
    return F.isnotnull(email) & as_column(email).rlike(rf"\A{EMAIL_PATTERN}\n?\z")


def is_valid_email(email: ColumnOrName) -> Column:
    """Check whether the address is well-formed and not on the deny list."""
    return matches_email_pattern(email) & ~is_denied_email(email)


def email_domain(email: ColumnOrName) -> Column:
    """Return the trimmed, ASCII-lowercased text after the last ``@``, or else an empty string."""
    domain = F.btrim(F.substring_index(email, "@", -1), F.lit(whitespace))
    lowercase_domain = F.translate(domain, ascii_uppercase, ascii_lowercase)
    return F.when(as_column(email).contains("@"), lowercase_domain).otherwise("")


def repair_email(email: ColumnOrName) -> Column:
    """Extract and clean the first address in a semicolon-separated list.

    Replaces `` at `` with ``@`` and strips surrounding whitespace, dots and angle brackets.
    """
    first_address = F.replace(
        F.substring_index(email, ";", 1), F.lit(" at "), F.lit("@")
    )
    return F.btrim(first_address, F.lit(whitespace + ".<>"))
