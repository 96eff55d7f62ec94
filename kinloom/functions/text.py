"""Contact field normalization. "Space" always means U+0020; tabs and non-breaking spaces are treated as data."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

Text = Column | str


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def blank_to_null(text: Text) -> Column:
    return F.nullif(text, F.lit(""))


def normalize_email(email: Text) -> Column:
    """Trim and lowercase an email. Dots and plus tags are preserved because they can distinguish mailboxes."""
    return F.lower(F.trim(email))


def normalize_name(name: Text) -> Column:
    """Trim, and capitalize each space-separated word: ``o'BRIEN mary-jane`` is ``O'brien Mary-jane``."""
    return F.initcap(F.trim(name))


def normalize_phone(phone: Text) -> Column:
    """Keep only ASCII digits, including those of the country code and extension."""
    return F.regexp_replace(phone, "[^0-9]+", "")


def normalize_text(text: Text) -> Column:
    """Trim and lowercase text for comparison. Blank text becomes null so it never matches."""
    return blank_to_null(F.lower(F.trim(text)))


def email_key(email: Text = "email") -> Column:
    return blank_to_null(normalize_email(email))


def phone_key(phone: Text = "phone") -> Column:
    return blank_to_null(normalize_phone(phone))


def account_key(user_id: Text = "user_id") -> Column:
    return blank_to_null(F.trim(user_id))


def postal_key(postal_code: Text) -> Column:
    return blank_to_null(F.upper(F.replace(postal_code, F.lit(" "))))


def collapse_spaces(text: Text) -> Column:
    return F.trim(F.regexp_replace(text, " {2,}", " "))


def strip_accents(text: Text) -> Column:
    """Replace each accented Latin letter with its base letter."""
    letters = [chr(code) for code in range(0xC0, 0x250)]
    return F.translate(
        text,
        "".join(letters),
        "".join(unicodedata.normalize("NFD", letter)[0] for letter in letters),
    )


def name_block_key(last_name: Text) -> Column:
    """Return a last name's lowercase initial as a blocking key, or null if the name is null or blank."""
    return blank_to_null(F.lower(F.substring(F.trim(last_name), 1, 1)))


def nulls_last(*column_names: str) -> list[Column]:
    """Build struct fields that sort by the given columns with nulls last."""
    return [
        field
        for name in column_names
        for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]
