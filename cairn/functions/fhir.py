"""Column expressions over FHIR resources held as VARIANT values.

A bundle is parsed once into a VARIANT. Fields are then read by path, which
keeps the three kept resource types apart from ignored ones whose same-named
fields have other shapes. ``variant_get`` returns SQL NULL for an absent key
and a variant null for a JSON ``null``, so key-presence tests (choice fields
such as ``deceased[x]`` and ``value[x]``) are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# FHIR resource types the engine flattens, and the table each one feeds.
KEPT_TYPES = {"Patient": "patients", "Condition": "conditions", "Observation": "observations"}

# Full date, optionally followed by a time, seconds, a fraction and an offset.
ISO_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)


def field(v: Column, path: str) -> Column:
    """The value at ``path`` (``$``-rooted) as a VARIANT; SQL NULL when absent."""
    return F.variant_get(v, path, "variant")


def present(v: Column, path: str) -> Column:
    """True when the key at ``path`` exists, even with a JSON null value."""
    return field(v, path).isNotNull()


def text(v: Column, path: str) -> Column:
    """The value at ``path`` as text; any JSON value is accepted as text."""
    return F.variant_get(v, path, "string")


def is_object(v: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object (not null, not a list)."""
    return F.try_variant_get(v, path, "struct<resourceType:variant>").isNotNull()


def as_list(v: Column, path: str) -> Column:
    """The value at ``path`` as ``array<variant>``; NULL unless it is a JSON list."""
    return F.try_variant_get(v, path, "array<variant>")


def bad_object(v: Column, path: str) -> Column:
    """True when the key is present but does not hold an object (null included)."""
    return ~is_object(v, path) & present(v, path)  # asking for presence copies the value, so that comes last


def bad_object_list(v: Column, path: str) -> Column:
    """True when the key is present but is not a list whose items are all objects."""
    items = F.try_variant_get(v, path, "array<struct<resourceType:variant>>")  # an item that is no object is NULL
    return ~F.coalesce(F.forall(items, lambda item: item.isNotNull()), F.lit(False)) & present(v, path)


def reference_id(reference: Column) -> Column:
    """Patient id from a reference: the text after the last ``/``, else unchanged.

    ``Patient/x`` gives ``x``, ``urn:uuid:x`` stays whole and
    ``Patient/x/_history/2`` gives ``2``.
    """
    return F.substring_index(reference, "/", -1)


def strip_urn(patient_id: Column) -> Column:
    """Remove a leading ``urn:uuid:`` (exact case) from an id."""
    return F.when(patient_id.startswith("urn:uuid:"), F.substring(patient_id, 10, 1 << 30)) \
        .otherwise(patient_id)


def date_prefix(raw: Column) -> Column:
    """Calendar date from the first ten characters, with no time-zone shift.

    ``2020-01-01T23:30:00-06:00`` gives 2020-01-01. NULL, empty, shorter or
    invalid text gives NULL.
    """
    head = F.substring(raw, 1, 10)
    return F.when(F.length(raw) >= 10, F.try_to_date(head, "yyyy-MM-dd"))


def bad_date(raw: Column) -> Column:
    """Non-empty date text whose first ten characters are not a valid date."""
    return raw.isNotNull() & (raw != "") & date_prefix(raw).isNull()


def iso_timestamp(raw: Column) -> Column:
    """The instant an ISO 8601 date or date-time denotes.

    An offset is applied, ``Z`` or no offset means UTC, a date alone means
    midnight UTC and fractions are kept to microseconds. Anything else,
    including empty text and a bare year, gives NULL.
    """
    return F.when(raw.rlike(ISO_DATE_TIME), raw.try_cast("timestamp"))


def bad_timestamp(raw: Column) -> Column:
    """Non-empty date-time text that is not an ISO 8601 date or date-time."""
    return raw.isNotNull() & (raw != "") & iso_timestamp(raw).isNull()


def first_coding(v: Column, path: str, fields: str = "code:string, display:string") -> Column:
    """The first item of a ``coding`` list at ``path`` as a struct; NULL if none."""
    return F.get(F.try_variant_get(v, path, f"array<struct<{fields}>>"), 0)


def extension_text(extensions: Column, needle: str, exclude: str | None = None) -> Column:
    """Text of the last extension whose url contains ``needle``.

    ``extensions`` is ``array<struct<url, extension: array<struct<url,
    valueString>>>>``. The value is the ``valueString`` of the first inner
    extension whose url is exactly ``text``; the last matching extension wins
    even when it has no text. When ``exclude`` is given, extensions whose url
    contains it are skipped (a url naming both race and ethnicity is race).
    """
    def matches(ext: Column) -> Column:
        hit = F.coalesce(ext["url"].contains(needle), F.lit(False))
        if exclude is not None:
            hit = hit & ~F.coalesce(ext["url"].contains(exclude), F.lit(False))
        return hit

    last = F.try_element_at(F.filter(extensions, matches), F.lit(-1))
    inner = F.filter(last["extension"], lambda i: i["url"] == F.lit("text"))
    return F.get(inner, 0)["valueString"]
