"""Predicates over feed events.

The feed has two payload versions: the older one names what a ``CreateEvent`` made in
``payload.object``, the newer one in ``payload.ref_type``. A repository creation is
recognised by either field. Comparisons are exact text: case and white space matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types that announce a creation: the current name and the older feed's generic name.
CREATION_TYPES = ("CreateEvent", "Event")
# The payload fields that name what was created, one per payload version.
PAYLOAD_FIELDS = ("ref_type", "object")
# The value that marks a repository (as opposed to a branch or a tag).
REPOSITORY = "repository"
# What a creation event can create, apart from a repository.
REF_KINDS = ("branch", "tag")


def _payload_field(field: str) -> Column:
    if field not in PAYLOAD_FIELDS:
        raise ValueError(f"payload field must be one of {PAYLOAD_FIELDS}, got {field!r}")
    return F.col("payload").getField(field)


def is_creation_type(type_col: Column | str = "type", types: Sequence[str] = CREATION_TYPES) -> Column:
    """True when the event type is exactly one of ``types``; null types give false."""
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.coalesce(t.isin(list(types)), F.lit(False))


def names_repository(fields: Sequence[str] = PAYLOAD_FIELDS, value: str = REPOSITORY) -> Column:
    """True when any of the given payload fields is exactly ``value``; a null payload gives false."""
    if not fields:
        raise ValueError("at least one payload field is required")
    hit = None
    for field in fields:
        eq = _payload_field(field) == F.lit(value)
        hit = eq if hit is None else (hit | eq)
    return F.coalesce(hit, F.lit(False))


def is_repository_creation(
    types: Sequence[str] = CREATION_TYPES,
    fields: Sequence[str] = PAYLOAD_FIELDS,
    value: str = REPOSITORY,
) -> Column:
    """The repository-creation predicate, never null.

    With the default ``fields`` both payload versions count (an OR, not a coalesce: a row
    with ``ref_type='branch'`` and ``object='repository'`` passes). Pass a single field for
    feeds known to use one payload version.
    """
    return is_creation_type("type", types) & names_repository(fields, value)


def creation_filter(
    types: Sequence[str] = CREATION_TYPES,
    fields: Sequence[str] = PAYLOAD_FIELDS,
    value: str = REPOSITORY,
) -> Column:
    """The repository-creation predicate in a form Catalyst pushes into the scan.

    Use it in ``where``; it may be null where the flag ``is_repository_creation`` is false,
    which ``where`` treats alike. Both payload fields form an OR of plain equalities, so
    Parquet row-group statistics on ``type`` and the nested payload fields can skip data.
    """
    if not fields:
        raise ValueError("at least one payload field is required")
    hit = None
    for field in fields:
        eq = _payload_field(field) == F.lit(value)
        hit = eq if hit is None else (hit | eq)
    return F.col("type").isin(list(types)) & hit


def creation_kind() -> Column:
    """What a creation event created: ``repository``, else ``branch``/``tag`` from ``ref_type``,
    else ``branch``/``tag`` from ``object``; null when none applies."""
    ref_type = _payload_field("ref_type")
    obj = _payload_field("object")
    return (
        F.when(names_repository(), F.lit(REPOSITORY))
        .when(ref_type.isin(list(REF_KINDS)), ref_type)
        .when(obj.isin(list(REF_KINDS)), obj)
    )
