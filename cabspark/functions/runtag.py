"""Run tags: the JSON label every statement of a load run carries.

A tag reads ``{"project": P, "type": T, "dag_timestamp": E}`` where ``E`` is
fractional epoch seconds shared by all tags of one run. Logs also hold NULL,
empty, plain-text and truncated tags; those parse to NULL fields, never errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabspark.functions.columns import ntz_from_epoch

# Statement types a run tags its work with.
RUN_TYPES = ("loading", "external_stage", "internal_stage", "other")

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|FLOAT|DOUBLE)$"


def _string_member(v: Column, name: str) -> Column:
    member = F.variant_get(v, f"$.{name}", "variant")
    return F.when(
        F.schema_of_variant(member) == F.lit("STRING"), F.try_variant_get(v, f"$.{name}", "string")
    )


def tag_epoch(v: Column) -> Column:
    """The ``dag_timestamp`` member as ``decimal(16,6)`` seconds when it is a JSON number."""
    member = F.variant_get(v, "$.dag_timestamp", "variant")
    return F.when(
        F.schema_of_variant(member).rlike(_NUMERIC_VARIANT),
        F.try_variant_get(v, "$.dag_timestamp", "decimal(16,6)"),
    )


def parse_run_tag(tag: Column) -> Column:
    """Struct ``project, type, dag_epoch, dag_timestamp`` parsed once from a tag.

    Only a JSON object contributes: string members for project and type, a
    numeric member for the run stamp, read at its exact decimal value as a
    zone-less UTC time.
    """
    v = F.try_parse_json(tag)
    epoch = tag_epoch(v)
    return F.struct(
        _string_member(v, "project").alias("project"),
        _string_member(v, "type").alias("type"),
        epoch.alias("dag_epoch"),
        ntz_from_epoch(epoch).alias("dag_timestamp"),
    )


def run_tag(project: str, run_type: str, dag_epoch: float | str) -> str:
    """JSON text of a run tag, the epoch written with six decimals (never in exponent form)."""
    import json
    from decimal import Decimal

    stamp = Decimal(str(dag_epoch)).quantize(Decimal("0.000001"))
    return '{"project": %s, "type": %s, "dag_timestamp": %s}' % (
        json.dumps(project),
        json.dumps(run_type),
        format(stamp, "f"),
    )
