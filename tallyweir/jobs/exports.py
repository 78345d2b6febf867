"""JSON Lines exports for consumers outside Spark. Each export writes to a new folder, so nothing is overwritten."""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.sql import DataFrame

from tallyweir import schemas
from tallyweir.functions.times import utc_now
from tallyweir.operators.messages import encode_messages
from tallyweir.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXPORTED_MESSAGES = f"id BIGINT, {schemas.MESSAGE_FIELDS_DDL}"


def export_json(records: DataFrame, warehouse: Warehouse, name: str) -> str:
    """Write one JSON record per row and return the output folder. A `_SUCCESS` file marks the export as complete."""
    export_dir = _create_export_dir(warehouse, name)
    records.write.json(export_dir)
    return export_dir


def export_document(fragments: DataFrame, warehouse: Warehouse, name: str) -> str:
    """Write sorted fragments of one JSON record and return the output folder.

    Concatenating the part files in filename order produces a single line.
    """
    export_dir = _create_export_dir(warehouse, name)
    fragments.write.text(export_dir, lineSep=" ")
    return export_dir


def export_messages(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Export stored events as a log of text-encoded messages and read it back as a DataFrame."""
    export_dir = export_json(
        encode_messages(events.select("id", *schemas.EVENT_FIELDS)),
        warehouse,
        "messages",
    )
    return (
        warehouse.spark.read.schema(EXPORTED_MESSAGES)
        .option("mode", "FAILFAST")
        .json(export_dir)
    )


def _create_export_dir(warehouse: Warehouse, name: str) -> str:
    export_dir = (
        f"{warehouse.path}/exports/{name}/{utc_now():%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    )
    log.info("Exporting %s to %s", name, export_dir)
    return export_dir
