"""Detect license notices anywhere in a text."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.frames import broadcast, map_texts
from riskframe.llm.kernels.template_index import TemplateIndex
from riskframe.llm.license_templates import TEMPLATES

# The index is broadcast: about 1 MB for the default templates, and under 500 MB at these limits.
MAX_TEMPLATES = 4096
MAX_TEMPLATE_CHARACTERS = 1 << 20
NOTICES_SCHEMA = (
    "notices array<struct<license string, containment double, start long, end long>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    percent: int = 80,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``notices`` in text order, and their sorted ``licenses``.

    A notice is a span that contains at least ``percent`` percent of the word bigrams of a
    ``(license, text)`` template, ignoring case, punctuation and line breaks. Each notice reports
    its exact ``containment`` and its ``start`` and exclusive ``end`` offsets in code points.
    MinHash banding misses a notice with probability at most ``miss_probability``. When matches
    overlap, the best one is reported, with ties going to the first license by name.

    No shuffle is needed. Null and empty texts have no notices. Duplicate rows and rows with a null
    id are preserved, and other columns are ignored.
    """
    n_characters = sum(len(text) for _, text in templates)
    if len(templates) > MAX_TEMPLATES or n_characters > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            "too many templates for one scan; scan for them in several parts"
        )
    index = TemplateIndex(templates, percent, miss_probability)
    broadcast_index = broadcast(docs.sparkSession, index)

    def scan_batch(texts: pa.Array) -> list:
        return [broadcast_index.value.scan(texts)]

    notices = map_texts(docs, scan_batch, NOTICES_SCHEMA)
    return notices.selectExpr(
        "*", "sort_array(array_distinct(notices.license)) AS licenses"
    )
