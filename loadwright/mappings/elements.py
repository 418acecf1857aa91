"""Extract elements from XML documents at any depth.

``from_xml`` needs a fixed nesting and ``xpath`` fails the job on a malformed document, so this
step runs the standard library's parser on Arrow batches. It only copies attributes into
arrays; all further processing uses Spark expressions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, chain
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import BooleanType, StructField, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Selector = tuple[str, Mapping[str, "str | Selector"]]
"""An element tag and a mapping from output field names to the values to extract: an attribute,
``DOCUMENT_ORDER``, or a selector for nested elements."""

DOCUMENT_ORDER = "#order"
_PARSE_BATCH_SIZE = 16


def extract_elements(
    documents: DataFrame, xml_col: str, selectors: Mapping[str, Selector]
) -> DataFrame:
    """Add ``well_formed`` and one array of structs per selector, in document order.

    Element namespaces are ignored, and missing attributes are null. The ``xml_col`` value is
    kept only for malformed documents, whose arrays are empty.
    """
    selectors = dict(selectors)
    track_order = any(map(_needs_order, selectors.values()))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PARSE_BATCH_SIZE):
                chunk = batch.slice(start, _PARSE_BATCH_SIZE)
                roots = [
                    _parse(document, track_order)
                    for document in chunk[xml_col].to_pylist()
                ]
                well_formed = pa.array([root is not None for root in roots])
                input_cols = {
                    name: pa.concat_arrays([chunk[name]]) for name in chunk.schema.names
                }
                input_cols[xml_col] = pc.if_else(well_formed, None, input_cols[xml_col])
                extracted_cols = {
                    name: _collect_elements(roots, selector)
                    for name, selector in selectors.items()
                }
                yield pa.record_batch(
                    {**input_cols, "well_formed": well_formed, **extracted_cols}
                )

    new_fields = [
        StructField(n, from_arrow_type(_collect_elements([], s).type))
        for n, s in selectors.items()
    ]
    schema = StructType(
        [*documents.schema, StructField("well_formed", BooleanType()), *new_fields]
    )
    return documents.mapInArrow(extract, schema.toNullable())


def _needs_order(wanted: str | Selector) -> bool:
    if isinstance(wanted, str):
        return wanted == DOCUMENT_ORDER
    return any(map(_needs_order, wanted[1].values()))


def _parse(
    document: str | bytes | None, track_order: bool
) -> ElementTree.Element | None:
    try:
        root = ElementTree.fromstring(document or "")
    except (ElementTree.ParseError, LookupError, ValueError):
        return None
    for position, element in enumerate(root.iter()):
        if element.tag[0] == "{":
            element.tag = element.tag.rpartition("}")[2]
        if track_order:
            element.set(DOCUMENT_ORDER, position)
    return root


def _collect_elements(
    parents: Sequence[ElementTree.Element | None], selector: Selector
) -> pa.ListArray:
    """Return the list of elements matching the selector within each parent."""
    tag, field_specs = selector
    groups = [[] if parent is None else list(parent.iter(tag)) for parent in parents]
    elements = list(chain.from_iterable(groups))

    def extract_values(spec: str | Selector) -> pa.Array:
        if not isinstance(spec, str):
            return _collect_elements(elements, spec)
        arrow_type = pa.int32() if spec == DOCUMENT_ORDER else pa.string()
        return pa.array([element.get(spec) for element in elements], arrow_type)

    structs = pa.StructArray.from_arrays(
        [extract_values(spec) for spec in field_specs.values()], list(field_specs)
    )
    offsets = pa.array(accumulate(map(len, groups), initial=0), pa.int32())
    return pa.ListArray.from_arrays(offsets, structs)
