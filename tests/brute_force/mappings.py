"""Reference implementations of the mapping jobs, using DOM trees and exhaustive graph search."""

from __future__ import annotations

from collections import defaultdict
from functools import cache
from itertools import pairwise
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support import read_records

__all__ = [
    "field_lineage_paths",
    "mapping_attributes",
    "mapping_catalog_build",
    "mapping_connector_check",
    "mapping_fields",
    "mapping_intents",
    "mapping_lineage_edges",
    "mapping_logic",
    "mapping_migration_groups",
    "mapping_pattern_groups",
    "mapping_ports",
    "mapping_run_waves",
    "mapping_schema_drift",
    "mapping_summary",
    "stream_mapping_catalog",
    "table_impact",
]

TYPE_ATTRIBUTES = ("DATATYPE", "PRECISION", "SCALE")
CONNECTOR_ATTRIBUTES = ("FROMINSTANCE", "FROMFIELD", "TOINSTANCE", "TOFIELD")
FIELD_TAGS = {
    "SOURCE": "SOURCEFIELD",
    "TARGET": "TARGETFIELD",
    "TRANSFORMATION": "TRANSFORMFIELD",
}


@cache
def documents(folder):
    """Return the parsed XML documents keyed by ``doc_id``, skipping malformed ones."""
    parsed = {}
    for row in read_records(folder, "mapping_exports"):
        try:
            parsed[row["doc_id"]] = minidom.parseString(row["xml_text"] or "")
        except ExpatError:
            continue
    return parsed


def find(node, tag):
    return list(node.getElementsByTagNameNS("*", tag))


def attr(element, name):
    return element.getAttribute(name) if element.hasAttribute(name) else None


def low(element, name="NAME"):
    value = attr(element, name)
    return value and value.lower()


def _first_non_empty_attr(element, *names):
    return next(filter(None, (attr(element, name) for name in names)), None)


def _find_fields(doc, parent_tag):
    return [
        field
        for element in find(doc, parent_tag)
        for field in find(element, FIELD_TAGS[parent_tag])
    ]


def _get_mapping_name(doc, default="unknown_mapping"):
    names = [attr(m, "NAME") for m in find(doc, "MAPPING") if m.hasAttribute("NAME")]
    return names[-1] if names else default


def _get_settings(transform):
    pairs = [
        (
            _first_non_empty_attr(s, "NAME", "name"),
            _first_non_empty_attr(s, "VALUE", "value"),
        )
        for s in find(transform, "TABLEATTRIBUTE")
    ]
    return {name: value for name, value in pairs if name}


def _get_expression(port):
    return _first_non_empty_attr(port, "EXPRESSION", "EXPR", "DEFAULTVALUE")


def _iter_elements(folder, tag):
    for doc_id, doc in documents(folder).items():
        for position, element in enumerate(find(doc, tag), start=1):
            yield doc_id, position, element


def _exports_by_name(folder, default):
    export_times = {
        row["doc_id"]: row["exported_at"]
        for row in read_records(folder, "mapping_exports")
    }
    groups = defaultdict(list)
    for doc_id, doc in documents(folder).items():
        groups[_get_mapping_name(doc, default)].append(
            (export_times[doc_id], doc_id, doc)
        )
    return {name: sorted(group) for name, group in groups.items() if name is not None}


def mapping_catalog_build(folder):
    for row in read_records(folder, "mapping_exports"):
        doc = documents(folder).get(row["doc_id"])
        if doc is None:
            yield row["doc_id"], "malformed", *[None] * 7
            continue
        element_groups = [
            find(doc, "SOURCE"),
            find(doc, "TARGET"),
            _find_fields(doc, "SOURCE") + _find_fields(doc, "TARGET"),
            find(doc, "TRANSFORMATION"),
            _find_fields(doc, "TRANSFORMATION"),
            find(doc, "CONNECTOR"),
        ]
        yield row["doc_id"], "ok", _get_mapping_name(doc), *map(len, element_groups)


def mapping_fields(folder):
    for tag in ("SOURCE", "TARGET"):
        for doc_id, position, table in _iter_elements(folder, tag):
            row_prefix = (
                doc_id,
                _get_mapping_name(documents(folder)[doc_id]),
                tag.lower(),
                position,
                low(table),
            )
            fields = find(table, FIELD_TAGS[tag])
            for field_position, field in enumerate(fields, start=1):
                yield *row_prefix, field_position, low(field), *(
                    attr(field, name) for name in TYPE_ATTRIBUTES
                )
            if not fields:
                yield *row_prefix, 0, *[None] * 4


def mapping_ports(folder):
    for doc_id, position, transform in _iter_elements(folder, "TRANSFORMATION"):
        row_prefix = doc_id, position, low(transform), attr(transform, "TYPE")
        ports = find(transform, "TRANSFORMFIELD")
        for port_position, port in enumerate(ports, start=1):
            yield *row_prefix, port_position, low(port), *(
                attr(port, name) for name in TYPE_ATTRIBUTES
            ), _get_expression(port)
        if not ports:
            yield *row_prefix, 0, *[None] * 5


def mapping_attributes(folder):
    for doc_id, position, transform in _iter_elements(folder, "TRANSFORMATION"):
        for name, value in _get_settings(transform).items():
            yield doc_id, position, low(transform), name, value


def mapping_lineage_edges(folder):
    for doc_id, position, edge in _iter_elements(folder, "CONNECTOR"):
        yield doc_id, position, *(low(edge, name) for name in CONNECTOR_ATTRIBUTES)


def mapping_logic(folder):
    for doc_id, _, transform in _iter_elements(folder, "TRANSFORMATION"):
        transform_type = low(transform, "TYPE") or ""
        settings = _get_settings(transform)
        for name, value in settings.items():
            key = name.lower()
            for category, is_match in {
                "filters": "cond" in key or "filter" in key,
                "joins": "join" in key,
                "lookups": "lookup" in key or "lkp" in key,
                "aggregations": "group" in key or "agg" in key,
            }.items():
                if value and is_match:
                    yield doc_id, low(transform), category, "attribute", name, value
        for category, is_match in {
            "filters": transform_type.startswith("filter") and settings,
            "joins": transform_type.startswith("join"),
            "aggregations": transform_type.startswith("agg"),
            "routers": transform_type.startswith("router"),
            "lookups": "lookup" in transform_type,
            "update_strategy": "update" in transform_type,
        }.items():
            if is_match:
                yield doc_id, low(transform), category, "type", None, None
        for port in filter(_get_expression, find(transform, "TRANSFORMFIELD")):
            yield doc_id, low(transform), "expressions", "port", low(
                port
            ), _get_expression(port)


def mapping_intents(folder):
    for doc_id, doc in documents(folder).items():
        tags = {"read"}
        for transform in find(doc, "TRANSFORMATION"):
            transform_type = low(transform, "TYPE") or ""
            join_type = next(
                (word for word in ("left", "right") if word in transform_type), "inner"
            )
            has_condition = any(
                "cond" in name.lower() for name in _get_settings(transform)
            )
            intent_checks = {
                "filter": transform_type.startswith("filter") or has_condition,
                f"join:{join_type}": "join" in transform_type,
                "lookup": "lookup" in transform_type,
                "aggregate": transform_type.startswith("agg"),
                "router": transform_type.startswith("router"),
                "merge": "update" in transform_type,
            }
            tags |= {tag for tag, is_match in intent_checks.items() if is_match}
        targets = find(doc, "TARGET")
        yield doc_id, ",".join(sorted(tags)), (
            (low(targets[0]) or "target") if targets else None
        )


def mapping_summary(folder):
    for doc_id, doc in documents(folder).items():
        tables = [
            ", ".join(low(t) or "?" for t in find(doc, tag))
            for tag in ("SOURCE", "TARGET")
        ]
        transforms = [
            (low(transform) or "?")
            + (
                f"[{transform_type}]"
                if (transform_type := attr(transform, "TYPE"))
                else ""
            )
            for transform in find(doc, "TRANSFORMATION")
        ]
        field_counts = len(_find_fields(doc, "SOURCE")), len(
            _find_fields(doc, "TARGET")
        )
        yield doc_id, _get_mapping_name(doc), *(t or "-" for t in tables), ", ".join(
            transforms
        ) or None, *field_counts


def mapping_pattern_groups(folder):
    groups = defaultdict(list)
    for doc_id, doc in documents(folder).items():
        pattern = ",".join(
            sorted(low(t, "TYPE") or "?" for t in find(doc, "TRANSFORMATION"))
        )
        groups[len(find(doc, "SOURCE")), len(find(doc, "TARGET")), pattern].append(
            doc_id
        )
    return [(*group_key, len(ids), min(ids)) for group_key, ids in groups.items()]


def mapping_connector_check(folder):
    for doc_id, doc in documents(folder).items():
        declared_types = {}
        for parent in (
            element for element in find(doc, "*") if element.localName in FIELD_TAGS
        ):
            for field in find(parent, FIELD_TAGS[parent.localName]):
                if None not in (low(parent), low(field)):
                    declared_types.setdefault(
                        (low(parent), low(field)), low(field, "DATATYPE")
                    )
        for position, edge in enumerate(find(doc, "CONNECTOR"), start=1):
            endpoints = tuple(low(edge, name) for name in CONNECTOR_ATTRIBUTES)
            data_types = declared_types.get(endpoints[:2]), declared_types.get(
                endpoints[2:]
            )
            if endpoints[:2] not in declared_types:
                yield doc_id, position, "unknown_from", *data_types
            elif endpoints[2:] not in declared_types:
                yield doc_id, position, "unknown_to", *data_types
            elif None not in data_types and data_types[0] != data_types[1]:
                yield doc_id, position, "type_change", *data_types


def mapping_schema_drift(folder):
    def get_target_schema(doc):
        fields = [
            f for target in find(doc, "TARGET")[:1] for f in find(target, "TARGETFIELD")
        ]
        named_fields = [
            field for field in reversed(fields) if field.hasAttribute("NAME")
        ]
        return {
            low(f): ":".join(low(f, attr_name) or "" for attr_name in TYPE_ATTRIBUTES)
            for f in named_fields
        }

    for name, exports in _exports_by_name(folder, None).items():
        for (_, old_id, old_doc), (_, new_id, new_doc) in pairwise(exports):
            old = get_target_schema(old_doc)
            new = get_target_schema(new_doc)
            for field in old | new:
                if old.get(field) != new.get(field):
                    change_type = (
                        "added"
                        if field not in old
                        else "retyped" if field in new else "removed"
                    )
                    yield new_id, old_id, name, field, change_type, old.get(
                        field
                    ), new.get(field)


def stream_mapping_catalog(folder):
    for name, exports in _exports_by_name(folder, "unknown_mapping").items():
        exported_at, doc_id, doc = exports[-1]
        counts = len(find(doc, "TRANSFORMATION")), len(find(doc, "CONNECTOR"))
        yield name, doc_id, exported_at, len(exports), *counts


def shortest_path_lengths(edges):
    """Return the minimum hop count for every reachable node pair, using breadth-first search."""
    successors = defaultdict(set)
    for a, b in edges:
        successors[a].add(b)
    distances, frontier, hops = {}, set(edges), 1
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            (a, c)
            for a, b in frontier
            for c in successors[b]
            if (a, c) not in distances
        }
        hops += 1
    return distances


def field_lineage_paths(folder):
    for doc_id, doc in documents(folder).items():
        edges = [
            tuple(low(edge, name) for name in CONNECTOR_ATTRIBUTES)
            for edge in find(doc, "CONNECTOR")
        ]
        distances = shortest_path_lengths(
            {(edge[:2], edge[2:]) for edge in edges if None not in edge}
        )
        sources, targets = (
            {low(t) for t in find(doc, tag)} for tag in ("SOURCE", "TARGET")
        )
        for (start, end), hops in distances.items():
            if start[0] in sources and end[0] in targets:
                yield doc_id, *start, *end, hops


def _tables(folder, tag):
    return {
        doc_id: {low(t) for t in find(doc, tag) if low(t)}
        for doc_id, doc in documents(folder).items()
    }


def table_impact(folder):
    sources = _tables(folder, "SOURCE")
    targets = _tables(folder, "TARGET")
    distances = shortest_path_lengths(
        {(a, b) for i in sources for a in sources[i] for b in targets[i]}
    )
    return [(a, b, hops) for (a, b), hops in distances.items() if a != b]


def mapping_run_waves(folder):
    sources = _tables(folder, "SOURCE")
    targets = _tables(folder, "TARGET")
    upstream = {
        i: {j for j in targets if j != i and targets[j] & sources[i]} for i in sources
    }
    waves = {}
    while ready := [
        i for i in upstream if i not in waves and upstream[i] <= waves.keys()
    ]:
        waves |= {i: 1 + max((waves[j] for j in upstream[i]), default=0) for i in ready}
    return [(i, len(upstream[i]), waves.get(i), i not in waves) for i in upstream]


def mapping_migration_groups(folder):
    sources = _tables(folder, "SOURCE")
    targets = _tables(folder, "TARGET")
    all_targets = set().union(*targets.values())
    groups = []
    for doc_id in sources:
        ids, tables = {doc_id}, (sources[doc_id] | targets[doc_id]) & all_targets
        for group in [group for group in groups if group[1] & tables]:
            groups.remove(group)
            ids, tables = ids | group[0], tables | group[1]
        groups.append((ids, tables))
    return [(doc_id, min(ids), len(ids)) for ids, _ in groups for doc_id in ids]
