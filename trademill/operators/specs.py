"""Extraction driven by a field spec per office.

A spec names, for each output field, which element holds it, and for each grid, which table
and which rows. The register's detail page is the built-in spec; a caller can pass other specs
keyed by ``office_code`` to extract a mixed corpus in the same single parse per page. Output
fields are a ``map<string,string>`` and grids a ``map<string,array<array<string>>>``, so any
spec fits one schema.

Spec layout::

    {"fields": {name: {"tag": "span" | None, "attrs": ["id", "name"], "endswith": [...]}},
     "data_fields": {name: {"tag": "div" | None, "id_endswith": [...]}},
     "grids": {name: {"id_contains" | "id_endswith" | "id_equals": text, "rows": "party" | "direct"}}}
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from trademill.operators import htmlparse as hp
from trademill.operators.pages import CAPTURE_KEY, DETAIL_MARKER


def builtin_spec() -> dict:
    """The register detail page's fields and grids."""
    grids: dict[str, dict] = {}
    for name, rule in {
        "applicants": {"id_contains": "_ctrlApplicant_ctrlApplicant_"},
        "representatives": {"id_contains": "_ctrlApplicant_ctrlAgent_"},
        "correspondents": {"id_contains": "_ctrlApplicant_ctrlAddressForService"},
        "owners": {"id_contains": "_ctrlApplicant_ctrlOwner_"},
        "classifications": {"id_endswith": "_ctrlClassif_gvClassifications"},
    }.items():
        grids[name] = {**rule, "rows": "party"}
    grids["documents"] = {"id_equals": "MainContent_ctrlDocumentList_gvDocuments", "rows": "direct"}
    grids["histories"] = {"id_equals": "MainContent_ctrlHistoryList_gvHistory", "rows": "direct"}
    return {
        "fields": {
            name: {"tag": tag, "attrs": list(attrs), "endswith": list(ends)}
            for name, (tag, attrs, ends) in hp.TEXT_FIELDS.items()
        },
        "data_fields": {name: {"tag": tag, "id_endswith": list(ends)} for name, (tag, ends) in hp.DATA_FIELDS.items()},
        "grids": grids,
    }


def _table_match(rule: dict):
    if "id_equals" in rule:
        return lambda i: i == rule["id_equals"]
    if "id_endswith" in rule:
        return lambda i: i.endswith(rule["id_endswith"])
    return lambda i: rule["id_contains"] in i


def extract_spec(html: str | None, spec: dict) -> tuple[dict, dict]:
    """(fields, grids) of one page by a spec; empty maps for a NULL or empty page."""
    if not html:
        return {}, {}
    page = hp.Page(html)
    fields = {}
    for name, f in spec.get("fields", {}).items():
        fields[name] = page.field(f.get("tag"), tuple(f.get("attrs", ["id"])), tuple(f["endswith"]))
    for name, f in spec.get("data_fields", {}).items():
        fields[name] = page.data_child(tuple(f["id_endswith"]), f.get("tag"))
    grids = {}
    for name, rule in spec.get("grids", {}).items():
        table = hp.find_table(page, _table_match(rule))
        if table is None:
            grids[name] = []
            continue
        rows = hp.party_grid_rows(table) if rule.get("rows", "party") == "party" else hp.direct_grid_rows(table, page.having("sorted_header"))
        grids[name] = [hp.row_cells(r) for r in rows]
    page.release()
    return fields, grids


SPEC_OUTPUT = StructType(
    [
        StructField("fields", MapType(StringType(), StringType())),
        StructField("grids", MapType(StringType(), ArrayType(ArrayType(StringType())))),
    ]
)


def _run(batches: Iterator[pa.RecordBatch], keep: list[str], specs: dict, default: dict) -> Iterator[pa.RecordBatch]:
    fields_t = pa.map_(pa.string(), pa.string())
    grids_t = pa.map_(pa.string(), pa.list_(pa.list_(pa.string())))
    for whole in batches:
        for start in range(0, whole.num_rows, hp.PAGES_PER_SLICE):
            batch = whole.slice(start, hp.PAGES_PER_SLICE)
            offices = batch.column(batch.schema.get_field_index("office_code")).to_pylist()
            htmls = batch.column(batch.schema.get_field_index("html")).to_pylist()
            out_f, out_g = [], []
            for office, html in zip(offices, htmls):
                f, g = extract_spec(html, specs.get(office, default))
                out_f.append(list(f.items()))
                out_g.append(list(g.items()))
            cols = [batch.column(batch.schema.get_field_index(k)) for k in keep]
            yield pa.RecordBatch.from_arrays(
                cols + [pa.array(out_f, fields_t), pa.array(out_g, grids_t)], names=keep + ["fields", "grids"]
            )


def extract_with_specs(captures: DataFrame, specs: dict[str, dict] | None = None, marker: str | None = None) -> DataFrame:
    """Distinct captures extracted by the spec of their office (the built-in spec by default).

    Every page is extracted. ``marker``, where given, first selects pages whose HTML contains it (such as
    ``DETAIL_MARKER``, the built-in detail tab's id, when all offices use the built-in layout).
    """
    specs = dict(specs or {})
    default = builtin_spec()
    keep = [*CAPTURE_KEY, "office_code"]
    src = captures if marker is None else captures.where(F.col("html").contains(marker))
    src = hp.spread(src.select(*keep, "html"))
    schema = StructType([src.schema[k] for k in keep] + SPEC_OUTPUT.fields)
    out = src.mapInArrow(lambda it: _run(it, keep, specs, default), schema)
    return out.dropDuplicates(CAPTURE_KEY)
