"""Page parsing and the page-derived mark columns on small pages built here.

The pages are invented to fit the register's element ids; they are not real portal pages.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from trademill.operators import htmlparse
from trademill.operators.htmlparse import extract_page
from trademill.operators.marks import PAGE_FIELDS, mark_columns, page_marks
from trademill.operators.pages import DETAIL_COLUMNS, classify_pages, detail_pages, pager_links, result_positions

DETAIL = """<html><head><title>TM00000042 - BLUE HERON</title></head><body>
<div id="MainContent_divMainTab">
  <span id="a_txtAppNr"> TM00000042 </span>
  <span id="a_txtRegNr" style="display:none">R-1</span>
  <div><label id="a_lblStatus">Status</label></div><div>Registered</div>
  <span name="a$txtDtSubmittedDate">21 Nov 2024</span>
  <span name="a$txtDtPublication">Journal of 05/03/2025</span>
  <span name="a$txtDtExpiration">N/A</span>
  <div id="a_ctrlTM_divTMType"><div class="data">Word &amp; Figurative</div></div>
  <table id="a_ctrlApplicant_ctrlApplicant_gv"><tbody>
    <tr><th>Name</th><th>Id</th><th>Address</th></tr>
    <tr><td>Heron Foods</td><td>77</td><td>1 River Road (MY)</td></tr>
  </tbody></table>
  <table id="a_ctrlClassif_gvClassifications"><tbody>
    <tr><th>Class</th><th>Goods</th></tr>
    <tr><td>30</td><td>Tea; coffee</td></tr>
    <tr class="gridview_pager"><td><table><tbody><tr><td>1</td></tr></tbody></table></td></tr>
  </tbody></table>
</div></body></html>"""

RESULTS = """<html><head><title>Results</title></head><body>
<div id="MainContent_hdrNbItems"><h4>Search results: 1,234 record(s) found</h4></div>
<table id="MainContent_gvResults"><tbody>
<tr><th>No</th><th>Case</th></tr>
<tr><td>1</td><td><a id="MainContent_lnkBtnCaseBrowser_0" href="#"> TM1 </a></td></tr>
<tr><td>2</td><td><a id="MainContent_lnkBtnCaseBrowser_1" href="#">TM2</a></td></tr>
<tr class="gridview_pager"><td><table><tr>
<td><a href="javascript:__doPostBack('g','Page$First')">&lt;&lt;</a></td>
<td><span>1</span></td>
<td><a href="javascript:__doPostBack('g','Page$2')">2</a></td>
<td><a href="javascript:__doPostBack('g','Page$11')">...</a></td>
<td><a href="javascript:__doPostBack('g','Page$40')">&gt;&gt;</a></td>
<td><a href="javascript:__doPostBack('g','Page$2')">2</a></td>
</tr></table></td></tr>
</tbody></table>
<div id="msgDialogModal" class="modal fade"><div class="modal-body"></div></div>
</body></html>"""

NO_RESULTS = """<html><body><div id="msgDialogModal" class="modal fade show"><div class="modal-header">
<h5 class="modal-title">Information</h5></div><div class="modal-body">Your search returned no results</div></div></body></html>"""

ERROR = """<html><body><div id="msgDialogModal" class="modal fade show"><div class="modal-header">
<h5 class="modal-title"> Error </h5></div><div class="modal-body">  Invalid search criteria. </div></div></body></html>"""

HIDDEN_TAB = """<html><body><div id="MainContent_divMainTab" hidden><span id="x_txtAppNr">TM9</span></div></body></html>"""


def captures(spark, pages):
    rows = []
    for i, (html, position) in enumerate(pages):
        rows.append(
            Row(
                run_id="R", request_seq=1, navigation_id=f"01HN57P05400RY7EVYC96AY9H{i}", attempt=0,
                captured_at=dt.datetime(2024, 1, 2, 3, 4, 5), office_code="MY", filter_key="CaseNumber",
                filter_strategy="Value", filter_value="TM00000042", page_number=None, position=position,
                url="https://ipsearch.example/Detail?case=TM00000042", html=html, screenshot=None,
            )
        )
    schema = (
        "run_id string, request_seq bigint, navigation_id string, attempt smallint, captured_at timestamp, "
        "office_code string, filter_key string, filter_strategy string, filter_value string, page_number int, "
        "position int, url string, html string, screenshot binary"
    )
    return spark.createDataFrame(rows, schema)


def test_detail_page_raw_fields():
    out = extract_page(DETAIL)
    assert out["raw_application_number"] == " TM00000042 "
    assert out["raw_registration_number"] is None
    assert out["raw_status"] == "Registered"
    assert out["raw_feature"] == "Word & Figurative"
    assert out["applicants"] == [["Heron Foods", "77", "1 River Road (MY)"]]
    assert out["classifications"] == [["30", "Tea; coffee"]]
    assert out["owners"] == [] and out["histories"] == []


def test_detail_page_mark_columns(spark):
    m = page_marks(captures(spark, [(DETAIL, 1)])).first()
    assert m.name == "TM00000042 - BLUE HERON"
    assert m.application_number == "TM00000042"
    assert m.application_date == dt.date(2024, 11, 21)
    assert m.publication_date == dt.date(2025, 3, 5)
    assert m.registration_number is None and m.expiry_date is None
    assert m.feature == "Combined"
    assert [tuple(a) for a in m.applicants] == [("Heron Foods", None, "1 River Road", "MY")]
    assert [tuple(c) for c in m.classifications] == [("30", None, "Tea; coffee")]
    assert m.events == [{"publication_status": "Registered"}]
    assert m.owners == [] and m.histories == [] and m.correspondents == []
    assert m.tags["pageNumber"] == "1" and m.tags["position"] == "1"


def test_labels_and_hits(spark):
    df = captures(spark, [(DETAIL, 1), (RESULTS, None), (NO_RESULTS, None), (ERROR, None), (HIDDEN_TAB, 2), ("", 3), (None, 4)])
    got = {(r.position, r.label, r.hits, r.message) for r in classify_pages(df).collect()}
    assert got == {
        (1, "detail", None, None),
        (None, "results", 1234, None),
        (None, "no_results", None, None),
        (None, "error", None, "Invalid search criteria."),
        (2, "unrecognized", None, None),
        (3, "unrecognized", None, None),
        (4, "unrecognized", None, None),
    }


def test_copies_count_once(spark):
    df = captures(spark, [(RESULTS, None)])
    labels = classify_pages(df.unionByName(df)).collect()
    assert len(labels) == 1


def test_result_hits_and_pager(spark):
    df = captures(spark, [(RESULTS, None)])
    hits = sorted((r.position, r.page_number, r.case_text) for r in result_positions(df).collect())
    assert hits == [(1, 1, "TM1"), (2, 1, "TM2")]
    links = sorted((r.linked_page, r.current_page) for r in pager_links(df).collect())
    assert links == [(2, 1), (11, 1)]


def test_duplicate_listings(spark):
    from trademill.operators.pages import duplicate_listings

    page = RESULTS.replace(">TM2<", "> TM1<")
    got = [(r.case_text, r.times, r.positions) for r in duplicate_listings(captures(spark, [(page, None)])).collect()]
    assert got == [("TM1", 2, [1, 2])]


def test_caller_spec_for_another_office(spark):
    from trademill.operators.specs import extract_with_specs

    # An invented page layout for a second office.
    other = """<html><body><div id="record"><p id="x_appno">  XX-1 </p>
    <table id="x_owners"><tr><th>Owner</th></tr><tr><td>Acme</td><td>(DE)</td></tr></table></div></body></html>"""
    spec = {
        "fields": {"application_number": {"tag": "p", "attrs": ["id"], "endswith": ["_appno"]}},
        "grids": {"owners": {"id_equals": "x_owners", "rows": "party"}},
    }
    df = captures(spark, [(DETAIL, 1), (other, 2)]).withColumn(
        "office_code", F.when(F.col("position") == 2, "XX").otherwise("MY")
    )
    out = {r.position: r for r in extract_with_specs(df, {"XX": spec}, marker=None).collect()}
    assert out[1].fields["raw_application_number"] == " TM00000042 "
    assert out[1].grids["applicants"] == [["Heron Foods", "77", "1 River Road (MY)"]]
    assert out[2].fields == {"application_number": "  XX-1 "}
    assert out[2].grids == {"owners": [["Acme", "(DE)"]]}


def test_visibility_rules():
    page = """<html><body><div id="MainContent_divMainTab">
      <span id="a_txtAppNr" hidden>TM-HIDDEN</span>
      <span id="b_txtAppNr">TM-VISIBLE</span>
      <div style="visibility: hidden"><span id="c_txtRegNr">R-1</span></div>
      <span name="x$txtCaseType">   </span>
      <span name="x$txtJournalNumber"> J1 </span>
      <span id="s_lblCurrentStatus" style="DISPLAY:NONE">Old</span>
      <div><label id="x_lblStatus">Status</label></div><div> Registered </div>
      <table id="MainContent_ctrlHistoryList_gvHistory">
        <tr><th class="headersorteddown">Date</th></tr>
        <tr><td>1/2/2020</td><td>Filed</td></tr>
      </table>
    </div></body></html>"""
    out = extract_page(page)
    assert out["raw_application_number"] == "TM-VISIBLE"
    assert out["raw_registration_number"] is None
    assert out["raw_application_type"] is None
    assert out["raw_journal_number"] == " J1 "
    assert out["raw_status"] == " Registered "
    assert out["histories"] == [["1/2/2020", "Filed"]]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<table>", "</table>", "<tr>", "</tr>", "<td>", "</td>", "<th>", "<tbody>", "</tbody>",
                '<div id="MainContent_divMainTab">', "</div>", '<span id="a_txtAppNr">', "</span>",
                '<tr class="gridview_pager">', '<table id="x_ctrlApplicant_ctrlApplicant_g">', "<br>", "<!-- c -->",
                '<span name="$txtDtPublication">', "&amp;", "&nbsp;", "&#0;", "<script>if (a < b) {}</script>",
                "text", " ", "\u00a0", "<", ">", "</p>", '<a id="lnkBtnCaseBrowser_3" href="?Page$2">', "</a>",
            ]
        ),
        max_size=40,
    )
)
def test_parser_never_fails_on_tag_soup(parts):
    out = extract_page("".join(parts))
    assert set(out) >= {"title", "raw_application_number", "applicants", "hits_listed"}


def outline(node):
    return node if isinstance(node, str) else (node.tag, node.attrs, node.hidden, [outline(c) for c in joined(node.children)])


def joined(children):
    """Neighbouring texts as one."""
    out = []
    for c in children:
        if isinstance(c, str) and out and isinstance(out[-1], str):
            out[-1] += c
        else:
            out.append(c)
    return out


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<!DOCTYPE html>", "<title>", "</title>", "<table>", "</table>", "<tr>", "<TR>", "</tr>", "<td>", "</td >", "</td>", "<th>",
                '<div style="display: none">', "<div hidden>", "</div>", '<span id="a&amp;b" name="x>y">', '<span id="&lt" ID="2">', "</span>",
                "<br/>", "<br>", '<i class="a"/>', "<!-- c -->", "<!-->", "<script>", "</script>", "<textarea>", "&amp", "&nbsp;", "text", " ",
                "<", ">", "< b>", "</>", "<?x?>", "<tr><td>a</td><td></td></tr>", "<tr><th>b &amp; c</th></tr>", "<tr><td>d</td><th>e</th></tr>",
            ]
        ),
        max_size=25,
    )
)
def test_plainly_written_pages_give_the_same_tree(parts):
    page = "".join(parts)
    general = htmlparse._TreeBuilder()
    general.feed(page)
    general.close()
    assert outline(htmlparse.parse_html(page)) == outline(general.tree.root)


def test_each_different_tag_is_read_once():
    htmlparse._plain_tag.cache_clear()
    for _ in range(3):
        assert extract_page(DETAIL)["raw_application_number"] == " TM00000042 "
    read = htmlparse._plain_tag.cache_info()
    assert 0 < read.misses <= len(set(re.findall("<[^<>]*>", DETAIL))) < read.hits


def test_plain_rows_are_read_as_a_whole():
    rows = "".join(f"<tr><td>day {i}</td><td>a &amp; b</td><td></td></tr>" for i in range(50))
    page = f'<div id="MainContent_divMainTab"><table id="MainContent_ctrlHistoryList_gvHistory"><tr><th>Date</th></tr>{rows}</table></div>'
    assert extract_page(page)["histories"] == [["Date"], *([f"day {i}", "a & b", ""] for i in range(50))]
    # An element for each row, none for its cells.
    assert len(htmlparse.Page(page).all) == 2 + 51


def test_elements_of_text_are_read_as_a_whole():
    htmlparse._plain_tag.cache_clear()
    spans = "".join(f'<span id="s{i}">text {i} &amp; more</span>' for i in range(50))
    page = htmlparse.Page(f"<div>{spans}</div>")
    assert [n.text() for n in page.tagged("span")] == [f"text {i} & more" for i in range(50)]
    # Their end tags are not looked up.
    read = htmlparse._plain_tag.cache_info()
    assert read.hits + read.misses == 50 + 2


def full_page():
    """An invented page with every field and grid."""
    texts = [f'<span id="a{ends[0]}" name="a{ends[0]}">12/03/2024</span>' for _, _, ends in htmlparse.TEXT_FIELDS.values()]
    data = [f'<div id="a{ends[0]}"><div class="data">Word</div></div>' for _, ends in htmlparse.DATA_FIELDS.values()]
    ids = [f"a_ctrlApplicant_ctrl{role}_gv" for role in ("Applicant", "Agent", "AddressForService", "Owner")] + ["a_ctrlClassif_gvClassifications"]
    grids = [f'<table id="{i}"><tr><td>one</td><td>two</td><td>three (MY)</td></tr></table>' for i in ids]
    documents = '<table id="MainContent_ctrlDocumentList_gvDocuments"><tr><td><a href="/get?id=1">img</a></td><td>TM Image</td></tr></table>'
    history = '<table id="MainContent_ctrlHistoryList_gvHistory"><tr><td>2024-03-12</td><td>Filed</td></tr></table>'
    status = '<span id="a_lblCurrentStatus">Filed</span>'
    inner = "".join([*texts, *data, *grids, documents, history, status])
    return f'<title>A mark</title><div id="MainContent_divMainTab">{inner}</div>'


def test_only_the_asked_for_fields_are_read():
    page, every = full_page(), extract_page(full_page())
    assert all(every[field] for field in htmlparse.DETAILS)
    for asked in ((), ("raw_status",), ("classifications", "raw_expiry_date")):
        some = extract_page(page, asked)
        assert {f: some[f] for f in htmlparse.DETAILS} == {f: every[f] if f in asked else None for f in htmlparse.DETAILS}


def test_mark_columns_are_made_of_the_fields_named_for_them(spark):
    details = detail_pages(captures(spark, [(full_page(), 1)])).cache()
    every = mark_columns(details)
    assert set(every.columns) == set(PAGE_FIELDS)

    def value(marks, column):
        return marks.select(F.lit(column).alias("column"), F.to_json(F.struct(column)).alias("value"))

    whole = some = None
    for column, fields in PAGE_FIELDS.items():
        unread = {f: F.lit(None).cast(details.schema[f].dataType) for f in DETAIL_COLUMNS if f not in (*fields, "title")}
        one = value(mark_columns(details.withColumns(unread)), column)
        some = one if some is None else some.union(one)
        whole = value(every, column) if whole is None else whole.union(value(every, column))
    whole = {r.column: r.value for r in whole.collect()}
    assert "{}" not in whole.values()
    assert {r.column: r.value for r in some.collect()} == whole
