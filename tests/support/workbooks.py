"""Build minimal Excel workbooks from raw XML parts, so that tests control exactly how each cell is stored."""

import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Cell style indexes: general, a built-in date, a custom date, and a currency format that contains letters.
GENERAL, BUILT_IN_DATE, CUSTOM_DATE, MONEY = range(4)
_CUSTOM_FORMATS = {164: "dd\\-mmm\\-yyyy", 165: '[Red]#,##0.00" pounds"'}


def text(value):
    return f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'


def number(value, style=GENERAL):
    return f's="{style}"><v>{value}</v>'


def shared(index):
    return f't="s"><v>{index}</v>'


def workbook(rows, shared_strings=(), from_1904=False):
    """Return XLSX bytes with ``rows`` in the first sheet, which is stored as sheet2.xml. None cells are omitted."""
    targets = {
        "worksheet": "worksheets/sheet2.xml",
        "styles": "styles.xml",
        "sharedStrings": "/xl/sharedStrings.xml",
    }
    rels = [
        f'<Relationship Id="{rel_type}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_type, target in targets.items()
    ]
    rels.append(
        f'<Relationship Id="notes" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
    )
    formats = "".join(
        f'<numFmt numFmtId="{id_}" formatCode={quoteattr(code)}/>'
        for id_, code in _CUSTOM_FORMATS.items()
    )
    styles = "".join(f'<xf numFmtId="{id_}"/>' for id_ in (0, 14, *_CUSTOM_FORMATS))
    parts = {
        "workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/><sheets>'
        '<sheet name="Data" r:id="worksheet"/><sheet name="Notes" r:id="notes"/></sheets></workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{''.join(rels)}</Relationships>",
        "styles.xml": f"<styleSheet {_MAIN_XMLNS}><numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>",
        "sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
        "worksheets/sheet1.xml": _sheet(
            [[text("amount")], [text("not part of the export")]]
        ),
        "worksheets/sheet2.xml": _sheet(rows),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def _sheet(rows):
    def render_row(row_no, cells):
        cell_elements = (
            f'<c r="{chr(ord("A") + i)}{row_no}" {cell}</c>'
            for i, cell in enumerate(cells)
            if cell
        )
        return f'<row r="{row_no}">{"".join(cell_elements)}</row>'

    body = "".join(render_row(row_no, cells) for row_no, cells in enumerate(rows, 1))
    return f"<worksheet {_MAIN_XMLNS}><sheetData>{body}</sheetData></worksheet>"
