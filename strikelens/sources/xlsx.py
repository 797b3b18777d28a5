"""A minimal .xlsx (ECMA-376) parser that reads the cell values of a workbook's first sheet."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# IDs of the built-in date and time number formats.
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
# Quoted text, escaped characters, padding and bracketed colours or locales in a format code.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
# Exceptions raised by the zip and XML readers on corrupt, encrypted or non-xlsx content.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class UnreadableWorkbookError(ValueError):
    """Raised when the content is empty, truncated or not a valid workbook."""


def first_sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Yield the row number and cells of each non-empty row, from column A to its last value.

    Dates are formatted as ``yyyy-MM-dd HH:mm:ss``; all other values are returned as the stored text.
    """
    if not content:
        raise UnreadableWorkbookError("the file is empty")
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            yield from _Workbook(package).first_sheet_rows()
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableWorkbookError(f"{type(error).__name__}: {error}") from error


def _parse_rich_text(item: Element, namespace: str) -> str:
    runs = [item, *item.findall(f"{namespace}r")]
    return "".join(run.findtext(f"{namespace}t", "") for run in runs)


def _parse_column_index(cell_ref: str) -> int:
    column_number = 0
    for letter in cell_ref[:3].rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that use a date or time format."""
    is_date_format = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = any(
            symbol in symbols for symbol in "ymdhs"
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


class _Workbook:
    """An open .xlsx package, with the shared strings and date styles that its cells reference."""

    def __init__(self, package: zipfile.ZipFile):
        self.package = package
        workbook = self._parse("xl/workbook.xml")
        self.namespace = workbook.tag.removesuffix("workbook")

        parts = {}
        for rel in self._parse("xl/_rels/workbook.xml.rels"):
            target = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = (
                target
            )
        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        attributes = {
            name.rpartition("}")[2]: value for name, value in first_sheet.items()
        }
        self.sheet_part = parts[attributes["id"]]

        shared_strings = (
            self._parse(parts["sharedStrings"]) if "sharedStrings" in parts else ()
        )
        self.strings = [
            _parse_rich_text(item, self.namespace) for item in shared_strings
        ]
        self.date_styles = (
            _find_date_styles(self._parse(parts["styles"])) if "styles" in parts else ()
        )
        uses_1904_epoch = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.iterfind("{*}workbookPr")
        )
        self.epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self.package.read(part))

    def first_sheet_rows(self) -> Iterator[tuple[int, list[str | None]]]:
        row_no, row_tag = 0, f"{self.namespace}row"
        with self.package.open(self.sheet_part) as sheet:
            for _, element in ElementTree.iterparse(sheet):
                if element.tag == row_tag:
                    row_no = int(element.get("r", row_no + 1))
                    if row_no.bit_length() > 63:
                        raise ValueError("a row number is out of range")
                    if cells := self._cells(element):
                        yield row_no, cells
                    element.clear()

    def _cells(self, row: Element) -> list[str | None]:
        values, column = {}, -1
        for cell in row:
            column = (
                _parse_column_index(cell.get("r")) if "r" in cell.attrib else column + 1
            )
            if value := self._value(cell):
                values[column] = value
        return [values.get(index) for index in range(max(values, default=-1) + 1)]

    def _value(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{self.namespace}v")
        if cell_type == "inlineStr":
            return "".join(_parse_rich_text(item, self.namespace) for item in cell)
        if raw_value and cell_type == "s":
            return self.strings[int(raw_value)]
        if raw_value and cell_type == "n" and cell.get("s", "0") in self.date_styles:
            return self._timestamp(raw_value)
        return raw_value

    def _timestamp(self, serial: str) -> str:
        try:
            days = float(serial)
            # Excel's 1900 date system incorrectly treats 1900 as a leap year.
            days += self.epoch.year == 1899 and 1 <= days < 60
            return (self.epoch + timedelta(seconds=round(days * 86_400))).isoformat(" ")
        except (OverflowError, ValueError):
            return serial
