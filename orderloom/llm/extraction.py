"""Extract all visible text from web pages, preserving layout."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import quoted
from orderloom.llm.html_layout import render_lines
from orderloom.llm.html_tree import parse


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the HTML column with each page's ``title`` and visible ``text``.

    Paragraphs and headings are separated by blank lines, list items get bullets or numbers and are
    indented by depth, table cells are aligned in columns, and preformatted text keeps its spacing.
    Scripts, styles, comments and templates are dropped, as is content hidden by an attribute, an
    inline style or a simple rule in an embedded stylesheet. External stylesheets are not fetched,
    and no boilerplate removal is applied.

    Malformed markup is never rejected, and each page is parsed in full regardless of size or depth.
    Only padding is limited: a table that would be almost all whitespace is left unaligned, and
    indentation stops growing at 256 columns. A null page yields two empty strings, and empty input
    yields no rows. Duplicate rows are preserved, and existing ``title`` or ``text`` columns are
    overwritten. No shuffle is required.
    """
    result_type = pa.struct({"title": pa.string(), "text": pa.string()})

    def render_batch(batch: pa.Array) -> Iterator[tuple[str, str]]:
        for markup in batch:
            root, title = parse((markup.as_py() or b"").decode("utf-8-sig", "replace"))
            yield title, "\n".join(render_lines(root))

    @F.arrow_udf("struct<title: string, text: string>")
    def render_page(batch: pa.Array) -> pa.Array:
        return pa.array(render_batch(batch), result_type)

    other_cols = [
        quoted(name) for name in pages.drop(html_col, "title", "text").columns
    ]
    page = render_page(F.col(quoted(html_col)).cast("binary"))
    return pages.select(*other_cols, page.alias("text")).select(*other_cols, "text.*")
