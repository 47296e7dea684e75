"""Splitting large XML documents into one row per record.

A record starts at the exact text ``<Tag `` (the tag name followed by one
space, so an attribute-less ``<Tag>`` and longer names such as ``<TagSet>``
do not start one) and ends at the first following ``</Tag>``. Scanning is
sequential and non-overlapping, like a record reader over the file bytes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record_pattern(tag: str) -> str:
    """Java regular expression matching one record span of element ``tag``."""
    t = re.escape(tag)
    return f"(?s)<{t} .*?</{t}>"


def split_records(files: DataFrame, content_col: str = "content",
                  tag: str = "MedlineCitation", keep=("file_id", "file_name")) -> DataFrame:
    """One row per record span in each document row.

    Returns the ``keep`` columns, ``ordinal`` (1-based position of the span in
    its document) and ``xml`` (the span, character for character). A document
    delivered twice yields its records twice.
    """
    spans = F.regexp_extract_all(F.col(content_col), F.lit(record_pattern(tag)), F.lit(0))
    return (files.select(*keep, F.posexplode(spans).alias("pos", "xml"))
            .select(*keep, (F.col("pos") + 1).cast("int").alias("ordinal"), "xml"))


def first_element_integer(xml: Column, element: str) -> Column:
    """The integer text of the first ``<element ...>`` in ``xml``, else null."""
    e = re.escape(element)
    text = F.regexp_extract(xml, f"<{e}(?:\\s[^>]*)?>([^<]*)<", 1)
    return text.try_cast("bigint")


def well_formed_cause(xml: Column) -> Column:
    """Null when ``xml`` is a well-formed XML element, else a short cause text.

    Screens with Spark's streaming XML reader in permissive mode, which marks
    a record it cannot parse (a raw ``&``, an unclosed element, ...) as corrupt.
    """
    parsed = F.from_xml(xml, "struct<_corrupt_record: string>",
                        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    return F.when(xml.isNull(), F.lit("null record")).when(
        parsed.isNull() | parsed["_corrupt_record"].isNotNull(),
        F.lit("malformed XML: the record is not a well-formed element"))


_ATTRIBUTES = r"""(\s(?:[^>"'/]|"[^"]*"|'[^']*'|/(?!>))*)?"""


def marked_texts(xml: Column, elements: list[str], path: str) -> Column:
    """Whole texts of chosen elements of a well-formed record, each as ``Element;text``, in document order.

    ``path`` is an XPath that selects the text nodes wanted; those of one
    element, nested markup and CDATA included, are joined. A mark that is unique
    to the record stands in front of each of ``elements``, so one evaluation
    gives them all and an empty element gives an empty text.
    """
    names = "|".join(map(re.escape, elements))
    mark = F.concat(F.lit("#"), F.md5(xml))
    # Text that touches CDATA would count as one node, of which only the first part is returned.
    apart = F.regexp_replace(F.regexp_replace(xml, r"<!\[CDATA\[", "<_/>$0"), r"\]\]>", "$0<_/>")
    opened = F.regexp_replace(apart, f"<({names}){_ATTRIBUTES}/>", "<$1$2></$1>")
    marked = F.regexp_replace(opened, F.lit(f"<({names}){_ATTRIBUTES}>"), F.concat(F.lit("$0"), mark, F.lit("$1;")))
    text = F.array_join(F.xpath(marked, F.lit(path)), "")
    pieces = F.split(text, mark)
    return F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))


def texts_of(marked: Column, element: str) -> Column:
    """The texts of ``element`` among the ``marked_texts``."""
    start = element + ";"
    return F.transform(F.filter(marked, lambda piece: piece.startswith(start)), lambda piece: F.substring(piece, len(start) + 1, 2**31 - 1))
