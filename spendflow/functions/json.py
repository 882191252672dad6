"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = r"^\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*$"
#: Follows each text in the array that is parsed, to show that the text ended where it should.
END = "end of document"


def whole_document(rows: DataFrame, text: Column) -> Column:
    """``text`` as a VARIANT if it is exactly one JSON document, else null.

    Spark's parser stops after the first document and ignores what follows.
    So the text is parsed as the first of two array elements: only after one
    complete document does the second one follow.  Of a repeated key the last
    value counts; this sets ``spark.sql.variant.allowDuplicateKeys`` in the
    session of ``rows``.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))
    last = F.try_variant_get(both, "$[1]", "string")
    return F.when(last == END, F.try_variant_get(both, "$[0]", "variant"))


def is_number_text(text: Column) -> Column:
    """Whether text is a decimal number, with an exponent or not."""
    return text.rlike(NUMBER)
