"""Column expressions over RDF terms written in N-Triples spelling.

A term starting with ``<`` is an IRI, with ``"`` a literal, with ``_:`` a blank node; a resource is
an IRI or a blank node. All expressions are built-in Spark functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iri(term: Column | str) -> Column:
    return _col(term).startswith("<")


def is_literal(term: Column | str) -> Column:
    return _col(term).startswith('"')


def is_blank(term: Column | str) -> Column:
    return _col(term).startswith("_:")


def is_resource(term: Column | str) -> Column:
    t = _col(term)
    return t.startswith("<") | t.startswith("_:")


def term_kind(term: Column | str) -> Column:
    """``iri``, ``literal``, ``blank`` or ``other`` from the first characters of the term."""
    t = _col(term)
    return (
        F.when(t.startswith("<"), F.lit("iri"))
        .when(t.startswith('"'), F.lit("literal"))
        .when(t.startswith("_:"), F.lit("blank"))
        .otherwise(F.lit("other"))
    )


def term_label(term: Column | str) -> Column:
    """Display label of a term.

    For an IRI: the text after its last ``#`` or ``/`` (whichever comes later) without the final
    ``>``, URL-decoded as UTF-8 with ``+`` read as a space; a malformed escape leaves the text as it
    is. Other terms, terms containing ``^^`` and IRIs with neither separator get an empty label.
    """
    t = _col(term)
    tail = F.regexp_extract(t, r"[/#]([^/#]*)$", 1)
    raw = F.regexp_replace(tail, r">$", "")
    decoded = F.coalesce(F.try_url_decode(raw), raw)
    labelled = t.startswith("<") & ~t.contains("^^") & t.rlike("[/#]")
    return F.when(labelled, decoded).otherwise(F.lit(""))


# A literal: the quoted lexical text (first quote not escaped by an odd run of backslashes), then an
# optional @language tag or ^^<datatype>.
LITERAL_PATTERN = r'(?s)^"((?:[^"\\]++|\\.)*+)"(.*)$'


def literal_value(term: Column | str) -> Column:
    """Lexical text of a literal between its quotes, escapes kept; null without a closing quote."""
    t = _col(term)
    ok = t.rlike(LITERAL_PATTERN)
    return F.when(ok, F.regexp_extract(t, LITERAL_PATTERN, 1))


def literal_datatype(term: Column | str) -> Column:
    """The ``<IRI>`` after ``^^``, brackets kept; null when absent or when the literal is unclosed."""
    t = _col(term)
    rest = F.regexp_extract(t, LITERAL_PATTERN, 2)
    dt = F.regexp_extract(rest, r"^\^\^(<.*>)$", 1)
    return F.when(t.rlike(LITERAL_PATTERN) & (dt != ""), dt)


def literal_lang(term: Column | str) -> Column:
    """The language tag after ``@``, case kept; null when absent or when the literal is unclosed."""
    t = _col(term)
    rest = F.regexp_extract(t, LITERAL_PATTERN, 2)
    lang = F.regexp_extract(rest, r"^@(.+)$", 1)
    return F.when(t.rlike(LITERAL_PATTERN) & (lang != ""), lang)


def slash_suffix(term: Column | str) -> Column:
    """Text after the last ``/`` of the term (the whole term if it has none), final ``>`` kept."""
    return F.substring_index(_col(term), "/", -1)


def hash_suffix(term: Column | str) -> Column:
    """Text after the last ``#`` of the term (the whole term if it has none), final ``>`` kept."""
    return F.substring_index(_col(term), "#", -1)


def strip_quote_marks(term: Column | str) -> Column:
    """Delete double quotes, apostrophes, backticks and acute accents from a term."""
    return F.translate(_col(term), "\"'`´", "")


def unescaped(text: Column | str) -> Column:
    r"""A literal's text with its escapes decoded: ``\n``, ``\"``, ``\u00E9``, ``\U0001F600`` and so on.

    An escape that stands for no character is left out.
    """
    t = _col(text)
    pieces = F.regexp_extract_all(t, F.lit(r"(?s)\\U[0-9A-Fa-f]{8}|\\u[0-9A-Fa-f]{4}|\\.|[^\\]+"), F.lit(0))

    def decoded(piece: Column) -> Column:
        code = F.lpad(F.substring(piece, 3, 8), 8, "0")
        number = F.conv(code, 16, 10).cast("long")
        character = F.when((number <= 0x10FFFF) & ~number.between(0xD800, 0xDFFF), F.decode(F.unhex(code), "UTF-32")).otherwise("")
        control = F.translate(F.substring(piece, 2, 1), "tbnrf", "\t\b\n\r\f")
        return F.when(piece.rlike(r"^\\[uU][0-9A-Fa-f]{4}"), character).when(piece.startswith("\\"), control).otherwise(piece)

    return F.when(t.contains("\\"), F.array_join(F.transform(pieces, decoded), "")).otherwise(t)
