"""Canonicalize URLs so that variants of the same address compare equal.

The scheme, credentials, port and fragment are dropped. The host is lowercased and Punycode-encoded. Percent escapes
are decoded repeatedly until none remain, then reapplied only where required. Empty and dot path segments are resolved,
and query parameters are sorted.
"""

from __future__ import annotations

import re
from contextlib import suppress
from urllib.parse import quote, unquote_to_bytes

import pyarrow as pa
from pyspark.sql import Column

from crosswalk.llm.batches import map_texts
from crosswalk.llm.columns import sanitize_text

# Optional scheme and credentials, host, optional port, path, optional query.
URL_PATTERN = re.compile(
    r"(?:[A-Za-z][A-Za-z0-9+.-]*:(?=[/\\]{2}))?(?:[/\\]{2})?(?:[^/\\?#]*@)?"
    r"(\[[^\]]*\]|[^/\\?#:]*)(?::[0-9]*)?([^?#]*)\??([^#]*)"
)

# Dot characters that separate the labels of an internationalized domain name.
LABEL_SEPARATOR = re.compile("[.。．｡]")

# Characters left unescaped in path segments and query parameters, in addition to letters, digits and "-._~".
SAFE_CHARS = "!$'()*,:;@"

URL_PART_FIELDS = ("labels", "segments", "parameters")


def canonical(url: str) -> tuple[list[str], list[str], list[str]]:
    """Return a URL's canonical host labels, path segments and sorted, distinct ``name=value`` query parameters."""
    host, path, query = URL_PATTERN.match(re.sub("[\t\r\n]", "", url).strip()).groups()
    labels = LABEL_SEPARATOR.split(
        _percent_decode(host).decode(errors="replace").lower()
    )
    segments = []
    for segment in re.split(rb"[/\\]", _percent_decode(path)):
        if segment == b"..":
            del segments[-1:]
        elif segment not in (b"", b"."):
            segments.append(quote(segment, SAFE_CHARS))
    pairs = (
        parameter.partition("=")[::2]
        for parameter in query.replace("+", " ").split("&")
        if parameter
    )
    parameters = {
        "=".join(quote(_percent_decode(component), SAFE_CHARS) for component in pair)
        for pair in pairs
    }
    return (
        [_encode_host_label(label) for label in labels if label],
        segments,
        sorted(parameters),
    )


def parse_url_parts(column: str) -> Column:
    """Parse a URL column into a struct of canonical ``URL_PART_FIELDS``. Null URLs yield empty arrays."""
    struct_type = pa.struct({name: pa.list_(pa.string()) for name in URL_PART_FIELDS})

    def parse_batch(urls: pa.Array) -> pa.Array:
        return pa.array(list(map(canonical, urls.to_pylist())), struct_type)

    return map_texts(
        lambda: parse_batch,
        ", ".join(f"{name} array<string>" for name in URL_PART_FIELDS),
        sanitize_text(column),
    )


def _percent_decode(text: str) -> bytes:
    data = text.encode()
    while (decoded := unquote_to_bytes(data)) != data:
        data = decoded
    return data


def _encode_host_label(label: str) -> str:
    """Encode a host label as Punycode, falling back to percent-encoding for invalid labels."""
    with suppress(UnicodeError):
        label = label.encode("idna").decode()
    return quote(label, "[:]")
