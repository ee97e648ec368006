"""URL and path expressions: RFC 3986 resolution, file names, encodings.

``resolve_url`` implements the reference-resolution algorithm of RFC 3986
section 5.2 with built-in functions: the URI-reference regular expression of
appendix B splits both URLs, and ``remove_dot_segments`` is a fold
(``aggregate``) over the path segments with a stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3986 appendix B: scheme ":" (2), "//" authority (3), path (5),
# "?" query (6), "#" fragment (8).  Groups keep their delimiters so an empty
# query or fragment is told apart from a missing one.
_URI = r"^(([^:/?#]+):)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$"


def _part(url: Column, idx: int) -> Column:
    return F.regexp_extract(url, _URI, idx)


def remove_dot_segments(path: Column) -> Column:
    """Apply ``.`` and ``..`` segments of a path (RFC 3986 5.2.4)."""
    absolute = path.startswith("/")
    segs = F.split(path, "/", -1)
    tail = F.when(absolute, F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))).otherwise(segs)
    init = F.struct(F.array().cast("array<string>").alias("st"), F.lit(False).alias("tr"))

    def step(acc: Column, seg: Column) -> Column:
        st = acc["st"]
        popped = F.slice(st, 1, F.greatest(F.size(st) - 1, F.lit(0)))
        return (
            F.when(seg == "..", F.struct(popped.alias("st"), F.lit(True).alias("tr")))
            .when(seg == ".", F.struct(st.alias("st"), F.lit(True).alias("tr")))
            .otherwise(F.struct(F.array_append(st, seg).alias("st"), F.lit(False).alias("tr")))
        )

    def finish(acc: Column) -> Column:
        st = F.when(acc["tr"], F.array_append(acc["st"], F.lit(""))).otherwise(acc["st"])
        return F.array_join(st, "/")

    joined = F.aggregate(tail, init, step, finish)
    return F.when(absolute, F.concat(F.lit("/"), joined)).otherwise(joined)


def resolve_url(base: Column, ref: Column) -> Column:
    """``ref`` resolved against ``base`` (RFC 3986 section 5.2.2).

    The branch only decides which path to normalise and which prefix and
    query to use, so the dot-segment fold runs once per row.
    """
    r_scheme, r_auth, r_path, r_query, r_frag = (_part(ref, i) for i in (1, 3, 4, 5, 6))
    b_scheme, b_auth, b_path, b_query = (_part(base, i) for i in (1, 3, 4, 5))
    own_root = (r_scheme != "") | (r_auth != "") | r_path.startswith("/")
    same_doc = ~own_root & (r_path == "")
    base_dir = F.regexp_extract(b_path, r"^(.*/)?[^/]*$", 1)
    merged = F.when((b_auth != "") & (b_path == ""), F.concat(F.lit("/"), r_path)).otherwise(
        F.concat(base_dir, r_path)
    )
    path = F.when(same_doc, b_path).otherwise(
        remove_dot_segments(F.when(own_root, r_path).otherwise(merged))
    )
    prefix = (
        F.when(r_scheme != "", F.concat(r_scheme, r_auth))
        .when(r_auth != "", F.concat(b_scheme, r_auth))
        .otherwise(F.concat(b_scheme, b_auth))
    )
    query = F.when(same_doc & (r_query == ""), b_query).otherwise(r_query)
    return F.when(ref.isNotNull() & base.isNotNull(), F.concat(prefix, path, query, r_frag))


def link_file_name(href: Column) -> Column:
    """Text after the last ``/`` once outer slashes are removed.

    Query and fragment stay and nothing is percent-decoded.
    """
    return F.substring_index(F.btrim(href, F.lit("/")), "/", -1)


def parent_directory(path: Column) -> Column:
    """Everything up to and including the last ``/``."""
    return F.regexp_extract(path, r"^(.*/)", 1)


def base_name(path: Column) -> Column:
    """Everything after the last ``/``."""
    return F.substring_index(path, "/", -1)


def ancestor_directories(path: Column) -> Column:
    """Every proper prefix of a path that ends in ``/``, shortest first.

    ``/a/b/c`` gives ``["/", "/a/", "/a/b/"]``; used to turn a prefix match
    into an equi-join on the directory.
    """
    parts = F.split(path, "/", -1)
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
    )


def relative_to(url: Column, root: str) -> Column:
    """The text of ``url`` after ``root``; null when it does not start with it."""
    return F.when(url.startswith(root), F.substring(url, len(root) + 1, 1 << 30))


def strip_quotes(text: Column) -> Column:
    """Remove ``"`` characters from both ends (``W/"x"`` gives ``W/"x``)."""
    return F.btrim(text, F.lit('"'))


def form_encode(text: Column) -> Column:
    """application/x-www-form-urlencoded encoding of a value.

    Letters, digits and ``*-._`` are kept, a space becomes ``+`` and every
    other UTF-8 byte becomes ``%XX`` in upper case.
    """
    return F.url_encode(text)


def form_decode(text: Column) -> Column:
    """Inverse of ``form_encode``: ``+`` is a space, ``%XX`` are UTF-8 bytes."""
    return F.try_url_decode(text)
