"""Column expressions over raw RFC 822 messages: headers, subject and plain-text body.

Everything is regular-expression work on the JVM; multipart messages keep the parts whose
type is ``text/plain`` (or that declare no type), other messages keep the body as written.
Bodies are not transfer-decoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized(raw: Column) -> Column:
    return F.regexp_replace(raw, "\r\n?", "\n")


def headers_of(msg: Column) -> Column:
    return F.when(msg.contains("\n\n"), F.regexp_extract(msg, r"(?s)^(.*?)\n\n", 1)).otherwise(msg)


def body_of(msg: Column) -> Column:
    return F.when(msg.contains("\n\n"), F.regexp_replace(msg, r"(?s)^.*?\n\n", "")).otherwise(F.lit(""))


def header_value(headers: Column, name: str) -> Column:
    """The first header ``name`` (case-insensitive), or '' when absent."""
    return F.regexp_extract(headers, rf"(?im)^{name}:[ \t]*([^\n]*)", 1)


def content_type(headers: Column) -> Column:
    return F.lower(F.regexp_extract(headers, r"(?im)^content-type:[ \t]*([^;\s]+)", 1))


def plain_text_body(msg: Column) -> Column:
    """Body text: the text/plain parts of a multipart message joined by newlines, else the body."""
    heads = headers_of(msg)
    body = body_of(msg)
    boundary = F.regexp_extract(heads, r'(?i)boundary="?([^";\s]+)"?', 1)
    delim = F.concat(F.lit(r"(?m)^--\Q"), boundary, F.lit(r"\E(--)?[ \t]*$"))
    closing = F.concat(F.lit(r"(?m)^--\Q"), boundary, F.lit(r"\E--[ \t]*$"))
    pieces = F.split(body, delim)
    n = F.size(pieces)
    is_multi = content_type(heads).startswith("multipart/") & (boundary != "")
    last = F.when(F.regexp_like(body, closing), n - 2).otherwise(n - 1)
    parts = F.slice(pieces, 2, F.greatest(last, F.lit(0)))

    def strip_first(p):
        return F.regexp_replace(p, r"^\n", "")

    def part_body(p):
        q = strip_first(p)
        return F.when(q.startswith("\n"), F.substring(q, 2, 1 << 30)).otherwise(body_of(q))

    def is_plain(p):
        q = strip_first(p)
        ph = F.when(q.startswith("\n"), F.lit("")).otherwise(headers_of(q))
        ct = content_type(ph)
        return (ct == "text/plain") | (ct == "")

    plain = F.transform(F.filter(parts, is_plain), part_body)
    return F.when(is_multi, F.array_join(plain, "\n")).otherwise(body)


EMAIL_RE = r"(?<!\S)[^\s@]+@[^\s@]*\.[^\s@]*(?!\S)"


def mail_token_array(raw: Column, stop_words, min_len: int = 3) -> Column:
    """Cleaned word tokens of subject plus plain body: addresses become 'emailaddress'."""
    msg = normalized(raw)
    text = F.concat_ws("\n", header_value(headers_of(msg), "subject"), plain_text_body(msg))
    text = F.regexp_replace(F.lower(text), EMAIL_RE, "emailaddress")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]", " ")
    toks = F.filter(F.split(F.trim(text), r"\s+"), lambda t: F.char_length(t) >= min_len)
    stops = sorted({w.lower() for w in stop_words})
    if stops:
        arr = F.array(*[F.lit(w) for w in stops])
        toks = F.filter(toks, lambda t: ~F.array_contains(arr, t))
    return toks
