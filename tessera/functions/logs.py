"""Column expressions that parse web-server access-log lines (common and combined format).

``host - - [dd/Mon/yyyy:HH:MM:SS +zzzz] "METHOD endpoint protocol" status size ...``
Time zones of either sign are honoured (the instant is local time minus the offset), and
every field that does not parse is null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOST_RE = r"^(\S+) "
TIME_RE = r"\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]"
REQUEST_PARTS_RE = r"^(\S+) (\S+)(?: (\S+))?$"
STATUS_RE = r"^[^\"]*\"[^\"]*\" (\d{3})(?: |$)"
#: Status and size in what follows the request's closing quote.
STATUS_PART_RE = r"^ (\d{3})(?: |$)"
SIZE_PART_RE = r"^ \d{3} (\S+)"
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _extract(line: Column, pattern: str, idx: int = 1) -> Column:
    # the match stands first in the condition, so that Spark finds it once for all its uses
    v = F.regexp_extract(line, pattern, idx)
    return F.when(v != "", v)


def parse_log_line(line: Column) -> list[Column]:
    """Columns host, ts, method, endpoint, protocol, status, content_size of a log line.

    The line is cut at its first two quotes, so that the patterns run over short pieces of it.
    """
    pieces = F.split(line, '"', 3)
    rest = F.get(pieces, F.lit(2))
    request = F.when(rest.isNotNull(), F.get(pieces, F.lit(1)))
    req_ok = F.coalesce(request.rlike(REQUEST_PARTS_RE), F.lit(False))
    protocol = F.regexp_extract(request, REQUEST_PARTS_RE, 3)
    return [
        _extract(line, HOST_RE).alias("host"),
        F.try_to_timestamp(_extract(line, TIME_RE), F.lit(TIME_FORMAT)).alias("ts"),
        F.when(req_ok, F.regexp_extract(request, REQUEST_PARTS_RE, 1)).alias("method"),
        F.when(req_ok, F.regexp_extract(request, REQUEST_PARTS_RE, 2)).alias("endpoint"),
        F.when(req_ok & (protocol != ""), protocol).alias("protocol"),
        F.regexp_extract(rest, STATUS_PART_RE, 1).try_cast("int").alias("status"),
        F.regexp_extract(rest, SIZE_PART_RE, 1).try_cast("bigint").alias("content_size"),
    ]


def status_of(line: Column) -> Column:
    """Just the status code of a log line (null when it does not parse)."""
    return _extract(line, STATUS_RE).try_cast("int")
