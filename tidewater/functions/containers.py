"""Expressions that unwrap container runtime log lines.

A Docker line is a JSON object ``{"log", "stream", "time"}``; its message is
partial when ``log`` lacks the final newline.  A CRI line is
``<time> <stream> <P|F> <message>`` split at the first three single spaces,
where ``P`` marks a partial message.  Times are RFC 3339 with up to nine
fraction digits; Spark keeps microseconds, so the remaining nanoseconds are
kept apart to order fragments exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.maps import one_json_value

RFC3339 = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
DOCKER_SCHEMA = "struct<log:string,stream:string,time:string>"


def file_name_parts(path: Column) -> Column:
    """The file name of ``<pod>_<namespace>_<container>-<64 hex>.log`` split
    into ``[pod, namespace, container]``; NULL when the name has another shape.

    String functions on the file name, rather than one large regular
    expression, keep this in generated code and cheap per line.
    """
    base = F.substring_index(path, "/", -1)
    n = F.length(base)
    shaped = (
        base.endswith(".log")
        & (n > 70)
        & (F.substring(base, -69, 1) == "-")
        & F.substring(base, -68, 64).rlike("^[0-9a-f]{64}$")
    )
    return F.when(shaped, F.split(base.substr(F.lit(1), n - 69), "_", 3))


def pod_identity(parts: Column) -> dict[str, Column]:
    """Pod, namespace and container from ``file_name_parts``; all NULL unless
    the three parts are present and non-empty."""
    ok = F.coalesce(
        (F.size(parts) == 3)
        & (F.length(F.element_at(parts, 1)) > 0)
        & (F.length(F.element_at(parts, 2)) > 0)
        & (F.length(F.element_at(parts, 3)) > 0),
        F.lit(False),
    )
    return {
        "pod_name": F.when(ok, F.element_at(parts, 1)),
        "namespace_name": F.when(ok, F.element_at(parts, 2)),
        "container_name": F.when(ok, F.element_at(parts, 3)),
    }


def parse_time(text: Column) -> Column:
    """An RFC 3339 instant as a UTC timestamp, cut to microseconds; NULL when
    the text is not one."""
    return F.when(text.rlike(RFC3339), text.try_cast("timestamp"))


def sub_micro_nanos(text: Column) -> Column:
    """Nanoseconds below the microsecond in a time text (digits 7-9 of the fraction)."""
    frac = F.rpad(F.regexp_extract(text, r"\.(\d{1,9})", 1), 9, "0")
    return F.substring(frac, 7, 3).cast("int")


def _docker_object(line: Column) -> Column:
    """The line as a Docker JSON object; NULL unless all three fields are strings."""
    strings = F.lit(True)
    for field in ("log", "stream", "time"):
        strings = strings & line.rlike(rf'"{field}"\s*:\s*"')
    return F.when(line.startswith("{") & strings, one_json_value(line, DOCKER_SCHEMA))


def runtime_fields(line: Column) -> dict[str, Column]:
    """First stage of decoding: the Docker JSON object (only for lines that
    start with ``{``) and the line split at its first three spaces.  Kept as
    columns so later expressions reuse them instead of re-parsing."""
    return {
        "_docker": _docker_object(line),
        "_cri": F.split(line, " ", 4),
    }


def decoded_parts(line: Column, modified_at: Column, docker: Column, cri: Column) -> Column:
    """A struct ``ts, time_text, stream, partial, message`` for one raw line,
    from the columns of ``runtime_fields``.

    Lines that are neither format, or whose time does not parse, keep the
    whole line as the message, timed by the file's modification time.
    """
    d_time = parse_time(docker["time"])
    is_docker = docker["log"].isNotNull() & docker["stream"].isNotNull() & d_time.isNotNull()
    d_log = docker["log"]
    d_final = d_log.endswith("\n")
    d_message = F.when(d_final, d_log.substr(F.lit(1), F.length(d_log) - 1)).otherwise(d_log)
    c_time_text = F.element_at(cri, 1)
    c_time = parse_time(c_time_text)
    is_cri = (F.size(cri) == 4) & F.element_at(cri, 3).isin("P", "F") & c_time.isNotNull()
    return F.when(
        is_docker,
        F.struct(
            d_time.alias("ts"),
            docker["time"].alias("time_text"),
            docker["stream"].alias("stream"),
            (~d_final).alias("partial"),
            d_message.alias("message"),
        ),
    ).when(
        is_cri,
        F.struct(
            c_time.alias("ts"),
            c_time_text.alias("time_text"),
            F.element_at(cri, 2).alias("stream"),
            (F.element_at(cri, 3) == "P").alias("partial"),
            F.element_at(cri, 4).alias("message"),
        ),
    ).otherwise(
        F.struct(
            modified_at.alias("ts"),
            F.lit(None).cast("string").alias("time_text"),
            F.lit(None).cast("string").alias("stream"),
            F.lit(False).alias("partial"),
            line.alias("message"),
        )
    )
