"""Plain-Python restatement of the line rules, for brute-force checks.

Independent of the Spark code: Python's re module with the white-space
class spelled out, and datetime for calendar validity."""

from __future__ import annotations

import re
from datetime import datetime

WS = "[ \t\n\x0b\x0c\r]"
NWS = "[^ \t\n\x0b\x0c\r]"
END = "(?=(?:\r\n|[\n\r\x85\u2028\u2029])?\\Z)"
SEP = " || "
STRIP = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

_TOKEN = re.compile(f"^({NWS}+){WS}")
_TS = re.compile(f"\\[([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{WS}[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})\\]")
_REQ = re.compile(f'"({NWS}+){WS}({NWS}+){WS}*({NWS}*)"')
_STATUS = re.compile(f"{WS}([0-9]{{3}}){WS}")
_SIZE = re.compile(f"{WS}([0-9]+){END}")


def weekday(ts: str):
    if len(ts) != 19 or ts[10] != " ":
        return None
    try:
        return datetime.strptime(ts, "%Y-%m-%d %H:%M:%S").strftime("%a")
    except ValueError:
        return None


def parse(line: str) -> tuple:
    m = _TOKEN.search(line)
    tok = m.group(1) if m else ""
    host = tok if any(tok[i] == "." for i in range(1, len(tok) - 2)) else ""
    m = _TS.search(line)
    ts = m.group(1) if m else ""
    m = _REQ.search(line)
    method, endpoint, protocol = (m.group(1), m.group(2), m.group(3)) if m else ("", "", "")
    m = _STATUS.search(line)
    status = int(m.group(1)) if m else None
    m = _SIZE.search(line)
    size = int(m.group(1)) if m and int(m.group(1)) <= 2**31 - 1 else None
    return (host, ts, method, endpoint, protocol, status, size, weekday(ts))


def strip(line: str) -> str:
    return line.strip(STRIP)


def unpack(value: bytes | None) -> list[str]:
    if value is None:
        return []
    return value.decode("utf-8", "replace").split(SEP)
