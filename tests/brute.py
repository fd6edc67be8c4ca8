"""Plain-Python statements of what the reports return, for small tables.

Everything here reads whole tables into memory and loops over rows; it is
the slow, obvious version each Spark job is checked against.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from markreg.layout import COUNTRY_KEY, REGISTER_COLUMNS

ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
DOTTED = re.compile(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}")


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def parse_date(v):
    if v is None:
        return None
    try:
        if ISO.fullmatch(v):
            return dt.date(int(v[:4]), int(v[5:7]), int(v[8:10]))
        if DOTTED.fullmatch(v):
            return dt.date(int(v[6:10]), int(v[3:5]), int(v[:2]))
    except ValueError:
        return None
    return None


def holder_key(name):
    if name is None:
        return None
    k = re.sub(r"\s+", " ", name.strip()).lower()
    return k or None


def files(lines: list[dict]) -> dict[str, list[str]]:
    out = defaultdict(list)
    for r in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        out[r["file_name"]].append(text)
    return out


def csv_records(lines: list[dict]) -> list[tuple[str, list[str]]]:
    """(file_name, fields) of every CSV record after the header."""
    out = []
    for name, ls in files(lines).items():
        for rec in csv.reader(io.StringIO("\n".join(ls[1:]))):
            if rec:
                out.append((name, rec))
    return out


def csv_register_rows(lines: list[dict]) -> list[tuple]:
    out = []
    for _, rec in csv_records(lines):
        vals = [(rec[i] if i < len(rec) else None) for i in range(len(REGISTER_COLUMNS))]
        out.append(tuple(v if v != "" else None for v in vals))
    return out


def records_keeping_quotes(lines: list[dict]) -> list[tuple[str, list[str]]]:
    """(file_name, fields) of every record, header included, read character by character.

    A field with text after its closing quote keeps its quotes.
    """
    out = []
    for name, own in files(lines).items():
        text, fields, at = "\n".join(own) + "\n", [], 0
        while at < len(text):
            start, end = at, at
            if text[at] == '"':
                end += 1
                while text[end] != '"' or text[end : end + 2] == '""':
                    end += 2 if text[end] == '"' else 1
                end += 1
            closed = end
            while text[end] not in ",\n":
                end += 1
            whole = closed > start and closed == end
            fields.append(text[start + 1 : end - 1].replace('""', '"') if whole else text[start:end])
            if text[end] == "\n":
                if text[start:end] or len(fields) > 1:
                    out.append((name, fields))
                fields = []
            at = end + 1
    return out


def delimited_rows(lines: list[dict], width: int = 1000) -> list[tuple]:
    out = []
    for r in lines:
        if r["line_no"] == 1:
            continue
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        parts = text.split(",")
        vals = []
        for i in range(len(REGISTER_COLUMNS)):
            v = parts[i] if i < len(parts) else None
            vals.append(None if v is None or v == "\\N" else v[:width])
        out.append(tuple(vals))
    return out


def key_last(row: tuple) -> tuple:
    i = REGISTER_COLUMNS.index(COUNTRY_KEY)
    key = row[i]
    return tuple(v for j, v in enumerate(row) if j != i) + (None if key in (None, "") else key,)


def register_tuple(r: dict) -> tuple:
    return tuple(r[c] for c in REGISTER_COLUMNS)


def related_pairs(tm: list[dict]) -> set[tuple[str, str]]:
    out = set()
    for r in tm:
        v = r["legally_related_registrations"]
        if v is None:
            continue
        for item in v.split(","):
            item = item.strip()
            if re.fullmatch(r"[0-9]+", item) and item != r["registration_number"]:
                out.add((r["registration_number"], item))
    return out


def components(pairs: set[tuple[str, str]]) -> dict[str, str]:
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    label = {}
    for group in members.values():
        smallest = min(group, key=lambda s: (len(s.lstrip("0")), s.lstrip("0"), s))
        for x in group:
            label[x] = (smallest, len(group))
    return label


def latest_per_number(deltas: list[dict]) -> dict[str, dt.datetime]:
    latest: dict[str, dt.datetime] = {}
    for r in deltas:
        n = r["registration_number"]
        if n not in latest or r["extracted_at"] > latest[n]:
            latest[n] = r["extracted_at"]
    return latest


def counts_of(values) -> Counter:
    return Counter(values)
