"""Split landed CSV files into records.

Input is a DataFrame of whole files with the columns of Spark's ``binaryFile`` source renamed to
``file_path, modified_at, size_bytes, content`` (see :func:`tidemark.sources.landing.binary_files`).
Each file is decoded (UTF-8 after dropping a leading byte-order mark; cp932 when it is not valid
UTF-8) and split by RFC 4180 rules: commas separate fields, double-quoted fields may hold commas,
doubled quotes and line breaks, records end at ``\\n`` or ``\\r\\n``, and the empty rest after the
final line end is no record. Files are independent, so the split runs in ``mapInPandas`` with Arrow
batches and scales with the number of files; everything after the split is Spark expressions.

Output: one row per record, ``record_no`` 0 for the header and 1.. for data records, with the raw
record text (no line end), its fields, and the header's raw text and fields.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("names", T.ArrayType(T.StringType())),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("raw", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])

_BOM = b"\xef\xbb\xbf"
_DELIM = re.compile(r",|\r\n|\n")


def decode(content: bytes) -> tuple[str, str]:
    """Text of a landed file and the encoding used."""
    if content.startswith(_BOM):
        content = content[len(_BOM):]
    try:
        return content.decode("utf-8"), "utf-8"
    except UnicodeDecodeError:
        return content.decode("cp932", errors="replace"), "cp932"


def split_records(text: str) -> list[tuple[str, list[str]]]:
    """RFC 4180 records of ``text`` as ``(raw, fields)`` pairs."""
    records: list[tuple[str, list[str]]] = []
    n, i = len(text), 0
    while i < n:
        start, fields = i, []
        while True:
            if i < n and text[i] == '"':
                parts, j = [], i + 1
                while True:
                    k = text.find('"', j)
                    if k < 0:
                        parts.append(text[j:])
                        i = n
                        break
                    if k + 1 < n and text[k + 1] == '"':
                        parts.append(text[j:k + 1])
                        j = k + 2
                        continue
                    parts.append(text[j:k])
                    i = k + 1
                    break
                m = _DELIM.search(text, i)
                end = m.start() if m else n
                value = "".join(parts) + text[i:end]
            else:
                m = _DELIM.search(text, i)
                end = m.start() if m else n
                value = text[i:end]
            i = end
            fields.append(value)
            if i < n and text[i] == ",":
                i += 1
                continue
            raw = text[start:i]
            i += 2 if text.startswith("\r\n", i) else (1 if i < n else 0)
            records.append((raw, fields))
            break
    return records


# Records handed back to Spark per output batch, so output memory stays bounded for large files.
OUTPUT_BATCH_RECORDS = 10_000


def _split_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out = {name: [] for name in RECORD_SCHEMA.names}
    for pdf in batches:
        for path, modified, size, content in zip(pdf["file_path"], pdf["modified_at"],
                                                 pdf["size_bytes"], pdf["content"]):
            text, encoding = decode(bytes(content))
            records = split_records(text)
            if not records:
                continue
            header_raw, names = records[0]
            for no, (raw, fields) in enumerate(records):
                out["file_path"].append(path)
                out["modified_at"].append(modified)
                out["size_bytes"].append(size)
                out["encoding"].append(encoding)
                out["header"].append(header_raw)
                out["names"].append(names)
                out["record_no"].append(no)
                out["raw"].append(raw)
                out["fields"].append(fields)
                if len(out["raw"]) >= OUTPUT_BATCH_RECORDS:
                    yield pd.DataFrame(out, columns=RECORD_SCHEMA.names)
                    out = {name: [] for name in RECORD_SCHEMA.names}
    if out["raw"]:
        yield pd.DataFrame(out, columns=RECORD_SCHEMA.names)


def csv_records(files: DataFrame) -> DataFrame:
    """Header and data records of every file in ``files`` (one row per record)."""
    return (files.select("file_path", "modified_at", "size_bytes", "content")
            .mapInPandas(_split_batches, RECORD_SCHEMA))
