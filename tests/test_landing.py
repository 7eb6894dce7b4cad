"""Landed-line parsing against a plain-Python reading of the same lines."""

import json
from collections import Counter

import pytest

from paylake.plans import bronze

CSV_COLUMNS = ["TransactionID", "CustomerID", "TransactionDate", "Currency", "Amount", "CompanyID",
               "CompanyCategory", "UpdateDate", "Channel"]


def split_csv(text):
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return [f if f != "" else None for f in fields]


def files_of(spark, root):
    rows = spark.read.parquet(f"{root}/landed_records.parquet").collect()
    files = {}
    for r in rows:
        files.setdefault(r.file_name, {})[r.line_number] = r
    return files


def clean(line):
    return line.removeprefix("﻿").removesuffix("\r")


def expected_csv(files):
    out = []
    for name, lines in files.items():
        first = lines[min(lines)]
        if first.source_system not in ("card", "account"):
            continue
        header = [h for h in split_csv(clean(lines[1].line))]
        for n, r in sorted(lines.items()):
            text = clean(r.line)
            if n == 1 or text.strip() == "":
                continue
            fields = split_csv(text)
            row = [name, n]
            for c in CSV_COLUMNS:
                row.append(fields[header.index(c)] if c in header and header.index(c) < len(fields) else None)
            row.append(len(fields) > len(header))
            out.append(tuple(row))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_csv_lines_match_plain_python(spark, request, which):
    root = request.getfixturevalue(which)
    got = [tuple(r) for r in bronze.ingest_csv_files(spark, root).collect()]
    assert Counter(got) == Counter(expected_csv(files_of(spark, root)))


def raw_number_text(line, key):
    import re
    m = re.search(r'"%s"\s*:\s*(-?[0-9][0-9.eE+\-]*)' % key, line)
    return m.group(1) if m else None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_json_lines_match_plain_python(spark, request, which):
    root = request.getfixturevalue(which)
    want = []
    for name, lines in files_of(spark, root).items():
        for n, r in sorted(lines.items()):
            if r.source_system != "details" or clean(r.line).strip() == "":
                continue
            try:
                obj = json.loads(clean(r.line))
                ok = isinstance(obj, dict)
            except ValueError:
                ok = False
            if not ok:
                want.append((name, n, None, None, None, None, r.line))
                continue
            vals = []
            for k in ["TransactionID", "TransactionMethod", "In_fee", "UpdateDate"]:
                v = obj.get(k)
                if isinstance(v, (int, float)) and not isinstance(v, bool):
                    v = raw_number_text(r.line, k)
                elif isinstance(v, bool):
                    v = "true" if v else "false"
                elif isinstance(v, (dict, list)):
                    v = json.dumps(v, separators=(",", ":"))
                vals.append(v)
            want.append((name, n, *vals, None))
    got = [tuple(r) for r in bronze.ingest_json_files(spark, root).collect()]
    assert Counter(got) == Counter(want)


def test_numbers_keep_their_text(spark):
    # made-up detail lines for the test
    rows = [("landing/details/year=2024/month=01/day=02/d.json", "details", 1, '{"TransactionID": "T1", "In_fee": 0.50}',),
            ("landing/details/year=2024/month=01/day=02/d.json", "details", 2, '{"TransactionID": "T2", "In_fee": "1.10"}',),
            ("landing/details/year=2024/month=01/day=02/d.json", "details", 3, '{"TransactionID": "T3", "In_f',)]
    df = spark.createDataFrame([r + (None,) for r in rows],
                               "file_name string, source_system string, line_number int, line string, landed_at timestamp_ntz")
    from paylake.sources import landing as L
    got = {r.TransactionID: r.In_fee for r in L.json_rows(L.clean_lines(df)).collect() if r.TransactionID}
    assert got == {"T1": "0.50", "T2": "1.10"}


def test_enforce_reasons(spark, small):
    reasons = {r.reason for r in bronze.schema_enforce_split(spark, small).select("reason").distinct().collect()}
    assert reasons <= {None, "field_count", "not_json", "unexpected_header"}


def test_bronze_plus_rejects_cover_every_data_line(spark, small):
    landed = bronze.read_landed(spark, small)
    rows, rejects = bronze.bronze_split(landed, bronze.NOW)
    enforced = bronze.enforce(landed)
    assert rows.count() + rejects.count() == enforced.count()
